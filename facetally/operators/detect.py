"""Run a caller-supplied face detector over a table of images, in Arrow batches.

The detector is whatever model or service the caller has; the job only distributes it. A
``detector_factory`` is called once per task to build the detector, which then receives a
whole batch of images at a time, so a model is loaded once per partition and remote calls
can be batched. Failures are recorded per image in ``error`` instead of becoming an image
without faces.
"""

from __future__ import annotations

import sys

from typing import Callable, Iterable, Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from facetally.schemas import DETECTED_FACE

# Functions of this module run inside Python workers; ship them by value so executors do not
# need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

DETECTION_SCHEMA = (
    "file_path string, faces array<" + DETECTED_FACE.simpleString() + ">, error string"
)

# A detector takes the images of one batch (paths and, when read, their bytes) and returns
# for each image either a list of face dicts with the DETECTED_FACE fields, or raises.
Detector = Callable[[list[str], list[bytes | None]], list[list[dict]]]


def image_files(spark, path: str, pattern: str | None = None, read_content: bool = True) -> DataFrame:
    """Image files under ``path`` as rows of (file_path, modification_time, length, content).

    With ``read_content`` false the bytes are never read, for detectors that take URIs.
    """
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", "true")
    if pattern:
        reader = reader.option("pathGlobFilter", pattern)
    df = reader.load(path)
    cols = [F.col("path").alias("file_path"), F.col("modificationTime").alias("modification_time"), "length"]
    if read_content:
        cols.append("content")
    return df.select(*cols)


def detect_faces(images: DataFrame, detector_factory: Callable[[], Detector], batch_size: int = 64) -> DataFrame:
    """Add each image's faces, in detector order, and an ``error`` (null on success)."""
    has_content = "content" in images.columns

    def detect(detector: Detector, paths: list, contents: list) -> tuple[list, list]:
        """Faces and errors; when a chunk fails, each of its images is tried alone."""
        try:
            found = list(detector(paths, contents))
            if len(found) != len(paths):
                raise ValueError(f"{len(found)} results for {len(paths)} images")
            return found, [None] * len(paths)
        except Exception as exc:
            if len(paths) == 1:
                return [None], [f"{type(exc).__name__}: {exc}"]
        alone = [detect(detector, [path], [content]) for path, content in zip(paths, contents)]
        return [faces[0] for faces, _ in alone], [errors[0] for _, errors in alone]

    passthrough = [c for c in ("upload_ts",) if c in images.columns]
    schema = DETECTION_SCHEMA + "".join(f", {c} double" for c in passthrough)

    def run(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        detector = detector_factory()
        for pdf in batches:
            for start in range(0, len(pdf), batch_size):
                chunk = pdf.iloc[start : start + batch_size]
                paths = chunk["file_path"].tolist()
                contents = chunk["content"].tolist() if has_content else [None] * len(paths)
                found, errors = detect(detector, paths, contents)
                others = {c: chunk[c].tolist() for c in passthrough}
                yield pd.DataFrame({"file_path": paths, "faces": found, "error": errors, **others})

    cols = ["file_path", *(["content"] if has_content else []), *passthrough]
    return images.select(*cols).mapInPandas(run, schema)


def uploads_from_files(images: DataFrame, stamp_now: bool = False) -> DataFrame:
    """One upload record per image file: its URI and an upload time shared by all its faces.

    The upload time defaults to the file's modification time, which stays the same when a
    file is processed again; ``stamp_now`` uses the time the job runs instead.
    """
    ts = F.current_timestamp() if stamp_now else F.col("modification_time")
    return images.withColumn("upload_ts", F.unix_micros(ts) / F.lit(1_000_000.0))


def image_rows_from_detections(detections: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(image rows, failures) from :func:`detect_faces` output that carries ``upload_ts``.

    Images whose detection raised are failures, never images without faces. Faces keep the
    detector's order, with the confidence rounded to 4 places (ties to even).
    """
    from facetally.operators.ingest import normalize_faces

    ok = detections.where(F.col("error").isNull())
    faces = normalize_faces(F.coalesce("faces", F.array().cast(f"array<{DETECTED_FACE.simpleString()}>")))
    rows = ok.select("file_path", F.size(faces).cast("long").alias("faces_number"), "upload_ts",
                     faces.alias("faces_info"))
    failures = detections.where(F.col("error").isNotNull()).select("file_path", "upload_ts", "error")
    return rows, failures
