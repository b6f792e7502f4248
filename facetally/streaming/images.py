"""Image ingest from files: new image files become image rows, face messages and failures.

Image files are read with the ``binaryFile`` source, in batch or as a stream of new files.
Each micro-batch runs the caller's detector (one instance per task, in Arrow batches) and
writes its outputs to ``batch_id=n`` folders, so a batch replayed after a restart from the
checkpoint replaces its earlier attempt. Image bytes are read only when the detector needs
them.
"""

from __future__ import annotations

from typing import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from facetally.operators import detect
from facetally.operators.messages import encode_face_messages
from facetally.sinks.commits import commit
from facetally.sinks.writers import check_required, write_batch

BINARY_FILE_SCHEMA = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("modificationTime", T.TimestampType()),
        T.StructField("length", T.LongType()),
        T.StructField("content", T.BinaryType()),
    ]
)


def image_file_stream(spark: SparkSession, path: str, pattern: str | None = None,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """New image files under ``path`` as a stream of (file_path, modification_time, length, content)."""
    reader = spark.readStream.format("binaryFile").schema(BINARY_FILE_SCHEMA).option("recursiveFileLookup", "true")
    if pattern:
        reader = reader.option("pathGlobFilter", pattern)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    df = reader.load(path)
    return df.select(F.col("path").alias("file_path"), F.col("modificationTime").alias("modification_time"),
                     "length", "content")


def write_image_batch(images: DataFrame, detector_factory: Callable, out_dir: str, batch_id: int,
                      read_content: bool = True) -> None:
    """Detect faces in one batch of image files and write rows, messages and failures."""
    if not read_content and "content" in images.columns:
        images = images.drop("content")
    uploads = detect.uploads_from_files(images)
    detections = detect.detect_faces(uploads, detector_factory).persist()
    try:
        rows, failures = detect.image_rows_from_detections(detections)
        check_required(rows, ("file_path", "faces_number", "upload_ts", "faces_info"))
        base = out_dir.rstrip("/")
        write_batch(rows, f"{base}/images", batch_id)
        stored = rows.sparkSession.read.parquet(f"{base}/images/batch_id={int(batch_id)}")
        write_batch(encode_face_messages(stored), f"{base}/messages", batch_id)
        write_batch(failures, f"{base}/failures", batch_id)
        commit(rows.sparkSession, base, batch_id, [])
    finally:
        detections.unpersist()


def start_image_ingest(files: DataFrame, detector_factory: Callable, out_dir: str, checkpoint: str,
                       trigger: dict | None = None, read_content: bool = True):
    """Start ingesting a stream of image files (see :func:`image_file_stream`)."""

    def run(batch: DataFrame, batch_id: int) -> None:
        write_image_batch(batch, detector_factory, out_dir, batch_id, read_content)

    return (
        files.writeStream.option("checkpointLocation", checkpoint)
        .foreachBatch(run)
        .trigger(**(trigger or {"availableNow": True}))
        .start()
    )
