"""Ingest: storage notices and face-detector responses become image rows and face messages.

A storage notice announces a new object version (bucket, name, generation); the notice
service may redeliver a notice, repeating its id. The detector may be called several times
for one version; the latest response (by ``called_at``, ties to the higher ``response_id``)
decides. A version whose latest response is not 'OK', or that has none, is quarantined
rather than stored as an image without faces.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from facetally.functions.timefmt import epoch_seconds
from facetally.schemas import LIKELIHOOD_FIELDS, UPLOAD_NOTICE

VERSION_KEY = ("file_path", "generation")


def object_uri(bucket="bucket", name="name") -> Column:
    """'gs://bucket/name', byte for byte: no trimming, case folding or normalisation."""
    return F.concat(F.lit("gs://"), F.col(bucket), F.lit("/"), F.col(name))


def upload_records(notices: DataFrame) -> DataFrame:
    """One row per object version: path, generation, earliest notice time, notice count,
    and size and content type of the earliest notice (ties to the smallest notice id).

    Redelivered notices repeat the whole row, so they are removed with a hash-based
    ``distinct``; both steps aggregate map-side before shuffling.
    """
    unique = notices.select(*UPLOAD_NOTICE.fieldNames()).distinct()
    first = F.min(F.struct("event_time", "notice_id", "size_bytes", "content_type"))
    versions = unique.groupBy("bucket", "name", "generation").agg(
        first.alias("_first"), F.count(F.lit(1)).alias("notices")
    )
    return versions.select(
        object_uri().alias("file_path"),
        "generation",
        epoch_seconds("_first.event_time").alias("upload_ts"),
        "notices",
        F.col("_first.size_bytes").alias("size_bytes"),
        F.col("_first.content_type").alias("content_type"),
    )


def latest_responses(results: DataFrame) -> DataFrame:
    """Per (image_uri, generation): the number of calls and the latest call's status and faces."""
    order = F.struct("called_at", "response_id")
    return results.groupBy("image_uri", "generation").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.max_by(F.struct("status", "faces", "response_id"), order).alias("_last"),
    ).select(
        "image_uri",
        "generation",
        "attempts",
        F.col("_last.status").alias("status"),
        F.col("_last.faces").alias("faces"),
        F.col("_last.response_id").alias("response_id"),
    )


def annotate_images(records: DataFrame, results: DataFrame) -> DataFrame:
    """Each upload record with its latest detector response, status and attempt count.

    Both sides are reduced to one row per version before the join, so the join is one-to-one
    on (path, generation); ``faces`` is null unless the latest status is 'OK'.
    """
    latest = latest_responses(results)
    joined = records.join(
        latest,
        (records["file_path"] == latest["image_uri"]) & (records["generation"] == latest["generation"]),
        "left",
    )
    return joined.select(
        records["file_path"],
        records["generation"],
        records["upload_ts"],
        latest["status"],
        F.coalesce(latest["attempts"], F.lit(0)).cast("long").alias("attempts"),
        F.when(latest["status"] == "OK", latest["faces"]).alias("faces"),
    )


def detector_failures(annotated: DataFrame) -> DataFrame:
    """Versions whose latest detection failed or never ran; they must not become 'no faces'."""
    return annotated.where(F.col("status").isNull() | (F.col("status") != "OK")).select(
        "file_path", "generation", "upload_ts", "status", "attempts"
    )


def round_to_4_places(x: Column) -> Column:
    """The nearest multiple of 0.0001 to the stored double, exact ties to the even one.

    ``x * 10000`` is itself rounded, so its error is computed from the two halves of ``x`` and
    decides where the product seems to lie right between two multiples. Built-in rounding
    works on the shortest decimal text instead, in which 0.69995 looks like a tie. Doubles beyond
    1e12 are too far apart to have other multiples near them; they, infinity and NaN stay as they are.
    """
    beyond = F.isnan(x) | (F.abs(x) > 1e12)
    product = F.when(~beyond, x) * F.lit(1e4)
    spread = x * F.lit(134217729.0)
    high = spread - (spread - x)
    error = (high * F.lit(1e4) - product) + (x - high) * F.lit(1e4)
    below = F.floor(product).cast("double")
    part = product - below
    odd = F.pmod(below, F.lit(2.0)) == 1
    up = (part > 0.5) | ((part == 0.5) & ((error > 0) | ((error == 0) & odd)))
    return F.when(beyond, x).otherwise((below + F.when(up, 1.0).otherwise(0.0)) / F.lit(1e4))


def normalize_faces(faces) -> Column:
    """Detector faces in detector order with the confidence rounded to 4 places (ties to even)
    and renamed ``face_detection_confidence``; likelihoods unchanged."""
    col = F.col(faces) if isinstance(faces, str) else faces
    return F.transform(
        col,
        lambda f: F.struct(
            round_to_4_places(f["detection_confidence"]).alias("face_detection_confidence"),
            *[f[c].alias(c) for c in LIKELIHOOD_FIELDS],
        ),
    )


def normalized_responses(results: DataFrame) -> DataFrame:
    """Every 'OK' response with its faces normalised and counted."""
    ok = results.where(F.col("status") == "OK")
    faces = F.coalesce(normalize_faces("faces"), F.array().cast(
        "array<struct<face_detection_confidence:double,joy_likelihood:bigint,surprise_likelihood:bigint,"
        "anger_likelihood:bigint,sorrow_likelihood:bigint>>"))
    return ok.select(
        "response_id",
        "image_uri",
        "generation",
        F.size(faces).cast("long").alias("faces_number"),
        faces.alias("faces"),
    )


def image_rows(annotated: DataFrame, keep=()) -> DataFrame:
    """Image-table rows of the versions whose latest response is 'OK', with the ``keep`` columns."""
    ok = annotated.where(F.col("status") == "OK")
    faces = normalize_faces(F.coalesce("faces", F.array()))
    return ok.select(
        "file_path",
        F.size(faces).cast("long").alias("faces_number"),
        "upload_ts",
        faces.alias("faces_info"),
        *keep,
    )


def ingest(notices: DataFrame, results: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(image rows, quarantined versions) of one batch of notices."""
    annotated = annotate_images(upload_records(notices), results)
    return image_rows(annotated), detector_failures(annotated)
