"""The image table: one row per stored image, its faces nested in detector order."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from facetally.functions.timefmt import MAX_EPOCH_SECONDS
from facetally.operators.emotions import CONFIDENCE_THRESHOLD, LIKELIHOOD_THRESHOLD, window_start_seconds
from facetally.operators.lookups import name_map
from facetally.operators.messages import REQUIRED_FIELDS, is_publishable
from facetally.schemas import EMOTIONS, FACE, IMAGE_ROW

FACE_FIELDS = tuple(f.name for f in FACE.fields)


def faces_from_image_rows(image_rows: DataFrame, keep=()) -> DataFrame:
    """One row per face with its image's path, upload time and ``keep`` columns and its 0-based position.

    ``posexplode`` (not the outer form) gives nothing for an image without faces. Repeated
    stored rows give their faces again, as stored.
    """
    exploded = image_rows.select(
        "file_path", "upload_ts", *keep, F.posexplode("faces_info").alias("face_index", "face")
    )
    return exploded.select(
        "file_path",
        "upload_ts",
        *keep,
        F.col("face_index").cast("long").alias("face_index"),
        *[F.col(f"face.{f}").alias(f) for f in FACE_FIELDS],
    )


def face_values(image_rows: DataFrame) -> DataFrame:
    """All faces of all image rows as flat columns (the five face fields only)."""
    return image_rows.select(F.inline("faces_info"))


def image_row_checks(image_rows: DataFrame) -> DataFrame:
    """Rows that break a rule of the image table, with the first broken rule as ``problem``.

    Rules in order: 'missing_required' (path, face count or upload time null),
    'count_mismatch' (face count differs from the array length, a null array counting 0),
    'incomplete_face' (a face with a null field). Run it before appending and after reading,
    since Parquet does not keep NOT NULL.
    """
    missing = F.col("file_path").isNull() | F.col("faces_number").isNull() | F.col("upload_ts").isNull()
    n = F.coalesce(F.size("faces_info"), F.lit(0))
    mismatch = F.col("faces_number") != n
    incomplete = F.exists(
        F.coalesce(F.col("faces_info"), F.array().cast(f"array<{FACE.simpleString()}>")),
        _any_null,
    )
    problem = (
        F.when(missing, "missing_required")
        .when(mismatch, "count_mismatch")
        .when(incomplete, "incomplete_face")
    )
    return (
        image_rows.select("file_path", "faces_number", "upload_ts", problem.alias("problem"))
        .where(F.col("problem").isNotNull())
    )


def _any_null(face):
    cond = face.isNull()
    for f in FACE_FIELDS:
        cond = cond | face[f].isNull()
    return cond


def named_image_faces(image_rows: DataFrame, names: DataFrame) -> DataFrame:
    """Rewrite each image's faces in place with likelihood names instead of codes.

    The lookup is applied inside ``transform``: no shuffle of the image table, and row count
    and face order are kept. Unknown and null codes give null; repeated lookup rows change
    nothing.
    """
    faces = F.transform(
        "faces_info",
        lambda f: F.struct(
            f["face_detection_confidence"].alias("face_detection_confidence"),
            *[F.element_at("_names", f[f"{e}_likelihood"]).alias(e) for e in EMOTIONS],
        ),
    )
    named = image_rows.select("file_path", "upload_ts", "faces_info", name_map(names).alias("_names"))
    return named.select("file_path", "upload_ts", faces.alias("faces"))


def image_message_reconciliation(image_rows: DataFrame, decoded_messages: DataFrame) -> DataFrame:
    """Images whose table row and topic messages disagree on the number of faces.

    The table side takes the largest ``faces_number`` per (file_path, upload_ts); the message
    side counts valid distinct messages per the same key. Both sides are aggregated before
    the full outer join, so each key is shuffled once per side.
    """
    table = image_rows.groupBy("file_path", "upload_ts").agg(F.max("faces_number").alias("table_faces"))
    topic = decoded_messages.groupBy("file_path", "upload_ts").agg(F.count(F.lit(1)).alias("message_faces"))
    both = table.join(topic, ["file_path", "upload_ts"], "full_outer")
    both = both.withColumn("message_faces", F.coalesce("message_faces", F.lit(0)))
    return both.where(
        F.col("table_faces").isNull() | (F.col("table_faces") != F.col("message_faces"))
    ).select("file_path", "upload_ts", "table_faces", "message_faces")


def without_retries(image_rows: DataFrame) -> DataFrame:
    """The image table with rows that are equal in all columns, retried inserts, counted once."""
    return image_rows.select(*IMAGE_ROW.fieldNames()).distinct()


def latest_image_faces(image_rows: DataFrame) -> DataFrame:
    """The rows of each path's greatest upload time, without retried inserts.

    Different rows that share the greatest time all stay. Rows are shuffled once, by path, and
    each task drops a path's older uploads before that.
    """
    newest_first = Window.partitionBy("file_path").orderBy(F.col("upload_ts").desc())
    ranked = image_rows.select(*IMAGE_ROW.fieldNames(), F.rank().over(newest_first).alias("_age"))
    return without_retries(ranked.where("_age = 1"))


def hourly_bucket_emotions(image_rows: DataFrame) -> DataFrame:
    """Per storage bucket and UTC hour: images, faces, confident faces and those showing each emotion.

    Faces are counted within their image's array, so a row per image is all that is grouped.
    """
    faces = F.coalesce("faces_info", F.array().cast(f"array<{FACE.simpleString()}>"))
    confident = F.filter(faces, lambda f: f["face_detection_confidence"] >= F.lit(CONFIDENCE_THRESHOLD))

    def showing(emotion: str):
        return F.size(F.filter("confident", lambda f: f[f"{emotion}_likelihood"] >= F.lit(LIKELIHOOD_THRESHOLD)))

    seconds = F.when(F.abs("upload_ts") < F.lit(float(MAX_EPOCH_SECONDS)), F.floor("upload_ts").cast("long"))
    images = without_retries(image_rows).select(
        F.regexp_extract("file_path", "^gs://([^/]*)", 1).alias("bucket"),
        F.timestamp_seconds(window_start_seconds(seconds, 3600)).alias("hour"),
        F.size(faces).alias("faces"),
        confident.alias("confident"),
    )
    return images.groupBy("bucket", "hour").agg(
        F.count(F.lit(1)).alias("images"),
        F.count_if(F.col("faces") == 0).alias("images_without_faces"),
        F.sum("faces").alias("faces"),
        F.sum(F.size("confident")).alias("confident_faces"),
        *[F.sum(showing(e)).alias(e) for e in EMOTIONS],
    )


def missing_faces(image_rows: DataFrame, decoded_messages: DataFrame) -> DataFrame:
    """Stored faces that the topic lacks, as often as it lacks them.

    Faces are equal when their seven columns are; ``exceptAll`` counts equal faces of both
    sides before the shuffle and returns the difference. Faces whose message could not be
    decoded again are left out.
    """
    columns = ["file_path", "upload_ts", *[f for f in REQUIRED_FIELDS if f not in ("file_path", "upload_ts")]]
    stored = faces_from_image_rows(without_retries(image_rows)).where(is_publishable())
    return stored.select(*columns).exceptAll(decoded_messages.select(*columns))
