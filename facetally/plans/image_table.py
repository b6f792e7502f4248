"""Jobs over the stored image table (``image_faces``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from facetally.operators import images as I
from facetally.plans import topic as _topic
from facetally.operators import messages as M
from facetally.operators import reports, stats
from facetally.sources.tables import read_table

FACE_VALUE_COLUMNS = ("face_detection_confidence", "joy_likelihood", "surprise_likelihood",
                      "anger_likelihood", "sorrow_likelihood")


def image_table(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "image_faces")


def faces_from_image_rows(spark: SparkSession, folder: str) -> DataFrame:
    """One row per stored face with its image's path, upload time and position."""
    return I.faces_from_image_rows(image_table(spark, folder))


def named_image_faces(spark: SparkSession, folder: str) -> DataFrame:
    """Image rows with likelihood names in place of codes."""
    return I.named_image_faces(image_table(spark, folder), read_table(spark, folder, "likelihood_names"))


def image_row_checks(spark: SparkSession, folder: str) -> DataFrame:
    """Stored image rows that break a rule of the table."""
    return I.image_row_checks(image_table(spark, folder))


def encode_face_messages(spark: SparkSession, folder: str) -> DataFrame:
    """The face topic as the ingest publishes it: one JSON message per stored face."""
    return M.encode_face_messages(image_table(spark, folder))


def image_message_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Images whose stored row and topic messages disagree on the number of faces."""
    decoded = M.decode_messages(read_table(spark, folder, "face_messages"))
    return I.image_message_reconciliation(image_table(spark, folder), decoded)


def hourly_bucket_emotions(spark: SparkSession, folder: str) -> DataFrame:
    """Images, faces and shown emotions per storage bucket and hour."""
    return I.hourly_bucket_emotions(image_table(spark, folder))


def image_report(spark: SparkSession, folder: str) -> DataFrame:
    """Image rows newest first with a local (+03:00) upload time."""
    return reports.image_report(image_table(spark, folder))


def column_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Descriptive statistics of each face value column over all stored faces."""
    return stats.column_profile(I.face_values(image_table(spark, folder)), FACE_VALUE_COLUMNS)


def pair_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Confidence against each emotion likelihood: means, deviations, covariance, correlation."""
    return stats.pair_profile(
        I.face_values(image_table(spark, folder)), "face_detection_confidence", FACE_VALUE_COLUMNS[1:]
    )


def faces_per_image_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Statistics of the number of faces per image, per storage bucket."""
    rows = image_table(spark, folder).select(
        F.regexp_extract("file_path", r"^gs://([^/]*)", 1).alias("bucket"), "faces_number"
    )
    return stats.column_profile(rows, ["faces_number"], group_by=["bucket"]).drop("column")


def sorted_confidences(spark: SparkSession, folder: str) -> DataFrame:
    """Every stored face confidence, ascending, duplicates kept.

    The confidence is taken through the array (``faces_info.face_detection_confidence``), so
    the Parquet reader fetches that one nested field and not the whole face struct.
    """
    values = image_table(spark, folder).select(
        F.explode("faces_info.face_detection_confidence").alias("face_detection_confidence")
    )
    return stats.sorted_values(values, "face_detection_confidence")


# DuckDB SQL, over views named as the tables, stating what the jobs above return.

_FACE_VALUES = "(SELECT unnest(faces_info, recursive := true) FROM image_faces)"

FACES_FROM_IMAGE_ROWS_SQL = """
SELECT file_path, upload_ts, CAST(i - 1 AS BIGINT) AS face_index,
       faces_info[i].face_detection_confidence AS face_detection_confidence,
       faces_info[i].joy_likelihood AS joy_likelihood, faces_info[i].surprise_likelihood AS surprise_likelihood,
       faces_info[i].anger_likelihood AS anger_likelihood, faces_info[i].sorrow_likelihood AS sorrow_likelihood
FROM image_faces, range(1, len(faces_info) + 1) r(i)
"""

IMAGE_ROW_CHECKS_SQL = """
SELECT file_path, faces_number, upload_ts, problem FROM (
  SELECT *, CASE
    WHEN file_path IS NULL OR faces_number IS NULL OR upload_ts IS NULL THEN 'missing_required'
    WHEN faces_number <> coalesce(len(faces_info), 0) THEN 'count_mismatch'
    WHEN len(list_filter(coalesce(faces_info, []), lambda f: f IS NULL OR f.face_detection_confidence IS NULL
         OR f.joy_likelihood IS NULL OR f.surprise_likelihood IS NULL OR f.anger_likelihood IS NULL
         OR f.sorrow_likelihood IS NULL)) > 0 THEN 'incomplete_face' END AS problem
  FROM image_faces) t
WHERE problem IS NOT NULL
"""

HOURLY_BUCKET_EMOTIONS_SQL = """
WITH i AS (SELECT regexp_extract(file_path, '^gs://([^/]*)', 1) AS bucket,
                  to_timestamp(floor(upload_ts / 3600) * 3600) AS hour, len(faces_info) AS n,
                  list_filter(faces_info, lambda f: f.face_detection_confidence >= 0.7) AS sure
           FROM (SELECT DISTINCT file_path, faces_number, upload_ts, faces_info FROM image_faces) d)
SELECT bucket, hour, count(*) AS images, count(*) FILTER (n = 0) AS images_without_faces, sum(n) AS faces,
       sum(len(sure)) AS confident_faces,
       sum(len(list_filter(sure, lambda f: f.joy_likelihood >= 3))) AS joy,
       sum(len(list_filter(sure, lambda f: f.surprise_likelihood >= 3))) AS surprise,
       sum(len(list_filter(sure, lambda f: f.anger_likelihood >= 3))) AS anger,
       sum(len(list_filter(sure, lambda f: f.sorrow_likelihood >= 3))) AS sorrow
FROM i GROUP BY bucket, hour
"""

IMAGE_REPORT_SQL = """
SELECT strftime(make_timestamp((CAST(round(upload_ts) AS BIGINT) + 10800) * 1000000), '%Y-%m-%d %H:%M:%S') || '+03'
         AS upload_time, file_path, faces_number, upload_ts, faces_info
FROM image_faces ORDER BY upload_ts DESC, file_path
"""

_STATS = """count(x) AS count, avg(x) AS mean, median(x) AS median, stddev_pop(x) AS stddev,
       CASE WHEN stddev_pop(x) <> 0 THEN kurtosis_pop(x) + 3 END AS kurtosis"""

COLUMN_PROFILE_SQL = f"""
WITH v AS {_FACE_VALUES},
l AS (SELECT 'face_detection_confidence' AS "column", CAST(face_detection_confidence AS DOUBLE) AS x FROM v
      UNION ALL SELECT 'joy_likelihood', CAST(joy_likelihood AS DOUBLE) FROM v
      UNION ALL SELECT 'surprise_likelihood', CAST(surprise_likelihood AS DOUBLE) FROM v
      UNION ALL SELECT 'anger_likelihood', CAST(anger_likelihood AS DOUBLE) FROM v
      UNION ALL SELECT 'sorrow_likelihood', CAST(sorrow_likelihood AS DOUBLE) FROM v)
SELECT "column", {_STATS} FROM l GROUP BY "column"
"""

_PAIR_STATS = """count(*) AS count, avg(x) AS mean_x, avg(y) AS mean_y, stddev_pop(x) AS stddev_x,
       stddev_pop(y) AS stddev_y, covar_pop(x, y) AS covariance,
       CASE WHEN stddev_pop(x) <> 0 AND stddev_pop(y) <> 0 THEN covar_pop(x, y) / (stddev_pop(x) * stddev_pop(y)) END
         AS correlation"""

PAIR_PROFILE_SQL = f"""
WITH v AS {_FACE_VALUES},
l AS (SELECT 'joy_likelihood' AS y_column, face_detection_confidence AS x, CAST(joy_likelihood AS DOUBLE) AS y FROM v
      UNION ALL SELECT 'surprise_likelihood', face_detection_confidence, surprise_likelihood FROM v
      UNION ALL SELECT 'anger_likelihood', face_detection_confidence, anger_likelihood FROM v
      UNION ALL SELECT 'sorrow_likelihood', face_detection_confidence, sorrow_likelihood FROM v)
SELECT y_column, {_PAIR_STATS} FROM l WHERE x IS NOT NULL AND y IS NOT NULL GROUP BY y_column
"""

FACES_PER_IMAGE_PROFILE_SQL = f"""
SELECT regexp_extract(file_path, '^gs://([^/]*)', 1) AS bucket, {_STATS}
FROM (SELECT file_path, CAST(faces_number AS DOUBLE) AS x FROM image_faces) t GROUP BY bucket
"""

SORTED_CONFIDENCES_SQL = f"""
SELECT face_detection_confidence FROM {_FACE_VALUES} v
WHERE face_detection_confidence IS NOT NULL ORDER BY face_detection_confidence
"""

IMAGE_MESSAGE_RECONCILIATION_SQL = """
WITH t AS (SELECT file_path, upload_ts, max(faces_number) AS table_faces FROM image_faces GROUP BY ALL),
m AS (SELECT file_path, upload_ts, count(*) AS message_faces FROM ({decoded}) d GROUP BY ALL)
SELECT coalesce(t.file_path, m.file_path) AS file_path, coalesce(t.upload_ts, m.upload_ts) AS upload_ts,
       t.table_faces, coalesce(m.message_faces, 0) AS message_faces
FROM t FULL JOIN m ON t.file_path = m.file_path AND t.upload_ts = m.upload_ts
WHERE t.table_faces IS NULL OR t.table_faces <> coalesce(m.message_faces, 0)
""".replace("{decoded}", _topic.DECODE_FACE_MESSAGES_SQL)

NAMED_IMAGE_FACES_SQL = """
WITH n AS (SELECT map(list(likelihood_value), list(likelihood_name)) AS m
           FROM (SELECT likelihood_value, min(likelihood_name) AS likelihood_name FROM likelihood_names
                 WHERE likelihood_value IS NOT NULL GROUP BY likelihood_value) u)
SELECT file_path, upload_ts,
       list_transform(faces_info, lambda f: {'face_detection_confidence': f.face_detection_confidence,
         'joy': map_extract_value(m, f.joy_likelihood), 'surprise': map_extract_value(m, f.surprise_likelihood),
         'anger': map_extract_value(m, f.anger_likelihood), 'sorrow': map_extract_value(m, f.sorrow_likelihood)})
         AS faces
FROM image_faces, n
"""
