"""Jobs that store their results and return them as stored.

Each run writes to a fresh folder under the session's shared checkpoint root
(:func:`facetally.session.new_run_dir`), or to ``out_dir`` where one is given.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from facetally.operators import emotions as E
from facetally.operators import images as I
from facetally.operators import ingest as G
from facetally.operators import messages as M
from facetally.operators import reports
from facetally.operators.moments import describe, update_profile
from facetally.plans import image_table, ingest, topic
from facetally.schemas import FACE, FACE_MESSAGE
from facetally.session import new_run_dir
from facetally.sinks.commits import open_commits
from facetally.sinks.hours import newest_hour, read_hours, write_by_hour
from facetally.sinks.writers import write_batch
from facetally.sources.tables import read_table
from facetally.streaming.ingest import count_ingested, read_ingested, write_annotated_batch, write_ingest_batch


def latest_image_faces(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Compact the image table to each object's latest upload and write it as a table."""
    compacted = I.latest_image_faces(read_table(spark, folder, "image_faces"))
    path = write_batch(compacted, out_dir or new_run_dir(spark, "latest_image_faces"), 0)
    return spark.read.schema(compacted.schema).parquet(path)


def republish_missing_faces(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Publish a message for each stored face that the topic lacks, and return those faces."""
    out = out_dir or new_run_dir(spark, "republish_missing_faces")
    missing = I.missing_faces(read_table(spark, folder, "image_faces"), topic.decode_face_messages(spark, folder))
    faces = spark.read.schema(missing.schema).parquet(write_batch(missing, f"{out}/faces", 0))
    write_batch(M.encode_faces(faces), f"{out}/messages", 0)
    return faces


def ingest_batch_outputs(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Ingest all uploads twice as one batch and return all that is then stored.

    The second run replaces the first one's files, so the result is that of a single run.
    """
    out = out_dir or new_run_dir(spark, "ingest_batch_outputs")
    for _ in range(2):
        notices, results = (read_table(spark, folder, name) for name in ("upload_notices", "detector_results"))
        write_ingest_batch(notices, results, out, 0)

    images, messages, quarantine = (spark.read.parquet(f"{out}/{part}") for part in ("images", "messages", "quarantine"))
    message = F.from_json(F.decode("value", "UTF-8"), FACE_MESSAGE)
    face = F.struct(*[F.col(f"message.{f}").alias(f) for f in FACE.fieldNames()])
    sent = messages.select("generation", "face_index", message.alias("message"))
    return (
        images.selectExpr("'image' output", "file_path", "generation", "upload_ts", "faces_info faces", "'OK' status")
        .unionByName(
            sent.select(F.lit("message").alias("output"), "message.file_path", "generation", "message.upload_ts",
                        "face_index", F.array(face).alias("faces"), F.lit("OK").alias("status")),
            allowMissingColumns=True,
        )
        .unionByName(
            quarantine.select(F.lit("quarantine").alias("output"), "file_path", "generation", "upload_ts", "status"),
            allowMissingColumns=True,
        )
        .select("output", "file_path", "generation", "upload_ts", "face_index", "faces", "status")
    )


def uploads_to_emotion_windows(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """From uploads and detector responses to image rows, face messages and emotion windows, all stored."""
    out = out_dir or new_run_dir(spark, "uploads_to_emotion_windows")
    write_ingest_batch(
        read_table(spark, folder, "upload_notices"), read_table(spark, folder, "detector_results"), out, 0
    )
    faces = I.faces_from_image_rows(read_ingested(spark, out, "images"))
    windows = E.emotion_windows(E.with_window(E.face_emotions(E.confident_faces(faces))))
    return spark.read.schema(windows.schema).parquet(write_batch(windows, f"{out}/windows", 0))


def newest_hour_image_report(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """The image report of the last hour alone, from the image table kept in folders by hour."""
    table = f"{out_dir or new_run_dir(spark, 'newest_hour_image_report')}/images"
    write_by_hour(read_table(spark, folder, "image_faces"), table, F.col("upload_ts"))
    images = read_hours(spark, table, newest_hour(spark, table) or 0)
    return reports.image_report(images)


def ingest_through_failures(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Ingest uploads hour by hour, fail each hour once between its two writes, and report what readers see.

    Before and after the failure readers see earlier hours only; once the hour is repeated, they see its
    image rows and messages together.
    """
    out = out_dir or new_run_dir(spark, "ingest_through_failures")
    notices, results = (read_table(spark, folder, name) for name in ("upload_notices", "detector_results"))
    hour = F.floor(F.col("upload_ts") / 3600).alias("hour")
    versions = G.annotate_images(G.upload_records(notices), results).select("*", hour)
    versions.write.partitionBy("hour").parquet(f"{out}/versions")
    versions = spark.read.schema(versions.schema).parquet(f"{out}/versions")
    open_commits(spark, out)

    def fail() -> None:
        raise PublishFailed

    seen = []
    hours = sorted(row["hour"] for row in versions.select("hour").distinct().collect())
    for number, hour in enumerate(hours):
        batch = versions.where(F.col("hour") == hour).drop("hour")
        for run, before_messages in (("failed", fail), ("completed", None)):
            try:
                write_annotated_batch(batch, out, number, before_messages)
            except PublishFailed:
                pass
            seen.append((hour * 3600, run, *[count_ingested(spark, out, part) for part in ("images", "messages")]))
    rows = spark.createDataFrame(seen, "batch long, run string, images long, messages long")
    return rows.withColumn("batch", F.timestamp_seconds("batch"))


class PublishFailed(RuntimeError):
    """Raised on purpose between the two writes of a batch."""


def running_face_profile(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """The statistics of all stored faces after each hour, each from the one before and the hour's images."""
    table = f"{out_dir or new_run_dir(spark, 'running_face_profile')}/profile"
    images = read_table(spark, folder, "image_faces")
    hours = sorted(row[0] for row in images.select(F.floor(F.col("upload_ts") / 3600)).distinct().collect())
    found, previous = [], None
    for hour in hours:
        # The range of times reaches the scan, which skips the rows of other hours.
        batch = images.where((F.col("upload_ts") >= hour * 3600.0) & (F.col("upload_ts") < (hour + 1) * 3600.0))
        faces = batch.select(F.inline("faces_info"))
        moments = update_profile(faces, table, hour, previous, FACE.fieldNames(), "face_detection_confidence")
        found.append(moments.select(F.timestamp_seconds(F.lit(hour * 3600)).alias("hour"), "column", *describe()))
        previous = hour
    if not found:
        empty = "hour timestamp, column string, count long, mean double, stddev double, kurtosis double"
        return spark.createDataFrame([], f"{empty}, covariance double, correlation double")
    return reduce(DataFrame.union, found)


# DuckDB SQL, over views named as the tables, stating what the jobs above return.

LATEST_IMAGE_FACES_SQL = """
SELECT DISTINCT file_path, faces_number, upload_ts, faces_info
FROM image_faces i
WHERE upload_ts = (SELECT max(upload_ts) FROM image_faces n WHERE n.file_path = i.file_path)
"""

_SEVEN = """file_path, upload_ts, face_detection_confidence, joy_likelihood, surprise_likelihood, anger_likelihood,
       sorrow_likelihood"""

REPUBLISH_MISSING_FACES_SQL = f"""
SELECT {_SEVEN}
FROM (SELECT file_path, upload_ts, unnest(faces_info, recursive := true)
      FROM (SELECT DISTINCT file_path, faces_number, upload_ts, faces_info FROM image_faces) d) f
WHERE face_detection_confidence IS NOT NULL AND joy_likelihood BETWEEN 0 AND 5 AND surprise_likelihood BETWEEN 0 AND 5
  AND anger_likelihood BETWEEN 0 AND 5 AND sorrow_likelihood BETWEEN 0 AND 5
EXCEPT ALL
SELECT {_SEVEN} FROM ({topic.DECODE_FACE_MESSAGES_SQL}) m
"""

# Image rows with their version and its latest response's status.
_VERSIONS_SQL = f"""
SELECT a.file_path, a.generation, a.upload_ts, a.status,
       {ingest.NORMALIZED_FACES.format(faces="a.faces")} AS faces
FROM ({ingest.ANNOTATE_IMAGES_SQL}) a
"""

INGEST_BATCH_OUTPUTS_SQL = f"""
WITH v AS ({_VERSIONS_SQL})
SELECT 'image' AS output, file_path, generation, upload_ts, NULL AS face_index, faces, status FROM v WHERE status = 'OK'
UNION ALL
SELECT 'message', file_path, generation, upload_ts, i - 1, [faces[i]], status FROM v, range(1, len(faces) + 1) r(i)
WHERE status = 'OK'
UNION ALL
SELECT 'quarantine', file_path, generation, upload_ts, NULL, NULL, status FROM v WHERE status IS DISTINCT FROM 'OK'
"""

UPLOADS_TO_EMOTION_WINDOWS_SQL = f"""
WITH f AS (SELECT file_path, CAST(trunc(upload_ts) AS BIGINT) AS ts_seconds, unnest(faces_info, recursive := true)
           FROM ({ingest.INGEST_UPLOADED_IMAGES_SQL}) i),
r AS (SELECT *, ts_seconds - ts_seconds % 30 AS ws
      FROM f, LATERAL (VALUES ('joy', joy_likelihood), ('surprise', surprise_likelihood),
                              ('anger', anger_likelihood), ('sorrow', sorrow_likelihood)) e(emotion, likelihood)
      WHERE face_detection_confidence >= 0.7 AND likelihood >= 3)
SELECT to_timestamp(ws) AS window_start, to_timestamp(ws + 30) AS window_end, emotion, count(*) AS count,
       {topic.FACE_LIST} AS faces
FROM r GROUP BY ws, emotion
"""

INGEST_THROUGH_FAILURES_SQL = f"""
WITH v AS (SELECT (floor(upload_ts / 3600) * 3600)::BIGINT AS hour, status, faces FROM ({ingest.ANNOTATE_IMAGES_SQL}) a),
h AS (SELECT DISTINCT hour FROM v),
r AS (SELECT hour, run, hour - CASE run WHEN 'failed' THEN 1 ELSE 0 END AS upto FROM h, (VALUES ('failed'), ('completed')) t(run))
SELECT to_timestamp(r.hour) AS batch, run, count(v.hour) AS images, coalesce(sum(len(faces)), 0)::BIGINT AS messages
FROM r LEFT JOIN v ON v.hour <= upto AND status = 'OK' GROUP BY ALL
"""

_UNPIVOTED_FACES_SQL = """
SELECT (floor(upload_ts / 3600) * 3600)::BIGINT AS hour, c."column", c.y, f.face_detection_confidence AS x
FROM image_faces, LATERAL (SELECT unnest(faces_info) AS f) u,
     LATERAL (VALUES ('face_detection_confidence', f.face_detection_confidence), ('joy_likelihood', f.joy_likelihood),
                     ('surprise_likelihood', f.surprise_likelihood), ('anger_likelihood', f.anger_likelihood),
                     ('sorrow_likelihood', f.sorrow_likelihood)) c("column", y)
"""

RUNNING_FACE_PROFILE_SQL = f"""
WITH v AS ({_UNPIVOTED_FACES_SQL}),
h AS (SELECT DISTINCT (floor(upload_ts / 3600) * 3600)::BIGINT AS hour FROM image_faces),
g AS (SELECT h.hour, "column", y::DOUBLE AS y, x, avg(y) OVER (PARTITION BY h.hour, "column") AS m FROM h JOIN v ON v.hour <= h.hour)
SELECT to_timestamp(hour) AS hour, "column", count(y) AS count, avg(y) AS mean, stddev_pop(y) AS stddev,
       CASE WHEN min(y) < max(y) THEN avg((y - m) ** 4) / var_pop(y) ** 2 END AS kurtosis,
       covar_pop(x, y) AS covariance, CASE WHEN min(y) < max(y) THEN corr(x, y) END AS correlation
FROM g GROUP BY g.hour, "column"
"""

NEWEST_HOUR_IMAGE_REPORT_SQL = f"""
SELECT * FROM ({image_table.IMAGE_REPORT_SQL}) r
WHERE floor(upload_ts / 3600) = (SELECT max(floor(upload_ts / 3600)) FROM image_faces) ORDER BY upload_ts DESC, file_path
"""
