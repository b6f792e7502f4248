"""Ingest jobs over storage notices and detector responses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from facetally.operators import ingest as G
from facetally.sources.tables import read_table


def upload_records(spark: SparkSession, folder: str) -> DataFrame:
    """One record per object version from the storage notices."""
    return G.upload_records(read_table(spark, folder, "upload_notices"))


def annotate_images(spark: SparkSession, folder: str) -> DataFrame:
    """Each object version with its latest detector response."""
    return G.annotate_images(upload_records(spark, folder), read_table(spark, folder, "detector_results"))


def detector_failures(spark: SparkSession, folder: str) -> DataFrame:
    """Object versions whose detection failed or never ran."""
    return G.detector_failures(annotate_images(spark, folder))


def normalized_faces(spark: SparkSession, folder: str) -> DataFrame:
    """Every 'OK' detector response with its faces normalised."""
    return G.normalized_responses(read_table(spark, folder, "detector_results"))


def ingest_uploaded_images(spark: SparkSession, folder: str) -> DataFrame:
    """The image-table rows the ingest stores for the notices and responses of ``folder``."""
    rows, _ = G.ingest(read_table(spark, folder, "upload_notices"), read_table(spark, folder, "detector_results"))
    return rows


# DuckDB SQL, over views named as the tables, stating what the jobs above return.

UPLOAD_RECORDS_SQL = """
SELECT 'gs://' || bucket || '/' || name AS file_path, generation, epoch_us(event_time) / 1e6 AS upload_ts,
       notices, size_bytes, content_type
FROM (SELECT *, row_number() OVER (PARTITION BY bucket, name, generation ORDER BY event_time, notice_id) AS rn,
             count(*) OVER (PARTITION BY bucket, name, generation) AS notices
      FROM (SELECT DISTINCT * FROM upload_notices) n) v
WHERE rn = 1
"""

_LATEST_RESPONSES = """
SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY image_uri, generation
                                            ORDER BY called_at DESC, response_id DESC) AS rn,
                      count(*) OVER (PARTITION BY image_uri, generation) AS attempts
               FROM detector_results) r WHERE rn = 1
"""

ANNOTATE_IMAGES_SQL = f"""
SELECT u.file_path, u.generation, u.upload_ts, r.status, coalesce(r.attempts, 0) AS attempts,
       CASE WHEN r.status = 'OK' THEN r.faces END AS faces
FROM ({UPLOAD_RECORDS_SQL}) u
LEFT JOIN ({_LATEST_RESPONSES}) r ON r.image_uri = u.file_path AND r.generation = u.generation
"""

DETECTOR_FAILURES_SQL = f"""
SELECT file_path, generation, upload_ts, status, attempts FROM ({ANNOTATE_IMAGES_SQL}) a
WHERE status IS NULL OR status <> 'OK'
"""

NORMALIZED_FACES = """list_transform(coalesce({faces}, []), lambda f: {{'face_detection_confidence': round_even(f.detection_confidence, 4),
  'joy_likelihood': f.joy_likelihood, 'surprise_likelihood': f.surprise_likelihood,
  'anger_likelihood': f.anger_likelihood, 'sorrow_likelihood': f.sorrow_likelihood}})"""

NORMALIZED_FACES_SQL = f"""
SELECT response_id, image_uri, generation, CAST(len(coalesce(faces, [])) AS BIGINT) AS faces_number,
       {NORMALIZED_FACES.format(faces="faces")} AS faces
FROM detector_results WHERE status = 'OK'
"""

INGEST_UPLOADED_IMAGES_SQL = f"""
SELECT file_path, CAST(len(coalesce(faces, [])) AS BIGINT) AS faces_number, upload_ts,
       {NORMALIZED_FACES.format(faces="faces")} AS faces_info
FROM ({ANNOTATE_IMAGES_SQL}) a WHERE status = 'OK'
"""
