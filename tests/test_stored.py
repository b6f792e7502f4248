"""Jobs over the stored image table and topic, on small rows made up for the tests."""

import datetime as dt

from pyspark.sql import functions as F

from facetally.operators import images, messages
from facetally.schemas import DETECTOR_RESULT, IMAGE_ROW, UPLOAD_NOTICE
from facetally.streaming.ingest import read_ingested, write_ingest_batch
from tests.conftest import assert_same_rows, spark_rows

HOUR = 1772442000.0  # 2026-03-02 09:00:00 UTC
GLAD, CALM, CROSS = (0.9, 5, 1, 1, 1), (0.7, 2, 2, 2, 2), (0.8, 3, 0, 4, None)
UNSURE = (0.6999, 5, 5, 5, 5)

IMAGES = [
    ("gs://b/a.jpg", 2, HOUR, [GLAD, GLAD]),
    ("gs://b/a.jpg", 2, HOUR, [GLAD, GLAD]),
    ("gs://b/a.jpg", 0, HOUR + 3599.999999, []),
    ("gs://b/A.jpg", 2, HOUR + 1, [CROSS, UNSURE]),
    ("gs://b/A.jpg", 1, HOUR + 1, [CALM]),
    ("gs://c/a.jpg", 1, HOUR + 3600, [CALM]),
]


def test_compaction_keeps_each_paths_latest_upload_and_repeats_itself(spark):
    latest = images.latest_image_faces(spark.createDataFrame(IMAGES, IMAGE_ROW))
    for rows in (latest, images.latest_image_faces(latest)):
        assert sorted(map(tuple, rows.collect())) == sorted(IMAGES[2:])


def test_hourly_summary_counts_retried_rows_once(spark):
    rows = images.hourly_bucket_emotions(spark.createDataFrame(IMAGES, IMAGE_ROW)).drop("hour")
    assert_same_rows(spark_rows(rows), [("b", 4, 1, 5, 4, 3, 0, 1, 0), ("c", 1, 0, 1, 1, 0, 0, 0, 0)])


def test_republishing_completes_the_topic(spark):
    stored = spark.createDataFrame(IMAGES, IMAGE_ROW)
    one_sent = images.faces_from_image_rows(stored.where("upload_ts = 1772442000.0")).limit(1)
    missing = images.missing_faces(stored, one_sent)
    # One of the two equal faces is missing; the face with a null likelihood cannot be sent.
    assert sorted(r.face_detection_confidence for r in missing.collect()) == [0.6999, 0.7, 0.7, 0.9]

    sent = messages.encode_faces(missing.unionByName(one_sent.drop("face_index")))
    topic = sent.select(F.uuid().alias("message_id"), F.current_timestamp().alias("publish_time"), "value")
    decoded = messages.with_decoded(topic.checkpoint()).where("reason is null")
    assert decoded.count() == 5
    assert images.missing_faces(stored, decoded).count() == 0


def test_a_second_notice_in_a_later_batch_repeats_no_face(spark, scratch_dir):
    at = dt.datetime(2026, 3, 2, 9, tzinfo=dt.timezone.utc)
    results = spark.createDataFrame([(1, "gs://b/x.jpg", 1, at, "OK", [GLAD, GLAD])], DETECTOR_RESULT)
    for batch, minutes in enumerate((5, 0)):
        notice = (batch, "b", "x.jpg", at + dt.timedelta(minutes=minutes), 1, 10, "image/jpeg")
        write_ingest_batch(spark.createDataFrame([notice], UPLOAD_NOTICE), results, scratch_dir, batch)
    assert read_ingested(spark, scratch_dir, "images").select("upload_ts").collect() == [(at.timestamp(),)]
    assert read_ingested(spark, scratch_dir, "messages").count() == 2
