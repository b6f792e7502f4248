"""Jobs whose result is not fixed by SQL, checked against brute force or a round trip."""

import datetime as dt
import json
import math

from pyspark.sql import functions as F

from facetally.operators import images, messages
from facetally.plans import image_table, topic
from facetally.sources.tables import read_table
from tests.conftest import assert_same_rows, data_dir, norm, spark_rows


def test_approx_quantiles_are_group_values_within_rank_tolerance(spark):
    folder = data_dir("sf0.01")
    rows = topic.face_emotions(spark, folder).select("emotion", "face_detection_confidence").collect()
    groups = {}
    for r in rows:
        groups.setdefault(r.emotion, []).append(r.face_detection_confidence)
    got = {r.emotion: r for r in topic.approx_confidence_quantiles(spark, folder).collect()}
    assert set(got) == set(groups)
    for emotion, values in groups.items():
        values.sort()
        n = len(values)
        assert got[emotion].n == n
        for q, v in ((0.5, got[emotion].p50), (0.9, got[emotion].p90)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks and min(abs(r - target) for r in ranks) <= 0.01 * n


def test_encoded_messages_decode_back_to_the_stored_faces(spark):
    folder = data_dir("odd")
    encoded = image_table.encode_face_messages(spark, folder).collect()
    parsed = [json.loads(bytes(r.value).decode("utf-8")) for r in encoded]
    fields = ["face_detection_confidence", "joy_likelihood", "surprise_likelihood", "anger_likelihood",
              "sorrow_likelihood", "file_path", "upload_ts"]
    got = sorted((tuple(d.get(f) for f in fields) for d in parsed), key=repr)
    faces = image_table.faces_from_image_rows(spark, folder).collect()
    expected = sorted((tuple(r[f] for f in fields) for r in faces), key=repr)
    assert got == expected
    assert all(r.source == "storage" for r in encoded)


def test_decoding_encoded_messages_is_lossless_for_complete_faces(spark):
    folder = data_dir("sf0.01")
    image_rows = image_table.image_table(spark, folder)
    encoded = messages.encode_face_messages(image_rows).withColumn("message_id", F.monotonically_increasing_id())
    topic_rows = encoded.select("message_id", F.current_timestamp().alias("publish_time"), "source",
                                F.lit("k").alias("ordering_key"), "value")
    decoded = messages.with_decoded(topic_rows).where("reason IS NULL").select(
        "face_detection_confidence", "joy_likelihood", "surprise_likelihood", "anger_likelihood",
        "sorrow_likelihood", "file_path", "upload_ts")
    complete = images.faces_from_image_rows(image_rows).dropna().drop("face_index").select(decoded.columns)
    assert_same_rows(spark_rows(decoded), spark_rows(complete))


def test_window_size_and_offset_parameters(spark):
    from collections import Counter

    folder = data_dir("sf0.001")
    rows = topic.face_emotions(spark, folder).select("emotion", "ts_seconds").collect()
    size, offset = 60, 15
    expected = Counter((r.ts_seconds - (r.ts_seconds - offset) % size, r.emotion) for r in rows)
    got = topic.emotion_window_counts(spark, folder, window_seconds=size, offset_seconds=offset).collect()
    as_seconds = {(int(r.window_start.replace(tzinfo=dt.timezone.utc).timestamp()), r.emotion): r
                  for r in got}
    assert {k: r["count"] for k, r in as_seconds.items()} == dict(expected)
    assert all((r.window_end - r.window_start).total_seconds() == size for r in got)


def test_confidence_threshold_parameter(spark):
    folder = data_dir("sf0.001")
    decoded = topic.decode_face_messages(spark, folder).collect()
    for threshold in (0.5, 0.7, 0.9):
        expected = sorted(r.message_id for r in decoded if r.face_detection_confidence >= threshold)
        got = sorted(r.message_id for r in topic.confident_faces(spark, folder, threshold).collect())
        assert got == expected
