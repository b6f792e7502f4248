"""Hand-built edge cases: thresholds, window bounds, time text, reject reasons, words,
statistics and co-grouping. The messages are made up for the tests; the people and the number
lists are small fixed examples."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from facetally.functions import timefmt
from facetally.operators import cogroup, detect, emotions, ingest, messages, reports, stats, text
from facetally.schemas import RAW_MESSAGE

BASE = 1588334400  # 2020-05-01 12:00:00 UTC


def _msg(mid, conf, joy, surprise, anger, sorrow, path, upload_ts, publish_delay=1.0, **extra):
    body = {"face_detection_confidence": conf, "joy_likelihood": joy, "surprise_likelihood": surprise,
            "anger_likelihood": anger, "sorrow_likelihood": sorrow, "file_path": path, "upload_ts": upload_ts}
    body.update(extra)
    published = dt.datetime.fromtimestamp(upload_ts + publish_delay, dt.timezone.utc)
    return (mid, published, "storage", "bucket", json.dumps(body).encode())


FACES = [
    _msg(1, 0.9, 5, 1, 1, 1, "gs://b/a.jpg", BASE + 0.25),
    _msg(2, 0.7, 3, 3, 2, 0, "gs://b/a.jpg", BASE + 0.25),
    _msg(3, 0.6999, 5, 5, 5, 5, "gs://b/a.jpg", BASE + 0.25),
    _msg(4, 0.95, 2, 2, 2, 2, "gs://b/b.jpg", BASE + 29.9),
    _msg(5, 0.8, 1, 1, 4, 1, "gs://b/b.jpg", BASE + 29.9),
    _msg(6, 0.99, 4, 1, 1, 3, "gs://b/c.jpg", BASE + 30.0),
]


@pytest.fixture()
def face_messages(spark):
    return spark.createDataFrame(FACES + [FACES[0]], RAW_MESSAGE)


def test_window_counts_follow_inclusive_thresholds_and_half_open_windows(face_messages):
    rows = emotions.with_window(emotions.face_emotions(emotions.confident_faces(messages.decode_messages(face_messages))))
    got = {(r.window_start.replace(tzinfo=dt.timezone.utc).timestamp() - BASE, r.emotion, r["count"])
           for r in emotions.emotion_windows(rows).collect()}
    assert got == {(0, "anger", 1), (0, "joy", 2), (0, "surprise", 1), (30, "joy", 1), (30, "sorrow", 1)}


def test_faces_list_is_sorted_and_counts_match(face_messages):
    rows = emotions.with_window(emotions.face_emotions(emotions.confident_faces(messages.decode_messages(face_messages))))
    for r in emotions.emotion_windows(rows).collect():
        assert r["count"] == len(r.faces)
        keys = [(f.face_detection_confidence, f.likelihood, f.file_path, f.ts_seconds) for f in r.faces]
        assert keys == sorted(keys)


def test_local_time_text_is_independent_of_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        df = spark.createDataFrame([(BASE + 29.9, BASE + 29)], "upload_ts double, ts_seconds long")
        row = df.select(
            timefmt.local_text_from_seconds(F.round("upload_ts").cast("long")).alias("a"),
            timefmt.local_text_from_seconds("ts_seconds").alias("b"),
            timefmt.c_locale_text(F.timestamp_seconds(F.lit(BASE))).alias("c"),
            timefmt.utc_text(F.timestamp_seconds(F.lit(BASE + 30))).alias("d"),
            timefmt.utc_text_micros(F.timestamp_seconds(F.lit(BASE))).alias("e"),
        ).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert row.a == "2020-05-01 15:00:30+03"
    assert row.b == "2020-05-01 15:00:29+03"
    assert row.c == "Fri May  1 15:00:00 2020"
    assert row.d == "2020-05-01 12:00:30 UTC"
    assert row.e == "2020-05-01 12:00:00.000000 UTC"


def test_window_total_lines_format(spark):
    totals = spark.createDataFrame([(BASE, BASE + 30, 3)], "s long, e long, face_count long").select(
        F.timestamp_seconds("s").alias("window_start"), F.timestamp_seconds("e").alias("window_end"), "face_count")
    line = reports.window_total_lines(totals).first().line
    assert line == "count = 3; window_start = 2020-05-01 12:00:00.000000 UTC; window_end = 2020-05-01 12:00:30.000000 UTC"


BAD = [
    (10, b"\xff\xfe{}", "invalid_utf8"),
    (11, b"{bad", "invalid_json"),
    (12, b"", "invalid_json"),
    (13, b'{"a": 1} x', "invalid_json"),
    (14, b"[1, 2]", "invalid_json"),
    (15, json.dumps({"face_detection_confidence": 0.9, "joy_likelihood": 1, "surprise_likelihood": 1,
                     "anger_likelihood": 1, "sorrow_likelihood": 1, "file_path": "p"}).encode(), "missing_field"),
    (16, json.dumps({"face_detection_confidence": 0.9, "joy_likelihood": None, "surprise_likelihood": 1,
                     "anger_likelihood": 1, "sorrow_likelihood": 1, "file_path": "p", "upload_ts": 1.5}).encode(),
     "missing_field"),
    (17, b'{"face_detection_confidence": 0.9, "joy_likelihood": 3.0, "surprise_likelihood": 1, '
         b'"anger_likelihood": 1, "sorrow_likelihood": 1, "file_path": "p", "upload_ts": 1.5}', "bad_type"),
    (18, b'{"face_detection_confidence": "0.9", "joy_likelihood": 3, "surprise_likelihood": 1, '
         b'"anger_likelihood": 1, "sorrow_likelihood": 1, "file_path": "p", "upload_ts": 1.5}', "bad_type"),
    (19, b'{"face_detection_confidence": 0.9, "joy_likelihood": 6, "surprise_likelihood": 1, '
         b'"anger_likelihood": 1, "sorrow_likelihood": 1, "file_path": "p", "upload_ts": 1.5}', "bad_type"),
    (20, b'{"face_detection_confidence": 0.9, "joy_likelihood": 1, "surprise_likelihood": 1, '
         b'"anger_likelihood": 1, "sorrow_likelihood": 1, "file_path": 5, "upload_ts": 1.5}', "bad_type"),
]


def test_reject_reasons_and_partition_of_messages(spark):
    now = dt.datetime(2020, 5, 1, tzinfo=dt.timezone.utc)
    good = (21, now, "storage", "k", b' {"face_detection_confidence": 1, "joy_likelihood": 0, "surprise_likelihood": 5, '
            b'"anger_likelihood": 1, "sorrow_likelihood": 1, "file_path": "gs://b/zo\\u00eb.jpg", "upload_ts": 7, "x": []} ')
    rows = [(mid, now, None, "k", value) for mid, value, _ in BAD] + [good, good]
    df = spark.createDataFrame(rows, RAW_MESSAGE)
    rejects = {r.message_id: r.reason for r in messages.reject_messages(df).collect()}
    assert rejects == {mid: reason for mid, _, reason in BAD}
    decoded = messages.decode_messages(df).collect()
    assert len(decoded) == 1
    d = decoded[0]
    assert (d.message_id, d.face_detection_confidence, d.surprise_likelihood, d.file_path, d.upload_ts) == (
        21, 1.0, 5, "gs://b/zoë.jpg", 7.0)


def test_encoded_messages_round_trip(spark):
    images = spark.createDataFrame(
        [("gs://b/é x.jpg", 2, 1.5, [(0.5, 1, 2, 3, None), (0.70001, 5, 0, 0, 0)]), ("gs://b/none.jpg", 0, 2.5, [])],
        "file_path string, faces_number long, upload_ts double, faces_info array<struct<face_detection_confidence:double,"
        "joy_likelihood:long,surprise_likelihood:long,anger_likelihood:long,sorrow_likelihood:long>>",
    )
    encoded = messages.encode_face_messages(images).collect()
    assert [r.source for r in encoded] == ["storage", "storage"]
    parsed = sorted((json.loads(bytes(r.value).decode()) for r in encoded), key=lambda d: d["face_detection_confidence"])
    assert parsed[0]["file_path"] == "gs://b/é x.jpg" and parsed[0]["upload_ts"] == 1.5
    assert parsed[0].get("sorrow_likelihood") is None and parsed[1]["face_detection_confidence"] == 0.70001


def test_words_are_ascii_letter_runs(spark):
    lines = spark.createDataFrame([("Don't café 'tis a1b The the",), ("",), ("   ",), (None,), ("' x",)], "value string")
    got = {r.word: r["count"] for r in text.count_words(lines).collect()}
    assert got == {"Don't": 1, "caf": 1, "'tis": 1, "a": 1, "b": 1, "The": 1, "the": 1, "'": 1, "x": 1}
    assert text.word_count_lines(text.count_words(lines)).where("line = 'The: 1'").count() == 1


def test_column_and_pair_profiles(spark):
    values = [34, 1, 23, 4, 3, 3, 12, 4, 3, 1]
    ys = [7, 6, 5, 4, 5, 6, 7, 8, 9, 10]
    df = spark.createDataFrame([(v, i + 1, y, 5) for i, (v, y) in enumerate(zip(values, ys))], "v long, x long, y long, c long")
    p = {r.column: r for r in stats.column_profile(df, ["v", "c"]).collect()}
    assert p["v"]["count"] == 10 and p["v"].mean == pytest.approx(8.8) and p["v"].median == 3.5
    assert p["v"].stddev == pytest.approx(10.562197, abs=1e-6) and p["v"].kurtosis == pytest.approx(3.663124, abs=1e-6)
    assert p["c"].kurtosis is None and p["c"].stddev == 0
    q = stats.pair_profile(df, "x", "y").first()
    assert (q.mean_x, q.mean_y) == (pytest.approx(5.5), pytest.approx(6.7))
    assert q.stddev_x == pytest.approx(2.872281, abs=1e-6) and q.stddev_y == pytest.approx(1.791647, abs=1e-6)
    assert q.covariance == pytest.approx(3.65) and q.correlation == pytest.approx(0.709273, abs=1e-6)
    assert stats.pair_profile(df, "x", "c").first().correlation is None
    assert [r.v for r in stats.sorted_values(df, "v").collect()] == sorted(values)


def test_empty_group_profile_has_only_a_count(spark):
    df = spark.createDataFrame([("a", None), ("a", None)], "g string, v double")
    r = stats.column_profile(df, ["v"], group_by=["g"]).first()
    assert r["count"] == 0 and r.mean is None and r.median is None and r.kurtosis is None


def test_cogroup_keeps_exact_keys_and_empty_lists(spark):
    emails = spark.createDataFrame(
        [("amy", "amy@example.com"), ("carl", "carl@example.com"), ("carl", "carl@email.com"),
         ("julia", "julia@example.com"), ("Amy ", "x@y"), (None, "n@n"), ("amy", None)], "name string, email string")
    phones = spark.createDataFrame(
        [("amy", "111-222-3333"), ("amy", "333-444-5555"), ("carl", "444-555-6666"), ("james", "222-333-4444"),
         (None, "000")], "name string, phone string")
    out = cogroup.cogroup({"emails": (emails, "name", "email"), "phones": (phones, "name", "phone")}, key="name")
    got = {r.name: (r.emails, r.phones) for r in out.collect()}
    assert got == {
        "amy": (["amy@example.com"], ["111-222-3333", "333-444-5555"]),
        "carl": (["carl@email.com", "carl@example.com"], ["444-555-6666"]),
        "james": ([], ["222-333-4444"]),
        "julia": (["julia@example.com"], []),
        "Amy ": (["x@y"], []),
        None: (["n@n"], ["000"]),
    }


def test_exact_median_matches_brute_force_with_a_hot_group(spark):
    import random
    import statistics

    rng = random.Random(7)
    rows = [("hot", float(rng.randint(0, 500))) for _ in range(5001)]
    rows += [("even", float(v)) for v in (4, 1, 3, 2)] + [("one", 9.5), ("nulls", None), (None, 2.0), (None, 4.0)]
    rows += [("hot", None)] * 3
    df = spark.createDataFrame(rows, "g string, v double").repartition(13)
    got = {r.g: r.median for r in stats.exact_median(df, "v", ["g"]).collect()}
    groups = {}
    for g, v in rows:
        if v is not None:
            groups.setdefault(g, []).append(v)
    assert got == {g: statistics.median(vs) for g, vs in groups.items()}


def test_loading_the_lookup_twice_keeps_six_rows(spark, scratch_dir):
    import os

    from facetally.plans import outputs

    out = os.path.join(scratch_dir, "names")
    outputs.load_likelihood_names(spark, out)
    outputs.load_likelihood_names(spark, out)
    rows = sorted(tuple(r) for r in spark.read.parquet(out).collect())
    assert rows == [(0, "UNKNOWN"), (1, "VERY_UNLIKELY"), (2, "UNLIKELY"), (3, "POSSIBLE"), (4, "LIKELY"), (5, "VERY_LIKELY")]


def test_kafka_records_round_trip_to_topic_rows(spark):
    from facetally.sinks.kafka import to_kafka_records
    from facetally.sources.kafka import from_kafka_records

    # Made-up messages shaped as the ingest publishes them.
    messages = spark.createDataFrame(
        [(b'{"face_detection_confidence": 0.9}', "storage", 17, "bucket-a"), (b"{}", "manual-replay", 18, None)],
        "value binary, source string, message_id long, bucket string",
    )
    records = to_kafka_records(messages, key_col="bucket").select(
        F.encode(F.col("key"), "UTF-8").alias("key"), "value", "headers",
        F.lit(dt.datetime(2026, 3, 2, 8, 0, tzinfo=dt.timezone.utc)).alias("timestamp"),
        F.lit("faces").alias("topic"), F.lit(0).alias("partition"), F.lit(5).cast("long").alias("offset"),
    )
    rows = sorted(from_kafka_records(records).collect(), key=lambda r: r.message_id)
    assert [(r.message_id, r.source, r.ordering_key, bytes(r.value)) for r in rows] == [
        (17, "storage", "bucket-a", b'{"face_detection_confidence": 0.9}'),
        (18, "manual-replay", "", b"{}"),
    ]
    assert rows[0].publish_time.replace(tzinfo=dt.timezone.utc) == dt.datetime(2026, 3, 2, 8, 0, tzinfo=dt.timezone.utc)


def test_absurd_upload_time_does_not_stop_the_window_job(spark):
    # A made-up, well-formed message whose upload time is far outside the timestamp range.
    bad = _msg(99, 0.9, 5, 0, 0, 0, "gs://b/far.jpg", 1.0)
    body = json.loads(bad[4])
    body["upload_ts"] = 1e30
    df = spark.createDataFrame(FACES + [(99, bad[1], "storage", "bucket", json.dumps(body).encode())], RAW_MESSAGE)
    rows = emotions.with_window(emotions.face_emotions(emotions.confident_faces(messages.decode_messages(df))))
    windows = emotions.emotion_windows(rows).collect()
    assert sum(r["count"] for r in windows if r.window_start is not None) == 6
    assert [r["count"] for r in windows if r.window_start is None] == [1]


def test_trailing_brackets_make_a_message_invalid(spark):
    good = FACES[0][4].decode()
    texts = [good, good + "]", good + "] x", good + ",", "[" + good + "]", good + "][" + good]
    rows = [(i, *FACES[0][1:4], text.encode()) for i, text in enumerate(texts)]
    found = messages.with_decoded(spark.createDataFrame(rows, RAW_MESSAGE)).collect()
    assert {r.message_id: r.reason for r in found} == {0: None, **dict.fromkeys(range(1, 6), "invalid_json")}


def test_rounding_to_four_places_is_that_of_the_stored_double(spark):
    import random

    from facetally.operators.ingest import round_to_4_places

    random.seed(4)
    values = [0.69995, 0.00005, 0.5, 1.0, 0.0] + [random.randrange(20001) / 20000 for _ in range(3000)]
    values += [random.random() for _ in range(3000)]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    for r in df.select("x", round_to_4_places(F.col("x")).alias("r")).collect():
        assert r.r == round(r.x, 4), r.x


def test_median_does_not_depend_on_exchange_reuse(spark):
    import statistics

    rows = spark.range(200_001).select(
        F.when(F.col("id") % 10 < 9, "hot").otherwise("cold").alias("k"), (F.abs(F.xxhash64("id")) / 2.0**63).alias("x")
    )
    values = {k: [r.x for r in rows.where(F.col("k") == k).collect()] for k in ("hot", "cold")}
    expected = {k: statistics.median(v) for k, v in values.items()}
    for reuse in ("true", "false"):
        spark.conf.set("spark.sql.exchange.reuse", reuse)
        try:
            found = {r.k: r["median"] for r in stats.exact_median(rows, "x", ["k"]).collect()}
        finally:
            spark.conf.unset("spark.sql.exchange.reuse")
        assert found == expected


def test_other_keys_are_ignored_even_if_repeated(spark):
    good = json.dumps({"face_detection_confidence": 0.9, "joy_likelihood": 5, "surprise_likelihood": 0, "anger_likelihood": 0,
                       "sorrow_likelihood": 0, "file_path": 'gs://b/a".jpg', "upload_ts": 5.5})[:-1]
    tails = {1: ', "x": 1, "x": 2}', 2: ', "x": {"y": 1, "y": [2]}}', 3: ', "x": 1, "x": 2} {}', 4: ', "x": 1, "x": }',
             5: ', "x": 1, "x": 2, "joy_likelihood": 3.0}', 6: ', "x": 1, "x": 2, "upload_ts": null}', 7: "}"}
    at = dt.datetime(2020, 5, 1, tzinfo=dt.timezone.utc)
    rows = [(i, at, None, "", (good + tail).encode()) for i, tail in tails.items()]
    rows.append((8, at, None, "", b'[{"x": 1, "x": 2}]'))
    raw = spark.createDataFrame(rows, RAW_MESSAGE)
    valid = {r["message_id"]: r for r in messages.decode_messages(raw).collect()}
    assert set(valid) == {1, 2, 7} and {(r["joy_likelihood"], r["file_path"]) for r in valid.values()} == {(5, 'gs://b/a".jpg')}
    reasons = {r["message_id"]: r["reason"] for r in messages.reject_messages(raw).collect()}
    assert reasons == {3: "invalid_json", 4: "invalid_json", 5: "bad_type", 6: "missing_field", 8: "invalid_json"}


def test_values_that_cannot_be_rounded_stay_as_they_are(spark):
    values = [float("inf"), float("-inf"), 1e20, -3e12, 1e308, None, 0.12345, 123456.78904]
    found = [r[0] for r in spark.createDataFrame([(v,) for v in values], "x double").select(
        ingest.round_to_4_places(F.col("x"))).collect()]
    assert found == [*values[:6], 0.1235, 123456.789]
    assert spark.range(1).select(F.isnan(ingest.round_to_4_places(F.lit(float("nan"))))).head()[0]


def test_upload_time_is_the_files_or_the_jobs(spark):
    written = dt.datetime(2020, 5, 1, 12, 0, 0, 250000, dt.timezone.utc)
    files = spark.createDataFrame([("gs://b/a", written), ("gs://b/b", written)], "file_path string, modification_time timestamp")
    assert {r["upload_ts"] for r in detect.uploads_from_files(files).collect()} == {written.timestamp()}
    before = dt.datetime.now().timestamp()
    stamps = {r["upload_ts"] for r in detect.uploads_from_files(files, stamp_now=True).collect()}
    assert len(stamps) == 1 and before - 1 <= stamps.pop() <= dt.datetime.now().timestamp() + 1


def test_a_detector_that_answers_for_fewer_images_fails_those_images_only(spark):
    def factory():
        # A made-up detector that says nothing about one image.
        return lambda paths, contents: [[] for path in paths if path != "b"]

    images = spark.createDataFrame([("a", 1.0), ("b", 1.0), ("c", 1.0)], "file_path string, upload_ts double").coalesce(1)
    found = {r["file_path"]: r["error"] for r in detect.detect_faces(images, factory).collect()}
    assert found == {"a": None, "b": "ValueError: 0 results for 1 images", "c": None}
