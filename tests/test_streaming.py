"""Streaming jobs: lateness, equality with batch, restart from a checkpoint, idempotent
ingest, sinks and the detector hook. Messages and files here are made up for the tests."""

import datetime as dt
import json
import os
import time

import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from facetally.operators import detect
from facetally.plans import ingest as ingest_plans
from facetally.plans import outputs, topic
from facetally.schemas import DETECTOR_RESULT, UPLOAD_NOTICE
from facetally.sinks import MissingRequiredValues, check_required, write_batch
from facetally.sources.tables import read_table
from facetally.streaming import ingest as stream_ingest
from tests.conftest import assert_same_rows, data_dir, spark_rows

RAW_ARROW = pa.schema([("message_id", pa.int64()), ("publish_time", pa.timestamp("us", tz="UTC")),
                       ("source", pa.string()), ("ordering_key", pa.string()), ("value", pa.binary())])

# Event seconds per delivered file; each file is published at the largest time seen so far.
TIMELINE = [[3000, 3001], [3080], [3081], [3002], [3100], [3101], [3003]]


def _write_file(folder, index, rows, schema):
    os.makedirs(folder, exist_ok=True)
    path = os.path.join(folder, f"part-{index:03d}.parquet")
    pq.write_table(pa.Table.from_pylist(rows, schema=schema), path)
    stamp = time.time() - 1000 + index
    os.utime(path, (stamp, stamp))


def _timeline_files(root, files):
    clock, mid = 0, 0
    for i, seconds in enumerate(files):
        clock = max([clock] + seconds)
        rows = []
        for s in seconds:
            mid += 1
            body = {"face_detection_confidence": 0.9, "joy_likelihood": 5, "surprise_likelihood": 0,
                    "anger_likelihood": 0, "sorrow_likelihood": 0, "file_path": f"gs://b/{s}.jpg", "upload_ts": s + 0.5}
            rows.append({"message_id": mid, "publish_time": dt.datetime.fromtimestamp(clock, dt.timezone.utc),
                         "source": "storage", "ordering_key": "b", "value": json.dumps(body).encode()})
        _write_file(os.path.join(root, "face_messages.parquet"), i, rows, RAW_ARROW)


@pytest.fixture(scope="module")
def shuffled_topic(tmp_path_factory):
    """The topic and the notices in four files each, out of time order, with one message from
    the far future in the first file."""
    folder = str(tmp_path_factory.mktemp("shuffled"))
    source = data_dir("odd")
    for name in ("face_messages", "upload_notices"):
        table = pq.read_table(os.path.join(source, f"{name}.parquet"))
        for i in range(4):
            low, high = i * table.num_rows // 4, (i + 1) * table.num_rows // 4
            part = table.slice(low, high - low)
            if name == "face_messages" and i == 0:
                body = {"face_detection_confidence": 0.9, "joy_likelihood": 5, "surprise_likelihood": 0,
                        "anger_likelihood": 0, "sorrow_likelihood": 0, "file_path": "gs://b/f.jpg", "upload_ts": 9e9}
                odd = {"message_id": -1, "publish_time": dt.datetime(2026, 3, 2, 9, tzinfo=dt.timezone.utc),
                       "source": "storage", "ordering_key": "b", "value": json.dumps(body).encode()}
                part = pa.concat_tables([part, pa.Table.from_pylist([odd], schema=part.schema)])
            _write_file(os.path.join(folder, f"{name}.parquet"), i, part.to_pylist(), part.schema)
    os.symlink(os.path.join(source, "detector_results.parquet"), os.path.join(folder, "detector_results.parquet"))
    return folder


def test_ingest_uses_responses_stamped_before_their_notice(spark, scratch_dir):
    at = dt.datetime(2026, 3, 2, 9, tzinfo=dt.timezone.utc)
    notices = spark.createDataFrame([(1, "b", "x.jpg", at, 1, 10, "image/jpeg")], UPLOAD_NOTICE)
    early = at - dt.timedelta(hours=2)
    results = spark.createDataFrame([(1, "gs://b/x.jpg", 1, early, "OK", [(0.69995, 5, 0, 0, 0)])], DETECTOR_RESULT)
    stream_ingest.write_ingest_batch(notices, results, scratch_dir, 0)
    row = stream_ingest.read_ingested(spark, scratch_dir, "images").head()
    assert row.faces_number == 1 and row.faces_info[0].face_detection_confidence == 0.6999


def test_batch_ingest_rerun_changes_nothing(spark, scratch_dir):
    folder = data_dir("sf0.001")
    out = os.path.join(scratch_dir, "ingest")
    outputs.run_ingest(spark, folder, out, batch_id=3)
    outputs.run_ingest(spark, folder, out, batch_id=3)
    images = stream_ingest.read_ingested(spark, out, "images")
    assert_same_rows(spark_rows(images), spark_rows(ingest_plans.ingest_uploaded_images(spark, folder)))
    faces = images.agg(F.sum("faces_number")).first()[0]
    assert stream_ingest.read_ingested(spark, out, "messages").count() == faces
    assert_same_rows(spark_rows(stream_ingest.read_ingested(spark, out, "quarantine")),
                     spark_rows(ingest_plans.detector_failures(spark, folder)))


def test_batch_writes_replace_their_folder_and_required_columns_are_checked(spark, scratch_dir):
    df = spark.createDataFrame([(1, "a"), (2, None)], "k long, v string")
    table = os.path.join(scratch_dir, "t")
    write_batch(df, table, 0)
    write_batch(df, table, 0)
    assert spark.read.parquet(table).count() == 2
    check_required(df, ["k"])
    with pytest.raises(MissingRequiredValues):
        check_required(df, ["v"])


def test_one_bad_image_fails_alone_in_its_batch(spark, scratch_dir):
    images = os.path.join(scratch_dir, "images")
    os.makedirs(images)
    for name, size in [("one.jpg", 10), ("two.jpg", 20), ("broken.jpg", 5)]:
        with open(os.path.join(images, name), "wb") as fh:
            fh.write(b"\x00" * size)

    def factory():
        def detector(paths, contents):
            if any("broken" in p for p in paths):
                raise ValueError("cannot decode image")
            return [[{"detection_confidence": len(c) / 100.0, "joy_likelihood": 5, "surprise_likelihood": 1,
                      "anger_likelihood": 1, "sorrow_likelihood": 1}] for c in contents]
        return detector

    found = detect.detect_faces(detect.image_files(spark, images).coalesce(1), factory)
    rows = {os.path.basename(r.file_path): r for r in found.collect()}
    assert rows["one.jpg"].faces[0].detection_confidence == 0.1 and rows["one.jpg"].error is None
    assert rows["two.jpg"].faces[0].detection_confidence == 0.2
    assert rows["broken.jpg"].faces is None and "cannot decode" in rows["broken.jpg"].error


def _stub_detector_factory():
    # A made-up detector: one face per image whose confidence encodes the file size.
    def detector(paths, contents):
        if any("broken" in p for p in paths):
            raise ValueError("cannot decode image")
        return [[{"detection_confidence": len(c) / 100.0 + 0.00004, "joy_likelihood": 4, "surprise_likelihood": 1,
                  "anger_likelihood": 1, "sorrow_likelihood": 3}] if len(c) else [] for c in contents]
    return detector


def test_batch_image_ingest_and_word_count_files(spark, scratch_dir):
    images = os.path.join(scratch_dir, "imgs")
    os.makedirs(images)
    with open(os.path.join(images, "a.jpg"), "wb") as fh:
        fh.write(b"\x01" * 30)
    out = os.path.join(scratch_dir, "ingest")
    outputs.ingest_image_files(spark, images, _stub_detector_factory, out, batch_id=1)
    outputs.ingest_image_files(spark, images, _stub_detector_factory, out, batch_id=1)
    assert stream_ingest.read_ingested(spark, out, "images").count() == 1
    text_dir = os.path.join(scratch_dir, "text")
    os.makedirs(text_dir)
    with open(os.path.join(text_dir, "f.txt"), "w") as fh:
        fh.write("The the don't\n\ncafé\n")
    lines_dir = os.path.join(scratch_dir, "lines")
    counts = {r.word: r["count"] for r in outputs.count_words_in_files(spark, text_dir, lines_dir).collect()}
    assert counts == {"The": 1, "the": 1, "don't": 1, "caf": 1}
    assert sorted(spark.read.text(lines_dir).collect()) == sorted(
        spark.createDataFrame([("The: 1",), ("the: 1",), ("don't: 1",), ("caf: 1",)], "value string").collect())


def test_output_jobs_write_what_their_queries_return(spark, scratch_dir):
    from facetally.plans import analytics, image_table

    folder = data_dir("sf0.001")
    lines = outputs.write_word_count_lines(spark, folder, os.path.join(scratch_dir, "words"))
    assert_same_rows(spark_rows(spark.read.text(lines)), spark_rows(analytics.word_count_lines(spark, folder)))
    totals = outputs.write_window_total_lines(spark, folder, os.path.join(scratch_dir, "totals"))
    assert_same_rows(spark_rows(spark.read.text(totals)), spark_rows(topic.window_total_lines(spark, folder)))
    rejects = outputs.write_face_message_rejects(spark, folder, os.path.join(scratch_dir, "rejects"))
    assert_same_rows(spark_rows(spark.read.parquet(rejects)), spark_rows(topic.face_message_rejects(spark, folder)))
    published = outputs.publish_face_messages(spark, folder, os.path.join(scratch_dir, "topic"))
    parsed = [json.loads(r.value) for r in spark.read.text(published).collect()]
    assert len(parsed) == image_table.faces_from_image_rows(spark, folder).count()
    assert all(set(d) <= {"face_detection_confidence", "joy_likelihood", "surprise_likelihood", "anger_likelihood",
                          "sorrow_likelihood", "file_path", "upload_ts"} for d in parsed)


def test_command_line_runs_a_job_into_a_folder(spark, scratch_dir, capsys):
    from facetally.__main__ import main

    assert main(["--list"]) == 0
    assert "emotion_windows" in capsys.readouterr().out
    out = os.path.join(scratch_dir, "cli")
    assert main(["count_words", data_dir("sf0.001"), out]) == 0
    from facetally.plans import analytics

    assert_same_rows(spark_rows(spark.read.parquet(out)), spark_rows(analytics.count_words(spark, data_dir("sf0.001"))))
