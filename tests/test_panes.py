"""The pane rule of the emotion-window trigger, against a timeline worked out by hand.
The rows are made up for the test."""

import datetime as dt

from facetally.operators.pane_rule import PaneState
from facetally.operators.panes_job import emotion_window_panes

# (clock in seconds, rows arriving) for window [3000, 3030), one emotion, lateness 60.
TIMELINE = [(3000, 5), (3001, 2), (3025, 1), (3035, 1), (3040, 1), (3060, 1), (3095, 1)]
# Panes: EARLY 5 at 3000, EARLY 2 at 3011 (timer), ON_TIME 1 at 3030, LATE 2 at 3055, FINAL 1 at 3090.
EXPECTED = [("EARLY", 5), ("EARLY", 2), ("ON_TIME", 1), ("LATE", 2), ("FINAL", 1)]


def test_rule_follows_the_timeline():
    state, fired, dropped = PaneState(end=3030, lateness=60), [], 0
    for clock, n in TIMELINE:
        for _ in range(n):
            dropped += not state.add(clock, {"c": clock}, fired)
    state.advance(float("inf"), fired)
    assert [(t, len(rows)) for _, t, rows in fired] == EXPECTED
    assert [i for i, _, _ in fired] == list(range(5)) and dropped == 1


def test_batch_panes_hold_every_accepted_row_once(spark):
    rows = []
    n = 0
    for clock, k in TIMELINE:
        for _ in range(k):
            n += 1
            rows.append((dt.datetime.fromtimestamp(3000, dt.timezone.utc), dt.datetime.fromtimestamp(3030, dt.timezone.utc),
                         dt.datetime.fromtimestamp(clock, dt.timezone.utc), 0.5 + n / 100, "joy", 4, f"gs://b/{n}", 3000 + n % 30, n))
    df = spark.createDataFrame(rows, "window_start timestamp, window_end timestamp, publish_time timestamp, "
                                     "face_detection_confidence double, emotion string, likelihood long, "
                                     "file_path string, ts_seconds long, message_id long")
    panes = sorted(emotion_window_panes(df).collect(), key=lambda r: r.pane_index)
    assert [(r.pane_timing, r["count"]) for r in panes] == EXPECTED
    paths = [f.file_path for r in panes for f in r.faces]
    assert len(paths) == len(set(paths)) == 11


def test_panes_sum_to_final_windows_on_the_topic(spark):
    from pyspark.sql import functions as F

    from facetally.plans import topic
    from tests.conftest import assert_same_rows, data_dir, spark_rows

    folder = data_dir("sf0.001")
    panes = topic.emotion_window_panes(spark, folder)
    merged = panes.groupBy("window_start", "window_end", "emotion").agg(F.sum("count").alias("count"))
    final = topic.final_emotion_windows(spark, folder).select("window_start", "window_end", "emotion", "count")
    assert_same_rows(spark_rows(merged), spark_rows(final))
    assert panes.where(F.col("count") != F.size("faces")).count() == 0
