"""Results while a stream runs: live panes, stage counts, runs of additions and old redeliveries.

All messages here are made up for the tests."""

import datetime as dt
import time

import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T
from facetally.sinks import hours
from facetally.streaming import live

SECOND = 1000


@pytest.mark.parametrize("now, first, waiting, expected", [
    (10, 8, 4, None), (10, 8, 5, "EARLY"), (18, 8, 1, "EARLY"), (17, 8, 1, None),
    (30, 28, 1, "ON_TIME"), (31, 30, 9, None), (50, 30, 1, None), (50, 30, 2, "LATE"), (90, 89, 1, "FINAL"), (500, 500, 1, "FINAL"),
])
def test_a_pane_fires_by_count_by_time_and_at_the_windows_ends(now, first, waiting, expected):
    clock = (30 * SECOND, 60 * SECOND)
    assert live.firing(now * SECOND, first * SECOND, waiting, *clock) == expected
    if expected is None:
        due = live.next_check(now * SECOND, first * SECOND, waiting, *clock)
        assert due > now * SECOND and live.firing(due, first * SECOND, waiting, *clock)


def _counts(df):
    return {(r["window_start"], r["emotion"]): r["count"] for r in df.collect()}


def test_a_report_on_some_hours_opens_their_files_only(spark, scratch_dir):
    rows = spark.range(1000).select("id", (F.col("id") * 60.0).alias("at"))
    table = hours.write_by_hour(rows, f"{scratch_dir}/t", F.col("at"))
    assert hours.newest_hour(spark, table) == 16
    found = hours.read_hours(spark, table, 3, 4)
    assert sorted(r["id"] for r in found.collect()) == [*range(180, 300)]
    # Each hour has a file or more, and the scan reads those of two.
    assert "PartitionFilters: [isnotnull(hour" in found._jdf.queryExecution().executedPlan().toString()


class Longest:
    """A combiner whose state is text, to show that any will do."""

    def partial(self, values):
        return max(values["text"], key=lambda t: (len(t), t))

    def merge(self, a, b):
        return max(a, b, key=lambda t: (len(t), t))

    def result(self, state):
        return (state,)
