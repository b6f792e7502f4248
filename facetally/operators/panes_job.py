"""Emotion-window panes: the trigger's early, on-time, late and final output.

Which pane a row falls in depends on the publish times in its window and emotion alone. So
only times and message ids are replayed, sorted by them, through
:class:`facetally.operators.pane_rule.PaneState`; Spark then gathers each pane's faces. A task
streams through its sorted rows and keeps the current group's pending ids, at most a few, so a
window that holds a large share of all rows takes little memory and little time a row.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from facetally.operators.emotions import ALLOWED_LATENESS_SECONDS, emotion_face_struct
from facetally.operators.pane_rule import PaneState

# Functions of this module run inside Python workers; ship them by value so executors do not
# need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

MICROS = 1_000_000
PLACES = "_id long, _emotion string, pane_index long, pane_timing string"


def pane_places(windowed: DataFrame, lateness_seconds: int) -> DataFrame:
    """The pane of every message and emotion, in order of publish time and message id."""
    times = windowed.select(
        F.unix_micros("window_end").alias("end"), "emotion", F.unix_micros("publish_time").alias("time"), "message_id"
    )
    ordered = times.repartition("end", "emotion").sortWithinPartitions("end", "emotion", "time", "message_id")

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        key, state, fired, places = None, None, [], []

        def collect(emotion: str) -> None:
            places.extend((i, emotion, index, timing) for index, timing, ids in fired for i in ids)
            fired.clear()

        for batch in batches:
            for end, emotion, time, message in batch.itertuples(index=False, name=None):
                if (end, emotion) != key:
                    if state is not None:
                        state.advance(float("inf"), fired)
                        collect(key[1])
                    key = (end, emotion)
                    state = PaneState(end=end, lateness=lateness_seconds * MICROS, second=MICROS)
                state.add(time, message, fired)
                collect(emotion)
            yield pd.DataFrame(places, columns=["_id", "_emotion", "pane_index", "pane_timing"])
            places.clear()
        if state is not None:
            state.advance(float("inf"), fired)
            collect(key[1])
            yield pd.DataFrame(places, columns=["_id", "_emotion", "pane_index", "pane_timing"])

    return ordered.mapInPandas(run, PLACES)


def emotion_window_panes(windowed: DataFrame, lateness_seconds: int = ALLOWED_LATENESS_SECONDS) -> DataFrame:
    """Panes of windowed face-emotion rows that carry ``message_id`` and ``publish_time``."""
    places = pane_places(windowed, lateness_seconds)
    rows = windowed.join(places, (F.col("message_id") == F.col("_id")) & (F.col("emotion") == F.col("_emotion")))
    return rows.groupBy("window_start", "window_end", "emotion", "pane_index", "pane_timing").agg(
        F.count("*").alias("count"), F.sort_array(F.collect_list(emotion_face_struct())).alias("faces")
    )
