"""Emotion-window panes while the stream runs: early results within seconds.

Each window and emotion keeps the faces that no pane has held yet, in the stream's state. A pane
fires by the arrival clock, on rows or on a timer:

* before the window's end, once five faces wait or 10 s after the first of them came,
* at the window's end, with whatever waits,
* after it, once two faces wait and 20 s have passed since the first of them came,
* once the allowed lateness is over, with whatever waits or still comes.

Faces that come in one micro-batch come together, so a busy window fires once a batch. Whether a
face is too late depends on its own publish time alone, as in all other jobs, and each accepted
face is in one pane: the panes of a window add up to its final row, whatever the order of arrival.

The ids of all messages taken stay in the state, so a redelivery counts once however late it comes.
Panes of batch ``n`` lie in the folder ``batch_id=n``, so a batch replayed after a failure replaces
its earlier attempt.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle, StreamingQueryListener

from facetally.operators import emotions as E
from facetally.operators.messages import with_decoded
from facetally.operators.pane_rule import EARLY_COUNT, EARLY_DELAY, LATE_COUNT, LATE_DELAY
from facetally.schemas import WINDOW_ROW
from facetally.sinks.writers import read_batches, write_batch

# The state processor runs inside Python workers; ship it by value so executors do not need the
# package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
EMPTY_BATCHES = "spark.sql.streaming.noDataMicroBatches.enabled"
ROCKS_DB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
FACE = "face_detection_confidence double, emotion string, likelihood long, file_path string, ts_seconds long"
PANE = (
    "window_start timestamp, window_end timestamp, emotion string, pane_index long, pane_timing string, "
    f"count long, faces array<struct<{FACE.replace(' ', ':').replace(',:', ',')}>>"
)
FACE_FIELDS = E.FACE_STRUCT_FIELDS


def firing(now: int, first: int, waiting: int, end: int, lateness: int) -> str | None:
    """Which pane is due at ``now``, if any. Times are in milliseconds; ``first`` is when the
    first of the ``waiting`` faces came."""
    if now >= end + lateness:
        return "FINAL"
    if now < end:
        return "EARLY" if waiting >= EARLY_COUNT or now >= first + 1000 * EARLY_DELAY else None
    if first < end:
        return "ON_TIME"
    return "LATE" if waiting >= LATE_COUNT and now >= first + 1000 * LATE_DELAY else None


def next_check(now: int, first: int, waiting: int, end: int, lateness: int) -> int:
    """When the faces waiting at ``now`` may be due without further ones."""
    if now < end:
        return min(first + 1000 * EARLY_DELAY, end)
    if waiting >= LATE_COUNT:
        return min(first + 1000 * LATE_DELAY, end + lateness)
    return end + lateness


class LivePanes(StatefulProcessor):
    """Holds the faces of one window and emotion back until a pane is due."""

    def __init__(self, lateness_seconds: int) -> None:
        self.lateness = 1000 * lateness_seconds

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.waiting = handle.getListState("waiting", FACE)
        self.progress = handle.getValueState("progress", "first long, panes long")

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        now = timerValues.getCurrentProcessingTimeInMs()
        first, panes = self.progress.get() if self.progress.exists() else (None, 0)
        came = [face for part in rows for face in part[list(FACE_FIELDS)].itertuples(index=False, name=None)]
        faces = (list(self.waiting.get()) if first is not None else []) + came
        yield from self.settle(key, now, now if first is None else first, panes, faces)

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[pd.DataFrame]:
        first, panes = self.progress.get() if self.progress.exists() else (None, 0)
        if first is not None:
            yield from self.settle(key, timerValues.getCurrentProcessingTimeInMs(), first, panes, list(self.waiting.get()))

    def settle(self, key, now: int, first: int, panes: int, faces: list[tuple]) -> Iterator[pd.DataFrame]:
        """Fire the pane that is due, or keep the faces and set a timer for it."""
        start, end, emotion = key
        clock = (int(pd.Timestamp(end).timestamp() * 1000), self.lateness)
        timing = firing(now, first, len(faces), *clock)
        if timing is None:
            self.waiting.put(faces)
            self.progress.update((first, panes))
            self.handle.registerTimer(next_check(now, first, len(faces), *clock))
            return
        self.waiting.clear()
        self.progress.update((None, panes + 1))
        structs = [dict(zip(FACE_FIELDS, face, strict=True)) for face in faces]
        yield pd.DataFrame(
            {
                "window_start": [start], "window_end": [end], "emotion": [emotion], "pane_index": [panes],
                "pane_timing": [timing], "count": [len(faces)], "faces": [structs],
            }
        )


def accepted_face_emotions(messages: DataFrame, lateness_seconds: int = E.ALLOWED_LATENESS_SECONDS) -> DataFrame:
    """Windowed face-emotion rows of a message stream, counted at every stage as they pass.

    The counts come with each batch's progress report (:class:`StageCounter`); nothing is read twice.
    """

    def tap(rows: DataFrame, **counts) -> DataFrame:
        return rows.observe("stage:" + ",".join(counts), *[count.alias(name) for name, count in counts.items()])

    every = F.count(F.lit(1))
    distinct = tap(tap(messages, delivered=every).dropDuplicates(["message_id"]), messages=every)
    valid = F.col("reason").isNull()
    decoded = tap(with_decoded(distinct), rejected=F.count_if(~valid), decoded=F.count_if(valid))
    faces = tap(E.confident_faces(decoded.where(valid)), confident=every)
    rows = E.with_window(E.face_emotions(faces))
    late = F.count_if(E.is_late(lateness_seconds))
    return E.accepted_rows(tap(rows, face_emotions=every, late=late), lateness_seconds)


class StageCounter(StreamingQueryListener):
    """Adds up what the taps of a stream count, batch by batch.

    Register it with ``spark.streams.addListener``. ``report`` is called with the batch's number and
    its counts. A batch that is reported again after a restart counts once.
    """

    def __init__(self, report: Callable[[int, dict[str, int]], None] | None = None) -> None:
        self.report = report
        self.totals: dict[str, int] = {}
        self.last: dict[str, int] = {}

    def onQueryStarted(self, event) -> None:
        pass

    def onQueryIdle(self, event) -> None:
        pass

    def onQueryTerminated(self, event) -> None:
        pass

    def onQueryProgress(self, event) -> None:
        progress = event.progress
        taps = {name: row for name, row in progress.observedMetrics.items() if name.startswith("stage:")}
        query = str(progress.id)
        if not taps or progress.batchId <= self.last.get(query, -1):
            return
        self.last[query] = progress.batchId
        counts = {stage: count for row in taps.values() for stage, count in row.asDict().items()}
        for stage, count in counts.items():
            self.totals[stage] = self.totals.get(stage, 0) + count
        if self.report:
            self.report(progress.batchId, counts)


def start_live_panes(
    messages: DataFrame,
    out_dir: str,
    checkpoint: str,
    trigger: dict | None = None,
    lateness_seconds: int = E.ALLOWED_LATENESS_SECONDS,
):
    """Store panes of the topic in ``out_dir/live_panes`` as they fire.

    Timers need a trigger that keeps running, such as every few seconds. With ``availableNow`` the
    faces that wait when the input ends stay in the state until the job runs again.
    """
    spark, table = messages.sparkSession, f"{out_dir.rstrip('/')}/live_panes"
    rows = accepted_face_emotions(messages, lateness_seconds)
    panes = rows.groupBy("window_start", "window_end", "emotion").transformWithStateInPandas(
        LivePanes(lateness_seconds), PANE, outputMode="append", timeMode="ProcessingTime"
    )

    def write(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch.withColumn("faces", F.sort_array("faces")), table, batch_id)

    writer = panes.writeStream.outputMode("append").option("checkpointLocation", checkpoint).foreachBatch(write)
    trigger = trigger or {"processingTime": "5 seconds"}
    # A query keeps the settings that hold when it starts. Only RocksDB keeps timers, and timers ask for
    # batches without data for ever, so a job that is to end with its input must not run such batches.
    settings = {STATE_STORE: ROCKS_DB, EMPTY_BATCHES: str("availableNow" not in trigger).lower()}
    before = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        return writer.trigger(**trigger).start()
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)


def read_live_panes(spark: SparkSession, out_dir: str) -> DataFrame:
    """The panes stored so far."""
    return read_batches(spark, f"{out_dir.rstrip('/')}/live_panes").drop("batch_id")


def read_live_counts(spark: SparkSession, out_dir: str) -> DataFrame:
    """Faces per window and emotion in the panes stored so far."""
    names = WINDOW_ROW.fieldNames()[:3]
    return read_live_panes(spark, out_dir).groupBy(*names).agg(F.sum("count").alias("count"))
