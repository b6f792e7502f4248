"""Confident faces, their likely emotions, and event-time emotion windows.

A face is confident when its detection confidence reaches a threshold (0.7, inclusive). A
confident face gives one row per emotion whose likelihood is at least POSSIBLE (3), so zero
to four rows; no dominant emotion is chosen. Rows are placed in tumbling windows of 30 s,
aligned to the epoch, by ``ts_seconds``, the upload time truncated to whole seconds.

A row is late when its message was published at or after the window end plus the allowed
lateness (60 s). Because the rule depends only on the row, the batch and streaming jobs
accept exactly the same rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from facetally.functions.timefmt import MAX_EPOCH_SECONDS
from facetally.schemas import EMOTIONS

CONFIDENCE_THRESHOLD = 0.7
LIKELIHOOD_THRESHOLD = 3
WINDOW_SECONDS = 30
ALLOWED_LATENESS_SECONDS = 60

FACE_STRUCT_FIELDS = ("face_detection_confidence", "emotion", "likelihood", "file_path", "ts_seconds")


def confident_faces(faces: DataFrame, threshold: float = CONFIDENCE_THRESHOLD) -> DataFrame:
    """Faces whose ``face_detection_confidence >= threshold``, compared as doubles."""
    return faces.where(F.col("face_detection_confidence") >= F.lit(float(threshold)))


def ts_seconds(upload_ts="upload_ts") -> Column:
    """Upload time truncated toward zero to whole epoch seconds.

    A time too far from the epoch to be a timestamp gives null instead of failing the job,
    so one absurd but well-formed message cannot stop a stream.
    """
    col = F.col(upload_ts) if isinstance(upload_ts, str) else upload_ts
    return F.when(F.abs(col) < F.lit(float(MAX_EPOCH_SECONDS)), col.cast("long"))


def face_emotions(
    faces: DataFrame,
    likelihood_threshold: int = LIKELIHOOD_THRESHOLD,
    emotions=EMOTIONS,
    keep=("message_id", "publish_time"),
) -> DataFrame:
    """Unpivot each face into one row per emotion whose likelihood reaches the threshold.

    Output: the ``keep`` columns present in ``faces``, then ``emotion``, ``likelihood``,
    ``face_detection_confidence``, ``file_path``, ``ts_seconds`` and ``event_time``.
    The unpivot is a generator inside the scan's stage; it adds no shuffle.
    """
    kept = [c for c in keep if c in faces.columns]
    # Faces without a likely emotion give no row; said of the face, this filter can move down.
    faces = faces.where(F.greatest(*[F.col(f"{e}_likelihood") for e in emotions]) >= F.lit(int(likelihood_threshold)))
    pairs = F.array(
        *[
            F.struct(F.lit(e).alias("emotion"), F.col(f"{e}_likelihood").alias("likelihood"))
            for e in emotions
        ]
    )
    # An existing event_time column is carried as is, so a stream's watermark on it survives.
    carried = ["event_time"] if "event_time" in faces.columns else []
    rows = faces.select(
        *kept,
        *carried,
        "face_detection_confidence",
        "file_path",
        ts_seconds("upload_ts").alias("ts_seconds"),
        F.inline(pairs),
    ).where(F.col("likelihood") >= F.lit(int(likelihood_threshold)))
    event_time = "event_time" if carried else F.timestamp_seconds("ts_seconds").alias("event_time")
    return rows.select(
        *kept[:1],
        "emotion",
        "likelihood",
        "face_detection_confidence",
        "file_path",
        "ts_seconds",
        event_time,
        *kept[1:],
    )


def window_start_seconds(seconds, window_seconds: int = WINDOW_SECONDS, offset_seconds: int = 0) -> Column:
    """Start of the tumbling window holding ``seconds``: offset plus a multiple of the size."""
    col = F.col(seconds) if isinstance(seconds, str) else seconds
    return col - F.pmod(col - F.lit(offset_seconds), F.lit(window_seconds))


def with_window(
    rows: DataFrame,
    window_seconds: int = WINDOW_SECONDS,
    offset_seconds: int = 0,
    seconds_col: str = "ts_seconds",
) -> DataFrame:
    """Add ``window_start`` and ``window_end`` (``[start, start + size)``) as timestamps."""
    start = window_start_seconds(seconds_col, window_seconds, offset_seconds)
    return rows.withColumn("window_start", F.timestamp_seconds(start)).withColumn(
        "window_end", F.timestamp_seconds(start + F.lit(window_seconds))
    )


def lateness_deadline(lateness_seconds: int = ALLOWED_LATENESS_SECONDS) -> Column:
    """The instant from which a row of the window is late: window end plus the lateness."""
    return F.col("window_end") + F.make_dt_interval(secs=F.lit(lateness_seconds))


def is_late(lateness_seconds: int = ALLOWED_LATENESS_SECONDS, time_col: str = "publish_time") -> Column:
    """True when the row's message was published at or after its window's deadline."""
    return F.col(time_col) >= lateness_deadline(lateness_seconds)


def accepted_rows(windowed: DataFrame, lateness_seconds: int = ALLOWED_LATENESS_SECONDS) -> DataFrame:
    """Windowed rows that the allowed lateness keeps."""
    return windowed.where(~is_late(lateness_seconds))


def late_rows(windowed: DataFrame, lateness_seconds: int = ALLOWED_LATENESS_SECONDS) -> DataFrame:
    """Side output: windowed rows that the allowed lateness drops, with ``seconds_late``."""
    late = windowed.where(is_late(lateness_seconds))
    seconds_late = (
        F.unix_micros("publish_time") - F.unix_micros(lateness_deadline(lateness_seconds))
    ) / F.lit(1_000_000.0)
    return late.select(
        "message_id",
        "emotion",
        "window_start",
        "window_end",
        "ts_seconds",
        "publish_time",
        seconds_late.alias("seconds_late"),
    )


def emotion_face_struct() -> Column:
    """One collected face: (face_detection_confidence, emotion, likelihood, file_path, ts_seconds)."""
    return F.struct(*[F.col(c) for c in FACE_STRUCT_FIELDS])


def emotion_windows(windowed: DataFrame) -> DataFrame:
    """One row per window and emotion: ``count`` and the sorted list of its faces.

    ``sort_array`` orders the structs by confidence, then emotion (constant in a group),
    likelihood, file path in code-point order and ``ts_seconds``, so the list does not depend
    on arrival order. The list of a hot window grows with its rows; use
    :func:`emotion_window_counts` when only the numbers are needed.
    """
    return windowed.groupBy("window_start", "window_end", "emotion").agg(
        F.count(F.lit(1)).alias("count"),
        F.sort_array(F.collect_list(emotion_face_struct())).alias("faces"),
    )


def emotion_window_counts(windowed: DataFrame) -> DataFrame:
    """Counts only: one row per window and emotion, fully combined map-side before the shuffle."""
    return windowed.groupBy("window_start", "window_end", "emotion").agg(
        F.count(F.lit(1)).alias("count")
    )


def window_totals(windowed_faces: DataFrame) -> DataFrame:
    """Faces per window, each face once whatever its emotions; empty windows give no row."""
    return windowed_faces.groupBy("window_start", "window_end").agg(
        F.count(F.lit(1)).alias("face_count")
    )


def approx_confidence_quantiles(
    rows: DataFrame, quantiles=(0.5, 0.9), accuracy: int = 10_000, group_col: str = "emotion"
) -> DataFrame:
    """Approximate quantiles of confidence per group, with the exact row count.

    ``percentile_approx`` keeps a fixed-size sketch per group and merges sketches across
    partitions, so a group too large to sort costs no more memory than a small one. With
    ``accuracy`` 10,000 the rank error is at most n / 10,000.
    """
    qs = F.percentile_approx("face_detection_confidence", list(quantiles), accuracy)
    agg = rows.groupBy(group_col).agg(F.count(F.lit(1)).alias("n"), qs.alias("_q"))
    names = [f"p{int(round(q * 100))}" for q in quantiles]
    return agg.select(group_col, "n", *[F.col("_q")[i].alias(n) for i, n in enumerate(names)])


def lateness_curve(windowed: DataFrame) -> DataFrame:
    """What each allowed lateness, in whole seconds, would keep and drop.

    A row needs the least lateness that keeps it. Rows are first counted by window, emotion and that
    need, so only counts are sorted.
    """
    after_end = F.unix_micros("publish_time") - F.unix_micros("window_end")
    needed = F.when(after_end < 0, 0).otherwise(F.floor(after_end / F.lit(1_000_000)) + 1).cast("long")
    counts = windowed.groupBy("window_start", "emotion", needed.alias("needed")).agg(F.count("*").alias("rows"))
    last = F.max("needed").over(Window.partitionBy("window_start", "emotion"))
    steps = counts.withColumn("last", last).groupBy("needed").agg(
        F.sum("rows").alias("rows"), F.count_if(F.col("needed") == F.col("last")).alias("windows")
    )
    longer = Window.orderBy(F.col("needed").desc()).rowsBetween(Window.unboundedPreceding, -1)
    upto = Window.orderBy("needed").rowsBetween(Window.unboundedPreceding, 0)
    return steps.select(
        F.col("needed").alias("allowed_lateness"),
        F.sum("rows").over(upto).alias("accepted"),
        F.coalesce(F.sum("rows").over(longer), F.lit(0)).alias("dropped"),
        F.coalesce(F.sum("windows").over(longer), F.lit(0)).alias("incomplete_windows"),
    )


def bucket_trend(windowed: DataFrame, windows: int = 10, window_seconds: int = WINDOW_SECONDS) -> DataFrame:
    """Faces per bucket, window and emotion, with their mean number in the ``windows`` before it.

    Windows without rows count as 0. A path that is not of the form ``gs://bucket/name`` has no bucket.
    """
    bucket = F.when(F.col("file_path").rlike("^gs://[^/]*/"), F.regexp_extract("file_path", "^gs://([^/]*)/", 1))
    keys = [bucket.alias("bucket"), "window_start", "window_end", "emotion"]
    counts = windowed.groupBy(*keys).agg(F.count("*").alias("count"))
    before = Window.partitionBy("bucket", "emotion").orderBy(F.unix_seconds("window_start"))
    before = before.rangeBetween(-windows * window_seconds, -window_seconds)
    previous = F.coalesce(F.sum("count").over(before), F.lit(0)) / F.lit(float(windows))
    return counts.withColumn("previous_mean", previous)
