"""The stored window table: discarding panes, merged totals and consistency checks.

The stream job writes one row per pane fired, and a pane holds only the rows that arrived
since the previous one, so a window and emotion can have several rows. A retried write
repeats a whole row; rows equal in every column are therefore one pane.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from facetally.operators.emotions import CONFIDENCE_THRESHOLD, LIKELIHOOD_THRESHOLD, WINDOW_SECONDS


def sort_faces(faces: Column) -> Column:
    """Faces ordered by confidence, likelihood, file path (code points) and time, nulls first.

    The face struct holds ``emotion`` second, so the array is sorted on an explicit key
    (emotion last, as a tie-break) rather than on the struct itself.
    """
    keyed = F.transform(
        faces,
        lambda f: F.struct(
            f["face_detection_confidence"].alias("c"), f["likelihood"].alias("l"), f["file_path"].alias("p"),
            f["ts_seconds"].alias("t"), f["emotion"].alias("e"), f.alias("face"),
        ),
    )
    return F.transform(F.sort_array(keyed), lambda k: k["face"])


def distinct_panes(panes: DataFrame) -> DataFrame:
    return panes.dropDuplicates()


def pane_totals(panes: DataFrame) -> DataFrame:
    """One total per window and emotion over its distinct panes: pane count, summed count
    and all faces sorted (nulls first).

    Retried writes are removed inside the grouping: the distinct (count, faces) pairs of a
    window are gathered with ``collect_set``, which already drops copies map-side, so the
    table is shuffled once, by window and emotion.
    """
    merged = panes.groupBy("window_start", "window_end", "emotion").agg(
        F.collect_set(F.struct("count", "faces")).alias("_panes")
    )
    return merged.select(
        "window_start",
        "window_end",
        "emotion",
        F.size("_panes").cast("long").alias("panes"),
        F.aggregate("_panes", F.lit(0).cast("long"), lambda acc, x: acc + x["count"]).alias("count"),
        sort_faces(F.flatten(F.transform("_panes", lambda x: x["faces"]))).alias("faces"),
    )


def pane_consistency(
    panes: DataFrame,
    window_seconds: int = WINDOW_SECONDS,
    confidence_threshold: float = CONFIDENCE_THRESHOLD,
    likelihood_threshold: int = LIKELIHOOD_THRESHOLD,
) -> DataFrame:
    """Distinct pane rows that break a rule of the job that wrote them, first rule as ``problem``.

    Rules in order: 'bad_bounds', 'count_mismatch', 'wrong_emotion', 'outside_window',
    'below_threshold'. All checks are array predicates evaluated on the row itself.
    """
    micros = window_seconds * 1_000_000
    start_us = F.unix_micros("window_start")
    end_us = F.unix_micros("window_end")
    bad_bounds = (end_us != start_us + F.lit(micros)) | (F.pmod(start_us, F.lit(micros)) != 0)
    faces = F.coalesce(F.col("faces"), F.array())
    count_mismatch = F.col("count") != F.size(faces)
    wrong_emotion = F.exists(faces, lambda f: ~f["emotion"].eqNullSafe(F.col("emotion")))
    start_s = F.floor(start_us / F.lit(1_000_000))
    end_s = F.floor(end_us / F.lit(1_000_000))
    outside = F.exists(
        faces, lambda f: f["ts_seconds"].isNull() | (f["ts_seconds"] < start_s) | (f["ts_seconds"] >= end_s)
    )
    below = F.exists(
        faces,
        lambda f: f["face_detection_confidence"].isNull()
        | (f["face_detection_confidence"] < F.lit(float(confidence_threshold)))
        | f["likelihood"].isNull()
        | (f["likelihood"] < F.lit(int(likelihood_threshold))),
    )
    problem = (
        F.when(bad_bounds, "bad_bounds")
        .when(count_mismatch, "count_mismatch")
        .when(wrong_emotion, "wrong_emotion")
        .when(outside, "outside_window")
        .when(below, "below_threshold")
    )
    return (
        distinct_panes(panes)
        .select("window_start", "window_end", "emotion", "count", problem.alias("problem"))
        .where(F.col("problem").isNotNull())
    )
