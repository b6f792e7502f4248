"""Reports over the image table and the stored window table, with local time text.

Every report keeps one row per stored row and maps nested arrays in place with ``transform``:
no unnest, no join and no shuffle before the final sort. The sorts are global, range
partitioned ones with a tie-breaker, so the order is total and reproducible.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from facetally.functions.timefmt import (
    c_locale_text,
    local_text_from_seconds,
    utc_text,
    utc_text_micros,
)
from facetally.operators.emotions import ts_seconds

LOCAL_OFFSET = "+03:00"


def image_report(image_rows: DataFrame, offset: str = LOCAL_OFFSET) -> DataFrame:
    """Image rows newest first, with ``upload_time``: the upload rounded to the second
    (halves away from zero) at ``offset``."""
    upload_time = local_text_from_seconds(ts_seconds(F.round("upload_ts")), offset)
    return image_rows.select(
        upload_time.alias("upload_time"), "file_path", "faces_number", "upload_ts", "faces_info"
    ).orderBy(F.desc("upload_ts"), F.asc("file_path"))


def window_report(panes: DataFrame, offset: str = LOCAL_OFFSET) -> DataFrame:
    """Stored panes newest first, each face shown only as its local time text.

    Only ``faces.ts_seconds`` is taken from the faces, so the reader fetches that one field.
    """
    formatted = F.transform(F.col("faces.ts_seconds"), lambda s: local_text_from_seconds(s, offset))
    return panes.select(
        "window_start", "window_end", "emotion", "count", formatted.alias("faces_formatted")
    ).orderBy(F.desc("window_start"), F.asc("emotion"))


def detail_face(f, offset: str = LOCAL_OFFSET):
    """A face renamed for the detailed report."""
    return F.struct(
        local_text_from_seconds(f["ts_seconds"], offset).alias("upload_time"),
        f["face_detection_confidence"].alias("face_confidence"),
        f["likelihood"].alias("emotion_likelihood"),
        f["file_path"].alias("file_path"),
    )


def window_detail_report(panes: DataFrame, offset: str = LOCAL_OFFSET) -> DataFrame:
    """Stored panes newest first with C-style local bounds and renamed face fields.

    The four face fields the report shows are taken through the array and zipped back, so
    the reader skips the faces' other field.
    """
    fields = ["ts_seconds", "face_detection_confidence", "likelihood", "file_path"]
    zipped = F.arrays_zip(*[F.col(f"faces.{f}").alias(f) for f in fields])
    return panes.select(
        c_locale_text("window_start", offset).alias("window_start_local"),
        c_locale_text("window_end", offset).alias("window_end_local"),
        "emotion",
        "count",
        F.transform(zipped, lambda f: detail_face(f, offset)).alias("faces"),
        "window_start",
    ).orderBy(F.desc("window_start"), F.asc("emotion")).drop("window_start")


def window_rows_detail_report(windows: DataFrame, offset: str = LOCAL_OFFSET) -> DataFrame:
    """The detailed report of final window rows.

    Window rows hold their faces sorted by confidence, likelihood, path and time; renaming
    keeps that order, so no second sort is needed.
    """
    faces = F.transform("faces", lambda f: detail_face(f, offset))
    return windows.select(
        c_locale_text("window_start", offset).alias("window_start_local"),
        c_locale_text("window_end", offset).alias("window_end_local"),
        "emotion",
        F.size("faces").cast("long").alias("count"),
        faces.alias("faces"),
        "window_start",
    ).orderBy(F.desc("window_start"), F.asc("emotion")).drop("window_start")


def window_bounds_text(panes: DataFrame) -> DataFrame:
    """Distinct window bounds with their UTC text, as the stream job formats them."""
    bounds = panes.select("window_start", "window_end").distinct()
    return bounds.select(
        "window_start",
        "window_end",
        utc_text("window_start").alias("window_start_utc"),
        utc_text("window_end").alias("window_end_utc"),
    )


def window_total_lines(totals: DataFrame) -> DataFrame:
    """'count = N; window_start = S; window_end = E' with microsecond UTC bounds."""
    line = F.format_string(
        "count = %d; window_start = %s; window_end = %s",
        F.col("face_count"),
        utc_text_micros("window_start"),
        utc_text_micros("window_end"),
    )
    return totals.select(line.alias("line"))
