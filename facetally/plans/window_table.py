"""Jobs over the stored emotion-window table (``emotion_panes``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from facetally.operators import panes as P
from facetally.operators import reports
from facetally.sources.tables import read_table


def stored_panes(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "emotion_panes")


def window_report(spark: SparkSession, folder: str) -> DataFrame:
    """Stored panes newest first with local face times."""
    return reports.window_report(stored_panes(spark, folder))


def window_detail_report(spark: SparkSession, folder: str) -> DataFrame:
    """Stored panes newest first with C-style local bounds and renamed faces."""
    return reports.window_detail_report(stored_panes(spark, folder))


def pane_totals(spark: SparkSession, folder: str) -> DataFrame:
    """One merged total per window and emotion over the distinct stored panes."""
    return P.pane_totals(stored_panes(spark, folder))


def pane_consistency(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct stored panes that break a rule of the job that wrote them."""
    return P.pane_consistency(stored_panes(spark, folder))


def window_bounds_text(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct window bounds with their UTC text."""
    return reports.window_bounds_text(stored_panes(spark, folder))


# DuckDB SQL, over views named as the tables, stating what the jobs above return.

_LOCAL = "strftime(make_timestamp(({s} + 10800) * 1000000), '%Y-%m-%d %H:%M:%S') || '+03'"
_C_LOCALE = "strftime({t}, '%a %b ') || lpad(strftime({t}, '%-d'), 2, ' ') || strftime({t}, ' %H:%M:%S %Y')"

WINDOW_REPORT_SQL = f"""
SELECT window_start, window_end, emotion, count,
       list_transform(faces, lambda f: {_LOCAL.format(s="f.ts_seconds")}) AS faces_formatted
FROM emotion_panes ORDER BY window_start DESC, emotion
"""

WINDOW_DETAIL_REPORT_SQL = f"""
SELECT {_C_LOCALE.format(t="make_timestamp(epoch_us(window_start) + 10800000000)")} AS window_start_local,
       {_C_LOCALE.format(t="make_timestamp(epoch_us(window_end) + 10800000000)")} AS window_end_local,
       emotion, count,
       list_transform(faces, lambda f: {{'upload_time': {_LOCAL.format(s="f.ts_seconds")},
         'face_confidence': f.face_detection_confidence, 'emotion_likelihood': f.likelihood,
         'file_path': f.file_path}}) AS faces
FROM emotion_panes ORDER BY window_start DESC, emotion
"""

WINDOW_BOUNDS_TEXT_SQL = """
SELECT window_start, window_end,
       strftime(make_timestamp(epoch_us(window_start)), '%Y-%m-%d %H:%M:%S') || ' UTC' AS window_start_utc,
       strftime(make_timestamp(epoch_us(window_end)), '%Y-%m-%d %H:%M:%S') || ' UTC' AS window_end_utc
FROM (SELECT DISTINCT window_start, window_end FROM emotion_panes) b
"""

PANE_TOTALS_SQL = """
WITH d AS (SELECT DISTINCT * FROM emotion_panes),
t AS (SELECT window_start, window_end, emotion, count(*) AS panes, CAST(sum(count) AS BIGINT) AS count
      FROM d GROUP BY ALL),
f AS (SELECT window_start, window_end, emotion,
             list(x ORDER BY x.face_detection_confidence NULLS FIRST, x.likelihood NULLS FIRST,
                  x.file_path NULLS FIRST, x.ts_seconds NULLS FIRST, x.emotion NULLS FIRST) AS faces
      FROM (SELECT window_start, window_end, emotion, unnest(faces) AS x FROM d) u GROUP BY ALL)
SELECT t.window_start, t.window_end, t.emotion, t.panes, t.count, coalesce(f.faces, []) AS faces
FROM t LEFT JOIN f ON t.window_start = f.window_start AND t.window_end = f.window_end AND t.emotion = f.emotion
"""

PANE_CONSISTENCY_SQL = """
SELECT window_start, window_end, emotion, count, problem FROM (
  SELECT *, epoch_us(window_start) // 1000000 AS s0, epoch_us(window_end) // 1000000 AS s1,
    CASE
      WHEN epoch_us(window_end) <> epoch_us(window_start) + 30000000 OR epoch_us(window_start) % 30000000 <> 0
        THEN 'bad_bounds'
      WHEN count <> len(coalesce(faces, [])) THEN 'count_mismatch'
      WHEN len(list_filter(coalesce(faces, []), lambda f: f.emotion IS DISTINCT FROM emotion)) > 0 THEN 'wrong_emotion'
      WHEN len(list_filter(coalesce(faces, []), lambda f: f.ts_seconds IS NULL
           OR f.ts_seconds < epoch_us(window_start) // 1000000 OR f.ts_seconds >= epoch_us(window_end) // 1000000)) > 0
        THEN 'outside_window'
      WHEN len(list_filter(coalesce(faces, []), lambda f: f.face_detection_confidence IS NULL
           OR f.face_detection_confidence < 0.7 OR f.likelihood IS NULL OR f.likelihood < 3)) > 0
        THEN 'below_threshold'
    END AS problem
  FROM (SELECT DISTINCT * FROM emotion_panes) d) t
WHERE problem IS NOT NULL
"""
