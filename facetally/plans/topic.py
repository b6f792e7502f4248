"""Jobs over the face message topic (``face_messages``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from facetally.operators import emotions as E
from facetally.operators import lookups
from facetally.operators import messages as M
from facetally.operators import reports
from facetally.sources.tables import read_table


def raw_messages(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "face_messages")


def dedupe_face_messages(spark: SparkSession, folder: str) -> DataFrame:
    """One row per broker message id; payloads are not looked at."""
    return M.dedupe_messages(raw_messages(spark, folder)).select(
        "message_id", "publish_time", "source", "ordering_key", "value"
    )


def decode_face_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Typed face rows of the valid distinct messages."""
    return M.decode_messages(raw_messages(spark, folder))


def face_message_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct messages that cannot be decoded into a complete face, with the reason."""
    return M.reject_messages(raw_messages(spark, folder))


def confident_faces(spark: SparkSession, folder: str, threshold: float = E.CONFIDENCE_THRESHOLD) -> DataFrame:
    """Decoded faces at or above the confidence threshold."""
    return E.confident_faces(decode_face_messages(spark, folder), threshold)


def face_emotions(spark: SparkSession, folder: str) -> DataFrame:
    """One row per confident face and likely emotion."""
    return E.face_emotions(confident_faces(spark, folder))


def windowed_face_emotions(spark: SparkSession, folder: str) -> DataFrame:
    return E.with_window(face_emotions(spark, folder))


def emotion_windows(spark: SparkSession, folder: str) -> DataFrame:
    """Batch window counts with face lists; every row counts however late."""
    return E.emotion_windows(windowed_face_emotions(spark, folder))


def emotion_window_counts(
    spark: SparkSession, folder: str, window_seconds: int = E.WINDOW_SECONDS, offset_seconds: int = 0
) -> DataFrame:
    """Counts-only window totals per emotion, for windows too hot to list."""
    rows = E.with_window(face_emotions(spark, folder), window_seconds, offset_seconds)
    return E.emotion_window_counts(rows)


def final_emotion_windows(spark: SparkSession, folder: str) -> DataFrame:
    """Window counts over the rows the 60-second allowed lateness accepts (batch form)."""
    return E.emotion_windows(E.accepted_rows(windowed_face_emotions(spark, folder)))


def emotion_window_panes(spark: SparkSession, folder: str) -> DataFrame:
    """Early, on-time, late and final panes per window and emotion, clocked by publish time."""
    from facetally.operators.panes_job import emotion_window_panes as panes

    return panes(windowed_face_emotions(spark, folder))


def late_face_emotions(spark: SparkSession, folder: str) -> DataFrame:
    """Face-emotion rows that the allowed lateness drops, with how late they were."""
    return E.late_rows(windowed_face_emotions(spark, folder))


def window_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Confident faces per window, each face once."""
    faces = confident_faces(spark, folder).withColumn("ts_seconds", E.ts_seconds("upload_ts"))
    return E.window_totals(E.with_window(faces))


def approx_confidence_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median and 90th percentile of confidence per emotion."""
    return E.approx_confidence_quantiles(face_emotions(spark, folder))


def lateness_curve(spark: SparkSession, folder: str) -> DataFrame:
    """The faces and windows that each allowed lateness would cost."""
    return E.lateness_curve(windowed_face_emotions(spark, folder))


def bucket_emotion_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Each bucket's emotion counts beside its own mean of the five minutes before."""
    return E.bucket_trend(windowed_face_emotions(spark, folder))


def window_trimmed_confidence(spark: SparkSession, folder: str, share: float = 0.1) -> DataFrame:
    """The trimmed mean of the faces' confidence per window and emotion."""
    from facetally.operators.combine import TrimmedMean, combine_groups

    keys, output = ["window_start", "window_end", "emotion"], "count long, kept long, trimmed_mean double"
    rows = windowed_face_emotions(spark, folder)
    return combine_groups(rows, keys, ["face_detection_confidence"], TrimmedMean(share), output)


def name_face_likelihoods(spark: SparkSession, folder: str) -> DataFrame:
    """Face-emotion rows with the name of their likelihood code."""
    rows = face_emotions(spark, folder).select(
        "message_id", "emotion", "face_detection_confidence", "file_path", "ts_seconds", "likelihood"
    )
    named = lookups.name_likelihoods(rows, read_table(spark, folder, "likelihood_names"))
    return named.drop("likelihood")


def stage_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Row counts at each stage of the emotion-window job."""
    raw = raw_messages(spark, folder)
    decoded = M.dedupe_messages(M.with_decoded(raw.select("message_id", "publish_time", "value")).drop("value"))
    return stage_rows(decoded, raw.agg(F.count(F.lit(1)).alias("delivered")))


def stage_rows(decoded: DataFrame, delivered: DataFrame) -> DataFrame:
    """Row counts at each stage, from distinct decoded messages and the number of deliveries.

    The topic is decoded once. Every distinct message becomes one row per likely emotion
    (or one row without an emotion), carrying its message-level flags on its first row
    only; a first aggregate per (window, emotion) and a second, global one then give all
    stage counts, including the number of windows with an accepted row, in one pass.
    """
    valid = F.col("reason").isNull()
    confident = valid & (F.col("face_detection_confidence") >= F.lit(E.CONFIDENCE_THRESHOLD))
    emotions = F.filter(
        F.array(*[F.struct(F.lit(e).alias("emotion"), F.col(f"{e}_likelihood").alias("likelihood")) for e in E.EMOTIONS]),
        lambda x: x["likelihood"] >= F.lit(E.LIKELIHOOD_THRESHOLD),
    )
    slots = F.when(confident & (F.size(emotions) > 0), emotions).otherwise(
        F.array(F.struct(F.lit(None).cast("string").alias("emotion"), F.lit(None).cast("long").alias("likelihood")))
    )
    rows = decoded.select(
        valid.alias("valid"), F.coalesce(confident, F.lit(False)).alias("confident"),
        "publish_time", E.ts_seconds("upload_ts").alias("ts_seconds"),
        F.posexplode(slots).alias("slot", "e"),
    )
    start = E.window_start_seconds("ts_seconds")
    late = F.unix_micros("publish_time") >= (start + F.lit(E.WINDOW_SECONDS + E.ALLOWED_LATENESS_SECONDS)) * F.lit(1_000_000)
    first = F.col("slot") == 0
    has_emotion = F.col("e.emotion").isNotNull()
    per_window = rows.groupBy(F.when(has_emotion, start).alias("window"), F.col("e.emotion").alias("emotion")).agg(
        F.count_if(first).alias("messages"),
        F.count_if(first & ~F.col("valid")).alias("rejected"),
        F.count_if(first & F.col("valid")).alias("decoded"),
        F.count_if(first & F.col("confident")).alias("confident"),
        F.count_if(has_emotion).alias("face_emotions"),
        F.count_if(has_emotion & late).alias("late"),
        F.count_if(has_emotion & ~late).alias("accepted"),
    )
    per_stage = per_window.agg(
        *[F.sum(c).alias(c) for c in ["messages", "rejected", "decoded", "confident", "face_emotions", "late"]],
        F.count_if(F.col("accepted") > 0).alias("windows"),
    )
    def as_rows(df: DataFrame) -> DataFrame:
        return df.select(
            F.inline(F.array(*[F.struct(F.lit(c).alias("stage"), F.coalesce(F.col(c), F.lit(0)).cast("long").alias("rows"))
                               for c in df.columns]))
        )

    return as_rows(delivered).unionByName(as_rows(per_stage))


def message_window_detail_report(spark: SparkSession, folder: str) -> DataFrame:
    """The detailed window report over the topic's final window rows, newest first."""
    return reports.window_rows_detail_report(final_emotion_windows(spark, folder))


def window_total_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Per-window confident-face totals as 'count = N; window_start = S; window_end = E' lines."""
    return reports.window_total_lines(window_totals(spark, folder))


# DuckDB SQL, over views named as the tables, stating what the jobs above return.

# Distinct messages with the first failing check as ``reason`` and the typed face fields.
CLASSIFIED_MESSAGES_SQL = """
WITH m AS (SELECT DISTINCT message_id, publish_time, source, ordering_key, value FROM face_messages),
t AS (SELECT *, try(decode(value)) AS s FROM m),
j AS (SELECT *, CASE WHEN s IS NOT NULL AND json_valid(s) AND json_type(s) = 'OBJECT' THEN s END AS d FROM t),
k AS (SELECT *,
        json_type(d, '$.face_detection_confidence') AS t_c, json_type(d, '$.joy_likelihood') AS t_j,
        json_type(d, '$.surprise_likelihood') AS t_s, json_type(d, '$.anger_likelihood') AS t_a,
        json_type(d, '$.sorrow_likelihood') AS t_o, json_type(d, '$.file_path') AS t_p,
        json_type(d, '$.upload_ts') AS t_u FROM j)
SELECT message_id, publish_time, source, ordering_key, value,
  CASE WHEN s IS NULL THEN 'invalid_utf8'
       WHEN d IS NULL THEN 'invalid_json'
       WHEN coalesce(t_c, 'NULL') = 'NULL' OR coalesce(t_j, 'NULL') = 'NULL' OR coalesce(t_s, 'NULL') = 'NULL'
         OR coalesce(t_a, 'NULL') = 'NULL' OR coalesce(t_o, 'NULL') = 'NULL' OR coalesce(t_p, 'NULL') = 'NULL'
         OR coalesce(t_u, 'NULL') = 'NULL' THEN 'missing_field'
       WHEN t_c NOT IN ('BIGINT', 'UBIGINT', 'DOUBLE') OR t_u NOT IN ('BIGINT', 'UBIGINT', 'DOUBLE')
         OR t_p <> 'VARCHAR'
         OR t_j NOT IN ('BIGINT', 'UBIGINT') OR TRY_CAST(d ->> '$.joy_likelihood' AS HUGEINT) NOT BETWEEN 0 AND 5
         OR t_s NOT IN ('BIGINT', 'UBIGINT') OR TRY_CAST(d ->> '$.surprise_likelihood' AS HUGEINT) NOT BETWEEN 0 AND 5
         OR t_a NOT IN ('BIGINT', 'UBIGINT') OR TRY_CAST(d ->> '$.anger_likelihood' AS HUGEINT) NOT BETWEEN 0 AND 5
         OR t_o NOT IN ('BIGINT', 'UBIGINT') OR TRY_CAST(d ->> '$.sorrow_likelihood' AS HUGEINT) NOT BETWEEN 0 AND 5
         THEN 'bad_type' END AS reason,
  d
FROM k
"""

DECODE_FACE_MESSAGES_SQL = f"""
SELECT message_id, publish_time,
       CAST(d ->> '$.face_detection_confidence' AS DOUBLE) AS face_detection_confidence,
       CAST(d ->> '$.joy_likelihood' AS BIGINT) AS joy_likelihood,
       CAST(d ->> '$.surprise_likelihood' AS BIGINT) AS surprise_likelihood,
       CAST(d ->> '$.anger_likelihood' AS BIGINT) AS anger_likelihood,
       CAST(d ->> '$.sorrow_likelihood' AS BIGINT) AS sorrow_likelihood,
       d ->> '$.file_path' AS file_path,
       CAST(d ->> '$.upload_ts' AS DOUBLE) AS upload_ts
FROM ({CLASSIFIED_MESSAGES_SQL}) c WHERE reason IS NULL
"""

FACE_MESSAGE_REJECTS_SQL = f"""
SELECT message_id, publish_time, source, reason, value
FROM ({CLASSIFIED_MESSAGES_SQL}) c WHERE reason IS NOT NULL
"""

DEDUPE_FACE_MESSAGES_SQL = """
SELECT DISTINCT message_id, publish_time, source, ordering_key, value FROM face_messages
"""

CONFIDENT_FACES_SQL = f"""
SELECT * FROM ({DECODE_FACE_MESSAGES_SQL}) d WHERE face_detection_confidence >= 0.7
"""

FACE_EMOTIONS_SQL = f"""
SELECT message_id, e.emotion, e.likelihood, face_detection_confidence, file_path,
       CAST(trunc(upload_ts) AS BIGINT) AS ts_seconds,
       to_timestamp(CAST(trunc(upload_ts) AS BIGINT)) AS event_time, publish_time
FROM ({CONFIDENT_FACES_SQL}) f,
     LATERAL (VALUES ('joy', joy_likelihood), ('surprise', surprise_likelihood),
                     ('anger', anger_likelihood), ('sorrow', sorrow_likelihood)) e(emotion, likelihood)
WHERE e.likelihood >= 3
"""

# Face-emotion rows with their window start in epoch seconds and whether they are late.
WINDOWED_FACE_EMOTIONS_SQL = f"""
SELECT *, ts_seconds - ts_seconds % 30 AS ws,
       epoch_us(publish_time) >= (ts_seconds - ts_seconds % 30 + 90) * 1000000 AS late
FROM ({FACE_EMOTIONS_SQL}) r
"""

FACE_LIST = """list({'face_detection_confidence': face_detection_confidence, 'emotion': emotion,
             'likelihood': likelihood, 'file_path': file_path, 'ts_seconds': ts_seconds}
            ORDER BY face_detection_confidence, likelihood, file_path, ts_seconds)"""

EMOTION_WINDOWS_SQL = f"""
SELECT to_timestamp(ws) AS window_start, to_timestamp(ws + 30) AS window_end, emotion,
       count(*) AS count, {FACE_LIST} AS faces
FROM ({WINDOWED_FACE_EMOTIONS_SQL}) w GROUP BY ws, emotion
"""

STREAM_EMOTION_WINDOWS_SQL = f"""
SELECT to_timestamp(ws) AS window_start, to_timestamp(ws + 30) AS window_end, emotion,
       count(*) AS count, {FACE_LIST} AS faces
FROM ({WINDOWED_FACE_EMOTIONS_SQL}) w WHERE NOT late GROUP BY ws, emotion
"""

EMOTION_WINDOW_COUNTS_SQL = f"""
SELECT to_timestamp(ws) AS window_start, to_timestamp(ws + 30) AS window_end, emotion, count(*) AS count
FROM ({WINDOWED_FACE_EMOTIONS_SQL}) w GROUP BY ws, emotion
"""

LATE_FACE_EMOTIONS_SQL = f"""
SELECT message_id, emotion, to_timestamp(ws) AS window_start, to_timestamp(ws + 30) AS window_end,
       ts_seconds, publish_time, (epoch_us(publish_time) - (ws + 90) * 1000000) / 1e6 AS seconds_late
FROM ({WINDOWED_FACE_EMOTIONS_SQL}) w WHERE late
"""

_WINDOWED_FACES_SQL = f"""
SELECT *, CAST(trunc(upload_ts) AS BIGINT) - CAST(trunc(upload_ts) AS BIGINT) % 30 AS ws
FROM ({CONFIDENT_FACES_SQL}) f
"""

WINDOW_TOTALS_SQL = f"""
SELECT to_timestamp(ws) AS window_start, to_timestamp(ws + 30) AS window_end, count(*) AS face_count
FROM ({_WINDOWED_FACES_SQL}) f GROUP BY ws
"""

STREAM_WINDOW_TOTALS_SQL = f"""
SELECT to_timestamp(ws) AS window_start, to_timestamp(ws + 30) AS window_end, count(*) AS face_count
FROM ({_WINDOWED_FACES_SQL}) f WHERE epoch_us(publish_time) < (ws + 90) * 1000000 GROUP BY ws
"""

WINDOW_TOTAL_LINES_SQL = f"""
SELECT 'count = ' || face_count || '; window_start = '
       || strftime(make_timestamp(ws * 1000000), '%Y-%m-%d %H:%M:%S.%f') || ' UTC; window_end = '
       || strftime(make_timestamp((ws + 30) * 1000000), '%Y-%m-%d %H:%M:%S.%f') || ' UTC' AS line
FROM (SELECT ws, count(*) AS face_count FROM ({_WINDOWED_FACES_SQL}) f GROUP BY ws) t
"""

NAME_FACE_LIKELIHOODS_SQL = f"""
SELECT r.message_id, r.emotion, r.face_detection_confidence, r.file_path, r.ts_seconds, n.likelihood_name
FROM ({FACE_EMOTIONS_SQL}) r
LEFT JOIN (SELECT likelihood_value, min(likelihood_name) AS likelihood_name FROM likelihood_names
           GROUP BY likelihood_value) n ON r.likelihood = n.likelihood_value
"""

_C_LOCALE = """strftime({t}, '%a %b ') || lpad(strftime({t}, '%-d'), 2, ' ') || strftime({t}, ' %H:%M:%S %Y')"""

MESSAGE_WINDOW_DETAIL_REPORT_SQL = f"""
SELECT {_C_LOCALE.format(t="make_timestamp((ws + 10800) * 1000000)")} AS window_start_local,
       {_C_LOCALE.format(t="make_timestamp((ws + 10830) * 1000000)")} AS window_end_local,
       emotion, count(*) AS count,
       list({{'upload_time': strftime(make_timestamp((ts_seconds + 10800) * 1000000), '%Y-%m-%d %H:%M:%S') || '+03',
             'face_confidence': face_detection_confidence, 'emotion_likelihood': likelihood, 'file_path': file_path}}
            ORDER BY face_detection_confidence, likelihood, file_path, ts_seconds) AS faces
FROM ({WINDOWED_FACE_EMOTIONS_SQL}) w WHERE NOT late GROUP BY ws, emotion ORDER BY ws DESC, emotion
"""

STAGE_COUNTS_SQL = f"""
SELECT 'delivered' AS stage, count(*) AS rows FROM face_messages
UNION ALL SELECT 'messages', count(DISTINCT message_id) FROM face_messages
UNION ALL SELECT 'rejected', count(*) FROM ({FACE_MESSAGE_REJECTS_SQL}) x
UNION ALL SELECT 'decoded', count(*) FROM ({DECODE_FACE_MESSAGES_SQL}) x
UNION ALL SELECT 'confident', count(*) FROM ({CONFIDENT_FACES_SQL}) x
UNION ALL SELECT 'face_emotions', count(*) FROM ({FACE_EMOTIONS_SQL}) x
UNION ALL SELECT 'late', count(*) FROM ({WINDOWED_FACE_EMOTIONS_SQL}) x WHERE late
UNION ALL SELECT 'windows', count(*) FROM ({STREAM_EMOTION_WINDOWS_SQL}) x
"""

STREAM_LIKELIHOOD_WINDOWS_SQL = f"""
SELECT to_timestamp(ws) AS window_start, to_timestamp(ws + 30) AS window_end, emotion, likelihood_name, count(*) AS count
FROM ({WINDOWED_FACE_EMOTIONS_SQL}) w
LEFT JOIN (SELECT DISTINCT likelihood_value, likelihood_name FROM likelihood_names) n ON likelihood = likelihood_value
WHERE NOT late GROUP BY ws, emotion, likelihood_name
"""

LATENESS_CURVE_SQL = f"""
WITH r AS (SELECT ws, emotion, greatest(0, (epoch_us(publish_time) - (ws + 30) * 1000000 + 1000000) // 1000000) AS need
           FROM ({WINDOWED_FACE_EMOTIONS_SQL}) w),
l AS (SELECT DISTINCT need AS allowed_lateness FROM r)
SELECT allowed_lateness, count(*) FILTER (need <= allowed_lateness) AS accepted,
       count(*) FILTER (need > allowed_lateness) AS dropped,
       count(DISTINCT ws || emotion) FILTER (need > allowed_lateness) AS incomplete_windows
FROM l, r GROUP BY allowed_lateness
"""

BUCKET_EMOTION_TREND_SQL = f"""
WITH c AS (SELECT CASE WHEN regexp_matches(file_path, '^gs://[^/]*/') THEN regexp_extract(file_path, '^gs://([^/]*)/', 1) END
                  AS bucket, ws, emotion, count(*) AS count
           FROM ({WINDOWED_FACE_EMOTIONS_SQL}) w GROUP BY ALL)
SELECT bucket, to_timestamp(ws) AS window_start, to_timestamp(ws + 30) AS window_end, emotion, count,
       (SELECT coalesce(sum(p.count), 0) FROM c p WHERE p.bucket IS NOT DISTINCT FROM c.bucket
        AND p.emotion = c.emotion AND p.ws BETWEEN c.ws - 300 AND c.ws - 30) / 10.0 AS previous_mean
FROM c
"""

WINDOW_TRIMMED_CONFIDENCE_SQL = f"""
WITH r AS (SELECT ws, emotion, face_detection_confidence AS x,
                  row_number() OVER (PARTITION BY ws, emotion ORDER BY face_detection_confidence) AS place,
                  count(*) OVER (PARTITION BY ws, emotion) AS n
           FROM ({WINDOWED_FACE_EMOTIONS_SQL}) w)
SELECT to_timestamp(ws) AS window_start, to_timestamp(ws + 30) AS window_end, emotion, n AS count,
       n - 2 * (n // 10) AS kept, avg(x) FILTER (place > n // 10 AND place <= n - n // 10) AS trimmed_mean
FROM r GROUP BY ws, emotion, n
"""
