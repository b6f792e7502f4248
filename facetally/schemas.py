"""Declared schemas of the tables and messages the jobs read and write.

Records are fixed at rest, so every boundary declares its schema instead of inferring it.
Floating-point fields are 64-bit doubles: a 32-bit 0.7 is below the double 0.7, which would
flip the inclusive confidence threshold.
"""

from pyspark.sql import types as T

# The four emotions the detector scores, in the order they are unpivoted.
EMOTIONS = ("joy", "surprise", "anger", "sorrow")

# Likelihood codes of the face detector, 0 to 5, and their names.
LIKELIHOOD_NAMES = (
    (0, "UNKNOWN"),
    (1, "VERY_UNLIKELY"),
    (2, "UNLIKELY"),
    (3, "POSSIBLE"),
    (4, "LIKELY"),
    (5, "VERY_LIKELY"),
)

LIKELIHOOD_FIELDS = tuple(f"{e}_likelihood" for e in EMOTIONS)

FACE = T.StructType(
    [T.StructField("face_detection_confidence", T.DoubleType())]
    + [T.StructField(f, T.LongType()) for f in LIKELIHOOD_FIELDS]
)

DETECTED_FACE = T.StructType(
    [T.StructField("detection_confidence", T.DoubleType())]
    + [T.StructField(f, T.LongType()) for f in LIKELIHOOD_FIELDS]
)

IMAGE_ROW = T.StructType(
    [
        T.StructField("file_path", T.StringType(), False),
        T.StructField("faces_number", T.LongType(), False),
        T.StructField("upload_ts", T.DoubleType(), False),
        T.StructField("faces_info", T.ArrayType(FACE), False),
    ]
)

FACE_MESSAGE = T.StructType(
    list(FACE.fields)
    + [T.StructField("file_path", T.StringType()), T.StructField("upload_ts", T.DoubleType())]
)

EMOTION_FACE = T.StructType(
    [
        T.StructField("face_detection_confidence", T.DoubleType()),
        T.StructField("emotion", T.StringType()),
        T.StructField("likelihood", T.LongType()),
        T.StructField("file_path", T.StringType()),
        T.StructField("ts_seconds", T.LongType()),
    ]
)

WINDOW_ROW = T.StructType(
    [
        T.StructField("window_start", T.TimestampType(), False),
        T.StructField("window_end", T.TimestampType(), False),
        T.StructField("emotion", T.StringType(), False),
        T.StructField("count", T.LongType(), False),
        T.StructField("faces", T.ArrayType(EMOTION_FACE), False),
    ]
)

RAW_MESSAGE = T.StructType(
    [
        T.StructField("message_id", T.LongType()),
        T.StructField("publish_time", T.TimestampType()),
        T.StructField("source", T.StringType()),
        T.StructField("ordering_key", T.StringType()),
        T.StructField("value", T.BinaryType()),
    ]
)

UPLOAD_NOTICE = T.StructType(
    [
        T.StructField("notice_id", T.LongType()),
        T.StructField("bucket", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("event_time", T.TimestampType()),
        T.StructField("generation", T.LongType()),
        T.StructField("size_bytes", T.LongType()),
        T.StructField("content_type", T.StringType()),
    ]
)

DETECTOR_RESULT = T.StructType(
    [
        T.StructField("response_id", T.LongType()),
        T.StructField("image_uri", T.StringType()),
        T.StructField("generation", T.LongType()),
        T.StructField("called_at", T.TimestampType()),
        T.StructField("status", T.StringType()),
        T.StructField("faces", T.ArrayType(DETECTED_FACE)),
    ]
)
