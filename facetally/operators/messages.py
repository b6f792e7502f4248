"""The face message topic: redelivery removal, decoding, quarantine and encoding.

A face message is UTF-8 JSON holding one face and its image's path and upload time. The
broker may deliver a message more than once; copies repeat the whole row, message id
included. Two different message ids with equal payloads are two real faces, so nothing is
ever deduplicated on the payload.

Decoding stays inside the JVM: ``try_parse_json`` builds a VARIANT whose per-field type
(``schema_of_variant``) tells an integer from ``3.0`` and a number from a quoted number, so
each message is parsed once, with no Python in the plan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from facetally.schemas import LIKELIHOOD_FIELDS

NUMBER_FIELDS = ("face_detection_confidence", "upload_ts")
STRING_FIELDS = ("file_path",)
REQUIRED_FIELDS = ("face_detection_confidence",) + LIKELIHOOD_FIELDS + ("file_path", "upload_ts")

# Reasons a message is quarantined, in the order they are checked.
REJECT_REASONS = ("invalid_utf8", "invalid_json", "missing_field", "bad_type")


def dedupe_messages(messages: DataFrame) -> DataFrame:
    """One row per ``message_id``.

    Copies of a message are equal in every column, so the rows are made distinct as a whole:
    a hash aggregate on all columns, combined map-side before the shuffle (grouping by the id
    alone would need a sort-based aggregate to carry the binary payload).
    """
    return messages.distinct()


_FIELDS_AS_VARIANTS = "struct<" + ",".join(f"{f}:variant" for f in REQUIRED_FIELDS) + ">"
_FIELDS_TYPED = (
    "struct<face_detection_confidence:double,"
    + ",".join(f"{f}:bigint" for f in LIKELIHOOD_FIELDS)
    + ",file_path:string,upload_ts:double>"
)


def with_decoded(messages: DataFrame, value_col: str = "value") -> DataFrame:
    """Add ``reason`` (null when valid) and the typed face fields to each message.

    A valid message is valid UTF-8 holding exactly one JSON object whose seven required keys
    are present and not null, with numbers for confidence and upload time, a string path and
    likelihoods that are JSON integers from 0 to 5. Other keys are ignored. The face fields
    are null for invalid messages.

    The text is parsed once into a VARIANT. Two casts of it follow: to a struct of VARIANT
    fields, whose ``schema_of_variant`` gives each field's JSON type ('BIGINT' for an
    integer, 'DECIMAL(2,1)' for ``3.0``, 'STRING' for a quoted number, 'VOID' for a JSON null,
    SQL null for an absent key), and to the typed struct that supplies the values.
    """
    text = F.col(value_col).cast("string")
    utf8 = F.is_valid_utf8(text)
    # The parser stops after the first value, so the text is parsed as the only element of an
    # array: trailing content such as '{...} x' or a second object then shows. Text that closes
    # the bracket itself, such as '{...}]', cannot take another element after it; few texts
    # hold a bracket at all and need that second look.
    closes = F.contains(text, F.lit("]")) & ~F.coalesce(
        F.json_array_length(F.concat(F.lit("["), text, F.lit(",0]"))) == 2, F.lit(False)
    )
    listed = F.concat(F.lit("["), text, F.lit("]"))
    # An object that repeats a key cannot become a VARIANT, but its needed fields can, one by one. Of a
    # repeated field the last one counts.
    one_object = (F.json_array_length(listed) == 1) & F.json_object_keys(text).isNotNull()
    fields_only = F.to_variant_object(F.array(F.from_json(text, _FIELDS_AS_VARIANTS)))
    parsed_text = F.coalesce(F.try_parse_json(listed), F.when(one_object, fields_only))
    doc = F.when(utf8 & ~closes, parsed_text)
    # The parse is produced by a one-row generator: filters on the outcome (such as
    # ``reason IS NULL``) cannot be pushed below a generator's output, so every message is
    # parsed exactly once however the result is used.
    parsed = messages.select("*", F.inline(F.array(F.struct(utf8.alias("_utf8"), doc.alias("_doc")))))
    fields = F.try_variant_get("_doc", "$[0]", _FIELDS_AS_VARIANTS)
    # The field types also come from a generator, so a pushed-down filter on the outcome
    # references them instead of recomputing them.
    types = parsed.select(
        "*",
        F.inline(F.array(F.struct(
            (fields.isNull() | F.try_variant_get("_doc", "$[1]", "variant").isNotNull()).alias("_not_object"),
            F.try_variant_get("_doc", "$[0]", _FIELDS_TYPED).alias("_v"),
            *[F.schema_of_variant(fields[f]).alias(f"_t_{f}") for f in REQUIRED_FIELDS],
        ))),
    )
    missing = F.lit(False)
    for f in REQUIRED_FIELDS:
        t = F.col(f"_t_{f}")
        missing = missing | t.isNull() | (t == "VOID")
    bad = F.lit(False)
    for f in NUMBER_FIELDS:
        t = F.col(f"_t_{f}")
        bad = bad | ~(t.isin("BIGINT", "DOUBLE") | t.startswith("DECIMAL"))
    for f in STRING_FIELDS:
        bad = bad | (F.col(f"_t_{f}") != "STRING")
    for f in LIKELIHOOD_FIELDS:
        bad = bad | (F.col(f"_t_{f}") != "BIGINT") | ~F.col(f"_v.{f}").between(0, 5)
    reason = (
        F.when(~F.col("_utf8"), "invalid_utf8")
        .when(F.col("_not_object"), "invalid_json")
        .when(missing, "missing_field")
        .when(bad, "bad_type")
    )
    # Once more a generator, so that filters on the faces do not repeat the checks.
    checked = types.select(*messages.columns, "_v", F.inline(F.array(F.struct(reason.alias("reason")))))
    ok = F.col("reason").isNull()
    typed = [F.when(ok, F.col(f"_v.{f}")).alias(f) for f in REQUIRED_FIELDS]
    return checked.select(*messages.columns, "reason", *typed)


def decode_messages(messages: DataFrame) -> DataFrame:
    """Typed face rows of the valid messages, one per distinct ``message_id``.

    Copies are removed after decoding, so filters on the faces reach below the shuffle and
    the payloads stay out of it.
    """
    decoded = with_decoded(messages.select("message_id", "publish_time", "value")).where(F.col("reason").isNull())
    return dedupe_messages(
        decoded.select(
            "message_id",
            "publish_time",
            "face_detection_confidence",
            *LIKELIHOOD_FIELDS,
            "file_path",
            "upload_ts",
        )
    )


def reject_messages(messages: DataFrame) -> DataFrame:
    """The quarantine: each invalid distinct message with the first failing check as ``reason``."""
    decoded = with_decoded(messages.select("message_id", "publish_time", "source", "value"))
    bad = decoded.where(F.col("reason").isNotNull())
    return dedupe_messages(bad.select("message_id", "publish_time", "source", "reason", "value"))


def encode_face_messages(image_rows: DataFrame, source: str = "storage") -> DataFrame:
    """One UTF-8 JSON message per face of the image table, with attribute ``source``.

    Images without faces give no message.
    """
    return encode_faces(image_rows.select("file_path", "upload_ts", F.inline("faces_info")), source)


def encode_faces(faces: DataFrame, source: str = "storage", keep=()) -> DataFrame:
    """One UTF-8 JSON message per face row, with attribute ``source`` and the ``keep`` columns.

    The payload holds the face's five fields and its image's ``file_path`` and ``upload_ts``;
    null fields are left out of the JSON.
    """
    payload = F.to_json(F.struct(*REQUIRED_FIELDS))
    return faces.select(F.encode(payload, "UTF-8").alias("value"), F.lit(source).alias("source"), *keep)


def is_publishable() -> Column:
    """True for a face row whose message decodes: no null field, finite numbers, codes from 0 to 5."""
    complete = F.lit(True)
    for f in REQUIRED_FIELDS:
        complete = complete & F.col(f).isNotNull()
    for f in NUMBER_FIELDS:
        complete = complete & (F.abs(f) < F.lit(float("inf")))
    for f in LIKELIHOOD_FIELDS:
        complete = complete & F.col(f).between(0, 5)
    return F.coalesce(complete, F.lit(False))
