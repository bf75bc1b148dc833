"""Column expressions that decode and classify telemetry messages.

A message's ``data`` is base64 text of a UTF-8 JSON object.  Every step is a
built-in expression, so a bad record yields a NULL or an outcome instead of
an exception, and the same functions work on exploded records, inside
higher-order functions over a whole batch array, and on streaming frames.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from rutalake.contracts import ALERT_KEYS, CRITICAL_LABEL, MESSAGE_KEYS

# Strict standard base64: groups of four from A-Z a-z 0-9 + /, "=" padding only at the end.
STRICT_BASE64 = r"^(?:[A-Za-z0-9+/]{4})*(?:[A-Za-z0-9+/]{2}==|[A-Za-z0-9+/]{3}=)?$"
_OBJECT_TEXT = r"^\s*\{[\s\S]*\}\s*$"

MESSAGE_SCHEMA = StructType([StructField(k, StringType()) for k in MESSAGE_KEYS])
_JSON_OPTIONS = {"allowSingleQuotes": "false"}

BAD_ENCODING, BAD_JSON, IGNORED, MISSING_FIELD, ALERT = (
    "bad_encoding", "bad_json", "ignored", "missing_field", "alert"
)
PROCESSED_OUTCOMES = (IGNORED, ALERT)
DEAD_LETTER_OUTCOMES = (BAD_ENCODING, BAD_JSON, MISSING_FIELD)


def decode_payload(data: Column) -> Column:
    """Base64 text -> UTF-8 text; NULL for NULL, non-strict base64 or invalid UTF-8."""
    raw = F.try_to_binary(data, F.lit("base64"))
    return F.when(data.rlike(STRICT_BASE64), F.try_validate_utf8(raw.cast("string")))


def object_keys(payload: Column) -> Column:
    """Top-level keys of a JSON object text; NULL when the text is not one object and nothing else.

    A reader of single objects ignores what follows the object.  Inside an
    array any such text is an error or a second element.
    """
    listed = F.from_json(F.concat(F.lit("["), payload, F.lit("]")), "array<map<string,string>>", _JSON_OPTIONS)
    return F.when(payload.rlike(_OBJECT_TEXT) & (F.size(listed) == 1), F.map_keys(F.get(listed, F.lit(0))))


def message_fields(payload: Column) -> Column:
    """The six message fields as text (numbers as written), a struct."""
    return F.from_json(payload, MESSAGE_SCHEMA, _JSON_OPTIONS)


def missing_keys(payload: Column) -> Column:
    """The message keys absent from the object, in key order; NULL if not an object."""
    keys = object_keys(payload)
    wanted = F.array(*[F.lit(k) for k in MESSAGE_KEYS])
    return F.when(keys.isNotNull(), F.filter(wanted, lambda k: ~F.array_contains(keys, k)))


def outcome(payload: Column, evento: Column, missing: Column) -> Column:
    """First outcome that applies: bad_encoding, bad_json, ignored, missing_field, alert.

    Only the label decides criticality, compared exactly; a critical message
    needs the five alert keys present (a JSON null value is fine).
    """
    lacks_alert_key = F.exists(missing, lambda k: k.isin(*ALERT_KEYS))
    return (
        F.when(payload.isNull(), F.lit(BAD_ENCODING))
        .when(missing.isNull(), F.lit(BAD_JSON))
        .when(evento.isNull() | (evento != F.lit(CRITICAL_LABEL)), F.lit(IGNORED))
        .when(lacks_alert_key, F.lit(MISSING_FIELD))
        .otherwise(F.lit(ALERT))
    )
