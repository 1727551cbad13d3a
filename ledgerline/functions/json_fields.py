"""JSON payload helpers on Spark's VARIANT type, all JVM-side.

A payload counts only when it is valid UTF-8 holding exactly one JSON object
(``json_document``); ``json_status`` says why it does not. ``node`` and
``json_type`` give a field's JSON type, so that a text field can be accepted only
when the JSON value really is a string. The typed reading of fields lives in
``ledgerline.operators.parse``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text of a timestamp on the wire: date, time, and an optional fraction of up to 6 digits.
TIMESTAMP_TEXT = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{1,6})?$"
TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss[.SSSSSS]"
DATE_TEXT = r"^\d{4}-\d{2}-\d{2}$"


def decode_text(binary: Column) -> Column:
    """Bytes as UTF-8 text, each invalid sequence replaced by U+FFFD; null stays null."""
    return F.make_valid_utf8(binary.cast("string"))


def json_document(text: Column) -> Column:
    """VARIANT of the single JSON object in ``text`` (raw UTF-8 bytes cast to string).

    Null when the text is null, not valid UTF-8, not valid JSON, holds more than
    one value, or holds a value that is not an object. Wrapping the text in an
    array makes trailing garbage a parse error instead of being ignored.
    """
    wrapped = F.try_parse_json(F.concat(F.lit("["), text, F.lit("]")))
    single = F.variant_get(wrapped, "$[1]", "variant").isNull()
    is_object = text.rlike(r"^[ \t\n\r]*\{")
    ok = F.is_valid_utf8(text) & wrapped.isNotNull() & single & is_object
    return F.when(ok, F.variant_get(wrapped, "$[0]", "variant"))


def json_status(text: Column) -> Column:
    """Why a payload is unreadable: null_value, bad_encoding, bad_json, or null when it is an object."""
    wrapped = F.try_parse_json(F.concat(F.lit("["), text, F.lit("]")))
    single = F.variant_get(wrapped, "$[1]", "variant").isNull()
    is_object = text.rlike(r"^[ \t\n\r]*\{")
    return (F.when(text.isNull(), F.lit("null_value"))
            .when(~F.is_valid_utf8(text), F.lit("bad_encoding"))
            .when(wrapped.isNull() | ~single | ~is_object, F.lit("bad_json")))


def node(doc: Column, *names: str) -> Column:
    """Sub-document at a chain of field names (null when absent)."""
    path = "$" + "".join("['" + n.replace("'", "\\'") + "']" for n in names)
    return F.variant_get(doc, path, "variant")


def has_any_field(doc: Column, names) -> Column:
    """True when the object has at least one of the named fields (a heartbeat has none)."""
    out = None
    for name in names:
        present = node(doc, name).isNotNull()
        out = present if out is None else (out | present)
    return out


def json_type(value: Column) -> Column:
    """JSON type name of a VARIANT node: STRING, BIGINT, DECIMAL(p,s), DOUBLE, BOOLEAN, OBJECT<...>, VOID."""
    return F.schema_of_variant(value)
