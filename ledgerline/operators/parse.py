"""Typed payload parsing for each feed.

Every parser keeps one row per input message. A payload that is not exactly one
JSON object gives null in every payload field; a field of the wrong JSON type is
null on its own. Field names match exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.json_fields import (DATE_TEXT, TIMESTAMP_FORMAT, TIMESTAMP_TEXT, decode_text, has_any_field,
                                             json_document, json_status, json_type, node)

# Payload fields per feed: (name, kind) with kind one of string, bigint, int, timestamp, date.
SALES_FIELDS = [
    ("event_id", "string"), ("sales_id", "bigint"), ("employee_id", "bigint"),
    ("region_id", "int"), ("product_id", "int"), ("quantity", "int"),
    ("sales_amount", "bigint"), ("event_time", "timestamp"), ("ingestion_time", "timestamp"),
]
EXPENSE_FIELDS = [
    ("event_id", "string"), ("expense_id", "bigint"), ("employee_id", "bigint"),
    ("region_id", "int"), ("expense_type", "string"), ("expense_amount", "bigint"),
    ("event_time", "timestamp"), ("ingestion_time", "timestamp"),
]
REGION_FIELDS = [
    ("event_id", "string"), ("region_id", "int"), ("region_name", "string"),
    ("operation", "string"), ("event_time", "timestamp"),
]
IMAGE_FIELDS = [
    ("employee_name", "string"), ("role", "string"), ("department", "string"),
    ("region_id", "int"), ("joining_date", "date"), ("salary", "bigint"),
]
EMPLOYEE_FIELDS = [
    ("event_id", "string"), ("employee_id", "bigint"), ("operation", "string"),
    ("event_time", "timestamp"), ("ingestion_time", "timestamp"),
]
FEED_FIELDS = {
    "sales": SALES_FIELDS, "expenses": EXPENSE_FIELDS, "regions": REGION_FIELDS,
    "employees": EMPLOYEE_FIELDS + [("before", "object"), ("after", "object")],
}

_DOC = "_doc"
_TYPED = "_typed"
_SPARK_TYPES = {"string": "string", "bigint": "bigint", "int": "int", "timestamp": "string", "date": "string"}
_TEXT_KINDS = ("string", "timestamp", "date")


def _payload_text(value: Column) -> Column:
    return value.cast("string")


def _struct_ddl(fields) -> str:
    return ", ".join(f"`{n}` {_SPARK_TYPES[k]}" for n, k in fields)


def with_document(messages: DataFrame, typed_schema: str | None = None) -> DataFrame:
    """Attach the payload's JSON object as ``_doc`` (VARIANT, null unless the value is
    exactly one JSON object in valid UTF-8) and, when ``typed_schema`` is given, the
    payload read against that schema as ``_typed``.

    Integer fields come from the typed read, which already nulls strings, fractions,
    booleans and out-of-range numbers; text fields are accepted only when the JSON
    value really is a string, which is checked on the VARIANT.
    """
    text = _payload_text(F.col("value"))
    out = messages.withColumn(_DOC, json_document(text))
    if typed_schema:
        out = out.withColumn(_TYPED, F.from_json(text, typed_schema))
    return out


def _typed_field(doc: Column, typed: Column, kind: str, *names: str) -> Column:
    value = typed
    for n in names:
        value = value.getField(n)
    if kind in _TEXT_KINDS:
        is_text = json_type(node(doc, *names)) == "STRING"
        text = F.when(is_text, value)
        if kind == "timestamp":
            return F.when(text.rlike(TIMESTAMP_TEXT), F.try_to_timestamp(text, F.lit(TIMESTAMP_FORMAT)))
        if kind == "date":
            return F.when(text.rlike(DATE_TEXT), F.try_to_date(text, "yyyy-MM-dd"))
        return text
    return F.when(doc.isNotNull(), value)


def _fields(fields, doc: Column, typed: Column, prefix=()):
    return [_typed_field(doc, typed, kind, *prefix, name).alias(name) for name, kind in fields]


def parse_feed(messages: DataFrame, fields, keep=("partition", "offset", "timestamp")) -> DataFrame:
    """One typed row per message: the payload fields, then the bus columns in ``keep``."""
    doc = with_document(messages, _struct_ddl(fields))
    return doc.select(*_fields(fields, F.col(_DOC), F.col(_TYPED)), *keep)


def parse_sales(messages: DataFrame, keep=("partition", "offset", "timestamp")) -> DataFrame:
    return parse_feed(messages, SALES_FIELDS, keep)


def parse_expenses(messages: DataFrame, keep=("partition", "offset", "timestamp")) -> DataFrame:
    return parse_feed(messages, EXPENSE_FIELDS, keep)


def parse_regions(messages: DataFrame, keep=("partition", "offset", "timestamp")) -> DataFrame:
    return parse_feed(messages, REGION_FIELDS, keep)


def flatten_changes(messages: DataFrame, keep=("offset",)) -> DataFrame:
    """Employee change envelopes as flat rows with before_* and after_* columns.

    Messages whose value is not a JSON object, or is an object with none of the change
    fields (a heartbeat), give no row. A null or missing image gives six nulls.
    """
    image = f"struct<{_struct_ddl(IMAGE_FIELDS).replace('` ', '`: ')}>"
    schema = _struct_ddl(EMPLOYEE_FIELDS) + f", `before` {image}, `after` {image}"
    doc = with_document(messages, schema)
    doc = doc.filter(F.col(_DOC).isNotNull() & has_any_field(F.col(_DOC), feed_field_names("employees")))
    d, t = F.col(_DOC), F.col(_TYPED)
    cols = [_typed_field(d, t, "string", "event_id").alias("event_id"),
            _typed_field(d, t, "bigint", "employee_id").alias("employee_id")]
    for side in ("before", "after"):
        cols += [_typed_field(d, t, kind, side, name).alias(f"{side}_{name}") for name, kind in IMAGE_FIELDS]
    cols += [_typed_field(d, t, "string", "operation").alias("operation"),
             _typed_field(d, t, "timestamp", "event_time").alias("event_time")]
    return doc.select(*cols, *keep)


def feed_field_names(feed: str) -> list[str]:
    return [n for n, _ in FEED_FIELDS[feed]]


def malformed(messages: DataFrame, feed: str) -> DataFrame:
    """Messages whose payload cannot be read, with the first reason that applies:
    null_value, bad_encoding, bad_json, or no_fields (an object with none of the feed's fields)."""
    text = _payload_text(F.col("value"))
    doc = json_document(text)
    has_field = has_any_field(doc, feed_field_names(feed))
    reason = F.coalesce(json_status(text), F.when(~has_field, F.lit("no_fields")))
    # Exploding the (empty or one-element) reason list drops readable messages without a
    # filter, which the optimizer would otherwise push below the projection and so
    # parse every payload twice.
    reasons = F.filter(F.array(reason), lambda r: r.isNotNull())
    return messages.select("topic", "partition", "offset", decode_text(F.col("key")).alias("key_text"),
                           F.explode(reasons).alias("reason"), decode_text(F.col("value")).alias("raw_text"))
