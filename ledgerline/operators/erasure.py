"""Erasing the names of people who have left from employee change messages."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.json_fields import json_document
from ledgerline.operators.parse import parse_feed

#: The name field of a JSON object with its value: a text, or anything else that isn't nested.
_NAME = r'''("employee_name"\s*:\s*)(?:"[^"\\]*+(?:\\.[^"\\]*+)*+"|[^\s",{}\[\]]++)'''


def leavers(history: DataFrame) -> DataFrame:
    """(employee_id) of those with versions in the dimension but no current one."""
    return history.groupBy("employee_id").agg(F.bool_or("is_curr").alias("stays")).where("not stays").select("employee_id")


def without_names(messages: DataFrame, left: DataFrame) -> DataFrame:
    """``messages`` with null for each employee name in payloads of the employees in ``left`` (employee_id).

    A message belongs to the employee in its payload, or else to the one whose id is its key. The text of a payload stays
    as it is but for the names. A payload of theirs that isn't a JSON object may hold part of a name and becomes null.
    """
    cols = messages.columns
    key = F.col("key").cast("string")
    rows = parse_feed(messages, [("employee_id", "bigint")], keep=cols)
    rows = rows.withColumn("owner", F.coalesce("employee_id", F.when(key.rlike("^-?[0-9]+$"), key.try_cast("bigint"))))
    rows = rows.join(left.select(F.col("employee_id").alias("owner"), F.lit(True).alias("gone")), "owner", "left")
    text = F.col("value").cast("string")
    erased = F.when(json_document(text).isNotNull(), F.regexp_replace(text, _NAME, "$1null").cast("binary"))
    return rows.withColumn("value", F.when(F.col("gone"), erased).otherwise(F.col("value"))).select(*cols)
