"""Publish rows as keyed JSON messages, the record shape of a message-bus sink."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SALES_MESSAGE_FIELDS = ["sales_id", "employee_id", "region_id", "product_id", "quantity", "sales_amount",
                        "event_time"]
JSON_OPTIONS = {"ignoreNullFields": "false", "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS"}


def to_keyed_json(df: DataFrame, key: str = "sales_id", fields=SALES_MESSAGE_FIELDS) -> DataFrame:
    """key = id as decimal text; value = the fields as one JSON object, nulls written as null."""
    return df.select(F.col(key).cast("string").alias("key"),
                     F.to_json(F.struct(*fields), JSON_OPTIONS).alias("value"))


def write_topic_folder(messages: DataFrame, path: str) -> None:
    """Write keyed messages as a topic-shaped folder (key, value as binary)."""
    (messages.select(F.col("key").cast("binary").alias("key"), F.col("value").cast("binary").alias("value"))
             .write.mode("overwrite").parquet(path))
