"""Message feeds: the record layout of a message-bus topic, read in batch or as a stream.

Offline, each feed is a Parquet table with the bus record layout. On a cluster the
same columns come from ``kafka_stream``; everything downstream only sees the columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.functions.json_fields import decode_text

MESSAGE_SCHEMA = T.StructType([
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("timestampType", T.IntegerType()),
])

FEEDS = {
    "sales": "sales_messages",
    "expenses": "expense_messages",
    "employees": "employee_messages",
    "regions": "region_messages",
}

RAW_SCHEMA = T.StructType([
    T.StructField("key_text", T.StringType()),
    T.StructField("value_text", T.StringType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("processed_time", T.TimestampType()),
])


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Batch read of one table under ``root``."""
    return spark.read.parquet(table_path(root, name))


def read_feed(spark: SparkSession, root: str, feed: str) -> DataFrame:
    """Batch read of a message feed (``sales``, ``expenses``, ``employees``, ``regions``)."""
    return spark.read.schema(MESSAGE_SCHEMA).parquet(table_path(root, FEEDS[feed]))


def stream_pattern(path: str) -> str:
    """The file stream source watches a folder or a glob; a single ``.parquet`` file is
    addressed as a one-file glob (its last character as a character class)."""
    if path.endswith(".parquet"):
        return f"{path[:-1]}[{path[-1]}]"
    return path


def stream_feed(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """File-stream read of a message feed (folder, glob or single file); each new file is new messages."""
    reader = spark.readStream.schema(MESSAGE_SCHEMA).format("parquet")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(stream_pattern(path))


def kafka_stream(spark: SparkSession, bootstrap_servers: str, topic: str, **options) -> DataFrame:
    """Subscribe to one topic from the earliest offset, tolerating lost offsets.

    Requires the Kafka connector on the classpath; the columns match MESSAGE_SCHEMA.
    """
    reader = (spark.readStream.format("kafka")
              .option("kafka.bootstrap.servers", bootstrap_servers)
              .option("subscribe", topic)
              .option("startingOffsets", "earliest")
              .option("failOnDataLoss", "false"))
    for k, v in options.items():
        reader = reader.option(k, v)
    return reader.load()


def land(messages: DataFrame) -> DataFrame:
    """Raw landing: key and value as UTF-8 text, bus metadata kept, nothing parsed."""
    return messages.select(
        decode_text(F.col("key")).alias("key_text"),
        decode_text(F.col("value")).alias("value_text"),
        "topic", "partition", "offset", "timestamp",
        F.current_timestamp().alias("processed_time"),
    )
