"""Raw landing of the message feeds: one independent query, table and checkpoint per feed.

Each run drains the backlog and stops (``availableNow``); a restart resumes from the
checkpoint, and the Parquet sink's commit log keeps every row exactly once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.sources.messages import RAW_SCHEMA, land, stream_feed
from ledgerline.streaming.control import await_all
from ledgerline.streaming.run_log import counted


def start_landing(messages: DataFrame, table: str, checkpoint: str, name: str | None = None):
    w = (counted(land(messages)).writeStream.format("parquet").outputMode("append")
         .option("checkpointLocation", checkpoint).trigger(availableNow=True))
    if name:
        w = w.queryName(name)
    return w.start(table)


def land_feeds(spark: SparkSession, sources: dict[str, str], tables_root: str, checkpoints_root: str,
               timeout_s: float = 1800, max_files_per_trigger: int | None = None) -> dict[str, str]:
    """Land every feed in ``sources`` (feed name -> message folder or file) and wait for all.

    Returns the raw table folder of each feed. Fails on a timeout or the first query error.
    """
    queries, tables = [], {}
    for feed, path in sources.items():
        tables[feed] = f"{tables_root}/{feed}"
        queries.append(start_landing(stream_feed(spark, path, max_files_per_trigger), tables[feed],
                                     f"{checkpoints_root}/{feed}", f"land_{feed}"))
    await_all(queries, timeout_s)
    return tables


def read_raw(spark: SparkSession, table: str) -> DataFrame:
    return spark.read.schema(RAW_SCHEMA).parquet(table)


def stream_raw(spark: SparkSession, table: str, max_files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(RAW_SCHEMA).format("parquet")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(table)


def as_messages(raw: DataFrame) -> DataFrame:
    """Raw rows back in message layout (text re-encoded as UTF-8 bytes) for the parsers."""
    return raw.select(F.col("key_text").cast("binary").alias("key"), F.col("value_text").cast("binary").alias("value"),
                      "topic", "partition", "offset", "timestamp", F.lit(0).cast(T.IntegerType()).alias("timestampType"))
