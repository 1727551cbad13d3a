"""Rebuild the clean facts for a range of event dates from the raw feed.

Deduplication still spans the whole feed (a sale whose winning copy lies outside the
range stays out of it), but only the dates inside the range are replaced, in
the fact table and the quarantine alike, and the id index is re-pointed for the ids
whose kept copy lies in the range. Readers of the facts switch to all rebuilt dates at once.

Everything is staged before anything is replaced. A rebuild that stopped later is finished from
its staged files when it is called again. Running it twice leaves the same tables.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions.calendar import event_date
from ledgerline.sinks import editions
from ledgerline.sinks.tables import mark, overwrite_partitions, read_or_empty, unfinished_runs
from ledgerline.streaming.cleaning import (DEFAULT_BUCKET_BITS, PARTS, SPECS, CleaningTables, empty_partition,
                                           id_bucket, index_schema, partition_folder, table_schema)


def reprocess_dates(spark: SparkSession, messages: DataFrame, root: str, from_date: dt.date, to_date: dt.date,
                    feed: str = "sales", bucket_bits: int = DEFAULT_BUCKET_BITS) -> None:
    """Replace the ``[from_date, to_date]`` partitions of the cleaning tables under ``root``."""
    t, run = CleaningTables(root), f"rebuild-{from_date}-{to_date}"
    waiting = unfinished_runs(spark, t.markers)
    if others := [w for w in waiting if w != run]:
        raise RuntimeError(f"runs to be finished before dates are rebuilt: {', '.join(others)}")
    if not waiting:
        _stage(spark, messages, t, run, from_date, to_date, feed, bucket_bits)
        mark(spark, t.markers, run, "staged")
    _apply(spark, t, run, from_date, to_date, feed)
    mark(spark, t.markers, run)


def _stage(spark: SparkSession, messages: DataFrame, t: CleaningTables, run: str, from_date: dt.date, to_date: dt.date,
           feed: str, bucket_bits: int) -> None:
    spec, key = SPECS[feed], SPECS[feed].key
    in_range = F.col("event_date").between(F.lit(from_date), F.lit(to_date))
    fact_schema, quar_schema = table_schema(spark, feed, "facts"), table_schema(spark, feed, "quarantine")

    # The whole feed is parsed and deduplicated once; all that follows needs the range's rows only.
    kept = spec.kept_from(messages).withColumn("event_date", event_date(F.col("event_time"))).filter(in_range).persist()
    facts = spec.facts_from(kept).filter(in_range).withColumn("run", F.lit(run)).select(*fact_schema.fieldNames())
    quar = (spec.quarantine_from(kept).withColumn("event_date", F.to_date("event_time")).filter(in_range)
            .withColumn("run", F.lit(run)).select(*quar_schema.fieldNames()))
    valid_keys = facts.select(key).withColumn("valid", F.lit(True))
    rebuilt_index = (kept.filter(F.col(key).isNotNull()).join(valid_keys, key, "left")
                     .withColumn("valid", F.coalesce("valid", F.lit(False))).withColumn("run", F.lit(run))
                     .withColumn("id_bucket", id_bucket(key, bucket_bits)).select(*index_schema(key).fieldNames()))

    stage, edition = t.staging(run), editions.new_edition()
    facts.withColumn("edition", F.lit(edition)).write.mode("append").partitionBy(*editions.PARTS).parquet(t.facts)
    days = [(from_date + dt.timedelta(n), edition, []) for n in range((to_date - from_date).days + 1)]
    spark.createDataFrame(days, "event_date date, edition string, runs array<string>").write.mode("overwrite").parquet(f"{stage}/editions")
    quar.write.mode("overwrite").partitionBy(*PARTS).parquet(f"{stage}/quarantine")
    old_index = read_or_empty(spark, t.index, index_schema(key))
    touched = [r[0] for r in rebuilt_index.select("id_bucket").unionByName(
        old_index.filter(in_range).select("id_bucket")).distinct().collect()]
    old_touched = old_index.filter(F.col("id_bucket").isin(touched))
    index_out = (old_touched.filter(~F.coalesce(in_range, F.lit(False)))
                 .join(rebuilt_index.select(key), key, "left_anti").unionByName(rebuilt_index))
    index_out.hint("rebalance", "id_bucket").write.mode("overwrite").partitionBy("id_bucket").parquet(f"{stage}/index")
    kept.unpersist()


def _apply(spark: SparkSession, t: CleaningTables, run: str, from_date: dt.date, to_date: dt.date, feed: str) -> None:
    stage, key, schema = t.staging(run), SPECS[feed].key, table_schema(spark, feed, "quarantine")
    in_range = F.col("event_date").between(F.lit(from_date), F.lit(to_date))
    before = read_or_empty(spark, t.quarantine, schema).filter(in_range).select(*PARTS).distinct().collect()
    staged = spark.read.schema(schema).parquet(f"{stage}/quarantine")
    overwrite_partitions(staged, t.quarantine, PARTS)
    kept = {(r[0], r[1]) for r in staged.select(*PARTS).distinct().collect()}
    for day, old_run in ((r[0], r[1]) for r in before):
        if (day, old_run) not in kept:
            empty_partition(spark, partition_folder(t.quarantine, day, old_run), schema)
    overwrite_partitions(spark.read.schema(index_schema(key)).parquet(f"{stage}/index"), t.index, ["id_bucket"])
    editions.publish(spark.read.parquet(f"{stage}/editions"), t.editions)
