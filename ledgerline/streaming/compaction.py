"""Merging the small files that cleaning runs leave in a fact table.

Every run adds a file to each date that it has facts for. A merge writes the facts of
such dates again in few files, as a new edition that readers switch to at once.
Later cleaning runs find the merged facts and can still correct them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.sinks.editions import MERGED, PARTS, by_date, new_edition, publish, replaced_dates
from ledgerline.sinks.tables import unfinished_runs
from ledgerline.streaming.cleaning import SPECS, CleaningTables, stored_facts


def date_files(facts: DataFrame) -> DataFrame:
    """(event_date, files, bytes): the files that hold each date's rows."""
    files = facts.groupBy("event_date", F.col("_metadata.file_path").alias("file")).agg(F.max("_metadata.file_size").alias("size"))
    return files.groupBy("event_date").agg(F.count("*").alias("files"), F.sum("size").alias("bytes"))


def merge_small_files(spark: SparkSession, root: str, feed: str = "sales", target_mb: float = 128) -> None:
    """Merge the files of every date under ``root`` that has more than it needs.

    A date of less than ``target_mb`` gets one file, a larger one files of about that size. Dates whose files already
    average half of it are left alone, so a second merge changes nothing. Run it between cleaning
    runs: one that stopped half-way has to be finished first.
    """
    tables, target = CleaningTables(root), int(target_mb * 2**20)
    if waiting := unfinished_runs(spark, tables.markers):
        raise RuntimeError(f"cleaning runs to be finished before files are merged: {', '.join(waiting)}")
    small = f"files > 1 and (bytes < {target} or bytes / files < {target} / 2)"
    # Merged files are smaller than their parts together, so a second look may find that fewer will do.
    while dates := date_files(stored_facts(spark, root, feed)).where(small).collect():
        _merge(stored_facts(spark, root, feed), tables, SPECS[feed].key, {d.event_date: max(1, d.bytes // target) for d in dates})


def _merge(facts: DataFrame, tables: CleaningTables, key: str, files: dict) -> None:
    wanted, edition = by_date(files, "int"), F.lit(new_edition())
    facts = facts.where(wanted.isNotNull())
    rows = facts.withColumn("file", F.pmod(F.xxhash64(key), wanted)).repartition("event_date", "file").drop("file")
    rows.withColumns({"edition": edition, "run": F.lit(MERGED)}).write.mode("append").partitionBy(*PARTS).parquet(tables.facts)
    before = replaced_dates(facts.sparkSession, tables.editions).select("event_date", F.explode("runs").alias("run")).where(wanted.isNotNull())
    runs = facts.select("event_date", "run").union(before).groupBy("event_date").agg(F.collect_set("run").alias("runs"))
    publish(runs.withColumn("edition", edition), tables.editions)


def compact_sales(spark: SparkSession, root: str, target_mb: float = 128) -> DataFrame:
    """Merge the files of the sales facts under ``root``; per date, its sales and revenue read afterwards, and its files before and after."""
    before = date_files(stored_facts(spark, root, "sales")).select("event_date", F.col("files").alias("files_before"))
    merge_small_files(spark, root, "sales", target_mb)
    facts = stored_facts(spark, root, "sales")
    counts = [date_files(facts).select("event_date", F.col("files").alias("files_after")), before]
    out = facts.groupBy("event_date").agg(F.count("*").alias("sales"), F.sum("sales_amount").alias("revenue"))
    for other in counts:
        out = out.alias("o").join(other.alias("f"), F.expr("o.event_date <=> f.event_date")).drop(F.col("f.event_date"))
    return out.select("event_date", "sales", "revenue", "files_before", "files_after")
