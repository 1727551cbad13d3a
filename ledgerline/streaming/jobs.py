"""Stream-shaped published queries: each runs its streaming job over the given message
tables in a fresh folder under the shared checkpoint folder and returns what the job
wrote, read back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.plans.cleaning import region_dimension
from ledgerline.plans.summaries import DEFAULT_AS_OF
from ledgerline.session import fresh_dir, use_utc
from ledgerline.sources.messages import FEEDS, RAW_SCHEMA, stream_feed, table_path
from ledgerline.streaming.cleaning import accepted_schema, start_cleaning
from ledgerline.streaming.control import await_all
from ledgerline.streaming.landing import land_feeds
from ledgerline.streaming.refresh import RefreshPipeline
from ledgerline.streaming.summaries import (hourly_expense_stream, hourly_sales_stream, profit_stream,
                                             start_append)


def _sources(root: str) -> dict[str, str]:
    return {feed: table_path(root, table) for feed, table in FEEDS.items()}


def land_raw_feeds(spark: SparkSession, root: str) -> DataFrame:
    """Land the four feeds as raw text tables (one query and checkpoint each); all rows, read back."""
    use_utc(spark)
    work = fresh_dir(spark, "landing")
    tables = land_feeds(spark, _sources(root), f"{work}/raw", f"{work}/_checkpoints")
    out = None
    for path in tables.values():
        df = spark.read.schema(RAW_SCHEMA).parquet(path)
        out = df if out is None else out.unionByName(df)
    return out


def dedup_within_watermark(spark: SparkSession, root: str) -> DataFrame:
    """Hourly sales from the cleaning stream, deduplicated with state bounded by the watermark."""
    use_utc(spark)
    work = fresh_dir(spark, "dedup-within-watermark")
    q = start_cleaning(spark, stream_feed(spark, table_path(root, FEEDS["sales"])), "sales", f"{work}/clean",
                       f"{work}/_checkpoints/clean")
    await_all([q], 1800)
    sales = spark.readStream.schema(accepted_schema(spark, "sales")).parquet(f"{work}/clean/accepted")
    summary = hourly_sales_stream(sales, region_dimension(spark, root), dedupe="watermark")
    await_all([start_append(summary, f"{work}/summary", f"{work}/_checkpoints/summary")], 1800)
    return spark.read.parquet(f"{work}/summary")


def incremental_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Run the whole pipeline once over the feeds; one row per output table with its row count."""
    use_utc(spark)
    work = fresh_dir(spark, "refresh")
    tables = RefreshPipeline(spark, _sources(root), work).run()
    out = None
    for name, path in tables.items():
        df = spark.read.parquet(path).agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(name).alias("table"), "rows", F.lit(path).alias("path"))
        out = df if out is None else out.unionByName(df)
    return out


def refresh_run_log(spark: SparkSession, root: str) -> DataFrame:
    """Run the whole pipeline once over the feeds; its log, with a row for every batch of each step."""
    use_utc(spark)
    pipeline = RefreshPipeline(spark, _sources(root), fresh_dir(spark, "refresh-log"))
    pipeline.run()
    return pipeline.log()


def refresh_from_streams(spark: SparkSession, root: str) -> DataFrame:
    """Run the whole pipeline over streams of the feeds; rows and revenue of every table that it keeps."""
    use_utc(spark)
    streams = {feed: stream_feed(spark, path) for feed, path in _sources(root).items()}
    pipeline = RefreshPipeline(spark, streams, fresh_dir(spark, "refresh-streams"))
    pipeline.run(DEFAULT_AS_OF)
    return table_totals(pipeline.tables())


def table_totals(tables: dict[str, DataFrame]) -> DataFrame:
    """(table_name, rows, revenue); revenue is null for tables without a column of sales amounts."""
    out = None
    for name, df in tables.items():
        amount = next((c for c in ("sales_amount", "total_revenue") if c in df.columns), None)
        revenue = F.coalesce(F.sum(amount), F.lit(0)) if amount else F.lit(None)
        one = df.agg(F.count("*").alias("rows"), revenue.cast("long").alias("revenue")).select(F.lit(name).alias("table_name"), "rows", "revenue")
        out = one if out is None else out.unionByName(one)
    return out


METRICS_SCHEMA = ("stream string, batch_id bigint, input_rows bigint, processed_rows_per_second double, "
                  "state_operator string, state_rows bigint, state_memory_bytes bigint")


def progress_rows(name: str, query) -> list[tuple]:
    """One row per micro-batch and state operator from a finished query's progress reports."""
    out = []
    for p in query.recentProgress:
        ops = p.stateOperators or []
        base = (name, p.batchId, p.numInputRows, float(p.processedRowsPerSecond or 0.0))
        if not ops:
            out.append(base + (None, None, None))
        for op in ops:
            out.append(base + (op.operatorName, op.numRowsTotal, op.memoryUsedBytes))
    return out


def stream_run_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Clean both fact feeds in one run, then run the four summary streams once over the
    accepted facts; report each micro-batch's input rows and rate, and the rows and memory
    held by each state store after it. Watch state_rows across runs to see deduplication
    state grow (``dropDuplicates``) or stay bounded (``dropDuplicatesWithinWatermark``)."""
    use_utc(spark)
    work = fresh_dir(spark, "stream-metrics")
    cleaners = [start_cleaning(spark, stream_feed(spark, table_path(root, FEEDS[f])), f, f"{work}/clean/{f}",
                               f"{work}/_checkpoints/clean_{f}") for f in ("sales", "expenses")]
    await_all(cleaners, 1800)
    sales = spark.readStream.schema(accepted_schema(spark, "sales")).parquet(f"{work}/clean/sales/accepted")
    expenses = spark.readStream.schema(accepted_schema(spark, "expenses")).parquet(
        f"{work}/clean/expenses/accepted")
    regions = region_dimension(spark, root)
    streams = {
        "hourly_sales": hourly_sales_stream(sales, regions),
        "hourly_sales_bounded_dedup": hourly_sales_stream(sales, regions, dedupe="watermark"),
        "hourly_expenses": hourly_expense_stream(expenses, regions),
        "hourly_profit": profit_stream(sales, expenses, regions, "1 hour", "2 hours"),
        "daily_profit": profit_stream(sales, expenses, regions, "1 day", "12 hours"),
    }
    queries = {n: start_append(df, f"{work}/out/{n}", f"{work}/_checkpoints/{n}") for n, df in streams.items()}
    await_all(list(queries.values()), 1800)
    rows = [r for n, q in queries.items() for r in progress_rows(n, q)]
    # a handful of rows per stream (one per micro-batch and state store), built from the progress reports
    return spark.createDataFrame(rows, METRICS_SCHEMA)
