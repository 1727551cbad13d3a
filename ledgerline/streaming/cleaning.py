"""Incremental cleaning of the sales or expense feed, one micro-batch per run.

Tables under ``root``:

* ``facts/`` and ``quarantine/`` partitioned by ``event_date`` and then ``run``: each run
  appends its own ``run=`` partitions, so a run never rewrites the rows of a whole day;
* ``editions/``: which edition of each date's facts is current (``sinks.editions``). Merging small
  files and rebuilding dates write a new edition; runs write to the current one;
* ``index/``: one row per business id with where its kept copy lives (date, run,
  valid or not), partitioned by an id-range bucket (ids rise with send time, so a run
  touches few buckets);
* ``accepted/``: facts accepted per run, append-only, for downstream streams;
* ``audit/``: one audit row per run (sales); ``_runs/``: run markers.

Each run:

1. parses its messages, drops bus replays and keeps the latest copy per id in the run;
2. reads the index buckets its ids fall in and decides per id whether the new copy
   wins over the kept one (latest event time, then offset);
3. stages its new ``run=`` partitions, the rewritten partitions that held displaced
   copies (usually none; a correction touches only the small partition of the run
   that kept the old copy) and the rewritten index buckets, marks the run *staged*,
   applies the staged partitions with dynamic partition overwrite, and marks the run
   *committed*.

A replayed committed run writes nothing. A run that crashed after staging is finished
from its staged files; one that crashed before is recomputed. The fact table therefore
holds exactly one row per id, whatever the stop points.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.functions.calendar import event_date, hour_start
from ledgerline.operators.dedup import latest_per_key
from ledgerline.operators.parse import parse_sales
from ledgerline.operators.quality import quality_counters
from ledgerline.plans.cleaning import (EXPENSE_FACT_COLUMNS, EXPENSE_QUARANTINE_COLUMNS, SALES_FACT_COLUMNS,
                                       SALES_QUARANTINE_COLUMNS, expense_facts_from, expense_quarantine_from,
                                       kept_expenses_from, kept_sales_from, sales_facts_from,
                                       sales_quarantine_from)
from ledgerline.sinks import editions
from ledgerline.sinks.tables import mark, marks_of, overwrite_partition, overwrite_partitions, read_or_empty
from ledgerline.streaming.control import start_batches

# Ids per index bucket, as a power of two: 2**24 ids (about 16.7 million) per bucket.
DEFAULT_BUCKET_BITS = 24
PARTS = ["event_date", "run"]

AUDIT_SCHEMA = T.StructType([
    T.StructField("run_id", T.StringType()), T.StructField("run_hour", T.TimestampType()),
    T.StructField("incoming_records", T.LongType()), T.StructField("null_sales_id", T.LongType()),
    T.StructField("null_employee_id", T.LongType()), T.StructField("null_region_id", T.LongType()),
    T.StructField("negative_sales_amount", T.LongType()), T.StructField("output_records", T.LongType()),
    T.StructField("quarantined_records", T.LongType()), T.StructField("status", T.StringType()),
    T.StructField("processed_time", T.TimestampType()),
])


@dataclass(frozen=True)
class FeedSpec:
    key: str
    kept_from: object
    facts_from: object
    quarantine_from: object
    fact_columns: list
    quarantine_columns: list


SPECS = {
    "sales": FeedSpec("sales_id", kept_sales_from, sales_facts_from, sales_quarantine_from,
                      SALES_FACT_COLUMNS, SALES_QUARANTINE_COLUMNS),
    "expenses": FeedSpec("expense_id", kept_expenses_from, expense_facts_from, expense_quarantine_from,
                         EXPENSE_FACT_COLUMNS, EXPENSE_QUARANTINE_COLUMNS),
}


@dataclass(frozen=True)
class CleaningTables:
    """Folders of one cleaning job."""
    root: str

    @property
    def facts(self):
        return f"{self.root}/facts"

    @property
    def editions(self):
        return f"{self.root}/editions"

    @property
    def quarantine(self):
        return f"{self.root}/quarantine"

    @property
    def index(self):
        return f"{self.root}/index"

    @property
    def accepted(self):
        """Append-only log of facts accepted per run, partitioned by run id, for downstream streams."""
        return f"{self.root}/accepted"

    @property
    def audit(self):
        return f"{self.root}/audit"

    @property
    def markers(self):
        return f"{self.root}/_runs"

    def staging(self, run_id: str) -> str:
        return f"{self.root}/_staging/run={run_id}"


def index_schema(key: str) -> T.StructType:
    return T.StructType([
        T.StructField(key, T.LongType()), T.StructField("event_time", T.TimestampType()),
        T.StructField("offset", T.LongType()), T.StructField("partition", T.IntegerType()),
        T.StructField("event_date", T.DateType()), T.StructField("run", T.StringType()),
        T.StructField("valid", T.BooleanType()), T.StructField("id_bucket", T.LongType()),
    ])


def id_bucket(key: str, bits: int = DEFAULT_BUCKET_BITS):
    return F.shiftright(F.col(key), bits)


def table_schema(spark: SparkSession, feed: str, kind: str) -> T.StructType:
    """Schema of the fact (``kind='facts'``) or quarantine table, partition columns included."""
    spec = SPECS[feed]
    kept = spec.kept_from(spark.createDataFrame([], _EMPTY_MESSAGES))
    if kind == "facts":
        df = spec.facts_from(kept).select(*spec.fact_columns)
    else:
        df = spec.quarantine_from(kept).withColumn("event_date", F.to_date("event_time")) \
            .select(*spec.quarantine_columns, "event_date")
    return T.StructType(df.schema.fields + [T.StructField("run", T.StringType())])


def _partition_dir(day) -> str:
    return str(day) if day is not None else "__HIVE_DEFAULT_PARTITION__"


def partition_folder(path: str, day, run: str, edition: str | None = None) -> str:
    return f"{path}/{f'edition={edition}/' if edition else ''}event_date={_partition_dir(day)}/run={run}"


def read_partitions(spark: SparkSession, path: str, schema: T.StructType, folders) -> DataFrame:
    """Rows of the given partition folders only, so the table's other partitions are not even listed."""
    if not folders:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).option("basePath", path).parquet(*sorted(set(folders))).select(*schema.fieldNames())


def empty_partition(spark: SparkSession, folder: str, schema: T.StructType) -> None:
    """Overwrite one partition with an empty file."""
    cols = T.StructType([f for f in schema.fields if f.name not in PARTS])
    spark.createDataFrame([], cols).write.mode("overwrite").parquet(folder)


class IncrementalCleaner:
    """foreachBatch handler that cleans one feed run by run."""

    def __init__(self, spark: SparkSession, feed: str, root: str, bucket_bits: int = DEFAULT_BUCKET_BITS,
                 fail_at: str | None = None):
        self.spark = spark
        self.spec = SPECS[feed]
        self.feed = feed
        self.tables = CleaningTables(root)
        self.bits = bucket_bits
        self.fail_at = fail_at  # test hook: raise at a named step to emulate a crash
        self.counts: dict[int, tuple[int, int]] = {}  # messages read, facts and quarantined rows written, per batch
        self.fact_schema = table_schema(spark, feed, "facts")
        self.quarantine_schema = table_schema(spark, feed, "quarantine")

    def _maybe_fail(self, step: str) -> None:
        if self.fail_at == step:
            self.fail_at = None
            raise RuntimeError(f"injected stop at {step}")

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        run_id = f"{batch_id:08d}"
        t = self.tables
        done = marks_of(self.spark, t.markers, run_id)
        if "committed" in done:
            return
        if "staged" not in done:
            self.counts[batch_id] = self._stage(batch, run_id)
            mark(self.spark, t.markers, run_id, "staged")
        self._maybe_fail("after_stage")
        self._apply(run_id)
        self._maybe_fail("after_apply")
        mark(self.spark, t.markers, run_id)

    def _stage(self, batch: DataFrame, run_id: str) -> tuple[int, int]:
        spark, spec, t, key = self.spark, self.spec, self.tables, self.spec.key
        stage = t.staging(run_id)
        # The run's deduplicated rows feed several outputs; keep them cached for the run.
        kept = (spec.kept_from(batch).withColumn("id_bucket", id_bucket(key, self.bits))
                .withColumn("event_date", event_date(F.col("event_time")))
                .withColumn("run", F.lit(run_id)).persist())
        facts_new = spec.facts_from(kept).withColumn("run", F.lit(run_id))
        valid_keys = facts_new.select(key).withColumn("valid", F.lit(True))
        cand = (kept.filter(F.col(key).isNotNull()).join(valid_keys, key, "left")
                    .withColumn("valid", F.coalesce("valid", F.lit(False)))
                    .select(*index_schema(key).fieldNames()))

        touched = [r[0] for r in cand.select("id_bucket").distinct().collect()]  # few id ranges per run
        old = read_or_empty(spark, t.index, index_schema(key)).filter(F.col("id_bucket").isin(touched))
        both = old.withColumn("_old", F.lit(True)).unionByName(cand.withColumn("_old", F.lit(False)))
        # Ids whose new copy wins, and the kept copies they displace: small, reused by four writes.
        new_win = latest_per_key(both, key).filter(~F.col("_old")).select(key).persist()
        displaced = old.join(new_win, key, "left_semi").persist()
        index_out = old.join(new_win, key, "left_anti").unionByName(cand.join(new_win, key, "left_semi"))

        fact_rows = facts_new.join(new_win, key, "left_semi").select(*self.fact_schema.fieldNames())
        quar_new = spec.quarantine_from(kept).withColumn("run", F.lit(run_id))
        # The index doesn't know messages without an id; their place on the bus tells whether an earlier run had them.
        place = ["partition", "offset"]
        had = read_or_empty(spark, t.quarantine, self.quarantine_schema).filter(F.col(key).isNull()).select(*place)
        quar_rows = (quar_new.filter(F.col(key).isNull()).join(had, place, "left_anti")
                     .unionByName(quar_new.filter(F.col(key).isNotNull()).join(new_win, key, "left_semi"))
                     .withColumn("event_date", F.to_date("event_time"))
                     .select(*self.quarantine_schema.fieldNames()))

        # Partitions that held displaced copies: bounded by the corrections in this run.
        moved = displaced.select("event_date", "run", "valid").distinct().collect()
        places = self._fact_places({r.event_date for r in moved if r.valid})
        fact_parts = sorted({places(r.event_date, r.run) for r in moved if r.valid}, key=str)
        quar_parts = [(r.event_date, r.run) for r in moved if not r.valid]
        gone = displaced.select(key)
        fact_folders = [partition_folder(t.facts, *part) for part in fact_parts]
        facts_left = read_partitions(spark, t.facts, self.fact_schema, fact_folders).join(gone, key, "left_anti")
        # Streams that add up accepted facts take back what a new copy replaces.
        measures = ["sales_amount", "quantity"] if self.feed == "sales" else ["expense_amount"]
        replaced = read_partitions(spark, t.facts, self.fact_schema, fact_folders).join(gone, key, "left_semi")
        replaced = replaced.withColumns({m: -F.col(m) for m in measures}).withColumn("run", F.lit(run_id))
        replaced.select(*self.fact_schema.fieldNames()).write.mode("overwrite").parquet(f"{stage}/replaced")
        quar_old = read_partitions(spark, t.quarantine, self.quarantine_schema, [partition_folder(t.quarantine, *part) for part in quar_parts])
        quar_left = quar_old.filter(F.col(key).isNull()).unionByName(
            quar_old.filter(F.col(key).isNotNull()).join(gone, key, "left_anti"))

        facts_left.unionByName(fact_rows).hint("rebalance", *PARTS).write.mode("overwrite").partitionBy(*PARTS).parquet(f"{stage}/facts")
        quar_left.unionByName(quar_rows).hint("rebalance", *PARTS).write.mode("overwrite").partitionBy(*PARTS).parquet(
            f"{stage}/quarantine")
        index_out.hint("rebalance", "id_bucket").write.mode("overwrite").partitionBy("id_bucket").parquet(f"{stage}/index")
        rewritten = ([("facts", str(d) if d is not None else None, r, e) for d, r, e in fact_parts]
                     + [("quarantine", str(d) if d is not None else None, r, None) for d, r in quar_parts])
        spark.createDataFrame(rewritten, "part string, day string, run string, edition string").coalesce(1) \
             .write.mode("overwrite").parquet(f"{stage}/rewritten")
        n_out, n_bad = (spark.read.schema(schema).parquet(f"{stage}/{part}").where(F.col("run") == run_id).count()
                        for part, schema in (("facts", self.fact_schema), ("quarantine", self.quarantine_schema)))
        self._stage_audit(batch, n_out, n_bad, run_id, stage)
        for cached in (kept, new_win, displaced):
            cached.unpersist()
        return batch.count(), n_out + n_bad

    def _fact_places(self, days: set):
        """Tells where the facts of a date and run lie now: (event_date, run, edition)."""
        found = editions.replaced_dates(self.spark, self.tables.editions).where(editions.by_date(dict.fromkeys(days, 1), "int").isNotNull())
        now = {r.event_date: r for r in found.collect()}

        def place(day, run: str) -> tuple:
            if day not in now:
                return day, run, editions.FIRST
            return day, editions.MERGED if run in now[day].runs else run, now[day].edition

        return place

    def _stage_audit(self, batch, n_out: int, n_bad: int, run_id, stage) -> None:
        if self.feed != "sales":
            return
        parsed = parse_sales(batch.dropDuplicates(["topic", "partition", "offset"]), keep=("timestamp",))
        counters = quality_counters(parsed.withColumn("_hour", hour_start(F.col("timestamp"))),
                                    extra=[F.min("_hour").alias("run_hour")])
        runs = F.col("run") == run_id
        counters.select(F.lit(run_id).alias("run_id"), "run_hour", "incoming_records", "null_sales_id",
                        "null_employee_id", "null_region_id", "negative_sales_amount",
                        F.lit(n_out).cast("long").alias("output_records"),
                        F.lit(n_bad).cast("long").alias("quarantined_records"),
                        F.lit("success").alias("status"), F.current_timestamp().alias("processed_time")) \
            .coalesce(1).write.mode("overwrite").parquet(f"{stage}/audit")

    def _apply(self, run_id: str) -> None:
        spark, t = self.spark, self.tables
        stage = t.staging(run_id)
        rewritten = spark.read.parquet(f"{stage}/rewritten").collect()
        for part, path, schema in (("facts", t.facts, self.fact_schema),
                                   ("quarantine", t.quarantine, self.quarantine_schema)):
            staged = spark.read.schema(schema).parquet(f"{stage}/{part}")
            if part == "facts":
                overwrite_partitions(staged.withColumn("edition", editions.current_edition(spark, t.editions)), path, editions.PARTS)
            else:
                overwrite_partitions(staged, path, PARTS)
            self._maybe_fail("between_writes")
            mine = [a for a in rewritten if a.part == part]
            if not mine:  # the usual case: no earlier copy was displaced
                continue
            present = {(str(r[0]) if r[0] is not None else None, r[1])
                       for r in staged.select("event_date", "run").distinct().collect()}
            for a in mine:
                if (a.day, a.run) not in present:
                    empty_partition(spark, partition_folder(path, a.day, a.run, a.edition), schema)
        index = spark.read.schema(index_schema(self.spec.key)).parquet(f"{stage}/index")
        overwrite_partitions(index, t.index, ["id_bucket"])
        # This run's own fact partitions are exactly the facts it accepted; facts that they replace are reversed.
        accepted = spark.read.schema(self.fact_schema).parquet(f"{stage}/facts").filter(F.col("run") == run_id)
        replaced = spark.read.schema(self.fact_schema).parquet(f"{stage}/replaced")
        overwrite_partition(accepted.unionByName(replaced), t.accepted, "run", run_id)
        if self.feed == "sales":
            audit = spark.read.schema(AUDIT_SCHEMA).parquet(f"{stage}/audit")
            # The audit row is keyed by run id: re-applying a staged run replaces it, never doubles it.
            overwrite_partitions(audit.withColumn("run", F.col("run_id")), t.audit, ["run"])


_EMPTY_MESSAGES = T.StructType([
    T.StructField("key", T.BinaryType()), T.StructField("value", T.BinaryType()),
    T.StructField("topic", T.StringType()), T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()), T.StructField("timestamp", T.TimestampType()),
    T.StructField("timestampType", T.IntegerType()),
])


def stored_facts(spark: SparkSession, root: str, feed: str = "sales") -> DataFrame:
    """The fact table with the run that wrote each row. It stays as it is now, also if files are merged or dates rebuilt later."""
    t = CleaningTables(root)
    current = editions.current_edition(spark, t.editions)  # before the table's files are listed
    schema = T.StructType(table_schema(spark, feed, "facts").fields + [T.StructField("edition", T.StringType())])
    return read_or_empty(spark, t.facts, schema).where(F.col("edition") == current)


def read_facts(spark: SparkSession, root: str, feed: str = "sales") -> DataFrame:
    """The fact table of a cleaning job (one row per id)."""
    return stored_facts(spark, root, feed).select(*SPECS[feed].fact_columns)


def read_quarantine(spark: SparkSession, root: str, feed: str = "sales") -> DataFrame:
    return read_or_empty(spark, CleaningTables(root).quarantine, table_schema(spark, feed, "quarantine")).select(
        *SPECS[feed].quarantine_columns)


def accepted_schema(spark: SparkSession, feed: str) -> T.StructType:
    """Schema of the accepted-facts log (fact columns plus the run id)."""
    return table_schema(spark, feed, "facts")


def start_cleaning(spark: SparkSession, messages: DataFrame, feed: str, root: str, checkpoint: str,
                   bucket_bits: int = DEFAULT_BUCKET_BITS, fail_at: str | None = None):
    """Start the drain-and-stop cleaning query over a message stream."""
    handler = IncrementalCleaner(spark, feed, root, bucket_bits, fail_at)
    return start_batches(messages, handler, checkpoint)
