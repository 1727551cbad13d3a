"""Streaming upkeep of the type-2 employee dimension.

The change log is the truth. Each micro-batch adds its changes to the log (kept per
hash bucket of the employee id) and rebuilds the full history of the touched buckets
only. Rebuilding is a pure function of the log, so a replayed batch or a late change
needs no special case and leaves the same dimension.

The new buckets are staged and marked before they replace the old ones. A batch that
stopped in between is finished from its staged copy, so no history is lost.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.functions.calendar import hour_start
from ledgerline.operators.history import DIMENSION_COLUMNS, full_history, history_by_run, merge_changes, usable_changes
from ledgerline.operators.parse import IMAGE_FIELDS
from ledgerline.sinks.tables import is_empty, mark, marks_of, overwrite_partitions, read_or_empty
from ledgerline.streaming.control import start_batches

# Key buckets of the change log; a batch of a few changes rewrites only a few of them.
DEFAULT_BUCKETS = 256
_KINDS = {"string": T.StringType(), "bigint": T.LongType(), "int": T.IntegerType(), "date": T.DateType()}

CHANGE_SCHEMA = T.StructType(
    [T.StructField("event_id", T.StringType()), T.StructField("employee_id", T.LongType())]
    + [T.StructField(f"{side}_{n}", _KINDS[k]) for side in ("before", "after") for n, k in IMAGE_FIELDS]
    + [T.StructField("operation", T.StringType()), T.StructField("event_time", T.TimestampType()),
       T.StructField("partition", T.IntegerType()), T.StructField("offset", T.LongType()),
       T.StructField("timestamp", T.TimestampType()), T.StructField("key_bucket", T.IntegerType())])
DIMENSION_SCHEMA = T.StructType(
    [T.StructField("surrogate_key", T.StringType()), T.StructField("employee_id", T.LongType())]
    + [T.StructField(n, _KINDS[k]) for n, k in IMAGE_FIELDS]
    + [T.StructField("start_date", T.DateType()), T.StructField("end_date", T.DateType()),
       T.StructField("is_curr", T.BooleanType()), T.StructField("is_del", T.BooleanType()), T.StructField("key_bucket", T.IntegerType())])


class DimensionUpkeep:
    """foreachBatch handler maintaining ``log/`` and ``dimension/`` under ``root``."""

    def __init__(self, spark: SparkSession, root: str, buckets: int = DEFAULT_BUCKETS, fail_at: str | None = None):
        self.spark, self.root, self.buckets = spark, root, buckets
        self.fail_at = fail_at  # test hook: raise at a named step to emulate a crash
        self.counts: dict[int, tuple[int, int]] = {}  # changes read, and changes in the buckets rewritten for them, per batch

    @property
    def markers(self):
        return f"{self.root}/_runs"

    @property
    def log(self):
        return f"{self.root}/log"

    @property
    def dimension(self):
        return f"{self.root}/dimension"

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        run_id = f"{batch_id:08d}"
        done = marks_of(self.spark, self.markers, run_id)
        if "committed" in done:
            return
        stage = f"{self.root}/_staging/batch={run_id}"
        if "staged" not in done:
            self._stage(batch, stage)
            mark(self.spark, self.markers, run_id, "staged")
        self._maybe_fail("after_stage")
        staged = self._apply(stage)
        mark(self.spark, self.markers, run_id)
        self.counts[batch_id] = batch.count(), staged.count()

    def _apply(self, stage: str) -> DataFrame:
        staged = self.spark.read.schema(CHANGE_SCHEMA).parquet(stage)
        overwrite_partitions(staged, self.log, ["key_bucket"])
        self._maybe_fail("between_writes")
        dim = full_history(staged).withColumn("key_bucket", self._bucket())
        overwrite_partitions(dim.select(*DIMENSION_COLUMNS, "key_bucket"), self.dimension, ["key_bucket"])
        return staged

    def _bucket(self) -> Column:
        return F.pmod(F.xxhash64("employee_id"), F.lit(self.buckets)).cast("int")

    def _maybe_fail(self, step: str) -> None:
        if self.fail_at == step:
            self.fail_at = None
            raise RuntimeError(f"injected stop at {step}")

    def _stage(self, batch: DataFrame, stage: str) -> None:
        """Write the touched buckets of the log, with the batch's changes, beside the log."""
        fresh = usable_changes(batch).withColumn("key_bucket", self._bucket())
        touched = [r[0] for r in fresh.select("key_bucket").distinct().collect()]  # at most `buckets`
        old = read_or_empty(self.spark, self.log, CHANGE_SCHEMA).filter(F.col("key_bucket").isin(touched))
        merged = usable_changes(old.unionByName(fresh.select(*CHANGE_SCHEMA.fieldNames())))
        merged.write.mode("overwrite").partitionBy("key_bucket").parquet(stage)

    def read(self) -> DataFrame:
        return self.spark.read.parquet(self.dimension).select(*DIMENSION_COLUMNS)


class DimensionMerge(DimensionUpkeep):
    """foreachBatch handler that merges each batch into the dimension as it is stored, by the rule of ``history_by_run``.

    Only rows in force and new changes decide, so the cost follows the batch and not the length of the history.
    The log tells changes that were sent again. A batch may hold one hourly run or the backlog of many; a run
    must not be split over batches.
    """

    def _stage(self, batch: DataFrame, stage: str) -> None:
        """Write the touched buckets of the log and the dimension as they are after the batch beside them."""
        change = ["employee_id", "event_time", "operation"]
        fresh = usable_changes(batch).withColumn("key_bucket", self._bucket())
        touched = [r[0] for r in fresh.select("key_bucket").distinct().collect()]  # at most `buckets`
        log = read_or_empty(self.spark, self.log, CHANGE_SCHEMA).where(F.col("key_bucket").isin(touched))
        new = fresh.join(log.select(*change), change, "left_anti").withColumn("run", hour_start("timestamp"))
        if is_empty(self.spark, self.dimension, DIMENSION_SCHEMA):
            merged = history_by_run(new, "run")
        else:
            stored = self.spark.read.schema(DIMENSION_SCHEMA).parquet(self.dimension).where(F.col("key_bucket").isin(touched))
            merged = merge_changes(stored, new, "run")
        log.unionByName(new.select(*CHANGE_SCHEMA.fieldNames())).write.mode("overwrite").partitionBy("key_bucket").parquet(f"{stage}/log")
        merged = merged.select(*DIMENSION_COLUMNS).withColumn("key_bucket", self._bucket())
        merged.write.mode("overwrite").partitionBy("key_bucket").parquet(f"{stage}/dimension")

    def _apply(self, stage: str) -> DataFrame:
        staged = self.spark.read.schema(CHANGE_SCHEMA).parquet(f"{stage}/log")
        overwrite_partitions(staged, self.log, ["key_bucket"])
        self._maybe_fail("between_writes")
        overwrite_partitions(self.spark.read.schema(DIMENSION_SCHEMA).parquet(f"{stage}/dimension"), self.dimension, ["key_bucket"])
        return staged


def start_upkeep(spark: SparkSession, changes: DataFrame, root: str, checkpoint: str,
                 buckets: int = DEFAULT_BUCKETS):
    """Drain-and-stop upkeep over a stream of flattened changes (with partition, offset, timestamp)."""
    return start_batches(changes, DimensionUpkeep(spark, root, buckets), checkpoint)
