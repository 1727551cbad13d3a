"""Table writers for Parquet folders.

Parquet has no transactions, so replay safety comes from three habits:

* write whole partitions with dynamic partition overwrite, so writing the same
  content twice leaves one copy;
* stage a run's outputs first and mark the run staged, so a crash between two
  overwrites can be repaired by re-applying the staged outputs;
* record a completion marker after a run's last write and skip marked runs.
"""

from __future__ import annotations

import datetime as dt

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Run markers live in one folder per run (``run_id=<id>``), one row per recorded stage.
STAGE_SCHEMA = T.StructType([
    T.StructField("stage", T.StringType()),
    T.StructField("marked_at", T.TimestampType()),
])
MARKER_SCHEMA = T.StructType([T.StructField("run_id", T.StringType())] + STAGE_SCHEMA.fields)


def read_or_empty(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a Parquet table; a missing table reads as empty with the declared schema."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as e:
        if "PATH_NOT_FOUND" in str(e) or "Path does not exist" in str(e):
            return spark.createDataFrame([], schema)
        raise


def is_empty(spark: SparkSession, path: str, schema: T.StructType) -> bool:
    """Emptiness probe; a missing table counts as empty."""
    return read_or_empty(spark, path, schema).isEmpty()


def append(df: DataFrame, path: str, partition_by=()) -> None:
    w = df.write.mode("append")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)


def overwrite_partitions(df: DataFrame, path: str, partition_by) -> None:
    """Replace exactly the partitions present in ``df``; other partitions stay.

    Rows are gathered by partition first, so that each gets few files; Spark splits large partitions.
    """
    (df.hint("rebalance", *partition_by).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
       .partitionBy(*partition_by).parquet(path))


def overwrite_partition(df: DataFrame, path: str, name: str, value: str) -> None:
    """Replace one partition. Its rows are spread evenly over files, so that several tasks share the reading of a large one."""
    df.drop(name).hint("rebalance").write.mode("overwrite").parquet(f"{path}/{name}={value}")


def marked(spark: SparkSession, markers_path: str, run_id: str, stage: str = "committed") -> bool:
    return stage in marks_of(spark, markers_path, run_id)


def marks_of(spark: SparkSession, markers_path: str, run_id: str) -> set[str]:
    """Stages recorded for a run (for example {"staged", "committed"}). Only the run's own
    marker folder is read, however many runs came before."""
    m = read_or_empty(spark, f"{markers_path}/run_id={run_id}", STAGE_SCHEMA)
    return {r[0] for r in m.select("stage").distinct().collect()}


def unfinished_runs(spark: SparkSession, markers_path: str) -> list[str]:
    """Runs whose staged outputs were not all applied: marked staged more often than committed."""
    times = lambda stage: F.count_if(F.col("stage") == stage)
    runs = read_or_empty(spark, markers_path, MARKER_SCHEMA).groupBy("run_id").agg((times("staged") > times("committed")).alias("open"))
    return sorted(r.run_id for r in runs.where("open").collect())


def mark(spark: SparkSession, markers_path: str, run_id: str, stage: str = "committed") -> None:
    """Record one stage of a run; called only after the run's writes for ``stage`` succeeded."""
    row = [(stage, dt.datetime.now(dt.timezone.utc).replace(tzinfo=None))]
    spark.createDataFrame(row, STAGE_SCHEMA).coalesce(1).write.mode("append").parquet(
        f"{markers_path}/run_id={run_id}")


def versioned_replace(df: DataFrame, path: str) -> str:
    """Replace a small table atomically for readers: write a new version folder, then
    publish its name in a pointer table. Readers use ``read_current``."""
    spark = df.sparkSession
    version = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    target = f"{path}/v={version}"
    df.write.mode("overwrite").parquet(target)
    ptr = spark.createDataFrame([(version,)], "version string")
    ptr.coalesce(1).write.mode("append").parquet(f"{path}/_versions")
    return target


def read_current(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    versions = read_or_empty(spark, f"{path}/_versions", T.StructType([T.StructField("version", T.StringType())]))
    latest = versions.agg(F.max("version")).first()[0]
    if latest is None:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(f"{path}/v={latest}")
