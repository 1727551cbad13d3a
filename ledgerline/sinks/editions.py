"""Date partitions that are replaced all at once for readers.

A table's files lie in ``edition=/event_date=/run=`` folders. Of each date, one edition
is current; a small list beside the table says which. To replace a date, write its rows under a new
edition, which nobody reads yet, and add one file to the list. Readers look at the list first and
then at the folders, and replaced editions stay, so a reader sees a date as it was before
or as it is after, never both or neither. A stop before the list is written changes nothing.

Folders of replaced editions can be removed once no reader that began before is left.
"""

from __future__ import annotations

import json
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.sinks.tables import read_or_empty

#: Edition of the dates that were never replaced.
FIRST = "first"
PARTS = ["edition", "event_date", "run"]
#: ``runs`` lists the runs whose rows now lie in the folder of the run named ``MERGED``.
LIST_SCHEMA = "event_date date, edition string, number long, runs array<string>"
MERGED = "merged"


def new_edition() -> str:
    return uuid4().hex


def replaced_dates(spark: SparkSession, path: str) -> DataFrame:
    """(event_date, edition, number, runs) as current, for dates that were ever replaced."""
    schema = spark.createDataFrame([], LIST_SCHEMA).schema
    newest = F.max_by(F.struct("edition", "number", "runs"), "number").alias("newest")
    return read_or_empty(spark, path, schema).groupBy("event_date").agg(newest).select("event_date", "newest.*")


def by_date(values: dict, kind: str) -> Column:
    """The value of the row's event_date, null where there is none. One value a calendar date is few enough for a plan."""
    texts = {"" if day is None else str(day): value for day, value in values.items()}
    return F.from_json(F.lit(json.dumps(texts)), f"map<string,{kind}>")[F.coalesce(F.col("event_date").cast("string"), F.lit(""))]


def current_edition(spark: SparkSession, path: str) -> Column:
    """The edition that holds the row's event_date now."""
    editions = {r.event_date: r.edition for r in replaced_dates(spark, path).select("event_date", "edition").collect()}
    return F.coalesce(by_date(editions, "string"), F.lit(FIRST)) if editions else F.lit(FIRST)


def publish(dates: DataFrame, path: str) -> None:
    """Make editions current. ``dates`` has (event_date, edition, runs); one file tells readers of all of them."""
    last = replaced_dates(dates.sparkSession, path).agg(F.max("number")).first()[0] or 0
    rows = dates.select("event_date", "edition", F.lit(last + 1).cast("long").alias("number"), "runs")
    rows.coalesce(1).write.mode("append").parquet(path)
