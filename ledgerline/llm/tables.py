"""Intermediate tables in the cluster's shared folder, and documents with columns of any name."""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.session import shared_dir


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder of the shared folder and read it back.

    This cuts the lineage: rows outlive the executors that made them, and later steps read
    only the columns that they need.
    """
    spark = df.sparkSession
    path = f"{shared_dir(spark)}/{name}-{uuid4().hex}"
    df.write.option("compression", "zstd").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def folded(docs: DataFrame) -> DataFrame:
    """Documents as (row, doc_id, text, rest): ``row`` identifies id and text, ``rest`` holds all columns but the text."""
    rest = F.struct(*(F.col(f"`{c}`") for c in docs.columns if c != "text"))
    return docs.select(F.xxhash64("doc_id", "text").alias("row"), "doc_id", "text", rest.alias("rest"))


def unfolded(rows: DataFrame, columns: list[str]) -> DataFrame:
    """The columns that documents had before :func:`folded`."""
    return rows.select(*("text" if c == "text" else F.col("rest").getField(f"`{c}`" if "." in c else c).alias(c) for c in columns))
