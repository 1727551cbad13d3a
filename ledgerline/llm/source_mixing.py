"""Mixing of sources to target weights, exact to the word."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.llm.tables import saved

#: Documents of one source that are sorted together.
DOCS_PER_RANGE = 50_000


def mix_sources(docs: DataFrame, weights: Sequence[float] = (3, 1, 2), share: float = 1.5, epochs: int = 2) -> DataFrame:
    """(row, doc_id, size, source_size, target, taken) for every row of ``docs`` (doc_id: long, source, text).

    A text's size is its number of words, runs of anything but blanks (null: 0). Sources, ordered by
    name with null last, get the weights in turn and share ``share`` times all words in proportion.
    No source gives more than ``epochs`` times its size; what it can't give goes to the others by
    weight. Each source's documents stand in an order that a hash of their ids decides, and its target
    is cut from them as often as they are repeated: ``taken`` is the number of a document's words that
    lie before the cut, those of earlier rounds included. ``row`` identifies a document's id and text.

    Places come from prefix sums over ranges of the hash, so a large source is spread over many tasks.
    Repeated rows take neighbouring places. Without words, all targets are 0.
    """
    words = F.coalesce(F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")
    sizes = saved(docs.select(F.xxhash64("doc_id", "text").alias("row"), "doc_id", F.col("source").cast("string").alias("source"), words.alias("size")), "sizes")
    sources = _targets(sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("docs")), weights, share, epochs)
    placed = sizes.join(sources, sizes["source"].eqNullSafe(sources["name"])).withColumn("place", F.xxhash64(F.lit("mix"), "doc_id"))
    placed = placed.withColumn("range", F.expr(f"cast(floor((place / 18446744073709551616D + 0.5D) * ceil(docs / {DOCS_PER_RANGE})) as long)"))

    ranges = placed.groupBy("number", "range").agg(F.sum("size").alias("words"))
    earlier = Window.partitionBy("number").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = ranges.select("number", "range", F.coalesce(F.sum("words").over(earlier), F.lit(0)).alias("earlier"))
    within = Window.partitionBy("number", "range").orderBy("place", "doc_id", "size", "row").rowsBetween(Window.unboundedPreceding, -1)
    placed = placed.withColumn("before", F.coalesce(F.sum("size").over(within), F.lit(0))).join(ranges, ["number", "range"])
    budget = "cast(round(target) as long)"
    taken = F.expr(f"if(source_size = 0, 0L, size * ({budget} div source_size) + greatest(0L, least(size, {budget} % source_size - earlier - before)))")
    return placed.select("row", "doc_id", "size", "source_size", "target", taken.alias("taken"))


def _targets(sources: DataFrame, weights: Sequence[float], share: float, epochs: int) -> DataFrame:
    """Adds number and target to one row for each source.

    Sources that reach their limit are those with the least room for their weight. Taking them in that
    order, each either gets its part of what is left or, if it can't hold that, its limit.
    """
    everything = Window.partitionBy()
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    table = sources.withColumn("number", F.row_number().over(by_name)).withColumn("weight", F.element_at(F.array(*(F.lit(float(w)) for w in weights)), (F.col("number") - 1) % len(weights) + 1))
    table = table.withColumn("limit", F.col("source_size").cast("double") * epochs).withColumn("room", F.col("limit") / F.col("weight"))
    before = Window.orderBy("room", "number").rowsBetween(Window.unboundedPreceding, -1)
    total = share * F.sum("source_size").over(everything)
    rate = (total - F.coalesce(F.sum("limit").over(before), F.lit(0.0))) / (F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0)))
    table = table.withColumn("rate", rate).withColumn("open", F.col("rate") <= F.col("room"))
    level = F.min_by(F.when(F.col("open"), F.col("rate")), F.when(F.col("open"), F.struct("room", "number"))).over(everything)
    target = F.when(F.col("open"), F.col("weight") * level).otherwise(F.col("limit"))
    return table.select(F.col("source").alias("name"), "number", "source_size", "docs", F.coalesce(target, F.lit(0.0)).alias("target"))
