"""Connected components of a graph that is spread over the cluster."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from ledgerline.llm.tables import saved


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (a, b: long); component is its smallest node.

    Each round ties the larger neighbours of every node to its smallest neighbour, then does
    the same among smaller neighbours, until only stars around the smallest nodes are left.
    The number of rounds grows with the logarithm of the longest path. Minima are partly
    aggregated before they are shuffled and joined back, so a node with very many links is
    never gathered in one place. Self-links and repeated links do no harm; no links give no rows.
    """
    edges, state = _settled(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")))
    while True:
        both = edges.union(edges.select("b", "a"))
        low = both.groupBy("a").agg(F.least("a", F.min("b")).alias("low"))
        large = both.join(low, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        low = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(low, "a").select(F.explode(F.array(F.struct("a", F.col("low").alias("b")), F.struct(F.col("b").alias("a"), F.col("low").alias("b")))).alias("e"))
        before = state
        edges, state = _settled(small.select("e.a", "e.b").where("a <> b"))
        if state == before:
            break
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(edges.select("b", "b").distinct())


def _settled(links: DataFrame) -> tuple[DataFrame, dict]:
    """The distinct links as a written table, with their count and checksum to tell one round from the next."""
    seen = Observation()
    checksum = F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))
    return saved(links.distinct().observe(seen, F.count("*").alias("links"), checksum.alias("checksum")), "links"), seen.get


def spanning_links(a, b, n: int):
    """Of links between 0..n-1, a subset that keeps what is connected: at most n - 1 of them."""
    parent = list(range(n))

    def root(x: int) -> int:
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    kept = []
    for x, y in zip(a, b, strict=True):
        if (p := root(int(x))) != (q := root(int(y))):
            parent[max(p, q)] = min(p, q)
            kept.append((int(x), int(y)))
    return kept
