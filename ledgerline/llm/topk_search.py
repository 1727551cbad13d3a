"""Exact search for the vectors with the largest inner products, by distance to pivots.

Vectors get one more component that brings all to the same length. The largest inner products
then belong to the nearest vectors, and distances obey the triangle inequality. Each vector is
filed under its nearest pivot, in rings by its distance to it. A query first learns from a
sample how near its k-th neighbour must be at least; a ring that lies farther away, by the
pivot's distances alone, can't hold any better one and is skipped.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.llm.tables import saved
from ledgerline.llm.vectors import comparable, matrix, sampled

PIVOTS = 16
#: Vectors that every query is compared with first.
SAMPLE = 4000
#: Rings between a pivot and the farthest vector.
RINGS = 8
#: Vectors of a ring, and queries, that one task compares.
CELL = 20_000


@dataclass(frozen=True)
class Pivots:
    points: np.ndarray
    radius: float  # the length that all vectors are brought to

    def distances(self, vectors: np.ndarray) -> np.ndarray:
        """From every vector to every pivot."""
        squares = 2 * self.radius**2 - 2 * lifted(vectors, self.radius) @ self.points.T
        return np.sqrt(np.maximum(squares, 0))

    def ring(self, distances: np.ndarray) -> np.ndarray:
        return np.minimum(distances / max(2 * self.radius, 1e-9) * RINGS, RINGS - 1).astype(np.int64)


def lifted(vectors: np.ndarray, radius: float) -> np.ndarray:
    """Vectors with one more component, all of the same length."""
    rest = np.sqrt(np.maximum(radius**2 - (vectors**2).sum(axis=1), 0))
    return np.column_stack((vectors, rest))


def largest_products(vectors: DataFrame, is_query: Column, k: int = 10, scale: int = 1024) -> DataFrame:
    """(query_id, rank, vec_id, score): for each query row the k rows with the highest inner products.

    Components x of ``vectors`` (vec_id: long, embedding) count as floor(scale * x), so scores are exact
    integers. A query's own row is no candidate; other rows are, even equal ones. Ties go to the
    smaller vec_id. With fewer candidates, all are returned. Rows whose embedding is null, has null or
    non-finite components, or another length than most take no part.
    """
    able = comparable(vectors.select("vec_id", "embedding"))
    copy = F.row_number().over(Window.partitionBy("vec_id").orderBy(F.xxhash64("embedding")))
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("double"))
    able = saved(able.select("vec_id", copy.alias("copy"), whole.alias("embedding"), F.coalesce(is_query, F.lit(False)).alias("query")), "whole-vectors")
    facts = able.agg(F.count("*"), F.max(F.aggregate("embedding", F.lit(0.0), lambda s, x: s + x * x)), F.count_if("query")).first()
    if not facts[2]:
        return able.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    radius, context = float(np.sqrt(facts[1])), able.sparkSession.sparkContext
    sample = sampled(able, SAMPLE, facts[0])
    pivots = context.broadcast(Pivots(lifted(sample[:PIVOTS], radius), radius))
    filed = able.mapInArrow(lambda b: _filed(b, pivots.value), "vec_id long, copy int, embedding array<double>, pivot int, ring int, distance double")
    filed = saved(filed, "filed-vectors")
    rings = filed.groupBy("pivot", "ring").agg(F.min("distance").alias("near"), F.max("distance").alias("far"), F.ceil(F.count("*") / CELL).cast("int").alias("parts"))
    known = context.broadcast((sample, rings.toPandas()))

    queries = able.where("query").select("vec_id", "copy", "embedding")
    reach = queries.mapInArrow(lambda b: _reach(b, pivots.value, *known.value, k), "vec_id long, copy int, embedding array<double>, least double, pivot int, ring int, parts int")
    blocks = -(-facts[2] // CELL)
    reach = reach.withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))).withColumn("block", F.pmod(F.xxhash64("vec_id", "copy"), F.lit(blocks)))
    cells = filed.join(F.broadcast(rings.select("pivot", "ring", "parts")), ["pivot", "ring"]).withColumn("part", F.expr("cast(pmod(xxhash64(vec_id, copy), parts) as int)"))
    cells = cells.withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long"))))
    cell = ["pivot", "ring", "part", "block"]
    found = reach.select(*cell, "vec_id", "copy", "embedding", "least").groupBy(*cell).cogroup(cells.select(*cell, "vec_id", "copy", "embedding").groupBy(*cell))
    found = found.applyInPandas(lambda q, v: _best(q, v, k), "query_id long, query_copy int, vec_id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id", "query_copy").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def _filed(batches: Iterator[pa.RecordBatch], pivots: Pivots) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if batch.num_rows:
            distances = pivots.distances(matrix(batch["embedding"]))
            pivot = distances.argmin(axis=1)
            nearest = distances[np.arange(len(pivot)), pivot]
            yield pa.RecordBatch.from_arrays(
                [batch["vec_id"], batch["copy"], batch["embedding"], pa.array(pivot.astype(np.int32)), pa.array(pivots.ring(nearest).astype(np.int32)), pa.array(nearest)],
                ["vec_id", "copy", "embedding", "pivot", "ring", "distance"],
            )


def _reach(batches: Iterator[pa.RecordBatch], pivots: Pivots, sample: np.ndarray, rings: pd.DataFrame, k: int) -> Iterator[pa.RecordBatch]:
    """Each query once for every ring that may hold one of its best, with the least score that these have."""
    for batch in batches:
        if not batch.num_rows:
            continue
        queries = matrix(batch["embedding"])
        least = np.full(len(queries), -np.inf)
        if len(sample) > k:  # the sample may hold the query itself, so one more is needed
            least = np.partition(queries @ sample.T, -k - 1, axis=1)[:, -k - 1]
        squares = (queries**2).sum(axis=1)
        limit = np.sqrt(np.maximum(squares + pivots.radius**2 - 2 * least, 0)) * (1 + 1e-9) + 1e-3
        # Queries aren't lifted: their own place in the added component is 0.
        flat = np.sqrt(np.maximum(squares[:, None] + pivots.radius**2 - 2 * queries @ pivots.points[:, :-1].T, 0))[:, rings["pivot"]]
        query, ring = np.nonzero((flat - rings["far"].to_numpy() <= limit[:, None]) & (rings["near"].to_numpy() - flat <= limit[:, None]))
        columns = [pa.array(rings[c].to_numpy()[ring].astype(np.int32)) for c in ("pivot", "ring", "parts")]
        taken = pa.array(query)
        yield pa.RecordBatch.from_arrays([batch[c].take(taken) for c in ("vec_id", "copy", "embedding")] + [pa.array(least[query]), *columns], ["vec_id", "copy", "embedding", "least", "pivot", "ring", "parts"])


def _best(queries: pd.DataFrame, vectors: pd.DataFrame, k: int) -> pd.DataFrame:
    """The best candidates of each query in one cell, ties at the end included."""
    out = []
    if len(queries) and len(vectors):
        ids, copies, candidates = vectors["vec_id"].to_numpy(), vectors["copy"].to_numpy(), np.stack(vectors["embedding"])
        order = np.lexsort((copies, ids))
        ids, copies, candidates = ids[order], copies[order], candidates[order]
        for begin in range(0, len(queries), 256):
            part = queries.iloc[begin : begin + 256]
            scores = np.stack(part["embedding"]) @ candidates.T
            scores[(part["vec_id"].to_numpy()[:, None] == ids) & (part["copy"].to_numpy()[:, None] == copies)] = -np.inf
            for i, least in enumerate(part["least"]):
                good = np.flatnonzero((scores[i] >= least) & np.isfinite(scores[i]))
                good = good[np.argsort(-scores[i][good], kind="stable")[:k]]
                out.append(pd.DataFrame({"query_id": part["vec_id"].iloc[i], "query_copy": part["copy"].iloc[i], "vec_id": ids[good], "score": scores[i][good].astype(np.int64)}))
    return pd.concat(out) if out else pd.DataFrame({"query_id": [], "query_copy": [], "vec_id": [], "score": []}, dtype="int64")
