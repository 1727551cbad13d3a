"""Near-duplicate vectors, found by a forest of random-projection trees.

Every tree splits the vectors again and again by their place along a random direction. Vectors
near a split go to both sides, so neighbours seldom part, and a pair that one tree parts
meets in another. Splits go round large groups of near copies: a node that no split divides
without parting many of its links stays whole, as a leaf of any size. Only vectors in one leaf
are compared, all of them, by exact cosine.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from math import ceil, log2

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.components import connected_components, spanning_links
from ledgerline.llm.tables import saved
from ledgerline.llm.vectors import comparable, matrix, sampled

#: Vectors from which the splits are learned.
SAMPLE = 50_000
#: Vectors of a leaf and label that are compared as one block; larger leaves are compared block by block.
BLOCK = 4000
#: Vectors of a node among which links are looked for, and the share of these links that a split may part.
PROBED, PARTED = 1000, 0.06
#: Levels beyond those of an even tree, for splits away from the middle.
EXTRA_LEVELS = 3


@dataclass(frozen=True)
class Tree:
    """Node i splits along directions[i]; what lies above low[i] goes to 2i + 2, below high[i] to 2i + 1.

    Where both are infinite, the node stays whole and goes to 2i + 1.
    """

    directions: np.ndarray
    low: np.ndarray
    high: np.ndarray


def near_duplicates(vectors: DataFrame, threshold: float = 0.93, trees: int = 6, leaf: int = 2000, spill: float = 0.05) -> DataFrame:
    """(vec_id, n_links, component_id, kept) for every row of ``vectors`` (vec_id: long, label, embedding).

    Two rows link if their labels are equal and the cosine of their embeddings is at least
    ``threshold``. n_links counts the rows linked to this one, component_id is the smallest vec_id
    that links lead to, its own included, and kept tells whether that is its own. Rows whose label
    or embedding is null, whose components are all zero or include null or non-finite ones, and
    embeddings of another length than most have no links. Equal rows count as links of each other.

    The forest may miss a pair whose every tree parts it; ``trees`` and ``spill``, the share of
    vectors on either side of a split that go both ways, lower that chance.
    """
    rows = vectors.select("vec_id", "label", "embedding")
    able = comparable(rows.where("label is not null")).where("exists(embedding, x -> x <> 0)").withColumn("class", F.xxhash64("label", "embedding"))
    classes = saved(able.groupBy("class").agg(F.any_value("label").alias("label"), F.any_value("embedding").alias("embedding"), F.count("*").alias("copies"), F.min("vec_id").alias("low")), "vector-classes")
    total = classes.count()
    forest = vectors.sparkSession.sparkContext.broadcast(_grown(sampled(classes, SAMPLE, total), total, trees, leaf, spill, threshold))
    placed = classes.select("class", "label", "embedding", "copies").mapInArrow(
        lambda b: _placed(b, forest.value), f"class long, label {dict(rows.dtypes)['label']}, embedding array<double>, copies long, leaves array<int>"
    )
    placed = placed.withColumn("leaf", F.explode("leaves"))
    sizes = placed.groupBy("label", "leaf").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    placed = placed.join(sizes, ["label", "leaf"]).withColumn("block", F.expr("cast(pmod(class, blocks) as int)"))
    placed = placed.withColumn("pair", F.explode(F.expr("transform(sequence(0, blocks - 1), x -> struct(least(x, block) as x, greatest(x, block) as y))"))).select("*", "pair.x", "pair.y").drop("pair", "blocks")
    found = saved(placed.groupBy("label", "leaf", "x", "y").applyInPandas(lambda rows: _linked(rows, threshold), "a long, b long, links long"), "vector-links")

    links = found.where("b is null").groupBy("a").agg(F.sum("links").alias("links"))
    groups = connected_components(found.where("b is not null").select("a", "b"))
    classes = classes.select("class", "copies", "low").join(links.withColumnRenamed("a", "class"), "class", "left").join(groups.withColumnRenamed("node", "class"), "class", "left")
    classes = classes.withColumn("component", F.coalesce("component", "class"))
    lowest = classes.groupBy("component").agg(F.min("low").alias("component_id"))
    classes = classes.join(lowest, "component").select("class", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), "component_id")
    # Rows that can't be compared find no class.
    out = rows.withColumn("class", F.xxhash64("label", "embedding")).join(classes, "class", "left")
    out = out.select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id"))
    return out.withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))


def _unit(vectors: np.ndarray) -> np.ndarray:
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def _grown(sample: np.ndarray, total: int, trees: int, leaf: int, spill: float, threshold: float) -> list[Tree]:
    """Trees with leaves of about ``leaf`` vectors, as far as the sample can tell and near copies allow."""
    least = max(100, leaf * len(sample) / max(total, 1))
    depth = ceil(log2(len(sample) / least)) + EXTRA_LEVELS if len(sample) > least else 0
    sample = _unit(sample) if len(sample) else sample
    return [_tree(sample, depth, least, spill, threshold, np.random.default_rng(seed)) for seed in range(trees)]


def _tree(sample: np.ndarray, depth: int, least: float, spill: float, threshold: float, random: np.random.Generator) -> Tree:
    nodes = 2**depth - 1
    directions, low, high = np.zeros((nodes, sample.shape[1] if nodes else 0)), np.full(nodes, np.inf), np.full(nodes, np.inf)
    inside = {0: sample}
    for i in range(nodes):
        points = inside.pop(i)
        cut = _cut(points, spill, threshold, random) if len(points) > least else None
        if cut is None:
            inside[2 * i + 1], inside[2 * i + 2] = points, points[:0]
            continue
        directions[i], low[i], middle, high[i] = cut
        places = points @ directions[i]
        inside[2 * i + 1], inside[2 * i + 2] = points[places <= middle], points[places > middle]
    return Tree(directions, low, high)


def _cut(points: np.ndarray, spill: float, threshold: float, random: np.random.Generator) -> tuple[np.ndarray, float, float, float] | None:
    """Direction, low end, middle and high end of the split that parts the fewest links; None if that is too many."""
    probed = points[random.permutation(len(points))[:PROBED]]
    a, b = np.nonzero(np.triu(probed @ probed.T >= threshold, 1))
    best, fewest, shares = None, PARTED, np.array((0.5, 0.4, 0.6, 0.3, 0.7, 0.2, 0.8))
    for direction in random.normal(size=(8, points.shape[1])):
        places = points @ direction
        along = probed @ direction
        p, q = np.minimum(along[a], along[b]), np.maximum(along[a], along[b])
        for low, middle, high in np.quantile(places, np.clip((shares - spill, shares, shares + spill), 0, 1)).T:
            parted = np.mean((p <= low) & (q > high)) if len(a) else 0.0
            if parted < fewest:
                best, fewest = (direction, low, middle, high), parted
            if not fewest:
                return best
    return best


def _placed(batches: Iterator[pa.RecordBatch], forest: list[Tree]) -> Iterator[pa.RecordBatch]:
    """Vectors at length 1, with the leaves of all trees that hold them, in order."""
    for batch in batches:
        if not batch.num_rows:
            continue
        units = _unit(matrix(batch["embedding"]))
        rows, leaves = [], []
        for t, tree in enumerate(forest):
            row, node = np.arange(len(units)), np.zeros(len(units), np.int64)
            for _ in range(int(log2(len(tree.low) + 1))):
                places = np.einsum("ij,ij->i", units[row], tree.directions[node])
                left, right = places <= tree.high[node], places > tree.low[node]
                row, node = np.concatenate((row[left], row[right])), np.concatenate((2 * node[left] + 1, 2 * node[right] + 2))
            rows.append(row)
            leaves.append(node - len(tree.low) + t * (len(tree.low) + 1))
        row, leaf = np.concatenate(rows), np.concatenate(leaves)
        order = np.lexsort((leaf, row))
        lists = pa.ListArray.from_arrays(np.concatenate(([0], np.cumsum(np.bincount(row, minlength=len(units))))).astype(np.int32), pa.array(leaf[order].astype(np.int32)))
        values = pa.ListArray.from_arrays((np.arange(len(units) + 1) * units.shape[1]).astype(np.int32), pa.array(units.ravel()))
        yield pa.RecordBatch.from_arrays([batch["class"], batch["label"], values, batch["copies"], lists], ["class", "label", "embedding", "copies", "leaves"])


def _linked(rows: pd.DataFrame, threshold: float) -> pd.DataFrame:
    """Numbers of links, and enough links to connect what is connected, between two blocks of a leaf.

    A pair counts in the first leaf that holds both vectors, so it counts once in the whole forest.
    """
    x, y, leaf = (int(rows[c].iloc[0]) for c in ("x", "y", "leaf"))
    units, copies, keys, block = np.stack(rows["embedding"]), rows["copies"].to_numpy(np.float64), rows["class"].to_numpy(), rows["block"].to_numpy()
    left, right = np.flatnonzero(block == x), np.flatnonzero(block == y)
    near = np.empty((len(left), len(right)), bool)
    for begin in range(0, len(left), 512):
        near[begin : begin + 512] = units[left[begin : begin + 512]] @ units[right].T >= threshold
    if x == y:
        near = np.triu(near, 1)
    if near.any():
        first, second = (_holders(rows["leaves"].iloc[side], leaf, some) for side, some in ((left, near.any(axis=1)), (right, near.any(axis=0))))
        for earlier in first.keys() & second.keys():
            near[np.ix_(first[earlier], second[earlier])] = False
    counts = np.zeros(len(rows))
    for begin in range(0, len(left), 512):
        part = near[begin : begin + 512].astype(np.float64)
        counts[left[begin : begin + 512]] += part @ copies[right]
        counts[right] += copies[left[begin : begin + 512]] @ part
    kept = np.array(spanning_links(*_connecting(near, left, right), len(rows)), np.int64).reshape(-1, 2)
    some = np.flatnonzero(counts)
    ties = pd.DataFrame({"a": keys[kept[:, 0]], "b": keys[kept[:, 1]]}).astype("Int64").assign(links=pd.NA)
    return pd.concat([pd.DataFrame({"a": keys[some], "b": pd.NA, "links": counts[some].astype(np.int64)}).astype("Int64"), ties.astype("Int64")])


def _holders(leaves: pd.Series, before: int, some: np.ndarray) -> dict[int, np.ndarray]:
    """Which of some vectors each leaf before the given one holds."""
    row, leaf = np.repeat(np.arange(len(leaves)), leaves.map(len)), np.concatenate(leaves.to_numpy())
    wanted = (leaf < before) & some[row]
    row, leaf = row[wanted], leaf[wanted]
    order = np.argsort(leaf, kind="stable")
    found, begins = np.unique(leaf[order], return_index=True)
    return dict(zip(found.tolist(), np.split(row[order], begins[1:]), strict=False))


def _connecting(near: np.ndarray, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Of the links in a matrix, few that connect all that it connects, found by walking from row to column and back."""
    across, a, b = np.ascontiguousarray(near.T), [np.empty(0, np.int64)], [np.empty(0, np.int64)]
    rows, columns = near.any(axis=1), near.any(axis=0)
    for start in np.flatnonzero(rows):
        if not rows[start]:
            continue
        rows[start], ahead = False, [(True, start)]
        while ahead:
            is_row, i = ahead.pop()
            links, free = (near, columns) if is_row else (across, rows)
            found = np.flatnonzero(links[i] & free)
            free[found] = False
            ahead += [(not is_row, j) for j in found]
            mine = np.full(len(found), i)
            a.append(left[mine if is_row else found])
            b.append(right[found if is_row else mine])
    return np.concatenate(a), np.concatenate(b)
