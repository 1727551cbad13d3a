"""Groups of documents whose word shingles nearly agree: a size-aware Jaccard join.

Two documents link when the Jaccard similarity of their shingle sets reaches a threshold of
nine tenths or another ratio. Sets are handled by size:

* **Light** sets enumerate their subsets of a fixed size, the overlap that a link needs. Two
  sets that share such a subset are linked; nothing is left to verify, and everyone who
  shares it ties to the smallest member, so a popular subset costs one row a member.
* **Heavy** sets would have too many subsets. A set is dealt into a few more parts than two
  linked sets can differ in elements, so linked sets agree in at least one whole part.
  Documents that share a part form a candidate group; within the group every set scans the
  inverted lists of its shingles and so counts its exact overlap with all others.

The lower the threshold, the smaller are the parts, and the more documents share one by chance or by a
common passage. For thresholds well below nine tenths, candidate groups can instead come from a
``sketch``: groups of minimal hashes, which sets agree in about as often as they are similar.

The boundary is the size at which enumerating subsets starts to cost more than scanning
lists. No candidate is dropped; large candidate groups are cut into blocks, and each task
compares two blocks.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import combinations
from math import ceil, comb

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.components import connected_components, spanning_links
from ledgerline.llm.tables import saved
from ledgerline.llm.words import blank_bytes, grams, mix, slices, split_words

#: Rows of the subset table that cost as much as one candidate's share of list scans.
LIST_COST = 32
#: Shingles a block, each set counting as ``SET_COST`` more; a task scans the lists of two blocks.
BLOCK_SHINGLES = 2_000_000
SET_COST = 500
_SPREAD = np.uint64(0xD1342543DE82EF95)
#: A sketch has so many groups of so many minimal hashes.
SKETCH = (16, 5)


@dataclass(frozen=True)
class Threshold:
    """Sets link when 100 * intersection >= percent * union. Below 70 percent, linked sets can differ in too much to share a part."""

    percent: int = 90
    shingle_words: int = 3

    def __post_init__(self) -> None:
        if not 70 <= self.percent <= 100:
            raise ValueError(f"percent must be from 70 to 100, not {self.percent}")

    def overlap(self, a: int, b: int) -> int:
        """The least intersection of linked sets of these sizes."""
        return -(-self.percent * (a + b) // (100 + self.percent))

    def partners(self, n: int) -> range:
        """Sizes that a set linked with one of size n can have."""
        return range(-(-self.percent * n // 100), 100 * n // self.percent + 1)

    def subsets(self, n: int) -> int:
        return sum(comb(n, n - self.overlap(n, b)) for b in self.partners(n))

    def differences(self, largest: int) -> int:
        """The most elements that are in only one of two linked sets up to this size."""
        return 2 * largest * (100 - self.percent) // (100 + self.percent)

    @property
    def light(self) -> int:
        """The largest size whose subsets cost no more than list scans."""
        n = 1
        while self.subsets(n + 1) <= LIST_COST:
            n += 1
        return n


def jaccard_groups(docs: DataFrame, threshold: Threshold = Threshold(), sketch: bool = False) -> DataFrame:
    """(row, doc_id, n_shingles, component_id, first_row) for every row of ``docs`` (doc_id: long, text).

    Words are runs of anything but blanks, with A-Z in lower case. Shingles are runs of
    ``threshold.shingle_words`` words; a shorter text is one shingle. component_id is the
    smallest doc_id that links lead to, the document's own included. Null, empty and blank
    texts have no shingles and link with nothing. Repeated rows each get a row. A null
    doc_id stays null unless its links lead to a numbered document. ``row`` identifies a document's id
    and text; first_row is that of the group's document with the smallest id.

    All links are found, unless ``sketch`` is set: then each link between large sets with a similarity of 0.8
    is missed with a chance of 1 in 600, more similar ones less often. Shingles and sets are told apart by
    64-bit hashes.
    """
    docs = docs.select(F.xxhash64("doc_id", "text").alias("row"), "doc_id", "text")
    keyed = docs.mapInArrow(lambda b: _keyed_sets(b, threshold, sketch), "row long, doc_id long, n_shingles int, set_key long, subsets array<long>, parts array<long>")
    sets = saved(keyed, "shingle-sets")
    firsts = sets.where("n_shingles > 0").groupBy("set_key").agg(F.min(F.expr(_FIRST)).alias("first"), F.max("n_shingles").alias("size"))
    links = connected_components(_light_links(sets).union(_heavy_links(docs, sets, firsts, threshold)))
    classes = firsts.join(links.withColumnRenamed("node", "set_key"), "set_key", "left").withColumn("component", F.coalesce("component", "set_key"))
    lowest = classes.groupBy("component").agg(F.min("first").alias("first"))
    classes = classes.drop("first").join(lowest, "component").select("set_key", "first")
    out = sets.select("row", "doc_id", F.col("n_shingles").cast("long").alias("n_shingles"), F.when(F.col("n_shingles") > 0, F.col("set_key")).alias("set_key")).join(classes, "set_key", "left")
    return out.select("row", "doc_id", "n_shingles", F.coalesce("first.doc_id", "doc_id").alias("component_id"), F.coalesce("first.row", "row").alias("first_row"))


#: Smallest for the smallest doc_id; rows without one come last.
_FIRST = "struct(doc_id is null as unnumbered, doc_id, row)"


def _shingle_sets(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text."""
    words = split_words(texts, blank_bytes(), lower=True)
    runs = grams(words.hashes, width)
    for begin, end in zip(words.first[:-1], words.first[1:], strict=True):
        if end - begin >= width:
            yield np.unique(runs[begin : end - width + 1])
        else:
            yield grams(words.hashes[begin:end], max(1, end - begin))


def _set_key(shingles: np.ndarray) -> np.ndarray:
    return mix(np.array([shingles.sum(dtype=np.uint64) + np.uint64(len(shingles))])).view(np.int64)[0]


def _keyed_sets(batches: Iterator[pa.RecordBatch], threshold: Threshold, sketch: bool) -> Iterator[pa.RecordBatch]:
    light = threshold.light
    heavy = threshold.partners(light + 1)[0]
    for batch in slices(batches):
        sizes, keys, subsets, parts = [], [], [], []
        for s in _shingle_sets(batch["text"], threshold.shingle_words):
            n = len(s)
            sizes.append(n)
            keys.append(_set_key(s))
            subsets.append(_subset_keys(s, threshold) if 0 < n <= light else None)
            parts.append(None if n < heavy else _sketch_keys(s) if sketch else _part_keys(s, threshold, heavy))
        yield pa.RecordBatch.from_arrays(
            [batch["row"], batch["doc_id"], pa.array(sizes, pa.int32()), pa.array(keys, pa.int64()), pa.array(subsets, pa.list_(pa.int64())), pa.array(parts, pa.list_(pa.int64()))],
            ["row", "doc_id", "n_shingles", "set_key", "subsets", "parts"],
        )


def _subset_keys(s: np.ndarray, threshold: Threshold) -> np.ndarray:
    """A key for each subset that a partner of each size would share.

    The last bit tells whether this set is the larger one of the two sizes. Sets of one size
    have nothing to share but equal roles, so they give both.
    """
    n, total, out = len(s), s.sum(dtype=np.uint64, keepdims=True), []
    for partner in threshold.partners(n):
        if partner > threshold.light:
            break
        dropped = n - threshold.overlap(n, partner)
        chosen = np.array(list(combinations(range(n), dropped)), np.int64).reshape(comb(n, dropped), dropped)
        left = total - s[chosen].sum(axis=1, dtype=np.uint64)
        key = mix(left + mix(np.array([min(n, partner) << 32 | max(n, partner)], np.uint64))) & ~np.uint64(1)
        out += [key | np.uint64(larger) for larger in ((0, 1) if n == partner else (int(n > partner),))]
    return np.concatenate(out).view(np.int64)


@lru_cache
def _size_classes(lowest: int) -> list[int]:
    """Sizes at which the number of parts steps up, each half as large again as the one before."""
    out = [lowest]
    while out[-1] < 1 << 40:
        out.append(ceil(out[-1] * 1.5))
    return out


def _part_keys(s: np.ndarray, threshold: Threshold, lowest: int) -> np.ndarray:
    """Keys of the set's parts, for its own size class and the next if a partner may be there.

    A set is dealt into more parts than linked sets differ in elements. Each element changes one part, so if
    more parts than that have elements, a partner agrees with one of them. Otherwise the set is dealt out anew,
    into more parts. Of two linked sets, both are dealt out as often as the one that needs it less.
    """
    classes, n, out = _size_classes(lowest), len(s), []
    own = int(np.searchsorted(classes, n, "right")) - 1
    for level in (own, own + 1) if threshold.partners(n)[-1] >= classes[own + 1] else (own,):
        differ = threshold.differences(classes[level + 1] - 1)
        m, full = differ + 2, ()
        while len(full) <= differ:
            place = mix(np.array([level << 32 | m], np.uint64))
            part = ((mix(s + place) >> np.uint64(20)) % np.uint64(m)).astype(np.int64)
            sums = np.zeros(m, np.uint64)
            np.add.at(sums, part, s)
            full = np.flatnonzero(np.bincount(part, minlength=m))
            out.append(mix(sums[full] + mix(full.astype(np.uint64) * _SPREAD + place)))
            m += m // 8 + 1
    return np.concatenate(out).view(np.int64)


@lru_cache
def _multipliers() -> np.ndarray:
    return mix(np.arange(1, SKETCH[0] * SKETCH[1] + 1, dtype=np.uint64) * _SPREAD) | np.uint64(1)


def _sketch_keys(s: np.ndarray) -> np.ndarray:
    """Keys of groups of minimal hashes, each under another order of the shingles."""
    lowest = np.array([(s * m).min() for m in _multipliers()]).reshape(SKETCH)
    return mix(grams(lowest.T.copy(), SKETCH[1])[0] + np.arange(1, SKETCH[0] + 1, dtype=np.uint64) * _SPREAD).view(np.int64)


def _light_links(sets: DataFrame) -> DataFrame:
    """Ties each set to the smallest set in the other role that shares one of its subsets."""
    rows = sets.select("set_key", F.explode("subsets").alias("key")).select("set_key", F.expr("key & ~1L").alias("subset"), F.expr("(key & 1L) = 1").alias("larger")).distinct()
    lowest = rows.groupBy("subset").agg(F.min(F.expr("if(larger, null, set_key)")).alias("low"), F.min(F.expr("if(larger, set_key, null)")).alias("high"), F.max("set_key").alias("last"))
    lowest = lowest.where("low is not null and high is not null and (low <> high or low <> last)").drop("last")
    return rows.join(lowest, "subset").select(F.col("set_key").alias("a"), F.expr("if(larger, low, high)").alias("b")).where("a <> b").distinct()


def _heavy_links(docs: DataFrame, sets: DataFrame, firsts: DataFrame, threshold: Threshold) -> DataFrame:
    """Links between large sets, as many as keep connected what is connected."""
    rows = sets.select("set_key", F.explode("parts").alias("part")).where("set_key is not null and part is not null")
    rows = rows.repartition(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), "part")  # one shuffle for minima and join
    shared = rows.groupBy("part").agg(F.min("set_key").alias("low"), F.max("set_key").alias("high")).where("low <> high")
    candidates = rows.join(shared, "part").select(F.col("set_key").alias("a"), F.col("low").alias("b")).where("a <> b").distinct()
    groups = connected_components(candidates)

    # One document stands for each set; its text is read again, so sets needn't be stored. Candidates grow
    # with the documents, so a broadcast would suit small inputs alone.
    members = saved(groups.withColumnRenamed("node", "set_key").join(firsts, "set_key").select("set_key", "component", "size", "first.row"), "candidates")
    blocks = members.groupBy("component").agg(F.ceil(F.sum(F.col("size") + SET_COST) / BLOCK_SHINGLES).cast("int").alias("blocks"))
    members = members.join(blocks, "component").withColumn("block", F.expr("cast(pmod(xxhash64(set_key), blocks) as int)"))
    pairs = F.explode(F.expr("transform(sequence(0, blocks - 1), x -> struct(least(x, block) as x, greatest(x, block) as y))"))
    texts = docs.join(members.hint("merge"), "row").select("set_key", "component", "block", "blocks", "text")
    texts = texts.withColumn("pair", pairs).select("set_key", "component", "block", "pair.x", "pair.y", "text")
    return texts.groupBy("component", "x", "y").applyInPandas(lambda rows: _linked(rows, threshold), "a long, b long")


def _linked(rows: pd.DataFrame, threshold: Threshold) -> pd.DataFrame:
    """Links between the sets of two blocks, found by scanning the inverted lists of their shingles."""
    keys, sets = [], []
    seen = set()
    for begin in range(0, len(rows), 256):
        part = rows.iloc[begin : begin + 256]
        for key, s in zip(part["set_key"], _shingle_sets(pa.array(part["text"], pa.string()), threshold.shingle_words), strict=True):
            if key not in seen:  # repeated rows bring a text again
                seen.add(key)
                keys.append(key)
                sets.append(s)
    if len(sets) < 2:
        return pd.DataFrame({"a": [], "b": []}, dtype="int64")
    order = np.argsort([len(s) for s in sets], kind="stable")
    sets, keys = [sets[i] for i in order], np.array(keys)[order]
    sizes = np.array([len(s) for s in sets])
    owner = np.repeat(np.arange(len(sets), dtype=np.int32), sizes)
    shingles, term = np.unique(np.concatenate(sets), return_inverse=True)
    by_term = np.argsort(term, kind="stable")
    lists, begins = owner[by_term], np.concatenate(([0], np.cumsum(np.bincount(term, minlength=len(shingles)))))
    left, right, at = [], [], 0
    for i, n in enumerate(sizes):
        own = term[at : at + n]
        at += n
        own = own[begins[own + 1] - begins[own] > 1]
        if not len(own):
            continue
        overlap = np.bincount(np.concatenate([lists[begins[t] : begins[t + 1]] for t in own]), minlength=len(sets))
        found = np.flatnonzero((100 + threshold.percent) * overlap[i + 1 :] >= threshold.percent * (n + sizes[i + 1 :])) + i + 1
        left += [i] * len(found)
        right += found.tolist()
    kept = np.array(spanning_links(left, right, len(sets)), np.int64).reshape(-1, 2)
    return pd.DataFrame({"a": keys[kept[:, 0]], "b": keys[kept[:, 1]]})
