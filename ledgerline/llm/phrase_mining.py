"""Collocations: phrases of two or three words that occur together more often than apart.

Counts are kept as tables of runs of one, two and three words. A longer run is tied to its parts
by merge joins: in the order of its first words to the run without its last word, and in the
order of its last words to the run without its first. No table of counts has to fit into memory.

A run of three words can be frequent only if both pairs in it are. So pairs are counted first, and
a table of bits of a fixed size tells tasks which pairs are worth extending. Where two pairs share
a bit, a rare run is counted in vain and dropped later; no frequent one is ever missed.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.llm.tables import saved
from ledgerline.llm.words import Words, grams, mix, slices, split_words

#: Bits of the table that tells frequent pairs, as a power of two: 16 MB whatever the corpus.
PAIR_BITS = 27
#: Shares of a language's phrases that are ranked apart before the best are ranked together.
SHARES = 64


def mine_phrases(docs: DataFrame, least: int = 10, top: int = 2000, contained_percent: int = 50) -> DataFrame:
    """(lang, rank, phrase, a, l, r, n, score) of each language's best phrases.

    ``docs`` has text and lang; no lang counts as ``und``. A-Z count as a-z. Phrases never cross
    ``.,;:!?`` or a line's end. ``a`` is how often the phrase occurs, overlaps included, ``n`` the
    language's number of words. The phrase is cut where ``a * a / (l * r)`` is smallest, with l and r
    the counts of both parts; a millionth of that unit is the score's. Phrases that occur fewer than
    ``least`` times are left out, and so are those that lie within a longer one at least
    ``contained_percent`` of the time. Texts that are null, empty or without pairs add only
    their words to n. Repeated rows count each time; without phrases there are no rows.
    """
    texts = docs.select("text", F.coalesce("lang", F.lit("und")).alias("lang"))
    counts = texts.mapInArrow(_counted_words_and_pairs, "lang string, word string, x long, y long, n long")
    counts = counts.groupBy("lang", "word", "x", "y").agg(F.sum("n").alias("n"))
    counts = saved(counts.where((F.col("n") >= least) | F.col("x").isNull()), "word-counts")
    totals = counts.where("x is null").select("lang", F.col("n").alias("total"))
    words = counts.where("word is not null").select("x", "lang", "word", "n")
    pairs = counts.where("y is not null").select("x", "y", "n").mapInArrow(_keyed, "pair long, x long, y long, a long")

    frequent = docs.sparkSession.sparkContext.broadcast(_bits(pairs))
    triples = texts.mapInArrow(lambda b: _counted_triples(b, frequent.value), "head long, tail long, n long")
    triples = saved(triples.groupBy("head", "tail").agg(F.sum("n").alias("a")).where(F.col("a") >= least), "triple-counts")

    first = words.select("x", "lang", F.col("word").alias("x_word"), F.col("n").alias("x_n"))
    second = words.select(F.col("x").alias("y"), F.col("word").alias("y_word"), F.col("n").alias("y_n"))
    pairs = saved(pairs.join(first.hint("merge"), "x").join(second.hint("merge"), "y"), "named-pairs")
    longer = triples.select(F.col("head").alias("pair"), "a").union(triples.select("tail", "a")).groupBy("pair").agg(F.max("a").alias("longer"))
    free = pairs.join(longer.hint("merge"), "pair", "left").where(f"longer is null or 100 * longer < {int(contained_percent)} * a")
    two = free.select("lang", F.concat_ws(" ", "x_word", "y_word").alias("phrase"), "a", F.array(F.struct(F.col("x_n").alias("l"), F.col("y_n").alias("r"))).alias("cuts"))

    head = pairs.select(F.col("pair").alias("head"), "lang", "x_word", F.col("y_word").alias("middle"), "x_n", F.col("a").alias("head_n"))
    tail = pairs.select(F.col("pair").alias("tail"), "y_word", "y_n", F.col("a").alias("tail_n"))
    cuts = F.array(F.struct(F.col("x_n").alias("l"), F.col("tail_n").alias("r")), F.struct(F.col("head_n").alias("l"), F.col("y_n").alias("r")))
    three = triples.join(head.hint("merge"), "head").join(tail.hint("merge"), "tail")
    three = three.select("lang", F.concat_ws(" ", "x_word", "middle", "y_word").alias("phrase"), "a", cuts.alias("cuts"))

    # Decimals of 38 digits hold the products exactly. Of equal scores the first cut stays.
    score = "(1000000 * cast(a as decimal(15,0)) * a) div (cast(c.l as decimal(18,0)) * c.r)"
    scored = two.union(three).withColumn("cut", F.expr(f"array_min(transform(cuts, (c, k) -> struct(cast({score} as long) as score, k, c.l, c.r)))"))
    # The best phrases are among the best of each share, so that no task sees all phrases of a language.
    scored = scored.withColumn("share", F.pmod(F.xxhash64("phrase"), F.lit(SHARES)))
    best_first = lambda *keys: F.row_number().over(Window.partitionBy(*keys).orderBy(F.desc("cut.score"), F.desc("a"), "phrase"))
    ranked = scored.withColumn("rank", best_first("lang", "share")).where(F.col("rank") <= top)
    ranked = ranked.withColumn("rank", best_first("lang")).where(F.col("rank") <= top)
    return ranked.join(totals, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "cut.l", "cut.r", F.col("total").alias("n"), "cut.score")


@cache
def _breaks() -> tuple[np.ndarray, np.ndarray]:
    """For each byte: whether it parts words, and whether it parts pieces that no phrase crosses."""
    pieces = np.zeros(256, bool)
    pieces[[*b".,;:!?", *range(10, 14)]] = True
    words = pieces.copy()
    words[[9, 32]] = True
    return words, pieces


def _read(batch: pa.RecordBatch) -> tuple[Words, np.ndarray, np.ndarray]:
    """Words of a batch, their hashes (which differ between languages), and the piece that each lies in."""
    by_word, by_piece = _breaks()
    words = split_words(batch["text"], by_word, lower=True)
    langs = pc.dictionary_encode(batch["lang"])
    seeds = np.array([int.from_bytes(sha256(lang.encode()).digest()[:8]) for lang in langs.dictionary.to_pylist()], np.uint64)
    owner = words.text_of_word()
    hashes = mix(words.hashes ^ seeds[langs.indices.to_numpy()][owner])
    piece = np.cumsum(by_piece[words.data])[words.starts] + owner  # both only ever rise, so two words share the sum only if they share both
    return words, hashes, piece


def _counted_words_and_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts of a slice of texts: of all words of a language, of each word (x), and of each pair of neighbours (x, y)."""
    for batch in slices(batches):
        words, hashes, piece = _read(batch)
        langs = pc.dictionary_encode(batch["lang"])
        each = np.bincount(langs.indices.to_numpy(), np.diff(words.first), len(langs.dictionary)).astype(np.int64)
        _, first, n = np.unique(hashes, return_index=True, return_counts=True)
        spelled = [words.data[s:e].tobytes().decode() for s, e in zip(words.starts[first], words.ends[first], strict=True)]
        lang = batch["lang"].take(pa.array(words.text_of_word()[first]))
        beside = np.flatnonzero(piece[1:] == piece[:-1])
        _, at, pairs = np.unique(grams(hashes, 2)[beside], return_index=True, return_counts=True)
        at = beside[at]
        yield _rows(lang=langs.dictionary, word=None, x=None, y=None, n=each)
        yield _rows(lang=lang, word=pa.array(spelled, pa.string()), x=hashes[first], y=None, n=n)
        yield _rows(lang=None, word=None, x=hashes[at], y=hashes[at + 1], n=pairs)


def _rows(**columns) -> pa.RecordBatch:
    size = len(columns["n"])
    kind = lambda name: pa.string() if name in ("lang", "word") else pa.int64()
    made = lambda name, c: pa.nulls(size, kind(name)) if c is None else c.cast(kind(name)) if isinstance(c, pa.Array) else pa.array(c.view(np.int64))
    return pa.RecordBatch.from_arrays([made(name, c) for name, c in columns.items()], list(columns))


def _keyed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pairs with the key that :func:`_counted_triples` gives them."""
    for batch in batches:
        x, y = (batch[c].to_numpy(zero_copy_only=False).astype(np.int64).view(np.uint64) for c in ("x", "y"))
        key = grams(np.stack((x, y), 1).ravel(), 2)[::2]
        yield pa.RecordBatch.from_arrays([pa.array(key.view(np.int64)), batch["x"], batch["y"], batch["n"]], ["pair", "x", "y", "a"])


def _bits(pairs: DataFrame) -> np.ndarray:
    """A table of ``2 ** PAIR_BITS`` bits, with that of each pair set; 64 to a number."""
    places = pairs.select(F.shiftrightunsigned("pair", 64 - PAIR_BITS).alias("place"))
    bits = F.expr("bit_or(shiftleft(1L, cast(place % 64 as int)))").alias("bits")
    words = places.groupBy(F.shiftright("place", 6).alias("at")).agg(bits).toArrow()
    table = np.zeros(1 << (PAIR_BITS - 6), np.int64)
    table[words["at"].to_numpy()] = words["bits"].to_numpy()
    return table


def _counted_triples(batches: Iterator[pa.RecordBatch], frequent: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Counts of runs of three words in a slice of texts, named by the keys of both pairs in them."""
    for batch in slices(batches):
        _, hashes, piece = _read(batch)
        pairs = grams(hashes, 2)
        place = (pairs >> np.uint64(64 - PAIR_BITS)).astype(np.int64)
        known = (frequent[place >> 6] >> (place & 63)) & 1 == 1
        at = np.flatnonzero(known[:-1] & known[1:] & (piece[2:] == piece[:-2]))
        _, first, n = np.unique(grams(hashes, 3)[at], return_index=True, return_counts=True)
        at = at[first]
        yield pa.RecordBatch.from_arrays([pa.array(pairs[at].view(np.int64)), pa.array(pairs[at + 1].view(np.int64)), pa.array(n)], ["head", "tail", "n"])
