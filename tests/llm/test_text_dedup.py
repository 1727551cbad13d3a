"""Jaccard groups and repeated passages against plain versions."""

import time
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from corpus import documents, gibberish, lowest_reachable, odd_documents, words

from ledgerline.llm.components import connected_components
from ledgerline.llm.jaccard_join import Threshold, _part_keys, jaccard_groups
from ledgerline.llm.substring_dedup import remove_repeats
from ledgerline.llm.words import blank_bytes, split_words


def shingles(text, width):
    w = words(text, lower=True)
    return {tuple(w[i : i + width]) for i in range(len(w) - width + 1)} if len(w) >= width else {tuple(w)} if w else set()


def expected_groups(rows, threshold):
    sets = [shingles(r.text, threshold.shingle_words) for r in rows]
    links = [(i, j) for i, a in enumerate(sets) for j, b in enumerate(sets[:i]) if a & b and 100 * len(a & b) >= threshold.percent * len(a | b)]
    low, ids = lowest_reachable(len(rows), links), {}
    for i, r in enumerate(rows):
        if r.doc_id is not None:
            ids[low[i]] = min(ids.get(low[i], r.doc_id), r.doc_id)
    return Counter((r.doc_id, len(s), ids.get(low[i])) for i, (r, s) in enumerate(zip(rows, sets, strict=True)))


def found_groups(docs, threshold):
    return Counter(map(tuple, jaccard_groups(docs, threshold).select("doc_id", "n_shingles", "component_id").collect()))


def edited(text, places, seed):
    text = list(text)
    for i in np.random.default_rng(seed).integers(len(text), size=places):
        text[i] = f"new{seed}"
    return text


@pytest.mark.parametrize("threshold", [Threshold(), Threshold(80, 5)])
def test_groups_of_all_sizes_equal_pairwise_comparison(spark, threshold):
    texts = []
    for seed, n in enumerate([3, 9, 12, 17, 19, 20, 21, 22, 25, 40, 90, 300]):
        base = gibberish(n, seed, 5000)
        texts += [base, base[:-1], base + ["more"], base[1:-1], edited(base, 1, seed), edited(base, max(1, n // 60), seed + 50)]
    docs = documents(spark, [" ".join(t) for t in texts])
    assert found_groups(docs, threshold) == expected_groups(docs.collect(), threshold)


def test_long_texts_share_parts_only_if_similar():
    rng, threshold = np.random.default_rng(5), Threshold()
    lowest = threshold.partners(threshold.light + 1)[0]
    keys = lambda s: set(_part_keys(np.unique(s), threshold, lowest).tolist())
    for n in (3_000, 40_000, 300_000):
        a, b = rng.integers(1 << 63, size=(2, n)).astype(np.uint64)
        near = np.concatenate([a[: n - n // 20], b[: n // 20]])  # a twentieth changed: a similarity of 0.905
        assert keys(a) & keys(near)
        assert not keys(a) & keys(b)


def test_book_length_texts(spark):
    books = [gibberish(40_000, seed, 10**6) for seed in range(12)]
    docs = documents(spark, [" ".join(t) for b in books for t in (b, edited(b, 300, 99))])
    begun = time.monotonic()
    found = {r.doc_id: r.component_id for r in jaccard_groups(docs).collect()}
    assert found == {i: i - (i + 1) % 2 for i in range(1, 25)}
    assert time.monotonic() - begun < 60


def test_sketch_finds_similar_documents(spark):
    texts = [edited(gibberish(200, n, 5000), k, n + k) for n in range(30) for k in (0, 1, 3)]
    docs = documents(spark, [" ".join(t) for t in texts])
    found = Counter(map(tuple, jaccard_groups(docs, Threshold(80, 5), sketch=True).select("doc_id", "n_shingles", "component_id").collect()))
    assert sum((found & expected_groups(docs.collect(), Threshold(80, 5))).values()) >= 0.97 * len(texts)


def test_groups_of_odd_rows(spark):
    docs = odd_documents(spark)
    assert found_groups(docs, Threshold()) == expected_groups(docs.collect(), Threshold())


def test_no_documents_no_groups(spark):
    assert jaccard_groups(documents(spark, ["a"]).limit(0)).count() == 0


def test_components_of_paths_stars_and_loops(spark):
    links = [(i, i + 1) for i in range(1, 40)] + [(100, i) for i in range(101, 160)] + [(200, 201), (201, 202), (202, 200), (300, 300)]
    found = dict(map(tuple, connected_components(spark.createDataFrame(links, "a long, b long")).collect()))
    assert found == {i: 1 for i in range(1, 41)} | {i: 100 for i in range(100, 160)} | {i: 200 for i in (200, 201, 202)}


def expected_remains(rows, n=13):
    first = {}
    for r in rows:
        w = words(r.text)
        for i in range(len(w) - n + 1) if r.doc_id is not None else ():
            first[tuple(w[i : i + n])] = min(first.get(tuple(w[i : i + n]), r.doc_id), r.doc_id)
    out = Counter()
    for r in rows:
        w = words(r.text)
        stays = [True] * len(w)
        for i in range(len(w) - n + 1) if r.doc_id is not None else ():
            if first[tuple(w[i : i + n])] < r.doc_id:
                stays[i : i + n] = [False] * n
        out[r.doc_id, len(w), len(w) - sum(stays), " ".join(x for x, s in zip(w, stays, strict=True) if s)] += 1
    return out


def test_repeats_equal_comparison_of_all_runs(spark):
    passage, texts = gibberish(30, 1), []
    for seed in range(40):
        own = gibberish(60, seed + 10, 60)
        texts.append(own[:20] + passage[seed % 9 : 9 + seed % 22] + own[20:])
    docs = documents(spark, [" ".join(t) for t in texts] + ["a " * 40, "a " * 12, "a " * 13])
    assert Counter(map(tuple, remove_repeats(docs).collect())) == expected_remains(docs.collect())


def test_repeats_in_odd_rows(spark):
    docs = odd_documents(spark)
    assert Counter(map(tuple, remove_repeats(docs).collect())) == expected_remains(docs.collect())
    assert remove_repeats(docs.limit(0)).count() == 0


def test_words_longer_than_a_hash_segment_are_told_apart():
    texts = pa.array(["y" * 300_000, "y" * 300_001, "y" * 300_000, "y"])
    a, b, c, d = split_words(texts, blank_bytes()).hashes
    assert a == c and len({a, b, d}) == 3
