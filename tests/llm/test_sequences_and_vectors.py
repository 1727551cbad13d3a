"""Mixing, packing and vector search against plain versions; the pipeline from end to end."""

import os
from collections import Counter, defaultdict

import numpy as np
import pytest
from corpus import documents, lowest_reachable, odd_documents
from pyspark.sql import functions as F

import corpus_pipeline
from ledgerline.llm.embedding_neardup import near_duplicates
from ledgerline.llm.packing import pack_documents, sequence_lengths
from ledgerline.llm.source_mixing import mix_sources
from ledgerline.llm.topk_search import largest_products


def test_targets_respect_weights_and_limits(spark):
    docs = documents(spark, ["w " * 10, "w " * 10, "w " * 100, "w " * 300], source=["a", "a", "b", None])
    rows = {r.doc_id: r for r in mix_sources(docs).collect()}
    # 630 words to share by 3:1:2; source a can give 40 at most, so b and null share 590 by 1:2, and b gets 197.
    assert [rows[i].target for i in (1, 2, 3, 4)] == pytest.approx([40, 40, 590 / 3, 590 * 2 / 3])
    assert [rows[i].taken for i in (1, 2, 3, 4)] == [20, 20, 197, 393]


def test_mix_cuts_each_source_at_its_target(spark):
    docs = documents(spark, [f"word{i} " * (i % 50) for i in range(400)], source=["xyz"[i * i % 3] for i in range(400)]).union(odd_documents(spark))
    rows = mix_sources(docs).collect()
    assert Counter(map(tuple, rows)) == Counter(map(tuple, mix_sources(docs.repartition(3)).collect()))
    taken, size = defaultdict(int), {}
    for r in rows:
        assert 0 <= r.taken <= 2 * r.size
        taken[r.source_size, r.target] += r.taken
    assert all(abs(n - target) <= 1 for (_, target), n in taken.items())
    assert mix_sources(docs.limit(0)).count() == 0


def test_pieces_hold_every_id_once(spark):
    from tokenizers import Tokenizer

    path = f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json"
    docs = documents(spark, ["Hello, world! It's 2024", "<|endoftext|> odd\x1cbreak here", "été " * 3000]).union(odd_documents(spark))
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in pack_documents(docs.coalesce(1), path).collect():
        pieces[r.doc_id, r.doc_tokens].append((r.start, r.length, np.frombuffer(r.ids, "<u4").tolist()))
        sequences[r.sequence_id].append((r.offset, r.length))
    tokenizer = Tokenizer.from_file(path)
    wanted = Counter()
    for r in docs.collect():
        ids = [*tokenizer.encode(r.text or "", add_special_tokens=False).ids, 2]
        wanted.update((r.doc_id, len(ids), i, x) for i, x in enumerate(ids))
    assert Counter((*key, start + i, x) for key, found in pieces.items() for start, _, ids in found for i, x in enumerate(ids)) == wanted
    for found in sequences.values():
        found.sort()
        assert [o for o, _ in found] == np.cumsum([0, *(n for _, n in found)])[:-1].tolist()
        total = sum(n for _, n in found)
        assert total <= 4096 and total & (total - 1) == 0


def test_sequence_lengths_add_up():
    assert sequence_lengths(4096 * 2 + 13, 4096) == [4096, 4096, 8, 4, 1]


def vectors(spark, seed=0):
    """Clusters of near copies, equal rows, and rows that can't be compared."""
    random = np.random.default_rng(seed)
    centres = random.normal(size=(60, 16))
    rows = [(i, i % 3, (centres[i % 60] + random.normal(size=16) * 0.12).tolist()) for i in range(900)]
    rows += [(5000 + i, 1, rows[7][2]) for i in range(5)] + [rows[3]]
    odd = [None, [0.0] * 16, [float("nan")] * 16, [None] * 16, [1.0, 2.0], [float("inf")] * 16]
    return spark.createDataFrame(rows + [(9000 + 100 * i, 1, v) for i, v in enumerate(odd)] + [(9900, None, rows[0][2])], "vec_id long, label int, embedding array<float>")


def test_forest_finds_what_comparing_all_finds(spark):
    table = vectors(spark)
    rows = table.collect()
    able = [r for r in rows if r.label is not None and r.embedding and len(r.embedding) == 16 and None not in r.embedding and np.isfinite(r.embedding).all() and any(r.embedding)]
    x = np.array([r.embedding for r in able], float)
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    labels = np.array([r.label for r in able])
    near = (x @ x.T >= 0.93) & (labels[:, None] == labels)
    np.fill_diagonal(near, False)
    low = lowest_reachable(len(able), np.argwhere(near).tolist())
    ids = {}
    for i, r in enumerate(able):
        ids[low[i]] = min(ids.get(low[i], r.vec_id), r.vec_id)
    wanted = Counter((r.vec_id, int(near[i].sum()), ids[low[i]]) for i, r in enumerate(able))
    wanted.update((r.vec_id, 0, r.vec_id) for r in rows if r not in able)
    found = near_duplicates(table, leaf=100).collect()
    assert sum(r.n_links for r in found) >= 0.98 * near.sum()
    assert sum(r.n_links for r in found) <= near.sum()
    assert sum((Counter((r.vec_id, r.n_links, r.component_id) for r in found) & wanted).values()) >= 0.95 * len(rows)
    assert all(r.kept == (r.vec_id == r.component_id) for r in found)


def test_large_group_of_near_copies_stays_together(spark):
    """A group many times as large as a leaf keeps its links."""
    random = np.random.default_rng(2)
    centre = random.normal(size=16)
    x = np.concatenate((centre + random.normal(size=(2000, 16)) * 0.15, random.normal(size=(4000, 16))))
    table = spark.createDataFrame([(i, 1, v.tolist()) for i, v in enumerate(x)], "vec_id long, label int, embedding array<double>")
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    links = (x @ x.T >= 0.93).sum(axis=1) - 1
    found = {r.vec_id: r for r in near_duplicates(table, leaf=100).collect()}
    assert 0.995 * links.sum() <= sum(r.n_links for r in found.values()) <= links.sum()
    assert len({found[i].component_id for i in range(2000) if links[i] > 100}) == 1


def test_search_is_exact(spark):
    table = vectors(spark, 1)
    able = [r for r in table.collect() if r.embedding and len(r.embedding) == 16 and None not in r.embedding and np.isfinite(r.embedding).all()]
    x, ids = np.floor(np.array([r.embedding for r in able], float) * 1024), np.array([r.vec_id for r in able])
    wanted = Counter()
    for i in np.flatnonzero(ids % 100 == 0):
        scores = x @ x[i]
        best = [j for j in np.lexsort((ids, -scores)) if j != i][:10]
        wanted.update((int(ids[i]), rank, int(ids[j]), int(scores[j])) for rank, j in enumerate(best, 1))
    assert Counter(map(tuple, largest_products(table, F.col("vec_id") % 100 == 0).collect())) == wanted


def test_search_with_few_or_no_rows(spark):
    table = spark.createDataFrame([(0, [1.0, 0.0]), (1, [0.0, 1.0]), (2, [1.0, 1.0])], "vec_id long, embedding array<float>")
    every = F.col("vec_id") % 100 == 0
    assert [tuple(r) for r in largest_products(table, every).orderBy("rank").collect()] == [(0, 1, 2, 1 << 20), (0, 2, 1, 0)]
    assert largest_products(table.limit(0), every).count() == 0
    assert near_duplicates(table.limit(0).withColumn("label", F.lit(1))).count() == 0


def test_pipeline_stages_take_effect(spark):
    # Texts and the credential are made up.
    body = [" ".join(f"word{chr(97 + (i * j) % 26)}{chr(97 + (i + j) % 26)}" for j in range(60)) for i in range(1, 8)]
    docs = documents(spark, [*body, body[0], body[0] + " tail", "12 34 !!", None, body[1][::-1] + " password=abcdefgh1"], lang=["en"] * 12, source=["a"] * 12)
    kept = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        columns, docs = docs.columns, stage(spark, docs, "")
        assert docs.columns == columns
        kept.append(sorted({r.doc_id for r in docs.collect()}))
    assert kept[0] == [1, 2, 3, 4, 5, 6, 7, 8, 9, 12] and kept[1] == [1, 2, 3, 4, 5, 6, 7, 12] == kept[2] and set(kept[3]) <= set(kept[2])
    assert not docs.where("text like '%abcdefgh1%'").count()
    assert corpus_pipeline.STAGES[-1][1](spark, docs, "").count() > 0


def test_pipeline_without_documents(spark, tmp_path):
    documents(spark, ["a"]).limit(0).write.parquet(f"{tmp_path}/documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
