"""Phrases, sentence pieces and lexical search, each next to a plain version."""

import math
import os
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from corpus import documents, gibberish, odd_documents, words
from sentencepiece import SentencePieceNormalizer, SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto

from ledgerline.llm.lexical_search import rank_documents, shared_sums
from ledgerline.llm.phrase_mining import mine_phrases
from ledgerline.llm.piece_encoding import PieceCodec, encode_pieces

MODEL = f"{os.environ['TOKENIZER_DIR']}/piece_bpe_32k.model"
TERM = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def plain_phrases(rows, least, top):
    counts, total = Counter(), Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        for piece in words(text, r"[^.,;:!?\n-\r]+", lower=True):
            w = words(piece, r"[^ \t]+")
            total[lang] += len(w)
            counts.update((lang, *w[i : i + k]) for k in (1, 2, 3) for i in range(len(w) - k + 1))
    often = {p: a for p, a in counts.items() if len(p) > 2 and a >= least}
    longest = defaultdict(int)
    for (lang, *w), a in often.items():
        if len(w) == 3:
            for part in ((lang, *w[:2]), (lang, *w[1:])):
                longest[part] = max(longest[part], a)
    ranked = defaultdict(list)
    for (lang, *w), a in often.items():
        if 100 * longest[lang, *w] < 50 * a:
            cuts = [(counts[lang, *w[:k]], counts[lang, *w[k:]]) for k in range(1, len(w))]
            score, k = min((1_000_000 * a * a // (left * right), k) for k, (left, right) in enumerate(cuts))
            ranked[lang].append((-score, -a, " ".join(w).encode(), *cuts[k]))
    return sorted((lang, i, p.decode(), -a, left, right, total[lang], -s) for lang, found in ranked.items() for i, (s, a, p, left, right) in enumerate(sorted(found)[:top], 1))


def test_phrases_equal_plain_counts(spark):
    # Made-up sentences: few words, so that phrases recur, overlap and tie; one is nearly all of the text.
    texts = [" ".join(gibberish(300, i, 12)).replace("v3", "v3.").replace("v5 ", "V5\t") for i in range(8)] + ["on and on and on, " * 500, None, "x", "Ä ä\nä Ä"]
    docs = documents(spark, texts, lang=["a", "b", None, "a"] * 3).union(odd_documents(spark))
    rows = [(r.lang, r.text) for r in docs.collect()]
    for least, top in ((10, 2000), (2, 5)):
        assert sorted(map(tuple, mine_phrases(docs, least, top).collect())) == plain_phrases(rows, least, top)
    assert mine_phrases(docs.limit(0)).count() == 0


def test_pieces_equal_the_library(spark):
    library = SentencePieceProcessor(model_file=MODEL)
    docs = documents(spark, ["  two  blanks ", "▁marks ▁▁ of\tblanks", "<s> <0x41> </s>", "a\x00b 　é é"]).union(odd_documents(spark))
    for r, text in zip(encode_pieces(docs, MODEL).collect(), [r.text or "" for r in docs.collect()], strict=True):
        assert r.ids == library.encode(text) and r.decoded == library.decode(r.ids)
        assert (r.ends or [0])[-1] == len(text.encode())
        if " " not in text and text.isascii():
            assert [library.id_to_piece(i).lstrip("▁") for i in r.ids] == [text[a:b] for a, b in zip([0, *r.ends], r.ends)]


@pytest.mark.parametrize(("trimmed", "prefix"), [(True, True), (True, False), (False, True)])
def test_normalised_pieces_lead_back_to_the_text(tmp_path, trimmed, prefix):
    model = ModelProto.FromString(open(MODEL, "rb").read())
    model.normalizer_spec.precompiled_charsmap = ModelProto.FromString(SentencePieceNormalizer(rule_name="nmt_nfkc_cf").serialized_model_proto()).normalizer_spec.precompiled_charsmap
    model.normalizer_spec.remove_extra_whitespaces, model.normalizer_spec.add_dummy_prefix = trimmed, prefix
    path = tmp_path / "mapped.model"
    path.write_bytes(model.SerializeToString())
    library = SentencePieceProcessor(model_file=str(path))
    texts = ["ＦＵＬＬ  width ﬁne ", "é é Å", None, " ", "ｶﾞ 　 ①② ok", "  a"]
    ids, ends, first = PieceCodec(str(path)).encode(pa.array(texts))
    for i, text in enumerate(texts):
        wanted = library.encode(text or "", return_type="proto").pieces
        assert ids[first[i] : first[i + 1]].tolist() == [p.id for p in wanted]
        assert [e for e, p in zip(ends[first[i] : first[i + 1]], wanted) if p.surface] == [p.end for p in wanted if p.surface]


def plain_ranking(items, docs, top):
    held = [(d, Counter(words(t, TERM, lower=True))) for d, t in docs]
    held = [(d, c, sum(c.values())) for d, c in held if c]
    number, length = len(held), sum(n for *_, n in held)
    df = Counter(t for _, c, _ in held for t in c)
    out = []
    for item, text in items:
        found = []
        for d, c, n in held:
            m = 75 + 25 * n * number // length
            score = sum(math.floor(1000 * math.log((2 * number + 2) / (2 * df[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 12 * m)) for t in words(text, TERM, lower=True) if t in c)
            found += [(-score, math.inf if d is None else d)] if score else []
        out += [(item, rank, None if d == math.inf else d, -s) for rank, (s, d) in enumerate(sorted(found)[:top], 1)]
    return sorted(out)


def test_search_equals_plain_ranking(spark):
    docs = documents(spark, [" ".join(gibberish(5 + 7 * i, i, 60)) for i in range(40)] * 2).union(odd_documents(spark))
    texts = [" ".join(gibberish(30, i % 5, 60)[: 10 + i]) for i in range(12)] + [None, "", "?!", "ONE one w1 Ünïcödé", "nowhere-to-be-found"]
    items = spark.createDataFrame(list(enumerate(texts)), "item_id long, text string")
    found = rank_documents(items.union(items), docs, 7).collect()
    assert sorted(map(tuple, found)) == plain_ranking(enumerate(texts), [(r.doc_id, r.text) for r in docs.collect()], 7)
    assert rank_documents(items, docs.limit(0)).count() == rank_documents(items.limit(0), docs).count() == 0


def test_shared_sums_add_up():
    items = [Counter(gibberish(40, i % 7, 30)[i:]) for i in range(25)]
    names = sorted({w for item in items for w in item})
    plan = shared_sums([Counter({names.index(w): n for w, n in item.items()}) for item in items])
    value = np.arange(1, len(names) + 1) ** 2
    sums = list(value[plan.terms] * plan.times)
    for left, right in plan.layers:
        sums += [sums[a] + sums[b] for a, b in zip(left, right)]
    assert [sum(sums[p] for p in parts) for parts in plan.parts] == [sum(value[names.index(w)] * n for w, n in item.items()) for item in items]
    assert len(sums) - len(plan.terms) + sum(map(len, plan.parts)) < sum(map(len, items))
