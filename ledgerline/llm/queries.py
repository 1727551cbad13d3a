"""Each operator applied to its whole table, with the parameters used in production.

Every function takes the session and the folder that holds the tables.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.embedding_neardup import near_duplicates
from ledgerline.llm.jaccard_join import jaccard_groups
from ledgerline.llm.language_id import identify_language, in_fold, learn_languages
from ledgerline.llm.language_model import score_texts
from ledgerline.llm.lexical_search import rank_documents
from ledgerline.llm.license_scan import scan_licenses
from ledgerline.llm.packing import pack_documents
from ledgerline.llm.phrase_mining import mine_phrases
from ledgerline.llm.piece_encoding import encode_pieces
from ledgerline.llm.secret_scan import find_secrets, written
from ledgerline.llm.source_mixing import mix_sources
from ledgerline.llm.substring_dedup import digests, remove_repeats
from ledgerline.llm.topk_search import largest_products


def documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share at least nine tenths of their three-word shingles."""
    return jaccard_groups(documents(spark, folder)).select("doc_id", "n_shingles", "component_id")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from two thirds of the labelled ones."""
    docs = documents(spark, folder)
    held_out = in_fold(F.col("doc_id"), 3, 1)
    model = learn_languages(docs.where(~held_out))
    found = identify_language(docs.select("doc_id", "text", held_out.alias("held_out")), model)
    return found.select("doc_id", "held_out", "lang_pred", "score")


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document stays once passages of 13 words or more that earlier documents hold are gone."""
    return digests(remove_repeats(documents(spark, folder)))


def licensed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Licences named or quoted in each document; score is the share of its words that lie in such wording."""
    named = "filter(matches, m -> not m.template)"
    labels = "array_join(array_sort(array_distinct(transform({}, m -> m.label))), ',')"
    # Starts are sorted, so that what is covered adds up from left to right.
    covered = """aggregate(array_sort(transform(matches, m -> struct(m.start as start, m.start + m.words as end))), struct(0L as upto, 0L as words),
        (a, m) -> struct(greatest(a.upto, m.end) as upto, a.words + greatest(0L, m.end - greatest(a.upto, m.start)) as words), a -> a.words)"""
    return scan_licenses(documents(spark, folder)).select(
        "doc_id",
        "n_words",
        F.expr(f"cast(size({named}) as long)").alias("n_base"),
        F.expr(f"array_min(transform({named}, m -> m.start))").alias("first_word"),
        F.expr(f"array_max(transform({named}, m -> m.start))").alias("last_word"),
        F.expr(labels.format(named)).alias("base_labels"),
        F.expr(labels.format("matches")).alias("labels"),
        F.expr(f"coalesce({covered} / nullif(n_words, 0), 0.0)").cast("double").alias("score"),
    )


def document_likelihood(spark: SparkSession, folder: str) -> DataFrame:
    """How probable each document is to models that learned from four fifths of them."""
    docs = documents(spark, folder).select("doc_id", "text")
    held_out = in_fold(F.col("doc_id"), 5, 1)
    scored = score_texts(docs, ~held_out)
    return scored.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score", "bits_per_byte")


def mixed_sources(spark: SparkSession, folder: str) -> DataFrame:
    """How many words a mix of all sources takes from each document."""
    return mix_sources(documents(spark, folder)).drop("row")


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each document lies in sequences of 4,096 tokens; a checksum stands for its ids."""
    pieces = pack_documents(documents(spark, folder), f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json")
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Number and places of the secrets in each document."""
    count = lambda rank: F.size(F.filter("strong", lambda s: s["rank"] == rank)).cast("long")
    return find_secrets(documents(spark, folder)).select(
        "doc_id",
        count(0).alias("n_assign"),
        count(1).alias("n_access"),
        count(2).alias("n_hex"),
        F.sha2(written("strong"), 256).alias("base_sha256"),
        written(F.array_sort(F.concat("strong", "linked"))).alias("spans"),
    )


def similar_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of embeddings with equal labels and a cosine of 0.93 or more."""
    return near_duplicates(spark.read.parquet(f"{folder}/embeddings.parquet"))


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The ten best matches of every hundredth embedding among all others."""
    return largest_products(spark.read.parquet(f"{folder}/embeddings.parquet"), F.col("vec_id") % 100 == 0)


def common_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """The 2,000 most telling phrases of two or three words in each language."""
    return mine_phrases(documents(spark, folder))


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Number of sentence pieces in each document, with hashes of their ids and of the text that they decode to."""
    pieces = encode_pieces(documents(spark, folder), f"{os.environ['TOKENIZER_DIR']}/piece_bpe_32k.model")
    ids = F.array_join(F.col("ids").cast("array<string>"), ",")
    return pieces.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(ids, 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def benchmark_matches(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 documents that share most with each benchmark item."""
    return rank_documents(spark.read.parquet(f"{folder}/benchmark.parquet"), documents(spark, folder))
