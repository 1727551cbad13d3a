"""From raw documents to packed training sequences.

Each stage takes the documents that the stage before it kept, as a table, and decides about all
of them: what has no language goes, of similar documents one stays, secrets are blotted out,
sources are mixed to their weights, and the result is packed.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.jaccard_join import Threshold, jaccard_groups
from ledgerline.llm.language_id import UNDETERMINED, identify_language, learn_languages
from ledgerline.llm.packing import pack_documents
from ledgerline.llm.secret_scan import redact_secrets
from ledgerline.llm.source_mixing import mix_sources
from ledgerline.llm.tables import folded, saved, unfolded


def keep_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents in a recognisable language; null texts and texts without letters go."""
    found = identify_language(folded(docs), learn_languages(docs))
    return unfolded(found.where(F.col("lang_pred") != UNDETERMINED), docs.columns)


def drop_similar(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group that shares four fifths of its five-word shingles: that with the smallest id."""
    groups = jaccard_groups(docs, Threshold(percent=80, shingle_words=5), sketch=True)
    first = groups.where("row = first_row").select("row").distinct()
    return unfolded(folded(docs).join(first, "row").dropDuplicates(["row"]), docs.columns)


def blot_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, with a mark in place of each secret."""
    return redact_secrets(docs).withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents as often as the mix of sources takes them, whole each time."""
    times = F.max(F.ceil(F.expr("taken / size"))).cast("int")
    taken = mix_sources(docs).where("taken > 0").groupBy("row").agg(times.alias("times"))
    return unfolded(folded(docs).join(taken, "row").withColumn("time", F.explode(F.sequence(F.lit(1), "times"))), docs.columns)


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pieces of all documents in sequences of 4,096 tokens."""
    return pack_documents(docs, f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json")


STAGES = [
    ("languages", keep_languages),
    ("similar documents", drop_similar),
    ("secrets", blot_secrets),
    ("mix", mix),
    ("sequences", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages, over the documents in the folder."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES[:-1]:
        docs = saved(stage(spark, docs, folder), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, folder)
