import random

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import Window
from pyspark.sql import functions as F

from ledgerline.operators.enrich import join_lookup
from ledgerline.operators.sequence import missing_ranges, with_next
from ledgerline.sinks.tables import MARKER_SCHEMA, is_empty


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_with_next_equals_lead_even_for_a_hot_key(spark):
    rng = random.Random(7)
    # key 0 holds most rows; buckets of 4 time units force many bucket edges
    rows = [(0 if rng.random() < 0.6 else rng.randrange(1, 6), rng.randrange(0, 200), i) for i in range(600)]
    df = spark.createDataFrame(rows, "k int, t int, seq int")
    got = with_next(df, ["k"], ["t", "seq"], F.floor(F.col("t") / 4), ["t", "seq"])
    w = Window.partitionBy("k").orderBy("t", "seq")
    want = df.withColumn("next_t", F.lead("t").over(w)).withColumn("next_seq", F.lead("seq").over(w))
    assert sorted(got.collect()) == sorted(want.select(*got.columns).collect())


def test_missing_ranges_match_brute_force(spark):
    rng = random.Random(11)
    rows = []
    for key in ("a", "b"):
        offsets = sorted(rng.sample(range(0, 300), 120))
        rows += [(key, o) for o in offsets] + [(key, offsets[3])] * 2   # replays are harmless
    df = spark.createDataFrame(rows, "k string, o long")
    got = sorted(tuple(r) for r in missing_ranges(df, ["k"], "o", bucket_bits=3).collect())
    want = []
    for key in ("a", "b"):
        present = sorted({o for k, o in rows if k == key})
        for lo, hi in zip(present, present[1:]):
            if hi - lo > 1:
                want.append((key, lo + 1, hi - 1, hi - lo - 1))
    assert got == sorted(want)


def test_lookup_is_broadcast_only_under_the_limit(spark):
    facts = spark.range(1000).withColumn("k", (F.col("id") % 5).cast("int"))
    lookup = spark.createDataFrame([(i, f"n{i}") for i in range(5)], "k int, name string")
    assert "BroadcastHashJoin" in _plan(join_lookup(facts, lookup, "k"))
    limits = ("spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.autoBroadcastJoinThreshold")
    try:
        for limit in limits:
            spark.conf.set(limit, "10")  # bytes: fewer than the lookup has
        big = join_lookup(facts, lookup, "k")
        assert big.count() == 1000
        assert "BroadcastHashJoin" not in _plan(big)
    finally:
        for limit in limits:
            spark.conf.unset(limit)


def test_missing_table_counts_as_empty(spark, tmp_path):
    assert is_empty(spark, str(tmp_path / "nothing-here"), MARKER_SCHEMA)


def test_kafka_reader_needs_its_connector(spark):
    from ledgerline.sources.messages import kafka_stream
    with pytest.raises(AnalysisException, match="(?i)kafka"):
        kafka_stream(spark, "localhost:9092", "sales_events")
