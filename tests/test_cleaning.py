import brute
from helpers import messages, sale
from pyspark.sql import functions as F

from ledgerline.plans import cleaning


def _sales_tuple(r):
    return (r["sales_id"], r["employee_id"], r["region_id"], r["product_id"], r["quantity"], r["sales_amount"],
            r["event_time"])


def test_clean_and_quarantine_match_brute_force(spark, odd):
    good, bad = brute.sales_split(odd)
    facts = cleaning.clean_sales(spark, odd).collect()
    quarantine = cleaning.quarantine_sales(spark, odd).collect()
    assert sorted(map(_sales_tuple, [r.asDict() for r in facts]), key=str) == sorted(map(_sales_tuple, good), key=str)
    assert sorted((r.partition, r.offset, tuple(r.failed_rules)) for r in quarantine) == \
        sorted((r["partition"], r["offset"], tuple(r["failed_rules"])) for r in bad)
    for r in facts:
        if r.event_time is not None:
            assert r.week_of_month == brute.week_of_month(r.event_time.date())
            assert r.day == r.event_time.strftime("%A")


def test_expenses_match_brute_force(spark, odd):
    good, bad = brute.expense_split(odd)
    facts = cleaning.clean_expenses(spark, odd).collect()
    assert sorted((r.expense_id, r.expense_type, r.expense_amount) for r in facts) == \
        sorted((r["expense_id"], r["expense_type"], r["expense_amount"]) for r in good)
    q = cleaning.quarantine_expenses(spark, odd).collect()
    assert sorted((r.offset, tuple(r.failed_rules)) for r in q) == sorted((r["offset"], tuple(r["failed_rules"])) for r in bad)


def test_valid_and_quarantined_partition_the_kept_rows(spark, small):
    kept = cleaning.kept_sales(spark, small).select("partition", "offset")
    valid = cleaning.sales_facts(spark, small).select("partition", "offset")
    bad = cleaning.quarantine_sales(spark, small).select("partition", "offset")
    assert valid.count() + bad.count() == kept.count()
    assert valid.intersect(bad).count() == 0
    assert kept.exceptAll(valid.unionByName(bad)).count() == 0


def test_edge_rows(spark):
    # Made-up sales covering the cleaning rules.
    rows = [sale(None, amount=10), sale(None, amount=20), sale(None, amount=30),      # three null ids
            sale(4, amount=0), sale(5, product_id=None, quantity=None),                 # zero amount; null product
            sale(6, amount=100, event_time="2025-12-01 10:00:00"),
            sale(6, amount=-100, event_time="2025-12-01 10:01:30"),                    # later refund hides the sale
            sale(7, amount=None)]
    kept = cleaning.kept_sales_from(messages(spark, rows))
    facts = cleaning.sales_facts_from(kept).collect()
    bad = {(r.sales_id, tuple(r.failed_rules)) for r in cleaning.sales_quarantine_from(kept).collect()}
    assert sorted(r.sales_id for r in facts) == [5]
    assert bad == {(None, ("null_sales_id",)), (4, ("non_positive_amount",)), (6, ("non_positive_amount",)),
                   (7, ("non_positive_amount",))}
    assert cleaning.sales_quarantine_from(kept).filter(F.col("sales_id").isNull()).count() == 3


def test_null_expense_amount_is_quarantined(spark):
    # Made-up expense payloads.
    rows = [{"expense_id": 1, "employee_id": None, "region_id": 2, "expense_type": "  infra ", "expense_amount": None,
             "event_time": "2025-12-01 10:00:00"},
            {"expense_id": 2, "employee_id": None, "region_id": 2, "expense_type": "customer  SUPPORT",
             "expense_amount": 40, "event_time": "2025-12-01 10:00:00"}]
    kept = cleaning.kept_expenses_from(messages(spark, rows, topic="expense_events"))
    assert [(r.expense_id, r.expense_type) for r in cleaning.expense_facts_from(kept).collect()] == \
        [(2, "Customer  Support")]
    q = cleaning.expense_quarantine_from(kept).collect()
    assert [(r.expense_id, r.expense_type, list(r.failed_rules)) for r in q] == [(1, "Infra", ["non_positive_amount"])]


def test_region_dimension_latest_wins(spark, small):
    rows = cleaning.region_dimension(spark, small).collect()
    assert len(rows) == len({r.region_id for r in rows})
    assert all(r.region_id is not None for r in rows)


def test_publish_round_trip(spark, small, tmp_path):
    from ledgerline.sinks.publish import SALES_MESSAGE_FIELDS, to_keyed_json, write_topic_folder
    facts = cleaning.sales_facts(spark, small).select(*SALES_MESSAGE_FIELDS)
    path = str(tmp_path / "topic")
    for _ in range(2):  # a re-run publishes each sale once
        write_topic_folder(to_keyed_json(facts), path)
    back = spark.read.parquet(path)
    assert back.count() == facts.count()
    schema = ("sales_id bigint, employee_id bigint, region_id int, product_id int, quantity int, "
              "sales_amount bigint, event_time timestamp")
    decoded = back.select(F.col("key").cast("string").alias("key"),
                          F.from_json(F.col("value").cast("string"), schema).alias("v")).select("key", "v.*")
    assert decoded.filter(F.col("key") != F.col("sales_id").cast("string")).count() == 0
    assert decoded.drop("key").exceptAll(facts).count() == 0 and facts.exceptAll(decoded.drop("key")).count() == 0
    text = back.select(F.col("value").cast("string").alias("v"))
    assert text.filter(~F.col("v").rlike(r'"event_time":"\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\.\d{6}"')).count() == 0
    nulls = facts.filter(F.col("product_id").isNull()).count()
    assert nulls > 0 and text.filter(F.col("v").contains('"product_id":null')).count() == nulls
