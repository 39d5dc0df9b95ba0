"""Queries without exact SQL: held-out accuracy of suggestions, approximation bounds."""

import math

from pyspark.sql import functions as F

from tillbook.operators.classify import classify_best
from tillbook.plans import jobs
from tillbook.plans.inputs import Inputs
from tillbook.plans.run_reports import suggest_from


def test_suggestions_recover_held_out_classes(spark, sf001):
    inp = Inputs(spark, sf001)
    names = (inp.classified_lines().where(F.col("name").isNotNull())
             .groupBy(F.col("name").alias("item_name")).agg(F.count("*").alias("lines")))
    known = (classify_best(names, inp.dictionary, "item_name")
             .where(F.col("keyword").isNotNull()).select("item_name", "lines", "category", "type"))
    held = F.pmod(F.xxhash64("item_name"), F.lit(5)) == 0
    train, test = known.where(~held), known.where(held)
    got = suggest_from(train, test.select("item_name", "lines")).join(test, "item_name")
    total = test.count()
    right = got.where((F.col("suggested_category") == F.col("category"))
                      & (F.col("suggested_type") == F.col("type"))).count()
    assert total > 50 and right / total >= 0.6, (right, total)


def test_names_that_share_no_word_get_no_suggestion(spark):
    # Made-up product names.
    known = spark.createDataFrame([("fresh big apple", 50, "Fruit", "Apple"), ("milk", 40, "Dairy", "Milk"),
                                   ("fresh milk", 5, "Dairy", "Milk"), ("big milk", 5, "Dairy", "Milk")],
                                  "item_name string, lines long, category string, type string")
    unknown = spark.createDataFrame([("milk ab", 3), ("Xyz", 2), ("12", 1)], "item_name string, lines long")
    got = {r.item_name: (r.suggested_category, r.evidence_words) for r in suggest_from(known, unknown).collect()}
    assert got == {"milk ab": ("Dairy", 1), "Xyz": (None, 0), "12": (None, 0)}


def test_approximate_distinct_products_within_five_percent(spark, sf001):
    approx = {r.month: r.products for r in jobs.approx_distinct_products_by_month(spark, sf001).collect()}
    hist = Inputs(spark, sf001).distinct_history()
    exact = {r.month: r.n for r in hist.groupBy(F.date_format("purchased_at", "yyyy-MM").alias("month"))
             .agg(F.count_distinct("item_name").alias("n")).collect()}
    assert approx.keys() == exact.keys()
    for m, n in exact.items():
        assert abs(approx[m] - n) <= 0.05 * n, (m, approx[m], n)


def test_approximate_quantiles_are_values_of_near_rank(spark, sf001):
    got = {r.category: r for r in jobs.approx_cost_quantiles(spark, sf001).collect()}
    hist = Inputs(spark, sf001).distinct_history().where(F.col("cost").isNotNull())
    costs = {}
    for r in hist.select(F.coalesce("category", F.lit("Other")).alias("c"), "cost").collect():
        costs.setdefault(r.c, []).append(float(r.cost))
    assert got.keys() == costs.keys()
    for c, values in costs.items():
        values.sort()
        n = len(values)
        assert got[c].n == n
        for q, v in ((0.5, got[c].p50), (0.9, got[c].p90), (0.99, got[c].p99)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks and min(abs(r - target) for r in ranks) <= 0.01 * n + 1e-9, (c, q, v)


def test_top_names_meet_the_error_bounds(spark, sf001):
    got = {r.item_name: r.est_lines for r in jobs.approx_top_names(spark, sf001).collect()}
    lines = Inputs(spark, sf001).csv_lines.where(F.col("item_name").isNotNull())
    counts = {r.item_name: r.n for r in lines.groupBy("item_name").agg(F.count("*").alias("n")).collect()}
    total = sum(counts.values())
    ranked = sorted(counts.values(), reverse=True)
    twentieth = ranked[min(19, len(ranked) - 1)]
    assert len(got) == min(20, len(counts))
    for name, est in got.items():
        assert abs(est - counts[name]) <= 0.001 * total
    for name, n in counts.items():
        if n > twentieth + 0.002 * total:
            assert name in got


def test_every_dated_receipt_reconciles(spark, sf001):
    rec = jobs.reconcile_receipts(spark, sf001)
    assert rec.count() > 0 and rec.where(~F.col("ok")).count() == 0
    inp = Inputs(spark, sf001)
    sales = inp.json_sales().where(F.col("purchased_at").isNotNull() & F.col("cost").isNotNull())
    expected = sales.select(F.sum(F.col("total") - F.when(F.col("is_discount").isNotNull(), F.col("discount_value"))
                                  .otherwise(F.lit(0)))).first()[0]
    ledger_cents = jobs.json_ledger(spark, sf001).select(F.sum(F.col("cost") * 100)).first()[0]
    assert ledger_cents == expected
