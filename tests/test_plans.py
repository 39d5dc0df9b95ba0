"""Physical plans: the ledger builders shuffle once, stay JVM-side, and scans read only what they need."""

import re

from tillbook.plans import jobs


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def _exchanges(plan):
    return re.findall(r"Exchange (\w+partitioning\([^)]*\)|SinglePartition|RoundRobinPartitioning)", plan)


def test_discount_pairing_needs_no_extra_shuffle(spark, sf001):
    plan = _plan(jobs.attach_discounts(spark, sf001))
    assert len(_exchanges(plan)) == 1 and "Join" not in plan and "Window" not in plan


def test_routing_never_reads_file_text(spark, sf001):
    plan = _plan(jobs.route_files(spark, sf001))
    schema = re.search(r"ReadSchema: (struct<[^ ]*>)", jobs.route_files(spark, sf001)._jdf.queryExecution()
                       .executedPlan().toString().replace("\n", " ")) or re.search(r"struct<[^>]*>", plan)
    assert "payload" not in schema.group(0) and "mime_type" not in schema.group(0)


def test_sorted_ledger_is_a_top_k(spark, sf001):
    plan = _plan(jobs.ledger_sorted(spark, sf001))
    assert "TakeOrderedAndProject" in plan
    assert "rangepartitioning" not in plan
