"""Rejected purchases that are readable after all become ledger rows; the rest stays in quarantine."""

from pyspark.sql import functions as F

from tests.receipts import GOLDEN_RULES, PROFILES, R2, json_receipt_rows, rules_frame, ts
from tillbook import schemas as S
from tillbook.operators.classify import Dictionary
from tillbook.operators.recovery import recover
from tillbook.plans.inputs import Inputs
from tillbook.sources.dictionary import keyword_rows


def test_every_sale_line_is_booked_recovered_or_still_rejected(spark, sf0001):
    inp = Inputs(spark, sf0001)
    recovered, rejected = recover(inp.table("json_receipts"), inp.csv_lines, inp.dictionary, inp.profiles)
    sales = inp.json_sales().count() + inp.csv_lines.count()
    still = rejected.agg(F.sum("lost_lines")).first()[0] or 0
    assert recovered.count() > 0
    assert inp.ledger().count() + recovered.count() + still == sales
    assert rejected.where("reason is null or raw is null").count() == 0


def test_dates_and_numbers_in_other_forms(spark):
    # Made-up receipts and till lines with dates and numbers written in many ways.
    def doc(*dates):
        return {"header": [{"headerData": {"date": d}} for d in dates], "body": R2["body"]}
    docs = json_receipt_rows(spark, [
        ("dotted", 0, ts(2026, 1, 1), doc("14.03.2025 18:05", "2025-01-01T00:00:00Z")), ("later", 0, ts(2026, 1, 1), doc("", "2025-01-01T07:00:00Z")),
        ("impossible", 0, ts(2026, 1, 1), doc("31.02.2025 18:05")), ("hour", 0, ts(2026, 1, 1), doc("14.03.2025 24:00")),
        ("fine", 0, ts(2026, 1, 1), doc("2025-01-01T07:00:00Z"))])
    lines = spark.createDataFrame([
        ("a", 1, "Sok", "1", "oops", None, "no", "09:00", "2025-01-02", ts(2026, 1, 1)),
        ("a", 2, "Sok", "0,5", "5,10", "-1,10", "yes", "10:00", "2025-01-03", ts(2026, 1, 1)),
        ("a", 3, "Sok", "1", "5.10", None, None, "11:00", None, ts(2026, 1, 1)),
        ("a", 4, "Sok", "1", "1,000,5", None, "no", "11:00", "2025-01-03", ts(2026, 1, 1)),
        ("a", 5, None, "1", "2,5", None, "no", "25:00", "04.01.2025", ts(2026, 1, 1)),
        ("b", 1, "Sok", "1", "2.5", None, "no", "09:00", "2025-02-31", ts(2026, 1, 1))], S.CSV_RECEIPT_LINES)
    recovered, rejected = recover(docs, lines, Dictionary(keyword_rows(rules_frame(spark, GOLDEN_RULES))), PROFILES)
    assert {(r.source_file, r.line_no, str(r.purchased_at), str(r.cost), r.repairs) for r in recovered.collect()} == {
        ("dotted", 0, "2025-03-14 18:05:00", "8.97", "date"), ("later", 0, "2025-01-01 07:00:00", "8.97", "date"),
        ("a", 2, "2025-01-03 10:00:00", "4.00", "number"), ("a", 3, "2025-01-02 09:00:00", "5.10", "date"),
        ("a", 5, "2025-01-04 00:00:00", "2.50", "date, number")}
    assert {(r.source_file, r.line_no, r.reason) for r in rejected.collect()} == {
        ("impossible", None, "no_date"), ("hour", None, "no_date"), ("a", 1, "bad_number"), ("a", 4, "bad_number"), ("b", 1, "bad_date")}
