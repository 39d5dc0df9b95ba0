"""Edge inputs: adjacency, quarantine, routing, partitioning and empty inputs.

All receipts and files here are made up for the tests.
"""

import json

from pyspark.sql import functions as F

from tests.receipts import GOLDEN_RULES, PROFILES, json_receipt_rows, rules_frame, ts
from tillbook import schemas as S
from tillbook.operators import body as B
from tillbook.operators import ledger as L
from tillbook.operators.classify import Dictionary, classify_best
from tillbook.sources import deliveries
from tillbook.sources.dictionary import keyword_rows

DATE = {"headerData": {"date": "2025-01-02T10:00:00.000Z"}}


def sale(name, total, q="1"):
    return {"sellLine": {"name": name, "quantity": q, "total": total}}


def disc(value, flag=True):
    return {"discountLine": {"value": value, "isDiscount": flag}}


def _docs(spark, *bodies):
    return json_receipt_rows(spark, [(f"f{i}.json", 0, ts(2025, 1, 3), {"header": [DATE], "body": b})
                                     for i, b in enumerate(bodies)])


def test_discount_never_crosses_documents_or_skips_lines(spark):
    docs = _docs(spark, [sale("a", 100)], [disc(10), sale("b", 200)],
                 [sale("c", 300), {"note": "x"}, disc(30)], [sale("d", 400), disc(40, None)])
    rows = {(r.source_file, r.line_no): (r.discount_value, r.is_discount)
            for r in B.sale_lines(docs).collect()}
    assert rows == {("f0.json", 0): (None, None), ("f1.json", 1): (None, None),
                    ("f2.json", 0): (None, None), ("f3.json", 0): (40, None)}
    found = {(r.source_file, r.line_no): (r.attached, r.applied) for r in B.discount_lines(docs).collect()}
    assert found == {("f1.json", 0): (False, False), ("f2.json", 2): (False, False), ("f3.json", 1): (True, False)}
    costs = {r.source_file: (r.cost, r.discount) for r in L.json_sale_rows(docs, PROFILES["json"]).collect()}
    assert costs["f3.json"] == (__import__("decimal").Decimal("4.00"), "no")


def test_window_pairing_agrees_with_array_pairing(spark, sf001):
    from tillbook.plans.inputs import Inputs
    docs = Inputs(spark, sf001).documents
    a = B.sale_lines(docs).select("source_file", "doc_index", "line_no", "name", "total", "discount_value", "is_discount")
    w = B.attach_discounts_window(B.flat_body(docs))
    assert a.exceptAll(w).count() == 0 and w.exceptAll(a).count() == 0


def test_header_dates(spark):
    two = {"header": [{"note": "n"}, {"headerData": {"date": "2025-01-02T10:00:00.000Z"}},
                      {"headerData": {"date": "2025-02-02T10:00:00.000Z"}}], "body": [sale("a", 100)]}
    none = {"header": [{"note": "n"}], "body": [sale("b", 100)]}
    docs = json_receipt_rows(spark, [("two.json", 0, ts(2025, 3, 1), two), ("none.json", 0, ts(2025, 3, 1), none)])
    dictionary = Dictionary(keyword_rows(rules_frame(spark, GOLDEN_RULES)))
    rows = L.json_ledger_rows(docs, dictionary, PROFILES["json"]).collect()
    assert len(rows) == 1 and rows[0].source_file == "two.json" and rows[0].purchased_at.month == 1


def test_a_value_that_moves_to_another_field_is_a_change(spark):
    # Made up for the test: the second arrival has the same text one field further on.
    rows = [("a.csv", 1, "x", "2", None, ts(2025, 1, 3)), ("a.csv", 1, "x", None, "2", ts(2025, 1, 4))]
    lines = spark.createDataFrame(rows, "source_file string, line_no int, item_name string, quantity string, price string, received_at timestamp")
    lines = lines.withColumns({c: F.lit(None).cast("string") for c in ("discount_value", "discount", "time", "date")})
    documents = spark.createDataFrame([], S.JSON_RECEIPTS)
    assert deliveries.delivery_report(documents, lines).first()["changed"]


def test_partitioning_does_not_change_results(spark, sf001):
    from tillbook.plans.inputs import Inputs
    inp = Inputs(spark, sf001)
    one = L.public(L.json_ledger_rows(inp.table("json_receipts").coalesce(1).transform(deliveries.current_documents),
                                      inp.dictionary, inp.json_profile))
    many = L.public(L.json_ledger_rows(inp.table("json_receipts").repartition(16).transform(deliveries.current_documents),
                                       inp.dictionary, inp.json_profile))
    assert one.exceptAll(many).count() == 0 and many.exceptAll(one).count() == 0


def test_null_name_and_empty_dictionary_are_other(spark):
    lines = spark.createDataFrame([("json", "f", 0, 0, None), ("json", "f", 0, 1, "Jogurt")],
                                  "fmt string, source_file string, doc_index int, line_no int, name string")
    empty = Dictionary(keyword_rows(rules_frame(spark, [])))
    full = Dictionary(keyword_rows(rules_frame(spark, GOLDEN_RULES)))
    assert {(r.line_no, r.category, r.type) for r in classify_best(lines, empty).collect()} == {
        (0, "Other", "Other"), (1, "Other", "Other")}
    assert {(r.line_no, r.category) for r in classify_best(lines, full).collect()} == {(0, "Other"), (1, "Dairy")}
