"""What the ledger leaves out is quarantined, wrong ledger rows show, and the user's dictionary file is read."""

import json

import pytest
from pyspark.sql import functions as F

from tests.receipts import GOLDEN_RULES, PROFILES, R1, R2, json_receipt_rows, rules_frame, ts
from tillbook.operators import ledger as L
from tillbook.operators.classify import Dictionary
from tillbook.plans.inputs import Inputs
from tillbook.plans.run_reports import reconcile_receipts
from tillbook.sources.dictionary import keyword_rows, read_dictionary_file


def test_every_current_receipt_is_booked_or_quarantined(spark, sf001):
    inp = Inputs(spark, sf001)
    documents, lines = inp.table("json_receipts"), inp.table("csv_receipt_lines")
    undated = L.undated_documents(documents)
    dated = L.with_document_times(inp.documents, "UTC").where(F.col("purchased_at").isNotNull())
    assert dated.count() + undated.count() == inp.documents.count()
    assert undated.where("reason is null or raw is null").count() == 0
    assert inp.csv_rows().count() + L.bad_csv_lines(lines).count() == inp.csv_lines.count()


def test_an_undated_document_is_quarantined_unless_corrected_later(spark):
    # Made-up receipts: one stays undated, the other gets its date with the second delivery.
    undated = {"header": [], "body": R2["body"]}
    docs = json_receipt_rows(spark, [("a", 0, ts(2026, 1, 1), undated), ("b", 0, ts(2026, 1, 1), undated), ("b", 0, ts(2026, 1, 2), R2)])
    assert [(r.source_file, r.doc_index, r.reason) for r in L.undated_documents(docs).collect()] == [("a", 0, "no_date")]


def test_a_wrong_ledger_row_shows(spark):
    docs = json_receipt_rows(spark, [("r1", 0, ts(2026, 1, 3), R1), ("r2", 0, ts(2026, 1, 3), R2)])
    rows = L.json_ledger_rows(docs, Dictionary(keyword_rows(rules_frame(spark, GOLDEN_RULES))), PROFILES["json"])
    timed = L.with_document_times(docs, "UTC")
    assert all(r.ok for r in reconcile_receipts(timed, rows).collect())
    wrong = rows.withColumn("cost", F.when(F.col("source_file") == "r2", F.col("cost") + 1).otherwise(F.col("cost")))
    assert {r.source_file: r.ok for r in reconcile_receipts(timed, wrong).collect()} == {"r1": True, "r2": False}


def test_dictionary_file(spark, tmp_path):
    path = tmp_path / "rules.json"
    path.write_text(json.dumps([dict(zip(("category", "type", "keywords"), r)) for r in GOLDEN_RULES], indent=1), encoding="utf-8")
    read = keyword_rows(read_dictionary_file(spark, str(path)))
    expected = keyword_rows(rules_frame(spark, GOLDEN_RULES))
    assert read.count() == 5 and read.exceptAll(expected).count() == 0
    path.write_text('[{"category": "Dairy", ', encoding="utf-8")
    with pytest.raises(Exception, match="(?i)malformed"):
        read_dictionary_file(spark, str(path)).collect()
