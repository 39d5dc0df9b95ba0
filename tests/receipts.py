"""Small receipts, dictionaries and profiles built by the tests.

All receipts here are made up for the tests; none comes from a real shop.
"""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import functions as F

from tillbook import schemas as S
from tillbook.sources.tables import StoreProfile

UTC = dt.timezone.utc

PROFILES = {
    "json": StoreProfile("json", "JsonShop", "PLN", 1, "UTC", "whole_or_one", "strict"),
    "csv": StoreProfile("csv", "CsvShop", "PLN", 1, "UTC", "floor", "none"),
}

GOLDEN_RULES = [
    ("Dairy", "Yogurt", ["Jogurt", "Jog"]),
    ("Drinks", "Juice", ["Sok"]),
    ("Fruit", "Apple", ["Jabłk"]),
    ("Pantry", "Flour", ["Mąka"]),
]

R1 = {"header": [{"note": "no date here"}, {"headerData": {"date": "2025-12-31T18:05:00.000Z"}}],
      "body": [{"sellLine": {"name": "Jogurt 150g", "quantity": "4", "total": 796}},
               {"discountLine": {"value": 200, "isDiscount": True}},
               {"sellLine": {"name": "JABŁKA luz", "quantity": "1,254", "total": 501}},
               {"sellLine": {"name": "Sok jabłkowy 1,5l", "quantity": "2", "total": 1198}},
               {"discountLine": {"value": 100, "isDiscount": True}},
               {"discountLine": {"value": 50, "isDiscount": True}},
               {"sellLine": {"name": "Mąka 1KG", "quantity": "1", "total": 349}},
               {"discountLine": {"value": 30, "isDiscount": False}},
               {"sellLine": {"name": "Znicz", "quantity": "x", "total": 999}},
               {"note": "ignored line"}]}
R2 = {"header": [{"headerData": {"date": "2026-01-02T07:30:00.000Z"}}],
      "body": [{"sellLine": {"name": "Mąka 0.5kg", "quantity": "3", "total": 897}}]}
R3 = ("item_name,quantity,price,discount_value,discount,time,date\n"
      "Sok 330ml,2,5.10,-2.20,yes,09:15,2025-12-30\n"
      "Jabłka,0.456,2.28,0,no,09:15,2025-12-30\n"
      "Arbuz,2.5,12.50,,no,09:15,2025-12-30\n")


def ts(*args):
    return dt.datetime(*args, tzinfo=UTC)


def landing_frame(spark, files):
    """files: list of (file_id, path, payload, received_at)."""
    rows = [(fid, path, None, when, payload) for fid, path, payload, when in files]
    return spark.createDataFrame(rows, S.LANDING_FILES)


def golden_landing(spark):
    return landing_frame(spark, [
        (1, "in/r1.json", json.dumps(R1, ensure_ascii=False), ts(2026, 1, 3, 8, 0)),
        (2, "in/r2.json", json.dumps(R2, ensure_ascii=False), ts(2026, 1, 3, 8, 1)),
        (3, "in/r3.csv", R3, ts(2026, 1, 3, 8, 2)),
    ])


def rules_frame(spark, rules):
    return spark.createDataFrame(rules, S.KEYWORD_RULES)


def json_receipt_rows(spark, docs):
    """docs: list of (source_file, doc_index, received_at, document dict) as json_receipts rows."""
    texts = spark.createDataFrame([(sf, di, at, json.dumps(d, ensure_ascii=False)) for sf, di, at, d in docs],
                                  "source_file string, doc_index int, received_at timestamp, t string")
    parsed = texts.select("source_file", "doc_index", "received_at",
                          F.from_json("t", S.RECEIPT_DOCUMENT).alias("d"))
    return parsed.select("source_file", "doc_index", "received_at", "d.header", "d.body")
