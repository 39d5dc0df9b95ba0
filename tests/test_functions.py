"""Scalar rules: pack sizes, quantities, pieces, mass, timestamps, CSV dates.

The values (including the malformed ones) are made up for the tests.
"""

import datetime as dt
import decimal

import pytest
from pyspark.sql import functions as F

from tillbook.functions import costs as C
from tillbook.functions import dates as D
from tillbook.functions import numbers as N

Dec = decimal.Decimal

PACKS = [("a 500g", "0.5", "0.5"), ("a 1,5l", "1.5", "1.5"), ("a1kg", "1", "1"), ("4x500ml", "0.5", "0.5"),
         ("a 1,5L", None, "1.5"), ("a 500 g", None, "0.5"), ("3lody", "3", None), ("a 250gA", "0.25", None),
         ("none", None, None), (None, None, None)]


def _one(spark, value, expr, dtype="string"):
    return spark.createDataFrame([(value,)], f"v {dtype}").select(expr(F.col("v")).alias("r")).first()["r"]


@pytest.mark.parametrize("name,strict,lenient", PACKS)
def test_pack_size(spark, name, strict, lenient):
    got_s = _one(spark, name, lambda c: N.pack_kg(c, N.STRICT_PACK))
    got_l = _one(spark, name, lambda c: N.pack_kg(c, N.LENIENT_PACK))
    assert got_s == (Dec(strict) if strict else None)
    assert got_l == (Dec(lenient) if lenient else None)


@pytest.mark.parametrize("text,q", [("0,456", "0.456"), ("2", "2"), (" 2 ", "2"), ("x", None), ("", None),
                                    ("1 000", None), ("-1", "-1"), ("0.4567895", "0.456790"), (None, None)])
def test_decimal_comma_quantity(spark, text, q):
    assert _one(spark, text, N.decimal_comma_number) == (Dec(q) if q else None)


# (quantity, json pieces, json mass no pack, json mass 500 g pack, csv pieces, csv mass)
QUANTITIES = [("3", 3, "0", "1.5", 3, "0"), ("0.456", 1, "0.456", "0.5", 0, "0.456"),
              ("2.5", 1, "2.5", "0.5", 2, "2.5"), ("0", 0, "0", "0", 0, "0"), ("-1", -1, "0", "-0.5", -1, "0"),
              (None, 1, "0", "0.5", None, None)]


@pytest.mark.parametrize("q,jp,jm,jm_pack,cp,cm", QUANTITIES)
def test_pieces_and_mass(spark, q, jp, jm, jm_pack, cp, cm):
    df = spark.createDataFrame([(q,)], "t string").select(N.decimal_comma_number(F.col("t")).alias("q"))
    row = df.select(
        C.pieces_whole_or_one(F.col("q")).alias("jp"),
        C.json_mass(F.col("q"), F.lit(None).cast("decimal(18,6)"), C.pieces_whole_or_one(F.col("q"))).alias("jm"),
        C.json_mass(F.col("q"), F.lit(Dec("0.5")).cast("decimal(18,6)"), C.pieces_whole_or_one(F.col("q"))).alias("jmp"),
        C.pieces_floor(F.col("q")).alias("cp"), C.csv_mass(F.col("q")).alias("cm")).first()
    assert row.jp == jp and row.jm == Dec(jm) and row.jmp == Dec(jm_pack)
    assert row.cp == cp and row.cm == (Dec(cm) if cm is not None else None)


@pytest.mark.parametrize("total,value,flag,cost,disc", [(796, 200, True, "5.96", "yes"), (349, 30, False, "3.19", "yes"),
                                                        (999, None, None, "9.99", "no"), (500, 100, None, "5.00", "no"),
                                                        (None, None, None, None, "no"), (500, None, True, None, "yes")])
def test_json_net_cost(spark, total, value, flag, cost, disc):
    df = spark.createDataFrame([(total, value, flag)], "t bigint, v bigint, f boolean")
    row = df.select(C.json_net_cost(F.col("t"), F.col("v"), F.col("f")).alias("c"),
                    C.discount_flag(F.col("f")).alias("d")).first()
    assert row.c == (Dec(cost) if cost else None) and row.d == disc


@pytest.mark.parametrize("text,tz,wall", [
    ("2025-03-01T23:30:00Z", "UTC", dt.datetime(2025, 3, 1, 23, 30)),
    ("2025-03-01T23:30:00.000+01:00", "UTC", dt.datetime(2025, 3, 1, 22, 30)),
    ("2025-03-01T23:30:00.000+01", "UTC", dt.datetime(2025, 3, 1, 22, 30)),
    ("2025-12-31T23:30:00.000Z", "Europe/Warsaw", dt.datetime(2026, 1, 1, 0, 30)),
    ("14.03.2025 18:05", "UTC", None), ("", "UTC", None), ("2025-02-31T10:00:00Z", "UTC", None),
    ("2025-03-01 23:30:00Z", "UTC", None)])
def test_receipt_timestamp(spark, text, tz, wall):
    got = _one(spark, text, lambda c: D.instant_wall_time(D.parse_instant(c), tz))
    assert got == wall


def test_wall_time_does_not_depend_on_session_zone(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        got = _one(spark, "2025-12-31T23:30:00.000Z", lambda c: D.instant_wall_time(D.parse_instant(c), "Europe/Warsaw"))
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert got == dt.datetime(2026, 1, 1, 0, 30)


@pytest.mark.parametrize("date,time,ok,text,time_ok,at", [
    ("2025-12-30", "09:15", True, "12/30/2025", True, dt.datetime(2025, 12, 30, 9, 15)),
    ("2025-12-30", "9:05", True, "12/30/2025", True, dt.datetime(2025, 12, 30, 9, 5)),
    ("2025-12-30", "25:71", True, "12/30/2025", False, dt.datetime(2025, 12, 30)),
    ("2025-12-30", None, True, "12/30/2025", False, dt.datetime(2025, 12, 30)),
    ("01.03.2025", "09:15", False, None, True, None), ("2025-02-31", "09:15", False, None, True, None),
    (" 2025-12-30", "09:15", False, None, True, None), (None, None, False, None, False, None)])
def test_csv_dates(spark, date, time, ok, text, time_ok, at):
    df = spark.createDataFrame([(date, time)], "d string, t string")
    d = D.csv_date(F.col("d"))
    row = df.select(d.isNotNull().alias("ok"), F.date_format(d, "MM/dd/yyyy").alias("text"),
                    D.csv_time_ok(F.col("t")).alias("tok"), D.csv_purchased_at(d, F.col("t")).alias("at")).first()
    assert (row.ok, row.text, row.tok, row.at) == (ok, text, time_ok, at)


@pytest.mark.parametrize("text,ok", [("5.10", True), ("-2.20", True), (" 3 ", True), ("+1", True), ("oops", False),
                                     ("2,5", False), ("1.", False), (".5", False)])
def test_plain_number_check(spark, text, ok):
    assert _one(spark, text, N.is_plain_number) is ok
