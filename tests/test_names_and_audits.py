"""Product name groups against a plain comparison of all pairs; rejected and repeated receipts on small made-up rows."""

import itertools

from tests.receipts import R1, json_receipt_rows, ts
from tillbook import schemas as S
from tillbook.operators.name_groups import core_of, product_name_groups
from tillbook.plans import audits, jobs

# Made-up product names: spellings that belong together, near misses, and odd ones.
NAMES = ["Masło Ekstra 200g", "MASLO EKSTRA 200 G", "Masło  ekstra, 200g", "Masło Ekstra 250g", "Maslo Ekstra Smak 200g",
         "Jogurt naturalny kremowy duży", "Jogurt naturalny kremowy duzyy", "Jogurt naturalny kremowy dużyyy", "ab", "AB", "a", "x1", "x 1",
         "!!!", "", " ", "١٢", "Żółw", "zolw", "Chleb żytni razowy na zakwasie krojony", "Chleb zytni razowy na zakwasie krojon"]


def _plain_groups(names):
    cores = {n: core_of(n) for n in names if core_of(n)}

    def linked(a, b):
        pieces = [{c[i:i + 3] for i in range(max(1, len(c) - 2))} for c in (a, b)]
        digits = ["".join(filter(str.isdecimal, c)) for c in (a, b)]
        return digits[0] == digits[1] and 100 * len(pieces[0] & pieces[1]) >= 80 * len(pieces[0] | pieces[1])
    group = {n: n for n in cores}
    for a, b in itertools.combinations(cores, 2):
        if linked(cores[a], cores[b]):
            group = {n: group[a] if g == group[b] else g for n, g in group.items()}
    return {frozenset(m for m in cores if group[m] == group[n]) for n in cores}


def _ledger(spark, names):
    return spark.createDataFrame([(n, i) for i, n in enumerate(names)], "item_name string, line_no int")


def test_name_groups_equal_those_from_all_pairs(spark):
    rows = product_name_groups(_ledger(spark, [*NAMES, "Masło Ekstra 200g", "zolw", None])).collect()
    groups = {}
    for r in rows:
        groups.setdefault(r["product"], set()).add(r["item_name"])
    assert {frozenset(g) for g in groups.values()} == _plain_groups(NAMES)
    assert len(rows) == len({r["item_name"] for r in rows}) and all(r["names"] == len(groups[r["product"]]) for r in rows)
    # the name with most lines stands for the product
    assert {"Masło Ekstra 200g", "zolw"} <= groups.keys()


def test_no_names_give_no_groups(spark):
    assert product_name_groups(_ledger(spark, ["?", None])).count() == 0


def test_ledger_and_quarantine_hold_every_sale_line(spark, sf0001):
    lost = sum(r["lost_lines"] for r in jobs.quarantine_receipts(spark, sf0001).select("lost_lines").collect())
    lines = jobs.sale_lines(spark, sf0001).count() + jobs.csv_dates(spark, sf0001).count()
    assert lost and jobs.ledger(spark, sf0001).count() + lost == lines


def test_a_later_copy_under_a_new_name_is_found(spark):
    changed = {**R1, "body": R1["body"][:-2]}
    undated = {**R1, "header": []}
    docs = json_receipt_rows(spark, [
        ("a.json", 0, ts(2026, 1, 3), R1), ("a.json", 0, ts(2026, 1, 3), R1), ("b.json", 0, ts(2026, 1, 4), R1),
        ("a.json", 0, ts(2026, 1, 5), changed), ("c.json", 0, ts(2026, 1, 5), undated), ("d.json", 0, ts(2026, 1, 6), undated)])
    # made-up till lines: the same file twice in another order, then with a value moved to the next field
    line = (1, "Sok", "2", "5.10", None, "no", "09:15", "2025-12-30")
    other = (2, None, "1", "1.00", "no", None, "09:15", None)
    moved = (2, None, "1", "1.00", None, "no", "09:15", None)
    lines = [(name, *fields, at) for name, at, rows in [
        ("a.csv", ts(2026, 1, 3), (line, other)), ("a.csv", ts(2026, 1, 4), (other, line, line)), ("b.csv", ts(2026, 1, 5), (line, moved))]
        for fields in rows]
    found = audits.repeated_receipts(docs, spark.createDataFrame(lines, S.CSV_RECEIPT_LINES)).collect()
    assert sorted((r["source_file"], r["original_source_file"], r["renamed"]) for r in found) == [
        ("a.csv", "a.csv", False), ("b.json", "a.json", True)]
