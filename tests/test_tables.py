"""Laws of the writable tables, on rows the tests build."""

import datetime as dt
import decimal
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tillbook import schemas as S
from tillbook.session import shared_dir
from tillbook.sinks import ledger_table

D = decimal.Decimal
UTC = dt.timezone.utc


def _row(sf, di, ln, cost, cat="A", month=1, load=1):
    return (sf, di, ln, "P", f"item {ln}", dt.datetime(2025, month, 5, 10), D(cost), 1, D("0"), "no", "PLN",
            D("1"), D(cost), cat, "T", load, dt.datetime(2025, 6, 1, tzinfo=UTC))


def _table(spark, tmp_path, rows):
    path = str(tmp_path / "ledger")
    ledger_table.create(spark, path, spark.createDataFrame(rows, S.LEDGER_HISTORY))
    return path


def _content(spark, path):
    return sorted(tuple(r) for r in ledger_table.read(spark, path).select(*S.LEDGER_COLUMNS).collect())


def test_merge_replaces_whole_receipts_and_is_repeatable(spark, tmp_path):
    stored = [_row("a", 0, 0, "1.00"), _row("a", 0, 1, "2.00"), _row("b", 0, 0, "3.00", month=2),
              _row("a", 1, 0, "4.00", month=3)]
    path = _table(spark, tmp_path, stored)
    incoming = spark.createDataFrame([r[:15] for r in [_row("a", 0, 0, "9.00", month=4)]], S.LEDGER)
    ledger_table.merge_receipts(spark, path, incoming)
    once = _content(spark, path)
    ledger_table.merge_receipts(spark, path, incoming)
    assert _content(spark, path) == once
    keys = {(r[0], r[1], r[2]): r[6] for r in once}
    assert keys == {("a", 0, 0): D("9.00"), ("b", 0, 0): D("3.00"), ("a", 1, 0): D("4.00")}


def test_dedupe_keeps_one_copy_and_every_differing_row(spark, tmp_path):
    rows = [_row("a", 0, 0, "1.00"), _row("a", 0, 0, "1.00"), _row("a", 0, 0, "1.00", load=2), _row("b", 0, 0, "2.00")]
    path = _table(spark, tmp_path, rows)
    report = {(r.source_file, r.load_id): r.copies for r in ledger_table.deduplicate(spark, path).collect()}
    assert report == {("a", 1): 2}
    assert len(_content(spark, path)) == 3


def test_reclassify_changes_only_the_class(spark, tmp_path):
    rows = [_row("a", 0, 0, "1.00", cat="Old"), _row("a", 0, 0, "1.00", cat="Old"), _row("b", 0, 0, "2.00", cat="New")]
    path = _table(spark, tmp_path, rows)

    def classify(names):
        return names.select("item_name", F.lit("New").alias("new_category"), F.lit("T").alias("new_type"))
    report = ledger_table.reclassify(spark, path, classify).collect()
    assert [(r.source_file, r.category, r.new_category) for r in report] == [("a", "Old", "New")]
    after = ledger_table.read(spark, path)
    assert after.count() == 3 and {r.category for r in after.collect()} == {"New"}
    assert after.drop("category").exceptAll(
        spark.createDataFrame(rows, S.LEDGER_HISTORY).drop("category").withColumn(
            "purchase_month", F.date_format("purchased_at", "yyyy-MM"))).count() == 0


def test_rewrites_that_stop_before_publishing_change_nothing(spark, tmp_path, monkeypatch):
    rows = [_row("a", 0, 0, "1.00"), _row("a", 0, 0, "1.00"), _row("b", 0, 0, "2.00", month=2)]
    path = _table(spark, tmp_path, rows)
    before = _content(spark, path)
    incoming = spark.createDataFrame([_row("b", 0, 0, "9.00", month=4)[:15]], S.LEDGER)

    def stop(*args):
        raise KeyboardInterrupt
    with monkeypatch.context() as patched:
        patched.setattr(ledger_table, "_publish", stop)
        for rewrite in (lambda: ledger_table.merge_receipts(spark, path, incoming), lambda: ledger_table.deduplicate(spark, path)):
            with pytest.raises(KeyboardInterrupt):
                rewrite()
            assert _content(spark, path) == before
    ledger_table.merge_receipts(spark, path, incoming)
    ledger_table.deduplicate(spark, path)
    assert [(r[0], r[6]) for r in _content(spark, path)] == [("a", D("1.00")), ("b", D("9.00"))]


def test_compaction_merges_files_and_changes_no_row(spark, tmp_path, monkeypatch):
    path = str(tmp_path / "ledger")
    undated = (*_row("n", 0, 0, "1.00")[:5], None, *_row("n", 0, 0, "1.00")[6:])
    for i in range(4):
        rows = [_row(f"f{i}", 0, k, "1.00", month=1 + k % 2) for k in range(6)]
        ledger_table.append(spark, path, spark.createDataFrame([r[:15] for r in rows + [undated[:15]] * (i == 0)], S.LEDGER).coalesce(1))
    before, running = _content(spark, path), ledger_table.read(spark, path)
    with monkeypatch.context() as stopped:
        stopped.setattr(ledger_table, "_publish", lambda *a: None)
        assert all(r.files_before == r.files_after for r in ledger_table.compact(spark, path).collect())
    assert _content(spark, path) == before
    found = {r.purchase_month: (r.rows, r.files_before, r.files_after) for r in ledger_table.compact(spark, path).collect()}
    assert len(found) == 3 and found[None] == (1, 1, 1) and all(v == (12, 4, 1) for k, v in found.items() if k)
    assert _content(spark, path) == before and running.count() == len(before)
    again = [p for p in (tmp_path / "ledger").rglob("*.parquet")]
    assert all(r.files_before == r.files_after for r in ledger_table.compact(spark, path).collect())
    assert [p for p in (tmp_path / "ledger").rglob("*.parquet")] == again
    monkeypatch.setattr(ledger_table, "FILE_ROWS", 5)  # as a month with many rows
    ledger_table.append(spark, path, spark.createDataFrame([_row("new", 0, k, "2.00")[:15] for k in range(3)], S.LEDGER).repartition(3))
    assert max(r.files_after for r in ledger_table.compact(spark, path).collect()) <= 3
    assert ledger_table.read(spark, path).count() == len(before) + 3


def test_rows_stored_elsewhere_are_read_but_not_copied(spark, tmp_path):
    path = str(tmp_path / "ledger")
    base = spark.createDataFrame([_row("a", 0, 0, "1.00"), _row("b", 0, 0, "2.00", month=2)], S.LEDGER_HISTORY)
    incoming = spark.createDataFrame([r[:15] for r in [_row("a", 0, 0, "1.00"), _row("a", 0, 1, "5.00")]], S.LEDGER)
    assert [r.cost for r in ledger_table.append(spark, path, incoming, base=base).collect()] == [D("5.00")]
    assert ledger_table.append(spark, path, incoming, base=base).count() == 0
    assert len(_content(spark, path)) == 1
    ledger_table.merge_receipts(spark, path, spark.createDataFrame([_row("b", 0, 0, "7.00", month=2)[:15]], S.LEDGER), base=base)
    costs = sorted(r.cost for r in ledger_table.read(spark, path, base).collect())
    assert costs == [D("1.00"), D("5.00"), D("7.00")]


@pytest.mark.parametrize("change", [ledger_table.append, ledger_table.merge_receipts])
def test_incoming_rows_are_kept_as_parquet(spark, tmp_path, change):
    """Checkpoints hold rows whole and uncompressed, several times as large, and every later step reads all of them."""
    path = _table(spark, tmp_path, [_row("a", 0, 0, "1.00")])
    shared = Path(shared_dir(spark).removeprefix("file:"))
    before = set(shared.glob("rdd-*"))
    change(spark, path, spark.createDataFrame([_row("b", 0, 0, "2.00")[:15]], S.LEDGER))
    assert set(shared.glob("rdd-*")) == before
    assert [r[0] for r in _content(spark, path)] == ["a", "b"]
