"""ledger_changes against rows the test builds (a brute-force comparison in Python)."""

import datetime as dt
import decimal

from tillbook import schemas as S
from tillbook.plans.run_reports import ledger_changes

D = decimal.Decimal
T0 = dt.datetime(2025, 1, 2, 10, 0)
UTC = dt.timezone.utc


def _row(sf, ln, cost, cat, when=T0, name="a"):
    return (sf, 0, ln, "P", name, when, cost, 1, D("0"), "no", "PLN", D("1"), cost, cat, "T")


def test_new_changed_and_unchanged_rows(spark):
    run = spark.createDataFrame([_row("f", 0, D("1.00"), "A"), _row("f", 1, D("2.00"), "A"),
                                 _row("f", 2, None, "A"), _row("g", 0, D("3.00"), "B")], S.LEDGER)
    hist_rows = [_row("f", 0, D("1.00"), "A") + (1, dt.datetime(2025, 1, 3, tzinfo=UTC)),
                 _row("f", 1, D("2.00"), "Old") + (1, dt.datetime(2025, 1, 3, tzinfo=UTC)),
                 _row("f", 1, D("2.00"), "A") + (2, dt.datetime(2025, 1, 4, tzinfo=UTC)),
                 _row("f", 2, None, "A") + (1, dt.datetime(2025, 1, 3, tzinfo=UTC)),
                 _row("g", 0, D("3.50"), "B") + (1, dt.datetime(2025, 1, 3, tzinfo=UTC))]
    hist = spark.createDataFrame(hist_rows, S.LEDGER_HISTORY)
    got = {(r.source_file, r.line_no): (r.change, r.stored_cost) for r in ledger_changes(run, hist).collect()}
    # Brute force: latest stored row per key, field by field.
    latest = {}
    for h in hist_rows:
        k = (h[0], h[2])
        if k not in latest or h[-1] > latest[k][-1]:
            latest[k] = h
    expected = {}
    for r in run.collect():
        s = latest.get((r.source_file, r.line_no))
        if s is None:
            expected[(r.source_file, r.line_no)] = ("new", None)
        elif (s[6], s[13], s[14], s[5], s[4]) != (r.cost, r.category, r.type, r.purchased_at, r.item_name):
            expected[(r.source_file, r.line_no)] = ("changed", s[6])
    assert got == expected == {("g", 0): ("changed", D("3.50"))}
