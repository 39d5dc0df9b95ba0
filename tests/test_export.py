"""CSV export: an exact round trip of awkward values (made up for the test)."""

import datetime as dt
import decimal

from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillbook import schemas as S
from tillbook.operators import ledger as L
from tillbook.sinks import export

D = decimal.Decimal


def test_export_round_trips_awkward_text(spark, tmp_path):
    rows = [("f.csv", 0, 1, "Shop, \"North\"", "x", dt.datetime(2025, 1, 2, 9, 5), D("2.90"), 2, D("0.000000"), "yes",
             "PLN", D("1.000000"), D("2.90"), 'Dairy, "eggs"', "Milk\nUHT", "csv", "9:05", None, D("0")),
            ("f.csv", 0, 2, "Shop", "y", dt.datetime(2025, 1, 2, 0, 0), None, None, None, "", "PLN",
             D("1.000000"), None, "Other", "Other", "csv", None, None, D("0"))]
    schema = T.StructType(S.LEDGER.fields + [T.StructField("fmt", T.StringType()),
                                             T.StructField("time_text", T.StringType()),
                                             T.StructField("keyword", T.StringType()),
                                             T.StructField("saving", T.DecimalType(18, 2))])
    view = L.export_view(spark.createDataFrame(rows, schema))
    folder = str(tmp_path / "export")
    export.export_csv(view, folder)
    export.export_csv(view, folder)  # replaced, not appended
    back = export.read_export(spark, folder)
    expected = view.select(*[F.col(c).cast("string").alias(c) for c in S.EXPORT_COLUMNS])
    assert back.count() == 2
    assert back.exceptAll(expected).count() == 0 and expected.exceptAll(back).count() == 0
    got = {r.date: r for r in back.collect()}
    assert got["01/02/2025"].cost in ("2.90", "0.00")
    assert {r.discount for r in back.collect()} == {"yes", ""}
    assert {r.time for r in back.collect()} == {"9:05", None}
