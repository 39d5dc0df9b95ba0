"""The linked tables hold the ledger's rows exactly, and keys stay as they are when rows are added."""

from pyspark.sql import functions as F

from tillbook.plans.inputs import Inputs
from tillbook.sinks import relational_ledger as R


def test_rows_come_back_and_keys_stay(spark, sf0001, tmp_path):
    rows = Inputs(spark, sf0001).history().withColumn("category", F.when(F.col("line_no") % 7 > 0, F.col("category")))
    rows = rows.withColumn("item_name", F.when(F.col("line_no") % 5 > 0, F.col("item_name")))
    path, early = str(tmp_path / "ledger"), rows.where("line_no < 3")
    R.add(spark, path, early.limit(0))
    assert R.read(spark, path).count() == 0
    R.add(spark, path, early)
    before = {table: set(map(tuple, R.read_table(spark, path, table).collect())) for table in R.LINKED}
    R.add(spark, path, rows)
    R.add(spark, path, rows)
    stored = R.read(spark, path)
    assert stored.count() == rows.distinct().count()
    assert stored.select(*rows.columns).exceptAll(rows.distinct()).count() == 0
    for table, (key, columns) in R.LINKED.items():
        values = [tuple(r) for r in R.read_table(spark, path, table).collect()]
        assert before[table] <= set(values)
        assert len({v[0] for v in values}) == len({v[1:] for v in values}) == len(values)
        assert stored.where(F.col(key).isNull()).count() == (rows.distinct().where("item_name is null").count() if table == "products" else 0)
