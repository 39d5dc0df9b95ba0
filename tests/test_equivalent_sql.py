"""Every query with equivalent DuckDB SQL must match it row for row (as a multiset) at sf0.01."""

import pytest

from tests.compare import diff, duckdb_over, rows_of_duckdb, rows_of_spark
from tillbook.plans import jobs
from tillbook.plans.oracles import oracle_queries

TABLES = ["json_receipts", "csv_receipt_lines", "landing_files", "keyword_rules", "store_profiles",
          "ledger_history", "budget_rules"]


@pytest.mark.parametrize("name", sorted(oracle_queries()))
def test_matches_equivalent_sql(spark, sf001, name):
    df = getattr(jobs, name)(spark, sf001)
    columns = df.columns
    con = duckdb_over(sf001, TABLES)
    expected = rows_of_duckdb(con, oracle_queries()[name], columns)
    actual = rows_of_spark(df, columns)
    only_spark, only_sql = diff(actual, expected)
    assert len(actual) == len(expected) and not only_spark and not only_sql, (
        f"{name}: {len(actual)} vs {len(expected)} rows\nspark only: {only_spark}\nsql only: {only_sql}")
