"""Named Parquet tables in one folder, read with their declared schemas."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillbook import schemas as S

_DECLARED = {
    "json_receipts": S.JSON_RECEIPTS,
    "csv_receipt_lines": S.CSV_RECEIPT_LINES,
    "landing_files": S.LANDING_FILES,
    "keyword_rules": S.KEYWORD_RULES,
    "store_profiles": S.STORE_PROFILES,
    "budget_rules": S.BUDGET_RULES,
    "ledger_history": S.LEDGER_HISTORY,
}


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def stream_path(tables_dir: str, name: str) -> str:
    """The table's path for a file stream, as a pattern that matches nothing else.

    File streams take a folder or a pattern, but not the path of one file; the pattern fits a table of either form.
    """
    return f"{tables_dir.rstrip('/')}/{name}.parque[t]"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one table; project and cast to the declared schema when there is one."""
    df = spark.read.parquet(table_path(tables_dir, name))
    schema = _DECLARED.get(name)
    if schema is None:
        return df
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def read_if_present(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The Parquet table at ``path``; without rows if nothing was written there yet. Other errors are raised."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


@dataclass(frozen=True)
class StoreProfile:
    """Per-format store settings: ledger constants and the quantity rules."""

    fmt: str
    place: str
    currency: str
    ex_rate: object
    tz: str
    piece_rule: str
    pack_rule: str


DEFAULT_PROFILES = {
    "json": StoreProfile("json", "json store", "PLN", 1, "UTC", "whole_or_one", "strict"),
    "csv": StoreProfile("csv", "csv store", "PLN", 1, "UTC", "floor", "none"),
}


def store_profiles(spark: SparkSession, tables_dir: str) -> dict[str, StoreProfile]:
    """The store profiles, keyed by format.

    Only the rows of known formats are read to the Spark driver, and applied as literals.
    """
    rows = read_table(spark, tables_dir, "store_profiles").where(F.col("fmt").isin(*DEFAULT_PROFILES)).collect()
    found = {r["fmt"]: StoreProfile(**r.asDict()) for r in rows}
    return {**DEFAULT_PROFILES, **found}
