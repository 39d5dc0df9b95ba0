"""Intermediate results of one run, kept in the shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tillbook.session import run_dir


def written(df: DataFrame, name: str) -> DataFrame:
    """The rows, written as Parquet to the shared folder and read again, so that later steps never redo them."""
    path = run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
