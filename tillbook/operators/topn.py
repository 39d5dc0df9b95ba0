"""Top-n rows per group without concentrating a large group in one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def top_n_per_group(df: DataFrame, group_cols: list, order_cols: list, n: int,
                    rank_col: str = "rank", spread_col: str | None = None, buckets: int = 64) -> DataFrame:
    """Rows ranked 1..n within each group by ``order_cols`` (a total order).

    When ``spread_col`` is given, each group is first cut into ``buckets``
    sub-groups by a hash of that column and trimmed to n rows per sub-group, so
    the final per-group ranking sees at most n x buckets rows per group however
    large the group is.
    """
    if spread_col is not None:
        bucket = F.pmod(F.xxhash64(spread_col), F.lit(buckets))
        local = Window.partitionBy(*group_cols, bucket).orderBy(*order_cols)
        df = df.withColumn("_r", F.row_number().over(local)).where(F.col("_r") <= n).drop("_r")
    w = Window.partitionBy(*group_cols).orderBy(*order_cols)
    return df.withColumn(rank_col, F.row_number().over(w).cast("int")).where(F.col(rank_col) <= n)
