"""Spellings of one product brought together by the similarity of their names.

A name's core is what stays of it without case, accents, white space and punctuation. Names with one core are one
spelling. Two cores are linked when they hold the same digits in the same order (so 1l never meets 2l) and share
enough of their three-character pieces; chains of links make a product.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from tillbook.operators.components import connected_components
from tillbook.sinks.intermediate import written

PIECE = 3
#: Percent of all pieces of two cores that both must hold.
SHARED_PERCENT = 80


def core_of(name: str) -> str:
    """Lower-case letters and digits of a name without accents; the Polish ł, which has no decomposition, reads as l."""
    plain = unicodedata.normalize("NFD", name.lower()).replace("ł", "l")
    return "".join(c for c in plain if c.isalpha() or c.isdecimal())


@F.pandas_udf(StringType())
def _core(names: pd.Series) -> pd.Series:
    return names.map(core_of)


def _pieces(core: Column) -> Column:
    starts = F.sequence(F.lit(1), F.greatest(F.length(core) - (PIECE - 1), F.lit(1)))
    return F.array_distinct(F.transform(starts, lambda i: F.substring(core, i, F.lit(PIECE))))


def similar_cores(cores: DataFrame, percent: int = SHARED_PERCENT) -> DataFrame:
    """(a, b): cores that are linked, from a table of distinct ``core`` values.

    Two sets that share ``percent`` of their pieces also share one of their rarest few (the more similar they must
    be, the fewer), so only cores that meet in such a piece are compared.
    """
    pieces = cores.select("core", F.regexp_replace("core", r"[^\p{Nd}]", "").alias("digits"), F.explode(_pieces(F.col("core"))).alias("piece"))
    frequency = pieces.groupBy("digits", "piece").agg(F.count("*").alias("held_by")).where("held_by > 1")
    # a piece that no other core has can link nothing, but it counts towards the size of the set
    whole = Window.partitionBy("core")
    rare = (pieces.join(frequency, ["digits", "piece"], "left")
            .withColumn("n", F.count("*").over(whole))
            .withColumn("rank", F.row_number().over(whole.orderBy(F.coalesce("held_by", F.lit(1)), "piece")))
            .where((F.col("held_by") > 1) & (F.col("rank") <= F.col("n") - F.ceil(F.col("n") * percent / 100) + 1)))
    rare = written(rare.select("core", "digits", "piece", "n"), "rare-pieces")
    a, b = (rare.select("digits", "piece", F.col("core").alias(x), F.col("n").alias(f"n_{x}")) for x in "ab")
    near_size = 100 * F.least("n_a", "n_b") >= percent * F.greatest("n_a", "n_b")
    met = a.join(b, ["digits", "piece"]).where((F.col("a") < F.col("b")) & near_size).select("a", "b", "n_a", "n_b").distinct()
    both = F.size(F.array_intersect(_pieces(F.col("a")), _pieces(F.col("b"))))
    return met.where(100 * both >= percent * (F.col("n_a") + F.col("n_b") - both)).select("a", "b")


def product_name_groups(rows: DataFrame) -> DataFrame:
    """Per item_name of ledger rows: its lines, its product (the group's most frequent name) and the names in the group.

    Names without a letter or digit are left out.
    """
    counted = rows.where(F.col("item_name").isNotNull()).groupBy("item_name").agg(F.count("*").alias("lines"))
    names = written(counted.withColumn("core", _core("item_name")).where("core != ''"), "product-names")
    groups = connected_components(similar_cores(names.select("core").distinct()))
    grouped = (names.join(groups, F.col("core") == F.col("node"), "left")
               .select("item_name", "lines", F.coalesce("component", "core").alias("group")))
    products = grouped.groupBy("group").agg(
        F.min_by("item_name", F.struct(-F.col("lines"), F.col("item_name"))).alias("product"), F.count("*").alias("names"))
    return grouped.join(products, "group").select("item_name", "product", "lines", "names")
