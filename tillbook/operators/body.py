"""Receipt bodies: element kinds, sale lines and discount pairing.

A discount line belongs to the sale printed directly before it. The pairing is
computed inside each document's body array (``transform`` with the element
index), so it needs no shuffle, no join and no window, and adjacency can never
cross documents.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _kind(e: Column) -> Column:
    return (F.when(e["sellLine"].isNotNull(), F.lit("sale"))
            .when(e["discountLine"].isNotNull(), F.lit("discount"))
            .otherwise(F.lit("other")))


def _is_discount_element(e: Column) -> Column:
    return e["sellLine"].isNull() & e["discountLine"].isNotNull()


def body_elements(body: Column) -> Column:
    """The body as an array of positioned elements with their neighbours' facts."""
    def one(x, i):
        nxt = F.get(body, i + 1)
        prev = F.get(body, i - 1)
        next_disc = F.coalesce(_is_discount_element(nxt), F.lit(False))
        prev_sale = F.coalesce(prev["sellLine"].isNotNull(), F.lit(False))
        return F.struct(
            i.alias("line_no"),
            _kind(x).alias("kind"),
            x["sellLine"].alias("sale"),
            x["discountLine"].alias("disc"),
            F.when(next_disc, nxt["discountLine"]["value"]).alias("next_value"),
            F.when(next_disc, nxt["discountLine"]["isDiscount"]).alias("next_is_discount"),
            prev_sale.alias("prev_is_sale"),
        )
    return F.transform(F.coalesce(body, F.array()), one)


def sale_hundredths(body: Column) -> Column:
    """The net cost in hundredths of each sale element (null when unknown), in one light pass."""
    def one(x, i):
        nxt = F.get(body, i + 1)
        applied = _is_discount_element(nxt) & nxt["discountLine"]["isDiscount"].isNotNull()
        net = F.when(F.coalesce(applied, F.lit(False)), x["sellLine"]["total"] - nxt["discountLine"]["value"]) \
            .otherwise(x["sellLine"]["total"])
        return F.struct(x["sellLine"].isNotNull().alias("sale"), net.alias("c"))
    sales = F.filter(F.transform(F.coalesce(body, F.array()), one), lambda e: e["sale"])
    return F.transform(sales, lambda e: e["c"].cast("bigint"))


def unnest_body(docs: DataFrame) -> DataFrame:
    """One row per body element: (source_file, doc_index, line_no, kind)."""
    return (docs.select("source_file", "doc_index", F.inline(body_elements(F.col("body"))))
            .select("source_file", "doc_index", "line_no", "kind"))


def sale_lines(docs: DataFrame, *keep: str) -> DataFrame:
    """Sale lines with the discount directly after each one (if any).

    Columns: source_file, doc_index, line_no, name, quantity, total,
    discount_value, is_discount, plus any ``keep`` columns of the document.
    """
    sales = F.filter(body_elements(F.col("body")), lambda e: e["kind"] == "sale")
    return (docs.select("source_file", "doc_index", *keep, F.inline(sales))
            .select("source_file", "doc_index", "line_no", *keep,
                    F.col("sale.name").alias("name"),
                    F.col("sale.quantity").alias("quantity"),
                    F.col("sale.total").alias("total"),
                    F.col("next_value").alias("discount_value"),
                    F.col("next_is_discount").alias("is_discount")))


def discount_lines(docs: DataFrame) -> DataFrame:
    """Every discount line, whether it is attached to a sale and whether it applies."""
    discounts = F.filter(body_elements(F.col("body")), lambda e: e["kind"] == "discount")
    return (docs.select("source_file", "doc_index", F.inline(discounts))
            .select("source_file", "doc_index", "line_no",
                    F.col("disc.value").alias("value"),
                    F.col("disc.isDiscount").alias("is_discount"),
                    F.col("prev_is_sale").alias("attached"),
                    (F.col("prev_is_sale") & F.col("disc.isDiscount").isNotNull()).alias("applied"),
                    F.when(F.col("prev_is_sale"), F.col("line_no") - 1).alias("sale_line_no")))


def flat_body(docs: DataFrame) -> DataFrame:
    """Body elements as flat rows with their sale and discount fields (no pairing)."""
    return (docs.select("source_file", "doc_index",
                        F.posexplode(F.col("body")).alias("line_no", "e"))
            .select("source_file", "doc_index", "line_no", _kind(F.col("e")).alias("kind"),
                    F.col("e.sellLine.name").alias("name"),
                    F.col("e.sellLine.total").alias("total"),
                    F.col("e.discountLine.value").alias("value"),
                    F.col("e.discountLine.isDiscount").alias("isDiscount")))


def attach_discounts_window(flat: DataFrame) -> DataFrame:
    """The same pairing from already-flat rows: the next row of the same receipt decides.

    The window is partitioned per receipt, so it scales with the number of receipts.
    """
    w = Window.partitionBy("source_file", "doc_index").orderBy("line_no")
    nxt_kind = F.lead("kind").over(w)
    is_next_disc = F.coalesce(nxt_kind == F.lit("discount"), F.lit(False))
    return (flat.select("*",
                        F.when(is_next_disc, F.lead("value").over(w)).alias("discount_value"),
                        F.when(is_next_disc, F.lead("isDiscount").over(w)).alias("is_discount"))
            .where(F.col("kind") == "sale")
            .select("source_file", "doc_index", "line_no", "name", "total", "discount_value", "is_discount"))
