"""Reports over one run's receipts and ledger rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook import schemas as S
from tillbook.functions import dates as D
from tillbook.functions.dates import month_text
from tillbook.operators import body as B
from tillbook.operators import ledger as L
from tillbook.operators.classify import Dictionary, classify_best

KEY = S.RECEIPT_KEY


def receipt_summary(ledger_rows: DataFrame) -> DataFrame:
    """One row per receipt: lines, pieces, gross, savings, net, time, categories."""
    agg = (ledger_rows.groupBy(*KEY)
           .agg(F.min("place").alias("place"), F.min("purchased_at").alias("purchased_at"),
                F.count("*").alias("lines"), F.sum("amount_ps").cast("bigint").alias("pieces"),
                F.sum(L.SAVING).cast(S.SUM_COST).alias("saved"),
                F.sum("cost").cast(S.SUM_COST).alias("net"),
                F.count_distinct("category").alias("categories")))
    return agg.select(*KEY, "place", "purchased_at", "lines", "pieces",
                      (F.col("net") + F.col("saved")).cast(S.SUM_COST).alias("gross"),
                      "saved", "net", "categories")


def discount_savings_by_month(ledger_rows: DataFrame) -> DataFrame:
    """What discounts saved per month and store."""
    line_gross = F.when(F.col("cost").isNotNull(), F.col("cost") + F.col(L.SAVING))
    agg = (ledger_rows.withColumn("month", month_text(F.col("purchased_at")))
           .groupBy("month", "place")
           .agg(F.sum(line_gross).cast(S.SUM_COST).alias("gross"),
                F.sum(L.SAVING).cast(S.SUM_COST).alias("saved"),
                F.count(F.when(F.col(L.SAVING) != 0, 1)).alias("discounted_lines")))
    share = F.when(F.col("gross") == 0, F.lit(None)).otherwise(
        F.round(F.col("saved") / F.col("gross"), 4)).cast("decimal(10,4)")
    return agg.withColumn("saved_share", share)


def reconcile_receipts(dated_docs: DataFrame, ledger_rows: DataFrame) -> DataFrame:
    """Per dated JSON document: do ledger costs equal sale totals minus applied discounts?

    One side is summed inside the document's body array, the other over the
    ledger rows. Mismatches are reported, never raised.
    """
    with_parts = (dated_docs
                  .withColumn("_e", B.body_elements(F.col("body")))
                  .withColumn("_sales", F.filter("_e", lambda e: e["kind"] == "sale"))
                  .withColumn("_discounts", F.filter("_e", lambda e: e["kind"] == "discount")))
    doc_side = with_parts.select(
        *KEY,
        F.size("_sales").cast("bigint").alias("sale_lines"),
        F.aggregate("_sales", F.lit(0).cast("bigint"),
                    lambda a, e: a + F.coalesce(e["sale"]["total"], F.lit(0))).alias("totals"),
        F.aggregate("_discounts", F.lit(0).cast("bigint"),
                    lambda a, e: a + F.when(e["prev_is_sale"] & e["disc"]["isDiscount"].isNotNull(),
                                            F.coalesce(e["disc"]["value"], F.lit(0))).otherwise(F.lit(0)))
        .alias("applied"),
        F.size(F.filter("_discounts", lambda e: ~e["prev_is_sale"])).cast("bigint").alias("unattached"),
        F.aggregate(F.array_compact(B.sale_hundredths(F.col("body"))), F.lit(0).cast("bigint"), lambda a, c: a + c)
        .alias("expected"))
    costed = F.col("cost").isNotNull()
    ledger_side = (ledger_rows.groupBy(*KEY)
                   .agg(F.count("*").alias("ledger_lines"),
                        F.sum(F.when(costed, (F.col("cost") * 100).cast("bigint"))).alias("ledger_hundredths"),
                        F.count(F.when(~costed, 1)).alias("null_costs")))
    joined = doc_side.join(ledger_side, KEY, "left")
    lh = F.coalesce("ledger_hundredths", F.lit(0)).cast("bigint")
    ok = ((F.col("sale_lines") == F.coalesce("ledger_lines", F.lit(0)))
          & (lh == F.col("expected")))
    return joined.select(*KEY, "sale_lines", F.coalesce("ledger_lines", F.lit(0)).alias("ledger_lines"),
                         "totals", "applied", lh.alias("ledger_hundredths"),
                         F.coalesce("null_costs", F.lit(0)).alias("null_costs"), "unattached",
                         ok.alias("ok"))


def csv_file_totals(checked_lines: DataFrame) -> DataFrame:
    """Per CSV file: lines accepted and quarantined, gross, discounts, net, purchase date.

    ``checked_lines`` are current lines passed through ``ledger.csv_checked``.
    """
    accepted = F.col("reject").isNull()
    priced = accepted & F.col("price_value").isNotNull()
    agg = (checked_lines.groupBy("source_file")
           .agg(F.count("*").alias("lines"), F.count(F.when(accepted, 1)).alias("accepted"),
                F.count(F.when(~accepted, 1)).alias("quarantined"),
                F.sum(F.when(priced, F.col("price_value"))).cast(S.SUM_COST).alias("gross"),
                F.sum(F.when(priced, F.abs(F.coalesce("discount_amount", F.lit(0))))).cast(S.SUM_COST)
                .alias("discounts"),
                F.min(F.when(accepted, F.col("date_value"))).alias("purchase_date")))
    return agg.select("source_file", "lines", "accepted", "quarantined", "gross", "discounts",
                      (F.col("gross") - F.col("discounts")).cast(S.SUM_COST).alias("net"), "purchase_date")


def late_arrivals(timed_docs: DataFrame, tz: str, days: int = 7) -> DataFrame:
    """Documents that arrived more than ``days`` after the purchase instant."""
    lag = F.unix_micros("received_at") - F.unix_micros("instant")
    limit = days * 86400 * 1000000
    return (timed_docs.where(F.col("instant").isNotNull() & (lag > F.lit(limit)))
            .select(*KEY, "purchased_at", "received_at",
                    F.floor(lag / F.lit(86400 * 1000000)).cast("int").alias("lag_days"),
                    month_text(F.col("purchased_at")).alias("purchase_month"),
                    month_text(D.instant_wall_time(F.col("received_at"), tz)).alias("received_month")))


# ---- suggestions for unclassified names --------------------------------------------

_TOKEN = r"(?U)[^\p{L}]+"


def _tokens(name: F.Column) -> F.Column:
    words = F.split(F.lower(name), _TOKEN)
    return F.array_distinct(F.filter(words, lambda w: w != ""))


def suggest_categories(lines: DataFrame, dictionary: Dictionary, name_col: str = "name",
                       smoothing: float = 1.0) -> DataFrame:
    """Suggest (category, type) for names no keyword matches, learned from classified names.

    See ``suggest_from`` for the scoring. Names are counted once per line.
    """
    named = lines.where(F.col(name_col).isNotNull()).select(F.col(name_col).alias("item_name"))
    names = named.groupBy("item_name").agg(F.count("*").alias("lines"))
    classified = classify_best(names, dictionary, "item_name")
    known = classified.where(F.col("keyword").isNotNull()).select("item_name", "lines", "category", "type")
    unknown = classified.where(F.col("keyword").isNull()).select("item_name", "lines")
    return suggest_from(known, unknown, smoothing)


def suggest_from(known: DataFrame, unknown: DataFrame, smoothing: float = 1.0) -> DataFrame:
    """Score classes for ``unknown`` names (item_name, lines) from ``known`` ones
    (item_name, lines, category, type).

    Multinomial naive Bayes over the words of a name, among the classes that
    share a word with it. Word statistics are aggregated per (word, class), so
    the join from unknown names meets at most one row per class per word. A name
    that shares no word with any known name gets no suggestion (nulls, support 0).
    """
    pair = ["category", "type"]
    word_class = (known.select(*pair, "lines", F.explode(_tokens(F.col("item_name"))).alias("word"))
                  .groupBy("word", *pair).agg(F.sum("lines").alias("n_wc")))
    vocabulary = max(word_class.select("word").distinct().count(), 1)
    classes = (word_class.groupBy(*pair).agg(F.sum("n_wc").alias("n_c"))
               .join(known.groupBy(*pair).agg(F.sum("lines").alias("class_lines")), pair)
               .select(*pair, F.log("class_lines").alias("prior"),
                       F.log(F.lit(smoothing) / (F.col("n_c") + F.lit(smoothing * vocabulary))).alias("absent")))
    # Each word first counts as absent from the class; a word that the class has then adds the difference.
    words = unknown.select("item_name", "lines", _tokens(F.col("item_name")).alias("words"))
    scored = (words.select("item_name", F.size("words").alias("n_words"), F.explode("words").alias("word"))
              .join(word_class, "word")
              .groupBy("item_name", "n_words", *pair)
              .agg(F.sum(F.log1p(F.col("n_wc") / F.lit(smoothing))).alias("present"), F.count("*").alias("evidence_words"),
                   F.sum("n_wc").alias("support"))
              .join(classes, pair)
              .withColumn("score", F.col("prior") + F.col("n_words") * F.col("absent") + F.col("present")))
    best = scored.groupBy("item_name").agg(
        F.max_by(F.struct(*pair, "score", "evidence_words", "support"), F.struct("score", *pair)).alias("b"))
    return unknown.select("item_name", "lines").join(best, "item_name", "left").select(
        "item_name", "lines",
        F.col("b.category").alias("suggested_category"), F.col("b.type").alias("suggested_type"),
        F.col("b.score").alias("score"), F.coalesce("b.evidence_words", F.lit(0)).alias("evidence_words"),
        F.coalesce("b.support", F.lit(0)).alias("support"))


def ledger_changes(ledger_rows: DataFrame, history: DataFrame) -> DataFrame:
    """This run's rows that are new to the stored ledger or differ from their stored version.

    The stored version of a key is its most recently loaded row. A row is
    'new' when its key is not stored, 'changed' when cost, class, purchase time
    or name differ (nulls compare equal to nulls). Unchanged rows are left out.
    """
    line_key = S.LEDGER_KEY
    stored = (history.groupBy(*line_key)
              .agg(F.max_by(F.struct("cost", "category", "type", "purchased_at", "item_name"),
                            F.struct("loaded_at", "load_id")).alias("s")))
    fields = ["cost", "category", "type", "purchased_at", "item_name"]
    same = None
    for f in fields:
        eq = F.col(f).eqNullSafe(F.col(f"s.{f}"))
        same = eq if same is None else same & eq
    joined = ledger_rows.select(*line_key, *fields).join(stored, line_key, "left")
    change = F.when(F.col("s").isNull(), F.lit("new")).when(~same, F.lit("changed"))
    return (joined.withColumn("change", change).where(F.col("change").isNotNull())
            .select(*line_key, "change", "item_name",
                    F.col("s.cost").alias("stored_cost"), "cost",
                    F.col("s.category").alias("stored_category"), "category",
                    F.col("s.type").alias("stored_type"), "type",
                    F.col("s.purchased_at").alias("stored_purchased_at"), "purchased_at"))
