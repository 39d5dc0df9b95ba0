"""Reports over the stored (cumulative) ledger.

Every report starts from the distinct stored rows (exact repeats, appended
twice by earlier non-idempotent runs, count once). Aggregations are grouped on
low-cardinality keys (month, place, category) or pre-aggregated per day or per
product before any window, so windows only ever see aggregated rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillbook import schemas as S
from tillbook.functions.dates import month_text
from tillbook.operators.topn import top_n_per_group

OTHER = "Other"


def _month(df: DataFrame) -> DataFrame:
    return df.withColumn("month", month_text(F.col("purchased_at")))


def _spend() -> F.Column:
    return F.sum("cost").cast(S.SUM_COST)


def monthly_spend_by_category(rows: DataFrame) -> DataFrame:
    return (_month(rows)
            .groupBy("month", F.coalesce("category", F.lit(OTHER)).alias("category"),
                     F.coalesce("type", F.lit(OTHER)).alias("type"))
            .agg(F.count("*").alias("lines"), _spend().alias("spend"),
                 F.sum("amount_ps").cast("bigint").alias("pieces"),
                 F.sum("mass_kg").cast(S.SUM_MASS).alias("mass_kg")))


def monthly_spend_by_store(rows: DataFrame) -> DataFrame:
    agg = (_month(rows).groupBy("month", "place")
           .agg(F.count_distinct("source_file", "doc_index").alias("receipts"),
                F.count("*").alias("lines"), _spend().alias("spend"),
                F.count(F.when(F.col("discount") == "yes", 1)).alias("discounted_lines")))
    return agg.withColumn("avg_receipt", F.round(F.col("spend") / F.col("receipts"), 2).cast(S.SUM_COST))


def daily_spend(rows: DataFrame) -> DataFrame:
    """Spend per day and place over the whole covered span, zero on days without purchases.

    The calendar is generated per place, from the first to the last day of all
    places, so it grows with the number of days covered, not with the data.
    """
    daily = (rows.withColumn("day", F.to_date("purchased_at"))
             .groupBy("day", "place")
             .agg(_spend().alias("spend"), F.count_distinct("source_file", "doc_index").alias("receipts")))
    # One row per place, so a single task can hold them all.
    everywhere = Window.partitionBy(F.lit(0))
    places = daily.groupBy("place").agg(F.min("day").alias("first"), F.max("day").alias("last"))
    grid = places.select("place", F.min("first").over(everywhere).alias("first"), F.max("last").over(everywhere).alias("last")) \
        .select(F.explode(F.sequence("first", "last")).alias("day"), "place")
    return (grid.join(daily, ["day", "place"], "left")
            .select("day", "place", F.coalesce("spend", F.lit(0)).cast(S.SUM_COST).alias("spend"),
                    F.coalesce("receipts", F.lit(0)).alias("receipts")))


def rolling_30_day_spend(rows: DataFrame) -> DataFrame:
    daily = (rows.withColumn("day", F.to_date("purchased_at"))
             .groupBy("place", "day")
             .agg(F.coalesce(F.sum("cost"), F.lit(0)).cast(S.SUM_COST).alias("day_spend"),
                  F.sum("cost").alias("_s")))
    w = (Window.partitionBy("place").orderBy(F.unix_date("day")).rangeBetween(-29, 0))
    return daily.select("place", "day", "day_spend",
                        F.coalesce(F.sum("_s").over(w), F.lit(0)).cast(S.SUM_COST).alias("spend_30d"))


def cumulative_spend_by_year(rows: DataFrame) -> DataFrame:
    monthly = (_month(rows).withColumn("year", F.year("purchased_at"))
               .groupBy("year", "month", F.coalesce("category", F.lit(OTHER)).alias("category"))
               .agg(F.coalesce(F.sum("cost"), F.lit(0)).cast(S.SUM_COST).alias("month_spend")))
    w = Window.partitionBy("year", "category").orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    return monthly.select("year", "month", "category", "month_spend",
                          F.sum("month_spend").over(w).cast(S.SUM_COST).alias("ytd_spend"))


def weekday_hour_profile(rows: DataFrame) -> DataFrame:
    return (rows.groupBy("place", (F.weekday("purchased_at") + 1).alias("weekday"),
                         F.hour("purchased_at").alias("hour"))
            .agg(F.count_distinct("source_file", "doc_index").alias("receipts"), _spend().alias("spend")))


def _unit_priced(rows: DataFrame) -> DataFrame:
    """Rows bought by the piece, with unit_price = cost / amount_ps."""
    return (rows.where(F.col("item_name").isNotNull() & F.col("cost").isNotNull() & (F.col("amount_ps") > 0)
                       & (F.col("mass_kg").isNull() | (F.col("mass_kg") == 0)))
            .withColumn("unit_exact", F.col("cost") / F.col("amount_ps"))
            .withColumn("unit_price", F.col("unit_exact").cast("double")))


def product_price_history(rows: DataFrame) -> DataFrame:
    return (_month(_unit_priced(rows)).groupBy("item_name", "place", "month")
            .agg(F.count("*").alias("lines"), F.min("unit_price").alias("min_price"),
                 F.max("unit_price").alias("max_price"), F.avg("unit_price").alias("avg_price")))


def price_change_alerts(rows: DataFrame, rise: float = 0.10) -> DataFrame:
    hist = product_price_history(rows)
    w = Window.partitionBy("item_name", "place").orderBy("month")
    prev = (hist.select("item_name", "place", "month", "avg_price",
                        F.lag("month").over(w).alias("prev_month"),
                        F.lag("avg_price").over(w).alias("prev_price")))
    return (prev.where(F.col("prev_month").isNotNull() & (F.col("avg_price") > F.lit(1 + rise) * F.col("prev_price")))
            .select("item_name", "place", "month", "prev_month", "prev_price", "avg_price",
                    (F.col("avg_price") / F.col("prev_price") - 1).alias("change")))


def price_outliers(rows: DataFrame, min_rows: int = 5, k: float = 5.0) -> DataFrame:
    """Lines whose unit price is more than k median absolute deviations from the product's median.

    Exact medians per (item_name, place) come from the distinct prices and how
    often each was paid, so a very frequent product costs memory by its number
    of distinct prices only, and only outlying prices are joined to the lines.
    """
    priced = _unit_priced(rows)
    g = ["item_name", "place"]
    prices = priced.groupBy(*g, "unit_price").agg(F.count("*").alias("n"))
    med = (prices.groupBy(*g).agg(F.sum("n").alias("lines"), F.percentile("unit_price", 0.5, F.col("n")).alias("median_price"))
           .where(F.col("lines") >= min_rows))
    dev = prices.join(med, g).withColumn("dev", F.abs(F.col("unit_price") - F.col("median_price")))
    mad = dev.groupBy(*g).agg(F.percentile("dev", 0.5, F.col("n")).alias("mad"))
    far = dev.join(mad, g).where((F.col("mad") > 0) & (F.col("dev") > F.lit(k) * F.col("mad")))
    return (priced.join(far.select(*g, "unit_price", "median_price", "mad"), [*g, "unit_price"])
            .select(*S.RECEIPT_KEY, "line_no", "item_name", "place", "unit_price",
                    F.col("median_price").cast("double"), F.col("mad").cast("double")))


def price_per_kg_by_product(rows: DataFrame) -> DataFrame:
    return (rows.where(F.col("item_name").isNotNull() & F.col("cost").isNotNull() & (F.col("mass_kg") > 0))
            .groupBy("item_name", "place")
            .agg(F.count("*").alias("lines"), F.sum("mass_kg").cast(S.SUM_MASS).alias("kg"),
                 _spend().alias("spend"))
            .withColumn("price_per_kg", (F.col("spend") / F.col("kg")).cast("double"))
            .select("item_name", "place", "lines", "kg", "spend", "price_per_kg"))


def store_price_comparison(rows: DataFrame) -> DataFrame:
    key = F.regexp_replace(F.lower(F.col("item_name")), r"(?U)^\s+|\s+$", "")
    key = F.regexp_replace(key, r"(?U)\s+", " ")
    per_place = (_unit_priced(rows).withColumn("product_key", key)
                 .groupBy("product_key", "place")
                 .agg(F.count("*").alias("lines"), F.avg("unit_exact").alias("_avg")))
    w = Window.partitionBy("product_key")
    # Averages are compared as exact decimals, so equal prices tie exactly.
    return (per_place.withColumn("_places", F.count("*").over(w))
            .withColumn("_min", F.min("_avg").over(w))
            .where(F.col("_places") >= 2)
            .select("product_key", "place", "lines", F.col("_avg").cast("double").alias("avg_price"),
                    (F.col("_avg") == F.col("_min")).alias("cheapest")))


def product_purchase_intervals(rows: DataFrame) -> DataFrame:
    days = (rows.where(F.col("item_name").isNotNull())
            .select("item_name", F.to_date("purchased_at").alias("day")).distinct())
    w = Window.partitionBy("item_name").orderBy("day")
    gaps = days.withColumn("gap", F.date_diff("day", F.lag("day").over(w)))
    return (gaps.groupBy("item_name")
            .agg(F.count("*").alias("purchases"), F.min("day").alias("first_day"),
                 F.max("day").alias("last_day"), F.max("gap").cast("int").alias("max_gap_days"))
            .where(F.col("purchases") >= 2)
            .select("item_name", "purchases", "first_day", "last_day",
                    (F.date_diff("last_day", "first_day") / (F.col("purchases") - 1)).cast("double").alias("avg_gap_days"),
                    "max_gap_days"))


def first_last_purchase(rows: DataFrame) -> DataFrame:
    first_key = F.struct("purchased_at", "source_file", "doc_index", "line_no")
    return (rows.where(F.col("item_name").isNotNull()).groupBy("item_name", "place")
            .agg(F.min("purchased_at").alias("first_at"), F.max("purchased_at").alias("last_at"),
                 F.min_by("cost", first_key).alias("first_cost"),
                 F.max_by("cost", first_key).alias("last_cost")))


def frequent_type_pairs(rows: DataFrame, min_support: int = 50) -> DataFrame:
    """Pairs of (category, type) bought together on at least ``min_support`` receipts.

    A-priori: only types that are frequent on their own can form a frequent
    pair, so baskets are reduced to their frequent types before pairs are
    formed. A basket holds distinct dictionary types, so its pair count is
    bounded by the dictionary, not by the data; pair counts are then summed
    with map-side partial aggregation.
    """
    baskets = (rows.select(*S.RECEIPT_KEY, F.struct(F.coalesce("category", F.lit(OTHER)).alias("c"),
                                                     F.coalesce("type", F.lit(OTHER)).alias("t")).alias("ct"))
               .where(~((F.col("ct.c") == "Other") & (F.col("ct.t") == "Other")))
               .distinct())
    counts = baskets.groupBy("ct").agg(F.count("*").alias("n"))
    frequent = counts.where(F.col("n") >= min_support)
    kept = baskets.join(frequent.select("ct"), "ct")
    sets = kept.groupBy(*S.RECEIPT_KEY).agg(F.array_sort(F.collect_list("ct")).alias("items"))
    pairs = sets.select(F.explode(F.flatten(F.transform(
        "items", lambda a, i: F.transform(F.slice("items", i + 2, F.size("items")), lambda b: F.struct(a.alias("a"), b.alias("b"))))
    )).alias("p"))
    together = pairs.groupBy("p.a", "p.b").agg(F.count("*").alias("together")).where(F.col("together") >= min_support)
    ca = counts.select(F.col("ct").alias("a"), F.col("n").alias("count_a"))
    cb = counts.select(F.col("ct").alias("b"), F.col("n").alias("count_b"))
    return (together.join(ca, "a").join(cb, "b")
            .select(F.col("a.c").alias("category_a"), F.col("a.t").alias("type_a"),
                    F.col("b.c").alias("category_b"), F.col("b.t").alias("type_b"),
                    "together", "count_a", "count_b",
                    (F.col("together") / F.col("count_a")).alias("confidence_ab"),
                    (F.col("together") / F.col("count_b")).alias("confidence_ba")))


def approx_distinct_products_by_month(rows: DataFrame) -> DataFrame:
    return (_month(rows).groupBy("month")
            .agg(F.approx_count_distinct("item_name", 0.01).cast("double").alias("products"),
                 F.count("*").alias("lines")))


def approx_cost_quantiles(rows: DataFrame) -> DataFrame:
    q = F.percentile_approx("cost", [0.5, 0.9, 0.99], 10000)
    return (rows.where(F.col("cost").isNotNull())
            .groupBy(F.coalesce("category", F.lit(OTHER)).alias("category"))
            .agg(F.count("*").alias("n"), q.alias("q"))
            .select("category", "n", F.col("q")[0].cast("double").alias("p50"),
                    F.col("q")[1].cast("double").alias("p90"), F.col("q")[2].cast("double").alias("p99")))


def top_products_by_spend(rows: DataFrame, n: int = 20) -> DataFrame:
    per = (_month(rows).where(F.col("item_name").isNotNull())
           .groupBy("month", "item_name").agg(_spend().alias("spend"), F.count("*").alias("lines"))
           .where(F.col("spend").isNotNull()))
    ranked = top_n_per_group(per, ["month"], [F.col("spend").desc(), F.col("item_name").asc()], n,
                             spread_col="item_name")
    return ranked.select("month", "rank", "item_name", "spend", "lines")


def category_share_of_month(rows: DataFrame) -> DataFrame:
    per = (_month(rows).groupBy("month", F.coalesce("category", F.lit(OTHER)).alias("category"))
           .agg(_spend().alias("spend")))
    total = F.sum("spend").over(Window.partitionBy("month"))
    share = F.when(total.isNull() | (total == 0), F.lit(None)).otherwise(F.col("spend") / total)
    return per.select("month", "category", "spend", share.cast("double").alias("share"))


def mass_by_category_month(rows: DataFrame) -> DataFrame:
    return (_month(rows).where(F.col("mass_kg") > 0)
            .groupBy("month", F.coalesce("category", F.lit(OTHER)).alias("category"))
            .agg(F.sum("mass_kg").cast(S.SUM_MASS).alias("kg"), _spend().alias("spend"),
                 F.count("*").alias("lines")))


def basket_size_histogram(rows: DataFrame) -> DataFrame:
    receipts = (rows.groupBy("place", *S.RECEIPT_KEY)
                .agg(F.count_distinct("line_no").cast("int").alias("size"), F.sum("cost").alias("s")))
    return (receipts.groupBy("place", "size")
            .agg(F.count("*").alias("receipts"), F.sum("s").cast(S.SUM_COST).alias("spend")))


def category_budget_alerts(rows: DataFrame, budgets: DataFrame) -> DataFrame:
    """Months in which a category's spending went over its limit; of several limits for a category the lowest holds."""
    spent = (_month(rows).groupBy(F.coalesce("category", F.lit(OTHER)).alias("category"), "month")
             .agg(F.sum("amount_pln").cast(S.SUM_COST).alias("spend_pln")))
    limits = budgets.groupBy("category").agg(
        F.min(F.round(F.col("monthly_limit") * F.col("ex_rate"), 2)).cast(S.SUM_COST).alias("limit_pln"))
    return (spent.join(limits, "category").where(F.col("spend_pln") > F.col("limit_pln"))
            .select("category", "month", "spend_pln", "limit_pln",
                    (F.col("spend_pln") - F.col("limit_pln")).cast(S.SUM_COST).alias("over_pln")))


def basket_price_index(rows: DataFrame) -> DataFrame:
    """What one unit of every product type ever priced at a store costs there, month by month.

    A type's price is its median in the month. Without one, its last earlier price stays valid; before its first
    price that one holds. So each price is laid over the months it is valid for. These are months of the calendar
    and types of the dictionary, which do not grow with the ledger.
    """
    by_mass = F.col("mass_kg") > 0
    price = (F.when(by_mass, F.col("cost").cast("double") / F.col("mass_kg").cast("double"))
             .when(F.col("amount_ps") > 0, F.col("cost").cast("double") / F.col("amount_ps")))
    item = ["place", "category", "type", "unit"]
    priced = (_month(rows).select(
        "place", "month", F.coalesce("category", F.lit(OTHER)).alias("category"), F.coalesce("type", F.lit(OTHER)).alias("type"),
        F.when(by_mass, "kg").otherwise("piece").alias("unit"), price.alias("price"))
        .where(F.col("price").isNotNull() & ~((F.col("category") == OTHER) & (F.col("type") == OTHER))))
    counted = priced.groupBy(*item, "month", "price").agg(F.count("*").alias("n"))
    medians = counted.groupBy(*item, "month").agg(F.percentile("price", 0.5, F.col("n")).alias("price"))
    in_time = Window.partitionBy(*item).orderBy("month")
    valid = medians.withColumn("_first", F.lag("month").over(in_time).isNull()).withColumn("_until", F.lead("month").over(in_time))
    months = medians.groupBy("place").agg(F.collect_set("month").alias("_months"))
    covered = F.filter("_months", lambda m: (F.col("_first") | (m >= F.col("month"))) & (F.col("_until").isNull() | (m < F.col("_until"))))
    cost = (valid.join(months, "place").select("place", F.explode(covered).alias("month"), "price")
            .groupBy("place", "month").agg(F.count("*").alias("items"), F.sum("price").alias("basket_cost")))
    start = F.first("basket_cost").over(Window.partitionBy("place").orderBy("month"))
    return cost.withColumn("price_index", F.when(start != 0, F.col("basket_cost") / start * 100))
