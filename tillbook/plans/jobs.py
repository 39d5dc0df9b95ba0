"""Runnable jobs: each takes (spark, tables_dir) and returns a DataFrame.

``tables_dir`` is a folder holding the input tables as ``<name>.parquet``.
Jobs that write (ledger appends, rewrites, exports, streams) write under a new
folder inside the session's shared folder (``spark.checkpoint.dir``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillbook import schemas as S
from tillbook.functions import dates as D
from tillbook.functions import numbers as N
from tillbook.functions import costs as C
from tillbook.operators import body as B
from tillbook.operators import ledger as L
from tillbook.operators.classify import classify_all as _classify_all, classify_best as _classify_best
from tillbook.operators.name_groups import product_name_groups as _name_groups
from tillbook.operators.new_keywords import propose_keywords as _propose_keywords
from tillbook.operators.recovery import recover
from tillbook.plans import audits
from tillbook.plans import history as H
from tillbook.plans import run_reports as R
from tillbook.plans.batch import run_batch
from tillbook.plans.inputs import Inputs
from tillbook.session import run_dir
from tillbook.sinks import export, ledger_table
from tillbook.sinks import relational_ledger as linked_tables
from tillbook.sources import deliveries, landing
from tillbook.streaming import daily, documents, ingest
from tillbook.sources.dictionary import dictionary_findings
from tillbook.sources.tables import stream_path

KEY = S.LEDGER_KEY


# ---- the ledger ------------------------------------------------------------------

def item_cost_and_class(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each purchased JSON item cost after its discount, and what kind of product it is."""
    rows = Inputs(spark, tables_dir).json_ledger()
    return rows.select(*KEY, "item_name", "cost", "discount", "category", "type", "purchased_at")


def _quarantined(spark: SparkSession, rejected: DataFrame, name: str) -> DataFrame:
    """Rejected input, written to a quarantine table of this run."""
    path = f"{run_dir(spark, name)}/quarantine"
    rejected.write.parquet(path)
    return spark.read.schema(rejected.schema).parquet(path)


def json_ledger(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ledger rows of the current JSON receipt documents (one per sale line of a dated document).

    Documents without a usable date are written to the run's quarantine.
    """
    inp = Inputs(spark, tables_dir)
    _quarantined(spark, L.undated_documents(inp.table("json_receipts")), "json-ledger")
    return L.public(inp.json_ledger())


def csv_ledger(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ledger rows of the current CSV till lines that pass the number and date checks.

    The other lines are written to the run's quarantine.
    """
    inp = Inputs(spark, tables_dir)
    _quarantined(spark, L.bad_csv_lines(inp.table("csv_receipt_lines")), "csv-ledger")
    return L.public(inp.csv_ledger())


def ledger(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The run's ledger: JSON rows and CSV rows together, duplicates kept."""
    return L.public(Inputs(spark, tables_dir).ledger())


def ledger_export_view(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 12-column export form of the run's ledger."""
    return L.export_view(Inputs(spark, tables_dir).ledger())


def ledger_sorted(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first 1000 ledger rows in purchase order, with their rank."""
    return L.first_in_purchase_order(Inputs(spark, tables_dir).ledger(), 1000)


def receipts_without_discounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """JSON ledger rows of documents without any discount line: they cost their full totals."""
    inp = Inputs(spark, tables_dir)
    no_disc = inp.documents.where(~F.exists(F.coalesce("body", F.array()),
                                            lambda e: e["discountLine"].isNotNull()))
    rows = L.json_ledger_rows(no_disc, inp.dictionary, inp.json_profile)
    return rows.select(*KEY, "item_name", "cost", "discount")


# ---- receipt bodies --------------------------------------------------------------

def unnest_body(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per body element of every current JSON document, with its position and kind."""
    return B.unnest_body(Inputs(spark, tables_dir).documents)


def sale_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The sale lines of the current JSON documents as typed columns."""
    return B.sale_lines(Inputs(spark, tables_dir).documents).select(*KEY, "name", "quantity", "total")


def discount_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every discount line and whether it applies to the sale right before it."""
    return B.discount_lines(Inputs(spark, tables_dir).documents)


def attach_discounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each sale line with the discount line directly after it (array-local, no shuffle)."""
    return B.sale_lines(Inputs(spark, tables_dir).documents).select(
        *KEY, "name", "total", "discount_value", "is_discount")


def attach_discounts_window(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The same pairing from flat body rows with a per-receipt window."""
    return B.attach_discounts_window(B.flat_body(Inputs(spark, tables_dir).documents))


def receipt_timestamps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Purchase time of every current JSON document in the store's zone."""
    inp = Inputs(spark, tables_dir)
    return (L.with_document_times(inp.documents, inp.json_profile.tz)
            .select("source_file", "doc_index", "raw_date", "purchased_at", "date_text", "time_text"))


def csv_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Date and time checks and reformatting for the current CSV lines."""
    lines = Inputs(spark, tables_dir).csv_lines
    d = D.csv_date(F.col("date"))
    return lines.select(
        "source_file", "line_no",
        d.isNotNull().alias("date_ok"),
        F.date_format(d, "MM/dd/yyyy").alias("date_text"),
        D.csv_time_ok(F.col("time")).alias("time_ok"),
        D.csv_purchased_at(d, F.col("time")).alias("purchased_at"))


def parse_quantity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """JSON quantity text read as a number (decimal comma accepted)."""
    rows = B.sale_lines(Inputs(spark, tables_dir).documents)
    q = N.decimal_comma_number(F.col("quantity"))
    return rows.select(*KEY, "quantity", q.alias("q"), (q == F.floor(q)).alias("is_whole"))


def pack_size(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pack size in kg from each JSON product name, strict and lenient patterns."""
    rows = B.sale_lines(Inputs(spark, tables_dir).documents)
    return rows.select(*KEY, "name",
                       N.pack_kg(F.col("name"), N.STRICT_PACK).alias("strict_kg"),
                       N.pack_kg(F.col("name"), N.LENIENT_PACK).alias("lenient_kg"))


def _csv_quantity_lines(inp: Inputs) -> DataFrame:
    """Current CSV lines whose quantity is empty or a plain number, with q."""
    lines = inp.csv_lines.where(N.is_blank(F.col("quantity")) | N.is_plain_number(F.col("quantity")))
    return lines.withColumn("q", N.plain_number(F.col("quantity")))


def piece_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pieces per line: JSON keeps whole quantities else 1; CSV rounds down."""
    inp = Inputs(spark, tables_dir)
    js = inp.json_sales().select(F.lit("json").alias("fmt"), *KEY, "amount_ps")
    cs = _csv_quantity_lines(inp).select(
        F.lit("csv").alias("fmt"), "source_file", F.lit(0).alias("doc_index"), "line_no",
        C.pieces(F.col("q"), inp.csv_profile.piece_rule).alias("amount_ps"))
    return js.unionByName(cs)


def line_mass(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mass in kg per line: pack size x pieces, else a fractional quantity, else 0 (CSV: quantity only)."""
    inp = Inputs(spark, tables_dir)
    js = inp.json_sales().select(F.lit("json").alias("fmt"), *KEY, "mass_kg")
    cs = _csv_quantity_lines(inp).select(
        F.lit("csv").alias("fmt"), "source_file", F.lit(0).alias("doc_index"), "line_no",
        C.csv_mass(F.col("q")).alias("mass_kg"))
    return js.unionByName(cs)


def net_cost(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Net line cost and discount flag, JSON and CSV rules."""
    inp = Inputs(spark, tables_dir)
    js = inp.json_sales().select(F.lit("json").alias("fmt"), *KEY, "cost", "discount")
    cs = inp.csv_rows().select(F.lit("csv").alias("fmt"), *KEY, "cost", "discount")
    return js.unionByName(cs)


# ---- classification --------------------------------------------------------------

def load_dictionary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The keyword dictionary flattened to one row per usable keyword."""
    return Inputs(spark, tables_dir).keywords


def validate_dictionary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dictionary problems a user should fix."""
    return dictionary_findings(Inputs(spark, tables_dir).table("keyword_rules"))


def classify_best(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exactly one class per line: the best keyword match, else Other."""
    inp = Inputs(spark, tables_dir)
    out = _classify_best(inp.classified_lines(), inp.dictionary)
    return out.select("fmt", *KEY, "category", "type", "keyword")


def classify_all(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every keyword match of every line, one row per matching keyword."""
    inp = Inputs(spark, tables_dir)
    out = _classify_all(inp.classified_lines(), inp.dictionary)
    return out.select("fmt", *KEY, "category", "type", "keyword")


def keyword_hit_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines matched by each keyword (all matches and chosen matches), zero when never matched."""
    inp = Inputs(spark, tables_dir)
    lines = inp.classified_lines()
    trio = ["category", "type", "keyword"]
    all_hits = (_classify_all(lines, inp.dictionary).where(F.col("keyword").isNotNull())
                .groupBy(*trio).agg(F.count("*").alias("all_hits")))
    best_hits = (_classify_best(lines, inp.dictionary).where(F.col("keyword").isNotNull())
                 .groupBy(*trio).agg(F.count("*").alias("best_hits")))
    kws = inp.keywords.select(*trio).distinct()
    return (kws.join(all_hits, trio, "left").join(best_hits, trio, "left")
            .select(*trio, F.coalesce("all_hits", F.lit(0)).alias("all_hits"),
                    F.coalesce("best_hits", F.lit(0)).alias("best_hits")))


def ambiguous_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Names matching keywords of two or more (category, type) pairs."""
    inp = Inputs(spark, tables_dir)
    per_name = (inp.classified_lines().where(F.col("name").isNotNull())
                .groupBy(F.col("name").alias("item_name")).agg(F.count("*").alias("lines")))
    return ambiguous_from_names(per_name, inp)


def ambiguous_from_names(per_name: DataFrame, inp: Inputs) -> DataFrame:
    everything = _classify_all(per_name, inp.dictionary, "item_name")
    pairs = (everything.where(F.col("keyword").isNotNull())
             .groupBy("item_name").agg(F.collect_set(F.concat_ws("/", "category", "type")).alias("pairs"),
                                       F.count_distinct("category", "type").alias("n_types")))
    best = _classify_best(per_name, inp.dictionary, "item_name")
    chosen = F.concat_ws("/", "category", "type")
    return (best.join(pairs.where(F.col("n_types") >= 2), "item_name")
            .select("item_name", F.col("n_types").cast("int").alias("n_types"),
                    F.col("category").alias("chosen_category"), F.col("type").alias("chosen_type"),
                    F.array_sort(F.filter("pairs", lambda p: p != chosen)).alias("others"),
                    "lines"))


def unclassified_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 100 most frequent product names that no keyword matches."""
    inp = Inputs(spark, tables_dir)
    return top_unclassified(inp.ledger(), inp.dictionary, 100)


def top_unclassified(ledger_rows: DataFrame, dictionary, n: int) -> DataFrame:
    """Names without any keyword match, most lines first.

    A name's class depends on the name alone, so lines are aggregated per name
    first and only the distinct names are matched against the dictionary.
    """
    per_name = (ledger_rows.where(F.col("item_name").isNotNull())
                .groupBy("item_name")
           .agg(F.count("*").alias("lines"),
                F.count_distinct("source_file", "doc_index").alias("receipts"),
                F.coalesce(F.sum("cost"), F.lit(0)).cast(S.SUM_COST).alias("spend"),
                F.min("purchased_at").alias("first_seen"),
                F.max("purchased_at").alias("last_seen")))
    classified = _classify_best(per_name, dictionary, "item_name")
    agg = classified.where(F.col("keyword").isNull()).select(*per_name.columns)
    order = [F.col("lines").desc(), F.col("item_name").asc()]
    top = agg.orderBy(*order).limit(n)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), *agg.columns)


def propose_keywords(spark: SparkSession, tables_dir: str) -> DataFrame:
    """New keywords that would give the most stored purchases a class, without changing any other purchase's."""
    inp = Inputs(spark, tables_dir)
    return _propose_keywords(inp.distinct_history(), inp.dictionary)


# ---- deliveries ------------------------------------------------------------------

def latest_deliveries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The current delivery of every JSON document and CSV file, and how often each came."""
    inp = Inputs(spark, tables_dir)
    return deliveries.delivery_report(inp.table("json_receipts"), inp.table("csv_receipt_lines"))


def duplicate_deliveries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landing paths delivered more than once."""
    return deliveries.redelivered_paths(Inputs(spark, tables_dir).table("landing_files"))


def repeated_receipts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Receipts uploaded again, under the same or another file name, with the delivery they repeat."""
    inp = Inputs(spark, tables_dir)
    return audits.repeated_receipts(inp.table("json_receipts"), inp.table("csv_receipt_lines"))


def double_scan_suspects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Receipts on which the till may have scanned an item twice, with what the extra scans cost."""
    inp = Inputs(spark, tables_dir)
    return audits.double_scan_suspects(inp.documents, inp.csv_lines)


def quarantine_receipts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every current document and till line that the ledger leaves out, from the quarantine table that the job writes."""
    inp = Inputs(spark, tables_dir)
    rejected = (L.undated_documents(inp.table("json_receipts")).withColumn("fmt", F.lit("json"))
                .unionByName(L.bad_csv_lines(inp.table("csv_receipt_lines")).withColumn("fmt", F.lit("csv"))))
    return _quarantined(spark, rejected.select("fmt", *KEY, "reason", "lost_lines", "raw"), "receipts")


def recover_rejected_purchases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ledger rows of rejected purchases whose date and numbers can still be read, with what was repaired.

    What stays unreadable is written to the run's quarantine.
    """
    inp = Inputs(spark, tables_dir)
    recovered, rejected = recover(inp.table("json_receipts"), inp.csv_lines, inp.dictionary, inp.profiles)
    _quarantined(spark, rejected, "unreadable")
    return recovered


# ---- stored-ledger reports -------------------------------------------------------

def monthly_spend_by_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly spending per category and type from the stored ledger."""
    return H.monthly_spend_by_category(Inputs(spark, tables_dir).distinct_history())


def monthly_spend_by_store(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly spending, receipts and discounted lines per store."""
    return H.monthly_spend_by_store(Inputs(spark, tables_dir).distinct_history())


def daily_spend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Spending per calendar day and store, zero-filled inside the covered span."""
    return H.daily_spend(Inputs(spark, tables_dir).distinct_history())


def rolling_30_day_spend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per store and purchase day: spending of that day and the 29 days before."""
    return H.rolling_30_day_spend(Inputs(spark, tables_dir).distinct_history())


def cumulative_spend_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running year-to-date spending per category, month by month."""
    return H.cumulative_spend_by_year(Inputs(spark, tables_dir).distinct_history())


def weekday_hour_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Receipts and spending by weekday and hour of the purchase time."""
    return H.weekday_hour_profile(Inputs(spark, tables_dir).distinct_history())


def product_price_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly unit price range of each product."""
    return H.product_price_history(Inputs(spark, tables_dir).distinct_history())


def price_change_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Products whose average unit price rose more than 10% against their previous month."""
    return H.price_change_alerts(Inputs(spark, tables_dir).distinct_history())


def price_outliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines whose unit price is far (5 MADs) from the product's median at that store."""
    return H.price_outliers(Inputs(spark, tables_dir).distinct_history())


def price_per_kg_by_product(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Average price per kilogram of products bought by weight or with a pack size."""
    return H.price_per_kg_by_product(Inputs(spark, tables_dir).distinct_history())


def store_price_comparison(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Average unit price of the same product across stores."""
    return H.store_price_comparison(Inputs(spark, tables_dir).distinct_history())


def product_purchase_intervals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Average and longest gap in days between purchases of each product."""
    return H.product_purchase_intervals(Inputs(spark, tables_dir).distinct_history())


def first_last_purchase(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First and last purchase of each product per store, with the cost paid."""
    return H.first_last_purchase(Inputs(spark, tables_dir).distinct_history())


def frequent_type_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Product types often bought together, with support and confidence."""
    return H.frequent_type_pairs(Inputs(spark, tables_dir).distinct_history())


def approx_distinct_products_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct products per month (HyperLogLog++, 1% relative error)."""
    return H.approx_distinct_products_by_month(Inputs(spark, tables_dir).distinct_history())


def approx_cost_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median, p90 and p99 of line cost per category."""
    return H.approx_cost_quantiles(Inputs(spark, tables_dir).distinct_history())


def top_products_by_spend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 products with the highest spending in each month."""
    return H.top_products_by_spend(Inputs(spark, tables_dir).distinct_history())


def category_share_of_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each category's share of the month's spending."""
    return H.category_share_of_month(Inputs(spark, tables_dir).distinct_history())


def mass_by_category_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Kilograms bought per category and month, and the spend on goods with a known mass."""
    return H.mass_by_category_month(Inputs(spark, tables_dir).distinct_history())


def basket_size_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many receipts have each number of lines, per store."""
    return H.basket_size_histogram(Inputs(spark, tables_dir).distinct_history())


def category_budget_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Months in which spending on a category went over the user's monthly budget for it."""
    inp = Inputs(spark, tables_dir)
    return H.category_budget_alerts(inp.distinct_history(), inp.table("budget_rules"))


def basket_price_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What a fixed basket of product types costs at each store, month by month."""
    return H.basket_price_index(Inputs(spark, tables_dir).distinct_history())


def product_name_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The different spellings of each product, brought together under its most frequent name."""
    return _name_groups(Inputs(spark, tables_dir).distinct_history())


def approx_top_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 most frequent item names of the current CSV lines.

    Counted exactly: a grouped count with map-side partial aggregation handles
    a name that is a large share of all lines, and the top 20 is a top-k, so the
    counts carry no estimation error at all.
    """
    lines = Inputs(spark, tables_dir).csv_lines.where(F.col("item_name").isNotNull())
    counts = lines.groupBy("item_name").agg(F.count("*").cast("double").alias("est_lines"))
    return counts.orderBy(F.col("est_lines").desc(), F.col("item_name")).limit(20)


# ---- this run's reports ----------------------------------------------------------

def receipt_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One summary row per receipt of the run: lines, pieces, gross, savings, net, time."""
    return R.receipt_summary(Inputs(spark, tables_dir).ledger())


def ledger_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """This run's ledger rows that are new to the stored ledger or differ from their stored version."""
    inp = Inputs(spark, tables_dir)
    return R.ledger_changes(L.public(inp.ledger()), inp.history())


def discount_savings_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What discounts saved per month and store."""
    return R.discount_savings_by_month(Inputs(spark, tables_dir).ledger())


def reconcile_receipts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per dated JSON receipt: ledger cost against sale totals minus applied discounts."""
    inp = Inputs(spark, tables_dir)
    timed = L.with_document_times(inp.documents, inp.json_profile.tz).where(F.col("purchased_at").isNotNull())
    return R.reconcile_receipts(timed, inp.json_ledger())


def csv_file_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per current CSV file: accepted and quarantined lines, gross, discounts, net."""
    return R.csv_file_totals(L.csv_checked(Inputs(spark, tables_dir).csv_lines))


def late_arrivals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Receipts that arrived more than 7 days after the purchase."""
    inp = Inputs(spark, tables_dir)
    tz = inp.json_profile.tz
    return R.late_arrivals(L.with_document_times(inp.documents, tz), tz, 7)


def suggest_categories(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Suggested category and type for names no keyword matches, learned from classified names."""
    inp = Inputs(spark, tables_dir)
    return R.suggest_categories(inp.classified_lines(), inp.dictionary)


# ---- landing files ---------------------------------------------------------------

def _landing(inp: Inputs) -> DataFrame:
    return landing.route(inp.table("landing_files"))


def _first_routed(inp: Inputs) -> DataFrame:
    return landing.route(deliveries.first_deliveries(inp.table("landing_files")))


def route_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """JSON receipt, CSV receipt or skipped, for every landing file, by its name alone."""
    return _landing(Inputs(spark, tables_dir)).select("file_id", "file_path", "file_name", "fmt", "received_at")


def scan_json_receipts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landing files routed as JSON parsed into receipt documents."""
    files = _first_routed(Inputs(spark, tables_dir)).where(F.col("fmt") == "json")
    return landing.document_summary(landing.json_documents(files))


def scan_csv_receipts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landing files routed as CSV split into accepted, position-bound receipt lines."""
    files = _first_routed(Inputs(spark, tables_dir)).where(F.col("fmt") == "csv")
    return (landing.csv_lines(files).where(F.col("reject").isNull())
            .select("file_id", "file_path", "line_no", *S.CSV_FIELDS))


def _parsed_landing(files: DataFrame):
    docs = landing.json_documents(files.where(F.col("fmt") == "json"))
    lines = landing.csv_lines(files.where(F.col("fmt") == "csv"))
    return docs, lines


def quarantine_bad_input(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every rejected landing file, document or line with its reason, from the quarantine table that the job writes."""
    docs, lines = _parsed_landing(_first_routed(Inputs(spark, tables_dir)))
    return _quarantined(spark, landing.quarantine(docs, lines), "landing").select("file_id", "file_path", "doc_index", "line_no", "reason")


def landing_intake_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily intake of the landing area: files by route, accepted units, quarantined units."""
    inp = Inputs(spark, tables_dir)
    routed = _landing(inp)
    day = F.to_date(D.instant_wall_time(F.col("received_at"), "UTC"))
    first_ids = deliveries.first_deliveries(inp.table("landing_files").select("file_id", "file_path", "received_at"))
    flagged = routed.join(first_ids.select("file_id", F.lit(True).alias("first")), "file_id", "left")
    files = (flagged.groupBy(day.alias("day"), "fmt")
             .agg(F.count("*").alias("files"), F.count(F.when(F.col("first").isNull(), 1)).alias("repeats")))
    docs, lines = _parsed_landing(_first_routed(inp))
    accepted = (landing.accepted_json_documents(docs).select("received_at", F.lit("json").alias("fmt"))
                .unionByName(lines.where(F.col("reject").isNull()).select("received_at", F.lit("csv").alias("fmt"))))
    documents = accepted.groupBy(day.alias("day"), "fmt").agg(F.count("*").alias("documents"))
    rejected = landing.quarantine(docs, lines)
    quarantined = (rejected.join(routed.select("file_id", "fmt"), "file_id")
                   .groupBy(day.alias("day"), "fmt").agg(F.count("*").alias("quarantined")))
    return (files.join(documents, ["day", "fmt"], "left").join(quarantined, ["day", "fmt"], "left")
            .select("day", "fmt", "files", "repeats", F.coalesce("documents", F.lit(0)).alias("documents"),
                    F.coalesce("quarantined", F.lit(0)).alias("quarantined")))


# ---- jobs that write ---------------------------------------------------------------

def append_ledger(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Append the run's ledger rows to the cumulative ledger; returns the rows added."""
    inp = Inputs(spark, tables_dir)
    return ledger_table.append(spark, run_dir(spark, "append"), L.public(inp.ledger()), base=inp.history())


def export_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the export view as a CSV folder (header, replaced each run); returns the rows read back."""
    folder = f"{run_dir(spark, 'export')}/export"
    export.export_csv(L.export_view(Inputs(spark, tables_dir).ledger()), folder)
    return export.read_export(spark, folder)


def dedupe_ledger_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rewrite the stored ledger without exact repeated rows; returns the repeated groups."""
    inp = Inputs(spark, tables_dir)
    return ledger_table.deduplicate(spark, run_dir(spark, "dedupe"), base=inp.history())


def reclassify_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Re-apply the current dictionary to every stored row; returns the rows whose class changed."""
    inp = Inputs(spark, tables_dir)

    def classify(names: DataFrame) -> DataFrame:
        out = _classify_best(names, inp.dictionary, "item_name")
        return out.select("item_name", F.col("category").alias("new_category"), F.col("type").alias("new_type"))
    return ledger_table.reclassify(spark, run_dir(spark, "reclassify"), classify, base=inp.history())


def refresh_ledger_merge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replace stored receipts present in this run by their new rows; returns the merged ledger."""
    inp = Inputs(spark, tables_dir)
    path, stored = run_dir(spark, "merge"), inp.distinct_history()
    ledger_table.merge_receipts(spark, path, L.public(inp.ledger()), base=stored)
    return ledger_table.read(spark, path, stored).select(*S.LEDGER_COLUMNS)


def batch_ledger_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole run over landing files; returns this run's ledger rows."""
    inp = Inputs(spark, tables_dir)
    out = run_dir(spark, "batch")
    result = run_batch(spark, inp.table("landing_files"), inp.dictionary, inp.profiles, f"{out}/ledger",
                       f"{out}/quarantine", f"{out}/export", inp.history())
    return result.rows


def relational_ledger(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the ledger as linked tables of stores, receipts, products, classes and purchases; returns them joined back."""
    path = run_dir(spark, "relational")
    linked_tables.add(spark, path, Inputs(spark, tables_dir).history())
    return linked_tables.read(spark, path)


# ---- streams -----------------------------------------------------------------------

def incremental_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landing files consumed as a stream (each delivery once); returns the ledger it built."""
    inp = Inputs(spark, tables_dir)
    out = run_dir(spark, "ingest")
    work = ingest.LandingIngest(spark, out, inp.dictionary, inp.profiles)
    stream = ingest.landing_stream(spark, stream_path(tables_dir, "landing_files"))
    ingest.run_ingest(stream, work, f"{out}/checkpoint")
    return work.ledger()


def stream_quarantine_monitor(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rejected landing inputs per arrival hour and reason, counted as files stream in."""
    out = run_dir(spark, "quarantine-monitor")
    work = ingest.LandingIngest(spark, out, None, None, build_ledger=False)
    stream = ingest.landing_stream(spark, stream_path(tables_dir, "landing_files"))
    ingest.run_ingest(stream, work, f"{out}/checkpoint")
    return ingest.quarantine_by_hour(work.quarantine())


def stream_latest_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A table of the current delivery of each JSON document, upserted as receipts stream in."""
    out = run_dir(spark, "latest-documents")
    target = documents.latest_documents(spark, f"{out}/documents")
    stream = documents.receipt_stream(spark, stream_path(tables_dir, "json_receipts"))
    documents.run_foreach(documents.document_sizes(stream), target, f"{out}/checkpoint")
    return target.table()


def streaming_daily_spend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily JSON-store spending kept current as receipts stream in (late and re-delivered too)."""
    inp = Inputs(spark, tables_dir)
    out = run_dir(spark, "daily-spend")
    target = daily.latest_contributions(spark, f"{out}/contributions")
    stream = documents.receipt_stream(spark, stream_path(tables_dir, "json_receipts"))
    documents.run_foreach(daily.document_contributions(stream, inp.json_profile), target, f"{out}/checkpoint")
    return daily.daily_spend(target.table())
