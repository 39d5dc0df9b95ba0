"""Ledger building: store adapters (JSON documents, CSV lines), union, export view.

Row keys are positional and deterministic: (source_file, doc_index, line_no).
Both adapters are chains of projections over already-selected receipts, so
building the ledger adds no shuffle beyond choosing the current deliveries.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillbook import schemas as S
from tillbook.functions import costs as C
from tillbook.functions import dates as D
from tillbook.functions import numbers as N
from tillbook.operators.body import sale_lines
from tillbook.operators.classify import Dictionary, classify_best
from tillbook.sources.deliveries import of_latest_delivery
from tillbook.sources.tables import StoreProfile

# Internal columns carried next to the ledger columns.
FMT, TIME_TEXT, KEYWORD, SAVING = "fmt", "time_text", "keyword", "saving"


def first_header_date(header: Column) -> Column:
    """The first non-null headerData.date in header order."""
    dates = F.filter(F.transform(F.coalesce(header, F.array()), lambda h: h["headerData"]["date"]),
                     lambda d: d.isNotNull())
    return F.get(dates, 0)


def with_document_times(docs: DataFrame, tz: str) -> DataFrame:
    """Adds raw_date, instant (UTC), purchased_at (store wall time), date_text, time_text."""
    return (docs.withColumn("raw_date", first_header_date(F.col("header")))
            .withColumn("instant", D.parse_instant(F.col("raw_date")))
            .withColumn("purchased_at", D.instant_wall_time(F.col("instant"), tz))
            .withColumn("date_text", F.date_format("purchased_at", "MM/dd/yyyy"))
            .withColumn("time_text", F.date_format("purchased_at", "HH:mm")))


def _unit_kg(name: Column, pack_rule: str) -> Column:
    if pack_rule == "strict":
        return N.pack_kg(name, N.STRICT_PACK)
    if pack_rule == "lenient":
        return N.pack_kg(name, N.LENIENT_PACK)
    return F.lit(None).cast(S.MASS)


def json_sale_rows(docs: DataFrame, profile: StoreProfile, with_times: Callable[[DataFrame, str], DataFrame] = with_document_times) -> DataFrame:
    """Every sale line of the given documents with its derived values; ``with_times`` reads the purchase times.

    Columns: source_file, doc_index, line_no, name, quantity, total,
    discount_value, is_discount, received_at, instant, purchased_at, q,
    amount_ps, unit_kg, mass_kg, cost, discount, saving.
    """
    timed = with_times(docs, profile.tz)
    rows = sale_lines(timed, "received_at", "instant", "purchased_at")
    q = N.decimal_comma_number(F.col("quantity"))
    return (rows.withColumn("q", q)
            .withColumn("amount_ps", C.pieces(F.col("q"), profile.piece_rule))
            .withColumn("unit_kg", _unit_kg(F.col("name"), profile.pack_rule))
            .withColumn("mass_kg", C.json_mass(F.col("q"), F.col("unit_kg"), F.col("amount_ps")))
            .withColumn("cost", C.json_net_cost(F.col("total"), F.col("discount_value"), F.col("is_discount")))
            .withColumn("discount", C.discount_flag(F.col("is_discount")))
            .withColumn(SAVING, C.json_saving(F.col("discount_value"), F.col("is_discount"))))


def _store_columns(profile: StoreProfile) -> dict:
    rate = F.lit(profile.ex_rate).cast(S.RATE)
    return {
        "place": F.lit(profile.place),
        "currency": F.lit(profile.currency),
        "ex_rate": rate,
        "amount_pln": C.amount_in_base(F.col("cost"), rate),
    }


def _finish(rows: DataFrame, fmt: str, profile: StoreProfile, dictionary: Dictionary,
            time_text: Column, keep: tuple[str, ...] = ()) -> DataFrame:
    classified = classify_best(rows.withColumn(FMT, F.lit(fmt)), dictionary, "item_name")
    return (classified.withColumns(_store_columns(profile))
            .withColumn(TIME_TEXT, time_text)
            .select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in S.LEDGER.fields],
                    FMT, TIME_TEXT, KEYWORD, SAVING, *keep))


def json_ledger_rows(docs: DataFrame, dictionary: Dictionary, profile: StoreProfile,
                     with_times: Callable[[DataFrame, str], DataFrame] = with_document_times) -> DataFrame:
    """Ledger rows (with internal columns) for the sale lines of dated documents."""
    rows = (json_sale_rows(docs, profile, with_times)
            .where(F.col("purchased_at").isNotNull())
            .withColumnRenamed("name", "item_name"))
    return _finish(rows, "json", profile, dictionary, F.date_format("purchased_at", "HH:mm"))


def csv_checked(lines: DataFrame) -> DataFrame:
    """Adds the parsed values of a CSV line and ``reject`` (null when accepted).

    Rejected: 'bad_number' when quantity, price or discount_value is non-empty
    but not a plain decimal number; else 'bad_date' when date is not a valid
    yyyy-MM-dd calendar date.
    """
    def number_ok(c):
        return N.is_blank(F.col(c)) | N.is_plain_number(F.col(c))
    date_value = D.csv_date(F.col("date"))
    return (lines.withColumn("date_value", date_value)
            .withColumn("reject",
                        F.when(~(number_ok("quantity") & number_ok("price") & number_ok("discount_value")),
                               F.lit("bad_number"))
                        .when(F.col("date_value").isNull(), F.lit("bad_date")))
            .withColumn("q", N.plain_number(F.col("quantity")))
            .withColumn("price_value", N.plain_number(F.col("price"), "decimal(28,8)"))
            .withColumn("discount_amount", N.plain_number(F.col("discount_value"), "decimal(28,8)")))


def csv_line_rows(lines: DataFrame, profile: StoreProfile) -> DataFrame:
    """Accepted CSV lines with their derived values (doc_index 0)."""
    return (csv_checked(lines).where(F.col("reject").isNull())
            .withColumn("doc_index", F.lit(0))
            .withColumn("amount_ps", C.pieces(F.col("q"), profile.piece_rule))
            .withColumn("mass_kg", C.csv_mass(F.col("q")))
            .withColumn("cost", C.csv_net_cost(F.col("price_value"), F.col("discount_amount")))
            .withColumn(SAVING, C.csv_saving(F.col("discount_amount")))
            .withColumn("purchased_at", D.csv_purchased_at(F.col("date_value"), F.col("time"))))


def csv_ledger_rows(lines: DataFrame, dictionary: Dictionary, profile: StoreProfile, keep: tuple[str, ...] = ()) -> DataFrame:
    """Ledger rows (with internal columns, and the lines' columns in ``keep``) for accepted CSV lines."""
    return _finish(csv_line_rows(lines, profile), "csv", profile, dictionary, F.col("time"), keep)


def current_undated(json_receipts: DataFrame) -> DataFrame:
    """The whole current JSON documents that the ledger cannot book for want of a date."""
    undated = json_receipts.where(D.parse_instant(first_header_date(F.col("header"))).isNull())
    return of_latest_delivery(undated, json_receipts, S.RECEIPT_KEY).dropDuplicates(S.RECEIPT_KEY)


def document_quarantine(undated: DataFrame) -> DataFrame:
    """How documents without a date are kept in quarantine: position, reason, sale lines lost and raw text."""
    return undated.select(
        *S.RECEIPT_KEY, F.lit(None).cast("int").alias("line_no"), F.lit("no_date").alias("reason"),
        F.size(F.filter(F.coalesce("body", F.array()), lambda e: e["sellLine"].isNotNull())).cast("bigint").alias("lost_lines"),
        F.to_json(F.struct("header", "body")).alias("raw"))


def undated_documents(json_receipts: DataFrame) -> DataFrame:
    """Current JSON documents that the ledger cannot book for want of a date, as kept in quarantine."""
    return document_quarantine(current_undated(json_receipts))


def line_quarantine(bad: DataFrame) -> DataFrame:
    """How rejected CSV lines are kept in quarantine: position, reason ('bad_number' or 'bad_date'), lost_lines (1) and raw text."""
    return bad.select("source_file", F.lit(0).alias("doc_index"), "line_no", F.col("reject").alias("reason"),
                      F.lit(1).cast("bigint").alias("lost_lines"), F.to_csv(F.struct(*S.CSV_FIELDS)).alias("raw"))


def bad_csv_lines(csv_lines: DataFrame) -> DataFrame:
    """Current CSV lines that the ledger cannot book, as kept in quarantine."""
    bad = csv_checked(csv_lines).where(F.col("reject").isNotNull())
    return line_quarantine(of_latest_delivery(bad, csv_lines, ["source_file"]).dropDuplicates(["source_file", "line_no"]))


def public(ledger: DataFrame) -> DataFrame:
    """Only the stored-ledger columns."""
    return ledger.select(*S.LEDGER_COLUMNS)


def union_ledgers(*ledgers: DataFrame) -> DataFrame:
    """All rows of every store's ledger, matched by column name, nothing removed."""
    return reduce(lambda a, b: a.unionByName(b), ledgers)


def export_view(ledger: DataFrame) -> DataFrame:
    """The 12-column export form: zero-filled numbers, date and time as text."""
    zero = {c: F.coalesce(F.col(c), F.lit(0)).cast(t) for c, t in
            (("cost", S.COST), ("amount_ps", "int"), ("mass_kg", S.MASS), ("amount_pln", S.COST))}
    time_col = F.when(F.col(FMT) == "json", F.date_format("purchased_at", "HH:mm")).otherwise(F.col(TIME_TEXT))
    return (ledger.withColumns(zero)
            .withColumn("date", F.date_format("purchased_at", "MM/dd/yyyy"))
            .withColumn("time", time_col)
            .select(*S.EXPORT_COLUMNS))


def first_in_purchase_order(ledger: DataFrame, n: int = 1000) -> DataFrame:
    """The first ``n`` rows in purchase order with their 1-based rank.

    orderBy + limit plans as a top-k (each task keeps n rows), so only n rows
    per task ever move; ranking then runs over at most n rows.
    """
    order = [F.col("purchased_at").asc_nulls_first(), "source_file", "doc_index", "line_no"]
    top = public(ledger).orderBy(*order).limit(n)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
