"""Purchases that the ledger rejects, read again with more forms of dates and numbers.

Documents without a usable first date may have a later one, or one written 14.03.2025 18:05. Till lines may write
numbers with a comma and dates as 14.03.2025; a line without any valid date has that of its file's first dated line.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook import schemas as S
from tillbook.functions import dates as D
from tillbook.functions import numbers as N
from tillbook.operators import ledger as L
from tillbook.operators.classify import Dictionary
from tillbook.sinks.intermediate import written
from tillbook.sources.tables import StoreProfile

NUMBERS = ("quantity", "price", "discount_value")


def with_any_header_time(docs: DataFrame, tz: str) -> DataFrame:
    """Adds instant (null) and purchased_at: the store time of the first header date that is readable in either form."""
    def read(entry: Column) -> Column:
        text = entry["headerData"]["date"]
        return F.coalesce(D.instant_wall_time(D.parse_instant(text), tz), D.dotted_date_time(text))
    times = F.filter(F.transform(F.coalesce("header", F.array()), read), lambda t: t.isNotNull())
    return docs.withColumn("instant", F.lit(None).cast("timestamp")).withColumn("purchased_at", F.get(times, 0))


def _any_date(text: Column) -> Column:
    return F.coalesce(D.csv_date(text), D.dotted_date(text))


def reread_lines(current_lines: DataFrame) -> DataFrame:
    """The rejected ones of current till lines, with ``reread``: date, time and numbers as the ledger wants them.

    ``repairs`` names what was wrong, and ``readable`` tells whether nothing is now.
    """
    dates = (current_lines.where(_any_date(F.col("date")).isNotNull()).groupBy("source_file")
             .agg(F.min_by(F.struct(_any_date(F.col("date")).alias("date"), "time"), "line_no").alias("_first")))
    bad = L.csv_checked(current_lines).where(F.col("reject").isNotNull()).join(dates, "source_file", "left")
    own_date = _any_date(F.col("date"))
    date = F.coalesce(own_date, F.col("_first.date"))
    numbers = {c: F.when(F.col(c).rlike(N.COMMA_NUMBER), F.translate(c, ",", ".")).otherwise(F.col(c)) for c in NUMBERS}
    ok = date.isNotNull()
    for number in numbers.values():
        ok = ok & (N.is_blank(number) | N.is_plain_number(number))
    wrong_number = F.lit(False)
    for c in NUMBERS:
        wrong_number = wrong_number | ~(N.is_blank(F.col(c)) | N.is_plain_number(F.col(c)))
    return bad.select(
        "source_file", "line_no", *S.CSV_FIELDS, "received_at", "reject",
        F.struct(F.date_format(date, "yyyy-MM-dd").alias("date"),
                 F.when(own_date.isNotNull(), F.col("time")).otherwise(F.col("_first.time")).alias("time"),
                 *[number.alias(c) for c, number in numbers.items()]).alias("reread"),
        F.concat_ws(", ", F.when(D.csv_date(F.col("date")).isNull(), "date"), F.when(wrong_number, "number")).alias("repairs"),
        ok.alias("readable"))


def recover(json_receipts: DataFrame, current_lines: DataFrame, dictionary: Dictionary,
            profiles: dict[str, StoreProfile]) -> tuple[DataFrame, DataFrame]:
    """(recovered, rejected): ledger rows with ``repairs``, and what stays in quarantine (fmt, position, reason, lost_lines, raw)."""
    undated = written(L.current_undated(json_receipts), "undated-documents")
    timed = with_any_header_time(undated, profiles["json"].tz)
    lines = written(reread_lines(current_lines), "rejected-lines")
    mended = lines.where("readable").select("source_file", "line_no", "item_name", "discount", "received_at", "repairs", "reread.*")
    recovered = (L.public(L.json_ledger_rows(undated, dictionary, profiles["json"], with_any_header_time))
                 .withColumn("repairs", F.lit("date"))
                 .unionByName(L.csv_ledger_rows(mended, dictionary, profiles["csv"], keep=("repairs",)).select(*S.LEDGER_COLUMNS, "repairs")))
    rejected = (L.document_quarantine(timed.where("purchased_at is null")).withColumn("fmt", F.lit("json"))
                .unionByName(L.line_quarantine(lines.where("not readable")).withColumn("fmt", F.lit("csv"))))
    return recovered, rejected.select("fmt", *S.LEDGER_KEY, "reason", "lost_lines", "raw")
