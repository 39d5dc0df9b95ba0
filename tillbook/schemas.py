"""Declared schemas and column lists. Nothing is inferred at read time."""

from pyspark.sql import types as T

SELL_LINE = T.StructType([
    T.StructField("name", T.StringType()),
    T.StructField("quantity", T.StringType()),
    T.StructField("total", T.LongType()),
])
DISCOUNT_LINE = T.StructType([
    T.StructField("value", T.LongType()),
    T.StructField("isDiscount", T.BooleanType()),
])
BODY_ELEMENT = T.StructType([
    T.StructField("sellLine", SELL_LINE),
    T.StructField("discountLine", DISCOUNT_LINE),
    T.StructField("note", T.StringType()),
])
HEADER_ENTRY = T.StructType([
    T.StructField("headerData", T.StructType([T.StructField("date", T.StringType())])),
    T.StructField("note", T.StringType()),
])

# One JSON receipt document as it is printed by the till.
RECEIPT_DOCUMENT = T.StructType([
    T.StructField("header", T.ArrayType(HEADER_ENTRY)),
    T.StructField("body", T.ArrayType(BODY_ELEMENT)),
])

CORRUPT_COLUMN = "_corrupt_record"
RECEIPT_DOCUMENT_CHECKED = T.StructType(
    RECEIPT_DOCUMENT.fields + [T.StructField(CORRUPT_COLUMN, T.StringType())]
)

# The same fields with the text ones left as they are in the JSON, to tell text from numbers and objects.
RECEIPT_TEXT_FIELDS = (
    "header array<struct<headerData: struct<date: variant>, note: variant>>, "
    "body array<struct<sellLine: struct<name: variant, quantity: variant>, note: variant>>"
)

# CSV receipt fields, bound by position; the header row is never trusted.
CSV_FIELDS = ["item_name", "quantity", "price", "discount_value", "discount", "time", "date"]

JSON_RECEIPTS = T.StructType([
    T.StructField("source_file", T.StringType()),
    T.StructField("doc_index", T.IntegerType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("header", T.ArrayType(HEADER_ENTRY)),
    T.StructField("body", T.ArrayType(BODY_ELEMENT)),
])

CSV_RECEIPT_LINES = T.StructType(
    [T.StructField("source_file", T.StringType()), T.StructField("line_no", T.IntegerType())]
    + [T.StructField(c, T.StringType()) for c in CSV_FIELDS]
    + [T.StructField("received_at", T.TimestampType())]
)

LANDING_FILES = T.StructType([
    T.StructField("file_id", T.LongType()),
    T.StructField("file_path", T.StringType()),
    T.StructField("mime_type", T.StringType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("payload", T.StringType()),
])

KEYWORD_RULES = T.StructType([
    T.StructField("category", T.StringType()),
    T.StructField("type", T.StringType()),
    T.StructField("keywords", T.ArrayType(T.StringType())),
])

STORE_PROFILES = T.StructType([
    T.StructField("fmt", T.StringType()),
    T.StructField("place", T.StringType()),
    T.StructField("currency", T.StringType()),
    T.StructField("ex_rate", T.DecimalType(12, 6)),
    T.StructField("tz", T.StringType()),
    T.StructField("piece_rule", T.StringType()),
    T.StructField("pack_rule", T.StringType()),
])

BUDGET_RULES = T.StructType([
    T.StructField("category", T.StringType()),
    T.StructField("monthly_limit", T.DecimalType(18, 2)),
    T.StructField("currency", T.StringType()),
    T.StructField("ex_rate", T.DecimalType(12, 6)),
])

COST = T.DecimalType(18, 2)
MASS = T.DecimalType(18, 6)
RATE = T.DecimalType(12, 6)
SUM_COST = T.DecimalType(28, 2)
SUM_MASS = T.DecimalType(28, 6)

# The stored ledger: one row per purchased line.
LEDGER = T.StructType([
    T.StructField("source_file", T.StringType()),
    T.StructField("doc_index", T.IntegerType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("place", T.StringType()),
    T.StructField("item_name", T.StringType()),
    T.StructField("purchased_at", T.TimestampNTZType()),
    T.StructField("cost", COST),
    T.StructField("amount_ps", T.IntegerType()),
    T.StructField("mass_kg", MASS),
    T.StructField("discount", T.StringType()),
    T.StructField("currency", T.StringType()),
    T.StructField("ex_rate", RATE),
    T.StructField("amount_pln", COST),
    T.StructField("category", T.StringType()),
    T.StructField("type", T.StringType()),
])
LEDGER_COLUMNS = [f.name for f in LEDGER.fields]
LEDGER_KEY = ["source_file", "doc_index", "line_no"]
RECEIPT_KEY = ["source_file", "doc_index"]

LOAD_COLUMNS = ["load_id", "loaded_at"]
LEDGER_HISTORY = T.StructType(LEDGER.fields + [
    T.StructField("load_id", T.LongType()),
    T.StructField("loaded_at", T.TimestampType()),
])

# The 12 export columns, in the order the spreadsheet expects them.
EXPORT_COLUMNS = ["cost", "amount_ps", "mass_kg", "discount", "currency", "ex_rate",
                  "amount_pln", "category", "type", "date", "time", "place"]

QUARANTINE = T.StructType([
    T.StructField("file_id", T.LongType()),
    T.StructField("file_path", T.StringType()),
    T.StructField("doc_index", T.IntegerType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("reason", T.StringType()),
    T.StructField("raw", T.StringType()),
])
