"""One run's inputs, read once from a folder of tables and shared by the jobs."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.operators import ledger as L
from tillbook.operators.classify import Dictionary
from tillbook.sources import deliveries
from tillbook.sources.dictionary import keyword_rows
from tillbook.sources.tables import StoreProfile, read_table, store_profiles


class Inputs:
    """Lazily built frames over the tables in ``tables_dir``."""

    def __init__(self, spark: SparkSession, tables_dir: str):
        self.spark = spark
        self.tables_dir = tables_dir

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.tables_dir, name)

    @cached_property
    def profiles(self) -> dict[str, StoreProfile]:
        return store_profiles(self.spark, self.tables_dir)

    @property
    def json_profile(self) -> StoreProfile:
        return self.profiles["json"]

    @property
    def csv_profile(self) -> StoreProfile:
        return self.profiles["csv"]

    @cached_property
    def keywords(self) -> DataFrame:
        return keyword_rows(self.table("keyword_rules"))

    @cached_property
    def dictionary(self) -> Dictionary:
        return Dictionary(self.keywords)

    @cached_property
    def documents(self) -> DataFrame:
        """Current JSON documents (latest delivery of each)."""
        return deliveries.current_documents(self.table("json_receipts"))

    @cached_property
    def csv_lines(self) -> DataFrame:
        """Current CSV lines (latest delivery of each file)."""
        return deliveries.current_csv_lines(self.table("csv_receipt_lines"))

    def json_sales(self) -> DataFrame:
        return L.json_sale_rows(self.documents, self.json_profile)

    def csv_rows(self) -> DataFrame:
        return L.csv_line_rows(self.csv_lines, self.csv_profile)

    def json_ledger(self) -> DataFrame:
        return L.json_ledger_rows(self.documents, self.dictionary, self.json_profile)

    def csv_ledger(self) -> DataFrame:
        return L.csv_ledger_rows(self.csv_lines, self.dictionary, self.csv_profile)

    def ledger(self) -> DataFrame:
        """This run's ledger with internal columns: JSON rows then CSV rows."""
        return L.union_ledgers(self.json_ledger(), self.csv_ledger())

    def history(self) -> DataFrame:
        return self.table("ledger_history")

    def distinct_history(self) -> DataFrame:
        """Stored ledger rows with exact repeats counted once."""
        return self.history().distinct()

    def classified_lines(self) -> DataFrame:
        """The lines that get a class: JSON sale lines and accepted CSV lines."""
        js = self.json_sales().select(F.lit("json").alias("fmt"), "source_file", "doc_index", "line_no",
                                      F.col("name"))
        cs = self.csv_rows().select(F.lit("csv").alias("fmt"), "source_file", "doc_index", "line_no",
                                    F.col("item_name").alias("name"))
        return js.unionByName(cs)
