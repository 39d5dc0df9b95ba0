"""One large CSV file read by many tasks, with the position of every record in the file.

A quoted field may hold line breaks, so whether a line begins a record depends on all quotes before it. Each split of the
file is first summed up: whether it has an odd number of quotes, and how many records begin in it if it begins inside
quotes and if not. From these few rows follow the state and the record number that each split begins with. Then the
splits are read again, and only records of several lines are brought together.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_SPLIT = "split long, odd boolean, begun_outside long, begun_inside long"
_LINES = "record long, part long, several boolean, line string"


def _inside_after(lines: pd.Series, inside: bool) -> pd.Series:
    """Whether each line ends inside quotes, if the first one begins ``inside`` or not."""
    return (lines.str.count('"').cumsum() + inside) % 2 == 1


def _summed_up(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    totals: dict[int, list[int]] = {}
    for batch in batches:
        for split, lines in batch.groupby("split", sort=False)["value"]:
            quotes, outside, inside = totals.setdefault(split, [0, 0, 0])
            after = _inside_after(lines, quotes % 2 == 1)
            begins = ~after.shift(fill_value=quotes % 2 == 1)
            totals[split] = [quotes + int(lines.str.count('"').sum()), outside + int(begins.sum()), inside + int((~begins).sum())]
    yield pd.DataFrame([(s, q % 2 == 1, a, b) for s, (q, a, b) in totals.items()], columns=["split", "odd", "begun_outside", "begun_inside"])


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """The records of a CSV file: record (0 for the header) and raw, its text without the line end.

    Records end at a line feed outside double quotes; a carriage return before it is dropped. What reaches the Spark
    driver is one row for each split of the file (``spark.sql.files.maxPartitionBytes``).
    """
    lines = spark.read.option("lineSep", "\n").text(path).select("value", F.col("_metadata.file_block_start").alias("split"))
    begins, inside, record = {}, False, 0
    for split, odd, outside, within in sorted(lines.mapInPandas(_summed_up, _SPLIT).collect()):
        begins[split] = (inside, record)
        record += within if inside else outside
        inside ^= odd

    def number(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        states = {split: (inside, record - 1, 0) for split, (inside, record) in begins.items()}
        for batch in batches:
            for split, found in batch.groupby("split", sort=False)["value"]:
                inside, last, at = states[split]
                after = _inside_after(found, inside)
                before = after.shift(fill_value=inside)
                records, places = last + (~before).cumsum(), pd.Series(range(at, at + len(found)), found.index)
                states[split] = (bool(after.iloc[-1]), int(records.iloc[-1]), at + len(found))
                yield pd.DataFrame({"record": records, "part": split + places, "several": before | after, "line": found})

    numbered = lines.mapInPandas(number, _LINES)
    whole = numbered.where("not several").select("record", F.col("line").alias("raw"))
    parts = F.sort_array(F.collect_list(F.struct("part", "line")))
    joined = numbered.where("several").groupBy("record").agg(F.array_join(parts["line"], "\n").alias("raw"))
    return whole.unionByName(joined).withColumn("raw", F.regexp_replace("raw", r"\r\z", ""))
