"""Text quality rules as one short-circuit cascade, in Spark expressions only.

Rules differ in what they cost and in how much they reject. Both are measured on a sample, and the rules run
in the order of documents rejected per second, so most bad documents never reach the costly rules.
"""

from __future__ import annotations

import time
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.llm.shared import WORD
from tillbook.sinks.intermediate import written

SYMBOLS = "#*$%&|<>"
WHITE_SPACE = " \t\n\x0b\x0c\r"
#: Documents that costs and rejection are measured on.
SAMPLE_DOCUMENTS = 2000
#: Words in a window whose repetition counts.
WINDOW = 5


@dataclass(frozen=True)
class Rule:
    """``rejects`` is true for a text to drop; null counts as false."""

    name: str
    rejects: Column


def _without(text: Column, characters: str) -> Column:
    return F.length(F.translate(text, characters, ""))


def production_rules() -> list[Rule]:
    """Limits that ordinary prose in any of the usual languages stays well inside."""
    text = F.coalesce(F.col("text"), F.lit(""))
    words = F.greatest(F.regexp_count(text, F.lit(WORD)), F.lit(1))
    letters = _without(text, WHITE_SPACE)
    lines = F.filter(F.split(text, "\n"), lambda x: x.rlike(WORD))
    capitals = F.length(text) - F.length(F.regexp_replace(text, r"\p{Lu}+", ""))
    return [
        Rule("many_symbols", (F.length(text) - _without(text, SYMBOLS)) > 0.1 * words),
        Rule("repeated_lines", (F.size(lines) - F.size(F.array_distinct(lines))) > 0.5 * F.size(lines)),
        Rule("word_length", (letters < 2 * words) | (letters > 15 * words)),
        Rule("capitals", capitals > 0.4 * letters),
    ]


def ordered(documents: DataFrame, rules: list[Rule], sample: int = SAMPLE_DOCUMENTS) -> list[Rule]:
    """The rules, most rejected documents per second first, as measured on about ``sample`` documents."""
    total = documents.count()
    if not total or len(rules) < 2:
        return rules
    share = min(1.0, sample / total)
    some = written(documents.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < share * 1_000_000).select("text"), "rule-sample")
    some.agg(*[F.count_if(r.rejects) for r in rules]).collect()  # compiles and warms up
    worth = {}
    for rule in rules:
        began = time.perf_counter()
        rejected = some.agg(F.count_if(rule.rejects)).collect()[0][0]
        worth[rule.name] = rejected / (time.perf_counter() - began)
    return sorted(rules, key=lambda r: -worth[r.name])


def first_failed(rules: list[Rule]) -> Column:
    """The name of the first rule that rejects a text, or null; later rules are not evaluated then."""
    found = F.when(F.lit(False), F.lit(""))
    for rule in rules:
        found = found.when(rule.rejects, F.lit(rule.name))
    return found


def with_text_statistics(documents: DataFrame) -> DataFrame:
    """Adds word and repetition counts, replacing columns of those names; a null text has none of anything.

    n_words; word_chars (code points in words); n_symbols; n_dup_lines (lines with a word that equal an earlier
    line); n_repeat_words (words in five-word windows that occur twice or more in the text). Windows are compared
    by 64-bit hashes, sorted once per text that has a repetition.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda x: x.rlike(WORD))
    made = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    kept = documents.drop(*made)
    first = F.sequence(F.lit(0), F.size("_words") - WINDOW)
    out = (kept.withColumn("_words", F.regexp_extract_all(text, F.lit(WORD), F.lit(0)))
           .withColumn("_lines", lines)
           .withColumn("_windows", F.when(F.size("_words") >= WINDOW, F.transform(
               first, lambda i: F.xxhash64(*[F.get("_words", i + k) for k in range(WINDOW)]))))
           .withColumn("_sorted", F.when(F.size(F.array_distinct("_windows")) < F.size("_windows"), F.sort_array(
               F.transform("_windows", lambda h, i: F.struct(h.alias("h"), i.alias("i")))))))
    twin = lambda x, i: (F.get("_sorted", i - 1)["h"].eqNullSafe(x["h"])) | (F.get("_sorted", i + 1)["h"].eqNullSafe(x["h"]))
    out = out.withColumn("_at", F.sort_array(F.transform(F.filter("_sorted", twin), lambda x: x["i"])))
    covered = F.aggregate(F.transform("_at", lambda p, j: F.least(F.lit(WINDOW), F.coalesce(F.get("_at", j + 1) - p, F.lit(WINDOW)))),
                          F.lit(0), lambda a, b: a + b)
    return out.select(
        *kept.columns, F.size("_words").cast("long").alias("n_words"), _without(text, WHITE_SPACE).cast("long").alias("word_chars"),
        (F.length(text) - _without(text, SYMBOLS)).cast("long").alias("n_symbols"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
        F.coalesce(covered, F.lit(0)).cast("long").alias("n_repeat_words"))
