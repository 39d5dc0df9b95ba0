"""Product classification by keyword containment.

A keyword matches when the Unicode lower-case name contains the lower-case
keyword as a literal substring. The best match is the earliest position in the
name, then the longest keyword, then category, type and keyword in code-point
order. No match, a null name or an empty dictionary gives 'Other' / 'Other'.

All keywords are looked for at once, in one pass over a name (Aho-Corasick), so
the plan and the time per line do not depend on the size of the dictionary. Lines
are classified where they are, without a shuffle, and a name that a batch
holds many times is matched once.
"""

from __future__ import annotations

from collections.abc import Iterator

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FIELDS = ("category", "type", "keyword")
_CLASS = "struct<category: string, type: string, keyword: string>"


class Dictionary:
    """The usable keywords (see ``sources.dictionary.keyword_rows``) ready for matching.

    The dictionary is what a user typed, so it is read to the Spark driver and sent to every task whole.
    """

    def __init__(self, keywords: DataFrame):
        self.rows = sorted((r.category, r.type, r.keyword, r.keyword_lc) for r in keywords.select(*FIELDS, "keyword_lc").collect())

    def best(self, lower_name: Column) -> Column:
        """The class and keyword of the best match in a lower-case name, or null."""
        return _matcher(self.rows, every=False)(lower_name)

    def every(self, lower_name: Column) -> Column:
        """The classes and keywords of all matches in a lower-case name (possibly none)."""
        return _matcher(self.rows, every=True)(lower_name)


def keyword_automaton(keywords: list[str]) -> ahocorasick.Automaton:
    """Finds all keywords in one pass over a text; each hit gives the keyword's length and its numbers in the list."""
    numbers: dict[str, list[int]] = {}
    for number, keyword in enumerate(keywords):
        numbers.setdefault(keyword, []).append(number)
    automaton = ahocorasick.Automaton()
    for keyword, held in numbers.items():
        automaton.add_word(keyword, (len(keyword), held))
    automaton.make_automaton()
    return automaton


def best_match(automaton: ahocorasick.Automaton, name: str | None) -> int | None:
    """Number of the keyword that starts first in a name; of several the longest, then the first in the list."""
    hits = ((end - length, -length, held[0]) for end, (length, held) in automaton.iter(name or ""))
    return min(hits, default=(None,))[-1]


def all_matches(automaton: ahocorasick.Automaton, name: str | None) -> list[int]:
    """Numbers of all keywords in a name, each once."""
    return sorted({number for _, (_, held) in automaton.iter(name or "") for number in held})


def _matcher(rows: list[tuple], every: bool):
    """An Arrow function from lower-case names to the best match, or to the list of all."""
    def match(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        automaton = keyword_automaton([row[-1] for row in rows]) if rows else None
        classes = pa.StructArray.from_arrays([pa.array([row[i] for row in rows], pa.string()) for i in range(len(FIELDS))], FIELDS)
        for batch in batches:
            names = batch.dictionary_encode()
            distinct = names.dictionary.to_pylist()
            if every:
                found = [all_matches(automaton, name) if rows else [] for name in distinct] + [[]]
                ends = [0]
                for numbers in found:
                    ends.append(ends[-1] + len(numbers))
                hits = classes.take(pa.array([n for numbers in found for n in numbers], pa.int32()))
                yield pa.ListArray.from_arrays(pa.array(ends, pa.int32()), hits).take(names.indices.fill_null(len(distinct)))
            else:
                found = pa.array([best_match(automaton, name) if rows else None for name in distinct], pa.int32())
                yield classes.take(found.take(names.indices))

    # Spark copies an expression that it takes for repeatable into every filter on its result; one call a line is enough.
    return F.arrow_udf(match, f"array<{_CLASS}>" if every else _CLASS).asNondeterministic()


def _with_class(matched: DataFrame) -> DataFrame:
    """Spreads the match over category, type and keyword; no match is 'Other'."""
    return (matched.withColumns({c: F.coalesce(F.col(f"_match.{c}"), F.lit("Other")) for c in ("category", "type")}
                                | {"keyword": F.col("_match.keyword")})
            .drop("_match"))


def classify_best(lines: DataFrame, dictionary: Dictionary, name_col: str = "name") -> DataFrame:
    """Adds category, type and keyword (null when nothing matched) to every line."""
    return _with_class(lines.withColumn("_match", dictionary.best(F.lower(F.col(name_col)))))


def classify_all(lines: DataFrame, dictionary: Dictionary, name_col: str = "name") -> DataFrame:
    """One row per line and matching keyword; a line with no match gives one 'Other' row."""
    matches = lines.withColumn("_matches", dictionary.every(F.lower(F.col(name_col))))
    return _with_class(matches.select(*lines.columns, F.explode_outer("_matches").alias("_match")))
