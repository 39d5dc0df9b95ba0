"""Language identification by rank-order n-gram profiles.

A language's profile is the list of its most frequent letter n-grams (one to three characters, words
padded with a gap). A document is given the language whose profile its own most frequent n-grams are
least out of place in.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillbook.llm.shared import sampled_share

#: n-grams kept in a profile, of a language and of a document.
PROFILE_SIZE = 400
#: Labelled documents per language that a profile is learned from.
TRAINING_DOCUMENTS = 3000
#: Code points looked at in one go, which bounds the memory a very long text takes.
SLICE = 1 << 20
UNDETERMINED = "und"


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)


def ngram_counts(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """The n-grams of a text as integers (21 bits for each character, 0 for a gap between words) and their counts."""
    keys, counts = np.empty(0, np.int64), np.empty(0, np.int64)
    for at in range(0, len(text or ""), SLICE):
        points = np.frombuffer(text[at:at + SLICE].lower().encode("utf-32-le", "replace"), np.uint32).astype(np.int64)
        points = np.concatenate(([0], np.where(_letters()[points], points, 0), [0]))
        points = points[np.concatenate(([True], (points[1:] != 0) | (points[:-1] != 0)))]
        pairs = points[:-1] << 21 | points[1:]
        triples = (pairs[:-1] << 21 | points[2:])[points[1:-1] != 0]
        found, n = np.unique(np.concatenate((points[points != 0], pairs, triples)), return_counts=True)
        if len(keys):
            found, where = np.unique(np.concatenate((keys, found)), return_inverse=True)
            n = np.bincount(where, np.concatenate((counts, n))).astype(np.int64)
        keys, counts = found, n
    return (keys, counts) if (keys > 0).any() else (keys[:0], counts[:0])


def top_ngrams(text: str | None, size: int = PROFILE_SIZE) -> np.ndarray:
    """The most frequent n-grams first; equal counts stand in the order of their characters."""
    keys, counts = ngram_counts(text)
    return keys[np.lexsort((keys, -counts))[:size]]


@dataclass
class Profiles:
    """The rank of each profiled n-gram in each language; ``size`` where a language's profile lacks it."""

    languages: list[str]
    ngrams: np.ndarray
    ranks: np.ndarray
    size: int

    def predict(self, text: str | None) -> tuple[str, float]:
        """The nearest language, and how near it is: 1 for the same ranks, 0 if no n-gram is in the profile."""
        own = top_ngrams(text, self.size)
        if not len(own) or not self.languages:
            return UNDETERMINED, 0.0
        at = np.minimum(np.searchsorted(self.ngrams, own), len(self.ngrams) - 1)
        known = self.ngrams[at] == own
        ranks = np.where(known[:, None], self.ranks[at], self.size)
        away = np.where(ranks == self.size, self.size, np.abs(ranks - np.arange(len(own))[:, None])).sum(axis=0)
        best = int(away.argmin())
        return self.languages[best], float(1 - away[best] / (self.size * len(own)))


def learn_profiles(labelled: DataFrame, size: int = PROFILE_SIZE, documents: int = TRAINING_DOCUMENTS) -> Profiles:
    """Profiles from (doc_id, text, lang) rows; about ``documents`` of each language are read, whole.

    Rows without lang or text teach nothing. What reaches the Spark driver is ``size`` n-grams for each language.
    """
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for lang, text in zip(batch["lang"], batch["text"]):
                keys, counts = ngram_counts(text)
                yield pd.DataFrame({"lang": lang, "ngram": keys, "n": counts})

    usable = labelled.where("lang is not null and text is not null").select("doc_id", "text", "lang")
    counts = (sampled_share(usable, "lang", documents).select("lang", "text")
              .mapInPandas(count, "lang string, ngram long, n long").groupBy("lang", "ngram").agg(F.sum("n").alias("n")))
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "ngram")) - 1
    rows = counts.withColumn("rank", rank).where(F.col("rank") < size).select("lang", "ngram", "rank").toPandas()
    languages, ngrams = sorted(rows["lang"].unique()), np.unique(rows["ngram"].to_numpy(np.int64))
    ranks = np.full((len(ngrams), len(languages)), size, np.int64)
    ranks[np.searchsorted(ngrams, rows["ngram"]), [languages.index(x) for x in rows["lang"]]] = rows["rank"]
    return Profiles(languages, ngrams, ranks, size)


def identify(documents: DataFrame, profiles: Profiles) -> DataFrame:
    """The documents' columns with lang_pred and score (0 to 1) added, replacing columns of those names.

    Only ``text`` is looked at. A text that is null or has no letter gets ``und`` and 0.
    """
    kept = documents.drop("lang_pred", "score")

    def predict(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([profiles.predict(t) for t in texts], columns=["lang_pred", "score"])

    found = F.pandas_udf(predict, "lang_pred string, score double")(F.col("text"))
    return kept.withColumn("_found", found).select(*kept.columns, "_found.lang_pred", "_found.score")
