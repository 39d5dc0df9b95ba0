"""Token counts without encoding most words.

Many words are a single token. Which ones is proven beforehand, by encoding every string of the vocabulary
(as it is, capitalised and in capitals) alone. Words found among them count one; only the rest are merged.
"""

from __future__ import annotations

import json
from functools import lru_cache

import pandas as pd
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tillbook.llm.piece_encoder import MEMO_ENTRIES, MEMO_KEY_CHARS, encoder

WORD_END = "</w>"


def single_token_words(tokenizer_file: str) -> frozenset[str]:
    """Vocabulary strings, in three letter cases, that the tokenizer gives one token when they stand alone."""
    with open(tokenizer_file, encoding="utf-8") as f:
        vocabulary = json.load(f)["model"]["vocab"]
    plain = {w.removesuffix(WORD_END).replace("Ġ", " ") for w in vocabulary}
    tried = sorted({v for w in plain for v in (w, w.capitalize(), w.upper()) if v.strip()})
    found = Tokenizer.from_file(tokenizer_file).encode_batch(tried, add_special_tokens=False)
    return frozenset(w for w, e in zip(tried, found) if len(e.ids) == 1)


class TokenCounter:
    def __init__(self, tokenizer_file: str, single: frozenset[str]):
        self._encoder, self._single, self._merged = encoder(tokenizer_file), single, {}

    def _merge(self, piece: str) -> int:
        n = self._merged.get(piece)
        if n is None:
            n = len(self._encoder.piece_ids(piece)) // 4
            if len(piece) <= MEMO_KEY_CHARS:
                if len(self._merged) >= MEMO_ENTRIES:
                    self._merged.clear()
                self._merged[piece] = n
        return n

    def count(self, text: str | None) -> int:
        pieces = self._encoder.pieces(text or "")
        rest = [p for p in pieces if p not in self._single]
        return len(pieces) - len(rest) + sum(map(self._merge, rest))


@lru_cache(maxsize=1)
def _counter(tokenizer_file: str, words_id: int, words: Broadcast) -> TokenCounter:
    return TokenCounter(tokenizer_file, words.value)


def count_tokens(documents: DataFrame, tokenizer_file: str) -> DataFrame:
    """The documents' columns with n_tokens added in place of any such column; a null text has none.

    The count equals the length of the library's encoding without added special tokens.
    ``tokenizer_file`` must be readable on every executor. The proven words are at most three per vocabulary entry.
    """
    words = documents.sparkSession.sparkContext.broadcast(single_token_words(tokenizer_file))
    number = words._jbroadcast.id() if words._jbroadcast is not None else 0

    def count(texts: pd.Series) -> pd.Series:
        return texts.map(_counter(tokenizer_file, number, words).count).astype("int64")

    return documents.drop("n_tokens").withColumn("n_tokens", F.pandas_udf(count, "long")(F.col("text")))
