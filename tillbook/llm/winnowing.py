"""Document fingerprints by winnowing.

Every run of ``GRAM`` characters is hashed, and the smallest hash of every ``WINDOW`` neighbouring ones is kept,
the rightmost of equals, with its position. Two texts that share any passage of GRAM + WINDOW - 1 characters
therefore share a fingerprint entry. Of a text that fills two windows at most, every hash is kept.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

GRAM, WINDOW = 12, 60
#: Characters hashed in one go, which bounds the memory a very long text takes.
SLICE = 1 << 20
_FACTOR = np.array([0x9E3779B97F4A7C15], np.uint64)


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(29))


def gram_hashes(points: np.ndarray, gram: int) -> np.ndarray:
    """A 32-bit hash of every run of ``gram`` code points, rolled up by doubling instead of one by one."""
    rolled, width, found, done = _mixed(points.astype(np.uint64) + np.uint64(1)), 1, None, 0
    factor = _FACTOR
    while width <= gram:
        if gram & width:  # the next ``width`` code points of the run
            found = rolled if found is None else found[:len(rolled) - done] * factor + rolled[done:]
            done += width
        rolled = rolled[:-width] * factor + rolled[width:] if len(rolled) > width else rolled[:0]
        factor, width = factor * factor, 2 * width
    return (_mixed(found) >> np.uint64(32)).astype(np.uint32)


def fingerprint(text: str | None, gram: int = GRAM, window: int = WINDOW) -> tuple[np.ndarray, np.ndarray]:
    """Positions and hashes. A text of fewer than ``gram`` characters is hashed as one; an empty or null one has none."""
    if not text:
        return np.empty(0, np.int64), np.empty(0, np.uint32)
    gram = min(gram, len(text))
    if len(text) - gram + 1 <= 2 * window:
        window = 1
    places, hashes = [], []
    for at in range(0, max(1, len(text) - gram - window + 2), SLICE):
        part = text[at:at + SLICE + gram + window - 2]
        found = gram_hashes(np.frombuffer(part.encode("utf-32-le", "replace"), np.uint32), gram)
        # the low bits hold the place, counted so that the rightmost of equal hashes is the smallest
        keys = found.astype(np.uint64) << np.uint64(32) | np.arange(len(found), 0, -1, dtype=np.uint64)
        size = min(window, len(keys))
        least, width = keys, 1
        while 2 * width <= size:
            least, width = np.minimum(least[:-width], least[width:]), 2 * width
        least = np.minimum(least[:len(keys) - size + 1], least[size - width:])
        chosen = least[np.concatenate(([True], least[1:] != least[:-1]))]
        places.append(at + len(keys) - (chosen & np.uint64(0xFFFFFFFF)).astype(np.int64))
        hashes.append((chosen >> np.uint64(32)).astype(np.uint32))
    places, first = np.unique(np.concatenate(places), return_index=True)
    return places, np.concatenate(hashes)[first]


def as_text(places: np.ndarray, hashes: np.ndarray) -> str:
    """``position:hash`` entries in hexadecimal, separated by spaces."""
    return " ".join([f"{p:x}:{h:08x}" for p, h in zip(places.tolist(), hashes.tolist())])


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """The share of all different hashes of two fingerprints that both have; 1 if both are empty."""
    a, b = set(a.tolist()), set(b.tolist())
    return len(a & b) / len(a | b) if a or b else 1.0


def fingerprints(documents: DataFrame) -> DataFrame:
    """The documents' columns with fingerprint added in place of any such column."""
    return documents.drop("fingerprint").withColumn(
        "fingerprint", F.pandas_udf(lambda texts: texts.map(lambda t: as_text(*fingerprint(t))), "string")(F.col("text")))

