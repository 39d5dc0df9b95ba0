"""Words of many texts at once, as 64-bit hashes, straight from Arrow's memory."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Bytes hashed in one go, so that the work stays in the processor's cache.
SLICE = 1 << 18
#: Texts and bytes in a block; a longer text is a block of its own.
BLOCK_TEXTS, BLOCK_BYTES = 1 << 14, 8 << 20
_BASE = 0x9E3779B97F4A7C15
_LOWER = np.arange(256, dtype=np.uint64) + np.uint64(1)
_LOWER[65:91] += np.uint64(32)


def byte_set(characters: str) -> np.ndarray:
    """For each byte whether it is one of these ASCII characters."""
    return np.isin(np.arange(256), [ord(c) for c in characters])


WHITE_SPACE = byte_set(" \t\n\v\f\r")


def mixed(x: np.ndarray) -> np.ndarray:
    """Hashes spread over all 64 bits."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


_TABLES = [_powers(_BASE, 2 * SLICE), _powers(pow(_BASE, -1, 1 << 64), 2 * SLICE)]


def text_blocks(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(number of the first text, bytes, where each text begins and the last one ends) for runs of texts. Null texts are empty."""
    texts = texts.cast(pa.large_string())
    _, offsets, data = texts.buffers()
    ends = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1] if len(texts) else np.zeros(1, np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None else np.empty(0, np.uint8)
    at = 0
    while at < len(texts):
        stop = max(at + 1, min(at + BLOCK_TEXTS, int(np.searchsorted(ends, ends[at] + BLOCK_BYTES, "right")) - 1))
        yield at, data[ends[at]:ends[stop]], ends[at:stop + 1] - ends[at]
        at = stop


def word_places(data: np.ndarray, edges: np.ndarray, gaps: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each word begins and ends: a run of bytes that are not in ``gaps`` and lie in one text."""
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = ~gaps[data]
    fence = np.zeros(len(data) + 1, bool)
    fence[edges] = True
    return np.flatnonzero(inside[1:] & (~inside[:-1] | fence)), np.flatnonzero(inside[:-1] & (~inside[1:] | fence))


def word_hashes(data: np.ndarray, begins: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A hash of each word with A to Z lower-cased, taken from running sums over the bytes."""
    out = np.empty(len(begins), np.uint64)
    at = 0
    while at < len(begins):
        first = begins[at]
        stop = max(at + 1, int(np.searchsorted(ends, first + SLICE, "right")))
        part = data[first:ends[stop - 1]]
        if len(part) >= len(_TABLES[0]):
            _TABLES[:] = _powers(_BASE, 2 * len(part)), _powers(pow(_BASE, -1, 1 << 64), 2 * len(part))
        sums = np.zeros(len(part) + 1, np.uint64)
        np.cumsum(_LOWER[part] * _TABLES[0][:len(part)], out=sums[1:])
        a, b = begins[at:stop] - first, ends[at:stop] - first
        out[at:stop] = mixed((sums[b] - sums[a]) * _TABLES[1][a])
        at = stop
    return out


def summed(keys: np.ndarray, amounts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The different keys in order, and the sum of each one's amounts."""
    order = np.argsort(keys, kind="stable")
    keys, amounts = keys[order], amounts[order]
    first = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1]))) if len(keys) else np.empty(0, np.int64)
    return keys[first], np.add.reduceat(amounts, first) if len(first) else amounts[:0]
