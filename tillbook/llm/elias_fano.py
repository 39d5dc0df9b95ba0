"""Increasing integers in Elias-Fano form, and arrays that are mapped from a file.

A number's low bits are packed. Its high bits are written in unary: number i sets the bit (high bits + i). With n numbers
below u that takes about 2 + log2(u / n) bits each. Searches and look-ups take whole arrays of questions.
"""

from __future__ import annotations

import json
import tempfile
import uuid

import numpy as np
from pyarrow import fs

_BLOCK = 8  # words of 64 bits between two counts of set bits
#: Numbers that are worked on in one go.
_QUESTIONS = 1 << 15
#: The place of the k-th set bit of each byte.
_IN_BYTE = np.zeros((256, 8), np.uint8)
for _byte in range(256):
    _set = [k for k in range(8) if _byte >> k & 1]
    _IN_BYTE[_byte, :len(_set)] = _set


class Monotone:
    """``values``: integers that never fall. ``parts`` are its arrays, from which ``Monotone(parts)`` works at once."""

    def __init__(self, parts: dict[str, np.ndarray]):
        self.parts = parts
        self._low, self._high, self._ones = (parts[k] for k in ("low", "high", "ones"))
        self.n, self._bits, self._top = parts["size"].tolist()
        self._zeros = 64 * _BLOCK * np.arange(len(self._ones)) - self._ones

    @classmethod
    def of(cls, values: np.ndarray) -> Monotone:
        values = values.astype(np.int64)
        n, top = len(values), int(values[-1]) if len(values) else 0
        bits = max(0, (top // max(n, 1)).bit_length() - 1)
        low = [np.packbits(((values[at:at + _QUESTIONS, None] >> np.arange(bits)) & 1).astype(np.uint8), bitorder="little")
               for at in range(0, n if bits else 0, _QUESTIONS)]
        unary = np.zeros(-(-((top >> bits) + n + 1) // (64 * _BLOCK)) * 64 * _BLOCK, np.uint8)
        unary[(values >> bits) + np.arange(n)] = 1
        high = np.packbits(unary, bitorder="little").view("<u8")
        ones = np.concatenate(([0], np.cumsum(np.bitwise_count(high).reshape(-1, _BLOCK).sum(axis=1, dtype=np.int64))))[:-1]
        packed = np.concatenate((*low, np.zeros(8, np.uint8)))
        return cls({"low": packed, "high": high, "ones": ones, "size": np.array([n, bits, top])})

    def _select(self, which: np.ndarray, one: bool) -> np.ndarray:
        """The place of the bit number ``which`` among those that are set, or among those that are not."""
        out, before = np.empty(len(which), np.int64), self._ones if one else self._zeros
        for at in range(0, len(which), _QUESTIONS):
            left = which[at:at + _QUESTIONS]
            block = np.searchsorted(before, left, "right") - 1
            left, rows = left - before[block], np.arange(len(left))
            words = self._high.reshape(-1, _BLOCK)[block]
            words = words if one else ~words
            upto = np.cumsum(np.bitwise_count(words), axis=1, dtype=np.int64)
            word = (upto <= left[:, None]).sum(axis=1)
            left = left - np.where(word > 0, upto[rows, word - 1], 0)
            octets = words[rows, word].view(np.uint8).reshape(-1, 8)
            upto = np.cumsum(np.bitwise_count(octets), axis=1, dtype=np.int64)
            octet = (upto <= left[:, None]).sum(axis=1)
            left = left - np.where(octet > 0, upto[rows, octet - 1], 0)
            out[at:at + _QUESTIONS] = (block * _BLOCK + word) * 64 + octet * 8 + _IN_BYTE[octets[rows, octet], left]
        return out

    def _low_bits(self, i: np.ndarray) -> np.ndarray:
        at = i * self._bits
        found = np.zeros(len(i), np.int64)
        for k in range((self._bits + 14) // 8):
            found |= self._low[(at >> 3) + k].astype(np.int64) << (8 * k)
        return (found >> (at & 7)) & ((1 << self._bits) - 1)

    def __getitem__(self, i: np.ndarray) -> np.ndarray:
        return (self._select(i, True) - i) << self._bits | self._low_bits(i)

    def find(self, values: np.ndarray) -> np.ndarray:
        """The first place of each value, or -1."""
        out = np.full(len(values), -1)
        asked = np.flatnonzero((values >= 0) & (values <= self._top)) if self.n else np.empty(0, np.int64)
        high, low = values[asked] >> self._bits, values[asked] & ((1 << self._bits) - 1)
        ends = self._select(high, False) - high
        start, up = np.zeros(len(asked), np.int64), high > 0
        start[up] = self._select(high[up] - 1, False) - high[up] + 1
        stop, open_ = ends.copy(), np.flatnonzero(start < ends)
        while len(open_):
            middle = (start[open_] + stop[open_]) >> 1
            less = self._low_bits(middle) < low[open_]
            start[open_[less]] = middle[less] + 1
            stop[open_[~less]] = middle[~less]
            open_ = open_[start[open_] < stop[open_]]
        there = np.flatnonzero(start < ends)
        there = there[self._low_bits(start[there]) == low[there]]
        out[asked[there]] = start[there]
        return out


def write_arrays(path: str, arrays: dict[str, np.ndarray]) -> None:
    """Writes named arrays to a place that pyarrow can open; the file appears only when it is whole."""
    index, at = {}, 0
    for name, array in arrays.items():
        index[name] = (array.dtype.str, len(array), at)
        at += -(-array.nbytes // 8) * 8
    head = json.dumps(index).encode()
    head += b" " * (-len(head) % 8)
    store, place = fs.FileSystem.from_uri(path)
    store.create_dir(place.rpartition("/")[0])
    with store.open_output_stream(part := f"{place}.{uuid.uuid4().hex}") as out:
        out.write(len(head).to_bytes(8, "little") + head)
        for array in arrays.values():
            out.write(array.tobytes() + bytes(-array.nbytes % 8))
    store.move(part, place)


def mapped_arrays(path: str) -> dict[str, np.ndarray]:
    """The arrays of a file, read from disk only where they are used. A remote file is first copied to a nameless local one."""
    store, place = fs.FileSystem.from_uri(path)
    if isinstance(store, fs.LocalFileSystem):
        data = np.memmap(place, np.uint8, "r")
    else:
        with store.open_input_stream(place) as source, tempfile.TemporaryFile() as copy:
            while chunk := source.read(1 << 24):
                copy.write(chunk)
            copy.flush()
            data = np.memmap(copy, np.uint8, "r")
    head = 8 + int(data[:8].view("<i8")[0])
    index = json.loads(data[8:head].tobytes())
    return {name: data[head + at:head + at + n * np.dtype(kind).itemsize].view(kind) for name, (kind, n, at) in index.items()}
