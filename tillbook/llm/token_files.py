"""Token ids in bit-packed files with random access.

Every id takes the fewest bits that the vocabulary needs. A file holds whole documents in ascending
doc_id order: blocks of ``BLOCK`` ids, each starting on a full byte, then an index:

    packed blocks | doc_id of each document | ids up to its end | byte offset of each block and the end
    | bits per id, ids per block, documents, blocks (unsigned 64-bit) | MAGIC

Index numbers are little-endian 64-bit integers, so numpy reads them as they lie.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillbook.llm.piece_encoder import encoder
from tillbook.session import run_dir
from tillbook.sinks.intermediate import written

MAGIC = b"tokbits1"
BLOCK = 1 << 16


def pack(ids: np.ndarray, bits: int) -> bytes:
    """The ids in ``bits`` bits each, lowest bit first."""
    if bits in (8, 16, 32):
        return ids.astype(f"<u{bits // 8}").tobytes()
    return np.packbits((ids[:, None] >> np.arange(bits, dtype=np.uint32)).astype(np.uint8) & 1, bitorder="little").tobytes()


def unpack(data: bytes, bits: int, count: int) -> np.ndarray:
    if bits in (8, 16, 32):
        return np.frombuffer(data, f"<u{bits // 8}", count).astype("<u4")
    found = np.unpackbits(np.frombuffer(data, np.uint8), count=count * bits, bitorder="little").reshape(count, bits)
    return (found.astype(np.uint32) << np.arange(bits, dtype=np.uint32)).sum(axis=1, dtype=np.uint32).astype("<u4")


def write_file(path: str, documents: Iterator[tuple[int, bytes]], bits: int) -> int:
    """Writes (doc_id, ids as 32-bit integers) to a location that pyarrow can open; returns the number of ids.

    The file appears under its name only when it is whole, so a task that is run again does no harm.
    """
    store, place = fs.FileSystem.from_uri(path)
    store.create_dir(place.rpartition("/")[0])
    doc_ids, ends, offsets, total, waiting = [], [], [0], 0, b""
    with store.open_output_stream(part := f"{place}.{uuid.uuid4().hex}") as out:
        def put(data: bytes) -> None:
            packed = pack(np.frombuffer(data, "<u4"), bits)
            out.write(packed)
            offsets.append(offsets[-1] + len(packed))

        for doc_id, ids in documents:
            total += len(ids) // 4
            doc_ids.append(doc_id)
            ends.append(total)
            waiting += ids
            full = len(waiting) // (4 * BLOCK) * 4 * BLOCK
            for at in range(0, full, 4 * BLOCK):
                put(waiting[at:at + 4 * BLOCK])
            waiting = waiting[full:]
        if waiting:
            put(waiting)
        for numbers in (doc_ids, ends, offsets, [bits, BLOCK, len(doc_ids), len(offsets) - 1]):
            out.write(np.array(numbers, "<i8").tobytes())
        out.write(MAGIC)
    store.move(part, place)
    return total


class TokenFile:
    """Random access to one file: ``ids(start, stop)`` by position, ``doc_ids`` and ``ends`` by document."""

    def __init__(self, path: str):
        store, place = fs.FileSystem.from_uri(path)
        self._in = store.open_input_file(place)
        size = self._in.size()
        tail = self._in.read_at(40, size - 40)
        if tail[32:] != MAGIC:
            raise ValueError(f"{path} is not a token file")
        self.bits, self.block, documents, blocks = np.frombuffer(tail[:32], "<i8").tolist()
        index = np.frombuffer(self._in.read_at(n := 8 * (2 * documents + blocks + 1), size - 40 - n), "<i8")
        self.doc_ids, self.ends, self._offsets = np.split(index, [documents, 2 * documents])

    def ids(self, start: int, stop: int) -> np.ndarray:
        """The ids from position ``start`` up to ``stop``; only the blocks that hold them are read."""
        if start >= stop:
            return np.empty(0, "<u4")
        first, last = start // self.block, (stop - 1) // self.block
        data = self._in.read_at(int(self._offsets[last + 1] - self._offsets[first]), int(self._offsets[first]))
        # full blocks end on a full byte, so neighbouring blocks unpack as one
        count = min((last + 1) * self.block, int(self.ends[-1])) - first * self.block
        return unpack(data, self.bits, count)[start - first * self.block:stop - first * self.block]

    def close(self) -> None:
        self._in.close()


def write_token_files(documents: DataFrame, tokenizer_file: str, end_id: int) -> DataFrame:
    """Encodes every text and writes the files; returns one row per file: part, path, n_tokens, start.

    A null text is empty; each document ends with ``end_id``. ``start`` counts the ids in all files before.
    Rows that share a doc_id stay neighbours, ordered by text. An empty table gives no file.
    ``tokenizer_file`` must be readable on every executor.
    """
    folder = run_dir(documents.sparkSession, "token-files")

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        coder, end = encoder(tokenizer_file), int(end_id).to_bytes(4, "little")
        first = next((b for b in batches if len(b)), None)
        if first is None:
            return

        def rows():
            for batch in (first, *()):
                yield from zip(batch["doc_id"], batch["text"])
            for batch in batches:
                yield from zip(batch["doc_id"], batch["text"])

        part = TaskContext.get().partitionId()
        path = f"{folder}/part-{part:06d}.tok"
        total = write_file(path, ((i, coder.ids(t or "") + end) for i, t in rows()), max(1, (coder.vocab_size - 1).bit_length()))
        yield pd.DataFrame({"part": [part], "path": [path], "n_tokens": [total]})

    files = written(documents.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
                    .mapInPandas(write, "part int, path string, n_tokens long"), "token-file-list")
    before = F.sum("n_tokens").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    return files.withColumn("start", F.coalesce(before, F.lit(0)))


def read_token_files(files: DataFrame) -> DataFrame:
    """One row per document of the listed files: doc_id, start (over all files), n_tokens, ids (32-bit integers)."""
    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for path, base in zip(batch["path"], batch["start"]):
                file = TokenFile(path)
                starts = np.concatenate(([0], file.ends[:-1]))
                at = 0
                while at < len(starts):  # some blocks' worth of documents in one go
                    stop = max(at + 1, int(np.searchsorted(file.ends, starts[at] + 8 * file.block, "right")))
                    ids = file.ids(int(starts[at]), int(file.ends[stop - 1]))
                    cuts = starts[at:stop] - starts[at]
                    yield pd.DataFrame({
                        "doc_id": file.doc_ids[at:stop], "start": starts[at:stop] + base, "n_tokens": file.ends[at:stop] - starts[at:stop],
                        "ids": [x.tobytes() for x in np.split(ids, cuts[1:])]})
                    at = stop
                file.close()

    spread = int(files.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return files.repartition(spread, "part").mapInPandas(read, "doc_id long, start long, n_tokens long, ids binary")
