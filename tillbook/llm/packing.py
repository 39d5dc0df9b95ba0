"""Packing token pieces into sequences of a fixed length with little padding.

Only the histogram of piece lengths is planned, on the Spark driver: lengths are placed longest first, each
into the emptiest open pack that has room. Packs that hold the same lengths are one pattern with a count, so
the plan stays small at any number of documents. Pieces then find their place by their rank in their length.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.llm.piece_encoder import encoder
from tillbook.llm.shared import running_total
from tillbook.sinks.intermediate import written

PIECES = "doc_id long, start long, length int, doc_tokens long, ids_crc32 long"


def token_pieces(documents: DataFrame, tokenizer_file: str, end_id: int, sequence_length: int) -> DataFrame:
    """Every document's ids with ``end_id`` behind them, cut into pieces of ``sequence_length`` and a rest.

    A piece is told by where it begins; ids_crc32 is a checksum of its ids as little-endian 32-bit integers.
    A null text is empty, so it gives one piece of one id. ``tokenizer_file`` must be readable on every executor.
    """
    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        coder, end, size = encoder(tokenizer_file), int(end_id).to_bytes(4, "little"), 4 * sequence_length
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                ids = coder.ids(text or "") + end
                rows += [(doc_id, at // 4, len(part := ids[at:at + size]) // 4, len(ids) // 4, crc32(part)) for at in range(0, len(ids), size)]
            yield pd.DataFrame(rows, columns=["doc_id", "start", "length", "doc_tokens", "ids_crc32"])

    return documents.select("doc_id", "text").mapInPandas(cut, PIECES)


def plan_packs(counts: dict[int, int], sequence_length: int) -> list[tuple[tuple[int, ...], int]]:
    """Patterns (lengths in a pack, longest first) and how many packs follow each, from pieces per length."""
    room: defaultdict[int, list[tuple[tuple[int, ...], int]]] = defaultdict(list)
    for length in sorted(counts, reverse=True):
        left = counts[length]
        while left:
            free = max((f for f, packs in room.items() if packs and f >= length), default=0)
            pattern, number = room[free].pop() if free else ((), left)
            used = min(left, number)
            if number > used:
                room[free].append((pattern, number - used))
            room[(free or sequence_length) - length].append((pattern + (length,), used))
            left -= used
    return [pack for free in sorted(room) for pack in room[free]]


def _places(packs: list[tuple[tuple[int, ...], int]]) -> pd.DataFrame:
    """For each length of each pattern: the ranks that go there, the first one's sequence, the offset in it."""
    rows, ranks, sequence = [], defaultdict(int), 0
    for pattern, number in packs:
        offset = 0
        for length in pattern:
            rows.append((length, ranks[length], ranks[length] + number, sequence, offset))
            ranks[length] += number
            offset += length
        sequence += number
    return pd.DataFrame(rows, columns=["_length", "_from", "_to", "_sequence", "offset"]).astype("int64")


def pack(pieces: DataFrame, sequence_length: int) -> DataFrame:
    """The pieces' columns with sequence_id and offset added; offsets in a sequence leave no gap.

    ``pieces`` has doc_id, start and length (1 to ``sequence_length``) and is read several times, so it should be
    a written table. Repeated rows each get a place of their own. The plan's size is bounded by the number of
    different lengths, not by the data.
    """
    spark = pieces.sparkSession
    pieces = pieces.drop("sequence_id", "offset")
    counts = {r[0]: r[1] for r in pieces.groupBy("length").count().collect()}
    places = _places(plan_packs(counts, sequence_length))
    places = spark.createDataFrame(places, "_length long, _from long, _to long, _sequence long, offset long")
    order = ["doc_id", "start", *[c for c in ("ids_crc32",) if c in pieces.columns]]
    ranked = running_total(pieces, ["length"], order, F.lit(1).cast("long"), "_rank")
    here = (F.col("length") == F.col("_length")) & (F.col("_rank") >= F.col("_from")) & (F.col("_rank") < F.col("_to"))
    return ranked.join(F.broadcast(places), here).select(
        *pieces.columns, (F.col("_sequence") + F.col("_rank") - F.col("_from")).alias("sequence_id"), "offset")


def pack_documents(documents: DataFrame, tokenizer_file: str, end_id: int, sequence_length: int) -> DataFrame:
    """Where each piece of each document goes, with a checksum of its ids: the spans that sequences are made from."""
    pieces = token_pieces(documents, tokenizer_file, end_id, sequence_length)
    return pack(written(pieces, "token-pieces"), sequence_length)
