"""Near-duplicate documents: a self-join on the Jaccard similarity of word n-grams.

1. Documents with the same set of n-grams are one class, and only its first document goes on.
2. MinHash values in bands put similar classes into common buckets. Inside a bucket two classes are compared a few
   hashes at a time. A pair is dropped as soon as the probability that its similarity reaches the threshold, given
   the hashes that agreed so far, is below a tolerance.
3. What is left connects small groups. In each, all pairs are verified on their whole n-gram sets.

Pairs are never written as rows: a bucket gives one link per class, a verified group one count per class. Large buckets
and groups are cut into blocks, and each pair of blocks is a task's work of its own.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b
from math import ceil, log, log1p

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.operators.components import connected_components
from tillbook.sinks.intermediate import written

SHINGLE_WORDS, THRESHOLD = 5, 0.8
HASHES = 96
#: The probability that a pair at the threshold misses all buckets is this at most.
MISSED = 1 / 13_000
#: Hashes compared between two looks at the odds, and the odds below which a pair is dropped.
LOOK, TOLERANCE = 16, 1e-4
#: Classes in a block of a large bucket or group.
BLOCK = 500
SLICE = 1 << 20

_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_NUMBERS = np.random.default_rng(5)
_TIMES = _NUMBERS.integers(1, 1 << 63, HASHES, np.uint64) * np.uint64(2) + np.uint64(1)
_PLUS = _NUMBERS.integers(0, 1 << 63, HASHES, np.uint64)
_BASE, _BASE_BACK = 0x9E3779B97F4A7C15, pow(0x9E3779B97F4A7C15, -1, 1 << 64)


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


_UP, _DOWN = _powers(_BASE, 4096), _powers(_BASE_BACK, 4096)


def word_hashes(data: bytes) -> np.ndarray:
    """A 64-bit hash of every word, taken from running sums over the bytes."""
    global _UP, _DOWN
    found, at = [], 0
    while at < len(data):
        end = at + SLICE
        while end < len(data) and not _SPACE[data[end]]:
            end += 1
        part = np.frombuffer(data[at:end], np.uint8)
        at = end
        if len(part) >= len(_UP):
            _UP, _DOWN = _powers(_BASE, 2 * len(part)), _powers(_BASE_BACK, 2 * len(part))
        gap = np.concatenate(([True], _SPACE[part], [True]))
        edges = np.flatnonzero(gap[1:] != gap[:-1])
        sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum((part.astype(np.uint64) + np.uint64(1)) * _UP[:len(part)], dtype=np.uint64)))
        found.append(_mixed((sums[edges[1::2]] - sums[edges[::2]]) * _DOWN[edges[::2]]))
    return np.concatenate(found) if found else np.empty(0, np.uint64)


def shingles(text: str | None, words: int = SHINGLE_WORDS) -> np.ndarray:
    """The different runs of ``words`` words, as sorted hashes; a shorter text is one run, an empty one has none."""
    hashes = word_hashes((text or "").encode("utf-8", "replace"))
    if not len(hashes):
        return hashes
    words = min(words, len(hashes))
    total = np.zeros(len(hashes) - words + 1, np.uint64)
    for k in range(words):
        total = total * np.uint64(_BASE) + hashes[k:k + len(total)]
    return np.unique(_mixed(total + np.uint64(words)))


def minhashes(grams: np.ndarray) -> np.ndarray:
    least = np.full(HASHES, np.iinfo(np.uint64).max, np.uint64)
    for at in range(0, len(grams), 2048):
        np.minimum(least, (_TIMES[:, None] * grams[None, at:at + 2048] + _PLUS[:, None]).min(axis=1), out=least)
    return _mixed(least)


def bands_for(threshold: float) -> tuple[int, int]:
    """How many bands, and hashes in each: the longest bands with which no more than MISSED pairs at the threshold are lost."""
    for rows in range(HASHES, 0, -1):
        agree = min(threshold, 1 - 1e-9) ** rows
        bands = ceil(log(MISSED) / log1p(-agree))
        if bands * rows <= HASHES:
            return bands, rows
    raise ValueError(f"{HASHES} hashes are too few to find pairs with a similarity of {threshold}")


def least_agreement(threshold: float, tolerance: float = TOLERANCE) -> np.ndarray:
    """For each number of hashes compared: how many must agree for the pair to stay.

    With every similarity equally likely beforehand, m of n hashes that agree make its density s^m (1-s)^(n-m).
    """
    s = (np.arange(4000) + 0.5) / 4000
    needed = np.zeros(HASHES + 1, int)
    for n in range(1, HASHES + 1):
        m = np.arange(n + 1)[:, None]
        logs = m * np.log(s) + (n - m) * np.log1p(-s)
        density = np.exp(logs - logs.max(axis=1, keepdims=True))
        odds = density[:, s >= threshold].sum(axis=1) / density.sum(axis=1)
        needed[n] = int(np.argmax(odds >= tolerance))
    return needed


def _joined_in_buckets(keys: np.ndarray, ids: np.ndarray, signatures: np.ndarray, needed: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links (id, least id) between the classes of each bucket that stay similar; rows of a bucket are neighbours."""
    n = len(keys)
    ends = np.searchsorted(starts := np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1]))), np.arange(n), "right")
    ends = np.append(starts, n)[ends]
    root, left, step = np.arange(n), np.arange(n), 0
    while True:
        step += 1
        left = left[left + step < ends[left]]
        if not len(left):
            break
        a = left[root[left] != root[left + step]]  # pairs that others connect already need no look
        same = np.zeros(len(a), int)
        for at in range(0, HASHES, LOOK):
            same += (signatures[a, at:at + LOOK] == signatures[a + step, at:at + LOOK]).sum(axis=1)
            stay = same >= needed[at + LOOK]
            a, same = a[stay], same[stay]
        for i in a.tolist():
            x, y = i, i + step
            while root[x] != x:
                x = root[x]
            while root[y] != y:
                y = root[y]
            root[max(x, y)] = min(x, y)
        if len(a):
            while (root[root] != root).any():
                root = root[root]
    linked = root != np.arange(n)
    return ids[linked], ids[root[linked]]


def _whole_groups(batches: Iterator[pd.DataFrame], key: str, rows: int = 20_000) -> Iterator[pd.DataFrame]:
    """Sorted rows in frames that never part the rows of one key, and hold about ``rows`` unless one key has more."""
    held, size = [], 0
    for batch in batches:
        held.append(batch)
        size += len(batch)
        if size >= rows:
            all_rows = pd.concat(held, ignore_index=True)
            cut = int(np.argmax((all_rows[key] == all_rows[key].iloc[-1]).to_numpy()))
            if cut:
                yield all_rows.iloc[:cut].reset_index(drop=True)
            held = [all_rows.iloc[cut:]]
            size = len(held[0])
    if held:
        yield pd.concat(held, ignore_index=True)


def _in_blocks(rows: DataFrame, key: str, member: str, sizes: DataFrame) -> DataFrame:
    """Adds _pair, one value for each pair of blocks of a key's rows, and _block, 0 or 1 in such a pair.

    A key of BLOCK rows or fewer is one block. ``sizes`` has the key and its number of rows, n. It grows with the data,
    so it is never broadcast.
    """
    blocks = F.ceil(F.col("n") / BLOCK)
    own = F.pmod(F.xxhash64(member), F.col("_blocks"))
    return (rows.join(sizes.hint("merge"), key).withColumn("_blocks", blocks).withColumn("_own", own)
            .withColumn("_with", F.explode(F.sequence(F.lit(0), F.col("_blocks") - 1)))
            .withColumn("_pair", F.xxhash64(key, F.least("_own", "_with"), F.greatest("_own", "_with")))
            .withColumn("_block", F.when(F.col("_own") > F.col("_with"), 1).otherwise(0)).withColumn("_alone", F.col("_own") == F.col("_with"))
            .drop("_blocks", "_own", "_with", "n"))


def signatures(documents: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """doc_id, grams (a digest of the n-gram set, null if empty), signature (a byte per MinHash) and bands (bucket keys)."""
    n_bands, band_rows = bands_for(threshold)

    def sign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                grams = shingles(text)
                if not len(grams):
                    rows.append((doc_id, None, None, None))
                    continue
                least = minhashes(grams)
                bands = least[:n_bands * band_rows].reshape(n_bands, band_rows)
                keys = np.arange(n_bands, dtype=np.uint64)
                for column in bands.T:
                    keys = _mixed(keys * np.uint64(_BASE) + column)
                rows.append((doc_id, blake2b(grams.tobytes(), digest_size=16).digest(), least.astype(np.uint8).tobytes(), keys.view(np.int64)))
            yield pd.DataFrame(rows, columns=["doc_id", "grams", "signature", "bands"])

    return documents.select("doc_id", "text").mapInPandas(sign, "doc_id long, grams binary, signature binary, bands array<long>")


def _candidate_groups(classes: DataFrame, threshold: float) -> DataFrame:
    """(node, component): classes connected by pairs that may be similar."""
    needed = least_agreement(threshold)

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in _whole_groups(batches, "_pair"):
            found = np.frombuffer(b"".join(rows["signature"]), np.uint8).reshape(-1, HASHES)
            a, b = _joined_in_buckets(rows["_pair"].to_numpy(), rows["first_id"].to_numpy(), found, needed)
            yield pd.DataFrame({"a": a, "b": b})

    members = classes.select("first_id", F.explode("bands").alias("band"))
    sizes = members.groupBy("band").agg(F.count("*").alias("n")).where("n > 1")
    blocks = (_in_blocks(members, "band", "first_id", sizes).select("_pair", "first_id")
              .join(classes.select("first_id", "signature").hint("merge"), "first_id"))
    return connected_components(blocks.repartition("_pair").sortWithinPartitions("_pair").mapInPandas(compare, "a long, b long"))


def _verify(sets: list[np.ndarray], block: np.ndarray, alone: bool, threshold: float) -> np.ndarray:
    """Which pairs reach the threshold, exactly; in a pair of different blocks only pairs across them count."""
    sizes = np.array([len(s) for s in sets])
    owner = np.repeat(np.arange(len(sets)), sizes)
    _, gram, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = np.flatnonzero(times > 1)
    place = np.full(len(times), -1)
    place[shared] = np.arange(len(shared))
    column, owner = place[gram][place[gram] >= 0], owner[place[gram] >= 0]
    order = np.argsort(column, kind="stable")
    column, owner = column[order], owner[order]
    common = np.zeros((len(sets), len(sets)), np.float32)
    for at in range(0, len(shared), 4096):
        lo, hi = np.searchsorted(column, (at, at + 4096))
        has = np.zeros((len(sets), min(4096, len(shared) - at)), np.float32)
        has[owner[lo:hi], column[lo:hi] - at] = 1
        common += has @ has.T
    similar = common >= threshold * (sizes[:, None] + sizes[None, :] - common) - 1e-3
    np.fill_diagonal(similar, False)
    return similar if alone else similar & (block[:, None] != block[None, :])


def _verified(documents: DataFrame, grouped: DataFrame, threshold: float) -> DataFrame:
    """doc_id, least (a linked class's id, or its own) and links, from all pairs in each candidate group."""
    def verify(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in _whole_groups(batches, "_pair", 2000):
            for _, rows in frame.groupby("_pair", sort=False):
                sets = [shingles(t) for t in rows["text"]]
                right = [blake2b(s.tobytes(), digest_size=16).digest() == g for s, g in zip(sets, rows["grams"])]
                rows, sets = rows[right].reset_index(drop=True), [s for s, r in zip(sets, right) if r]
                first = ~rows.duplicated("doc_id")
                rows, sets = rows[first], [s for s, f in zip(sets, first) if f]
                if len(sets) < 2:
                    continue
                similar = _verify(sets, rows["_block"].to_numpy(), bool(rows["_alone"].iloc[0]), threshold)
                ids, copies = rows["doc_id"].to_numpy(), rows["copies"].to_numpy()
                least = ids.copy()
                while True:  # the least id that any chain of links reaches
                    near = np.minimum(least, np.where(similar, least[None, :], np.iinfo(np.int64).max).min(axis=1))
                    if (near == least).all():
                        break
                    least = near
                yield pd.DataFrame({"doc_id": ids, "least": least, "links": similar @ copies})

    sizes = grouped.groupBy("component").agg(F.count("*").alias("n"))
    members = _in_blocks(grouped, "component", "first_id", sizes)
    texts = documents.select("doc_id", "text").join(members.hint("merge"), F.col("doc_id") == F.col("first_id"))
    return (texts.select("_pair", "_block", "_alone", "doc_id", "copies", "grams", "text").repartition("_pair")
            .sortWithinPartitions("_pair").mapInPandas(verify, "doc_id long, least long, links long"))


def similar_documents(documents: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """One row per document: doc_id, class_id, n_links.

    Documents with a similarity of at least ``threshold`` are linked, and chains of links make a class, named by its
    least doc_id. n_links counts the other documents that one is linked to, equal ones included. Null and empty
    texts are alone in their class. Case and punctuation count. Only doc_id and text are looked at.
    """
    signed = written(signatures(documents, threshold), "signatures")
    classes = written(signed.where("grams is not null").groupBy("grams").agg(
        F.min("doc_id").alias("first_id"), F.count("*").alias("copies"), F.first("signature").alias("signature"),
        F.first("bands").alias("bands")), "text-classes")
    groups = _candidate_groups(classes, threshold)
    grouped = classes.select("first_id", "copies", "grams").join(groups, F.col("first_id") == F.col("node")).drop("node")
    found = written(_verified(documents, written(grouped, "candidate-groups"), threshold), "verified-links")
    components = connected_components(found.select(F.col("doc_id").alias("a"), F.col("least").alias("b")))
    links = found.groupBy(F.col("doc_id").alias("_id")).agg(F.sum("links").alias("links"))
    classes = (classes.select("grams", "first_id", "copies").join(components, F.col("first_id") == F.col("node"), "left")
               .join(links, F.col("first_id") == F.col("_id"), "left"))
    return signed.select("doc_id", "grams").join(classes, "grams", "left").select(
        "doc_id", F.coalesce("component", "first_id", "doc_id").alias("class_id"),
        (F.coalesce("links", F.lit(0)) + F.coalesce(F.col("copies") - 1, F.lit(0))).cast("long").alias("n_links"))
