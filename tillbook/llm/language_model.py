"""Language-model scores: the log10 probability of whole texts under a trigram model learned from the same table.

The most frequent words have a code; each other word is first predicted as "a rare word" and then as itself by its count.
Trigram events are dealt into shards by their last two context words. A shard holds all that its contexts need, so it is
one task's work: it counts the training events, writes the smoothed model as an Elias-Fano trie, maps the file, and
looks up the shard's events of all texts. Counts cover all training texts, and no task or machine needs the whole model.

The trie of a shard runs from the middle word to the first and the last one. A trigram's last word is kept as its place
among the words that are known to follow the middle word, which are few, so the numbers stay small.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from math import ceil

import numpy as np
import pandas as pd
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.llm.elias_fano import Monotone, mapped_arrays, write_arrays
from tillbook.llm.hashed_words import WHITE_SPACE, mixed, summed, text_blocks, word_hashes, word_places
from tillbook.session import run_dir
from tillbook.sinks.intermediate import written

#: Words with a code of their own, and the codes of a rare word and of the place before a text.
CODED_WORDS, RARE, BEFORE = 65_534, 65_534, 65_535
#: The end of a text counts as a word; this stands for its hash.
END = np.uint64(0)
#: What each seen continuation gives up for unseen ones.
DISCOUNT = 0.75
#: A stored probability is -log10 p in steps of one part in this many.
STEPS = 4096
#: Events in a shard, about, and the most training events of one middle word that share a context.
SHARD_EVENTS, CONTEXT_EVENTS = 1_000_000, 500_000
_SCORES = "doc_id long, n_tokens long, n_known long, base_score double, score double"
_PACKED = "kind int, shard int, first_row long, n int, data binary"
#: Trigrams looked up in one go, which bounds the memory it takes.
LOOK_UPS = 1 << 17
_DOCUMENTS, _TRIGRAMS, _RARE_WORDS = range(3)
#: Stands for a null doc_id on its way.
NO_ID = -1 << 63


@dataclass
class Words:
    """What all tasks know of the training words: hashes of the coded ones in order, their codes, and counts by code."""

    hashes: np.ndarray
    codes: np.ndarray
    counts: np.ndarray
    tokens: int
    different: int

    def __post_init__(self):
        self.every = every = np.log10(self.tokens + 0.5 * (self.different + 1))
        rare_tokens, rare_words = self.tokens - int(self.counts.sum()), self.different - len(self.counts)
        self.rare_mass = rare_tokens + 0.5 * (rare_words + 1)
        #: log10 of each code's share of all tokens; RARE stands for all rare and unseen words.
        self.share = np.full(BEFORE, 0.0)
        self.share[:len(self.counts)] = np.log10(self.counts + 0.5) - every
        self.share[RARE] = np.log10(self.rare_mass) - every
        self.contexts = np.ones(BEFORE + 1, np.int64)
        self.contexts[:len(self.counts)] += self.counts // CONTEXT_EVENTS
        self.contexts[RARE] += rare_tokens // CONTEXT_EVENTS
        self.contexts[BEFORE] += self.tokens // CONTEXT_EVENTS

    def coded(self, hashes: np.ndarray) -> np.ndarray:
        if not len(self.hashes):
            return np.full(len(hashes), RARE, np.uint16)
        at = np.minimum(np.searchsorted(self.hashes, hashes), len(self.hashes) - 1)
        return np.where(self.hashes[at] == hashes, self.codes[at], RARE).astype(np.uint16)


def _hashes(data: np.ndarray, edges: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The hash of each word, and the number of the text that it is in."""
    begins, ends = word_places(data, edges, WHITE_SPACE)
    return np.maximum(word_hashes(data, begins, ends), np.uint64(1)), np.searchsorted(edges, begins, "right") - 1


def count_words(documents: DataFrame) -> DataFrame:
    """How often each word (by its hash) is in all texts, the ends of the texts counted too: word, n."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, waiting, size = (np.empty(0, np.uint64), np.empty(0, np.int64)), [], 0

        def merged():
            return summed(np.concatenate([known[0], *(w[0] for w in waiting)]), np.concatenate([known[1], *(w[1] for w in waiting)]))

        for batch in batches:
            for _, data, edges in text_blocks(batch.column("text")):
                words, n = np.unique(_hashes(data, edges)[0], return_counts=True)
                waiting.append((np.append(words, END), np.append(n, len(edges) - 1)))
                size += len(words)
                if size > max(1 << 20, len(known[0])):
                    known, waiting, size = merged(), [], 0
        words, n = merged()
        for at in range(0, len(words), 100_000):
            yield pa.RecordBatch.from_arrays([pa.array(words[at:at + 100_000].view(np.int64)), pa.array(n[at:at + 100_000])], ["word", "n"])

    return documents.select("text").mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))


def learn_words(documents: DataFrame) -> Words:
    """Counts of all words of ``documents``; what reaches the Spark driver is bounded by ``CODED_WORDS``."""
    counts = written(count_words(documents).where("n > 0"), "word-counts")
    tokens, different = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    top = counts.orderBy(F.col("word") != int(END), F.desc("n"), "word").limit(CODED_WORDS).toPandas()
    hashes = top["word"].to_numpy(np.int64).view(np.uint64)
    order = np.argsort(hashes)
    return Words(hashes[order], order, top["n"].to_numpy(np.int64), tokens, different)


def _packed(*columns: np.ndarray) -> bytes:
    return zstandard.compress(b"".join(np.ascontiguousarray(c.view(np.uint8).reshape(len(c), -1).T).tobytes() for c in columns), 1)


def _unpacked(data: bytes, n: int, kinds: str) -> list[np.ndarray]:
    """Columns written by ``_packed``; each is stored byte by byte, first all lowest bytes."""
    raw, out, at = np.frombuffer(zstandard.decompress(data), np.uint8), [], 0
    for kind in kinds.split():
        width = np.dtype(kind).itemsize
        out.append(np.ascontiguousarray(raw[at:at + n * width].reshape(width, n).T).view(kind).reshape(n))
        at += n * width
    return out


def _context(middle: np.ndarray, before: np.ndarray, words: Words) -> np.ndarray:
    """The middle word's code; a very frequent one has several contexts, told apart by the word before it."""
    return middle.astype(np.int64) << 16 | before.astype(np.int64) % words.contexts[middle]


def _events(documents: DataFrame, words: Words, shards: int) -> DataFrame:
    """Packed rows: which documents there are, their trigram events by shard, their rare words by shard."""
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row = TaskContext.get().partitionId() << 40
        for batch in batches:
            doc_ids = np.asarray(batch.column("doc_id").fill_null(NO_ID)).astype(np.int64)
            known = np.asarray(batch.column("known").fill_null(False).cast(pa.uint8()))
            for at, data, edges in text_blocks(batch.column("text")):
                first, texts, out = row + at, len(edges) - 1, []
                hashes, text = _hashes(data, edges)
                codes = np.full(len(hashes) + 3 * texts, BEFORE, np.uint16)
                codes[np.arange(len(hashes)) + 3 * text + 2] = words.coded(hashes)
                last = np.cumsum(np.bincount(text, minlength=texts) + 3) - 1
                codes[last] = words.coded(np.array([END]))[0]
                of = np.repeat(np.arange(texts), np.diff(last, prepend=-1))[2:]
                real = codes[2:] != BEFORE
                keys = of.astype(np.uint64) << np.uint64(48)
                for k, part in enumerate((codes[:-2], codes[1:-1], codes[2:])):
                    keys |= part.astype(np.uint64) << np.uint64(32 - 16 * k)
                keys, times = np.unique(keys[real], return_counts=True)
                u, v, w = ((keys >> np.uint64(k)).astype(np.uint16) for k in (32, 16, 0))
                columns = [(keys >> np.uint64(48)).astype(np.uint16), u, v, w, times.astype(np.uint32)]
                where = (mixed(_context(v, u, words).astype(np.uint64)) % np.uint64(shards)).astype(np.uint16 if shards < 1 << 16 else np.int64)
                out += _by_shard(_TRIGRAMS, where, columns, known[at:at + texts])
                rare = np.flatnonzero(words.coded(hashes) == RARE)
                order = rare[np.argsort(hashes[rare], kind="stable")]
                where = (hashes[order] % np.uint64(shards)).astype(np.uint16 if shards < 1 << 16 else np.int64)
                out += _by_shard(_RARE_WORDS, where, [text[order].astype(np.uint16), hashes[order]], known[at:at + texts])
                size, coded = np.bincount(of[real], minlength=texts), real & (codes[2:] != RARE)
                n_known = np.bincount(of[coded], minlength=texts)
                base = np.bincount(of[coded], words.share[codes[2:][coded]], texts)
                out.append((_DOCUMENTS, first % shards, texts, _packed(doc_ids[at:at + texts], size, n_known, base)))
                kind, shard, n, data = zip(*out)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(kind, pa.int32()), pa.array(shard, pa.int32()), pa.array([first] * len(out), pa.int64()), pa.array(n, pa.int32()),
                     pa.array(data, pa.binary())], ["kind", "shard", "first_row", "n", "data"])
            row += len(doc_ids)

    return documents.mapInArrow(pack, _PACKED)


def _by_shard(kind: int, where: np.ndarray, columns: list[np.ndarray], known: np.ndarray) -> Iterator[tuple[int, int, int, bytes]]:
    order = np.argsort(where, kind="stable")
    columns, where = [c[order] for c in columns], where[order]
    columns.append(known[columns[0]])
    edges = np.flatnonzero(np.concatenate(([True], where[1:] != where[:-1], [True]))) if len(where) else []
    for a, b in zip(edges[:-1], edges[1:]):
        yield kind, int(where[a]), int(b - a), _packed(*(c[a:b] for c in columns))


def _steps(log10: np.ndarray) -> np.ndarray:
    return np.clip(np.rint(-STEPS * log10), 0, 65_535).astype(np.uint16)


def trie_arrays(keys: np.ndarray, counts: np.ndarray, words: Words) -> dict[str, np.ndarray]:
    """The levels of a trie from trigrams in order: context (32 bits), first word and last word (16 bits each), and counts."""
    context, first, last = keys >> np.uint64(32), keys >> np.uint64(16), (keys & np.uint64(0xFFFF)).astype(np.int64)
    contexts, context_no = np.unique(context, return_inverse=True)
    pairs, pair_counts = summed((context_no << 16 | last).astype(np.int64), counts)
    pair_context = pairs >> 16
    total, kinds = np.bincount(pair_context, pair_counts, len(contexts)), np.bincount(pair_context, minlength=len(contexts))
    left = DISCOUNT * kinds / np.maximum(total, 1)
    pair_odds = (pair_counts - DISCOUNT) / total[pair_context] + left[pair_context] * 10 ** words.share[pairs & 0xFFFF]

    histories, starts, history_no = np.unique(first, return_index=True, return_inverse=True)
    history_context = context_no[starts]
    history_total, history_kinds = np.bincount(history_no, counts, len(histories)), np.bincount(history_no, minlength=len(histories))
    history_left = DISCOUNT * history_kinds / np.maximum(history_total, 1)
    pair_no = np.searchsorted(pairs, context_no << 16 | last)
    odds = (counts - DISCOUNT) / history_total[history_no] + history_left[history_no] * pair_odds[pair_no]
    place = pair_no - np.searchsorted(pair_context, np.arange(len(contexts)))[context_no]
    ends = np.append(starts[1:], len(keys))[:len(starts)]
    base = np.concatenate(([0], np.cumsum(place[ends - 1] + 1)))[:-1]
    levels = {"pairs": pairs, "histories": history_context << 16 | (histories & np.uint64(0xFFFF)).astype(np.int64),
              "followers": np.searchsorted(pair_context, np.arange(len(contexts) + 1)),
              "starts": np.append(starts, len(keys)), "trigrams": base[history_no] + place}
    arrays = {f"{name}.{part}": a for name, values in levels.items() for part, a in Monotone.of(values).parts.items()}
    return arrays | {"contexts": contexts.astype(np.uint32), "pair_odds": _steps(np.log10(pair_odds)), "odds": _steps(np.log10(odds)),
                     "left": _steps(np.log10(left)), "history_left": _steps(np.log10(history_left))}


class Trie:
    """Looks up probabilities in mapped arrays."""

    def __init__(self, arrays: dict[str, np.ndarray], words: Words):
        self._arrays, self._words = arrays, words
        self._levels = {name: Monotone({part: arrays[f"{name}.{part}"] for part in ("low", "high", "ones", "size")})
                        for name in ("pairs", "histories", "followers", "starts", "trigrams")}

    def _steps(self, name: str, i: np.ndarray) -> np.ndarray:
        return self._arrays[name][i].astype(np.int64)

    def steps(self, keys: np.ndarray) -> np.ndarray:
        """-log10 of the odds of trigrams (as in ``trie_arrays``), in ``STEPS``: the longest part that is known decides."""
        last = (keys & np.uint64(0xFFFF)).astype(np.int64)
        out, contexts, level = np.rint(-STEPS * self._words.share[last]).astype(np.int64), self._arrays["contexts"], self._levels
        if not len(contexts) or not len(keys):
            return out
        context = keys >> np.uint64(32)
        number = np.minimum(np.searchsorted(contexts, context), len(contexts) - 1)
        seen = np.flatnonzero(contexts[number] == context)
        number = number[seen].astype(np.int64)
        pair = level["pairs"].find(number << 16 | last[seen])
        known = pair >= 0
        found = np.where(known, self._steps("pair_odds", np.maximum(pair, 0)), self._steps("left", number) + out[seen])

        asked, asked_no = np.unique((keys[seen] >> np.uint64(16) & np.uint64(0xFFFF)).astype(np.int64) | number << 16, return_inverse=True)
        history = level["histories"].find(asked)
        there = np.maximum(history, 0)
        begin, end = level["starts"][there], level["starts"][there + 1]
        base = np.where(begin > 0, level["trigrams"][np.maximum(begin - 1, 0)] + 1, 0)
        followed = np.flatnonzero(history[asked_no] >= 0)
        found[followed] += self._steps("history_left", history[asked_no[followed]])
        both = followed[known[followed]]
        of = asked_no[both]
        place = pair[both] - level["followers"][number[both]]
        trigram = level["trigrams"].find(base[of] + place)
        hit = (trigram >= 0) & (trigram < end[of])
        found[both[hit]] = self._steps("odds", trigram[hit])
        out[seen] = found
        return out


def _per_text(text: np.ndarray, amounts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sums of neighbouring amounts that belong to the same text."""
    first = np.flatnonzero(np.concatenate(([True], text[1:] != text[:-1])))
    return text[first], np.add.reduceat(amounts, first)


def _replies(parts: pd.DataFrame, of: np.ndarray, values: np.ndarray, times: np.ndarray | None = None) -> Iterator[tuple[int, bytes]]:
    """For each packed part, its texts and what was found for them: summed if ``times`` are given, else event by event."""
    at = 0
    for n, data in zip(parts["n"], parts["data"]):
        text = _unpacked(data, n, "u2")[0]
        found = values[of[at:at + n]]
        if times is not None:
            text, found = _per_text(text, found * times[at:at + n])
        yield len(text), _packed(text, found)
        at += n


def _trigram_replies(shard: int, parts: pd.DataFrame, words: Words, folder: str) -> Iterator[tuple[int, bytes]]:
    keys, times, known = [], [], []
    for n, data in zip(parts["n"], parts["data"]):
        _, u, v, w, t, k = _unpacked(data, n, "u2 u2 u2 u2 u4 u1")
        keys.append(_context(v, u, words).astype(np.uint64) << np.uint64(32) | u.astype(np.uint64) << np.uint64(16) | w)
        times.append(t)
        known.append(k)
    times = np.concatenate(times)
    keys, of = np.unique(np.concatenate(keys), return_inverse=True)
    counts = np.bincount(of, times * np.concatenate(known), len(keys)).astype(np.int64)
    write_arrays(path := f"{folder}/shard-{shard:06d}.trie", trie_arrays(keys[counts > 0], counts[counts > 0], words))
    trie, steps = Trie(mapped_arrays(path), words), np.empty(len(keys), np.int64)
    for at in range(0, len(keys), LOOK_UPS):
        steps[at:at + LOOK_UPS] = trie.steps(keys[at:at + LOOK_UPS])
    return _replies(parts, of, steps, times)


def _rare_word_replies(parts: pd.DataFrame) -> Iterator[tuple[int, bytes]]:
    hashes, known = map(np.concatenate, zip(*(_unpacked(d, n, "u2 u8 u1")[1:] for n, d in zip(parts["n"], parts["data"]))))
    found, of = np.unique(hashes, return_inverse=True)
    return _replies(parts, of, np.bincount(of, known, len(found)).astype(np.int64))


def _text_scores(replies: pd.DataFrame, words: Words) -> pd.DataFrame:
    """Puts together what the shards found for the texts of one block."""
    own = replies[replies["kind"] == _DOCUMENTS].iloc[0]
    doc_ids, n_tokens, n_known, base = _unpacked(own["data"], own["n"], "i8 i8 i8 f8")
    steps, rare, n_rare = (np.zeros(len(doc_ids)) for _ in range(3))
    for kind, n, data in zip(replies["kind"], replies["n"], replies["data"]):
        if kind == _TRIGRAMS:
            text, found = _unpacked(data, n, "u2 i8")
            steps[text] += found
        elif kind == _RARE_WORDS:
            text, found = _unpacked(data, n, "u2 i8")
            rare += np.bincount(text, np.log10(found + 0.5), len(doc_ids))
            n_rare += np.bincount(text, minlength=len(doc_ids))
            n_known = n_known + np.bincount(text[found > 0], minlength=len(doc_ids))
    return pd.DataFrame({"doc_id": doc_ids, "n_tokens": n_tokens, "n_known": n_known, "base_score": base + rare - n_rare * words.every,
                         "score": -steps / STEPS + rare - n_rare * np.log10(words.rare_mass)})


def score_documents(documents: DataFrame, learn_from: Column) -> DataFrame:
    """One row per row of ``documents`` (doc_id, text), scored by a model of those for which ``learn_from`` is true.

    Columns: doc_id, n_tokens (words and the end), n_known (those seen in training), base_score (log10 probability by
    word counts alone), score (by the model) and train_tokens (all that it learned from). A null text is empty: only its end is scored. A null ``learn_from`` is
    false; without training texts every word is equally unknown. Words are told apart by 64-bit hashes.
    """
    spark = documents.sparkSession
    documents = documents.select("doc_id", "text", F.coalesce(learn_from, F.lit(False)).alias("known"))
    words = learn_words(documents.where("known"))
    sent, folder = spark.sparkContext.broadcast(words), run_dir(spark, "language-model")
    shards = max(1, ceil(words.tokens / SHARD_EVENTS))

    def score(key: tuple, parts: pd.DataFrame) -> pd.DataFrame:
        kind, shard = key
        if kind == _DOCUMENTS:
            return parts[["first_row", "kind", "n", "data"]]
        found = _trigram_replies(shard, parts, sent.value, folder) if kind == _TRIGRAMS else _rare_word_replies(parts)
        n, data = zip(*found)
        return pd.DataFrame({"first_row": parts["first_row"], "kind": kind, "n": n, "data": data})

    replies = _events(documents, words, shards).groupBy("kind", "shard").applyInPandas(score, "first_row long, kind int, n int, data binary")
    return (replies.groupBy("first_row").applyInPandas(lambda block: _text_scores(block, sent.value), _SCORES)
            .withColumn("doc_id", F.nullif("doc_id", F.lit(NO_ID))).withColumn("train_tokens", F.lit(words.tokens).cast("long")))
