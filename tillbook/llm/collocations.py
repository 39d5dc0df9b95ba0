"""Phrase mining: sequences of two to five words that occur together far more often than their parts would by chance.

1. Pairs of neighbouring words are counted. A phrase can only be frequent if all its pairs are, so the frequent pairs go
   into a Bloom filter of fixed size. What it lets through by mistake is counted and then left out.
2. Each task builds an automaton of the phrases in its texts that pass, block by block, and cuts it into ranges of first
   words. Ranges come from the frequent pairs, so a very common first word fills many.
3. The automata of a range are united and their counts summed. The counts of a phrase's parts are looked up in the range
   that holds them.

Everything is counted for each language on its own: a word's number depends on the language.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.llm import count_automata as automata
from tillbook.llm.count_automata import CountAutomaton
from tillbook.llm.hashed_words import byte_set, mixed, text_blocks, word_hashes, word_places
from tillbook.operators.topn import top_n_per_group
from tillbook.sinks.intermediate import written

LONGEST = 5
#: Characters that end a piece of text, over which no phrase runs; words in a piece stand between spaces and tabs.
PIECE_ENDS = byte_set(".,;:!?\n\v\f\r")
_GAPS = byte_set(" \t") | PIECE_ENDS
UNKNOWN_LANGUAGE = "und"
#: Bits of the filter (16 MB), and bits in one of its slices.
FILTER_BITS, SLICE_BITS = 1 << 27, 1 << 16
#: Frequent pairs that the bounds of the ranges are taken from.
SAMPLED_PAIRS = 20_000
_HALF = np.uint64(32)
_FOUND = "kind string, at long, n long, lang string, word string, data binary"


class Words:
    """The words of a block of texts: their numbers, the piece each is in, and where they stand."""

    def __init__(self, data: np.ndarray, edges: np.ndarray, languages: np.ndarray):
        self.data = data
        self.begins, self.ends = word_places(data, edges, _GAPS)
        self.texts = np.searchsorted(edges, self.begins, "right") - 1
        self.numbers = np.maximum(mixed(word_hashes(data, self.begins, self.ends) + languages[self.texts]), np.uint64(1))
        pieces = np.cumsum(PIECE_ENDS[data], dtype=np.int32)[self.begins] + self.texts
        #: Whether the word is followed by another one in its piece.
        self.followed = np.append(pieces[1:] == pieces[:-1], False)[:len(pieces)]

    def pairs(self) -> np.ndarray:
        """The upper halves of a word's and the next word's numbers; 0 behind a piece's last word."""
        following = np.append(self.numbers[1:], np.uint64(0))[:len(self.numbers)]
        return np.where(self.followed, self.numbers >> _HALF << _HALF | following >> _HALF, np.uint64(0))


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[list[str], Words]]:
    for batch in batches:
        names = batch.column("lang").to_pylist()
        numbers = {n: int.from_bytes(blake2b(n.encode(), digest_size=8).digest(), "little") for n in set(names)}
        languages = np.array([numbers[n] for n in names], np.uint64)
        for at, data, edges in text_blocks(batch.column("text")):
            yield names[at:at + len(edges) - 1], Words(data, edges, languages[at:at + len(edges) - 1])


def frequent_pairs(texts: DataFrame, least: int) -> DataFrame:
    """Pairs (see ``Words.pairs``) that occur ``least`` times or more."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, words in _blocks(batches):
            pairs, n = np.unique(words.pairs(), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(pairs.view(np.int64)), pa.array(n)], ["pair", "n"])

    return (texts.mapInArrow(count, "pair long, n long").where("pair != 0").groupBy("pair").agg(F.sum("n").alias("n"))
            .where(F.col("n") >= least).select("pair"))


def _bits(keys: np.ndarray) -> np.ndarray:
    spread = mixed(keys)
    return np.stack((spread % np.uint64(FILTER_BITS), (spread >> np.uint64(36)) % np.uint64(FILTER_BITS))).astype(np.int64)


def _halves(pairs: np.ndarray) -> np.ndarray:
    """Keys of the two words of each pair, apart from the keys of pairs."""
    return np.concatenate((pairs >> _HALF, pairs & np.uint64(0xFFFFFFFF)))


def pair_filter(pairs: DataFrame) -> np.ndarray:
    """A Bloom filter of the pairs and their words. It is put together in slices; ``FILTER_BITS`` bound what reaches the driver."""
    def slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = np.asarray(batch.column("pair")).view(np.uint64)
            bits = np.unique(_bits(np.concatenate((keys, _halves(keys)))))
            yield pa.RecordBatch.from_arrays([pa.array(bits // SLICE_BITS), pa.array(bits % SLICE_BITS)], ["slice", "bit"])

    def packed(key: tuple, found: pd.DataFrame) -> pd.DataFrame:
        bits = np.zeros(SLICE_BITS, np.uint8)
        bits[found["bit"]] = 1
        return pd.DataFrame({"slice": [key[0]], "bits": [np.packbits(bits, bitorder="little").tobytes()]})

    found = pairs.mapInArrow(slices, "slice long, bit long").distinct().groupBy("slice").applyInPandas(packed, "slice long, bits binary").collect()
    out = np.zeros(FILTER_BITS // 8, np.uint8)
    for number, bits in found:
        out[number * SLICE_BITS // 8:(number + 1) * SLICE_BITS // 8] = np.frombuffer(bits, np.uint8)
    return out


def _passes(bloom: np.ndarray, keys: np.ndarray) -> np.ndarray:
    one, two = _bits(keys)
    return ((bloom[one >> 3] >> (one & 7)) & (bloom[two >> 3] >> (two & 7)) & 1).astype(bool)


def _ranges(bounds: np.ndarray, first: np.ndarray, second: np.ndarray | int) -> np.ndarray:
    """The range of phrases by their first two words' numbers; the second is 0 for a single word."""
    return np.searchsorted(bounds, first >> _HALF << _HALF | np.uint64(second) >> _HALF, "right")


def _cut(levels: automata.Levels, bounds: np.ndarray) -> Iterator[tuple[int, bytes]]:
    """An automaton for each range that has phrases."""
    (_, words, counts), *longer = levels
    single = _ranges(bounds, words, 0)
    double = _ranges(bounds, words[longer[0][0]], longer[0][1]) if longer else np.empty(0, np.int64)
    for k in np.union1d(single, double).tolist():
        (own, own_end), (a, b) = (np.searchsorted(of, (k, k + 1)) for of in (single, double))
        first, last = (own, own_end) if a == b else (longer[0][0][a], longer[0][0][b - 1] + 1)
        first, last = (first, last) if own == own_end else (min(first, own), max(last, own_end))
        here = np.arange(first, last)
        part = [(np.zeros(last - first, np.int64), words[first:last], np.where((here >= own) & (here < own_end), counts[first:last], 0))]
        above = first
        for depth, (parents, following, n) in enumerate(longer, 1):
            if a == b:
                break
            part.append((parents[a:b] - above, following[a:b], n[a:b]))
            above = a
            if depth < len(longer):
                a, b = np.searchsorted(levels[depth + 1][0], (a, b))
        yield k, automata.minimal(part).to_bytes()


def _shard_phrases(texts: DataFrame, bloom: np.ndarray, bounds: np.ndarray) -> DataFrame:
    """Each task's automata by range, the words in them, and how many words each language has."""
    sent = texts.sparkSession.sparkContext.broadcast(bloom)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pd.DataFrame]:
        waiting, spelled, totals = [], {}, {}
        for names, words in _blocks(batches):
            for name, n in zip(names, np.bincount(words.texts, minlength=len(names)).tolist()):
                totals[name] = totals.get(name, 0) + n
            single = _passes(sent.value, words.numbers >> _HALF)
            follows = words.followed & single & np.append(single[1:], False)[:len(single)]
            follows[follows] = _passes(sent.value, words.pairs()[follows])
            lengths = single.astype(np.int64)
            for k in range(2, LONGEST + 1):
                longer = (lengths == k - 1) & np.append(follows[k - 2:], np.zeros(k - 2, bool))[:len(follows)]
                lengths[longer] = k
            waiting.append(automata.minimal(automata.counted(words.numbers, lengths)))
            found, where = np.unique(words.numbers[single], return_index=True)
            where = np.flatnonzero(single)[where]
            for number, b, e, text in zip(found.tolist(), words.begins[where].tolist(), words.ends[where].tolist(), words.texts[where].tolist()):
                if number not in spelled:
                    spelled[number] = (names[text], words.data[b:e].tobytes().lower().decode("utf-8", "replace"))
            if len(waiting) == 8:
                waiting = [automata.minimal(automata.united(waiting))]
        levels = automata.united(waiting) if waiting else []
        for k, data in _cut(levels, bounds) if levels else ():
            yield pd.DataFrame({"kind": ["phrases"], "at": k, "n": 0, "lang": None, "word": None, "data": [data]})
        if spelled:
            lang, word = zip(*spelled.values())
            yield pd.DataFrame({"kind": "word", "at": np.array(list(spelled), np.uint64).view(np.int64), "n": 0, "lang": lang, "word": word, "data": None})
        if totals:
            yield pd.DataFrame({"kind": "total", "at": 0, "n": list(totals.values()), "lang": list(totals), "word": None, "data": None})

    def frames(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("kind", pa.string()), ("at", pa.int64()), ("n", pa.int64()), ("lang", pa.string()), ("word", pa.string()), ("data", pa.binary())])
        for frame in run(batches):
            yield from pa.Table.from_pandas(frame, schema, preserve_index=False).to_batches(max_chunksize=50_000)

    return texts.mapInArrow(frames, _FOUND)


def _united(shards: DataFrame, least: int) -> DataFrame:
    """One automaton a range (at, data), with the phrases that occur ``least`` times."""
    def unite(key: tuple, found: pd.DataFrame) -> pd.DataFrame:
        levels = automata.united([CountAutomaton.from_bytes(d) for d in found["data"]])
        return pd.DataFrame({"at": [key[0]], "data": [automata.minimal(automata.frequent(levels, least)).to_bytes()]})

    return shards.where("kind = 'phrases'").select("at", "data").groupBy("at").applyInPandas(unite, "at long, data binary")


def _listed(ranges: DataFrame, least: int) -> DataFrame:
    """The phrases of two words and more: phrase (the words' numbers), n."""
    def walk(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for data in batch["data"]:
                for words, counts in automata.phrases(automata.united([CountAutomaton.from_bytes(data)]))[1:]:
                    often = counts >= least
                    yield pd.DataFrame({"phrase": list(words[often].view(np.int64)), "n": counts[often]})

    return ranges.select("data").mapInPandas(walk, "phrase array<long>, n long")


def _looked_up(asked: DataFrame, ranges: DataFrame, bounds: np.ndarray) -> DataFrame:
    """Each asked phrase with its count, found in the automaton of its range."""
    @F.pandas_udf("long")
    def place(first: pd.Series, second: pd.Series) -> pd.Series:
        return pd.Series(_ranges(bounds, *(s.to_numpy(np.int64).view(np.uint64) for s in (first, second))))

    def find(found: pd.DataFrame, machine: pd.DataFrame) -> pd.DataFrame:
        rows = np.zeros((len(found), LONGEST), np.int64)
        for i, phrase in enumerate(found["part"]):
            rows[i, :len(phrase)] = phrase
        n = automata.composed(rows.view(np.uint64), CountAutomaton.from_bytes(machine["data"].iloc[0])) if len(found) and len(machine) else 0
        return pd.DataFrame({"part": found["part"], "n": n})

    second = F.coalesce(F.get("part", 1), F.lit(0).cast("long"))
    asked = asked.withColumn("at", place(F.get("part", 0), second))
    return asked.groupBy("at").cogroup(ranges.groupBy("at")).applyInPandas(find, "part array<long>, n long")


def collocations(documents: DataFrame, least: int = 100, best: int = 2000) -> DataFrame:
    """The ``best`` phrases of each language: lang, rank, phrase, a, l, r, n, score.

    ``documents`` has text (null: empty) and lang (null: ``und``). A phrase has two to five words of one piece of text, A
    to Z lower-cased, and occurs a >= ``least`` times. Of n words, its first part occurs l times and the rest r times where
    it is cut; score is floor(1000 a n / (l r)) at the cut with the lowest one, the first of equals. Phrases that never
    occur outside one longer phrase are left out. Equal scores stand by a, then by phrase. All counts are exact; words are
    told apart by 64-bit hashes. Without phrases the result is empty.
    """
    spark = documents.sparkSession
    texts = documents.select("text", F.coalesce("lang", F.lit(UNKNOWN_LANGUAGE)).alias("lang"))
    pairs = written(frequent_pairs(texts, least), "frequent-pairs")
    sample = np.sort([r[0] for r in pairs.orderBy(F.xxhash64("pair"), "pair").limit(SAMPLED_PAIRS).collect()]).astype(np.int64).view(np.uint64)
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    bounds = np.unique(np.sort(sample)[np.linspace(0, len(sample), tasks, endpoint=False).astype(int)[1:]]) if len(sample) else sample
    shards = written(_shard_phrases(texts, pair_filter(pairs), bounds), "phrase-shards")
    ranges = written(_united(shards, least), "phrase-ranges")
    phrases = written(_listed(ranges, least), "phrases")

    longer = phrases.where(F.size("phrase") > 2).select("n", F.explode(F.flatten(F.transform(F.sequence(F.lit(2), F.size("phrase") - 1), lambda k: F.transform(
        F.sequence(F.lit(1), F.size("phrase") - k + 1), lambda i: F.slice("phrase", i, k))))).alias("phrase"))
    free = phrases.join(longer.groupBy("phrase").agg(F.max("n").alias("_within")), "phrase", "left").where("_within is null or _within < n").drop("_within")
    cuts = free.select("phrase", F.col("n").alias("a"), F.explode(F.sequence(F.lit(1), F.size("phrase") - 1)).alias("k")).select(
        "phrase", "a", "k", F.slice("phrase", 1, F.col("k")).alias("left"), F.slice("phrase", F.col("k") + 1, F.size("phrase")).alias("right"))
    cuts = written(cuts, "phrase-cuts")
    counts = written(_looked_up(cuts.select(F.explode(F.array("left", "right")).alias("part")).distinct(), ranges, bounds), "part-counts")

    words = shards.where("kind = 'word'").groupBy(F.col("at").alias("_number")).agg(F.min("lang").alias("lang"), F.min("word").alias("word"))
    totals = shards.where("kind = 'total'").groupBy("lang").agg(F.sum("n").alias("n"))
    spelled = (free.select("phrase", F.posexplode("phrase").alias("_at", "_number")).join(words, "_number").groupBy("phrase")
               .agg(F.first("lang").alias("lang"), F.sort_array(F.collect_list(F.struct("_at", "word"))).alias("_words"))
               .select("phrase", "lang", F.concat_ws(" ", "_words.word").alias("text")))
    wide = lambda c: F.col(c).cast("decimal(38,0)")
    scored = (cuts.join(counts.select(F.col("part").alias("left"), F.col("n").alias("l")), "left")
              .join(counts.select(F.col("part").alias("right"), F.col("n").alias("r")), "right").join(spelled, "phrase").join(F.broadcast(totals), "lang")
              .withColumn("_up", 1000 * wide("a") * wide("n")).withColumn("_down", wide("l") * wide("r")).withColumn("score", F.expr("_up div _down")))
    lowest = F.min(F.struct("score", "k", "l", "r")).alias("_cut")
    scored = scored.groupBy("phrase", "lang", "text", "a", "n").agg(lowest).select(
        "lang", F.col("text").alias("phrase"), "a", "_cut.l", "_cut.r", "n", "_cut.score")
    top = top_n_per_group(scored, ["lang"], [F.desc("score"), F.desc("a"), "phrase"], best, spread_col="phrase")
    return top.select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")
