"""A small byte-level convolutional network that scores text quality, trained and run with numpy.

Each filter looks at a few bytes in a row. Its strongest answer is taken in each of many overlapping
chunks, which together cover the whole text; the mean and the largest of the chunks' answers are combined
into one probability.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.llm.shared import sampled_share

WIDTH, FILTERS = 5, 16
#: Positions in half a chunk; each chunk is two neighbouring halves, so chunks overlap by half.
HALF_CHUNK = 256
#: Labelled documents per class used for training, and half chunks, evenly spread, shown of each.
TRAINING_DOCUMENTS, TRAINING_HALVES = 1500, 12
EPOCHS, BATCH, STEP = 14, 50, 0.01
#: Bytes scored in one go.
SLICE = 1 << 16


@dataclass
class QualityNet:
    """``filters``: (WIDTH, 256, FILTERS), the weight of each byte at each place; ``out``: mean and largest answers."""

    filters: np.ndarray
    bias: np.ndarray
    out: np.ndarray
    out_bias: float

    def answers(self, data: np.ndarray) -> np.ndarray:
        """Each filter's answer at each position; the last axis of ``data`` loses WIDTH - 1."""
        n = data.shape[-1] - WIDTH + 1
        total = self.filters[0][data[..., :n]]
        for k in range(1, WIDTH):
            total += self.filters[k][data[..., k:k + n]]
        return total

    def halves(self, data: np.ndarray) -> np.ndarray:
        """The strongest answers in each half chunk of one text of at least one byte."""
        data, found = np.concatenate((data, np.zeros(WIDTH - 1, np.uint8))), []
        for at in range(0, len(data) - WIDTH + 1, SLICE):
            total = self.answers(data[at:at + SLICE + WIDTH - 1])
            found.append(np.maximum.reduceat(total, np.arange(0, len(total), HALF_CHUNK), axis=0))
        return np.maximum(np.concatenate(found) + self.bias, 0)

    def score(self, text: str | None) -> float:
        """The probability of good quality; a null text counts as empty."""
        halves = self.halves(np.frombuffer((text or "\0").encode("utf-8", "replace"), np.uint8))
        chunks = np.maximum(halves[:-1], halves[1:]) if len(halves) > 1 else halves
        z = np.concatenate((chunks.mean(axis=0), chunks.max(axis=0))) @ self.out + self.out_bias
        return float(1 / (1 + np.exp(-np.clip(z, -30, 30))))


def spread_halves(text: str | None) -> bytes:
    """A text as training sees it: whole if short, else TRAINING_HALVES pieces spread evenly over all of it."""
    data, size = (text or "\0").encode("utf-8", "replace"), HALF_CHUNK
    if len(data) <= TRAINING_HALVES * size:
        return data
    starts = np.linspace(0, len(data) - 2 * size, TRAINING_HALVES // 2).astype(int)
    return b"".join(data[s:s + 2 * size] for s in starts)


def fit(texts: list[bytes], labels: np.ndarray, seed: int = 7) -> QualityNet:
    """Trains by gradient descent (Adam) on the log loss; the same input gives the same network.

    Without texts nothing is learned, and the network gives every text a neutral score of 0.5.
    """
    rng = np.random.default_rng(seed)
    net = QualityNet(rng.normal(0, 0.1, (WIDTH, 256, FILTERS)).astype(np.float32), np.zeros(FILTERS, np.float32),
                     rng.normal(0, 0.1, 2 * FILTERS).astype(np.float32), 0.0)
    if not len(texts):
        net.out[:] = 0
        return net
    padded = np.zeros((len(texts), TRAINING_HALVES * HALF_CHUNK), np.uint8)
    for row, text in zip(padded, texts):
        row[:len(text)] = np.frombuffer(text, np.uint8)
    halves = np.maximum(1, -(-np.array([len(t) for t in texts]) // HALF_CHUNK))
    weights = [net.filters, net.bias, net.out, np.zeros(1, np.float32)]
    moments = [(np.zeros_like(w), np.zeros_like(w)) for w in weights]
    step = 0
    for _ in range(EPOCHS):
        order = rng.permutation(len(texts))
        for at in range(0, len(order), BATCH):
            rows = order[at:at + BATCH]
            step += 1
            for w, (m, v), g in zip(weights, moments, _gradients(net, padded[rows], halves[rows], labels[rows])):
                m += 0.1 * (g - m)
                v += 0.001 * (g * g - v)
                w -= STEP * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.999 ** step)) + 1e-7)
            net.out_bias = float(weights[3][0])
    return net


def _gradients(net: QualityNet, data: np.ndarray, halves: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
    """Of the log loss; only the byte windows that gave a chunk's strongest answer matter."""
    docs, width = data.shape
    total = net.answers(np.pad(data, ((0, 0), (0, WIDTH - 1)))).reshape(docs, width // HALF_CHUNK, HALF_CHUNK, FILTERS)
    place = total.argmax(axis=2)
    top = np.take_along_axis(total, place[:, :, None], 2)[:, :, 0] + net.bias
    real = np.arange(width // HALF_CHUNK)[None, :, None] < halves[:, None, None]
    top = np.where(real, np.maximum(top, 0), 0)
    place += (np.arange(width // HALF_CHUNK) * HALF_CHUNK)[None, :, None]
    later = (top[:, 1:] > top[:, :-1]) & real[:, 1:]
    chunk = np.maximum(top[:, :-1], top[:, 1:])
    where = np.where(later, place[:, 1:], place[:, :-1])
    n = np.maximum(halves - 1, 1)
    chunk = chunk * (np.arange(chunk.shape[1])[None, :, None] < n[:, None, None])
    pooled = np.concatenate((chunk.sum(axis=1) / n[:, None], chunk.max(axis=1)), axis=1)
    off = (1 / (1 + np.exp(-np.clip(pooled @ net.out + net.out_bias, -30, 30))) - labels) / docs
    back = np.repeat((off[:, None] * net.out[:FILTERS] / n[:, None])[:, None], chunk.shape[1], axis=1)
    best = chunk.argmax(axis=1)[:, None]
    np.put_along_axis(back, best, np.take_along_axis(back, best, 1) + (off[:, None] * net.out[FILTERS:])[:, None], 1)
    back = back * (chunk > 0)
    to_filters = np.zeros_like(net.filters)
    doc, _, f = np.nonzero(back)
    amount, where = back[back != 0], where[back != 0]
    data = np.pad(data, ((0, 0), (0, WIDTH - 1)))
    for k in range(WIDTH):
        np.add.at(to_filters[k], (data[doc, where + k], f), amount)
    return [to_filters, back.sum(axis=(0, 1)), pooled.T @ off, np.array([off.sum()])]


def train(documents: DataFrame, labelled: DataFrame, per_class: int = TRAINING_DOCUMENTS) -> QualityNet:
    """A network from (doc_id, quality) rows and their documents.

    About ``per_class`` labelled documents of each class are used; at most TRAINING_HALVES * HALF_CHUNK bytes
    of each reach the Spark driver. Their ids are few, so documents are matched where they are read.
    """
    usable = labelled.where("quality is not null").select("doc_id", "quality").distinct()
    shares = {r[0]: r[1] for r in usable.groupBy("quality").count().collect()}
    chosen = sampled_share(usable, "quality", per_class)

    def shown(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"doc_id": batch["doc_id"], "quality": batch["quality"], "data": batch["text"].map(spread_halves)})

    rows = (documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
            .mapInPandas(shown, "doc_id long, quality int, data binary").toPandas().sort_values(["doc_id", "data"]))
    net = fit([bytes(x) for x in rows["data"]], rows["quality"].to_numpy(np.float32))
    if len(rows) and len(shares) == 2:  # the classes are trained on alike, but are not equally frequent
        seen = rows["quality"].value_counts()
        net.out_bias += float(np.log(shares[1] / shares[0] * seen.get(0, 1) / seen.get(1, 1)))
    return net


def score(documents: DataFrame, net: QualityNet) -> DataFrame:
    """The documents' columns with score (0 to 1, higher is better) and predicted (0 or 1) added in place of any such.

    Only ``text`` is looked at; null and empty texts get the network's answer to an empty text.
    """
    kept = documents.drop("score", "predicted")
    found = F.pandas_udf(lambda texts: texts.map(net.score).astype("float64"), "double")(F.col("text"))
    return kept.withColumn("score", found).withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
