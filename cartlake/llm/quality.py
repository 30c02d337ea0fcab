"""Text quality by positive-unlabelled learning.

Only documents known to be good are trusted; all others are web text that may
be either. The classifier minimises the non-negative unbiased risk: the loss of
calling unlabelled text bad, less the part that its good share causes, which is
held at zero or above so that the model cannot fit it below what is possible.

The share of good text is estimated over all documents. A first classifier of
trusted against unlabelled text ranks them; where only good text is left, the
unlabelled text is as dense as its good share allows.

Documents are described by shares of letter cases, marks, repeated words and
the like, each cut into ranges with a weight of their own. Null and empty texts
fall into the lowest ranges and are scored like all others. Rows that repeat an
id are scored on their own. Without trusted documents every score is 0.5.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartlake.llm.folds import held_out, labelled_sample
from cartlake.llm.packing import slices
from cartlake.llm.tables import read, saved
from cartlake.llm.words import owners, text_bytes, words

#: Trusted and unlabelled documents to fit the classifier on, at most.
SAMPLE = 20_000
#: Where a feature's ranges meet, as shares of the sample; narrow at both ends, where odd texts lie.
CUTS = (0.01, 0.02, 0.04, 0.07, 0.11, 0.2, 0.35, 0.5, 0.65, 0.8, 0.89, 0.93, 0.96, 0.98, 0.99)
RANGES = len(CUTS) + 1
GOOD = 0.7

_CLASSES = {
    "upper": [*range(65, 91)], "digit": [*range(48, 58)], "stop": [*b".,;:?"], "line": [10],
    "mark": [b for b in range(33, 127) if not chr(b).isalnum() and chr(b) not in ".,;:?'\"-()"],
}
FEATURES = (*_CLASSES, "words", "length", "distinct", "repeated", "marked", "shouted")


def features(texts: pa.Array) -> np.ndarray:
    """One row of ``FEATURES`` for each text."""
    data, offsets = text_bytes(texts)
    size = np.maximum(np.diff(offsets), 1)
    w = words(texts)
    count = np.diff(w.offsets)
    some, owner = np.maximum(count, 1), owners(w.offsets)

    def sums(flags: np.ndarray, at: np.ndarray) -> np.ndarray:
        total = np.concatenate([[0], np.cumsum(flags, dtype=np.int64)])
        return total[at[1:]] - total[at[:-1]]

    columns = []
    for members in _CLASSES.values():
        table = np.zeros(256, bool)
        table[members] = True
        flags = table[data]
        columns.append(sums(flags, offsets) / size)
        if members[0] == 65:
            upper = np.concatenate([[0], np.cumsum(flags, dtype=np.int64)])
    marks = np.concatenate([[0], np.cumsum(flags, dtype=np.int64)])
    same = np.zeros(len(owner), bool)
    same[1:] = (w.hashes[1:] == w.hashes[:-1]) & (owner[1:] == owner[:-1])
    each = np.sort((owner.astype(np.uint64) << np.uint64(40)) | (w.hashes >> np.uint64(24)))
    new = np.ones(len(each), bool)
    new[1:] = each[1:] != each[:-1]
    distinct = np.bincount((each[new] >> np.uint64(40)).astype(np.int64), minlength=len(count))
    columns += [
        np.log1p(count), sums(w.ends - w.starts, w.offsets) / some, distinct / np.maximum(some, 1) ** 0.9, sums(same, w.offsets) / some,
        sums(marks[w.ends] > marks[w.starts], w.offsets) / some, sums(upper[w.ends] - upper[w.starts] > 1, w.offsets) / some,
    ]
    return np.stack(columns, 1)


def _describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch):
            rows = features(part.column("text")).astype(np.float32)
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(list(rows), pa.list_(pa.float32()))], ["doc_id", "features"])


class Additive:
    """A sum of one weight for each feature's range; ``edges`` holds the ranges' borders."""

    def __init__(self, edges: np.ndarray) -> None:
        self.edges = edges
        self.weights = np.zeros((len(edges), RANGES))

    def places(self, x: np.ndarray) -> np.ndarray:
        return np.stack([np.searchsorted(e, x[:, k], "right") + k * RANGES for k, e in enumerate(self.edges)], 1)

    def values(self, x: np.ndarray) -> np.ndarray:
        return self.weights.ravel()[self.places(x)].sum(1)

    def fit(self, good: np.ndarray, unlabelled: np.ndarray, share: float | None, rounds: int = 500, rate: float = 0.05) -> None:
        """Minimise the risk for a known share of good text; without one, tell good from unlabelled text."""
        good, unlabelled = self.places(good), self.places(unlabelled)
        w = np.zeros(self.weights.size)
        slope, size = np.zeros_like(w), np.zeros_like(w)
        width = self.weights.size

        def add(places: np.ndarray, by: np.ndarray) -> np.ndarray:
            return np.bincount(places.ravel(), np.repeat(by, places.shape[1]), minlength=width)

        for step in range(1, rounds + 1):
            f, g = w[good].sum(1), w[unlabelled].sum(1)
            p, q = (1 / (1 + np.exp(-np.clip(v, -30, 30))) for v in (f, g))
            pull, bad_good, bad = (p - 1) / len(p), p / len(p), q / len(q)
            if share is None:
                gradient = add(good, pull) + add(unlabelled, bad)
            elif np.logaddexp(0, g).mean() >= share * np.logaddexp(0, f).mean():
                gradient = add(good, share * (pull - bad_good)) + add(unlabelled, bad)
            else:  # the bad text's risk fell below zero: undo
                gradient = add(good, share * bad_good) - add(unlabelled, bad)
            gradient += 1e-5 * w
            slope = 0.9 * slope + 0.1 * gradient
            size = 0.999 * size + 0.001 * gradient**2
            w -= rate * (slope / (1 - 0.9**step)) / (np.sqrt(size / (1 - 0.999**step)) + 1e-8)
        self.weights = w.reshape(self.weights.shape)


def good_share(good: np.ndarray, everything: np.ndarray, least: float = 0.5) -> float:
    """Share of good text from two histograms over the same ranking, best first.

    The smallest ratio of the two cumulative shares, over all cuts that hold
    at least ``least`` of the trusted documents.
    """
    p, u = good.cumsum() / good.sum(), everything.cumsum() / everything.sum()
    use = p >= least
    return float(np.clip((u[use] / p[use]).min(), 0.01, 0.99))


def _apply(model: Additive, name: str):
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = np.array(batch.column("features").to_pylist(), float).reshape(batch.num_rows, len(FEATURES))
            value = 1 / (1 + np.exp(-np.clip(model.values(x), -30, 30)))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(value)], ["doc_id", name])

    return score


def quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``doc_id`` and the chance ``score`` that each document is good."""
    described = saved(docs.select("doc_id", "text").mapInArrow(_describe, "doc_id long, features array<float>"), "quality-features")
    trusted = labelled_sample(described, labels.where("quality = 1 or quality = 0"), "quality", 2 * SAMPLE).where("label = 1")
    web = described.where(~held_out()).orderBy(F.xxhash64("doc_id")).limit(SAMPLE)
    good, unlabelled = (
        np.array(list(df.limit(SAMPLE).toPandas()["features"]), float).reshape(-1, len(FEATURES)) for df in (trusted, web)
    )
    if not len(good):
        return described.select("doc_id", F.lit(0.5).alias("score"))
    edges = np.quantile(np.concatenate([good, unlabelled]), CUTS, axis=0).T
    ranking = Additive(edges)
    ranking.fit(good[::2], unlabelled, None)  # the other half shows how unseen good text ranks
    bins = 1000
    ranks = described.mapInArrow(_apply(ranking, "rank"), "doc_id long, rank double")
    rows = ranks.groupBy(F.least(F.floor(F.col("rank") * bins), F.lit(bins - 1)).alias("bin")).count().toPandas()
    everything = np.bincount(bins - 1 - rows["bin"].to_numpy(np.int64), rows["count"], minlength=bins)
    own = 1 / (1 + np.exp(-np.clip(ranking.values(good[1::2] if len(good) > 1 else good), -30, 30)))
    share = good_share(np.bincount(bins - 1 - np.minimum((own * bins).astype(int), bins - 1), minlength=bins), everything)
    model = Additive(edges)
    model.fit(good, unlabelled, share)
    return described.mapInArrow(_apply(model, "score"), "doc_id long, score double")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of the whole ``documents`` table."""
    scored = quality(read(spark, folder, "documents"), read(spark, folder, "labels"))
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= GOOD).cast("int").alias("predicted"))
