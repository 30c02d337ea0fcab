"""Toxicity by weak supervision.

Voters are words and word beginnings that labelled toxic documents hold and
others hardly do. Each is weak alone: it votes "toxic" or is silent. A
generative label model estimates, from the votes without the labels, how often
each voter speaks in toxic and in other documents, and how strongly voters
repeat one another, such as a word and its own beginning; correlated voters
share one vote. A linear classifier over the voters is then trained on the
posterior labels and scores every document by its whole text.

Voters must be found in several different surroundings, so the rare words of
one document that was copied many times do not become voters.

Null and empty texts have no votes and get the lowest score. Without labelled
toxic documents there are no voters and every score is 0. Rows that repeat an
id are scored on their own.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartlake.llm.folds import held_out, labelled_sample
from cartlake.llm.packing import sliced, slices
from cartlake.llm.tables import join_to_large, read, saved, text_key
from cartlake.llm.words import mix, owners, prefix_sums, window_hashes, words

#: Labelled documents to learn from, and voters, at most.
LABELLED, VOTERS = 12_000, 1_500
#: Word beginnings that can be voters, in bytes.
BEGINNINGS = (4, 5, 6)
#: Different surroundings that a voter needs: a fixed least number, and a share of the toxic documents.
SURROUNDINGS, COVERAGE = 4, 0.007
#: Share of a voter's documents that are toxic, at least.
PRECISION = 0.75
TOXIC = 0.3


def _patterns(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Patterns of a batch: hash, text and the word before."""
    w = words(texts)
    owner = owners(w.offsets)
    before = np.concatenate([[np.uint64(0)], w.hashes[:-1]]) if len(w.hashes) else w.hashes
    sums = prefix_sums(w.data)
    found = [(w.hashes, owner, before)]
    for n in BEGINNINGS:
        longer = np.flatnonzero(w.ends - w.starts > n)
        start = w.starts[longer]
        found.append((mix(window_hashes(sums, start, start + n) + np.uint64(n)), owner[longer], before[longer]))
    return tuple(np.concatenate(x) for x in zip(*found, strict=True))


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch):
            hashes, owner, _ = _patterns(part.column("text"))
            each = np.unique(np.stack([hashes, owner.astype(np.uint64)], 1).view("u8,u8").ravel())
            label = part.column("label").to_numpy()[each["f1"].astype(np.int64)]
            patterns, which = np.unique(each["f0"], return_inverse=True)
            toxic = np.bincount(which, label, minlength=len(patterns)).astype(np.int64)
            total = np.bincount(which, minlength=len(patterns))
            yield pa.RecordBatch.from_arrays(
                [pa.array(patterns.view(np.int64)), pa.array(toxic), pa.array(total)], ["pattern", "toxic", "documents"]
            )


def _hits(patterns: np.ndarray, voters: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places where a pattern is a voter, and which voter."""
    low = np.minimum(np.searchsorted(voters, patterns), len(voters) - 1)
    at = np.flatnonzero(voters[low] == patterns)
    return at, low[at]


def _surroundings(voters: np.ndarray):
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in sliced(batches):
            hashes, _, before = _patterns(batch.column("text"))
            at, voter = _hits(hashes, voters)
            yield pa.RecordBatch.from_arrays([pa.array(voter), pa.array(before[at].view(np.int64))], ["voter", "before"])

    return find


def _votes(voters: np.ndarray):
    def vote(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in sliced(batches):
            hashes, owner, _ = _patterns(batch.column("text"))
            at, voter = _hits(hashes, voters)
            votes = [np.unique(voter[owner[at] == k]) for k in range(batch.num_rows)]
            yield pa.RecordBatch.from_arrays([pa.array(votes, pa.list_(pa.int64()))], ["votes"])

    return vote


def label_model(votes: np.ndarray, rounds: int = 50) -> np.ndarray:
    """Posterior chance of the toxic class for each row of a 0/1 vote matrix, by expectation maximisation.

    A voter's evidence is divided by the sum of its squared correlations, among
    documents of the toxic class, with all voters, itself included; so copies of
    one voter count once. Silence of one voter says nothing, silence of all
    voters is one observation.
    """
    some = votes.any(1)
    posterior = np.where(some, 0.9, 0.02)
    for _ in range(rounds):
        prior = np.clip(posterior.mean(), 1e-3, 0.999)
        speaks = (posterior @ votes + 0.1) / (posterior.sum() + 1)
        errs = ((1 - posterior) @ votes + 0.01) / ((1 - posterior).sum() + 1)
        centred = (votes - speaks) * np.sqrt(posterior)[:, None]
        spread = np.sqrt((centred**2).sum(0)) + 1e-9
        share = 1 / np.maximum(1, (np.clip(centred.T @ centred / np.outer(spread, spread), 0, 1) ** 2).sum(0))
        silent = np.log((posterior[~some].sum() + 0.1) / (posterior.sum() + 1)) - np.log(
            ((1 - posterior)[~some].sum() + 0.1) / ((1 - posterior).sum() + 1)
        )
        evidence = np.where(some, votes @ (share * np.log(speaks / errs)), silent)
        after = 1 / (1 + np.exp(-np.clip(evidence + np.log(prior / (1 - prior)), -30, 30)))
        if np.abs(after - posterior).max() < 1e-6:
            break
        posterior = after
    return posterior


def fit_linear(votes: np.ndarray, target: np.ndarray, rounds: int = 400, rate: float = 0.3, decay: float = 1e-5) -> tuple[np.ndarray, float]:
    """Logistic regression on soft labels, by gradient steps with adaptive sizes."""
    weights = np.zeros(votes.shape[1] + 1)
    slope, size = np.zeros_like(weights), np.zeros_like(weights)
    for step in range(1, rounds + 1):
        p = 1 / (1 + np.exp(-np.clip(votes @ weights[:-1] + weights[-1], -30, 30)))
        gradient = np.append((p - target) @ votes / len(votes) + decay * weights[:-1], (p - target).mean())
        slope = 0.9 * slope + 0.1 * gradient
        size = 0.999 * size + 0.001 * gradient**2
        weights -= rate * (slope / (1 - 0.9**step)) / (np.sqrt(size / (1 - 0.999**step)) + 1e-8)
    return weights[:-1], float(weights[-1])


def fit(docs: DataFrame, labels: DataFrame) -> tuple[np.ndarray, np.ndarray, float]:
    """Voters, their weights and the constant of the linear classifier."""
    sample = saved(labelled_sample(docs.select("doc_id", "text"), labels, "toxic", LABELLED).select("text", "label"), "toxicity-sample")
    counted = sample.mapInArrow(_count, "pattern long, toxic long, documents long").groupBy("pattern").agg(
        F.sum("toxic").alias("toxic"), F.sum("documents").alias("documents")
    )
    least = max(SURROUNDINGS, COVERAGE * sample.where("label = 1").count())
    candidates = (
        counted.where((F.col("toxic") >= least) & (F.col("toxic") >= PRECISION * F.col("documents")))
        .orderBy(F.desc("toxic"), "pattern").limit(10 * VOTERS).select("pattern").toPandas()["pattern"].to_numpy(np.int64)
    )
    voters = np.sort(candidates.view(np.uint64))
    if len(voters):
        places = sample.where("label = 1").select("text").mapInArrow(_surroundings(voters), "voter long, before long").distinct()
        kept = places.groupBy("voter").count().where(F.col("count") >= least).orderBy(F.desc("count"), "voter").limit(VOTERS)
        voters = np.sort(voters[kept.toPandas()["voter"].to_numpy(np.int64)])
    if not len(voters):
        return voters, np.zeros(0), -30.0
    rows = sample.select("text").mapInArrow(_votes(voters), "votes array<long>").toPandas()["votes"]
    votes = np.zeros((len(rows), len(voters)), np.float32)
    for k, row in enumerate(rows):
        votes[k, np.asarray(row, np.int64)] = 1
    return voters, *fit_linear(votes, label_model(votes))


def _score(voters: np.ndarray, weights: np.ndarray, constant: float):
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                total = np.full(part.num_rows, constant)
                if len(voters):
                    hashes, owner, _ = _patterns(part.column("text"))
                    at, voter = _hits(hashes, voters)
                    each = np.unique(owner[at] * len(voters) + voter)
                    total += np.bincount(each // len(voters), weights[each % len(voters)], minlength=part.num_rows)
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), part.column("text_key"), pa.array(1 / (1 + np.exp(-np.clip(total, -500, 500))))],
                    ["doc_id", "text_key", "score"],
                )

    return score


def toxicity(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``doc_id``, ``text_key`` and the chance ``score`` that each document is toxic."""
    rows = docs.select("doc_id", "text", text_key().alias("text_key"))
    return rows.mapInArrow(_score(*fit(docs, labels)), "doc_id long, text_key long, score double")


def without_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that score below ``TOXIC``, all columns."""
    bad = toxicity(docs, labels).where(F.col("score") >= TOXIC)
    bad = saved(bad.select(F.col("doc_id").alias("_id"), F.col("text_key").alias("_key")).distinct(), "toxic")
    same = docs["doc_id"].eqNullSafe(bad["_id"]) & (F.xxhash64(F.coalesce(docs["text"], F.lit(""))) == bad["_key"])
    return join_to_large(docs, bad, same, "left_anti")


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of the whole ``documents`` table."""
    scored = toxicity(read(spark, folder, "documents"), read(spark, folder, "labels"))
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= TOXIC).cast("int").alias("predicted"))
