"""Benchmark items that documents repeat, also with edits, by seeds and local alignment.

Runs of four words of a test item are its seeds. Every stretch of a document
that holds a seed is aligned with the item word by word (Smith-Waterman), which
bridges changed, added and missing words. The score is the share of the best
possible alignment; from ``LEAK`` on it counts as a copy.

Common seeds are followed up like rare ones, as a heavily edited copy may have
kept no other. Test items are sent to the workers in blocks of bounded size,
each of which reads the corpus once.

Null or empty texts and items match nothing, and items under four words are
one seed. Rows that repeat an id are reported on their own, and so are items
that share an id or have none.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartlake.llm.packing import sliced
from cartlake.llm.tables import join_to_large, read, saved, text_key
from cartlake.llm.words import Words, ngram_hashes, words

SEED_WORDS = 4
MATCH, CHANGE, GAP = 2, -1, -1
#: Share of the item's full score from which a passage counts as a copy.
LEAK = 0.5
#: Bytes of test items that are sent to the workers at once.
BLOCK_BYTES = 8 << 20

#: Places of seeds, and pairs of a stretch and an item, that are worked on at once.
PLACES, PAIRS = 200_000, 500

_FOUND = "doc_id long, text_key long, item_id long, item_key long, at long, score double"


def align(passages: np.ndarray, items: np.ndarray) -> np.ndarray:
    """Best local alignment score of each pair of word rows; zeros fill up short rows.

    All pairs advance together along the diagonals of their tables, in which no
    cell needs another of the same diagonal.
    """
    pairs, n = passages.shape
    m = items.shape[1]
    last, older = np.zeros((pairs, n + 1), np.int32), np.zeros((pairs, n + 1), np.int32)
    best = np.zeros(pairs, np.int32)
    for d in range(n + m - 1):
        i = np.arange(max(0, d - m + 1), min(n, d + 1))
        p, q = passages[:, i], items[:, d - i]
        step = np.where((p == q) & (p != 0), MATCH, CHANGE)
        now = np.zeros_like(last)
        now[:, i + 1] = np.maximum(np.maximum(older[:, i] + step, 0), np.maximum(last[:, i], last[:, i + 1]) + GAP)
        best = np.maximum(best, now.max(1))
        older, last = last, now
    return best


def _table(rows: list[np.ndarray]) -> np.ndarray:
    table = np.zeros((len(rows), max(map(len, rows))), np.uint64)
    for row, values in zip(table, rows, strict=True):
        row[: len(values)] = values
    return table


def _scores(hashes: np.ndarray, begin: np.ndarray, end: np.ndarray, items: list[np.ndarray], item: np.ndarray) -> np.ndarray:
    """Share of the best possible alignment that each stretch of words reaches with its item."""
    length = np.array([len(i) for i in items])[item]
    score = np.zeros(len(item))
    order = np.argsort(length, kind="stable")  # so that the rows of one table have about the same size
    for k in range(0, len(order), PAIRS):
        part = order[k : k + PAIRS]
        best = align(_table([hashes[begin[p] : end[p]] for p in part]), _table([items[item[p]] for p in part]))
        score[part] = best / (MATCH * length[part])
    return score


def _copies(items: list[np.ndarray], ids: pa.Array, keys: pa.Array):
    """Finds the stretches of documents that hold a seed of an item, and keeps those that are copies."""
    lengths = np.array([len(i) for i in items])
    seeds = {}
    for n in np.unique(np.minimum(lengths, SEED_WORDS)).tolist():
        own = np.flatnonzero(np.minimum(lengths, SEED_WORDS) == n)
        found = [ngram_hashes(items[k], np.array([0, lengths[k]]), n) for k in own]
        grams, offsets = (np.concatenate(x) for x in zip(*found, strict=True))
        order = np.argsort(grams, kind="stable")
        seeds[n] = grams[order], np.repeat(own, [len(g) for g, _ in found])[order], offsets[order]

    def stretches(w: Words) -> Iterator[np.ndarray]:
        """Document, item, begin and end; neighbouring seeds of one copy share their stretch."""
        for n, (known, owner, offset) in seeds.items():
            grams, at = ngram_hashes(w.hashes, w.offsets, n)
            low, high = np.searchsorted(known, grams), np.searchsorted(known, grams, "right")
            hits = np.flatnonzero(high > low)
            part = np.cumsum((high - low)[hits]) // PLACES
            for p in np.unique(part):
                some = hits[part == p]
                many = (high - low)[some]
                seed = np.arange(many.sum()) + np.repeat(low[some] - np.cumsum(many) + many, many)
                place, item = np.repeat(at[some], many), owner[seed]
                doc = np.searchsorted(w.offsets, place, "right") - 1
                slack = 2 + lengths[item] // 4
                begin = place - offset[seed]
                end = np.minimum(w.offsets[doc + 1], begin + lengths[item] + slack)
                yield np.unique(np.stack([doc, item, np.maximum(w.offsets[doc], begin - slack), end]), axis=1)

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in sliced(batches):
            w = words(batch.column("text"))
            for doc, item, begin, end in stretches(w):
                score = _scores(w.hashes, begin, end, items, item)
                copy = score >= LEAK
                doc, item = doc[copy], item[copy]
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("doc_id").take(pa.array(doc)), batch.column("text_key").take(pa.array(doc)),
                        ids.take(pa.array(item)), keys.take(pa.array(item)), pa.array(begin[copy] - w.offsets[doc]), pa.array(score[copy]),
                    ],
                    ["doc_id", "text_key", "item_id", "item_key", "at", "score"],
                )

    return find


def leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Copies of test items: ``doc_id``, ``text_key``, ``item_id``, ``score`` and ``at``, the word where the best passage starts."""
    items = benchmark.where("text is not null").select(F.col("item_id").cast("long"), "text", text_key().alias("item_key")).distinct()
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = 1 + int(size) // BLOCK_BYTES
    rows = docs.select("doc_id", "text", text_key().alias("text_key"))
    found = docs.sparkSession.createDataFrame([], _FOUND)
    for b in range(blocks):
        block = items.where(F.pmod("item_key", F.lit(blocks)) == b).orderBy("item_id", "text").toArrow().combine_chunks()
        w = words(block.column("text"))
        block = block.filter(pa.array(np.diff(w.offsets) > 0))
        if block.num_rows:
            own = [w.hashes[x:y] for x, y in zip(w.offsets[:-1], w.offsets[1:], strict=True) if y > x]
            ids, keys = (block.column(c).combine_chunks() for c in ("item_id", "item_key"))
            found = found.unionByName(rows.mapInArrow(_copies(own, ids, keys), _FOUND))
    return (
        found.groupBy("doc_id", "text_key", "item_id", "item_key")
        .agg(F.max(F.struct("score", -F.col("at"))).alias("best"))
        .select("doc_id", "text_key", "item_id", F.col("best.score").alias("score"), (-F.col("best.col2")).alias("at"))
    )


def without_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that repeat no test item, all columns."""
    bad = saved(leaks(docs, benchmark).select(F.col("doc_id").alias("_id"), F.col("text_key").alias("_key")).distinct(), "benchmark-leaks")
    same = docs["doc_id"].eqNullSafe(bad["_id"]) & (F.xxhash64(F.coalesce(docs["text"], F.lit(""))) == bad["_key"])
    return join_to_large(docs, bad, same, "left_anti")


def document_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Items of ``benchmark`` in the whole ``documents`` table."""
    found = leaks(read(spark, folder, "documents"), read(spark, folder, "benchmark"))
    return found.select("doc_id", "item_id", "score", F.col("at").alias("first_word"))
