"""Near-duplicate documents by MinHash with sequential Bayesian verification.

A document is the set of its distinct five-word shingles. MinHash bands pick
candidate pairs; their signatures are then compared batch by batch, and a pair
is given up as soon as the posterior chance that it is similar enough falls
below a chosen miss probability. Pairs that survive all batches are confirmed
on the full sets. Linked documents form groups, of which the one with the
smallest id is kept.

Work stays near linear in the corpus: equal sets are one node, bands with the
same members are compared once, large bands are cut into blocks whose pairs
run as separate tasks, and a block gives back only the links that connect its
members, not every similar pair.

Null and empty texts, and texts without words, have no shingles and are linked
with nothing. Rows that repeat an id are separate documents with that id. A
document without an id joins the group of its text; a group without any id
has a null ``component_id``.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartlake.llm.packing import slices
from cartlake.llm.tables import join_to_large, read, saved, text_key
from cartlake.llm.words import mix, ngram_hashes, owners, words
from cartlake.operators.graph import connected_components

SHINGLE_WORDS = 5
SIMILARITY_PERCENT = 75
#: 24 bands of 4 hashes: two sets of similarity 0.75 share no band once in 9,000 times.
BANDS, BAND_ROWS = 24, 4
#: Hashes compared before each decision to give a pair up.
BATCH = 16
#: Chance of giving up a pair that is similar enough.
MISS_PROBABILITY = 1e-4
#: Members of one band that are compared in one task at most.
BLOCK = 1024

_HASHES = BANDS * BAND_ROWS
_rng = np.random.default_rng(5)
_FACTORS = _rng.integers(0, 2**32, _HASHES, dtype=np.uint64).astype(np.uint32) | np.uint32(1)
_SHIFTS = _rng.integers(0, 2**32, _HASHES, dtype=np.uint64).astype(np.uint32)


def shingle_sets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct shingle hashes of each text, and where each text's set starts."""
    w = words(texts)
    counts = np.diff(w.offsets)
    grams, first = ngram_hashes(w.hashes, w.offsets, SHINGLE_WORDS)
    owner = owners(w.offsets)[first]
    for k in range(1, SHINGLE_WORDS):  # a short text is one shingle
        short = np.flatnonzero(counts == k)
        if len(short):
            whole, at = ngram_hashes(w.hashes, w.offsets, k)
            own = owners(w.offsets)[at]
            pick = np.isin(own, short)
            grams, owner = np.append(grams, mix(whole[pick] + np.uint64(k))), np.append(owner, own[pick])
    by_owner = np.argsort(owner, kind="stable")
    grams, sizes = grams[by_owner], np.bincount(owner, minlength=len(counts))
    ends = np.cumsum(sizes)
    sets = [np.unique(grams[end - size : end]) for end, size in zip(ends, sizes, strict=True)]
    return (
        np.concatenate(sets) if sets else np.empty(0, np.uint64),
        np.concatenate([[0], np.cumsum([len(s) for s in sets], dtype=np.int64)]).astype(np.int64),
    )


def signatures(sets: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """One row of MinHash values for each set; zeros for an empty one."""
    out = np.zeros((len(offsets) - 1, _HASHES), np.uint32)
    full = np.diff(offsets) > 0
    if not full.any():
        return out
    top, starts = (sets >> np.uint64(32)).astype(np.uint32), offsets[:-1][full]
    for k in range(_HASHES):
        v = (top ^ _SHIFTS[k]) * _FACTORS[k]
        v ^= v >> np.uint32(15)
        out[full, k] = np.minimum.reduceat(v, starts)
    return out


@cache
def least_matches() -> dict[int, int]:
    """After each number of compared hashes, the fewest matches with which a pair stays alive.

    With a uniform prior, m matches among n hashes give the similarity a
    Beta(m + 1, n - m + 1) posterior.
    """
    s = (np.arange(20_000) + 0.5) / 20_000
    out = {}
    for n in range(BATCH, _HASHES + 1, BATCH):
        for m in range(n + 1):
            log = m * np.log(s) + (n - m) * np.log1p(-s)
            p = np.exp(log - log.max())
            if p[s >= SIMILARITY_PERCENT / 100].sum() >= MISS_PROBABILITY * p.sum():
                out[n] = m
                break
    return out


def _describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch):
            sets, offsets = shingle_sets(part.column("text"))
            signature, sizes = signatures(sets, offsets), np.diff(offsets)
            sums = np.concatenate([[0], np.cumsum(mix(sets), dtype=np.uint64)]).astype(np.uint64)
            set_hash = mix(sums[offsets[1:]] - sums[offsets[:-1]] + sizes.astype(np.uint64)).view(np.int64)
            bands = np.empty((len(sizes), BANDS), np.uint64)
            for b in range(BANDS):
                key = np.full(len(sizes), b + 1, np.uint64)
                for k in range(b * BAND_ROWS, (b + 1) * BAND_ROWS):
                    key = mix(key + signature[:, k])
                bands[:, b] = key
            lists = pa.ListArray.from_arrays(
                np.arange(0, bands.size + 1, BANDS, dtype=np.int32), bands.view(np.int64).ravel()
            )
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), part.column("text_key"), pa.array(sizes, pa.int64()), pa.array(set_hash, mask=sizes == 0), lists],
                ["doc_id", "text_key", "n_shingles", "set_hash", "bands"],
            )


def _with_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch):
            sets, offsets = shingle_sets(part.column("text"))
            signature = signatures(sets, offsets)
            yield pa.RecordBatch.from_arrays(
                [
                    part.column("set_hash"),
                    part.column("places"),
                    pa.array([s.tobytes() for s in signature], pa.binary()),
                    pa.array([sets[a:b].tobytes() for a, b in zip(offsets[:-1], offsets[1:], strict=True)], pa.binary()),
                ],
                ["set_hash", "places", "signature", "shingles"],
            )


def _connect(members: list[tuple[int, int, np.ndarray, np.ndarray]]) -> list[tuple[int, int]]:
    """Links that connect all similar members; ``members`` holds block, node, signature and set."""
    node = np.array([m[1] for m in members])
    block = np.array([m[0] for m in members])
    signature = np.stack([m[2] for m in members])
    sets = [m[3] for m in members]
    sizes = np.array([len(s) for s in sets])
    group = np.arange(len(members))
    least, across = least_matches(), block.min() != block.max()
    links = []
    for i in range(len(members) - 1):
        rest = np.arange(i + 1, len(members))
        ratio = 100 * np.minimum(sizes[rest], sizes[i]) >= SIMILARITY_PERCENT * np.maximum(sizes[rest], sizes[i])
        rest = rest[ratio & (group[rest] != group[i]) & ((block[rest] != block[i]) | (not across))]
        matches = np.zeros(len(rest), np.int64)
        for n, fewest in least.items():
            matches += (signature[rest, n - BATCH : n] == signature[i, n - BATCH : n]).sum(1)
            alive = matches >= fewest
            rest, matches = rest[alive], matches[alive]
        for j in rest[np.argsort(-matches, kind="stable")]:
            if group[j] == group[i]:
                continue
            both = np.sort(np.concatenate([sets[i], sets[j]]))
            shared = int((both[1:] == both[:-1]).sum())
            if 100 * shared >= SIMILARITY_PERCENT * (len(both) - shared):
                links.append((int(node[i]), int(node[j])))
                group[group == group[j]] = group[i]
    return links


def _links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links inside each block; the rows of a block follow one another, also from batch to batch."""
    block, members = None, {}
    names = ("band", "low", "high", "own", "set_hash", "signature", "shingles")

    def rows(found: list[tuple[int, int]]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([f[k] for f in found], pa.int64()) for k in (0, 1)], ["src", "dst"])

    for batch in (b.slice(k, 500) for b in batches for k in range(0, b.num_rows, 500)):
        found = []
        for *key, own, node, signature, shingles in zip(*(batch.column(c).to_pylist() for c in names), strict=True):
            if key != block:
                found += _connect(list(members.values())) if len(members) > 1 else []
                block, members = key, {}
            members.setdefault(node, (own, node, np.frombuffer(signature, np.uint32), np.frombuffer(shingles, np.uint64)))
        yield rows(found)
    yield rows(_connect(list(members.values())) if len(members) > 1 else [])


def describe(docs: DataFrame) -> DataFrame:
    """Size, set hash and band keys of every document."""
    return docs.select("doc_id", "text", text_key().alias("text_key")).mapInArrow(
        _describe, "doc_id long, text_key long, n_shingles long, set_hash long, bands array<long>"
    )


def similar_sets(docs: DataFrame, described: DataFrame) -> DataFrame:
    """Links (src, dst) between set hashes that connect all sets of the asked similarity."""
    rows = described.where("set_hash is not null").select("set_hash", F.explode("bands").alias("band")).distinct()
    bands = (
        rows.groupBy("band")
        .agg(F.count(F.lit(1)).alias("n"), F.bit_xor(F.xxhash64("set_hash")).alias("members"))
        .where("n > 1")
        .groupBy("members", "n")
        .agg(F.min("band").alias("band"))
    )
    places = saved(
        rows.join(bands, "band")
        .groupBy("set_hash")
        .agg(F.collect_list(F.struct("band", F.ceil(F.col("n") / BLOCK).cast("int").alias("blocks"))).alias("places"))
        .join(
            described.groupBy("set_hash").agg(F.min(F.struct("doc_id", "text_key")).alias("one")), "set_hash"
        )
        .select("set_hash", "places", F.col("one.doc_id").alias("one_id"), F.col("one.text_key").alias("one_key")),
        "near-duplicate-bands",
    )
    own = F.pmod(F.col("set_hash"), F.col("place.blocks"))
    texts = join_to_large(
        docs.select("doc_id", "text"),
        places,
        F.col("doc_id").eqNullSafe(F.col("one_id")) & (text_key() == F.col("one_key")),
        row_bytes=256,
    )
    return (
        texts.select("set_hash", "places", "text")
        .mapInArrow(_with_sets, "set_hash long, places array<struct<band:long,blocks:int>>, signature binary, shingles binary")
        .select("set_hash", "signature", "shingles", F.explode("places").alias("place"))
        .withColumn("own", own)
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("place.blocks") - 1)))
        .select(
            F.col("place.band").alias("band"),
            F.least("own", "other").alias("low"),
            F.greatest("own", "other").alias("high"),
            "own", "set_hash", "signature", "shingles",
        )
        .repartition("band", "low", "high")
        .sortWithinPartitions("band", "low", "high")
        .mapInArrow(_links, "src long, dst long")
    )


def near_duplicates(docs: DataFrame) -> DataFrame:
    """Group similar documents.

    Takes ``doc_id`` and ``text``; returns for each row ``doc_id``,
    ``n_shingles``, ``component_id`` (smallest id of the group), ``kept``
    (whether the row has that id), ``text_key`` and ``group_key``, which is
    null for documents without shingles.
    """
    described = saved(describe(docs), "near-duplicate-sets")
    links = saved(similar_sets(docs, described).distinct(), "near-duplicate-links")
    linked = connected_components(links).select(F.col("node").alias("set_hash"), F.col("component").alias("group_key"))
    sets = (
        described.where("set_hash is not null")
        .groupBy("set_hash")
        .agg(F.min("doc_id").alias("least_id"), F.count(F.lit(1)).alias("copies"))
        .join(linked, "set_hash", "left")
        .withColumn("group_key", F.coalesce("group_key", "set_hash"))
    )
    least = sets.groupBy("group_key").agg(
        F.min("least_id").alias("component_id"), F.sum("copies").alias("documents")
    )
    groups = saved(
        sets.select("set_hash", "group_key").join(least.where("documents > 1"), "group_key").drop("documents"),
        "near-duplicate-groups",
    )
    return join_to_large(described.drop("bands"), groups, "set_hash", "left").select(
        "doc_id",
        "n_shingles",
        F.when(F.col("group_key").isNull(), F.col("doc_id")).otherwise(F.col("component_id")).alias("component_id"),
        (F.col("group_key").isNull() | F.col("doc_id").eqNullSafe(F.col("component_id"))).alias("kept"),
        "text_key",
        F.coalesce("group_key", "set_hash").alias("group_key"),
    )


def one_of_each_group(docs: DataFrame) -> DataFrame:
    """The documents, all columns, with one row left of every group of near-duplicates."""
    found = near_duplicates(docs)
    first = found.where("group_key is not null").groupBy("group_key").agg(
        F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "text_key")).alias("first"), F.count(F.lit(1)).alias("rows")
    )
    surplus = saved(
        found.join(first.where("rows > 1"), "group_key")
        .groupBy("doc_id", "text_key")
        .agg(
            F.max(F.col("first.doc_id").eqNullSafe(F.col("doc_id")) & (F.col("first.text_key") == F.col("text_key"))).alias("keeps"),
            F.count(F.lit(1)).alias("repeats"),
        )
        .where("not keeps or repeats > 1")
        .select(F.col("doc_id").alias("surplus_id"), F.col("text_key").alias("surplus_key"), "keeps"),
        "near-duplicate-surplus",
    )
    marked = join_to_large(
        docs,
        surplus,
        docs["doc_id"].eqNullSafe(surplus["surplus_id"]) & (F.xxhash64(F.coalesce(docs["text"], F.lit(""))) == surplus["surplus_key"]),
        "left",
    )
    single = marked.where(surplus["surplus_key"].isNull()).select(*(docs[c] for c in docs.columns))
    repeated = marked.where(surplus["keeps"]).select(*(docs[c] for c in docs.columns)).dropDuplicates(["doc_id", "text"])
    return single.unionByName(repeated)


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of the whole ``documents`` table."""
    return near_duplicates(read(spark, folder, "documents"))
