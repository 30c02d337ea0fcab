"""Which tokens of two tokenizers cover the same stretch of text, and how often in the corpus.

Both tokenizers cut the same bytes. All tokens of both are sorted by where they
start, with the furthest end so far beside them: where a token starts at that end,
no token of either side reaches across, and a new group begins. The tokens of one
group cover the same bytes, so each A token in it is linked with each B token.

A pair of ids counts once for each document that holds it linked. Few pairs make up
most links. Those above a fixed share of all are sent to the workers, and only links
of rarer pairs meet their counts in a shuffle, so no pair gathers in one task.

The first tokenizer is a byte-level BPE vocabulary in JSON that gets a space before
the text; the second is a sentencepiece model that adds this space itself. Special
tokens are never used; their strings in a text are plain text. Null and empty texts,
and texts that a tokenizer does not keep byte for byte, have no tokens. Rows that
repeat an id are documents of their own.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartlake.llm.packing import runs, slices
from cartlake.llm.tables import read, saved

#: The published pattern by which byte-level BPE vocabularies split a text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Least share of all links, each counted once a document, for a pair whose count is sent to every worker.
FREQUENT_SHARE = 2**-19
#: Text bytes that are aligned at once.
SLICE_BYTES = 1 << 20


def _byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in a byte-level vocabulary: itself if printable, else one from 256 on."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + k): b for k, b in enumerate(others)}


class Side(NamedTuple):
    """A tokenizer: how it cuts texts into ids, and the bytes of each id."""

    encode: object
    entries: list[bytes]
    sizes: np.ndarray


def byte_level(vocabulary: bytes) -> Side:
    """From the JSON file of a byte-level BPE tokenizer, whose ids rise in the order of its merges."""
    described = json.loads(vocabulary)
    letters = _byte_letters()
    special = {t["id"] for t in described.get("added_tokens", ())}
    ids = {bytes(map(letters.__getitem__, entry)): i for entry, i in described["model"]["vocab"].items() if i not in special}
    tokenizer = tiktoken.Encoding("byte-level", pat_str=SPLIT, mergeable_ranks=ids, special_tokens={})
    entries = [b""] * (max(ids.values()) + 1)
    for entry, i in ids.items():
        entries[i] = entry
    return Side(lambda texts: [tokenizer.encode_ordinary(" " + t) for t in texts], entries, np.array([len(e) for e in entries]))


def pieces(model: bytes) -> Side:
    """From the file of a sentencepiece model with byte fallback."""
    tokenizer = sentencepiece.SentencePieceProcessor(model_proto=model)
    entries = []
    for i in range(len(tokenizer)):
        piece = tokenizer.id_to_piece(i)
        entries.append(bytes([int(piece[3:-1], 16)]) if tokenizer.is_byte(i) else piece.replace("▁", " ").encode())
    return Side(lambda texts: tokenizer.encode(texts, num_threads=1), entries, np.array([len(e) for e in entries]))


@lru_cache(maxsize=1)
def _sides(vocabulary: bytes, model: bytes) -> tuple[Side, Side, np.ndarray]:
    """Both tokenizers, and each id as text before each of the marks that may follow it."""
    a, b = byte_level(vocabulary), pieces(model)
    numbers = [*range(len(a.entries)), *range(len(b.entries))]
    return a, b, np.array([f"{i}{mark}" for mark in (",", "|", ";", "") for i in numbers], object)


class Groups(NamedTuple):
    """Tokens of both sides in the order of their groups, the A tokens of a group first."""

    ids: np.ndarray
    side: np.ndarray  # 0 for A, 1 for B
    group: np.ndarray


def coalesced(a: np.ndarray, b: np.ndarray, a_sizes: np.ndarray, b_sizes: np.ndarray) -> Groups:
    """Groups of the ids of both sides, which cut the same bytes into tokens of the given sizes."""
    ids = np.concatenate([a, b])
    side = np.repeat(np.array([0, 1], np.int8), [len(a), len(b)])
    ends = np.concatenate([np.cumsum(a_sizes), np.cumsum(b_sizes)])
    starts = ends - np.concatenate([a_sizes, b_sizes])
    order = np.lexsort((side, starts))
    reach = np.maximum.accumulate(ends[order])
    begins = np.ones(len(order), bool)
    begins[1:] = starts[order][1:] >= reach[:-1]
    group = np.cumsum(begins) - 1
    by_side = np.argsort(2 * group + side[order], kind="stable")
    return Groups(ids[order][by_side], side[order][by_side], group[by_side])


def _tallied(keys: np.ndarray, times: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys, and the sum of their times."""
    if times is None:
        keys = np.sort(keys)
        heads = runs(keys)
        return keys[heads], np.diff(np.append(heads, len(keys)))
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    heads = runs(keys)
    return keys[heads], np.add.reduceat(times[order], heads)


def linked(g: Groups, document: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each document's distinct linked pairs as document and ``a * width + b``, and how often each stands there.

    ``document`` is that of each group, in ascending order. Ids that a group
    repeats are counted before they are paired.
    """
    is_a = g.side == 0
    a, a_times = _tallied(g.group[is_a] * width + g.ids[is_a])
    b, b_times = _tallied(g.group[~is_a] * width + g.ids[~is_a])
    heads = np.searchsorted(b // width, np.arange(len(document) + 1))
    partners = np.diff(heads)[a // width]
    left = np.repeat(np.arange(len(a)), partners)
    right = np.arange(len(left)) - np.repeat(np.cumsum(partners) - partners, partners) + heads[a // width][left]
    pair = a[left] % width * width + b[right] % width
    key, times = _tallied(document[a[left] // width] * width**2 + pair, a_times[left] * b_times[right])
    return key // width**2, key % width**2, times


_LINKS = pa.list_(pa.struct([("pair", pa.int64()), ("times", pa.int64())]))
_ALIGNED = "n_a long, n_b long, n_groups long, n_links long, groups string, links array<struct<pair: long, times: long>>"


def _aligned_texts(texts: list[str | None], vocabulary: bytes, model: bytes) -> list[pa.Array]:
    """The columns of ``_ALIGNED`` for some texts."""
    a, b, written = _sides(vocabulary, model)
    filled = [t or "" for t in texts]
    a_ids, b_ids = a.encode(filled), b.encode(filled)
    for k, text in enumerate(filled):
        whole = b" " + text.encode()
        if not text or any(b"".join(map(s.entries.__getitem__, ids[k])) != whole for s, ids in ((a, a_ids), (b, b_ids))):
            a_ids[k], b_ids[k] = [], []
    n_a, n_b = (np.array([len(x) for x in ids]) for ids in (a_ids, b_ids))
    n = len(texts)
    if not n_a.sum():
        none = pa.array(np.zeros(n, np.int64))
        return [none, none, none, none, pa.array([""] * n), pa.array([[]] * n, _LINKS)]
    flat_a, flat_b = (np.fromiter(chain.from_iterable(ids), np.int64) for ids in (a_ids, b_ids))
    g = coalesced(flat_a, flat_b, a.sizes[flat_a], b.sizes[flat_b])

    tokens = np.concatenate([[0], np.cumsum(n_a + n_b)])
    heads = runs(g.group)
    document = np.searchsorted(tokens, heads, side="right") - 1
    mark = np.zeros(len(g.ids), np.int64)
    mark[:-1][g.side[1:] != g.side[:-1]] = 1
    mark[heads[1:] - 1] = 2
    mark[tokens[1:][n_a > 0] - 1] = 3
    shown = written[g.ids + np.where(g.side == 1, len(a.entries), 0) + mark * (len(written) // 4)].tolist()
    groups = ["".join(shown[x:y]) for x, y in zip(tokens[:-1], tokens[1:], strict=True)]

    width = max(len(a.entries), len(b.entries))
    owner, pair, times = linked(g, document, width)
    offsets = np.searchsorted(owner, np.arange(n + 1)).astype(np.int32)
    links = pa.StructArray.from_arrays([pa.array(pair // width << 32 | pair % width), pa.array(times)], ["pair", "times"])
    n_links = np.bincount(owner, times, n).astype(np.int64)
    counts = [n_a, n_b, np.bincount(document, minlength=n), n_links]
    return [*map(pa.array, counts), pa.array(groups), pa.ListArray.from_arrays(pa.array(offsets), links, type=_LINKS)]


def _align(tokenizers):
    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, SLICE_BYTES):
                columns = _aligned_texts(part.column("text").to_pylist(), *tokenizers.value)
                names = ["doc_id", *(c.split()[0] for c in _ALIGNED.split(", ")[:6])]
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), *columns], names)

    return align


def aligned(docs: DataFrame, vocabulary: str, model: str) -> DataFrame:
    """Align the tokens of every ``text``, given the two tokenizers' files, which only the driver reads.

    Returns ``doc_id``, the numbers of tokens, groups and links, the ``groups`` as
    text (``a1,a2|b1;a3|b2,b3``: ids of both sides in their order), and ``links``,
    each distinct pair (the A id in the upper 32 bits, the B id in the lower ones)
    with the number of ``times`` it is linked.
    """
    files = []
    for path in (vocabulary, model):
        with open(path, "rb") as file:
            files.append(file.read())
    tokenizers = docs.sparkSession.sparkContext.broadcast(tuple(files))
    rows = docs.select("doc_id", "text")
    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(_align(tokenizers), f"doc_id {kind}, {_ALIGNED}")


def pair_counts(links: DataFrame) -> DataFrame:
    """For each linked ``pair`` the number of ``documents`` that hold it, and whether it is the ``best`` of its A id."""
    counts = saved(links.groupBy("pair").agg(F.count("*").alias("documents")), "pair-counts")
    a = F.shiftright("pair", 32)
    most = counts.groupBy(a.alias("a")).agg(F.max("documents").alias("most"))  # at most one row for each id of A
    return counts.join(F.broadcast(most), a == F.col("a")).select("pair", "documents", (F.col("documents") == F.col("most")).alias("best"))


def with_link_counts(alignments: DataFrame) -> DataFrame:
    """Alignments with ``n_best``, the links that are their A id's most frequent, and ``count_sum``, all links' counts.

    ``alignments`` is a saved result of ``aligned``, in which ``row`` tells the rows apart.
    """
    links = alignments.select("row", F.inline("links"))
    counts = saved(pair_counts(links), "pairs")
    least = FREQUENT_SHARE * (counts.agg(F.sum("documents")).first()[0] or 0)
    frequent = F.broadcast(counts.where(F.col("documents") >= least))  # at most 1 / FREQUENT_SHARE rows
    rare = counts.where(F.col("documents") < least)
    found = [links.join(frequent, "pair"), links.join(frequent, "pair", "left_anti").join(rare, "pair")]
    sums = [
        part.groupBy("row").agg(
            F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("n_best"),
            F.sum(F.col("times") * F.col("documents")).alias("count_sum"),
        )
        for part in found
    ]
    both = sums[0].unionByName(sums[1]).groupBy("row").agg(F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum"))
    return alignments.drop("links").join(both, "row", "left").na.fill(0, ["n_best", "count_sum"])


def document_alignments(spark: SparkSession, folder: str) -> DataFrame:
    """Aligned tokens of all ``documents`` for the two public tokenizers in the folder that TOKENIZER_DIR names."""
    files = (os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model"))
    found = aligned(read(spark, folder, "documents"), *files)
    checksum = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    found = found.withColumn("groups_sha256", checksum).drop("groups").withColumn("row", F.monotonically_increasing_id())
    return with_link_counts(saved(found, "alignments")).select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"
    )
