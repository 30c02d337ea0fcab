"""Exact removal of repeated passages by longest previous factors in suffix order.

Every 50-byte stretch that also starts in a document with a smaller id is cut,
so the first copy of a passage stays. In suffix order, the longest match of a
suffix in an earlier document lies at the nearest suffix before or after it that
starts in such a document. If one of the two shares 50 bytes, its longest previous
factor is long enough to be cut.

One suffix array over a whole corpus would not fit a cluster's disks, so the
order is built in parts. Each suffix goes to the part of its anchor, the
16 bytes with the smallest hash among its first 50. Equal suffixes have equal
anchors and so always meet. Neighbouring suffixes mostly share an anchor and
travel as one short piece of text. Inside a part, a hash of their first 50 bytes
leaves out suffixes that only one document has; the others are sorted by their
text.

A passage that very many documents share does not crowd its part: copies inside
one batch are settled there, and only the first of them is sent on.

Null texts count as empty and are not changed. Rows that repeat an id are
judged as documents of equal rank: they lose nothing to one another. Rows
without an id rank after all others. Other columns are kept, whatever they are called.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cartlake.llm.packing import pack, runs, unpack
from cartlake.llm.tables import join_to_large, read, saved, text_key, unused
from cartlake.llm.words import prefix_sums, text_bytes, window_hashes

#: Shortest passage that is cut, in bytes.
LENGTH = 50
ANCHOR = 16
#: Text bytes that are cut into pieces at once, and bytes of pieces in one part.
CHUNK, PART = 3 << 20, 20 << 20
#: Suffixes whose anchors are found at once.
BLOCK = 1 << 18
#: Suffixes that are sorted at once; more only if they share their first 8 bytes.
SORTED = 1 << 18
NO_ID = np.int64(2**63 - 1)


def _anchors(sums: np.ndarray, n: int) -> np.ndarray:
    """For each of n suffixes the place of its anchor; of equal hashes the first counts."""
    return np.concatenate([_some_anchors(sums, a, min(BLOCK, n - a)) for a in range(0, n, BLOCK)])


def _some_anchors(sums: np.ndarray, first: int, n: int) -> np.ndarray:
    at = np.arange(first, first + n + LENGTH - ANCHOR)
    low = window_hashes(sums, at, at + ANCHOR)
    low = (low & np.uint64(0xFFFFFFFF00000000)) | at.astype(np.uint64)
    width, wanted = 1, LENGTH - ANCHOR + 1
    while 2 * width <= wanted:
        low = np.minimum(low[:-width], low[width:])
        width *= 2
    if width < wanted:
        low = np.minimum(low[: n + wanted - width][:n], low[wanted - width :][:n])
    return (low[:n] & np.uint64(0xFFFFFFFF)).astype(np.int32)


def _first_copies(hashes: np.ndarray, rank: np.ndarray) -> np.ndarray:
    """The smallest rank among all entries with the same hash."""
    order = np.lexsort((rank, hashes))
    starts = runs(hashes[order])
    least = np.empty_like(rank)
    least[order] = np.repeat(rank[order][starts], np.diff(np.append(starts, len(order))))
    return least


def previous_smaller(values: np.ndarray) -> np.ndarray:
    """For each value the place of the nearest smaller one before it, or -1."""
    at = np.arange(len(values)) - 1
    left = np.flatnonzero((at >= 0) & (values[at] >= values)) if len(values) else at
    while len(left):  # what lies between a value and its place so far is never smaller
        at[left] = at[at[left]]
        left = left[(at[left] >= 0) & (values[at[left]] >= values[left])]
    return at


def has_previous_factor(text: np.ndarray, places: np.ndarray, document: np.ndarray) -> np.ndarray:
    """Whether the first bytes of each suffix also start in a smaller document.

    ``places`` are where the suffixes start in ``text``, ``document`` the rank of each.
    """
    found = np.zeros(len(places), bool)
    if not len(places):
        return found
    head = np.zeros(len(places), np.uint64)
    for k in range(8):
        head = head << np.uint64(8) | text[places + k]
    order = np.argsort(head, kind="stable")
    heads = runs(head[order])
    # Cut the order into runs of about equal length, never between suffixes with the same head.
    cuts = heads[np.unique(np.searchsorted(heads, np.arange(0, len(order), SORTED)).clip(max=len(heads) - 1))]
    for a, b in zip(cuts, [*cuts[1:], len(order)], strict=True):
        some = order[a:b]
        starts = text[places[some][:, None] + np.arange(LENGTH)].view(f"S{LENGTH}").ravel()
        by_text = np.argsort(starts, kind="stable")
        some, starts = some[by_text], starts[by_text]
        alike = np.cumsum(np.concatenate([[True], starts[1:] != starts[:-1]]))
        before = previous_smaller(document[some])
        after = len(some) - 1 - previous_smaller(document[some][::-1])[::-1]
        found[some] = ((before >= 0) & (alike[before] == alike)) | (
            (after < len(some)) & (alike[after.clip(max=len(some) - 1)] == alike)
        )
    return found


def _shared(keys: np.ndarray, rank: np.ndarray) -> np.ndarray:
    """Entries whose key stands at more than one rank, in ascending order."""
    order = np.argsort(keys)
    heads = runs(keys[order])
    ends = np.append(heads[1:], len(order))
    shared = np.minimum.reduceat(rank[order], heads) < np.maximum.reduceat(rank[order], heads)
    return np.sort(order[_stretches(heads[shared], (ends - heads)[shared])])


def _stretches(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """All positions of stretches given by start and size, one after another."""
    before = np.cumsum(sizes) - sizes
    return np.repeat(starts - before, sizes) + np.arange(int(sizes.sum()))


def _cut_pieces(parts: int):
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = text_bytes(batch.column("text"))
            rank = batch.column("doc_id").fill_null(NO_ID).to_numpy(zero_copy_only=False)
            copy = batch.column("copy").to_numpy(zero_copy_only=False)
            for a in range(0, max(0, len(data) - LENGTH + 1), CHUNK):
                yield from _chunk(data, offsets, rank, copy, a, min(a + CHUNK, len(data) - LENGTH + 1), parts)
                pa.default_memory_pool().release_unused()  # workers stay alive, and later stages need the room

    return cut


def _chunk(data, offsets, rank, copy, a, b, parts) -> Iterator[pa.RecordBatch]:
    """Pieces of text with the suffixes that start from a to before b."""
    near = data[a : b + LENGTH - 1]
    sums = prefix_sums(near)
    anchor = _anchors(sums, b - a)
    row = np.arange(*(np.searchsorted(offsets, [a, b - 1], "right") + [-1, 0]), dtype=np.int32)
    low = np.clip(offsets[row], a, b)
    sizes = np.maximum(np.minimum(offsets[row + 1] - LENGTH + 1, b) - low, 0)
    inside, own = _stretches(low - a, sizes), np.repeat(row, sizes)
    if not len(inside):
        return
    begins = runs(anchor[inside], own, inside - np.arange(len(inside)))
    start, own = inside[begins], own[begins]
    size = np.diff(np.append(begins, len(inside)))
    at = anchor[start]
    part = (window_hashes(sums, at, at + ANCHOR) % np.uint64(parts)).astype(np.int64)
    whole = window_hashes(sums, start, start + size + LENGTH - 1)
    first = a + start - offsets[own]
    known = _first_copies(whole, rank[own]) < rank[own]  # an earlier copy lies in this chunk
    order = np.lexsort((start, known, part))
    cuts = np.append(runs(part[order]), len(order))
    keys, sent, settled = [], [], []
    for lo, hi in zip(cuts[:-1], cuts[1:], strict=True):
        mine = order[lo:hi]
        new, old = mine[~known[mine]], mine[known[mine]]
        keys.append(int(part[mine[0]]))
        sent.append((
            near[_stretches(start[new], size[new] + LENGTH - 1)].tobytes(),
            pack(rank=rank[own[new]], copy=copy[own[new]], first=first[new].astype(np.int32),
                  size=size[new].astype(np.uint8), anchor=(at[new] - start[new]).astype(np.uint8)),
        ))
        settled.append(pack(rank=rank[own[old]], copy=copy[own[old]], first=first[old].astype(np.int32),
                             last=(first[old] + size[old] - 1).astype(np.int32)))
    yield pa.RecordBatch.from_arrays(
        [pa.array(keys, pa.int64()), pa.array([pa.compress(t, "zstd", asbytes=True) for t, _ in sent], pa.binary()),
         pa.array([len(t) for t, _ in sent], pa.int32()), pa.array([p for _, p in sent], pa.binary()), pa.array(settled, pa.binary())],
        ["part", "pieces", "bytes", "places", "settled"],
    )


def _find_earlier(parts: int):
    def find(group: pa.Table) -> pa.Table:
        old = unpack(group.column("settled"))
        found = [tuple(old[k] for k in ("rank", "copy", "first", "last"))]
        new = unpack(group.column("places"))
        if len(new["rank"]):
            texts = [
                np.frombuffer(pa.decompress(t.as_buffer(), n.as_py(), "zstd"), np.uint8)
                for t, n in zip(group.column("pieces"), group.column("bytes"), strict=True)
            ]
            found.append(_earlier(texts, **new))
        rank, copy, first, last = (np.concatenate(x) for x in zip(*found, strict=True))
        home = rank.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(33)
        home = (home % np.uint64(parts)).astype(np.int64)
        order = np.lexsort((first, copy, rank, home))
        cuts = np.append(runs(home[order]), len(order)) if len(order) else np.zeros(1, int)
        blobs = [
            pack(rank=rank[o], copy=copy[o], first=first[o], last=last[o])
            for o in (order[a:b] for a, b in zip(cuts[:-1], cuts[1:], strict=True))
        ]
        return pa.table({"home": pa.array(home[order][cuts[:-1]], pa.int64()), "spans": pa.array(blobs, pa.binary())})

    return find


def _earlier(texts, rank, copy, first, size, anchor):
    """Suffixes of a part whose first bytes also start in a document of smaller rank."""
    size, anchor = size.astype(np.int64), anchor.astype(np.int64)
    length = size + LENGTH - 1
    anchors, wholes, k = [], [], 0
    for text in texts:
        n = np.searchsorted(np.cumsum(length[k:]), len(text), "right") if len(text) else 0
        start = np.cumsum(length[k : k + n]) - length[k : k + n]
        sums = prefix_sums(text)
        anchors.append(window_hashes(sums, start + anchor[k : k + n], start + anchor[k : k + n] + ANCHOR))
        wholes.append(window_hashes(sums, start, start + length[k : k + n]))
        k += n
    anchors, wholes, text = np.concatenate(anchors), np.concatenate(wholes), np.concatenate(texts)
    start = np.cumsum(length) - length

    use = _shared(anchors, rank)
    if not len(use):
        return rank[:0], copy[:0], first[:0], first[:0]
    least = _first_copies(wholes[use], rank[use])

    # Suffixes of one copy of each distinct piece, which counts for the smallest document that has it.
    _, one, piece = np.unique(wholes[use], return_index=True, return_inverse=True)
    suffixes = size[use[one]]
    hashes = []
    chunk = np.cumsum(length[use[one]]) // CHUNK
    for pieces in np.split(use[one], np.flatnonzero(np.diff(chunk)) + 1):
        sums = prefix_sums(text[_stretches(start[pieces], length[pieces])])
        at = _stretches(np.cumsum(length[pieces]) - length[pieces], size[pieces])
        hashes.append(window_hashes(sums, at, at + LENGTH))
    document = np.repeat(least[one], suffixes)
    repeated = _shared(np.concatenate(hashes), document)
    earlier = np.zeros(len(document), bool)
    earlier[repeated] = has_previous_factor(text, _stretches(start[use[one]], suffixes)[repeated], document[repeated])

    # Each piece takes what its copy found; all of it if the piece itself has an earlier copy.
    begin = np.cumsum(suffixes) - suffixes
    hit = earlier[_stretches(begin[piece], size[use])] | np.repeat(least < rank[use], size[use])
    owner = np.repeat(np.arange(len(use)), size[use])
    offset = _stretches(first[use].astype(np.int64), size[use])
    hits = np.flatnonzero(hit)
    if not len(hits):
        return rank[:0], copy[:0], first[:0], first[:0]
    heads = runs(owner[hits], hits - np.arange(len(hits)))
    stop = np.append(heads[1:], len(hits)) - 1
    own = use[owner[hits[heads]]]
    return rank[own], copy[own], offset[hits[heads]].astype(np.int32), offset[hits[stop]].astype(np.int32)


def _merge_spans(group: pa.Table) -> pa.Table:
    """One row for each document, with the maximal runs of bytes to cut."""
    s = unpack(group.column("spans"))
    order = np.lexsort((s["first"], s["copy"], s["rank"]))
    rank, copy = s["rank"][order], s["copy"][order]
    start, end = s["first"][order].astype(np.int64), s["last"][order].astype(np.int64) + LENGTH
    if not len(rank):
        return pa.table({"rank": pa.array([], pa.int64()), "copy": pa.array([], pa.int32()), "cuts": pa.array([], pa.binary())})
    docs = runs(rank, copy)
    doc = np.repeat(np.arange(len(docs)), np.diff(np.append(docs, len(rank))))
    far = np.int64(2**33)
    reach = np.maximum.accumulate(end + doc * far)
    new = np.ones(len(rank), bool)
    new[1:] = start[1:] + doc[1:] * far > reach[:-1]
    heads = np.flatnonzero(new)
    last = np.append(heads[1:], len(rank)) - 1
    cuts = np.stack([start[heads], reach[last] - doc[last] * far], 1).astype(np.int32)
    bounds = np.append(np.searchsorted(doc[heads], np.arange(len(docs))), len(heads))
    return pa.table({
        "rank": rank[docs], "copy": pa.array(copy[docs], pa.int32()),
        "cuts": pa.array([cuts[a:b].tobytes() for a, b in zip(bounds[:-1], bounds[1:], strict=True)], pa.binary()),
    })


def _numbered(docs: DataFrame, copy: str) -> DataFrame:
    """``docs`` with a column ``copy``, which tells apart different texts under one id."""
    keys = docs.select("doc_id", text_key().alias("key")).distinct()
    repeated = saved(
        keys.join(keys.groupBy("doc_id").count().where("count > 1").select(F.col("doc_id").alias("id")), F.col("doc_id").eqNullSafe(F.col("id")))
        .select("id", "key", F.row_number().over(Window.partitionBy("id").orderBy("key")).alias("number")),
        "repeated-ids",
    )
    same = docs["doc_id"].eqNullSafe(repeated["id"]) & (F.xxhash64(F.coalesce(docs["text"], F.lit(""))) == repeated["key"])
    return join_to_large(docs, repeated, same, "left").select(
        *(docs[c] for c in docs.columns), F.coalesce(repeated["number"], F.lit(0)).alias(copy)
    )


def with_cuts(docs: DataFrame) -> DataFrame:
    """All columns of ``docs`` and, last, start and end of each run of bytes to cut, as 32-bit numbers; null if none.

    The last column is called ``_cuts``, with more underscores if ``docs`` has such a column.
    """
    copy, cuts = unused(docs.columns, "_copy"), unused(docs.columns, "_cuts")
    numbered = _numbered(docs, copy)
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = 1 + int(size) * 7 // 2 // PART
    spans = saved(
        numbered.select("doc_id", "text", F.col(copy).alias("copy"))
        .mapInArrow(_cut_pieces(parts), "part long, pieces binary, bytes int, places binary, settled binary")
        .groupBy("part")
        .applyInArrow(_find_earlier(parts), "home long, spans binary")
        .groupBy("home")
        .applyInArrow(_merge_spans, "rank long, copy int, cuts binary"),
        "repeated-passages",
    )
    spans = spans.select("rank", "copy", F.col("cuts").alias(cuts))
    same = (F.coalesce(numbered["doc_id"], F.lit(int(NO_ID))) == spans["rank"]) & (numbered[copy] == spans["copy"])
    return join_to_large(numbered, spans, same, "left", row_bytes=100).select(
        *(numbered[c] for c in docs.columns), spans[cuts]
    )


def _kept(text: str | None, cuts: bytes | None) -> tuple[bytes, bytes, int, int]:
    """The text's bytes, those left, how many are cut and in how many runs."""
    data = (text or "").encode()
    spans = np.frombuffer(cuts or b"", np.int32).reshape(-1, 2).tolist()
    left, at = [], 0
    for a, b in spans:
        left.append(data[at:a])
        at = b
    rest = b"".join([*left, data[at:]])
    return data, rest, len(data) - len(rest), len(spans)


def _digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for text, cuts in zip(batch.column("text"), batch.column(batch.num_columns - 1), strict=True):
            data, rest, removed, heads = _kept(text.as_py(), cuts.as_py())
            rows.append((len(data), removed, heads, hashlib.sha256(rest).hexdigest()))
        n, removed, heads, digest = zip(*rows, strict=True) if rows else ((), (), (), ())
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(n, pa.int64()), pa.array(removed, pa.int64()), pa.array(heads, pa.int64()), pa.array(digest, pa.string())],
            ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"],
        )


def _rewrite(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts without their cuts; a character that a cut has split is dropped."""
    for batch in batches:
        texts = [
            t.as_py() if not c.is_valid else _kept(t.as_py(), c.as_py())[1].decode(errors="ignore")
            for t, c in zip(batch.column("text"), batch.column(batch.num_columns - 1), strict=True)
        ]
        at = batch.schema.get_field_index("text")
        columns = batch.columns[:-1]
        columns[at] = pa.array(texts, pa.string())
        yield pa.RecordBatch.from_arrays(columns, batch.schema.names[:-1])


def without_repeats(docs: DataFrame) -> DataFrame:
    """The documents, all columns, with later copies of passages cut from ``text``."""
    found = with_cuts(docs)
    return found.mapInArrow(_rewrite, docs.schema)


def passage_report(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` and ``kept_sha256`` of every document."""
    return with_cuts(docs.select("doc_id", "text")).mapInArrow(
        _digest, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string"
    )


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Repeated passages in the whole ``documents`` table."""
    return passage_report(read(spark, folder, "documents"))
