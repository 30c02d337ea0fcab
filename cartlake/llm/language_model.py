"""Text probabilities from a log-frequency Bloom filter of n-gram counts.

The filter holds, for each pair of neighbouring words, one entry for every step
of its quantised count. A count is read back by probing for higher and higher
steps until one is missing. Counts are rounded down, so the probabilities of the
words after a given word add up to at most one, false hits of the filter aside.

The probability of word w after word v is smoothed towards the share of w:
``(count(v w) + PRIOR * share(w)) / (count(v) + PRIOR)``. Over a whole text
every factor needs counts of one word and one pair only: the divisor of v is
taken where v itself is counted.

The filter holds every pair of the corpus. Pairs and words from a fixed share of
all tokens on are few, however large the corpus, and every worker holds them. The
rest of the filter is divided by hash, and the probes for it are brought to its
parts. Both use the same steps, so a score does not depend on where it was found.

Beside the model's score stands an exact unigram score.

Null and empty texts have one token, the end of the text. Rows that repeat an id
are scored on their own. Columns other than ``doc_id`` and ``text`` play no part.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartlake.llm.packing import runs, sliced, split, unpack
from cartlake.llm.tables import read, saved, text_key
from cartlake.llm.words import mix, words

#: Added to every count of the unigram score.
SMOOTHING = 0.1
#: Least share of all tokens for words and pairs whose counts every worker holds.
COMMON_SHARE = 2**-20
#: Ratio of two steps of a quantised count, and probes of each entry.
STEP, PROBES = 1.25, 7
#: Bits of each entry. A false hit among common pairs gives a large count, so they take more.
RARE_BITS, COMMON_BITS = 14, 28
#: Weight of a word's overall share, in occurrences of the word before it.
PRIOR = 100.0
#: Text bytes for each part into which counting is divided.
PART_BYTES = 16 << 20

END = np.uint64(0x5851F42D4C957F2D)
_PAIR = np.uint64(0xD1342543DE82EF95)
#: The upper bits of an n-gram's hash choose its part.
_LOWER = np.uint64(40)


class Tokens(NamedTuple):
    """Words and text ends of a batch, and where each text's tokens start."""

    hashes: np.ndarray
    offsets: np.ndarray


def tokens(texts: pa.Array) -> Tokens:
    """The words of each text and one end."""
    w = words(texts)
    offsets = w.offsets + np.arange(len(w.offsets))
    out = np.empty(offsets[-1], np.uint64)
    ends = offsets[1:] - 1
    is_word = np.ones(len(out), bool)
    is_word[ends] = False
    out[is_word], out[ends] = w.hashes, END
    return Tokens(out, offsets)


def _parts(grams: np.ndarray, parts: int) -> np.ndarray:
    return (grams >> _LOWER) % np.uint64(parts)


def _within(known: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each hash is or would be in a sorted array, and whether it is there."""
    low = np.minimum(np.searchsorted(known, hashes), len(known) - 1)
    return low, known[low] == hashes


def pairs(t: Tokens, common: np.ndarray) -> np.ndarray:
    """Hash of each token with the one before it. Pairs of a rare word are in the word's part; those of a common one are spread over all parts."""
    before = np.zeros(len(t.hashes), np.uint64)
    before[1:] = t.hashes[:-1]
    before[t.offsets[:-1]] = 0
    grams = mix(before * _PAIR + t.hashes)
    beside = (t.hashes >> _LOWER << _LOWER) | (grams & np.uint64((1 << 40) - 1))
    return np.where(common, grams, beside)


class CountFilter(NamedTuple):
    """Quantised n-gram counts: the bits of all parts in a row, and where each part's bits start."""

    bits: np.ndarray
    starts: np.ndarray
    least: float

    def count(self, grams: np.ndarray) -> np.ndarray:
        """Counts rounded down to a step; 0 for n-grams that are not held."""
        grams, which = np.unique(grams, return_inverse=True)
        part = _parts(grams, len(self.starts) - 1).astype(np.int64)
        base, size = self.starts[part], (self.starts[part + 1] - self.starts[part]).astype(np.uint64)
        step = np.zeros(len(grams), np.int64)
        held = np.flatnonzero(size)
        while len(held):
            held = self._holds(grams, base, size, held, step[held] + 1)
            step[held] += 1
        return np.where(step > 0, self.least * STEP ** (step - 1.0), 0.0)[which]

    def _holds(self, grams, base, size, asked, step) -> np.ndarray:
        """Those of the asked n-grams that are held at the given step."""
        h = _entry(grams[asked], step)
        for k in range(PROBES):
            at = base[asked] + _probe(h, k, size[asked])
            there = (self.bits[at >> 3] >> (at & 7).astype(np.uint8)) & 1 == 1
            asked, h = asked[there], h[there]
        return asked


def _entry(grams: np.ndarray, step: np.ndarray | int) -> np.ndarray:
    return mix(grams + np.uint64(0x9E3779B97F4A7C15) * np.asarray(step).astype(np.uint64))


def _probe(entries: np.ndarray, k: int, size: np.ndarray | np.uint64) -> np.ndarray:
    return ((entries + np.uint64(k) * (entries >> np.uint64(31) | np.uint64(1))) % size).astype(np.int64)


def filter_part(grams: np.ndarray, counts: np.ndarray, least: float, entry_bits: int) -> bytes:
    """Bits of one part of the filter, for the n-grams counted ``least`` times or more."""
    held = counts >= least
    steps = 1 + np.floor(np.log(counts[held] / least) / np.log(STEP) + 1e-9).astype(np.int64)
    size = -(-int(steps.sum()) * entry_bits // 8) * 8
    bits = np.zeros(size, np.uint8)
    for step in range(1, int(steps.max(initial=0)) + 1):
        entries = _entry(grams[held][steps >= step], step)
        for k in range(PROBES):
            bits[_probe(entries, k, np.uint64(size))] = 1
    return np.packbits(bits, bitorder="little").tobytes()


def _counted(grams: np.ndarray, parts: int) -> pa.RecordBatch:
    grams = np.sort(grams)
    heads = runs(grams) if len(grams) else np.empty(0, np.int64)
    counts = np.diff(np.append(heads, len(grams)))
    grams = grams[heads]
    return split(_parts(grams, parts), gram=grams, count=counts.astype(np.int64))


def _merged(group: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    r = unpack(group.column("records"))
    order = np.argsort(r["gram"])
    grams = r["gram"][order]
    heads = runs(grams)
    return grams[heads], np.add.reduceat(r["count"][order], heads)


def _count_words(parts: int):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in sliced(batches):
            yield _counted(tokens(part.column("text")).hashes, parts)

    return count


def _merge_words(group: pa.Table) -> pa.Table:
    grams, counts = _merged(group)
    packed = split(np.zeros(len(grams)), gram=grams, count=counts)
    return pa.table({
        "part": group.column("part")[:1], "records": packed.column("records"),
        "tokens": pa.array([int(counts.sum())]), "distinct": pa.array([len(grams)]),
    })


def _common_words(least: float):
    def pick(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for blob in batch.column("records"):
                r = unpack([blob])
                use = (r["count"] >= least) | (r["gram"] == END)
                yield pa.RecordBatch.from_arrays([pa.array(r["gram"][use].view(np.int64)), pa.array(r["count"][use])], ["gram", "count"])

    return pick


def _count_pairs(parts: int, common: np.ndarray):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in sliced(batches):
            t = tokens(part.column("text"))
            yield _counted(pairs(t, _within(common, t.hashes)[1]), parts)

    return count


def _build_filter(least: float):
    def build(group: pa.Table) -> pa.Table:
        grams, counts = _merged(group)
        rare = counts < least
        return pa.table({
            "part": group.column("part")[:1],
            "common": pa.array([filter_part(grams[~rare], counts[~rare], least, COMMON_BITS)], pa.binary()),
            "rare": pa.array([filter_part(grams[rare], counts[rare], 1.0, RARE_BITS)], pa.binary()),
        })

    return build


class Model(NamedTuple):
    """What every worker holds: exact counts of common words, the filter of common pairs and the corpus totals."""

    words: np.ndarray
    counts: np.ndarray
    pairs: CountFilter
    tokens: int
    distinct: int

    @property
    def smoothed_total(self) -> float:
        return self.tokens + SMOOTHING * (self.distinct + 1)


def log_factors(pair: np.ndarray, alone: np.ndarray, total: float) -> np.ndarray:
    """log10 of what each token adds to its text's probability, from the counts of its pair and of itself.

    That is its own dividend and the divisor of the word after it. The end of a
    text stands for the start, which is counted as often.
    """
    share = (alone + SMOOTHING) / total
    return np.log10((np.minimum(pair, alone) + PRIOR * share) / (alone + PRIOR))


_PROBES = "part long, records binary, sums binary"


def _score(model, parts: int):
    """Sums over the tokens that the worker can score, and the others as probes for their parts."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        m: Model = model.value
        for part in sliced(batches):
            t = tokens(part.column("text"))
            low, common = _within(m.words, t.hashes)
            grams, counts = pairs(t, common), m.counts[low]
            pair = np.zeros(len(grams))
            pair[common] = m.pairs.count(grams[common])
            here = pair > 0
            text = part.column("text_key").to_numpy()
            sums = _summed(
                np.repeat(text, np.diff(t.offsets)), parts, copies=(t.hashes == END).astype(np.int64), n=np.ones(len(grams), np.int64), known=(common & (counts > 0)).astype(np.int64),
                base=np.where(common, np.log10(counts + SMOOTHING), 0.0), score=np.where(here, log_factors(pair, counts, m.smoothed_total), 0.0),
            )
            yield pa.RecordBatch.from_arrays([sums.column("part"), pa.nulls(sums.num_rows, pa.binary()), sums.column("records")], ["part", "records", "sums"])
            # Rare words first: then the columns compress well.
            at = np.concatenate([np.flatnonzero(~common), np.flatnonzero(common & ~here)])
            asked = split(
                _parts(grams[at], parts), gram=grams[at], word=np.where(common, np.uint64(0), t.hashes)[at],
                count=np.where(common, counts, -1)[at], text=np.repeat(text, np.diff(t.offsets))[at],
            )
            yield pa.RecordBatch.from_arrays([*asked.columns, pa.nulls(asked.num_rows, pa.binary())], ["part", "records", "sums"])

    return score


def _answer(parts: int, total: float):
    def answer(key, asked: pa.Table, held: pa.Table) -> pa.Table:
        """Look up the probes of one part, and add up the results and the sums that came along by text."""
        found = asked.filter(pc.is_valid(asked.column("sums"))).select(["part", "sums"]).rename_columns(["part", "records"]).to_batches()
        probes = asked.column("records").drop_null()
        if len(probes):
            a = unpack(probes)
            counts = a["count"]
            rare = np.flatnonzero(counts < 0)
            known = held.column("records").drop_null()
            if len(known):
                h = unpack(known)
                low, there = _within(h["gram"], a["word"][rare])
                counts[rare] = np.where(there, h["count"][low], 0)
            else:
                counts[rare] = 0
            bits = np.frombuffer(b"".join(held.column("rare").drop_null().to_pylist()) + b"\0", np.uint8)
            pair = CountFilter(bits, np.array([0, 8 * (len(bits) - 1)]), 1.0).count(a["gram"])
            base, is_known = np.zeros(len(counts)), np.zeros(len(counts), np.int64)
            base[rare], is_known[rare] = np.log10(counts[rare] + SMOOTHING), counts[rare] > 0
            none = np.zeros(len(counts), np.int64)
            found.append(_summed(a["text"], parts, copies=none, n=none, known=is_known, base=base, score=log_factors(pair, counts, total)))
        return pa.Table.from_batches(found, pa.schema([("part", pa.int64()), ("records", pa.binary())]))

    return answer


def _summed(text: np.ndarray, parts: int, **values: np.ndarray) -> pa.RecordBatch:
    order = np.argsort(text, kind="stable")
    heads = runs(text[order])
    sums = {k: np.add.reduceat(v[order], heads) for k, v in values.items()}
    text = text[order][heads]
    return split(mix(text.view(np.uint64)) % np.uint64(parts), text=text, **sums)


def _texts(group: pa.Table) -> pa.Table:
    r = unpack(group.column("records"))
    total = unpack(_summed(r.pop("text"), 1, **r).column("records"))
    # Copies of a text add up under its key, so each takes its share.
    n = total["copies"]
    return pa.table({
        "text_key": total["text"], "n_tokens": total["n"] // n, "n_known": total["known"] // n, "base": total["base"] / n, "score": total["score"] / n,
    })


def scores(docs: DataFrame, held_out: Column) -> DataFrame:
    """Train on the rows where ``held_out`` is false and score all of them.

    Returns ``doc_id``, ``held_out``, ``n_tokens``, ``n_known``,
    ``train_tokens``, ``base_score`` and ``score``.
    """
    spark = docs.sparkSession
    rows = docs.select("doc_id", "text", held_out.alias("held_out"), text_key().alias("text_key"))
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = 1 + int(size) // PART_BYTES
    train = rows.where("not held_out").select("text")
    packed = "part long, records binary"
    vocabulary = saved(
        train.mapInArrow(_count_words(parts), packed).groupBy("part").applyInArrow(_merge_words, packed + ", tokens long, distinct long"),
        "vocabulary",
    )
    total, distinct = (int(x or 0) for x in vocabulary.agg(F.sum("tokens"), F.sum("distinct")).first())
    common = vocabulary.select("records").mapInArrow(_common_words(COMMON_SHARE * total), "gram long, count long").toPandas()
    words, counts = common["gram"].to_numpy(np.int64).view(np.uint64), common["count"].to_numpy(np.int64)
    order = np.argsort(words)
    words, counts = (words[order], counts[order]) if len(words) else (np.array([END]), np.zeros(1, np.int64))

    # Common pairs start at a whole step, so that their counts are rounded as those of rare ones.
    least = STEP ** max(0.0, np.ceil(np.log(max(1.0, COMMON_SHARE * total)) / np.log(STEP)))
    ngrams = saved(
        train.mapInArrow(_count_pairs(parts, words), packed).groupBy("part").applyInArrow(_build_filter(least), "part long, common binary, rare binary"),
        "n-grams",
    )
    built = ngrams.select("part", "common").toArrow().to_pydict()
    bits = dict(zip(built["part"], built["common"], strict=True))
    pieces = [np.frombuffer(bits.get(p, b""), np.uint8) for p in range(parts)]
    starts = np.concatenate([[0], np.cumsum([8 * len(p) for p in pieces])]).astype(np.int64)
    whole = CountFilter(np.concatenate([*pieces, np.zeros(1, np.uint8)]), starts, least)
    model = Model(words, counts, whole, total, distinct)

    probes = rows.select("text", "text_key").mapInArrow(_score(spark.sparkContext.broadcast(model), parts), _PROBES)
    held = vocabulary.select("part", "records").unionByName(ngrams.select("part", "rare"), allowMissingColumns=True)
    texts = (
        probes.groupBy("part").cogroup(held.groupBy("part")).applyInArrow(_answer(parts, model.smoothed_total), packed)
        .groupBy("part").applyInArrow(_texts, "text_key long, n_tokens long, n_known long, base double, score double")
    )
    return rows.select("doc_id", "held_out", "text_key").join(texts, "text_key").select(
        "doc_id", "held_out", "n_tokens", "n_known", F.lit(total).cast("long").alias("train_tokens"),
        (F.col("base") - F.col("n_tokens") * float(np.log10(model.smoothed_total))).alias("base_score"), "score",
    )


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Scores of the whole ``documents`` table; a tenth of the rows, by a checksum of the id, is held out."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 10 == 0, F.lit(False))
    return scores(read(spark, folder, "documents"), held_out)
