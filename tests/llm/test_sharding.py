"""Shards against a plain loop of the jump algorithm, and the laws that hold for any rows."""

import struct
import zlib
from collections import Counter, defaultdict

import pytest
import xxhash

from cartlake.llm import sharding


def plain_shard(key, shards):
    """Jump from stop to stop until one lies beyond the last shard."""
    at, on, step = -1, 0, 0
    while on < shards:
        step += 1
        seed = 42 if key is None else xxhash.xxh64_intdigest(struct.pack("<q", key), 42)
        draw = ((xxhash.xxh64_intdigest(struct.pack("<i", step), seed) >> 33) + 1) / 2**31
        at, on = on, int((on + 1) / draw)
    return at


@pytest.mark.parametrize("shards", [1, 2, 8, 100])
def test_shards_match_the_plain_loop(spark, shards):
    keys = [None, 0, -1, 2**63 - 1, *range(1000, 1500)]
    rows = spark.createDataFrame([(k,) for k in keys], "id long")
    found = {r["id"]: (r["shard"], r["grown_shard"]) for r in sharding.sharded(rows, "id", shards).collect()}
    assert found == {k: (plain_shard(k, shards), plain_shard(k, shards + 1)) for k in keys}


def test_new_shards_take_rows_only_into_themselves(spark):
    rows = sharding.sharded(spark.range(40000), "id", 8)
    sizes = Counter(r["shard"] for r in rows.collect())
    assert set(sizes) == set(range(8)) and all(abs(n - 5000) < 350 for n in sizes.values())
    moved = rows.where("grown_shard != shard")
    assert {r["grown_shard"] for r in moved.select("grown_shard").distinct().collect()} == {8}
    assert abs(moved.count() - 40000 / 9) < 350


def test_no_shards(spark):
    with pytest.raises(ValueError):
        sharding.sharded(spark.range(1), "id", 0)


def test_slots_have_no_gaps(spark, tmp_path, monkeypatch):
    """One id holds a third of all rows; blocks are small, so shards span many of them."""
    monkeypatch.setattr(sharding, "BLOCK", 16)
    # Made up for the test: null and empty texts, repeated ids, columns called like the result's.
    rows = [(None if k % 50 == 0 else 7 if k % 3 == 0 else k, [None, "", "é", "word " * 40][k % 4], 1, "x") for k in range(1000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, slot int, shard string").repartition(5)
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    found = sharding.document_shards(spark, str(tmp_path)).collect()
    slots = defaultdict(list)
    for r in found:
        slots[r["shard"]].append(r["slot"])
    assert len(found) == 1000 and all(sorted(s) == list(range(len(s))) for s in slots.values())
    texts = ("", "é", "word " * 40)
    assert {(r["size"], r["text_crc32"]) for r in found} == {(len(t.encode()) + 1, zlib.crc32(t.encode())) for t in texts}


def test_empty_table(spark, tmp_path):
    spark.createDataFrame([], "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    assert sharding.document_shards(spark, str(tmp_path)).count() == 0
