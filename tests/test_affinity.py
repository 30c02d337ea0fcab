"""Co-view partners, co-purchase families, centrality, frequent sets and rules."""

from __future__ import annotations

import os
from collections import Counter, defaultdict

import numpy as np
import pytest

from cartlake import jobs
from cartlake.operators import baskets
from cartlake.plans import affinity
from conftest import assert_same_rows, duck

CASES = {
    "also_viewed_products": (jobs.also_viewed_products, affinity.ALSO_VIEWED_PRODUCTS_SQL),
    "frequent_itemsets": (jobs.frequent_itemsets, affinity.FREQUENT_ITEMSETS_SQL),
    "association_rules": (jobs.association_rules, affinity.ASSOCIATION_RULES_SQL),
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_against_reference_sql(spark, data_root, folder, name):
    tables = os.path.join(data_root, folder)
    job, sql = CASES[name]
    assert_same_rows(job(spark, tables), duck(tables, sql))


def _pairs(spark, tables):
    e = jobs.warehouse_events(spark, tables)
    return [tuple(r) for r in baskets.pair_counts(baskets.session_products(e, "purchase")).collect()]


def test_pairs_of_baskets_cut_into_blocks(spark):
    members = {("a", i) for i in range(7)} | {("b", i) for i in range(3, 12)} | {("c", 4)}
    df = spark.createDataFrame(sorted(members), "user_session string, product_id long")
    expected = Counter((i, j) for k, i in members for m, j in members if k == m and i > j)
    for block in (1, 2, 5, 100):
        got = {(r[0], r[1]): r[2] for r in baskets.pair_counts(df, block=block).collect()}
        assert got == expected


def test_one_basket_of_thousands_of_products(spark):
    df = spark.range(3000).selectExpr("'made up' AS user_session", "id AS product_id")
    pairs = baskets.pair_counts(df)
    assert pairs.selectExpr("count(*)", "min(cnt)", "max(cnt)").first() == (3000 * 2999 // 2, 1, 1)


def test_components_match_union_find(spark, sf01):
    pairs = _pairs(spark, sf01)
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b, _ in pairs:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = defaultdict(list)
    for node in list(parent):
        groups[find(node)].append(node)
    expected = {n: (min(g), len(g)) for g in groups.values() for n in g}
    got = {r["product_id"]: (r["component_id"], r["component_size"])
           for r in jobs.product_copurchase_components(spark, sf01).collect()}
    assert got == expected


def test_pagerank_matches_dense_power_iteration(spark, sf01):
    pairs = _pairs(spark, sf01)
    nodes = sorted({a for a, _, _ in pairs} | {b for _, b, _ in pairs})
    idx = {n: i for i, n in enumerate(nodes)}
    n = len(nodes)
    w = np.zeros((n, n))
    for a, b, c in pairs:
        w[idx[a], idx[b]] = w[idx[b], idx[a]] = c
    m = w / w.sum(axis=0, keepdims=True)
    r = np.full(n, 1.0 / n)
    for _ in range(2000):
        r = 0.15 / n + 0.85 * m @ r
    r = r / r.sum()
    got = {row["product_id"]: row["score"] for row in jobs.product_pagerank(spark, sf01).collect()}
    assert set(got) == set(nodes)
    for node in nodes:
        assert abs(got[node] - r[idx[node]]) <= 1e-6 * r[idx[node]]
