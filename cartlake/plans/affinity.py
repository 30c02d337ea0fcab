"""Products bought or viewed together: pairs, partners, families, centrality, sets and rules."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartlake.operators import baskets, graph
from cartlake.plans.metrics import CLEAN_CTE
from cartlake.session import shared_dir


def also_viewed_products(e: DataFrame, k: int = 5) -> DataFrame:
    """For each product, the ``k`` other products viewed in the most of the same sessions."""
    return baskets.top_partners(baskets.session_pairs(e, "view"), k)


ALSO_VIEWED_PRODUCTS_SQL = f"""
WITH {CLEAN_CTE},
v AS (SELECT DISTINCT user_session, product_id FROM e
      WHERE event_type = 'view' AND product_id IS NOT NULL),
p AS (SELECT a.product_id, b.product_id AS other_id, count(*) AS sessions
      FROM v a JOIN v b ON a.user_session = b.user_session AND a.product_id <> b.product_id
      GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY sessions DESC, other_id) AS rk FROM p)
SELECT product_id, CAST(rk AS INTEGER) AS rank, other_id, sessions FROM r WHERE rk <= 5
"""


def product_copurchase_components(e: DataFrame, min_sessions: int = 1) -> DataFrame:
    """Products grouped into families connected by co-purchases in ``min_sessions`` sessions or more."""
    pairs = baskets.session_pairs(e, "purchase")
    edges = pairs.where(F.col("cnt") >= min_sessions).select(
        F.col("first_pid").alias("src"), F.col("second_pid").alias("dst")
    )
    comp = graph.connected_components(edges)
    sizes = comp.groupBy("component").agg(F.count(F.lit(1)).alias("component_size"))
    return comp.join(sizes, "component").select(
        F.col("node").alias("product_id"), F.col("component").alias("component_id"), "component_size"
    )


def product_pagerank(e: DataFrame) -> DataFrame:
    """Weighted PageRank of products in the co-purchase graph (weights: shared sessions)."""
    pairs = baskets.session_pairs(e, "purchase")
    edges = pairs.select(
        F.col("first_pid").alias("src"), F.col("second_pid").alias("dst"), F.col("cnt").alias("w")
    )
    return graph.pagerank(edges).select(F.col("node").alias("product_id"), "score")


def frequent_itemsets(e: DataFrame, min_count: int | None = None) -> DataFrame:
    """Product sets bought together in at least ``min_count`` sessions, any size."""
    return baskets.frequent_itemsets(baskets.baskets(e), min_count)


# Baskets, the minimum count, every subset of every basket, and the frequent
# sets among them: brute force, shared by the itemset and rule reference SQL.
ITEMSET_CTES = f"""{CLEAN_CTE},
b AS (SELECT user_session, list_sort(list(DISTINCT product_id)) AS items FROM e
      WHERE event_type = 'purchase' AND product_id IS NOT NULL GROUP BY 1),
need AS (SELECT greatest(2, CAST(ceil(0.001 * count(*)) AS BIGINT)) AS m, count(*) AS n FROM b),
sub(user_session, items, last_i, s) AS (
  SELECT user_session, items, i, [items[i]] FROM b, range(1, len(items) + 1) r(i)
  UNION ALL
  SELECT user_session, items, j, list_append(s, items[j])
  FROM sub, range(last_i + 1, len(items) + 1) r(j)),
fi AS (SELECT s AS items, CAST(len(s) AS INTEGER) AS size, count(*) AS freq
       FROM sub GROUP BY s HAVING count(*) >= (SELECT m FROM need))"""

FREQUENT_ITEMSETS_SQL = f"WITH RECURSIVE {ITEMSET_CTES}\nSELECT items, size, freq FROM fi"


def association_rules(e: DataFrame, min_count: int | None = None, min_confidence: float = 0.1) -> DataFrame:
    """'Bought X, also bought Y' rules from the frequent sets, with confidence and lift."""
    shared_dir(e.sparkSession)
    b = baskets.baskets(e).checkpoint()
    sets = baskets.frequent_itemsets(b, min_count).checkpoint()
    return baskets.association_rules(sets, b.count(), min_confidence)


ASSOCIATION_RULES_SQL = f"""
WITH RECURSIVE {ITEMSET_CTES},
r AS (SELECT list_sort(list_filter(s.items, lambda x: x <> y.y)) AS antecedent, y.y AS consequent,
        s.freq AS support_count
      FROM fi s, unnest(s.items) AS y(y) WHERE s.size >= 2)
SELECT r.antecedent, r.consequent, r.support_count,
  r.support_count / a.freq AS confidence,
  (r.support_count / a.freq) / (c.freq / (SELECT n FROM need)) AS lift
FROM r JOIN fi a ON a.items = r.antecedent JOIN fi c ON c.items = [r.consequent]
WHERE r.support_count / a.freq >= 0.1
"""
