"""DuckDB SQL for frequent itemsets, used as an independent check of the miner.

The SQL mines level by level: the occurrences of frequent k-itemsets in each
basket are extended by every larger item of the same basket, counted, and
kept when frequent. ``max_size`` levels are unrolled; larger itemsets that the
miner finds show up as differences.
"""

from __future__ import annotations


def itemset_ctes(min_support: float, lines: str = "order_products_prior", max_size: int = 6) -> str:
    """CTEs ending in ``itemsets(items, freq)`` and ``nb(n)`` over the lines relation ``lines``."""
    parts = [
        f"b AS (SELECT DISTINCT order_id, product_id FROM {lines} WHERE product_id IS NOT NULL)",
        f"nb AS (SELECT count(DISTINCT order_id)::DOUBLE AS n FROM {lines})",
        f"thr AS (SELECT {min_support!r}::DOUBLE * n AS t FROM nb)",
        "f1 AS (SELECT [product_id] AS items, count(*) AS freq FROM b GROUP BY product_id "
        "HAVING count(*) >= (SELECT t FROM thr))",
        "o1 AS (SELECT b.order_id, f1.items FROM b JOIN f1 ON b.product_id = f1.items[1])",
    ]
    for k in range(2, max_size + 1):
        parts.append(
            f"c{k} AS (SELECT o.order_id, list_append(o.items, b.product_id) AS items "
            f"FROM o{k - 1} o JOIN o1 s ON s.order_id = o.order_id "
            f"JOIN b ON b.order_id = o.order_id AND b.product_id = s.items[1] "
            f"WHERE b.product_id > o.items[{k - 1}])"
        )
        parts.append(
            f"f{k} AS (SELECT items, count(*) AS freq FROM c{k} GROUP BY items "
            f"HAVING count(*) >= (SELECT t FROM thr))"
        )
        parts.append(f"o{k} AS (SELECT c{k}.* FROM c{k} SEMI JOIN f{k} USING (items))")
    union = " UNION ALL ".join(f"SELECT items, freq FROM f{k}" for k in range(1, max_size + 1))
    parts.append(f"itemsets AS ({union})")
    return "WITH " + ",\n".join(parts)


def itemsets_sql(min_support: float, lines: str = "order_products_prior", max_size: int = 6) -> str:
    return itemset_ctes(min_support, lines, max_size) + (
        "\nSELECT items::BIGINT[] AS items, freq::BIGINT AS freq FROM itemsets"
    )
