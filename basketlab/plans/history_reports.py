"""Reports about customers' rows of orders; each takes ``(spark, data_dir)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from basketlab.operators import histories
from basketlab.sources.tables import read_order_lines, read_orders

NEXT_MIN_SUPPORT = 0.05


def next_purchase_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of products that at least 5% of customers buy in that order, in different orders."""
    purchases = histories.customer_purchases(read_orders(spark, data_dir), read_order_lines(spark, data_dir))
    return histories.next_purchases(purchases, NEXT_MIN_SUPPORT)


def reorder_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per product, the share of customers who have bought it again within n orders."""
    purchases = histories.customer_purchases(read_orders(spark, data_dir), read_order_lines(spark, data_dir))
    return histories.reorder_curve(purchases)


# Reference SQL (DuckDB, tables registered as views under their names), used by the tests as
# an independent statement of what each report returns.

_PURCHASES_CTE = """
WITH o AS (SELECT DISTINCT order_id, user_id, order_number FROM shop_orders
           WHERE eval_set = 'prior' AND user_id IS NOT NULL AND order_id IN (SELECT order_id FROM order_products_prior)),
b AS (SELECT DISTINCT o.user_id, o.order_number, l.product_id FROM o JOIN order_products_prior l USING (order_id)
      WHERE l.product_id IS NOT NULL)
"""

NEXT_PURCHASE_RULES_SQL = (
    _PURCHASES_CTE
    + """, n AS (SELECT count(DISTINCT user_id)::DOUBLE AS n FROM o),
s AS (SELECT user_id, product_id, min(order_number) AS f, max(order_number) AS l FROM b GROUP BY ALL),
c AS (SELECT product_id, count(*) AS bought FROM s GROUP BY ALL),
p AS (SELECT x.product_id AS product_x, y.product_id AS product_y, count(*) AS customers
      FROM s x JOIN s y ON x.user_id = y.user_id AND x.f < y.l GROUP BY ALL)
SELECT product_x, product_y, customers::BIGINT AS customers, customers / n AS support, customers / bought AS confidence
FROM p, n JOIN c ON c.product_id = p.product_x WHERE customers >= 0.05::DOUBLE * n
"""
)

REORDER_CURVE_SQL = (
    _PURCHASES_CTE
    + """, a AS (SELECT user_id, product_id, min(order_number) AS a FROM b GROUP BY ALL),
z AS (SELECT user_id, max(order_number) AS z FROM o GROUP BY ALL),
t AS (SELECT a.product_id, a.user_id, z - a AS until_end,
             (SELECT min(order_number) FROM b WHERE b.user_id = a.user_id AND b.product_id = a.product_id AND order_number > a) - a AS again
      FROM a JOIN z USING (user_id)),
e AS (SELECT product_id, again AS n, count(*) AS bought_again FROM t WHERE again IS NOT NULL GROUP BY ALL),
r AS (SELECT e.*, (SELECT count(*) FROM t WHERE t.product_id = e.product_id AND coalesce(again, until_end) >= n) AS at_risk FROM e)
SELECT product_id, n::INTEGER AS n, at_risk::BIGINT AS at_risk, bought_again::BIGINT AS bought_again,
       1 - product(1 - bought_again / at_risk) OVER (PARTITION BY product_id ORDER BY n) AS share
FROM r
"""
)
