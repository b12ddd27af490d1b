"""Data-quality reports over the delivered tables; each takes ``(spark, data_dir)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from basketlab.operators import quality
from basketlab.sources.tables import read_order_lines, read_orders, read_products


def orders_without_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prior orders with no line at all; they drop out of customer features."""
    return quality.orders_without_lines(read_orders(spark, data_dir), read_order_lines(spark, data_dir))


def orphan_product_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products named by lines but missing from the catalog."""
    return quality.orphan_product_lines(read_order_lines(spark, data_dir), read_products(spark, data_dir))


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines delivered more than once as identical rows."""
    return quality.repeated_lines(read_order_lines(spark, data_dir))


def misfiled_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders of prior lines that are unknown or not prior orders."""
    return quality.misfiled_lines(read_orders(spark, data_dir), read_order_lines(spark, data_dir))


# Reference SQL (DuckDB, tables registered as views under their names).

ORDERS_WITHOUT_LINES_SQL = """
SELECT DISTINCT o.order_id, o.user_id FROM shop_orders o
ANTI JOIN order_products_prior l ON l.order_id = o.order_id
WHERE o.eval_set = 'prior'
"""

ORPHAN_PRODUCT_LINES_SQL = """
SELECT l.product_id, count(*)::BIGINT AS lines, count(DISTINCT l.order_id)::BIGINT AS orders
FROM order_products_prior l ANTI JOIN products p ON p.product_id = l.product_id
WHERE l.product_id IS NOT NULL GROUP BY l.product_id
"""

REPEATED_LINES_SQL = """
SELECT order_id, product_id, add_to_cart_order, reordered, count(*)::BIGINT AS copies
FROM order_products_prior GROUP BY ALL HAVING count(*) >= 2
"""

MISFILED_LINES_SQL = """
WITH per_order AS (SELECT order_id, count(*) AS lines FROM order_products_prior GROUP BY order_id),
known AS (SELECT DISTINCT order_id, eval_set FROM shop_orders)
SELECT p.order_id, CASE WHEN k.order_id IS NULL THEN 'missing' ELSE 'not prior' END AS reason,
       k.eval_set, p.lines::BIGINT AS lines
FROM per_order p LEFT JOIN known k USING (order_id)
WHERE k.order_id IS NULL OR k.eval_set IS NULL OR k.eval_set <> 'prior'
"""
