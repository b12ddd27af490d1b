"""Validated ingest of each delivered table; each takes ``(spark, data_dir)``.

The typed table and its quarantine are written below the shared folder and
the typed table is returned as read back from storage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from basketlab.sources.ingest import ingest, line_rules, order_rules, product_rules
from basketlab.sources.tables import read_order_lines, read_orders, read_products, read_train_lines
from basketlab.workspace import job_path


def _paths(spark: SparkSession, data_dir: str, name: str) -> tuple[str, str]:
    return job_path(spark, data_dir, "ingest", name), job_path(spark, data_dir, "quarantine", name)


def ingest_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed, de-duplicated orders; rows breaking a rule are quarantined."""
    table, quarantine = _paths(spark, data_dir, "orders")
    return ingest(read_orders(spark, data_dir), order_rules(), table, quarantine).valid


def ingest_order_products_prior(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed, de-duplicated prior lines; unusable lines are quarantined."""
    table, quarantine = _paths(spark, data_dir, "order_products_prior")
    return ingest(read_order_lines(spark, data_dir), line_rules(), table, quarantine).valid


def ingest_order_products_train(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed, de-duplicated train lines under the same rules as the prior lines."""
    table, quarantine = _paths(spark, data_dir, "order_products_train")
    return ingest(read_train_lines(spark, data_dir), line_rules(), table, quarantine).valid


def ingest_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed catalog with names kept byte for byte; rows without an id are quarantined."""
    table, quarantine = _paths(spark, data_dir, "products")
    return ingest(read_products(spark, data_dir), product_rules(), table, quarantine, dedupe=False).valid


# Reference SQL (DuckDB, tables registered as views under their names).

INGEST_ORDERS_SQL = """
SELECT DISTINCT * FROM shop_orders
WHERE order_id IS NOT NULL AND user_id IS NOT NULL AND eval_set IN ('prior', 'train', 'test')
  AND order_number >= 1 AND order_dow BETWEEN 0 AND 6 AND order_hour_of_day BETWEEN 0 AND 23
  AND (days_since_prior_order IS NULL
       OR (NOT isnan(days_since_prior_order) AND days_since_prior_order BETWEEN 0 AND 30))
"""


def _lines_sql(table: str) -> str:
    return (
        f"SELECT DISTINCT * FROM {table} WHERE order_id IS NOT NULL AND product_id IS NOT NULL"
        " AND add_to_cart_order >= 1 AND (reordered IS NULL OR reordered IN (0, 1))"
    )


INGEST_ORDER_PRODUCTS_PRIOR_SQL = _lines_sql("order_products_prior")

INGEST_ORDER_PRODUCTS_TRAIN_SQL = _lines_sql("order_products_train")

INGEST_PRODUCTS_SQL = "SELECT * FROM products WHERE product_id IS NOT NULL"
