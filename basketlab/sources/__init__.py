"""Declared schemas, table readers, CSV export and validated ingest."""

from basketlab.sources.schemas import ORDER_LINES_SCHEMA, ORDERS_SCHEMA, PRODUCTS_SCHEMA
from basketlab.sources.tables import (
    read_aisles,
    read_departments,
    read_order_lines,
    read_orders,
    read_products,
    read_table,
    read_train_lines,
)

__all__ = [
    "ORDERS_SCHEMA",
    "ORDER_LINES_SCHEMA",
    "PRODUCTS_SCHEMA",
    "read_table",
    "read_orders",
    "read_order_lines",
    "read_train_lines",
    "read_products",
    "read_aisles",
    "read_departments",
]
