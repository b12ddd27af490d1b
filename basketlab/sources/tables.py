"""Readers for the grocery tables.

A data folder holds one file or folder per table: ``shop_orders``,
``order_products_prior``, ``order_products_train``, ``products``, ``aisles`` and
``departments``. Parquet is
the default; CSV folders with a header row are read with the declared schema and
with ``"`` as the escape character, so a quoted name such as
``"Tart Tin 9"", Fluted"`` keeps its comma and quote instead of shifting the
later columns.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from basketlab.sources.schemas import (
    AISLES_SCHEMA,
    DEPARTMENTS_SCHEMA,
    ORDER_LINES_SCHEMA,
    ORDERS_SCHEMA,
    PRODUCTS_SCHEMA,
)

ORDERS_TABLE = "shop_orders"
PRIOR_LINES_TABLE = "order_products_prior"
TRAIN_LINES_TABLE = "order_products_train"
PRODUCTS_TABLE = "products"
#: Names of the CSV files in the published dataset, where they differ from the tables'.
PUBLISHED_NAMES = {
    ORDERS_TABLE: "orders",
    PRIOR_LINES_TABLE: "order_products__prior",
    TRAIN_LINES_TABLE: "order_products__train",
}

#: Columns of free text.
NAME_COLUMNS = ("product_name", "aisle", "department")
#: What the CSV parser puts for fields without anything; a control character that no field has.
NO_VALUE = "\x1a"


def table_path(data_dir: str, name: str, fmt: str = "parquet") -> str:
    return f"{data_dir.rstrip('/')}/{name}.{fmt}"


def read_csv_table(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """CSV with a header and the declared schema; quoted fields keep commas and quotes.

    A field without anything is null, a quoted empty one is empty text. Only names can hold a
    line break inside a field. Files without names are split, so that several tasks read one.
    """
    has_text = any(field.name in NAME_COLUMNS for field in schema)
    return (
        spark.read.schema(schema)
        .option("header", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("multiLine", has_text)
        .option("nullValue", NO_VALUE)
        .option("mode", "PERMISSIVE")
        .csv(path)
    )


def read_table(
    spark: SparkSession, data_dir: str, name: str, schema: StructType, fmt: str = "parquet"
) -> DataFrame:
    path = table_path(data_dir, name, fmt)
    if fmt == "csv":
        try:
            return read_csv_table(spark, path, schema)
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND" or name not in PUBLISHED_NAMES:
                raise
            return read_csv_table(spark, table_path(data_dir, PUBLISHED_NAMES[name], fmt), schema)
    return spark.read.schema(schema).format(fmt).load(path)


def read_orders(spark: SparkSession, data_dir: str, fmt: str = "parquet") -> DataFrame:
    return read_table(spark, data_dir, ORDERS_TABLE, ORDERS_SCHEMA, fmt)


def read_order_lines(spark: SparkSession, data_dir: str, fmt: str = "parquet") -> DataFrame:
    """Lines of prior orders, the input of mining and of customer features."""
    return read_table(spark, data_dir, PRIOR_LINES_TABLE, ORDER_LINES_SCHEMA, fmt)


def read_train_lines(spark: SparkSession, data_dir: str, fmt: str = "parquet") -> DataFrame:
    return read_table(spark, data_dir, TRAIN_LINES_TABLE, ORDER_LINES_SCHEMA, fmt)


def read_products(spark: SparkSession, data_dir: str, fmt: str = "parquet") -> DataFrame:
    return read_table(spark, data_dir, PRODUCTS_TABLE, PRODUCTS_SCHEMA, fmt)


def read_aisles(spark: SparkSession, data_dir: str, fmt: str = "parquet") -> DataFrame:
    return read_table(spark, data_dir, "aisles", AISLES_SCHEMA, fmt)


def read_departments(spark: SparkSession, data_dir: str, fmt: str = "parquet") -> DataFrame:
    return read_table(spark, data_dir, "departments", DEPARTMENTS_SCHEMA, fmt)
