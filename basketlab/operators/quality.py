"""Data-quality checks run before mining and feature jobs.

Each check names the rows that would otherwise be lost or miscounted silently:
prior orders without lines, lines naming unknown products, lines delivered
twice, and lines filed under an order that is unknown or not a prior order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketlab.operators.features import PRIOR, prior_orders


def orders_without_lines(orders: DataFrame, lines: DataFrame, name: str = PRIOR) -> DataFrame:
    """Prior orders whose id appears in no line (a line without a product still counts).

    The line side is reduced to distinct order ids first; that aggregation drops
    repeats before the shuffle and leaves both sides partitioned by ``order_id``.
    """
    return prior_orders(orders, name).join(
        lines.select("order_id").distinct(), "order_id", "left_anti"
    ).select("order_id", "user_id")


def orphan_product_lines(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Products named by lines but missing from the catalog, with line and order counts.

    Lines are aggregated per product before meeting the catalog, so the join sees
    one row per product however popular it is: first per (product, order), which
    spreads a hot product over many tasks, then per product.
    """
    per_order = (
        lines.where(F.col("product_id").isNotNull())
        .groupBy("product_id", "order_id")
        .agg(F.count(F.lit(1)).alias("_lines"))
    )
    per_product = per_order.groupBy("product_id").agg(
        F.sum("_lines").alias("lines"), F.count(F.lit(1)).alias("orders")
    )
    return per_product.join(products.select("product_id"), "product_id", "left_anti")


def repeated_lines(lines: DataFrame) -> DataFrame:
    """Identical lines delivered two or more times, with the number of copies.

    Grouping treats nulls as equal, so two null flags make equal rows.
    """
    cols = ["order_id", "product_id", "add_to_cart_order", "reordered"]
    return (
        lines.groupBy(*cols)
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") >= 2)
    )


def misfiled_lines(orders: DataFrame, lines: DataFrame, name: str = PRIOR) -> DataFrame:
    """Orders of the lines that are unknown (``missing``) or not of the set (``not prior``).

    Lines are counted per order first, so the join carries one row per order.
    """
    per_order = lines.groupBy("order_id").agg(F.count(F.lit(1)).alias("lines"))
    known = orders.select("order_id", "eval_set").dropDuplicates(["order_id"]).withColumn(
        "_known", F.lit(True)
    )
    joined = per_order.join(known, "order_id", "left")
    misfiled = joined.where(
        F.col("_known").isNull() | F.col("eval_set").isNull() | (F.col("eval_set") != F.lit(name))
    )
    return misfiled.select(
        "order_id",
        F.when(F.col("_known").isNull(), F.lit("missing"))
        .otherwise(F.lit(f"not {name}"))
        .alias("reason"),
        "eval_set",
        "lines",
    )
