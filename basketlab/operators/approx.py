"""Approximate counts for quick looks at very large histories.

Distinct counts use HyperLogLog++ sketches, merged map-side, so each count is a
single pass with a fixed-size shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def approx_distinct_counts(orders: DataFrame, lines: DataFrame, rsd: float = 0.005) -> DataFrame:
    """Estimated numbers of baskets, customers and products; one row.

    The two tables are aggregated separately and the two one-row results are
    stacked and folded, which needs no join.
    """
    from_lines = lines.agg(
        F.approx_count_distinct("order_id", rsd).cast("double").alias("baskets"),
        F.lit(None).cast("double").alias("customers"),
        F.approx_count_distinct("product_id", rsd).cast("double").alias("products"),
    )
    from_orders = orders.agg(
        F.lit(None).cast("double").alias("baskets"),
        F.approx_count_distinct("user_id", rsd).cast("double").alias("customers"),
        F.lit(None).cast("double").alias("products"),
    )
    return from_lines.unionByName(from_orders).agg(
        F.max("baskets").alias("baskets"),
        F.max("customers").alias("customers"),
        F.max("products").alias("products"),
    )
