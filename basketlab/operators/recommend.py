"""Suggests products for baskets by applying association rules to them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketlab.operators.containment import sets_in_baskets


def suggest_products(baskets: DataFrame, rules: DataFrame, product_counts: DataFrame) -> DataFrame:
    """``order_id, rank, product_id, confidence`` of what goes with each basket but isn't in it.

    ``baskets`` holds ``order_id, items``, ``rules`` a set ``antecedent``, a one-product set
    ``consequent`` and ``confidence``, and ``product_counts`` how common products are. A rule
    applies to a basket with its whole antecedent and without its consequent. A product has
    the highest confidence of the rules that suggest it, and ranks by it; ties go to the
    smaller id. Baskets to which no rule applies are absent.
    """
    rules = rules.select("antecedent", F.element_at("consequent", 1).alias("product_id"), "confidence")
    applicable = sets_in_baskets(baskets, rules, "antecedent", product_counts).where(
        ~F.array_contains("items", F.col("product_id"))
    )
    best = applicable.groupBy("order_id", "product_id").agg(F.max("confidence").alias("confidence"))
    order = Window.partitionBy("order_id").orderBy(F.col("confidence").desc(), "product_id")
    return best.select("order_id", F.row_number().over(order).alias("rank"), "product_id", "confidence")
