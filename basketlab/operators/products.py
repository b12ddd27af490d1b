"""Per-product figures: basket support, reorder rates, pair affinity and segment favourites."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketlab.functions.expressions import ratio
from basketlab.operators.naming import lookup_names
from basketlab.operators.ranking import top_k_per_group


def order_products(lines: DataFrame) -> DataFrame:
    """Distinct (order, product) pairs with a product: a product counts once per basket."""
    return lines.where(F.col("product_id").isNotNull()).select("order_id", "product_id").distinct()


def product_baskets(lines: DataFrame) -> DataFrame:
    """Number of baskets holding each product."""
    return order_products(lines).groupBy("product_id").agg(F.count(F.lit(1)).alias("baskets"))


def product_support(lines: DataFrame, products: DataFrame, n_baskets: int) -> DataFrame:
    """Baskets and share of baskets per bought product, with its catalog name (null if unknown)."""
    counts = product_baskets(lines)
    names = products.select("product_id", "product_name")
    return counts.join(names, "product_id", "left").select(
        "product_id",
        "baskets",
        (F.col("baskets") / F.lit(float(n_baskets))).alias("support"),
        "product_name",
    )


def product_reorder_rate(lines: DataFrame) -> DataFrame:
    """Per product: distinct lines, lines flagged as reorders, and their share among flagged lines."""
    distinct_lines = lines.distinct().where(F.col("product_id").isNotNull())
    return distinct_lines.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(F.col("reordered") == 1, True)).alias("reordered_lines"),
        ratio(F.count(F.when(F.col("reordered") == 1, True)), F.count("reordered")).alias(
            "reorder_rate"
        ),
    )


def pair_affinity(itemsets: DataFrame, n_baskets: int) -> DataFrame:
    """Frequent pairs with counts, confidence both ways and lift, from mined itemsets."""
    n = F.lit(float(n_baskets))
    singles = itemsets.where(F.size("items") == 1).select(
        F.col("items")[0].alias("_p"), F.col("freq").alias("_f")
    )
    pairs = itemsets.where(F.size("items") == 2).select(
        F.col("items")[0].alias("product_x"), F.col("items")[1].alias("product_y"), "freq"
    )
    fx = singles.withColumnRenamed("_p", "product_x").withColumnRenamed("_f", "freq_x")
    fy = singles.withColumnRenamed("_p", "product_y").withColumnRenamed("_f", "freq_y")
    joined = pairs.join(fx, "product_x").join(fy, "product_y")
    return joined.select(
        "product_x",
        "product_y",
        "freq",
        (F.col("freq") / n).alias("support"),
        (F.col("freq") / F.col("freq_x")).alias("confidence_xy"),
        (F.col("freq") / F.col("freq_y")).alias("confidence_yx"),
        (
            F.col("freq").cast("double")
            * n
            / (F.col("freq_x").cast("double") * F.col("freq_y").cast("double"))
        ).alias("lift"),
    )


def top_products_per_group(
    group_baskets: DataFrame, products: DataFrame, group_col: str = "cluster", k: int = 10
) -> DataFrame:
    """The ``k`` products in most baskets of each group, ties by product id.

    ``group_baskets`` holds one row per (group, order, product).
    """
    counts = group_baskets.groupBy(group_col, "product_id").agg(
        F.count(F.lit(1)).alias("baskets")
    )
    top = top_k_per_group(
        counts, [group_col], [F.col("baskets").desc(), F.col("product_id").asc()], k
    )
    return lookup_names(top, "product_id", products).select(
        group_col, "rank", "product_id", "baskets", "product_name"
    )


def category_support(lines: DataFrame, products: DataFrame, n_baskets: int) -> DataFrame:
    """Baskets and share of baskets holding each aisle and each department.

    Returns ``level`` ('aisle' or 'department'), ``category_id``, ``baskets`` and
    ``support``. Products missing from the catalog, or without an aisle or
    department, count for no category at that level. Each line is tagged with
    both of its categories, and (order, level, category) is de-duplicated on
    the map side first, so a category found in a third of all baskets is
    counted across many tasks rather than in one.
    """
    cats = products.select("product_id", "aisle_id", "department_id")
    tagged = lines.where(F.col("product_id").isNotNull()).select("order_id", "product_id").join(
        cats, "product_id"
    )
    levels = tagged.select(
        "order_id",
        F.inline(
            F.array(
                F.struct(F.lit("aisle").alias("level"), F.col("aisle_id").alias("category_id")),
                F.struct(F.lit("department").alias("level"), F.col("department_id").alias("category_id")),
            )
        ),
    ).where(F.col("category_id").isNotNull())
    return (
        levels.distinct()
        .groupBy("level", "category_id")
        .agg(F.count(F.lit(1)).alias("baskets"))
        .withColumn("support", F.col("baskets") / F.lit(float(n_baskets)))
    )
