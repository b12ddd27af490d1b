"""Per-order and per-customer shopping features.

The lines are first reduced to one row per order and only then joined to the
orders, so the join carries one row per order and a customer's day gaps are not
weighted by basket size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketlab.functions.expressions import ratio

PRIOR = "prior"

FEATURE_COLUMNS = [
    "total_orders",
    "avg_basket_size",
    "reorder_rate",
    "avg_days_since_prior_order",
]


def filter_eval_set(orders: DataFrame, name: str = PRIOR) -> DataFrame:
    """Orders of one evaluation set; the comparison is exact and null never matches."""
    return orders.where(F.col("eval_set") == F.lit(name))


def prior_orders(orders: DataFrame, name: str = PRIOR) -> DataFrame:
    """Distinct orders of the given evaluation set, all columns unchanged.

    Rows that share an ``order_id`` are copies of one order, so de-duplicating on
    the key alone gives the distinct rows and leaves the result hash-partitioned
    by ``order_id``, ready to join the per-order summary without a further shuffle.
    """
    return filter_eval_set(orders, name).dropDuplicates(["order_id"])


def order_summary(lines: DataFrame) -> DataFrame:
    """Per order: ``item_count`` (lines with a product) and ``reordered_sum``.

    Identical repeated lines count once; a product on two cart positions counts
    twice. ``reordered_sum`` is null when every flag of the order is null.
    """
    return (
        lines.repartition("order_id")  # serves the de-duplication and the grouping
        .distinct()
        .groupBy("order_id")
        .agg(
            F.count("product_id").alias("item_count"),
            F.sum("reordered").cast("bigint").alias("reordered_sum"),
        )
    )


def attach_order_summary(orders: DataFrame, summary: DataFrame) -> DataFrame:
    """Orders with their summary; orders without lines drop out."""
    return orders.join(summary, "order_id", "inner")


def orders_with_summary(orders: DataFrame, lines: DataFrame, name: str = PRIOR) -> DataFrame:
    return attach_order_summary(prior_orders(orders, name), order_summary(lines))


def customer_features(summarized: DataFrame, by: list[str] = ["user_id"]) -> DataFrame:
    """The four features per customer, or per group of ``by``, from one row per order with its summary.

    ``reorder_rate`` is a ratio of sums, not a mean of per-order ratios; it is
    null when the customer's item total is 0. The day gap mean skips nulls and
    becomes NaN when any gap is NaN.
    """
    return summarized.groupBy(*by).agg(
        F.count(F.lit(1)).alias("total_orders"),
        F.avg("item_count").alias("avg_basket_size"),
        ratio(F.sum("reordered_sum"), F.sum("item_count")).alias("reorder_rate"),
        F.avg("days_since_prior_order").alias("avg_days_since_prior_order"),
    )


def user_features_raw(orders: DataFrame, lines: DataFrame, name: str = PRIOR) -> DataFrame:
    """The four features per customer, before incomplete customers are dropped."""
    return customer_features(orders_with_summary(orders, lines, name))


def drop_incomplete(features: DataFrame) -> DataFrame:
    """Drops rows holding any null or NaN, the key included."""
    return features.na.drop(how="any")


def user_features(orders: DataFrame, lines: DataFrame, name: str = PRIOR) -> DataFrame:
    """Customers whose four features are all defined, one row each."""
    return drop_incomplete(user_features_raw(orders, lines, name))


INTERVAL_QUANTILES = {"p25_gap": 0.25, "median_gap": 0.5, "p75_gap": 0.75}


def reorder_intervals(orders: DataFrame, lines: DataFrame, name: str = PRIOR) -> DataFrame:
    """Per customer, the spread of days between consecutive orders, not only the mean.

    Uses the same orders as the features: distinct orders of the evaluation set
    with at least one line. Null and NaN gaps (a customer's first order) are
    left out; ``gaps`` counts the rest. Quantiles are discrete: the smallest gap
    with at least that share of the customer's gaps at or below it. They are
    exact and aggregate partially, holding one count per distinct gap value, so
    a customer with very many orders does not strain one task. A customer
    without any gap gets ``gaps`` 0 and null statistics.
    """
    with_lines = prior_orders(orders, name).join(
        lines.select("order_id").distinct(), "order_id", "left_semi"
    )
    raw = F.col("days_since_prior_order").cast("double")
    gaps = with_lines.select("user_id", F.when(~F.isnan(raw), raw).alias("gap"))
    quantiles = [
        F.expr(f"percentile_disc({q}) WITHIN GROUP (ORDER BY gap)").alias(alias)
        for alias, q in INTERVAL_QUANTILES.items()
    ]
    return gaps.groupBy("user_id").agg(
        F.count("gap").alias("gaps"),
        F.avg("gap").alias("mean_gap"),
        F.stddev_samp("gap").alias("stddev_gap"),
        F.min("gap").alias("min_gap"),
        *quantiles,
        F.max("gap").alias("max_gap"),
    )
