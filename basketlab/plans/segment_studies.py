"""Reports that judge customer segments and follow them; each takes ``(spark, data_dir)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from basketlab.operators.clustering import Z_COLUMNS, fit_kmeans
from basketlab.operators.features import (
    FEATURE_COLUMNS,
    customer_features,
    drop_incomplete,
    orders_with_summary,
    reorder_intervals,
    user_features,
)
from basketlab.operators.scaling import apply_scaling, fit_scaling
from basketlab.operators.silhouette import silhouettes
from basketlab.plans.segment_reports import ASSIGN_FIXED_CENTRES_SQL, K, SEED, assign_fixed_centres
from basketlab.sources.tables import read_order_lines, read_orders
from basketlab.workspace import cut_lineage


def segment_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each customer's segment and silhouette; prints the mean one per segment and over all.

    The segments are those of the segmentation job: k-means on four features as z-scores.
    """
    features = cut_lineage(user_features(read_orders(spark, data_dir), read_order_lines(spark, data_dir)))
    points = cut_lineage(apply_scaling(features, fit_scaling(features), keep=["user_id", *FEATURE_COLUMNS]))
    labelled = fit_kmeans(points, Z_COLUMNS, K, SEED).predict(points, keep=["user_id", *Z_COLUMNS])
    scored = cut_lineage(silhouettes(labelled).select("user_id", "cluster", "silhouette"))
    means = scored.rollup("cluster").agg(F.count("*").alias("users"), F.avg("silhouette").alias("mean_silhouette"))
    print("Mean silhouette of each segment, and of all customers in the row without one:")
    means.orderBy(F.asc_nulls_last("cluster")).show(K + 1)
    return scored


def half_history_features(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """The four features of each customer's earlier and later half of orders, as ``half``.

    With an odd number of orders, the later half has one more. Customers are left out unless all
    features are defined in both halves. One shuffle by customer serves the ranking, the
    grouping and the test for both halves.
    """
    summarized = orders_with_summary(orders, lines).where(F.col("user_id").isNotNull()).repartition("user_id")
    customer = Window.partitionBy("user_id")
    place = F.row_number().over(customer.orderBy("order_number", "order_id"))
    half = F.when(place <= F.floor(F.count("*").over(customer) / 2), "early").otherwise("late")
    features = drop_incomplete(customer_features(summarized.withColumn("half", half), ["user_id", "half"]))
    return features.withColumn("halves", F.count("*").over(customer)).where("halves = 2").drop("halves")


def segment_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segments of each customer's earlier and later orders; prints how many moved from where to where.

    One k-means model, fitted to both halves together, gives a segment the same meaning in both.
    """
    features = cut_lineage(half_history_features(read_orders(spark, data_dir), read_order_lines(spark, data_dir)))
    scaling = fit_scaling(features)
    # The fit needs one key for each point to be the same on every run.
    point = F.concat_ws(" ", "user_id", "half").alias("point")
    points = cut_lineage(apply_scaling(features, scaling, keep=["user_id", "half", *FEATURE_COLUMNS, point]))
    fit = fit_kmeans(points, Z_COLUMNS, K, SEED, key="point")
    moves = cut_lineage(fit.predict(points, keep=["user_id", "half", *FEATURE_COLUMNS]))
    pairs = moves.groupBy("user_id").agg(*[
        F.max(F.when(F.col("half") == half, F.col("cluster"))).alias(half) for half in ("early", "late")
    ])
    print("Customers by segment of their earlier orders (rows) and later orders (columns):")
    pairs.groupBy("early").pivot("late", list(range(K))).count().na.fill(0).orderBy("early").show()
    return moves


def segment_interval_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each segment reorders: quartiles of each customer's days between orders, averaged.

    Each customer weighs the same, however many orders they have.
    """
    segments = assign_fixed_centres(spark, data_dir).select("user_id", "cluster")
    intervals = reorder_intervals(read_orders(spark, data_dir), read_order_lines(spark, data_dir))
    return segments.join(intervals, "user_id").groupBy("cluster").agg(
        F.count("*").alias("users"), F.avg("p25_gap").alias("avg_q1"),
        F.avg("median_gap").alias("avg_median"), F.avg("p75_gap").alias("avg_q3"),
    )


# Reference SQL (DuckDB, tables registered as views under their names), used by the tests as
# an independent statement of what each report returns.

SEGMENT_INTERVAL_PROFILE_SQL = f"""
WITH o AS (SELECT DISTINCT * FROM shop_orders
           WHERE eval_set = 'prior' AND order_id IN (SELECT order_id FROM order_products_prior)),
q AS (SELECT user_id, quantile_disc(days_since_prior_order::DOUBLE, [0.25, 0.5, 0.75]) AS q FROM o
      WHERE days_since_prior_order IS NOT NULL GROUP BY user_id)
SELECT cluster, count(*)::BIGINT AS users, avg(q[1]) AS avg_q1, avg(q[2]) AS avg_median, avg(q[3]) AS avg_q3
FROM ({ASSIGN_FIXED_CENTRES_SQL}) JOIN q USING (user_id) GROUP BY cluster
"""

HALF_HISTORY_FEATURES_SQL = """
WITH s AS (SELECT order_id, count(product_id) AS item_count, sum(reordered) AS reordered_sum
           FROM (SELECT DISTINCT * FROM order_products_prior) GROUP BY order_id),
o AS (SELECT * FROM (SELECT DISTINCT * FROM shop_orders WHERE eval_set = 'prior' AND user_id IS NOT NULL) JOIN s USING (order_id)),
r AS (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY order_number, order_id) AS place,
             count(*) OVER (PARTITION BY user_id) AS n FROM o),
f AS (SELECT user_id, CASE WHEN place <= n // 2 THEN 'early' ELSE 'late' END AS half, count(*)::BIGINT AS total_orders,
             avg(item_count) AS avg_basket_size,
             CASE WHEN sum(item_count) > 0 THEN sum(reordered_sum)::DOUBLE / sum(item_count) END AS reorder_rate,
             avg(days_since_prior_order)::DOUBLE AS avg_days_since_prior_order
      FROM r GROUP BY ALL)
SELECT * FROM f WHERE user_id IN (SELECT user_id FROM f WHERE reorder_rate IS NOT NULL AND avg_days_since_prior_order IS NOT NULL
                                  AND NOT isnan(avg_days_since_prior_order) GROUP BY user_id HAVING count(*) = 2)
"""
