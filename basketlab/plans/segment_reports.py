"""Table-level reports about orders, customer features and segments.

Each function takes ``(spark, data_dir)`` and returns a DataFrame over the
whole orders table and prior order lines.
"""

from __future__ import annotations

from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlab.operators import clustering
from basketlab.operators import features as feature_ops
from basketlab.operators.baskets import build_baskets
from basketlab.operators.clustering import Z_COLUMNS
from basketlab.operators.features import FEATURE_COLUMNS
from basketlab.operators.mining import mine, with_support
from basketlab.operators.products import order_products, top_products_per_group
from basketlab.operators.scaling import Scaling, apply_scaling, fit_scaling
from basketlab.plans.itemset_sql import itemset_ctes
from basketlab.sources.tables import read_order_lines, read_orders, read_products
from basketlab.workspace import cut_lineage, folder_key, job_path, work_path

K = 4
SEED = 42
SEGMENT_MIN_SUPPORT = 0.05


def _tables(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_orders(spark, data_dir), read_order_lines(spark, data_dir)


def _features(spark: SparkSession, data_dir: str) -> DataFrame:
    orders, lines = _tables(spark, data_dir)
    return cut_lineage(feature_ops.user_features(orders, lines))


def _points(spark: SparkSession, data_dir: str, ddof: int = 1) -> tuple[DataFrame, Scaling]:
    """Customers with raw and z-scored features, and the scaling used."""
    features = _features(spark, data_dir)
    scaling = fit_scaling(features, FEATURE_COLUMNS, ddof)
    points = apply_scaling(features, scaling, keep=["user_id", *FEATURE_COLUMNS])
    return cut_lineage(points), scaling


def prior_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct orders of the prior evaluation set."""
    orders, _ = _tables(spark, data_dir)
    return feature_ops.prior_orders(orders)


def order_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per order: lines with a product and the sum of reorder flags."""
    _, lines = _tables(spark, data_dir)
    return feature_ops.order_summary(lines)


def orders_with_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prior orders with their line counts; orders without lines drop out."""
    orders, lines = _tables(spark, data_dir)
    return feature_ops.orders_with_summary(orders, lines)


def user_features_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """The four features per customer before incomplete customers are dropped."""
    orders, lines = _tables(spark, data_dir)
    return feature_ops.user_features_raw(orders, lines)


def user_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers whose four features are all defined."""
    orders, lines = _tables(spark, data_dir)
    return feature_ops.user_features(orders, lines)


def standardize_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feature z-scores with the sample standard deviation."""
    points, _ = _points(spark, data_dir, ddof=1)
    return points.select("user_id", *Z_COLUMNS)


def standardize_population(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feature z-scores with the population standard deviation."""
    points, _ = _points(spark, data_dir, ddof=0)
    return points.select("user_id", *Z_COLUMNS)


def _fixed_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nearest of the standardized points of the four smallest user ids, raw features kept."""
    points, _ = _points(spark, data_dir)
    centres = clustering.first_points(points, K)
    return clustering.assign_nearest(
        points, centres, Z_COLUMNS, keep=["user_id", *FEATURE_COLUMNS]
    )


def assign_fixed_centres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each customer's nearest stand-in centre and the squared distance to it."""
    return _fixed_assignment(spark, data_dir).select("user_id", "cluster", "distance")


def cluster_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers per stand-in centre."""
    return clustering.cluster_sizes(_fixed_assignment(spark, data_dir))


def cluster_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean unscaled features per stand-in centre."""
    return clustering.cluster_profiles(_fixed_assignment(spark, data_dir))


def kmeans_fixed_init(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lloyd's k-means from the four smallest users' points; labels follow their starts."""
    points, _ = _points(spark, data_dir)
    result = clustering.lloyd(points, clustering.first_points(points, K), Z_COLUMNS)
    return result.assignment.select("user_id", "cluster")


def kmeans(spark: SparkSession, data_dir: str) -> DataFrame:
    """One MLlib k-means run, k 4, seed 42, on sample z-scores."""
    points, _ = _points(spark, data_dir)
    fit = clustering.fit_kmeans(points, Z_COLUMNS, K, SEED)
    return fit.predict(points)


def kmeans_restarts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten k-means starts on population z-scores; the least within-cluster cost wins."""
    points, _ = _points(spark, data_dir, ddof=0)
    best, _ = clustering.fit_kmeans_restarts(points, Z_COLUMNS, K, 10, SEED)
    return best.predict(points)


def segment_model_path(spark: SparkSession, data_dir: str) -> str:
    return work_path(spark, "models", "segments", folder_key(data_dir))


def kmeans_centres(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fitted centres in z-space; the scaling and centres are saved for scoring."""
    points, scaling = _points(spark, data_dir)
    fit = clustering.fit_kmeans(points, Z_COLUMNS, K, SEED)
    path = segment_model_path(spark, data_dir)
    clustering.save_segment_model(spark, path, scaling, fit.centres)
    # Report the centres that label at least one customer (at most k labels).
    used = fit.predict(points).select("cluster").distinct()
    return cut_lineage(spark.read.parquet(f"{path}/centres").join(used, "cluster", "left_semi"))


def score_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign customers with the scaling and centres saved for this data folder.

    Nothing is fitted, except when there is no saved model yet.
    """
    path = segment_model_path(spark, data_dir)
    try:
        scaling, centres = clustering.load_segment_model(spark, path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        kmeans_centres(spark, data_dir)
        scaling, centres = clustering.load_segment_model(spark, path)
    points = apply_scaling(_features(spark, data_dir), scaling)
    # A result in its own right, so that it outlives the next run's output.
    scores = cut_lineage(clustering.assign_nearest(points, centres, Z_COLUMNS))
    out = job_path(spark, data_dir, "scores", "segments")
    scores.write.mode("overwrite").parquet(out)
    return scores


def kmeans_cost_by_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """Within-cluster sum of squares for k from 2 to 8."""
    points, _ = _points(spark, data_dir)
    costs = clustering.cost_by_k(points, list(range(2, 9)), Z_COLUMNS, SEED)
    return spark.createDataFrame(costs, "k int, cost double")


def reorder_interval_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per customer, count, mean, deviation, extremes and quartiles of days between orders."""
    orders, lines = _tables(spark, data_dir)
    return feature_ops.reorder_intervals(orders, lines)


def _segment_orders(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """(order_id, cluster) for segment customers' prior orders, and the lines."""
    orders, lines = _tables(spark, data_dir)
    segments = _fixed_assignment(spark, data_dir).select("user_id", "cluster")
    order_cluster = feature_ops.prior_orders(orders).select("order_id", "user_id").join(
        segments, "user_id"
    )
    return order_cluster.select("order_id", "cluster"), lines


def segment_frequent_itemsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Itemsets in at least 5% of each segment's baskets, mined per segment."""
    order_cluster, lines = _segment_orders(spark, data_dir)
    joined = build_baskets(lines).join(order_cluster, "order_id")
    out = job_path(spark, data_dir, "segment_baskets")
    joined.write.mode("overwrite").partitionBy("cluster").parquet(out)
    seg_baskets = spark.read.schema(joined.schema).parquet(out)
    clusters = sorted(r["cluster"] for r in seg_baskets.select("cluster").distinct().collect())
    parts = []
    for c in clusters:
        itemsets, n = mine(seg_baskets.where(F.col("cluster") == c), SEGMENT_MIN_SUPPORT)
        parts.append(
            with_support(itemsets, n).select(
                F.lit(c).cast("int").alias("cluster"), "items", "freq", "support"
            )
        )
    if not parts:
        return spark.createDataFrame([], "cluster int, items array<bigint>, freq bigint, support double")
    return reduce(DataFrame.unionByName, parts)


def segment_top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten products in most baskets of each segment, named."""
    order_cluster, lines = _segment_orders(spark, data_dir)
    group_baskets = order_products(lines).join(order_cluster, "order_id")
    return top_products_per_group(group_baskets, read_products(spark, data_dir), "cluster", 10)


# Reference SQL (DuckDB, tables registered as views under their names), used by
# the tests as an independent statement of what each report returns.

PRIOR_ORDERS_SQL = "SELECT DISTINCT * FROM shop_orders WHERE eval_set = 'prior'"

ORDER_SUMMARY_SQL = """
SELECT order_id, count(product_id)::BIGINT AS item_count, sum(reordered)::BIGINT AS reordered_sum
FROM (SELECT DISTINCT * FROM order_products_prior) GROUP BY order_id
"""

ORDERS_WITH_SUMMARY_SQL = f"""
SELECT o.*, s.item_count, s.reordered_sum
FROM ({PRIOR_ORDERS_SQL}) o JOIN ({ORDER_SUMMARY_SQL}) s USING (order_id)
"""

USER_FEATURES_RAW_SQL = f"""
SELECT user_id, count(*)::BIGINT AS total_orders, avg(item_count)::DOUBLE AS avg_basket_size,
       CASE WHEN sum(item_count) = 0 THEN NULL
            ELSE sum(reordered_sum)::DOUBLE / sum(item_count) END AS reorder_rate,
       avg(days_since_prior_order)::DOUBLE AS avg_days_since_prior_order
FROM ({ORDERS_WITH_SUMMARY_SQL}) GROUP BY user_id
"""

USER_FEATURES_SQL = f"""
SELECT * FROM ({USER_FEATURES_RAW_SQL})
WHERE user_id IS NOT NULL AND total_orders IS NOT NULL
  AND avg_basket_size IS NOT NULL AND NOT isnan(avg_basket_size)
  AND reorder_rate IS NOT NULL AND NOT isnan(reorder_rate)
  AND avg_days_since_prior_order IS NOT NULL AND NOT isnan(avg_days_since_prior_order)
"""


def _standardize_sql(deviation: str) -> str:
    cols = ["total_orders", "avg_basket_size", "reorder_rate", "avg_days_since_prior_order"]
    stats = ", ".join(f"avg({c}) AS m_{c}, {deviation}({c}) AS s_{c}" for c in cols)
    zs = ", ".join(
        f"CASE WHEN coalesce(s_{c}, 0) = 0 THEN 0.0 ELSE ({c} - m_{c}) / s_{c} END AS z_{c}"
        for c in cols
    )
    return (
        f"WITH f AS ({USER_FEATURES_SQL}), s AS (SELECT {stats} FROM f)\n"
        f"SELECT user_id, {zs} FROM f, s"
    )


STANDARDIZE_SAMPLE_SQL = _standardize_sql("stddev_samp")

STANDARDIZE_POPULATION_SQL = _standardize_sql("stddev_pop")

_FIXED_ASSIGNMENT_CTE = f"""
WITH z AS ({STANDARDIZE_SAMPLE_SQL}),
c AS (SELECT (row_number() OVER (ORDER BY user_id) - 1)::INTEGER AS j, * FROM z
      ORDER BY user_id LIMIT 4),
d AS (SELECT z.user_id, c.j,
             (z.z_total_orders - c.z_total_orders) * (z.z_total_orders - c.z_total_orders)
           + (z.z_avg_basket_size - c.z_avg_basket_size) * (z.z_avg_basket_size - c.z_avg_basket_size)
           + (z.z_reorder_rate - c.z_reorder_rate) * (z.z_reorder_rate - c.z_reorder_rate)
           + (z.z_avg_days_since_prior_order - c.z_avg_days_since_prior_order)
             * (z.z_avg_days_since_prior_order - c.z_avg_days_since_prior_order) AS distance
      FROM z, c),
a AS (SELECT user_id, j AS cluster, distance FROM
        (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY distance, j) AS r FROM d)
      WHERE r = 1)
"""

ASSIGN_FIXED_CENTRES_SQL = _FIXED_ASSIGNMENT_CTE + "SELECT user_id, cluster, distance FROM a"

CLUSTER_SIZES_SQL = _FIXED_ASSIGNMENT_CTE + "SELECT cluster, count(*)::BIGINT AS users FROM a GROUP BY cluster"

CLUSTER_PROFILES_SQL = (
    _FIXED_ASSIGNMENT_CTE
    + f""", f AS ({USER_FEATURES_SQL})
SELECT cluster, avg(total_orders)::DOUBLE AS avg_total_orders, avg(avg_basket_size) AS avg_basket_size,
       avg(reorder_rate) AS reorder_rate, avg(avg_days_since_prior_order) AS avg_days_since_prior_order
FROM a JOIN f USING (user_id) GROUP BY cluster
"""
)

_SEGMENT_BASKETS_CTE = (
    _FIXED_ASSIGNMENT_CTE
    + """, oc AS (SELECT DISTINCT o.order_id, a.cluster FROM shop_orders o JOIN a USING (user_id)
             WHERE o.eval_set = 'prior'),
sb AS (SELECT DISTINCT oc.cluster, l.order_id, l.product_id
       FROM order_products_prior l JOIN oc USING (order_id))
"""
)

SEGMENT_TOP_PRODUCTS_SQL = (
    _SEGMENT_BASKETS_CTE
    + """, cnt AS (SELECT cluster, product_id, count(*) AS baskets FROM sb
             WHERE product_id IS NOT NULL GROUP BY 1, 2),
rk AS (SELECT *, row_number() OVER (PARTITION BY cluster ORDER BY baskets DESC, product_id) AS rank
       FROM cnt)
SELECT cluster, rank::INTEGER AS rank, product_id, baskets::BIGINT AS baskets, p.product_name
FROM rk LEFT JOIN products p USING (product_id) WHERE rank <= 10
"""
)


def _segment_itemsets_sql(cluster: int) -> str:
    lines = (
        "(SELECT l.* FROM order_products_prior l WHERE l.order_id IN (SELECT order_id FROM ("
        + _SEGMENT_BASKETS_CTE
        + f" SELECT order_id FROM oc WHERE cluster = {cluster})))"
    )
    return (
        f"SELECT {cluster}::INTEGER AS cluster, items, freq, support FROM ("
        + itemset_ctes(SEGMENT_MIN_SUPPORT, lines)
        + "\nSELECT items::BIGINT[] AS items, freq::BIGINT AS freq, freq / (SELECT n FROM nb) AS support"
        " FROM itemsets)"
    )


SEGMENT_FREQUENT_ITEMSETS_SQL = "\nUNION ALL\n".join(_segment_itemsets_sql(c) for c in range(K))


def _quantile_sql(q: float, alias: str) -> str:
    return f"min(gap) FILTER (WHERE rn >= ceil({q!r} * gaps)) AS {alias}"


REORDER_INTERVAL_PROFILE_SQL = f"""
WITH o AS (
  SELECT DISTINCT * FROM shop_orders
  WHERE eval_set = 'prior' AND order_id IN (SELECT order_id FROM order_products_prior)),
g AS (
  SELECT user_id,
         CASE WHEN isnan(days_since_prior_order::DOUBLE) THEN NULL
              ELSE days_since_prior_order::DOUBLE END AS gap
  FROM o),
r AS (
  SELECT user_id, gap,
         row_number() OVER (PARTITION BY user_id ORDER BY gap) AS rn,
         count(gap) OVER (PARTITION BY user_id) AS gaps
  FROM g)
SELECT user_id, count(gap)::BIGINT AS gaps, avg(gap) AS mean_gap, stddev_samp(gap) AS stddev_gap,
       min(gap) AS min_gap, {_quantile_sql(0.25, "p25_gap")}, {_quantile_sql(0.5, "median_gap")},
       {_quantile_sql(0.75, "p75_gap")}, max(gap) AS max_gap
FROM r GROUP BY user_id
"""
