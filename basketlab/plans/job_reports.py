"""The whole jobs as reports: each runs a job over ``data_dir``, writes its files
below the shared folder and returns the main result as a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlab.operators.features import user_features
from basketlab.operators.mining import confidence_rules, mine_lines
from basketlab.plans.basket_job import basket_analysis, support_analysis
from basketlab.plans.basket_reports import CONFIDENCE_RULES_CTE, RULE_MEASURES_SQL, named_sql
from basketlab.plans.itemset_sql import itemset_ctes
from basketlab.plans.segment_job import segment_customers
from basketlab.plans.segment_reports import USER_FEATURES_SQL
from basketlab.sources.csv_io import read_csv
from basketlab.sources.tables import read_order_lines, read_orders, read_products
from basketlab.workspace import cut_lineage, job_path

ITEMSETS_CSV_SCHEMA = "items string, freq bigint, items_named string"
RULES_CSV_SCHEMA = (
    "antecedent string, consequent string, confidence double, lift double, support double, "
    "antecedent_named string, consequent_named string"
)


def _basket_job(spark: SparkSession, data_dir: str, name: str, **kwargs):
    out = job_path(spark, data_dir, "output", name)
    result = basket_analysis(
        read_order_lines(spark, data_dir), read_products(spark, data_dir), out, **kwargs
    )
    return result, out


def basket_analysis_itemsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole basket job at support 0.01; returns the named itemsets it wrote."""
    result, _ = _basket_job(spark, data_dir, "basket_analysis")
    return result.itemsets


def basket_analysis_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole basket job at support 0.01 and confidence 0.1; returns the named rules it wrote."""
    result, _ = _basket_job(spark, data_dir, "basket_analysis")
    return result.rules


def basket_analysis_sampled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Basket job on the 5000 smallest order ids at support 0.02, as run for benchmarks."""
    result, _ = _basket_job(
        spark, data_dir, "basket_analysis_sampled", n_orders=5000, min_support=0.02
    )
    return result.itemsets


def export_itemsets_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """The named itemsets as written to CSV, read back with an explicit schema."""
    _, out = _basket_job(spark, data_dir, "basket_analysis")
    return cut_lineage(read_csv(spark, f"{out}/itemsets", ITEMSETS_CSV_SCHEMA))


def export_rules_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """The named confidence rules as written to CSV, read back with an explicit schema."""
    _, out = _basket_job(spark, data_dir, "basket_analysis")
    return cut_lineage(read_csv(spark, f"{out}/rules", RULES_CSV_SCHEMA))


def _support_job(spark: SparkSession, data_dir: str):
    out = job_path(spark, data_dir, "output", "support_analysis")
    return support_analysis(read_order_lines(spark, data_dir), read_products(spark, data_dir), out)


def local_basket_itemsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Itemsets with relative support, named; the single-machine job's output at scale."""
    return _support_job(spark, data_dir).itemsets


def local_basket_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every lift-kept split of every frequent itemset, with all measures and names."""
    return _support_job(spark, data_dir).rules


def _segment_job(spark: SparkSession, data_dir: str, name: str, **kwargs):
    out = job_path(spark, data_dir, "output", name)
    return segment_customers(read_orders(spark, data_dir), read_order_lines(spark, data_dir), out, **kwargs)


def customer_segmentation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole segmentation job: features, sample z-scores, k-means with k 4 and seed 42."""
    return _segment_job(spark, data_dir, "customer_segmentation").assignments


def customer_segmentation_sampled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segmentation on the lines of the 5000 smallest order ids, as run for benchmarks."""
    return _segment_job(spark, data_dir, "customer_segmentation_sampled", n_orders=5000).assignments


def local_customer_segmentation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Population z-scores and ten k-means starts, the least costly kept."""
    return _segment_job(
        spark, data_dir, "local_customer_segmentation", ddof=0, n_init=10
    ).assignments


def segmentation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users and mean raw features per segment of the segmentation job."""
    return _segment_job(spark, data_dir, "customer_segmentation").report


def run_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Baskets, frequent itemsets, confidence rules and clustered users at the defaults."""
    lines = read_order_lines(spark, data_dir)
    itemsets, n = mine_lines(lines, 0.01)
    n_itemsets = itemsets.count()
    n_rules = confidence_rules(itemsets, n, 0.1).count()
    users = user_features(read_orders(spark, data_dir), lines).agg(
        F.count(F.lit(1)).alias("clustered_users")
    )
    return users.select(
        F.lit(n).cast("bigint").alias("baskets"),
        F.lit(n_itemsets).cast("bigint").alias("itemsets"),
        F.lit(n_rules).cast("bigint").alias("rules"),
        "clustered_users",
    )


# Reference SQL (DuckDB, tables registered as views under their names).

_SAMPLE_LINES = (
    "(SELECT * FROM order_products_prior WHERE order_id IN (SELECT DISTINCT order_id"
    " FROM order_products_prior WHERE order_id IS NOT NULL ORDER BY order_id LIMIT 5000))"
)

BASKET_ANALYSIS_ITEMSETS_SQL = (
    itemset_ctes(0.01)
    + "\nSELECT items::BIGINT[] AS items, freq::BIGINT AS freq, "
    + named_sql("items", "items_named")
    + " FROM itemsets"
)

BASKET_ANALYSIS_SAMPLED_SQL = (
    itemset_ctes(0.02, _SAMPLE_LINES)
    + "\nSELECT items::BIGINT[] AS items, freq::BIGINT AS freq, "
    + named_sql("items", "items_named")
    + " FROM itemsets"
)

BASKET_ANALYSIS_RULES_SQL = (
    itemset_ctes(0.01)
    + CONFIDENCE_RULES_CTE
    + "SELECT antecedent::BIGINT[] AS antecedent, consequent::BIGINT[] AS consequent,"
    " confidence, lift, support, "
    + named_sql("antecedent", "antecedent_named")
    + ", "
    + named_sql("consequent", "consequent_named")
    + " FROM scored WHERE confidence >= 0.1::DOUBLE"
)

EXPORT_ITEMSETS_CSV_SQL = (
    "SELECT '[' || array_to_string(items, ', ') || ']' AS items, freq, items_named FROM ("
    + BASKET_ANALYSIS_ITEMSETS_SQL
    + ")"
)

EXPORT_RULES_CSV_SQL = (
    "SELECT '[' || array_to_string(antecedent, ', ') || ']' AS antecedent,"
    " '[' || array_to_string(consequent, ', ') || ']' AS consequent,"
    " confidence, lift, support, antecedent_named, consequent_named FROM ("
    + BASKET_ANALYSIS_RULES_SQL
    + ")"
)

LOCAL_BASKET_ITEMSETS_SQL = (
    itemset_ctes(0.01)
    + "\nSELECT items::BIGINT[] AS items, freq / (SELECT n FROM nb) AS support, "
    + named_sql("items", "items_named")
    + " FROM itemsets"
)

LOCAL_BASKET_RULES_SQL = (
    "SELECT *, "
    + named_sql("antecedent", "antecedent_named")
    + ", "
    + named_sql("consequent", "consequent_named")
    + " FROM ("
    + RULE_MEASURES_SQL
    + ")"
)

RUN_COUNTS_SQL = (
    itemset_ctes(0.01)
    + CONFIDENCE_RULES_CTE
    + f""", users AS ({USER_FEATURES_SQL})
SELECT (SELECT n FROM nb)::BIGINT AS baskets, (SELECT count(*) FROM itemsets)::BIGINT AS itemsets,
       (SELECT count(*) FROM scored WHERE confidence >= 0.1::DOUBLE)::BIGINT AS rules,
       (SELECT count(*) FROM users)::BIGINT AS clustered_users
"""
)
