"""Reports that apply, test and extend what is bought together; each takes ``(spark, data_dir)``."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlab.operators import communities as community_ops
from basketlab.operators import mining, significance
from basketlab.operators.baskets import build_baskets
from basketlab.operators.naming import name_arrays
from basketlab.operators.updates import update_itemsets, with_basket_count
from basketlab.plans.basket_reports import CONFIDENCE_RULES_CTE, MIN_CONFIDENCE, MIN_SUPPORT
from basketlab.plans.itemset_sql import itemset_ctes
from basketlab.sources.tables import (
    read_aisles,
    read_order_lines,
    read_products,
    read_train_lines,
)
from basketlab.workspace import cut_lineage, job_path

AISLE_MIN_SUPPORT = 0.02
PAIR_MIN_SUPPORT = 0.001
LINK_MIN_LIFT = 2


def history_rules(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Confidence rules of the order history, and the counts of their products."""
    itemsets, n = mining.mine_lines(read_order_lines(spark, data_dir), MIN_SUPPORT)
    singles = itemsets.where(F.size("items") == 1).select(F.element_at("items", 1).alias("product_id"), "freq")
    return cut_lineage(mining.confidence_rules(itemsets, n, MIN_CONFIDENCE)), singles


def aisle_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rules between aisles, in at least 2% of baskets and with confidence of at least 0.1, named.

    They show which shelves customers combine where single products are too rare for rules.
    """
    aisle_of = read_products(spark, data_dir).select("product_id", "aisle_id")
    lines = read_order_lines(spark, data_dir).select("order_id", "product_id")
    shelves = lines.join(aisle_of, "product_id", "left").select("order_id", F.col("aisle_id").alias("product_id"))
    itemsets, n = mining.mine(build_baskets(shelves), AISLE_MIN_SUPPORT)
    rules = cut_lineage(mining.confidence_rules(itemsets, n, MIN_CONFIDENCE))
    names = read_aisles(spark, data_dir).select(F.col("aisle_id").alias("product_id"), F.col("aisle").alias("product_name"))
    return name_arrays(name_arrays(rules, "antecedent", names), "consequent", names)


def significant_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Confidence rules that chance doesn't explain, with at most 5% false discoveries."""
    itemsets, n = mining.mine_lines(read_order_lines(spark, data_dir), MIN_SUPPORT)
    rules = mining.confidence_rules(itemsets, n, MIN_CONFIDENCE, keep_counts=True)
    return significance.significant_rules(rules, n).select(*mining.RULE_COLUMNS, "log10_p")


def product_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of products in the network of pairs in at least 0.1% of baskets with lift of at least 2."""
    itemsets, n = mining.frequent_pairs(read_order_lines(spark, data_dir), PAIR_MIN_SUPPORT)
    itemsets = cut_lineage(itemsets)
    singles = itemsets.where(F.size("items") == 1).select(F.element_at("items", 1).alias("product_id"), "freq")
    pairs = itemsets.where(F.size("items") == 2).select(
        F.get("items", F.lit(0)).alias("product_x"), F.get("items", F.lit(1)).alias("product_y"), F.col("freq").alias("weight")
    )
    for side in ("product_x", "product_y"):
        pairs = pairs.join(singles.select(F.col("product_id").alias(side), F.col("freq").alias(f"freq_{side}")), side)
    # Compared as whole numbers, so that a lift of exactly 2 is not lost to rounding.
    whole = "decimal(38,0)"
    chance = F.lit(LINK_MIN_LIFT).cast(whole) * F.col("freq_product_x").cast("decimal(18,0)") * F.col("freq_product_y").cast("decimal(18,0)")
    linked = pairs.where(F.col("weight").cast("decimal(18,0)") * F.lit(n).cast("decimal(18,0)") >= chance)
    return community_ops.communities(cut_lineage(linked.select("product_x", "product_y", "weight")))


def _rows_and_digest(lines: DataFrame) -> tuple[int, int]:
    """Number of rows and a sum of their hashes; those of two tables together are the sums."""
    hashed = F.xxhash64(*[F.coalesce(F.col(c).cast("bigint"), F.lit(-1)) for c in lines.columns]).cast("decimal(38,0)")
    rows, digest = lines.agg(F.count("*"), F.coalesce(F.sum(hashed), F.lit(0))).first()
    return rows, int(digest)


def updated_itemsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frequent itemsets of prior and train orders, from those saved for the prior orders alone.

    The saved itemsets are replaced by the updated ones, along with a digest of the lines that
    they cover. Another run with the same new lines therefore finds them done and returns them
    as they are. Only where no saved itemsets cover the history is it mined.
    """
    history, new = read_order_lines(spark, data_dir), read_train_lines(spark, data_dir)
    path = job_path(spark, data_dir, "itemsets")
    old = _rows_and_digest(history)
    both = tuple(map(sum, zip(old, _rows_and_digest(new))))
    covered = _covered(spark, path)
    if covered != both:
        if covered != old:
            itemsets, n = mining.mine_lines(history, MIN_SUPPORT)
            saved = with_basket_count(itemsets, n)
            _save(saved.withColumn("old_freq", F.col("freq")), path, old)
        saved = cut_lineage(spark.read.parquet(path))
        _save(cut_lineage(update_itemsets(saved, history, new, MIN_SUPPORT)), path, both)
    return spark.read.parquet(path).where(F.size("items") > 0).select("items", "freq", "old_freq")


def _save(itemsets: DataFrame, path: str, covered: tuple[int, int]) -> None:
    itemsets.withColumn("covered", F.lit(str(covered))).write.mode("overwrite").parquet(path)


def _covered(spark: SparkSession, path: str) -> tuple[int, int] | None:
    """Rows and digest of the lines that the saved itemsets cover; None if there are none."""
    try:
        rows, digest = spark.read.parquet(path).first()["covered"].strip("()").split(", ")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
    return int(rows), int(digest)


# Reference SQL (DuckDB, tables registered as views under their names), used by the tests as
# an independent statement of what each report returns.

_AISLE_LINES = (
    "(SELECT l.order_id, p.aisle_id AS product_id FROM order_products_prior l LEFT JOIN products p USING (product_id))"
)


def _named_aisles_sql(column: str) -> str:
    return (
        f"(SELECT string_agg(coalesce(a.aisle, u.id::VARCHAR), ', ' ORDER BY u.id) FROM (SELECT unnest({column}) AS id) u"
        f" LEFT JOIN aisles a ON a.aisle_id = u.id) AS {column}_named"
    )


AISLE_RULES_SQL = (
    itemset_ctes(AISLE_MIN_SUPPORT, _AISLE_LINES, max_size=8)
    + CONFIDENCE_RULES_CTE
    + "SELECT antecedent::BIGINT[] AS antecedent, consequent::BIGINT[] AS consequent, confidence, lift, support, "
    + f"{_named_aisles_sql('antecedent')}, {_named_aisles_sql('consequent')} FROM scored WHERE confidence >= 0.1::DOUBLE"
)

SIGNIFICANT_RULES_SQL = (
    itemset_ctes(MIN_SUPPORT)
    + CONFIDENCE_RULES_CTE
    + """, kept AS (SELECT *, (SELECT n FROM nb)::BIGINT AS n, freq_a::BIGINT AS a, freq_c::BIGINT AS c, freq_x::BIGINT AS x
                    FROM scored WHERE confidence >= 0.1::DOUBLE),
terms AS (SELECT antecedent, consequent,
                 lgamma(a + 1) - lgamma(k + 1) - lgamma(a - k + 1) + lgamma(n - a + 1) - lgamma(c - k + 1)
                 - lgamma(n - a - c + k + 1) - lgamma(n + 1) + lgamma(c + 1) + lgamma(n - c + 1) AS t
          FROM kept, unnest(generate_series(x, least(a, c))) AS s(k) WHERE n - a - c + k >= 0),
highest AS (SELECT antecedent, consequent, max(t) AS top FROM terms GROUP BY ALL),
tested AS (SELECT antecedent, consequent, (any_value(top) + ln(sum(exp(t - top)))) / ln(10) AS log10_p
           FROM terms JOIN highest USING (antecedent, consequent) GROUP BY ALL),
ranked AS (SELECT *, count(*) OVER (ORDER BY round(log10_p, 7) RANGE UNBOUNDED PRECEDING) AS r, count(*) OVER () AS m FROM tested)
SELECT antecedent::BIGINT[] AS antecedent, consequent::BIGINT[] AS consequent, confidence, lift, support, log10_p
FROM kept JOIN ranked USING (antecedent, consequent)
WHERE log10_p <= (SELECT max(log10_p) FROM ranked WHERE log10_p <= log10(0.05 * r / m))
"""
)

UPDATED_ITEMSETS_SQL = (
    itemset_ctes(MIN_SUPPORT, "(SELECT * FROM order_products_prior UNION ALL SELECT * FROM order_products_train)")
    + """, old AS (SELECT order_id, list(DISTINCT product_id) AS products FROM order_products_prior
                   WHERE product_id IS NOT NULL GROUP BY order_id)
SELECT items::BIGINT[] AS items, freq::BIGINT AS freq,
       (SELECT count(*) FROM old WHERE list_has_all(old.products, itemsets.items))::BIGINT AS old_freq
FROM itemsets
"""
)
