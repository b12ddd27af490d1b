"""Table-level reports about baskets, itemsets, rules and products.

Each function takes ``(spark, data_dir)`` and returns a DataFrame over the
whole prior order lines (and the catalog where names are needed).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlab.operators import approx as approx_ops
from basketlab.operators import baskets as basket_ops
from basketlab.operators import mining
from basketlab.operators import products as product_ops
from basketlab.operators.naming import name_arrays
from basketlab.operators.naming import named_baskets as name_baskets
from basketlab.operators.naming import top_itemsets as name_top_itemsets
from basketlab.operators.ranking import rank_rows, top_rows
from basketlab.plans.basket_job import itemset_order, name_rules
from basketlab.plans.itemset_sql import itemset_ctes, itemsets_sql
from basketlab.sources.tables import (
    read_order_lines,
    read_orders,
    read_products,
    read_train_lines,
)
from basketlab.workspace import cut_lineage

MIN_SUPPORT = 0.01
MIN_CONFIDENCE = 0.1
SAMPLE_ORDERS = 5000
SAMPLE_LINES = 100_000
# Train orders are one per customer, a far smaller history than the prior orders, so
# rules mined there need a larger share of the baskets.
TRAIN_MIN_SUPPORT = 0.05
# A little above the reported floor, which leaves out itemsets that only just reach it.
APPROX_MIN_SUPPORT = 0.0105


def _mined(spark: SparkSession, data_dir: str, min_support: float = MIN_SUPPORT):
    return mining.mine_lines(read_order_lines(spark, data_dir), min_support)


def distinct_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every order id with at least one prior line."""
    return basket_ops.distinct_orders(read_order_lines(spark, data_dir))


def baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    """One basket per order: distinct products ascending, empty when none."""
    return basket_ops.build_baskets(read_order_lines(spark, data_dir))


def basket_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """One list per order with every line's product in cart order, repeats kept."""
    return basket_ops.basket_lists(read_order_lines(spark, data_dir))


def first_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every line of the 5000 orders with the smallest ids."""
    return basket_ops.first_orders(read_order_lines(spark, data_dir), SAMPLE_ORDERS)


def first_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first 100,000 lines in key order; the last order may be cut short."""
    return basket_ops.first_lines(read_order_lines(spark, data_dir), SAMPLE_LINES)


def named_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each order's basket as a label of product names in id order."""
    return name_baskets(read_order_lines(spark, data_dir), read_products(spark, data_dir))


def rendered_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each order's basket as bracketed id text."""
    return basket_ops.rendered_baskets(baskets(spark, data_dir))


def basket_size_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many orders hold each number of distinct products (0 included)."""
    return basket_ops.basket_size_histogram(read_order_lines(spark, data_dir))


def frequent_itemsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Itemsets in at least 1% of baskets, with their basket counts."""
    itemsets, _ = _mined(spark, data_dir)
    return itemsets


def itemset_support(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frequent itemsets with count and relative support."""
    itemsets, n = _mined(spark, data_dir)
    return mining.with_support(itemsets, n)


def itemsets_by_freq(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frequent itemsets ranked most frequent first, ties by items."""
    itemsets, _ = _mined(spark, data_dir)
    return rank_rows(itemsets, itemset_order()).select("items", "freq", "rank")


def itemsets_by_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of frequent itemsets of each size."""
    itemsets, _ = _mined(spark, data_dir)
    return mining.itemsets_by_size(itemsets)


def top_itemsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten itemsets of highest support, named."""
    itemsets, n = _mined(spark, data_dir)
    return name_top_itemsets(itemsets, read_products(spark, data_dir), n, 10)


def confidence_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Single-consequent rules with confidence at least 0.1."""
    itemsets, n = _mined(spark, data_dir)
    return mining.confidence_rules(itemsets, n, MIN_CONFIDENCE)


def lift_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rules from every split of every frequent itemset, kept by lift at least 1."""
    itemsets, n = _mined(spark, data_dir)
    return mining.lift_rule_table(itemsets, n, 1.0)


def rule_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lift-kept rules with all interest measures."""
    itemsets, n = _mined(spark, data_dir)
    return mining.rule_measures(itemsets, n, 1.0).select(
        "antecedent", "consequent", *mining.MEASURE_COLUMNS
    )


def top_rules_by_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty confidence rules of highest lift, named, for cross-selling review."""
    itemsets, n = _mined(spark, data_dir)
    rules = mining.confidence_rules(itemsets, n, MIN_CONFIDENCE, keep_counts=True).withColumn(
        "_lift_key", mining.exact_lift_key(n)
    )
    order = [
        F.col("_lift_key").desc(),
        F.col("confidence").desc(),
        F.col("antecedent").asc(),
        F.col("consequent").asc(),
    ]
    top = top_rows(rules, order, 20)
    named = name_rules(top, read_products(spark, data_dir))
    return named.select(
        "rank",
        "antecedent",
        "consequent",
        "confidence",
        "lift",
        "antecedent_named",
        "consequent_named",
    )


def product_support(spark: SparkSession, data_dir: str) -> DataFrame:
    """Baskets and share of baskets for every bought product, with its name."""
    lines = read_order_lines(spark, data_dir)
    n = basket_ops.distinct_orders(lines).count()
    return product_ops.product_support(lines, read_products(spark, data_dir), n)


def product_reorder_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per product, how many distinct lines were repeat purchases."""
    return product_ops.product_reorder_rate(read_order_lines(spark, data_dir))


def product_pair_affinity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product pairs in at least 0.1% of baskets with counts, confidences and lift."""
    itemsets, n = mining.frequent_pairs(read_order_lines(spark, data_dir), 0.001)
    return product_ops.pair_affinity(cut_lineage(itemsets), n)


def approx_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sketch estimates of the numbers of baskets, customers and products."""
    return approx_ops.approx_distinct_counts(
        read_orders(spark, data_dir), read_order_lines(spark, data_dir)
    )


def approx_product_support(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products in at least 1% of baskets, from one scan of the lines."""
    baskets = basket_ops.build_baskets(read_order_lines(spark, data_dir))
    # The null after each basket's products counts the baskets themselves.
    products = F.concat("items", F.array(F.lit(None).cast("bigint")))
    counts = cut_lineage(baskets.select(F.explode(products).alias("product_id")).groupBy("product_id").count())
    n = sum(row["count"] for row in counts.where(F.col("product_id").isNull()).collect())
    supported = counts.where(F.col("product_id").isNotNull()).select(
        "product_id", (F.col("count") / F.lit(float(n))).alias("support")
    )
    return supported.where(F.col("support") >= F.lit(MIN_SUPPORT))


def approx_frequent_itemsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Itemsets in about 1% of baskets: supports are exact, but those barely at 1% are left out."""
    itemsets, n = _mined(spark, data_dir, APPROX_MIN_SUPPORT)
    return mining.with_support(itemsets, n).select("items", "support")


def aisle_support(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of baskets holding each aisle and each department.

    Single products are often too rare to reach a support floor; aisles and
    departments show which shelves baskets combine.
    """
    lines = read_order_lines(spark, data_dir)
    n = basket_ops.distinct_orders(lines).count()
    return product_ops.category_support(lines, read_products(spark, data_dir), n)


def train_basket_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Confidence rules of the train orders, each with its confidence and lift in the prior orders.

    Train orders are every customer's latest order; the prior figures show
    whether a rule mined there also holds over the order history (null when
    the rule's itemset is not frequent in the prior orders). Train itemsets
    need 5% of the train baskets.
    """
    train_itemsets, train_n = mining.mine_lines(read_train_lines(spark, data_dir), TRAIN_MIN_SUPPORT)
    prior_itemsets, prior_n = _mined(spark, data_dir)
    rules = mining.confidence_rules(train_itemsets, train_n, MIN_CONFIDENCE)
    compared = mining.rules_carry_over(rules, prior_itemsets, prior_n)
    return name_rules(compared, read_products(spark, data_dir)).select(
        "antecedent",
        "consequent",
        "confidence",
        "lift",
        "support",
        "prior_confidence",
        "prior_lift",
        "prior_support",
        "antecedent_named",
        "consequent_named",
    )


# Reference SQL (DuckDB, tables registered as views under their names), used by
# the tests as an independent statement of what each report returns.

DISTINCT_ORDERS_SQL = "SELECT DISTINCT order_id FROM order_products_prior"

BASKETS_SQL = """
SELECT order_id,
       coalesce(list(DISTINCT product_id ORDER BY product_id)
                FILTER (WHERE product_id IS NOT NULL), [])::BIGINT[] AS items
FROM order_products_prior GROUP BY order_id
"""

BASKET_LISTS_SQL = """
SELECT order_id,
       coalesce(list(product_id ORDER BY add_to_cart_order, product_id)
                FILTER (WHERE product_id IS NOT NULL), [])::BIGINT[] AS items
FROM order_products_prior GROUP BY order_id
"""

FIRST_ORDERS_SQL = """
SELECT * FROM order_products_prior
WHERE order_id IN (SELECT DISTINCT order_id FROM order_products_prior
                   WHERE order_id IS NOT NULL ORDER BY order_id LIMIT 5000)
"""

FIRST_LINES_SQL = """
SELECT * FROM order_products_prior
ORDER BY order_id NULLS FIRST, add_to_cart_order NULLS FIRST, product_id NULLS FIRST
LIMIT 100000
"""

NAMED_BASKETS_SQL = """
WITH p AS (SELECT DISTINCT order_id, product_id FROM order_products_prior)
SELECT p.order_id,
       coalesce(string_agg(coalesce(pr.product_name, p.product_id::VARCHAR), ', '
                           ORDER BY p.product_id) FILTER (WHERE p.product_id IS NOT NULL), '')
         AS items_named
FROM p LEFT JOIN products pr ON pr.product_id = p.product_id
GROUP BY p.order_id
"""

RENDERED_BASKETS_SQL = """
SELECT order_id,
       '[' || coalesce(string_agg(product_id::VARCHAR, ', ' ORDER BY product_id)
                       FILTER (WHERE product_id IS NOT NULL), '') || ']' AS items_text
FROM (SELECT DISTINCT order_id, product_id FROM order_products_prior) GROUP BY order_id
"""

BASKET_SIZE_HISTOGRAM_SQL = """
SELECT basket_size::INTEGER AS basket_size, count(*)::BIGINT AS orders
FROM (SELECT order_id, count(DISTINCT product_id) AS basket_size
      FROM order_products_prior GROUP BY order_id)
GROUP BY basket_size
"""

FREQUENT_ITEMSETS_SQL = itemsets_sql(MIN_SUPPORT)

ITEMSET_SUPPORT_SQL = (
    itemset_ctes(MIN_SUPPORT)
    + "\nSELECT items::BIGINT[] AS items, freq::BIGINT AS freq, freq / (SELECT n FROM nb) AS support"
    " FROM itemsets"
)

ITEMSETS_BY_FREQ_SQL = (
    itemset_ctes(MIN_SUPPORT)
    + "\nSELECT items::BIGINT[] AS items, freq::BIGINT AS freq,"
    " row_number() OVER (ORDER BY freq DESC, items ASC)::INTEGER AS rank FROM itemsets"
)

ITEMSETS_BY_SIZE_SQL = (
    itemset_ctes(MIN_SUPPORT)
    + "\nSELECT len(items)::INTEGER AS size, count(*)::BIGINT AS itemsets FROM itemsets GROUP BY 1"
)


def named_sql(expr: str, alias: str) -> str:
    """A correlated label of the id list ``expr``: names in id order, digits when unknown."""
    return (
        f"(SELECT coalesce(string_agg(coalesce(pr.product_name, u.id::VARCHAR), ', ' ORDER BY u.id), '')"
        f" FROM (SELECT unnest({expr}) AS id) u LEFT JOIN products pr ON pr.product_id = u.id)"
        f" AS {alias}"
    )


TOP_ITEMSETS_SQL = (
    itemset_ctes(MIN_SUPPORT)
    + ", top AS (SELECT items, freq / (SELECT n FROM nb) AS support,"
    " row_number() OVER (ORDER BY freq / (SELECT n FROM nb) DESC, items ASC) AS rank FROM itemsets)"
    "\nSELECT rank::INTEGER AS rank, items::BIGINT[] AS items, support, "
    + named_sql("items", "items_named")
    + " FROM top WHERE rank <= 10"
)

CONFIDENCE_RULES_CTE = """,
rules AS (
  SELECT list_filter(x.items, lambda e: e <> c.item) AS antecedent, [c.item] AS consequent,
         x.freq AS freq_x
  FROM itemsets x, unnest(x.items) AS c(item)
  WHERE len(x.items) >= 2),
scored AS (
  SELECT r.antecedent, r.consequent, r.freq_x, a.freq AS freq_a, c.freq AS freq_c,
         r.freq_x / a.freq AS confidence,
         (r.freq_x / a.freq) / (c.freq / (SELECT n FROM nb)) AS lift,
         r.freq_x / (SELECT n FROM nb) AS support
  FROM rules r JOIN itemsets a ON a.items = r.antecedent JOIN itemsets c ON c.items = r.consequent)
"""

CONFIDENCE_RULES_SQL = (
    itemset_ctes(MIN_SUPPORT)
    + CONFIDENCE_RULES_CTE
    + "SELECT antecedent::BIGINT[] AS antecedent, consequent::BIGINT[] AS consequent,"
    " confidence, lift, support FROM scored WHERE confidence >= 0.1::DOUBLE"
)

TOP_RULES_BY_LIFT_SQL = (
    itemset_ctes(MIN_SUPPORT)
    + CONFIDENCE_RULES_CTE
    + ", ranked AS (SELECT *, row_number() OVER (ORDER BY lift DESC, confidence DESC,"
    " antecedent ASC, consequent ASC) AS rank FROM scored WHERE confidence >= 0.1::DOUBLE)"
    "\nSELECT rank::INTEGER AS rank, antecedent::BIGINT[] AS antecedent,"
    " consequent::BIGINT[] AS consequent, confidence, lift, "
    + named_sql("antecedent", "antecedent_named")
    + ", "
    + named_sql("consequent", "consequent_named")
    + " FROM ranked WHERE rank <= 20"
)

_SPLITS_CTE = """,
splits AS (
  SELECT list_filter(x.items, lambda e, i: ((m.mask >> (i - 1)) & 1) = 1) AS antecedent,
         list_filter(x.items, lambda e, i: ((m.mask >> (i - 1)) & 1) = 0) AS consequent,
         x.freq AS freq_x
  FROM itemsets x, generate_series(1, (1 << len(x.items)) - 2) AS m(mask)
  WHERE len(x.items) >= 2),
kept AS (
  SELECT s.antecedent, s.consequent, s.freq_x, a.freq AS freq_a, c.freq AS freq_c,
         (SELECT n FROM nb) AS n
  FROM splits s JOIN itemsets a ON a.items = s.antecedent JOIN itemsets c ON c.items = s.consequent
  WHERE s.freq_x::HUGEINT * (SELECT n FROM nb)::HUGEINT >= a.freq::HUGEINT * c.freq::HUGEINT)
"""

LIFT_RULES_SQL = (
    itemset_ctes(MIN_SUPPORT)
    + _SPLITS_CTE
    + "SELECT antecedent::BIGINT[] AS antecedent, consequent::BIGINT[] AS consequent,"
    " freq_x / n AS support, freq_x / freq_a AS confidence, freq_x * n / (freq_a * freq_c) AS lift"
    " FROM kept"
)

_MEASURES_SELECT = """
SELECT antecedent::BIGINT[] AS antecedent, consequent::BIGINT[] AS consequent,
       a AS antecedent_support, c AS consequent_support, u AS support, u / a AS confidence,
       u / (a * c) AS lift, 1.0::DOUBLE AS representativity, u - a * c AS leverage,
       CASE WHEN freq_x = freq_a THEN 'Infinity'::DOUBLE ELSE (1 - c) / (1 - u / a) END AS conviction,
       CASE WHEN greatest(u * (1 - a), a * (c - u)) = 0 THEN 0.0
            ELSE (u - a * c) / greatest(u * (1 - a), a * (c - u)) END AS zhangs_metric,
       u / (a + c - u) AS jaccard,
       CASE WHEN c = 1 THEN 0.0 ELSE (u / a - c) / (1 - c) END AS certainty,
       (u / a + u / c) / 2 AS kulczynski
"""

RULE_MEASURES_SQL = (
    itemset_ctes(MIN_SUPPORT)
    + _SPLITS_CTE
    + ", m AS (SELECT *, freq_a / n AS a, freq_c / n AS c, freq_x / n AS u FROM kept)"
    + _MEASURES_SELECT
    + " FROM m"
)

PRODUCT_SUPPORT_SQL = """
WITH b AS (SELECT DISTINCT order_id, product_id FROM order_products_prior WHERE product_id IS NOT NULL),
nb AS (SELECT count(DISTINCT order_id)::DOUBLE AS n FROM order_products_prior),
c AS (SELECT product_id, count(*) AS baskets FROM b GROUP BY product_id)
SELECT c.product_id, c.baskets::BIGINT AS baskets, c.baskets / (SELECT n FROM nb) AS support,
       p.product_name
FROM c LEFT JOIN products p USING (product_id)
"""

PRODUCT_REORDER_RATE_SQL = """
WITH d AS (SELECT DISTINCT * FROM order_products_prior WHERE product_id IS NOT NULL)
SELECT product_id, count(*)::BIGINT AS lines,
       count(*) FILTER (WHERE reordered = 1)::BIGINT AS reordered_lines,
       CASE WHEN count(reordered) = 0 THEN NULL
            ELSE (count(*) FILTER (WHERE reordered = 1))::DOUBLE / count(reordered) END AS reorder_rate
FROM d GROUP BY product_id
"""

PRODUCT_PAIR_AFFINITY_SQL = """
WITH b AS (SELECT DISTINCT order_id, product_id FROM order_products_prior WHERE product_id IS NOT NULL),
nb AS (SELECT count(DISTINCT order_id)::DOUBLE AS n FROM order_products_prior),
thr AS (SELECT 0.001::DOUBLE * n AS t FROM nb),
f1 AS (SELECT product_id, count(*) AS freq FROM b GROUP BY 1 HAVING count(*) >= (SELECT t FROM thr)),
b1 AS (SELECT b.* FROM b SEMI JOIN f1 USING (product_id)),
pairs AS (SELECT x.product_id AS product_x, y.product_id AS product_y, count(*) AS freq
          FROM b1 x JOIN b1 y ON x.order_id = y.order_id AND x.product_id < y.product_id
          GROUP BY 1, 2 HAVING count(*) >= (SELECT t FROM thr))
SELECT product_x, product_y, pairs.freq::BIGINT AS freq, pairs.freq / (SELECT n FROM nb) AS support,
       pairs.freq / fx.freq AS confidence_xy, pairs.freq / fy.freq AS confidence_yx,
       pairs.freq * (SELECT n FROM nb) / (fx.freq * fy.freq) AS lift
FROM pairs JOIN f1 fx ON fx.product_id = product_x JOIN f1 fy ON fy.product_id = product_y
"""

APPROX_PRODUCT_SUPPORT_SQL = """
WITH b AS (SELECT DISTINCT order_id, product_id FROM order_products_prior WHERE product_id IS NOT NULL),
nb AS (SELECT count(DISTINCT order_id)::DOUBLE AS n FROM order_products_prior)
SELECT product_id, count(*) / (SELECT n FROM nb) AS support FROM b GROUP BY product_id
HAVING count(*) / (SELECT n FROM nb) >= 0.01::DOUBLE
"""

PRODUCT_BASKETS_SQL = """
SELECT product_id, count(DISTINCT order_id)::BIGINT AS baskets FROM order_products_prior
WHERE product_id IS NOT NULL GROUP BY product_id
"""

AISLE_SUPPORT_SQL = """
WITH nb AS (SELECT count(DISTINCT order_id)::DOUBLE AS n FROM order_products_prior),
tagged AS (
  SELECT l.order_id, p.aisle_id, p.department_id
  FROM order_products_prior l JOIN products p ON p.product_id = l.product_id),
cats AS (
  SELECT DISTINCT order_id, 'aisle' AS level, aisle_id AS category_id FROM tagged WHERE aisle_id IS NOT NULL
  UNION
  SELECT DISTINCT order_id, 'department', department_id FROM tagged WHERE department_id IS NOT NULL)
SELECT level, category_id::BIGINT AS category_id, count(*)::BIGINT AS baskets,
       count(*) / (SELECT n FROM nb) AS support
FROM cats GROUP BY level, category_id
"""


def _rules_sql(lines: str, min_confidence: float, min_support: float = MIN_SUPPORT) -> str:
    return (
        itemset_ctes(min_support, lines)
        + CONFIDENCE_RULES_CTE
        + "SELECT antecedent, consequent, confidence, lift, support FROM scored"
        + f" WHERE confidence >= {min_confidence!r}::DOUBLE"
    )


TRAIN_BASKET_RULES_SQL = (
    f"WITH tr AS ({_rules_sql('order_products_train', MIN_CONFIDENCE, TRAIN_MIN_SUPPORT)}),\n"
    f"pr AS ({_rules_sql('order_products_prior', 0.0)})\n"
    "SELECT tr.antecedent::BIGINT[] AS antecedent, tr.consequent::BIGINT[] AS consequent,"
    " tr.confidence, tr.lift, tr.support, pr.confidence AS prior_confidence,"
    " pr.lift AS prior_lift, pr.support AS prior_support, "
    + named_sql("tr.antecedent", "antecedent_named")
    + ", "
    + named_sql("tr.consequent", "consequent_named")
    + " FROM tr LEFT JOIN pr ON pr.antecedent = tr.antecedent AND pr.consequent = tr.consequent"
)
