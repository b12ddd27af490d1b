"""Frequent itemsets and association rules.

With ``N`` baskets, ``freq(X)`` the number of baskets holding every item of X
and ``s(X) = freq(X) / N``, an itemset is frequent when
``freq(X) >= min_support * N`` in double precision. For a rule ``A -> C``:
support is ``s(A ∪ C)``, confidence ``s(A ∪ C) / s(A)`` and lift
``confidence / s(C)``.

Itemsets are mined size by size: a set is a candidate only if all its subsets are
frequent, and tasks count the candidates in blocks of baskets, as bits. No basket is
paired with another, and only counts are shuffled. Rules are then derived from the
itemset table with equi-joins, which is small next to the order lines.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketlab.operators.levels import basket_blocks, frequent_sets, line_blocks
from basketlab.workspace import cut_lineage

RULE_COLUMNS = ["antecedent", "consequent", "confidence", "lift", "support"]


def frequent_itemsets(
    baskets: DataFrame,
    min_support: float = 0.01,
    items_col: str = "items",
    num_partitions: int | None = None,
) -> DataFrame:
    """Every itemset in at least ``min_support`` of the baskets: ``items`` ascending, ``freq``.

    ``baskets`` holds one array of distinct items per basket; empty arrays count
    towards N. ``num_partitions`` spreads the baskets over that many tasks.
    """
    return mine(baskets, min_support, items_col, num_partitions)[0]


def mine(
    baskets: DataFrame,
    min_support: float = 0.01,
    items_col: str = "items",
    num_partitions: int | None = None,
) -> tuple[DataFrame, int]:
    """Frequent itemsets and N from one reading of the baskets.

    An itemset is frequent when held by at least ``min_support`` of the baskets.
    """
    if num_partitions:
        baskets = baskets.repartition(num_partitions)
    return frequent_sets(basket_blocks(baskets, items_col), min_support)


def mine_lines(lines: DataFrame, min_support: float = 0.01, num_partitions: int | None = None) -> tuple[DataFrame, int]:
    """The same from order lines, ``order_id, product_id``: each order's products are a basket.

    An order without any product is an empty basket. Only lines of products that can be
    frequent are dealt by order, and they are packed before that.
    """
    n = lines.select("order_id").distinct().count()
    return frequent_sets(line_blocks(lines, min_support * n, num_partitions), min_support, n)


def frequent_pairs(lines: DataFrame, min_support: float) -> tuple[DataFrame, int]:
    """Frequent single products and pairs as ``items, freq``, and the number of baskets.

    Baskets are first cut down to frequent products, since no other product can be part of
    a frequent pair; only pairs of those are counted.
    """
    bought = cut_lineage(lines.select("order_id", "product_id").repartition("order_id").distinct())
    n = bought.agg(F.count_distinct("order_id")).first()[0]
    bought = bought.where(F.col("product_id").isNotNull())
    enough = F.col("freq") >= F.lit(min_support) * F.lit(float(n))
    singles = cut_lineage(bought.groupBy("product_id").agg(F.count("*").alias("freq")).where(enough))
    kept = bought.join(singles.select("product_id"), "product_id", "left_semi")
    items = kept.groupBy("order_id").agg(F.array_sort(F.collect_list("product_id")).alias("items"))
    # One product at a time, so that a very large basket doesn't fill a task with its pairs.
    first = items.select("items", F.posexplode("items").alias("at", "x"))
    pairs = first.select("x", F.explode(F.slice("items", F.col("at") + 2, F.size("items"))).alias("y")).select(F.array("x", "y").alias("items"))
    counted = pairs.groupBy("items").agg(F.count("*").alias("freq")).where(enough)
    return singles.select(F.array("product_id").alias("items"), "freq").unionByName(counted), n


def with_support(itemsets: DataFrame, n_baskets: int) -> DataFrame:
    """Adds ``support = freq / N``, with the same N as the threshold."""
    return itemsets.withColumn("support", F.col("freq") / F.lit(float(n_baskets)))


def sort_itemsets(itemsets: DataFrame) -> DataFrame:
    """Most frequent first; ties by items ascending, element by element."""
    return itemsets.orderBy(F.col("freq").desc(), F.col("items").asc())


def itemsets_by_size(itemsets: DataFrame) -> DataFrame:
    """How many frequent itemsets there are of each size."""
    return itemsets.groupBy(F.size("items").cast("int").alias("size")).agg(
        F.count(F.lit(1)).alias("itemsets")
    )


def _antecedent_counts(itemsets: DataFrame, name: str) -> DataFrame:
    return itemsets.select(F.col("items").alias(name), F.col("freq").alias(f"freq_{name}"))


def confidence_rules(
    itemsets: DataFrame, n_baskets: int, min_confidence: float = 0.1, keep_counts: bool = False
) -> DataFrame:
    """Rules ``A -> {c}`` with a single-item consequent and confidence >= ``min_confidence``.

    Every subset of a frequent itemset is frequent, so ``freq(A)`` and
    ``freq({c})`` are found in the itemset table itself. ``keep_counts`` also
    returns ``freq_x``, ``freq_antecedent`` and ``freq_consequent``.
    """
    n = F.lit(float(n_baskets))
    candidates = (
        itemsets.where(F.size("items") >= 2)
        .select("items", F.col("freq").alias("freq_x"), F.explode("items").alias("_c"))
        .select(
            F.array_remove("items", F.col("_c")).alias("antecedent"),
            F.array("_c").alias("consequent"),
            "freq_x",
        )
    )
    rules = candidates.join(_antecedent_counts(itemsets, "antecedent"), "antecedent").join(
        _antecedent_counts(itemsets, "consequent"), "consequent"
    )
    confidence = F.col("freq_x") / F.col("freq_antecedent")
    counts = ["freq_x", "freq_antecedent", "freq_consequent"] if keep_counts else []
    return (
        rules.withColumn("confidence", confidence)
        .where(F.col("confidence") >= F.lit(float(min_confidence)))
        .select(
            "antecedent",
            "consequent",
            "confidence",
            (F.col("confidence") / (F.col("freq_consequent") / n)).alias("lift"),
            (F.col("freq_x") / n).alias("support"),
            *counts,
        )
    )


def exact_lift_key(n_baskets: int) -> Column:
    """Lift as ``freq(X) * N / (freq(A) * freq(C))`` from whole counts, for ordering.

    Numerator and denominator are exact integers in double precision (below
    2^53), so the division is correctly rounded and rules whose lifts are equal
    as fractions, such as ``{x} -> {y}`` and ``{y} -> {x}``, get identical keys
    and fall through to the next ordering column.
    """
    return (F.col("freq_x").cast("double") * F.lit(float(n_baskets))) / (
        F.col("freq_antecedent").cast("double") * F.col("freq_consequent").cast("double")
    )


def _splits(itemsets: DataFrame) -> DataFrame:
    """Every split of every itemset of size k >= 2 into non-empty A and C.

    Split masks run over ``1 .. 2^k - 2``; bit i set puts the i-th item in A.
    """
    masks = itemsets.where(F.size("items") >= 2).select(
        "items",
        F.col("freq").alias("freq_x"),
        F.explode(F.expr("sequence(1L, (1L << size(items)) - 2)")).alias("_mask"),
    )
    return masks.select(
        F.expr("filter(items, (x, i) -> ((_mask >> i) & 1) = 1)").alias("antecedent"),
        F.expr("filter(items, (x, i) -> ((_mask >> i) & 1) = 0)").alias("consequent"),
        "freq_x",
    )


def lift_rules(itemsets: DataFrame, n_baskets: int, min_lift: float = 1.0) -> DataFrame:
    """Rules from every split of every frequent itemset, kept when lift >= ``min_lift``.

    Consequents may hold several items and no confidence floor applies. The
    threshold is tested exactly on counts, ``freq(X) * N >= min_lift * freq(A) * freq(C)``,
    in decimal arithmetic, so a lift of exactly 1 is never lost to rounding.
    Keeps the three counts for further measures.
    """
    dec = "decimal(38,0)"
    rules = (
        _splits(itemsets)
        .join(_antecedent_counts(itemsets, "antecedent"), "antecedent")
        .join(_antecedent_counts(itemsets, "consequent"), "consequent")
    )
    lhs = F.col("freq_x").cast(dec) * F.lit(int(n_baskets)).cast(dec)
    rhs = (
        F.col("freq_antecedent").cast(dec)
        * F.col("freq_consequent").cast(dec)
        * F.lit(Decimal(repr(float(min_lift))))
    )
    return rules.where(lhs >= rhs)


def lift_rule_table(itemsets: DataFrame, n_baskets: int, min_lift: float = 1.0) -> DataFrame:
    """``lift_rules`` with support, confidence and lift columns."""
    n = float(n_baskets)
    return lift_rules(itemsets, n_baskets, min_lift).select(
        "antecedent",
        "consequent",
        (F.col("freq_x") / F.lit(n)).alias("support"),
        (F.col("freq_x") / F.col("freq_antecedent")).alias("confidence"),
        (
            F.col("freq_x").cast("double")
            * F.lit(n)
            / (F.col("freq_antecedent").cast("double") * F.col("freq_consequent").cast("double"))
        ).alias("lift"),
    )


MEASURE_COLUMNS = [
    "antecedent_support",
    "consequent_support",
    "support",
    "confidence",
    "lift",
    "representativity",
    "leverage",
    "conviction",
    "zhangs_metric",
    "jaccard",
    "certainty",
    "kulczynski",
]


def rule_measures(itemsets: DataFrame, n_baskets: int, min_lift: float = 1.0) -> DataFrame:
    """Lift-kept rules with the usual interest measures.

    With ``a``, ``c`` and ``u`` the supports of A, C and A ∪ C: leverage
    ``u - a*c``; conviction ``(1 - c) / (1 - confidence)``, infinite when the
    confidence is 1; Zhang's metric ``leverage / max(u*(1-a), a*(c-u))``, 0 when
    that maximum is 0; Jaccard ``u / (a + c - u)``; certainty
    ``(confidence - c) / (1 - c)``, 0 when c is 1; Kulczynski ``(u/a + u/c) / 2``.
    Representativity is 1 as baskets have no unknown cells.
    """
    n = F.lit(float(n_baskets))
    a = F.col("freq_antecedent") / n
    c = F.col("freq_consequent") / n
    u = F.col("freq_x") / n
    base = lift_rules(itemsets, n_baskets, min_lift).select(
        "antecedent",
        "consequent",
        "freq_x",
        "freq_antecedent",
        "freq_consequent",
        a.alias("antecedent_support"),
        c.alias("consequent_support"),
        u.alias("support"),
    )
    a, c, u = F.col("antecedent_support"), F.col("consequent_support"), F.col("support")
    conf = u / a
    leverage = u - a * c
    zhang_den = F.greatest(u * (1 - a), a * (c - u))
    return base.select(
        "antecedent",
        "consequent",
        "antecedent_support",
        "consequent_support",
        "support",
        conf.alias("confidence"),
        (u / (a * c)).alias("lift"),
        F.lit(1.0).alias("representativity"),
        leverage.alias("leverage"),
        F.when(
            F.col("freq_x") == F.col("freq_antecedent"), F.lit(float("inf"))
        ).otherwise(F.try_divide(1 - c, 1 - conf)).alias("conviction"),
        F.when(zhang_den == 0, F.lit(0.0))
        .otherwise(F.try_divide(leverage, zhang_den))
        .alias("zhangs_metric"),
        (u / (a + c - u)).alias("jaccard"),
        F.when(c == 1, F.lit(0.0)).otherwise(F.try_divide(conf - c, 1 - c)).alias("certainty"),
        ((u / a + u / c) / 2).alias("kulczynski"),
    )


def rules_carry_over(
    rules: DataFrame, other_itemsets: DataFrame, other_n: int, prefix: str = "prior_"
) -> DataFrame:
    """Rules of one history with the same rules' confidence, lift and support in another.

    ``rules`` holds ``antecedent``, ``consequent`` and measures. The other
    history's figures come from its itemsets, with no confidence floor, so they
    are null only when the rule's itemset is not frequent there.
    """
    other = confidence_rules(other_itemsets, other_n, 0.0).select(
        "antecedent",
        "consequent",
        F.col("confidence").alias(f"{prefix}confidence"),
        F.col("lift").alias(f"{prefix}lift"),
        F.col("support").alias(f"{prefix}support"),
    )
    return rules.join(other, ["antecedent", "consequent"], "left")
