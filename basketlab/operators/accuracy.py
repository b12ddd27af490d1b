"""How often rules suggest a product that is hidden from a basket, compared with bestsellers.

Every product of every basket is hidden once, but no basket is gone through again for that: a
hidden product's rank is one more than the number of products that come before it, and those
follow from what applies to the whole basket.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketlab.operators.containment import sets_in_baskets
from basketlab.operators.ranking import rank_rows


def rule_ranks(baskets: DataFrame, rules: DataFrame, product_counts: DataFrame) -> DataFrame:
    """``order_id, rule_rank`` of each hidden product that the rules suggest from the rest.

    Takes the same tables as ``suggest_products`` and ranks like it.
    """
    rules = rules.select("antecedent", F.element_at("consequent", 1).alias("product_id"), "confidence")
    met = sets_in_baskets(baskets, rules, "antecedent", product_counts)
    inside = F.array_contains("items", F.col("product_id"))
    # A rule whose consequent is in the basket suggests it when it is hidden. The others compete
    # with it, unless the hidden product is in their antecedent.
    rule = F.struct("antecedent", "product_id", "confidence")
    per_basket = met.groupBy("order_id").agg(
        F.collect_list(F.when(inside, F.struct("product_id", "confidence"))).alias("hidden"),
        F.collect_list(F.when(~inside, rule)).alias("others"),
    )
    hidden = per_basket.select("order_id", "others", F.explode("hidden").alias("one"))
    best = hidden.groupBy("order_id", F.col("one.product_id").alias("product_id")).agg(
        F.max("one.confidence").alias("confidence"), F.first("others").alias("others")
    )
    ahead = F.filter("others", lambda other: ~F.array_contains(other["antecedent"], F.col("product_id")) & (
        (other["confidence"] > F.col("confidence")) | ((other["confidence"] == F.col("confidence")) & (other["product_id"] < F.col("product_id")))
    ))
    rank = F.size(F.array_distinct(F.transform(ahead, lambda other: other["product_id"]))) + 1
    return best.select("order_id", rank.alias("rule_rank"))


def bestseller_ranks(baskets: DataFrame, product_counts: DataFrame) -> DataFrame:
    """``order_id, bestseller_rank`` of each hidden product among the bestsellers not in the rest.

    ``product_counts`` holds ``product_id, freq`` of all products sold.
    """
    places = rank_rows(product_counts.select("product_id", "freq"), [F.col("freq").desc(), F.col("product_id")], "place")
    sold = baskets.select("order_id", F.explode("items").alias("product_id")).join(places.select("product_id", "place"), "product_id")
    # The basket's own products that sell better are passed over.
    better = F.row_number().over(Window.partitionBy("order_id").orderBy("place")) - 1
    return sold.select("order_id", (F.col("place") - better).alias("bestseller_rank"))


def hits_by_rank(baskets: DataFrame, rules: DataFrame, rule_products: DataFrame, product_counts: DataFrame, max_k: int = 10) -> DataFrame:
    """``k, trials, rule_hits, bestseller_hits`` for k from 1 to ``max_k``.

    A hit is a hidden product among the first k. Only baskets of two products or more count.
    """
    baskets = baskets.where(F.size("items") >= 2)
    sizes = baskets.agg(F.coalesce(F.sum(F.size("items")), F.lit(0)).alias("trials"))
    result = sizes.select(F.explode(F.sequence(F.lit(1), F.lit(max_k))).alias("k"), "trials")
    for kind, ranks in (("rule", rule_ranks(baskets, rules, rule_products)), ("bestseller", bestseller_ranks(baskets, product_counts))):
        first = ranks.where(F.col(f"{kind}_rank") <= max_k)
        # A hit at one rank is a hit for every greater k.
        hits = first.select(F.explode(F.sequence(F.col(f"{kind}_rank"), F.lit(max_k))).alias("k")).groupBy("k")
        result = result.join(hits.agg(F.count("*").alias(f"{kind}_hits")), "k", "left")
    return result.na.fill(0, ["rule_hits", "bestseller_hits"])
