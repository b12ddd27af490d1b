"""Brings mined itemsets up to date when new order lines arrive.

A basket can only gain products, so an itemset's count grows by the baskets that hold it now
and didn't before, all of which have new lines. An itemset that wasn't frequent can only have
become so if it gained more than its share of the new baskets. Only such candidates are counted
in the history again; nothing is mined there. The history is read once for single products and
once for all larger sets, whose baskets of frequent products are kept on disk meanwhile.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.storagelevel import StorageLevel

from basketlab.operators.baskets import build_baskets
from basketlab.operators.containment import BROADCAST_SETS, sets_in_baskets
from basketlab.workspace import cut_lineage


def with_basket_count(itemsets: DataFrame, n_baskets: int) -> DataFrame:
    """``items, freq`` with a row for the empty set, which all baskets hold."""
    row = [([], n_baskets)]
    return itemsets.select("items", "freq").union(itemsets.sparkSession.createDataFrame(row, "items array<bigint>, freq bigint"))


def update_itemsets(saved: DataFrame, history: DataFrame, new_lines: DataFrame, min_support: float) -> DataFrame:
    """``items, freq, old_freq`` of every itemset that is frequent with the new lines.

    ``saved`` holds the frequent itemsets of ``history`` at the same support and the empty set
    (``with_basket_count``). ``old_freq`` is the count in the history alone. Lines of an order
    that the history has enlarge its basket. The result holds the empty set too, so it can be
    saved for the next update.
    """
    touched = new_lines.select("order_id").distinct()
    before = history.join(touched, "order_id", "left_semi").select("order_id", "product_id", F.lit(False).alias("is_new"))
    after = before.union(new_lines.select("order_id", "product_id", F.lit(True)))
    after = cut_lineage(after.groupBy("order_id", "product_id").agg(F.bool_and("is_new").alias("is_new")))
    n_old = saved.where(F.size("items") == 0).first()["freq"]
    n_new = after.groupBy("order_id").agg(F.bool_and("is_new").alias("is_new")).where("is_new").count()
    counted = _Counts(saved, history, min_support, n_old, n_new)

    bought = after.where(F.col("product_id").isNotNull())
    frequent = counted.frequent(1, bought.select(F.array("product_id").alias("items"), "is_new"))
    counted.product_counts = frequent.select(F.element_at("items", 1).alias("product_id"), "freq")
    levels = [frequent]
    kept = bought.join(counted.product_counts, "product_id", "left_semi").groupBy("order_id")
    products = F.array_sort(F.collect_list(F.struct("product_id", "is_new"))).alias("later")
    # Itemsets that the touched baskets hold, each with the basket's products after its last one.
    held = kept.agg(products).select(F.array().cast("array<bigint>").alias("items"), F.lit(False).alias("is_new"), "later")
    held = _extended(held)
    try:
        while not frequent.isEmpty():
            held = cut_lineage(_extended(held.join(frequent.select("items"), "items", "left_semi")))
            frequent = counted.frequent(len(levels) + 1, held)
            levels.append(frequent)
    finally:
        counted.close()
    everything = [([], n_old + n_new, n_old)]
    result = saved.sparkSession.createDataFrame(everything, "items array<bigint>, freq bigint, old_freq bigint")
    for level in levels:
        result = result.union(level)
    return result


def _extended(held: DataFrame) -> DataFrame:
    """Every held itemset with one more product, from those after its last."""
    longer = held.select("items", "is_new", "later", F.posexplode("later").alias("at", "next"))
    return longer.select(
        F.array_append("items", F.col("next.product_id")).alias("items"),
        (F.col("is_new") | F.col("next.is_new")).alias("is_new"),
        F.slice("later", F.col("at") + 2, F.size("later")).alias("later"),
    )


class _Counts:
    """Decides which itemsets of one size are frequent, from what they gained."""

    def __init__(self, saved: DataFrame, history: DataFrame, min_support: float, n_old: int, n_new: int) -> None:
        self._saved = saved.select("items", F.col("freq").alias("old_freq"))
        self._history, self._least = history, min_support * float(n_old + n_new)
        # A little below the bound, so that rounding loses no candidate.
        self._least_gain = min_support * n_new * (1 - 1e-9)
        self.product_counts = self._baskets = None

    def frequent(self, size: int, held: DataFrame) -> DataFrame:
        """``items, freq, old_freq`` of the frequent itemsets of this size.

        ``held`` has ``items, is_new`` for each touched basket and itemset in it.
        """
        gains = held.select("items", F.col("is_new").cast("long").alias("gain"), F.lit(None).cast("long").alias("old_freq"))
        saved = self._saved.where(F.size("items") == size).select("items", F.lit(0).cast("long").alias("gain"), "old_freq")
        counts = gains.union(saved).groupBy("items").agg(F.sum("gain").alias("gain"), F.max("old_freq").alias("old_freq"))
        risen = (F.col("gain") > 0) & (F.col("gain") >= self._least_gain)
        counts = cut_lineage(counts.where(F.col("old_freq").isNotNull() | risen))
        unknown = counts.where(F.col("old_freq").isNull()).select("items")
        if not unknown.isEmpty():
            old_freq = F.coalesce("old_freq", "counted", F.lit(0)).alias("old_freq")
            counts = counts.join(self._counted_again(unknown), "items", "left").select("items", "gain", old_freq)
        all_counts = counts.withColumn("freq", F.col("old_freq") + F.col("gain"))
        return cut_lineage(all_counts.where(F.col("freq") >= F.lit(self._least)).select("items", "freq", "old_freq"))

    def close(self) -> None:
        """Frees the kept baskets."""
        if self._baskets is not None:
            self._baskets.unpersist()

    def _counted_again(self, itemsets: DataFrame) -> DataFrame:
        """``items, counted``: in how many of the history's baskets each itemset is, for those in any."""
        if self.product_counts is None:  # single products
            lines = self._lines_of(itemsets.select(F.element_at("items", 1).alias("product_id")))
            counts = lines.distinct().groupBy(F.array("product_id").alias("items"))
        else:
            if self._baskets is None:
                baskets = build_baskets(self._lines_of(self.product_counts.select("product_id")))
                self._baskets = baskets.where(F.size("items") > 1).persist(StorageLevel.DISK_ONLY)
            sets = itemsets.select(F.col("items").alias("itemset"))
            held = sets_in_baskets(self._baskets, sets, "itemset", self.product_counts)
            counts = held.groupBy(F.col("itemset").alias("items"))
        return counts.agg(F.count("*").alias("counted"))

    def _lines_of(self, products: DataFrame) -> DataFrame:
        if products.count() <= BROADCAST_SETS:
            products = F.broadcast(products)
        return self._history.join(products, "product_id", "left_semi").select("order_id", "product_id")
