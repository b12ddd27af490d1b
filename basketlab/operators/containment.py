"""Which baskets hold which sets of products.

A basket can only hold a set if it has the set's rarest product, so sets are looked up by that
product and then compared with the whole basket. A set of popular products thus meets few
baskets in vain, and baskets never meet each other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketlab.workspace import cut_lineage

#: Sets are sent to all executors up to this many (some 20 MB); more are joined by a shuffle.
BROADCAST_SETS = 100_000


def with_rarest_product(sets: DataFrame, set_col: str, product_counts: DataFrame) -> DataFrame:
    """``sets`` with ``rarest``, the product of the set with the least ``freq``, ties to the least id.

    ``product_counts`` holds ``product_id, freq``; products that it lacks count as rarest.
    """
    members = sets.select(set_col).distinct().select(set_col, F.explode(set_col).alias("product_id"))
    rarity = F.struct(F.coalesce("freq", F.lit(0)), "product_id")
    rarest = members.join(product_counts.select("product_id", "freq"), "product_id", "left").groupBy(set_col)
    return sets.join(rarest.agg(F.min_by("product_id", rarity).alias("rarest")), set_col)


def sets_in_baskets(baskets: DataFrame, sets: DataFrame, set_col: str, product_counts: DataFrame) -> DataFrame:
    """Each basket (``order_id, items``) with each row of ``sets`` whose products it all holds.

    The empty set has no rarest product and is left out.
    """
    keyed = cut_lineage(with_rarest_product(sets, set_col, product_counts))
    if keyed.count() <= BROADCAST_SETS:
        keyed = F.broadcast(keyed)
    by_product = baskets.select("order_id", "items", F.explode("items").alias("rarest"))
    return by_product.join(keyed, "rarest").where(F.size(F.array_except(set_col, "items")) == 0).drop("rarest")
