"""Groups of products in the network of pairs that are bought together."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketlab.workspace import cut_lineage


def communities(links: DataFrame, max_rounds: int = 50) -> DataFrame:
    """``product_id, community, members`` of each linked product, by passing labels along links.

    ``links`` holds each pair once, as ``product_x, product_y, weight``. Each product starts with
    its own id as label. In each round, its neighbours vote for their labels with the link's
    weight, and it votes for its own with that of its heaviest link; the greatest total wins,
    ties go to the smallest label. All products change at once, so every run gives the same
    result. A community is named after its smallest product.
    """
    one_way = links.select(F.col("product_x").alias("product_id"), F.col("product_y").alias("voter"), "weight")
    both_ways = one_way.union(links.select("product_y", "product_x", "weight"))
    own = both_ways.groupBy("product_id").agg(F.max("weight").alias("weight"))
    votes = cut_lineage(both_ways.union(own.select("product_id", F.col("product_id").alias("voter"), "weight")))
    labels = votes.where("product_id = voter").select("product_id", F.col("product_id").alias("label"))
    for _ in range(max_rounds):
        given = votes.join(labels.withColumnRenamed("product_id", "voter"), "voter")
        is_own = F.when(F.col("product_id") == F.col("voter"), F.col("label"))
        totals = given.groupBy("product_id", "label").agg(F.sum("weight").alias("total"), F.max(is_own).alias("previous"))
        labels = cut_lineage(totals.groupBy("product_id").agg(
            F.min_by("label", F.struct(-F.col("total"), "label")).alias("label"), F.max("previous").alias("previous")
        ))
        changed = labels.where("label <> previous").limit(1).count()
        labels = labels.drop("previous")
        if not changed:
            break
    groups = labels.groupBy("label").agg(F.min("product_id").alias("community"), F.count("*").alias("members"))
    return labels.join(groups, "label").select("product_id", "community", "members")
