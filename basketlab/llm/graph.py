"""Connected components of a graph held in a DataFrame of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketlab.workspace import cut_lineage


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``links(a, b)``; component: its smallest node.

    Alternates two steps until nothing changes: every node hands its larger neighbours
    to its smallest neighbour, then its smaller neighbours to that one too. Each step
    roughly halves the distance to the component's smallest node, links stay as many as
    nodes or fewer, and no node's neighbours are ever gathered in one task. Links from a
    node to itself and links with a null end are left out; an empty input gives no rows.
    """
    links = cut_lineage(
        links.where("a <> b")
        .select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("component"))
        .distinct()
    )
    before = None
    while True:
        links = cut_lineage(_towards_smallest(_spread_smallest(links)))
        after = links.agg(F.count("*"), F.sum(F.xxhash64("node", "component").cast("decimal(20,0)"))).first()
        if after == before:
            roots = links.select(F.col("component").alias("node"), "component").distinct()
            return links.unionByName(roots)
        before = after


def _spread_smallest(links: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to the smallest of its neighbours and itself."""
    ends = links.select(F.col("node").alias("centre"), F.col("component").alias("end")).unionByName(
        links.select(F.col("component").alias("centre"), F.col("node").alias("end"))
    )
    smallest = ends.groupBy("centre").agg(F.least(F.min("end"), F.first("centre")).alias("component"))
    return (
        ends.where("end > centre")
        .join(smallest, "centre")
        .select(F.col("end").alias("node"), "component")
    )


def _towards_smallest(links: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of them."""
    smallest = links.groupBy("node").agg(F.min("component").alias("smallest"))
    moved = (
        links.join(smallest, "node")
        .where("component <> smallest")
        .select(F.col("component").alias("node"), F.col("smallest").alias("component"))
    )
    return moved.unionByName(smallest.withColumnRenamed("smallest", "component")).distinct()
