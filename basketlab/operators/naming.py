"""Product names for id arrays.

Each id is replaced by its ``product_name`` verbatim, or by its decimal digits
when the catalog lacks the id or its name is null; the names are joined with
``", "`` in id order. The lookup is a join with the catalog rather than a
dictionary on the driver, so the catalog never has to fit in one process.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketlab.functions.expressions import label
from basketlab.operators.ranking import top_rows


def _catalog_names(products: DataFrame) -> DataFrame:
    return products.select(
        F.col("product_id").alias("_id"), F.col("product_name").alias("_name")
    )


def lookup_names(df: DataFrame, id_col: str, products: DataFrame) -> DataFrame:
    """``df`` with ``product_name`` for ``id_col`` (null when unknown), via a narrowed catalog.

    The catalog is first cut down to the ids that occur in ``df`` with an inner
    join, whose small side adaptive execution can broadcast, so a large catalog
    is scanned once but never shuffled to meet a short list of ids.
    """
    ids = df.select(F.col(id_col).alias("product_id")).distinct()
    names = products.select("product_id", "product_name").join(ids, "product_id")
    return df.join(names.withColumnRenamed("product_id", id_col), id_col, "left")


def _display_name() -> F.Column:
    return F.coalesce(F.col("_name"), F.col("_id").cast("string"))


def name_arrays(
    df: DataFrame, array_col: str, products: DataFrame, out_col: str | None = None
) -> DataFrame:
    """Adds ``<array_col>_named``: the label of the id array in ``array_col``.

    Distinct arrays are exploded, joined with the catalog and regrouped, then the
    labels are joined back, so an array that occurs on many rows is named once.
    An empty array gets the empty string.
    """
    out_col = out_col or f"{array_col}_named"
    keys = df.select(F.col(array_col).alias("_key")).distinct()
    exploded = keys.select("_key", F.posexplode("_key").alias("_pos", "_id"))
    parts = lookup_names(exploded, "_id", products).withColumnRenamed("product_name", "_name")
    labels = parts.groupBy("_key").agg(
        label(
            F.transform(
                F.array_sort(F.collect_list(F.struct("_pos", _display_name().alias("_n")))),
                lambda p: p["_n"],
            )
        ).alias(out_col)
    )
    return (
        df.join(labels, df[array_col] == labels["_key"], "left")
        .drop("_key")
        .withColumn(out_col, F.coalesce(F.col(out_col), F.lit("")))
    )


def top_itemsets(
    itemsets: DataFrame, products: DataFrame, n_baskets: int, n: int = 10
) -> DataFrame:
    """The ``n`` itemsets of highest support, ranked 1..n, with support and names.

    Ties in support go by items ascending. The top-n is taken distributed and
    only those rows are named.
    """
    supported = itemsets.withColumn("support", F.col("freq") / F.lit(float(n_baskets)))
    top = top_rows(supported, [F.col("support").desc(), F.col("items").asc()], n)
    return name_arrays(top, "items", products).select("rank", "items", "support", "items_named")


def named_baskets(lines: DataFrame, products: DataFrame) -> DataFrame:
    """One row per order: ``items_named``, the label of its distinct products in id order.

    The lines are joined with the catalog first and grouped by order once, so
    only two shuffles are needed; a skewed product is split by adaptive
    skew-join handling.
    """
    joined = lines.select("order_id", F.col("product_id").alias("_id")).join(
        _catalog_names(products), "_id", "left"
    )
    entry = F.when(F.col("_id").isNotNull(), F.struct("_id", _display_name().alias("_n")))
    return joined.groupBy("order_id").agg(
        label(F.transform(F.array_sort(F.collect_set(entry)), lambda p: p["_n"])).alias(
            "items_named"
        )
    )
