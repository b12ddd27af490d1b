"""Baskets and order samples built from order lines.

A basket is the set of distinct non-null products of one order. Orders whose
lines all lack a product still get a basket, an empty one, because the share of
baskets holding an itemset is taken over every order in the lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketlab.functions.expressions import render_items


#: Ranges of order ids that are counted at a time.
ID_RANGES = 1024


def distinct_orders(lines: DataFrame) -> DataFrame:
    """Every order id that has at least one line."""
    return lines.select("order_id").distinct()


def build_baskets(lines: DataFrame, items_col: str = "items", distinct: bool = True) -> DataFrame:
    """One row per order: ``order_id`` and its distinct non-null products, ascending.

    ``collect_set`` is aggregated partially on the map side, so an order with a
    very large number of lines is reduced before the shuffle. ``distinct=False``
    gives the per-line lists of ``basket_lists`` instead.
    """
    if not distinct:
        return basket_lists(lines, items_col)
    return lines.groupBy("order_id").agg(
        F.array_sort(F.collect_set("product_id")).alias(items_col)
    )


def basket_lists(lines: DataFrame, items_col: str = "items") -> DataFrame:
    """One row per order with every line's product, repeats kept.

    Products are ordered by cart position, then id; lines without a product are
    left out, and an order with no product at all gets an empty list.
    """
    entry = F.when(
        F.col("product_id").isNotNull(), F.struct("add_to_cart_order", "product_id")
    )
    return lines.groupBy("order_id").agg(
        F.transform(F.array_sort(F.collect_list(entry)), lambda e: e["product_id"]).alias(
            items_col
        )
    )


def rendered_baskets(baskets: DataFrame, items_col: str = "items") -> DataFrame:
    """Each basket as bracketed id text, e.g. ``[3, 41, 907]``."""
    return baskets.select("order_id", render_items(items_col).alias("items_text"))


def basket_sizes(lines: DataFrame) -> DataFrame:
    """Number of distinct non-null products per order (0 for an order without any)."""
    return lines.groupBy("order_id").agg(
        F.size(F.collect_set("product_id")).alias("basket_size")
    )


def basket_size_histogram(lines: DataFrame) -> DataFrame:
    """How many orders hold each number of distinct products."""
    return (
        basket_sizes(lines)
        .groupBy("basket_size")
        .agg(F.count(F.lit(1)).alias("orders"))
    )


def restrict_to_orders(lines: DataFrame, order_ids: DataFrame) -> DataFrame:
    """Every line of the orders listed in ``order_ids`` (a one-column ``order_id`` table).

    A left semi join: the id list is de-duplicated by the join itself and lines
    are never multiplied.
    """
    return lines.join(order_ids.select("order_id"), "order_id", "left_semi")


def order_id_cutoff(lines: DataFrame, n_orders: int) -> int | None:
    """The n-th smallest distinct order id, or None when there are no orders.

    Distinct ids are counted per range of ids, and the range that holds the n-th
    one is cut into ranges again until it is a single id. Only the counts, at most
    ``ID_RANGES`` numbers at a time, reach the driver, and no ids are sorted.
    """
    ids = lines.select("order_id").where(F.col("order_id").isNotNull())
    low, high = ids.agg(F.min("order_id"), F.max("order_id")).first()
    if low is None or n_orders < 1:
        return None
    while low < high:
        width = (high - low) // ID_RANGES + 1
        within = ids.where(F.col("order_id").between(low, high)).distinct()
        ranges = within.groupBy(F.expr(f"(order_id - {low}) div {width}").alias("range")).count()
        for place, count in sorted(ranges.collect()):
            if n_orders <= count:
                low, high = low + place * width, min(high, low + (place + 1) * width - 1)
                break
            n_orders -= count
        else:
            return high
    return low


def first_orders(lines: DataFrame, n_orders: int | None = None) -> DataFrame:
    """Every line of the ``n_orders`` orders with the smallest ids; no order is cut short.

    ``None`` keeps all orders.
    """
    if n_orders is None:
        return lines
    cutoff = order_id_cutoff(lines, n_orders)
    if cutoff is None:
        return lines.limit(0)
    return lines.where(F.col("order_id") <= F.lit(cutoff))


def first_lines(lines: DataFrame, nrows: int | None = None) -> DataFrame:
    """The first ``nrows`` lines in key order (order, cart position, product with nulls first).

    This mirrors reading a fixed number of rows from an order-sorted file, so the
    last order kept may lose some of its lines. Every order has at least one
    line, so those lines all belong to the ``nrows`` smallest order ids: that
    bound is found first and pushed to the scan, and the final top-n only sees
    the lines of those orders instead of every line of the table.
    """
    if nrows is None:
        return lines
    bound = order_id_cutoff(lines, nrows)
    if bound is None:
        return lines.where(F.col("order_id").isNull()).orderBy(
            F.col("add_to_cart_order").asc_nulls_first(), F.col("product_id").asc_nulls_first()
        ).limit(nrows)
    candidates = lines.where(F.col("order_id").isNull() | (F.col("order_id") <= F.lit(bound)))
    return candidates.orderBy(
        F.col("order_id").asc_nulls_first(),
        F.col("add_to_cart_order").asc_nulls_first(),
        F.col("product_id").asc_nulls_first(),
    ).limit(nrows)
