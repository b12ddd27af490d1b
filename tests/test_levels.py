"""Itemsets mined from order lines equal those of the orders' baskets."""

import random

from pyspark.sql import functions as F

from basketlab.operators import levels
from basketlab.operators.baskets import build_baskets
from basketlab.operators.mining import mine, mine_lines

from .compare import diff


def test_lines_give_the_same_itemsets_as_baskets(spark, monkeypatch):
    # Many blocks, each made of lines that were packed a few at a time.
    monkeypatch.setattr(levels, "BLOCK_LINES", 50)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 7)
    draw = random.Random(3)
    rows = [(draw.choice([None, *range(40)]), draw.choice([None, *range(8)])) for _ in range(600)]
    rows += [(50, draw.randrange(30)) for _ in range(200)] + [(51, None), (52, 1), (52, 1)]
    lines = spark.createDataFrame(rows, "order_id long, product_id long")
    try:
        itemsets, n = mine_lines(lines, 0.3)
        expected, n_baskets = mine(build_baskets(lines), 0.3)
        assert n == n_baskets == len({order for order, _ in rows})
        assert expected.where(F.size("items") > 2).count() > 0
        assert diff(itemsets.collect(), expected.collect()) == []
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")


def test_lines_are_packed_before_they_are_dealt(spark):
    lines = spark.createDataFrame([(1, 1)], "order_id long, product_id long")
    plan = levels.line_blocks(lines, 1)._jdf.queryExecution().executedPlan().toString()
    assert "hashpartitioning(block" in plan and "hashpartitioning(order_id" not in plan


def test_no_lines_give_no_itemsets(spark):
    itemsets, n = mine_lines(spark.createDataFrame([], "order_id long, product_id long"), 0.1)
    assert n == 0 and itemsets.count() == 0
