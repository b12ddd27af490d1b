"""Operators on the hand-made dataset, against values worked out by hand."""

import math

import pytest
from pyspark.sql import functions as F

from basketlab.operators import baskets as basket_ops
from basketlab.operators import features, mining
from basketlab.operators.naming import name_arrays, named_baskets
from basketlab.operators.scaling import standardize
from basketlab.plans.basket_job import basket_analysis

from . import fixtures


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    return fixtures.load(spark, tmp_path_factory.mktemp("fixture"))


@pytest.fixture(scope="module")
def mined(tables):
    _, lines, _ = tables
    return mining.mine(basket_ops.build_baskets(lines), 0.3)


def as_dict(rows, key, value):
    return {tuple(r[key]): r[value] for r in rows}


def test_products_keep_quoted_names(tables):
    _, _, products = tables
    names = {r["product_id"]: r["product_name"] for r in products.collect()}
    assert names[2] == "Figs, Dried"
    assert names[3] == 'Pan 9", Round'
    assert products.where(F.col("aisle_id").isNull()).count() == 0


def test_frequent_itemsets(mined):
    itemsets, n = mined
    assert n == 6
    got = as_dict(itemsets.collect(), "items", "freq")
    assert got == {
        (1,): 4, (2,): 4, (3,): 2, (4,): 2,
        (1, 2): 3, (1, 3): 2, (2, 3): 2, (1, 2, 3): 2,
    }


def test_confidence_rules(mined):
    itemsets, n = mined
    rules = mining.confidence_rules(itemsets, n, 0.1).collect()
    assert len(rules) == 9
    r = [x for x in rules if x["antecedent"] == [1] and x["consequent"] == [2]][0]
    assert r["support"] == pytest.approx(0.5)
    assert r["confidence"] == pytest.approx(0.75)
    assert r["lift"] == pytest.approx(1.125)


def test_higher_confidence_floor_filters(mined):
    itemsets, n = mined
    rules = mining.confidence_rules(itemsets, n, 0.9).collect()
    assert {(tuple(r["antecedent"]), tuple(r["consequent"])) for r in rules} == {
        ((3,), (1,)), ((3,), (2,)), ((1, 3), (2,)), ((2, 3), (1,)),
    }


def test_lift_rules_have_multi_item_consequents(mined):
    itemsets, n = mined
    rules = mining.lift_rule_table(itemsets, n, 1.0).collect()
    assert len(rules) == 12
    lifts = {(tuple(r["antecedent"]), tuple(r["consequent"])): r["lift"] for r in rules}
    assert lifts[((1,), (2, 3))] == pytest.approx(1.5)
    assert lifts[((2,), (1, 3))] == pytest.approx(1.5)
    assert lifts[((3,), (1, 2))] == pytest.approx(2.0)


def test_rule_measures(mined):
    itemsets, n = mined
    rows = {
        (tuple(r["antecedent"]), tuple(r["consequent"])): r
        for r in mining.rule_measures(itemsets, n, 1.0).collect()
    }
    r = rows[((1,), (2,))]
    assert r["leverage"] == pytest.approx(1 / 18)
    assert r["conviction"] == pytest.approx(4 / 3)
    assert r["zhangs_metric"] == pytest.approx(1 / 3)
    assert r["jaccard"] == pytest.approx(0.6)
    assert r["certainty"] == pytest.approx(0.25)
    assert r["kulczynski"] == pytest.approx(0.75)
    assert r["representativity"] == 1.0
    assert math.isinf(rows[((3,), (1,))]["conviction"])


def test_high_support_leaves_no_rules_but_keeps_schema(tables):
    _, lines, _ = tables
    itemsets, n = mining.mine(basket_ops.build_baskets(lines), 0.6)
    assert itemsets.count() == 2
    rules = mining.confidence_rules(itemsets, n, 0.1)
    assert rules.count() == 0
    assert rules.columns == mining.RULE_COLUMNS


def test_naming_unknown_id_uses_digits(tables):
    spark = tables[0].sparkSession
    _, _, products = tables
    df = spark.createDataFrame([([4, 99],), ([2, 3],), ([],)], "items array<bigint>")
    got = {tuple(r["items"]): r["items_named"] for r in name_arrays(df, "items", products).collect()}
    assert got == {(4, 99): "Oat Milk, 99", (2, 3): 'Figs, Dried, Pan 9", Round', (): ""}


def test_named_baskets(tables):
    _, lines, products = tables
    got = {r["order_id"]: r["items_named"] for r in named_baskets(lines, products).collect()}
    assert got[6] == "Oat Milk, 99"
    assert got[3] == "Rye Bread, Figs, Dried"


def test_user_features(tables):
    orders, lines, _ = tables
    got = {r["user_id"]: r for r in features.user_features(orders, lines).collect()}
    assert set(got) == {10, 30}
    u10 = got[10]
    assert (u10["total_orders"], u10["avg_basket_size"], u10["reorder_rate"]) == (
        3, pytest.approx(8 / 3), pytest.approx(0.625))
    assert u10["avg_days_since_prior_order"] == pytest.approx(10.5)
    u30 = got[30]
    assert (u30["total_orders"], u30["avg_basket_size"], u30["reorder_rate"]) == (2, 1.5, 0.0)
    assert u30["avg_days_since_prior_order"] == pytest.approx(30.0)


def test_train_lines_do_not_change_features(spark, tmp_path):
    orders, lines, _ = fixtures.load(spark, tmp_path, extra_lines="7,1,1,0\n")
    base_dir = tmp_path / "base"
    base_dir.mkdir()
    base_orders, base_lines, _ = fixtures.load(spark, base_dir)
    got = sorted(features.user_features(orders, lines).collect())
    assert len(got) == 2
    assert got == sorted(features.user_features(base_orders, base_lines).collect())


def test_second_cart_position_counts_twice(spark, tmp_path):
    _, lines, _ = fixtures.load(spark, tmp_path, extra_lines="5,2,2,0\n")
    summary = {r["order_id"]: r["item_count"] for r in features.order_summary(lines).collect()}
    assert summary[5] == 2
    baskets = {r["order_id"]: r["items"] for r in basket_ops.build_baskets(lines).collect()}
    assert baskets[5] == [2]


def test_first_orders_and_first_lines(tables):
    _, lines, _ = tables
    assert sorted(r["order_id"] for r in basket_ops.first_orders(lines, 2).collect()) == [1, 1, 1, 2, 2, 2]
    first = [(r["order_id"], r["add_to_cart_order"]) for r in basket_ops.first_lines(lines, 4).collect()]
    assert sorted(first) == [(1, 1), (1, 2), (1, 3), (2, 1)]


def test_standardize_sample_and_population(spark):
    df = spark.createDataFrame([(1, 1.0, 5.0), (2, 2.0, 5.0), (3, 3.0, 5.0)], "user_id long, a double, b double")
    sample = {r["user_id"]: r for r in standardize(df, ["a", "b"], ddof=1).collect()}
    assert [sample[i]["z_a"] for i in (1, 2, 3)] == pytest.approx([-1.0, 0.0, 1.0])
    assert [sample[i]["z_b"] for i in (1, 2, 3)] == [0.0, 0.0, 0.0]
    pop = {r["user_id"]: r["z_a"] for r in standardize(df, ["a", "b"], ddof=0).collect()}
    assert [pop[i] for i in (1, 2, 3)] == pytest.approx([-1.224745, 0.0, 1.224745], abs=1e-6)


def test_basket_job_writes_and_reports(tables, tmp_path):
    _, lines, products = tables
    result = basket_analysis(lines, products, str(tmp_path / "out"), min_support=0.3)
    assert (result.baskets, result.itemset_count, result.rule_count) == (6, 8, 9)
    assert (tmp_path / "out" / "itemsets").is_dir()
    assert (tmp_path / "out" / "rules").is_dir()


def test_restrict_to_orders(tables):
    spark = tables[0].sparkSession
    _, lines, _ = tables
    ids = spark.createDataFrame([(6,), (6,), (4,), (77,)], "order_id long")
    got = sorted((r["order_id"], r["product_id"]) for r in basket_ops.restrict_to_orders(lines, ids).collect())
    assert got == [(4, 1), (4, 4), (6, 4), (6, 99)]


def test_basket_job_with_lift_rules(tables):
    _, lines, products = tables
    result = basket_analysis(lines, products, min_support=0.3, min_lift=1.0)
    assert result.rule_count == 12
    assert "zhangs_metric" in result.rules.columns
    named = {(tuple(r["antecedent"]), tuple(r["consequent"])): r["consequent_named"] for r in result.rules.collect()}
    assert named[((1,), (2, 3))] == 'Figs, Dried, Pan 9", Round'


def test_segmentation_on_a_row_limit(tables):
    from basketlab.plans.segment_job import segment_customers

    orders, lines, _ = tables
    # The first 4 lines hold order 1 and one line of order 2; only user 10 remains,
    # and a single user makes every z-score 0.
    seg = segment_customers(orders, lines, nrows=4, k=2)
    rows = seg.assignments.collect()
    assert [(r["user_id"], r["total_orders"], r["avg_basket_size"]) for r in rows] == [(10, 2, 2.0)]
