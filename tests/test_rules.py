"""Applying, testing and updating rules, against plain restatements on small made-up baskets."""

import random
from fractions import Fraction
from itertools import combinations
from math import comb, log10

import pytest

from basketlab.operators.baskets import build_baskets
from basketlab.operators.communities import communities
from basketlab.operators.mining import frequent_pairs, mine
from basketlab.operators.recommend import suggest_products
from basketlab.operators.significance import log10_chance
from basketlab.operators.updates import update_itemsets, with_basket_count

LINES = "order_id long, product_id long"


def test_suggestions_equal_each_rule_tried_on_each_basket(spark):
    draw = random.Random(1)
    baskets = [(i, sorted(draw.sample(range(9), draw.randrange(6)))) for i in range(60)]
    rules = [(sorted(draw.sample(range(9), draw.randint(1, 3))), draw.choice([0.25, 0.5, 0.75])) for _ in range(40)]
    rules = [(set_, [draw.choice([x for x in range(9) if x not in set_])], confidence) for set_, confidence in rules]
    expected = {}
    for order, items in baskets:
        found = {}
        for antecedent, (product,), confidence in rules:
            if set(antecedent) <= set(items) and product not in items:
                found[product] = max(confidence, found.get(product, 0))
        for rank, (confidence, product) in enumerate(sorted((-c, p) for p, c in found.items()), 1):
            expected[order, product] = (rank, -confidence)
    got = suggest_products(
        spark.createDataFrame(baskets, "order_id long, items array<long>"),
        spark.createDataFrame(rules, "antecedent array<long>, consequent array<long>, confidence double"),
        spark.createDataFrame([(i, 10 - i) for i in range(8)], "product_id long, freq long"),  # one product is missing
    )
    assert {(r.order_id, r.product_id): (r["rank"], r.confidence) for r in got.collect()} == expected


@pytest.mark.parametrize("n, a, c", [(30, 10, 12), (30, 25, 20), (500, 40, 300), (7, 7, 3), (1, 1, 1)])
def test_chances_equal_exact_fractions(n, a, c):
    for both in range(max(0, a + c - n), min(a, c) + 1):
        exact = sum(Fraction(comb(a, k) * comb(n - a, c - k), comb(n, c)) for k in range(both, min(a, c) + 1))
        assert log10_chance(n, a, c, both) == pytest.approx(log10(exact.numerator) - log10(exact.denominator), abs=1e-9)
        assert log10_chance(n, a, c, both) == log10_chance(n, c, a, both)


def test_chances_stay_finite_for_clear_rules():
    assert -1e7 < log10_chance(10**8, 10**6, 10**6, 10**6) < -1e6
    assert log10_chance(10**8, 10**6, 10**6, 10**4) == pytest.approx(log10(0.5), abs=0.01)


@pytest.mark.parametrize("new_orders", [0, 1, 4, 60])
def test_updated_itemsets_equal_mining_anew(spark, new_orders):
    draw = random.Random(new_orders)
    weights = [1 / (i + 1) for i in range(12)]
    order = lambda i: [(i, p) for p in draw.choices([*range(11), None], weights, k=draw.randint(1, 7))]
    history = [line for i in range(80) for line in order(i)]
    # Lines of new orders, and late ones that enlarge the baskets of earlier orders.
    new = [line for i in range(80, 80 + new_orders) for line in order(i)] + [(i, draw.randrange(11)) for i in range(0, 80, 5)]
    history, new = spark.createDataFrame(history, LINES), spark.createDataFrame(new, LINES)
    itemsets, n = mine(build_baskets(history), 0.1)
    got = {tuple(r["items"]): (r.freq, r.old_freq) for r in update_itemsets(with_basket_count(itemsets, n), history, new, 0.1).collect()}
    anew, total = mine(build_baskets(history.union(new)), 0.1)
    expected = {tuple(r["items"]): r.freq for r in anew.collect()} | {(): total}
    before = [set(r["items"]) for r in build_baskets(history).collect()]
    assert got == {items: (freq, sum(set(items) <= basket for basket in before)) for items, freq in expected.items()}


def test_update_reads_the_history_once_for_all_larger_itemsets(spark):
    # Products 1 to 4 are frequent before, sets of them only with the new orders.
    history = spark.createDataFrame([(i, 1 + i % 4) for i in range(40)], LINES)
    new = spark.createDataFrame([(i, p) for i in range(40, 60) for p in (1, 2, 3, 4, 5)], LINES)
    itemsets, n = mine(build_baskets(history), 0.2)
    rows = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            rows.add(len(batch))
            yield batch

    got = update_itemsets(with_basket_count(itemsets, n), history.mapInArrow(counted, LINES), new, 0.2)
    assert got.count() == 2**5  # with the empty set
    assert rows.value == 3 * 40  # baskets with new lines, single products, larger sets


def test_pairs_of_a_very_large_basket(spark):
    lines = spark.range(1500).selectExpr("1L AS order_id", "id AS product_id").union(spark.createDataFrame([(2, 1), (2, 2)], LINES))
    itemsets, n = frequent_pairs(lines, 0.9)
    assert n == 2 and {tuple(r["items"]): r.freq for r in itemsets.collect()} == {(1,): 2, (2,): 2, (1, 2): 2}
    assert frequent_pairs(lines, 0.5)[0].count() == 1500 + 1500 * 1499 // 2


def plain_communities(links, rounds=50):
    near = {}
    for a, b, weight in links:
        near.setdefault(a, {})[b] = near.setdefault(b, {})[a] = weight
    labels = {p: p for p in near}
    for _ in range(rounds):
        after = {}
        for p, others in near.items():
            votes = {labels[p]: max(others.values())}
            for other, weight in others.items():
                votes[labels[other]] = votes.get(labels[other], 0) + weight
            after[p] = min(votes, key=lambda label: (-votes[label], label))
        if after == labels:
            break
        labels = after
    members = {label: [p for p in labels if labels[p] == label] for label in labels.values()}
    return {p: (min(members[label]), len(members[label])) for p, label in labels.items()}


def test_communities_separate_planted_groups(spark):
    groups = [range(0, 8), range(20, 26), range(40, 52)]
    links = [(a, b, 50 + a % 3) for group in groups for a, b in combinations(group, 2)] + [(7, 20, 5), (25, 40, 5)]
    got = communities(spark.createDataFrame(links, "product_x long, product_y long, weight long")).collect()
    assert {r.product_id: (r.community, r.members) for r in got} == {p: (group[0], len(group)) for group in groups for p in group}


def test_communities_equal_plain_label_passing(spark):
    draw = random.Random(9)
    pairs = draw.sample([*combinations(range(40), 2)], 70)
    for links in ([(a, b, draw.randint(1, 4)) for a, b in pairs], [(1, 2, 3)], []):
        got = communities(spark.createDataFrame(links, "product_x long, product_y long, weight long")).collect()
        assert {r.product_id: (r.community, r.members) for r in got} == plain_communities(links)
