"""Property tests against brute force on small baskets built by the tests."""

from itertools import combinations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from basketlab.operators import levels, mining

baskets_strategy = st.lists(
    st.lists(st.integers(min_value=1, max_value=7), max_size=6, unique=True), min_size=1, max_size=25
)


def brute_force_itemsets(baskets, min_support):
    n = len(baskets)
    items = sorted({i for b in baskets for i in b})
    out = {}
    for k in range(1, len(items) + 1):
        found = False
        for combo in combinations(items, k):
            freq = sum(1 for b in baskets if set(combo) <= set(b))
            if freq >= min_support * n:
                out[combo] = freq
                found = True
        if not found:
            break
    return out


def to_frame(spark, baskets, partitions=1):
    rows = [(i, sorted(b)) for i, b in enumerate(baskets)]
    return spark.createDataFrame(rows, "order_id long, items array<bigint>").repartition(partitions)


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(baskets=baskets_strategy, min_support=st.sampled_from([0.07, 0.1, 0.2, 0.35]))
def test_itemsets_equal_brute_force(spark, baskets, min_support):
    itemsets, n = mining.mine(to_frame(spark, baskets, 3), min_support)
    got = {tuple(r["items"]): r["freq"] for r in itemsets.collect()}
    assert n == len(baskets)
    assert got == brute_force_itemsets(baskets, min_support)


def test_counts_add_up_over_blocks_of_baskets(spark, monkeypatch):
    monkeypatch.setattr(levels, "BLOCK_BYTES", 1)
    baskets = [[i % 3, 3 + i % 2, 5, 6 + i % 7] for i in range(500)]
    itemsets, _ = mining.mine(to_frame(spark, baskets, 2), 0.02)
    assert {tuple(r["items"]): r["freq"] for r in itemsets.collect()} == brute_force_itemsets(baskets, 0.02)


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(baskets=baskets_strategy)
def test_rules_equal_brute_force_and_lift_is_symmetric(spark, baskets):
    itemsets, n = mining.mine(to_frame(spark, baskets, 2), 0.1)
    freq = {tuple(r["items"]): r["freq"] for r in itemsets.collect()}
    rules = mining.confidence_rules(itemsets, n, 0.3).collect()
    expected = set()
    for x, fx in freq.items():
        if len(x) < 2:
            continue
        for c in x:
            a = tuple(i for i in x if i != c)
            if fx / freq[a] >= 0.3:
                expected.add((a, (c,)))
    assert {(tuple(r["antecedent"]), tuple(r["consequent"])) for r in rules} == expected
    lifts = {(tuple(r["antecedent"]), tuple(r["consequent"])): r["lift"] for r in rules}
    for (a, c), lift in lifts.items():
        if len(a) == 1 and (c, a) in lifts:
            assert abs(lifts[(c, a)] - lift) < 1e-12
    splits = mining.lift_rules(itemsets, n, 1.0).collect()
    expected_splits = set()
    for x, fx in freq.items():
        for k in range(1, len(x)):
            for a in combinations(x, k):
                c = tuple(i for i in x if i not in a)
                if fx * n >= freq[a] * freq[c]:
                    expected_splits.add((a, c))
    assert {(tuple(r["antecedent"]), tuple(r["consequent"])) for r in splits} == expected_splits


def test_empty_baskets_count_towards_n(spark):
    baskets = [[1, 2], [1], [], [], [2]]
    itemsets, n = mining.mine(to_frame(spark, baskets), 0.4)
    assert n == 5
    assert {tuple(r["items"]): r["freq"] for r in itemsets.collect()} == {(1,): 2, (2,): 2}


def test_threshold_is_taken_in_double_precision(spark):
    # 0.07 * 100 is slightly above 7 in double precision, so 7 baskets are not enough.
    baskets = [[1]] * 7 + [[2]] * 8 + [[]] * 85
    itemsets, _ = mining.mine(to_frame(spark, baskets), 0.07)
    assert {tuple(r["items"]) for r in itemsets.collect()} == {(2,)}


def test_results_do_not_depend_on_partitioning(spark):
    baskets = [[1, 2, 3], [1, 2], [2, 3], [1, 3], [1, 2, 3, 4], [4], [2, 4]] * 3
    results = []
    for parts in (1, 4):
        itemsets, n = mining.mine(to_frame(spark, baskets, parts), 0.2)
        rules = mining.rule_measures(itemsets, n)
        results.append(
            (sorted(map(tuple, itemsets.collect())), sorted(map(tuple, rules.select("antecedent", "consequent", "lift").collect())))
        )
    assert results[0] == results[1]
