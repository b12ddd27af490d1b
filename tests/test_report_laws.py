"""Reports without one fixed answer, checked by the laws their results must obey."""

import math
import os

import duckdb
import numpy as np
import pytest

from basketlab.plans import basket_reports as B
from basketlab.plans import job_reports as J
from basketlab.plans import segment_reports as S


@pytest.fixture(scope="module")
def data_dir(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="module")
def zpoints(spark, data_dir):
    rows = S.standardize_sample(spark, data_dir).collect()
    ids = [r["user_id"] for r in rows]
    return ids, np.array([[r[c] for c in S.Z_COLUMNS] for r in rows])


def within_cost(points, labels):
    total = 0.0
    for j in set(labels):
        p = points[labels == j]
        total += ((p - p.mean(axis=0)) ** 2).sum()
    return total


def labels_of(rows, ids):
    by_id = {r["user_id"]: r["cluster"] for r in rows}
    assert len(by_id) == len(rows) == len(ids)
    return np.array([by_id[i] for i in ids])


@pytest.mark.parametrize("report", [S.kmeans, S.kmeans_fixed_init])
def test_kmeans_groupings_beat_one_cluster(spark, data_dir, zpoints, report):
    ids, pts = zpoints
    labels = labels_of(report(spark, data_dir).collect(), ids)
    assert set(labels) <= {0, 1, 2, 3}
    assert within_cost(pts, labels) <= within_cost(pts, np.zeros(len(ids), dtype=int))


def test_restarts_use_population_scaling(spark, data_dir):
    rows = S.standardize_population(spark, data_dir).collect()
    ids = [r["user_id"] for r in rows]
    pts = np.array([[r[c] for c in S.Z_COLUMNS] for r in rows])
    labels = labels_of(S.kmeans_restarts(spark, data_dir).collect(), ids)
    assert within_cost(pts, labels) <= within_cost(pts, np.zeros(len(ids), dtype=int))


def test_centres_match_labels_and_scoring_reproduces_them(spark, data_dir, zpoints):
    ids, pts = zpoints
    centres = {r["cluster"]: np.array([r[c] for c in S.Z_COLUMNS]) for r in S.kmeans_centres(spark, data_dir).collect()}
    labels = labels_of(S.kmeans(spark, data_dir).collect(), ids)
    assert set(centres) == set(labels)
    for j, c in centres.items():
        assert np.all(c >= pts.min(axis=0) - 1e-9) and np.all(c <= pts.max(axis=0) + 1e-9)
    scores = S.score_customers(spark, data_dir).collect()
    assert np.array_equal(labels_of(scores, ids), labels)
    for r in scores:
        i = ids.index(r["user_id"])
        d = {j: float(((pts[i] - c) ** 2).sum()) for j, c in centres.items()}
        assert r["distance"] == pytest.approx(min(d.values()), abs=1e-9)


def test_cost_by_k_bounded(spark, data_dir, zpoints):
    _, pts = zpoints
    total = ((pts - pts.mean(axis=0)) ** 2).sum()
    rows = S.kmeans_cost_by_k(spark, data_dir).collect()
    assert sorted(r["k"] for r in rows) == list(range(2, 9))
    assert all(0 <= r["cost"] <= total + 1e-6 for r in rows)


def test_segmentation_report_is_consistent(spark, data_dir):
    assignments = J.customer_segmentation(spark, data_dir).collect()
    report = J.segmentation_report(spark, data_dir).collect()
    assert sum(r["users"] for r in report) == len(assignments) and len(report) <= 4
    n = len(assignments)
    for feature, col in [("total_orders", "avg_total_orders"), ("reorder_rate", "reorder_rate")]:
        overall = sum(a[feature] for a in assignments) / n
        weighted = sum(r["users"] * r[col] for r in report) / n
        assert weighted == pytest.approx(overall)


def test_sampled_segmentation_shrinks_order_counts(spark, data_dir):
    full = {r["user_id"]: r["total_orders"] for r in J.customer_segmentation(spark, data_dir).collect()}
    sampled = J.customer_segmentation_sampled(spark, data_dir).collect()
    assert all(r["total_orders"] <= full.get(r["user_id"], math.inf) for r in sampled)


def test_local_segmentation_keeps_every_complete_user(spark, data_dir):
    rows = J.local_customer_segmentation(spark, data_dir).collect()
    assert len(rows) == S.user_features(spark, data_dir).count()
    assert {r["cluster"] for r in rows} <= {0, 1, 2, 3}


def test_approximate_reports_stay_within_their_bounds(spark, data_dir):
    con = duckdb.connect()
    for t in ["shop_orders", "order_products_prior"]:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{data_dir}/{t}.parquet'")
    exact = dict(
        zip(
            ["baskets", "customers", "products"],
            con.execute(
                "SELECT (SELECT count(DISTINCT order_id) FROM order_products_prior),"
                " (SELECT count(DISTINCT user_id) FROM shop_orders),"
                " (SELECT count(DISTINCT product_id) FROM order_products_prior)"
            ).fetchone(),
        )
    )
    approx = B.approx_distinct_counts(spark, data_dir).first()
    for k, v in exact.items():
        assert abs(approx[k] - v) <= 0.02 * v

    true_support = {
        tuple(items): s
        for items, s in con.execute(
            "WITH b AS (SELECT DISTINCT order_id, product_id FROM order_products_prior WHERE product_id IS NOT NULL),"
            " n AS (SELECT count(DISTINCT order_id)::DOUBLE AS n FROM order_products_prior)"
            " SELECT [product_id], count(*) / (SELECT n FROM n) FROM b GROUP BY product_id"
        ).fetchall()
    }
    got = {(r["product_id"],): r["support"] for r in B.approx_product_support(spark, data_dir).collect()}
    for items, s in true_support.items():
        if s >= 0.011:
            assert items in got
        if s < 0.009:
            assert items not in got
    for items, s in got.items():
        assert abs(s - true_support[items]) <= 0.001

    exact_sets = {tuple(r["items"]): r["support"] for r in B.itemset_support(spark, data_dir).collect()}
    approx_sets = {tuple(r["items"]): r["support"] for r in B.approx_frequent_itemsets(spark, data_dir).collect()}
    for items, s in exact_sets.items():
        if s >= 0.011:
            assert items in approx_sets
    baskets = [set(b) for (b,) in con.execute(
        "SELECT list(DISTINCT product_id) FILTER (WHERE product_id IS NOT NULL) FROM order_products_prior GROUP BY order_id"
    ).fetchall() for b in [b or []]]
    for items, s in approx_sets.items():
        true = sum(1 for b in baskets if set(items) <= b) / len(baskets)
        assert true >= 0.009
        assert abs(s - true) <= 0.001
