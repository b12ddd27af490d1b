"""K-means: exact Lloyd iterations, nearest-centre assignment and fit invariants."""

import numpy as np
import pytest

from basketlab.operators import clustering

COLS = ["x", "y"]


def blobs(spark, per_blob=30, seed=3):
    rng = np.random.default_rng(seed)
    centres = [(0, 0), (50, 0), (0, 50), (50, 50)]
    rows, uid = [], 0
    for cx, cy in centres:
        for _ in range(per_blob):
            rows.append((uid, float(cx + rng.normal()), float(cy + rng.normal())))
            uid += 1
    return spark.createDataFrame(rows, "user_id long, x double, y double"), rows


def numpy_lloyd(points, init, max_iter=20, tol=1e-4):
    centres = np.array(init, dtype=float)
    labels = None
    for _ in range(max_iter):
        d = ((points[:, None, :] - centres[None, :, :]) ** 2).sum(axis=2)
        labels = d.argmin(axis=1)
        moved = centres.copy()
        for j in range(len(centres)):
            if (labels == j).any():
                moved[j] = points[labels == j].mean(axis=0)
        shift = np.sqrt(((moved - centres) ** 2).sum(axis=1)).max()
        centres = moved
        if shift <= tol:
            break
    return labels


def cost(points, labels):
    total = 0.0
    for j in set(labels):
        p = points[labels == j]
        total += ((p - p.mean(axis=0)) ** 2).sum()
    return total


def test_assign_nearest_breaks_ties_to_lower_index(spark):
    df = spark.createDataFrame([(1, 0.0, 0.0), (2, 2.0, 0.0)], "user_id long, x double, y double")
    out = {r["user_id"]: (r["cluster"], r["distance"]) for r in clustering.assign_nearest(df, [(1.0, 0.0), (1.0, 0.0), (-1.0, 0.0)], COLS).collect()}
    assert out[1] == (0, 1.0)
    assert out[2] == (0, 1.0)


def test_lloyd_matches_numpy(spark):
    df, rows = blobs(spark)
    init = [(r[1], r[2]) for r in rows[:4]]
    result = clustering.lloyd(df, init, COLS)
    got = {r["user_id"]: r["cluster"] for r in result.assignment.collect()}
    expected = numpy_lloyd(np.array([(r[1], r[2]) for r in rows]), init)
    assert [got[r[0]] for r in rows] == list(expected)


def test_kmeans_recovers_separated_blobs(spark):
    df, rows = blobs(spark)
    fit = clustering.fit_kmeans(df, COLS, k=4, seed=42)
    labels = {r["user_id"]: r["cluster"] for r in fit.predict(df).collect()}
    assert len(labels) == len(rows)
    groups = {}
    for uid, _, _ in rows:
        groups.setdefault(uid // 30, set()).add(labels[uid])
    assert all(len(g) == 1 for g in groups.values())
    assert len({next(iter(g)) for g in groups.values()}) == 4


def test_restarts_cost_no_more_than_first_start(spark):
    df, rows = blobs(spark, per_blob=15, seed=7)
    best, costs = clustering.fit_kmeans_restarts(df, COLS, k=3, n_init=4, seed=42)
    assert len(costs) == 4
    assert best.cost == min(costs) <= costs[0]
    labels = {r["user_id"]: r["cluster"] for r in best.predict(df).collect()}
    pts = np.array([(r[1], r[2]) for r in rows])
    lab = np.array([labels[r[0]] for r in rows])
    assert cost(pts, lab) <= cost(pts, np.zeros(len(rows), dtype=int))


def test_fewer_distinct_points_than_k(spark):
    df = spark.createDataFrame([(i, 1.0, 1.0) for i in range(5)] + [(9, 3.0, 3.0)], "user_id long, x double, y double")
    fit = clustering.fit_kmeans(df, COLS, k=4, seed=42)
    labels = {r["cluster"] for r in fit.predict(df).collect()}
    assert len(labels) <= 2


def test_cost_by_k_is_bounded_by_total_sum_of_squares(spark):
    df, rows = blobs(spark, per_blob=10)
    pts = np.array([(r[1], r[2]) for r in rows])
    total = ((pts - pts.mean(axis=0)) ** 2).sum()
    for k, c in clustering.cost_by_k(df, [2, 3, 4], COLS):
        assert 0 <= c <= total + 1e-6


def test_segment_model_round_trip(spark, tmp_path):
    from basketlab.operators.scaling import fit_scaling

    df, _ = blobs(spark, per_blob=5)
    scaling = fit_scaling(df, COLS)
    centres = [(1.0, 2.0), (3.0, 4.0)]
    clustering.save_segment_model(spark, str(tmp_path / "m"), scaling, centres, COLS)
    loaded_scaling, loaded_centres = clustering.load_segment_model(spark, str(tmp_path / "m"), COLS)
    assert loaded_centres == centres
    assert loaded_scaling.means == pytest.approx(scaling.means)
    assert loaded_scaling.deviations == pytest.approx(scaling.deviations)


def test_restarts_with_fewer_distinct_points_than_k(spark):
    # Made-up points: two distinct locations, repeated.
    df = spark.createDataFrame(
        [(i, 1.0, 1.0) for i in range(5)] + [(9, 3.0, 3.0), (10, 3.0, 3.0)],
        "user_id long, x double, y double",
    )
    best, costs = clustering.fit_kmeans_restarts(df, COLS, k=4, n_init=3, seed=42)
    assert len(best.centres) == 2
    assert best.cost == pytest.approx(0.0)
    assert len({r["cluster"] for r in best.predict(df).collect()}) == 2
