"""The segmentation job: which shopping-behaviour segments exist.

Builds four features per customer from prior orders, z-scores them, groups the
customers with k-means and writes every customer's raw features and segment.
The summary reports users per segment and each segment's mean raw features.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

from basketlab.operators.baskets import first_lines, first_orders
from basketlab.operators.clustering import (
    Z_COLUMNS,
    KMeansFit,
    fit_kmeans,
    fit_kmeans_restarts,
    segment_report,
)
from basketlab.operators.features import FEATURE_COLUMNS, user_features
from basketlab.operators.scaling import Scaling, apply_scaling, fit_scaling
from basketlab.sources.csv_io import write_csv
from basketlab.workspace import cut_lineage


@dataclass
class Segmentation:
    assignments: DataFrame
    report: DataFrame
    users: int
    scaling: Scaling
    fit: KMeansFit
    costs: list[float]


def segment_customers(
    orders: DataFrame,
    lines: DataFrame,
    output_dir: str | None = None,
    n_orders: int | None = None,
    nrows: int | None = None,
    k: int = 4,
    seed: int = 42,
    ddof: int = 1,
    n_init: int = 1,
) -> Segmentation:
    """Assignments (``user_id``, four raw features, ``cluster``) and the segment report.

    ``ddof`` picks sample (1) or population (0) deviations; ``n_init`` > 1 runs
    that many k-means starts and keeps the one with the least within-cluster
    sum of squares. ``n_orders`` restricts the lines to the orders with the
    smallest ids, which shrinks per-customer order counts; ``nrows`` first keeps
    only that many lines in key order, which may cut the last order short.
    """
    sample = first_orders(first_lines(lines, nrows), n_orders)
    features = cut_lineage(user_features(orders, sample))
    scaling = fit_scaling(features, FEATURE_COLUMNS, ddof)
    points = apply_scaling(features, scaling, keep=["user_id", *FEATURE_COLUMNS])
    if n_init > 1:
        fit, costs = fit_kmeans_restarts(points, Z_COLUMNS, k, n_init, seed)
    else:
        fit = fit_kmeans(points, Z_COLUMNS, k, seed)
        costs = [fit.cost]
    assignments = cut_lineage(fit.predict(points, keep=["user_id", *FEATURE_COLUMNS]))
    if output_dir:
        write_csv(assignments, f"{output_dir}/assignments")
    report = segment_report(assignments).orderBy("cluster")
    users = assignments.count()
    print(f"Users clustered: {users}")
    report.show(k, truncate=False)
    return Segmentation(assignments, report, users, scaling, fit, costs)
