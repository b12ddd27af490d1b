"""K-means segmentation of customers in standardized feature space.

A single fit uses MLlib's ``KMeans`` (k-means|| seeding, Lloyd iterations), whose
passes are distributed: each iteration ships the k centres to the executors and
brings back k partial sums. Several fits (restarts, or a sweep over k) run side
by side on the same cached vectors.
Assigning points to a known set of centres is a plain column expression with
the centres as literals, so scoring needs neither a join nor a shuffle.
"""

from __future__ import annotations

import math
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.storagelevel import StorageLevel

from basketlab.operators.features import FEATURE_COLUMNS
from basketlab.operators.scaling import Z_PREFIX, Scaling

Z_COLUMNS = [Z_PREFIX + c for c in FEATURE_COLUMNS]
VECTOR_COL = "_features"


def assemble(points: DataFrame, cols: list[str] = Z_COLUMNS, out_col: str = VECTOR_COL) -> DataFrame:
    """Packs the feature columns into one vector column, in the given order."""
    return VectorAssembler(inputCols=list(cols), outputCol=out_col).transform(points)


def squared_distance(cols: list[str], centre: tuple[float, ...]) -> Column:
    terms = [(F.col(c) - F.lit(float(v))) * (F.col(c) - F.lit(float(v))) for c, v in zip(cols, centre)]
    total = terms[0]
    for t in terms[1:]:
        total = total + t
    return total


def assign_nearest(
    points: DataFrame,
    centres: list[tuple[float, ...]],
    cols: list[str] = Z_COLUMNS,
    keep: list[str] = ["user_id"],
    cluster_col: str = "cluster",
    distance_col: str | None = "distance",
) -> DataFrame:
    """Index of the centre at least squared Euclidean distance; ties go to the lower index."""
    if not centres:
        raise ValueError("at least one centre is needed")
    dists = [squared_distance(cols, c).alias(f"_d{j}") for j, c in enumerate(centres)]
    with_d = points.select(*keep, *dists)
    names = [f"_d{j}" for j in range(len(centres))]
    best = F.least(*[F.col(n) for n in names]) if len(names) > 1 else F.col(names[0])
    cluster = F.lit(len(names) - 1)
    for j in range(len(names) - 2, -1, -1):
        cluster = F.when(F.col(names[j]) == best, F.lit(j)).otherwise(cluster)
    out = [*keep, cluster.cast("int").alias(cluster_col)]
    if distance_col:
        out.append(best.alias(distance_col))
    return with_d.select(*out)


def first_points(points: DataFrame, k: int, cols: list[str] = Z_COLUMNS, key: str = "user_id") -> list[tuple[float, ...]]:
    """The points of the ``k`` smallest keys, used as stand-in or starting centres."""
    rows = points.orderBy(key).select(*cols).limit(k).collect()
    return [tuple(float(r[c]) for c in cols) for r in rows]


@dataclass
class LloydResult:
    assignment: DataFrame
    centres: list[tuple[float, ...]]
    iterations: int
    converged: bool


def lloyd(
    points: DataFrame,
    init_centres: list[tuple[float, ...]],
    cols: list[str] = Z_COLUMNS,
    keep: list[str] = ["user_id"],
    max_iter: int = 20,
    tol: float = 1e-4,
) -> LloydResult:
    """Lloyd iterations from given centres; cluster indices stay tied to their starts.

    Each iteration assigns every point to its nearest centre (ties to the lower
    index) and moves each centre to the mean of its points; a centre without
    points stays. It stops after the iteration in which no centre moved more than
    ``tol``, or after ``max_iter`` iterations. The assignment returned is the one
    made in the last iteration. Only k sums per iteration reach the driver.
    """
    cached = points.select(*keep, *cols).persist(StorageLevel.MEMORY_AND_DISK)
    centres = [tuple(c) for c in init_centres]
    used = centres
    converged = False
    iterations = 0
    try:
        for iterations in range(1, max_iter + 1):
            used = centres
            assigned = assign_nearest(cached, used, cols, keep=list(cols), distance_col=None)
            # One global aggregation of k * (d + 1) conditional sums: no shuffle,
            # only one small row of partial sums per partition.
            aggs = []
            for j in range(len(used)):
                in_j = F.col("cluster") == j
                aggs.append(F.count(F.when(in_j, True)).alias(f"n{j}"))
                aggs += [F.sum(F.when(in_j, F.col(c))).alias(f"s{j}_{c}") for c in cols]
            sums = assigned.agg(*aggs).first()
            moved = list(used)
            for j in range(len(used)):
                if sums[f"n{j}"]:
                    moved[j] = tuple(sums[f"s{j}_{c}"] / sums[f"n{j}"] for c in cols)
            shift = max(math.dist(a, b) for a, b in zip(used, moved))
            centres = moved
            if shift <= tol:
                converged = True
                break
        assignment = assign_nearest(cached, used, cols, keep=keep, distance_col=None)
        assignment = assignment.persist(StorageLevel.MEMORY_AND_DISK)
        assignment.count()
    finally:
        cached.unpersist()
    return LloydResult(assignment, centres, iterations, converged)


@dataclass
class KMeansFit:
    """Fitted centres and their within-cluster sum of squares.

    ``model`` is the MLlib model, or None when only one centre was possible.
    """

    model: KMeansModel | None
    centres: list[tuple[float, ...]]
    cost: float
    seed: int
    cols: tuple[str, ...]

    def predict(self, points: DataFrame, keep: list[str] = ["user_id"]) -> DataFrame:
        """Label of the nearest centre for each point, ties to the lower label.

        The same expression scores new customers from saved centres, so scoring
        the training points reproduces these labels exactly.
        """
        return assign_nearest(points, self.centres, list(self.cols), keep=keep, distance_col=None)


def _vectors(points: DataFrame, cols: list[str]) -> DataFrame:
    return assemble(points, cols).select(*cols, VECTOR_COL)


#: Each iteration runs a task for every partition, so small ones would only cost time.
POINTS_PER_PARTITION = 50_000


def _in_fixed_order(points: DataFrame, key: str = "user_id") -> DataFrame:
    """The points in partitions and an order that depend on nothing but the points themselves."""
    if key not in points.columns:
        return points
    parts = -(-points.count() // POINTS_PER_PARTITION) or 1
    return points.repartition(parts, key).sortWithinPartitions(key)


def fit_kmeans(
    points: DataFrame,
    cols: list[str] = Z_COLUMNS,
    k: int = 4,
    seed: int = 42,
    max_iter: int = 20,
    tol: float = 1e-4,
    key: str = "user_id",
) -> KMeansFit:
    """One MLlib k-means run with k-means|| seeding.

    MLlib draws its seeding samples partition by partition in row order, and
    the row order a shuffle leaves is not fixed. The points are therefore
    hash-partitioned by ``key`` into a fixed number of partitions and sorted
    within them, so the same seed gives the same centres on every run.
    """
    vectors = _vectors(_in_fixed_order(points, key), cols).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return _fit(vectors, cols, k, seed, max_iter, tol, distinct_points_up_to(vectors.select(VECTOR_COL), k))
    finally:
        vectors.unpersist()


def distinct_points_up_to(vectors: DataFrame, k: int) -> int:
    """How many distinct points there are, counted only up to ``k``."""
    return vectors.distinct().limit(k).count()


def _fit(vectors: DataFrame, cols: list[str], k: int, seed: int, max_iter: int, tol: float, distinct: int) -> KMeansFit:
    # With fewer distinct points than k, only that many centres can exist.
    k = max(1, min(k, distinct))
    if k == 1:
        row = vectors.agg(*[F.avg(c).alias(c) for c in cols]).first()
        centre = tuple(float(row[c] or 0.0) for c in cols)
        cost = vectors.agg(F.sum(squared_distance(cols, centre))).first()[0] or 0.0
        return KMeansFit(None, [centre], float(cost), seed, tuple(cols))
    km = KMeans(
        k=k,
        seed=seed,
        maxIter=max_iter,
        tol=tol,
        featuresCol=VECTOR_COL,
        predictionCol="_cluster",
    )
    model = km.fit(vectors)
    centres = [tuple(float(v) for v in c) for c in model.clusterCenters()]
    return KMeansFit(model, centres, float(model.summary.trainingCost), seed, tuple(cols))


#: Fits that run side by side on the cached vectors.
FITS_AT_ONCE = 10


def fit_kmeans_runs(
    points: DataFrame, cols: list[str], runs: list[tuple[int, int]], max_iter: int, tol: float
) -> list[KMeansFit]:
    """One MLlib fit for each ``(k, seed)``, several at a time over the same cached vectors."""
    vectors = _vectors(_in_fixed_order(points), cols).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        distinct = distinct_points_up_to(vectors.select(VECTOR_COL), max(k for k, _ in runs))
        with ThreadPoolExecutor(FITS_AT_ONCE) as pool:
            return list(pool.map(lambda run: _fit(vectors, cols, *run, max_iter, tol, distinct), runs))
    finally:
        vectors.unpersist()


def fit_kmeans_restarts(
    points: DataFrame,
    cols: list[str] = Z_COLUMNS,
    k: int = 4,
    n_init: int = 10,
    seed: int = 42,
    max_iter: int = 300,
    tol: float = 5e-3,
) -> tuple[KMeansFit, list[float]]:
    """``n_init`` starts from seeds ``seed, seed+1, ...``; the least within-cluster cost wins.

    A start ends when no centre moves by more than ``tol``. For four centres of z-scores, the
    default is as strict as a summed squared shift of 1e-4. Returns the best fit (the earliest
    start on equal costs) and the cost of every start, in seed order.
    """
    fits = fit_kmeans_runs(points, cols, [(k, seed + i) for i in range(n_init)], max_iter, tol)
    costs = [f.cost for f in fits]
    return fits[costs.index(min(costs))], costs


def cost_by_k(
    points: DataFrame,
    ks: list[int],
    cols: list[str] = Z_COLUMNS,
    seed: int = 42,
    max_iter: int = 20,
) -> list[tuple[int, float]]:
    """Within-cluster sum of squares for each cluster count, all counts fitted side by side."""
    fits = fit_kmeans_runs(points, cols, [(k, seed) for k in ks], max_iter, 1e-4)
    return [(k, f.cost) for k, f in zip(ks, fits)]


def cluster_sizes(assigned: DataFrame) -> DataFrame:
    """Users per cluster."""
    return assigned.groupBy("cluster").agg(F.count(F.lit(1)).alias("users"))


PROFILE_COLUMNS = {
    "total_orders": "avg_total_orders",
    "avg_basket_size": "avg_basket_size",
    "reorder_rate": "reorder_rate",
    "avg_days_since_prior_order": "avg_days_since_prior_order",
}


def cluster_profiles(assigned_features: DataFrame) -> DataFrame:
    """Plain mean of each unscaled feature per cluster: the printed segment 'centroids'."""
    return assigned_features.groupBy("cluster").agg(
        *[F.avg(src).alias(dst) for src, dst in PROFILE_COLUMNS.items()]
    )


def segment_report(assigned_features: DataFrame) -> DataFrame:
    """Users and mean unscaled features per cluster, in one aggregation."""
    return assigned_features.groupBy("cluster").agg(
        F.count(F.lit(1)).alias("users"),
        *[F.avg(src).alias(dst) for src, dst in PROFILE_COLUMNS.items()],
    )


def centres_frame(spark: SparkSession, centres: list[tuple[float, ...]], cols: list[str] = Z_COLUMNS) -> DataFrame:
    rows = [(j, *[float(v) for v in c]) for j, c in enumerate(centres)]
    schema = "cluster int, " + ", ".join(f"{c} double" for c in cols)
    return spark.createDataFrame(rows, schema)


def save_segment_model(
    spark: SparkSession, path: str, scaling: Scaling, centres: list[tuple[float, ...]], cols: list[str] = Z_COLUMNS
) -> None:
    """Writes the scaling statistics and the centres as two small Parquet tables."""
    scaling.to_frame(spark).coalesce(1).write.mode("overwrite").parquet(f"{path}/scaling")
    centres_frame(spark, centres, cols).coalesce(1).write.mode("overwrite").parquet(f"{path}/centres")


def load_segment_model(spark: SparkSession, path: str, cols: list[str] = Z_COLUMNS) -> tuple[Scaling, list[tuple[float, ...]]]:
    scaling = Scaling.from_frame(spark.read.parquet(f"{path}/scaling"))
    rows = sorted(spark.read.parquet(f"{path}/centres").collect(), key=lambda r: r["cluster"])
    return scaling, [tuple(float(r[c]) for c in cols) for r in rows]
