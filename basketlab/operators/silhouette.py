"""How well clusters are separated, without comparing points with each other.

The mean squared distance from a point to all points of a cluster is its squared distance to
the cluster's mean plus the cluster's variance. Two passes over the points thus give exact
silhouettes, whatever the number of points.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketlab.operators.clustering import Z_COLUMNS, squared_distance


def silhouettes(points: DataFrame, cols: list[str] = Z_COLUMNS, cluster_col: str = "cluster") -> DataFrame:
    """``points`` with ``silhouette``, from -1 (in the wrong cluster) to 1 (far from all others).

    It is ``(b - a) / max(a, b)``: a is the mean squared distance to the other points of the own
    cluster, b the least one to the points of another. A point alone in its cluster, or with a
    and b of 0, gets 0; without a second cluster it is null. The clusters' statistics, one row
    each, pass through Spark's driver.
    """
    aggregates = [F.count("*").alias("n")]
    for c in cols:
        aggregates += [F.avg(c).alias(f"mean_{c}"), F.var_pop(c).alias(f"var_{c}"), F.min(c).alias(f"min_{c}")]
    clusters = points.groupBy(F.col(cluster_col).alias("cluster")).agg(*aggregates).collect()
    if len(clusters) < 2:
        return points.withColumn("silhouette", F.lit(None).cast("double"))

    def mean_distance(cluster) -> Column:
        # The mean of equal values can differ from them in its last digit; their least can't.
        mean = tuple(cluster[f"mean_{c}"] if cluster[f"var_{c}"] else cluster[f"min_{c}"] for c in cols)
        return squared_distance(cols, mean) + F.lit(sum(cluster[f"var_{c}"] for c in cols))

    result = F.lit(None).cast("double")
    for own in clusters:
        if own["n"] == 1:
            value = F.lit(0.0)
        else:
            a = mean_distance(own) * F.lit(own["n"] / (own["n"] - 1))
            others = [mean_distance(cluster) for cluster in clusters if cluster["cluster"] != own["cluster"]]
            b = F.least(*others) if len(others) > 1 else others[0]
            value = F.when(F.greatest(a, b) == 0, F.lit(0.0)).otherwise((b - a) / F.greatest(a, b))
        result = F.when(F.col(cluster_col) == own["cluster"], value).otherwise(result)
    return points.withColumn("silhouette", result)
