"""Z-scores of the customer features.

The means and deviations are one small aggregate; only those numbers reach the
driver and are applied as literals, so scaling needs no join and the statistics
can be saved and applied again later to new customers.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlab.operators.features import FEATURE_COLUMNS

Z_PREFIX = "z_"


@dataclass(frozen=True)
class Scaling:
    """Per-column mean and deviation; a zero or undefined deviation maps to z = 0."""

    columns: tuple[str, ...]
    means: tuple[float, ...]
    deviations: tuple[float | None, ...]
    ddof: int

    def to_frame(self, spark: SparkSession) -> DataFrame:
        rows = [
            (i, c, m, s, self.ddof)
            for i, (c, m, s) in enumerate(zip(self.columns, self.means, self.deviations))
        ]
        return spark.createDataFrame(
            rows, "position int, feature string, mean double, deviation double, ddof int"
        )

    @staticmethod
    def from_frame(frame: DataFrame) -> "Scaling":
        rows = sorted(frame.collect(), key=lambda r: r["position"])
        return Scaling(
            tuple(r["feature"] for r in rows),
            tuple(r["mean"] for r in rows),
            tuple(r["deviation"] for r in rows),
            rows[0]["ddof"] if rows else 1,
        )


def fit_scaling(features: DataFrame, cols: list[str] = FEATURE_COLUMNS, ddof: int = 1) -> Scaling:
    """Means and sample (ddof 1) or population (ddof 0) deviations of ``cols``."""
    if ddof not in (0, 1):
        raise ValueError("ddof must be 0 (population) or 1 (sample)")
    dev = F.stddev_samp if ddof == 1 else F.stddev_pop
    aggs = []
    for c in cols:
        aggs += [F.avg(c).alias(f"m_{c}"), dev(c).alias(f"s_{c}")]
    row = features.agg(*aggs).first()
    return Scaling(
        tuple(cols),
        tuple(row[f"m_{c}"] for c in cols),
        tuple(row[f"s_{c}"] for c in cols),
        ddof,
    )


def scale_columns(scaling: Scaling, prefix: str = Z_PREFIX) -> list[F.Column]:
    out = []
    for c, m, s in zip(scaling.columns, scaling.means, scaling.deviations):
        if m is None or s is None or s == 0:
            z = F.lit(0.0)
        else:
            z = (F.col(c).cast("double") - F.lit(m)) / F.lit(s)
        out.append(z.alias(prefix + c))
    return out


def apply_scaling(
    features: DataFrame, scaling: Scaling, keep: list[str] = ["user_id"], prefix: str = Z_PREFIX
) -> DataFrame:
    return features.select(*keep, *scale_columns(scaling, prefix))


def standardize(
    features: DataFrame,
    cols: list[str] = FEATURE_COLUMNS,
    ddof: int = 1,
    keep: list[str] = ["user_id"],
) -> DataFrame:
    """``keep`` columns plus ``z_<col>`` for each feature, in the given order."""
    return apply_scaling(features, fit_scaling(features, cols, ddof), keep)
