"""Association rules that chance doesn't explain.

If two sets of products were spread over the baskets independently, the number of baskets with
both would follow a hypergeometric distribution. A rule's p is the probability of at least as
many as there are. It is worked out in logarithms, since a clear rule's p is far below the
least double, and from deviances (Loader's method), since differences of large log-factorials
would lose the digits that matter.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketlab.operators.ranking import rank_rows
from basketlab.workspace import cut_lineage

TERMS_AT_ONCE = 4096


def _stirling_error(n: int) -> float:
    """What log(n!) exceeds Stirling's formula by."""
    if n < 16:
        return math.lgamma(n + 1) - (0.5 * math.log(2 * math.pi * n) + n * math.log(n) - n) if n else 0.0
    return (1 / 12 - (1 / 360 - (1 / 1260 - 1 / (1680 * n * n)) / (n * n)) / (n * n)) / n


def _deviance(x: float, mean: float) -> float:
    """``x log(x / mean) + mean - x``, also where x and the mean nearly agree."""
    if abs(x - mean) >= 0.1 * (x + mean):
        return x * math.log(x / mean) + mean - x
    v = (x - mean) / (x + mean)
    total, power = (x - mean) * v, 2 * x * v
    for k in range(1, 100):
        power *= v * v
        if total + power / (2 * k + 1) == total:
            break
        total += power / (2 * k + 1)
    return total


def _log_binomial(x: int, n: int, p: float) -> float:
    """Logarithm of the probability of x successes in n trials, with 0 < p < 1."""
    if x == 0 or x == n:
        return n * (math.log1p(-p) if x == 0 else math.log(p))
    spread = 0.5 * math.log(n / (2 * math.pi * x * (n - x)))
    return _stirling_error(n) - _stirling_error(x) - _stirling_error(n - x) - _deviance(x, n * p) - _deviance(n - x, n * (1 - p)) + spread


def _summed_terms(first: int, last: int, ratio) -> float:
    """1 plus the products of the first ratios, the first ratio's, then two and so on, up to ``last``."""
    total, term = 1.0, 1.0
    for start in range(first, last, TERMS_AT_ONCE):
        terms = term * np.cumprod(ratio(np.arange(start, min(last, start + TERMS_AT_ONCE), dtype=float)))
        total, term = total + float(terms.sum()), float(terms[-1])
        if term < 1e-18 * total:
            break
    return total


def log10_chance(n: int, a: int, c: int, both: int) -> float:
    """Base-10 logarithm of the chance that ``both`` or more of n baskets hold two sets.

    ``a`` and ``c`` of the baskets hold the one and the other set. Exchanging the sets gives
    the same number to the last digit.
    """
    a, c = min(a, c), max(a, c)
    if both <= max(0, a + c - n):
        return 0.0
    p = c / n

    def log_exactly(x: int) -> float:
        return _log_binomial(x, a, p) + _log_binomial(c - x, n - a, p) - _log_binomial(c, n, p)

    if both > a * p:
        more = _summed_terms(both, a, lambda k: (a - k) * (c - k) / ((k + 1) * (n - a - c + k + 1)))
        return min(0.0, (log_exactly(both) + math.log(more)) / math.log(10))
    # Below the mean, fewer baskets are the rarer case. k counts down from both - 1.
    top = both - 1
    fewer = _summed_terms(0, top - max(0, a + c - n), lambda i: (top - i) * (n - a - c + top - i) / ((a - top + i + 1) * (c - top + i + 1)))
    return math.log1p(-min(math.exp(log_exactly(top)) * fewer, 1 - 1e-16)) / math.log(10)


def log10_chance_of(n_baskets: int) -> Column:
    """``log10_chance`` of rules with the counts ``freq_antecedent, freq_consequent, freq_x``."""

    @F.pandas_udf("double")
    def chance(batches: Iterator[tuple[pd.Series, pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        for counts in batches:
            yield pd.Series([log10_chance(n_baskets, *map(int, row)) for row in zip(*counts)], dtype=float)

    return chance("freq_antecedent", "freq_consequent", "freq_x")


def significant_rules(rules: DataFrame, n_baskets: int, false_discoveries: float = 0.05) -> DataFrame:
    """``rules`` with ``log10_p``, without those that chance may explain.

    ``rules`` carry their counts (``freq_x``, ``freq_antecedent``, ``freq_consequent``). Of those
    that stay, about the share ``false_discoveries`` at most is due to chance (Benjamini and
    Hochberg): the limit is the greatest p that is no greater than that share of its rank among
    all p, divided by their number. Rules with equal p stay or go together.
    """
    tested = cut_lineage(rules.withColumn("log10_p", log10_chance_of(n_baskets)))
    m = tested.count()
    ranked = rank_rows(tested.select("log10_p", "antecedent", "consequent"), [F.col("log10_p"), F.col("antecedent"), F.col("consequent")])
    # Of equal p, the last one has the rank that counts, and the widest limit.
    within = F.col("log10_p") <= F.log10(F.lit(false_discoveries) * F.col("rank") / F.lit(float(m or 1)))
    limit = ranked.where(within).agg(F.max("log10_p")).first()[0]
    return tested.where(F.col("log10_p") <= F.lit(limit).cast("double"))
