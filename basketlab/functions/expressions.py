"""Column expressions: guarded division, array rendering and name labels.

All of them are built-in Spark expressions, so they run inside whole-stage code
generation instead of crossing into Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

LABEL_SEPARATOR = ", "


def ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """numerator / denominator as a double; null when the denominator is 0 or null.

    ANSI mode makes a plain division by zero raise, so every ratio goes through here.
    """
    num = F.col(numerator) if isinstance(numerator, str) else numerator
    den = F.col(denominator) if isinstance(denominator, str) else denominator
    return F.when(den != 0, num.cast("double") / den.cast("double"))


def render_items(items: Column | str) -> Column:
    """An id array as text, ``[1, 2]``; an empty array gives ``[]``.

    CSV cannot hold arrays, so arrays are written in this form.
    """
    arr = F.col(items) if isinstance(items, str) else items
    return F.concat(
        F.lit("["), F.array_join(arr.cast("array<string>"), LABEL_SEPARATOR), F.lit("]")
    )


def label(names: Column | str) -> Column:
    """Names joined with ``", "``. Names may hold commas, so a label cannot be split back."""
    arr = F.col(names) if isinstance(names, str) else names
    return F.array_join(arr, LABEL_SEPARATOR)
