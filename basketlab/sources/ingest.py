"""Validated ingest of the raw grocery tables.

Each table has rules a usable row must satisfy. A row that breaks any rule goes
to a quarantine table together with the names of the rules it breaks; the valid
rows, with identical repeated copies dropped where the table asks for it, are
written as a typed table. Both writes replace earlier output, so a rerun after
a stop yields the same tables.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

EVAL_SETS = ("prior", "train", "test")


def _c(name: str) -> Column:
    return F.col(name)


def order_rules() -> list[tuple[str, Column]]:
    """Rules of a usable order row."""
    return [
        ("order_id_present", _c("order_id").isNotNull()),
        ("user_id_present", _c("user_id").isNotNull()),
        ("eval_set_known", _c("eval_set").isin(*EVAL_SETS)),
        ("order_number_positive", _c("order_number") >= 1),
        ("order_dow_in_0_6", _c("order_dow").between(0, 6)),
        ("order_hour_in_0_23", _c("order_hour_of_day").between(0, 23)),
        (
            "days_since_prior_in_0_30",
            _c("days_since_prior_order").isNull()
            | (~F.isnan("days_since_prior_order") & _c("days_since_prior_order").between(0, 30)),
        ),
    ]


def line_rules() -> list[tuple[str, Column]]:
    """Rules of a usable order line."""
    return [
        ("order_id_present", _c("order_id").isNotNull()),
        ("product_id_present", _c("product_id").isNotNull()),
        ("add_to_cart_order_positive", _c("add_to_cart_order") >= 1),
        ("reordered_is_flag", _c("reordered").isNull() | _c("reordered").isin(0, 1)),
    ]


def product_rules() -> list[tuple[str, Column]]:
    """Rules of a usable catalog row."""
    return [
        ("product_id_present", _c("product_id").isNotNull()),
    ]


def broken_rules(rules: list[tuple[str, Column]]) -> Column:
    """Names of the rules a row breaks; a rule whose test is null counts as broken."""
    flags = [F.when(~F.coalesce(cond, F.lit(False)), F.lit(name)) for name, cond in rules]
    return F.filter(F.array(*flags), lambda x: x.isNotNull())


def keeps_rules(rules: list[tuple[str, Column]]) -> Column:
    """Whether a row breaks no rule; cheaper than naming the broken ones."""
    return reduce(and_, [F.coalesce(cond, F.lit(False)) for _, cond in rules])


def split_valid(
    raw: DataFrame, rules: list[tuple[str, Column]], dedupe: bool = True
) -> tuple[DataFrame, DataFrame]:
    """(valid rows, quarantined rows with a ``broken_rules`` column)."""
    valid = raw.where(keeps_rules(rules))
    quarantine = raw.where(~keeps_rules(rules)).withColumn("broken_rules", broken_rules(rules))
    return valid.distinct() if dedupe else valid, quarantine


@dataclass
class IngestResult:
    table_path: str
    quarantine_path: str
    valid: DataFrame


def ingest(
    raw: DataFrame,
    rules: list[tuple[str, Column]],
    table_path: str,
    quarantine_path: str,
    dedupe: bool = True,
) -> IngestResult:
    """Writes the quarantine and the typed table; returns the written table read back."""
    valid, quarantine = split_valid(raw, rules, dedupe)
    quarantine.write.mode("overwrite").parquet(quarantine_path)
    valid.write.mode("overwrite").parquet(table_path)
    spark = raw.sparkSession
    return IngestResult(
        table_path, quarantine_path, spark.read.schema(raw.schema).parquet(table_path)
    )
