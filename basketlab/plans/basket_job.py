"""The basket job: which products are bought together.

Reads the prior order lines and the catalog, builds one basket per order,
mines frequent itemsets, derives association rules, labels everything with
product names and writes the results as CSV folders. Two rule flavours exist:
single-consequent rules kept by confidence, and rules from every split of an
itemset kept by lift, with the further interest measures.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketlab.operators.baskets import first_orders
from basketlab.operators.mining import (
    MEASURE_COLUMNS,
    RULE_COLUMNS,
    confidence_rules,
    mine_lines,
    rule_measures,
    with_support,
)
from basketlab.operators.naming import name_arrays
from basketlab.operators.ranking import top_rows
from basketlab.sources.csv_io import write_csv
from basketlab.workspace import cut_lineage


def itemset_order() -> list:
    """Most frequent first; ties by items ascending, element by element."""
    return [F.col("freq").desc(), F.col("items").asc()]


def name_rules(rules: DataFrame, products: DataFrame) -> DataFrame:
    return name_arrays(name_arrays(rules, "antecedent", products), "consequent", products)


@dataclass
class BasketAnalysis:
    baskets: int
    itemsets: DataFrame
    rules: DataFrame
    itemset_count: int
    rule_count: int

    def report(self) -> str:
        return (
            f"Baskets: {self.baskets}\n"
            f"Frequent itemsets found: {self.itemset_count}\n"
            f"Association rules found: {self.rule_count}"
        )


def basket_analysis(
    lines: DataFrame,
    products: DataFrame,
    output_dir: str | None = None,
    n_orders: int | None = None,
    min_support: float = 0.01,
    min_confidence: float = 0.1,
    num_partitions: int | None = None,
    min_lift: float | None = None,
) -> BasketAnalysis:
    """Named itemsets (``items, freq, items_named``) and named confidence rules.

    With ``min_lift`` the rules are instead every split of every itemset kept by
    lift, with all interest measures. With ``output_dir`` the itemsets are
    written, most frequent first, to ``<output_dir>/itemsets`` and the rules to
    ``<output_dir>/rules``.
    """
    sample = first_orders(lines, n_orders)
    itemsets, n = mine_lines(sample, min_support, num_partitions)
    if min_lift is not None:
        rules = rule_measures(itemsets, n, min_lift).select(
            "antecedent", "consequent", *MEASURE_COLUMNS
        )
    else:
        rules = confidence_rules(itemsets, n, min_confidence).select(*RULE_COLUMNS)
    named_itemsets = cut_lineage(
        name_arrays(itemsets, "items", products).select("items", "freq", "items_named")
    )
    named_rules = cut_lineage(
        name_rules(rules, products).select(
            *rules.columns, "antecedent_named", "consequent_named"
        )
    )
    if output_dir:
        write_csv(named_itemsets.orderBy(*itemset_order()), f"{output_dir}/itemsets")
        write_csv(named_rules, f"{output_dir}/rules")
    result = BasketAnalysis(n, named_itemsets, named_rules, named_itemsets.count(), named_rules.count())
    print(result.report())
    return result


@dataclass
class SupportAnalysis:
    baskets: int
    itemsets: DataFrame
    rules: DataFrame
    top: DataFrame


def support_analysis(
    lines: DataFrame,
    products: DataFrame,
    output_dir: str | None = None,
    n_orders: int | None = None,
    min_support: float = 0.01,
    min_lift: float = 1.0,
    top_n: int = 10,
    num_partitions: int | None = None,
) -> SupportAnalysis:
    """Itemsets with relative support and lift-kept rules with every measure, named.

    This is the single-machine flavour of the job restated on Spark: itemsets
    carry ``support`` rather than ``freq``, rules come from every split of an
    itemset, and the ``top_n`` itemsets by support are reported.
    """
    sample = first_orders(lines, n_orders)
    itemsets, n = mine_lines(sample, min_support, num_partitions)
    supported = with_support(itemsets, n)
    named_itemsets = cut_lineage(
        name_arrays(supported, "items", products).select("items", "support", "items_named")
    )
    rules = cut_lineage(name_rules(rule_measures(itemsets, n, min_lift), products))
    order = [F.col("support").desc(), F.col("items").asc()]
    top = top_rows(named_itemsets, order, top_n)
    if output_dir:
        write_csv(named_itemsets.orderBy(*order), f"{output_dir}/itemsets")
        write_csv(rules, f"{output_dir}/rules")
    print(f"Baskets: {n}")
    top.show(top_n, truncate=False)
    return SupportAnalysis(n, named_itemsets, rules, top)
