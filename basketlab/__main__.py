"""Command line for the two jobs.

    spark-submit -m basketlab basket-analysis --data-dir D --output-dir O [--n-orders N]
        [--min-support 0.01] [--min-confidence 0.1] [--min-lift L]
    spark-submit -m basketlab segment-customers --data-dir D --output-dir O [--n-orders N]
        [--k 4] [--seed 42] [--population] [--n-init 1] [--nrows N]

The session comes from the launcher (``spark-submit`` or ``pyspark``), so the
master, memory and shuffle settings stay the cluster's.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from basketlab.plans.basket_job import basket_analysis, support_analysis
from basketlab.plans.segment_job import segment_customers
from basketlab.sources.tables import read_order_lines, read_orders, read_products


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="basketlab", description=__doc__.split("\n")[0])
    sub = parser.add_subparsers(dest="job", required=True)
    basket = sub.add_parser("basket-analysis", help="frequent itemsets and association rules")
    segment = sub.add_parser("segment-customers", help="customer features and k-means segments")
    for p in (basket, segment):
        p.add_argument("--data-dir", required=True)
        p.add_argument("--output-dir", required=True)
        p.add_argument("--format", default="parquet", choices=["parquet", "csv"])
        p.add_argument("--n-orders", type=int, default=None)
    basket.add_argument("--min-support", type=float, default=0.01)
    basket.add_argument("--min-confidence", type=float, default=0.1)
    basket.add_argument("--min-lift", type=float, default=None,
                        help="keep rules from every itemset split by lift instead of confidence")
    segment.add_argument("--k", type=int, default=4)
    segment.add_argument("--seed", type=int, default=42)
    segment.add_argument("--population", action="store_true",
                         help="scale with the population instead of the sample deviation")
    segment.add_argument("--n-init", type=int, default=1)
    segment.add_argument("--nrows", type=int, default=None,
                         help="keep only the first lines in key order")
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"basketlab-{args.job}").getOrCreate()
    lines = read_order_lines(spark, args.data_dir, args.format)
    if args.job == "basket-analysis":
        products = read_products(spark, args.data_dir, args.format)
        if args.min_lift is not None:
            support_analysis(
                lines, products, args.output_dir, n_orders=args.n_orders,
                min_support=args.min_support, min_lift=args.min_lift,
            )
        else:
            basket_analysis(
                lines, products, args.output_dir, n_orders=args.n_orders,
                min_support=args.min_support, min_confidence=args.min_confidence,
            )
    else:
        segment_customers(
            read_orders(spark, args.data_dir, args.format), lines, args.output_dir,
            n_orders=args.n_orders, nrows=args.nrows, k=args.k, seed=args.seed,
            ddof=0 if args.population else 1, n_init=args.n_init,
        )
    return 0


if __name__ == "__main__":
    sys.exit(main())
