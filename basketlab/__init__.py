"""basketlab: market-basket analysis and customer segmentation on Spark.

From tables of orders, order lines and products the library builds baskets,
mines frequent itemsets and association rules, labels them with product names,
derives per-customer shopping features and groups customers with k-means.
Every step is a DataFrame or MLlib operation that stays distributed from the
scan to the write.

Layout:

- ``sources``: declared schemas, table readers, CSV export and validated ingest.
- ``functions``: small column expressions (safe ratios, array rendering, labels).
- ``operators``: DataFrame-to-DataFrame building blocks (baskets, features,
  mining, naming, scaling, clustering, data-quality checks, approximations).
- ``plans``: whole jobs and the table-level reports built from the operators;
  each report takes ``(spark, data_dir)`` and returns a DataFrame.
- ``streaming``: Structured Streaming versions of ingest and the per-key tables.
"""

__version__ = "0.1.0"
