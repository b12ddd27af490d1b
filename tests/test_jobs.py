"""The command line, output folders, published CSV names and the plans of large aggregations."""

import os
import re

import pytest

from basketlab.__main__ import main
from basketlab.operators.baskets import basket_sizes, order_id_cutoff
from basketlab.operators.features import order_summary
from basketlab.plans import ingest_reports, job_reports, segment_reports
from basketlab.sources import read_order_lines, read_orders
from basketlab.sources.csv_io import read_csv, write_csv
from basketlab.workspace import job_path


@pytest.fixture(scope="module")
def data_dir(data_root):
    return os.path.join(data_root, "sf0.001")


def test_basket_command_prints_counts(spark, data_dir, tmp_path, capsys):
    assert main(["basket-analysis", "--data-dir", data_dir, "--output-dir", str(tmp_path)]) == 0
    out = capsys.readouterr().out
    assert re.search(r"Baskets: \d+", out) and re.search(r"Association rules found: \d+", out)


def test_segment_command_clusters_all_customers(spark, data_dir, tmp_path, capsys):
    users = job_reports.customer_segmentation(spark, data_dir).count()
    for extra in ([], ["--n-init", "10", "--population"]):
        capsys.readouterr()
        out_dir = str(tmp_path / f"out{len(extra)}")
        assert main(["segment-customers", "--data-dir", data_dir, "--output-dir", out_dir, *extra]) == 0
        out = capsys.readouterr().out
        assert f"Users clustered: {users}" in out and "cluster" in out


def test_results_outlive_a_run_on_other_data(spark, data_root, data_dir):
    first = ingest_reports.ingest_orders(spark, data_dir)
    rows = first.count()
    ingest_reports.ingest_orders(spark, os.path.join(data_root, "odd"))
    assert len(first.collect()) == rows


def test_a_run_replaces_the_earlier_output(spark, data_dir):
    folders = [job_path(spark, data_dir, *parts) for parts in (("output", "basket_analysis_sampled"), ("ingest", "products"), ("scores", "segments"))]
    for _ in range(2):
        first = job_reports.basket_analysis_sampled(spark, data_dir)
        rows = [ingest_reports.ingest_products(spark, data_dir).count(), segment_reports.score_customers(spark, data_dir).count()]
    assert read_csv(spark, f"{folders[0]}/itemsets", job_reports.ITEMSETS_CSV_SCHEMA).count() == first.count()
    assert [spark.read.parquet(folder).count() for folder in folders[1:]] == rows


def test_scoring_again_does_not_fit(spark, data_dir, monkeypatch):
    first = segment_reports.score_customers(spark, data_dir)
    monkeypatch.setattr(segment_reports.clustering, "fit_kmeans", None)
    assert sorted(segment_reports.score_customers(spark, data_dir).collect()) == sorted(first.collect())


def test_published_csv_names_and_splits(spark, data_dir, tmp_path):
    lines = read_order_lines(spark, data_dir)
    write_csv(lines, str(tmp_path / "order_products__prior.csv"))
    write_csv(read_orders(spark, data_dir), str(tmp_path / "orders.csv"))
    assert read_orders(spark, str(tmp_path), "csv").count() == read_orders(spark, data_dir).count()
    spark.conf.set("spark.sql.files.maxPartitionBytes", "20k")
    try:
        again = read_order_lines(spark, str(tmp_path), "csv")
        files = len(again.inputFiles())
        assert again.count() == lines.count() and again.rdd.getNumPartitions() > files
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")


@pytest.mark.parametrize("summary", [order_summary, basket_sizes])
def test_lines_are_shuffled_once(spark, data_dir, summary):
    plan = summary(read_order_lines(spark, data_dir))._jdf.queryExecution().executedPlan().toString()
    assert len(re.findall(r"\bExchange hashpartitioning", plan)) == 1


def test_order_id_cutoff_counts_distinct_ids(spark):
    ids = [5, 5, None, 9, 1_000_000, 70_000_000_000, -3]
    lines = spark.createDataFrame([(i,) for i in ids], "order_id long")
    ordered = sorted({i for i in ids if i is not None})
    assert [order_id_cutoff(lines, n) for n in range(1, 8)] == [*ordered, ordered[-1], ordered[-1]]
    assert order_id_cutoff(lines.limit(0), 3) is None
