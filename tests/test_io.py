"""CSV export round trip, validated ingest and the shared work folder."""

import pytest
from pyspark.sql import functions as F

from basketlab.sources.csv_io import read_csv, write_csv
from basketlab.sources.ingest import ingest, line_rules, order_rules
from basketlab.sources.schemas import ORDER_LINES_SCHEMA, ORDERS_SCHEMA
from basketlab.workspace import checkpoint_root, work_path

# Names made up for the test, with the awkward characters real catalogs hold.
ODD_NAMES = [
    'Tart Tin 9", Fluted',
    "  Leading and trailing  ",
    "Comma, inside",
    "Quote \" and, comma",
    "Line\nbreak",
    "ÜBER ÄPFEL",
    "",
]


def test_csv_round_trip_keeps_names_and_arrays(spark, tmp_path):
    rows = [([i, i + 10], i * 7, name) for i, name in enumerate(ODD_NAMES)] + [([], 0, "empty basket")]
    df = spark.createDataFrame(rows, "items array<bigint>, freq bigint, items_named string")
    path = str(tmp_path / "itemsets")
    write_csv(df, path)
    write_csv(df, path)  # a second write replaces the first
    back = read_csv(spark, path, "items string, freq bigint, items_named string").collect()
    expected = {(f"[{i}, {i + 10}]", i * 7, name) for i, name in enumerate(ODD_NAMES)} | {("[]", 0, "empty basket")}
    assert {tuple(r) for r in back} == expected
    assert len(back) == len(rows)


def test_doubles_read_back_exactly(spark, tmp_path):
    values = [0.1, 1 / 3, 2.0 ** -40, 1.9145940333944889, 123456.789e10]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    write_csv(df, str(tmp_path / "d"))
    back = sorted(r["x"] for r in read_csv(spark, str(tmp_path / "d"), "x double").collect())
    assert back == sorted(values)


def test_ingest_quarantines_with_rule_names(spark, tmp_path):
    # Rows made up for the test; each of the last five breaks one rule.
    rows = [
        (1, 10, "prior", 1, 0, 9, None),
        (1, 10, "prior", 1, 0, 9, None),
        (2, None, "prior", 1, 0, 9, 3.0),
        (3, 11, "Prior", 1, 0, 9, 3.0),
        (4, 11, "prior", 0, 0, 9, 3.0),
        (5, 11, "prior", 2, 7, 9, 3.0),
        (6, 11, "prior", 2, 1, 9, float("nan")),
    ]
    raw = spark.createDataFrame(rows, ORDERS_SCHEMA)
    result = ingest(raw, order_rules(), str(tmp_path / "t"), str(tmp_path / "q"))
    assert [r["order_id"] for r in result.valid.collect()] == [1]
    q = {r["order_id"]: r["broken_rules"] for r in spark.read.parquet(str(tmp_path / "q")).collect()}
    assert q == {
        2: ["user_id_present"],
        3: ["eval_set_known"],
        4: ["order_number_positive"],
        5: ["order_dow_in_0_6"],
        6: ["days_since_prior_in_0_30"],
    }
    again = ingest(raw, order_rules(), str(tmp_path / "t"), str(tmp_path / "q"))
    assert again.valid.count() == 1


def test_ingest_lines_keeps_distinct_cart_positions(spark, tmp_path):
    rows = [(1, 5, 1, 0), (1, 5, 1, 0), (1, 5, 2, 1), (1, None, 3, 0), (2, 6, 1, 2), (2, 7, 1, None)]
    raw = spark.createDataFrame(rows, ORDER_LINES_SCHEMA)
    valid = ingest(raw, line_rules(), str(tmp_path / "t"), str(tmp_path / "q")).valid
    assert sorted(tuple(r) for r in valid.collect()) == [(1, 5, 1, 0), (1, 5, 2, 1), (2, 7, 1, None)]


def test_work_path_is_below_the_checkpoint_folder(spark):
    root = checkpoint_root(spark)
    assert work_path(spark, "output", "x").startswith(root)
    assert spark.sparkContext.getCheckpointDir()
