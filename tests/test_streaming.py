"""Streaming jobs stopped and restarted part-way end equal to the batch results."""

import os

import pytest
from pyspark.sql import functions as F

from basketlab.operators import baskets as basket_ops
from basketlab.operators import features
from basketlab.operators.products import product_baskets
from basketlab.sources.schemas import ORDER_LINES_SCHEMA, ORDERS_SCHEMA
from basketlab.streaming import jobs
from basketlab.streaming.keyed_table import KeyedTable

from .compare import diff


@pytest.fixture(scope="module")
def tables(spark, data_root):
    d = os.path.join(data_root, "odd")
    orders = spark.read.parquet(f"{d}/shop_orders.parquet")
    lines = spark.read.parquet(f"{d}/order_products_prior.parquet")
    return orders, lines


def split_files(df, folder, parts, seed=5):
    """Writes ``df`` as ``parts`` files in random row order, in separate arrival folders."""
    shuffled = df.withColumn("_bucket", (F.rand(seed) * parts).cast("int"))
    for b in range(parts):
        shuffled.where(F.col("_bucket") == b).drop("_bucket").coalesce(1).write.parquet(f"{folder}/arrival_{b}")


def run_in_two_stops(spark, tmp, df, parts, start):
    """Runs a stream on the first half of the files, stops, adds the rest, resumes."""
    src = tmp / "src"
    split_files(df, str(tmp / "staged"), parts)
    src.mkdir()
    staged = sorted((tmp / "staged").iterdir())
    for i, folder in enumerate(staged):
        folder.rename(src / folder.name)
        if i == parts // 2 or i == parts - 1:
            start(str(src)).awaitTermination()


def test_stream_baskets_with_late_lines(spark, tables, tmp_path):
    _, lines = tables
    table = KeyedTable(str(tmp_path / "baskets"), ["order_id"])

    def start(src):
        stream = jobs.line_stream(spark, src, max_files_per_trigger=1)
        return jobs.maintain_baskets(stream, table, str(tmp_path / "cp"))

    run_in_two_stops(spark, tmp_path, lines, 4, start)
    assert diff(table.read(spark).select("order_id", "items").collect(), basket_ops.build_baskets(lines).collect()) == []


def test_stream_order_summary_and_support(spark, tables, tmp_path):
    _, lines = tables
    summary = KeyedTable(str(tmp_path / "summary"), ["order_id"])
    support = KeyedTable(str(tmp_path / "support"), ["product_id"])

    def start(src):
        a = jobs.maintain_order_summary(jobs.line_stream(spark, src, 1), summary, str(tmp_path / "cp1"))
        a.awaitTermination()
        return jobs.maintain_product_support(jobs.line_stream(spark, src, 1), support, str(tmp_path / "cp2"))

    run_in_two_stops(spark, tmp_path, lines, 4, start)
    got = summary.read(spark).select("order_id", "item_count", "reordered_sum").collect()
    assert diff(got, features.order_summary(lines).collect()) == []
    assert diff(support.read(spark).select("product_id", "baskets").collect(), product_baskets(lines).collect()) == []


def test_streams_keep_one_row_of_state_per_order(spark, tmp_path):
    rows = [(order, product, product, 1) for order in range(5) for product in range(1, 21)]
    spark.createDataFrame(rows, ORDER_LINES_SCHEMA).coalesce(1).write.parquet(str(tmp_path / "src"))
    jobs_and_keys = [(jobs.maintain_order_summary, "order_id"), (jobs.maintain_product_support, "product_id")]
    for i, (maintain, key) in enumerate(jobs_and_keys):
        query = maintain(jobs.line_stream(spark, str(tmp_path / "src")), KeyedTable(str(tmp_path / f"t{i}"), [key]), str(tmp_path / f"cp{i}"))
        query.awaitTermination()
        assert [state["numRowsTotal"] for state in query.lastProgress["stateOperators"]] == [5]


def test_streams_keep_orders_on_disk(spark, tmp_path):
    spark.createDataFrame([(1, 1, 1, 0)], ORDER_LINES_SCHEMA).write.parquet(str(tmp_path / "src"))
    query = jobs.maintain_product_support(jobs.line_stream(spark, str(tmp_path / "src")), KeyedTable(str(tmp_path / "t"), ["product_id"]), str(tmp_path / "cp"))
    query.awaitTermination()
    assert "rocksdbPutCount" in query.lastProgress["stateOperators"][0]["customMetrics"]
    assert not set(jobs.STATE_ON_DISK) & set(spark.conf.getAll)  # other streams of the session keep their own


def test_replayed_batch_adds_no_product_twice(spark, tmp_path):
    table = KeyedTable(str(tmp_path / "t"), ["product_id"], compact_every=2)
    for epoch, baskets in enumerate([3, 5, 8]):
        table.write_batch(spark.createDataFrame([(1, baskets)], "product_id long, baskets long"), epoch)
    assert [r["baskets"] for r in table.read(spark, before=2).collect()] == [5]
    assert table.is_compacted(spark, 1) and not table.is_compacted(spark, 2)


def test_stream_ingest_exactly_once(spark, tables, tmp_path):
    _, lines = tables

    def start(src):
        qs = jobs.ingest_lines(jobs.line_stream(spark, src, 1), str(tmp_path / "t"), str(tmp_path / "q"), str(tmp_path / "cp"))
        qs[1].awaitTermination()
        return qs[0]

    run_in_two_stops(spark, tmp_path, lines, 4, start)
    got = spark.read.schema(ORDER_LINES_SCHEMA).parquet(str(tmp_path / "t")).collect()
    expected = lines.where(
        F.col("order_id").isNotNull() & F.col("product_id").isNotNull() & (F.col("add_to_cart_order") >= 1)
        & (F.col("reordered").isNull() | F.col("reordered").isin(0, 1))
    ).distinct().collect()
    assert diff(got, expected) == []
    quarantined = spark.read.parquet(str(tmp_path / "q"))
    assert quarantined.where(F.size("broken_rules") == 0).count() == 0
    assert quarantined.count() == lines.count() - lines.where(
        F.col("order_id").isNotNull() & F.col("product_id").isNotNull() & (F.col("add_to_cart_order") >= 1)
        & (F.col("reordered").isNull() | F.col("reordered").isin(0, 1))
    ).count()


def test_stream_ingest_keeps_no_state_and_adds_no_copy(spark, tmp_path):
    rows, table = [(1, 1, 1, 0), (1, 2, 2, None), (2, 1, 1, 1)], str(tmp_path / "t")
    for new in (rows, rows[1:] + [(1, 3, 3, 0)], [(3, None, 1, 0)]):
        spark.createDataFrame(new * 2, ORDER_LINES_SCHEMA).write.mode("append").parquet(str(tmp_path / "src"))
        query, other = jobs.ingest_lines(jobs.line_stream(spark, str(tmp_path / "src")), table, str(tmp_path / "q"), str(tmp_path / "cp"))
        query.awaitTermination()
        other.awaitTermination()
        assert query.lastProgress["stateOperators"] == []
    assert sorted(map(str, map(tuple, spark.read.parquet(table).collect()))) == sorted(map(str, rows + [(1, 3, 3, 0)]))


def test_stream_user_features_orders_after_lines(spark, tables, tmp_path):
    orders, lines = tables
    table = KeyedTable(str(tmp_path / "features"), ["user_id"])
    lines_src, orders_src = tmp_path / "lines", tmp_path / "orders"
    split_files(lines, str(lines_src), 2)
    split_files(orders, str(tmp_path / "orders_staged"), 2)
    orders_src.mkdir()

    def run():
        jobs.maintain_user_features(
            jobs.order_stream(spark, str(orders_src)),
            jobs.line_stream(spark, str(lines_src)),
            str(tmp_path / "order_rows"),
            table,
            str(tmp_path / "cp"),
        ).awaitTermination()

    run()  # lines only: no customer is known yet
    assert table.read(spark).count() == 0 if table.exists(spark) else True
    for folder in sorted((tmp_path / "orders_staged").iterdir()):
        folder.rename(orders_src / folder.name)
        run()
    got = table.read(spark).select(
        "user_id", "total_orders", "avg_basket_size", "reorder_rate", "avg_days_since_prior_order"
    ).collect()
    assert diff(got, features.user_features(orders, lines).collect()) == []


def test_stream_user_features_fills_gaps_from_copies(spark, tmp_path):
    orders = [(1, 7, "prior", 1, 0, 0, None), (1, None, None, 1, 0, 0, 4.0), (2, 7, "prior", 2, 0, 0, 6.0),
              (3, 8, "train", 1, 0, 0, 5.0), (4, 9, "prior", 1, 0, 0, 5.0), (None, 7, "prior", 3, 0, 0, 9.0)]
    lines = [(1, 5, 1, 1), (1, 5, 1, 1), (1, 5, 2, 0), (2, None, 1, None), (2, 6, 2, 1), (3, 5, 1, 0), (None, 5, 1, 1)]
    spark.createDataFrame(orders, ORDERS_SCHEMA).write.parquet(str(tmp_path / "orders"))
    spark.createDataFrame(lines, ORDER_LINES_SCHEMA).write.parquet(str(tmp_path / "lines"))
    table = KeyedTable(str(tmp_path / "features"), ["user_id"])
    jobs.maintain_user_features(
        jobs.order_stream(spark, str(tmp_path / "orders")), jobs.line_stream(spark, str(tmp_path / "lines")),
        str(tmp_path / "order_rows"), table, str(tmp_path / "cp"),
    ).awaitTermination()
    got = table.read(spark).select("user_id", "total_orders", "avg_basket_size", "reorder_rate", "avg_days_since_prior_order")
    assert [tuple(r) for r in got.collect()] == [(7, 2, 1.5, 2 / 3, 5.0)]


def test_compacted_table_reads_the_same(spark, tmp_path):
    table = KeyedTable(str(tmp_path / "t"), ["k"], compact_every=2)
    seen = []
    for epoch, (rows, gone) in enumerate([([(1, "a"), (2, "b")], []), ([(1, "c")], [2]), ([(3, "d")], [1]), ([(2, "e")], [])]):
        upserts = spark.createDataFrame(rows, "k int, v string")
        table.write_batch(upserts, epoch, spark.createDataFrame([(k,) for k in gone], "k int"))
        table.write_batch(upserts, epoch, spark.createDataFrame([(k,) for k in gone], "k int"))  # a replay
        seen.append(sorted(map(tuple, table.read(spark).collect())))
    assert seen == [[(1, "a"), (2, "b")], [(1, "c")], [(3, "d")], [(2, "e"), (3, "d")]]
    snapshot = spark.read.parquet(str(tmp_path / "t" / "snapshots" / "3"))
    assert sorted(map(tuple, snapshot.select("k", "v").collect())) == seen[-1]


def test_rows_of_one_batch_are_read_without_a_shuffle(spark, tmp_path, capsys):
    table = KeyedTable(str(tmp_path / "epoch=9" / "t"), ["k"], partition_by=["part"], compact_every=3)
    batches = [([(None, "a", 0), (2, None, 1)], [(3, 1)]), ([(2, "b", 1)], [(None, 0)]), ([(3, "c", 1)], [])]
    expected = [{(None, "a", 0), (2, None, 1)}, {(2, "b", 1)}, {(2, "b", 1), (3, "c", 1)}]
    for epoch, (rows, gone) in enumerate(batches):
        table.write_batch(spark.createDataFrame(rows, "k int, v string, part int"), epoch, spark.createDataFrame(gone, "k int, part int"))
        found = table.read(spark)
        assert {tuple(r) for r in found.collect()} == expected[epoch]
        found.explain()
        # Only the second read has two versions of a key to choose from; the third has a snapshot.
        assert ("Exchange" in capsys.readouterr().out) == (epoch == 1)
    assert {tuple(r) for r in table.read(spark, F.col("part") == 0).collect()} == set()
