"""Silhouettes against all pairs of points, histories cut in halves, and the published CSV files."""

import os

import duckdb
import numpy as np
import pytest

from basketlab.operators.silhouette import silhouettes
from basketlab.plans import segment_studies
from basketlab.sources import read_order_lines, read_orders

from .compare import diff


def plain_silhouettes(points, labels):
    distance = ((points[:, None] - points) ** 2).sum(2)
    for i, own in enumerate(labels):
        means = {c: distance[i, labels == c].mean() for c in set(labels.tolist()) - {own}}
        size = (labels == own).sum()
        a, b = distance[i, labels == own].sum() / max(size - 1, 1), min(means.values())
        yield 0.0 if size == 1 or a == b == 0 else (b - a) / max(a, b)


def test_silhouettes_equal_those_of_all_pairs(spark):
    draw = np.random.default_rng(2)
    points = draw.normal(size=(60, 2)).round(1)
    labels = draw.integers(0, 3, 60)
    points[:5], labels[:5] = 0.1, 3  # equal points
    points[5:7], labels[5:7] = 0.1, (4, 5)  # alone, at the same place
    rows = [(i, *p.tolist(), int(c)) for i, (p, c) in enumerate(zip(points, labels))]
    frame = spark.createDataFrame(rows, "user_id int, x double, y double, cluster int")
    got = {r.user_id: r.silhouette for r in silhouettes(frame, ["x", "y"]).collect()}
    assert [got[i] for i in range(60)] == pytest.approx(list(plain_silhouettes(points, labels)))
    one = silhouettes(frame.where("cluster = 1"), ["x", "y"]).select("silhouette").distinct().collect()
    assert [r.silhouette for r in one] == [None]


def test_quality_covers_the_customers_of_the_segmentation(spark, data_root, capsys):
    got = segment_studies.segment_quality(spark, os.path.join(data_root, "sf0.001")).collect()
    assert len({r.user_id for r in got}) == len(got) and all(-1 <= r.silhouette <= 1 for r in got)
    assert "mean_silhouette" in capsys.readouterr().out


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_halves_have_the_features_of_their_own_orders(spark, data_root, folder, capsys):
    data_dir = os.path.join(data_root, folder)
    con = duckdb.connect()
    for table in ("shop_orders", "order_products_prior"):
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM '{data_dir}/{table}.parquet'")
    expected = con.execute(segment_studies.HALF_HISTORY_FEATURES_SQL).fetchall()
    got = segment_studies.half_history_features(read_orders(spark, data_dir), read_order_lines(spark, data_dir))
    assert diff(got.collect(), expected) == []
    moves = segment_studies.segment_migration(spark, data_dir)
    assert diff(moves.drop("cluster").collect(), expected) == []
    clusters = {}
    for r in moves.collect():
        clusters.setdefault(tuple(r)[2:6], set()).add(r.cluster)
    assert all(len(found) == 1 for found in clusters.values()) and "late" in capsys.readouterr().out


FILES = {
    "orders": "order_id,user_id,eval_set,order_number,order_dow,order_hour_of_day,days_since_prior_order\n1,7,prior,1,0,9,\n1,7,prior,1,0,9,\n2,,,1,0,9,NaN\n",
    "order_products__prior": "order_id,product_id,add_to_cart_order,reordered\n1,1,1,0\n1,1,1,0\n1,2,2,\n3,,1,0\n",
    "order_products__train": "order_id,product_id,add_to_cart_order,reordered\n2,3,1,1\n1,1,1,0\n",
    "products": 'product_id,product_name,aisle_id,department_id\n1,"Pan 9"", ""Round""\r\n two lines ",1,1\n2,"",2,\n3,,9,2\n',
    "aisles": 'aisle_id,aisle\n1," Käse, frisch"\n2,\n',
    "departments": 'department_id,department\n1,""\n2,BAKERY\n',
}
