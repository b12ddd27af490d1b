"""A hand-made grocery dataset small enough to check by hand.

Odd rows on purpose: order 40's only order has no lines, order 7 is a train
order, product 99 is missing from the catalog, and two names hold a comma and
a doubled quote. The names are invented for the tests.
"""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from basketlab.sources.schemas import ORDER_LINES_SCHEMA, ORDERS_SCHEMA, PRODUCTS_SCHEMA
from basketlab.sources.tables import read_csv_table

ORDERS_CSV = """order_id,user_id,eval_set,order_number,order_dow,order_hour_of_day,days_since_prior_order
1,10,prior,1,0,9,
2,10,prior,2,0,10,7
3,10,prior,3,0,11,14
4,20,prior,1,3,12,
5,30,prior,1,4,13,
6,30,prior,2,6,14,30
7,30,train,3,4,15,5
8,40,prior,2,1,16,3
"""

LINES_CSV = """order_id,product_id,add_to_cart_order,reordered
1,1,1,0
1,2,2,0
1,3,3,0
2,1,1,1
2,2,2,1
2,3,3,1
3,1,1,1
3,2,2,1
4,1,1,0
4,4,2,0
5,2,1,0
6,4,1,0
6,99,2,0
"""

PRODUCTS_CSV = '''product_id,product_name,aisle_id,department_id
1,Rye Bread,1,1
2,"Figs, Dried",5,6
3,"Pan 9"", Round",3,4
4,Oat Milk,2,2
'''


def _write(tmp: Path, name: str, text: str) -> str:
    path = tmp / f"{name}.csv"
    path.write_text(text, encoding="utf-8")
    return str(path)


def load(spark: SparkSession, tmp: Path, extra_lines: str = "") -> tuple[DataFrame, DataFrame, DataFrame]:
    """(orders, lines, products) read from CSV text through the library's CSV reader."""
    orders = read_csv_table(spark, _write(tmp, "orders", ORDERS_CSV), ORDERS_SCHEMA)
    lines = read_csv_table(spark, _write(tmp, "lines", LINES_CSV + extra_lines), ORDER_LINES_SCHEMA)
    products = read_csv_table(spark, _write(tmp, "products", PRODUCTS_CSV), PRODUCTS_SCHEMA)
    return orders, lines, products
