"""Declared schemas of the grocery tables.

Reading with a declared schema avoids inference, keeps the narrow types
(smallint, tinyint, float) and makes a malformed file fail loudly instead of
changing column types.
"""

from pyspark.sql.types import (
    ByteType,
    FloatType,
    LongType,
    ShortType,
    StringType,
    StructField,
    StructType,
)

ORDERS_SCHEMA = StructType(
    [
        StructField("order_id", LongType()),
        StructField("user_id", LongType()),
        StructField("eval_set", StringType()),
        StructField("order_number", ShortType()),
        StructField("order_dow", ByteType()),
        StructField("order_hour_of_day", ByteType()),
        StructField("days_since_prior_order", FloatType()),
    ]
)

ORDER_LINES_SCHEMA = StructType(
    [
        StructField("order_id", LongType()),
        StructField("product_id", LongType()),
        StructField("add_to_cart_order", ShortType()),
        StructField("reordered", ByteType()),
    ]
)

PRODUCTS_SCHEMA = StructType(
    [
        StructField("product_id", LongType()),
        StructField("product_name", StringType()),
        StructField("aisle_id", LongType()),
        StructField("department_id", LongType()),
    ]
)

AISLES_SCHEMA = StructType([StructField("aisle_id", LongType()), StructField("aisle", StringType())])

DEPARTMENTS_SCHEMA = StructType([StructField("department_id", LongType()), StructField("department", StringType())])

ORDER_COLUMNS = [f.name for f in ORDERS_SCHEMA.fields]
LINE_COLUMNS = [f.name for f in ORDER_LINES_SCHEMA.fields]
PRODUCT_COLUMNS = [f.name for f in PRODUCTS_SCHEMA.fields]
