"""CSV export of results and reading them back.

The CSV writer cannot hold arrays, so id arrays are rendered as ``[1, 2]``.
Fields holding commas, quotes or line breaks are quoted with inner quotes
doubled, leading or trailing spaces are kept, and nulls are written as a
backslash followed by ``N`` so that they stay apart from empty strings; names
read back byte for byte. Each result is a folder of part files written from the
executors, not a single file assembled on the driver, and every write replaces
earlier output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import ArrayType, StructType

from basketlab.functions.expressions import render_items

_CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    # Nulls are written as \N so that a quoted empty string reads back as "".
    "nullValue": "\\N",
}


def csv_ready(df: DataFrame) -> DataFrame:
    """Array columns rendered as bracketed text; other columns unchanged."""
    cols = []
    for field in df.schema.fields:
        if isinstance(field.dataType, ArrayType):
            cols.append(render_items(field.name).alias(field.name))
        else:
            cols.append(df[field.name])
    return df.select(*cols)


def write_csv(df: DataFrame, path: str) -> None:
    """Writes ``df`` as a CSV folder with a header, replacing earlier output."""
    csv_ready(df).write.mode("overwrite").options(**_CSV_OPTIONS).csv(path)


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Reads a folder written by ``write_csv`` with an explicit schema."""
    return spark.read.schema(schema).options(**_CSV_OPTIONS).option("multiLine", "true").csv(path)
