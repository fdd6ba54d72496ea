"""Raw CSV exports, read by header name with every field as text.

Schema inference would turn ``0108775015`` into a number and lose the
leading zero, and a partial positional schema would silently bind the wrong
column when an export gains a column. So every field is read as a string
and the needed columns are picked by their header name, then cast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# RFC 4180 quoting: fields holding commas, quotes or line breaks are quoted
# and a quote inside a field is doubled. Surrounding spaces are data.
CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
    "mode": "FAILFAST",
}


def read_export(
    spark: SparkSession,
    path: str,
    columns: dict[str, T.DataType],
    multiline: bool = False,
) -> DataFrame:
    """Read a CSV export and return ``columns`` (name -> type) by header name.

    ``multiline`` must be set when quoted fields may hold line breaks; such a
    file is read by one task per file, so keep it for bounded exports (the
    article catalogue) and write large exports one record per line.
    """
    raw = (
        spark.read.options(**CSV_OPTIONS)
        .option("multiLine", "true" if multiline else "false")
        .option("inferSchema", "false")
        .csv(path)
    )
    missing = [c for c in columns if c not in raw.columns]
    if missing:
        raise ValueError(f"export {path} lacks columns {missing}")
    return raw.select(*[F.col(c).cast(t).alias(c) for c, t in columns.items()])


def read_article_export(spark: SparkSession, path: str) -> DataFrame:
    """Article id and product group of an article export, ids kept as text."""
    df = read_export(
        spark,
        path,
        {"article_id": T.StringType(), "product_group_name": T.StringType()},
        multiline=True,
    )
    return df.withColumnRenamed("product_group_name", "category")


def read_purchase_export(spark: SparkSession, path: str) -> DataFrame:
    """The columns of a purchase-line export that ingest uses."""
    return read_export(
        spark,
        path,
        {
            "t_dat": T.StringType(),
            "customer_id": T.StringType(),
            "article_id": T.StringType(),
            "price": T.DoubleType(),
            "sales_channel_id": T.IntegerType(),
        },
    )


def read_shopper_export(spark: SparkSession, path: str) -> DataFrame:
    """The columns of a shopper export that ingest keeps."""
    return read_export(
        spark,
        path,
        {
            "customer_id": T.StringType(),
            "age": T.IntegerType(),
            "club_member_status": T.StringType(),
        },
    )


def write_export(df: DataFrame, path: str) -> None:
    """Write ``df`` as CSV with a header, quoting only where needed.

    Nulls become empty fields and empty strings a quoted ``""``, so the two
    stay distinct on the way back.
    """
    (
        df.write.mode("overwrite")
        .options(**{k: v for k, v in CSV_OPTIONS.items() if k != "mode"})
        .option("emptyValue", '""')
        .csv(path)
    )
