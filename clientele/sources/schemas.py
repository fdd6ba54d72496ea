"""Declared schemas of the raw exports and of the canonical tables.

Ids are text: article ids carry a leading zero and customer ids are hex
digests, so no reader may infer numbers from them.
"""

from pyspark.sql import types as T

PURCHASE_LINES = T.StructType(
    [
        T.StructField("t_dat", T.StringType()),
        T.StructField("customer_id", T.StringType()),
        T.StructField("article_id", T.StringType()),
        T.StructField("price", T.DoubleType()),
        T.StructField("sales_channel_id", T.IntegerType()),
    ]
)

SHOPPERS = T.StructType(
    [
        T.StructField("customer_id", T.StringType()),
        T.StructField("age", T.IntegerType()),
        T.StructField("club_member_status", T.StringType()),
        T.StructField("newsletter_frequency", T.StringType()),
        T.StructField("postal_code", T.StringType()),
    ]
)

ARTICLES = T.StructType(
    [
        T.StructField("article_id", T.StringType()),
        T.StructField("product_code", T.LongType()),
        T.StructField("prod_name", T.StringType()),
        T.StructField("product_type_name", T.StringType()),
        T.StructField("product_group_name", T.StringType()),
        T.StructField("colour_name", T.StringType()),
        T.StructField("department_name", T.StringType()),
        T.StructField("detail_desc", T.StringType()),
    ]
)

SEGMENT_CENTERS = T.StructType(
    [
        T.StructField("center_id", T.IntegerType()),
        T.StructField("center", T.ArrayType(T.DoubleType())),
    ]
)

# Canonical tables produced by ingest.
TRANSACTIONS = T.StructType(
    [
        T.StructField("customer_id", T.StringType()),
        T.StructField("article_id", T.StringType()),
        T.StructField("price", T.DoubleType()),
        T.StructField("date", T.DateType()),
        T.StructField("category", T.StringType()),
        T.StructField("sales_channel_id", T.IntegerType()),
    ]
)

CUSTOMERS = T.StructType(
    [
        T.StructField("customer_id", T.StringType()),
        T.StructField("age", T.IntegerType()),
        T.StructField("club_member_status", T.StringType()),
    ]
)

RFM = T.StructType(
    [
        T.StructField("customer_id", T.StringType()),
        T.StructField("recency", T.IntegerType()),
        T.StructField("frequency", T.LongType()),
        T.StructField("monetary", T.DoubleType()),
    ]
)
