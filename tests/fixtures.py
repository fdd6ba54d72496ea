"""Small hand-made inputs with known answers (all values made up for the tests)."""

import datetime as dt

from pyspark.sql import types as T

D = dt.date

TX_SCHEMA = T.StructType(
    [
        T.StructField("customer_id", T.StringType()),
        T.StructField("article_id", T.StringType()),
        T.StructField("price", T.DoubleType()),
        T.StructField("date", T.DateType()),
        T.StructField("category", T.StringType()),
        T.StructField("sales_channel_id", T.IntegerType()),
    ]
)

# Transactions covering duplicates, window edges, null categories, old and late days.
F1_ROWS = [
    ("1", "a", 10.0, D(2020, 6, 1), "Shoes", 1),
    ("1", "a", 10.0, D(2020, 6, 1), "Shoes", 1),
    ("1", "b", 30.0, D(2020, 6, 30), "Tops", 1),
    ("1", "b", 50.0, D(2020, 9, 22), "Tops", 2),
    ("2", "c", 25.0, D(2017, 1, 15), "Bags", 1),
    ("3", "d", 5.0, D(2020, 5, 1), None, 1),
    ("3", "d", 7.0, D(2020, 7, 1), None, 2),
    ("4", "b", 40.0, D(2020, 8, 1), "Tops", 1),
    ("5", "a", 20.0, D(2020, 3, 1), "Shoes", 1),
    ("5", "c", 60.0, D(2020, 9, 25), "Bags", 2),
]

F1_FEATURES = [
    ("1", 0, 4, 100.0, 2, 25.0, "Shoes"),
    ("2", 1346, 1, 25.0, 1, 25.0, "Bags"),
    ("3", 83, 2, 12.0, 0, 6.0, None),
    ("4", 52, 1, 40.0, 1, 40.0, "Tops"),
    ("5", -3, 2, 80.0, 2, 40.0, "Bags"),
]

F1_TRAINING = [
    ("1", 0, 3, 50.0, 2, 50.0),
    ("2", 1262, 1, 25.0, 1, 0.0),
    ("3", 60, 1, 5.0, 0, 7.0),
    ("5", 121, 1, 20.0, 1, 0.0),
]


def f1_transactions(spark):
    return spark.createDataFrame(F1_ROWS, TX_SCHEMA)
