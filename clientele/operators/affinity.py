"""How well categories that a customer has not bought yet would suit it."""

from __future__ import annotations

from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clientele import settings
from clientele.operators import keys
from clientele.session import materialize

RANK, ROUNDS, REGULARIZATION, WEIGHT = 8, 10, 0.1, 2.0


def category_affinity(
    counts: DataFrame, later: DataFrame | None = None, rank: int = RANK, seed: int = settings.SEED
) -> DataFrame:
    """``customer_id, category, score, bought_later`` for every category a customer of ``counts`` lacks.

    ``counts`` has the ``lines`` of each customer and category. Both get a few
    hidden traits, fitted so that their products tell what was bought (implicit
    matrix factorisation); a customer's score for another category is that
    product. ``bought_later`` tells whether ``later (customer_id, category)``
    has the pair. An empty table has no scores.

    There are far more scores than purchases, so all that a score needs is
    gathered in one row per customer first, and scores are never shuffled.
    """
    spark = counts.sparkSession
    categories = materialize(keys.dense_keys(counts, "category", "item"))
    if categories.isEmpty():
        return spark.createDataFrame([], "customer_id string, category string, score double, bought_later boolean")
    profiles = counts.where("customer_id is not null").groupBy("customer_id").agg(
        F.collect_list(F.struct("category", "lines")).alias("bought")
    )
    customers = materialize(keys.number_rows(profiles, [F.asc("customer_id")], "user"))
    ratings = customers.select("user", F.inline("bought")).join(categories, "category").select(
        F.col("user").cast("int"), F.col("item").cast("int"), F.ln(F.col("lines") + 1).cast("float").alias("rating")
    )
    model = ALS(
        userCol="user", itemCol="item", ratingCol="rating", implicitPrefs=True, rank=rank, maxIter=ROUNDS,
        regParam=REGULARIZATION, alpha=WEIGHT, seed=seed,
    ).fit(materialize(ratings))
    traits = model.itemFactors.join(categories, F.col("id") == F.col("item")).agg(  # a row per product group
        F.collect_list(F.struct("category", "features")).alias("offers")
    )
    if later is None:
        later = spark.createDataFrame([], "customer_id string, category string")
    following = later.groupBy("customer_id").agg(F.collect_set("category").alias("later"))
    users = model.userFactors.join(customers, F.col("id") == F.col("user")).join(following, "customer_id", "left")
    return users.crossJoin(F.broadcast(traits)).select(
        "customer_id", "features", "later",
        F.explode(F.filter("offers", lambda o: ~F.array_contains("bought.category", o["category"]))).alias("offer"),
    ).select(
        "customer_id", "offer.category",
        F.aggregate(
            F.zip_with("features", "offer.features", lambda a, b: a.cast("double") * b), F.lit(0.0), lambda total, x: total + x
        ).alias("score"),
        F.coalesce(F.array_contains("later", F.col("offer.category")), F.lit(False)).alias("bought_later"),
    )
