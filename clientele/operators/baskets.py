"""Product groups that are bought together."""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clientele.session import materialize

#: A set of groups is frequent if one basket in so many holds all of it.
ONE_IN = 1000


def groups_bought_together(baskets: DataFrame, one_in: int = ONE_IN) -> DataFrame:
    """For each frequent set of groups and each group in it, how the others lead to that one.

    ``baskets`` has a ``basket`` and a ``category`` per line; repeats and null
    categories change nothing. ``confidence`` is the share of baskets with all
    of ``bought`` that also hold ``also_bought``; ``lift`` compares it with the
    share among all baskets.
    """
    rows = materialize(
        baskets.where("category is not null and basket is not null")
        .groupBy("basket").agg(F.collect_set("category").alias("items")).select("items")
    )
    n = rows.count()
    needed = -(-n // one_in)
    # Half a basket less, so that rounding can't ask for one more.
    model = FPGrowth(minSupport=max(0.0, (needed - 0.5) / n) if n else 1.0).fit(rows)
    sets = materialize(model.freqItemsets.select(F.array_sort("items").alias("items"), F.col("freq").alias("baskets")))
    rules = sets.where("size(items) > 1").select("items", "baskets", F.explode("items").alias("also_bought"))
    rules = rules.withColumn("bought", F.array_remove("items", F.col("also_bought"))).drop("items")
    known = sets.select(F.col("items").alias("bought"), F.col("baskets").alias("with_rest"))
    single = sets.where("size(items) = 1").select(F.col("items")[0].alias("also_bought"), F.col("baskets").alias("with_group"))
    confidence = F.col("baskets") / F.col("with_rest")
    return rules.join(known, "bought").join(single, "also_bought").select(
        "bought", "also_bought", "baskets", confidence.alias("confidence"), (confidence * n / F.col("with_group")).alias("lift")
    )
