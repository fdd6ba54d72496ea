"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clientele.session import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """Map every ``id`` named in ``links (a, b)`` to its ``component``.

    The component is the smallest id reachable. Each round sends the smallest
    known label over every link and then follows each label to its own label,
    which doubles the distance covered. Labels are checkpointed every round;
    a node with very many links only ever meets joins that adaptive execution
    can split and minima that are combined before the shuffle.
    """
    both = materialize(
        links.select("a", "b").unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct()
    )
    labels = materialize(both.select(F.col("a").alias("id")).distinct().withColumn("component", F.col("id")))
    while True:
        heard = (
            both.join(labels, both["a"] == labels["id"])
            .groupBy(F.col("b").alias("id"))
            .agg(F.min("component").alias("heard"))
        )
        nearer = materialize(
            labels.join(heard, "id", "left").select(
                "id", F.col("component").alias("before"), F.least("component", "heard").alias("component")
            )
        )
        roots = nearer.select(F.col("id").alias("component"), F.col("component").alias("root"))
        moved = materialize(
            nearer.join(roots, "component").select(
                "id", F.col("root").alias("component"), (F.col("root") != F.col("before")).alias("moved")
            )
        )
        labels = moved.select("id", "component")
        if moved.where("moved").isEmpty():
            return labels
