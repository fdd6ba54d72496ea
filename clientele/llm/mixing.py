"""Mixing sources to target weights by capped water-filling.

Each source gets its weighted share of the mixture, but never more than a
maximum number of epochs of its own text; what a capped source cannot take is
shared again among the others until no target is above its cap. A target is
then met by repeating the whole source and drawing a seeded part of it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clientele.llm import words
from clientele.llm.tables import corpus_table
from clientele.operators.keys import number_rows
from clientele.session import materialize, scratch_path

MAX_EPOCHS = 3.0
WEIGHTS = (5.0, 2.0, 1.0)
SEED = 8
#: A source is split by hash into parts of about so many documents, at most PARTS at a time.
PART_ROWS = 256
PARTS = 1024


def water_fill(sources: DataFrame, total: float, max_epochs: float) -> DataFrame:
    """Add ``target`` to ``sources (source, source_size, weight)``.

    Targets are in proportion to ``weight`` and sum to ``total``, each at most
    ``max_epochs * source_size``. If all caps together are below the total,
    every source is at its cap. The level, the target for a weight of one,
    rises as capped sources leave their excess; each round is one aggregation.
    """
    cap, level, capped = F.col("source_size") * float(max_epochs), 0.0, -1
    weighted = F.col("weight") > 0
    while True:
        full = cap < F.col("weight") * level
        sums = sources.where(weighted).agg(
            F.count_if(full).alias("n"), F.sum(F.when(full, cap).otherwise(0.0)).alias("taken"),
            F.sum(F.when(full, 0.0).otherwise(F.col("weight"))).alias("open"),
        ).first()
        if sums["n"] == capped:
            break
        capped = sums["n"]
        level = (total - sums["taken"]) / sums["open"] if sums["open"] else float("inf")
    return sources.withColumn("target", F.when(weighted, F.least(cap, F.col("weight") * level)).otherwise(0.0))


def cyclic_weights(sources: DataFrame) -> DataFrame:
    """Add ``weight``: 5, 2, 1, repeating, for sources in code-point order with null last."""
    ranked = number_rows(sources, [F.asc_nulls_last("source")], "rank")
    weight = F.get(F.array(*map(F.lit, WEIGHTS)), F.col("rank") % len(WEIGHTS))
    return ranked.withColumn("weight", weight).drop("rank")


def _saved(figures: DataFrame) -> DataFrame:
    """Write a table and read it back, so that joins know its size: Spark broadcasts it only if small."""
    path = scratch_path(figures.sparkSession, "mixture")
    figures.write.parquet(path)
    return figures.sparkSession.read.parquet(path)


def _sizes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row, texts in words.blocks(batch.column("text")):
            part = batch.slice(row, len(texts))
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), part.column("source"), pa.array(words.count(texts))],
                names=["doc_id", "source", "size"],
            )


def _order(seed: int) -> Column:
    """The seeded order in which documents of a source are drawn."""
    return F.xxhash64(F.lit(seed), F.col("doc_id")).alias("place")


PART = "pmod(place, parts)"
INNER = "shiftrightunsigned(place, 12) % inner_parts"


def _crossing(parts: DataFrame, part: str) -> DataFrame:
    """The part of each source in which the running size passes what is needed."""
    before = F.sum("part_size").over(Window.partitionBy("source").orderBy(part)) - F.col("part_size")
    return parts.withColumn("before", before).where("before <= needed and needed < before + part_size")


def _fill(group: pd.DataFrame) -> pd.DataFrame:
    """Draw documents that together come closest to what a source still needs.

    From each start in the seeded order in turn, every document that still fits is taken.
    """
    group = group[group["size"] > 0].sort_values(["place", "doc_id"])
    ids, sizes, needed = group["doc_id"].tolist(), group["size"].tolist(), group["needed"].max()
    best, least = [], needed
    for first in range(len(ids)):
        taken, left = [], needed
        for i in (*range(first, len(ids)), *range(first)):
            if sizes[i] <= left:
                taken.append(ids[i])
                left -= sizes[i]
        if left < least:
            best, least = taken, left
        if left < 1:
            break
    return pd.DataFrame({"doc_id": best}, dtype="int64")


def _of_source(rows: DataFrame, figures: DataFrame, how: str = "inner") -> DataFrame:
    """Add what is known of each row's source; ``figures`` has a row per source."""
    figures = figures.withColumnRenamed("source", "known")
    return rows.join(figures, F.col("source").eqNullSafe(F.col("known")), how).drop("known")


class Mixture:
    """How often each document of a table is taken.

    ``sources`` has a row per source: ``source, source_size, target`` and where
    its seeded part ends. There may be many sources, such as web hosts: they
    are never collected, and their figures are broadcast only if small.
    """

    def __init__(self, docs: DataFrame, weigh=cyclic_weights, max_epochs: float = MAX_EPOCHS, seed: int = SEED):
        self.seed = seed
        texts = docs.select(
            F.col("doc_id").cast("bigint"), F.col("source").cast("string"), F.col("text").cast("string")
        )
        self.rows = materialize(texts.mapInArrow(_sizes, "doc_id bigint, source string, size bigint"))
        totals = self.rows.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("n"))
        weighed = _saved(weigh(totals))
        total = weighed.agg(F.sum("source_size")).first()[0] or 0
        epochs = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
        wanted = _saved(
            water_fill(weighed, total, max_epochs)
            .withColumn("epochs", epochs.cast("int"))
            .select(
                "source", "source_size", "target", "epochs",
                (F.col("target") - F.col("epochs") * F.col("source_size")).alias("needed"),
                F.least(F.lit(PARTS), F.ceil(F.col("n") / PART_ROWS)).cast("int").alias("parts"),
            )
        )

        sums = (F.sum("size").alias("part_size"), F.count("*").alias("n"), F.first("needed").alias("needed"))
        rows = _of_source(self.rows.withColumn("place", _order(seed)), wanted.select("source", "needed", "parts"))
        rows = rows.withColumn("part", F.expr(PART))
        outer = _saved(
            _crossing(rows.groupBy("source", "part").agg(*sums), "part").select(
                "source", F.col("part").alias("end"), F.ceil(F.col("n") / PART_ROWS).cast("int").alias("inner_parts"),
                (F.col("needed") - F.col("before")).alias("needed"),
            )
        )
        rows = _of_source(rows.drop("needed"), outer).where("part = end").withColumn("inner", F.expr(INNER))
        inner = _saved(
            _crossing(rows.groupBy("source", "inner").agg(*sums), "inner").select(
                "source", F.col("inner").alias("inner_end"), (F.col("needed") - F.col("before")).alias("needed")
            )
        )
        last = _of_source(rows.drop("needed"), inner).where("inner = inner_end")

        def fill(group: pd.DataFrame) -> pd.DataFrame:
            return _fill(group)

        self.last = _saved(
            last.select("source", "doc_id", "size", "place", "needed")
            .groupBy("source").applyInPandas(fill, "doc_id bigint").distinct()
        )
        ends = _of_source(outer.drop("needed"), inner.drop("needed"))
        self.sources = _saved(_of_source(wanted.drop("needed"), ends, "left"))

    def copies(self, docs: DataFrame) -> DataFrame:
        """``docs`` as struct ``document``, with its source's figures and the number of ``copies`` taken."""
        drawn = F.expr(f"{PART} < end or {PART} = end and {INNER} < inner_end") | F.col("last").isNotNull()
        rows = docs.select(
            F.struct("*").alias("document"), _order(self.seed),
            F.col("doc_id").cast("bigint").alias("id"), F.col("source").cast("string").alias("source"),
        )
        last = self.last.select(F.col("doc_id").alias("last"))
        return (
            _of_source(rows, self.sources)
            .join(last, F.col("id") == F.col("last"), "left")
            .select(
                "document", "source_size", "target",
                (F.col("epochs") + F.coalesce(drawn, F.lit(False)).cast("int")).alias("copies"),
            )
        )


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words taken from each document for a mixture as large as the corpus."""
    mixture = Mixture(corpus_table(spark, data_dir, "documents"))
    return mixture.copies(mixture.rows).select(
        "document.doc_id", "document.size", "source_size", "target",
        (F.col("copies") * F.col("document.size")).alias("taken"), "copies", "document.source",
    )


def mix_documents(docs: DataFrame) -> DataFrame:
    """The mixture itself: every document as often as it is taken, with all its columns.

    Null and empty texts count no words; they are repeated with the rest of their
    source. Documents without a source form one of their own. Rows that repeat an
    id are drawn together.
    """
    taken = Mixture(docs).copies(docs).where("copies > 0")
    return taken.select("document", F.explode(F.sequence(F.lit(1), "copies"))).select("document.*")
