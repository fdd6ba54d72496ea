"""Removing repeated runs of lines, found by winnowing.

From every stretch of whole lines with ``RUN_CHARS`` characters the line with
the least hash is selected. A run that long holds such a stretch, so a run that
stands in two places has a selected line, its fingerprint, in both. Places of
fingerprints are joined, and where one stands twice the match is extended both
ways: all stretches that reach the fingerprint, onwards or back, are compared
with the first place where the whole stretch is equal. Every line of a run lies
in one of them, so later runs are removed whole, without comparing documents in
pairs. Everything is DataFrame code.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clientele.llm.tables import corpus_table
from clientele.session import materialize

RUN_CHARS = 200
_DOC = ["doc_id", "version"]


def _versioned(docs: DataFrame) -> DataFrame:
    return docs.withColumn("version", F.xxhash64(F.col("text").cast("string")))


def line_table(docs: DataFrame, marks: DataFrame | None = None) -> DataFrame:
    """Every line of each document once, with two hashes and its length.

    ``marks (doc_id, version, line)`` names lines for which ``marked`` is true.
    """
    lines = (
        _versioned(docs.select("doc_id", F.col("text").cast("string")))
        .select(*_DOC, F.posexplode(F.split("text", "\n")).alias("line", "content"))
        .select(
            *_DOC, "line", F.xxhash64("content").alias("hash"), F.xxhash64(F.lit(1), "content").alias("check"),
            F.length(F.trim("content")).alias("chars"), F.lit(False).alias("marked"),
        )
    )
    if marks is not None:
        lines = lines.unionByName(marks.withColumn("marked", F.lit(True)), allowMissingColumns=True)
    once = (F.max(name).alias(name) for name in ("hash", "check", "chars", "marked"))
    return lines.repartition(*_DOC).groupBy(*_DOC, "line").agg(*once)


def fingerprints(lines: DataFrame, run_chars: int = RUN_CHARS) -> DataFrame:
    """Window minima: ``doc_id, version, line, hash`` of the least line of any stretch of ``run_chars``.

    Of equal lines in a stretch the first is selected. Blank lines never are.
    """
    document = Window.partitionBy(*_DOC)
    before = F.sum("chars").over(document.orderBy("line")) - F.col("chars")
    stretch = document.orderBy("before").rangeBetween(0, run_chars - 1)
    return (
        lines.withColumn("before", before.cast("bigint"))
        .withColumn("least", F.min(F.when(F.col("chars") > 0, F.struct("hash", "line"))).over(stretch))
        .withColumn("left", F.sum("chars").over(document) - F.col("before"))
        .where(F.col("left") >= run_chars)
        .select(*_DOC, "least.line", "least.hash")
        .distinct()
    )


def _stretches(lines: DataFrame, run_chars: int, step: int) -> DataFrame:
    """The shortest stretch of ``run_chars`` from each line, onwards (``step`` 1) or back (-1).

    Returns ``doc_id, version, first_line, last_line, stretch, check`` for
    stretches with a marked line, the last two being hashes of all their lines.
    Lines with less text ahead have no stretch. Blank lines are hashed together
    with the next line that has text, so many of them in a row cost no more
    than other lines.
    """
    document = Window.partitionBy(*_DOC)
    ahead = F.col("line") * step
    walked = F.sum("chars").over(document.orderBy(ahead)) - F.col("chars")
    same = Window.partitionBy(*_DOC, "walked")
    from_text = same.orderBy(-ahead)
    reach = document.orderBy("walked")
    stretch = reach.rangeBetween(0, run_chars - 1)
    start = F.struct(*(F.bit_xor(F.xxhash64("nth", name)).over(from_text).alias(name) for name in ("hash", "check")))
    rows = (
        lines.withColumn("walked", walked.cast("bigint"))
        .withColumn("nth", F.row_number().over(from_text))
        .withColumn("start", start)
        .withColumn("whole", F.when(F.col("nth") == F.count("*").over(same), F.col("start")))
        .withColumn("rest", F.collect_list("whole").over(reach.rangeBetween(1, run_chars - 1)))
        .withColumn("end", F.max(ahead).over(stretch) * step)
        .withColumn("matched", F.max("marked").over(stretch))
        .withColumn("left", F.sum("chars").over(document) - F.col("walked"))
        .where((F.col("left") >= run_chars) & F.col("matched"))
    )
    return rows.select(
        *_DOC, F.least("line", "end").alias("first_line"), F.greatest("line", "end").alias("last_line"),
        F.xxhash64(F.lit(step), "start", "rest").alias("stretch"),
        F.xxhash64(F.lit(2 * step), "start", "rest").alias("check"),
    )


def repeated_runs(docs: DataFrame, run_chars: int = RUN_CHARS) -> DataFrame:
    """Later copies of runs of lines: ``doc_id, version, first_line, last_line``.

    Documents are ordered by id, and lines by their place. A line is in a run
    if it belongs to equal lines of ``run_chars`` characters or more that also
    stand in an earlier place. Runs of a document do not overlap.
    """
    picked = materialize(fingerprints(line_table(docs), run_chars))
    twice = picked.groupBy("hash").count().where("count > 1").select("hash")
    lines = line_table(docs, picked.join(twice, "hash").drop("hash"))
    stretches = materialize(_stretches(lines, run_chars, 1).unionByName(_stretches(lines, run_chars, -1)))
    whole, place = ["stretch", "check"], F.struct(*_DOC, "first_line")
    first = materialize(
        stretches.groupBy(*whole).agg(F.count("*").alias("n"), F.min(place).alias("first")).where("n > 1").drop("n")
    )
    later = stretches.join(first, whole).where(F.col("first") < place).select(*_DOC, "first_line", "last_line")
    in_order = Window.partitionBy(*_DOC).orderBy("first_line", "last_line")
    covered = F.max("last_line").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    return (
        later.withColumn("starts", F.when(F.col("first_line") <= covered + 1, 0).otherwise(1))
        .withColumn("run", F.sum("starts").over(in_order.rowsBetween(Window.unboundedPreceding, 0)))
        .groupBy(*_DOC, "run")
        .agg(F.min("first_line").alias("first_line"), F.max("last_line").alias("last_line"))
        .drop("run")
    )


def remove_repeated_lines(docs: DataFrame, run_chars: int = RUN_CHARS) -> DataFrame:
    """Each row of ``docs`` with ``text`` as left after removal, ``n_lines`` and ``n_removed``.

    The first place of a repeated run stays. A null text stays null and has no
    lines; the text of a document whose lines are all removed is empty. Rows
    with equal id and text are one document and get the same result.
    """
    runs = materialize(
        repeated_runs(docs, run_chars).groupBy(*_DOC).agg(F.collect_list(F.struct("first_line", "last_line")).alias("runs"))
    )
    found = _versioned(docs.select("doc_id", F.col("text").cast("string"))).join(runs, _DOC, "left")
    parts = F.split("text", "\n")

    def stays(_, i):
        return ~F.exists("runs", lambda run: i.between(run["first_line"], run["last_line"]))

    kept = F.when(F.col("runs").isNull(), parts).otherwise(F.filter(parts, stays))
    n_lines = F.when(F.col("text").isNull(), 0).otherwise(F.size(parts))
    return found.select("doc_id", "text", n_lines.alias("n_lines"), kept.alias("kept")).select(
        "doc_id",
        F.array_join("kept", "\n").alias("text"),
        "n_lines",
        (F.col("n_lines") - F.when(F.col("kept").isNull(), 0).otherwise(F.size("kept"))).alias("n_removed"),
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents without the runs of lines that stand in an earlier place."""
    return remove_repeated_lines(corpus_table(spark, data_dir, "documents"))
