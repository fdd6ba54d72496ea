"""Tables that are updated in numbered steps, each a plain Parquet folder.

Small tables are kept as whole versions: an update reads the version before it and
writes a new one. Tables that grow with the data are kept as changes: an update
writes its own rows, and readers merge what is stored, so the cost of an update
follows its size and not the table's. Either way readers see complete updates only,
and an update that is repeated after a failure ends the same. Earlier folders are
never deleted here.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: So many stored changes are merged into one folder, so many of these into a larger one, and so on.
MERGED_AT_ONCE = 16


def _path(table: str, version: int) -> str:
    return f"{table.rstrip('/')}/version={version}"


def stored_versions(spark: SparkSession, table: str) -> list[int]:
    """Numbers of all complete versions, in order."""
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs
    folder = hadoop.Path(table)
    files = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not files.exists(folder):
        return []
    found = [s.getPath() for s in files.listStatus(folder) if s.getPath().getName().startswith("version=")]
    return sorted(int(p.getName().split("=")[1]) for p in found if files.exists(hadoop.Path(p, "_SUCCESS")))


def merge_version(
    changed: DataFrame, table: str, schema: str, version: int, merge: Callable[[DataFrame], DataFrame]
) -> None:
    """Write ``version``: the one before it and ``changed``, taken together and passed to ``merge``.

    ``changed`` is merged in itself, so the first version is written as it is.
    Versions ascend. Repeating the latest update changes nothing, and an earlier
    one is ignored.
    """
    spark = changed.sparkSession
    versions = stored_versions(spark, table)
    if versions and versions[-1] > version:
        return
    before = [v for v in versions if v < version]
    if before:
        changed = merge(spark.read.schema(schema).parquet(_path(table, before[-1])).unionByName(changed))
    changed.write.mode("overwrite").parquet(_path(table, version))


def current(spark: SparkSession, table: str, schema: str) -> DataFrame:
    """The latest version; no rows if none was written."""
    versions = stored_versions(spark, table)
    if not versions:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(_path(table, versions[-1]))


def _first(version: int) -> int:
    """First of the updates whose changes the folder of ``version`` holds."""
    span = 1
    while (version + 1) % (span * MERGED_AT_ONCE) == 0:
        span *= MERGED_AT_ONCE
    return version + 1 - span


def _folders(stored: list[int], first: int, last: int) -> list[int]:
    """The fewest of the ``stored`` folders that hold all changes from ``first`` to ``last``."""
    found = []
    for version in reversed(stored):
        if first <= version <= last:
            found.append(version)
            last = _first(version) - 1
    return found


def add_changes(
    changed: DataFrame, table: str, schema: str, version: int, merge: Callable[[DataFrame], DataFrame]
) -> None:
    """Store the rows of update ``version``, from 0, for :func:`merged`.

    Every sixteenth update also takes in those before it, so that few folders
    are read. ``merge`` may be applied to any part of the rows and to its own
    results. Versions ascend. Repeating the latest update changes nothing, and
    an earlier one is ignored.
    """
    spark = changed.sparkSession
    stored = stored_versions(spark, table)
    if stored and stored[-1] > version:
        return
    before = _folders(stored, _first(version), version - 1)
    if before:
        earlier = spark.read.schema(schema).parquet(*(_path(table, v) for v in before))
        changed = merge(earlier.unionByName(changed))
    changed.write.mode("overwrite").parquet(_path(table, version))


def merged(spark: SparkSession, table: str, schema: str, merge: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """All stored changes of a table, taken together and passed to ``merge``; no rows if there are none."""
    stored = stored_versions(spark, table)
    if not stored:
        return spark.createDataFrame([], schema)
    return merge(spark.read.schema(schema).parquet(*(_path(table, v) for v in _folders(stored, 0, stored[-1]))))


def latest_totals(rows: DataFrame) -> DataFrame:
    """One row per customer: that with most lines, as running totals only grow."""
    values = [c for c in rows.columns if c != "customer_id"]
    newest = rows.groupBy("customer_id").agg(F.max_by(F.struct(*values), "frequency").alias("v"))
    return newest.select("customer_id", "v.*")
