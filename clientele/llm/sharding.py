"""Shards built from fixed virtual slots.

Every record belongs for ever to one of a few thousand slots, by the hash of
its id. A versioned map assigns slots to shards. Balancing the shards, or
adding one, edits the map: a few slots move, and no record is hashed again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clientele.llm.tables import corpus_table
from clientele.session import scratch_path
from clientele.sources.versions import stored_versions

SLOTS = 4096
SHARDS = 8


def slot_sizes(docs: DataFrame, slots: int = SLOTS) -> dict[int, tuple[int, int]]:
    """Rows and bytes of each slot in use. The result has at most ``slots`` entries."""
    rows = docs.groupBy(_slot(slots).alias("slot")).agg(F.count("*").alias("n"), F.sum(_size()).alias("bytes"))
    return {r["slot"]: (r["n"], r["bytes"]) for r in rows.collect()}


def _slot(slots: int):
    return F.pmod(F.xxhash64("doc_id"), F.lit(slots)).cast("int")


def _size():
    return F.coalesce(F.octet_length(F.col("text").cast("string")), F.lit(0)).cast("bigint") + 1


def rebalance(shard_of: list[int], sizes: list[int], shards: int) -> list[int]:
    """Move slots from the largest to the smallest shard while that brings them closer.

    Each step moves the slot nearest to half their difference, so few slots
    move. Shards not used before start empty and are filled in the same way.
    """
    shard_of = list(shard_of)
    total, members = [0] * shards, [set() for _ in range(shards)]
    for slot, shard in enumerate(shard_of):
        total[shard] += sizes[slot]
        if sizes[slot]:
            members[shard].add(slot)
    while True:
        high = max(range(shards), key=lambda s: (total[s], -s))
        low = min(range(shards), key=lambda s: (total[s], s))
        gap = total[high] - total[low]
        fitting = [s for s in members[high] if sizes[s] < gap]
        if not fitting:
            return shard_of
        slot = min(fitting, key=lambda s: (abs(2 * sizes[s] - gap), s))
        members[high].remove(slot)
        members[low].add(slot)
        total[high] -= sizes[slot]
        total[low] += sizes[slot]
        shard_of[slot] = low


class SlotMap:
    """The stored slot-to-shard map: one partition per version below ``folder``."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder

    def save(self, version: int, shard_of: list[int]) -> None:
        """Write a version; a version that exists is never overwritten."""
        rows = self.spark.createDataFrame(list(enumerate(shard_of)), "slot int, shard int")
        rows.coalesce(1).write.mode("error").parquet(f"{self.folder}/version={version}")

    def versions(self) -> list[int]:
        """Numbers of all stored versions, in order."""
        return stored_versions(self.spark, self.folder)

    def load(self, version: int) -> list[int]:
        rows = self.spark.read.parquet(f"{self.folder}/version={version}").collect()
        return [r["shard"] for r in sorted(rows, key=lambda r: r["slot"])]


def shard(docs: DataFrame, folder: str, shards: int = SHARDS, slots: int = SLOTS) -> DataFrame:
    """``docs`` as struct ``document`` with ``virtual_slot``, ``shard`` and ``first``.

    Version 0 of the map in ``folder`` deals the slots in turn. Each call takes
    the newest version, moves slots until shards hold nearly equal numbers of
    bytes, and saves the outcome as the next one. So a table that has grown
    keeps most rows where they were; the number of slots stays that of the
    stored map, and slots of shards no longer wanted are dealt to the others.
    ``first`` is the number of rows in earlier slots of the same shard. A null
    text counts one byte; rows with equal ids share a slot.
    """
    stored = SlotMap(docs.sparkSession, folder)
    if not stored.versions():
        stored.save(0, [slot % shards for slot in range(slots)])
    newest = stored.versions()[-1]
    before = [at % shards for at in stored.load(newest)]
    slots = len(before)
    used = slot_sizes(docs, slots)
    stored.save(newest + 1, rebalance(before, [used.get(slot, (0, 0))[1] for slot in range(slots)], shards))
    rows, filled = [], [0] * shards
    for slot, at in enumerate(stored.load(newest + 1)):
        rows.append((slot, at, filled[at]))
        filled[at] += used.get(slot, (0, 0))[0]
    places = docs.sparkSession.createDataFrame(rows, "virtual_slot int, shard int, first bigint")
    slotted = docs.select(F.struct("*").alias("document"), _slot(slots).alias("virtual_slot"))
    return slotted.join(F.broadcast(places), "virtual_slot")  # a row per slot


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's shard, and its place in the shard, counted from 0."""
    docs = corpus_table(spark, data_dir, "documents").select("doc_id", F.col("text").cast("string"))
    found = shard(docs, scratch_path(spark, "slot-map"))
    crc = F.crc32(F.coalesce("document.text", F.lit("")).cast("binary"))
    rows = found.select(
        "document.doc_id", F.coalesce(F.octet_length("document.text"), F.lit(0)).cast("bigint").alias("bytes"),
        crc.alias("text_crc32"), "shard", "virtual_slot", "first",
    )
    place = F.row_number().over(Window.partitionBy("virtual_slot").orderBy("doc_id", "text_crc32"))
    return rows.select(
        "doc_id", (F.col("bytes") + 1).alias("size"), "text_crc32", F.lit("bytes").alias("law"), "shard",
        (F.col("first") + place - 1).alias("slot"), F.lit(None).cast("int").alias("grown_shard"), "virtual_slot",
    )


def shard_documents(docs: DataFrame, folder: str, shards: int = SHARDS) -> DataFrame:
    """``docs`` with all their columns, dealt to shards: adds or replaces ``assigned_shard``."""
    placed = F.col("document").withField("assigned_shard", F.col("shard"))
    return shard(docs, folder, shards).select(placed.alias("document")).select("document.*")
