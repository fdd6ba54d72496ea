"""Benchmark passages in training texts, found with a positional inverted index.

The index is stored in segments. A segment covers a run of documents and
holds, for every distinct word, the ascending list of its places. Segments
are independent, so they are built where the texts are read and searched in
parallel, and an index can be kept and searched for other benchmarks later.

A phrase is looked up from its rarest word: the places of that word, moved
back by its offset in the phrase, are the only possible starts, and each of
the other words, rarest first, then intersects them with its own list.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clientele.llm import words
from clientele.llm.tables import corpus_table
from clientele.session import materialize

WINDOW = 10
#: Places left free between documents, so that no phrase reaches into the next one.
GAP = 64
#: Texts of a segment and of a block of benchmark items, in bytes.
SEGMENT_BYTES = 1 << 22
BLOCK_BYTES = 1 << 22
#: Possible starts looked at together.
STARTS = 1 << 20

INDEX = (
    "segment bigint, ids array<bigint>, sizes array<bigint>, "
    "n_terms bigint, terms binary, counts binary, gaps binary"
)


def _pack(values: np.ndarray) -> bytes:
    return pa.compress(np.ascontiguousarray(values).tobytes(), "zstd", asbytes=True)


def _unpack(raw: bytes, size: int, kind: type) -> np.ndarray:
    size *= np.dtype(kind).itemsize
    return np.frombuffer(pa.decompress(raw, size, "zstd", asbytes=True), kind) if size else np.zeros(0, kind)


def _index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    segment = TaskContext.get().partitionId() << 32
    for batch in batches:
        for row, texts in words.blocks(batch.column("text"), SEGMENT_BYTES):
            w = words.split(texts, words.ALNUM)
            sizes = np.diff(w.bounds)
            places = np.arange(len(w.hashes)) + GAP * (1 + np.repeat(np.arange(len(sizes)), sizes))
            order = np.argsort(w.hashes, kind="stable")
            ordered, places = w.hashes[order], places[order]
            first = np.flatnonzero(np.append(True, ordered[1:] != ordered[:-1])) if len(ordered) else order
            gaps = np.diff(places, prepend=0)
            gaps[first] = places[first]  # each list starts anew
            counts = np.diff(np.append(first, len(ordered)))
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array([segment]),
                    pa.array([batch.column("id").slice(row, len(texts)).to_pylist()], pa.list_(pa.int64())),
                    pa.array([sizes], pa.list_(pa.int64())),
                    pa.array([len(first)]),
                    *(
                        pa.array([_pack(x)], pa.binary())
                        for x in (ordered[first], counts.astype(np.int32), gaps.astype(np.int32))
                    ),
                ],
                names=["segment", "ids", "sizes", "n_terms", "terms", "counts", "gaps"],
            )
            segment += 1


def positional_index(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The index of all words of ``docs``, one row per segment.

    Words are runs of ASCII letters, digits and non-ASCII characters; the case
    of A-Z is ignored. A null text has no words. The rows are checkpointed,
    and can be saved as a table to be searched again.
    """
    docs = docs.select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).cast("string").alias("text"))
    return materialize(docs.mapInArrow(_index, INDEX))


class _Phrases:
    """The windows of a block of items as rows of word hashes."""

    def __init__(self, names: list[str | None], texts: list[str | None], width: int):
        w = words.split(pa.array(texts, pa.string()), words.ALNUM)
        self.names = names
        rows, lengths, owners = [], [], []
        for i, (low, high) in enumerate(zip(w.bounds[:-1].tolist(), w.bounds[1:].tolist())):
            size = min(width, high - low)
            if size:
                found = np.lib.stride_tricks.sliding_window_view(w.hashes[low:high], size)
                rows.append(np.pad(found, ((0, 0), (0, width - size))))
                lengths += [size] * len(found)
                owners += [i] * len(found)
        self.terms = np.concatenate(rows) if rows else np.zeros((0, width), np.uint64)
        self.lengths, self.owners = np.array(lengths, np.int64), np.array(owners, np.int64)


def _places(phrases: _Phrases, terms: np.ndarray, counts: np.ndarray, places: np.ndarray, slop: int):
    """Pairs of a phrase and a place where it starts."""
    if not len(terms) or not len(phrases.terms):
        return
    span = int(places.max()) + GAP + 1
    lists = np.repeat(np.arange(len(terms)), counts) * span + places  # ascending, over all lists
    first = np.cumsum(counts) - counts
    at = np.minimum(np.searchsorted(terms, phrases.terms), len(terms) - 1)
    offsets = np.arange(phrases.terms.shape[1])
    used = offsets < phrases.lengths[:, None]
    known = np.flatnonzero(((terms[at] == phrases.terms) | ~used).all(1))
    frequency = np.where(used, counts[at], np.iinfo(np.int64).max)
    order = np.argsort(frequency, axis=1, kind="stable")
    spread = np.arange(-slop, slop + 1)
    load = np.cumsum(frequency[known, order[known, 0]] * len(spread))
    for part in np.split(known, np.flatnonzero(np.diff(load // STARTS)) + 1):
        rarest = order[part, 0]
        n = frequency[part, rarest]
        phrase = np.repeat(part, n)
        begin = first[at[part, rarest]]
        starts = places[np.arange(n.sum()) + np.repeat(begin - np.cumsum(n) + n, n)] - np.repeat(rarest, n)
        phrase, starts = np.repeat(phrase, len(spread)), (starts[:, None] + spread).ravel()
        for k in range(0 if slop else 1, len(offsets)):
            offset = order[phrase, k]
            want = at[phrase, offset] * span + starts + offset
            near = lists[np.minimum(np.searchsorted(lists, want - slop), len(lists) - 1)]
            ok = (k >= phrases.lengths[phrase]) | (abs(near - want) <= slop)
            phrase, starts = phrase[ok], starts[ok]
        yield phrase, starts


def _lists(row: dict) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The words of a segment, the lengths of their lists, and all lists end to end."""
    terms = _unpack(row["terms"], row["n_terms"], np.uint64)
    counts = _unpack(row["counts"], row["n_terms"], np.int32).astype(np.int64)
    gaps = _unpack(row["gaps"], int(counts.sum()), np.int32).astype(np.int64)
    first = np.cumsum(counts) - counts
    places = np.cumsum(gaps)
    return terms, counts, places - np.repeat(places[first] - gaps[first], counts)


FOUND = "segment bigint, row int, id bigint, n_words bigint, items array<string>, hits array<int>"


def _search(
    batches: Iterator[pa.RecordBatch], names: list[str | None], texts: list[str | None], width: int, slop: int
) -> Iterator[pa.RecordBatch]:
    phrases = _Phrases(names, texts, width)
    for row in (row for batch in batches for i in range(batch.num_rows) for row in batch.slice(i, 1).to_pylist()):
        sizes = np.array(row["sizes"], np.int64)
        base = np.cumsum(sizes) - sizes + GAP * (1 + np.arange(len(sizes)))
        cover = np.zeros(int(sizes.sum()) + GAP * (len(sizes) + 2), np.int64)
        pairs = [np.zeros((0, 2), np.int64)]
        for phrase, starts in _places(phrases, *_lists(row), slop):
            np.add.at(cover, starts, 1)
            np.add.at(cover, starts + phrases.lengths[phrase], -1)
            text = np.searchsorted(base - slop, starts, "right") - 1
            pairs.append(np.unique(np.stack([text, phrases.owners[phrase]], 1), axis=0))
        items: list[list[str]] = [[] for _ in row["ids"]]
        for text, item in np.unique(np.concatenate(pairs), axis=0).tolist():
            items[text].append(phrases.names[item])
        hit = np.flatnonzero(np.cumsum(cover) > 0)
        low, high = np.searchsorted(hit, base), np.searchsorted(hit, base + sizes)
        n = len(sizes)
        yield pa.RecordBatch.from_arrays(
            [
                pa.array([row["segment"]] * n, pa.int64()),
                pa.array(np.arange(n), pa.int32()),
                pa.array(row["ids"], pa.int64()),
                pa.array(sizes),
                pa.array(items, pa.list_(pa.string())),
                pa.array([hit[a:b] - c for a, b, c in zip(low, high, base)], pa.list_(pa.int32())),
            ],
            names=["segment", "row", "id", "n_words", "items", "hits"],
        )


def find_passages(index: DataFrame, items: DataFrame, width: int = WINDOW, slop: int = 0) -> DataFrame:
    """Benchmark passages in every indexed document: ``id, n_words, items, n_hit``.

    A passage is any ``width`` consecutive words of an item, or the whole item
    if it is shorter; an item without words has none. ``items`` lists the
    distinct ids, as text, of items with a passage in the document, and
    ``n_hit`` counts the document's words inside passages. With ``slop`` each
    word may stand up to so many places away from its own (proximity match).

    ``items`` holds ``item_id`` and ``text``. They are looked up in blocks of
    bounded size, each against the whole index.
    """
    if not 0 <= slop <= (GAP - width) // 2:
        raise ValueError(f"slop must be between 0 and {(GAP - width) // 2}")
    items = items.select(F.col("item_id").cast("string"), F.col("text").cast("string")).where("text is not null")
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n_blocks = 1 + size // BLOCK_BYTES
    found = None
    for block in range(n_blocks):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(n_blocks)) == block).collect()
        names, texts = [r["item_id"] for r in rows], [r["text"] for r in rows]
        part = index.mapInArrow(partial(_search, names=names, texts=texts, width=width, slop=slop), FOUND)
        found = part if found is None else found.unionByName(part)
    merged = found.groupBy("segment", "row").agg(
        F.first("id").alias("id"),
        F.first("n_words").alias("n_words"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("items")))).alias("items"),
        F.size(F.array_distinct(F.flatten(F.collect_list("hits")))).cast("bigint").alias("n_hit"),
    )
    return merged.drop("segment", "row")


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document stands inside passages of benchmark items."""
    index = positional_index(corpus_table(spark, data_dir, "documents"))
    found = find_passages(index, corpus_table(spark, data_dir, "benchmark"))
    return found.select(
        F.col("id").alias("doc_id"),
        "n_words",
        "n_hit",
        F.size("items").cast("bigint").alias("n_items"),
        F.sha2(F.concat_ws(",", "items").cast("binary"), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def drop_contaminated(docs: DataFrame, items: DataFrame) -> DataFrame:
    """Documents without any benchmark passage, with all their columns."""
    found = find_passages(positional_index(docs), items)
    gone = materialize(found.where("n_hit > 0").select(F.col("id").alias("doc_id")).distinct())
    return docs.join(gone, "doc_id", "left_anti")
