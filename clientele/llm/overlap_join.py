"""Linking texts whose word n-grams overlap, by prefixes that must match several times.

1. If two sets are linked, each lacks at most a known share of its own n-grams. So
   when both are ordered alike, rarest first, their first few n-grams have one in
   common; lengthening these prefixes by one raises what they must share by one.
2. The n-grams that come first in the order, one in ``COUNTED`` by hash, are counted
   over all texts. Most texts have so many of their own that no other n-gram is left
   in their prefix; they have no links and go no further. For each of the others the
   number of required matches is chosen by the estimated cost of its candidates.
3. Texts that share an n-gram of their prefixes meet at that n-gram's first text, the
   hub. There, pairs with enough matches are verified on full sets, unless they are
   known to be connected already.
4. A crowded hub is worked on in slices, each with the hub itself. Only texts that
   are not connected to it by then are compared across slices.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clientele.llm import words
from clientele.llm.components import connected_components
from clientele.llm.near_duplicates import shingle_sets
from clientele.llm.tables import corpus_table
from clientele.session import materialize, scratch_path
from clientele.sources import sinks

COUNTED = 4
MOST_MATCHES = 8
#: Cost of verifying a candidate, in n-grams read.
VERIFY = 4
#: Texts, and n-grams of texts, that are compared with each other at once.
SLICE_TEXTS, SLICE_NGRAMS = 512, 1_000_000

SIGNED = "id bigint, n_shingles bigint, counted bigint, set_a bigint, set_b bigint, ngrams array<bigint>"


def _names(ngrams: np.ndarray, bounds: np.ndarray, seed: int) -> np.ndarray:
    """A name for each set; unequal sets have unequal names but for one in 2**64."""
    total = np.append(np.uint64(0), np.cumsum(words.mix(ngrams ^ np.uint64(seed)), dtype=np.uint64))
    return np.diff(total[bounds]).astype(np.int64)


def _sign(batches: Iterator[pa.RecordBatch], width: int, percent: int) -> Iterator[pa.RecordBatch]:
    """Names of all sets, and the n-grams that may belong to their prefixes."""
    for batch in batches:
        for row, texts in words.blocks(batch.column("text")):
            ngrams, bounds = shingle_sets(texts, width)
            sizes = np.diff(bounds)
            counted = ngrams % np.uint64(COUNTED) == 0
            n_counted = np.diff(np.append(0, np.cumsum(counted))[bounds])
            # Where too few are counted, the next ones in order fill the prefix.
            missing = sizes * (100 - percent) // 100 + 1 - n_counted
            others = np.cumsum(~counted) - np.repeat(np.append(0, np.cumsum(~counted))[bounds[:-1]], sizes)
            keep = counted | (others <= np.repeat(missing, sizes))
            at = np.append(0, np.cumsum(keep))[bounds].astype(np.int32)
            yield pa.record_batch(
                [batch.column("id").slice(row, len(texts)), pa.array(sizes), pa.array(n_counted),
                 pa.array(_names(ngrams, bounds, 1)), pa.array(_names(ngrams, bounds, 2)),
                 pa.ListArray.from_arrays(pa.array(at), pa.array(ngrams[keep].astype(np.int64)))],
                names=[column.split()[0] for column in SIGNED.split(", ")],
            )


def _prefixes(signed: DataFrame, ngrams: DataFrame, classes: DataFrame, percent: int) -> DataFrame:
    """``id, set_a, n_shingles, matches, prefix`` of the texts that may have links.

    ``prefix`` leaves out what no other text has.
    """
    counts = ngrams.groupBy("ngram").count().where("count > 1")
    late = F.pmod(F.col("ngram"), F.lit(COUNTED)) != 0
    shared = (
        ngrams.join(counts, "ngram").groupBy("id")
        .agg(F.collect_list(F.struct(late.alias("late"), "count", "ngram")).alias("found"))
    )
    rows = signed.join(classes, ["id", "set_a", "set_b"]).join(shared, "id").selectExpr(
        "id", "set_a", "n_shingles", "counted", f"n_shingles * {100 - percent} div 100 as lacking",
        "array_sort(filter(found, x -> x.count > copies)) as found",
    )
    own = rows.selectExpr(
        "*", "int(lacking - counted + size(filter(found, x -> not x.late))) as short",
        f"int(greatest(1, least({MOST_MATCHES}, counted - lacking))) as most",
    )
    cost = f"aggregate(slice(found, 1, short + m), 0L, (sum, x) -> sum + x.count) * (1 + {VERIFY} / m)"
    best = f"array_min(transform(sequence(1, most), m -> struct({cost} as cost, m as matches))).matches"
    return (
        own.where("short >= 0 and size(found) > 0").selectExpr("*", f"{best} as matches")
        .selectExpr("id", "set_a", "n_shingles", "matches", "transform(slice(found, 1, short + matches), x -> x.ngram) as prefix")
    )


def _rows_of(codes: np.ndarray, first: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """All rows that have one of ``codes``; those of code c are rows[first[c]:first[c + 1]]."""
    counts = first[codes + 1] - first[codes]
    total = np.cumsum(counts)
    return rows[np.repeat(first[codes] - total + counts, counts) + np.arange(total[-1] if len(total) else 0)]


def _index(codes: np.ndarray, rows: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    order = np.argsort(codes, kind="stable")
    return np.searchsorted(codes[order], np.arange(n + 1)), rows[order]


def find_links(
    ngrams: np.ndarray, bounds: np.ndarray, prefixes: list[np.ndarray], matches: np.ndarray, root: np.ndarray, percent: int
) -> tuple[np.ndarray, np.ndarray]:
    """Texts of a block that have links, and the group that each of them is connected to.

    Texts of equal ``root`` are connected already.
    """
    n, sizes = len(bounds) - 1, np.diff(bounds)
    known, codes = np.unique(ngrams, return_inverse=True)
    everywhere = _index(codes, np.repeat(np.arange(n), sizes), len(known))
    first = np.concatenate(prefixes)
    rows = np.repeat(np.arange(n), [len(p) for p in prefixes])
    at = np.minimum(np.searchsorted(known, first), len(known) - 1)
    at, rows = at[known[at] == first], rows[known[at] == first]
    starts, own = _index(at, rows, len(known)), np.split(at, np.searchsorted(rows, np.arange(1, n)))
    root, linked_rows = root.copy(), [np.zeros(0, np.int64)]
    for x in range(n):
        shared = np.bincount(_rows_of(own[x], *starts), minlength=n)
        candidates = (shared >= np.minimum(matches, matches[x])) & (root != root[x])
        if candidates.any():
            both = np.bincount(_rows_of(codes[bounds[x] : bounds[x + 1]], *everywhere), minlength=n)
            linked = np.flatnonzero(candidates & (100 * both >= percent * (sizes + sizes[x] - both)))
            others, first_of = np.unique(root[linked], return_index=True)
            if len(others):
                linked_rows += [np.array([x]), linked[first_of]]
                root[np.isin(root, others)] = root[x]
    ends = np.unique(np.concatenate(linked_rows))
    return ends, root[ends]


def _verify(batches: Iterator[pa.RecordBatch], width: int, percent: int) -> Iterator[pa.RecordBatch]:
    """Links within the slices of a sorted stream; several small slices are worked on together.

    Each linked text is given a link to the smallest id that it is connected to, so that
    no long chains have to be followed later.
    """

    def links(parts: list[pa.RecordBatch]) -> pa.RecordBatch:
        rows = pa.Table.from_batches(parts).combine_chunks().to_batches()[0]
        ngrams, bounds = shingle_sets(rows.column("text"), width)
        # An id may have several texts; only that of the named set is meant.
        right = _names(ngrams, bounds, 1) == rows.column("set_a").to_numpy()
        ngrams = ngrams[np.repeat(right, np.diff(bounds))]
        bounds = np.append(0, np.cumsum(np.diff(bounds)[right]))
        rows = rows.filter(pa.array(right))
        prefixes = [np.array(p, np.int64).astype(np.uint64) for p in rows.column("prefix").to_pylist()]
        ids = rows.column("id").to_numpy()
        if not len(ids):
            return pa.record_batch([pa.array(ids), pa.array(ids)], names=["a", "b"])
        ends, group = find_links(
            ngrams, bounds, prefixes, rows.column("matches").to_numpy(), rows.column("root").to_numpy(), percent
        )
        linked = pd.Series(ids[ends])
        smallest = linked.groupby(group).transform("min")
        return pa.record_batch([pa.array(linked.to_numpy()), pa.array(smallest.to_numpy())], names=["a", "b"])

    parts, last, n = [], None, 0
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = pd.DataFrame({name: batch.column(name).to_numpy() for name in ("hub", "slice")})
        cuts = np.flatnonzero((keys != keys.shift()).any(axis=1)).tolist()
        for low, high in zip(cuts, [*cuts[1:], len(keys)]):
            key = tuple(keys.iloc[low])
            if key != last and n >= SLICE_TEXTS:
                yield links(parts)
                parts, n = [], 0
            parts.append(batch.slice(low, high - low))
            last, n = key, n + high - low
    if parts:
        yield links(parts)


def _sliced(rows: DataFrame, width: int, percent: int) -> DataFrame:
    """Verified links within each slice of each hub."""
    full = rows.select("hub", "slice", "id", "set_a", "matches", "prefix", "root", "text")
    ordered = full.repartition("hub", "slice").sortWithinPartitions("hub", "slice")
    return ordered.mapInArrow(partial(_verify, width=width, percent=percent), "a bigint, b bigint")


def _slices(count: str, ngrams: str) -> str:
    return f"int(ceil(greatest({count} / {SLICE_TEXTS}, {ngrams} / {SLICE_NGRAMS})))"


def _across(members: DataFrame, groups: DataFrame) -> DataFrame:
    """Texts of crowded hubs that are not connected to them, each with every slice of the others."""
    groups = groups.withColumnRenamed("id", "of")
    crowded = members.where("slices > 1").drop("root")
    rows = crowded.join(groups, F.col("id") == F.col("of"), "left").select(
        *crowded.columns, F.coalesce("component", "id").alias("root")
    )
    hubs = rows.where("id = hub").select("hub", F.col("root").alias("hub_root")).distinct()
    rows = materialize(rows.join(hubs, "hub").withColumn("apart", F.col("root") != F.col("hub_root")))
    sizes = rows.where("apart").groupBy("hub").agg(F.expr(f"{_slices('count(*)', 'sum(n_shingles)')} as parts"))
    rows = rows.join(sizes, "hub")
    own = "int(pmod(xxhash64(id), slices))", "int(pmod(xxhash64(id, 1), parts))"
    everyone = rows.selectExpr("*", f"{own[0]} as i", "explode(sequence(0, parts - 1)) as j")
    apart = rows.where("apart").selectExpr("*", "explode(sequence(0, slices - 1)) as i", f"{own[1]} as j")
    return everyone.unionByName(apart).withColumn("slice", F.expr("i * parts + j"))


def overlap_groups(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", ngram_words: int = 5, percent: int = 80
) -> DataFrame:
    """One row per row of ``docs``: ``id, n_shingles, component_id``.

    Texts are linked when the Jaccard similarity of their sets of
    ``ngram_words``-word n-grams is at least ``percent`` per cent; no link is
    missed. ``component_id`` is the smallest id reachable over links. A text
    with fewer words has its whole word sequence as its only n-gram. A null or
    wordless text has none, has no links and is its own component. Rows with
    equal ids count as one node. A null id has a null component. Other columns
    of ``docs`` are ignored.
    """
    docs = docs.select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).cast("string").alias("text"))
    sets = docs.mapInArrow(partial(_sign, width=ngram_words, percent=percent), SIGNED)
    signed = materialize(sets.drop("ngrams"))
    named = signed.where("n_shingles > 0 and id is not null")
    classes = materialize(named.groupBy("set_a", "set_b").agg(F.min("id").alias("id"), F.count("*").alias("copies")))
    ngrams = sets.where("id is not null").select("id", F.explode("ngrams").alias("ngram"))
    prefixes = materialize(_prefixes(named.distinct(), ngrams, classes, percent))

    starts = prefixes.select("id", "set_a", F.explode("prefix").alias("ngram"))
    hubs = (
        starts.groupBy("ngram").agg(F.min(F.struct(F.xxhash64("id"), "id")).alias("first"), F.count("*").alias("n"))
        .where("n > 1").select("ngram", F.col("first.id").alias("hub"))
    )
    met = starts.join(hubs, "ngram").select("hub", "id", "set_a").distinct().join(prefixes, ["id", "set_a"])
    met = materialize(met)
    sizes = met.groupBy("hub").agg(F.expr(f"{_slices('count(*)', 'sum(n_shingles)')} as slices"), F.count("*").alias("n"))
    members = materialize(met.join(sizes.where("n > 1").drop("n"), "hub").withColumn("root", F.col("id")))
    # Kept with their texts, so that the whole corpus is not shuffled again for the crowded hubs.
    path = scratch_path(docs.sparkSession, "overlap-texts")
    sinks.write_table(members.join(docs, "id"), path)
    full = sinks.read_table(docs.sparkSession, path)

    slices = F.expr("if(id = hub, sequence(0, slices - 1), array(int(pmod(xxhash64(id), slices))))")
    links = materialize(_sliced(full.withColumn("slice", F.explode(slices)), ngram_words, percent))
    groups = connected_components(links)
    if not members.where("slices > 1").isEmpty():
        texts = full.where("slices > 1").select("hub", "id", "set_a", "text")
        apart = _across(members, groups).join(texts, ["hub", "id", "set_a"])
        more = materialize(_sliced(apart, ngram_words, percent))
        if not more.isEmpty():
            groups = connected_components(groups.toDF("a", "b").unionByName(more))
    found = classes.join(groups, "id", "left").select("set_a", "set_b", F.coalesce("component", "id").alias("component"))
    return signed.join(found, ["set_a", "set_b"], "left").select(
        "id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("component")).otherwise(F.col("id")).alias("component_id")
    )


def overlapping_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents whose four-word n-grams agree by 85% or more."""
    found = overlap_groups(corpus_table(spark, data_dir, "documents"), ngram_words=4, percent=85)
    return found.withColumnRenamed("id", "doc_id")
