"""Near-duplicate documents: banded MinHash with sequential Bayesian verification.

1. One pass turns each text into its set of word shingles and keeps a MinHash
   signature: band keys for finding candidates and one byte per hash for
   comparing them. Texts with equal sets form a class; one of them stands for
   the class from then on, so exact copies cost nothing further.
2. Texts that share a band key are candidates. In each such bucket the text
   most other candidates collide with is the hub, and the others are compared
   with the hub only, which keeps the pairs linear in the number of texts.
3. A comparison reads the signatures batch by batch and gives up as soon as
   the posterior probability that the similarity reaches the threshold falls
   below the chosen miss probability. Survivors are verified on full sets.
4. Texts that are unlike the hub of a bucket may be linked to each other. Among
   themselves they get new hubs, as many as it takes for each text to be like one.
5. Candidates that are not linked to their hub may still be linked to each
   other. They are compared with the rest of their bucket in slices of bounded
   size, on the differences between their sets and the hub's.
6. Connected components of the links give each group its smallest id.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import cache, partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clientele.llm import words
from clientele.llm.components import connected_components
from clientele.llm.tables import corpus_table
from clientele.session import materialize

BANDS = 48
BAND_ROWS = 6
MISS_PROBABILITY = 1e-6
BATCH = 32
#: Similarity below which a text shares a bucket with its hub by chance.
CHANCE_PERCENT = 50
SLICE = 400
#: Texts left over by the hub of a bucket that look for new hubs at once.
LEFT_OVER = 1000


def shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct shingle hashes of each text, end to end, and their bounds.

    A text of fewer than ``width`` words has its whole word sequence as its
    only shingle; a text without words has none.
    """
    w = words.split(texts)
    runs = words.windows(w.hashes, width)
    sets = []
    for low, high in zip(w.bounds[:-1].tolist(), w.bounds[1:].tolist()):
        if high - low >= width:
            sets.append(np.unique(runs[low : high - width + 1]))
        else:
            sets.append(words.windows(w.hashes[low:high], high - low) if high > low else runs[:0])
    bounds = np.zeros(len(sets) + 1, np.int64)
    np.cumsum([len(s) for s in sets], out=bounds[1:])
    return np.concatenate(sets) if sets else runs[:0], bounds


def _odd(seed: int, n: int) -> np.ndarray:
    return words.mix(np.arange(n, dtype=np.uint64) + np.uint64(seed << 20)) | np.uint64(1)


def signatures(shingles: np.ndarray, bounds: np.ndarray, bands: int, rows: int):
    """Band keys (texts x bands) and one-byte hashes (texts x bands*rows) of non-empty sets."""
    k = bands * rows
    low = np.empty((k, len(bounds) - 1), np.uint64)
    for i, (by, plus) in enumerate(zip(_odd(1, k), _odd(2, k))):
        np.minimum.reduceat(shingles * by + plus, bounds[:-1], out=low[i])
    low = words.mix(low)
    keys = (low.reshape(bands, rows, -1) * _odd(3, k).reshape(bands, rows, 1)).sum(1, dtype=np.uint64)
    keys = words.mix(keys + np.arange(bands, dtype=np.uint64)[:, None])
    return keys.T.astype(np.int64), np.ascontiguousarray((low & np.uint64(255)).astype(np.uint8).T)


def _binary(rows: np.ndarray) -> pa.Array:
    n, width = rows.shape
    at = np.arange(n + 1, dtype=np.int32) * width
    return pa.Array.from_buffers(pa.binary(), n, [None, pa.py_buffer(at), pa.py_buffer(np.ascontiguousarray(rows))])


SIGNED = "id bigint, n_shingles bigint, set_a bigint, set_b bigint, keys array<bigint>, sketch binary"


def _sign(batches: Iterator[pa.RecordBatch], width: int, bands: int, rows: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids, texts = batch.column(0), batch.column(1)
        for row, part in words.blocks(texts):
            shingles, bounds = shingle_sets(part, width)
            sizes = np.diff(bounds)
            full = np.flatnonzero(sizes)
            keys = np.zeros((len(part), bands), np.int64)
            sketch = np.zeros((len(part), bands * rows), np.uint8)
            names = np.zeros((2, len(part)), np.int64)
            if len(full):
                starts = np.append(bounds[:-1][full], bounds[-1])
                keys[full], sketch[full] = signatures(shingles, starts, bands, rows)
                for i in range(2):
                    names[i, full] = np.add.reduceat(words.mix(shingles ^ _odd(4 + i, 1)), starts[:-1]).astype(np.int64)
            at = np.arange(len(part) + 1, dtype=np.int32) * bands
            yield pa.RecordBatch.from_arrays(
                [ids.slice(row, len(part)), pa.array(sizes), pa.array(names[0]), pa.array(names[1]),
                 pa.ListArray.from_arrays(pa.array(at), pa.array(keys.ravel())), _binary(sketch)],
                names=["id", "n_shingles", "set_a", "set_b", "keys", "sketch"],
            )


@cache
def fewest_matches(compared: int, percent: int, miss: float) -> int:
    """Matches among ``compared`` hashes below which a pair is given up.

    With a uniform prior, the posterior probability that a pair with m matches
    reaches the threshold is the chance of at most m successes in
    ``compared + 1`` trials. Unequal one-byte hashes agree once in 256 times.
    """
    p = percent / 100 + (1 - percent / 100) / 256
    total = 0.0
    for m in range(compared + 1):
        total += math.comb(compared + 1, m) * p**m * (1 - p) ** (compared + 1 - m)
        if total >= miss:
            return m
    return compared + 1


def plausible(a: np.ndarray, b: np.ndarray, percent: int, miss: float) -> np.ndarray:
    """Which pairs of signatures survive the sequential comparison, batch by batch."""
    alive, matches = np.arange(len(b)), np.zeros(len(b), np.int64)
    for low in range(0, b.shape[1], BATCH):
        high = min(low + BATCH, b.shape[1])
        left = a[alive, low:high] if a.ndim == 2 else a[low:high]
        matches = matches + (left == b[alive, low:high]).sum(1)
        keep = matches >= fewest_matches(high, percent, miss)
        alive, matches = alive[keep], matches[keep]
    out = np.zeros(len(b), bool)
    out[alive] = True
    return out


def _matrix(column: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.uint8).reshape(len(column), -1)


def _chance(percent: int) -> int:
    return min(percent, CHANCE_PERCENT)


def _settled(a: np.ndarray, b: np.ndarray, percent: int) -> np.ndarray:
    """Pairs so similar that every text linked to one of them is more than by chance like the other.

    One minus the similarity is a distance, so this follows from the triangle inequality.
    """
    return 100 * (a == b).mean(1) >= 100 + _chance(percent) - percent


JUDGED = "hub bigint, hub_set bigint, id bigint, set_a bigint, sketch binary"


def _shared_bands(a: np.ndarray, b: np.ndarray, rows: int) -> pa.Array:
    """For each pair of signatures, a key for every band in which they agree."""
    a, b = (x.reshape(len(x), -1, rows) for x in (a, b))
    pair, band = np.nonzero((a == b).all(2))
    keys = words.mix(a[pair, band].astype(np.uint64) * _odd(6, rows) + _odd(7, rows)).sum(1, dtype=np.uint64)
    bounds = np.searchsorted(pair, np.arange(len(a) + 1)).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(bounds), pa.array(words.mix(keys + band.astype(np.uint64)).astype(np.int64)))


def _give_up(batches: Iterator[pa.RecordBatch], percent: int, miss: float, rows: int) -> Iterator[pa.RecordBatch]:
    """Drop implausible pairs of a hub and a candidate, and tell which candidates need another hub.

    Where a hub has several candidates, they may be linked to each other. They
    stay unless they only met the hub by chance. A candidate that may be linked
    to one that doesn't stay is left over for a new hub, in the buckets it shares
    with this one.
    """
    for batch in batches:
        if batch.num_rows:
            hubs, texts = _matrix(batch.column("hub_sketch")), _matrix(batch.column("sketch"))
            near = plausible(hubs, texts, percent, miss)
            several = batch.column("others").to_numpy(zero_copy_only=False) > 1
            near |= several & plausible(hubs, texts, _chance(percent), miss)
            left = several & ~_settled(hubs, texts, percent)
            shared = _shared_bands(hubs, texts, rows)
            judged = batch.select(["hub", "hub_set", "id", "set_a", "sketch"])
            judged = judged.append_column("near", pa.array(near))
            judged = judged.append_column("buckets", pc.if_else(pa.array(left), shared, pa.scalar(None, shared.type)))
            yield judged.filter(pa.array(near | left))


def _new_hubs(group: pd.DataFrame, percent: int, miss: float) -> pd.DataFrame:
    """Pairs of a new hub and a candidate among texts that share a band key.

    A text becomes a hub unless it is very similar to an earlier one. Two texts
    that may be linked are candidates of the same hub, or a pair of their own.
    """
    group = group.sort_values(["id", "set_a"])
    sketches = np.frombuffer(b"".join(group["sketch"]), np.uint8).reshape(len(group), -1)
    hub_of, hubs, pairs = np.arange(len(group)), [0], []
    for i in range(1, len(group)):
        like = np.flatnonzero(_settled(sketches[i], sketches[hubs], percent))
        if len(like):
            hub_of[i] = hubs[like[0]]
            pairs.append((hub_of[i], i))
        else:
            hubs.append(i)
        linked = np.flatnonzero(plausible(sketches[i], sketches[:i], percent, miss))
        pairs += [(j, i) for j in linked if hub_of[j] != hub_of[i]]
    hub, text = np.array(pairs, np.int64).reshape(-1, 2).T
    keep = plausible(sketches[hub], sketches[text], percent, miss) | (np.bincount(hub, minlength=1)[hub] > 1)
    ids, sets = group["id"].to_numpy(), group["set_a"].to_numpy()
    hub, text = hub[keep], text[keep]
    return pd.DataFrame(
        {"hub": ids[hub], "hub_set": sets[hub], "id": ids[text], "set_a": sets[text],
         "sketch": group["sketch"].to_numpy()[text]}
    )


COMPARED = "hub bigint, hub_set bigint, id bigint, sketch binary, size bigint, linked boolean, difference binary"


def _linked(sizes: np.ndarray, difference: np.ndarray, percent: int) -> np.ndarray:
    """100 * intersection >= percent * union, from both sizes together and the symmetric difference."""
    return 100 * (sizes - difference) >= percent * (sizes + difference)


def _compare(batches: Iterator[pa.RecordBatch], width: int, percent: int) -> Iterator[pa.RecordBatch]:
    """Verify each candidate against its hub on full sets, and keep where the sets differ."""
    hub_key, hub_shingles = None, None
    for batch in batches:
        for row, texts in words.blocks(batch.column("text")):
            part = batch.slice(row, len(texts))
            shingles, bounds = shingle_sets(texts, width)
            hubs, sets = part.column("hub").to_pylist(), part.column("hub_set").to_pylist()
            names, hub_texts = part.column("set_a").to_pylist(), part.column("hub_text")
            rows = []
            for i, key in enumerate(zip(hubs, sets)):
                if key != hub_key:
                    candidate, _ = shingle_sets(hub_texts.slice(i, 1), width)
                    if _name(candidate) != key[1]:
                        continue  # another text under the same id
                    hub_key, hub_shingles = key, candidate
                own = shingles[bounds[i] : bounds[i + 1]]
                if _name(own) == names[i]:
                    apart = np.setxor1d(own, hub_shingles, assume_unique=True)
                    linked = bool(_linked(len(own) + len(hub_shingles), len(apart), percent))
                    rows.append((i, len(own), linked, apart.tobytes()))
            if rows:
                at, size, linked, apart = zip(*rows)
                kept = part.take(pa.array(at))
                yield pa.RecordBatch.from_arrays(
                    [kept.column("hub"), kept.column("hub_set"), kept.column("id"), kept.column("sketch"),
                     pa.array(size, pa.int64()), pa.array(linked), pa.array(apart, pa.binary())],
                    names=["hub", "hub_set", "id", "sketch", "size", "linked", "difference"],
                )


def _name(shingles: np.ndarray) -> int:
    return int(words.mix(shingles ^ _odd(4, 1)).sum(dtype=np.uint64).astype(np.int64)) if len(shingles) else 0


def _link_rest(group: pd.DataFrame, percent: int, miss: float) -> pd.DataFrame:
    """Links of the candidates without one to their hub, as a spanning forest of the slice."""
    members, rest = group[group["member"]].sort_values("id"), group[~group["member"]].sort_values("id")
    hub = int(group["hub"].iloc[0])
    root = {int(i): hub if linked else int(i) for i, linked in zip(group["id"], group["linked"])}

    def find(x: int) -> int:
        while root.get(x, x) != x:
            x = root[x]
        return x

    found = []
    if len(members) and len(rest):
        ids, sizes = members["id"].to_numpy(), members["size"].to_numpy()
        sketches = np.frombuffer(b"".join(members["sketch"]), np.uint8).reshape(len(members), -1)
        apart = [np.frombuffer(x, np.uint64) for x in members["difference"]]
        for x, size, sketch, own in zip(rest["id"], rest["size"], rest["sketch"], rest["difference"]):
            own = np.frombuffer(own, np.uint64)
            for i in np.flatnonzero(plausible(np.frombuffer(sketch, np.uint8), sketches, percent, miss)):
                a, b = find(int(x)), find(int(ids[i]))
                if a == b:
                    continue
                both = len(np.intersect1d(own, apart[i], assume_unique=True))
                if _linked(size + sizes[i], len(own) + len(apart[i]) - 2 * both, percent):
                    found.append((int(x), int(ids[i])))
                    root[max(a, b)] = min(a, b)
    return pd.DataFrame(found, columns=["a", "b"], dtype="int64")


def near_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle_words: int = 5,
    percent: int = 80,
    bands: int = BANDS,
    band_rows: int = BAND_ROWS,
    miss_probability: float = MISS_PROBABILITY,
) -> DataFrame:
    """One row per row of ``docs``: ``id, n_shingles, component_id, kept``.

    Texts are linked when the Jaccard similarity of their sets of
    ``shingle_words``-word shingles is at least ``percent`` per cent. With the
    default bands a link at exactly 80% is overlooked once in two million.
    A null or wordless text has no shingles and no links and is its own
    component. Rows with equal ids count as one node. A null id is returned
    with a null component and kept. Other columns of ``docs`` are ignored.
    """
    docs = docs.select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).cast("string").alias("text"))
    signed = materialize(docs.mapInArrow(partial(_sign, width=shingle_words, bands=bands, rows=band_rows), SIGNED))
    named = signed.where("n_shingles > 0 and id is not null")
    classes = materialize(named.groupBy("set_a", "set_b").agg(F.min("id").alias("id")))
    keys = named.join(classes, ["id", "set_a", "set_b"], "left_semi").select("id", F.explode("keys").alias("key"))
    stars = _stars(keys)
    sketches = named.select("id", "set_a", "sketch")
    pairs = (
        stars.join(sketches, "id")
        .join(sketches.toDF("hub", "hub_set", "hub_sketch"), "hub")
        .mapInArrow(
            partial(_give_up, percent=percent, miss=miss_probability, rows=band_rows),
            f"{JUDGED}, near boolean, buckets array<bigint>",
        )
    )
    judged = materialize(pairs)

    def find_hubs(group: pd.DataFrame) -> pd.DataFrame:
        return _new_hubs(group, percent, miss_probability)

    pairs = judged.where("near").drop("near", "buckets").unionByName(
        _left_over(judged).applyInPandas(find_hubs, JUDGED).dropDuplicates(["hub", "hub_set", "id", "set_a"])
    )
    compared = materialize(
        pairs.join(docs, "id")
        .join(docs.toDF("hub", "hub_text"), "hub")
        .mapInArrow(partial(_compare, width=shingle_words, percent=percent), COMPARED)
    )

    def link(group: pd.DataFrame) -> pd.DataFrame:
        return _link_rest(group, percent, miss_probability)

    links = compared.where("linked").select(F.col("hub").alias("a"), F.col("id").alias("b"))
    links = links.unionByName(_rest(compared).applyInPandas(link, "a bigint, b bigint"))
    groups = connected_components(links)
    found = classes.join(groups, "id", "left").select(
        "set_a", "set_b", F.coalesce("component", "id").alias("component")
    )
    component = F.coalesce("component", "id")
    return (
        signed.select("id", "n_shingles", "set_a", "set_b")
        .join(found, ["set_a", "set_b"], "left")
        .select(
            "id",
            "n_shingles",
            component.alias("component_id"),
            F.coalesce(F.col("id") == component, F.lit(True)).alias("kept"),
        )
    )


def _stars(keys: DataFrame) -> DataFrame:
    """Candidates ``(hub, id, others)`` from the texts that share a band key.

    A text has a key in every band, so even a group that holds a large share of
    all texts is spread over as many keys as there are bands.
    """
    by_key, by_id = Window.partitionBy("key"), Window.partitionBy("id")
    shared = keys.withColumn("n", F.count("*").over(by_key)).where("n > 1")
    rank = F.struct(F.sum("n").over(by_id).alias("support"), (-F.col("id")).alias("low"))
    ranked = shared.select("key", "id", rank.alias("rank"))
    hubs = ranked.select("id", (-F.max("rank").over(by_key)["low"]).alias("hub"))
    stars = materialize(hubs.where("id != hub").select("hub", "id").distinct())
    return stars.join(materialize(stars.groupBy("hub").agg(F.count("*").alias("others"))), "hub")


def _left_over(judged: DataFrame):
    """Texts that the hub of a bucket leaves over, by bucket; crowded buckets in all pairs of their slices.

    Where all of them stay with the hub nevertheless, they are compared there and need no other.
    """
    rows = materialize(
        judged.select("id", "set_a", "sketch", "near", F.explode("buckets").alias("key"))
        .groupBy("key", "id", "set_a").agg(F.first("sketch").alias("sketch"), F.min("near").alias("near"))
    )
    slices = rows.groupBy("key").agg(F.count("*").alias("n"), F.min("near").alias("near")).where("n > 1 and not near")
    slices = slices.select("key", F.ceil(F.col("n") / LEFT_OVER).cast("int").alias("slices"))
    own = F.pmod(F.xxhash64("id"), F.col("slices")).cast("int")
    return (
        rows.drop("near").join(slices, "key")
        .withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("slices") - 1)))
        .groupBy("key", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"))
    )


def _rest(compared: DataFrame):
    """Slices of each star that hold candidates without a link to the hub, and all they may be linked to."""
    stars = materialize(
        compared.groupBy("hub", "hub_set")
        .agg(F.count("*").alias("n"), F.count_if(~F.col("linked")).alias("rest"))
        .where("n > 1 and rest > 0")
    )
    rows = compared.join(stars, ["hub", "hub_set"])
    slices = {name: F.ceil(F.col(name) / SLICE).cast("int") for name in ("n", "rest")}
    own = {name: F.pmod(F.xxhash64("id"), count).cast("int") for name, count in slices.items()}
    columns = ["hub", "hub_set", "id", "sketch", "size", "linked", "difference"]
    members = rows.select(
        *columns, F.lit(True).alias("member"), own["n"].alias("i"),
        F.explode(F.sequence(F.lit(0), slices["rest"] - 1)).alias("j"),
    )
    rest = rows.where("not linked").select(
        *columns, F.lit(False).alias("member"),
        F.explode(F.sequence(F.lit(0), slices["n"] - 1)).alias("i"), own["rest"].alias("j"),
    )
    return members.unionByName(rest).groupBy("hub", "hub_set", "i", "j")


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents whose two-word shingles agree by 80% or more."""
    found = near_duplicates(corpus_table(spark, data_dir, "documents"), shingle_words=2)
    return found.withColumnRenamed("id", "doc_id")


def drop_near_duplicates(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates.

    Identical rows under one id are kept as they are. All columns are returned.
    """
    groups = near_duplicates(docs, shingle_words=shingle_words, percent=percent)
    gone = materialize(groups.where("not kept").select(F.col("id").alias("doc_id")).distinct())
    return docs.join(gone, "doc_id", "left_anti")
