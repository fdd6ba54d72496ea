"""Aligning the tokens of two tokenizers that cut the same text differently.

Both tokenizers cover a text's bytes without gaps, so a token is known by the byte
it ends at, and the texts are two ascending arrays of ends. Where both tokenizers
agree, the arrays run in step: entry i of one equals entry i + shift of the other.
Such a stretch is measured by comparing slices of doubling length and then jumped.
Where they disagree, both are followed until they end together again; the tokens
since then form one group, and the shift is updated.

A link is a pair of tokens that end together. How often a pair is linked in the
whole corpus tells which token of one vocabulary stands for which of the other.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clientele.llm import words
from clientele.llm.tables import corpus_table
from clientele.session import scratch_path

#: Bytes of text whose distinct words are encoded at once, and whose tokens are aligned at once.
BLOCK_BYTES, SLICE_BYTES = 12 << 20, 1 << 20
_JOINED = 256
_WHOLE = np.isin(np.arange(256), [*range(0x21, 0x7F), *range(0x80, 0x100)])
#: First bytes of characters that are never white space.
_VISIBLE = np.isin(np.arange(256), [*range(0x21, 0x7F), *range(0xC3, 0xE0), *range(0xE4, 0xF5)])


def _byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in byte-level vocabularies.

    Printable bytes of Latin-1 stand for themselves, the others for the
    letters from U+0100 on.
    """
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


class BytePairs:
    """A byte-level tokenizer; it sees a text with a space in front."""

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True
        letters = _byte_letters()
        self.bytes = {
            i: bytes(letters[c] for c in token) if all(c in letters for c in token) else token.encode()
            for token, i in self.tokenizer.get_vocab().items()
        }

    def encode(self, texts: list[str]) -> list[list[int]]:
        found = self.tokenizer.encode_batch_fast([f" {text}" for text in texts], add_special_tokens=False)
        return [x.ids for x in found]


class Pieces:
    """A sentencepiece tokenizer that puts a space in front of a text itself."""

    def __init__(self, path: str):
        from sentencepiece import SentencePieceProcessor

        self.model = SentencePieceProcessor(model_file=path)
        self.bytes = {}
        for i in range(self.model.get_piece_size()):
            piece = self.model.id_to_piece(i)
            self.bytes[i] = bytes([int(piece[3:5], 16)]) if self.model.is_byte(i) else piece.replace("▁", " ").encode()

    def encode(self, texts: list[str]) -> list[list[int]]:
        return self.model.encode(texts, num_threads=1)


@dataclass
class Words:
    """Ids of distinct words end to end; word k has counts[k] of them from begin[k]. Known ones are ``whole``."""

    ids: np.ndarray
    begin: np.ndarray
    counts: np.ndarray
    whole: np.ndarray


def _encode_words(model: BytePairs | Pieces, sizes: np.ndarray, found: list[bytes], plain: np.ndarray) -> Words:
    """Encode each word once, ``plain`` ones many at a time, and check that its bytes come back."""
    groups = [g for g in np.split(np.flatnonzero(plain), range(_JOINED, len(found), _JOINED)) if len(g)]
    groups += [np.array([i]) for i in np.flatnonzero(~plain)]
    begin, counts, whole = np.zeros(len(found), np.int64), np.zeros(len(found), np.int64), np.zeros(len(found), bool)
    flat, total, lengths = [], 0, np.array([len(word) + 1 for word in found], np.int64)
    while groups:
        again = []
        texts = [b" ".join([found[i] for i in group]) for group in groups]
        for group, text, ids in zip(groups, texts, model.encode([text.decode() for text in texts])):
            if b"".join(map(model.bytes.__getitem__, ids)) == b" " + text:
                ids = np.array(ids, np.int64)
                last = np.searchsorted(np.cumsum(sizes[ids]), np.cumsum(lengths[group])) + 1
                begin[group] = total + np.append(0, last[:-1])
                counts[group] = np.diff(last, prepend=0)
                whole[group] = True
                flat.append(ids)
                total += len(ids)
            elif len(group) > 1:
                again += [np.array([i]) for i in group]
        groups = again
    return Words(np.concatenate(flat) if flat else np.zeros(0, np.int64), begin, counts, whole)


@dataclass
class Tokens:
    """Ids and end bytes of the tokens of some texts; those of text i are bounds[i]:bounds[i + 1]."""

    ids: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray


class PairEncoder:
    """Encodes texts with two tokenizers at once, each distinct word only once.

    Neither tokenizer joins what stands before a single space with what follows
    it, so texts are cut there. Texts that a tokenizer does not give back byte
    for byte have no tokens.
    """

    def __init__(self, first: BytePairs, second: Pieces):
        self.models = first, second
        self.sizes = [np.array([len(m.bytes.get(i, b"")) for i in range(max(m.bytes) + 1)]) for m in self.models]

    def read(self, texts: pa.Array) -> None:
        """Cut a block of texts into words and encode the distinct ones."""
        data, at = words.raw_bytes(texts.fill_null("") if texts.null_count else texts)
        cut = np.zeros(len(data), bool)
        cut[1:-1] = (data[1:-1] == 0x20) & _WHOLE[data[:-2]] & _VISIBLE[data[2:]]
        for edge in (at, at - 1):  # a text's first and last space are its own
            cut[edge[(edge >= 0) & (edge < len(data))]] = False
        spaces = np.flatnonzero(cut)
        starts = np.sort(np.concatenate([at[:-1], spaces + 1]))
        ends = np.sort(np.concatenate([at[1:], spaces]))
        self.bounds = np.arange(len(at)) + np.searchsorted(spaces, at)
        self.codes, distinct = pd.factorize(words.hash_spans(data, starts, ends, fold=False))
        seen = np.empty(len(distinct), np.int64)
        seen[self.codes[::-1]] = np.arange(len(self.codes))[::-1]
        low, high = starts[seen], ends[seen]
        plain = low < high
        plain[plain] = _VISIBLE[data[low[plain]]] & _WHOLE[data[high[plain] - 1]]
        found = [data[a:b].tobytes() for a, b in zip(low.tolist(), high.tolist())]
        self.words = [_encode_words(model, sizes, found, plain) for model, sizes in zip(self.models, self.sizes)]

    def tokens(self, low: int, high: int) -> tuple[Tokens, Tokens]:
        """The tokens of texts ``low`` to ``high`` of the block read last."""
        codes = self.codes[self.bounds[low] : self.bounds[high]]
        bounds = self.bounds[low : high + 1] - self.bounds[low]
        broken = np.append(0, np.cumsum(~(self.words[0].whole & self.words[1].whole)[codes]))
        whole = np.repeat(np.diff(broken[bounds]) == 0, np.diff(bounds))
        out = []
        for found, sizes in zip(self.words, self.sizes):
            counts = np.where(whole, found.counts[codes], 0)
            total = np.append(0, np.cumsum(counts))
            ids = found.ids[np.repeat(found.begin[codes] - total[:-1], counts) + np.arange(total[-1])]
            out.append(Tokens(ids, np.cumsum(sizes[ids]), total[bounds]))
        return out[0], out[1]


def align(first: list[int], second: list[int]) -> tuple[np.ndarray, np.ndarray]:
    """The last token of each group in both texts, given the ends of all tokens.

    Both lists ascend and have the same last entry.
    """
    i = j = 0
    n, starts, others, sizes = len(first), [], [], []
    while i < n:
        x, y = first[i], second[j]
        while x != y:
            if x < y:
                i += 1
                x = first[i]
            else:
                j += 1
                y = second[j]
        start, step = i, 1  # both end together here, and perhaps go on in step
        starts.append(i)
        others.append(j)
        i, j = i + 1, j + 1
        if i < n and first[i] == second[j]:
            while i < n and first[i : i + step] == second[j : j + step]:
                i, j, step = i + step, j + step, 2 * step
            while step > 1:  # the run ends within the last slice
                step //= 2
                if first[i : i + step] == second[j : j + step]:
                    i, j = i + step, j + step
            i = min(i, n)
        sizes.append(i - start)
    lengths = np.array(sizes, np.int64)
    steps = np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    return tuple(np.repeat(np.array(at, np.int64), lengths) + steps for at in (starts, others))


class GroupText:
    """Groups written as ``a1,a2|b1;a3|b2``: the ids of both tokenizers, group by group."""

    def __init__(self, largest: int):
        texts = [f"{i}{mark}".encode() for mark in ",|;" for i in range(largest + 1)]
        self.sizes, self.count = np.array([len(t) for t in texts], np.int64), largest + 1
        self.rows = np.array(texts, "S").view(np.uint8).reshape(len(texts), -1)

    def digests(self, a: Tokens, b: Tokens, last_a: np.ndarray, last_b: np.ndarray) -> list[str]:
        """The SHA-256 of each text's groups; empty for a text without tokens."""
        marks = np.zeros(len(a.ids), np.int64), np.zeros(len(b.ids), np.int64)
        marks[0][last_a], marks[1][last_b] = 1, 2
        codes = np.empty(len(a.ids) + len(b.ids), np.int64)
        group_a = np.append(0, np.cumsum(marks[0] > 0))[:-1]
        group_b = np.append(0, np.cumsum(marks[1] > 0))[:-1]
        codes[np.arange(len(a.ids)) + np.append(0, last_b + 1)[group_a]] = marks[0] * self.count + a.ids
        codes[np.arange(len(b.ids)) + last_a[group_b] + 1] = marks[1] * self.count + b.ids
        rows = self.rows[codes]
        flat = rows[rows != 0].tobytes()
        at = np.append(0, np.cumsum(self.sizes[codes]))[a.bounds + b.bounds].tolist()
        return [hashlib.sha256(flat[x : y - 1]).hexdigest() if y > x else "" for x, y in zip(at, at[1:])]


ALIGNED = (
    "row bigint, doc_id bigint, n_a bigint, n_b bigint, n_groups bigint, groups_sha256 string, "
    "pairs array<struct<a:int,b:int,n:int>>"
)


def _pairs(row: np.ndarray, a: np.ndarray, b: np.ndarray, rows: int) -> pa.Array:
    """The distinct pairs of ids in each row and how often each occurs."""
    keys, n = np.unique((row << 40) | (a << 20) | b, return_counts=True)
    at = np.searchsorted(keys >> 40, np.arange(rows + 1)).astype(np.int32)
    low = (1 << 20) - 1
    fields = [pa.array(x.astype(np.int32)) for x in (keys >> 20 & low, keys & low, n)]
    return pa.ListArray.from_arrays(pa.array(at), pa.StructArray.from_arrays(fields, names=["a", "b", "n"]))


def _align(batches: Iterator[pa.RecordBatch], first: str, second: str) -> Iterator[pa.RecordBatch]:
    encoder, written = None, TaskContext.get().partitionId() << 40
    for batch in batches:
        for start, texts in words.blocks(batch.column("text"), BLOCK_BYTES):
            if encoder is None:
                encoder = PairEncoder(BytePairs(first), Pieces(second))
                writer = GroupText(max(len(sizes) for sizes in encoder.sizes))
            encoder.read(texts)
            for low, part in words.blocks(texts, SLICE_BYTES):
                a, b = encoder.tokens(low, low + len(part))
                last_a, last_b = align(a.ends.tolist(), b.ends.tolist())
                groups = np.searchsorted(last_a, a.bounds)
                row = np.repeat(np.arange(len(part)), np.diff(groups))
                yield pa.record_batch(
                    [pa.array(written + np.arange(len(part))), batch.column("doc_id").slice(start + low, len(part)),
                     pa.array(np.diff(a.bounds)), pa.array(np.diff(b.bounds)), pa.array(np.diff(groups)),
                     pa.array(writer.digests(a, b, last_a, last_b)), _pairs(row, a.ids[last_a], b.ids[last_b], len(part))],
                    names=[column.split()[0] for column in ALIGNED.split(", ")],
                )
                written += len(part)


def align_tokens(docs: DataFrame, first: str, second: str, folder: str) -> DataFrame:
    """Groups and links of every text, and how far its links are the usual ones.

    ``first`` is the file of a byte-level tokenizer, ``second`` that of a
    sentencepiece model; both see the text with a space in front. Returns
    ``doc_id, n_a, n_b`` (tokens), ``n_groups, n_links, n_best`` (links whose
    pair is the most frequent one of its second token), ``count_sum`` (how often
    the linked pairs occur in the corpus, added up) and ``groups_sha256``.

    Null and empty texts, and texts that a tokenizer changes, have no tokens.
    Every row of ``docs`` gives one row. ``folder`` is where the links and the
    counts of pairs are kept; all executors must reach it.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"))
    rows.mapInArrow(partial(_align, first=first, second=second), ALIGNED).write.parquet(f"{folder}/links")
    aligned = spark.read.parquet(f"{folder}/links")
    links = aligned.select("row", F.inline("pairs"))
    counts = links.groupBy("a", "b").agg(F.sum("n").alias("count"))
    counts.write.parquet(f"{folder}/counts")
    counts = spark.read.parquet(f"{folder}/counts")
    highest = counts.groupBy("b").agg(F.max("count").alias("highest"))
    # Spark broadcasts the written counts only while their files are small.
    scores = (
        links.join(counts.join(highest, "b"), ["a", "b"]).groupBy("row")
        .agg(
            F.sum("n").alias("n_links"), F.sum(F.when(F.col("count") == F.col("highest"), F.col("n")).otherwise(0)).alias("n_best"),
            F.sum(F.col("n") * F.col("count")).alias("count_sum"),
        )
    )
    found = aligned.drop("pairs").join(scores, "row", "left")
    return found.select(
        "doc_id", "n_a", "n_b", "n_groups",
        *(F.coalesce(name, F.lit(0)).cast("bigint").alias(name) for name in ("n_links", "n_best", "count_sum")), "groups_sha256",
    )


def token_counterparts(spark: SparkSession, folder: str) -> DataFrame:
    """For each token of the second tokenizer the tokens it is linked with most often: ``b, a, count``."""
    counts = spark.read.parquet(f"{folder}/counts")
    highest = counts.groupBy("b").agg(F.max("count").alias("count"))
    return counts.join(highest, ["b", "count"]).select("b", "a", "count")


def aligned_documents(spark: SparkSession, data_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Alignment of all documents between two vocabularies of the folder, by default ``TOKENIZER_DIR``."""
    folder = tokenizers or os.environ["TOKENIZER_DIR"]
    first, second = (os.path.join(folder, name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model"))
    return align_tokens(corpus_table(spark, data_dir, "documents"), first, second, scratch_path(spark, "alignment"))
