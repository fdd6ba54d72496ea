"""Token ids as Arrow files of equal-length sequences.

Documents are encoded in ascending id order and their ids packed end to end
into sequences of one length. A part consists of two Arrow files:

* ``<part>.arrow``: record batches of two fixed-size-list columns, ``ids`` and
  ``mask`` (false for padding at the end of the part, one bit each). Sequence i
  lies at a computable place, so a memory-mapped file gives any sequence as an
  array without copying.
* ``<part>.documents.arrow``: ``doc_id`` and ``n_tokens`` in the same order.
"""

from __future__ import annotations

import os
import uuid
import zlib
from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clientele.llm import words
from clientele.llm.tables import corpus_table
from clientele.session import materialize, scratch_path

LENGTH = 2048
BATCH_SEQUENCES = 256
END_ID = 2
_JOINED = 256
_ALNUM = np.isin(np.arange(256), [*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B)])


class Encoder:
    """A tokenizer that ignores white space, applied to each distinct word once.

    Such a tokenizer gives a text the ids of its words, one after the other. So
    the words of a block are looked up by hash, and only distinct ones encoded.
    """

    def __init__(self, path: str, end_id: int):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer, self.end_id = Tokenizer.from_file(path), end_id
        vocabulary = self.tokenizer.get_vocab()
        self.closes = np.zeros(max(vocabulary.values()) + 1, bool)
        self.closes[[i for token, i in vocabulary.items() if token.endswith("</w>")]] = True
        self.kind = np.uint16 if len(self.closes) <= 1 << 16 else np.uint32

    def _plain(self, found: list[str]) -> list[np.ndarray]:
        return [np.array(e.ids, self.kind) for e in self.tokenizer.encode_batch_fast(found, add_special_tokens=False)]

    def _words(self, found: list[str]) -> list[np.ndarray]:
        """The ids of each word. Words of letters only are encoded many at a time."""
        out: list[np.ndarray] = [np.zeros(0, self.kind)] * len(found)
        letters = [i for i, word in enumerate(found) if word.isalpha()]
        rest = [i for i, word in enumerate(found) if not word.isalpha()]
        groups = [letters[i : i + _JOINED] for i in range(0, len(letters), _JOINED)]
        for group, ids in zip(groups, self._plain([" ".join(found[i] for i in g) for g in groups])):
            parts = np.split(ids, np.flatnonzero(self.closes[ids]) + 1)[:-1]
            if len(parts) == len(group):
                for i, part in zip(group, parts):
                    out[i] = part
            else:  # a letter that its lower case splits
                rest += group
        for i, ids in zip(rest, self._plain([found[i] for i in rest])):
            out[i] = ids
        return out

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the texts, each closed by the end id, and how many each text has."""
        texts = texts.fill_null("") if texts.null_count else texts
        first, at, data, last = words.edges(texts, words.SPACED)
        start, end = np.flatnonzero(first), np.flatnonzero(last) + 1
        # A comma or full stop that closes a plain word is a word of its own.
        tail = (end - start > 1) & np.isin(data[end - 1], [0x2C, 0x2E]) & _ALNUM[data[end - 2]]
        where = np.flatnonzero(tail)
        start = np.insert(start, where + 1, end[where] - 1)
        end = np.insert(end, where, end[where] - 1)
        special = b"<|" in data.tobytes()  # special tokens are told apart by case
        codes, distinct = pd.factorize(words.hash_spans(data, start, end, fold=not special))
        seen = np.empty(len(distinct), np.int64)
        seen[codes[::-1]] = np.arange(len(codes))[::-1]
        ids = self._words([data[a:b].tobytes().decode() for a, b in zip(start[seen], end[seen])])
        size = np.array([len(x) for x in ids], np.int64)
        begin = np.cumsum(size) - size
        counts = size[codes]
        total = np.append(0, np.cumsum(counts))
        flat = np.concatenate(ids) if ids else np.zeros(0, self.kind)
        flat = flat[np.repeat(begin[codes] - total[:-1], counts) + np.arange(total[-1])]
        bounds = total[np.searchsorted(start, at)]
        return np.insert(flat, bounds[1:], self.end_id), np.diff(bounds) + 1


def _open(folder: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(folder)


class PartWriter:
    """Packs documents into sequences and writes full record batches as they fill up."""

    def __init__(self, folder: str, name: str, kind: type, length: int):
        self.store, path = _open(folder)
        self.path, self.length, self.kind = f"{path}/{name}", length, kind
        self.schema = pa.schema(
            [("ids", pa.list_(pa.from_numpy_dtype(kind), length)), ("mask", pa.list_(pa.bool_(), length))]
        )
        self.documents_schema = pa.schema([("doc_id", pa.int64()), ("n_tokens", pa.int64())])
        self.store.create_dir(path, recursive=True)
        self.out = self.store.open_output_stream(f"{self.path}.arrow")
        self.documents_out = self.store.open_output_stream(f"{self.path}.documents.arrow")
        self.file = pa.ipc.new_file(self.out, self.schema)
        self.documents = pa.ipc.new_file(self.documents_out, self.documents_schema)
        self.ids, self.n_tokens = np.zeros(0, kind), 0

    def add(self, doc_ids: pa.Array, ids: np.ndarray, sizes: np.ndarray) -> None:
        self.ids = np.append(self.ids, ids)
        self.n_tokens += len(ids)
        self.documents.write_batch(pa.record_batch([doc_ids, pa.array(sizes)], schema=self.documents_schema))
        step = self.length * BATCH_SEQUENCES
        full = len(self.ids) // step * step
        for at in range(0, full, step):
            self._write(self.ids[at : at + step])
        self.ids = self.ids[full:]

    def _write(self, ids: np.ndarray) -> None:
        padded = np.pad(ids, (0, -len(ids) % self.length))
        mask = np.arange(len(padded)) < len(ids)
        columns = [pa.FixedSizeListArray.from_arrays(pa.array(x), self.length) for x in (padded, mask)]
        self.file.write_batch(pa.record_batch(columns, schema=self.schema))

    def close(self) -> None:
        if len(self.ids):
            self._write(self.ids)
        for x in (self.file, self.documents, self.out, self.documents_out):
            x.close()


class PartReader:
    """Random access to the sequences and documents of a part, without copying where it is mapped."""

    def __init__(self, folder: str, name: str):
        store, path = _open(folder)

        def source(file: str):
            return pa.memory_map(file) if isinstance(store, fs.LocalFileSystem) else store.open_input_file(file)

        self.file = pa.ipc.open_file(source(f"{path}/{name}.arrow"))
        self.documents = pa.ipc.open_file(source(f"{path}/{name}.documents.arrow")).read_all()
        self.length = self.file.schema.field("ids").type.list_size

    def _batch(self, number: int) -> np.ndarray:
        return self.file.get_batch(number).column("ids").flatten().to_numpy()

    def sequence(self, i: int) -> np.ndarray:
        """Sequence ``i`` as a view of the file."""
        at = i % BATCH_SEQUENCES * self.length
        return self._batch(i // BATCH_SEQUENCES)[at : at + self.length]

    def mask(self, i: int) -> pa.BooleanArray:
        """Which places of sequence ``i`` hold a token, as a view of the file."""
        return self.file.get_batch(i // BATCH_SEQUENCES).column("mask")[i % BATCH_SEQUENCES].values

    def texts(self) -> Iterator[np.ndarray]:
        """The ids of each document, in order."""
        step, number, at, batch = self.length * BATCH_SEQUENCES, -1, 0, None
        for size in self.documents.column("n_tokens").to_pylist():
            parts = []
            while size:
                if at // step != number:
                    number = at // step
                    batch = self._batch(number)
                parts.append(batch[at % step : at % step + size])
                at, size = at + len(parts[-1]), size - len(parts[-1])
            yield parts[0] if len(parts) == 1 else np.concatenate(parts)


def _write_part(
    batches: Iterator[pa.RecordBatch], folder: str, tokenizer: str, end_id: int, length: int
) -> Iterator[pa.RecordBatch]:
    part, writer = TaskContext.get().partitionId(), None
    name = f"part-{part:06d}-{uuid.uuid4().hex[:12]}"  # a repeated task leaves the first one's files unused
    for batch in batches:
        for row, texts in words.blocks(batch.column("text"), 1 << 25):
            if writer is None:
                encoder = Encoder(tokenizer, end_id)
                writer = PartWriter(folder, name, encoder.kind, length)
            writer.add(batch.column("doc_id").slice(row, len(texts)), *encoder.encode(texts))
    if writer is not None:
        writer.close()
        yield pa.record_batch([pa.array([part], pa.int32()), pa.array([name]), pa.array([writer.n_tokens])], names=["part", "name", "n_tokens"])


def write_tokens(
    docs: DataFrame, folder: str, tokenizer: str, end_id: int = END_ID, length: int = LENGTH
) -> DataFrame:
    """Encode all texts in ascending ``doc_id`` order and write them below ``folder``.

    Returns the parts in order: ``part, name, n_tokens``. A null text is
    encoded like an empty one, as the end id alone. Rows with equal ids stay
    together; null ids come first. ``folder`` is a path or URI that all
    executors can write to; ``tokenizer`` is a file every executor has.
    """
    rows = docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"))
    write = partial(_write_part, folder=folder, tokenizer=tokenizer, end_id=end_id, length=length)
    ordered = rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    return materialize(ordered.mapInArrow(write, "part int, name string, n_tokens bigint"))


def _read_parts(batches: Iterator[pa.RecordBatch], folder: str) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for name, start in zip(batch.column("name").to_pylist(), batch.column("start").to_pylist()):
            reader = PartReader(folder, name)
            sizes = reader.documents.column("n_tokens").to_numpy()
            sums = [zlib.crc32(ids.astype("<u4").tobytes()) for ids in reader.texts()]
            yield pa.record_batch(
                [reader.documents.column("doc_id").combine_chunks(), pa.array(start + np.cumsum(sizes) - sizes),
                 pa.array(sizes), pa.array(sums, pa.int64())],
                names=["doc_id", "start", "n_tokens", "ids_crc32"],
            )


def token_index(parts: DataFrame, folder: str) -> DataFrame:
    """Each document's place in the whole token stream and the checksum of its ids, read from the files."""
    starts = parts.withColumn(  # a row per file
        "start", F.sum("n_tokens").over(Window.orderBy("part")) - F.col("n_tokens")
    )
    return (
        starts.repartition(parts.sparkSession.sparkContext.defaultParallelism * 4, "name")
        .mapInArrow(partial(_read_parts, folder=folder), "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint")
    )


def document_tokens(spark: SparkSession, data_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Token files of all documents, read back; the tokenizer defaults to one below ``TOKENIZER_DIR``."""
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    folder = scratch_path(spark, "tokens")
    return token_index(write_tokens(corpus_table(spark, data_dir, "documents"), folder, tokenizer), folder)
