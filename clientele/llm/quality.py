"""Quality rules as a ledger of failure bits.

Every rule is evaluated once per document. The ledger keeps the measurements
and one bit per failed rule, so a policy (a versioned choice of rules) is a
bit mask: changing the policy, or asking what a rule contributes to it, never
reads the texts again.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from clientele.llm import words
from clientele.llm.tables import corpus_table

#: Measurements of one text, all counts.
MEASURES = (
    "n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words", "n_upper", "n_letters",
)

#: Each rule's name and the condition under which a document fails it. The place in
#: the list is the rule's bit, so rules are only ever added at the end.
RULES = (
    ("few_words", "n_words < 20"),
    ("repeated_passages", "100 * n_repeat_words > 30 * n_words"),
    ("many_symbols", "10 * n_symbols > n_words"),
    ("repeated_lines", "100 * n_dup_lines > 30 * n_lines"),
    ("word_length", "word_chars < 2 * n_words or word_chars > 15 * n_words"),
    ("shouting", "2 * n_upper > n_letters"),
)

#: Policies by version: the rules that reject a document. Repeated lines are recorded
#: but reject nothing: among labelled documents they mostly marked good ones.
POLICIES = {
    1: ("few_words", "repeated_passages"),
    2: ("few_words", "repeated_passages", "many_symbols", "word_length", "shouting"),
}

WINDOW = 8
_SYMBOLS = np.isin(np.arange(256), np.frombuffer(b"#*$%&|<>", np.uint8))
_UPPER = np.isin(np.arange(256), np.arange(0x41, 0x5B))
_LETTER = _UPPER | np.isin(np.arange(256), np.arange(0x61, 0x7B))
_WORD_CHAR = words.SPACED & ((np.arange(256) & 0xC0) != 0x80)


def _per_text(flags: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    total = np.zeros(len(flags) + 1, np.int64)
    np.cumsum(flags, out=total[1:])
    return total[bounds[1:]] - total[bounds[:-1]]


def _repeated(keys: np.ndarray) -> np.ndarray:
    """Keys that occur twice or more."""
    ordered = np.sort(keys)
    return np.unique(ordered[1:][ordered[1:] == ordered[:-1]])


def _repeat_words(w: words.Words) -> np.ndarray:
    """Words covered by the windows that a text holds twice or more."""
    out = np.zeros(len(w.bounds) - 1, np.int64)
    runs = words.windows(w.hashes, WINDOW)
    text = np.repeat(np.arange(len(out)), np.diff(w.bounds))
    whole = text[: len(runs)] == text[WINDOW - 1 :]
    keys = words.mix(runs + words.mix(text[: len(runs)].astype(np.uint64)))
    hits = np.flatnonzero(whole & np.isin(keys, _repeated(keys[whole])))
    if len(hits):
        edge = np.zeros(len(text) + 1, np.int64)
        np.add.at(edge, hits, 1)
        np.add.at(edge, hits + WINDOW, -1)
        np.add.at(out, text[np.cumsum(edge[:-1]) > 0], 1)
    return out


def _lines(w: words.Words) -> tuple[np.ndarray, np.ndarray]:
    """Per text: lines with a word, and those equal to an earlier line."""
    breaks = np.flatnonzero(w.data == 0x0A)
    n = len(w.texts) - 1
    start = np.sort(np.concatenate([w.texts[:-1], breaks + 1]), kind="stable")
    end = np.sort(np.concatenate([w.texts[1:], breaks]), kind="stable")
    text = np.repeat(np.arange(n), _per_text(w.data == 0x0A, w.texts) + 1)
    filled = np.searchsorted(w.start, start) < np.searchsorted(w.start, end)
    start, end, text = start[filled], end[filled], text[filled]
    keys = words.mix(words.hash_spans(w.data, start, end, False) + words.mix(text.astype(np.uint64)))
    _, first = np.unique(keys, return_index=True)
    lines = np.bincount(text, minlength=n)
    return lines, lines - np.bincount(text[first], minlength=n)


def _measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The first column as it is, and the measurements of the second."""
    for batch in batches:
        for row, texts in words.blocks(batch.column(1)):
            w = words.split(texts, fold=False)
            lines, same = _lines(w)
            counts = (
                np.diff(w.bounds), _per_text(_WORD_CHAR[w.data], w.texts), _per_text(_SYMBOLS[w.data], w.texts),
                lines, same, _repeat_words(w), _per_text(_UPPER[w.data], w.texts), _per_text(_LETTER[w.data], w.texts),
            )
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).slice(row, len(texts)), *(pa.array(x, pa.int64()) for x in counts)],
                names=[batch.schema.names[0], *MEASURES],
            )


def _judged(rows: DataFrame) -> DataFrame:
    """The first column of ``rows`` with the measurements and failure bits of the second, a text."""
    schema = StructType([rows.schema[0], *(StructField(m, LongType()) for m in MEASURES)])
    failed = F.lit(0).cast("bigint")
    for i, (_, condition) in enumerate(RULES):
        failed = failed.bitwiseOR(F.when(F.expr(condition), 1 << i).otherwise(0).cast("bigint"))
    return rows.mapInArrow(_measure, schema).withColumn("failed", failed)


def ledger(docs: DataFrame) -> DataFrame:
    """``doc_id``, the measurements and ``failed``, a bit mask of failed rules.

    One row per row of ``docs``, of which only ``doc_id`` and ``text`` are read.
    Words are runs of anything but white space, compared with their case. A
    null text is measured like an empty one: it has no words and fails
    ``few_words``.
    """
    return _judged(docs.select("doc_id", F.col("text").cast("string")))


def mask(names: tuple[str, ...]) -> int:
    return sum(1 << i for i, (name, _) in enumerate(RULES) if name in names)


def passes(version: int) -> Column:
    """Whether a ledger row is kept under a policy."""
    return F.col("failed").bitwiseAND(F.lit(mask(POLICIES[version]))) == 0


def ablation(entries: DataFrame, version: int) -> DataFrame:
    """Per rule of a policy: documents that fail it, and those only it rejects.

    One aggregation over the stored bits: a document is rejected by one rule
    alone when masking its bits with the policy leaves that rule's bit.
    """
    chosen = F.col("failed").bitwiseAND(F.lit(mask(POLICIES[version])))
    counts = []
    for name in POLICIES[version]:
        bit = mask((name,))
        counts.append(F.count_if(chosen.bitwiseAND(F.lit(bit)) != 0).alias(f"{name}_failed"))
        counts.append(F.count_if(chosen == bit).alias(f"{name}_alone"))
    names = POLICIES[version]
    rows = F.array(*[
        F.struct(F.lit(n).alias("rule"), F.col(f"{n}_failed").alias("failed"), F.col(f"{n}_alone").alias("only_this"))
        for n in names
    ])
    return entries.agg(*counts).select(F.inline(rows))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ledger of all documents with the verdicts of the first and the latest policy."""
    entries = ledger(corpus_table(spark, data_dir, "documents"))
    return entries.withColumn("base_failed", ~passes(1)).withColumn("kept", passes(max(POLICIES)))


def drop_low_quality(docs: DataFrame, version: int = max(POLICIES)) -> DataFrame:
    """Documents that pass a policy, with all their columns. Nothing is shuffled."""
    rows = docs.select(F.struct("*").alias("document"), F.col("text").cast("string"))
    return _judged(rows).where(passes(version)).select("document.*")
