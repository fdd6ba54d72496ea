"""Language identification with unigram models over a fixed public vocabulary.

Each language has a probability for every piece of the vocabulary. A word can
be cut into pieces in many ways; its probability is the sum over all of them,
which a forward pass over the word's characters computes. The probabilities
are learned by expectation maximisation with the matching backward pass.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clientele.llm import words
from clientele.llm.tables import corpus_table

#: Training documents of each language, about.
SAMPLE_DOCS = 1500
ROUNDS = 4
LONGEST = 10
#: Letters of a word that are learned from or scored at once; longer words are cut.
CUT = 60
UNKNOWN = 1e-7
SMOOTHING = 0.1
UNDETERMINED = "und"
START = "▁"

_LETTERS = words.ALNUM & ~np.isin(np.arange(256), np.arange(0x30, 0x3A))
_ASCII_LETTERS = _LETTERS & (np.arange(256) < 0x80)
_SCALE = 1e100
_BASE = np.uint64(0x9E3779B97F4A7C15)


class Pieces:
    """The pieces of a sentencepiece vocabulary, found in words by hash."""

    def __init__(self, path: str):
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=path)
        found = {model.id_to_piece(i).lower() for i in range(model.get_piece_size()) if not model.is_byte(i)}
        texts = sorted(p for p in found if 0 < len(p) <= LONGEST)
        keys = np.array([self._key(np.array([[ord(c) for c in p]], np.uint64))[0] for p in texts], np.uint64)
        order = np.argsort(keys)
        self.keys, self.size = keys[order], len(texts)

    @staticmethod
    def _key(chars: np.ndarray) -> np.ndarray:
        key = np.full(len(chars), chars.shape[1], np.uint64)
        for column in chars.T:
            key = (key ^ column) * _BASE
            key ^= key >> np.uint64(29)
        return key

    def arcs(self, chars: np.ndarray) -> dict[tuple[int, int], np.ndarray]:
        """Piece numbers of every stretch of words of one length; ``size`` means not a piece."""
        out = {}
        n = chars.shape[1]
        for start in range(n):
            for end in range(start + 1, min(n, start + LONGEST) + 1):
                key = self._key(chars[:, start:end])
                at = np.minimum(np.searchsorted(self.keys, key), self.size - 1)
                found = np.where(self.keys[at] == key, at, self.size)
                if end == start + 1 or (found < self.size).any():
                    out[start, end] = found
        return out

    def chances(self, table: np.ndarray, found: np.ndarray, single: bool) -> np.ndarray:
        """Probabilities of pieces; the last row of ``table`` is for stretches that are none."""
        out = table[found]
        return np.where((found == self.size)[:, None], UNKNOWN, out) if single else out


def _by_length(texts: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Indexes and characters of all words of each length, in bounded blocks."""
    sizes = np.array([len(t) for t in texts], np.int64)
    order = np.argsort(sizes, kind="stable")
    for group in np.split(order, np.flatnonzero(np.diff(sizes[order])) + 1):
        step = max(1, (1 << 21) // max(1, int(sizes[group[0]]) ** 2)) if len(group) else 1
        for i in range(0, len(group), step):
            part = group[i : i + step]
            joined = "".join(START + texts[j] for j in part).encode("utf-32-le", "surrogatepass")
            yield part, np.frombuffer(joined, np.uint32).reshape(len(part), -1).astype(np.uint64)


def _forward(pieces: Pieces, arcs: dict, n: int, table: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sums over all segmentations of each prefix, with the logarithm of what they were scaled by."""
    rows = len(arcs[0, 1])
    total = np.zeros((n + 1, rows, table.shape[1]))
    total[0], log = 1.0, np.zeros((rows, table.shape[1]))
    for end in range(1, n + 1):
        for start in range(max(0, end - LONGEST), end):
            if (start, end) in arcs:
                total[end] += total[start] * pieces.chances(table, arcs[start, end], end == start + 1)
        low = total[end] < 1 / _SCALE
        if low.any():
            total[max(0, end - LONGEST) : end + 1] *= np.where(low, _SCALE, 1.0)
            log -= np.where(low, np.log(_SCALE), 0.0)
    return total, log


def word_scores(pieces: Pieces, table: np.ndarray, texts: list[str]) -> np.ndarray:
    """Log probability of each word in each language, summed over its segmentations.

    Long words are scored in the parts that :func:`learn` cuts them into.
    """
    parts = [(i, t[at : at + CUT]) for i, t in enumerate(texts) for at in range(0, len(t), CUT)]
    word, out = np.array([i for i, _ in parts], np.int64), np.zeros((len(texts), table.shape[1]))
    for part, chars in _by_length([t for _, t in parts]):
        total, log = _forward(pieces, pieces.arcs(chars), chars.shape[1], table)
        np.add.at(out, word[part], np.log(total[-1]) + log)
    return out


def learn(pieces: Pieces, texts: list[str], counts: np.ndarray) -> np.ndarray:
    """Piece probabilities of one language from its distinct words.

    Languages written without spaces have whole sentences as words, so long
    words are cut into parts of ``CUT`` letters.
    """
    parts = [(t[at : at + CUT], n) for t, n in zip(texts, counts) for at in range(0, len(t), CUT)]
    blocks = [(part, pieces.arcs(chars), chars.shape[1]) for part, chars in _by_length([t for t, _ in parts])]
    weights = np.array([n for _, n in parts], float)
    chance = np.append(np.full(pieces.size, 1 / pieces.size), 0.0)
    for _ in range(ROUNDS):
        expected = np.zeros(pieces.size + 1)
        for part, arcs, n in blocks:
            total = np.zeros((n + 1, len(part)))
            back = np.zeros((n + 1, len(part)))
            total[0] = back[n] = 1.0
            worth = {
                at: pieces.chances(chance[:, None], found, at[1] == at[0] + 1)[:, 0] for at, found in arcs.items()
            }
            for start, end in sorted(arcs, key=lambda at: at[1]):
                total[end] += total[start] * worth[start, end]
            for start, end in sorted(arcs, key=lambda at: -at[0]):
                back[start] += back[end] * worth[start, end]
            share = np.divide(weights[part], total[n], out=np.zeros(len(part)), where=total[n] > 0)
            for (start, end), found in arcs.items():
                expected += np.bincount(
                    found, total[start] * worth[start, end] * back[end] * share, minlength=pieces.size + 1
                )
        chance = (expected + SMOOTHING) / (expected[:-1].sum() + SMOOTHING * pieces.size)
        chance[-1] = 0.0
    return chance[:-1]


def _distinct_words(texts: pa.Array) -> tuple[words.Words, np.ndarray, list[str]]:
    w = words.split(texts, _LETTERS)
    codes, distinct = pd.factorize(w.hashes)
    seen = np.empty(len(distinct), np.int64)
    seen[codes[::-1]] = np.arange(len(codes))[::-1]
    return w, codes, [w.data[a:b].tobytes().decode().lower() for a, b in zip(w.start[seen], w.end[seen])]


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        frame = pd.DataFrame({"lang": batch.column("lang").to_pylist()})
        for lang, rows in frame.groupby("lang").groups.items():
            _, codes, distinct = _distinct_words(batch.column("text").take(pa.array(rows)))
            if distinct:
                n = np.bincount(codes)
                yield pa.record_batch([[lang] * len(n), distinct, pa.array(n)], names=["lang", "word", "n"])


class LanguageModel:
    """Piece probabilities of all languages of a labelled table.

    About ``sample_docs`` documents of each language are used, chosen by hash;
    the model has one number per piece and language.
    """

    def __init__(self, labelled: DataFrame, vocabulary: str, sample_docs: int = SAMPLE_DOCS):
        self.vocabulary = vocabulary
        known = labelled.where("lang is not null and text is not null")
        sizes = {r["lang"]: r["count"] for r in known.groupBy("lang").count().collect()}
        share = F.lit(0.0)
        for lang, n in sizes.items():
            share = F.when(F.col("lang") == lang, sample_docs / n).otherwise(share)
        sample = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < share * 1_000_000)
        counts = (
            sample.select("lang", "text").mapInArrow(_count_words, "lang string, word string, n bigint")
            .groupBy("lang", "word").agg(F.sum("n").alias("n"))
        )

        def fit(group: pd.DataFrame) -> pd.DataFrame:
            group = group.sort_values("word")
            found = learn(Pieces(vocabulary), group["word"].tolist(), group["n"].to_numpy())
            return pd.DataFrame({"lang": [group["lang"].iloc[0]], "chance": [found]})

        rows = counts.groupBy("lang").applyInPandas(fit, "lang string, chance array<double>").collect()
        rows.sort(key=lambda r: r["lang"])
        self.languages = [r["lang"] for r in rows]
        self.table = np.array([r["chance"] for r in rows]).T


def _identify(
    batches: Iterator[pa.RecordBatch], vocabulary: str, languages: list[str], table: np.ndarray
) -> Iterator[pa.RecordBatch]:
    pieces = Pieces(vocabulary)
    table = np.vstack([table, np.zeros(len(languages))])
    for batch in batches:
        for row, texts in words.blocks(batch.column("text"), 1 << 25):
            w, codes, distinct = _distinct_words(texts)
            scores = word_scores(pieces, table, distinct)
            total = np.zeros((len(texts), len(languages)))
            full = np.flatnonzero(np.diff(w.bounds))
            for i in range(len(languages) if len(full) else 0):
                total[full, i] = np.add.reduceat(scores[codes, i], w.bounds[full])
            best = total.argmax(1)
            score = 1 / np.exp(total - total.max(1, keepdims=True)).sum(1)
            plain = np.append(0, np.cumsum(_ASCII_LETTERS[w.data]))
            certain = plain[w.texts[1:]] > plain[w.texts[:-1]]
            for i in np.flatnonzero(~certain):
                certain[i] = any(c.isalpha() for c in texts[int(i)].as_py() or "")
            named = [languages[b] if c else UNDETERMINED for b, c in zip(best, certain)]
            part = batch.slice(row, len(texts))
            yield pa.record_batch(
                [part.column("doc_id"), pa.array(named), pa.array(np.where(certain, score, 0.0))],
                names=["doc_id", "lang_pred", "score"],
            )


def identify(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``doc_id, lang_pred, score``: the likeliest language and its probability.

    Only ``text`` is looked at. A null text, or one without a letter, is
    ``und`` with score 0; so is every text if the model knows no language.
    """
    rows = docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"))
    if not model.languages:
        return rows.select("doc_id", F.lit(UNDETERMINED).alias("lang_pred"), F.lit(0.0).alias("score"))
    run = partial(_identify, vocabulary=model.vocabulary, languages=model.languages, table=model.table)
    return rows.mapInArrow(run, "doc_id bigint, lang_pred string, score double")


def document_languages(spark: SparkSession, data_dir: str, vocabulary: str | None = None) -> DataFrame:
    """The language of every document, learned from four fifths of them.

    The vocabulary defaults to one below ``TOKENIZER_DIR``.
    """
    vocabulary = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    docs = corpus_table(spark, data_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    model = LanguageModel(docs.where(~held_out), vocabulary)
    found = identify(docs, model)
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
