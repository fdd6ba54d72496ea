"""The n-gram join against a comparison of all pairs."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clientele.llm import overlap_join
from clientele.llm.components import connected_components
from tests.llm.helpers import documents, odd_texts, words


def ngrams(text, width):
    found = words(text)
    return {tuple(found[i : i + width]) for i in range(max(1, len(found) - width + 1))} if found else set()


def components(texts, width, percent):
    sets = [ngrams(t, width) for t in texts]
    group = list(range(len(sets)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if group[i] != group[j] and a and b and 100 * len(a & b) >= percent * len(a | b):
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    return {i: (len(s), g) for i, (s, g) in enumerate(zip(sets, group))}


def found(docs, width, percent):
    return {r["id"]: (r["n_shingles"], r["component_id"]) for r in overlap_join.overlap_groups(docs, ngram_words=width, percent=percent).collect()}


@pytest.mark.parametrize(("width", "percent"), [(1, 60), (4, 85), (2, 100)])
def test_groups_match_all_pairs(spark, width, percent):
    texts = odd_texts()
    rng = random.Random(8)
    texts += [" ".join(rng.choices("abcdef", k=rng.randint(1, 7))) for _ in range(150)]
    docs = documents(spark, texts).withColumn("hub", F.lit("x")).repartition(3)
    assert found(docs, width, percent) == components(texts, width, percent)


def test_crowded_hubs_lose_no_link(spark, monkeypatch):
    """Records built from stock phrases: most are unlike, some are copies of each other."""
    monkeypatch.setattr(overlap_join, "SLICE_TEXTS", 20)
    rng = random.Random(9)
    phrases = [" ".join(f"p{i}{c}" for c in "abc") for i in range(60)]
    texts = []
    for _ in range(130):
        text = " ".join(p for p in phrases if rng.random() < 0.8)
        texts.append(text)
        if rng.random() < 0.4:
            edited = text.split(" ")
            for i in rng.sample(range(len(edited)), 4):
                edited[i] = f"new{rng.random()}"
            texts.append(" ".join(edited))
    expected = components(texts, 2, 80)
    assert len({g for _, g in expected.values()}) > 40
    assert found(documents(spark, texts), 2, 80) == expected


def test_repeated_and_unknown_ids(spark):
    text = " ".join(f"word{i}" for i in range(40))
    rows = [(1, text), (1, text), (2, f"{text} more"), (3, None), (None, text), (4, "a b"), (4, f"more {text}")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    groups = {(r["id"], r["component_id"]) for r in overlap_join.overlap_groups(docs).where("id is not null").collect()}
    assert {(1, 1), (2, 1), (3, 3), (4, 1)} <= groups
    assert overlap_join.overlap_groups(docs.where("false")).count() == 0


def test_links_lead_straight_to_the_smallest_id(spark, monkeypatch):
    """Each text is like the next few only, but no chain of links is left to follow step by step."""
    seen = []
    monkeypatch.setattr(overlap_join, "connected_components", lambda links: seen.append(links) or connected_components(links))
    texts = [" ".join(f"w{k}" for k in range(i, i + 40)) for i in range(60)]
    assert {g for _, g in found(documents(spark, texts), 2, 90).values()} == {0}
    links = {tuple(r) for r in seen[0].collect()}
    assert {a for a, _ in links} == set(range(60))
    assert all(b <= a and (b, b) in links for a, b in links)


def test_crowded_hubs_do_not_read_the_corpus_again(spark, monkeypatch, scratch_dir):
    """Only the texts that may have links are compared, from a copy of their own."""
    monkeypatch.setattr(overlap_join, "SLICE_TEXTS", 5)
    read, sliced = [], overlap_join._sliced

    def watched(*args):
        read.append({f for a in args if isinstance(a, DataFrame) for f in a.inputFiles()})
        return sliced(*args)

    monkeypatch.setattr(overlap_join, "_sliced", watched)
    phrases = [f"a{i} b{i}" for i in range(12)]
    texts = [" ".join(p for k, p in enumerate(phrases) if k != i % 12) + f" end{i // 12}" for i in range(48)]
    documents(spark, texts).write.parquet(f"{scratch_dir}/corpus")
    corpus = spark.read.parquet(f"{scratch_dir}/corpus")
    assert found(corpus, 1, 95) == components(texts, 1, 95)
    assert len(read) == 2
    assert not set().union(*read) & set(corpus.inputFiles())
