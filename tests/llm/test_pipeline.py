"""The whole chain of stages on a small folder with planted copies and benchmark passages."""

import random

from corpus_pipeline import run

WORDS = [a + b + c for a in ("ka", "mo", "tir", "sel") for b in ("ne", "lu", "dra") for c in ("", "n", "st", "mi")]


def prose(seed, n=120):
    """Made-up sentences of random words."""
    rng = random.Random(seed)
    sentences = (" ".join(rng.choice(WORDS) for _ in range(10)).capitalize() for _ in range(n // 10))
    return ". ".join(sentences) + "."


def test_copies_and_benchmark_passages_are_dropped_and_clean_documents_stay(spark, scratch_dir):
    passage = prose("passage", 40)
    texts = {i: prose(i) for i in range(40)}
    texts |= {100: texts[0], 101: texts[1] + " Ending", 102: f"{prose(102)} {passage} {prose(103)}", 104: None, 105: "# # #"}
    rows = [(i, text, "en", f"s{i % 2}", len(text or "")) for i, text in texts.items()]
    schema = "doc_id bigint, text string, lang string, source string, n_chars bigint"
    spark.createDataFrame(rows, schema).write.parquet(f"{scratch_dir}/documents.parquet")
    spark.createDataFrame([(1, passage)], "item_id bigint, text string").write.parquet(f"{scratch_dir}/benchmark.parquet")
    found = run(spark, scratch_dir).collect()
    left = {r["doc_id"] for r in found}
    assert not left & {100, 101, 102, 104, 105}
    # Weights of 5 and 2 leave out a part of the second source, but nothing of the first.
    assert {i for i in range(40) if i % 2 == 0} <= left <= set(range(40))
    assert all(r["text"] == texts[r["doc_id"]] and r["assigned_shard"] is not None for r in found)
