"""Token alignment against plain encoding of whole texts and set operations on their ends."""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter

from clientele.llm import alignment
from tests.llm.helpers import documents, odd_texts

FIRST, SECOND = "byte_bpe_50k.json", "piece_bpe_32k.model"
ODD = [
    "a  b", " lead", "trail ", "tab\tx", "a  b", "　 x  y", "a▁b", "<s> <|endoftext|> </s>", "<0x41> é ﬁ ½ 日本 x",
    "it's 'tis 5's", "\n\n x \r\n y", " ", "  ", "\x00 \x1c a", "one  two   three", "x " * 40, "😀 😀😀 a😀",
]


def plain_groups(model, other, text):
    """Groups of ids from whole texts, cut where the running bytes of both agree."""
    a, b = model.encode([text])[0], other.encode([text])[0]
    raw = [b"".join(m.bytes[i] for i in ids) for m, ids in ((model, a), (other, b))]
    if not text or raw != [f" {text}".encode()] * 2:
        return [], [], []
    ends = []
    for m, ids in ((model, a), (other, b)):
        at, found = 0, []
        for i in ids:
            at += len(m.bytes[i])
            found.append(at)
        ends.append(found)
    groups, i, j = [], 0, 0
    for end in sorted(set(ends[0]) & set(ends[1])):
        k, m = ends[0].index(end) + 1, ends[1].index(end) + 1
        groups.append((a[i:k], b[j:m]))
        i, j = k, m
    return a, b, groups


def test_alignment_matches_plain_encoding(spark, scratch_dir):
    folder = os.environ["TOKENIZER_DIR"]
    first, second = os.path.join(folder, FIRST), os.path.join(folder, SECOND)
    rng = random.Random(6)
    letters = ["a", "B", " ", " ", "  ", "\n", "é", " ", "7", "'s", "_", "日", "\t", "▁", "the", "tion", "😀", " ", "."]
    texts = [*(t if t is None else t[:3000] for t in odd_texts()), *ODD, *("".join(rng.choices(letters, k=rng.randint(1, 30))) for _ in range(400))]
    model, other = alignment.BytePairs(first), alignment.Pieces(second)
    plain = [plain_groups(model, other, text or "") for text in texts]
    links = [[(a[-1], b[-1]) for a, b in groups] for _, _, groups in plain]
    counts = Counter(pair for own in links for pair in own)
    highest = Counter()
    for (_, b), n in counts.items():
        highest[b] = max(highest[b], n)
    expected = {}
    for i, ((a, b, groups), own) in enumerate(zip(plain, links)):
        text = ";".join(f"{','.join(map(str, x))}|{','.join(map(str, y))}" for x, y in groups)
        expected[i] = (
            len(a), len(b), len(groups), len(own), sum(counts[p] == highest[p[1]] for p in own), sum(counts[p] for p in own),
            hashlib.sha256(text.encode()).hexdigest() if groups else "",
        )
    rows = alignment.align_tokens(documents(spark, texts).repartition(3), first, second, f"{scratch_dir}/links").collect()
    assert {r["doc_id"]: tuple(r)[1:] for r in rows} == expected
    best = alignment.token_counterparts(spark, f"{scratch_dir}/links").collect()
    assert {(r["a"], r["b"]): r["count"] for r in best} == {p: n for p, n in counts.items() if n == highest[p[1]]}


def test_runs_of_any_length_are_jumped():
    rng = random.Random(7)
    for _ in range(300):
        ends = sorted(rng.sample(range(1, 200), rng.randint(1, 80)))
        first, second = ([e for e in ends if rng.random() < rng.choice([0.5, 0.95, 1])] for _ in range(2))
        first, second = (sorted({*side, 200}) for side in (first, second))
        a, b = alignment.align(first, second)
        assert [first[i] for i in a] == [second[j] for j in b] == sorted(set(first) & set(second))


def test_no_documents_no_rows(spark, scratch_dir):
    folder = os.environ["TOKENIZER_DIR"]
    rows = alignment.align_tokens(documents(spark, []), os.path.join(folder, FIRST), os.path.join(folder, SECOND), f"{scratch_dir}/links")
    assert rows.count() == 0
