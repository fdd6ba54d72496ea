"""Small texts, odd ones included, and plain versions of what the operators compute."""

from __future__ import annotations

import random
import re

SPACED = re.compile(r"[^\x20\x09-\x0D]+")
ALNUM = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
LOWER = {i: i + 32 for i in range(65, 91)}
SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"


def words(text: str | None, kind: re.Pattern = SPACED, fold: bool = True) -> list[str]:
    text = text or ""
    return kind.findall(text.translate(LOWER) if fold else text)


def odd_texts(seed: int = 1) -> list[str | None]:
    """Prose with copies and edits, repeated lines, and empty, null, tiny, long and non-ASCII texts."""
    rng = random.Random(seed)
    vocabulary = ["The", "river", "stone", "über", "casa", "light,", "walks", "Night.", "çava", "a", "of", "seven", "日本"]
    vocabulary += ["".join(rng.choices("abdeilnorst", k=rng.randint(3, 9))) for _ in range(300)]

    def prose(n: int) -> str:
        return "".join(rng.choice(vocabulary) + rng.choice([" ", " ", " ", " ", "\n"]) for _ in range(n))

    texts: list[str | None] = [None, "", " \n\t ", "One", "one", "two words", "Two  words", "x" * 5000, "é", "!?", "a\x00b"]
    for size in (5, 12, 60, 60, 200):
        base = prose(size)
        parts = base.split(" ")
        texts += [base, base, base.upper()]
        for share in (0.02, 0.05, 0.1, 0.2):
            texts.append(" ".join(rng.choice(vocabulary) if rng.random() < share else p for p in parts))
    texts += [prose(40) for _ in range(10)] + ["the same line\n" * 30, prose(20000)]
    return texts


def documents(spark, texts: list[str | None]):
    rows = [(i, t, "en", f"src{i % 3}" if i % 7 else None, len(t or "")) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)
