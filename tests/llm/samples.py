"""Small document tables made up for the tests."""

from __future__ import annotations

import random

DOCUMENTS = "doc_id bigint, text string, lang string, source string, n_chars bigint"


def documents(spark, texts, source="web", first=0):
    rows = [(first + i, t, "en", source, len(t or "")) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOCUMENTS)


def prose(n: int, seed: int, vocabulary: int = 5000) -> str:
    """n made-up words, with a line break now and then."""
    draw = random.Random(seed)
    return "".join(f"w{draw.randrange(vocabulary)}x" + ("\n" if draw.random() < 0.05 else " ") for _ in range(n))
