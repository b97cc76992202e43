"""Made-up documents for the tests: copies, near copies, shared passages and odd rows."""

from __future__ import annotations

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, size string, hash string, deal string"


def documents(spark, n: int = 240, seed: int = 1):
    """A table with clashing extra columns, and the (id, text) pairs in it."""
    rng = random.Random(seed)
    words = [f"w{i}é"[:rng.randint(2, 5)] + str(i) for i in range(80)]
    base = [rng.choice(words) for _ in range(900)]
    texts = []
    for i in range(n):
        cut = base[(a := rng.choice([0, 0, 0, 300, 600])):a + rng.choice([4, 40, 41, 200])]
        for _ in range(rng.choice([0, 0, 1, 2, 9])):
            cut[rng.randrange(len(cut))] = rng.choice(words)
        texts.append([" ", "\n", "  "][i % 3].join(cut))
    texts[3:9] = [None, "", " \t\n", "Short", "!!! 123", "x " * 30_000]
    rows = [(i * 7 - 40, t, None, [None, "b", "a"][i % 3], len(t or ""), "1", "h", "d") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(4), [(r[0], r[1]) for r in rows]


def nothing(spark):
    return spark.createDataFrame([], SCHEMA)
