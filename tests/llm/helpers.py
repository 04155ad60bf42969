"""Small document tables that the tests build."""

from __future__ import annotations

import random

SCHEMA = "doc_id long, text string, source string, id long, _text string, line string"
SYLLABLES = "ka lo mi ne ru sa ti vo pe da gu fi".split()


def words(seed: int, n: int) -> str:
    """Made-up words, the same for the same seed."""
    pick = random.Random(seed)
    return " ".join("".join(pick.choices(SYLLABLES, k=pick.randint(1, 4))) for _ in range(n))


def table(spark, texts, first_id: int = 1):
    """Documents with these texts, a source, and columns whose names operators use inside."""
    rows = [(first_id + k, t, f"site{k % 2}" if k % 7 else None, k, "x", None) for k, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)
