"""Random texts made up for the tests."""

from __future__ import annotations

import random

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"


def sentence(rng: random.Random, n_words: int, vocabulary: int = 400) -> list[str]:
    return [f"w{rng.randrange(vocabulary)}" for _ in range(n_words)]


def overlapping_texts(seed: int, n: int = 60) -> list[tuple[int, str | None]]:
    """Texts that share passages, with edited copies, exact copies, repeats within a text and odd rows."""
    rng = random.Random(seed)
    passages = [sentence(rng, 45) for _ in range(6)]
    rows: list[tuple[int, str | None]] = []
    for doc_id in range(n):
        words = sentence(rng, rng.randrange(40))
        for _ in range(rng.randrange(3)):
            passage = list(rng.choice(passages))
            if rng.random() < 0.5:
                passage[rng.randrange(len(passage))] = "edited"
            words += passage[rng.randrange(10) :] + sentence(rng, rng.randrange(5))
        rows.append((doc_id, rng.choice([" ", "  ", "\n"]).join(words)))
    rows += [(n, rows[3][1]), (n + 1, rows[3][1]), (n + 2, None), (n + 3, ""), (n + 4, " \t\n"), (n + 5, "ba " * 90), (n + 6, "é\u00a0ü " * 40)]
    return rows


def with_odd_columns(spark, rows, name: str = "doc_id"):
    """A table with further columns whose names the operators use themselves."""
    fields = ("key", "start", "length", "sequence_id", "anchor", "fingerprint", "score", "host", "line", "n_removed")
    frame = spark.createDataFrame(rows, f"{name} long, text string")
    return frame.selectExpr("*", *(f"'x' AS {field}" for field in fields))
