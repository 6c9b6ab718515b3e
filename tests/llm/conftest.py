"""Small document tables for the corpus operators."""

from __future__ import annotations

import random

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def prose(seed: int, words: int) -> str:
    """Made-up words, different for each seed."""
    dice = random.Random(seed)
    return " ".join("".join(dice.choice(["ka", "lo", "mi", "ru", "te", "so"]) for _ in range(dice.randint(1, 4))) for _ in range(words))


@pytest.fixture(scope="session")
def odd_texts() -> dict[int, str | None]:
    """Null, empty, blank, short, repeated, non-ASCII and long texts."""
    base = prose(1, 60)
    return {1: None, 2: "", 3: " \n\t ", 4: "one", 5: "one", 6: base, 7: base, 8: base + " end", 9: "start " + base,
            10: "é ü \x1c ß\x85 日本語 \U0001f600" * 30, 11: prose(2, 40_000), 12: "la " * 400, 13: prose(3, 30) + "\n" + prose(3, 30),
            14: "<s> #*$%&| \\ </s>", 15: prose(4, 13), 16: prose(4, 13) + " " + prose(5, 12)}


@pytest.fixture(scope="session")
def odd_docs(spark, odd_texts):
    """The odd texts with null sources, a repeated row, and columns named like those the operators add."""
    rows = [(i, text, None if i % 5 == 0 else "en", None if i % 3 == 0 else "web", None) for i, text in odd_texts.items()]
    docs = spark.createDataFrame([*rows, rows[5]], SCHEMA)
    clash = ["fingerprint", "component_id", "keep_id", "kept", "stats", "row", "tokens", "topic", "drawn", "shard", "_kept_id", "ids", "hash"]
    return docs.selectExpr("*", *[f"'x' AS `{name}`" for name in clash])


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)
