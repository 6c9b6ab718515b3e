"""Hard negatives against brute force."""

from __future__ import annotations

import math
import random

import pytest
from pyspark.sql import functions as F

from tarmac.llm import hard_negatives
from tarmac.llm.hard_negatives import mine_hard_negatives

SCHEMA = "vec_id long, label int, embedding array<float>, rank string"


def brute(rows: list[tuple], every: int) -> set[tuple]:
    """All negatives in plain Python, for ids that occur once."""
    rows = {(i, label, tuple(math.floor(256 * x) for x in vector)) for i, label, vector, _ in rows
            if i is not None and label is not None and vector is not None and all(x is not None and math.isfinite(x) for x in vector)}
    score = lambda a, b: sum(x * y for x, y in zip(a, b))
    result = set()
    for anchor, label, vector in rows:
        if anchor % every:
            continue
        near = sorted((-score(vector, v), i, other) for i, other, v in rows if i != anchor)
        for s, positive, _ in [x for x in near if x[2] == label][:5]:
            fits = [(n, i) for n, i, other in near if other != label and 50 * -s <= 100 * -n <= 95 * -s][:3]
            result |= {(anchor, positive, rank, i, -s, -n) for rank, (n, i) in enumerate(fits, 1)}
    return result


@pytest.fixture(scope="module")
def vectors() -> list[tuple]:
    """Clusters, copies, ties, long and short vectors, and rows that take no part."""
    dice = random.Random(4)
    # Multiples of 1/256, so that float and double agree.
    part = lambda size: dice.randint(-size, size) / 256
    centres = [[part(200) for _ in range(6)] for _ in range(4)]
    rows = []
    for i in range(500):
        close = dice.choice([2, 20, 120])
        scale = dice.choice([1, 1, 1, 3, 0.5])
        vector = [scale * (x + part(close)) for x in dice.choice(centres)]
        rows.append((i, dice.randint(0, 3), dice.choice([vector, vector, rows[i // 2][2] if i else vector]), "x"))
    odd = [(1000, None, centres[0], None), (None, 1, centres[0], None), (1002, 1, None, None), (1005, 1, [1.0, None, 0.0], None),
           (1010, 2, [float("nan")] * 6, None), (1015, 2, [float("-inf"), 1.0], None), (1020, 2, [], None), (1025, 2, [0.5, 0.25], None)]
    return rows + odd + rows[:40]


@pytest.mark.parametrize("rows_at_once", [4096, 60])
def test_negatives(spark, vectors, monkeypatch, rows_at_once):
    monkeypatch.setattr(hard_negatives, "SPREAD_ROWS", rows_at_once)
    monkeypatch.setattr(hard_negatives, "BUCKET_ROWS", rows_at_once // 3)
    rows = spark.createDataFrame(vectors, SCHEMA).repartition(3)
    found = mine_hard_negatives(rows, F.col("vec_id") % 5 == 0).collect()
    assert len(found) == len({tuple(row) for row in found})
    assert {tuple(row) for row in found} == brute(vectors, 5)


def test_no_vectors(spark):
    assert mine_hard_negatives(spark.createDataFrame([], SCHEMA), F.col("vec_id") % 5 == 0).count() == 0
    assert mine_hard_negatives(spark.createDataFrame([(1, 1, [0.5], None)], SCHEMA), F.lit(True)).count() == 0
