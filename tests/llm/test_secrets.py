"""Secret scans. All credentials here are made up for the tests."""

from __future__ import annotations

import itertools
import random

import numpy as np

from tarmac.llm import secret_scan
from tarmac.llm.secret_scan import find_secrets, pattern_spans, tag_secrets, train_tagger, viterbi

from .conftest import SCHEMA, prose


def key(seed: int, alphabet: str, n: int) -> str:
    return "".join(random.Random(seed).choice(alphabet) for _ in range(n))


def test_patterns():
    text = 'PassWD = "abcdefghijkl" secret: short AKIA' + "Q" * 14 + " " + "0f" * 8 + " toKen:token:abcdefghijklmn"
    found = [(kind, text[a:b]) for a, b, kind in pattern_spans(text)]
    assert found == [(0, 'PassWD = "abcdefghijkl'), (1, "AKIA" + "Q" * 14), (2, "0f" * 8)]
    assert pattern_spans("toKen = abcdefghijklmnop") == []  # a Kelvin sign is no k


def test_viterbi_finds_the_best_tags():
    dice = np.random.default_rng(1)
    for _ in range(20):
        scores, move = dice.normal(size=(4, 3)), dice.normal(size=(3, 3))
        value = lambda tags, s=scores, m=move: sum(s[i, t] for i, t in enumerate(tags)) + sum(
            m[a, b] for a, b in itertools.pairwise([0, *tags, 0]))
        assert value(viterbi(scores, move)) == max(map(value, itertools.product(range(3), repeat=4)))


def test_the_same_documents_train_the_same_tagger(spark, monkeypatch):
    """One marked secret among many documents is enough, wherever it lies and however the rows are dealt."""
    monkeypatch.setattr(secret_scan, "SAMPLE_DOCUMENTS", 5)
    monkeypatch.setattr(secret_scan, "EXAMPLES", 6)
    rows = [(i, f'{prose(i, 30)} {"token = " + key(i, "0123456789abcdef", 40) if i == 77 else ""} {prose(i + 1, 30)}', "en", "web", 1) for i in range(200)]
    models = [train_tagger(spark.createDataFrame(order, SCHEMA).repartition(n)) for order, n in ((rows, 2), (rows[::-1], 7))]
    assert np.array_equal(models[0].emission, models[1].emission) and np.array_equal(models[0].transition, models[1].transition)


def test_tagger_finds_secrets_of_another_form(spark, odd_docs, no_docs):
    rows = [(i, f'{prose(i, 40)} token = "{key(i, "0123456789abcdef", 40)}" {prose(i + 1, 40)}' if i % 3 == 0 else prose(i, 80), "en", "web", 1)
            for i in range(300)]
    docs = spark.createDataFrame(rows, SCHEMA)
    model = train_tagger(docs)
    other = f'{prose(900, 30)} passphrase = "{key(1, "ABCDEFabcdef0123456789", 36)}" {prose(901, 30)}'
    assert [(other.split()[a][0], b - a) for a, b in tag_secrets([other.encode()], model)[0]] == [('"', 0)]
    assert tag_secrets([prose(950, 500).encode(), b"", b"x"], model) == [[], [], []]
    assert find_secrets(odd_docs, model).count() == odd_docs.count()
    assert find_secrets(no_docs, model).count() == 0 and train_tagger(no_docs) is None
