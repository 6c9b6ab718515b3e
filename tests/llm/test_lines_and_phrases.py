"""Line de-duplication and phrase mining against brute force."""

from __future__ import annotations

import os
import random
import re
from collections import Counter, defaultdict

import duckdb
import numpy as np
import pytest

from tarmac.llm.collocations import group_prefixes, mine_collocations
from tarmac.llm.line_dedup import COMMON_LINES_SQL, common_lines, drop_common_lines

from .conftest import SCHEMA, prose

BLANK = " \t\n\x0b\x0c\r"


def lower(text: str) -> str:
    return re.sub("[A-Z]", lambda x: x[0].lower(), text)


def brute_lines(texts: list[tuple], documents: int, chars: int = 1) -> Counter:
    """What stays of each text, in plain Python."""
    key = lambda line: lower(line.strip(BLANK))
    seen = Counter(k for _, text in texts for k in {key(line) for line in (text or "").split("\n")})
    common = {k for k, n in seen.items() if n >= documents and len(k) >= chars}
    result = []
    for doc_id, text in texts:
        lines = (text or "").split("\n")
        kept = [line for line in lines if key(line) not in common]
        result.append((doc_id, len(lines), len(lines) - len(kept), "\n".join(kept)))
    return Counter(result)


def read(docs, **how) -> Counter:
    return Counter(tuple(row) for row in drop_common_lines(docs, **how).collect())


def test_common_lines_go(spark, odd_docs, odd_texts, no_docs):
    texts = [*odd_texts.items(), (6, odd_texts[6])]
    for documents in (2, 3):
        assert read(odd_docs, min_documents=documents) == brute_lines(texts, documents)
    assert read(no_docs) == Counter()
    dice = random.Random(5)
    lines = [" Menu\r", "menu", "MENU \t", "É", "é", "", " ", "x", "xy", "\x1cmenu", prose(1, 9), "日本"]
    texts = [(None if i % 9 == 0 else i // 2, "\n".join(dice.choice(lines) for _ in range(dice.randint(0, 6)))) for i in range(60)]
    docs = spark.createDataFrame([(i, text, "en", "web", None) for i, text in texts], SCHEMA).repartition(4)
    for documents, chars in ((10, 1), (20, 1), (5, 2)):
        assert read(docs, min_documents=documents, min_chars=chars) == brute_lines(texts, documents, chars)


def brute_phrases(texts: list[tuple], top: int, least: int, longest: int, percent: int) -> set[tuple]:
    """The strongest phrases of each language, in plain Python."""
    found, words = defaultdict(Counter), Counter()
    for lang, text in texts:
        for piece in re.split("[.,;:!?\n\x0b\x0c\r]", lower(text or "")):
            own = re.findall("[^ \t]+", piece)
            words[lang or "und"] += len(own)
            found[lang or "und"].update(tuple(own[i:j]) for i in range(len(own)) for j in range(i + 1, min(i + longest, len(own)) + 1))
    result = set()
    for lang, f in found.items():
        rows = []
        phrases = [p for p, a in f.items() if a >= least and len(p) > 1]
        for p in phrases:
            if any(len(q) > len(p) and 100 * f[q] >= percent * f[p] and any(q[i:i + len(p)] == p for i in range(len(q))) for q in phrases):
                continue
            score, k = min((1000 * f[p] * words[lang] // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
            rows.append((-score, -f[p], " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        result |= {(lang, rank, p.decode(), -a, left, right, words[lang], -score) for rank, (score, a, p, left, right) in enumerate(sorted(rows)[:top], 1)}
    return result


@pytest.mark.parametrize("group_suffixes", [1500, 100_000])
def test_phrases(spark, odd_docs, odd_texts, no_docs, group_suffixes):
    how = {"group_suffixes": group_suffixes}
    mined = lambda docs, **more: {tuple(row) for row in mine_collocations(docs, **how, **more).collect()}
    texts = [(None if i % 5 == 0 else "en", text) for i, text in [*odd_texts.items(), (6, odd_texts[6])]]
    assert mined(odd_docs, min_count=20) == brute_phrases(texts, 2000, 20, 5, 100)
    assert mined(no_docs) == set()
    dice = random.Random(9)
    lines = ["New York, city", "new York city", "a b a b a", "in the\tend", "é É", "B!a"]
    texts = [(dice.choice(["en", "fr", None]), " ".join(dice.choice(lines) for _ in range(dice.randint(0, 30)))) for _ in range(80)]
    docs = spark.createDataFrame([(i, text, lang, None, None) for i, (lang, text) in enumerate(texts)], SCHEMA).repartition(5)
    assert mined(docs, min_count=5, top=30) == brute_phrases(texts, 30, 5, 5, 100)
    assert mined(docs, min_count=12, max_words=3, inside_percent=60) == brute_phrases(texts, 2000, 12, 3, 60)


def test_groups_hold_their_budget():
    sizes = np.array([[5, 90, 3, 2], [40, 4, 30, 16], [0, 0, 0, 0]])
    groups = group_prefixes(sizes, 20)
    assert groups[0].tolist() == [0, -1, 0, 0]
    assert groups[1, 0] == groups[1, 2] == -1 and (groups[2] > groups[1].max()).all()


def test_line_digests_equal_sql(spark):
    """The digests of whole tables, one of them with nulls and repeated rows."""
    for name in ("sf0.001", "odd"):
        folder = f"{os.environ['TEST_DATA_DIR']}/{name}"
        documents = f"read_parquet('{folder}/documents.parquet')"
        expected = duckdb.connect().execute(f"WITH documents AS (FROM {documents}) FROM ({COMMON_LINES_SQL})").fetchall()
        assert Counter(map(tuple, common_lines(spark, folder).collect())) == Counter(expected)
