"""Exact, near and passage de-duplication against brute force."""

from __future__ import annotations

import hashlib
import random
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from tarmac.llm.components import connected_components
from tarmac.llm.exact_dedup import drop_exact_copies, exact_groups
from tarmac.llm.near_dedup import (
    covering_masks,
    drop_near_copies,
    fingerprint_links,
    near_duplicate_groups,
    signed,
    simhash,
)
from tarmac.llm.substring_dedup import remove_repeated_passages

from .conftest import SCHEMA, prose


def components(links: list[tuple[int, int]]) -> dict[int, int]:
    """Smallest reachable node of every linked node."""
    root = {x: x for link in links for x in link}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(root[a], root[b])
            changed |= root[a] != low or root[b] != low
            root[a] = root[b] = low
    return root


def test_exact_groups(odd_docs, odd_texts):
    found = {row["doc_id"]: row for row in exact_groups(odd_docs, keep="largest").collect()}
    same = lambda i: [j for j, text in odd_texts.items() if (text or "") == (odd_texts[i] or "")]
    for i, text in odd_texts.items():
        assert found[i]["keep_id"] == max(same(i))
        assert found[i]["group_size"] == len(same(i)) + (6 in same(i))  # the row of 6 is there twice
        assert found[i]["text_sha256"] == hashlib.sha256((text or "").encode()).hexdigest()
        assert found[i]["kept"] == (i == max(same(i)))


def test_texts_that_only_share_a_hash_stay_apart(odd_docs, odd_texts):
    weak = exact_groups(odd_docs, hashed=lambda text: F.length(text) % 2).collect()
    assert {r["doc_id"]: r["keep_id"] for r in weak} == {r["doc_id"]: r["keep_id"] for r in exact_groups(odd_docs).collect()}


def test_dropping_copies_keeps_columns(odd_docs, no_docs):
    for drop in (drop_exact_copies, drop_near_copies):
        kept = drop(odd_docs)
        assert kept.columns == odd_docs.columns
        ids = {row["doc_id"] for row in kept.select("doc_id").collect()}
        assert {1, 4, 6, 11} <= ids and not {2, 5, 7} & ids
        assert drop(no_docs).count() == 0


def test_masks_leave_out_any_two_bits():
    masks = covering_masks(2)
    assert len(masks) == 7
    assert all(any(not mask & (1 << a | 1 << b) for mask in masks) for a in range(64) for b in range(64))


def test_links_join_the_same_groups_as_all_pairs(spark):
    dice = random.Random(7)
    values = {dice.getrandbits(64) for _ in range(50)}
    for seed in list(values)[:5]:  # families whose members differ in a few bits, chains included
        for _ in range(60):
            seed ^= 1 << dice.randrange(64)
            values.add(seed ^ (1 << dice.randrange(64)))
            values.add(seed)
    values = sorted(map(signed, values))
    pairs = [(a, b) for i, a in enumerate(values) for b in values[i + 1:] if ((a ^ b) & (1 << 64) - 1).bit_count() <= 2]
    links = fingerprint_links(spark.createDataFrame([(v,) for v in values], "fingerprint long"), 2)
    assert components([(r["a"], r["b"]) for r in links.collect()]) == components(pairs)
    expected = {node: root for node, root in components(pairs).items() if node != root}
    assert {r["node"]: r["root"] for r in connected_components(links).collect()} == expected


def test_near_groups(odd_docs, odd_texts, no_docs):
    found = {row["doc_id"]: row for row in near_duplicate_groups(odd_docs).collect()}
    prints = {i: simhash((text or "").encode(), 3) for i, text in odd_texts.items()}
    assert {i: row["fingerprint"] for i, row in found.items()} == {i: signed(p) for i, p in prints.items()}
    links = [(i, j) for i in prints for j in prints if (prints[i] ^ prints[j]).bit_count() <= 2]
    assert {i: row["component_id"] for i, row in found.items()} == components(links)
    assert near_duplicate_groups(no_docs).count() == 0


def brute_passages(texts: dict[int, str | None], width: int) -> dict[int, tuple[int, int, str]]:
    words = {i: (text or "").encode().split() for i, text in sorted(texts.items())}
    first: dict[tuple, int] = {}
    for i, own in words.items():
        for k in range(len(own) - width + 1):
            first.setdefault(tuple(own[k:k + width]), i)
    result = {}
    for i, own in words.items():
        drop = np.zeros(len(own), bool)
        for k in range(len(own) - width + 1):
            if first[tuple(own[k:k + width])] < i:
                drop[k:k + width] = True
        result[i] = (len(own), int(drop.sum()), b" ".join(w for w, d in zip(own, drop, strict=True) if not d).decode())
    return result


def test_repeated_passages(spark, odd_docs, odd_texts, no_docs):
    read = lambda docs: {r["doc_id"]: (r["n_words"], r["n_removed"], r["kept_text"]) for r in remove_repeated_passages(docs).collect()}
    assert read(odd_docs) == brute_passages(odd_texts, 13)
    assert read(no_docs) == {}
    dice = random.Random(3)
    texts = {i: " ".join(dice.choice("abc") for _ in range(dice.randint(0, 300))) for i in dice.sample(range(1000), 60)}
    shared = " ".join(dice.choice("abcdef") for _ in range(40))
    texts = {i: f"{text} {shared} {i}" if i % 2 else text for i, text in texts.items()}
    assert read(spark.createDataFrame(list(texts.items()), "doc_id long, text string").repartition(5)) == brute_passages(texts, 13)


def test_repeated_rows_and_null_ids_leave_one_row_of_each_text(spark):
    first, second, third = (prose(i, 40) for i in range(3))
    rows = [(1, first), (2, second), (None, first), (None, third), (None, third)]
    docs = spark.createDataFrame([(i, text, "en", "web", None) for i, text in rows * 2], SCHEMA)
    for drop in (drop_exact_copies, drop_near_copies):
        kept = drop(docs)
        assert kept.columns == docs.columns
        assert Counter((row["doc_id"], row["text"]) for row in kept.collect()) == Counter([(1, first), (2, second), (None, third)])
