"""Quality rules, the quality classifier, mixing and sharding."""

from __future__ import annotations

from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from tarmac.llm import quality_classifier
from tarmac.llm.mixing import draw_mixture, draw_probabilities, token_counts
from tarmac.llm.quality_classifier import classify_quality
from tarmac.llm.quality_rules import STATISTICS, drop_low_quality, group_pools, judge_quality
from tarmac.llm.sharding import assign_shards, plan_stretches, ring_nodes

from .conftest import SCHEMA, prose


def brute_statistics(text: str) -> tuple[int, int, int, int, int]:
    words = text.encode().split()
    windows = Counter(tuple(words[k:k + 8]) for k in range(len(words) - 7))
    repeated = {k + j for k in range(len(words) - 7) if windows[tuple(words[k:k + 8])] > 1 for j in range(8)}
    lines = [line for line in text.encode().split(b"\n") if line.split()]
    return (len(words), sum(len(w.decode()) for w in words), sum(text.count(c) for c in "#*$%&|<>"), len(lines) - len(set(lines)), len(repeated))


def test_quality_statistics(odd_docs, odd_texts, no_docs):
    for row in judge_quality(odd_docs).collect():
        expected = brute_statistics(odd_texts[row["doc_id"]] or "")
        assert tuple(row[name] for name in STATISTICS) == expected
        assert row["base_failed"] == (expected[0] < 20 or 100 * expected[4] > 30 * expected[0])
        assert not (row["base_failed"] and row["kept"])
    assert judge_quality(no_docs).count() == 0


def mixed_quality(spark, n: int = 600):
    """Made-up prose, every tenth text with symbols after each word."""
    rows = []
    for i in range(n):
        text = prose(i, 50 + i % 200)
        rows.append((i, " ".join(f"{w}#%&" for w in text.split()) if i % 10 == 0 else text, "en", f"src{i % 2}", None))
    return spark.createDataFrame(rows, SCHEMA)


def test_outliers_go_and_ordinary_texts_stay(spark):
    docs = mixed_quality(spark)
    kept = drop_low_quality(docs)
    assert kept.columns == docs.columns
    assert {row["doc_id"] for row in kept.collect()} == {i for i in range(600) if i % 10}


def test_partly_junk_texts_go(spark):
    """Made-up prose; in every tenth text, half of the words have a bar between them."""
    rows = []
    for i in range(400):
        words = prose(i, 50 + i % 200).split()
        half = len(words) // 2 if i % 10 == 0 else 0
        rows.append((i, " | ".join(words[:half]) + " " + " ".join(words[half:]), "en", "web", None))
    kept = {row["doc_id"] for row in drop_low_quality(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert kept == {i for i in range(400) if i % 10}


def test_small_sources_have_their_own_estimate(spark):
    groups = spark.createDataFrame([("de", "a", 40), ("de", "b", 500), ("de", "c", 5)], "lang string, source string, n long")
    pools = {row["source"]: row["pool"] for row in group_pools(groups).collect()}
    assert pools == {"a": '{"lang":"de","source":"a"}', "b": '{"lang":"de","source":"b"}', "c": "rest"}


def test_classifier_on_held_out_labels(spark, no_docs):
    docs = mixed_quality(spark)
    labels = spark.range(0, 600, 2).selectExpr("id AS doc_id", "CAST(id % 10 > 0 AS INT) AS quality")
    scores = {row["doc_id"]: row["score"] for row in classify_quality(docs, labels).collect()}
    assert len(scores) == 600
    labelled_only_even = [i for i in scores if i % 2 == 0]
    good, bad = ([scores[i] for i in labelled_only_even if (i % 10 > 0) == y] for y in (True, False))
    assert min(good) > max(bad)
    assert min(scores[i] for i in scores if i % 2) > max(bad)  # unlabelled and good
    unscored = classify_quality(docs.limit(5), labels.where("quality = 1")).collect()
    assert all(row["kept"] and row["score"] is None for row in unscored)
    assert classify_quality(no_docs, labels).count() == 0


def test_mixture_reaches_its_targets(spark, odd_docs, no_docs):
    counted = spark.range(20_000).selectExpr(
        "id AS doc_id", "10 + id % 7 AS tokens", "IF(id % 3 = 0, 'hot', concat('s', id % 5)) AS source",
        "IF(id % 10 < 8, 'en', IF(id % 10 = 8, 'de', NULL)) AS lang", "concat('t', id % 4) AS topic")
    targets = {"source": {"hot": 1, "s1": 1, "s2": 1, "s3": 1, "s4": 1, "s0": 1}, "lang": {"en": 3, "de": 1}, "topic": {f"t{i}": 1 for i in range(4)}}
    rows = draw_probabilities(counted, targets, share=0.3).toPandas()
    assert rows["probability"].between(0, 1).all()
    expected = rows["tokens"] * rows["probability"]
    assert np.allclose(expected.groupby(rows["source"]).sum() / expected.sum(), 1 / 6, atol=0.01)
    assert np.allclose(expected.groupby(rows["topic"]).sum() / expected.sum(), 1 / 4, atol=0.01)
    english, german = (expected[rows["lang"] == lang].sum() for lang in ("en", "de"))
    assert abs(english / german - 3) < 0.05
    drawn = rows[rows["drawn"]]
    assert abs(drawn["tokens"].sum() / rows["tokens"].sum() - 0.3) < 0.02
    assert draw_mixture(odd_docs).columns == odd_docs.columns
    assert draw_probabilities(token_counts(no_docs)).count() == 0


def test_shards_are_even_and_slots_have_no_gaps(odd_docs, no_docs, spark):
    for docs in (odd_docs, spark.range(1003).withColumnRenamed("id", "doc_id")):
        rows = assign_shards(docs.drop("text"), 8).toPandas()
        assert len(rows) == docs.count()
        sizes = rows.groupby("shard").size().reindex(range(8), fill_value=0)
        assert sizes.max() - sizes.min() <= 1
        for _, slots in rows.groupby("shard")["slot"]:
            assert sorted(slots) == list(range(len(slots)))
    assert assign_shards(no_docs).count() == 0


def test_most_rows_stay_where_the_plain_ring_puts_them():
    counts = np.random.default_rng(5).poisson(50, 4096)
    ring = ring_nodes(8)
    home = ring[np.searchsorted(ring[:, 0], np.arange(4096)) % len(ring), 1]
    stretches = plan_stretches(counts, 8)
    assert sum(s.last - s.first for s in stretches) == counts.sum()
    assert sum(s.last - s.first for s in stretches if s.shard == home[s.segment]) > 0.85 * counts.sum()


def test_another_shard_only_adds_nodes():
    assert set(map(tuple, ring_nodes(8).tolist())) <= set(map(tuple, ring_nodes(9).tolist()))


def test_null_ids(spark):
    docs = spark.createDataFrame([(None, prose(i, 30), "en", "web", 1) for i in range(3)] + [(1, prose(0, 30), "en", "web", 1)], SCHEMA)
    assert judge_quality(docs).count() == 4
    assert sorted(row["slot"] for row in assign_shards(docs, 1).collect()) == [0, 1, 2, 3]
    assert draw_probabilities(token_counts(docs)).where(F.col("drawn").isNull()).count() == 0


def test_known_documents_leave_their_places_to_others(spark, monkeypatch):
    """The surest verdicts handed over are those of documents that no view knows yet."""
    monkeypatch.setattr(quality_classifier, "HANDED_OVER", 3)
    views = spark.createDataFrame([(i, [float(i)], [0.0]) for i in range(20)], "doc_id long, words array<float>, page array<float>").coalesce(1)
    steep = quality_classifier.LinearView(np.zeros(1), np.ones(1), np.array([1.0, 0.0]))
    flat = quality_classifier.LinearView(np.zeros(1), np.ones(1), np.zeros(2))
    handed = quality_classifier.surest(views, {"words": steep, "page": flat}, {19, 18, 17, 15})
    assert [row["doc_id"] for row in handed] == [16, 14, 13]
