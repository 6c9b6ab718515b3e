"""Quality rules: base checks, then robust multivariate outliers.

Every text is reduced to a short vector of transformed statistics. For each
language and source a minimum-covariance-determinant estimate finds the centre
and spread of the densest part of the documents, and documents too far from it
by Mahalanobis distance are rejected. Junk cannot widen the estimate that is
meant to expose it, because the most distant quarter takes no part in it.
"""

from __future__ import annotations

from collections.abc import Iterator
from statistics import NormalDist

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.llm.storage import checkpointed, stored
from tarmac.llm.texts import SPACES, covered, text_slices, utf8_texts, window_codes
from tarmac.sources.tables import table_path

SYMBOLS = b"#*$%&|<>"
REPEAT_WINDOW = 8
MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30

STATISTICS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]

#: Share of a group's documents that the estimate rests on.
CORE_SHARE = 0.75
#: Groups with fewer documents are pooled: into their language, then into one.
MIN_GROUP = 30
MAX_STEPS = 8
#: Share of normally distributed documents that the distance limit would reject.
TAIL = 0.001
#: Smallest standard deviation of each part of the vector. Most documents have no
#: symbols and no repeats at all, so their own spread would reject a single one.
LEAST_SPREAD = [0.5, 0.1, 0.05, 0.1, 0.1]
DIMENSIONS = len(LEAST_SPREAD)


def text_statistics(text: bytes) -> tuple[int, int, int, int, int]:
    """The ``STATISTICS`` of one whole text."""
    words = text.split()
    n = len(words)
    if not n:
        return 0, 0, len(text) - len(text.translate(None, SYMBOLS)), 0, 0
    word_chars = len(text.translate(None, SPACES).decode("utf-8", "replace"))
    n_symbols = len(text) - len(text.translate(None, SYMBOLS))
    lines = [line for line in text.split(b"\n") if line.strip()]
    repeated = 0
    if n > REPEAT_WINDOW:
        index = {word: i for i, word in enumerate(set(words))}
        codes = window_codes(np.fromiter(map(index.__getitem__, words), np.int64, n), REPEAT_WINDOW)
        order = np.argsort(codes, kind="stable")
        same = np.diff(codes[order]) == 0
        if same.any():
            twice = order[np.concatenate((same, [False])) | np.concatenate(([False], same))]
            repeated = int(covered(twice, REPEAT_WINDOW, n).sum())
    return n, word_chars, n_symbols, len(lines) - len(set(lines)), repeated


def with_statistics(rows: DataFrame) -> DataFrame:
    """``rows``, which has a ``text``, with the text's statistics in a column ``stats``."""
    columns = [c for c in rows.columns if c != "text"]
    schema = ", ".join([*(f"`{c}` {rows.schema[c].dataType.simpleString()}" for c in columns),
                        "stats struct<" + ", ".join(f"{name}: bigint" for name in STATISTICS) + ">"])

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            found = np.array([text_statistics(text) for text in utf8_texts(batch.column("text"))], np.int64)
            stats = pa.StructArray.from_arrays([pa.array(found[:, i]) for i in range(len(STATISTICS))], STATISTICS)
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in columns), stats], [*columns, "stats"])

    return rows.mapInArrow(measure, schema)


def base_failed(stats: Column) -> Column:
    """Too few words, or too many of them in repeated windows."""
    return (stats["n_words"] < MIN_WORDS) | (100 * stats["n_repeat_words"] > MAX_REPEAT_PERCENT * stats["n_words"])


def vector(stats: Column) -> list[Column]:
    """Length and word length on a log scale; roots of the shares of symbols, repeated lines and repeated words."""
    words, chars = F.greatest(stats["n_words"], F.lit(1)), F.greatest(stats["word_chars"], F.lit(1))
    return [F.log(words), F.log(chars / words), F.sqrt(stats["n_symbols"] / chars),
            F.sqrt(stats["n_dup_lines"] / words), stats["n_repeat_words"] / words]


def chi_square_quantile(p: float, k: int) -> float:
    """Wilson and Hilferty's approximation of a chi-square quantile."""
    return k * (1 - 2 / (9 * k) + NormalDist().inv_cdf(p) * (2 / (9 * k)) ** 0.5) ** 3


def distance(x: list[Column], centre: Column, whiten: Column) -> Column:
    """Squared Mahalanobis distance; ``whiten`` holds the rows of a lower triangular matrix."""
    away = [x[i] - centre[i] for i in range(DIMENSIONS)]
    total = F.lit(0.0)
    for i in range(DIMENSIONS):
        part = sum((whiten[i * DIMENSIONS + j] * away[j] for j in range(1, i + 1)), whiten[i * DIMENSIONS] * away[0])
        total = total + part * part
    return total


def _estimates(moments: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Centre and whitening matrix of each group from its counts, sums and products."""
    for rows in moments:
        centres, whitens = [], []
        for n, total, products in zip(rows["n"], rows["sums"], rows["products"], strict=True):
            mean = np.asarray(total) / n
            spread = np.asarray(products).reshape(DIMENSIONS, DIMENSIONS) / n - np.outer(mean, mean)
            spread *= CORE_CORRECTION
            spread += np.diag(np.square(LEAST_SPREAD))
            centres.append(mean)
            whitens.append(np.linalg.inv(np.linalg.cholesky(spread)).ravel())
        yield pd.DataFrame({"pool": rows["pool"], "centre": centres, "whiten": whitens})


def _core_correction() -> float:
    """What the covariance of a normal sample's core must be multiplied by."""
    limit = chi_square_quantile(CORE_SHARE, DIMENSIONS)
    ranks = (np.arange(20_000) + 0.5) / 20_000
    inner = [chi_square_quantile(p, DIMENSIONS + 2) for p in ranks]
    return CORE_SHARE / (np.searchsorted(inner, limit) / len(inner))


CORE_CORRECTION = _core_correction()


def group_pools(groups: DataFrame) -> DataFrame:
    """The pool of each ``lang`` and ``source``, given the rows ``n`` of each.

    A pair with ``MIN_GROUP`` documents is a pool of its own; smaller ones
    share a pool by language, and languages too small for that share one.
    """
    small = F.col("n") < MIN_GROUP
    languages = groups.where(small).groupBy("lang").agg(F.sum("n").alias("together"))
    return groups.join(languages.withColumnRenamed("lang", "small_lang"),
                       F.col("lang").eqNullSafe(F.col("small_lang")), "left").select(
        "lang", "source",
        F.when(~small, F.to_json(F.struct("lang", "source")))
        .when(F.col("together") >= MIN_GROUP, F.to_json(F.struct("lang"))).otherwise("rest").alias("pool"))


def outlier_limits(measured: DataFrame) -> DataFrame:
    """Minimum-covariance-determinant estimate for each ``lang`` and ``source``.

    ``measured`` has ``lang``, ``source`` and ``stats``. Starts from medians
    and the least spreads; each step then re-estimates a pool from the
    ``CORE_SHARE`` of its documents nearest to the last estimate, which never
    raises the determinant. All documents that pass the base checks count.
    Returns ``lang``, ``source``, ``centre`` and ``whiten``.
    """
    rows = measured.where(~base_failed(F.col("stats")))
    pools = stored(group_pools(rows.groupBy("lang", "source").agg(F.count("*").alias("n"))), "quality_pools")
    x = [F.col("x")[i] for i in range(DIMENSIONS)]
    points = checkpointed(with_group(rows, pools).select("pool", F.array(*vector(F.col("stats"))).alias("x")))
    start = np.diag(1 / np.asarray(LEAST_SPREAD)).ravel().tolist()
    estimate = stored(points.groupBy("pool").agg(F.array(*[F.percentile_approx(c, 0.5) for c in x]).alias("centre"))
                      .withColumn("whiten", F.array(*map(F.lit, start))), "quality_estimates")
    before = None
    for _ in range(MAX_STEPS):
        near = points.join(estimate, "pool").select("pool", "x", distance(x, F.col("centre"), F.col("whiten")).alias("d"))
        limits = stored(near.groupBy("pool").agg(F.percentile_approx("d", CORE_SHARE, 10_000).alias("limit")), "quality_cores")
        moments = near.join(limits, "pool").where("d <= limit").groupBy("pool").agg(
            F.count("*").cast("double").alias("n"), F.array(*[F.sum(c) for c in x]).alias("sums"),
            F.array(*[F.sum(a * b) for a in x for b in x]).alias("products"))
        estimate = stored(moments.mapInPandas(_estimates, "pool string, centre array<double>, whiten array<double>"),
                          "quality_estimates")
        state = estimate.agg(F.count("*"), F.round(F.sum(F.aggregate("centre", F.lit(0.0), lambda a, b: a + b)), 4)).first()
        if state == before:
            break
        before = state
    return stored(pools.join(estimate, "pool").select("lang", "source", "centre", "whiten"), "quality_limits")


def with_group(rows: DataFrame, groups: DataFrame) -> DataFrame:
    """Attach the columns of the row of ``groups`` with the same ``lang`` and ``source``, nulls included."""
    named = groups.withColumnsRenamed({"lang": "_lang", "source": "_source"})
    return rows.join(named, F.col("lang").eqNullSafe(F.col("_lang")) & F.col("source").eqNullSafe(F.col("_source")),
                     "left").drop("_lang", "_source")


def verdict(stats: Column, centre: Column, whiten: Column) -> Column:
    """True for documents that pass the base checks and lie within the distance limit."""
    near = distance(vector(stats), centre, whiten) <= chi_square_quantile(1 - TAIL, DIMENSIONS)
    return F.when(base_failed(stats), False).otherwise(F.coalesce(near, F.lit(True)))


def judge_quality(docs: DataFrame) -> DataFrame:
    """The statistics of every document and whether it is kept.

    ``docs`` needs ``doc_id``, ``text``, ``lang`` and ``source``; other columns
    are ignored. A null text has no words and fails. Null languages and sources
    are groups like any other. Repeated rows are judged one by one. An empty
    table gives an empty result.
    """
    measured = checkpointed(with_statistics(docs.select("doc_id", "lang", "source", F.col("text").cast("string"))))
    judged = with_group(measured, outlier_limits(measured))
    return judged.select("doc_id", *[F.col(f"stats.{name}") for name in STATISTICS],
                         base_failed(F.col("stats")).alias("base_failed"),
                         verdict(F.col("stats"), F.col("centre"), F.col("whiten")).alias("kept"))


def drop_low_quality(docs: DataFrame) -> DataFrame:
    """The documents that ``judge_quality`` keeps, with all their columns.

    The texts are read twice, once for the estimates and once for the verdicts,
    and never shuffled.
    """
    limits = outlier_limits(checkpointed(with_statistics(docs.select("lang", "source", F.col("text").cast("string")))))
    rows = with_statistics(docs.select(F.struct("*").alias("row"), F.col("text").cast("string")))
    rows = rows.select("row", "stats", F.col("row.lang").alias("lang"), F.col("row.source").alias("source"))
    return with_group(rows, limits).where(verdict(F.col("stats"), F.col("centre"), F.col("whiten"))).select("row.*")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Statistics and quality verdict of every document."""
    return judge_quality(spark.read.parquet(table_path(data_dir, "documents")))
