"""Hard negatives: for each anchor, vectors of other labels that score nearly as well as its positives.

Vectors are dealt into groups of bounded size, and every anchor visits every
group. Within a group the vectors lie in buckets of similar length, longest
first, each with a sorted list of every coordinate. The score that a vector must
reach bounds its angle to the anchor, and so the range of each coordinate: the
lists of the anchor's largest coordinates give the vectors inside those ranges,
and only these are scored. The bound rises with each bucket, since better
vectors have been found.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tarmac.llm.storage import stored

POSITIVES = 5
NEGATIVES = 3
#: A negative scores between these percentages of its positive.
LOW_PERCENT = 50
HIGH_PERCENT = 95

SCALE = 256
#: Scaled components are held to this, so that sums of their products stay exact.
LARGEST = 1 << 20

#: Vectors in one group at most, and at least as long as every core has one.
GROUP_ROWS = 131_072
SPREAD_ROWS = 4_096
BUCKET_ROWS = 2_048
#: A bucket's shortest vector has at least this share of its longest one's length.
BUCKET_RANGE = 0.9
FOCUS = 4
#: Anchors for which this share of a bucket is left are scored against all of it in one product.
MOST = 0.25
ANCHORS_AT_ONCE = 512

ROW = "part long, goals array<struct<id: long, low: long, high: long>>, vec_id long, label long, vector array<long>"
FOUND = "anchor_id long, goal long, score long, vec_id long"


@dataclass
class Bucket:
    """Vectors of similar length, with the sorted list of each coordinate of their directions."""

    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray
    longest: float
    directions: np.ndarray
    order: np.ndarray
    values: np.ndarray


def length_buckets(ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray) -> list[Bucket]:
    lengths = np.sqrt((vectors ** 2).sum(axis=1))
    by_length, buckets, start = np.argsort(-lengths, kind="stable"), [], 0
    lengths = lengths[by_length]
    while start < len(lengths):
        end = min(np.searchsorted(-lengths, -BUCKET_RANGE * lengths[start], side="right"), start + BUCKET_ROWS)
        own = by_length[start:end]
        directions = vectors[own] / np.maximum(lengths[start:end], 1e-300)[:, None]
        order = np.argsort(directions, axis=0)
        buckets.append(Bucket(ids[own], labels[own], vectors[own], lengths[start], directions, order, np.take_along_axis(directions, order, axis=0)))
        start = end
    return buckets


def feasible(anchors: np.ndarray, least: np.ndarray, longest: float) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The focus coordinates of each anchor and the range that each must have in a vector scoring ``least``.

    Also tells which anchors can be reached by a vector of length ``longest``
    at all.
    """
    size = np.sqrt((anchors ** 2).sum(axis=1))
    cosine = least / np.maximum(size * longest, 1e-300)
    focus = np.argsort(-np.abs(anchors), axis=1, kind="stable")[:, :FOCUS]
    value = np.take_along_axis(anchors, focus, axis=1) / np.maximum(size, 1e-300)[:, None]
    between, around = np.arccos(np.clip(value, -1, 1)), np.arccos(np.clip(cosine, -1, 1))[:, None]
    low = np.where(between + around >= np.pi, -1, np.cos(np.minimum(between + around, np.pi)))
    high = np.where(between <= around, 1, np.cos(np.maximum(between - around, 0)))
    return focus, low - 1e-9, high + 1e-9, cosine <= 1 + 1e-9


def scored_pairs(bucket: Bucket, anchors: np.ndarray, least: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Anchors, places in the bucket and their scores, for all pairs that may reach ``least``."""
    focus, low, high, reachable = feasible(anchors, least, bucket.longest)
    begin, end = np.zeros_like(focus), np.zeros_like(focus)
    for coordinate in np.unique(focus):
        row, column = np.nonzero(focus == coordinate)
        begin[row, column] = np.searchsorted(bucket.values[:, coordinate], low[row, column], side="left")
        end[row, column] = np.searchsorted(bucket.values[:, coordinate], high[row, column], side="right")
    width = (end - begin).min(axis=1)
    whole = np.flatnonzero(reachable & (width > MOST * len(bucket.ids)))
    if len(whole):
        scores = anchors[whole] @ bucket.vectors.T
        row, place = np.nonzero(scores >= least[whole, None])
        yield whole[row], place, scores[row, place]
    for anchor in np.flatnonzero(reachable & (width > 0) & (width <= MOST * len(bucket.ids))).tolist():
        narrow = np.argmin(end[anchor] - begin[anchor])
        places = bucket.order[begin[anchor, narrow]:end[anchor, narrow], focus[anchor, narrow]]
        inside = bucket.directions[places[:, None], focus[anchor]]
        places = places[((inside >= low[anchor]) & (inside <= high[anchor])).all(axis=1)]
        scores = bucket.vectors[places] @ anchors[anchor]
        yield np.full(len(places), anchor), places, scores


def best_of_group(buckets: list[Bucket], ids: np.ndarray, labels: np.ndarray, anchors: np.ndarray, low: np.ndarray, high: np.ndarray,
                  same_label: bool, keep: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """For each anchor and goal, the ``keep`` best vectors scoring from ``low`` to ``high``: anchor, goal, score, id."""
    goals = low.shape[1]
    least = low.copy()
    best = [np.empty(0, np.int64), np.empty(0), np.empty(0, np.int64)]
    for bucket in buckets:
        found = [best]
        for anchor, place, score in scored_pairs(bucket, anchors, least.min(axis=1)):
            fits = ((bucket.labels[place] == labels[anchor]) == same_label) & (bucket.ids[place] != ids[anchor])
            anchor, place, score = anchor[fits], place[fits], score[fits]
            for goal in range(goals):
                fits = (score >= least[anchor, goal]) & (score <= high[anchor, goal])
                found.append([anchor[fits] * goals + goal, score[fits], bucket.ids[place[fits]]])
        slot, score, vec_id = (np.concatenate(column) for column in zip(*found, strict=True))
        order = np.lexsort((vec_id, -score, slot))
        slot = slot[order]
        rank = np.arange(len(slot)) - np.searchsorted(slot, slot)
        best = [slot[rank < keep], score[order][rank < keep], vec_id[order][rank < keep]]
        last = rank == keep - 1
        least[slot[last] // goals, slot[last] % goals] = score[order][last]
    return best[0] // goals, best[0] % goals, best[1], best[2]


def matrix(vectors: pa.Array, width: int) -> np.ndarray:
    """The vectors as rows of exact floats; short ones end in zeros."""
    sizes = np.diff(vectors.offsets.to_numpy())
    values = vectors.flatten().to_numpy(zero_copy_only=False)
    found = np.zeros((len(vectors), width))
    found[np.repeat(np.arange(len(vectors)), sizes), np.arange(len(values)) - np.repeat(np.cumsum(sizes) - sizes, sizes)] = values
    return found


def search_groups(batches: Iterator[pa.RecordBatch], width: int, same_label: bool, keep: int) -> Iterator[pa.RecordBatch]:
    """Index the vectors of each group, then let the anchors behind them visit it; the rows are sorted that way."""
    part, pieces, buckets = None, [], []
    for batch in batches:
        parts = batch.column("part").to_numpy()
        anchor = batch.column("goals").is_valid().to_numpy(zero_copy_only=False)
        cuts = np.flatnonzero((np.diff(parts) != 0) | (np.diff(anchor.astype(np.int8)) != 0)) + 1
        for start, end in zip([0, *cuts.tolist()], [*cuts.tolist(), len(parts)], strict=True):
            if start == end:
                continue
            if parts[start] != part:
                part, pieces, buckets = parts[start], [], []
            for rows in (batch.slice(i, min(ANCHORS_AT_ONCE, end - i)) for i in range(start, end, ANCHORS_AT_ONCE)):
                own = (rows.column("vec_id").to_numpy(), rows.column("label").to_numpy(), matrix(rows.column("vector"), width))
                if not anchor[start]:
                    pieces.append(own)
                    continue
                if pieces:
                    buckets, pieces = length_buckets(*(np.concatenate(column) for column in zip(*pieces, strict=True))), []
                goals = rows.column("goals")
                low, high = (goals.flatten().field(name).to_numpy().reshape(len(rows), -1).astype(float) for name in ("low", "high"))
                row, goal, score, vec_id = best_of_group(buckets, *own, low, high, same_label, keep)
                goal_ids = goals.flatten().field("id").to_numpy().reshape(len(rows), -1)
                yield pa.RecordBatch.from_arrays([pa.array(own[0][row]), pa.array(goal_ids[row, goal]), pa.array(score.astype(np.int64)), pa.array(vec_id)],
                                                 ["anchor_id", "goal", "score", "vec_id"])


def best_vectors(rows: DataFrame, anchors: DataFrame, width: int, groups: int, same_label: bool, keep: int) -> DataFrame:
    """The ``keep`` best rows for every goal of every anchor, with their rank.

    ``goals`` of ``anchors`` is an array of as many entries in each row: an id
    and the lowest and highest score.
    """
    dealt = rows.select(F.pmod(F.xxhash64("vec_id", "vector"), F.lit(groups)).alias("part"),
                        F.lit(None).cast("array<struct<id: bigint, low: bigint, high: bigint>>").alias("goals"), "vec_id", "label", "vector")
    visits = anchors.select(F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(groups - 1).cast("bigint"))).alias("part"), "goals", "vec_id", "label", "vector")
    found = (dealt.unionByName(visits).repartition(groups, "part").sortWithinPartitions("part", F.col("goals").isNotNull(), F.size("goals"))
             .mapInArrow(lambda batches: search_groups(batches, width, same_label, keep), FOUND))
    place = F.row_number().over(Window.partitionBy("anchor_id", "goal").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", place).where(F.col("rank") <= keep)


def mine_hard_negatives(embeddings: DataFrame, is_anchor: Column, positives: int = POSITIVES, negatives: int = NEGATIVES,
                        low_percent: int = LOW_PERCENT, high_percent: int = HIGH_PERCENT) -> DataFrame:
    """The best-scoring vectors of other labels for each anchor and positive, within a band below the positive's score.

    ``embeddings`` needs ``vec_id``, ``label`` and ``embedding``; other columns
    are ignored, and ``is_anchor`` tells which rows are anchors. A component
    ``x`` becomes ``floor(256 * x)``, at most 2^20 in size; a vector that is
    shorter than another counts as if it ended in zeros. The score of two vectors
    is their inner product, and ties go to the smaller id. Rows without an id, a
    label or a vector, and those with a null or non-finite component, take no
    part. Rows that repeat in all three columns count once; if an anchor's id
    repeats otherwise, the row with the smallest label, then vector, is the anchor.
    An empty table gives an empty result.

    An anchor's positives are the ``positives`` best rows of its label with another
    id. Its negatives for a positive are the ``negatives`` best rows of other labels
    scoring from ``low_percent`` to ``high_percent`` percent of that positive.

    Returns ``anchor_id``, ``positive_id``, ``rank``, ``negative_id``,
    ``positive_score`` and ``negative_score``.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x.cast("double")) < F.lit(float("inf"))))
    whole = lambda x: F.floor(F.greatest(F.least(x.cast("double") * SCALE, F.lit(float(LARGEST))), F.lit(-float(LARGEST))))
    rows = stored(embeddings.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & finite)
                  .select(F.col("vec_id").cast("bigint").alias("vec_id"), F.col("label").cast("bigint").alias("label"),
                          F.transform("embedding", whole).alias("vector"), F.coalesce(is_anchor, F.lit(False)).alias("anchor")).distinct(), "vectors")
    size = rows.agg(F.count("*").alias("rows"), F.max(F.size("vector")).alias("width")).first()
    cores = embeddings.sparkSession.sparkContext.defaultParallelism
    groups = max(-(-size["rows"] // GROUP_ROWS), min(cores, -(-size["rows"] // SPREAD_ROWS)), 1)
    width = max(size["width"] or 1, 1)
    anchors = rows.where("anchor").groupBy("vec_id").agg(F.min(F.struct("label", "vector")).alias("row")).select("vec_id", "row.*")
    goal = lambda vec_id, low, high: F.struct(vec_id.cast("bigint").alias("id"), low.cast("bigint").alias("low"), high.cast("bigint").alias("high"))
    any_score = F.array(goal(F.lit(0), F.lit(-(1 << 62)), F.lit(1 << 62)))
    best = stored(best_vectors(rows, anchors.withColumn("goals", any_score), width, groups, True, positives)
                  .select("anchor_id", F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score")), "positives")
    band = goal(F.col("positive_id"), F.ceil(low_percent * F.col("positive_score") / F.lit(100)), F.floor(high_percent * F.col("positive_score") / F.lit(100)))
    # Every anchor gets as many goals; those left over can't be reached.
    spare = F.array_repeat(goal(F.lit(0), F.lit(1 << 62), F.lit(-(1 << 62))), positives)
    goals = best.groupBy(F.col("anchor_id").alias("vec_id")).agg(F.slice(F.concat(F.collect_list(band), spare), 1, positives).alias("goals"))
    found = best_vectors(rows, anchors.join(goals, "vec_id"), width, groups, False, negatives)
    return (found.select("anchor_id", F.col("goal").alias("positive_id"), "rank", F.col("vec_id").alias("negative_id"), F.col("score").alias("negative_score"))
            .join(best, ["anchor_id", "positive_id"])
            .select("anchor_id", "positive_id", F.col("rank").cast("int").alias("rank"), "negative_id", "positive_score", "negative_score"))
