"""Sharding by a consistent-hash ring with virtual nodes and bounded loads.

The ring is cut into equal segments. Each shard owns many virtual nodes, and
the rows of a segment belong to the shard of the next node clockwise. A shard
takes no more rows than its load bound; rows beyond it continue clockwise to
the next shard with room. The bounds add up to the number of rows, so the
shards' sizes differ by one row at most, while most rows stay where plain
consistent hashing puts them.

Only the number of rows in each segment is needed to decide this, so the plan
is made from one small table and applied to all rows at once.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tarmac.sources.tables import table_path

SEGMENT_BITS = 12
NODES_PER_SHARD = 64


@dataclass(frozen=True)
class Stretch:
    """Rows ``first`` to ``last`` (exclusive) of a segment, which go to a shard from ``slot`` on."""

    segment: int
    first: int
    last: int
    shard: int
    slot: int


def ring_nodes(shards: int, nodes: int = NODES_PER_SHARD, segments: int = 1 << SEGMENT_BITS) -> np.ndarray:
    """Segment and shard of every virtual node, in ring order.

    A node's place depends on its own name alone, so another shard only adds nodes.
    """
    placed = [(xxhash.xxh64_intdigest(f"{shard}/{node}") % segments, shard) for shard in range(shards) for node in range(nodes)]
    return np.array(sorted(placed))


def plan_stretches(counts: np.ndarray, shards: int, nodes: int = NODES_PER_SHARD) -> list[Stretch]:
    """Which rows of each segment go to which shard, given the number of rows in each segment."""
    ring = ring_nodes(shards, nodes, len(counts))
    total = int(counts.sum())
    room = [total // shards + (shard < total % shards) for shard in range(shards)]
    size = [0] * shards
    stretches: list[Stretch] = []

    def take(segment: int, first: int, shard: int) -> int:
        n = min(room[shard], int(counts[segment]) - first)
        if n:
            stretches.append(Stretch(segment, first, first + n, shard, size[shard]))
            room[shard] -= n
            size[shard] += n
        return first + n

    home = np.searchsorted(ring[:, 0], np.arange(len(counts)), side="left") % len(ring)
    placed = [take(segment, 0, int(ring[home[segment], 1])) for segment in range(len(counts))]
    for segment, first in enumerate(placed):
        node = int(home[segment])
        while first < counts[segment]:
            node = (node + 1) % len(ring)
            first = take(segment, first, int(ring[node, 1]))
    return stretches


def assign_shards(docs: DataFrame, shards: int = 8, nodes: int = NODES_PER_SHARD) -> DataFrame:
    """The shard of every document and its place there.

    ``docs`` needs ``doc_id``; its other columns are returned unchanged, and
    those named ``shard`` or ``slot`` replaced. Rows keep their segment by the
    hash of their id; within it they are ordered by that hash and the other
    columns, so repeated rows are told apart only by their slots. Null ids
    share one place on the ring. An empty table gives an empty result.

    Returns ``shard``, from 0 to ``shards`` - 1, and ``slot``, numbered from 0
    without gaps in each shard.
    """
    place = F.xxhash64("doc_id")
    segment = F.shiftrightunsigned(place, 64 - SEGMENT_BITS).cast("int")
    counts = np.zeros(1 << SEGMENT_BITS, np.int64)
    for row in docs.groupBy(segment.alias("segment")).count().collect():  # at most one row for each segment
        counts[row["segment"]] = row["count"]
    stretches = [(s.segment, s.first, s.last, s.shard, s.slot) for s in plan_stretches(counts, shards, nodes)]
    plan = docs.sparkSession.createDataFrame(stretches, "_segment int, _first long, _last long, shard int, _slot long")
    names = [c for c in docs.columns if c not in ("shard", "slot")]
    order = Window.partitionBy("_own_segment").orderBy("_place", *[F.col(f"row.`{c}`") for c in names])
    ranked = (docs.select(F.struct(*[F.col(f"`{c}`") for c in names]).alias("row"), place.alias("_place"), segment.alias("_own_segment"))
              .withColumn("_rank", F.row_number().over(order).cast("long") - 1))
    within = (F.col("_own_segment") == F.col("_segment")) & (F.col("_rank") >= F.col("_first")) & (F.col("_rank") < F.col("_last"))
    # The plan has fewer rows than segments and virtual nodes together.
    return ranked.join(F.broadcast(plan), within).select("row.*", "shard", (F.col("_slot") + F.col("_rank") - F.col("_first")).alias("slot"))


def shard_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents dealt to eight shards with equal numbers of rows."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    rows = spark.read.parquet(table_path(data_dir, "documents")).select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"))
    return assign_shards(rows).select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                                      F.lit(None).cast("int").alias("grown_shard"))
