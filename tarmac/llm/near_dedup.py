"""SimHash near-duplicates by covering locality-sensitive hashing.

Every text gets a 64-bit fingerprint. For a radius of r bits, 2^(r+1) - 1 bit
masks are built so that any r bits are all left out by at least one of them:
two fingerprints within the radius are therefore equal under some mask, and no
pair is lost. Each fingerprint enters one table per mask.

Buckets of two fingerprints are compared directly. In fuller buckets, where
comparing all pairs would grow with the square, fingerprints meet at their
midpoints instead: two fingerprints are within r bits of each other exactly
when some 64-bit number is within r / 2 bits of both.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.llm.components import connected_components
from tarmac.llm.storage import checkpointed, keep_one_each, text_sha256
from tarmac.llm.texts import text_slices, utf8_texts
from tarmac.sources.tables import table_path

BITS = 64
HASH_SEED = 42


def signed(value: int) -> int:
    """An unsigned 64-bit number as Spark's BIGINT holds it."""
    return value - (1 << BITS) if value >> (BITS - 1) else value


def covering_masks(radius: int) -> list[int]:
    """Masks of which at least one leaves out any given ``radius`` bits.

    Bit i carries a non-zero vector of radius + 1 binary digits; mask v keeps
    the bits whose vector has an odd overlap with v. Any ``radius`` vectors
    have a common orthogonal v, whose mask leaves out all their bits.
    """
    tables = (1 << (radius + 1)) - 1
    return [sum(1 << i for i in range(BITS) if ((i % tables + 1) & v).bit_count() % 2) for v in range(1, tables + 1)]


def simhash(text: bytes, shingle_words: int) -> int:
    """Majority bits of the XXH64 values of all word shingles, repeats included.

    A-Z are lower-cased. A text with fewer words is one shingle; without words
    the fingerprint is zero.
    """
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
    span = min(shingle_words, len(words))
    starts = np.concatenate(([0], ends[:-1]))[: len(words) - span + 1].tolist()
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(joined[a:b], HASH_SEED) for a, b in zip(starts, (ends[span - 1:] - 1).tolist(), strict=True)),
                         "<u8", len(starts))
    ones = np.zeros(BITS, np.int64)
    for at in range(0, len(hashes), 1 << 16):
        octets = hashes[at:at + (1 << 16)].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(octets, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    """``doc_id`` and the fingerprint of each whole text as a BIGINT."""

    def prints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            found = [signed(simhash(text, shingle_words)) for text in utf8_texts(batch.column("text"))]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(found, pa.int64())], ["doc_id", "fingerprint"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", F.col("text").cast("string")).mapInArrow(prints, f"doc_id {kind}, fingerprint bigint")


def fingerprint_links(prints: DataFrame, radius: int) -> DataFrame:
    """Links that connect all distinct ``fingerprint`` values within ``radius`` bits.

    Returns ``a`` and ``b``. Pairs of crowded buckets are linked through the
    smallest fingerprint around each midpoint, so the links join the same
    groups as all pairs would, in linear number.
    """
    if radius % 2 or not 0 < radius <= 4:
        raise ValueError("the radius must be 2 or 4")
    value = F.col("fingerprint")
    masked = F.array(*[value.bitwiseAND(F.lit(signed(m))) for m in covering_masks(radius)])
    tables = prints.select("fingerprint", F.posexplode(masked).alias("mask", "bucket"))
    buckets = checkpointed(
        tables.groupBy("mask", "bucket")
        .agg(F.count("*").alias("n"), F.min("fingerprint").alias("a"), F.max("fingerprint").alias("b")).where("n > 1"))
    pairs = buckets.where((F.col("n") == 2) & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= radius)).select("a", "b")
    crowded = tables.join(buckets.where("n > 2"), ["mask", "bucket"], "left_semi").select("fingerprint").distinct()
    flips = [sum(1 << i for i in bits) for k in range(radius // 2 + 1) for bits in combinations(range(BITS), k)]
    midpoints = crowded.select("fingerprint", F.explode(
        F.transform(F.array(*[F.lit(signed(x)) for x in flips]), lambda x: value.bitwiseXOR(x))).alias("midpoint"))
    around = midpoints.groupBy("midpoint").agg(F.collect_list("fingerprint").alias("near")).where(F.size("near") > 1)
    stars = around.select(F.array_min("near").alias("a"), F.explode("near").alias("b")).where("a <> b")
    return pairs.union(stars).distinct()


def near_duplicate_groups(docs: DataFrame, shingle_words: int = 3, radius: int = 2) -> DataFrame:
    """The near-duplicate group of every document.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. Two
    documents are linked when their fingerprints differ in at most ``radius``
    bits; a group is everything reachable over links. Null and empty texts have
    fingerprint zero and are linked like any other. Repeated rows each get a
    row. Null ids never name a group unless it has no other id. An empty table
    gives an empty result.

    Returns ``doc_id``, ``fingerprint`` (BIGINT) and ``component_id``, the
    smallest id of the group.
    """
    prints = checkpointed(fingerprints(docs, shingle_words))
    distinct = checkpointed(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")))
    roots = connected_components(fingerprint_links(distinct.select("fingerprint"), radius))
    rooted = distinct.join(roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").select(
        "fingerprint", "first_id", F.coalesce("root", "fingerprint").alias("root"))
    groups = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    named = rooted.join(groups, "root").select("fingerprint", "component_id")
    return prints.join(named, "fingerprint").select("doc_id", "fingerprint", "component_id")


def drop_near_copies(docs: DataFrame, shingle_words: int = 3, radius: int = 2) -> DataFrame:
    """One row of each near-duplicate group, that with the smallest id, with all its columns.

    Rows are told apart by id and text, as ids can be null or repeated.
    """
    name = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", text_sha256(F.col("text")).alias("text_sha256"))
    groups = near_duplicate_groups(docs.select(name.alias("doc_id"), "text"), shingle_words, radius)
    return keep_one_each(docs, groups.where("doc_id = component_id").select("doc_id.*"))


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents: three-word shingles, at most two differing bits."""
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    return near_duplicate_groups(docs, shingle_words=3, radius=2).select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
