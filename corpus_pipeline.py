"""The corpus pipeline: from raw documents to token ids.

Each stage is a function of ``(spark, docs, data_dir)`` returning the
documents that go on; the last one returns their token ids. ``run`` applies
all of them, writing each result before the next stage reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tarmac.llm.byte_bpe import default_ranks, encode_documents
from tarmac.llm.exact_dedup import drop_exact_copies
from tarmac.llm.mixing import draw_mixture
from tarmac.llm.near_dedup import drop_near_copies
from tarmac.llm.quality_rules import drop_low_quality
from tarmac.llm.storage import stored
from tarmac.sources.tables import table_path


def quality_rules(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that fail the base checks or are outliers of their language and source."""
    return drop_low_quality(docs)


def exact_dedup(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each text."""
    return drop_exact_copies(docs)


def near_dedup(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return drop_near_copies(docs, shingle_words=3, radius=2)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Draw documents so that sources, languages and topics reach their target shares of tokens."""
    return draw_mixture(docs)


def encode_tokens(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of every text left, packed as little-endian unsigned 32-bit integers."""
    return encode_documents(docs, default_ranks()).select("doc_id", "ids")


STAGES = [
    ("quality rules", quality_rules),
    ("exact dedup", exact_dedup),
    ("near dedup", near_dedup),
    ("mixing", mix_sources),
    ("BPE encoding", encode_tokens),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents of a data folder."""
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "_"))
    return STAGES[-1][1](spark, docs, data_dir)
