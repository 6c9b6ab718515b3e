"""Exact de-duplication of texts.

Texts are grouped by a 128-bit content hash together with their bytes, so two
texts that only share the hash never fall into one group. Copies are combined
inside each map task before the shuffle: a text that a third of all rows hold
crosses the network once per task.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.llm.storage import keep_one_each
from tarmac.sources.tables import table_path


def content_hash(text: Column) -> Column:
    """128-bit hash of the UTF-8 bytes."""
    return F.md5(text)


def exact_groups(docs: DataFrame, keep: str = "smallest",
                 normalise: Callable[[Column], Column] = lambda text: text,
                 hashed: Callable[[Column], Column] = content_hash) -> DataFrame:
    """The group of equal texts of every document.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. Texts
    are equal when ``normalise`` makes the same bytes of them; a null text
    counts as empty, so null and empty texts form one group. The row with the
    ``smallest`` or ``largest`` id of a group stays. Rows that repeat an id and
    its text are one document: each gets its row in the result, with the same
    verdict. A null id ranks below every other id and stays only in a group
    without ids. An empty table gives an empty result.

    Returns ``doc_id``, ``keep_id``, ``group_size`` (rows), ``kept`` and
    ``text_sha256``, which names the text within its hash group.
    """
    text = normalise(F.coalesce(F.col("text"), F.lit("")))
    rows = docs.select("doc_id", text.alias("text"))
    best = {"smallest": F.min, "largest": F.max}[keep]
    groups = (rows.groupBy(hashed(F.col("text")).alias("hash"), "text")
              .agg(best("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
              .select("hash", F.sha2("text", 256).alias("text_sha256"), "keep_id", "group_size"))
    names = rows.select("doc_id", hashed(F.col("text")).alias("hash"), F.sha2("text", 256).alias("text_sha256"))
    return (names.join(groups, ["hash", "text_sha256"])
            .select("doc_id", "keep_id", "group_size",
                    F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256"))


def drop_exact_copies(docs: DataFrame, keep: str = "smallest") -> DataFrame:
    """One row of each text, with all its columns."""
    return keep_one_each(docs, exact_groups(docs, keep).where("kept"))


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents are exact copies, the one with the largest id staying."""
    return exact_groups(spark.read.parquet(table_path(data_dir, "documents")), keep="largest")


EXACT_COPIES_SQL = """
SELECT doc_id,
       max(doc_id) OVER same AS keep_id,
       count(*) OVER same AS group_size,
       doc_id = max(doc_id) OVER same AS kept,
       sha256(coalesce(text, '')) AS text_sha256
FROM documents
WINDOW same AS (PARTITION BY coalesce(text, ''))
"""
