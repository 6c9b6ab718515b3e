"""Intermediate tables that are read several times, and selection by id.

``checkpointed`` and ``stored`` cut the lineage in the folder that the cluster shares, so a lost
executor costs a re-read of files and never a recomputation of the whole job.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.session import shared_dir, work_path


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` computed once into the shared checkpoint folder."""
    shared_dir(df.sparkSession)
    return df.checkpoint()


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once as Parquet in the shared folder and scanned from there.

    Spark knows the size of a written table before it plans, so a join with a
    small one is broadcast and a join with a large one is not.
    """
    spark: SparkSession = df.sparkSession
    path = work_path(spark, name, fresh=True)
    df.write.mode("overwrite").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def keep_ids(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """The rows of ``docs``, with all their columns, whose ``doc_id`` is in ``ids``; null matches null."""
    name = "_kept_id"
    while name in docs.columns:
        name = f"_{name}"
    ids = checkpointed(ids.select(F.col("doc_id").alias(name)).distinct())
    return docs.join(ids, docs["doc_id"].eqNullSafe(ids[name]), "left_semi")


def text_sha256(text: Column) -> Column:
    """Names a text; a null one counts as empty."""
    return F.sha2(F.coalesce(text.cast("string"), F.lit("")), 256)


def keep_one_each(docs: DataFrame, kept: DataFrame) -> DataFrame:
    """One row of ``docs``, with all its columns, for each ``doc_id`` and ``text_sha256`` in ``kept``; null matches null.

    ``kept`` has a row for every row of ``docs`` with that id and text. Only
    rows that repeat both are grouped, with one row leaving each task.
    """
    wanted = checkpointed(kept.groupBy(F.col("doc_id").alias("kept_id"), F.col("text_sha256").alias("kept_text"))
                          .agg(F.count("*").alias("copies")))
    rows = docs.select(F.struct("*").alias("row"), "doc_id", text_sha256(F.col("text")).alias("text_sha256"))
    same = F.col("doc_id").eqNullSafe(F.col("kept_id")) & (F.col("text_sha256") == F.col("kept_text"))
    single = rows.join(wanted.where("copies = 1"), same, "left_semi").select("row.*")
    repeated = wanted.where("copies > 1")
    if repeated.isEmpty():
        return single
    firsts = rows.join(repeated, same, "left_semi").groupBy("doc_id", "text_sha256").agg(F.first("row").alias("row"))
    return single.union(firsts.select("row.*"))
