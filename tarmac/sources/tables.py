"""Scans of the stored tables, always with a declared schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.sources.schemas import TABLES


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` inside a data folder (one Parquet dataset each)."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a stored table with its declared schema.

    Column pruning and filter pushdown reach the Parquet scan, so callers
    should select and filter as early as they like; only the file's own schema
    is read at once. A declared column that the file lacks, or holds with
    another type, raises instead of reading as null.
    """
    path, declared = table_path(data_dir, name), TABLES[name]
    found = {field.name: field.dataType.simpleString() for field in spark.read.parquet(path).schema}
    wrong = [f"{field.name} is {found.get(field.name, 'missing')}, not {field.dataType.simpleString()}"
             for field in declared if found.get(field.name) != field.dataType.simpleString()]
    if wrong:
        raise ValueError(f"{path} does not fit the table {name}: {'; '.join(wrong)}")
    return spark.read.schema(declared).parquet(path)


def read_csv(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read table ``name`` from a UTF-8 CSV file with a header, in its declared types.

    Texts may be quoted and hold commas, doubled quotes and line breaks. A
    header without the declared columns raises. Empty fields are null.
    """
    options = {"header": True, "enforceSchema": False, "multiLine": True, "quote": '"', "escape": '"', "encoding": "UTF-8",
               "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}
    return spark.read.schema(TABLES[name]).options(**options).csv(path)


def read_carriers_csv(spark: SparkSession, path: str) -> DataFrame:
    """The carrier lookup from a CSV file: ``icao``, ``iata``, ``airline_name`` and ``fleet_size``; empty text stays empty."""
    texts = [F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("icao", "iata", "airline_name")]
    return read_csv(spark, path, "carriers").select(*texts, F.col("aircrafts").alias("fleet_size"))


def read_movements(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "movements")


def read_feed_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "feed_pages")


def read_carriers(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "carriers")


def read_forecast_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "forecast_log")


def read_eda_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "eda_extract")
