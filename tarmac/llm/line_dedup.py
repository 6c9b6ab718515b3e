"""Line de-duplication: drop lines that many documents share, such as menus and licence notes.

Every text is cut into lines, and each line is named by a 128-bit hash of its
normalised form. The hashes travel with the positions of the lines, not with
their texts: counting the documents of each hash combines them inside every map
task, and only the positions of common lines go back to the documents, which are
then put together again from the lines that stay.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.llm.storage import stored
from tarmac.llm.texts import SPACES, text_slices, utf8_texts
from tarmac.sources.tables import table_path

MIN_CHARS = 1
MIN_DOCUMENTS = 10

LINES = pa.schema([("doc_id", pa.int64()), ("text_key", pa.int64()), ("line", pa.binary()), ("positions", pa.list_(pa.int32()))])


def hash_lines(batches: Iterator[pa.RecordBatch], min_chars: int) -> Iterator[pa.RecordBatch]:
    """One row for each document and different line in it, with the positions of that line."""
    for batch in text_slices(batches):
        owner, names, places = [], [], []
        for row, text in enumerate(utf8_texts(batch.column("text"))):
            lines: dict[bytes, list[int]] = {}
            for position, line in enumerate(text.split(b"\n")):
                key = line.strip(SPACES).lower()  # of bytes: A to Z alone
                if len(key.decode("utf-8", "replace")) >= min_chars:
                    lines.setdefault(xxhash.xxh3_128_digest(key), []).append(position)
            owner += [row] * len(lines)
            names += lines
            places += lines.values()
        rows = pa.array(owner, pa.int32())
        yield pa.RecordBatch.from_arrays([batch.column("doc_id").take(rows), batch.column("text_key").take(rows),
                                          pa.array(names, pa.binary()), pa.array(places, pa.list_(pa.int32()))], schema=LINES)


def join_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each text without the lines at its ``dropped`` positions."""
    for batch in text_slices(batches):
        totals, gone, kept = [], [], []
        for text, dropped in zip(utf8_texts(batch.column("text")), batch.column("dropped").to_pylist(), strict=True):
            lines, out = text.split(b"\n"), {position for positions in dropped or [] for position in positions}
            totals.append(len(lines))
            gone.append(len(out))
            kept.append(b"\n".join(line for position, line in enumerate(lines) if position not in out) if out else text)
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(totals, pa.int64()), pa.array(gone, pa.int64()), pa.array(kept, pa.binary()).cast(pa.string())],
            ["doc_id", "n_lines", "n_dropped", "kept_text"])


def drop_common_lines(docs: DataFrame, min_documents: int = MIN_DOCUMENTS, min_chars: int = MIN_CHARS) -> DataFrame:
    """Every document without the lines that at least ``min_documents`` documents have.

    ``docs`` needs an integer ``doc_id`` and ``text``; other columns are
    ignored. Texts are split at each newline. Lines are the same when they are
    equal after spaces, tabs and line controls are stripped from both ends and
    A to Z are lower-cased. Lines that are then shorter than ``min_chars`` code
    points always stay. A line counts once for each row that has it, so a row
    that repeats an id is a document of its own. A null text is one empty line.
    An empty table gives an empty result.

    Returns ``doc_id``, ``n_lines``, ``n_dropped`` and ``kept_text``, the lines
    that stay in their order, joined by newlines.
    """
    rows = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    rows = rows.select("doc_id", F.xxhash64("text").alias("text_key"), "text")
    lines = stored(rows.mapInArrow(lambda batches: hash_lines(batches, min_chars),
                                   "doc_id bigint, text_key bigint, line binary, positions array<int>"), "lines")
    common = stored(lines.groupBy("line").count().where(F.col("count") >= min_documents).select("line"), "common_lines")
    dropped = (lines.join(common, "line", "left_semi").groupBy(F.col("doc_id").alias("dropped_id"), F.col("text_key").alias("dropped_key"))
               .agg(F.collect_list("positions").alias("dropped")))
    same = (F.col("text_key") == F.col("dropped_key")) & F.col("doc_id").eqNullSafe(F.col("dropped_id"))
    return rows.join(dropped, same, "left").select("doc_id", "text", "dropped").mapInArrow(
        join_lines, "doc_id bigint, n_lines bigint, n_dropped bigint, kept_text string")


def common_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many lines of every document many others share, and a digest of the rest."""
    kept = drop_common_lines(spark.read.parquet(table_path(data_dir, "documents")))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("kept_text", 256).alias("kept_sha256"))


COMMON_LINES_SQL = r"""
WITH lines AS (
    SELECT doc_id, generate_subscripts(parts, 1) AS position, unnest(parts) AS line
    FROM (SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS parts FROM documents)
), keyed AS (
    SELECT *, translate(trim(line, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)),
                        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS key
    FROM lines
), common AS (
    SELECT key FROM keyed WHERE key <> '' GROUP BY key HAVING count(DISTINCT doc_id) >= 10
)
SELECT doc_id, count(*) AS n_lines, count(common.key) AS n_dropped,
       sha256(coalesce(string_agg(line, chr(10) ORDER BY position) FILTER (WHERE common.key IS NULL), '')) AS kept_sha256
FROM keyed LEFT JOIN common USING (key)
GROUP BY doc_id
"""
