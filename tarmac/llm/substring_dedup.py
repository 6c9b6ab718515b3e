"""Substring de-duplication: remove passages that an earlier document already has.

Texts are cut into super-k-mers: runs of consecutive word windows whose
smallest word-group hash, the minimiser, is the same. Equal windows have equal
minimisers, so each run travels as one packed string to the bucket of its
minimiser and all copies of a window meet there. Sorting the bucket's windows
then finds the first document of each; windows with equal hashes are compared
by their words.

A passage that many documents share would fill one bucket. Each map task
therefore remembers the runs it has sent with the smallest id that held them:
later copies with a larger id are settled on the spot and never travel.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.llm.texts import Words, covered, text_slices, utf8_texts
from tarmac.sources.tables import table_path

WINDOW_WORDS = 13
#: Words in the groups whose hashes are compared for the minimiser.
GROUP_WORDS = 3
BUCKETS_PER_PARTITION = 4
#: Runs that each map task remembers at a time.
REMEMBERED_RUNS = 200_000
#: Longer texts are cut into overlapping parts of about so many bytes.
PART_BYTES = 1 << 21

LAST_ID = (1 << 63) - 1
STARTS = "doc_id bigint, text_key int, starts binary"


def text_parts(text: bytes, width: int) -> Iterator[tuple[int, bytes]]:
    """The single-spaced text with the position of its first word, in parts that share ``width`` - 1 words."""
    words = text.split()
    step = len(words) if len(text) <= PART_BYTES else max(PART_BYTES * len(words) // len(text), width)
    for start in range(0, max(len(words) - width + 1, 0), max(step, 1)):
        yield start, b" ".join(words[start:start + step + width - 1])


def super_kmers(joined: bytes, part_words: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, Words]:
    """First and last window of each run with one minimiser, and the minimisers.

    ``part_words`` holds the number of words of each text in ``joined``; no
    window crosses from one text into the next.
    """
    words = Words(joined)
    least, span = words.hashes(GROUP_WORDS), 1
    groups = width - GROUP_WORDS + 1
    while span < groups:
        step = min(span, groups - span)
        least = np.minimum(least[:-step], least[step:])
        span += step
    part = np.repeat(np.arange(len(part_words)), part_words)
    windows = np.flatnonzero(part[: len(part) - width + 1] == part[width - 1:])
    new = np.ones(len(windows), bool)
    new[1:] = (np.diff(windows) != 1) | (least[windows[1:]] != least[windows[:-1]]) | (part[windows[1:]] != part[windows[:-1]])
    first = np.flatnonzero(new)
    last = np.concatenate((first[1:] - 1, [len(windows) - 1])) if len(first) else first
    return windows[first], windows[last], least[windows[first]], words


def by_document(ids: np.ndarray, keys: np.ndarray, starts: np.ndarray) -> pa.RecordBatch:
    """One row for each document with the word positions of its repeated windows."""
    order = np.lexsort((starts, keys, ids))
    ids, keys, starts = ids[order], keys[order], starts[order].astype(np.int64)
    cut = np.flatnonzero((np.diff(ids) != 0) | (np.diff(keys) != 0)) + 1
    first = np.concatenate(([0], cut)) if len(ids) else cut
    return pa.RecordBatch.from_arrays(
        [pa.array(ids[first]), pa.array(keys[first].astype(np.int32)), pa.array([x.tobytes() for x in np.split(starts, cut)][: len(first)], pa.binary())],
        ["doc_id", "text_key", "starts"])


def send_runs(batches: Iterator[pa.RecordBatch], width: int, buckets: int) -> Iterator[pa.RecordBatch]:
    """Pack the super-k-mers of each slice of documents by bucket.

    Runs known to be in a document with a smaller id leave only the positions
    of their windows, which pass through any bucket unchanged.
    """
    squeeze = zstandard.ZstdCompressor(level=6).compress
    sent: dict[bytes, int] = {}
    for batch in text_slices(batches):
        ids = batch.column("doc_id").to_numpy(zero_copy_only=False)
        keys = batch.column("text_key").to_numpy(zero_copy_only=False)
        texts = utf8_texts(batch.column("text"))
        parts = [(row, start, part) for row in np.argsort(ids, kind="stable").tolist() for start, part in text_parts(texts[row], width)]
        if not parts:
            continue
        counts = np.array([part.count(b" ") + 1 for _, _, part in parts])
        joined = b" ".join(part for _, _, part in parts)
        first, last, least, words = super_kmers(joined, counts, width)
        part = np.searchsorted(np.cumsum(counts), first, side="right")
        row = np.array([row for row, _, _ in parts])[part]
        at = first - (np.cumsum(counts) - counts)[part] + np.array([start for _, start, _ in parts])[part]
        run_ids, run_keys = ids[row], keys[row]
        bucket = (least >> np.uint64(20)) % np.uint64(buckets)
        order = np.argsort(bucket, kind="stable")
        begin, end = words.begin[first[order]].tolist(), words.end[last[order] + width - 1].tolist()
        travelling, settled = [], []
        for i, (a, b, doc) in enumerate(zip(begin, end, run_ids[order].tolist(), strict=True)):
            run = joined[a:b]
            known = sent.get(run)
            if known is not None and known < doc:
                settled.append(i)
                continue
            if known is None or known > doc:
                if len(sent) >= REMEMBERED_RUNS:
                    sent.clear()
                sent[run] = doc
            travelling.append((i, run))
        out: list[tuple] = []
        places = bucket[order].astype(np.int64).tolist()
        for place, runs in groupby(travelling, key=lambda x: places[x[0]]):
            own = list(runs)
            which = order[[i for i, _ in own]]
            out.append((place, None, None, squeeze(run_ids[which].tobytes()), squeeze(run_keys[which].astype(np.int32).tobytes()),
                        squeeze(at[which].astype(np.int32).tobytes()), squeeze(b"\n".join(run for _, run in own))))
        if settled:
            which = order[settled]
            n = (last - first + 1)[which]
            starts = np.repeat(at[which] - np.cumsum(n) + n, n) + np.arange(n.sum())
            known = by_document(np.repeat(run_ids[which], n), np.repeat(run_keys[which], n), starts)
            out += [(key % buckets, doc, key, None, None, x, None) for doc, key, x in zip(*(c.to_pylist() for c in known.columns), strict=True)]
        yield pa.RecordBatch.from_arrays(
            [pa.array([x[i] for x in out], kind) for i, kind in enumerate([pa.int64(), pa.int64(), pa.int32(), *[pa.binary()] * 4])],
            ["bucket", "doc_id", "text_key", "ids", "keys", "firsts", "runs"])


def run_windows(ids: np.ndarray, keys: np.ndarray, firsts: np.ndarray, runs: bytes, width: int) -> list[np.ndarray]:
    """Hash, document, text key, word position and bytes (from, to) of every window of some runs."""
    words = Words(runs)
    newline = np.frombuffer(runs, np.uint8)[words.end[:-1]] == 10
    run = np.concatenate(([0], np.cumsum(newline)))
    run_start = np.concatenate(([0], np.flatnonzero(newline) + 1))
    windows = np.flatnonzero(run[: len(run) - width + 1] == run[width - 1:])
    own = run[windows]
    return [words.hashes(width, windows), ids[own], keys[own], firsts[own] + windows - run_start[own],
            words.begin[windows], words.end[windows + width - 1]]


def repeated_windows(hashes: np.ndarray, docs: np.ndarray, keys: np.ndarray, starts: np.ndarray, begin: np.ndarray, end: np.ndarray,
                     text: bytes) -> pa.RecordBatch:
    """The windows of a bucket that also start in a document with a smaller id."""
    order = np.argsort(hashes, kind="stable")
    hashes, docs = hashes[order], docs[order]
    group = np.flatnonzero(np.concatenate(([True], np.diff(hashes) != 0)))
    size = np.diff(np.concatenate((group, [len(hashes)])))
    shared = np.repeat(np.minimum.reduceat(docs, group) != np.maximum.reduceat(docs, group), size)
    order, docs = order[shared], docs[shared]
    spelled = [text[a:b] for a, b in zip(begin[order].tolist(), end[order].tolist(), strict=True)]
    least: dict[bytes, int] = {}
    for window, doc in zip(spelled, docs.tolist(), strict=True):
        if least.get(window, doc) >= doc:
            least[window] = doc
    late = np.fromiter((least[window] for window in spelled), np.int64, len(spelled)) < docs
    return by_document(docs[late], keys[order[late]], starts[order[late]])


def find_repeats(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[pa.RecordBatch]:
    """Resolve the buckets of a partition one after another; its rows are sorted by bucket."""
    spread = zstandard.ZstdDecompressor().decompress
    rows = ((bucket, parts) for batch in batches for bucket, *parts in zip(*(c.to_pylist() for c in batch.columns), strict=True))
    for _, members in groupby(rows, key=lambda x: x[0]):
        windows, texts, settled, length = [], [], [], 0
        for _, (doc, key, ids, keys, firsts, runs) in members:
            if runs is None:
                settled.append((doc, key, firsts))
                continue
            texts.append(spread(runs))
            columns = (np.frombuffer(spread(x), kind) for x, kind in ((ids, np.int64), (keys, np.int32), (firsts, np.int32)))
            found = run_windows(*columns, texts[-1], width)
            windows.append([*found[:4], found[4] + length, found[5] + length])
            length += len(texts[-1])
        if windows:
            yield repeated_windows(*(np.concatenate(column) for column in zip(*windows, strict=True)), b"".join(texts))
        if settled:
            yield pa.RecordBatch.from_arrays([pa.array([x[i] for x in settled], kind) for i, kind in enumerate([pa.int64(), pa.int32(), pa.binary()])],
                                             ["doc_id", "text_key", "starts"])


def cut_repeats(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[pa.RecordBatch]:
    """Remove the words covered by the windows listed with each text."""
    for batch in text_slices(batches):
        totals, removed, kept = [], [], []
        for text, lists in zip(utf8_texts(batch.column("text")), batch.column("starts").to_pylist(), strict=True):
            words, gone = text.split(), 0
            if lists:
                drop = covered(np.frombuffer(b"".join(lists), np.int64), width, len(words))
                gone, n = int(drop.sum()), len(words)
                words = [word for word, out in zip(words, drop.tolist(), strict=True) if not out]
                totals.append(n)
            else:
                totals.append(len(words))
            removed.append(gone)
            kept.append(b" ".join(words))
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(totals, pa.int64()), pa.array(removed, pa.int64()), pa.array(kept, pa.binary()).cast(pa.string())],
            ["doc_id", "n_words", "n_removed", "kept_text"])


def remove_repeated_passages(docs: DataFrame, width: int = WINDOW_WORDS) -> DataFrame:
    """Every document without the words that earlier documents already have.

    ``docs`` needs an integer ``doc_id`` and ``text``; other columns are
    ignored. A word goes when a window of ``width`` consecutive words covers it
    whose words also start, in the same order, in a document with a smaller
    id. Windows are judged on the input, not on what is left of it. Null and
    short texts lose nothing. A null id ranks after all others; rows with equal
    ids never count as earlier than each other. An empty table gives an empty
    result.

    Returns ``doc_id``, ``n_words``, ``n_removed`` and ``kept_text``, the
    remaining words joined by single spaces.
    """
    partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    rows = docs.select(F.coalesce("doc_id", F.lit(LAST_ID)).alias("doc_id"), F.hash(text).alias("text_key"), text.alias("text"))
    sent = rows.mapInArrow(
        lambda batches: send_runs(batches, width, partitions * BUCKETS_PER_PARTITION),
        "bucket bigint, doc_id bigint, text_key int, ids binary, keys binary, firsts binary, runs binary")
    found = sent.repartition(partitions, "bucket").sortWithinPartitions("bucket").mapInArrow(
        lambda batches: find_repeats(batches, width), STARTS)
    repeats = found.groupBy("doc_id", "text_key").agg(F.collect_list("starts").alias("starts"))
    together = rows.join(repeats, ["doc_id", "text_key"], "left").select(
        F.nullif("doc_id", F.lit(LAST_ID)).alias("doc_id"), "text", "starts")
    return together.mapInArrow(lambda batches: cut_repeats(batches, width),
                               "doc_id bigint, n_words bigint, n_removed bigint, kept_text string")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document repeat passages of earlier ones, and a digest of the rest."""
    cut = remove_repeated_passages(spark.read.parquet(table_path(data_dir, "documents")))
    return cut.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))
