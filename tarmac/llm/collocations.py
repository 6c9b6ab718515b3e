"""Phrases whose words occur together more often than apart, counted in independent suffix subtrees.

Every word of a text begins a suffix, of which the first few words matter. The
suffixes are partitioned by their first words: prefixes are lengthened until the
suffixes that share one fit a memory budget, and small prefixes are put together
into groups of about that size. Each group is then a subtree of its own, built
level by level in one task without looking at any other, and the number of
occurrences of a phrase is the total of the leaves below its node.

Prefixes are handled as classes of equal hash, so that the table of groups needs
some entries for each group and none for each word.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain, groupby

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tarmac.llm.storage import stored
from tarmac.llm.texts import BASE, text_slices, utf8_texts
from tarmac.sources.tables import table_path

MAX_WORDS = 5
MIN_COUNT = 100
PHRASES = 2000
#: A candidate is dropped when a longer one around it has this percentage of its occurrences.
INSIDE_PERCENT = 100

#: Suffixes that one group holds in memory.
GROUP_SUFFIXES = 2_000_000
#: Hash classes of prefixes for each group, so that groups can be filled evenly.
CLASSES_PER_GROUP = 16
TEXT_BYTES = 4 << 20

PIECE_ENDS = b".,;:!?\n\x0b\x0c\r"
UPPER = bytes(range(ord("A"), ord("Z") + 1))
SIMPLER = bytes.maketrans(PIECE_ENDS + b"\t" + UPPER, b"\n" * len(PIECE_ENDS) + b" " + UPPER.lower())


def suffixes(texts: list[bytes], depth: int) -> tuple[list[bytes], np.ndarray]:
    """The different words, and the first ``depth`` words of the suffix from each word.

    Words are numbered from 1; 0 stands behind the end of a piece.
    """
    pieces = [piece.split() for piece in b"\n".join(texts).translate(SIMPLER).split(b"\n")]
    lengths = np.fromiter(map(len, pieces), np.int64, len(pieces))
    words = list(chain.from_iterable(pieces))
    number = {word: i for i, word in enumerate(dict.fromkeys(words), start=1)}
    ids = np.fromiter(map(number.__getitem__, words), np.int32, len(words))
    end = np.repeat(np.cumsum(lengths), lengths)
    found = np.zeros((len(ids), depth), np.int32)
    for d in range(min(depth, len(ids))):
        found[: len(ids) - d, d] = np.where(end[: len(ids) - d] > np.arange(d, len(ids)), ids[d:], 0)
    return list(number), found


def prefix_classes(lang: str, words: list[bytes], found: np.ndarray, bits: int) -> Iterator[np.ndarray]:
    """For each length from 1, the hash class of every suffix's prefix."""
    seed = xxhash.xxh64_intdigest(lang)
    hashes = np.fromiter(chain([0], (xxhash.xxh64_intdigest(word, seed) for word in words)), np.uint64, len(words) + 1)
    code = np.zeros(len(found), np.uint64)
    for column in found.T:
        code = (code ^ hashes[column]) * np.uint64(BASE)
        code ^= code >> np.uint64(31)
        yield ((code * np.uint64(BASE)) >> np.uint64(64 - bits)).astype(np.int64)


def by_language(batches: Iterator[pa.RecordBatch], depth: int) -> Iterator[tuple[str, list[bytes], np.ndarray]]:
    """Words and suffixes of each language in every slice of documents."""
    for batch in text_slices(batches, limit=TEXT_BYTES):
        texts: dict[str, list[bytes]] = {}
        for lang, text in zip(batch.column("lang").to_pylist(), utf8_texts(batch.column("text")), strict=True):
            texts.setdefault(lang, []).append(text)
        for lang, own in texts.items():
            words, found = suffixes(own, depth)
            if words:
                yield lang, words, found


def count_prefixes(batches: Iterator[pa.RecordBatch], depth: int, bits: int) -> Iterator[pa.RecordBatch]:
    """How many suffixes each prefix class has, by prefix length, and the words of each language (length 0)."""
    totals: dict[str, int] = {}
    sizes = np.zeros((depth, 1 << bits), np.int64)
    for lang, words, found in by_language(batches, depth):
        totals[lang] = totals.get(lang, 0) + len(found)
        for d, classes in enumerate(prefix_classes(lang, words, found, bits)):
            sizes[d] += np.bincount(classes, minlength=1 << bits)
    length, place = np.nonzero(sizes)
    yield pa.RecordBatch.from_arrays(
        [pa.array([*totals, *[None] * len(place)], pa.string()), pa.array(np.concatenate((np.zeros(len(totals), np.int64), length + 1))),
         pa.array(np.concatenate((np.zeros(len(totals), np.int64), place))), pa.array(np.concatenate((np.fromiter(totals.values(), np.int64), sizes[length, place])))],
        ["lang", "length", "class", "n"])


def group_prefixes(sizes: np.ndarray, budget: int) -> np.ndarray:
    """The group of each prefix class, or -1 where a prefix needs one more word.

    ``sizes`` has a row for each prefix length. Classes are filled into groups in
    order; the last length takes all that is left.
    """
    groups, used = np.full(sizes.shape, -1, np.int64), 0
    for d, row in enumerate(sizes):
        fits = (row <= budget) | (d == len(sizes) - 1)
        filled = np.cumsum(np.where(fits, row, 0))
        groups[d, fits] = used + filled[fits] // budget
        if fits.all():
            break
        used += int(filled[-1]) // budget + 1
    return groups


def distinct_rows(found: np.ndarray, counts: np.ndarray, words: int) -> tuple[np.ndarray, np.ndarray]:
    """One of each row of ``found`` with the sum of its ``counts``: its place, in the order of the rows, and the sum."""
    code, size = found[:, 0].astype(np.int64), words
    for column in found.T[1:]:
        if size * words >= 1 << 62:
            ranks, code = np.unique(code, return_inverse=True)
            size = len(ranks)
        code = code * words + column
        size *= words
    different, at = np.unique(code, return_inverse=True)
    place = np.empty(len(different), np.int64)
    place[at] = np.arange(len(at))
    return place, np.bincount(at, counts, len(different)).astype(np.int64)


def send_suffixes(batches: Iterator[pa.RecordBatch], groups: np.ndarray, bits: int) -> Iterator[pa.RecordBatch]:
    """Pack the different suffixes of each slice by group, with how often each occurs."""
    squeeze = zstandard.ZstdCompressor(level=1).compress
    for lang, words, found in by_language(batches, len(groups)):
        group, length = np.full(len(found), -1), np.zeros(len(found), np.uint8)
        for d, classes in enumerate(prefix_classes(lang, words, found, bits)):
            new = group < 0
            group[new], length[new] = groups[d, classes[new]], d + 1
        place, counts = distinct_rows(found, np.ones(len(found)), len(words) + 1)
        order = np.argsort(group[place], kind="stable")
        place, counts = place[order], counts[order]
        cuts = np.flatnonzero(np.diff(group[place])) + 1
        out = []
        for own, n in zip(np.split(place, cuts), np.split(counts, cuts), strict=True):
            used, renamed = np.unique(found[own], return_inverse=True)
            renamed = renamed.reshape(len(own), -1) + (used[0] > 0)
            out.append((int(group[own[0]]), lang, b" ".join(words[i - 1] for i in used.tolist() if i), squeeze(renamed.T.astype(np.int32).tobytes()),
                        squeeze(length[own].tobytes()), squeeze(n.tobytes())))
        kinds = [pa.int64(), pa.string(), *[pa.binary()] * 4]
        yield pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in zip(zip(*out, strict=True), kinds, strict=True)],
                                         ["part", "lang", "words", "suffixes", "lengths", "counts"])


def subtree_totals(found: np.ndarray, lengths: np.ndarray, counts: np.ndarray, words: int, least: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The nodes of a subtree, level by level: their words and the totals of the leaves below.

    Branches with a total under ``least`` are left out. Above the prefix length
    that assigned the suffixes, other groups have leaves of the same node, so all
    nodes there are returned.
    """
    node = np.zeros(len(found), np.int64)
    for depth in range(1, found.shape[1] + 1):
        inside = found[:, depth - 1] > 0
        found, lengths, counts, node = found[inside], lengths[inside], counts[inside], node[inside]
        if not len(found):
            return
        different, at = np.unique(node * words + found[:, depth - 1], return_inverse=True)
        totals = np.bincount(at, counts).astype(np.int64)
        place = np.empty(len(different), np.int64)
        place[at] = np.arange(len(at))
        kept = (totals >= least) | (lengths[place] > depth)
        yield found[place[kept], :depth], totals[kept]
        inside, node = kept[at], (np.cumsum(kept) - 1)[at]
        found, lengths, counts, node = found[inside], lengths[inside], counts[inside], node[inside]


def count_phrases(batches: Iterator[pa.RecordBatch], depth: int, least: int, budget: int) -> Iterator[pa.RecordBatch]:
    """Build the subtree of each group and language; the rows are sorted by them."""
    spread = zstandard.ZstdDecompressor().decompress
    rows = (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns), strict=True))
    for (_, lang), members in groupby(rows, key=lambda row: row[:2]):
        number: dict[bytes, int] = {}
        parts, held, limit = [], 0, budget
        for _, _, words, found, lengths, counts in members:
            ids = np.array([0, *(number.setdefault(word, len(number) + 1) for word in words.split())], np.int32)
            parts.append((ids[np.frombuffer(spread(found), np.int32).reshape(depth, -1).T], np.frombuffer(spread(lengths), np.uint8), np.frombuffer(spread(counts), np.int64)))
            held += len(parts[-1][2])
            if held > limit:  # copies of suffixes that many slices sent are counted together
                parts = [merged(parts, len(number) + 1)]
                held = len(parts[0][2])
                limit = max(budget, 2 * held)
        for nodes, totals in subtree_totals(*merged(parts, len(number) + 1), len(number) + 1, least):
            spelled = [b"", *number]
            phrases = [b" ".join(spelled[i] for i in node) for node in nodes.tolist()]
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * len(phrases), pa.string()), pa.array(phrases, pa.binary()).cast(pa.string()),
                 pa.array(np.full(len(phrases), nodes.shape[1], np.int32)), pa.array(totals)], ["lang", "phrase", "words", "n"])


def merged(parts: list[tuple], words: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Suffixes of several slices with their counts added up."""
    found, lengths, counts = (np.concatenate(column) for column in zip(*parts, strict=True))
    place, totals = distinct_rows(found, counts, words)
    return found[place], lengths[place], totals


def phrase_counts(docs: DataFrame, max_words: int = MAX_WORDS, min_count: int = MIN_COUNT,
                  group_suffixes: int = GROUP_SUFFIXES) -> tuple[DataFrame, DataFrame]:
    """Occurrences of every phrase of up to ``max_words`` words with at least ``min_count``, and the words of each language.

    ``docs`` needs ``text`` and ``lang``; a null language is ``und``. The phrases
    have ``lang``, ``phrase``, ``words`` (how many) and ``a``; the languages
    have ``lang`` and ``n``.
    """
    rows = docs.select(F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    bits = max(CLASSES_PER_GROUP * size // (4 * group_suffixes), 256).bit_length()
    counted = stored(rows.mapInArrow(lambda batches: count_prefixes(batches, max_words, bits), "lang string, length bigint, class bigint, n bigint")
                     .groupBy("lang", "length", "class").agg(F.sum("n").alias("n")), "prefix_sizes")
    sizes = np.zeros((max_words, 1 << bits), np.int64)
    for length, place, n in counted.where("length > 0").select("length", "class", "n").toLocalIterator():
        sizes[length - 1, place] = n
    groups = group_prefixes(sizes, group_suffixes)
    sent = rows.mapInArrow(lambda batches: send_suffixes(batches, groups, bits),
                           "part bigint, lang string, words binary, suffixes binary, lengths binary, counts binary")
    nodes = sent.repartition(int(groups.max()) + 1, "part").sortWithinPartitions("part", "lang").mapInArrow(
        lambda batches: count_phrases(batches, max_words, min_count, group_suffixes), "lang string, phrase string, words int, n bigint")
    phrases = nodes.groupBy("lang", "phrase", "words").agg(F.sum("n").alias("a")).where(F.col("a") >= min_count)
    return stored(phrases, "phrases"), counted.where("length = 0").select("lang", "n")


def mine_collocations(docs: DataFrame, top: int = PHRASES, max_words: int = MAX_WORDS, min_count: int = MIN_COUNT,
                      inside_percent: int = INSIDE_PERCENT, group_suffixes: int = GROUP_SUFFIXES) -> DataFrame:
    """The ``top`` phrases of each language by how much more often their parts meet than by chance.

    ``docs`` needs ``text`` and ``lang``; other columns are ignored. A to Z are
    lower-cased; words end at spaces and tabs, and no phrase crosses one of
    ``.,;:!?`` or a line end. Null and empty texts have no words, a null
    language is ``und``, and repeated rows count each time. An empty table gives
    an empty result.

    A phrase of two words or more with ``a`` occurrences, cut in two parts with
    ``l`` and ``r`` occurrences, scores ``floor(1000 * a * n / (l * r))``, where
    ``n`` is the number of words of the language; its lowest cut counts, the
    first one on ties. Phrases inside a longer one that occurs at least
    ``inside_percent`` percent as often are left out.

    Returns ``lang``, ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n`` and ``score``.
    """
    phrases, languages = phrase_counts(docs, max_words, min_count, group_suffixes)
    cuts = phrases.where("words > 1").select("*", F.explode(F.sequence(F.lit(1), F.col("words") - 1)).alias("cut"))
    cuts = cuts.withColumn("left", F.expr("substring_index(phrase, ' ', cut)")).withColumn("right", F.expr("substr(phrase, length(left) + 2)"))
    part = lambda side, name: phrases.select("lang", F.col("phrase").alias(side), F.col("a").alias(name))
    exact = lambda name: F.col(name).cast("decimal(20,0)")
    scored = (cuts.join(part("left", "l"), ["lang", "left"]).join(part("right", "r"), ["lang", "right"]).join(languages, "lang")
              .withColumns({"a20": exact("a"), "n20": exact("n"), "l20": exact("l"), "r20": exact("r")})
              .withColumn("score", F.expr("(1000 * a20 * n20) DIV (l20 * r20)"))
              .groupBy("lang", "phrase", "a", "n").agg(F.min(F.struct("score", "cut", "l", "r")).alias("best")))
    spans = F.expr("""flatten(transform(sequence(2, words - 1), size -> transform(sequence(1, words - size + 1),
                                        start -> array_join(slice(split(phrase, ' '), start, size), ' '))))""")
    around = (phrases.where("words > 2").select("lang", F.explode(spans).alias("phrase"), "a")
              .groupBy("lang", "phrase").agg(F.max("a").alias("around")))
    free = scored.join(around, ["lang", "phrase"], "left").where(F.coalesce(100 * F.col("around") < inside_percent * F.col("a"), F.lit(True)))
    place = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("best.score"), F.desc("a"), "phrase"))
    return (free.withColumn("rank", place).where(F.col("rank") <= top)
            .select("lang", F.col("rank").cast("bigint").alias("rank"), "phrase", "a", "best.l", "best.r", "n", "best.score"))


def collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The strongest phrases of each language of the documents."""
    return mine_collocations(spark.read.parquet(table_path(data_dir, "documents")))
