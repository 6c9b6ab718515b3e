"""Secret scans: fixed patterns, extended by a linear-chain conditional random field.

Patterns find keys of known forms. The random field tags every word as the
beginning of a secret, its inside, or outside, from the word's shape, its
neighbours and the file around it, and so also finds secrets of other forms in
similar surroundings. It learns from what the patterns mark in a bounded
sample of documents.

Scores are worked out for all words of many texts at once. Words that no
transition could turn into a secret cut the text into short stretches, and
Viterbi decoding of those gives exactly the best tags of the whole text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.llm.storage import stored
from tarmac.llm.texts import Words, text_slices
from tarmac.sources.tables import table_path

ASSIGN = re.compile(
    r"""(?ai:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
ASSIGN_WORDS = ("passw", "secret", "token", "api")
ASSIGN_LENGTH = 12
#: Runs long enough; shorter ones could never contain a longer one.
ACCESS = re.compile(r"AKIA[A-Z0-9]{14,}")
HEX = re.compile(r"[0-9a-f]{16,}")
KINDS = ["assign", "access", "hex", "tagged"]

OUTSIDE, BEGIN, INSIDE = range(3)
WORD = re.compile(r"[^\x20\x09-\x0D]+")
QUOTES = "\"'`,;:()[]{}<>"

#: Words of context on each side of a training example.
CONTEXT = 12
#: Bounds of the training sample: documents read and examples used.
SAMPLE_DOCUMENTS = 20_000
EXAMPLES = 2_000
STEPS = 80
PENALTY = 1e-3

#: Classes of bytes: digits, capitals, other letters, symbols, and signs that assign a value.
DIGIT, CAPITAL, LETTER, SYMBOL, ASSIGNS = 1, 2, 4, 8, 16
CLASSES = np.array([0 if i in b" \n" else DIGIT if 48 <= i < 58 else CAPITAL if 65 <= i < 91 else LETTER if 97 <= i < 123 or i > 127
                    else SYMBOL + ASSIGNS * (i in b"=:") for i in range(256)], np.uint8)
QUOTED = np.isin(np.arange(256), list(QUOTES.encode()))
LENGTHS = [2, 3, 5, 9, 17, 33, 65, 129]
NEIGHBOURS = 1 << 11
#: Number of values of each feature: classes, changes of class and quotes, each by length; hash and edge of
#: the words before and after; how densely the file assigns values.
FEATURE_SIZES = [32 * 9, 7 * 9, 4 * 9, NEIGHBOURS, 256, NEIGHBOURS, 256, 9]
FIRST_FEATURE = np.cumsum([0, *FEATURE_SIZES[:-1]])
#: The number that stands for a missing neighbour; it has no weight.
MISSING = sum(FEATURE_SIZES)

Span = tuple[int, int, int]


def pattern_spans(text: str) -> list[Span]:
    """Start, end and kind of every pattern match, leftmost and non-overlapping for each kind, by start and kind."""
    found = []
    lower = text.lower()
    if any(word in lower for word in ASSIGN_WORDS):
        found += [(m.start(), m.end(), 0) for m in ASSIGN.finditer(text) if len(m[1]) >= ASSIGN_LENGTH]
    if "AKIA" in text:
        found += [(m.start(), m.end(), 1) for m in ACCESS.finditer(text)]
    found += [(m.start(), m.end(), 2) for m in HEX.finditer(text)]
    return sorted(found, key=lambda s: (s[0], s[2]))


def word_features(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Feature numbers of every word, one column for each feature, and the number of words of each text."""
    spaced = [b" ".join(text.split()) for text in texts]
    counts = np.array([text.count(b" ") + 1 if text else 0 for text in spaced], np.int64)
    joined = b" ".join(text for text in spaced if text)
    if not joined:
        return np.empty((0, len(FEATURE_SIZES)), np.int64), counts
    words, data = Words(joined.lower()), np.frombuffer(joined, np.uint8)
    kinds = CLASSES[data]
    changed = np.zeros(len(data), np.int64)
    changed[1:] = (kinds[1:] != kinds[:-1]) & (kinds[1:] > 0) & (kinds[:-1] > 0)
    size = np.searchsorted(LENGTHS, words.end - words.begin, side="right")
    first, last = data[words.begin], data[words.end - 1]
    identity = (words.hashes(1) >> np.uint64(40)).astype(np.int64) % NEIGHBOURS
    density = [min(8, 200 * (text.count(b"=") + text.count(b":")) // (len(text) + 1)) for text in texts]
    found = np.empty((len(size), len(FEATURE_SIZES)), np.int64)
    found[:, 0] = np.bitwise_or.reduceat(kinds, words.begin).astype(np.int64) * 9 + size
    found[:, 1] = np.minimum(np.add.reduceat(changed, words.begin), 20) // 3 * 9 + size
    found[:, 2] = (2 * QUOTED[first] + QUOTED[last]) * 9 + size
    found[1:, 3], found[1:, 4] = identity[:-1], last[:-1]
    found[:-1, 5], found[:-1, 6] = identity[1:], first[1:]
    found[:, 7] = np.repeat(density, counts)
    found += FIRST_FEATURE
    starts = (np.cumsum(counts) - counts)[counts > 0]
    found[starts, 3:5] = MISSING
    found[starts + counts[counts > 0] - 1, 5:7] = MISSING
    return found, counts


def pattern_tags(text: str, words: list[re.Match]) -> list[int]:
    """Tags of the words by the patterns: the value of an assignment, not its name, is the secret."""
    tags = [OUTSIDE] * len(words)
    values = [m.span(1) for m in ASSIGN.finditer(text) if len(m[1]) >= ASSIGN_LENGTH]
    values += [(a, b) for a, b, kind in pattern_spans(text) if kind]
    for start, end in sorted(values):
        inside = [i for i, m in enumerate(words) if m.start() < end and m.end() > start]
        for i in inside:
            tags[i] = BEGIN if i == inside[0] else INSIDE
    return tags


def training_examples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Word windows around each marked secret of any document, and one from each ``sampled`` document without any."""
    width = 2 * CONTEXT + 1
    for batch in text_slices(batches):
        texts = [text or "" for text in batch.column("text").to_pylist()]
        used = [i for i, sampled in enumerate(batch.column("sampled").to_pylist()) if sampled or pattern_spans(texts[i])]
        words, counts = word_features([texts[i].encode() for i in used])
        features, tags, marked = [], [], []
        for i, first, n in zip(used, (np.cumsum(counts) - counts).tolist(), counts.tolist(), strict=True):
            if n < width:
                continue
            own = pattern_tags(texts[i], list(WORD.finditer(texts[i]))) if pattern_spans(texts[i]) else [OUTSIDE] * n
            for centre in [i for i, tag in enumerate(own) if tag == BEGIN] or [n // 2]:
                start = min(max(centre - CONTEXT, 0), n - width)
                features.append(words[first + start:first + start + width].ravel())
                tags.append(own[start:start + width])
                marked.append(any(own))
        yield pa.RecordBatch.from_arrays([pa.array(features, pa.list_(pa.int32())), pa.array(tags, pa.list_(pa.int32())), pa.array(marked, pa.bool_())],
                                         ["features", "tags", "marked"])


@dataclass(frozen=True)
class TagModel:
    """Weights of a linear-chain conditional random field over three tags."""

    emission: np.ndarray
    transition: np.ndarray


def log_sum(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis=axis, keepdims=True)
    return (top + np.log(np.exp(x - top).sum(axis=axis, keepdims=True))).squeeze(axis)


def fit_tags(features: np.ndarray, tags: np.ndarray, steps: int = STEPS) -> TagModel:
    """Maximum-likelihood weights by gradient steps with adaptive sizes.

    ``features`` holds the feature numbers of every word, as (examples, words,
    features); ``tags`` is (examples, words).
    """
    n, length, _ = features.shape
    emission, transition = np.zeros((MISSING + 1, 3)), np.zeros((3, 3))
    sizes = [np.full_like(emission, 1e-8), np.full_like(transition, 1e-8)]
    gold = np.eye(3)[tags]
    flat = features.reshape(-1)
    for _ in range(steps):
        score = emission[features].sum(axis=2)
        forward, backward = np.empty_like(score), np.zeros_like(score)
        forward[:, 0] = score[:, 0]
        for t in range(1, length):
            forward[:, t] = score[:, t] + log_sum(forward[:, t - 1, :, None] + transition, 1)
        for t in range(length - 2, -1, -1):
            backward[:, t] = log_sum(transition + (score[:, t + 1] + backward[:, t + 1])[:, None, :], 2)
        total = log_sum(forward[:, -1], 1)
        off = gold - np.exp(forward + backward - total[:, None, None])
        pairs = np.einsum("nta,ntb->ab", gold[:, :-1], gold[:, 1:])
        for t in range(1, length):
            joint = forward[:, t - 1, :, None] + transition + (score[:, t] + backward[:, t])[:, None, :]
            pairs -= np.exp(joint - total[:, None, None]).sum(axis=0)
        each = np.repeat(off.reshape(-1, 3), features.shape[2], axis=0)
        slope = np.stack([np.bincount(flat, each[:, k], MISSING + 1) for k in range(3)], axis=1) / n
        slope[MISSING] = 0
        for weights, gradient, size in ((emission, slope - PENALTY * emission, sizes[0]), (transition, pairs / n - PENALTY * transition, sizes[1])):
            size += gradient**2
            weights += 0.5 * gradient / np.sqrt(size)
    return TagModel(emission, transition)


def viterbi(scores: np.ndarray, transition: np.ndarray) -> list[int]:
    """Best tags of words between two words that are outside."""
    best, back = transition[OUTSIDE] + scores[0], []
    for row in scores[1:]:
        paths = best[:, None] + transition
        back.append(paths.argmax(axis=0))
        best = paths.max(axis=0) + row
    tag = int((best + transition[:, OUTSIDE]).argmax())
    tags = [tag]
    for row in reversed(back):
        tag = int(row[tag])
        tags.append(tag)
    return tags[::-1]


def tag_secrets(texts: list[bytes], model: TagModel) -> list[list[tuple[int, int]]]:
    """First and last word of every tagged secret in each text.

    A word is certainly outside if its own scores favour that by more than the
    transitions around it could ever repay. Only the stretches between such
    words are decoded.
    """
    move = model.transition
    margin = max(move[a, y] + move[y, b] - move[a, OUTSIDE] - move[OUTSIDE, b]
                 for a in range(3) for b in range(3) for y in (BEGIN, INSIDE))
    features, counts = word_features(texts)
    scores = np.zeros((len(features), 3))
    for column in features.T:
        scores += model.emission[column]
    found: list[list[tuple[int, int]]] = [[] for _ in texts]
    unsure = np.flatnonzero(scores[:, OUTSIDE] - scores[:, 1:].max(axis=1) <= margin)
    if not len(unsure):
        return found
    ends = np.cumsum(counts)
    text = np.searchsorted(ends, unsure, side="right")
    for stretch in np.split(unsure, np.flatnonzero((np.diff(unsure) > 1) | (np.diff(text) > 0)) + 1):
        at = int(np.searchsorted(ends, stretch[0], side="right"))
        own, first = found[at], int(ends[at] - counts[at])
        for word, tag in zip((stretch - first).tolist(), viterbi(scores[stretch], move), strict=True):
            if tag == INSIDE and own and own[-1][1] == word - 1:
                own[-1] = (own[-1][0], word)
            elif tag != OUTSIDE:
                own.append((word, word))
    return found


def tagged_spans(text: str, secrets: list[tuple[int, int]], taken: list[Span]) -> list[Span]:
    """Spans of tagged words without quotes around them, except where a pattern has already matched."""
    if not secrets:
        return []
    words, found = list(WORD.finditer(text)), []
    for first, last in secrets:
        start, end = words[first].start(), words[last].end()
        while start < end and text[start] in QUOTES:
            start += 1
        while end > start and text[end - 1] in QUOTES:
            end -= 1
        if start < end and not any(a < end and b > start for a, b, _ in taken):
            found.append((start, end, 3))
    return found


def train_tagger(docs: DataFrame) -> TagModel | None:
    """Fit the random field on at most ``EXAMPLES`` word windows, half of them with secrets that the patterns mark.

    Those are drawn from all documents, the others from about
    ``SAMPLE_DOCUMENTS``. Those with the smallest hashes are used, equal ones once,
    so the same documents give the same model. None if the patterns mark nothing.
    """
    total = max(docs.count(), 1)
    sampled = F.coalesce(F.pmod(F.xxhash64("doc_id", F.lit(1)), F.lit(total)) < SAMPLE_DOCUMENTS, F.lit(True))
    examples = docs.select(F.col("text").cast("string"), sampled.alias("sampled")).mapInArrow(
        training_examples, "features array<int>, tags array<int>, marked boolean")
    examples = stored(examples.withColumn("place", F.xxhash64("features", "tags")).distinct(), "secret_examples")
    rows = []
    for own in (examples.where("marked"), examples.where("NOT marked")):
        last = own.select("place").orderBy("place").limit(EXAMPLES // 2).agg(F.max("place")).first()[0]
        rows += own.where(F.col("place") <= F.lit(last)).orderBy("place", "features").collect()
    if not any(row["marked"] for row in rows):
        return None
    width = 2 * CONTEXT + 1
    return fit_tags(np.array([row["features"] for row in rows], np.int32).reshape(len(rows), width, -1), np.array([row["tags"] for row in rows]))


def find_secrets(docs: DataFrame, model: TagModel | None) -> DataFrame:
    """Spans of the secrets in every whole text.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. Null and
    empty texts have no spans, and repeated rows are scanned one by one.
    Without a ``model`` only the patterns are used.

    Returns ``doc_id`` and ``spans``, an array of kind, start and end in code
    points (end exclusive), ordered by start and kind.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            texts = [text or "" for text in batch.column("text").to_pylist()]
            tagged = tag_secrets([text.encode() for text in texts], shared.value) if shared.value else [[]] * len(texts)
            found = []
            for text, own in zip(texts, tagged, strict=True):
                spans = pattern_spans(text)
                spans = sorted(spans + tagged_spans(text, own, spans), key=lambda s: (s[0], s[2]))
                found.append([{"kind": KINDS[kind], "start": start, "end": end} for start, end, kind in spans])
            kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(found, kind)], ["doc_id", "spans"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", F.col("text").cast("string")).mapInArrow(
        scan, f"doc_id {kind}, spans array<struct<kind: string, start: int, end: int>>")


def spell(spans: Column) -> Column:
    """Spans as ``kind:start:end``, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets of every document: counts of the patterns, a digest of their spans, and all spans."""
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    found = find_secrets(docs, train_tagger(docs))
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    base = F.filter("spans", lambda s: s["kind"] != KINDS[-1])
    return found.select("doc_id", *map(count, KINDS[:-1]), F.sha2(spell(base), 256).alias("base_sha256"), spell(F.col("spans")).alias("spans"))
