"""Byte-level BPE encoding and decoding with a given table of ranks.

Merging keeps a segment tree over the byte positions of a piece. Its root
holds the smallest rank of any neighbouring pair, and walking down to the
left finds the leftmost such pair; a merge changes at most three leaves. A
piece of n bytes thus takes n log n steps, however long it is.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.llm.texts import text_slices
from tarmac.sources.tables import table_path

#: How texts are split before merging; it belongs to the rank files.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RANKS_FILE = "byte_bpe_multi_50k.tiktoken"

#: Encoded pieces that each Python worker keeps before it starts anew.
CACHED_PIECES = 300_000
#: Pieces up to so many bytes are merged together and kept, longer ones one by one.
MERGED_TOGETHER = 32
MERGED_AT_ONCE = 30_000
#: Characters split at once; longer texts are cut between two words.
SPLIT_CHARS = 1 << 20

NO_PAIR = 1 << 60


def parse_ranks(content: bytes) -> dict[bytes, int]:
    """Token bytes and rank from lines of base64 text and a number."""
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, content.splitlines()) if token}


def merge_piece(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Token ids of one piece: the whole piece if it is a token, else merges by rising rank."""
    if piece in ranks:
        return [ranks[piece]]
    n, width = len(piece), 1
    while width < n:
        width *= 2
    rank = lambda start, end: ranks.get(piece[start:end], NO_PAIR)
    after, before = list(range(1, n + 1)), list(range(-1, n - 1))
    tree = [NO_PAIR] * (2 * width)
    tree[width:width + n - 1] = [rank(i, i + 2) for i in range(n - 1)]
    for node in range(width - 1, 0, -1):
        tree[node] = min(tree[2 * node], tree[2 * node + 1])

    def put(position: int, value: int) -> None:
        node = width + position
        tree[node] = value
        while node > 1:
            node //= 2
            least = min(tree[2 * node], tree[2 * node + 1])
            if tree[node] == least:
                break
            tree[node] = least

    while (best := tree[1]) < NO_PAIR:
        node = 1
        while node < width:
            node *= 2
            if tree[node] != best:
                node += 1
        left = node - width
        gone = after[left]
        after[left] = end = after[gone]
        put(gone, NO_PAIR)
        if end < n:
            before[end] = left
            put(left, rank(left, after[end]))
        else:
            put(left, NO_PAIR)
        if left:
            put(before[left], rank(before[left], end))
    ids, at = [], 0
    while at < n:
        ids.append(ranks[piece[at:after[at]]])
        at = after[at]
    return ids


class PieceMerger:
    """Merges many short pieces side by side, with one segment tree in each row of an array."""

    def __init__(self, ranks: dict[bytes, int]):
        pairs = {(ranks[token[:cut]] << 32) + ranks[token[cut:]]: rank for token, rank in ranks.items()
                 for cut in range(1, len(token)) if token[:cut] in ranks and token[cut:] in ranks}
        self.pairs = np.array(sorted(pairs), np.int64)
        self.ranks = np.array([pairs[key] for key in self.pairs.tolist()], np.int64)
        self.bytes = np.array([ranks[bytes([i])] for i in range(256)])

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of the token that two neighbours make; ``NO_PAIR`` if none, or if one is missing (-1)."""
        key = (left << 32) + right
        at = np.minimum(np.searchsorted(self.pairs, key), len(self.pairs) - 1)
        return np.where((self.pairs[at] == key) & (left >= 0) & (right >= 0), self.ranks[at], NO_PAIR)

    def merge(self, pieces: list[bytes], width: int) -> list[bytes]:
        """Packed ids of pieces of at most ``width`` bytes, a power of two."""
        rows, sizes = np.arange(len(pieces)), np.fromiter(map(len, pieces), np.int64, len(pieces))
        data = np.frombuffer(b"".join(piece.ljust(width, b"\0") for piece in pieces), np.uint8).reshape(-1, width)
        ids = np.full((len(pieces), width + 1), -1)
        ids[:, :width] = np.where(np.arange(width) < sizes[:, None], self.bytes[data], -1)
        after, before = np.tile(np.arange(1, width + 2), (len(pieces), 1)), np.tile(np.arange(-1, width), (len(pieces), 1))
        tree = np.full((len(pieces), 2 * width), NO_PAIR)
        tree[:, width:] = self.rank(ids[:, :-1], ids[:, 1:])
        level = width
        while level > 1:
            level //= 2
            tree[:, level:2 * level] = np.minimum(tree[:, 2 * level:4 * level:2], tree[:, 2 * level + 1:4 * level:2])
        while len(rows := rows[tree[rows, 1] < NO_PAIR]):
            best, node = tree[rows, 1], np.ones(len(rows), np.int64)
            while node[0] < width:
                node *= 2
                node += tree[rows, node] != best
            left = node - width
            gone = after[rows, left]
            end = after[rows, gone]
            ids[rows, left], ids[rows, gone] = best, -1
            after[rows, left] = end
            before[rows, np.minimum(end, width)] = left
            first = before[rows, left]
            tree[rows, width + gone] = NO_PAIR
            tree[rows, node] = self.rank(best, ids[rows, np.minimum(end, width)])
            has = first >= 0
            tree[rows[has], width + first[has]] = self.rank(ids[rows[has], first[has]], best[has])
            changed = [node, width + gone, width + np.where(has, first, left)]
            for _ in range(width.bit_length() - 1):
                changed = [x // 2 for x in changed]
                for x in changed:
                    tree[rows, x] = np.minimum(tree[rows, 2 * x], tree[rows, 2 * x + 1])
        live = ids[:, :width] >= 0
        packed = ids[:, :width][live].astype("<u4").tobytes()
        ends = (4 * np.cumsum(live.sum(axis=1))).tolist()
        return [packed[a:b] for a, b in zip([0, *ends[:-1]], ends, strict=True)]


class Codec(dict):
    """Encodes and decodes texts; as a dictionary it remembers short pieces already encoded.

    Ids are packed as little-endian unsigned 32-bit integers.
    """

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN):
        super().__init__()
        self.ranks = ranks
        self.merger = PieceMerger(ranks)
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.split = regex.compile(pattern)
        self.word_gap = regex.compile(r"(?<=\p{L}) (?=\p{L})")

    def __missing__(self, piece: str) -> bytes:
        return np.array(merge_piece(piece.encode(), self.ranks), "<u4").tobytes()

    def learn(self, found: set[str]) -> None:
        """Encode the new ones among the pieces ``found`` together, by length."""
        if len(self) > CACHED_PIECES:
            self.clear()
        new: dict[int, list[str]] = {}
        for piece in found.difference(self):
            spelled = piece.encode()
            if spelled in self.ranks:
                self[piece] = self.ranks[spelled].to_bytes(4, "little")
            elif len(spelled) <= MERGED_TOGETHER:
                new.setdefault(max(1 << (len(spelled) - 1).bit_length(), 2), []).append(piece)
        for width, pieces in new.items():
            for at in range(0, len(pieces), MERGED_AT_ONCE):
                group = pieces[at:at + MERGED_AT_ONCE]
                self.update(zip(group, self.merger.merge([piece.encode() for piece in group], width), strict=True))

    def pieces(self, text: str) -> Iterator[list[str]]:
        """The split text, in lists of limited length."""
        start = 0
        while start < len(text):
            gap = self.word_gap.search(text, start + SPLIT_CHARS) if len(text) - start > SPLIT_CHARS else None
            end = gap.start() if gap else len(text)
            yield self.split.findall(text, start, end)
            start = end

    def encode(self, texts: list[str]) -> list[bytes]:
        """Packed ids of every text."""
        found = [list(self.pieces(text)) for text in texts]
        self.learn({piece for parts in found for pieces in parts for piece in pieces})
        return [b"".join(b"".join(map(self.__getitem__, pieces)) for pieces in parts) for parts in found]

    def decode(self, packed: bytes) -> bytes:
        return b"".join(map(self.tokens.__getitem__, np.frombuffer(packed, "<u4").tolist()))


_codecs: dict[tuple[int, str], Codec] = {}


def codec(content: bytes, pattern: str) -> Codec:
    """One codec for each Python worker and rank table."""
    key = (hash(content), pattern)
    if key not in _codecs:
        _codecs.clear()
        _codecs[key] = Codec(parse_ranks(content), pattern)
    return _codecs[key]


def encode_documents(docs: DataFrame, ranks_path: str, pattern: str = SPLIT_PATTERN) -> DataFrame:
    """Token ids of every whole text, and the bytes they decode to.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. Special
    tokens are ordinary text. A null or empty text has no ids. Repeated rows
    are encoded one by one. ``ranks_path`` is a file that Spark's driver can
    read; its content, as large as the vocabulary, is broadcast. Letters that
    Unicode added after 2024 may be split differently by other libraries.

    Returns ``doc_id``, ``ids`` (packed little-endian unsigned 32-bit integers)
    and ``decoded`` (bytes, decoded from the ids).
    """
    with open(ranks_path, "rb") as file:
        content = docs.sparkSession.sparkContext.broadcast(file.read())

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = codec(content.value, pattern)
        for batch in text_slices(batches):
            ids = own.encode([text or "" for text in batch.column("text").to_pylist()])
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(ids, pa.binary()), pa.array(map(own.decode, ids), pa.binary())],
                ["doc_id", "ids", "decoded"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", F.col("text").cast("string")).mapInArrow(encode, f"doc_id {kind}, ids binary, decoded binary")


def default_ranks() -> str:
    """The rank file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], RANKS_FILE)


def encoding_digests(encoded: DataFrame) -> DataFrame:
    """Number of tokens, and digests of the ids and of the text they decode to."""
    return encoded.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
                          F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document encoded and decoded again, as counts and digests."""
    return encoding_digests(encode_documents(spark.read.parquet(table_path(data_dir, "documents")), default_ranks()))
