"""Every column that the corpus queries return, against plain Python over a small written table."""

from __future__ import annotations

import hashlib
import re
import zlib
from collections import Counter

import numpy as np
import pytest
import tiktoken

import corpus_pipeline
from tarmac.llm import byte_bpe, line_dedup, near_dedup, secret_scan, sharding, substring_dedup

from .conftest import SCHEMA, prose
from .test_dedup import brute_passages, components


def sha256(data: bytes | str) -> str:
    return hashlib.sha256(data if isinstance(data, bytes) else data.encode()).hexdigest()


@pytest.fixture(scope="module")
def texts(odd_texts) -> dict[int, str | None]:
    """The odd texts, one with made-up credentials, and some that share a line."""
    keys = 'api_key = "abcdef123456" and AKIA' + "Z" * 16 + " é " + "0a" * 10
    return odd_texts | {20: keys} | {i: f"{prose(i, 20)}\n  Shared LINE \n{prose(i + 50, 9)}" for i in range(21, 33)}


@pytest.fixture(scope="module")
def folder(spark, texts, tmp_path_factory) -> str:
    path = tmp_path_factory.mktemp("corpus")
    spark.createDataFrame([(i, text, "en", "web", None) for i, text in texts.items()], SCHEMA).write.parquet(f"{path}/documents.parquet")
    return str(path)


def results(query, spark, folder) -> dict[int, tuple]:
    rows = [tuple(row) for row in query(spark, folder).collect()]
    found = {row[0]: row[1:] for row in rows}
    assert len(found) == len(rows)
    return found


def test_near_copies(spark, folder, texts):
    prints = {i: near_dedup.simhash((text or "").encode(), 3) for i, text in texts.items()}
    groups = components([(i, j) for i in prints for j in prints if (prints[i] ^ prints[j]).bit_count() <= 2])
    assert results(near_dedup.near_copies, spark, folder) == {i: (f"{prints[i]:016x}", groups[i]) for i in texts}


def test_token_digests(spark, folder, texts):
    with open(byte_bpe.default_ranks(), "rb") as file:
        ranks = byte_bpe.parse_ranks(file.read())
    library = tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    expected = {}
    for i, text in texts.items():
        ids = np.array(library.encode_ordinary(text or ""), "<u4")
        expected[i] = (len(ids), sha256(ids.tobytes()), sha256(text or ""))
    assert results(byte_bpe.token_digests, spark, folder) == expected


def test_repeated_passages(spark, folder, texts):
    expected = {i: (n, gone, sha256(kept)) for i, (n, gone, kept) in brute_passages(texts, 13).items()}
    assert results(substring_dedup.repeated_passages, spark, folder) == expected


def test_common_lines(spark, folder, texts):
    key = lambda line: re.sub("[A-Z]", lambda m: m[0].lower(), line.strip(" \t\n\x0b\x0c\r"))
    lines = {i: (text or "").split("\n") for i, text in texts.items()}
    documents = Counter(k for own in lines.values() for k in {key(line) for line in own})
    kept = {i: [line for line in own if not key(line) or documents[key(line)] < 10] for i, own in lines.items()}
    assert documents["shared line"] == 12
    expected = {i: (len(own), len(own) - len(kept[i]), sha256("\n".join(kept[i]))) for i, own in lines.items()}
    assert results(line_dedup.common_lines, spark, folder) == expected


def test_secrets(spark, folder, texts):
    found = results(secret_scan.secrets, spark, folder)
    assert set(found) == set(texts)
    start = [texts[20].index(part) for part in ("api_key", "AKIA", "0a0a")]
    spans = [f"assign:0:{start[0] + 23}", f"access:{start[1]}:{start[1] + 20}", f"hex:{start[2]}:{start[2] + 20}"]
    assert found[20][:4] == (1, 1, 1, sha256(",".join(spans))) and set(spans) <= set(found[20][4].split(","))
    assert {row[:4] for i, row in found.items() if i != 20} == {(0, 0, 0, sha256(""))}


def test_shards(spark, folder, texts):
    found = results(sharding.shard_documents, spark, folder)
    assert {i: row[:2] for i, row in found.items()} == {
        i: (len((text or "").encode()) + 1, zlib.crc32((text or "").encode())) for i, text in texts.items()}
    slots = {shard: sorted(row[4] for row in found.values() if row[3] == shard) for shard in range(8)}
    assert all(own == list(range(len(own))) for own in slots.values())
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1


def test_pipeline(spark, tmp_path):
    """Each stage takes effect: copies and poor texts go, a share is drawn, and the ids decode to the texts."""
    rows = [(i, prose(i, 60 + i % 9), "en", f"src{i % 2}", None) for i in range(200)]
    rows += [(1000 + i, prose(i, 60 + i % 9), "en", "src0", None) for i in range(50)] + [(2000, "too short", "en", "src0", None), (2001, None, "en", None, None)]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    with open(byte_bpe.default_ranks(), "rb") as file:
        spelled = {rank: token for token, rank in byte_bpe.parse_ranks(file.read()).items()}
    decoded = {row["doc_id"]: b"".join(spelled[i] for i in np.frombuffer(row["ids"], "<u4").tolist()).decode()
               for row in corpus_pipeline.run(spark, str(tmp_path)).collect()}
    given = {row[0]: row[1] for row in rows}
    assert decoded == {i: given[i] for i in decoded}
    assert len(set(decoded.values())) == len(decoded) and not {2000, 2001} & set(decoded)
    assert 60 <= len(decoded) <= 140  # half of the 200 different texts, drawn by chance
