"""Byte-level BPE against a public tokenizer library."""

from __future__ import annotations

import numpy as np
import tiktoken
from pyspark.sql import functions as F

from tarmac.llm.byte_bpe import SPLIT_PATTERN, Codec, default_ranks, encode_documents, merge_piece, parse_ranks


def reference() -> tuple[dict[bytes, int], tiktoken.Encoding]:
    with open(default_ranks(), "rb") as file:
        ranks = parse_ranks(file.read())
    return ranks, tiktoken.Encoding("own", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})


def test_documents(odd_docs, odd_texts, no_docs):
    _, library = reference()
    found = encode_documents(odd_docs, default_ranks())
    for row in found.collect():
        text = odd_texts[row["doc_id"]] or ""
        assert np.frombuffer(row["ids"], "<u4").tolist() == library.encode_ordinary(text)
        assert bytes(row["decoded"]) == text.encode()
    assert encode_documents(no_docs, default_ranks()).agg(F.count("*")).first()[0] == 0


def test_long_pieces_and_texts():
    ranks, library = reference()
    codec = Codec(ranks)
    for text in ["a" * 3000, "abcdefghij" * 400 + "!" * 999, " " * 2000 + "x", "word and word, it's " * 70_000]:
        assert np.frombuffer(codec.encode([text])[0], "<u4").tolist() == library.encode_ordinary(text)


def test_both_merges_agree():
    ranks, _ = reference()
    pieces = [b"unbelievable", "größer".encode(), b"zzzzzzzz", b"\x00\x01\x02", b"th"]
    together = Codec(ranks).merger.merge(pieces, 16)
    alone = {piece: merge_piece(piece, {k: v for k, v in ranks.items() if k != piece}) for piece in pieces}
    for piece, packed in zip(pieces, together, strict=True):
        assert b"".join({v: k for k, v in ranks.items()}[i] for i in np.frombuffer(packed, "<u4")) == piece
        if piece not in ranks:
            assert np.frombuffer(packed, "<u4").tolist() == alone[piece]
