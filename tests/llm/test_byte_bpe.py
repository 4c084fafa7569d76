"""Byte-level tokens against the published encoder, and exact round trips."""

from __future__ import annotations

import hashlib
import random

import pytest
import tiktoken

from plancast.llm import byte_bpe, queries

# Made up for the test: contractions, runs, scripts, control characters, special-token strings, letters of Unicode 17.
ODD_TEXTS = [
    None, "", " ", "  \n\n a", "I'm we'll THEY'RE o'clock", "a" * 5000, "aAbB" * 2000, "日本語 한국어 🙂👩‍👩‍👧 ​", "\x00\x01\x1c\x85 tab\tnew\r\nline  ",
    "<|endoftext|>", "1234567890 ½ ٣٤ x2", "!!??...''''s", "࢏࢏a 1\U000323b0 ౜", "é é �", " " * 3000 + "end",
]


@pytest.fixture(scope="module")
def ranks():
    return queries.byte_ranks()


@pytest.fixture(scope="module")
def library(ranks):
    return tiktoken.Encoding("test", pat_str=byte_bpe.PIECES, mergeable_ranks=byte_bpe.ByteBpe(ranks).ranks, special_tokens={})


def test_tokens_equal_the_library_on_documents_and_odd_texts(spark, sf001, ranks, library):
    texts = dict(enumerate(ODD_TEXTS, start=10**9)) | {r.doc_id: r.text for r in spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text").collect()}
    table = spark.createDataFrame([(i, t, "x", 0) for i, t in texts.items()], "doc_id long, text string, value string, id int")
    got = {r.id: tuple(r)[1:] for r in byte_bpe.token_digests(table, ranks).collect()}
    sha = lambda data: hashlib.sha256(data).hexdigest()
    for i, text in texts.items():
        ids = library.encode_ordinary(text or "")
        assert got[i] == (len(ids), sha(",".join(map(str, ids)).encode()), sha((text or "").encode())), text
    assert len(got) == len(texts)


def test_texts_survive_a_round_trip(spark, docs, corpus, ranks):
    decoded = byte_bpe.decode_ids(byte_bpe.encode_texts(docs, ranks), ranks).collect()
    assert {r.id: bytes(r.data).decode() for r in decoded} == {i: t or "" for i, t in corpus.items()}
    assert byte_bpe.decode_ids(spark.createDataFrame([(1, None)], "id long, ids array<int>"), ranks).first().data == b""
    assert byte_bpe.encode_texts(docs.limit(0), ranks).count() == 0


def test_random_pieces_equal_the_library(ranks, library, monkeypatch):
    monkeypatch.setattr(byte_bpe, "REMEMBERED", 100)
    encoder, rng = byte_bpe.ByteBpe(ranks), random.Random(3)
    for _ in range(5000):
        text = "".join(rng.choices(rng.choice(["ab", "aeinrst", " \n\t", "éèñça", "日本中a", "xyz'st 1"]), k=rng.choice([2, 5, 30])))
        assert encoder.encode(text).tolist() == library.encode_ordinary(text), text


def test_merges_with_a_small_vocabulary():
    """A vocabulary made up for the test, in which the longest match is often wrong."""
    from base64 import b64encode

    merged = ["ab", "bc", "abc", "ca", "bcab", "aa", "aaa", "cc", "zzz"]
    tokens = [bytes([b]) for b in range(256)] + [m.encode() for m in merged]
    encoder = byte_bpe.ByteBpe("\n".join(f"{b64encode(t).decode()} {k}" for k, t in enumerate(tokens)))
    rng = random.Random(5)

    def merge(data: bytes) -> list[int]:
        parts = [bytes([b]) for b in data]
        while data not in encoder.ranks:
            best = min((encoder.ranks.get(a + b, 999), k) for k, (a, b) in enumerate(zip(parts, parts[1:])))
            if best[0] == 999:
                break
            parts[best[1] : best[1] + 2] = [parts[best[1]] + parts[best[1] + 1]]
        return [encoder.ranks[p] for p in ([data] if data in encoder.ranks else parts)]

    for _ in range(3000):
        data = bytes(rng.choices(b"abcz", k=rng.randint(1, 14)))
        assert encoder.encode_piece(data) == merge(data), data
