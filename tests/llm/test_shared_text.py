"""Shared lines and passages are found wherever and however often they stand. All texts are made up."""

from __future__ import annotations

import random

import numpy as np
import pytest

from plancast.llm import chunk_dedup, line_dedup
from tests.llm.conftest import prose

X, Y, P, Q, R, LONG, MORE = range(7)
WIDTH = {LONG: 50, MORE: 60}


def cut(earlier, later):
    return line_dedup.common_blocks(earlier, later, [WIDTH.get(c, 10) for c in later])


@pytest.mark.parametrize(
    "earlier, later, want",
    [
        ([X, LONG, Y], [P, LONG, Q, LONG, R], [1, 3]),
        ([X, LONG, Y, LONG, X], [P, LONG, Q], [1]),
        ([X, LONG, MORE, Y, LONG, MORE, X], [P, LONG, MORE, Q, LONG, MORE, R], [1, 2, 4, 5]),
        ([X, LONG, Y], [P, X, Q, Y, R], []),
    ],
)
def test_repeated_blocks_are_cut(earlier, later, want):
    assert cut(earlier, later) == want


def test_no_common_block_is_left():
    rng = random.Random(3)
    for _ in range(2000):
        earlier, later = ([rng.randrange(6) for _ in range(rng.randrange(16))] for _ in range(2))
        sizes = [8 * c for c in later]
        runs = {tuple(earlier[i:k]) for i in range(len(earlier)) for k in range(i + 1, len(earlier) + 1)}
        shared = lambda codes: {
            j
            for i in range(len(codes))
            for k in range(i + 1, len(codes) + 1)
            if tuple(codes[i:k]) in runs and 8 * sum(codes[i:k]) >= line_dedup.MIN_CHARS
            for j in range(i, k)
        }
        found = set(line_dedup.common_blocks(earlier, later, sizes))
        assert shared(later) <= found
        assert not shared([c for j, c in enumerate(later) if j not in found])
        assert all(later[j] in earlier for j in found)


def test_blocks_of_short_lines_are_cut(spark):
    verse = [f"short line {k} of verse" for k in range(4)]
    texts = {
        1: ["first", *verse, "end"],
        2: ["second", verse[1], verse[2], "a long line that only two later documents share"],
        3: ["third", *verse, "", "tail"],
        4: ["fourth", verse[2], "a long line that only two later documents share", "rest"],
        5: ["fifth", verse[3], "alone"],
    }
    docs = spark.createDataFrame([(i, "\n".join(lines)) for i, lines in texts.items()], "doc_id long, text string")
    got = {r.doc_id: r.text.split("\n") for r in line_dedup.dedup_lines(docs).collect()}
    assert got == {
        1: texts[1],
        2: ["second", "a long line that only two later documents share"],
        3: ["third", "", "tail"],
        4: ["fourth", "rest"],
        5: texts[5],
    }


def test_passages_of_fifty_words_are_found_at_any_offset(spark):
    rng = random.Random(8)
    word = lambda: "".join(rng.choice("etaoinshrdlu") for _ in range(5))
    passages = [" ".join(word() for _ in range(51)) for _ in range(400)]
    texts = [f"{prose(rng, 30 + k % 7)} {passage} {prose(rng, 30)}" for _ in range(2) for k, passage in enumerate(passages)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.id: r for r in chunk_dedup.repeated_passages(docs).collect()}
    assert sorted(found) == list(range(400, 800))
    for k, passage in enumerate(passages, start=400):
        at = texts[k].index(passage)
        # The bytes beside a passage can agree by chance.
        assert at - 8 <= found[k].start < found[k].end <= at + len(passage) + 8 and found[k].sources == [k - 400]


def test_runs_of_one_character_stay_whole():
    text = np.frombuffer(b"x" * 5000, np.uint8)
    assert len(chunk_dedup.chunk_ends(text, np.array([0, 5000]))) <= 3


def test_passages_repeated_within_one_document_are_found(spark):
    rng = random.Random(9)
    passage = prose(rng, 80)
    text = f"{prose(rng, 60)} {passage} {prose(rng, 60)} {passage} {prose(rng, 60)}"
    docs = spark.createDataFrame([(7, text), (7, text), (8, prose(rng, 90))], "doc_id long, text string")
    (row,) = chunk_dedup.repeated_passages(docs).collect()
    at = text.rindex(passage)
    assert row.id == 7 and row.sources == [7]
    assert at - 8 <= row.start and row.end <= at + len(passage) + 8 and row.end - row.start >= len(passage) - 126
