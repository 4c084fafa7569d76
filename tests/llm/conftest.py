"""Rows shared by the corpus tests. All texts are made up for the tests."""

from __future__ import annotations

import random

import pytest

SYLLABLES = "ba de fi go lu ma ne pi ro su ta vo".split()


def prose(rng: random.Random, n: int) -> str:
    """Made-up words in lines of about twelve."""
    out = []
    for k in range(n):
        out.append("".join(rng.choice(SYLLABLES) for _ in range(rng.randint(1, 4))))
        out.append("\n" if k % 12 == 11 else " ")
    return "".join(out).strip()


def edited(rng: random.Random, text: str, edits: int) -> str:
    parts = text.split(" ")
    for _ in range(edits):
        parts[rng.randrange(len(parts))] = "changed"
    return " ".join(parts)


@pytest.fixture(scope="session")
def corpus():
    """Documents with copies, near copies in a chain, shared passages and odd texts."""
    rng = random.Random(4)
    texts = [prose(rng, rng.randint(30, 400)) for _ in range(60)]
    base, passage = prose(rng, 300), prose(rng, 70)
    texts += [edited(rng, base, rng.randint(0, 6)) for _ in range(40)] + [base] * 5
    texts += [f"{t}\n{passage}\n{prose(rng, 40)}" for t in texts[:6]]
    texts += [None, "", " \t\n", "one", "One", "two words", "a b c d", "a b c d e", "A B\nC D E", "é " * 50, "x" * 5000, prose(rng, 20_000)]
    texts += ["same line again and again and again in this text\n" * 30, "MIT License", "The MIT license, the Apache License 2.0; GNU General Public License v3"]
    return dict(enumerate(texts, start=3))


@pytest.fixture(scope="session")
def docs(spark, corpus):
    """The corpus as a table whose other columns carry names that the operators use inside."""
    sources = ["web", "books", None, "Web", "é"]
    rows = [(i, t, sources[i % 7 % 5], i, -i, "x", None if i % 5 == 0 else len(t or "")) for i, t in corpus.items()]
    schema = "doc_id long, text string, source string, id long, component long, digest string, n_chars long"
    return spark.createDataFrame(rows, schema).repartition(5)


@pytest.fixture(scope="session")
def no_docs(docs):
    return docs.limit(0)
