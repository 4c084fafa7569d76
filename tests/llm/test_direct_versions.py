"""Passages, revisits and line dedup over whole tables against direct searches."""

from __future__ import annotations

import random
from datetime import datetime, timedelta

import pytest

from plancast.llm import chunk_dedup, line_dedup, revisits, spread


def test_passages_match_a_search_of_every_position(spark, data_root):
    """Repeated stretches of 286 bytes are always reported, and nothing that is not repeated."""
    long, short = 286, 2 * chunk_dedup.HASH_BYTES
    rows = spark.read.parquet(f"{data_root}/sf0.001/documents.parquet").select("doc_id", "text").orderBy("doc_id").collect()
    found: dict = {}
    for r in chunk_dedup.repeated_passages(spark.createDataFrame(rows)).collect():
        found.setdefault(r.id, []).append((r.start, r.end))
    seen = {long: set(), short: set()}
    missed = checked = 0
    for doc, text in rows:
        data = (text or "").encode()
        spans = sorted(found.get(doc, []))
        before = {n: {} for n in seen}
        for n in seen:
            for at in range(len(data) - n + 1):
                before[n].setdefault(data[at : at + n], at)
        known = lambda at, n: data[at : at + n] in seen[n] or before[n][data[at : at + n]] < at
        for start, end in spans:
            assert all(known(at, short) for at in range(start, end - short + 1)), (doc, start, end)
        for at in range(len(data) - long + 1):
            # Runs of up to three characters in turn are one chunk and may stay out.
            if known(at, long) and len({*data[at : at + long]}) > 3:
                checked += 1
                missed += not any(start < at + long and at < end for start, end in spans)
        for n in seen:
            seen[n].update(before[n])
    assert checked > 1000 and not missed


def test_revisits_match_a_search_through_all_captures(spark, monkeypatch):
    rng, start = random.Random(4), datetime(2024, 1, 1)
    rows = []
    for k in range(600):
        page = 0 if rng.random() < 0.5 else rng.randint(1, 30)
        headers = {name: value for name, value in (("ETag", rng.choice(['"1"', 'W/"1"', '"2"'])), ("Last-Modified", rng.choice("mn"))) if rng.random() < 0.8}
        rows.append((k, f"http://x.org/{page}", start + timedelta(minutes=rng.randint(0, 3000)), rng.choice([200, 304, 304]), headers, f"body {k}"))
    table = spark.createDataFrame(rows, "record_id long, url string, captured_at timestamp, status int, headers map<string,string>, body string")
    for name in ("OFTEN", "FREQUENT"):
        monkeypatch.setattr(revisits, name, 5)

    def expected(row):
        k, url, at, status, headers, _ = row
        if status == 200:
            return "response", k
        earlier = [(r[2], r[0], r[4]) for r in rows if r[1] == url and r[3] == 200 and r[2] <= at]
        if not earlier:
            return "orphan", None
        _, origin, old = max(earlier, key=lambda e: e[:2])
        for name in ("ETag", "Last-Modified"):
            if name in old and name in headers:
                same = old[name].removeprefix("W/") == headers[name].removeprefix("W/")
                return ("resolved", origin) if same else ("changed", None)
        return "unverified", None

    got = {r.record_id: r for r in revisits.resolve_revisits(table).collect()}
    assert len(got) == len(rows)
    for row in rows:
        r = got[row[0]]
        assert (r.outcome, r.refers_to) == expected(row), row
        assert r.body == (None if r.refers_to is None else f"body {r.refers_to}")


@pytest.mark.parametrize("size", [3, 20_000])
def test_line_dedup_matches_pairs_with_every_first_holder(spark, docs, corpus, monkeypatch, size):
    """Every later document against the first holder of each of its runs, one pair at a time."""
    monkeypatch.setattr(line_dedup, "PART_LINES", size)
    lines = {i: (t or "").split("\n") for i, t in corpus.items()}
    sizes = {i: [len(x.strip(" ")) for x in rows] for i, rows in lines.items()}

    def runs(i):
        """Shortest runs from and up to each line that hold enough characters."""
        out = set()
        for a in range(len(lines[i])):
            for b in range(a + 1, len(lines[i]) + 1):
                if sum(sizes[i][a:b]) >= line_dedup.MIN_CHARS:
                    shorter = max(sum(sizes[i][a + 1 : b]), sum(sizes[i][a : b - 1])) if b - a > 1 else 0
                    if min(sum(sizes[i][a + 1 : b]), sum(sizes[i][a : b - 1])) < line_dedup.MIN_CHARS or not shorter:
                        out.add(tuple(lines[i][a:b]))
                    break
        return out

    holders: dict = {}
    short = {i for i, rows in lines.items() if len(rows) < 200}
    for i in sorted(short):
        for run in runs(i):
            holders.setdefault(run, i)
    want = {}
    for i in short:
        cut = set()
        for first in {holders[run] for run in runs(i)} - {i}:
            cut.update(line_dedup.common_blocks(lines[first], lines[i], sizes[i]))
        if cut:
            want[i] = sorted(cut)
    table = docs.filter(docs.doc_id.isin([*short]))
    assert {r.id: r.cut for r in line_dedup.shared_blocks(table).collect()} == want and want


def test_frequent_keys_keep_all_their_rows(spark, monkeypatch):
    rng = random.Random(1)
    keys = [7] * 500 + [8] * 300 + [rng.randint(0, 60) for _ in range(400)]
    rows = spark.createDataFrame([(k, n) for n, k in enumerate(keys)], "key long, row long")
    values = spark.createDataFrame([(k, f"v{k}", keys.count(k)) for k in {*keys} if k % 5], "key long, value string, n long")
    monkeypatch.setattr(spread, "OFTEN", 100)
    monkeypatch.setattr(spread, "FREQUENT", 1)
    got = sorted(map(tuple, spread.join_values(rows, values, "key").collect()))
    assert got == sorted((k, n, f"v{k}") for n, k in enumerate(keys) if k % 5)
