"""Direct versions of the corpus operators over Python lists, for comparison."""

from __future__ import annotations

import re
from collections import Counter, defaultdict

import numpy as np


def lowered(text: str | None) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def words(text: str | None) -> list[str]:
    return re.findall("[^\x20\x09-\x0d]+", text or "")


def phrase_places(text: str | None, phrases: dict[str, str]) -> tuple[int, list[tuple[int, str]]]:
    found = re.findall("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", lowered(text))
    places = []
    for phrase, label in phrases.items():
        p = phrase.split()
        places += [(i, label) for i in range(len(found)) if found[i : i + len(p)] == p]
    return len(found), places


def quality_counts(text: str | None) -> tuple[int, int, int, int, int]:
    w = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    windows = Counter(tuple(w[i : i + 8]) for i in range(len(w) - 7))
    covered = {i + k for i in range(len(w) - 7) if windows[tuple(w[i : i + 8])] > 1 for k in range(8)}
    symbols = sum(c in "#*$%&|<>" for c in text or "")
    return len(w), sum(map(len, w)), symbols, len(lines) - len(set(lines)), len(covered)


def shingle_set(text: str | None, size: int = 5) -> set[tuple[str, ...]]:
    w = words(lowered(text))
    return {tuple(w[i : i + size]) for i in range(max(1, len(w) - size + 1))} if w else set()


def components(ids, links) -> dict[int, int]:
    """Smallest id reachable from each id."""
    parent = {i: i for i in ids}

    def root(i: int) -> int:
        while parent[i] != i:
            parent[i] = parent[parent[i]]
            i = parent[i]
        return i

    for a, b in links:
        a, b = sorted((root(a), root(b)))
        parent[b] = a
    return {i: root(i) for i in ids}


def near_duplicate_groups(texts: dict[int, str | None], percent: int = 85) -> dict[int, tuple[int, int]]:
    """(set size, component) per id, comparing every pair that shares a shingle."""
    sets = {i: shingle_set(t) for i, t in texts.items()}
    holders = defaultdict(list)
    for i, s in sets.items():
        for x in s:
            holders[x].append(i)
    common = Counter((a, b) for ids in holders.values() for a in ids for b in ids if a < b)
    links = [(a, b) for (a, b), n in common.items() if 100 * n >= percent * (len(sets[a]) + len(sets[b]) - n)]
    found = components(texts, links)
    return {i: (len(sets[i]), found[i]) for i in texts}


def budgets(sizes: dict[str | None, int], weights=(5, 2, 1), most: int = 3) -> dict[str | None, float]:
    """Share all words by weight, cap each source, share the excess again until none is above."""
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[k % len(weights)] for k, s in enumerate(order)}
    capped: dict[str | None, float] = {}
    while True:
        free = [s for s in order if s not in capped]
        rest = sum(sizes.values()) - sum(capped.values())
        share = {s: rest * weight[s] / sum(weight[f] for f in free) for s in free}
        over = [s for s in free if share[s] > most * sizes[s]]
        if not over:
            return capped | share
        capped |= {s: float(most * sizes[s]) for s in over}


def best_neighbours(vectors: dict[int, list[float] | None], queries: list[int], k: int) -> dict[int, list[tuple[int, float]]]:
    usable = {i: np.array(v, float) for i, v in vectors.items() if v is not None and None not in v}
    usable = {i: v for i, v in usable.items() if len(v) and np.isfinite(v).all() and v.any()}
    out = {}
    for q in queries:
        if q in usable:
            scores = [(-float(usable[q] @ v), i) for i, v in usable.items() if i != q]
            out[q] = [(i, -s) for s, i in sorted(scores)[:k]]
    return out
