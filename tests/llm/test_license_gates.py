"""Keyword gates and suppression of the license scan against versions without any shortcut."""

from __future__ import annotations

import itertools
import random
from re import _constants as kind
from re import _parser as parser

from plancast.llm import license_scan


def expansions(parsed) -> list[str]:
    """Every text a rule can match, with one stand-in for each open character and the least repeats of it."""
    parts: list[list[str]] = []
    for what, value in parsed:
        if what is kind.LITERAL:
            parts.append([chr(value)])
        elif what is kind.ANY:
            parts.append(["~"])
        elif what is kind.IN:
            parts.append([chr(c) for _, c in value])
        elif what is kind.BRANCH:
            parts.append([text for branch in value[1] for text in expansions(branch)])
        elif what is kind.SUBPATTERN:
            parts.append(expansions(value[3]))
        elif what in (kind.MAX_REPEAT, kind.MIN_REPEAT):
            least, most, inner = value
            parts.append([text * n for text in expansions(inner) for n in {least, min(most, least + 1)}])
        else:
            assert what in (kind.ASSERT, kind.ASSERT_NOT), what
    return ["".join(p) for p in itertools.product(*parts)]


def test_every_keyword_stands_in_every_text_of_its_rule():
    for rule in license_scan.compile_rules():
        inner = rule.pattern.pattern.decode()
        texts = expansions(parser.parse(inner))
        assert texts
        lost = [text for text in texts if rule.keyword.decode() not in text]
        assert not lost, (rule.label, rule.keyword, lost[0])


def plain_detections(joined: bytes, rules) -> list[tuple]:
    """All rules on every text; a detection goes if a kept one of equal or higher priority covers it."""
    found = [(r, m.start(), m.end()) for r in rules for m in r.pattern.finditer(joined)]
    found.sort(key=lambda f: (-f[0].priority, f[1] - f[2], f[1], f[0].label))
    kept: list[tuple] = []
    for rule, start, end in found:
        if rule.phrase or not any(not k.phrase and s <= start and end <= e for k, s, e in kept):
            kept.append((rule, start, end))
    words = lambda at: joined.count(b" ", 0, at)
    kept.sort(key=lambda k: (k[1], k[2], k[0].label))
    return [(r.label, words(s), words(e) + 1, r.priority, r.phrase) for r, s, e in kept]


def test_gates_and_suppression_change_no_detection():
    rules = license_scan.compile_rules()
    rng = random.Random(11)
    pool = [rng.choice(expansions(parser.parse(r.pattern.pattern.decode()))).replace("~", " somebody ").split() for r in rules]
    for _ in range(150):
        words: list[str] = []
        for _ in range(rng.randint(1, 8)):
            rule = rng.choice(pool)
            # Whole signatures, and pieces that may join into others.
            words += rule if rng.random() < 0.6 else rule[rng.randrange(len(rule)) :]
        joined = " ".join(words).encode()
        assert license_scan.detect(joined, rules) == plain_detections(joined, rules)


def test_labels_of_texts_whose_keyword_was_once_too_narrow():
    rules = license_scan.compile_rules()
    labels = lambda text: {d[0] for d in license_scan.detect(text.encode(), rules)}
    assert labels("this work is licensed under a creative commons attribution noderivs") == {"cc-by-nd"}
    assert labels("this software is provided by the author as is") == {"bsd"}
