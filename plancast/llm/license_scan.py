"""License detection by ordered signature rules.

Hundreds of hand-written regexes would be slow on every text, so each is gated
by a keyword and runs only where the keyword occurs. Overlapping detections are
resolved by priority: a detection whose words lie inside those of a rule of
equal or higher priority is suppressed. The phrase rules in ``PHRASES`` are
never suppressed.
"""

from __future__ import annotations

import re
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plancast.llm.license_rules import SECTIONS

# Plain phrases and their labels; every place counts.
PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}
# How sure a detection of each priority is; phrases count as 1.
CONFIDENCE = {4: 1.0, 3: 0.95, 2: 0.8, 1: 0.6}

# 0-9, a-z and everything outside ASCII belong to words; A-Z is lowered, the rest separates.
_WORDS = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256))


class Rule(NamedTuple):
    priority: int
    label: str
    keyword: bytes
    pattern: re.Pattern
    phrase: bool


def _whole_words(pattern: str) -> re.Pattern:
    return re.compile(rb"(?<![^ ])(?:" + pattern.encode() + rb")(?![^ ])")


def compile_rules() -> list[Rule]:
    """All rules, phrases first, then by falling priority."""
    rules = [Rule(1, label, phrase.encode(), _whole_words(phrase), True) for phrase, label in PHRASES.items()]
    for priority, section in sorted(SECTIONS.items(), reverse=True):
        for line in section.strip().splitlines():
            label, keyword, pattern = line.split(" | ", 2)
            rules.append(Rule(priority, label, keyword.encode(), _whole_words(pattern), False))
    return rules


def detect(joined: bytes, rules: list[Rule]) -> list[tuple[str, int, int, int, bool]]:
    """Detections (label, first word, end word, priority, phrase) in a text of single-spaced words."""
    found, present = [], {}
    for rule in rules:
        if rule.keyword not in present:
            present[rule.keyword] = rule.keyword in joined
        if present[rule.keyword]:
            found += [(rule, m.start(), m.end()) for m in rule.pattern.finditer(joined)]
    kept: list[tuple[Rule, int, int]] = []
    # Widest spans so far, none inside another, so their starts and ends both rise.
    starts: list[int] = []
    ends: list[int] = []
    for rule, start, end in sorted(found, key=lambda f: (-f[0].priority, f[1] - f[2], f[1], f[0].label)):
        if not rule.phrase:
            at = bisect_right(starts, start)
            if at and ends[at - 1] >= end:
                continue
            inside = slice(bisect_left(starts, start), bisect_right(ends, end))
            starts[inside], ends[inside] = [start], [end]
        kept.append((rule, start, end))
    out, first, at = [], 0, 0
    for rule, start, end in sorted(kept, key=lambda k: (k[1], k[2], k[0].label)):
        first, at = first + joined.count(b" ", at, start), start
        out.append((rule.label, first, first + 1 + joined.count(b" ", start, end), rule.priority, rule.phrase))
    return out


def _scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    rules = compile_rules()
    hints = re.compile(b"|".join(sorted({re.escape(r.keyword) for r in rules}, key=len)))
    for batch in batches:
        counts, hits = [], []
        for text in batch["text"]:
            words = text.encode("utf-8", "surrogatepass").translate(_WORDS).split() if text else []
            joined = b" ".join(words)
            counts.append(len(words))
            found = detect(joined, rules) if hints.search(joined) else []
            hits.append([dict(zip(("label", "start", "end", "priority", "phrase"), f)) for f in found])
        yield pd.DataFrame({"id": batch["id"], "n_words": counts, "detections": hits})


def scan_licenses(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """License detections of every whole text: rows (id, n_words, detections).

    ``detections`` lists label, first word, end word (exclusive), priority and
    whether a plain phrase matched, in text order. A null or empty text has no
    words and no detections; repeated rows give repeated results. No other
    column is read, so extra columns cannot clash.
    """
    found = "array<struct<label:string,start:long,end:long,priority:int,phrase:boolean>>"
    return docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text")).mapInPandas(
        _scan, f"id {docs.schema[id_col].dataType.simpleString()}, n_words long, detections {found}"
    )


def license_summary(scanned: DataFrame) -> DataFrame:
    """One row of counts, labels and a confidence per scanned document."""
    phrases = F.filter("detections", lambda d: d["phrase"])
    label = lambda found: F.array_join(F.array_sort(F.array_distinct(F.transform(found, lambda d: d["label"]))), ",")
    sure = F.create_map(*[F.lit(x) for pair in CONFIDENCE.items() for x in pair])
    return scanned.select(
        "id",
        "n_words",
        F.size(phrases).cast("long").alias("n_base"),
        F.array_min(F.transform(phrases, lambda d: d["start"])).alias("first_word"),
        F.array_max(F.transform(phrases, lambda d: d["start"])).alias("last_word"),
        label(phrases).alias("base_labels"),
        label(F.col("detections")).alias("labels"),
        F.coalesce(
            F.array_max(F.transform("detections", lambda d: F.when(d["phrase"], 1.0).otherwise(sure[d["priority"]]))), F.lit(0.0)
        ).alias("score"),
    )
