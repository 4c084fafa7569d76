"""Heuristic quality rules: a threshold table compiled into one Spark projection.

All measures are built-in column expressions over the words and lines of a
text, so the whole filter runs inside the JVM as a single pass without a
shuffle.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Rule: (measure, smallest, largest); None leaves a side open.
THRESHOLDS = {
    "mean word length": ("try_divide(word_chars, n_words)", 2.0, 15.0),
    "symbols per word": ("try_divide(n_symbols, n_words)", None, 0.25),
    "stop words": ("try_divide(n_stop_words, n_words)", 0.01, None),
    "repeated lines": ("try_divide(n_dup_lines, n_lines)", None, 0.5),
}

# The most frequent function words of English, German, French and Spanish.
STOP_WORDS = (
    "the of and to a in is it that was for on are with as be at by this from or an "
    "der die das und zu den von mit sich des auf ist im dem nicht ein eine als auch er sie es an "
    "le la les de un une et du que qui dans est pour pas sur au par il elle ce en "
    "el los las del y se por con para una su lo como no al son"
).split()

# A passage of this many words counts as repeated when the text holds it twice.
WINDOW = 8
_SPACE = " \\t-\\r"


def _sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0).cast("long"), lambda total, x: total + x)


def measure_quality(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Counts behind the rules for every whole text; a null text has no words and no lines.

    ``n_repeat_words`` counts the words covered by eight-word windows that the
    text holds more than once. Window hashes are compared within one text
    only; texts without a repeated window stop there.
    """
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(f"[^{_SPACE}]"))
    base = docs.select(
        F.col(id_col).alias("id"),
        F.array_remove(F.split(text, f"[{_SPACE}]+"), "").alias("words"),
        lines.alias("lines"),
        (F.length(text) - F.length(F.regexp_replace(text, "[#*$%&|<>]", ""))).cast("long").alias("n_symbols"),
    )
    counted = base.select(
        "id",
        F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        "n_symbols",
        F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.size(F.filter("words", lambda w: F.lower(w).isin(STOP_WORDS))).cast("long").alias("n_stop_words"),
        F.transform("words", lambda w: F.xxhash64(w)).alias("codes"),
    )
    starts = F.when(F.size("codes") >= WINDOW, F.sequence(F.lit(0), F.size("codes") - WINDOW)).otherwise(F.array().cast("array<int>"))
    window = F.transform(starts, lambda i: F.xxhash64(*[F.get("codes", i + k) for k in range(WINDOW)]))
    hashed = counted.withColumn("windows", window)
    repeats = F.size(F.array_distinct("windows")) < F.size("windows")
    # Equal windows stand next to each other once sorted by (hash, position).
    placed = F.when(repeats, F.array_sort(F.transform("windows", lambda h, i: F.struct(h.alias("h"), i.alias("i")))))
    hashed = hashed.withColumn("placed", placed).drop("codes", "windows")
    twice = F.filter(
        "placed",
        lambda x, j: (x["h"] == F.get("placed", j + 1)["h"]) | (x["h"] == F.when(j > 0, F.get("placed", j - 1)["h"])),
    )
    marked = hashed.withColumn("at", F.sort_array(F.transform(twice, lambda x: x["i"]))).drop("placed")
    gaps = F.transform("at", lambda x, j: F.least(F.lit(WINDOW), F.coalesce(F.get("at", j + 1) - x, F.lit(WINDOW))))
    return marked.withColumn("n_repeat_words", F.coalesce(_sum(gaps), F.lit(0).cast("long"))).drop("at")


def passes(thresholds: dict[str, tuple[str, float | None, float | None]]) -> Column:
    """True where every measure lies within its bounds; a measure without a value passes."""
    tests = [
        F.coalesce(F.expr(measure).between(F.lit(low) if low is not None else F.lit(float("-inf")), F.lit(high) if high is not None else F.lit(float("inf"))), F.lit(True))
        for measure, low, high in thresholds.values()
    ]
    return reduce(Column.__and__, tests)


def quality_rules(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", thresholds: dict | None = None
) -> DataFrame:
    """Measures and verdict per document.

    ``base_failed`` marks texts of fewer than 20 words, or with more than 30
    percent of their words in repeated windows; ``kept`` is false for those and
    for texts outside a threshold. Null and empty texts fail. Repeated rows get
    equal verdicts; other columns are not read.
    """
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    return (
        measure_quality(docs, id_col, text_col)
        .withColumn("base_failed", failed)
        .withColumn("kept", ~F.col("base_failed") & passes(THRESHOLDS if thresholds is None else thresholds))
    )
