"""Mix sources of a corpus to target weights, measured in words.

Every source gets a word budget. Its documents are put in a random but
reproducible order by hashing their ids, and a prefix sum of their sizes tells
where the budget ends. The order is cut into fixed ranges of the hash, so a
source with most of the corpus is sorted and summed by many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

WEIGHTS = (5, 2, 1)
# No source is repeated more often than this.
MAX_EPOCHS = 3
# Ranges of the random key that are sorted and summed on their own.
RANGES = 4096


def count_words(text: Column) -> Column:
    """Number of runs of characters other than ASCII white space; 0 for null."""
    return F.size(F.array_remove(F.split(F.coalesce(text, F.lit("")), "[ \\t-\\r]+"), "")).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, max_epochs: int = MAX_EPOCHS) -> DataFrame:
    """Word budget per source from rows (source, source_size), one per source.

    Sources in code-point order, null last, take the weights in turn and share
    the words of all sources. A source's budget stops at ``max_epochs`` times
    its size, and what it leaves is shared by weight among the others. The
    result is a level L with budgets min(cap, L * weight): sources are capped
    in order of cap / weight until the level that remains stays below the next.
    """
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    ranked = sizes.withColumn("weight", F.get(cycle, place % len(weights))).withColumn("cap", max_epochs * F.col("source_size").cast("double"))
    # One row per source from here on, whatever the number of documents.
    everyone = Window.orderBy((F.col("cap") / F.col("weight")), F.col("source").asc_nulls_last())
    before = everyone.rowsBetween(Window.unboundedPreceding, -1)
    rest = everyone.rowsBetween(0, Window.unboundedFollowing)
    level = (F.sum("source_size").over(Window.partitionBy()) - F.coalesce(F.sum("cap").over(before), F.lit(0.0))) / F.sum("weight").over(rest)
    leveled = ranked.withColumn("level", level)
    open_ = F.col("level") * F.col("weight") < F.col("cap")
    final = F.min(F.when(open_, F.struct(F.col("cap") / F.col("weight"), "level"))).over(Window.partitionBy())["level"]
    return leveled.withColumn("target", F.least("cap", F.coalesce(final * F.col("weight"), F.col("cap")))).select("source", "source_size", "target")


def mix_sources(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
    weights: tuple[int, ...] = WEIGHTS,
    max_epochs: int = MAX_EPOCHS,
    seed: int = 17,
) -> DataFrame:
    """How many words of each document the mix takes.

    Returns (id, size, source_size, target, taken) for every row. Each source
    gives whole epochs while its budget lasts; the last epoch is cut at the
    budget, inside the document that crosses it if need be, so the words taken
    from a source equal its rounded target. A null text has size 0; a null
    source is a source of its own. Order comes from ``seed`` and the id alone,
    so reruns agree; rows with equal ids and sizes are interchangeable.
    """
    keyed = docs.select(
        F.col(id_col).alias("id"), F.col(source_col).alias("source"), count_words(F.col(text_col)).alias("size")
    ).withColumn("key", F.xxhash64(F.lit(seed), "id"))
    ranged = keyed.withColumn("range", F.floor(F.col("key") / (2**64 / RANGES)))
    sums = ranged.groupBy("source", "range").agg(F.sum("size").alias("range_size"))
    earlier = Window.partitionBy("source").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    sums = sums.withColumn("offset", F.coalesce(F.sum("range_size").over(earlier), F.lit(0)))
    targets = source_targets(sums.groupBy("source").agg(F.sum("range_size").alias("source_size")), weights, max_epochs)
    plan = sums.select(F.col("source").alias("s"), F.col("range").alias("r"), "offset").join(
        targets, F.col("s").eqNullSafe(F.col("source"))
    ).drop("source")
    within = Window.partitionBy("source", "range").orderBy("key", "id", "size").rowsBetween(Window.unboundedPreceding, -1)
    placed = ranged.withColumn("before", F.coalesce(F.sum("size").over(within), F.lit(0)))
    budget = F.round("target").cast("long")
    epochs = F.when(F.col("source_size") > 0, F.floor(budget / F.col("source_size"))).otherwise(0)
    left = budget - epochs * F.col("source_size") - F.col("offset") - F.col("before")
    return (
        placed.join(plan, F.col("source").eqNullSafe(F.col("s")) & (F.col("range") == F.col("r")))
        .withColumn("taken", (epochs * F.col("size") + F.greatest(F.lit(0), F.least("size", left))).cast("long"))
        .select("id", "size", "source_size", "target", "taken")
    )


def first_words(text: Column, n: Column) -> Column:
    """The beginning of a text up to the end of its n-th word, spacing unchanged."""
    pieces = F.split(text, "(?<=[^ \\t-\\r])(?=[ \\t-\\r])")
    return F.array_join(F.slice(pieces, F.lit(1), n.cast("int")), "")


def apply_mix(docs: DataFrame, mix: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The mixed corpus: every document as often as it is taken, with the columns of ``docs``.

    Documents taken for whole epochs repeat unchanged; one that crosses a
    budget is cut after the last word that fits. Documents without words are
    kept once, since they cost nothing. Rows that repeat an id share equally what
    is taken of them, in whole words.
    """
    others = [c for c in docs.columns if c != text_col]
    # Other columns travel in a struct, so no name of theirs can clash.
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.struct(*others).alias("rest"))
    taken = mix.groupBy("id").agg(F.max("size").alias("size"), F.floor(F.avg("taken")).alias("taken"))
    copies = F.when(F.col("size") == 0, 1).otherwise(F.ceil(F.col("taken") / F.col("size"))).cast("int")
    out = rows.join(taken, "id").withColumn("copies", copies).filter("copies > 0")
    out = out.withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies"))))
    rest = F.col("taken") - (F.col("copy") - 1) * F.col("size")
    text = F.when(rest >= F.col("size"), F.col("text")).otherwise(first_words(F.col("text"), rest))
    return out.select(*[(text if c == text_col else F.col("rest")[c]).alias(c) for c in docs.columns])
