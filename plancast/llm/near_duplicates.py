"""Near-duplicate documents: banded MinHash candidates, Bayesian pruning, exact confirmation.

Documents are linked when the Jaccard similarity of their word-shingle sets
reaches a threshold; a group is everything reachable over links.

1. Every text gets a MinHash signature and a digest of its word sequence.
   Texts with equal digests are one class from here on, so thousands of exact
   copies cost as much as one document.
2. Classes that share a band of the signature are candidates. Within a bucket
   every member is first compared with one pivot only (a different one in each
   band), which joins the members of a large group without forming its pairs.
3. Members of a bucket that are still in different components are then compared
   with each other, block against block inside a task, so no link is missed.
   Small buckets return the pairs that survive; large ones carry their texts
   and return confirmed links only, one for each member and component.
4. Signatures are compared a batch at a time. A pair is dropped as soon as the
   posterior probability that it reaches the threshold falls below the chosen
   miss probability; survivors are confirmed on their full shingle sets.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plancast.llm.components import connected_components
from plancast.llm.text_arrays import mix64, shingles_of, text_slices, words_of

BANDS, ROWS = 25, 5
# Hash values compared before each pruning decision.
BATCH = 25
# Members of a block, and the shingles of their texts, which are about as many as words.
BLOCK = 256
BLOCK_SHINGLES = 1_000_000
# Buckets with more members compare texts where they meet, not pair by pair.
LARGE = 48
_SEEDS = np.random.default_rng(71).integers(0, 2**31, (2, BANDS * ROWS), dtype=np.uint32)


def _signatures(shingles: np.ndarray, first: np.ndarray) -> np.ndarray:
    """MinHash values of each document with shingles (rows) under each hash function (columns)."""
    x = (shingles >> np.uint64(32)).astype(np.uint32)
    starts = first[:-1][np.diff(first) > 0]
    out = np.empty((len(starts), BANDS * ROWS), dtype=np.uint32)
    for k in range(BANDS * ROWS):
        out[:, k] = np.minimum.reduceat((x ^ _SEEDS[0, k]) * (_SEEDS[1, k] * np.uint32(2) + np.uint32(1)), starts)
    return out


def _sign(shingle: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, end, buffer, offsets in text_slices(batch.column(1)):
                words, first_word, _ = words_of(buffer, offsets)
                shingles, first = shingles_of(words, first_word, shingle)
                full = np.diff(first) > 0
                sizes, digests, marks, bands = [0] * len(full), [None] * len(full), [None] * len(full), [None] * len(full)
                if full.any():
                    values = _signatures(shingles, first)
                    keys = np.zeros((len(values), BANDS), dtype=np.uint64)
                    for r in range(ROWS):
                        keys = mix64(keys * np.uint64(31) + values[:, r::ROWS] + np.uint64(1))
                    keys = mix64(keys + np.arange(BANDS, dtype=np.uint64)).view(np.int64)
                    short = values.astype(np.uint16)
                    for k, d in enumerate(np.flatnonzero(full)):
                        sizes[d] = len(np.unique(shingles[first[d] : first[d + 1]]))
                        digests[d] = xxhash.xxh3_128_digest(words[first_word[d] : first_word[d + 1]].tobytes())
                        marks[d], bands[d] = short[k].tobytes(), keys[k]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0)[row:end], pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()), pa.array(marks, pa.binary()), pa.array(bands, pa.list_(pa.int64()))],
                    names=["id", "n_shingles", "digest", "mark", "bands"],
                )

    return run


@lru_cache
def least_matches(threshold: float, miss: float) -> tuple[int, ...]:
    """After each batch of hash values, the matches a pair needs to stay a candidate.

    With a uniform prior, m matches in n comparisons give the similarity a
    Beta(m + 1, n - m + 1) posterior; a pair stays while the mass at or above
    the threshold is at least ``miss``.
    """
    s = (np.arange(20_000) + 0.5) / 20_000
    out = []
    for n in range(BATCH, BANDS * ROWS + 1, BATCH):
        for m in range(n + 1):
            log = m * np.log(s) + (n - m) * np.log1p(-s)
            mass = np.exp(log - log.max())
            if mass[s >= threshold].sum() >= miss * mass.sum():
                break
        out.append(m)
    return tuple(out)


def surviving(left: np.ndarray, right: np.ndarray, threshold: float, miss: float) -> np.ndarray:
    """Indices of the signature pairs (equal rows of both arrays) that no batch rules out."""
    alive, matches = np.arange(len(left)), np.zeros(len(left), dtype=np.int64)
    for k, least in enumerate(least_matches(threshold, miss)):
        part = slice(k * BATCH, (k + 1) * BATCH)
        matches = matches + (left[alive, part] == right[alive, part]).sum(axis=1)
        alive, matches = alive[matches >= least], matches[matches >= least]
    return alive


def _marks(column: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), dtype=np.uint16).reshape(len(column), BANDS * ROWS)


def _prune(threshold: float, miss: float):
    """Rows (a, b, mark_a, mark_b) -> pairs (a, b) that survive the signature comparison."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                keep = pa.array(surviving(_marks(batch.column(2)), _marks(batch.column(3)), threshold, miss))
                yield batch.select([0, 1]).take(keep)

    return run


def _common_counts(left: list[np.ndarray], right: list[np.ndarray]) -> np.ndarray:
    """Sizes of the intersections of every left set with every right set."""
    shared = np.intersect1d(np.concatenate(left), np.concatenate(right))
    out = np.zeros((len(left), len(right)), dtype=np.float32)
    for at in range(0, len(shared), 8192):
        part = shared[at : at + 8192]
        held = [np.stack([np.isin(part, s, assume_unique=True) for s in side]).astype(np.float32) for side in (left, right)]
        out += held[0] @ held[1].T
    return out.astype(np.int64)


def _link_blocks(shingle: int, percent: int, miss: float):
    """Rows of two blocks with texts -> confirmed links, one per left member and right component."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                x, y = batch.column(0)[row].values, batch.column(1)[row].values
                a, b = x.field("id").to_numpy(), y.field("id").to_numpy()
                group = y.field("component").to_numpy()
                i, j = np.nonzero(x.field("component").to_numpy()[:, None] != group)
                keep = surviving(_marks(x.field("mark"))[i], _marks(y.field("mark"))[j], percent / 100, miss)
                if not len(keep):
                    continue
                i, j = i[keep], j[keep]
                left, right = _sets(x.field("text"), shingle), _sets(y.field("text"), shingle)
                common = _common_counts(left, right)[i, j]
                union = np.array(list(map(len, left)))[i] + np.array(list(map(len, right)))[j] - common
                linked = 100 * common >= percent * union
                i, j = i[linked], j[linked]
                _, one = np.unique(np.stack([i, group[j]]), axis=1, return_index=True)
                yield pa.RecordBatch.from_arrays([pa.array(a[i[one]]), pa.array(b[j[one]])], names=["a", "b"])

    return run


def _compare_blocks(threshold: float, miss: float):
    """Rows of two blocks -> surviving pairs between members of different components."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                x, y = batch.column(0)[row].values, batch.column(1)[row].values
                a, b = x.field("id").to_numpy(), y.field("id").to_numpy()
                i, j = np.nonzero((x.field("component").to_numpy()[:, None] != y.field("component").to_numpy()) & (a[:, None] != b))
                left, right = _marks(x.field("mark")), _marks(y.field("mark"))
                for at in range(0, len(i), 20_000):
                    p, q = i[at : at + 20_000], j[at : at + 20_000]
                    keep = surviving(left[p], right[q], threshold, miss)
                    yield pa.RecordBatch.from_arrays([pa.array(a[p[keep]]), pa.array(b[q[keep]])], names=["a", "b"])

    return run


def _sets(column: pa.Array, shingle: int) -> list[np.ndarray]:
    out = []
    for _, _, buffer, offsets in text_slices(column):
        words, first_word, _ = words_of(buffer, offsets)
        shingles, first = shingles_of(words, first_word, shingle)
        out += [np.unique(shingles[s:e]) for s, e in zip(first, first[1:])]
    return out


def _confirm(shingle: int, percent: int):
    """Rows (a, b, text_a, text_b) -> pairs whose full shingle sets reach the threshold."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                keep = []
                for x, y in zip(_sets(part.column(2), shingle), _sets(part.column(3), shingle)):
                    common = len(np.intersect1d(x, y, assume_unique=True))
                    keep.append(100 * common >= percent * (len(x) + len(y) - common))
                yield part.select([0, 1]).filter(pa.array(keep, pa.bool_()))

    return run


def near_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle: int = 5,
    percent: int = 85,
    miss: float = 1e-6,
) -> DataFrame:
    """Group documents whose shingle sets have a similarity of ``percent`` / 100 or more.

    Returns one row per document: (id, n_shingles, component). Words are
    lower-cased in A-Z. A text with fewer words than a shingle counts as one
    shingle; a null text, or one without words, has none and links with
    nothing. Repeated rows are copies of each other. Other columns are not
    read, so their names cannot clash. ``id_col`` must hold non-null integers.
    """
    docs = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    signed = docs.mapInArrow(_sign(shingle), "id long, n_shingles long, digest binary, mark binary, bands array<long>").checkpoint()
    classes = signed.filter("n_shingles > 0").groupBy("digest").agg(F.min("id").alias("rep"))
    owners = signed.join(classes.select(F.col("rep").alias("id")), "id", "left_semi").dropDuplicates(["id"])

    keyed = owners.select("id", F.posexplode("bands").alias("band", "key"))
    # Each band draws its own pivot, so one unlucky pivot cannot leave a large group apart.
    order = F.struct(F.xxhash64("id", "band").alias("o"), F.col("id").alias("pivot"))
    pivots = keyed.groupBy("key").agg(F.min(order).alias("first"), F.count("*").alias("n")).filter("n > 1")
    shared = keyed.join(pivots, "key").filter(F.col("id") != F.col("first.pivot")).select("key", "id", F.col("first.pivot").alias("pivot"), "n").checkpoint()

    involved = shared.select("id").unionByName(shared.select(F.col("pivot").alias("id"))).distinct()
    texts = docs.join(involved, "id", "left_semi").dropDuplicates(["id"]).checkpoint()
    marks = owners.join(involved, "id", "left_semi").select("id", "mark", "n_shingles").checkpoint()
    both = lambda pairs, side, col: pairs.join(
        side.select(F.col("id").alias("a"), F.col(col).alias("left")), "a"
    ).join(side.select(F.col("id").alias("b"), F.col(col).alias("right")), "b").select("a", "b", "left", "right")
    confirm = lambda pairs: both(pairs, texts, "text").mapInArrow(_confirm(shingle, percent), "a long, b long")

    pairs = shared.select(F.least("id", "pivot").alias("a"), F.greatest("id", "pivot").alias("b")).distinct()
    found = connected_components(confirm(both(pairs, marks, "mark").mapInArrow(_prune(percent / 100, miss), "a long, b long")))

    placed = shared.filter("n > 2").join(found, "id", "left").select("key", "id", F.coalesce("component", "id").alias("component"))
    sizes = placed.groupBy("key", "component").agg(F.count("*").alias("n"))
    mixed = sizes.groupBy("key").agg(F.max(F.struct("n", "component")).alias("main"), F.sum("n").alias("n"), F.count("*").alias("parts")).filter("parts > 1")
    mixed = placed.join(mixed, "key").join(marks, "id").checkpoint()

    def met(members: DataFrame, n_blocks: Column, *payload: str) -> DataFrame:
        """Pairs of blocks whose members share a bucket but not all a component; a bucket has ``n_blocks`` blocks."""
        blocks = (
            members.withColumn("rest", (F.col("component") != F.col("main.component")).cast("int"))
            .withColumn("block", F.pmod(F.xxhash64("id"), n_blocks))
            .groupBy("key", "rest", "block")
            .agg(F.collect_list(F.struct("id", "component", *payload)).alias("members"))
        )
        left = blocks.filter("rest = 1").select("key", F.col("block").alias("at"), F.col("members").alias("left"))
        # The largest component needs no comparison with itself; the others meet it and each other.
        return left.join(blocks, "key").filter("rest = 0 or block >= at").select("left", F.col("members").alias("right"))

    small = met(mixed.filter(F.col("n") <= LARGE), F.lit(1), "mark")
    pairs = small.mapInArrow(_compare_blocks(percent / 100, miss), "a long, b long")
    pairs = pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
    # Texts travel here, so blocks are bounded by what their members hold as well as by their number.
    crowd = mixed.filter(F.col("n") > LARGE)
    blocks = crowd.groupBy("key").agg(F.ceil(F.greatest(F.count("*") / BLOCK, F.sum("n_shingles") / BLOCK_SHINGLES)).alias("blocks"))
    large = met(crowd.join(blocks, "key").join(texts, "id"), F.col("blocks"), "mark", "text")
    more = confirm(pairs).unionByName(large.mapInArrow(_link_blocks(shingle, percent, miss), "a long, b long"))
    groups = connected_components(found.select(F.col("id").alias("a"), F.col("component").alias("b")).unionByName(more))

    return (
        signed.select("id", "n_shingles", "digest")
        .join(classes, "digest", "left")
        .join(groups.select(F.col("id").alias("rep"), "component"), "rep", "left")
        .select("id", "n_shingles", F.coalesce("component", "rep", "id").alias("component"))
    )
