"""Nearest neighbours by inner product with an inverted multi-index.

Both halves of a vector are quantised on their own, so 64 centroids each give
4096 cells. A query walks pairs of centroids in order of their summed distance
(the negated inner products of both halves), taken from a heap, until the
visited cells hold a chosen share of the index. The vectors in those cells are
compared exactly.

Cells lie on shelves of neighbouring first centroids. Shelves with many
vectors, and the queries that visit them, are split into blocks, and each block
of vectors meets each block of queries on its own, so all tasks of a cluster
share the comparisons and none holds more than one block of each at a time.
"""

from __future__ import annotations

import heapq
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

CENTROIDS = 64
SHELF = 8
BLOCK_VECTORS = 4096
BLOCK_QUERIES = 1024
# Queries whose cells one task looks up, and tasks of a step at most.
TASK_QUERIES = 128
MOST_TASKS = 4096


def _nearest(x: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return np.argmax(x @ centroids.T - (centroids**2).sum(axis=1) / 2, axis=1)


def fit_codebook(x: np.ndarray, size: int = CENTROIDS, steps: int = 12) -> np.ndarray:
    """Centroids of the rows of ``x`` by Lloyd's algorithm from seeded starting rows."""
    distinct = np.unique(x, axis=0)
    centroids = distinct[np.random.default_rng(3).choice(len(distinct), min(size, len(distinct)), replace=False)]
    for _ in range(steps):
        own = _nearest(x, centroids)
        counts = np.bincount(own, minlength=len(centroids))
        sums = np.zeros_like(centroids)
        np.add.at(sums, own, x)
        centroids = np.where(counts[:, None] > 0, sums / np.maximum(counts, 1)[:, None], centroids)
    return centroids


def visited_cells(first: np.ndarray, second: np.ndarray, sizes: np.ndarray, wanted: int) -> np.ndarray:
    """Cells a query visits, as a mask of the shape of ``sizes``.

    ``first`` and ``second`` hold the distances to the centroids of each half.
    Pairs leave the heap by rising sum until the cells hold ``wanted`` vectors.
    """
    a, b = np.argsort(first, kind="stable").tolist(), np.argsort(second, kind="stable").tolist()
    da, db = first[a].tolist(), second[b].tolist()
    seen = np.zeros(sizes.shape, dtype=bool)
    counts = sizes.tolist()
    heap, held = [(da[0] + db[0], 0, 0)], 0
    while heap and held < wanted:
        _, i, j = heapq.heappop(heap)
        seen[a[i], b[j]] = True
        held += counts[a[i]][b[j]]
        if j + 1 < len(b):
            heapq.heappush(heap, (da[i] + db[j + 1], i, j + 1))
        if j == 0 and i + 1 < len(a):
            heapq.heappush(heap, (da[i + 1] + db[0], i + 1, 0))
    return seen


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _best(scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Places of the k largest scores, ties to smaller ids."""
    if len(scores) > k:
        least = np.partition(scores, len(scores) - k)[len(scores) - k]
        near = np.flatnonzero(scores >= least)
    else:
        near = np.arange(len(scores))
    return near[np.lexsort((ids[near], -scores[near]))[:k]]


def _compare(k: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                stored, asked = batch.column(0)[row].values, batch.column(1)[row].values
                ids, cells, x = stored.field("id").to_numpy(), stored.field("place").to_numpy(), _matrix(stored.field("vector"))
                out = []
                for query, mask, q in zip(asked.field("id").to_numpy(), asked.field("mask").to_pylist(), _matrix(asked.field("vector"))):
                    at = np.flatnonzero(np.frombuffer(mask, dtype=bool)[cells] & (ids != query))
                    # Summed row by row, so equal vectors get equal scores.
                    scores = (x[at] * q).sum(axis=1)
                    best = _best(scores, ids[at], k)
                    out.append((np.full(len(best), query), ids[at[best]], scores[best]))
                if out:
                    yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*out)], names=["query_id", "vec_id", "score"])

    return run


def nearest_neighbours(
    vectors: DataFrame,
    is_query,
    k: int = 20,
    share: float = 0.55,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    sample_rows: int = 8192,
) -> DataFrame:
    """The ``k`` nearest vectors found for every row where ``is_query`` holds.

    Returns (query_id, rank, vec_id, score), nearest first, ties to the smaller
    id; a vector is no neighbour of itself. ``share`` is the part of the index
    a query visits: more finds more. Vectors without clear clusters
    need about half for a recall above 0.9; clustered ones need far less.

    Codebooks are fitted on the ``sample_rows`` vectors with the smallest id
    hashes; every vector is indexed. Vectors that are null, empty, all zero,
    hold null or non-finite components, or differ in length from most of the
    sample take no part. Other columns are not read. Ids are non-null integers;
    repeated rows give repeated neighbours.
    """
    spark = vectors.sparkSession
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    usable = vectors.select(
        F.col(id_col).cast("long").alias("id"), is_query.alias("asked"), F.col(vector_col).cast("array<double>").alias("vector")
    ).filter(F.forall("vector", finite) & F.exists("vector", lambda x: x != 0))
    sample = usable.select("id", "vector").orderBy(F.xxhash64("id"), "id").limit(sample_rows).toArrow()["vector"].to_pylist()
    schema = "query_id long, rank int, vec_id long, score double"
    if not sample:
        return spark.createDataFrame([], schema)
    width = Counter(map(len, sample)).most_common(1)[0][0]
    usable = usable.filter(F.size("vector") == width)
    x, half = np.array([v for v in sample if len(v) == width]), (width + 1) // 2
    books = (fit_codebook(x[:, :half]), fit_codebook(x[:, half:]) if width > 1 else np.zeros((1, 0)))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                v = _matrix(batch.column(2))
                cells = [_nearest(v[:, :half], books[0]), _nearest(v[:, half:], books[1])]
                yield pa.RecordBatch.from_arrays([*batch.columns, *[pa.array(c.astype(np.int32)) for c in cells]], names=["id", "asked", "vector", "c1", "c2"])

    placed = usable.mapInArrow(place, "id long, asked boolean, vector array<double>, c1 int, c2 int").checkpoint()
    # One count per cell: at most 4096 rows whatever the number of vectors.
    sizes = np.zeros((len(books[0]), len(books[1])), dtype=np.int64)
    for c1, c2, n in placed.groupBy("c1", "c2").count().collect():
        sizes[c1, c2] = n
    total = int(sizes.sum())
    wanted = max(k + 1, int(np.ceil(share * total)))
    shelves = [int(s.sum()) for s in np.split(sizes, range(SHELF, len(sizes), SHELF))]

    def visit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for query, q in zip(batch.column(0), _matrix(batch.column(1)) if batch.num_rows else []):
                seen = visited_cells(-(books[0] @ q[:half]), -(books[1] @ q[half:]), sizes, wanted)
                parts = [(s, m.tobytes()) for s, m in enumerate(np.split(seen, range(SHELF, len(seen), SHELF))) if m.any()]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([query.as_py()] * len(parts), pa.int64()), pa.array([s for s, _ in parts], pa.int32()), pa.array([m for _, m in parts], pa.binary()), pa.array([q.tolist()] * len(parts), pa.list_(pa.float64()))],
                    names=["id", "shelf", "mask", "vector"],
                )

    n_queries = placed.filter("asked").count()
    parts = -(-n_queries // BLOCK_QUERIES) or 1
    blocks = [-(-n // BLOCK_VECTORS) or 1 for n in shelves]
    of_shelf = F.get(F.array(*map(F.lit, blocks)), F.col("shelf"))
    meeting = ["shelf", "block", "part"]
    # Comparing takes far longer than moving the rows, so both steps name their number of tasks.
    tasks = min(MOST_TASKS, sum(blocks) * parts)
    each = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), n - F.lit(1).cast("long")))
    stored = (
        placed.withColumn("shelf", F.floor(F.col("c1") / SHELF).cast("int"))
        .withColumn("place", F.col("c1") % SHELF * len(books[1]) + F.col("c2"))
        .groupBy("shelf", F.pmod(F.xxhash64("id"), of_shelf).alias("block"))
        .agg(F.collect_list(F.struct("id", "place", "vector")).alias("stored"))
        .withColumn("part", each(F.lit(parts)))
    )
    asked = (
        placed.filter("asked").select("id", "vector").repartition(min(MOST_TASKS, -(-n_queries // TASK_QUERIES) or 1), "id")
        .mapInArrow(visit, "id long, shelf int, mask binary, vector array<double>")
        .groupBy("shelf", F.pmod(F.xxhash64("id"), F.lit(parts)).alias("part"))
        .agg(F.collect_list(F.struct("id", "mask", "vector")).alias("asked"))
        .withColumn("block", each(of_shelf))
    )
    met = stored.repartition(tasks, *meeting).join(asked.repartition(tasks, *meeting), meeting)
    found = met.select("stored", "asked").mapInArrow(_compare(k), "query_id long, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
