"""Rank all documents for a set of short queries by weighted terms.

The terms of the queries are the only ones that matter, so documents and
queries meet as dense matrices over tiles of that small vocabulary: a tile of
documents holds the impact of each term on each document, a tile of queries its
weight where the query has it, and one BLAS product gives the partial scores of
every pair. Weights, impacts and scores are whole numbers. A product is exact
in float64 while its sums stay below 2^53, so tiles are cut at that bound and
added up as 64-bit integers.

A task keeps the best documents of each query over its tiles, so what leaves
it does not depend on the number of documents.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from plancast.llm.text_arrays import row_slices

# Impacts stay below 10^6 and weights below 1000 * ln(2^64) < 45000, so this many products add up exactly in float64.
TILE_TERMS = 4096
TILE_DOCS = 512
assert TILE_TERMS * 10**6 * 45_000 < 2**53
# Queries are sent to all tasks in blocks of at most so many, and of about so many characters.
BLOCK_QUERIES = 1024
BLOCK_CHARS = 1 << 20

# 0-9, a-z and everything outside ASCII belong to terms; A-Z is lowered, the rest separates.
_TERMS = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256))


def terms_of(text: str | None) -> list[bytes]:
    """Terms of a text in order; a null text has none."""
    return (text or "").encode("utf-8", "surrogatepass").translate(_TERMS).split()


class QueryBlock(NamedTuple):
    """Queries by place, and their vocabulary: the queries that hold term t are ``holders[first[t] : first[t + 1]]``."""

    ids: list
    terms: dict[bytes, int]
    first: np.ndarray
    holders: np.ndarray

    @classmethod
    def of(cls, queries: dict[object, set[bytes]]) -> QueryBlock:
        terms = {t: k for k, t in enumerate(sorted(set().union(*queries.values())))}
        pairs = sorted((terms[t], q) for q, held in enumerate(queries.values()) for t in held)
        held, holders = np.array(pairs, np.int64).reshape(-1, 2).T
        return cls(list(queries), terms, np.searchsorted(held, np.arange(len(terms) + 1)), holders)

    def weighted(self, terms: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """Matrix of ``terms`` by queries: the weight of each term where the query has it."""
        counts = self.first[terms + 1] - self.first[terms]
        row = np.repeat(np.arange(len(terms)), counts)
        at = np.arange(len(row)) + np.repeat(self.first[terms] - np.cumsum(counts) + counts, counts)
        out = np.zeros((len(terms), len(self.ids)))
        out[row, self.holders[at]] = weights[terms][row]
        return out


def _blocks(queries: DataFrame) -> Iterator[QueryBlock]:
    """Blocks of queries from rows (id, text) ordered by id; rows of one id are one query."""
    block: dict[object, set[bytes]] = {}
    size = 0
    for query, text in queries.toLocalIterator():
        if query not in block and (len(block) == BLOCK_QUERIES or size > BLOCK_CHARS):
            yield QueryBlock.of(block)
            block, size = {}, 0
        block.setdefault(query, set()).update(terms_of(text))
        size += len(text or "")
    if block:
        yield QueryBlock.of(block)


def _tiles(texts: pa.Array, vocabulary: dict[bytes, int]) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Tiles of documents: the first row, the terms of each document, and (document, term, count) of known terms."""
    for start, stop in row_slices(pc.fill_null(pc.binary_length(texts), 0).to_numpy()):
        for row in range(start, stop, TILE_DOCS):
            sizes, cells = [], []
            for k, text in enumerate(texts[row : min(stop, row + TILE_DOCS)].to_pylist()):
                terms = terms_of(text)
                sizes.append(len(terms))
                cells.append(np.fromiter((vocabulary[t] for t in terms if t in vocabulary), np.int64) + k * len(vocabulary))
            cells, counts = np.unique(np.concatenate(cells), return_counts=True)
            yield row, np.array(sizes), *np.divmod(cells, max(1, len(vocabulary))), counts


def _frequencies(docs: DataFrame, shared: Broadcast) -> tuple[int, int, np.ndarray]:
    """Documents with a term, terms of all documents, and documents that hold each term of the vocabulary."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = shared.value.terms
        # The last two places count documents and terms.
        totals = np.zeros(len(vocabulary) + 2, np.int64)
        for batch in batches:
            for _, sizes, _, terms, _ in _tiles(batch.column(1), vocabulary):
                totals[:-2] += np.bincount(terms, minlength=len(vocabulary))
                totals[-2:] += np.count_nonzero(sizes), sizes.sum()
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(totals))), pa.array(totals)], names=["term", "n"])

    totals = np.zeros(len(shared.value.terms) + 2, np.int64)
    for term, n in docs.mapInArrow(run, "term long, n long").groupBy("term").agg(F.sum("n")).collect():
        totals[term] = n
    return int(totals[-2]), int(totals[-1]), totals[:-2]


def best_of(queries: np.ndarray, ids: np.ndarray, scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The ``k`` entries of each query with the highest scores, ties to smaller ids, ordered."""
    order = np.lexsort((ids, -scores, queries))
    queries, ids, scores = queries[order], ids[order], scores[order]
    keep = np.arange(len(queries)) - np.searchsorted(queries, queries) < k
    return queries[keep], ids[keep], scores[keep]


def _score(shared: Broadcast, n_docs: int, n_terms: int, weights: np.ndarray, k: int, id_type: pa.DataType):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = shared.value
        best = tuple(np.zeros(0, np.int64) for _ in range(3))
        least = np.ones(len(block.ids), np.int64)
        for batch in batches:
            ids = batch.column(0).to_numpy()
            for row, sizes, doc, term, count in _tiles(batch.column(1), block.terms):
                # Python's whole numbers do not overflow, however many documents and terms there are.
                length = np.array([10 + 90 * n * n_docs // max(1, n_terms) for n in sizes.tolist()])
                impact = 10**9 * count // (1000 * count + 8 * length[doc])
                present, column = np.unique(term, return_inverse=True)
                scores = np.zeros((len(sizes), len(block.ids)), np.int64)
                for at in range(0, len(present), TILE_TERMS):
                    here = (column >= at) & (column < at + TILE_TERMS)
                    part = present[at : at + TILE_TERMS]
                    tile = np.zeros((len(sizes), len(part)))
                    tile[doc[here], column[here] - at] = impact[here]
                    scores += (tile @ block.weighted(part, weights)).astype(np.int64)
                # A score equal to the worst kept one may still win by its id.
                d, q = np.nonzero(scores >= least)
                if len(d):
                    best = best_of(*(np.concatenate(pair) for pair in zip(best, (q, ids[row + d], scores[d, q]))), k)
                    last = np.searchsorted(best[0], np.arange(len(least)), side="right") - 1
                    full = np.bincount(best[0], minlength=len(least)) == k
                    least[full] = best[2][last[full]]
        names = pa.array(block.ids, id_type).take(pa.array(best[0]))
        yield pa.RecordBatch.from_arrays([names, pa.array(best[1]), pa.array(best[2])], names=["query_id", "id", "score"])

    return run


def ranked_search(
    docs: DataFrame, queries: DataFrame, k: int = 10, id_col: str = "doc_id", text_col: str = "text", query_id_col: str = "item_id", query_text_col: str = "text"
) -> DataFrame:
    """The ``k`` best documents for every query: rows (query_id, rank, id, score), best first, ties to the smaller id.

    A term that df of N documents hold weighs floor(1000 ln((2 N + 2) / (2 df + 1))),
    N counting documents with terms. In a document that has it tf times, its
    impact is (10^9 tf) div (1000 tf + 8 m), where m = 10 + (90 n N) div L for
    a document with n of all L terms: 100 at mean length. A score is the sum of
    weight times impact over the distinct terms of the query, and only scores
    above 0 are returned.

    Whole texts are read, once for the frequencies and once for the scores.
    Null and empty texts match nothing, repeated documents are ranked each, and
    rows of one query id are one query. Document ids are non-null integers;
    other columns are not read. Queries may be many: they are handled in blocks.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    asked = queries.select(F.col(query_id_col).alias("query_id"), F.col(query_text_col).cast("string").alias("text")).distinct().orderBy("query_id", "text")
    kind = asked.schema["query_id"].dataType
    schema = f"query_id {kind.simpleString()}, id long, score long"
    found = spark.createDataFrame([], schema)
    for block in _blocks(asked):
        shared = spark.sparkContext.broadcast(block)
        n_docs, n_terms, held = _frequencies(rows, shared)
        weights = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df + 1))) for df in held.tolist()], np.int64)
        scored = rows.mapInArrow(_score(shared, n_docs, n_terms, weights, k, to_arrow_type(kind)), schema)
        found = found.unionByName(scored.checkpoint())
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k).select("query_id", "rank", "id", "score")
