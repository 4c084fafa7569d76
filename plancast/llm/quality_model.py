"""Text quality classifier: a factorisation machine over words, structure and metadata.

Every document becomes a sparse vector: shares of hashed words, a few
structure measures of the raw text, and its recorded length. The machine adds a
weight per feature and a low-rank weight per pair of features. With factors v,
all pairs cost linear time: for each factor,
sum over pairs = ((sum v x)^2 - sum (v x)^2) / 2.

Training runs on a bounded sample of labelled rows; scoring is one pass over
all documents without a shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plancast.llm.text_arrays import text_slices, words_of

WORD_BITS = 16
STRUCTURE = ("upper", "digit", "symbol", "mark", "break", "word_length", "distinct", "size", "recorded", "unrecorded")
FEATURES = (1 << WORD_BITS) + len(STRUCTURE)
FACTORS = 8


class Model(NamedTuple):
    bias: float
    weights: np.ndarray
    factors: np.ndarray


def _share_tables() -> np.ndarray:
    """For each structure share, which bytes count."""
    out = np.zeros((5, 256), dtype=bool)
    for row, chars in enumerate((b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b"#*$%&|<>{}[]=_~^\\/@", b"!?", b"\n")):
        out[row, list(chars)] = True
    return out


_SHARES = _share_tables()


def features(buffer: np.ndarray, offsets: np.ndarray, recorded: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sparse vectors of a slice of texts as (document, feature, value), ordered by document."""
    words, first, lengths = words_of(buffer, offsets)
    n_docs, n_words = len(offsets) - 1, np.diff(first)
    owner = np.repeat(np.arange(n_docs), n_words)
    cells, counts = np.unique(owner << WORD_BITS | (words >> np.uint64(64 - WORD_BITS)).astype(np.int64), return_counts=True)
    docs, ids = cells >> WORD_BITS, cells & ((1 << WORD_BITS) - 1)
    per_word = np.maximum(n_words, 1)
    size = np.maximum(np.diff(offsets), 1)
    dense = np.empty((n_docs, len(STRUCTURE)))
    for k, table in enumerate(_SHARES):
        total = np.concatenate([[0], np.cumsum(table[buffer])])
        dense[:, k] = (total[offsets[1:]] - total[offsets[:-1]]) / size
    total = np.concatenate([[0], np.cumsum(lengths)])
    dense[:, 5] = np.minimum((total[first[1:]] - total[first[:-1]]) / per_word / 20, 1)
    dense[:, 6] = np.bincount(docs, minlength=n_docs) / per_word
    dense[:, 7] = np.log1p(n_words) / 15
    known = recorded >= 0
    dense[:, 8], dense[:, 9] = np.where(known, np.log1p(np.maximum(recorded, 0)) / 15, 0), ~known
    docs = np.concatenate([docs, np.repeat(np.arange(n_docs), len(STRUCTURE))])
    ids = np.concatenate([ids, np.tile(np.arange(len(STRUCTURE)) + (1 << WORD_BITS), n_docs)])
    values = np.concatenate([counts / per_word[cells >> WORD_BITS], dense.ravel()])
    order = np.argsort(docs, kind="stable")
    return docs[order], ids[order], values[order]


def predict(model: Model, docs: np.ndarray, ids: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Probability of a good text per document; every document has structure features."""
    starts = np.flatnonzero(np.diff(docs, prepend=-1))
    linear = np.add.reduceat(model.weights[ids] * values, starts)
    vx = model.factors[ids] * values[:, None]
    pairs = np.add.reduceat(vx, starts) ** 2 - np.add.reduceat(vx**2, starts)
    return 1 / (1 + np.exp(-np.clip(model.bias + linear + pairs.sum(axis=1) / 2, -30, 30)))


def fit(rows: list[tuple[np.ndarray, np.ndarray, int]], epochs: int = 12, batch: int = 64, rate: float = 0.1, decay: float = 1e-5) -> Model:
    """Fit by AdaGrad on (feature ids, values, label) rows, in an order fixed by a seed.

    Both classes weigh the same in total. Without rows of both classes the
    model answers the only class seen, or 0.5.
    """
    rng = np.random.default_rng(5)
    weights, factors = np.zeros(FEATURES), rng.normal(0, 0.05, (FEATURES, FACTORS))
    labels = np.array([r[2] for r in rows], dtype=float)
    good = labels.mean() if len(rows) else 0.5
    if not len(rows) or good in (0.0, 1.0):
        return Model(float(20 * (good - 0.5)), weights, np.zeros_like(factors))
    cost = np.where(labels == 1, 0.5 / good, 0.5 / (1 - good))
    bias, seen_b = 0.0, 1e-6
    seen_w, seen_f = np.full(FEATURES, 1e-6), np.full((FEATURES, FACTORS), 1e-6)
    for _ in range(epochs):
        order = rng.permutation(len(rows))
        for at in range(0, len(order), batch):
            part = order[at : at + batch]
            docs = np.repeat(np.arange(len(part)), [len(rows[i][0]) for i in part])
            ids = np.concatenate([rows[i][0] for i in part])
            x = np.concatenate([rows[i][1] for i in part])
            error = (predict(Model(bias, weights, factors), docs, ids, x) - labels[part]) * cost[part] / len(part)
            starts = np.flatnonzero(np.diff(docs, prepend=-1))
            vx = factors[ids] * x[:, None]
            sums = np.add.reduceat(vx, starts)
            slope_f = (error[docs] * x)[:, None] * (sums[docs] - vx)
            touched, where = np.unique(ids, return_inverse=True)
            gw = np.bincount(where, error[docs] * x) + decay * weights[touched]
            gf = np.stack([np.bincount(where, slope_f[:, k]) for k in range(FACTORS)], axis=1) + decay * factors[touched]
            seen_w[touched] += gw**2
            seen_f[touched] += gf**2
            weights[touched] -= rate * gw / np.sqrt(seen_w[touched])
            factors[touched] -= rate / 4 * gf / np.sqrt(seen_f[touched])
            seen_b += error.sum() ** 2
            bias -= rate * error.sum() / np.sqrt(seen_b)
    return Model(float(bias), weights, factors)


def _recorded(size_col: str | None) -> Column:
    """The length that came with a document, -1 where there is none."""
    return F.coalesce(F.col(size_col).cast("long"), F.lit(-1)) if size_col else F.lit(-1).cast("long")


def _vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes = batch.column(1).to_numpy()
        for row, end, buffer, offsets in text_slices(batch.column(0)):
            docs, ids, values = features(buffer, offsets, sizes[row:end])
            ends = np.searchsorted(docs, np.arange(end - row + 1)).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [batch.column(2)[row:end], pa.ListArray.from_arrays(ends, pa.array(ids, pa.int32())), pa.ListArray.from_arrays(ends, pa.array(values))],
                names=["label", "features", "values"],
            )


def train_quality_model(
    docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality",
    size_col: str | None = "n_chars", sample_rows: int = 6000,
) -> Model:
    """Fit the classifier on at most ``sample_rows`` labelled documents.

    The sample holds the labelled ids with the smallest hashes, so it does not
    depend on row order. Only its feature vectors reach the driver, never
    texts. Labels other than 0 and 1 are left out.
    """
    chosen = (
        labels.filter(F.col(label_col).isin(0, 1))
        .select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("label"))
        .orderBy(F.xxhash64("id"), "id", "label")
        .limit(sample_rows)
    )
    # At most sample_rows rows of two numbers, so broadcasting them is safe.
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), _recorded(size_col).alias("recorded"))
    sample = texts.join(F.broadcast(chosen), "id").select("text", "recorded", "label")
    found = sample.mapInArrow(_vectors, "label int, features array<int>, values array<double>").toArrow()
    rows = [(np.asarray(f.values), np.asarray(v.values), y.as_py()) for y, f, v in zip(*(c.combine_chunks() for c in found.columns))]
    # Rows arrive in any order; the fit must not depend on it.
    rows.sort(key=lambda r: (r[2], len(r[0]), r[0].tobytes(), r[1].tobytes()))
    return fit(rows)


def quality_score(docs: DataFrame, model: Model, text_col: str = "text", size_col: str | None = "n_chars") -> Column:
    """Probability that a text of ``docs`` is good, as a column between 0 and 1.

    Whole texts are scored; null and empty ones from their structure alone.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(texts: pa.Array, recorded: pa.Array) -> pa.Array:
        sizes = recorded.to_numpy()
        parts = [predict(shared.value, *features(data, offsets, sizes[row:end])) for row, end, data, offsets in text_slices(texts)]
        return pa.array(np.concatenate(parts) if parts else np.zeros(0))

    return F.arrow_udf(score, "double")(F.col(text_col).cast("string"), _recorded(size_col))
