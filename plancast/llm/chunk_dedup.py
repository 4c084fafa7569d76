"""Find passages that later documents repeat, by content-defined chunking.

A gear rolling hash runs over the bytes of every text, and a chunk ends where
the hash is the largest of any window of fixed width. Every window has a cut,
and cuts depend on nearby bytes only, so a passage is cut alike wherever it
stands, but for a bounded part at its ends, and an insertion moves no other cut.
Chunks are compared by digest; each digest belongs to the first document that
holds it, and runs of chunks that belong to others, or that the same text has at
an earlier place, are repeated passages.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from plancast.llm.spread import join_values
from plancast.llm.text_arrays import SpanHasher, text_slices

# Bytes the rolling hash covers, and places of which the largest hash is a cut (a power of two).
HASH_BYTES = 16
WINDOW = 64
_GEAR = np.random.default_rng(9).integers(0, 2**32, 256, dtype=np.uint32)


def _largest(values: np.ndarray, width: int) -> np.ndarray:
    """Maximum of the ``width`` values from each place on (a power of two); shorter at the end."""
    out, step = values.copy(), 1
    while step < width:
        out[:-step] = np.maximum(out[:-step], out[step:])
        step *= 2
    return out


def chunk_ends(buffer: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Ends of all chunks of a slice of texts, in order; the last chunk of a text ends with it."""
    ends = offsets[1:][np.diff(offsets) > 0]
    if len(buffer) < HASH_BYTES + WINDOW:
        return ends
    gear, step = _GEAR[buffer], 1
    while step < HASH_BYTES:
        gear[step:] = gear[step:] + (gear[:-step] << np.uint32(step))
        step *= 2
    # The low half tells where the largest hash stands; of equal ones the last counts.
    places = np.arange(len(gear))
    at = _largest(gear.astype(np.uint64) << np.uint64(32) | places.astype(np.uint64), WINDOW) & np.uint64(2**32 - 1)
    # Near the ends of a text a window or a hash would hold bytes of other texts.
    sizes = np.diff(offsets)
    inside = (places - np.repeat(offsets[:-1], sizes) >= HASH_BYTES - 1) & (np.repeat(offsets[1:], sizes) - places >= WINDOW)
    at = at[inside].astype(np.int64)
    at = at[np.diff(at, prepend=-1) > 0]
    # Runs of one character or of up to three in turn would be cut at every turn; they stay whole.
    tied = (np.diff(at) < 4) & (gear[at[1:]] == gear[at[:-1]])
    at = at[~(np.append(False, tied) & np.append(tied, False))[: len(at)]]
    return np.union1d(at + 1, ends)


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row, _, buffer, offsets in text_slices(batch.column(1)):
            ends = chunk_ends(buffer, offsets)
            starts = np.concatenate([[0], ends])[:-1].astype(np.int64)
            doc = np.searchsorted(offsets, starts, side="right") - 1
            # With bytes of both neighbours, no chunk is so short that it matches by chance.
            after = np.minimum(offsets[doc + 1] - ends, HASH_BYTES)
            codes = SpanHasher(buffer)(np.maximum(starts - HASH_BYTES, offsets[doc]), ends + after).view(np.int64)
            order = np.lexsort((codes, doc))
            again = np.zeros(len(codes), dtype=bool)
            again[order[1:]] = (np.diff(codes[order]) == 0) & (np.diff(doc[order]) == 0)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(row + doc)), pa.array((starts - offsets[doc]).astype(np.int32)), pa.array((ends - offsets[doc]).astype(np.int32)), pa.array(after.astype(np.int32)), pa.array(codes), pa.array(again)],
                names=["id", "start", "end", "after", "digest", "again"],
            )


def text_chunks(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Content-defined chunks of every whole text: rows (id, start, end, after, digest, again), in UTF-8 bytes.

    A digest also covers ``HASH_BYTES`` before its chunk and ``after`` bytes
    behind it: as many, or what is left of the text. ``again``
    tells that the same text has the digest at an earlier place.
    """
    return docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")).mapInArrow(
        _chunks, "id long, start int, end int, after int, digest long, again boolean"
    )


def repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_bytes: int = 160) -> DataFrame:
    """Passages that stand in a document of smaller id, or at an earlier place of the same document.

    Returns (id, start, end, sources): a span in UTF-8 bytes of the text and
    the first holders of its chunks. A span is made of whole chunks and the
    bytes around them, so up to 126 bytes of a repeated passage can lie outside,
    both ends together (more only if it begins or ends within a run of up to
    three characters in turn). Spans under ``min_bytes`` are not reported, which
    spares common phrases; passages of 286 bytes or more always reach the default.
    Null, empty and unique texts give no rows, and repeated rows of one id are
    one document. Digests have 64 bits; a chance match of one short chunk
    cannot make a span on its own.
    """
    chunks = text_chunks(docs, id_col, text_col)
    # Minima combine before the shuffle, so a chunk in a third of all documents is no hot key.
    owners = (
        chunks.groupBy("digest")
        .agg(F.min("id").alias("source"), F.max("id").alias("last"), F.max("again").alias("repeats"), F.count("*").alias("n"))
        .filter("source < last or repeats")
        .select("digest", "source", "n")
        .checkpoint()
    )
    repeated = join_values(chunks, owners, "digest").filter("id > source or again").dropDuplicates(["id", "end"])
    # Equal digests show that the bytes around the chunk are repeated too.
    repeated = repeated.select("id", "source", F.greatest(F.col("start") - HASH_BYTES, F.lit(0)).alias("start"), (F.col("end") + F.col("after")).alias("end"))
    by_doc = Window.partitionBy("id").orderBy("end", "start")
    opens = F.coalesce((F.lag("end").over(by_doc) < F.col("start")).cast("int"), F.lit(1))
    return (
        repeated.withColumn("opens", opens)
        .withColumn("run", F.sum("opens").over(by_doc))
        .groupBy("id", "run")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"), F.array_sort(F.collect_set("source")).alias("sources"))
        .filter(F.col("end") - F.col("start") >= min_bytes)
        .drop("run")
    )


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = []
        for text, spans in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist()):
            if spans:
                data, at, kept = text.encode(), 0, []
                for span in spans:
                    kept.append(data[at : span["start"]])
                    at = span["end"]
                # A cut can fall inside a character; its leftover bytes go too.
                text = b"".join([*kept, data[at:]]).decode("utf-8", "ignore")
            texts.append(text)
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(texts, pa.string())], names=["id", "text"])


def cut_passages(docs: DataFrame, passages: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Texts without the given passages: rows (id, text), one per row of ``docs``."""
    spans = passages.groupBy("id").agg(F.array_sort(F.collect_list(F.struct("start", "end"))).alias("spans"))
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")).join(spans, "id", "left")
    return rows.select("id", "text", "spans").mapInArrow(_cut, "id long, text string")
