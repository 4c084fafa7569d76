"""Delete blocks of lines that a document shares with an earlier one.

Hashes of short runs of lines, each just long enough to be evidence of copying,
tell which documents overlap. Each later document is aligned with the earliest
holders of its shared runs by patience diff, and the common blocks are deleted
from the later document. Patience diff finds the blocks that kept their order;
those that moved or repeat are looked up in a suffix automaton, an addition to
that method, as is taking frequent runs for evidence like rare ones. A document
meets the first holder of a run, never every holder, so a line that a third of
the corpus repeats gives one pair per document.
"""

from __future__ import annotations

from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plancast.llm.spread import join_values
from plancast.llm.text_arrays import SpanHasher

# Blocks with fewer characters are no evidence of copying.
MIN_CHARS = 40
# Lines of later documents that meet the lines of an earlier one at once, and those documents.
PART_LINES = 20_000
PART_DOCS = 64


def _longest_rising(pairs: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The longest run of pairs, ordered by their first value, whose second value rises."""
    tops: list[int] = []
    at: list[int] = []
    back: list[int] = []
    for k, (_, b) in enumerate(pairs):
        pile = bisect_left(tops, b)
        back.append(at[pile - 1] if pile else -1)
        tops[pile : pile + 1], at[pile : pile + 1] = [b], [k]
    out, k = [], at[-1] if at else -1
    while k >= 0:
        out.append(pairs[k])
        k = back[k]
    return out[::-1]


def patience_align(a: list[int], b: list[int]) -> list[tuple[int, int]]:
    """Matching places of two line sequences, rising in both.

    Equal beginnings and ends match first; between them, lines that stand once
    in each sequence are the fixed points, and the gaps are aligned alike.
    """
    out, todo = [], [(0, len(a), 0, len(b))]
    while todo:
        a0, a1, b0, b1 = todo.pop()
        while a0 < a1 and b0 < b1 and a[a0] == b[b0]:
            out.append((a0, b0))
            a0, b0 = a0 + 1, b0 + 1
        while a0 < a1 and b0 < b1 and a[a1 - 1] == b[b1 - 1]:
            a1, b1 = a1 - 1, b1 - 1
            out.append((a1, b1))
        if a0 == a1 or b0 == b1:
            continue
        in_a, in_b = Counter(a[a0:a1]), Counter(b[b0:b1])
        where = {b[j]: j for j in range(b0, b1) if in_b[b[j]] == 1}
        fixed = _longest_rising([(i, where[a[i]]) for i in range(a0, a1) if in_a[a[i]] == 1 and a[i] in where])
        if fixed:
            edges = [(a0 - 1, b0 - 1), *fixed, (a1, b1)]
            out += fixed
            todo += [(i + 1, k, j + 1, l) for (i, j), (k, l) in zip(edges, edges[1:])]
    return sorted(out)


def shared_runs(earlier: list[int], later: list[int], sizes: list[int]) -> list[int]:
    """Places in ``later`` inside any run of lines that ``earlier`` holds too, of at least ``MIN_CHARS`` characters.

    A suffix automaton of ``earlier`` gives the longest such run up to each
    place, in linear time however often lines repeat on either side.
    """
    held = set(later)
    # One foreign line is enough to keep two stretches of shared lines apart.
    earlier = [code for k, code in enumerate(earlier) if code in held or (k and earlier[k - 1] in held)]
    steps: list[dict[int, int]] = [{}]
    links, lengths, last = [-1], [0], 0
    for code in earlier:
        new, state = len(steps), last
        steps.append({})
        links.append(0)
        lengths.append(lengths[last] + 1)
        while state >= 0 and code not in steps[state]:
            steps[state][code] = new
            state = links[state]
        if state >= 0:
            target = steps[state][code]
            if lengths[target] > lengths[state] + 1:
                copy = len(steps)
                steps.append(dict(steps[target]))
                links.append(links[target])
                lengths.append(lengths[state] + 1)
                links[target] = copy
                while state >= 0 and steps[state].get(code) == target:
                    steps[state][code] = copy
                    state = links[state]
                target = copy
            links[new] = target
        last = new

    total = [0, *accumulate(sizes)]
    out: list[int] = []
    state = run = done = 0
    for j, code in enumerate(later):
        while state and code not in steps[state]:
            state = links[state]
            run = lengths[state]
        if code in steps[state]:
            state, run = steps[state][code], run + 1
        if total[j + 1] - total[j + 1 - run] >= MIN_CHARS:
            out += range(max(done, j + 1 - run), j + 1)
            done = j + 1
    return out


def common_blocks(earlier: list[int], later: list[int], sizes: list[int]) -> list[int]:
    """Places in ``later`` of common blocks of at least ``MIN_CHARS`` characters.

    Alignment finds the blocks that kept their order. If it leaves lines that
    ``earlier`` has too, they are looked up in all of it, so blocks that moved
    or that repeat in either document are found as well. What is left is
    compared again until no such block remains.
    """
    out: list[int] = []
    rest, known = list(range(len(later))), set(earlier)
    while True:
        codes = [later[j] for j in rest]
        blocks: list[list[int]] = []
        last = (-2, -2)
        for i, j in patience_align(earlier, codes):
            if (i - 1, j - 1) != last:
                blocks.append([])
            blocks[-1].append(j)
            last = (i, j)
        found = {j for block in blocks if sum(sizes[rest[j]] for j in block) >= MIN_CHARS for j in block}
        if any(code in known and j not in found for j, code in enumerate(codes)):
            found.update(shared_runs(earlier, codes, [sizes[j] for j in rest]))
        if not found:
            return sorted(out)
        out += [rest[j] for j in found]
        rest = [place for j, place in enumerate(rest) if j not in found]


def evidence_runs(sizes: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the shortest runs of at least ``MIN_CHARS`` characters from and up to each line.

    ``offsets`` are the first lines of the documents; no run crosses them. Any
    block of that size is covered by such runs inside it, but for blank lines,
    so two documents with a common block have all of its runs in common.
    """
    total = np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])
    lines = np.flatnonzero(sizes)
    doc = np.searchsorted(offsets, lines, side="right") - 1
    ends = np.searchsorted(total, total[lines] + MIN_CHARS)
    starts = np.searchsorted(total, total[lines + 1] - MIN_CHARS, side="right") - 1
    on, back = ends <= offsets[doc + 1], starts >= offsets[doc]
    runs = np.concatenate([lines[on] * len(total) + ends[on], starts[back] * len(total) + lines[back] + 1])
    return np.divmod(np.unique(runs), len(total))


def _evidence(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows (id, codes, sizes) -> (id, code, lines of the document) for each run of lines that is evidence."""
    for batch in batches:
        for at in range(0, batch.num_rows, 1024):
            part = batch.slice(at, 1024)
            codes, sizes = part.column(1).flatten().to_numpy(), part.column(2).flatten().to_numpy()
            offsets = part.column(1).offsets.to_numpy().astype(np.int64)
            offsets -= offsets[0]
            starts, ends = evidence_runs(sizes, offsets)
            hashes = SpanHasher(codes.view(np.uint8))(8 * starts, 8 * ends).view(np.int64)
            doc = np.searchsorted(offsets, starts, side="right") - 1
            yield pa.RecordBatch.from_arrays(
                [part.column(0).take(pa.array(doc)), pa.array(hashes), pa.array(np.diff(offsets)[doc])], names=["id", "code", "n_lines"]
            )


def _align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows (earlier lines, later documents) -> (id, cut) for each later document with common blocks."""
    for batch in batches:
        for row in range(batch.num_rows):
            earlier, later = batch.column(0)[row].as_py(), batch.column(1)[row].values
            ids, cuts = [], []
            for k in range(len(later)):
                if found := common_blocks(earlier, later.field("codes")[k].as_py(), later.field("sizes")[k].as_py()):
                    ids.append(later.field("id")[k])
                    cuts.append(found)
            yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(cuts, pa.list_(pa.int32()))], names=["id", "cut"])


def shared_blocks(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Line numbers (from 0) to delete from each later document: rows (id, cut).

    Of several rows with one id, one is compared with the other documents.
    """
    lines = F.split(F.coalesce(F.col(text_col).cast("string"), F.lit("")), "\n", -1)
    hashed = docs.select(F.col(id_col).cast("long").alias("id"), lines.alias("lines")).select(
        "id", F.transform("lines", lambda x: F.xxhash64(x)).alias("codes"), F.transform("lines", lambda x: F.length(F.trim(x))).alias("sizes")
    ).checkpoint()
    evidence = hashed.mapInArrow(_evidence, "id long, code long, n_lines long")
    # Counts and minima combine before the shuffle, so no run is a hot key here.
    holders = evidence.groupBy("code").agg(F.min("id").alias("first"), F.max("id").alias("last"), F.count("*").alias("n")).filter("first < last")
    # Frequent runs count like rare ones: each adds at most one pair per document.
    pairs = join_values(evidence, holders.select("code", "first", "n").checkpoint(), "code").filter("id > first").select("id", "n_lines", "first").distinct().checkpoint()

    # Documents that share a first holder meet it together, in parts of bounded size, so its lines travel once for each part.
    meetings = pairs.groupBy("first").agg(F.count("*").alias("n"), F.ceil(F.greatest(F.sum("n_lines") / PART_LINES, F.count("*") / PART_DOCS)).alias("parts")).checkpoint()
    placed = join_values(pairs, meetings, "first").select("id", "first", F.pmod(F.xxhash64("id"), F.col("parts")).alias("part"))
    distinct = hashed.dropDuplicates(["id"])
    later = placed.join(distinct, "id").groupBy("first", "part").agg(F.collect_list(F.struct("id", "codes", "sizes")).alias("later"))
    earlier = (
        distinct.select(F.col("id").alias("first"), F.col("codes").alias("earlier"))
        .join(meetings, "first")
        .select("first", "earlier", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)).alias("part"))
    )
    aligned = earlier.join(later, ["first", "part"]).select("earlier", "later").mapInArrow(_align, "id long, cut array<int>")
    return aligned.groupBy("id").agg(F.array_sort(F.array_distinct(F.flatten(F.collect_list("cut")))).alias("cut"))


def dedup_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with common blocks deleted from later documents, plus ``n_lines`` and ``n_cut``.

    Later means a larger id. The columns of ``docs`` keep their names and
    order; a text without a deleted line is unchanged, null included. A text
    whose lines are all deleted becomes empty. Blocks under 40 characters stay.
    Every deleted line still stands in the earliest document that has it.
    Rows of one id should be copies of each other: what is found in one of
    them is cut from all.
    ``n_lines`` and ``n_cut`` replace columns of those names.
    """
    others = [c for c in docs.columns if c not in (text_col, "n_lines", "n_cut")]
    # Other columns travel in a struct, so no name of theirs can clash.
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"), F.struct(*others).alias("rest"))
    lines = F.split("text", "\n", -1)
    left = F.array_join(F.filter(lines, lambda x, i: ~F.array_contains("cut", i)), "\n")
    text = F.when(F.col("cut").isNull(), F.col("text")).otherwise(left)
    return rows.join(shared_blocks(docs, id_col, text_col), "id", "left").select(
        *[(text if c == text_col else F.col("rest")[c]).alias(c) for c in docs.columns if c == text_col or c in others],
        F.when(F.col("text").isNull(), 0).otherwise(F.size(lines)).cast("long").alias("n_lines"),
        F.when(F.col("cut").isNull(), 0).otherwise(F.size("cut")).cast("long").alias("n_cut"),
    )
