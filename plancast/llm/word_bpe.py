"""Byte-pair encoding and decoding with a vocabulary whose words end in a suffix.

A task collects the distinct words of its texts and encodes them together. An
index maps every mergeable pair of symbols to all places where it stands. The
active pair of lowest rank is taken from a heap and merged at all its places
at once; the new neighbours enter the index under their own ranks.
"""

from __future__ import annotations

import hashlib
import heapq
import json
import unicodedata
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plancast.llm.text_arrays import row_slices

# Distinct words a task remembers before it starts over; one slice of texts may add to them.
REMEMBERED_WORDS = 200_000
# Token ids decoded at once.
SLICE_IDS = 1 << 18


def byte_symbols() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    plain = [*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)]
    spare = iter(range(256, 512))
    return [chr(b) if b in plain else chr(next(spare)) for b in range(256)]


class _Codes(dict):
    """Numbers words in the order in which they are first looked up."""

    def __missing__(self, word: str) -> int:
        self[word] = code = len(self)
        return code


class WordBpe:
    """Encoder and decoder for the contents of a ``tokenizers`` JSON file of this kind."""

    def __init__(self, content: str):
        spec = json.loads(content)
        model, suffix = spec["model"], spec["model"]["end_of_word_suffix"]
        vocab = model["vocab"]
        self.specials = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.split_specials = regex.compile("(" + "|".join(map(regex.escape, self.specials)) + ")") if self.specials else None
        self.pattern = regex.compile(spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"])
        names = {**{i: t for t, i in vocab.items()}, **{i: t for t, i in self.specials.items()}}
        self.tokens = [names.get(i, "").encode() for i in range(max(names) + 1)]
        symbols = byte_symbols()
        self.inner = np.array([vocab[s] for s in symbols], dtype=np.int64)
        self.last = np.array([vocab[s + suffix] for s in symbols], dtype=np.int64)
        merges = [m if isinstance(m, list) else m.split(" ") for m in model["merges"]]
        self.left = np.array([vocab[a] for a, _ in merges], dtype=np.int64)
        self.right = np.array([vocab[b] for _, b in merges], dtype=np.int64)
        self.merged = np.array([vocab[a + b] for a, b in merges], dtype=np.int64)
        keys = self.left << 32 | self.right
        self._order = np.argsort(keys, kind="stable")
        self._keys = keys[self._order]
        self.forget()

    def forget(self) -> None:
        self.codes = _Codes()
        self.ids, self.ends = np.zeros(0, np.uint32), np.zeros(1, np.int64)

    def words(self, text: str) -> list[str]:
        """Split a text into the words that are encoded on their own."""
        if self.split_specials and any(s in text for s in self.specials):
            return [w for part in self.split_specials.split(text) for w in ([part] if part in self.specials else self._plain(part))]
        return self._plain(text)

    def _plain(self, text: str) -> list[str]:
        # Each character is lowered on its own, so a capital sigma never becomes a final one.
        return self.pattern.findall(unicodedata.normalize("NFC", text).replace("Σ", "σ").lower())

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Merge rank of each pair of symbols, -1 where it never merges."""
        keys = left << 32 | right
        at = np.minimum(np.searchsorted(self._keys, keys), len(self._keys) - 1)
        return np.where(self._keys[at] == keys, self._order[at], -1)

    def merge(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all words in a row, and where each word's ids end."""
        data = np.frombuffer(b"".join(words), dtype=np.uint8)
        ends = np.cumsum([len(w) for w in words], dtype=np.int64)
        size = len(data)
        symbol = np.append(self.inner[data], -1)
        symbol[ends - 1] = self.last[data[ends - 1]]
        # Links between the living symbols of a word; the spare last place stands for "none".
        after, before = np.arange(1, size + 2), np.arange(-1, size)
        after[ends - 1] = size
        before[np.concatenate([[0], ends[:-1]])] = size
        alive = np.ones(size + 1, dtype=bool)
        alive[size] = False
        places: dict[int, list[np.ndarray]] = {}
        active: list[int] = []

        def index(at: np.ndarray) -> None:
            rank = self._ranks(symbol[at], symbol[after[at]])
            at, rank = at[rank >= 0], rank[rank >= 0]
            if not len(at):
                return
            order = np.argsort(rank, kind="stable")
            at, rank = at[order], rank[order]
            cuts = np.flatnonzero(np.diff(rank)) + 1
            for r, part in zip(rank[np.concatenate([[0], cuts])].tolist(), np.split(at, cuts)):
                if r in places:
                    places[r].append(part)
                else:
                    places[r] = [part]
                    heapq.heappush(active, r)

        index(np.flatnonzero(after[:size] < size))
        while active:
            rank = heapq.heappop(active)
            found = places.pop(rank)
            at = np.unique(np.concatenate(found)) if len(found) > 1 else found[0]
            next_ = after[at]
            at = at[alive[at] & (symbol[at] == self.left[rank]) & (symbol[next_] == self.right[rank])]
            if self.left[rank] == self.right[rank] and len(at) > 1:
                # In a run such as "aaa" only every other place merges, from the left.
                at = np.sort(at)
                joined = np.concatenate([[False], after[at[:-1]] == at[1:]])
                run_start = np.maximum.accumulate(np.where(joined, 0, np.arange(len(at))))
                at = at[(np.arange(len(at)) - run_start) % 2 == 0]
            if not len(at):
                continue
            gone = after[at]
            symbol[at], symbol[gone], alive[gone] = self.merged[rank], -1, False
            after[at] = after[gone]
            before[after[at]] = at
            near = np.concatenate([before[at], at])
            near = near[near < size]
            near = near[after[near] < size]
            index(np.unique(near) if len(near) > 1 else near)
        kept = np.flatnonzero(alive)
        return symbol[kept].astype(np.uint32), np.searchsorted(kept, ends)

    def encode(self, texts: list[str | None]) -> Iterator[np.ndarray]:
        """Token ids of each text; a null text has none."""
        if len(self.codes) > REMEMBERED_WORDS:
            self.forget()
        known = len(self.codes)
        coded = [np.fromiter(map(self.codes.__getitem__, self.words(t)), np.int32) if t else np.zeros(0, np.int32) for t in texts]
        if len(self.codes) > known:
            new = list(self.codes)[known:]
            plain = [w.encode("utf-8") for w in new if w not in self.specials]
            ids, ends = self.merge(plain) if plain else (np.zeros(0, np.uint32), np.zeros(0, np.int64))
            counts = np.diff(ends, prepend=0)
            for k, word in enumerate(new):
                if word in self.specials:
                    at = int(counts[:k].sum())
                    ids, counts = np.insert(ids, at, self.specials[word]), np.insert(counts, k, 1)
            self.ids = np.concatenate([self.ids, ids])
            self.ends = np.concatenate([self.ends, self.ends[-1] + np.cumsum(counts)])
        for codes in coded:
            first, count = self.ends[codes], self.ends[codes + 1] - self.ends[codes]
            stops = np.cumsum(count)
            yield self.ids[np.arange(stops[-1] if len(stops) else 0) + np.repeat(first - stops + count, count)]

    def decode(self, ids: np.ndarray) -> bytes:
        """The tokens of ``ids`` as UTF-8, parted by spaces, since the file names no decoder."""
        return b" ".join(map(self.tokens.__getitem__, ids.tolist()))


def _slices(column: pa.Array) -> Iterator[tuple[int, int]]:
    if pa.types.is_list(column.type):
        return row_slices(pc.fill_null(pc.list_value_length(column), 0).to_numpy(), SLICE_IDS)
    return row_slices(pc.fill_null(pc.binary_length(column), 0).to_numpy())


def _run(docs: DataFrame, tokenizer_json: str, id_col: str, column: str, schema: str, output) -> DataFrame:
    """One pass of ``output(tokenizer, texts or id lists)`` -> list of Arrow columns over a table.

    Rows are handed over in slices of about a megabyte, so memory depends on
    the longest text and not on the rows of a batch.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer_json)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = None
        for batch in batches:
            tokenizer = tokenizer or WordBpe(shared.value)
            for row, end in _slices(batch.column(1)):
                columns = output(tokenizer, batch.column(1)[row:end])
                yield pa.RecordBatch.from_arrays([batch.column(0)[row:end], *columns], names=["id", *map(str, range(len(columns)))])

    return docs.select(F.col(id_col).alias("id"), F.col(column).alias("value")).mapInArrow(
        run, f"id {docs.schema[id_col].dataType.simpleString()}, {schema}"
    )


def encode_texts(docs: DataFrame, tokenizer_json: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Token ids of every whole text: rows (id, ids); null and empty texts get an empty list."""
    output = lambda t, column: [pa.array(list(t.encode(column.to_pylist())), pa.list_(pa.int32()))]
    return _run(docs, tokenizer_json, id_col, text_col, "ids array<int>", output)


def decode_ids(encoded: DataFrame, tokenizer_json: str, id_col: str = "id", ids_col: str = "ids") -> DataFrame:
    """The decoded text of every list of token ids: rows (id, text); a null list decodes to an empty text."""
    output = lambda t, column: [pa.array([t.decode(np.array(ids or [], np.int64)).decode() for ids in column.to_pylist()], pa.string())]
    return _run(encoded, tokenizer_json, id_col, ids_col, "text string", output)


def _digests(tokenizer: WordBpe, column: pa.Array) -> list[pa.Array]:
    counts, encoded, decoded = [], [], []
    for ids in tokenizer.encode(column.to_pylist()):
        counts.append(len(ids))
        encoded.append(hashlib.sha256(ids.astype("<u4").tobytes()).hexdigest())
        decoded.append(hashlib.sha256(tokenizer.decode(ids)).hexdigest())
    return [pa.array(counts, pa.int64()), pa.array(encoded, pa.string()), pa.array(decoded, pa.string())]


def token_digests(docs: DataFrame, tokenizer_json: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encode and decode every whole text in one pass and keep only sizes and checksums.

    Returns (id, n_tokens, ids_sha256, decoded_sha256): ids as little-endian
    unsigned 32-bit integers, the decoded text as UTF-8. Comparing them tells
    whether two runs, or two tokenizers, agree without storing the tokens.
    """
    return _run(docs, tokenizer_json, id_col, text_col, "n_tokens long, ids_sha256 string, decoded_sha256 string", _digests)
