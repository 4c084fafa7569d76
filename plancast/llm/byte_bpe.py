"""Byte-level byte-pair encoding and decoding with a file of token ranks.

Merging pairs by rank has one result, and two facts find it without merging:
a sequence of tokens is that result exactly if each two neighbours would stay
apart on their own, and every beginning of a text has only one such sequence.
So the encoder takes the longest token at each place, falls back to shorter
ones where neighbours would not stay apart, and steps back at a dead end. No
place is reached twice, which makes the time linear in the length of a piece.

An Aho-Corasick automaton finds the longest tokens. It works on characters, so
each byte stands as the Latin-1 character of the same number.
"""

from __future__ import annotations

import hashlib
from array import array
from base64 import b64decode
from collections.abc import Callable, Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plancast.llm.text_arrays import row_slices

# How a text is cut into pieces that are encoded on their own: English endings, words, numbers, marks, space.
PIECES = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
# Letters and numbers that came after Unicode 16, by which the published encoders cut texts; to them these are marks.
LATER_LETTERS = (
    "0558 058B-058C 088F 0C5C 0CDC 208F 209D-209F A7CE-A7CF A7D2 A7D4 A7DD A7E2 A7F1 AB6C-AB6D 107BB-107BF 10940-10959 "
    "10EC5-10EC7 10ED9-10EEE 11B0A 11DB0-11DDB 11DE0-11DE9 11DF1 1246F 12475-1247F 12550-12686 16EA0-16EB8 16EBB-16ED3 "
    "16FF2-16FF6 187F8-187FF 18CD6-18CDA 18D09-18D20 18D80-18DF2 18E00-19191 191A0-191D2 1B123-1B128 1B168 1D6A6 "
    "1DF1F-1DF24 1DF2B-1DF81 1DF90-1DF96 1DFCD-1DFFF 1E6C0-1E6DE 1E6E0-1E6E2 1E6E4-1E6E5 1E6E7-1E6ED 1E6F0-1E6F4 "
    "1E6FE-1E6FF 2B73A-2B73F 2B81E 2CEA2-2CEAD 323B0-33479"
)
# Pieces and pairs of tokens a task remembers; longer pieces are rare and encoded each time.
REMEMBERED = 400_000
REMEMBERED_LENGTH = 64
# Token ids decoded at once.
SLICE_IDS = 1 << 18

# One range, which most texts never reach, is quicker to look for than all of them.
_LATE = regex.compile(f"[{chr(int(LATER_LETTERS[:4], 16))}-\U0010ffff]")
_LATER = regex.compile("[" + "".join("-".join(chr(int(c, 16)) for c in part.split("-")) for part in LATER_LETTERS.split()) + "]")


class ByteBpe:
    """Encoder and decoder for the contents of a ``.tiktoken`` rank file that holds all 256 bytes."""

    def __init__(self, content: str, pattern: str = PIECES):
        self.ranks = {b64decode(token): int(rank) for token, rank in map(str.split, content.splitlines()) if token}
        self.pattern = regex.compile(pattern)
        self.tokens = [b""] * (max(self.ranks.values()) + 1)
        for token, rank in self.ranks.items():
            self.tokens[rank] = token
        self.sizes = [len(token) for token in self.tokens]
        # When a token comes into being: single bytes are there from the start.
        self.born = [rank if len(token) > 1 else -1 for rank, token in enumerate(self.tokens)]
        self.halves: list[tuple[int, int] | None] = [None] * len(self.tokens)
        for token, rank in sorted(self.ranks.items(), key=lambda item: item[1]):
            self.halves[rank] = self._halves(token, rank)
        # Tokens that no merge gives are never found in a text.
        usable = {token: rank for token, rank in self.ranks.items() if len(token) == 1 or self.halves[rank]}
        self.automaton = ahocorasick.Automaton()
        self.shorter = [-1] * len(self.tokens)
        for token, rank in usable.items():
            self.automaton.add_word(token.decode("latin-1"), rank)
            self.shorter[rank] = next((usable[token[:cut]] for cut in range(len(token) - 1, 0, -1) if token[:cut] in usable), -1)
        self.automaton.make_automaton()
        self.apart = lru_cache(REMEMBERED)(self._stay_apart)
        self.remembered: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}

    def _halves(self, token: bytes, rank: int) -> tuple[int, int] | None:
        """The two tokens whose merge gives this one."""
        for cut in range(1, len(token)):
            left, right = self.ranks.get(token[:cut], rank), self.ranks.get(token[cut:], rank)
            merged = all(self.born[half] < 0 or self.halves[half] for half in (left, right))
            if max(left, right) < rank and merged and self._stay_apart(left, right, rank):
                return left, right
        return None

    def _stay_apart(self, left: int, right: int, limit: int = 1 << 62) -> bool:
        """Whether no merge of a rank below ``limit`` crosses the border of two neighbours.

        Goes back in time: the part at the border that was merged last is
        taken apart, and whatever stood at the border then must not have had a
        better merge across it. Of equal merges the one further left comes first.
        """
        tokens, born = self.tokens, self.born
        while True:
            if self.ranks.get(tokens[left] + tokens[right], limit) < limit:
                return False
            if born[left] > born[right]:
                limit, left = born[left], self.halves[left][1]
            elif born[right] >= 0:
                limit, right = born[right] + 1, self.halves[right][0]
            else:
                return True

    def encode_piece(self, piece: bytes) -> list[int]:
        """Token ids of one piece."""
        if piece in self.ranks:
            return [self.ranks[piece]]
        sizes, shorter, apart = self.sizes, self.shorter, self.apart
        longest = array("i", bytes(4 * len(piece)))
        # Matches come by rising end, so the longest from each place is the last one set.
        for end, token in self.automaton.iter(piece.decode("latin-1")):
            longest[end + 1 - sizes[token]] = token
        token = longest[0]
        out, at = [token], sizes[token]
        while at < len(piece):
            token = longest[at]
            while out and not apart(out[-1], token):
                # Without a shorter token from here, the one before was too long.
                while shorter[token] < 0:
                    token = out.pop()
                    at -= sizes[token]
                token = shorter[token]
            out.append(token)
            at += sizes[token]
        return out

    def pieces(self, text: str) -> list[str]:
        """Cut a text into the pieces that are encoded on their own."""
        if not _LATE.search(text) or not _LATER.search(text):
            return self.pattern.findall(text)
        return [text[m.start() : m.end()] for m in self.pattern.finditer(_LATER.sub("\N{REPLACEMENT CHARACTER}", text))]

    def _ids(self, piece: str) -> bytes:
        ids = self.older.get(piece) or array("I", self.encode_piece(piece.encode())).tobytes()
        if len(piece) <= REMEMBERED_LENGTH:
            if len(self.remembered) >= REMEMBERED // 2:
                # Pieces that are still in use come back from the older half.
                self.remembered, self.older = {}, self.remembered
            self.remembered[piece] = ids
        return ids

    def encode(self, text: str | None) -> np.ndarray:
        """Token ids of a whole text; a null text has none."""
        return np.frombuffer(b"".join([self.remembered.get(p) or self._ids(p) for p in self.pieces(text or "")]), np.uint32)

    def decode(self, ids: np.ndarray) -> bytes:
        """The bytes that token ids stand for."""
        return b"".join(map(self.tokens.__getitem__, ids.tolist()))


def _run(table: DataFrame, ranks: str, id_col: str, column: str, schema: str, output: Callable) -> DataFrame:
    """One pass over a table: ``output(encoder, values)`` gives Arrow columns for a slice of about a megabyte."""
    shared = table.sparkSession.sparkContext.broadcast(ranks)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = None
        for batch in batches:
            encoder = encoder or ByteBpe(shared.value)
            ids, values = batch.columns
            if pa.types.is_list(values.type):
                slices = row_slices(pc.fill_null(pc.list_value_length(values), 0).to_numpy(), SLICE_IDS)
            else:
                slices = row_slices(pc.fill_null(pc.binary_length(values), 0).to_numpy())
            for row, end in slices:
                columns = output(encoder, values[row:end])
                yield pa.RecordBatch.from_arrays([ids[row:end], *columns], names=["id", *map(str, range(len(columns)))])

    rows = table.select(F.col(id_col).alias("id"), F.col(column).alias("value"))
    return rows.mapInArrow(run, f"id {table.schema[id_col].dataType.simpleString()}, {schema}")


def encode_texts(docs: DataFrame, ranks: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Token ids of every whole text: rows (id, ids), one per row of ``docs``.

    ``ranks`` is the content of a rank file. Null and empty texts get an empty
    list. Strings of special tokens are ordinary text. Other columns are not
    read, so their names cannot clash.
    """
    output = lambda encoder, texts: [pa.array([encoder.encode(t).astype(np.int32) for t in texts.to_pylist()], pa.list_(pa.int32()))]
    return _run(docs, ranks, id_col, text_col, "ids array<int>", output)


def decode_ids(encoded: DataFrame, ranks: str, id_col: str = "id", ids_col: str = "ids") -> DataFrame:
    """The bytes of every list of token ids: rows (id, data); a null list has none.

    Any run of whole texts decodes to valid UTF-8; single tokens may be parts of characters.
    """
    output = lambda encoder, lists: [pa.array([encoder.decode(np.array(ids or [], np.int64)) for ids in lists.to_pylist()], pa.binary())]
    return _run(encoded, ranks, id_col, ids_col, "data binary", output)


def _digests(encoder: ByteBpe, texts: pa.Array) -> list[pa.Array]:
    counts, encoded, decoded = [], [], []
    for text in texts.to_pylist():
        ids = encoder.encode(text)
        counts.append(len(ids))
        encoded.append(hashlib.sha256(",".join(map(str, ids.tolist())).encode()).hexdigest())
        decoded.append(hashlib.sha256(encoder.decode(ids)).hexdigest())
    return [pa.array(counts, pa.int64()), pa.array(encoded, pa.string()), pa.array(decoded, pa.string())]


def token_digests(docs: DataFrame, ranks: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encode and decode every whole text in one pass and keep only sizes and checksums.

    Returns (id, n_tokens, ids_sha256, decoded_sha256): of the decimal ids
    joined by commas, and of the decoded bytes, which are those of the text.
    """
    return _run(docs, ranks, id_col, text_col, "n_tokens long, ids_sha256 string, decoded_sha256 string", _digests)
