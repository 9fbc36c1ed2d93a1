"""SentencePiece encoding and decoding by a suffix array over each batch of text.

Pieces never cross from a word into the spaces after it, so a text falls into
units: the spaces before a word, and the word.  The distinct units of a batch
are laid end to end and indexed by a suffix array.  A binary search for each
piece of the vocabulary gives the range of all its occurrences.  A table puts
them in order of position and length: they are the edges of a graph over each unit.

Relaxing the graph joins neighbouring pieces where an edge spans both, best
score first and leftmost among equals, until no edge is left to take.  That is the
segmentation that the model defines.  All units of a batch relax side by side.
"""

from __future__ import annotations

import heapq
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SPACE = "▁"  # stands for a space in pieces
UNIT = re.compile(" *[^ ]+| +")
#: Longer units relax one at a time with a queue, since each may take as many rounds as it has characters.
LONG_UNIT = 48
BATCH_CHARS = 400_000
#: Units that a task remembers between batches; beyond that, it keeps those of the last batch.
REMEMBERED = 100_000
NONE = np.iinfo(np.int32).max


@dataclass(frozen=True)
class Pieces:
    """A vocabulary: text, score and id of each normal piece, and the ids of the byte pieces."""

    texts: list[str]
    ids: np.ndarray
    ranks: np.ndarray  # 0 for the best score
    bytes_: np.ndarray

    @property
    def longest(self) -> int:
        return max(map(len, self.texts), default=1)


def load_pieces(path: str) -> Pieces:
    """Read a SentencePiece model of merged pairs with byte fallback, without normalisation."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=path)
    size = model.get_piece_size()
    bytes_ = np.array([model.piece_to_id(f"<0x{b:02X}>") for b in range(256)], np.int32)
    plain = [
        i for i in range(size)
        if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))
    ]
    scores = np.array([model.get_score(i) for i in plain])
    ranks = np.unique(-scores, return_inverse=True)[1].astype(np.int32)
    return Pieces([model.id_to_piece(i).replace(SPACE, " ") for i in plain], np.array(plain, np.int32), ranks, bytes_)


class PieceIndex:
    """Finds all occurrences of all pieces in a text; made once for a vocabulary."""

    def __init__(self, pieces: Pieces):
        self.pieces, self.width = pieces, pieces.longest
        letters = sorted({c for t in pieces.texts for c in t})
        # Two bytes for each character, neither of them 0 or 255, so that padding sorts first or last.
        self.codes = np.full(0x110000, 0x0101, np.uint16)
        for i, c in enumerate(letters):
            self.codes[ord(c)] = ((i + 1) // 250 + 1) << 8 | ((i + 1) % 250 + 1)
        self.lengths = np.array([len(t) for t in pieces.texts])
        keys = [self._key(t) for t in pieces.texts]
        full = 2 * self.width
        self.low = np.array([k.ljust(full, b"\0") for k in keys], f"S{full}")
        self.high = np.array([k.ljust(full, b"\xff") for k in keys], f"S{full}")

    def _key(self, text: str) -> bytes:
        return self.codes[[ord(c) for c in text]].astype(">u2").tobytes()

    def occurrences(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(position, piece) of every occurrence in a text of code points."""
        codes = np.concatenate([self.codes[points], np.zeros(self.width, np.uint16)]).astype(">u2")
        windows = np.lib.stride_tricks.sliding_window_view(codes, self.width)[: len(points)]
        suffixes = np.ascontiguousarray(windows).view(f"S{2 * self.width}").ravel()
        array = np.argsort(suffixes)
        ordered = suffixes[array]
        first = np.searchsorted(ordered, self.low, "left")
        count = np.searchsorted(ordered, self.high, "right") - first
        piece = np.repeat(np.arange(len(count)), count)
        offset = np.arange(len(piece)) - np.repeat(np.cumsum(count) - count, count)
        return array[first[piece] + offset], piece


class Encoder:
    """Encodes and decodes texts with one vocabulary."""

    def __init__(self, pieces: Pieces):
        self.pieces, self.index = pieces, PieceIndex(pieces)
        self.known: dict[str, bytes] = {}  # the ids of each unit, 4 bytes each
        by_text = sorted(zip(pieces.texts, pieces.ids.tolist(), strict=True), key=lambda x: x[1])
        self.surface = {i: t.encode("utf-8") for t, i in by_text} | {int(i): bytes([b]) for b, i in enumerate(pieces.bytes_)}

    def _learn(self, units: list[str]) -> None:
        """Segment new units and remember their tokens."""
        lengths = np.array([len(u) for u in units])
        starts = np.cumsum(lengths + 1) - lengths - 1
        points = np.frombuffer("\0".join(units).encode("utf-32-le", "surrogatepass"), np.uint32)
        place, piece = self.index.occurrences(points)
        long = self.index.lengths[piece]
        # best[p, n]: the edge over the n characters from p on.
        best = np.full((len(points) + 1, self.index.width + 1), -1, np.int32)
        best[place, long] = piece
        after = np.arange(1, len(points) + 1)  # end of the piece that starts here
        heads = np.ones(len(points), bool)
        heads[starts[1:] - 1] = False
        short = lengths <= LONG_UNIT
        self._relax(best, after, heads, starts[short], lengths[short])
        for s, n in zip(starts[~short].tolist(), lengths[~short].tolist(), strict=True):
            self._relax_long(best, after, heads, s, s + n)
        at = np.flatnonzero(heads)
        edge = best[at, after[at] - at]
        ids = np.where(edge >= 0, self.pieces.ids[edge], -1).astype(np.int32)
        bounds = np.searchsorted(at, np.append(starts, len(points) + 1))
        lacking = np.add.reduceat(ids < 0, bounds[:-1]) > 0
        data, cuts = ids.tobytes(), (4 * bounds).tolist()
        self.known.update((u, data[a:b]) for u, a, b in zip(units, cuts, cuts[1:]))
        for i in np.flatnonzero(lacking).tolist():  # characters that the vocabulary lacks are written byte by byte
            own = [
                x for p in range(bounds[i], bounds[i + 1])
                for x in ([ids[p]] if ids[p] >= 0 else self.pieces.bytes_[list(chr(points[at[p]]).encode("utf-8", "replace"))])
            ]
            self.known[units[i]] = np.array(own, np.int32).tobytes()

    def _rank(self, best: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        size = end - start
        edge = np.where(size <= self.index.width, best[start, np.minimum(size, self.index.width)], -1)
        return np.where(edge >= 0, self.pieces.ranks[edge], NONE)

    def _relax(self, best, after, heads, starts, lengths) -> None:
        """One join in every unit at a time, until no unit has an edge left to take."""
        while len(starts):
            owner = np.repeat(np.arange(len(starts)), lengths)
            at = np.arange(len(owner)) - np.repeat(np.cumsum(lengths) - lengths, lengths) + starts[owner]
            keep = heads[at]
            at, owner = at[keep], owner[keep]
            middle = after[at]
            inner = middle < (starts + lengths)[owner]
            end = after[np.where(inner, middle, at)]
            rank = np.where(inner, self._rank(best, at, end), NONE)
            first = np.searchsorted(owner, np.arange(len(starts)))
            lowest = np.minimum.reduceat(rank, first)
            hit = np.flatnonzero((rank == lowest[owner]) & (rank < NONE))
            hit = hit[np.unique(owner[hit], return_index=True)[1]]
            heads[middle[hit]] = False
            after[at[hit]] = end[hit]
            live = owner[hit]
            starts, lengths = starts[live], lengths[live]

    def _relax_long(self, best, after, heads, start: int, end: int) -> None:
        """The same for one unit, with the joins that are open in a queue."""
        before = np.arange(start - 1, end)  # start of the piece that ends before start + i
        queue: list[tuple[int, int, int]] = []

        def offer(a: int) -> None:
            m = int(after[a])
            if m < end:
                b = int(after[m])
                if b - a <= self.index.width and (e := best[a, b - a]) >= 0:
                    heapq.heappush(queue, (int(self.pieces.ranks[e]), a, b))

        for a in range(start, end - 1):
            offer(a)
        while queue:
            _, a, b = heapq.heappop(queue)
            m = int(after[a])
            if not heads[a] or m >= b or int(after[m]) != b:
                continue
            heads[m], after[a] = False, b
            if b < end:
                before[b - start] = a
                offer(a)
            if a > start:
                offer(int(before[a - start]))

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """The ids of each text.  A space is put before a text that isn't empty, as the model does."""
        # A character that looks like the mark for a space is no space; it is written byte by byte.
        units = [UNIT.findall(" " + t) if t else [] for t in texts]
        new = list(set().union(*units) - self.known.keys())
        if new:
            self._learn(new)
        ids = [np.frombuffer(b"".join(map(self.known.__getitem__, own)), np.int32) for own in units]
        if len(self.known) > REMEMBERED:
            self.known = {u: self.known[u] for u in set().union(*units)}
        return ids

    def decode(self, ids: np.ndarray) -> str:
        """The text of a list of ids; ``decode(encode(text))`` is ``text``."""
        data = b"".join(map(self.surface.__getitem__, ids.tolist()))
        return data[1:].decode("utf-8", "replace")


def _over_batches(batches: Iterator[pd.DataFrame], sizes) -> Iterator[pd.DataFrame]:
    """Cut batches so that each holds about ``BATCH_CHARS`` characters at most."""
    for batch in batches:
        part = np.cumsum(sizes(batch)) // BATCH_CHARS if len(batch) else np.zeros(0)
        cuts = [0, *(np.flatnonzero(np.diff(part)) + 1), len(batch)]
        for a, b in zip(cuts, cuts[1:]):
            if b > a:
                yield batch.iloc[a:b]


def encode_pieces(docs: DataFrame, model: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The piece ids of every document: (key, ids, n_pieces, exact).

    ``model`` is the path of a SentencePiece file that the driver can read.
    ``exact`` tells whether the ids decode to the very text; it is false only for
    texts that aren't valid Unicode.  Null and empty texts have no pieces.  Rows that repeat a document are each
    encoded, and only ``key`` and ``text`` are read.
    """
    shared = docs.sparkSession.sparkContext.broadcast(load_pieces(model))

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = Encoder(shared.value)  # freed with its memory when the task ends
        for part in _over_batches(batches, lambda b: b["text"].str.len().fillna(0)):
            texts = [t or "" for t in part["text"]]
            ids = encoder.encode(texts)
            exact = [encoder.decode(x) == t for x, t in zip(ids, texts, strict=True)]
            yield pd.DataFrame({"key": part["key"].to_numpy(), "ids": ids, "n_pieces": [len(x) for x in ids], "exact": exact})

    kind = docs.schema[key].dataType.simpleString()
    rows = docs.select(F.col(key).cast("string").alias("key"), F.col(text).alias("text"))  # text keeps long ids exact
    encoded = rows.mapInPandas(encode, "key string, ids array<int>, n_pieces long, exact boolean")
    return encoded.select(F.col("key").cast(kind).alias(key), "ids", "n_pieces", "exact")


def decode_pieces(encoded: DataFrame, model: str, key: str = "doc_id", ids: str = "ids") -> DataFrame:
    """The texts of encoded documents: (key, text).

    Null and empty ids give an empty text, since null texts have no pieces either.
    """
    shared = encoded.sparkSession.sparkContext.broadcast(load_pieces(model))

    def decode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        encoder = Encoder(shared.value)  # freed with its memory when the task ends
        for batch in batches:
            yield pd.Series([encoder.decode(x) if x is not None and len(x) else "" for x in batch])

    return encoded.select(key, F.pandas_udf(decode, "string")(F.col(ids)).alias("text"))
