"""Byte-level BPE encoding and decoding with a file of token ranks.

A text is first split by a pattern, and the bytes of each match are merged on
their own.  The pattern's engine keeps a stack that grows with the text, so long
texts are cut before it sees them.  No match runs from a character into
white space after it, so each such place is a safe border: the parts have the
tokens of the whole.  A very long run of white space has no such border inside.
The pattern takes such a run as one match, less its last character where a word
follows, so it is merged as one piece without the pattern.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: How the vocabulary splits text before it merges bytes.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
#: What the split pattern takes for white space.
SPACES = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
SAFE_BORDER = re.compile(f"(?<=[^{SPACES}])(?=[{SPACES}])")
LONG_RUN = re.compile(f"[{SPACES}]{{5000,}}")
#: Characters after which a text is cut at the next safe border, and characters that are encoded before they are sent on.
PART_CHARS = 100_000
BATCH_CHARS = 4_000_000


def load_encoding(vocabulary: bytes, pattern: str = SPLIT_PATTERN):
    """An encoding, and the length in bytes of each of its tokens, from the text of a rank file."""
    import tiktoken

    ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, vocabulary.splitlines())}
    lengths = np.zeros(max(ranks.values()) + 1, np.int64)
    for token, rank in ranks.items():
        lengths[rank] = len(token)
    return tiktoken.Encoding("ranks", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}), lengths


def safe_parts(text: str, size: int = PART_CHARS) -> Iterator[tuple[bool, str]]:
    """The text in parts that can be encoded apart; each with whether it is one long run of white space."""
    at = 0
    for run in LONG_RUN.finditer(text):
        yield from ((False, part) for part in _cut(text, at, run.start(), size))
        at = run.end() if run.end() == len(text) else run.end() - 1
        yield True, text[run.start() : at]
    yield from ((False, part) for part in _cut(text, at, len(text), size))


def _cut(text: str, start: int, end: int, size: int) -> Iterator[str]:
    while start < end:
        border = SAFE_BORDER.search(text, start + size, end) if end - start > size else None
        stop = border.start() if border else end
        yield text[start:stop]
        start = stop


class ByteEncoder:
    """Encodes texts with the ranks of a vocabulary; texts that look like special tokens are ordinary text."""

    def __init__(self, vocabulary: bytes):
        self.by_pattern, self.lengths = load_encoding(vocabulary)
        self.vocabulary, self.in_one = vocabulary, None

    def encode(self, text: str, size: int = PART_CHARS) -> list[int]:
        if len(text) <= size and not LONG_RUN.search(text):
            return self.by_pattern.encode_ordinary(text)
        ids: list[int] = []
        for is_run, part in safe_parts(text, size):
            ids += self._whole().encode_ordinary(part) if is_run else self.by_pattern.encode_ordinary(part)
        return ids

    def _whole(self):
        """An encoding that takes its whole text for one match."""
        if self.in_one is None:
            self.in_one = load_encoding(self.vocabulary, r"[\s\S]+")[0]
        return self.in_one


def read_ranks(path: str) -> bytes:
    """The content of a rank file, which the driver reads and sends to the tasks."""
    with open(path, "rb") as f:
        return f.read()


def encode_bytes(docs: DataFrame, ranks: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The token ids of every document: (key, ids).

    ``ranks`` is the path of a rank file.  Null and empty texts have no ids.
    Rows that repeat a document or lack a key are each encoded, and
    only ``key`` and ``text`` are read.  Bytes that aren't valid UTF-8 count as the replacement character.
    """
    vocabulary = docs.sparkSession.sparkContext.broadcast(read_ranks(ranks))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = ByteEncoder(vocabulary.value)
        for batch in batches:
            start, ids, held = 0, [], 0
            for at, value in enumerate(batch.column("data")):
                read = (value.as_py() or b"").decode("utf-8", "replace")
                ids.append(encoder.encode(read))
                held += len(read)
                if held >= BATCH_CHARS or at + 1 == batch.num_rows:
                    keys = batch.column("key").slice(start, len(ids))
                    yield pa.RecordBatch.from_arrays([keys, pa.array(ids, pa.list_(pa.int32()))], ["key", "ids"])
                    start, ids, held = at + 1, [], 0

    kind = docs.schema[key].dataType.simpleString()
    rows = docs.select(F.col(key).alias("key"), F.col(text).cast("binary").alias("data"))
    return rows.mapInArrow(encode, f"key {kind}, ids array<int>").withColumnRenamed("key", key)


def decode_bytes(encoded: DataFrame, ranks: str, key: str = "doc_id", ids: str = "ids") -> DataFrame:
    """The bytes of encoded documents: (key, ids, data); null and empty ids give no bytes.

    A token may end inside a character, so the tokens' bytes are joined before anyone reads them as text.
    """
    vocabulary = encoded.sparkSession.sparkContext.broadcast(read_ranks(ranks))

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = load_encoding(vocabulary.value)[0]
        for batch in batches:
            data = [encoding.decode_bytes(x.as_py() or []) for x in batch.column("ids")]
            columns = [batch.column("key"), batch.column("ids"), pa.array(data, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, ["key", "ids", "data"])

    kind = encoded.schema[key].dataType.simpleString()
    rows = encoded.select(F.col(key).alias("key"), F.col(ids).alias("ids"))
    return rows.mapInArrow(decode, f"key {kind}, ids array<int>, data binary").withColumnRenamed("key", key).withColumnRenamed(
        "ids", ids
    )
