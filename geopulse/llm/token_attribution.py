"""Token counts by section of a document.

Counting the tokens of each section apart gives sums that differ from the
document's own count, since tokens cross section borders.  Here each document is
encoded once and whole.  The spans of its tokens are then joined with the spans
of its sections, and a token that crosses a border goes to one section by an
explicit rule, so the sections' counts add up to the document's.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geopulse.llm.byte_pairs import ByteEncoder

RULES = ("start", "most")
VOCABULARY = "byte_bpe_50k.tiktoken"


def section_starts(data: bytes) -> np.ndarray:
    """Byte offsets at which the sections of a text start; a section is a line with its line end."""
    ends = np.flatnonzero(np.frombuffer(data, np.uint8) == 10) + 1
    return np.concatenate([[0], ends[ends < len(data)]])


def tokens_by_section(ends: np.ndarray, starts: np.ndarray, rule: str) -> np.ndarray:
    """How many tokens fall to each section; token k spans from ``ends[k - 1]`` to ``ends[k]``.

    ``start``: a token belongs to the section of its first byte.  ``most``: to
    the section that holds most of its bytes, the earliest of equals.
    """
    begins = np.concatenate([[0], ends])[:-1].astype(np.int64)
    first = np.searchsorted(starts, begins, "right") - 1
    if rule == "most":
        borders = np.append(starts, ends[-1] if len(ends) else 0)
        last = np.searchsorted(starts, ends - 1, "right") - 1
        for k in np.flatnonzero(last > first):
            edges = np.clip(borders[first[k] : last[k] + 2], begins[k], ends[k])
            first[k] += int(np.argmax(np.diff(edges)))
    return np.bincount(first, minlength=len(starts))


def count_tokens(
    docs: DataFrame, folder: str | None = None, key: str = "doc_id", text: str = "text", rule: str = "start"
) -> DataFrame:
    """Tokens of each section of every document: (key, section, start_byte, end_byte, tokens, document_tokens).

    Sections are lines, numbered from 0; each line end belongs to the line
    that it closes.  ``folder`` holds the vocabulary (``TOKENIZER_DIR`` if not
    given).  A null or empty text has one section without tokens.  Rows that
    repeat a document are each counted.  Only ``key`` and ``text`` are read.
    """
    if rule not in RULES:
        raise ValueError(f"rule must be one of {RULES}")
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY), "rb") as f:
        vocabulary = docs.sparkSession.sparkContext.broadcast(f.read())

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = ByteEncoder(vocabulary.value)
        for batch in batches:
            for a in range(0, len(batch), 1000):
                part, rows = batch.iloc[a : a + 1000], []
                for value in part["text"]:
                    # Lone surrogates cannot be encoded; they count as the replacement character.
                    data = (value or "").encode("utf-8", "replace")
                    ends = np.cumsum(encoder.lengths[encoder.encode(data.decode())]) if data else np.zeros(0, np.int64)
                    starts = section_starts(data)
                    rows.append((starts, np.append(starts[1:], len(data)), tokens_by_section(ends, starts, rule), len(ends)))
                sections = np.array([len(r[0]) for r in rows])
                yield pd.DataFrame(
                    {
                        "key": np.repeat(part["key"].to_numpy(), sections),
                        "section": np.concatenate([np.arange(n) for n in sections]),
                        "start_byte": np.concatenate([r[0] for r in rows]),
                        "end_byte": np.concatenate([r[1] for r in rows]),
                        "tokens": np.concatenate([r[2] for r in rows]),
                        "document_tokens": np.repeat([r[3] for r in rows], sections),
                    }
                )

    kind = docs.schema[key].dataType.simpleString()
    schema = "key string, section int, start_byte long, end_byte long, tokens long, document_tokens long"
    rows = docs.select(F.col(key).cast("string").alias("key"), F.col(text).alias("text"))  # text keeps long ids exact
    return rows.mapInPandas(count, schema).withColumn("key", F.col("key").cast(kind)).withColumnRenamed("key", key)
