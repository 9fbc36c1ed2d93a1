"""Language identification by cross-parsing.

A suffix automaton of a language's sample text knows every string that occurs
in the sample.  A document is read against it by longest matches: it follows
the automaton as far as it goes, ends a phrase there, and starts the next.  Text
of the sample's language falls into few long phrases, other text into many short
ones.  With n letters, c phrases and a sample of N characters,
``c * log2(N) / n`` estimates the cross-entropy in bits a letter, and the
language with the lowest figure wins.

Documents are read whole.  They are cut into blocks that advance side by side
through the automata of all languages, one character at a step, so that the work
is a few array operations for thousands of blocks.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Codes: 0 for all characters that are no letters, 16 digits, and one for each of the commonest letters.
#: Other letters are written as the five hexadecimal digits of their code point, so that none look alike.
GAP, FIRST_DIGIT, DIGITS, ALPHABET = 0, 1, 5, 64
FIRST_LETTER = FIRST_DIGIT + 16
RARE = 255
#: No letter has a code point from here on.
POINTS = 0x40000
BLOCK = 2048
#: Characters that are read side by side; bounds the memory of a task.
BATCH_CHARS = 4_000_000
UNKNOWN = "und"


@dataclass(frozen=True)
class Automata:
    """The suffix automata of all languages in one table.

    ``steps[state + code]`` is the next state, 0 where none is.  States are
    multiples of ``ALPHABET``; ``roots`` has one for each language.
    """

    languages: list[str]
    roots: np.ndarray
    steps: np.ndarray
    bits: np.ndarray  # of a phrase: log2 of the sample's length
    codes: np.ndarray  # by code point; ``RARE`` for letters that take digits


def suffix_automaton(codes: list[int]) -> list[dict[int, int]]:
    """Transitions of the smallest automaton that accepts every substring of ``codes``; state 0 is its root."""
    steps, link, length = [{}], [-1], [0]
    last = 0
    for c in codes:
        new = len(steps)
        steps.append({})
        length.append(length[last] + 1)
        link.append(0)
        p = last
        while p >= 0 and c not in steps[p]:
            steps[p][c] = new
            p = link[p]
        if p >= 0:
            q = steps[p][c]
            if length[q] == length[p] + 1:
                link[new] = q
            else:
                copy = len(steps)
                steps.append(dict(steps[q]))
                length.append(length[p] + 1)
                link.append(link[q])
                while p >= 0 and steps[p].get(c) == q:
                    steps[p][c] = copy
                    p = link[p]
                link[q] = link[new] = copy
        last = new
    return steps


def _code_points(text: str) -> np.ndarray:
    points = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
    return np.minimum(points, POINTS - 1)


def _code_table(samples: dict[str, str]) -> np.ndarray:
    """Codes for the commonest letters of the samples; equal counts go by code point."""
    letters = np.array([chr(i).isalpha() for i in range(POINTS)])
    codes = np.where(letters, RARE, GAP).astype(np.uint8)
    counts: Counter = Counter()
    for text in samples.values():
        counts.update(c for c in text if c.isalpha())
    common = sorted(counts, key=lambda c: (-counts[c], c))[: ALPHABET - FIRST_LETTER]
    for i, c in enumerate(common):
        codes[ord(c)] = i + FIRST_LETTER
    return codes


def _spelled(table: np.ndarray, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The codes of a text, and where those of each character start."""
    codes = table[points]
    rare = codes == RARE
    if not rare.any():
        return codes, np.arange(len(codes) + 1)
    ends = np.concatenate([[0], np.cumsum(np.where(rare, DIGITS, 1))])
    spelled = np.repeat(codes, np.diff(ends))
    for i in range(DIGITS):
        spelled[ends[:-1][rare] + i] = FIRST_DIGIT + (points[rare] >> 4 * (DIGITS - 1 - i) & 15)
    return spelled, ends


def build_automata(samples: dict[str, str]) -> Automata:
    """One automaton for each language's sample text."""
    samples = {k: v.lower() for k, v in sorted(samples.items()) if v}
    codes = _code_table(samples)
    tables, roots, used = [np.zeros((1, ALPHABET), np.int32)], [], 1
    for text in samples.values():
        steps = suffix_automaton(_spelled(codes, _code_points(text))[0].tolist())
        table = np.zeros((len(steps), ALPHABET), np.int32)
        for state, row in enumerate(steps):
            for c, to in row.items():
                table[state, c] = (to + used) * ALPHABET
        roots.append(used * ALPHABET)
        used += len(steps)
        tables.append(table)
    bits = np.log2([max(2, len(t)) for t in samples.values()]) if samples else np.zeros(0)
    return Automata(list(samples), np.array(roots, np.int32), np.concatenate(tables).ravel(), bits, codes)


def phrase_counts(automata: Automata, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Phrases of each text (rows) in each language (columns), and the letters of each text.

    A phrase also ends at the end of a block of ``BLOCK`` codes.
    """
    n, kinds = len(texts), len(automata.languages)
    text = [t.lower() for t in texts]
    sizes = np.array([len(t) for t in text], np.int64)
    points = _code_points("".join(text))
    borders = np.concatenate([[0], np.cumsum(sizes)])
    letters = np.add.reduceat(np.append(automata.codes[points] != GAP, False), borders[:-1]) * (sizes > 0) if n else sizes
    codes, at = _spelled(automata.codes, points)
    starts, sizes = at[borders[:-1]], np.diff(at[borders])
    blocks = -(-sizes // BLOCK)
    owner = np.repeat(np.arange(n), blocks)
    place = np.arange(len(owner)) - np.repeat(np.cumsum(blocks) - blocks, blocks)
    begin = starts[owner] + place * BLOCK
    long = np.minimum(BLOCK, sizes[owner] - place * BLOCK)
    order = np.argsort(-long, kind="stable")
    owner, begin, long = owner[order], begin[order], long[order]
    found = np.zeros((n, kinds), np.int64)
    if not len(owner):
        return found, letters
    active = len(long) - np.searchsorted(long[::-1], np.arange(long[0]), side="right")
    first = automata.steps[automata.roots[:, None] + np.arange(ALPHABET)]
    # A letter that the sample lacks opens a phrase, and the match after it belongs to it.
    first = np.where(first == 0, automata.roots[:, None], first)
    state = np.repeat(automata.roots[:, None], len(owner), 1)
    count = np.ones((kinds, len(owner)), np.int32)
    for step, live in enumerate(active):
        code = codes[begin[:live] + step]
        now = automata.steps[state[:, :live] + code]
        ended = now == 0
        if step:  # the first phrase is counted already
            count[:, :live] += ended
        state[:, :live] = np.where(ended, first[:, code], now)
    for k in range(kinds):
        found[:, k] = np.bincount(owner, count[k], n)
    return found, letters


def classify(automata: Automata, texts: list[str]) -> tuple[list[str], np.ndarray]:
    """The language of each text and a score from 0 to 1: how far it leads the second-best."""
    found, letters = phrase_counts(automata, texts)
    if not automata.languages:
        return [UNKNOWN] * len(texts), np.zeros(len(texts))
    bits = found * automata.bits / np.maximum(letters, 1)[:, None]
    best = np.argmin(bits, 1)
    rest = np.sort(bits, 1)
    score = rest[:, 1] / (rest[:, 0] + rest[:, 1]) if bits.shape[1] > 1 else np.ones(len(texts))
    names = [automata.languages[b] if n else UNKNOWN for b, n in zip(best, letters, strict=True)]
    return names, np.where(letters > 0, score, 0.0)


def language_samples(
    docs: DataFrame, usable: Column, text: str = "text", lang: str = "lang", key: str = "doc_id",
    documents: int = 100, characters: int = 40_000,
) -> dict[str, str]:
    """A sample text for each language from up to ``documents`` labelled rows where ``usable`` holds.

    Rows are drawn by a hash of their key.  They share ``characters`` equally, and each gives a
    passage from a place that its key decides.  Both numbers bound
    what the driver collects and what the automata take.  Rows with one key count as one, and null keys are left out.
    """
    known = docs.where(usable & F.col(lang).isNotNull() & F.col(text).isNotNull() & F.col(key).isNotNull()).select(
        F.col(lang).alias("lang"), F.col(key).alias("key"), F.xxhash64(F.lit("language"), F.col(key)).alias("draw"),
        F.col(text).alias("text"),
    )
    place = F.row_number().over(Window.partitionBy("lang").orderBy("draw", "key"))
    drawn = known.select("lang", "key", "draw").distinct().withColumn("place", place).where(F.col("place") <= documents)
    drawn = drawn.withColumn("share", F.floor(characters / F.count("key").over(Window.partitionBy("lang"))).cast("int"))
    # At most ``documents`` keys for each language: few enough to be sent to every task.
    first = F.pmod("draw", F.greatest(F.length("text") - F.col("share") + 1, F.lit(1))).cast("int") + 1
    parts = (
        known.join(F.broadcast(drawn.drop("draw")), ["lang", "key"])
        .select("lang", "place", F.substring("text", first, F.col("share")).alias("part"))
        .groupBy("lang", "place").agg(F.min("part").alias("part"))
    )
    joined = F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("place", "part"))), lambda x: x["part"]), "\n")
    return {r["lang"]: r["sample"] for r in parts.groupBy("lang").agg(joined.alias("sample")).collect()}


def identify_languages(docs: DataFrame, samples: dict[str, str], key: str = "doc_id", text: str = "text") -> DataFrame:
    """The language of every document: (key, lang_pred, score).

    Texts that are null or have no letter get ``und`` and score 0, as all do if
    there are no samples.  Equal figures go to the language first in the alphabet.  Only
    ``key`` and ``text`` are read, and each row gets a row, repeated ones too.
    """
    automata = docs.sparkSession.sparkContext.broadcast(build_automata(samples))

    def label(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = [t or "" for t in batch["text"]]
            part = np.cumsum([len(t) for t in texts]) // BATCH_CHARS if texts else np.zeros(0)
            cuts = [0, *(np.flatnonzero(np.diff(part)) + 1), len(texts)]
            for a, b in zip(cuts, cuts[1:]):
                names, score = classify(automata.value, texts[a:b])
                yield pd.DataFrame({"key": batch["key"].iloc[a:b].to_numpy(), "lang_pred": names, "score": score})

    kind = docs.schema[key].dataType.simpleString()
    rows = docs.select(F.col(key).cast("string").alias("key"), F.col(text).alias("text"))  # text keeps long ids exact
    found = rows.mapInPandas(label, "key string, lang_pred string, score double")
    return found.select(F.col("key").cast(kind).alias(key), "lang_pred", "score")
