"""Toxic documents by a lexicon that also catches misspelled terms.

The lexicon comes from labelled rows: words, and beginnings of words, that toxic
documents use far more often than others.  Its words form a trie.  Levenshtein
automata, run over that trie, accept each word within one edit of a term
(two for long terms), whatever the edit is.

A hit counts as abuse or as quotation by its context: a window on both sides is
searched for quotation marks that enclose it.  How much each kind of hit counts
is learned from the same labelled rows.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD = re.compile(r"[^\W_]+")
OPENING, CLOSING = "\"“„«‘", "\"”“»’"
FEATURES = ["abuse", "abuse_misspelled", "quoted", "quoted_misspelled"]

#: Weights before any evidence; labelled rows move those of the kinds of hit that they show.
EXPECTED = [6.0, 6.0, 2.0, 2.0]


class FuzzyTrie:
    """A trie of terms that finds the words within a few edits of one.

    A search holds the set of (trie node, edits so far) that the letters read can
    have led to: the states of the terms' Levenshtein automata.  Each set is
    named once and its steps are kept, so most words are rejected after two or
    three lookups.
    """

    def __init__(self, terms: dict[str, int]):
        """``terms``: each term and the edits that it allows."""
        self.children: list[dict[str, int]] = [{}]
        self.allowed = [-1]  # edits allowed at the end of a term
        self.most = [0]  # edits that a term below a node allows
        for term, edits in sorted(terms.items()):
            node = 0
            self.most[0] = max(self.most[0], edits)
            for c in term:
                if c not in self.children[node]:
                    self.children[node][c] = len(self.children)
                    self.children.append({})
                    self.allowed.append(-1)
                    self.most.append(0)
                node = self.children[node][c]
                self.most[node] = max(self.most[node], edits)
            self.allowed[node] = max(self.allowed[node], edits)
        self.letters = {c for row in self.children for c in row}
        self.clear()

    def clear(self) -> None:
        self.names: dict[frozenset, int] = {frozenset(): 0}
        self.sets: list[frozenset] = [frozenset()]
        self.accepts = [False]
        self.steps: list[dict[str, int]] = [{}]
        self.start = self._name({0: 0})

    def _name(self, edits: dict[int, int]) -> int:
        """The state for the fewest edits by trie node, with the nodes that skipped letters lead to."""
        todo = list(edits)
        while todo:
            node = todo.pop()
            for child in self.children[node].values():
                e = edits[node] + 1
                if e <= self.most[child] and e < edits.get(child, 99):
                    edits[child] = e
                    todo.append(child)
        key = frozenset(edits.items())
        if key not in self.names:
            self.names[key] = len(self.sets)
            self.sets.append(key)
            self.accepts.append(any(e <= self.allowed[n] for n, e in key))
            self.steps.append({})
        return self.names[key]

    def _step(self, state: int, letter: str) -> int:
        after: dict[int, int] = {}

        def reach(node: int, e: int) -> None:
            if e <= self.most[node] and e < after.get(node, 99):
                after[node] = e

        for node, e in self.sets[state]:
            reach(node, e + 1)  # a letter too many
            for c, child in self.children[node].items():
                reach(child, e + (c != letter))
        return self._name(after)

    def matches(self, word: str) -> bool:
        """Whether ``word`` is within the allowed edits of a term."""
        state, steps = self.start, self.steps
        for c in word:
            if c not in self.letters:
                c = ""  # letters that no term has all lead the same way
            to = steps[state].get(c)
            if to is None:
                to = steps[state][c] = self._step(state, c)
            if not to:
                return False
            state = to
        return self.accepts[state]


@dataclass
class ToxicModel:
    """What was learned: whole terms, beginnings of terms, and the weight of each kind of hit."""

    terms: list[str]
    stems: list[str]
    common: list[str] = field(default_factory=list)  # the terms whose misspellings count too
    weights: list[float] = field(default_factory=lambda: list(EXPECTED))
    bias: float = -4.0
    window: int = 60


def allowed_edits(term: str) -> int:
    """Short words have too many neighbours for any edit."""
    return 0 if len(term) < 5 else 1 if len(term) < 9 else 2


class Scanner:
    """Counts the hits of each kind in texts; one for each task."""

    def __init__(self, model: ToxicModel):
        self.model = model
        self.exact = set(model.terms)
        self.stem = re.compile("|".join(map(re.escape, sorted(model.stems)))) if model.stems else None
        self.trie = FuzzyTrie({t: allowed_edits(t) for t in model.common})

    def kind(self, word: str) -> int:
        """0: no hit, 1: a term, 2: a misspelled term."""
        if word in self.exact or self.stem and self.stem.match(word):
            return 1
        return 2 if self.trie.matches(word) else 0

    def quoted(self, text: str, start: int, end: int) -> bool:
        """Whether quotation marks within the window enclose the hit, on its own line."""
        before = text[max(0, start - self.model.window) : start].rpartition("\n")[2]
        after = text[end : end + self.model.window].partition("\n")[0]
        marks = [c for c in before if c in OPENING + CLOSING]
        if not marks or marks[-1] not in OPENING or not any(c in CLOSING for c in after):
            return False
        return marks[-1] != '"' or before.count('"') % 2 == 1

    def features(self, texts: list[str]) -> np.ndarray:
        """Hits by kind of each text, in the order of ``FEATURES``."""
        lowered = [t.lower() for t in texts]
        words = [WORD.findall(t) for t in lowered]
        hits = {w: k for w in set().union(*words) if (k := self.kind(w))}
        if len(self.trie.sets) > 200_000:
            self.trie.clear()
        found = np.zeros((len(texts), len(FEATURES)))
        for i, own in enumerate(words):
            if hits.keys().isdisjoint(own):
                continue
            for m in WORD.finditer(lowered[i]):
                if kind := hits.get(m[0]):
                    found[i, kind - 1 + 2 * self.quoted(lowered[i], m.start(), m.end())] += 1
        return found

    def scores(self, texts: list[str]) -> np.ndarray:
        found = self.features(texts)
        return 1 / (1 + np.exp(-(np.log1p(found) @ np.array(self.model.weights) + self.model.bias)))


def _lexicon(sample: DataFrame, toxic: int, clean: int, min_odds: float, min_rows: int) -> ToxicModel:
    """Words and beginnings of words that mark toxic documents; ``sample`` has (text, toxic).

    Copies of a text count once: their words would all seem to mark its label.
    """
    words = F.array_distinct(F.regexp_extract_all(F.lower("text"), F.lit(r"([\p{L}\p{N}]+)"), F.lit(1)))
    by_word = (
        sample.dropDuplicates(["text", "toxic"]).select("toxic", F.explode(words).alias("word")).groupBy("word")
        .agg(F.sum("toxic").alias("bad"), F.sum(1 - F.col("toxic")).alias("good"))
    )
    sizes = F.filter(F.sequence(F.lit(5), F.lit(8)), lambda n: n < F.length("word"))
    parts = F.array_append(F.transform(sizes, lambda n: F.struct(F.substring("word", 1, n).alias("term"), F.lit(True).alias("stem"))),
                           F.struct(F.col("word").alias("term"), F.lit(False).alias("stem")))
    odds = F.col("bad") / toxic / ((F.col("good") + 1) / (clean + 1))  # absence from few clean rows proves little
    rows = (
        by_word.select("bad", "good", F.explode(parts).alias("p")).groupBy("p.term", "p.stem")
        .agg(F.sum("bad").alias("bad"), F.sum("good").alias("good"), F.count(F.lit(1)).alias("words"))
        .where((F.col("bad") >= min_rows) & (odds >= min_odds) & (~F.col("stem") | (F.col("words") > 1)))
        .collect()
    )
    stems = {r["term"] for r in rows if r["stem"]}
    shortest = sorted(s for s in stems if not any(s[:n] in stems for n in range(1, len(s))))
    words = {r["term"]: r["bad"] for r in rows if not r["stem"]}
    return ToxicModel(sorted(words), shortest, sorted(w for w, n in words.items() if n >= 4 * min_rows))


def _fit(found: np.ndarray, toxic: np.ndarray) -> tuple[list[float], float]:
    """Logistic regression by Newton's method, pulled to the expected weights; weights never fall below 0."""
    x = np.column_stack([np.log1p(found), np.ones(len(found))])
    prior, pull = np.array([*EXPECTED, 0.0]), np.diag([1.0] * found.shape[1] + [1e-6])
    w = np.array([*EXPECTED, -4.0])
    for _ in range(30):
        p = 1 / (1 + np.exp(-x @ w))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + pull, x.T @ (toxic - p) - pull @ (w - prior))
        w = w + np.clip(step, -2, 2)
        w[:-1] = np.maximum(w[:-1], 0)
        if np.abs(step).max() < 1e-6:
            break
    return w[:-1].tolist(), float(w[-1])


def learn_toxicity(
    docs: DataFrame, labels: DataFrame, usable: Column, key: str = "doc_id", text: str = "text", label: str = "toxic",
    rows: int = 20_000, min_odds: float = 30.0, min_share: float = 0.005,
) -> ToxicModel:
    """Learn lexicon and weights from up to ``rows`` labelled documents for which ``usable`` holds.

    ``usable`` is a condition on ``key``.  The rows are drawn by a hash of the
    key from all labelled ones; their keys are few enough to be sent to every
    task, so documents aren't shuffled.  A term is in at least ``min_share`` of the
    toxic rows, and ``min_odds`` times as common there as in others; all such terms count, and the drawn rows bound their number.
    Without toxic rows the model finds nothing.
    """
    drawn = (
        labels.where(usable & F.col(label).isNotNull()).select(F.col(key).alias("key"), F.col(label).cast("int").alias("toxic"))
        .orderBy(F.xxhash64(F.lit("toxicity"), "key"), "key").limit(rows)
    )
    picked = docs.sparkSession.createDataFrame(drawn.collect(), "key long, toxic int")
    sample = docs.select(F.col(key).alias("key"), F.coalesce(F.col(text), F.lit("")).alias("text")).join(F.broadcast(picked), "key")
    size = picked.agg(F.sum("toxic"), F.sum(1 - F.col("toxic"))).first()
    toxic, clean = size[0] or 0, size[1] or 0
    if not toxic:
        return ToxicModel([], [], bias=-9.0)
    model = _lexicon(sample, toxic, clean, min_odds, max(3, round(min_share * toxic)))
    found = _scan(sample.select("text", "toxic"), model, "toxic", "int").toPandas()
    model.weights, model.bias = _fit(found[FEATURES].to_numpy(), found["toxic"].to_numpy())
    return model


def _scan(rows: DataFrame, model: ToxicModel, key: str, kind: str) -> DataFrame:
    shared = rows.sparkSession.sparkContext.broadcast(model)

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        scanner = Scanner(shared.value)
        for batch in batches:
            for a in range(0, len(batch), 1000):
                part = batch.iloc[a : a + 1000]
                found = scanner.features([t or "" for t in part["text"]])
                score = 1 / (1 + np.exp(-(np.log1p(found) @ np.array(shared.value.weights) + shared.value.bias)))
                yield pd.DataFrame({key: part[key].to_numpy(), "score": score} | dict(zip(FEATURES, found.T, strict=True)))

    return rows.mapInPandas(scan, f"{key} {kind}, score double, " + ", ".join(f"{f} double" for f in FEATURES))


def score_toxicity(docs: DataFrame, model: ToxicModel, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The toxicity of every document: (key, score, and its number of hits of each kind).

    A null or empty text has no hits and gets the lowest score.  Every row has a
    row, repeated ones too, and other columns are not read.
    """
    rows = docs.select(F.col(key).cast("string").alias("key"), F.col(text).alias("text"))  # text keeps long ids exact
    kind = docs.schema[key].dataType.simpleString()
    return _scan(rows, model, "key", "string").select(F.col("key").cast(kind).alias(key), "score", *FEATURES)
