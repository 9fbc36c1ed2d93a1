"""Document quality by weak supervision.

Several simple rules each vote good or bad on a document, or abstain where
their measure is not telling.  Expectation-maximisation over all documents
estimates how far each rule can be trusted for good and for bad documents, and
a document is kept when its posterior probability of being good is high enough.

The votes are counted per vote pattern first.  With R rules there are at most
``3 ** R`` patterns, so each round of the estimation is one small aggregation,
whatever the number of documents.
"""

from __future__ import annotations

from dataclasses import dataclass
from math import log

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geopulse.llm.tables import words_of
from geopulse.session import stored

SYMBOLS = r"[#*$%&|<>]"
#: Start values: few rules speak against a good document, and each kind of flaw shows in one or two rules only.
START_PRIOR, START_ON_GOOD, START_ON_BAD = 0.8, 0.995, 0.7
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50


@dataclass(frozen=True)
class Rule:
    """Votes bad where ``bad`` holds, else good where ``good`` holds, else abstains."""

    name: str
    bad: str
    good: str


#: Measures are ratios to the words, letters or lines of the text, so text length does not decide.
RULES = (
    Rule("symbols", "n_symbols > 0.1 * n_words", "n_symbols <= 0.02 * n_words"),
    Rule("repeats", "n_repeat_words > 0.3 * n_words", "n_repeat_words <= 0.15 * n_words"),
    Rule("lines", "n_dup_lines > 0.3 * n_lines", "n_dup_lines <= 0.1 * n_lines"),
    Rule("word_length", "word_chars < 2.5 * n_words OR word_chars > 12 * n_words",
         "word_chars BETWEEN 3 * n_words AND 10 * n_words"),
    Rule("capitals", "n_capitals > 0.4 * word_chars", "n_capitals <= 0.15 * word_chars"),
    Rule("letters", "n_letters < 0.9 * word_chars", "n_letters >= 0.9 * word_chars"),
    Rule("sentences", "n_stops = 0 OR n_stops > 0.5 * n_words", "n_stops BETWEEN 0.01 * n_words AND 0.3 * n_words"),
)


def _positions_in_repeats(windows: Column) -> Column:
    """Sorted start positions of the windows whose hash occurs more than once."""
    twins = F.filter(
        F.sequence(F.lit(2), F.size(windows)),
        lambda i: F.element_at(windows, i)["h"] == F.element_at(windows, i - 1)["h"],
    )
    both = F.flatten(
        F.transform(twins, lambda i: F.array(F.element_at(windows, i - 1)["p"], F.element_at(windows, i)["p"]))
    )
    return F.when(F.size(windows) > 1, F.sort_array(F.array_distinct(both))).otherwise(F.array().cast("array<int>"))


def text_measures(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document with the counts that the rules look at.

    ``n_repeat_words`` counts the words that lie in a three-word window found
    at least twice in the text, its first occurrence included.  Windows are
    told apart by a 64-bit hash.  A null text has no words and no lines.
    """
    base = docs.select(F.col(key).alias("doc_id"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    split = base.select(
        "doc_id",
        "text",
        words_of(F.col("text")).alias("words"),
        F.filter(F.split("text", "\n"), lambda x: F.length(F.btrim(x, F.lit(" \t\n\x0b\x0c\r"))) > 0).alias("lines"),
    )
    counted = split.select(
        "doc_id",
        F.size("words").cast("long").alias("n_words"),
        F.aggregate("words", F.lit(0).cast("long"), lambda a, w: a + F.length(w)).alias("word_chars"),
        F.regexp_count("text", F.lit(SYMBOLS)).cast("long").alias("n_symbols"),
        F.length(F.regexp_replace("text", r"\P{L}+", "")).cast("long").alias("n_letters"),
        F.regexp_count("text", F.lit(r"\p{Lu}")).cast("long").alias("n_capitals"),
        F.regexp_count("text", F.lit(r"[.!?。！？]+")).cast("long").alias("n_stops"),
        F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.when(
            F.size("words") > 3,
            F.sort_array(
                F.transform(
                    F.sequence(F.lit(1), F.size("words") - 2),
                    lambda i: F.struct(
                        F.xxhash64(
                            F.element_at("words", i), F.element_at("words", i + 1), F.element_at("words", i + 2)
                        ).alias("h"),
                        i.alias("p"),
                    ),
                )
            ),
        ).alias("windows"),
    )
    repeats = counted.withColumn("starts", _positions_in_repeats(F.col("windows"))).drop("windows")
    covered = F.when(
        F.size("starts") > 0,
        F.aggregate(
            F.sequence(F.lit(1), F.size("starts")),
            F.lit(0),
            lambda a, i: a
            + F.when(i == F.size("starts"), 3).otherwise(
                F.least(F.lit(3), F.element_at("starts", F.least(i + 1, F.size("starts"))) - F.element_at("starts", i))
            ),
        ),
    ).otherwise(0)
    return repeats.withColumn("n_repeat_words", covered.cast("long")).drop("starts")


def with_votes(measures: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Add one column ``vote_<rule>`` each: 1 good, -1 bad, 0 abstains (also for texts without words)."""
    return measures.withColumns(
        {
            f"vote_{r.name}": F.expr(
                f"CASE WHEN n_words = 0 THEN 0 WHEN {r.bad} THEN -1 WHEN {r.good} THEN 1 ELSE 0 END"
            )
            for r in rules
        }
    )


@dataclass(frozen=True)
class Trust:
    """The share of good documents, and per rule its chance of a good vote on good and on bad ones."""

    prior: float
    on_good: dict[str, float]
    on_bad: dict[str, float]


def posterior(trust: Trust) -> Column:
    """The probability that a document is good, given its votes."""
    score = F.lit(log(trust.prior / (1 - trust.prior)))
    for name, good in trust.on_good.items():
        bad = trust.on_bad[name]
        score = score + F.when(F.col(f"vote_{name}") == 1, log(good / bad)).when(
            F.col(f"vote_{name}") == -1, log((1 - good) / (1 - bad))
        ).otherwise(0.0)
    return 1 / (1 + F.exp(-score))


def estimate_trust(
    voted: DataFrame, rules: tuple[Rule, ...] = RULES, rounds: int = 30, tolerance: float = 1e-3
) -> Trust:
    """Expectation-maximisation of the rules' accuracies over all documents.

    Stops when no estimate moves by more than ``tolerance``.  Counts are smoothed by one
    document, so no estimate is ever 0 or 1, and an empty table gives the start values.
    """
    names = [r.name for r in rules]
    patterns = stored(
        voted.groupBy(*[f"vote_{n}" for n in names]).agg(F.count(F.lit(1)).alias("n")).coalesce(1), "vote-patterns"
    )
    trust = Trust(START_PRIOR, dict.fromkeys(names, START_ON_GOOD), dict.fromkeys(names, START_ON_BAD))
    for _ in range(rounds):
        good = F.col("n") * F.col("p")
        bad = F.col("n") * (1 - F.col("p"))
        sums = {"all": F.sum("n"), "good": F.sum(good)}
        for n in names:
            yes, told = F.col(f"vote_{n}") == 1, F.col(f"vote_{n}") != 0
            sums |= {
                f"gy_{n}": F.sum(F.when(yes, good)), f"g_{n}": F.sum(F.when(told, good)),
                f"by_{n}": F.sum(F.when(yes, bad)), f"b_{n}": F.sum(F.when(told, bad)),
            }
        row = patterns.withColumn("p", posterior(trust)).agg(*[c.alias(k) for k, c in sums.items()]).first()
        got = {k: v or 0.0 for k, v in row.asDict().items()}
        new = Trust(
            (got["good"] + START_PRIOR) / (got["all"] + 1),
            {n: (got[f"gy_{n}"] + START_ON_GOOD) / (got[f"g_{n}"] + 1) for n in names},
            {n: (got[f"by_{n}"] + START_ON_BAD) / (got[f"b_{n}"] + 1) for n in names},
        )
        moved = max(
            abs(new.prior - trust.prior),
            *(abs(new.on_good[n] - trust.on_good[n]) for n in names),
            *(abs(new.on_bad[n] - trust.on_bad[n]) for n in names),
        )
        trust = new
        if moved < tolerance:
            break
    if sum(trust.on_good.values()) < sum(trust.on_bad.values()):  # the good group is the one with more good votes
        trust = Trust(1 - trust.prior, trust.on_bad, trust.on_good)
    return trust


def quality_verdicts(
    docs: DataFrame, key: str = "doc_id", text: str = "text", rules: tuple[Rule, ...] = RULES, min_quality: float = 0.5
) -> DataFrame:
    """Measures, votes, posterior quality and verdict of every document.

    ``base_failed`` marks texts under ``MIN_WORDS`` words or with over half of
    their words in repeated windows; they are never kept.  Other texts are kept
    from a posterior ``quality`` of ``min_quality`` on.  Null and empty texts
    fail the base check.  Repeated rows each get their own row.  Only ``key``
    and ``text`` are read, so other columns cannot clash.
    """
    voted = stored(with_votes(text_measures(docs, key, text), rules), "quality-votes")
    failed = (F.col("n_words") < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words")
    )
    return (
        voted.withColumn("quality", posterior(estimate_trust(voted, rules)))
        .withColumn("base_failed", failed)
        .withColumn("kept", ~failed & (F.col("quality") >= min_quality))
    )
