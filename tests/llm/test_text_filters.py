"""Quality rules, boilerplate lines, toxicity and languages on small made-up documents."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from geopulse.llm.language_id import build_automata, classify, identify_languages, language_samples, phrase_counts
from geopulse.llm.line_frequency import drop_frequent_lines
from geopulse.llm.toxicity import FuzzyTrie, ToxicModel, learn_toxicity, score_toxicity
from geopulse.llm.weak_quality import START_ON_BAD, START_ON_GOOD, START_PRIOR, Rule, estimate_trust, posterior, quality_verdicts, text_measures

DOCS = "doc_id long, text string, source string, kept string"


def repeated_words(words: list[str]) -> int:
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    return len({i + j for i, w in enumerate(windows) if windows.count(w) > 1 for j in range(3)})


def test_measures_match_a_plain_count(spark):
    rnd = random.Random(3)
    texts = [None, "", " \n\t", "a", "a a a a", "x y z x y z", "a b\n\na b\n a b\n#c"]
    texts += [" ".join(rnd.choice("abc") for _ in range(rnd.randrange(1, 40))) for _ in range(40)]
    got = text_measures(spark.createDataFrame([(i, t, "s", "?") for i, t in enumerate(texts)], DOCS)).collect()
    for row in got:
        text = texts[row.doc_id] or ""
        words = text.split()
        lines = [x for x in text.split("\n") if x.split()]
        assert row.n_words == len(words)
        assert row.word_chars == sum(map(len, words))
        assert row.n_dup_lines == len(lines) - len(set(lines))
        assert row.n_repeat_words == repeated_words(words), text


def test_verdicts_keep_prose_and_reject_noise(spark):
    # Made-up prose, and made-up noise of symbols and capitals.
    rnd = random.Random(5)
    word = lambda: "".join(rnd.choice("aeinorst") for _ in range(rnd.randrange(3, 9)))
    prose = [" ".join(word() + "." * (i % 9 == 8) for i in range(120)) for _ in range(60)]
    noise = [" ".join(word().upper() + "$$%" for _ in range(120)) for _ in range(12)]
    docs = spark.createDataFrame([(i, t, "s", "?") for i, t in enumerate([*prose, *noise, None, "short"])], DOCS)
    kept = {r.doc_id for r in quality_verdicts(docs).where("kept").collect()}
    assert kept == set(range(60))


def test_verdicts_of_an_empty_table(spark):
    assert quality_verdicts(spark.createDataFrame([], DOCS)).count() == 0


def test_boilerplate_goes_by_share_of_the_site(spark):
    rows = [(i, f"menu\nbody {i}\n menu ", "big", "?") for i in range(10)]
    rows += [(10 + i, f"menu\nbody {i}", "other" if i else None, "?") for i in range(2)]
    rows += [(20, None, "big", "?"), (21, "menu", "big", "?"), (22, "", "big", "?")]
    got = drop_frequent_lines(spark.createDataFrame(rows, DOCS), max_ratio=0.5, counted="cut").collect()
    text = {r.doc_id: (r.text, r.cut) for r in got}
    assert text[3] == ("body 3", 2)
    assert text[10] == ("menu\nbody 0", 0) and text[11] == ("menu\nbody 1", 0)  # too few pages to tell
    assert text[20] == (None, 0) and text[21] == ("", 1) and text[22] == ("", 0)
    assert got[0].asDict().keys() == {"doc_id", "text", "source", "kept", "cut"}


def test_lines_and_passages_that_a_small_part_of_a_site_repeats_are_cut(spark):
    # Made-up pages: two sites of 400, and repeats on 20 and 3 pages of one, on 3 of each, and on 2 of each.
    passage = lambda name: " ".join(f"{name}{i}" for i in range(60))
    repeats = {"footer": {"a": 20}, passage("in"): {"a": 3}, passage("both"): {"a": 3, "b": 3}, passage("over"): {"a": 2, "b": 2}}
    rows = []
    for site in "a", "b":
        for i in range(400):
            lines = [line for line, pages in repeats.items() if i < pages.get(site, 0)]
            rows.append((len(rows), "\n".join([f"body {site} {i}", *lines]), site, "?"))
    got = drop_frequent_lines(spark.createDataFrame(rows, DOCS), counted="cut").collect()
    left = [line for r in got for line in r.text.split("\n")]
    assert {line: left.count(line) for line in repeats} == {
        "footer": 0, passage("in"): 0, passage("both"): 0, passage("over"): 4  # too few pages of either site
    }
    assert sum(r.cut for r in got) == 20 + 3 + 6 and sum(line.startswith("body") for line in left) == 800


def edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_automata_accept_exactly_the_words_within_their_edits():
    rnd = random.Random(1)
    word = lambda n: "".join(rnd.choice("abc") for _ in range(n))
    terms = {word(rnd.randrange(3, 8)): rnd.randrange(3) for _ in range(12)}
    trie = FuzzyTrie(terms)
    for _ in range(3000):
        w = word(rnd.randrange(1, 10))
        assert trie.matches(w) == any(edits(w, t) <= e for t, e in terms.items()), w


def test_toxicity_learns_terms_and_finds_misspelled_ones(spark):
    # "grumbolt" is a made-up insult.
    rnd = random.Random(2)
    plain = lambda: " ".join("".join(rnd.choice("aeinorst") for _ in range(6)) for _ in range(20))
    rows = [(i, plain() + (" you grumbolt" if i % 4 == 0 else ""), "s", "?") for i in range(200)]
    docs = spark.createDataFrame(rows, DOCS)
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(200)], "doc_id long, toxic int")
    model = learn_toxicity(docs, labels, F.lit(True))
    new = [(1, plain() + " grumbolt", "s", "?"), (2, plain() + " grumbollt", "s", "?"), (3, plain(), "s", "?"), (4, None, "s", "?")]
    score = {r.doc_id: r.score for r in score_toxicity(spark.createDataFrame(new, DOCS), model).collect()}
    assert score[1] > 0.5 and score[2] > 0.3 and score[3] < 0.1 and score[4] == score[3]


def test_quoted_terms_weigh_less(spark):
    model = ToxicModel(["grumbolt"], [], ["grumbolt"])
    rows = [(1, "you are a grumbolt", "s", "?"), (2, 'he said "you grumbolt" again', "s", "?")]
    score = {r.doc_id: r.score for r in score_toxicity(spark.createDataFrame(rows, DOCS), model).collect()}
    assert score[2] < score[1]


def phrases(text: str, sample: str) -> int:
    count = i = 0
    while i < len(text):
        i += text[i] not in sample  # such a letter opens a phrase
        n = 0
        while i + n < len(text) and text[i : i + n + 1] in sample:
            n += 1
        i, count = i + n, count + 1
    return count


def test_phrases_are_longest_matches():
    rnd = random.Random(4)
    make = lambda letters, n: "".join(rnd.choice(letters) for _ in range(n))
    samples = {"one": make("abc", 300), "two": make("abd", 300)}
    texts = [make("abcd", rnd.randrange(1, 60)) for _ in range(50)] + [""]
    found, letters = phrase_counts(build_automata(samples), texts)
    for k, sample in enumerate(samples.values()):
        assert found[:-1, k].tolist() == [phrases(t, sample) for t in texts[:-1]]
    assert letters.tolist() == [len(t) for t in texts]


def test_languages_of_odd_texts(spark):
    samples = {"en": "the cat sat on the mat and the dog ran to the house " * 9, "de": "der hund und die katze sind in dem haus und " * 9}
    rows = [(1, "The dog and the cat", "s", "?"), (2, "DIE KATZE UND DER HUND", "s", "?"), (3, None, "s", "?"), (4, "12 ?!", "s", "?")]
    docs = spark.createDataFrame(rows, DOCS)
    got = {r.doc_id: (r.lang_pred, r.score) for r in identify_languages(docs, samples).collect()}
    assert got[1][0] == "en" and got[2][0] == "de" and got[3] == got[4] == ("und", 0.0)
    assert {r.lang_pred for r in identify_languages(docs, {}).collect()} == {"und"}


@pytest.mark.parametrize("length", [1, 2047, 2048, 2049, 9000])
def test_long_texts_are_read_whole(length):
    automata = build_automata({"a": "ab" * 50, "b": "ba" * 50})
    names, score = classify(automata, ["a" * length])
    assert len(names) == 1 and np.isfinite(score).all()
    assert phrase_counts(automata, ["a" * length])[1][0] == length


def test_languages_of_several_scripts(spark):
    # Made-up words; the letters alone tell the languages apart.
    alphabets = {"en": "abcdefghij", "ru": "абвгдежзик", "hi": "कखगघचछजझटठ", "zh": "的一是不了人我在有他", "ko": "가나다라마바사아자차",
                 "ar": "ابتثجحخدذر", "ja": "あいうえおかきくけこ"}
    rnd = random.Random(8)

    def text(lang):
        return " ".join("".join(rnd.choices(alphabets[lang], k=4)) for _ in range(30))

    rows = [(i, text(lang), lang) for i, lang in enumerate(list(alphabets) * 20)]
    docs = spark.createDataFrame([*rows, (900, "😀 12 !", "en"), (None, "abc", "en")], "doc_id long, text string, lang string")
    samples = language_samples(docs, F.col("doc_id") < 70)
    got = {r.doc_id: r.lang_pred for r in identify_languages(docs, samples).collect()}
    assert all(got[i] == lang for i, _, lang in rows) and got[900] == "und"


def test_samples_leave_out_unusable_rows_and_share_their_length(spark):
    docs = spark.createDataFrame(
        [(i, "xy"[i % 2] * 5000, "xy"[i % 2]) for i in range(40)] + [(50, "held out " * 50, "x"), (50, "again", "y")],
        "doc_id long, text string, lang string",
    )
    samples = language_samples(docs, F.col("doc_id") != 50, documents=10, characters=1000)
    assert set(samples) == {"x", "y"} and set(samples["x"]) == {"x", "\n"} and samples["x"].count("x") == 1000


def plain_estimates(votes, rounds):
    """The same estimation, document by document."""
    rules = range(len(votes[0]))
    prior, good, bad = START_PRIOR, [START_ON_GOOD] * len(rules), [START_ON_BAD] * len(rules)
    for _ in range(rounds):
        chance = []
        for vote in votes:
            a, b = prior, 1 - prior
            for r in rules:
                a *= {1: good[r], -1: 1 - good[r], 0: 1}[vote[r]]
                b *= {1: bad[r], -1: 1 - bad[r], 0: 1}[vote[r]]
            chance.append(a / (a + b))

        def share(weight, r, start):
            told = [(w, v[r]) for w, v in zip(weight, votes, strict=True) if v[r]]
            return (sum(w for w, x in told if x == 1) + start) / (sum(w for w, _ in told) + 1)

        rest = [1 - p for p in chance]
        prior = (sum(chance) + START_PRIOR) / (len(votes) + 1)
        good, bad = [share(chance, r, START_ON_GOOD) for r in rules], [share(rest, r, START_ON_BAD) for r in rules]
    return prior, good, bad


def test_a_poor_rule_alone_rejects_nothing(spark):
    # Made-up votes: rules 0 to 2 agree on 60 bad documents, while rule 3 speaks against one document in five, good or bad.
    rnd = random.Random(6)
    votes = []
    for i in range(400):
        bad = i < 60
        votes.append([-1 if bad and rnd.random() < 0.9 else 0 if rnd.random() < 0.1 else 1 for _ in range(3)] + [-1 if i % 5 == 0 else 1])
    names = ["a", "b", "c", "d"]
    table = spark.createDataFrame(votes, ", ".join(f"vote_{n} int" for n in names))
    trust = estimate_trust(table, tuple(Rule(n, "", "") for n in names), rounds=8, tolerance=0)
    prior, good, bad = plain_estimates(votes, 8)
    assert trust.prior == pytest.approx(prior)
    assert [trust.on_good[n] for n in names] == pytest.approx(good) and [trust.on_bad[n] for n in names] == pytest.approx(bad)
    kept = {tuple(r)[:4]: r.p >= 0.5 for r in table.withColumn("p", posterior(trust)).distinct().collect()}
    assert kept[1, 1, 1, -1] and not kept[-1, -1, -1, 1] and not kept[-1, -1, -1, -1]
