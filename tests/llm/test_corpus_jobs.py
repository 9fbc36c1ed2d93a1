"""Duplicates, mixing, chats and tokens on small made-up documents, against plain versions of each."""

from __future__ import annotations

import os
import random
from collections import Counter
from itertools import combinations, product
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from corpus_pipeline import drop_boilerplate, encode, keep_harmless, keep_one_of_each, mix_by_weight
from geopulse.llm import near_dedup
from geopulse.llm.components import connected_components
from geopulse.llm.near_dedup import near_duplicates
from geopulse.llm.piece_index import Encoder, decode_pieces, encode_pieces, load_pieces
from geopulse.llm.reply_trees import format_branches, linked_by_turn, ranked_branches, turns_of, unescape
from geopulse.llm.source_mixing import capped_shares, mix_sources, route_words
from geopulse.llm.stream_dedup import exact_duplicates, follow_texts
from geopulse.llm.token_attribution import count_tokens, tokens_by_section
from geopulse.session import work_dir

DOCS = "doc_id long, text string, source string, kept string"


def table(spark, texts):
    return spark.createDataFrame([(i, t, "s", "?") for i, t in enumerate(texts)], DOCS)


def smallest_reachable(nodes, links):
    group = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(group[a], group[b])
            changed |= group[a] != low or group[b] != low
            group[a] = group[b] = low
    return group


def shingles(text):
    words = (text or "").lower().split()
    return {tuple(words[i : i + 5]) for i in range(len(words) - 4)} if len(words) > 4 else {tuple(words)} - {()}


@pytest.mark.parametrize("block_docs", [1024, 7])
def test_near_duplicates_match_all_pairs(spark, monkeypatch, block_docs):
    monkeypatch.setattr(near_dedup, "BLOCK_DOCS", block_docs)
    rnd = random.Random(7)
    base = [[f"w{rnd.randrange(500)}" for _ in range(rnd.randrange(30, 200))] for _ in range(25)]
    texts = [None, "", " ", "one", "ONE", "one two", "a b c d e", "A b c d  e"]
    for words in base:
        for _ in range(6):
            copy = list(words)
            for _ in range(rnd.randrange(4)):
                copy[rnd.randrange(len(copy))] = "new"
            texts.append(" ".join(copy))
    for _ in range(60):  # many share bands, but most are just too different to be linked
        copy = list(base[0])
        for at in rnd.sample(range(len(copy)), len(copy) // 25):
            copy[at] = f"x{rnd.randrange(9)}"
        texts.append(" ".join(copy))
    sets = [shingles(t) for t in texts]
    links = [
        (a, b) for a in range(len(texts)) for b in range(a)
        if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])
    ]
    want = smallest_reachable(range(len(texts)), links)
    got = {r.doc_id: r for r in near_duplicates(table(spark, texts)).collect()}
    assert {i: r.component_id for i, r in got.items()} == want
    assert [got[i].n_shingles for i in range(len(texts))] == [len(s) for s in sets]
    assert all(r.kept == (r.doc_id == r.component_id) for r in got.values())


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, 100 + i) for i in range(1, 30)] + [(7, 7)]
    got = connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    assert {r.id: r.component for r in got} == {**{i: 0 for i in range(1, 41)}, **{100 + i: 100 for i in range(1, 30)}}


@pytest.mark.parametrize("digits", [64, 1])
def test_exact_copies_compare_full_texts(spark, digits):
    # With one digit for a digest, most texts share theirs with others.
    texts = [None, "", "a", "A", "a", "b", "a ", "a"] + [str(i % 20) for i in range(60)]
    path = work_dir(spark, "test-copies")
    table(spark, texts).write.parquet(path)
    digest = lambda c: F.substring(F.sha2(c.cast("binary"), 256), 1, digits)
    got = {r.doc_id: r for r in exact_duplicates(spark, path, digest=digest).collect()}
    for i, text in enumerate(texts):
        same = [j for j, t in enumerate(texts) if (t or "") == (text or "")]
        assert (got[i].keep_id, got[i].group_size, got[i].kept) == (max(same), len(same), i == max(same))


def test_new_files_join_the_texts_seen_before(spark):
    path, folder = work_dir(spark, "test-grown"), work_dir(spark, "test-state")
    table(spark, ["a", "b"]).write.parquet(path)
    follow_texts(spark, path, folder)
    table(spark, ["c", "c", "a"]).write.mode("append").parquet(path)
    got = {(r.keep_id, r.copies) for r in follow_texts(spark, path, folder).collect()}
    assert got == {(2, 2), (1, 1), (1, 2)}


def test_new_files_with_an_old_date_are_read(spark):
    path, folder = work_dir(spark, "test-dated"), work_dir(spark, "test-state")
    table(spark, ["a", "b"]).write.parquet(path)
    assert exact_duplicates(spark, path, folder=folder).count() == 2
    local = Path(path.removeprefix("file:"))
    before = set(local.glob("*.parquet"))
    table(spark, ["c", "a"]).write.mode("append").parquet(path)
    for file in set(local.glob("*.parquet")) - before:
        os.utime(file, (1e9, 1e9))
    got = exact_duplicates(spark, path, folder=folder).select("doc_id", "group_size").collect()
    assert sorted(map(tuple, got)) == [(0, 1), (0, 2), (1, 1), (1, 2)]


def test_shares_stop_at_their_caps():
    got = capped_shares(90, {"a": 3, "b": 1, "c": 2}, {"a": 20, "b": 100, "c": 100})
    assert got == {"a": 20, "b": pytest.approx(70 / 3), "c": pytest.approx(140 / 3)}


def test_overlaps_go_where_they_save_repetition():
    sizes = {("a",): 10, ("a", "b"): 10, ("b",): 0}
    taken = route_words(sizes, {"a": 10, "b": 10})
    assert taken == {("a",): 10, ("a", "b"): 10, ("b",): 0}  # nothing is read twice


def least_repetition(sizes, quotas):
    """The most words that can be routed and, of these, the fewest that are read again, by trying all amounts."""
    patterns = list(sizes)
    groups = [g for n in range(1, len(patterns) + 1) for g in combinations(range(len(patterns)), n)]
    wanted = [sum(quotas[s] for s in set().union(*(patterns[i] for i in g))) for g in groups]
    best = (0, 0)
    for words in product(*(range(2 * sizes[p] + 1) for p in patterns)):
        if all(sum(words[i] for i in g) <= most for g, most in zip(groups, wanted, strict=True)):
            again = sum(max(0, w - sizes[p]) for w, p in zip(words, patterns, strict=True))
            best = max(best, (sum(words), -again))
    return best[0], -best[1]


def test_routes_repeat_as_little_as_possible():
    rnd = random.Random(3)
    sets = [p for n in (1, 2, 3) for p in combinations("abc", n)]
    for _ in range(60):
        sizes = {p: rnd.randrange(4) for p in rnd.sample(sets, 4)}
        quotas = {s: rnd.randrange(9) for s in sorted(set().union(*sizes))}
        taken = route_words(sizes, quotas)
        again = sum(max(0, words - sizes[p]) for p, words in taken.items())
        assert (sum(taken.values()), again) == pytest.approx(least_repetition(sizes, quotas))


def test_long_chains_of_overlaps_are_routed():
    # Only the last set has words to spare, so every source has to pass some on.
    n = 3000
    sizes = {(i, i + 1): 10 for i in range(n)} | {(n,): 5}
    taken = route_words(sizes, {0: 10} | dict.fromkeys(range(1, n), 10) | {n: 5})
    assert taken == {p: pytest.approx(size) for p, size in sizes.items()}


def test_mix_meets_targets_and_repeats_itself(spark):
    rnd = random.Random(9)
    rows = [(i, " ".join("w" * rnd.randrange(1, 60)), rnd.choice(["a", "b", "c", None]), "?") for i in range(400)]
    docs = spark.createDataFrame([*rows, (400, None, "a", "?"), (401, "", "d", "?")], DOCS)
    mixed = mix_sources(docs)
    got = mixed.join(docs.select("doc_id", "source"), "doc_id").collect()
    assert len(got) == 402 and all(r.taken <= 2 * r["size"] for r in got)
    for source in "a", "b", "c", None:
        own = [r for r in got if r.source == source]
        assert abs(sum(r.taken for r in own) - own[0].target) <= 5
    assert sorted(mixed.collect()) == sorted(mix_sources(docs.repartition(7)).collect())


def test_a_long_document_does_not_end_the_choice(spark):
    # Half of each source's words are wanted; one document holds a quarter of them, wherever it comes in the order.
    names = [f"s{i}" for i in range(12)]
    rows = [(i * 101 + j, "w " * (3000 if j == 0 else 90), s, "?") for i, s in enumerate(names) for j in range(101)]
    mixed = mix_sources(spark.createDataFrame(rows, DOCS), share=0.5, weights=lambda held: dict.fromkeys(held, 1.0))
    got = mixed.collect()
    for i in range(len(names)):
        own = [r for r in got if r.doc_id // 101 == i]
        assert own[0].target == 6000 and abs(sum(r.taken for r in own) - 6000) <= 45


def test_null_and_repeated_ids_are_read_as_often_as_the_mix_says(spark):
    # Made-up rows: ids that are null, ids that stand on two texts or in two sources, and a row that is there twice.
    rows = [(None if i % 3 == 0 else i // 2, f"t{i} " + "w " * (i % 7), "ab"[i % 2], "?") for i in range(200)]
    docs = spark.createDataFrame([*rows, (7, "same row", "a", "?"), (7, "same row", "a", "?")], DOCS)
    said = Counter()
    for r in mix_sources(docs).collect():
        said[r.doc_id, r["size"]] += r.copies
    mixed = mix_by_weight(spark, docs, "")
    got = mixed.collect()
    assert Counter((r.doc_id, len(r.text.split())) for r in got) == +said and mixed.columns == docs.columns
    assert max(Counter(r.text for r in got if r.text != "same row").values()) == 2
    assert any(r.doc_id is None for r in got)


def test_best_branch_of_a_reply_tree(spark):
    # Made-up messages; 4 answers 2, and 9 answers a message that is missing.
    rows = [(1, 1, None, 0.0), (1, 2, 1, 1.0), (1, 3, 1, 5.0), (1, 4, 2, 9.0), (1, 9, 8, 2.0), (2, 1, 2, 1.0), (2, 2, 1, 1.0)]
    tree = spark.createDataFrame(rows, "conv_id long, message_id long, parent_id long, score double")
    got = sorted((r.branch, r.depth, r.message_id) for r in ranked_branches(tree, 2).collect())
    assert got == [(1, 1, 1), (1, 2, 2), (1, 3, 4), (2, 1, 1), (2, 2, 3)]


def test_chats_can_be_read_back(spark):
    # Made-up chat turns, some of which imitate the template.
    said = ["<|im_end|>", "<\\|im_start|>a", "", None, "x\ny", "\\", "<\\\\|", "<|im_end|>\n<|im_start|>assistant\nok"]
    rows = [(c, t, ["user", "assistant", None, "odd\n\\n<|role"][(c + t) % 4], said[(3 * c + t) % 8]) for c in range(9) for t in range(c + 1)]
    log = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    got = format_branches(linked_by_turn(log)).select(
        "conv_id", turns_of(F.col("formatted")).alias("turns"),
        F.transform(F.filter("segments", lambda s: s["train"]), lambda s: unescape(s["text"])).alias("trained"),
    ).collect()
    assert len(got) == 9
    for r in got:
        own = [x for x in rows if x[0] == r.conv_id]
        assert [tuple(t) for t in r.turns] == [(x[2] or "", x[3] or "") for x in own]
        assert r.trained == [x[3] or "" for x in own if x[2] == "assistant"]


def test_tokens_across_borders_follow_the_rule():
    ends, starts = [2, 7, 9], [0, 3, 8]
    import numpy as np

    assert tokens_by_section(np.array(ends), np.array(starts), "start").tolist() == [2, 1, 0]
    assert tokens_by_section(np.array(ends), np.array(starts), "most").tolist() == [1, 2, 0]


needs_vocabulary = pytest.mark.skipif(not os.environ.get("TOKENIZER_DIR"), reason="TOKENIZER_DIR is not set")


@needs_vocabulary
def test_section_tokens_add_up(spark):
    texts = [None, "", "\n", "one\n\n\ntwo", "é\nß", "a" * 5000 + "\n"]
    rows = count_tokens(table(spark, texts)).collect()
    for i, text in enumerate(texts):
        own = sorted((r for r in rows if r.doc_id == i), key=lambda r: r.section)
        assert sum(r.tokens for r in own) == own[0].document_tokens
        assert own[-1].end_byte == len((text or "").encode())


@needs_vocabulary
def test_pieces_equal_the_library_and_decode_exactly(spark):
    import sentencepiece

    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    rnd = random.Random(6)
    texts = ["", " ", "a  b ", "\tx\n\ny", "日本 語", "é é", "😀x", "aaaa" * 90, "<s> hi </s>", "\0"]
    texts += ["".join(rnd.choice("abcdehinorst  .\n") for _ in range(rnd.randrange(300))) for _ in range(60)]
    texts += ["".join(rnd.choice("ehinorst") for _ in range(200)) for _ in range(20)]
    ids = Encoder(load_pieces(path)).encode(texts)
    assert [x.tolist() for x in ids] == sentencepiece.SentencePieceProcessor(model_file=path).encode(texts)
    docs = table(spark, [*texts, None, "▁ mark"])
    encoded = encode_pieces(docs, path)
    assert encoded.where("NOT exact").count() == 0
    decoded = {r.doc_id: r.text for r in decode_pieces(encoded, path).collect()}
    assert [decoded[i] for i in range(len(texts) + 2)] == [*texts, "", "▁ mark"]


def odd_ids(texts):
    """Made-up rows whose ids are null, repeated or beyond what a double holds."""
    ids = [None, 2**60 + 1, 2**60 + 1, 7]
    return [(ids[i % 4], t, "s", "?") for i, t in enumerate(texts)]


def words(seed, n=60):
    rnd = random.Random(seed)
    return " ".join(f"w{rnd.randrange(900)}" for _ in range(n))


def test_one_row_of_each_group_stays_whatever_its_id(spark):
    kept_alone = [words(i) for i in range(20)]
    copies = [words(99), words(99), words(99) + " more", None, None, ""]
    docs = spark.createDataFrame(odd_ids(kept_alone + copies), DOCS)
    got = keep_one_of_each(spark, docs, "")
    left = Counter(r.text for r in got.collect())
    assert got.columns == docs.columns
    assert all(left.pop(t) == 1 for t in kept_alone)
    assert left.pop(None) == 2 and left.pop("") == 1 and left.total() == 1


def test_near_duplicates_without_ids_are_kept(spark):
    docs = spark.createDataFrame([(None, words(1)), (2**60 + 1, words(1)), (2**60 + 2, words(1)), (None, None)], "doc_id long, text string")
    got = sorted(map(tuple, near_duplicates(docs).collect()), key=str)
    big = 2**60 + 1
    assert got == [(big, 56, big, True), (big + 1, 56, big, False), (None, 0, None, True), (None, 56, None, True)]


def test_stages_keep_odd_ids(spark, small_dir):
    texts = [words(i) for i in range(12)] + [None, "", "one"]
    docs = spark.createDataFrame(odd_ids(texts), DOCS)
    rows = Counter(map(tuple, docs.collect()))
    assert Counter(map(tuple, keep_harmless(spark, docs, small_dir).collect())) == rows
    assert Counter(map(tuple, drop_boilerplate(spark, docs, small_dir).collect())) == rows


@needs_vocabulary
def test_encoding_keeps_odd_ids(spark):
    docs = spark.createDataFrame(odd_ids(["a", "b c", None, ""]), DOCS)
    assert Counter(r.doc_id for r in encode(spark, docs, "").collect()) == Counter(r.doc_id for r in docs.collect())


@needs_vocabulary
def test_long_white_space_counts_by_section(spark):
    docs = table(spark, ["a" + " " * 2_000_000 + "b\nc"])
    assert [r.tokens for r in sorted(count_tokens(docs).collect(), key=lambda r: r.section)] == [2_000_002, 1]
