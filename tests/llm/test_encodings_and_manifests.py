"""Byte-level encoding, hash-tree manifests and whitening, each against a plain version."""

from __future__ import annotations

import base64
import hashlib
import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from geopulse.llm import merkle
from geopulse.llm.byte_pairs import SPLIT_PATTERN, ByteEncoder, decode_bytes, encode_bytes, read_ranks, safe_parts
from geopulse.llm.queries import manifest_audit
from geopulse.llm.whitening import Spectrum, whiten

needs_vocabulary = pytest.mark.skipif(not os.environ.get("TOKENIZER_DIR"), reason="TOKENIZER_DIR is not set")


def ranks_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def odd_texts() -> list[str]:
    rnd = random.Random(5)
    letters = "ab Z1'st.,\n\t\r \x85\xa0\x1c\u1680\u2003\u2028\u3000\u200b日é😀"
    return ["", " ", "\n\n", "a  b", "it's <|endoftext|> he'll", "\x1c x", "x" * 700, " " * 12_000, "a" + " " * 9000 + "b", "\n" * 6000 + "\tb"] + [
        "".join(rnd.choice(letters) for _ in range(rnd.randrange(400))) for _ in range(80)
    ]


@needs_vocabulary
def test_cut_texts_have_the_tokens_of_the_whole():
    import tiktoken

    with open(ranks_path(), "rb") as f:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, f)}
    plain = tiktoken.Encoding("plain", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    encoder = ByteEncoder(read_ranks(ranks_path()))
    for text in odd_texts():
        for size in (1, 7, 100_000):
            assert "".join(part for _, part in safe_parts(text, size)) == text
            assert encoder.encode(text, size) == plain.encode_ordinary(text)


@needs_vocabulary
def test_very_long_runs_are_encoded():
    encoder = ByteEncoder(read_ranks(ranks_path()))
    for text in (" " * 2_000_000 + "a", "a" * 500_000 + "\n" * 2_000_000, "-= " * 300_000):
        ids = encoder.encode(text)
        assert encoder.by_pattern.decode_bytes(ids).decode() == text


@needs_vocabulary
def test_encoded_documents_decode_to_their_bytes(spark):
    texts = [*odd_texts(), None]
    rows = [(None if i % 5 == 0 else 2**60 + i % 7, t, "?") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids string")
    got = decode_bytes(encode_bytes(docs, ranks_path()), ranks_path()).collect()
    assert sorted(((r.doc_id or 0, bytes(r["data"]).decode()) for r in got)) == sorted((i or 0, t or "") for i, t, _ in rows)
    assert encode_bytes(docs.limit(0), ranks_path()).count() == 0


def digest(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def plain_tree(nodes: list[str]) -> tuple[str, list[list[tuple[int, list[str]]]]]:
    """The root of some nodes, and for each the place and siblings on its way up."""
    proofs = [[] for _ in nodes]
    under = [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        runs = [range(a, min(a + 8, len(nodes))) for a in range(0, len(nodes), 8)]
        for run in runs:
            for place, node in enumerate(run):
                for leaf in under[node]:
                    proofs[leaf].append((place, [nodes[x] for x in run if x != node]))
        nodes, under = [digest(*[nodes[x] for x in run]) for run in runs], [sum((under[x] for x in run), []) for run in runs]
    return nodes[0], proofs


def plain_manifest(rows):
    """(subroot, root, proof) of each (group, order, leaf)."""
    groups = sorted({r[0] for r in rows}, key=lambda g: (g is not None, (g or "").encode()))
    own = {g: sorted((r for r in rows if r[0] == g), key=lambda r: (r[1] is not None, r[1] or 0, r[2])) for g in groups}
    trees = {g: plain_tree([r[2] for r in own[g]]) for g in groups}
    root, over = plain_tree([trees[g][0] for g in groups])
    return sorted(
        (str(r), trees[g][0], root, str(trees[g][1][i] + over[k])) for k, g in enumerate(groups) for i, r in enumerate(own[g])
    )


@pytest.mark.parametrize("levels,sizes", [(1, [1, 8, 9, 64, 65, 300, 577]), (1, [513]), (4, [5, 4097, 1]), (2, [64] * 11)])
def test_manifest_equals_a_plain_tree(spark, monkeypatch, levels, sizes):
    monkeypatch.setattr(merkle, "LEVELS", levels)
    monkeypatch.setattr(merkle, "BLOCK", 8**levels)
    names = [None, "", "a", "Z", "é", "日", "b", "c", "d", "e", "f"]
    rnd = random.Random(2)
    # Some ids are null or stand on several rows.
    rows = [
        (names[g], None if i % 50 == 3 else rnd.randrange(2**60) if i % 9 else 7, digest(str(i % 40 if i % 9 == 0 else i)))
        for g, size in enumerate(sizes) for i in range(size)
    ]
    table = spark.createDataFrame(rows, "group string, rank long, leaf string").withColumn("block", F.lit("x"))
    proved = merkle.build_manifest(table.repartition(5), "leaf", "group", "rank", ["group", "rank", "block"])
    got = proved.withColumn("folded", merkle.fold(F.col("leaf"), F.col("proof"))).collect()
    assert all(r.folded == r.root and r.block == "x" for r in got)
    assert sorted(
        (str((r["group"], r["rank"], r.leaf)), r.subroot, r.root, str([(s.place, s.siblings) for s in r.proof])) for r in got
    ) == plain_manifest(rows)


def test_audit_finds_changed_texts(spark):
    # Made-up rows; every fourth text is altered.
    rows = [(i, "s", "xy"[i % 2] if i % 3 else None, None if i % 7 else i, f"Text {i}" if i % 11 else None) for i in range(60)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, lang string, n_chars long, text string")
    now = F.when(F.col("doc_id") % 4 == 0, F.lower("text")).otherwise(F.col("text"))
    got = {r.doc_id: r for r in manifest_audit(docs.withColumn("now", now), "now").collect()}
    assert len(got) == 60 and all(r.verified == (i % 4 != 0 or i % 11 == 0) for i, r in got.items())
    for i, *rest in rows:
        assert got[i].leaf == digest(*["-" if v is None else f"{len(str(v))}:{v}" for v in (i, *rest)])
    assert manifest_audit(docs.withColumn("now", now).limit(0), "now").count() == 0


def test_spectra_grow_and_combine():
    rnd = np.random.default_rng(3)
    for size, rows in [(1, 4), (2, 9), (6, 300), (40, 90)]:
        codes = np.floor(rnd.normal(size=(rows, size)) * 8).astype(np.int64) + 10**6
        codes[:, -1] = codes[:, 0]
        parts = [Spectrum(size) for _ in range(3)]
        for i, row in enumerate(codes):
            parts[i % 7 // 3].add(row)
        whole = Spectrum(size)
        for part in parts:
            whole.merge(part)
        centred = codes - codes.mean(0)
        assert whole.n == rows and (whole.sums == codes.sum(0)).all()
        assert np.allclose(whole.vectors * whole.values @ whole.vectors.T, centred.T @ centred, rtol=0, atol=1e-9 * rows * 100)
        assert np.allclose(whole.vectors.T @ whole.vectors, np.eye(size), atol=1e-11)


def test_whitening_equals_a_plain_eigendecomposition(spark):
    rnd = np.random.default_rng(4)
    base = rnd.normal(size=(90, 5)) @ np.diag([3, 2, 1, 0.5, 0.2]) @ rnd.normal(size=(5, 5))
    good = [[float(np.float32(v)) for v in row] for row in [*base, *base[:30], base[0]]]
    bad = [None, [], [1.0] * 4, [1.0, None, 0.0, 0.0, 0.0], [float("nan")] * 5, [float("-inf")] + [0.0] * 4]
    rows = [(None if i % 10 == 0 else i, v, "?") for i, v in enumerate(good + bad)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, codes string").repartition(6)
    got = whiten(table, "vec_id", "embedding", components=4).collect()
    codes = np.floor(np.array(good) * 64).astype(np.int64) + 10**6
    fit = np.unique(codes, axis=0)
    values, vectors = np.linalg.eigh(np.cov(fit.T, ddof=0))
    assert len(got) == 4 * len(good) and {r.n for r in got} == {len(fit)}
    assert max(r.identity_error for r in got) < 1e-9
    rest = {(r.vec_id, r.component): r for r in got}
    for k in range(1, 5):
        want = (codes - fit.mean(0)) @ vectors[:, -k] / np.sqrt(values[-k])
        ids = [i for i in range(len(good)) if i % 10]
        mine = np.array([rest[i, k].whitened for i in ids])
        sign = np.sign(mine[0] * want[ids[0]])
        assert np.allclose(mine, sign * want[ids], atol=1e-8)
        assert rest[1, k].explained == pytest.approx(values[-k] / values.sum())
    for i in ids:
        assert rest[i, 1].deviation == sum((len(fit) * int(x) - int(s)) ** 2 for x, s in zip(codes[i], fit.sum(0)))


def test_whitening_without_variance_or_rows(spark):
    table = spark.createDataFrame([(1, [2.0, 3.0]), (2, [2.0, 3.0])], "vec_id long, embedding array<double>")
    got = whiten(table, "vec_id", "embedding").collect()
    assert sorted((r.vec_id, r.component, r.n, r.deviation, r.whitened, r.explained) for r in got) == [
        (i, k, 1, 0, 0.0, 0.0) for i in (1, 2) for k in (1, 2)
    ]
    assert whiten(table.limit(0), "vec_id", "embedding").columns[0] == "vec_id"
    assert whiten(table.limit(0), "vec_id", "embedding").count() == 0
