"""Near-duplicate documents by MinHash with sequential Bayesian verification.

1. Each document becomes its set of word shingles and a MinHash signature.
   Documents with equal sets are one class, which one of them stands for.
2. Signatures are cut into bands.  Documents that agree in a band are candidates.
3. A candidate pair's signatures are compared batch by batch.  After each batch,
   the posterior of the pair's similarity is known from the matches so far, and the
   pair is dropped once a similarity over the threshold is too unlikely.
4. Survivors are verified on their full sets, and links join into groups.

A band shared by thousands of documents would give millions of pairs.  So each of
them is first compared with two documents of the band only, which links most groups of
copies already.  Then the documents of a band that still lie in different groups are compared,
all of them, so that no link is lost.  They meet in blocks of bounded size: a task compares two
blocks as matrices, and only documents leave it, never pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import comb

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType

from geopulse.llm.components import connected_components
from geopulse.llm.shingles import hash_factors, mixed, shingle_sets, signature
from geopulse.llm.tables import matched
from geopulse.session import stored

#: With 32 bands of 5 values, a pair at the threshold of 75 % escapes all bands once in 5,800 cases.
BANDS, ROWS = 32, 5
#: Values that are compared before the posterior is looked at again.
STEP = 16
#: Documents and shingles that a block of a band holds on average at most.
BLOCK_DOCS, BLOCK_SHINGLES = 1024, 2_000_000
#: Pairs of a block whose signatures are compared together, and shingles that are counted together.
PAIRS, COLUMNS = 1 << 16, 4096
BLOCK = "band long, i int, j int, outside boolean, id long"
SKETCH = "id long, n int, digest string, signature binary"


def least_matches(percent: int, miss: float, length: int = BANDS * ROWS, step: int = STEP) -> np.ndarray:
    """Matches that a pair needs after each ``step`` values to stay a candidate.

    From a uniform prior, m matches in n values leave the similarity with a
    Beta(m + 1, n - m + 1) posterior.  Its mass above the threshold t is the chance of
    at most m successes in n + 1 trials of t.  Pairs with less mass than ``miss`` go.
    """
    t, needed = percent / 100, []
    for n in range(step, length + 1, step):
        mass, m = 0.0, 0
        while True:
            mass += comb(n + 1, m) * t**m * (1 - t) ** (n + 1 - m)
            if mass >= miss:
                break
            m += 1
        needed.append(m)
    return np.array(needed)


def band_hashes(signatures: np.ndarray) -> np.ndarray:
    """A hash for each band of each signature, different for equal values in different bands."""
    values = signatures.reshape(-1, BANDS, ROWS).astype(np.uint64)
    return mixed((values * hash_factors(ROWS)).sum(2) + hash_factors(BANDS)).view(np.int64)


@F.pandas_udf(ArrayType(LongType()))
def bands_of(signatures: pd.Series) -> pd.Series:
    return pd.Series(list(band_hashes(_signatures(signatures))))


def sketch_documents(docs: DataFrame, key: str, text: str) -> DataFrame:
    """Size, digest and signature of each document's shingle set; null without shingles."""
    factors = hash_factors(BANDS * ROWS)

    def sketch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for own in shingle_sets(batch["text"].tolist()):
                if not len(own):
                    rows.append((0, None, None))
                    continue
                digest = f"{mixed(own).sum():016x}{mixed(own ^ factors[0]).sum():016x}"
                rows.append((len(own), digest, signature(own, factors).tobytes()))
            n, digest, values = zip(*rows) if rows else ((),) * 3
            yield pd.DataFrame({"id": batch["id"].to_numpy(), "n": n, "digest": digest, "signature": values})

    return docs.select(F.col(key).cast("long").alias("id"), F.col(text).alias("text")).mapInPandas(sketch, SKETCH)


def not_ruled_out(
    left: np.ndarray, right: np.ndarray, a: np.ndarray, b: np.ndarray, needed: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Those pairs of rows ``a`` of ``left`` and ``b`` of ``right`` that keep enough matches after every batch."""
    matches = np.zeros(len(a), int)
    for i, least in enumerate(needed):
        part = slice(i * STEP, (i + 1) * STEP)
        matches += (left[a, part] == right[b, part]).sum(1)
        alive = matches >= least
        a, b, matches = a[alive], b[alive], matches[alive]
    return a, b


def likely_pairs(pairs: DataFrame, signatures: DataFrame, percent: int, miss: float) -> DataFrame:
    """Pairs (a, b) that the batches of their signatures do not rule out."""
    needed = least_matches(percent, miss)

    @F.pandas_udf("boolean")
    def likely(left: pd.Series, right: pd.Series) -> pd.Series:
        every, result = np.arange(len(left)), np.zeros(len(left), bool)
        result[not_ruled_out(_signatures(left), _signatures(right), every, every, needed)[0]] = True
        return pd.Series(result)

    one = signatures.select(F.col("id").alias("a"), F.col("signature").alias("left"))
    two = signatures.select(F.col("id").alias("b"), F.col("signature").alias("right"))
    return pairs.join(one, "a").join(two, "b").where(likely("left", "right")).select("a", "b")


def _signatures(column: pd.Series | list[bytes]) -> np.ndarray:
    return np.frombuffer(b"".join(column), np.uint32).reshape(len(column), BANDS * ROWS)


def full_sets(ids: DataFrame, texts: DataFrame) -> DataFrame:
    """The whole shingle sets of the documents in ``ids``: (id, shingles)."""

    def sets(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"id": batch["id"], "shingles": [s.tobytes() for s in shingle_sets(batch["text"].tolist())]})

    named = stored(ids.distinct(), "named")
    return stored(matched(texts, named, "id").mapInPandas(sets, "id long, shingles binary"), "shingles")


def confirmed_links(pairs: DataFrame, texts: DataFrame, percent: int) -> DataFrame:
    """Pairs (a, b) whose full shingle sets share at least ``percent`` of their union."""

    @F.pandas_udf("boolean")
    def similar(left: pd.Series, right: pd.Series) -> pd.Series:
        def test(x: bytes, y: bytes) -> bool:
            a, b = np.frombuffer(x, np.uint64), np.frombuffer(y, np.uint64)
            both = len(a) + len(b) - len(np.unique(np.concatenate([a, b])))
            return 100 * both >= percent * (len(a) + len(b) - both)

        return pd.Series([test(x, y) for x, y in zip(left, right, strict=True)])

    full = full_sets(pairs.select(F.explode(F.array("a", "b")).alias("id")), texts)
    one = full.select(F.col("id").alias("a"), F.col("shingles").alias("left"))
    two = full.select(F.col("id").alias("b"), F.col("shingles").alias("right"))
    return pairs.join(one, "a").join(two, "b").where(similar("left", "right")).select("a", "b")


def band_blocks(placed: DataFrame) -> DataFrame:
    """Pairs of blocks (band, i, j) that together hold all documents of a band to compare.

    ``placed`` has the documents of each band and their groups.  Documents outside
    the largest group of the band (``outside``) meet all documents of the band.  Both sides are cut into
    blocks by a hash of the id, so a group that is linked already is read once, however large it is.
    """

    def parts(docs: Column, shingles: Column) -> Column:
        return F.ceil(F.greatest(docs / BLOCK_DOCS, shingles / BLOCK_SHINGLES)).cast("int")

    groups = placed.groupBy("band", "component").agg(F.count(F.lit(1)).alias("docs"), F.sum("n").alias("shingles"))
    bands = groups.groupBy("band").agg(
        F.max(F.struct("docs", "component", "shingles")).alias("top"),
        F.sum("docs").alias("docs"), F.sum("shingles").alias("shingles"),
    ).where("docs > top.docs").select(
        "band", F.col("top.component").alias("largest"), parts(F.col("docs"), F.col("shingles")).alias("columns"),
        parts(F.col("docs") - F.col("top.docs"), F.col("shingles") - F.col("top.shingles")).alias("rows"),
    )
    rows = placed.join(bands, "band")
    kept = ["band", "id", "n", "component"]

    def own(count: str) -> Column:
        return F.pmod(F.xxhash64("id"), F.col(count)).cast("int")

    def every(count: str) -> Column:
        return F.explode(F.sequence(F.lit(0), F.col(count) - 1))

    outside = rows.where("component <> largest").select(
        *kept, F.lit(True).alias("outside"), own("rows").alias("i"), every("columns").alias("j")
    )
    return outside.unionByName(
        rows.select(*kept, F.lit(False).alias("outside"), every("rows").alias("i"), own("columns").alias("j"))
    )


def likely_members(blocks: DataFrame, percent: int, miss: float) -> DataFrame:
    """The documents of each block with a partner in another group that their signatures don't rule out.

    A pair that shares several bands counts in the first of them.
    """
    needed = least_matches(percent, miss)

    def compare(block: pa.Table) -> pa.Table:
        outside, group, n = (block[name].to_numpy() for name in ("outside", "component", "n"))
        signatures = _signatures(block["signature"].to_pylist())
        place = np.flatnonzero(band_hashes(signatures[0])[0] == block["band"][0].as_py())[0]
        one, two = np.flatnonzero(outside), np.flatnonzero(~outside)
        found, step = np.zeros(len(block), bool), max(1, PAIRS // max(1, len(two)))
        for start in range(0, len(one), step):
            own = one[start : start + step, None]
            close = 100 * np.minimum(n[own], n[two]) >= percent * np.maximum(n[own], n[two])
            a, b = np.nonzero((group[own] != group[two]) & close)
            a, b = not_ruled_out(signatures, signatures, one[a + start], two[b], needed)
            if len(a):
                first = (signatures[a] == signatures[b]).reshape(-1, BANDS, ROWS).all(2).argmax(1) == place
                found[a[first]] = found[b[first]] = True
        return block.select(["band", "i", "j", "outside", "id"]).filter(pa.array(found))

    return blocks.groupBy("band", "i", "j").applyInArrow(compare, BLOCK)


def shared_shingles(left: list[np.ndarray], right: list[np.ndarray]) -> np.ndarray:
    """The number of shingles that each set of ``left`` has in common with each of ``right``."""
    sides = [(np.repeat(np.arange(len(x)), [len(s) for s in x]), np.concatenate(x)) for x in (left, right)]
    common = np.intersect1d(sides[0][1], sides[1][1])
    total = np.zeros((len(left), len(right)), np.int64)
    places = []
    for owner, shingles in sides:
        place = np.searchsorted(common, shingles)
        held = np.append(common, np.uint64(0))[place] == shingles
        held &= place < len(common)
        order = np.argsort(place[held], kind="stable")
        places.append((owner[held][order], place[held][order]))
    for start in range(0, len(common), COLUMNS):
        parts = []
        for side, (owner, place) in zip((left, right), places, strict=True):
            a, b = np.searchsorted(place, [start, start + COLUMNS])
            part = np.zeros((len(side), min(COLUMNS, len(common) - start)), np.float32)
            part[owner[a:b], place[a:b] - start] = 1
            parts.append(part)
        total += (parts[0] @ parts[1].T).astype(np.int64)
    return total


def linked_members(members: DataFrame, percent: int) -> DataFrame:
    """Links (a, b) that join the documents of a block as their full sets do, one for each document at most."""

    def join(block: pd.DataFrame) -> pd.DataFrame:
        sides = [block[block["outside"]], block[~block["outside"]]]
        left, right = ([np.frombuffer(s, np.uint64) for s in side["shingles"]] for side in sides)
        both = shared_shingles(left, right)
        sizes = np.array([len(s) for s in left])[:, None] + np.array([len(s) for s in right])
        linked = 100 * both >= percent * (sizes - both)
        one, two = ids = [side["id"].to_numpy() for side in sides]
        # Each document takes the smallest id that its links lead to within the block.
        while True:
            a = np.minimum(one, np.where(linked, two, one[:, None]).min(1))
            b = np.minimum(two, np.where(linked, a[:, None], two).min(0))
            if (a == one).all() and (b == two).all():
                break
            one, two = a, b
        links = pd.DataFrame({"a": np.concatenate(ids), "b": np.concatenate([one, two])})
        return links[links["a"] != links["b"]]

    return members.groupBy("band", "i", "j").applyInPandas(join, "a long, b long")


def near_duplicates(
    docs: DataFrame, key: str = "doc_id", text: str = "text", percent: int = 75, miss: float = 1e-4
) -> DataFrame:
    """The group of near-duplicates of every document: (key, n_shingles, component_id, kept).

    Two documents are linked if their sets of five-word shingles share at least
    ``percent`` of their union; ``component_id`` is the smallest key that links lead to,
    and that document is kept.  ``miss`` is the chance accepted in step 3 that a
    linked pair is dropped.  Texts without words, null included, are linked with nothing.  Keys are
    integers; rows that repeat one stand for one document.  Rows without a key can't be linked and are kept,
    with a null ``component_id``.  Other columns are not read.
    """
    nameless = docs.where(F.col(key).isNull()).select(F.lit(0).alias(key), text)
    alone = sketch_documents(nameless, key, text).select(
        F.lit(None).cast("long").alias(key), F.col("n").cast("long").alias("n_shingles"),
        F.lit(None).cast("long").alias("component_id"), F.lit(True).alias("kept"),
    )
    docs = docs.where(F.col(key).isNotNull())
    sketches = stored(sketch_documents(docs, key, text), "sketches")
    # One document stands for all with the same set.
    first = F.min_by(F.struct("id", "n", "signature"), "id").alias("s")
    chosen = stored(sketches.where("n > 0").groupBy("digest").agg(first).select("digest", "s.*"), "set-classes")
    classes = chosen.select("digest", "id")
    bands = chosen.select("id", F.explode(bands_of("signature")).alias("band"))
    # Two documents for each shared band.
    shared = bands.groupBy("band").agg(F.min("id").alias("low"), F.max("id").alias("high")).where("low < high")
    members = stored(bands.join(shared, "band").select("band", "id", "low", "high"), "bands")
    texts = docs.select(F.col(key).cast("long").alias("id"), F.col(text).alias("text"))

    signatures = chosen.select("id", "signature")
    pairs = (
        members.select(F.explode(F.array("low", "high")).alias("a"), F.col("id").alias("b")).where("a <> b")
        .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
    )
    likely = stored(likely_pairs(pairs, signatures, percent, miss), "likely-pairs")
    groups = connected_components(confirmed_links(likely, texts, percent))

    # What is left: documents of a band in different groups.
    placed = members.join(chosen.select("id", "n"), "id").join(groups, "id", "left").select(
        "band", "id", "n", F.coalesce("component", "id").alias("component")
    )
    blocks = band_blocks(stored(placed, "placed")).join(signatures, "id")
    likely = stored(likely_members(blocks, percent, miss), "likely-members")
    rest = linked_members(likely.join(full_sets(likely.select("id"), texts), "id"), percent)
    groups = connected_components(
        groups.select(F.col("id").alias("a"), F.col("component").alias("b")).union(rest)
    )
    component = classes.join(groups, "id", "left").select("digest", F.coalesce("component", "id").alias("component_id"))
    return (
        sketches.select("id", "n", "digest").join(component, "digest", "left")
        .select(F.col("id").alias(key), F.col("n").cast("long").alias("n_shingles"),
                F.coalesce("component_id", "id").alias("component_id"))
        .withColumn("kept", F.col(key) == F.col("component_id"))
        .unionByName(alone)
    )
