"""Mix sources to target weights, also where a document belongs to several sources.

Documents are summed by membership pattern (the set of sources that hold them).
A minimum-cost flow then routes each pattern's words to the quotas of its
sources.  Reading a pattern's words once is free, and each further reading
costs more than the one before, so repetition is spread as thinly as the quotas
allow.  Last, a seeded choice of whole documents turns each pattern's flow into
documents and copies.

Only the pattern table reaches the driver.  Its size depends on the sources and
their overlaps, not on the number of documents.
"""

from __future__ import annotations

from collections import defaultdict, deque
from collections.abc import Callable, Iterable, Iterator

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from geopulse.llm.tables import word_count
from geopulse.session import stored

#: More patterns than this point to a column that isn't a source, such as an address per document.
MAX_PATTERNS = 200_000
#: The seeded order of a pattern has 2^16 buckets, by the upper bits of the rank; only the bucket at a cut is sorted.
BUCKET_SHIFT = 48
#: Fewer words than this are none.
LEAST = 1e-6
LOWEST, HIGHEST = -(1 << 63), (1 << 63) - 1


def cycled_weights(sources: Iterable[str | None], cycle: tuple[float, ...] = (3, 1, 2)) -> dict[str | None, float]:
    """Weights that repeat over the sources in code point order, null last."""
    ordered = sorted(sources, key=lambda s: (s is None, [ord(c) for c in s or ""]))
    return {s: float(cycle[i % len(cycle)]) for i, s in enumerate(ordered)}


def capped_shares(total: float, weights: dict, caps: dict) -> dict:
    """Share ``total`` by weight; what exceeds a cap goes to the others by weight, until none is above."""
    shares, open_ = {}, {s for s in weights if caps[s] > 0}
    shares = dict.fromkeys(weights, 0.0)
    left = total
    while open_:
        unit = left / sum(weights[s] for s in open_)
        full = {s for s in open_ if weights[s] * unit >= caps[s]}
        if not full:
            return shares | {s: weights[s] * unit for s in open_}
        for s in full:
            shares[s] = float(caps[s])
            left -= caps[s]
        open_ -= full
    return shares


def route_words(
    sizes: dict[tuple, int], quotas: dict, max_copies: int = 2
) -> dict[tuple, float]:
    """Words to take of each pattern so that the sources' quotas are met at the least cost of repetition.

    The k-th reading of a pattern costs k - 1 a word, so the readings are filled
    one after the other, each as far as the quotas allow.  Words that a source
    got earlier may go to another one if it finds others.  Quotas that the
    patterns cannot meet are met as far as they can be.
    """
    members: dict = {s: [] for s in quotas}
    for p in sorted(sizes, key=len):  # words that only one source can use go first
        for s in p:
            members[s].append(p)
    held: dict = {p: {} for p in sizes}  # pattern -> source -> words that it gets from there
    room = dict.fromkeys(sizes, 0.0)
    need = {s: float(q) for s, q in quotas.items()}
    for _ in range(max_copies):
        for p, size in sizes.items():
            room[p] += size
        while _route_more(members, held, room, need):
            pass
    return {p: sum(words.values()) for p, words in held.items()}


def _route_more(members: dict, held: dict, room: dict, need: dict) -> bool:
    """Route words until no source can get more over the present distances; whether any were routed.

    A source's distance is the number of sources that have to give words to
    each other before it is asked to.  Each call raises the distance to the
    next free words, so few calls are needed.
    """
    away = {s: 0 for s, words in need.items() if words > LEAST}
    queue, seen = deque(away), set()
    while queue:
        s = queue.popleft()
        for p in members[s]:
            if p not in seen:
                seen.add(p)
                for other, words in held[p].items():
                    if words > LEAST and other not in away:
                        away[other] = away[s] + 1
                        queue.append(other)

    spent = set()  # sources that find no more words

    def offers(s: object) -> Iterator[tuple]:
        """Where ``s`` can get words: (pattern, source that gives them or None); the same place until it is used up."""
        for p in members[s]:
            while room[p] > LEAST:
                yield p, None
            for other in [o for o in held[p] if away.get(o) == away[s] + 1]:
                while held[p][other] > LEAST and other not in spent:
                    yield p, other
        spent.add(s)

    open_offers = {s: offers(s) for s in away}
    routed = False
    for start in [s for s, steps in away.items() if not steps]:
        s, path = start, []
        while need[start] > LEAST:
            offer = next(open_offers[s], None)
            if offer is None:
                if not path:
                    break
                s = path.pop()[0]
                continue
            path.append((s, *offer))
            if offer[1] is not None:
                s = offer[1]
                continue
            free = offer[0]
            amount = min(need[start], room[free], *(held[p][gives] for _, p, gives in path[:-1]))
            for gets, p, gives in path:
                held[p][gets] = held[p].get(gets, 0.0) + amount
                if gives is not None:
                    held[p][gives] -= amount
            room[free] -= amount
            need[start] -= amount
            s, path, routed = start, [], True
    return routed


def _read_once_more(sized: DataFrame, extra: dict[int, float]) -> dict[int, list[tuple[int, int, float]]]:
    """Ranges of the seeded order that are read once more, near ``extra`` words in each pattern.

    ``sized`` has (pattern, size, rank), rank a seeded hash.  A range (first,
    last, longest) stands for the documents of these ranks with at most
    ``longest`` words.  Documents are taken in the order of rank; one that is
    longer than what is left is passed over, until none fits.  Last, the
    shortest of the others is added where that brings the sum nearer.
    """
    spark = sized.sparkSession
    ranges: dict = {p: [] for p in extra}
    left = {p: words for p, words in extra.items() if words >= 1}
    first = dict.fromkeys(left, LOWEST)
    open_ = set(left)
    while open_:
        gaps = spark.createDataFrame([(p, first[p], left[p]) for p in open_], "pattern long, first long, gap double")
        rest = sized.join(F.broadcast(gaps), "pattern").where("rank >= first AND size <= gap").withColumn(
            "bucket", F.shiftright("rank", BUCKET_SHIFT)
        )
        sums = rest.groupBy("pattern", "gap", "bucket").agg(F.sum("size").alias("words"))
        full = _filled(sums, "bucket", F.lit(0)).collect()
        for r in full:
            if r["stop"] is None:  # all that is short enough fits
                ranges[r["pattern"]].append((first[r["pattern"]], HIGHEST, left[r["pattern"]]))
                left[r["pattern"]] -= r["filled"]
        cut = [(r["pattern"], r["stop"], r["filled"]) for r in full if r["stop"] is not None]
        open_ = set()
        if cut:
            at = spark.createDataFrame(cut, "pattern long, bucket long, before long")
            units = rest.join(F.broadcast(at), ["pattern", "bucket"]).groupBy("pattern", "gap", "before", "rank").agg(
                F.sum("size").alias("words")
            )
            for r in _filled(units, "rank", F.col("before")).collect():
                p = r["pattern"]
                if r["stop"] > LOWEST:
                    ranges[p].append((first[p], r["stop"] - 1, left[p]))
                left[p] -= r["filled"]
                first[p] = r["stop"] + 1
                if left[p] >= 1 and r["stop"] < HIGHEST:
                    open_.add(p)

    short = [(p, ranges[p], words) for p, words in left.items() if words >= 1]
    if short:
        gaps = spark.createDataFrame(short, f"pattern long, {RANGES}, gap double")
        nearer = (
            sized.join(F.broadcast(gaps), "pattern").where("size > 0 AND size < 2 * gap")
            .where(~_within(F.col("ranges"), F.col("rank"), F.col("size")))
            .groupBy("pattern", "gap", "rank").agg(F.sum("size").alias("words"), F.max("size").alias("size"))
            .where("abs(gap - words) < gap")
            .groupBy("pattern").agg(F.min_by(F.struct("rank", "size"), F.struct(F.abs(F.col("gap") - F.col("words")), "rank")).alias("b"))
        )
        for r in nearer.collect():
            ranges[r["pattern"]].append((r["b"]["rank"], r["b"]["rank"], float(r["b"]["size"])))
    return ranges


def _filled(sums: DataFrame, order: str, before: Column) -> DataFrame:
    """Where the running sum of each pattern passes its gap, if it does, and the sum up to there: (pattern, stop, filled)."""
    upto = before + F.sum("words").over(Window.partitionBy("pattern").orderBy(order))
    return sums.withColumn("before", before).withColumn("upto", upto).groupBy("pattern").agg(
        F.min(F.when(F.col("upto") > F.col("gap"), F.col(order))).cast("long").alias("stop"),
        F.greatest(F.max("before"), F.max(F.when(F.col("upto") <= F.col("gap"), F.col("upto")))).cast("long").alias("filled"),
    )


RANGES = "ranges array<struct<first: long, last: long, longest: double>>"


def _within(ranges: Column, rank: Column, size: Column) -> Column:
    return F.exists(ranges, lambda r: rank.between(r["first"], r["last"]) & (size <= r["longest"]))


def _measures(docs: DataFrame, key: str, text: str, sources: str, seed: int) -> list[Column]:
    """Size, sources, pattern and rank of each document; only rows with equal key and text share a rank."""
    kind = docs.schema[sources].dataType.simpleString()
    named = F.col(sources) if kind.startswith("array") else F.array(F.col(sources))
    members = F.array_sort(F.array_distinct(F.when(F.size(named) > 0, named).otherwise(F.array(F.lit(None).cast("string")))))
    return [
        word_count(F.col(text)).alias("size"),
        members.alias("sources"),
        F.xxhash64(F.to_json(members, {"ignoreNullFields": "false"}), F.lit(0)).alias("pattern"),
        F.xxhash64(F.lit(seed), F.col(key), F.col(text)).alias("rank"),
    ]


def _routes(sized: DataFrame, sources: str, share: float, max_copies: int, weights: Callable) -> DataFrame:
    """How the mix reads each pattern: (pattern, source_size, target, base, ranges)."""
    table = sized.groupBy("pattern", "sources").agg(F.sum("size").alias("size")).limit(MAX_PATTERNS + 1).collect()
    if len(table) > MAX_PATTERNS:
        raise ValueError(f"{sources} has over {MAX_PATTERNS} sets of sources; mix by a coarser column")
    sizes = {tuple(r["sources"]): r["size"] for r in table}
    held: dict = defaultdict(int)
    for pattern, size in sizes.items():
        for s in pattern:
            held[s] += size
    given = weights(held)
    targets = capped_shares(share * sum(sizes.values()), given, {s: max_copies * n for s, n in held.items()})
    taken = route_words(sizes, targets, max_copies)

    base = {r["pattern"]: int(taken[tuple(r["sources"])] // r["size"]) if r["size"] else 1 for r in table}
    more = _read_once_more(
        sized, {r["pattern"]: max(0.0, taken[tuple(r["sources"])] - base[r["pattern"]] * r["size"]) for r in table}
    )
    plan = [
        (r["pattern"], sum(held[s] for s in r["sources"]), float(sum(targets[s] for s in r["sources"])),
         base[r["pattern"]], more[r["pattern"]])
        for r in table
    ]
    return sized.sparkSession.createDataFrame(plan, f"pattern long, source_size long, target double, base int, {RANGES}")


def _copies(base: Column, ranges: Column, rank: Column, size: Column) -> Column:
    return base + F.when(_within(ranges, rank, size), 1).otherwise(0)


def mix_sources(
    docs: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    sources: str = "source",
    share: float = 1.5,
    max_copies: int = 2,
    weights: Callable[[Iterable[str | None]], dict[str | None, float]] = cycled_weights,
    seed: int = 20,
) -> DataFrame:
    """How often the mix reads each document: (key, size, source_size, target, copies, taken).

    ``sources`` is a source name or an array of names; null is a source of its
    own, and an empty array counts as null.  The sources share ``share`` times
    the words of all documents by weight, each at most ``max_copies`` times
    its own.  ``source_size`` and ``target`` sum over the sources of the document.
    ``size`` counts words; a null text has none and is copied as its pattern
    is.  Every document has a row, copies 0 included, and reruns with the same
    seed agree.  Rows that repeat both key and text are chosen together.
    """
    sized = stored(docs.select(F.col(key).alias("key"), *_measures(docs, key, text, sources, seed)), "mix-sizes")
    routes = _routes(sized, sources, share, max_copies, weights)
    copies = _copies(F.col("base"), F.col("ranges"), F.col("rank"), F.col("size"))
    return (
        sized.join(F.broadcast(routes), "pattern").withColumn("copies", copies)
        .select(F.col("key").alias(key), "size", "source_size", "target", "copies",
                (F.col("copies") * F.col("size")).cast("long").alias("taken"))
    )


def read_mixed(
    docs: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    sources: str = "source",
    share: float = 1.5,
    max_copies: int = 2,
    weights: Callable[[Iterable[str | None]], dict[str | None, float]] = cycled_weights,
    seed: int = 20,
) -> DataFrame:
    """The rows of ``docs``, each as often as ``mix_sources`` with the same settings reads it.

    Copies are found from the row itself, without a join on ``key``, so null
    and repeated keys are rows like any other.
    """
    sized = stored(docs.select(*_measures(docs, key, text, sources, seed)), "mix-sizes")
    routes = _routes(sized, sources, share, max_copies, weights).select(F.struct("pattern", "base", "ranges").alias("_route"))
    m, route = F.col("_measures"), F.col("_route")
    return (
        docs.withColumn("_measures", F.struct(*_measures(docs, key, text, sources, seed)))
        .join(F.broadcast(routes), m["pattern"] == route["pattern"])
        .withColumn("_copy", F.explode(F.array_repeat(F.lit(1), _copies(route["base"], route["ranges"], m["rank"], m["size"]))))
        .select(*docs.columns)
    )
