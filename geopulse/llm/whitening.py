"""Whitening of embeddings by eigendecompositions that grow one vector at a time.

Each task keeps the mean and the spectrum of the vectors it has seen.  A new
vector changes the scatter matrix by its centred outer product, a rank-one
update: the new eigenvalues are the roots of a secular equation, and
entries that the update barely touches are deflated first.  The spectra of the
tasks are combined in rounds, again by rank-one updates.  The result is only a good basis.
A last pass over all vectors projects the covariance on it (Rayleigh-Ritz),
which gives the components to double precision however the vectors were dealt.

Vectors are put on a grid of integers first, so that sums are exact and
equal vectors count once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geopulse.session import stored


GRID, ORIGIN = 64, 1_000_000
#: Grid steps at which an entry is cut off, so that sums over billions of vectors stay exact.
FARTHEST = 2**31
#: Spectra that one task combines.
FAN_IN = 16
EPS = np.finfo(float).eps
#: Relative step at which a root is taken; eigenvectors stay orthogonal for roots that are a little off.
CLOSE = 1e-12
SPECTRUM = "part long, n long, sums array<long>, values array<double>, vectors array<double>"


def _small_root(a: np.ndarray, b: np.ndarray, c: np.ndarray) -> np.ndarray:
    """The root of c x^2 - a x + b that lies between two poles, without cancellation."""
    root = np.sqrt(np.maximum(a * a - 4 * b * c, 0))
    return np.where(a > 0, 2 * b / (a + root), (a - root) / (2 * c))


def _large_root(a: float, b: float, c: float) -> float:
    """The root beyond both poles."""
    root = np.sqrt(max(a * a - 4 * b * c, 0))
    return (a + root) / (2 * c) if a >= 0 else 2 * b / (a - root)


def secular_roots(poles: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Roots of 1 + sum(weights / (poles - x)), one above each of the rising ``poles``.

    Returns the roots and their distances ``poles[j] - root[i]``, which are
    measured from the nearest pole and so keep their digits.
    """
    k = len(poles)
    if k == 1:
        return poles + weights, -weights[:, None]
    gap = np.append(np.diff(poles), weights.sum())
    middle = gap / 2
    row = np.arange(k)
    term = weights / (poles - poles[:, None] - middle[:, None])
    value = 1 + term.sum(1)
    near = row + ((value < 0) & (row < k - 1))  # the pole that a root is measured from
    low = np.where(near > row, -middle, np.where(value < 0, middle, 0))
    high = np.where(near > row, 0, np.where(value < 0, gap, middle))
    away = poles - poles[near][:, None]
    # The poles on both sides of each root; the last root has both on its left.
    lower = np.minimum(row, max(k - 2, 0))
    upper = np.minimum(lower + 1, k - 1)
    left, right, below = away[row, lower], away[row, upper], np.tri(k)[lower]
    # The start counts both neighbouring poles in full and the others as they stand in the middle.
    after = np.minimum(row + 1, k - 1)
    rest = value - term[row, row] - np.where(after > row, term[row, after], 0)
    own, other = weights, np.where(after > row, weights[after], 0)
    a = np.where(near > row, -rest, rest) * gap + own + other
    x = _small_root(a, np.where(near > row, -other, own) * gap, rest)
    x = np.where((x > low) & (x < high), x, (low + high) / 2)
    for _ in range(60):
        term = weights / (distance := away - x[:, None])
        value = 1 + term.sum(1)
        low, high = np.where(value < 0, x, low), np.where(value < 0, high, x)
        slope = term / distance
        under = (slope * below).sum(1)
        over = slope.sum(1) - under
        d1, d2 = left - x, right - x
        # Where a rational curve with both poles and the same slopes is zero.
        a, b, c = (d1 + d2) * value - d1 * d2 * (under + over), d1 * d2 * value, value - d1 * under - d2 * over
        step = _small_root(a, b, c)
        step[-1] = _large_root(a[-1], b[-1], abs(c[-1]))
        new = x + step
        inside = (new >= low) & (new <= high) & (new != 0)  # 0 is the pole itself
        last, x = x, np.where(inside, new, (low + high) / 2)
        if (np.abs(x - last) <= CLOSE * np.abs(x)).all():
            break
    return poles[near] + x, away - x[:, None]


class Spectrum:
    """The number, sum and scatter of some vectors, the scatter as eigenvalues and eigenvectors."""

    def __init__(self, size: int):
        self.n, self.sums = 0, np.zeros(size, np.int64)
        self.values, self.vectors = np.zeros(size), np.eye(size)

    def add(self, vector: np.ndarray) -> None:
        """Take in one more vector of integers."""
        if self.n:
            self.update((vector * self.n - self.sums) / self.n, self.n / (self.n + 1))
        self.n += 1
        self.sums += vector

    def merge(self, other: Spectrum) -> None:
        """Take in all vectors of another spectrum, one eigenvector at a time."""
        for value, vector in zip(other.values, other.vectors.T, strict=True):
            self.update(vector, value)
        if self.n and other.n:
            self.update(other.sums / other.n - self.sums / self.n, self.n * other.n / (self.n + other.n))
        self.n += other.n
        self.sums += other.sums

    def update(self, vector: np.ndarray, weight: float) -> None:
        """Add ``weight`` times the outer product of ``vector`` to the scatter."""
        z = self.vectors.T @ vector
        weights = weight * z * z
        total = weights.sum()
        if not total > 0:
            return
        least = 8 * EPS * max(self.values[-1], total)
        live = np.flatnonzero(np.sqrt(weights * total) > least)
        live = self._deflate(z, live, least)
        poles = self.values[live]
        with np.errstate(all="ignore"):
            roots, distance = secular_roots(poles, weight * z[live] ** 2)
            # The entries for which these roots are exact; they keep the new eigenvectors orthogonal.
            apart = poles[:, None] - poles
            np.fill_diagonal(apart, 1)
            entries = np.sqrt(np.abs(np.prod(-distance / apart, axis=0))) * np.sign(z[live])
            turned = entries / distance
            turned /= np.linalg.norm(turned, axis=1)[:, None]
        self.vectors[:, live] = self.vectors[:, live] @ turned.T
        self.values[live] = roots
        order = np.argsort(self.values, kind="stable")
        self.values, self.vectors = self.values[order], self.vectors[:, order]

    def _deflate(self, z: np.ndarray, live: np.ndarray, least: float) -> np.ndarray:
        """Turn eigenvectors of equal eigenvalues so that one of them takes the whole update."""
        close = np.diff(self.values[live]) <= least
        if not close.any():
            return live
        kept = []
        for same in np.split(live, np.flatnonzero(~close) + 1):
            if len(same) > 1:
                mirror = z[same].copy()
                whole = -np.copysign(np.linalg.norm(mirror), mirror[-1])
                mirror[-1] -= whole
                mirror /= np.linalg.norm(mirror)
                self.vectors[:, same] -= 2 * np.outer(self.vectors[:, same] @ mirror, mirror)
                z[same] = 0
                z[same[-1]] = whole
            kept.append(same[-1])
        return np.array(kept)

    def row(self, part: int) -> pd.DataFrame:
        """One row of the table of spectra."""
        return pd.DataFrame(
            {"part": [part], "n": [self.n], "sums": [self.sums], "values": [self.values], "vectors": [self.vectors.ravel()]}
        )

    @classmethod
    def of(cls, row) -> Spectrum:
        own = cls(len(row["sums"]))
        own.n, own.sums, own.values = int(row["n"]), np.array(row["sums"], np.int64), np.array(row["values"])
        own.vectors = np.array(row["vectors"]).reshape(len(own.sums), -1)
        return own


def grid_codes(vector: Column) -> Column:
    """A vector as integers ``floor(64 * entry) + 1000000``."""

    def code(entry: Column) -> Column:
        step = F.least(F.greatest(entry.cast("double") * GRID, F.lit(float(-FARTHEST))), F.lit(float(FARTHEST)))
        return F.floor(step) + ORIGIN

    return F.transform(vector, code)


def _matrix(batch: pa.RecordBatch) -> np.ndarray:
    codes = batch.column("codes").flatten().to_numpy(zero_copy_only=False)
    return codes.reshape(batch.num_rows, -1)


def _centred(codes: np.ndarray, n: int, sums: np.ndarray) -> np.ndarray:
    """``n`` times the distance of each vector from the mean, exactly."""
    return codes * n - sums


def fit_spectrum(distinct: DataFrame) -> Spectrum | None:
    """The spectrum of a table of integer vectors ``codes`` of one length; None without rows."""

    def grow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = None
        for batch in batches:
            for vector in _matrix(batch) if batch.num_rows else ():
                own = own or Spectrum(len(vector))
                own.add(vector)
        if own:
            yield from pa.Table.from_pandas(own.row(TaskContext.get().partitionId()), preserve_index=False).to_batches()

    def combine(rows: pd.DataFrame) -> pd.DataFrame:
        first, *others = map(Spectrum.of, rows.sort_values("part").to_dict("records"))
        for other in others:
            first.merge(other)
        return first.row(int(rows["part"].min()) // FAN_IN)

    spectra = stored(distinct.mapInArrow(grow, SPECTRUM), "spectra")
    left = spectra.agg(F.max("part")).first()[0]
    if left is None:
        return None
    while left > 0:  # part numbers shrink to one
        spectra = spectra.groupBy(F.floor(F.col("part") / FAN_IN)).applyInPandas(combine, SPECTRUM)
        left //= FAN_IN
    return Spectrum.of(spectra.first().asDict())


def _summed(distinct: DataFrame, of_rows, size: int) -> np.ndarray:
    """The sum over all rows of ``codes`` of what ``of_rows`` makes of a batch: ``size`` numbers."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size)
        for batch in batches:
            if batch.num_rows:
                total += of_rows(_matrix(batch)).ravel()
        yield pa.RecordBatch.from_pydict({"cell": np.arange(size, dtype=np.int32), "part": total})

    cells = distinct.mapInArrow(add, "cell int, part double").groupBy("cell").agg(F.sum("part").alias("whole"))
    return np.array([r["whole"] for r in cells.orderBy("cell").collect()])


def whiten(rows: DataFrame, key: str, vector: str, components: int = 16) -> DataFrame:
    """Whitened components of each vector: (key, component, n, deviation, whitened, explained, identity_error).

    The components are the eigenvectors of the covariance of the ``n`` distinct vectors, numbered from 1 by
    falling eigenvalue.  ``deviation`` is the exact squared distance from the mean times n squared,
    null beyond a long.  ``identity_error`` tells how far the whitened vectors' covariance is from the identity.

    Vectors that are null, empty or hold null or non-finite entries are left out, as are those of
    another length than most (the longer one among equally many).  Repeated rows and null keys are each returned, and
    only ``key`` and ``vector`` are read.  A component without variance is 0 for all rows.  Without vectors
    there are no rows.  An update costs the cube of the length, in time, and the square, in memory.
    """
    entry_bad = lambda e: e.isNull() | F.isnan(e) | (F.abs(e) == float("inf"))
    usable = F.col(vector).isNotNull() & (F.size(vector) > 0) & ~F.exists(vector, entry_bad)
    coded = rows.where(usable).select(F.col(key).alias("key"), grid_codes(F.col(vector)).alias("codes"))
    lengths = coded.groupBy(F.size("codes").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    kind = rows.schema[key].dataType.simpleString()
    schema = f"key {kind}, component int, n long, deviation long, whitened double, explained double, identity_error double"
    if lengths is None:
        return rows.sparkSession.createDataFrame([], schema).withColumnRenamed("key", key)
    size = lengths["size"]
    coded = coded.where(F.size("codes") == size)
    distinct = stored(coded.select("codes").distinct(), "distinct-vectors")

    spectrum = fit_spectrum(distinct)
    n, sums = spectrum.n, spectrum.sums
    basis = np.linalg.qr(spectrum.vectors)[0]

    def projected(codes: np.ndarray) -> np.ndarray:
        at = _centred(codes, n, sums) / n @ basis
        return at.T @ at

    covariance = _summed(distinct, projected, size * size).reshape(size, size) / n
    values, turn = np.linalg.eigh((covariance + covariance.T) / 2)
    count = min(components, size)
    values, turn, trace = values[::-1][:count], turn[:, ::-1][:, :count], covariance.trace()
    solid = values > size * EPS * max(values[0], 0)
    scale = np.where(solid, 1 / np.sqrt(np.where(solid, values, 1)), 0)
    white = basis @ turn * scale
    explained = np.where(solid, values, 0) / (trace or 1)

    def spread(codes: np.ndarray) -> np.ndarray:
        at = _centred(codes, n, sums) / n @ white
        return np.vstack([at.T @ at, at.sum(0)])

    found = _summed(distinct, spread, count * count + count).reshape(count + 1, count) / n
    error = float(np.abs(found[:-1] - np.outer(found[-1], found[-1]) - np.eye(count)).max())

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            away = _centred(_matrix(batch), n, sums)
            fits = (away.astype(float) ** 2).sum(1) < 2.0**63
            squares = np.where(fits, (np.where(fits[:, None], away, 0) ** 2).sum(1), 0)
            at = np.repeat(np.arange(batch.num_rows), count)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("key").take(pa.array(at)),
                    pa.array(np.tile(np.arange(1, count + 1, dtype=np.int32), batch.num_rows)),
                    pa.array(np.full(len(at), n)),
                    pa.array(squares[at], mask=~fits[at]),
                    pa.array((away / n @ white).ravel()),
                    pa.array(np.tile(explained, batch.num_rows)),
                    pa.array(np.full(len(at), error)),
                ],
                ["key", "component", "n", "deviation", "whitened", "explained", "identity_error"],
            )

    return coded.mapInArrow(project, schema).withColumnRenamed("key", key)
