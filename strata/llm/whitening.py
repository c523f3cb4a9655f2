"""Whiten embeddings by an incremental eigendecomposition of their covariance.

Vectors are put on a grid of whole numbers, so that repeated vectors are exactly equal
and sums exact in any order.  Every task keeps the mean, eigenvalues and eigenvectors of
the vectors it has seen.  New vectors enter as centred rank-one updates: the new
eigenvalues are the roots of a secular equation, one between each two old ones, and
directions that an update does not touch are deflated.  The spectra of the tasks are
combined in the same way, one eigenvector of the other at a time.  A last pass over all
vectors expresses the covariance in the axes found and diagonalises it there
(Rayleigh-Ritz), which removes the rounding errors of the updates.

Only matrices of the size of one vector squared leave a task.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from strata.llm.tables import read, saved

# Parts combined by one task.
FAN_IN = 16
ENTRIES_A_BLOCK = 1 << 20
LARGEST_ENTRY = float(1 << 40)
_EPS = np.finfo(float).eps
_PARTS = "n long, sums array<long>, values array<double>, axes array<double>"
_PART_TYPES = pa.schema({"n": pa.int64(), "sums": pa.list_(pa.int64()), "values": pa.list_(pa.float64()), "axes": pa.list_(pa.float64())})


def secular_roots(values: np.ndarray, z: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues of ``diag(values) + z z'`` and each one's distance from every value.

    ``values`` rise strictly and no ``z`` is 0.  One root lies after each value.  It is
    sought by halving, as a distance from the nearer of its two neighbours."""
    gaps = np.append(np.diff(values), z @ z)
    middle = values + gaps / 2
    right = 1 + ((z * z) / (values - middle[:, None])).sum(axis=1) < 0
    right[-1] = False
    start = values[np.arange(len(values)) + right]
    away = values - start[:, None]
    low, high = np.where(right, -gaps / 2, 0.0), np.where(right, 0.0, gaps / 2)
    high[-1] = gaps[-1]
    for _ in range(64):
        half = (low + high) / 2
        with np.errstate(divide="ignore", invalid="ignore"):
            above = 1 + ((z * z) / (away - half[:, None])).sum(axis=1) > 0
        low, high = np.where(above, low, half), np.where(above, half, high)
    root = np.where(right, low, high)
    return start + root, root[:, None] - away


def rank_one(values: np.ndarray, axes: np.ndarray, step: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues (rising) and eigenvectors (columns) after adding ``step step'``."""
    z = axes.T @ step
    size = z @ z
    if size == 0:
        return values, axes
    near = 8 * _EPS * max(values[-1], size)
    # Equal eigenvalues: turn their axes so that the update touches only the last.
    edges = np.flatnonzero(np.diff(values) > near) + 1
    for lo, hi in zip([0, *edges], [*edges, len(values)]):
        if hi - lo > 1 and (length := np.linalg.norm(z[lo:hi])) > 0:
            mirror = z[lo:hi].copy()
            mirror[-1] += np.copysign(length, mirror[-1])
            mirror /= np.linalg.norm(mirror)
            turned = axes[:, lo:hi] - 2 * np.outer(axes[:, lo:hi] @ mirror, mirror)
            axes = np.concatenate([axes[:, :lo], turned, axes[:, hi:]], axis=1)
            z[lo:hi] = np.append(np.zeros(hi - lo - 1), -np.copysign(length, z[hi - 1]))
    moved = np.abs(z) > 8 * _EPS * np.sqrt(size)
    old, part = values[moved], z[moved]
    roots, away = secular_roots(old, part)
    # The update that has exactly these roots gives orthogonal eigenvectors.
    between = old - old[:, None]
    np.fill_diagonal(between, 1.0)
    exact = np.exp((np.log(np.maximum(np.abs(away), 1e-300)).sum(axis=0) - np.log(np.abs(between)).sum(axis=0)) / 2)
    turn = np.copysign(exact, part) / np.where(away == 0, 1e-300, away)
    turn /= np.linalg.norm(turn, axis=1)[:, None]
    values, axes = values.copy(), axes.copy()
    values[moved], axes[:, moved] = roots, axes[:, moved] @ turn.T
    order = np.argsort(values, kind="stable")
    return values[order], axes[:, order]


class Spectrum:
    """Number and exact sums of the vectors seen, and the eigenvalues and eigenvectors
    of their scatter about the mean."""

    def __init__(self, n: int, sums: np.ndarray, values: np.ndarray, axes: np.ndarray):
        self.n, self.sums, self.values, self.axes = n, sums, values, axes

    @classmethod
    def empty(cls, size: int) -> Spectrum:
        return cls(0, np.zeros(size, dtype=np.int64), np.zeros(size), np.eye(size))

    @classmethod
    def of(cls, row: dict) -> Spectrum:
        size = len(row["sums"])
        return cls(row["n"], np.array(row["sums"]), np.array(row["values"]), np.array(row["axes"]).reshape(size, size))

    def row(self) -> tuple:
        return self.n, self.sums, self.values, self.axes.ravel()

    def _add(self, n: int, sums: np.ndarray, steps: np.ndarray) -> None:
        """Add ``n`` vectors whose scatter is the sum of the ``steps``' squares."""
        if self.n:
            whole, rest = np.divmod(self.sums, self.n)
            other, left = np.divmod(sums, n)
            apart = (whole - other) + (rest / self.n - left / n)
            steps = np.vstack([steps, apart * np.sqrt(self.n / (self.n + n) * n)])
        for step in steps:
            self.values, self.axes = rank_one(self.values, self.axes, step)
        self.n, self.sums = self.n + n, self.sums + sums

    def add_vectors(self, vectors: np.ndarray) -> None:
        """Many vectors enter as the rows of their triangular factor, which have the
        same scatter and are no more than a vector has entries."""
        sums = vectors.sum(axis=0)
        steps = centred(vectors, len(vectors), sums)
        self._add(len(vectors), sums, np.linalg.qr(steps, mode="r") if len(steps) > len(sums) else steps)

    def add_spectrum(self, other: Spectrum) -> None:
        self._add(other.n, other.sums, (other.axes * np.sqrt(np.maximum(other.values, 0))).T)


def centred(vectors: np.ndarray, n: int, sums: np.ndarray) -> np.ndarray:
    """Vectors less the mean ``sums / n``, without losing digits to a large mean."""
    whole, rest = np.divmod(sums, n)
    return (vectors - whole) - rest / n


def _blocks(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    rows = max(1, ENTRIES_A_BLOCK // size)
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            part = batch.slice(start, rows)
            yield part, part.column("x").flatten().to_numpy(zero_copy_only=False).reshape(-1, size)


def _folded(parts: DataFrame, combine: Callable[[list[dict]], tuple]) -> Row:
    """Combine the parts of all tasks, a few in each task at a time, to a single one."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = [row for batch in batches for row in batch.to_pylist()]
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array([v], type=f.type) for v, f in zip(combine(rows), _PART_TYPES)], schema=_PART_TYPES)

    parts = saved(parts, "spectra")
    while (count := parts.count()) > 1:
        parts = saved(parts.repartition(-(-count // FAN_IN)).mapInArrow(run, _PARTS), "spectra")
    return parts.first()


def find_spectrum(vectors: DataFrame, size: int) -> Spectrum:
    """Spectrum of the whole-number vectors ``x``, from rank-one updates in every task."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        spectrum = Spectrum.empty(size)
        for _, block in _blocks(batches, size):
            spectrum.add_vectors(block)
        if spectrum.n:
            yield pa.RecordBatch.from_arrays([pa.array([v], type=f.type) for v, f in zip(spectrum.row(), _PART_TYPES)], schema=_PART_TYPES)

    def combine(rows: list[dict]) -> tuple:
        first, *others = map(Spectrum.of, rows)
        for other in others:
            first.add_spectrum(other)
        return first.row()

    return Spectrum.of(_folded(vectors.select("x").mapInArrow(run, _PARTS), combine).asDict())


def covariance(vectors: DataFrame, n: int, sums: np.ndarray, axes: np.ndarray) -> np.ndarray:
    """Covariance of the vectors ``x`` along ``axes`` (columns), in one pass over them."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((axes.shape[1],) * 2)
        for _, block in _blocks(batches, len(sums)):
            seen = centred(block, n, sums) @ axes
            total += seen.T @ seen
        yield pa.RecordBatch.from_arrays([pa.array([v], type=f.type) for v, f in zip((0, [], [], total.ravel()), _PART_TYPES)], schema=_PART_TYPES)

    combine = lambda rows: (0, [], [], np.sum([row["axes"] for row in rows], axis=0))
    total = _folded(vectors.select("x").mapInArrow(run, _PARTS), combine).axes
    return np.array(total).reshape((axes.shape[1],) * 2) / n


def deviations(vectors: np.ndarray, n: int, sums: np.ndarray) -> list[int | None]:
    """Sum of ``(n x - sums) ** 2`` over each vector, exactly; None beyond 64 bits."""
    whole, rest = np.divmod(sums, n)
    apart = vectors - whole
    largest = n * (int(np.abs(apart).max()) + 1)
    if len(sums) * largest**2 < 1 << 63:
        return ((apart * n - rest) ** 2).sum(axis=1).tolist()
    found = ((apart.astype(object) * n - rest.astype(object)) ** 2).sum(axis=1)
    return [v if v < 1 << 63 else None for v in found]


def whiten(vectors: DataFrame, steps: int = 64, shift: int = 1_000_000, components: int = 16) -> DataFrame:
    """Project vectors on the main axes of their covariance, scaled to unit variance.

    ``vectors`` has ``vec_id`` (whole number) and ``embedding`` (array of numbers); other
    columns are ignored.  An entry ``c`` becomes the whole number
    ``floor(steps * c) + shift``.  Mean and covariance are those of the distinct vectors.
    Returns one row per vector and component: ``vec_id``, ``component`` (from 1, largest
    variance first), ``n`` (distinct vectors), ``deviation`` (squared distance from the
    mean times ``n`` squared, exact; null beyond 64 bits), ``whitened``, ``explained``
    (share of all variance) and ``identity_error`` (largest absolute entry of the
    whitened vectors' covariance less the identity).

    Left out are vectors that are null or empty or hold a null, a number that is not
    finite or one beyond 2**40, and those of another length than most.  Components
    without variance are not returned, so equal vectors and a single one give no rows;
    nor does an empty table.  Repeated rows and ids are returned as often as given.
    """
    entry = lambda c: c.cast("double")
    usable = F.forall("embedding", lambda c: F.coalesce(F.abs(entry(c)) <= LARGEST_ENTRY, F.lit(False)))
    grid = F.transform("embedding", lambda c: F.floor(entry(c) * float(steps)).cast("long") + shift)
    points = vectors.where(usable & (F.size("embedding") > 0)).select(F.col("vec_id").cast("long").alias("vec_id"), grid.alias("x"))
    points = saved(points, "grid-vectors")
    schema = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"
    sizes = points.groupBy(F.size("x").alias("size")).count().orderBy(F.desc("count"), "size").first()
    if sizes is None:
        return vectors.sparkSession.createDataFrame([], schema)
    size = sizes["size"]
    points = points.where(F.size("x") == size)
    fit = saved(points.select("x").distinct(), "distinct-vectors")
    found = find_spectrum(fit, size)
    n, sums = found.n, found.sums
    axes = np.linalg.qr(found.axes)[0]
    values, turn = np.linalg.eigh(covariance(fit, n, sums, axes))
    values, axes = values[::-1], (axes @ turn)[:, ::-1]
    kept = min(components, int((values > size * _EPS * max(values[0], 1.0)).sum()))
    if not kept:
        return vectors.sparkSession.createDataFrame([], schema)
    scaled = axes[:, :kept] / np.sqrt(values[:kept])
    error = float(np.abs(covariance(fit, n, sums, scaled) - np.eye(kept)).max())
    explained = values[:kept] / values.sum()
    names = [field.split()[0] for field in schema.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, block in _blocks(batches, size):
            rows = len(block)
            far = pa.array(deviations(block, n, sums), type=pa.int64())
            each = pa.array(np.repeat(np.arange(rows), kept))
            whitened = (centred(block, n, sums) @ scaled).ravel()
            columns = [
                part.column("vec_id").take(each),
                pa.array(np.tile(np.arange(1, kept + 1, dtype=np.int32), rows)),
                pa.array(np.full(rows * kept, n)),
                far.take(each),
                pa.array(whitened),
                pa.array(np.tile(explained, rows)),
                pa.array(np.full(rows * kept, error)),
            ]
            yield pa.RecordBatch.from_arrays(columns, names=names)

    return points.mapInArrow(run, schema)


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The embeddings table whitened along its 16 main axes."""
    return whiten(read(spark, folder, "embeddings"))
