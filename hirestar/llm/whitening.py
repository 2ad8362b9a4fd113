"""Whitening of embeddings: uncorrelated components of variance one.

Entries are brought to whole numbers first, so counts, sums and deviations are
exact. Two passes over all vectors give the sums and the centred covariance,
each added up within the tasks before anything is shuffled.

The covariance is a small matrix. It is divided by its spectrum: the polar
factor of the matrix shifted by a value inside the spectrum, found by
dynamically weighted Halley iterations (QDWH), gives the projector onto all
eigenvectors above the shift. It parts the space in two invariant subspaces,
which are divided in the same way until each holds one component. The whitening
matrix is broadcast, and a last pass measures how far the whitened vectors are
from the identity.

Vectors that are null, are empty or hold an entry that is null, not finite or
2^25 or more in size are left out. Where vectors differ in length, those of the most
frequent length are taken. A component without variance has no whitened value.
A deviation too large for 64 bits is null. Ids may repeat or be null.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from hirestar.llm.stored import sliced

SCALE = 64
OFFSET = 1_000_000
COMPONENTS = 32
_LARGEST = float(1 << 25)
_BATCH_ROWS = 2048
_EPS = np.finfo(float).eps


def polar_factor(a: np.ndarray) -> np.ndarray:
    """The orthogonal polar factor of a symmetric matrix, by weighted Halley iterations."""
    x = a / np.linalg.norm(a)
    identity, low = np.eye(len(a)), _EPS
    for _ in range(20):
        # Weights that are best for singular values between ``low`` and 1.
        square = low * low
        d = np.cbrt(4 * (1 - square) / square**2)
        root = np.sqrt(1 + d)
        wa = root + np.sqrt(8 - 4 * d + 8 * (2 - square) / (square * root)) / 2
        wb = (wa - 1) ** 2 / 4
        wc = wa + wb - 1
        q = np.linalg.qr(np.vstack([np.sqrt(wc) * x, identity]))[0]
        new = wb / wc * x + (wa - wb / wc) / np.sqrt(wc) * q[: len(a)] @ q[len(a) :].T
        new = (new + new.T) / 2
        done = np.linalg.norm(new - x) <= np.cbrt(_EPS) * 1e-2 and low > 0.9
        x, low = new, min(low * (wa + wb * square) / (1 + wc * square), 1 - _EPS)
        if done:
            break
    return x


def _divide(a: np.ndarray, scale: float) -> tuple[np.ndarray, int] | None:
    """An orthogonal matrix whose first columns span an invariant subspace of ``a``, and their number.

    None if no shift parts the spectrum: all eigenvalues agree.
    """
    identity, diagonal = np.eye(len(a)), np.sort(np.diag(a))
    middle = len(a) // 2
    candidates = [(diagonal[middle - 1] + diagonal[middle]) / 2, diagonal.mean(), diagonal[-1], diagonal[0]]
    for shift in (c + nudge * scale for nudge in (0, 1e-12, -1e-12, 1e-9, -1e-9) for c in candidates):
        factor = polar_factor(a - shift * identity)
        if np.abs(factor @ factor - identity).max() > 1e-8:
            # An eigenvalue lies on the shift.
            continue
        projector = (identity + factor) / 2
        rank = round(np.trace(projector))
        if 0 < rank < len(a):
            start = np.random.default_rng(rank).standard_normal((len(a), rank))
            for _ in range(2):
                start = np.linalg.qr(projector @ start)[0]
            return np.linalg.qr(projector @ start, mode="complete")[0], rank
    return None


def spectrum(a: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues of a symmetric matrix, falling, and their unit eigenvectors as columns."""
    scale = np.abs(a).max(initial=0)
    vectors = np.eye(len(a))
    open_parts = [(0, len(a))]
    while open_parts:
        start, end = open_parts.pop()
        own = vectors[:, start:end]
        part = own.T @ a @ own
        part = (part + part.T) / 2
        if end - start < 2 or np.abs(part - np.diag(np.diag(part))).max() <= _EPS * scale:
            continue
        divided = _divide(part, scale)
        if divided is None:
            continue
        turn, rank = divided
        vectors[:, start:end] = own @ turn
        open_parts += [(start, start + rank), (start + rank, end)]
    values = np.einsum("ij,ik,kj->j", vectors, a, vectors, optimize=True)
    order = np.argsort(-values, kind="stable")
    return values[order], vectors[:, order]


def _added(batches: Iterator[pa.RecordBatch], kind: str) -> Iterator[pa.RecordBatch]:
    """Adds up the arrays of each key."""
    totals: dict[int, np.ndarray] = {}
    for batch in batches:
        for key, part in zip(batch["key"].to_pylist(), batch["part"].to_pylist(), strict=True):
            totals[key] = totals.get(key, 0) + np.frombuffer(part, kind)
    yield _keyed(totals)


def _keyed(totals: dict[int, np.ndarray]) -> pa.RecordBatch:
    parts = [np.ascontiguousarray(t).tobytes() for t in totals.values()]
    return pa.RecordBatch.from_arrays([pa.array(list(totals), pa.int64()), pa.array(parts, pa.binary())], names=["key", "part"])


def _totals(vectors: DataFrame, partial: Callable[[Iterator[np.ndarray]], dict[int, np.ndarray]], kind: str) -> dict:
    """Sums, by key, of the arrays that ``partial`` gives for the vectors of each task."""

    def parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield _keyed(partial(_entries(b) for b in sliced(batches, _BATCH_ROWS)))

    schema = "key bigint, part binary"
    rows = vectors.select("vector").mapInArrow(parts, schema).repartition("key")
    return {r["key"]: np.frombuffer(r["part"], kind) for r in rows.mapInArrow(lambda b: _added(b, kind), schema).collect()}


def _entries(batch: pa.RecordBatch) -> np.ndarray:
    """The vectors of a batch, all of one length, as whole numbers."""
    flat = batch["vector"].flatten().to_numpy(zero_copy_only=False).astype(float)
    return (np.floor(SCALE * flat).astype(np.int64) + OFFSET).reshape(batch.num_rows, -1)


def usable(embeddings: DataFrame) -> DataFrame:
    """``vec_id`` and ``vector`` of the rows with vectors of finite entries and the most frequent length."""
    vector = embeddings["embedding"]
    finite = F.forall(vector, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < _LARGEST))
    rows = embeddings.select(embeddings["vec_id"], vector.alias("vector")).where((F.size(vector) > 0) & finite)
    length = F.size("vector")
    common = rows.groupBy(length.alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    return rows.where(length == (common["length"] if common else 0))


class Whitening(NamedTuple):
    """What is needed to whiten a vector: ``turn`` has a column for each component."""

    n: int
    sums: np.ndarray
    turn: np.ndarray
    explained: np.ndarray

    def centred(self, x: np.ndarray) -> np.ndarray:
        """n times the distance of whole-number vectors from the mean, exactly."""
        return self.n * x - self.sums

    def apply(self, x: np.ndarray) -> np.ndarray:
        return self.centred(x) / self.n @ self.turn


def _moments(vectors: Iterator[np.ndarray]) -> dict[int, np.ndarray]:
    total = 0
    for x in vectors:
        total = total + np.append(len(x), x.sum(axis=0))
    return {0: total} if np.ndim(total) else {}


def fit(vectors: DataFrame, components: int = COMPONENTS) -> Whitening | None:
    """The whitening of all ``vectors``, or None without any."""
    moments = _totals(vectors, _moments, "<i8").get(0)
    if moments is None:
        return None
    n, sums = int(moments[0]), moments[1:]

    def products(parts: Iterator[np.ndarray]) -> dict[int, np.ndarray]:
        total = np.zeros((len(sums), len(sums)))
        for x in parts:
            centred = (n * x - sums) / n
            total += centred.T @ centred
        return dict(enumerate(total))

    by_row = _totals(vectors, products, "<f8")
    covariance = np.array([by_row[i] for i in range(len(sums))]) / n
    values, axes = spectrum((covariance + covariance.T) / 2)
    values, axes = values[:components], axes[:, :components]
    real = values > max(values[0], 0) * len(sums) * _EPS
    turn = np.where(real, axes / np.sqrt(np.where(real, values, 1)), np.nan)
    spread = np.trace(covariance) or 1.0
    return Whitening(n, sums, turn, np.where(real, values, 0) / spread)


def identity_error(vectors: DataFrame, whitening: Whitening) -> float:
    """The largest entry of the whitened vectors' covariance minus the identity, over components with variance."""
    real = ~np.isnan(whitening.turn[0])

    def products(parts: Iterator[np.ndarray]) -> dict[int, np.ndarray]:
        total = 0
        for x in parts:
            white = whitening.apply(x)[:, real]
            total = total + np.vstack([white.sum(axis=0), white.T @ white])
        return dict(enumerate(total)) if np.ndim(total) else {}

    totals = _totals(vectors, products, "<f8")
    if not real.any():
        return 0.0
    mean, *rows = (totals[i] / whitening.n for i in range(len(totals)))
    return float(np.abs(np.array(rows) - np.outer(mean, mean) - np.eye(len(mean))).max())


def whiten(embeddings: DataFrame) -> DataFrame:
    """A row for each usable vector and component.

    vec_id, component (from 1), n, deviation, whitened, explained and
    identity_error. ``deviation`` sums the squares of n times the distance from
    the mean.
    """
    vectors = usable(embeddings)
    schema = StructType(
        [
            vectors.schema["vec_id"],
            *StructType.fromDDL(
                "component int, n bigint, deviation bigint, whitened double, explained double, identity_error double"
            ),
        ]
    )
    whitening = fit(vectors)
    if whitening is None:
        return embeddings.sparkSession.createDataFrame([], schema)
    error = identity_error(vectors, whitening)
    shared = embeddings.sparkSession.sparkContext.broadcast(whitening)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = shared.value
        width = own.turn.shape[1]
        for batch in sliced(batches, _BATCH_ROWS):
            x = _entries(batch)
            n, white, distance = len(x), own.apply(x).ravel(), own.centred(x)
            too_large = np.square(distance.astype(float)).sum(axis=1) >= 2.0**63
            deviation = pa.array(np.square(distance).sum(axis=1), mask=too_large)
            each = pa.array(np.repeat(np.arange(n), width))
            columns = [
                batch["vec_id"].take(each),
                pa.array(np.tile(np.arange(1, width + 1, dtype=np.int32), n)),
                pa.array(np.full(n * width, own.n)),
                deviation.take(each),
                pa.array(white, mask=np.isnan(white)),
                pa.array(np.tile(own.explained, n)),
                pa.array(np.full(n * width, error)),
            ]
            yield pa.RecordBatch.from_arrays(columns, names=schema.names)

    return vectors.select("vec_id", "vector").mapInArrow(rows, schema)
