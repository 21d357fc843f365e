"""Whiten vectors with an eigendecomposition that is kept up to date row by row.

Every partition keeps the eigenvalues and eigenvectors of what it has read. A
further row, less the mean, is a change of rank one: the new eigenvalues are the
roots of a secular equation, and directions that the row does not touch, or that
share an eigenvalue, drop out of it (deflation). The spectra of two partitions
are combined in the same way, one eigenvector of the second at a time. At last
all vectors are projected on the result once more, and the small eigenproblem of
their covariance there (Rayleigh-Ritz) removes what errors have gathered.
"""

from __future__ import annotations

import dataclasses
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from yoydash.llm.knn_join import scaled_vectors, unpack
from yoydash.sources.sinks import materialize

#: Relative size below which a part of an update, or the distance of two eigenvalues, counts as zero.
TINY = 1e-14

#: Spectra that one task combines.
FAN_IN = 16

SPECTRUM = "part long, n long, state binary"


def secular_roots(poles: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The roots of 1 + sum(weights / (poles - x)), and a matrix of pole j less root i.

    ``poles`` rise strictly and ``weights`` are positive, so one root lies above
    each pole. Each is found as a distance from its nearest pole, by steps that
    replace the sums over the poles on either side with one pole each.
    """
    n = len(poles)
    ends = np.append(poles[1:], poles[-1] + weights.sum())
    middle = (poles + ends) / 2
    right = 1 + (weights / (poles - middle[:, None])).sum(1) < 0
    right[-1] = False
    origin = np.where(right, ends, poles)
    from_origin = poles - origin[:, None]
    left_pole, right_pole = poles - origin, ends - origin
    low, high = np.where(right, middle - origin, left_pole), np.where(right, 0, np.where(np.arange(n) < n - 1, middle - origin, right_pole))
    at = (low + high) / 2
    weights_left = np.tri(n) * weights
    with np.errstate(divide="ignore", invalid="ignore", over="ignore"):
        for _ in range(60):
            near = 1 / (from_origin - at[:, None])
            steep = near * near
            slope, slope_left = steep @ weights, np.einsum("ij,ij->i", steep, weights_left)
            value = 1 + near @ weights
            solved = np.abs(value) <= 4e-15 * (np.abs(near) @ weights + np.abs(at) * slope)
            if solved.all():
                break
            low, high = np.where(value < 0, at, low), np.where(value < 0, high, at)
            a, b = left_pole - at, right_pole - at
            s, t = slope_left * a * a, (slope - slope_left) * b * b
            c = value - s / a - t / b
            p, q = c * (a + b) + s + t, a * b * value
            root = np.sqrt(np.maximum(0, p * p - 4 * c * q))
            step = np.where(p > 0, 2 * q / (p + root), (p - root) / (2 * c))
            moved = at + step
            at = np.where(solved, at, np.where((moved > low) & (moved < high), moved, (low + high) / 2))
    return origin + at, from_origin - at[:, None]


@dataclasses.dataclass
class Spectrum:
    """Number and mean of some rows, and the eigenvalues (rising) and eigenvectors (columns) of their scatter."""

    n: int
    mean: np.ndarray
    values: np.ndarray
    vectors: np.ndarray

    @classmethod
    def empty(cls, width: int) -> Spectrum:
        return cls(0, np.zeros(width), np.zeros(width), np.eye(width))

    def update(self, change: np.ndarray) -> None:
        """Add the outer product of ``change`` with itself to the scatter."""
        z = change @ self.vectors
        scale = max(self.values[-1], z @ z)
        if not scale:
            return
        # Within equal eigenvalues any basis will do: one is turned towards the change, and the others drop out.
        borders = np.flatnonzero(np.diff(self.values) > TINY * scale) + 1
        if len(borders) < len(z) - 1:
            for a, b in zip([0, *borders], [*borders, len(z)]):
                length = np.linalg.norm(z[a:b])
                if b - a > 1 and length:
                    length = np.copysign(length, z[b - 1])
                    mirror = z[a:b].copy()
                    mirror[-1] += length
                    mirror /= np.linalg.norm(mirror)
                    self.vectors[:, a:b] -= np.outer(self.vectors[:, a:b] @ mirror, 2 * mirror)
                    z[a:b] = 0
                    z[b - 1] = -length
        touched = np.flatnonzero(z * z > TINY ** 2 * scale)
        if not len(touched):
            return
        poles = self.values[touched]
        roots, away = secular_roots(poles, z[touched] ** 2)
        # The change that has exactly these roots: with it the new eigenvectors are orthogonal.
        gaps = poles[None, :] - poles[:, None]
        np.fill_diagonal(gaps, 1)
        exact = np.copysign(np.exp((np.log(np.abs(away)).sum(0) - np.log(np.abs(gaps)).sum(0)) / 2), z[touched])
        turn = (exact / away).T
        turn /= np.linalg.norm(turn, axis=0)
        self.values[touched] = roots
        self.vectors[:, touched] = self.vectors[:, touched] @ turn
        order = np.argsort(self.values, kind="stable")
        self.values, self.vectors = self.values[order], self.vectors[:, order]

    def _shift(self, n: int, mean: np.ndarray) -> None:
        """Take in ``n`` rows by their mean alone."""
        away, total = mean - self.mean, self.n + n
        self.update(away * np.sqrt(self.n * n / total))
        self.mean = self.mean + away * (n / total)
        self.n = total

    def add_row(self, row: np.ndarray) -> None:
        self._shift(1, row)

    def combine(self, other: Spectrum) -> None:
        for value, vector in zip(other.values, other.vectors.T):
            if value > 0:
                self.update(np.sqrt(value) * vector)
        self._shift(other.n, other.mean)

    def pack(self) -> bytes:
        return np.concatenate([self.mean, self.values, self.vectors.ravel()]).tobytes()

    @classmethod
    def unpack(cls, n: int, state: bytes, width: int) -> Spectrum:
        numbers = np.frombuffer(state).copy()
        return cls(n, numbers[:width], numbers[width:2 * width], numbers[2 * width:].reshape(width, width))


def combined_spectrum(rows: DataFrame, width: int) -> Spectrum:
    """The spectrum of all rows: one for each partition, combined in groups until one is left."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = Spectrum.empty(width)
        for batch in batches:
            for row in unpack(batch.column(0), width):
                found.add_row(row)
        if found.n:
            yield pa.RecordBatch.from_arrays([pa.array([found.n], pa.int64()), pa.array([found.pack()], pa.binary())], names=["n", "state"])

    def combine(group: pa.Table) -> pa.Table:
        found = Spectrum.empty(width)
        for part in sorted(group.to_pylist(), key=lambda r: r["part"]):
            found.combine(Spectrum.unpack(part["n"], part["state"], width))
        return pa.table({"part": pa.array([group["part"][0].as_py() // FAN_IN], pa.int64()), "n": [found.n], "state": pa.array([found.pack()], pa.binary())})

    spectra = materialize(rows.select("packed").mapInArrow(read, "n long, state binary")
                          .select(F.spark_partition_id().cast("long").alias("part"), "n", "state"))
    while spectra.count() > FAN_IN:
        spectra = materialize(spectra.groupBy(F.floor(F.col("part") / FAN_IN).alias("group")).applyInArrow(combine, SPECTRUM))
    found = Spectrum.empty(width)
    for r in spectra.orderBy("part").collect():
        found.combine(Spectrum.unpack(r["n"], bytes(r["state"]), width))
    return found


def projected_covariance(rows: DataFrame, width: int, mean: np.ndarray, basis: np.ndarray) -> np.ndarray:
    """Covariance of the rows, centred and then projected on the columns of ``basis``."""
    size = basis.shape[1]

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, n = np.zeros((size, size)), 0
        for batch in batches:
            seen = (unpack(batch.column(0), width) - mean) @ basis
            total, n = total + seen.T @ seen, n + len(seen)
        if n:
            yield pa.RecordBatch.from_arrays([pa.array([n], pa.int64()), pa.array([total.ravel()])], names=["n", "products"])

    sums = (rows.select("packed").mapInArrow(project, "n long, products array<double>").select("n", F.posexplode("products"))
            .groupBy("pos").agg(F.sum("col").alias("total"), F.sum("n").alias("n")).collect())
    found = np.zeros(size * size)
    for r in sums:
        found[r["pos"]] = r["total"] / r["n"]
    return found.reshape(size, size)


def whiten(vectors: DataFrame, components: int = 4, scale: float = 256) -> DataFrame:
    """Coordinates of unit variance along the first principal components.

    One row for each vector and component, numbered from 1 by falling variance:
    ``vec_id``, ``component``, the number ``n`` of distinct vectors, the exact
    squared ``deviation`` of n times the vector from the sum of all, the
    coordinate ``whitened``, the share of the variance ``explained``, and the
    ``identity_error``, the largest entry by which the covariance of all
    coordinates differs from the identity.

    Vectors are floor(scale * x). Each distinct one counts once, so copies
    change nothing but get rows of their own. Null vectors and vectors with null
    or non-finite parts are left out; shorter vectors count as padded with
    zeros. A component without variance has null coordinates. ``deviation`` is
    null where it exceeds a long. An empty table gives an empty result; columns
    other than ``vec_id`` and ``embedding`` play no part.

    Every task holds a square matrix of the vectors' width.
    """
    scaled = materialize(scaled_vectors(vectors, scale))
    width = (scaled.agg(F.max(F.length("packed"))).first()[0] or 0) // 8
    distinct = materialize(scaled.select("packed").distinct())

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sums = unpack(batch.column(0), width).astype(np.int64).sum(0)
            yield pa.RecordBatch.from_arrays([pa.array([len(batch)], pa.int64()), pa.array([sums])], names=["n", "sums"])

    totals = (distinct.mapInArrow(add_up, "n long, sums array<long>").select("n", F.posexplode("sums"))
              .groupBy("pos").agg(F.sum("n").alias("n"), F.sum("col").alias("total")).orderBy("pos").collect())
    n, sums = totals[0]["n"] if totals else 0, np.array([r["total"] for r in totals], np.int64)
    kept = min(components, width)
    mean = sums / max(n, 1)

    basis = combined_spectrum(distinct, width).vectors
    basis = np.linalg.qr(basis)[0]
    values, turn = np.linalg.eigh(projected_covariance(distinct, width, mean, basis))
    values, basis = values[::-1], (basis @ turn)[:, ::-1]
    trace, kept_values = values.sum(), values[:kept]
    varied = kept_values > TINY * max(trace, TINY)
    to_white = basis[:, :kept] / np.sqrt(np.where(varied, kept_values, 1))
    off = projected_covariance(distinct, width, mean, to_white[:, varied]) - np.eye(int(varied.sum()))
    identity_error = float(np.abs(off).max(initial=0))
    explained = [float(v / trace) if ok else 0.0 for v, ok in zip(kept_values, varied)]

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = unpack(batch.column(1), width)
            away = n * rows.astype(np.int64) - sums
            fits = np.square(away.astype(float)).sum(1) < 2 ** 63
            white = (rows - mean) @ to_white
            deviation = pa.array(np.repeat(np.square(away).sum(1), kept), mask=~np.repeat(fits, kept))
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.repeat(batch.column(0).to_numpy(), kept)), pa.array(np.tile(np.arange(1, kept + 1, dtype=np.int32), len(rows))),
                 deviation, pa.array(white.ravel(), mask=~np.tile(varied, len(rows)))], names=["vec_id", "component", "deviation", "whitened"])

    return (scaled.mapInArrow(project, "vec_id long, component int, deviation long, whitened double")
            .select("vec_id", "component", F.lit(n).cast("long").alias("n"), "deviation", "whitened",
                    F.get(F.array(*[F.lit(x) for x in explained or [0.0]]), F.col("component") - 1).alias("explained"),
                    F.lit(identity_error).alias("identity_error")))
