"""Exact search for the vectors with the largest inner products, as a Voronoi join.

One more coordinate gives all vectors the same length, so the largest inner
product is the smallest distance. Vectors are grouped into the cells of a few
pivots. Each cell's summary (its radius and the distances of its innermost
members) bounds how far a query's results can lie; a query is copied only to
the cells that reach within its bound, and every cell is solved on its own.
"""

from __future__ import annotations

import dataclasses
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from yoydash.sources.sinks import materialize

#: Vectors and queries that meet in one task at most, about.
BLOCK = 8192

PIVOTS = 32


@dataclasses.dataclass(frozen=True)
class Cells:
    """Pivots with the summaries of their cells; sizes depend on the number of pivots and k alone."""

    pivots: np.ndarray
    length2: float  # the squared length that all vectors are brought to
    radius: np.ndarray
    inner: np.ndarray  # distances of each cell's innermost members, infinite where there are fewer
    parts: np.ndarray  # blocks that each cell is split into

    def needed(self, queries: np.ndarray, k: int) -> np.ndarray:
        """Whether each query has to visit each cell."""
        # The added coordinate of a query is zero.
        to_pivot = distances(queries, self.pivots[:, :-1], np.einsum("ij,ij->i", queries, queries), self.length2)
        reach = np.partition((to_pivot[:, :, None] + self.inner).reshape(len(queries), -1), k - 1, axis=1)[:, k - 1]
        slack = 1e-6 * (1 + to_pivot)  # rounding never excludes a cell
        return (to_pivot - self.radius <= reach[:, None] + slack) & (self.parts > 0)


def distances(rows: np.ndarray, pivots: np.ndarray, rows2: np.ndarray, pivots2: float) -> np.ndarray:
    return np.sqrt(np.maximum(0, rows2[:, None] + pivots2 - 2 * rows @ pivots.T))


def lifted(rows: np.ndarray, length2: float) -> np.ndarray:
    """Rows with the coordinate that brings them to the common length."""
    rest = np.sqrt(np.maximum(0, length2 - np.einsum("ij,ij->i", rows, rows)))
    return np.column_stack([rows, rest])


def unpack(column: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    rows = np.zeros((len(column), width))
    for i, packed in enumerate(column):
        values = np.frombuffer(packed.as_py())
        rows[i, :len(values)] = values
    return rows


def scaled_vectors(vectors: DataFrame, scale: float) -> DataFrame:
    """``vec_id`` and ``packed`` components floor(scale * x); vectors with null or non-finite parts are left out."""
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            packed = []
            for values in batch.column(1):
                row = np.array([np.nan if x is None else x for x in values.as_py() or [None]], np.float64)
                packed.append(np.floor(scale * row).tobytes() if np.isfinite(row).all() else None)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(packed, pa.binary())], names=["vec_id", "packed"])

    return (vectors.select("vec_id", F.col("embedding").cast("array<double>"))
            .mapInArrow(pack, "vec_id long, packed binary").where("packed IS NOT NULL"))


def summarize(scaled: DataFrame, width: int, k: int) -> tuple[DataFrame, Cells]:
    """Each vector's ``cell``, and the summaries of the cells."""
    def squares(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = unpack(batch.column(0), width)
            yield pa.RecordBatch.from_arrays([pa.array([float(np.einsum("ij,ij->i", rows, rows).max(initial=0))])], names=["l"])

    length2 = scaled.select("packed").mapInArrow(squares, "l double").agg(F.max("l")).first()[0] or 0.0
    drawn = scaled.orderBy(F.xxhash64("vec_id"), "vec_id").limit(PIVOTS).select("packed").toArrow()
    pivots = np.unique(lifted(unpack(drawn.column(0), width), length2), axis=0)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = lifted(unpack(batch.column(1), width), length2)
            away = distances(rows, pivots, np.full(len(rows), length2), length2)
            cell = away.argmin(1)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(cell.astype(np.int32)), pa.array(away[np.arange(len(rows)), cell])],
                names=["vec_id", "packed", "cell", "away"])

    placed = scaled.mapInArrow(assign, "vec_id long, packed binary, cell int, away double")
    radius, parts = np.zeros(len(pivots)), np.zeros(len(pivots), int)
    for r in placed.groupBy("cell").agg(F.max("away").alias("radius"), F.count("*").alias("n")).collect():
        radius[r["cell"]], parts[r["cell"]] = r["radius"], -(-r["n"] // BLOCK)
    inner = np.full((len(pivots), k), np.inf)
    nearest = Window.partitionBy("cell").orderBy("away")
    for r in placed.select("cell", "away", F.row_number().over(nearest).alias("n")).where(F.col("n") <= k).collect():
        inner[r["cell"], r["n"] - 1] = r["away"]
    return placed.select("vec_id", "packed", "cell"), Cells(pivots, length2, radius, inner, parts)


def best_in_block(queries: np.ndarray, query_ids: np.ndarray, rows: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Query id, vector id and score of each query's k best rows other than itself, ties to smaller ids."""
    order = np.argsort(ids, kind="stable")
    rows, ids, found = rows[order], ids[order], []
    most = np.abs(rows).max(initial=0) * np.abs(queries).max(initial=0) * rows.shape[1]
    exact = most < 2 ** 53  # whole numbers below it are exact in floating point
    for i in range(0, len(queries), 512):
        part, own = queries[i:i + 512], query_ids[i:i + 512]
        scores = (part @ rows.T).astype(np.int64) if exact else part.astype(np.int64) @ rows.astype(np.int64).T
        itself = ids[None, :] == own[:, None]
        if len(ids) > k and (most + 1) * len(ids) < 2 ** 62:
            keys = np.arange(len(ids)) - scores * len(ids)  # all different, the best and then smallest id first
            keys[itself] = np.iinfo(np.int64).max
            first = np.argpartition(keys, k, axis=1)[:, :k]
        else:
            first = np.lexsort((-scores, itself), axis=1)[:, :k]
        query, column = np.repeat(np.arange(len(part)), first.shape[1]), first.ravel()
        other = ~itself[query, column]
        found.append(np.stack([own[query], ids[column], scores[query, column]])[:, other])
    return np.concatenate(found, axis=1)


def top_inner_products(vectors: DataFrame, is_query: Column, k: int = 5, scale: float = 256) -> DataFrame:
    """The ``k`` best other vectors for each query: ``query_id``, ``rank`` (from 1), ``vec_id``, ``score``.

    The score is the exact inner product of the components floor(scale * x);
    ties go to the smaller ``vec_id``. ``is_query`` picks the queries by
    ``vec_id``. Null vectors and vectors with null or non-finite components
    take no part; shorter vectors count as padded with zeros. Copies are
    results of their own. With fewer than k others, all are returned. Rows
    with a query's own ``vec_id`` are never its results, and rows that repeat
    a ``vec_id`` and its vector count once.
    """
    scaled = materialize(scaled_vectors(vectors, scale).dropDuplicates())
    width = (scaled.agg(F.max(F.length("packed"))).first()[0] or 0) // 8
    placed, cells = summarize(scaled, width, k + 1)
    chosen = scaled.where(is_query)
    query_parts = max(1, -(-chosen.count() // BLOCK))

    def visits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            query, cell = np.nonzero(cells.needed(unpack(batch.column(1), width), k + 1)) if len(batch) else ([], [])
            taken = batch.take(pa.array(query, pa.int64()))
            yield pa.RecordBatch.from_arrays(
                [*taken.columns, pa.array(cell, pa.int32()), pa.array(cells.parts[cell] if len(cell) else [], pa.int32())],
                names=["query_id", "query", "cell", "parts"])

    part = lambda key, n: F.pmod(F.xxhash64(key), n).cast("int")
    asked = (chosen.select("vec_id", "packed").mapInArrow(visits, "query_id long, query binary, cell int, parts int")
             .select("query_id", "query", "cell", part("query_id", F.lit(query_parts)).alias("query_part"),
                     F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part")))
    parts = F.array(*[F.lit(int(n)) for n in cells.parts]) if len(cells.parts) else F.array(F.lit(1))
    held = placed.select("vec_id", "packed", "cell", part("vec_id", F.get(parts, F.col("cell"))).alias("part"),
                         F.explode(F.sequence(F.lit(0), F.lit(query_parts - 1))).alias("query_part"))

    def solve(queries: pa.Table, rows: pa.Table) -> pa.Table:
        found = best_in_block(unpack(queries["query"], width), queries["query_id"].to_numpy(),
                              unpack(rows["packed"], width), rows["vec_id"].to_numpy(), k) \
            if len(queries) and len(rows) else np.empty((3, 0), np.int64)
        return pa.table([pa.array(c, pa.int64()) for c in found], names=["query_id", "vec_id", "score"])

    keys = ["cell", "part", "query_part"]
    local = asked.groupBy(*keys).cogroup(held.groupBy(*keys)).applyInArrow(solve, "query_id long, vec_id long, score long")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (local.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
