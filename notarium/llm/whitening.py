"""Whitening of embeddings by shifted Cholesky QR.

The components of a table of vectors follow from the R factor of its centred rows. That factor is found in
passes over the table, each of which only adds up a small matrix: the rows, made more orthogonal by the
factors so far, are multiplied with themselves, and the Cholesky factor of the result is the next one. A
shift keeps the first factorisation possible where the vectors' spread is very uneven; the passes after it
remove what the shift changed. The covariance itself, which would square that unevenness, is not formed.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from notarium.session import cut_lineage

_PARTIAL_SUMS = 32
_MOST_PASSES = 12


@dataclass(frozen=True)
class Whitening:
    """``n`` vectors with the ``sums`` of their entries; ``components`` holds a unit eigenvector per column.

    ``variances`` are their eigenvalues, largest first, and ``total`` is the sum of all of them. Directions in
    which the vectors do not differ have no component.
    """

    n: int
    sums: np.ndarray
    components: np.ndarray
    variances: np.ndarray
    total: float

    def centred(self, rows: np.ndarray) -> np.ndarray:
        """The rows less their mean, whose whole part is taken off exactly."""
        return (rows - self.sums // self.n) - (self.sums % self.n) / self.n

    def whitened(self, rows: np.ndarray) -> np.ndarray:
        return self.centred(rows) @ self.components / np.sqrt(self.variances)


def _matrix(column: pa.ListArray) -> np.ndarray:
    return column.flatten().to_numpy().reshape(len(column), -1)


def _added_up(vectors: DataFrame, of: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """The sum of ``of(rows)`` over all blocks of rows; the driver adds up a fixed number of partial sums."""

    def total(arrays: Iterator[np.ndarray]) -> Iterator[pa.RecordBatch]:
        result = None
        for array in arrays:
            result = array if result is None else result + array
        if result is not None:
            yield pa.RecordBatch.from_arrays([pa.array([str(result.dtype)]), pa.array([list(result.shape)]), pa.array([result.tobytes()])], ["kind", "shape", "sum"])

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from total(of(_matrix(batch.column(0))) for batch in batches if batch.num_rows)

    parse = lambda kind, shape, data: np.frombuffer(data, kind).reshape(shape)

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from total(parse(*row.values()) for batch in batches for row in batch.to_pylist())

    schema = "kind string, shape array<long>, sum binary"
    found = vectors.select("vector").mapInArrow(blocks, schema).repartition(_PARTIAL_SUMS).mapInArrow(sums, schema).collect()
    return sum(parse(*row) for row in found) if found else np.zeros(0)


def solve_right(rows: np.ndarray, factor: np.ndarray) -> np.ndarray:
    """``rows`` times the inverse of the upper triangular ``factor``, by substitution."""
    solved = np.empty_like(rows)
    for j in range(len(factor)):
        solved[:, j] = (rows[:, j] - solved[:, :j] @ factor[:j, j]) / factor[j, j]
    return solved


def fit_whitening(vectors: DataFrame) -> Whitening | None:
    """Fit on ``vector``, arrays of whole numbers of one length; null without any vectors.

    Every row counts, equal ones too.
    """
    counted = _added_up(vectors, lambda rows: np.concatenate(([len(rows)], rows.sum(axis=0))))
    if not counted.size:
        return None
    n, sums = int(counted[0]), counted[1:]
    whole = Whitening(n, sums, np.eye(len(sums)), np.ones(len(sums)), 0.0)
    factors: list[np.ndarray] = []

    def gram(rows: np.ndarray) -> np.ndarray:
        rows = whole.centred(rows)
        for factor in factors:
            rows = solve_right(rows, factor)
        return rows.T @ rows

    composed, identity = np.eye(len(sums)), np.eye(len(sums))
    for _ in range(_MOST_PASSES):
        product = _added_up(vectors, gram)
        if not product.any():
            break
        values, directions = np.linalg.eigh(product)
        if np.abs(product @ product - product).max() < 1e-13 * len(sums):
            # Rows are orthogonal now, but zero where the vectors do not differ, which the root passes on to R.
            composed = (directions * np.sqrt(np.maximum(values, 0))) @ directions.T @ composed
            break
        shift = 0.0 if factors and values[0] > 1e-8 else 10 * len(sums) * np.finfo(float).eps * np.trace(product)
        factors.append(np.linalg.cholesky(product + shift * identity).T)
        composed = factors[-1] @ composed
    else:
        raise ArithmeticError("the passes do not converge")
    _, singular, components = np.linalg.svd(composed)
    kept = singular > singular[0] * len(sums) * 1e-15 if factors else np.zeros(len(sums), bool)
    variances = singular**2 / n
    return Whitening(n, sums, components[kept].T, variances[kept], float(variances[kept].sum()))


def identity_error(vectors: DataFrame, fitted: Whitening) -> float:
    """How far the covariance of the whitened vectors is from the identity, as its largest entry off."""
    product = _added_up(vectors, lambda rows: fitted.whitened(rows).T @ fitted.whitened(rows))
    return float(np.abs(product / fitted.n - np.eye(len(product))).max(initial=0))


def whiten(vectors: DataFrame, fitted: Whitening) -> DataFrame:
    """(vec_id, deviation, whitened) of every row of (vec_id, vector).

    ``whitened`` has an entry per component. ``deviation`` is the squared distance from the mean times the
    square of ``n``, a whole number.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            rows = _matrix(batch.column("vector"))
            away = rows * fitted.n - fitted.sums
            white = pa.array(list(fitted.whitened(rows)), pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays([batch.column("vec_id"), pa.array((away * away).sum(axis=1)), white], ["vec_id", "deviation", "whitened"])

    return vectors.select(F.col("vec_id").cast("long"), "vector").mapInArrow(run, "vec_id long, deviation long, whitened array<double>")


def whole_vectors(embeddings: DataFrame, steps: int = 256) -> DataFrame:
    """(vec_id, vector) with every entry as a whole number of ``steps`` to the unit, rounded down.

    Rows are left out whose embedding is null or empty or has null, infinite or undefined entries.
    """
    value = F.col("embedding").cast("array<double>")
    finite = F.forall(value, lambda c: F.coalesce(F.abs(c) < float("inf"), F.lit(False)))
    rows = embeddings.select("vec_id", value.alias("embedding")).where(finite & (F.size("embedding") > 0))
    return rows.select("vec_id", F.transform("embedding", lambda c: F.floor(c * steps).cast("long")).alias("vector"))


def whitened_embeddings(spark, data_dir: str, n_components: int = 4) -> DataFrame:
    """The embeddings table along its first components, fitted on its distinct vectors.

    Returns (vec_id, component, n, deviation, whitened, explained, identity_error), a row per vector and
    component; tables without any spread give no rows.
    """
    vectors = cut_lineage(whole_vectors(spark.read.parquet(f"{data_dir}/embeddings.parquet")), "whole-vectors")
    distinct = cut_lineage(vectors.select("vector").distinct(), "distinct-vectors")
    fitted = fit_whitening(distinct)
    if fitted is None:
        fitted = Whitening(1, np.zeros(0, np.int64), np.zeros((0, 0)), np.zeros(0), 0.0)
    first = Whitening(fitted.n, fitted.sums, fitted.components[:, :n_components], fitted.variances[:n_components], fitted.total)
    error = identity_error(distinct, first)
    explained = F.array(*[F.lit(float(v / first.total)) for v in first.variances]).cast("array<double>")
    rows = whiten(vectors, first).select("vec_id", "deviation", F.posexplode("whitened").alias("place", "whitened"))
    return rows.select(
        "vec_id", (F.col("place") + 1).alias("component"), F.lit(first.n).cast("long").alias("n"), "deviation", "whitened",
        F.get(explained, F.col("place")).alias("explained"), F.lit(error).alias("identity_error"),
    )
