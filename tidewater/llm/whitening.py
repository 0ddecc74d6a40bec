"""Whitening of embeddings: their principal components, each scaled to variance 1.

Vectors are rounded to whole numbers of 1/256, so that sums are exact and equal
vectors are found. Each distinct vector counts once: a vector that fills a third of
the table doesn't bend the components. Spark adds up means and covariances; only the
covariance, whose size depends on the vectors' length alone, is solved on the driver.
Its eigenvectors are found in single precision, which is fast, and then corrected by
matrix products in higher precision until they stop moving.

Odd input: rows are left out if their vector is missing, holds a missing or non-finite
entry, or has another length than most vectors (of two lengths as frequent, the longer
counts). Entries beyond what a long can hold are set to its limit. ``deviation`` is NULL where
it exceeds a long. Directions without variance can't be scaled: their
``whitened`` is NULL. Repeated ids keep their rows, and further columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.session import read_table, run_folder, write_table

STEPS = 256
COMPONENTS = 4
# A component counts as without variance below this share of the largest one's.
NO_VARIANCE = 1e-13
# Rows of a table that are turned into one matrix at a time.
BLOCK_ROWS = 4096


def _whole_steps(vectors: pd.Series, length: int) -> np.ndarray:
    """Vectors as a matrix of whole steps."""
    entries = np.concatenate(vectors.to_numpy()).astype(np.float64) if len(vectors) else np.empty(0)
    steps = np.floor(STEPS * np.clip(entries, -(2.0**62) / STEPS, 2.0**62 / STEPS))
    return steps.astype(np.int64).reshape(len(vectors), length)


def usable_vectors(rows: DataFrame, vector: str = "embedding") -> tuple[DataFrame, int]:
    """Rows with a whole, finite vector of the usual length, and that length (0: no rows)."""
    entry = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))
    whole = rows.where(F.col(vector).isNotNull() & F.forall(vector, entry))
    lengths = whole.groupBy(F.size(vector).alias("length")).count()
    usual = lengths.orderBy(F.desc("count"), F.desc("length")).first()
    length = usual.length if usual else 0
    return whole.where(F.size(vector) == length), length


def _blocks(batches: Iterator[pd.DataFrame], length: int) -> Iterator[np.ndarray]:
    for batch in batches:
        for at in range(0, len(batch), BLOCK_ROWS):
            part = batch.x[at : at + BLOCK_ROWS]
            yield np.frombuffer(b"".join(part), dtype=np.int64).reshape(len(part), length)


def distinct_steps(rows: DataFrame, length: int, vector: str = "embedding") -> DataFrame:
    """``x``: each distinct vector once, as whole steps in the bytes of longs."""

    def encode(batches):
        for batch in batches:
            yield pd.DataFrame({"x": [v.tobytes() for v in _whole_steps(batch[vector], length)]})

    return rows.select(vector).mapInPandas(encode, "x binary").distinct()


def sums(distinct: DataFrame, length: int) -> tuple[int, np.ndarray]:
    """Number of vectors and their exact sums by dimension."""

    def add(batches):
        n, total = 0, np.zeros(length, dtype=object)
        for x in _blocks(batches, length):
            n += len(x)
            # Halves of 32 bits can't overflow while a block is added up.
            total += (x >> 32).sum(0).astype(object) * 2**32 + (x & 0xFFFFFFFF).sum(0).astype(object)
        yield pd.DataFrame({"i": range(length + 1), "total": [str(v) for v in [n, *total]]})

    parts = distinct.mapInPandas(add, "i int, total string")
    totals = parts.groupBy("i").agg(F.sum(F.col("total").cast("decimal(38,0)")).alias("total")).orderBy("i").collect()
    values = [int(r.total) for r in totals] or [0] * (length + 1)
    return values[0], np.array(values[1:], dtype=object)


def covariance(distinct: DataFrame, mean: np.ndarray, project: np.ndarray | None = None) -> np.ndarray:
    """Covariance of the vectors, or of their projections; centred before multiplying.

    Every task adds up one matrix, and Spark adds those up row by row.
    """
    length, size = len(mean), len(mean) if project is None else project.shape[1]

    def add(batches):
        n, total = 0, np.zeros((size, size))
        for x in _blocks(batches, length):
            centred = x - mean
            if project is not None:
                centred = centred @ project
            n += len(x)
            total += centred.T @ centred
        yield pd.DataFrame({"i": range(size), "n": n, "products": list(total)})

    def merge(parts):
        return pd.DataFrame({"i": [parts.i[0]], "n": [parts.n.sum()], "products": [np.sum(np.stack(parts.products), axis=0)]})

    schema = "i int, n long, products array<double>"
    rows = distinct.mapInPandas(add, schema).groupBy("i").applyInPandas(merge, schema).orderBy("i").collect()
    return np.array([r.products for r in rows]) / rows[0].n


def _clusters(values: np.ndarray, gap: float) -> list[slice]:
    """Runs of falling ``values`` whose neighbours are at most ``gap`` apart."""
    cuts = [0, *(np.flatnonzero(values[:-1] - values[1:] > gap) + 1), len(values)]
    return [slice(a, b) for a, b in zip(cuts, cuts[1:])]


def _orthogonal(x: np.ndarray) -> np.ndarray:
    """Nearly orthogonal unit columns made orthogonal to full precision, by products alone."""
    for _ in range(4):
        x = 1.5 * x - 0.5 * (x @ (x.T @ x))
    return x


def refined_eigenvectors(matrix: np.ndarray, most_rounds: int = 20) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues, largest first, and unit eigenvectors of a symmetric matrix.

    Starts from single precision. Each round measures in extended precision how far the
    vectors are from orthogonal and from diagonalising the matrix, and corrects both at
    once (Ogita and Aishima). The correction divides by the distance of two eigenvalues,
    so vectors whose eigenvalues lie too close together are first told apart by solving
    the small problem they span, with their common eigenvalue taken off.
    """
    scale = np.abs(matrix).max()
    if not scale:
        return np.zeros(len(matrix)), np.eye(len(matrix))
    a = matrix.astype(np.longdouble) / scale
    x = np.linalg.eigh(a.astype(np.float32))[1][:, ::-1].astype(np.longdouble)
    eye, last = np.eye(len(a)), np.inf
    for _ in range(most_rounds):
        inner = x.T @ a @ x
        order = np.argsort(-np.diag(inner), kind="stable")
        x, inner = x[:, order], inner[np.ix_(order, order)]
        off_unit = eye - x.T @ x
        values = np.diag(inner) / (1 - np.diag(off_unit))
        error = np.abs(inner - np.diag(values)).sum(1).max() + np.abs(off_unit).sum(1).max()
        # Closer than this, eigenvalues can't be told apart yet, or not at all in a matrix of doubles.
        least = max(2 * float(error), 1e-15)
        close = [c for c in _clusters(values, least) if c.stop - c.start > 1]
        for c in close:
            basis = _orthogonal(x[:, c])
            inside = basis.T @ (a @ basis) - values[c].mean() * np.eye(basis.shape[1])
            size = np.abs(inside).max()
            x[:, c] = basis @ np.linalg.eigh((inside / size if size else inside).astype(np.float64))[1][:, ::-1]
        if close:
            off_unit, inner = eye - x.T @ x, x.T @ a @ x
            values = np.diag(inner) / (1 - np.diag(off_unit))
        gaps = values[None, :] - values[:, None]
        apart = np.abs(gaps) > least
        step = np.where(apart, (inner + values[None, :] * off_unit) / np.where(apart, gaps, 1), off_unit / 2)
        x = x + x @ step
        moved = float(np.abs(step).max())
        if moved < 1e-17 or (moved < 1e-10 and moved >= last):
            break
        last = moved
    x = _orthogonal(x)
    x = x / np.sqrt((x * x).sum(0))
    values = ((a @ x) * x).sum(0)
    order = np.argsort(-values, kind="stable")
    return (values[order] * scale).astype(np.float64), x[:, order].astype(np.float64)


def whiten(rows: DataFrame, components: int = COMPONENTS, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """One row for each usable vector and each of its first ``components`` components.

    Returns the key, ``component`` (from 1, by falling variance), ``n`` distinct vectors,
    ``deviation`` (exact squared distance from the mean, times n squared), ``whitened``,
    ``explained`` (share of the variance) and ``identity_error``: how far the covariance of
    the whitened distinct vectors is from the identity, measured on those vectors.
    """
    schema = f"{key} {rows.schema[key].dataType.simpleString()}, component int, n long, deviation long, whitened double, explained double, identity_error double"
    usable, length = usable_vectors(rows.select(key, vector), vector)
    if not length:
        return rows.sparkSession.createDataFrame([], schema)
    distinct = write_table(distinct_steps(usable, length, vector), run_folder(rows.sparkSession, "distinct-vectors"))
    n, total = sums(distinct, length)
    mean = np.array([float(t // n) + float(t % n) / n for t in total])
    values, vectors = refined_eigenvectors(covariance(distinct, mean))
    values, shares = values[:components], values[:components] / max(values.sum(), np.finfo(float).tiny)
    scaled = values > NO_VARIANCE * values[0]
    project = np.where(scaled, vectors[:, :components] / np.sqrt(np.where(scaled, values, 1)), np.nan)
    error = None
    if scaled.any():
        found = covariance(distinct, mean, project[:, scaled])
        error = float(np.abs(found - np.eye(len(found))).max())
    # Whole numbers that wrap around still give the exact result if that fits a long.
    wrapped = np.array([(int(t) + 2**63) % 2**64 - 2**63 for t in total], dtype=np.int64)

    def apply(batches):
        count = len(values)
        for batch in batches:
            for at in range(0, len(batch), BLOCK_ROWS):
                part = batch[at : at + BLOCK_ROWS]
                x = _whole_steps(part[vector], length)
                centred = x - mean
                off = x * np.int64(n) - wrapped
                fits = np.square(centred * n).sum(1) < 2.0**63
                deviation = pd.Series((off * off).sum(1), dtype="Int64").where(fits)
                white = (centred @ project).ravel()
                yield pd.DataFrame(
                    {
                        key: part[key].repeat(count).to_numpy(),
                        "component": np.tile(np.arange(1, count + 1), len(part)),
                        "n": n,
                        "deviation": deviation.repeat(count).to_numpy(),
                        "whitened": pd.Series(white, dtype=object).where(~np.isnan(white), None),
                        "explained": np.tile(shares, len(part)),
                        "identity_error": error,
                    }
                )

    return usable.mapInPandas(apply, schema)


def embedding_components(spark: SparkSession, folder: str) -> DataFrame:
    """The first whitened components of all embeddings."""
    return whiten(read_table(spark, folder, "embeddings"))
