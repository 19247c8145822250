"""Whitening of embedding vectors: leading principal components scaled to unit variance.

Spark sums counts, totals and products of the distinct vectors; what reaches the driver has the
size of one covariance matrix. There its spectrum is sliced: the signs in an LDL' factorisation of
the matrix less a shift tell how many eigenvalues lie below the shift, which isolates each leading
one. Rayleigh quotient iteration then finds it to full precision, and two more counts prove that
it is the one with that number; if it is a neighbour instead, the search goes on in a narrower slice.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskframe.llm.storage import staged


def tridiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Diagonal and off-diagonal of a tridiagonal matrix with the eigenvalues of a symmetric one."""
    a = matrix.copy()
    for k in range(len(a) - 2):
        v = a[k + 1:, k].copy()
        v[0] += np.copysign(np.linalg.norm(v), v[0])
        size = np.linalg.norm(v)
        if size:
            v /= size
            a[k + 1:, k:] -= 2 * np.outer(v, v @ a[k + 1:, k:])
            a[k:, k + 1:] -= 2 * np.outer(a[k:, k + 1:] @ v, v)
    return np.diag(a).copy(), np.diag(a, 1).copy()


def eigenvalues_below(diagonal: np.ndarray, beside: np.ndarray, shift: float) -> int:
    """How many eigenvalues lie below ``shift``: the negative pivots of the shifted matrix's LDL' form."""
    tiny = np.finfo(float).tiny / np.finfo(float).eps
    count, pivot = 0, 1.0
    for d, b in zip((diagonal - shift).tolist(), [0.0, *beside.tolist()]):
        pivot = d - b * b / pivot
        if abs(pivot) < tiny:
            pivot = -tiny
        count += pivot < 0
    return count


def leading_components(covariance: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """Up to ``most`` largest eigenvalues, falling, and their unit eigenvectors as columns.

    Eigenvalues that are zero within rounding are left out: nothing varies along them. Equal
    eigenvalues get perpendicular vectors of their common space.
    """
    size, scale = len(covariance), float(np.abs(covariance).sum(axis=1).max(initial=0.0))
    close = scale * size * np.finfo(float).eps
    diagonal, beside = tridiagonal(covariance)
    values, vectors = [], np.empty((size, 0))
    starts = np.random.default_rng(0).standard_normal((size, size))
    for number in range(min(most, size)):
        below = size - 1 - number  # eigenvalues smaller than this one
        low, high, width, found = -scale, scale * (1 + 1e-9) + close, 1e-3, False
        while not found:
            while high - low > close:  # until (low, high) holds this eigenvalue alone, or only equal ones
                middle = (low + high) / 2
                if eigenvalues_below(diagonal, beside, middle) > below:
                    high = middle
                else:
                    low = middle
                alone = eigenvalues_below(diagonal, beside, high) - eigenvalues_below(diagonal, beside, low) == 1
                if alone and high - low < width * max(abs(low), close):
                    break
            if high <= 2 * close:
                return np.asarray(values), vectors
            vector, shift = starts[number] - vectors @ (vectors.T @ starts[number]), (low + high) / 2
            for _ in range(12):
                try:
                    vector = np.linalg.solve(covariance - shift * np.eye(size), vector)
                except np.linalg.LinAlgError:  # the shift is an eigenvalue to the last bit
                    vector = np.linalg.solve(covariance - (shift + close) * np.eye(size), vector)
                vector /= np.linalg.norm(vector)
                vector -= vectors @ (vectors.T @ vector)
                vector /= np.linalg.norm(vector)
                quotient = float(vector @ covariance @ vector)
                residual = np.linalg.norm(covariance @ vector - quotient * vector)
                shift = min(max(quotient, low), high)
                if residual <= close:
                    break
            reach = 4 * close + residual
            found = eigenvalues_below(diagonal, beside, quotient - reach) <= below < eigenvalues_below(diagonal, beside, quotient + reach)
            if not found and high - low <= close:
                raise ArithmeticError(f"component {number + 1} did not converge to the eigenvalue of that number")
            width /= 1000  # a neighbour just outside (low, high) can draw the iteration away from a wider interval
        values.append(quotient)
        vectors = np.column_stack([vectors, vector])
    return np.asarray(values), vectors


def fixed_point(vector: Column, scale: int, offset: int) -> Column:
    """Entries as whole numbers, so that totals are exact; null if an entry is null or not finite."""
    finite = F.forall(vector, lambda c: F.coalesce(~F.isnan(c) & (F.abs(c) != float("inf")), F.lit(False)))
    return F.when(finite, F.transform(vector, lambda c: F.floor(c.cast("double") * scale) + offset))


def _matrix_of(batches: Iterator[pd.DataFrame], as_rows) -> Iterator[pd.DataFrame]:
    """The sum over all rows of each row's outer product with itself, as rows of (line, values)."""
    total = 0.0
    for batch in batches:
        if len(batch):
            rows = as_rows(np.stack(batch["x"].to_numpy()))
            total = total + rows.T @ rows
    if isinstance(total, np.ndarray):
        yield pd.DataFrame({"line": range(len(total)), "sums": list(total)})


def _covariance(fitted: DataFrame, n: int, width: int, as_rows) -> np.ndarray:
    """Covariance of ``as_rows`` of the vectors, which must be centred already."""
    parts = fitted.mapInPandas(lambda batches: _matrix_of(batches, as_rows), "line int, sums array<double>")
    lines = parts.groupBy("line").agg(F.array(*[F.sum(F.col("sums")[i]) for i in range(width)]).alias("sums")).collect()
    return np.asarray([r.sums for r in sorted(lines, key=lambda r: r.line)], float).reshape(width, width) / n


def whiten(embeddings: DataFrame, id_column: str = "vec_id", vector_column: str = "embedding", components: int = 16,
           scale: int = 64, offset: int = 1_000_000) -> DataFrame:
    """One row per vector and component: its whitened value and what the component explains.

    Vectors count as whole numbers, ``floor(scale * c) + offset``. The components are fitted on the
    distinct ones, so copies carry no weight. ``n`` is their number; ``deviation`` is the squared
    distance to their mean times ``n`` squared (null if too large for a long); ``identity_error`` is
    the largest difference between the whitened distinct vectors' covariance and the identity.

    Vectors that are null or empty, hold null or non-finite entries, or differ in length from most
    others are left out; repeated rows stay. Components without variance are left out, so vectors
    that are all equal, or an empty table, give no rows.
    """
    columns = embeddings.select(F.col(id_column), fixed_point(F.col(vector_column), scale, offset).alias("x"))
    rows = staged(columns.where(F.size("x") > 0), "fixed-point-vectors")
    lengths = rows.groupBy(F.size("x").alias("width")).count().orderBy(F.desc("count"), "width").first()
    if lengths is None:
        return _no_rows(embeddings, id_column)
    width = lengths.width
    rows = rows.where(F.size("x") == width)
    fitted = staged(rows.select("x").distinct(), "distinct-vectors")
    totals = fitted.agg(F.count("*").alias("n"), *[F.sum(F.col("x")[i].cast("decimal(20,0)")).alias(f"s{i}") for i in range(width)]).first()
    n, sums = totals.n, np.asarray([int(s) for s in totals[1:]], object)
    low, mean = (sums % n).astype(np.int64), (sums // n).astype(np.int64)

    def centred(x: np.ndarray) -> np.ndarray:
        return (x - mean) - low / n

    covariance = _covariance(fitted, n, width, centred)
    values, vectors = leading_components(covariance, components)
    if not len(values):
        return _no_rows(embeddings, id_column)
    whitener = vectors / np.sqrt(values)
    identity = _covariance(fitted, n, len(values), lambda x: centred(x) @ whitener)
    error, explained = float(np.abs(identity - np.eye(len(values))).max()), values / np.trace(covariance)

    @F.pandas_udf("deviation bigint, whitened array<double>")
    def project(x: pd.Series) -> pd.DataFrame:
        x = np.stack(x.to_numpy()) if len(x) else np.empty((0, width), np.int64)
        scaled = (x - mean) * n - low  # n times the distance to the mean, exact
        deviation = pd.Series((scaled * scaled).sum(axis=1)).astype("Int64")
        deviation[np.square(centred(x) * n).sum(axis=1) > 9.2e18] = pd.NA
        return pd.DataFrame({"deviation": deviation, "whitened": list(centred(x) @ whitener)})

    return (rows.select(id_column, project("x").alias("p"))
            .select(id_column, "p.deviation", F.posexplode("p.whitened").alias("at", "whitened"))
            .select(id_column, (F.col("at") + 1).alias("component"), F.lit(n).cast("long").alias("n"), "deviation", "whitened",
                    F.lit(explained.tolist())[F.col("at")].alias("explained"), F.lit(error).alias("identity_error")))


def _no_rows(embeddings: DataFrame, id_column: str) -> DataFrame:
    return embeddings.select(id_column, *[F.lit(None).cast(t).alias(c) for c, t in (
        ("component", "int"), ("n", "bigint"), ("deviation", "bigint"), ("whitened", "double"), ("explained", "double"),
        ("identity_error", "double"))]).where("false")
