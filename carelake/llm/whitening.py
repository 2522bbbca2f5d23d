"""Whiten embeddings: leading principal components, each scaled to variance 1.

Vectors are first brought to whole numbers, ``floor(scale * entry)``, so that equal vectors
are recognised and means are exact. Each different vector counts once. Spark adds up means
and the centred covariance; only sums of the size of that matrix reach the driver, which
finds the leading eigenvectors: Householder reflections make the matrix tridiagonal, counts
of negative pivots (Sturm) bracket each eigenvalue, and inverse iteration gives its vector.
The components are small and go out to all tasks, which project their own rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.llm.words import fresh_name
from carelake.session import scratch_path, ship_package

SCALE = 256
COMPONENTS = 4


def tridiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(diagonal, off-diagonal, Q) with Q T Q' equal to the symmetric ``matrix``."""
    t, q = matrix.astype(float).copy(), np.eye(len(matrix))
    for k in range(len(t) - 2):
        x = t[k + 1:, k].copy()
        x[0] += np.copysign(np.linalg.norm(x), x[0])
        length = np.linalg.norm(x)
        if length == 0:
            continue
        v = x / length
        t[k + 1:, :] -= 2 * np.outer(v, v @ t[k + 1:, :])
        t[:, k + 1:] -= 2 * np.outer(t[:, k + 1:] @ v, v)
        q[:, k + 1:] -= 2 * np.outer(q[:, k + 1:] @ v, v)
    return np.diag(t).copy(), np.diag(t, -1).copy(), q


def count_below(diagonal: np.ndarray, off: np.ndarray, x: float) -> int:
    """How many eigenvalues lie below ``x``: the negative pivots of T - x."""
    tiny = np.finfo(float).tiny
    pivot, below = 1.0, 0
    for d, e2 in zip(diagonal - x, np.concatenate(([0.0], off * off))):
        pivot = d - e2 / pivot
        if abs(pivot) < tiny:
            pivot = -tiny
        below += pivot < 0
    return below


def leading_eigenvalues(diagonal: np.ndarray, off: np.ndarray, k: int) -> np.ndarray:
    """The ``k`` largest eigenvalues, largest first, each bisected until doubles run out."""
    reach = np.abs(diagonal) + np.append(np.abs(off), 0) + np.append(0, np.abs(off))
    values = []
    for i in range(k):
        low, high = -reach.max() - 1.0, reach.max() + 1.0
        while low < (middle := (low + high) / 2) < high:
            if count_below(diagonal, off, middle) > len(diagonal) - 1 - i:
                high = middle
            else:
                low = middle
        values.append(low)
    return np.array(values)


def leading_components(matrix: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` largest eigenvalues of a covariance and their unit vectors, as rows.

    Vectors of eigenvalues that lie close together are kept at right angles to each other
    during inverse iteration. Each vector's largest entry is positive.
    """
    diagonal, off, q = tridiagonal(matrix)
    values = leading_eigenvalues(diagonal, off, k)
    t = np.diag(diagonal) + np.diag(off, 1) + np.diag(off, -1)
    size = np.abs(t).max() or 1.0
    found: list[np.ndarray] = []
    rng = np.random.default_rng(0)
    for i, value in enumerate(values):
        near = [found[j] for j in range(i) if abs(values[j] - value) < 1e-3 * size]
        y = rng.standard_normal(len(t))
        # Slightly beside the eigenvalue, so that the system can be solved.
        shifted = t - (value + (i + 1) * 4e-16 * size) * np.eye(len(t))
        for _ in range(6):
            try:
                y = np.linalg.solve(shifted, y)
            except np.linalg.LinAlgError:
                y = np.linalg.solve(shifted - 1e-14 * size * np.eye(len(t)), y)
            for _twice in range(2):
                for other in near:
                    y = y - (other @ y) * other
            y /= np.linalg.norm(y)
        found.append(y)
    vectors = np.array(found) @ q.T
    largest = np.abs(vectors).argmax(axis=1)
    return values, vectors * np.sign(vectors[np.arange(k), largest])[:, None]


@dataclass(frozen=True)
class Whitening:
    """What whitening needs to know of the fitted vectors; small, whatever their number."""

    n: int
    sums: np.ndarray         # long, per dimension
    values: np.ndarray       # variance along each component, largest first
    components: np.ndarray   # unit vectors, as rows
    explained: np.ndarray    # share of the whole variance
    identity_error: float | None = None
    scale: int = SCALE

    def project(self, x: np.ndarray) -> np.ndarray:
        """Whitened coordinates of whole-number vectors; NaN along components without variance."""
        with np.errstate(divide="ignore", invalid="ignore"):
            spread = np.where(self.values > 1e-12 * max(self.values[0], 0), np.sqrt(np.abs(self.values)), np.nan)
            return (x - self.sums / self.n) @ self.components.T / spread

    def deviation(self, x: np.ndarray) -> pd.Series:
        """Sum over dimensions of (n * x - sum)^2, exact; NULL where 64 bits can't hold it."""
        exact = ((np.int64(self.n) * x - self.sums) ** 2).sum(axis=1)
        about = ((float(self.n) * x - self.sums.astype(float)) ** 2).sum(axis=1)
        return pd.Series(exact).astype("Int64").mask(about > 9.2e18)


def whole_numbers(vector: str, scale: int = SCALE) -> Column:
    """The vector as whole numbers; NULL if it is NULL or empty, or holds a NULL or non-finite entry."""
    entry = lambda e: e.cast("double")
    usable = F.forall(vector, lambda e: e.isNotNull() & ~F.isnan(entry(e)) & (F.abs(entry(e)) < float("inf")))
    return F.when(usable & (F.size(vector) > 0), F.transform(vector, lambda e: F.floor(entry(e) * scale)))


def _added_up(rows: DataFrame, add: Callable[[np.ndarray], np.ndarray], kind: str) -> np.ndarray:
    """``add`` of all vectors, summed within tasks and then over them; one number per result entry."""
    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = None
        for frame in frames:
            if len(frame):
                part = add(np.stack(frame["x"].to_numpy()))
                total = part if total is None else total + part
        if total is not None:
            yield pd.DataFrame({"at": np.arange(total.size), "part": total.ravel()})
    sums = rows.mapInPandas(run, f"at int, part {kind}").groupBy("at").agg(F.sum("part").alias("part"))
    return sums.toPandas().sort_values("at")["part"].to_numpy()


def fit_whitening(vectors: DataFrame, column: str, components: int = COMPONENTS, scale: int = SCALE) -> Whitening | None:
    """Fit on each different usable vector once; None if there is none.

    If lengths differ, the most common one counts (of equally common ones the longest) and
    vectors of other lengths are left out.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    path = scratch_path(spark, "whitening")
    vectors.select(whole_numbers(column, scale).alias("x")).where("x IS NOT NULL").distinct().write.parquet(path)
    rows = spark.read.parquet(path)
    common = rows.groupBy(F.size("x").alias("d")).count().orderBy(F.desc("count"), F.desc("d")).first()
    if common is None:
        return None
    dims, n = common
    rows = rows.where(F.size("x") == dims)
    sums = _added_up(rows, lambda x: x.sum(axis=0), "long").astype(np.int64)

    def centred_products(x: np.ndarray) -> np.ndarray:
        c = x - sums / n
        return c.T @ c

    covariance = _added_up(rows, centred_products, "double").reshape(dims, dims) / n
    covariance = (covariance + covariance.T) / 2
    values, vectors_ = leading_components(covariance, min(components, dims))
    trace = np.trace(covariance)
    fitted = Whitening(n, sums, values, vectors_, values / trace if trace > 0 else np.full(len(values), np.nan),
                       scale=scale)
    whitened = np.isfinite(fitted.project(sums[None, :]))[0]
    if not whitened.any():
        return fitted

    def products(x: np.ndarray) -> np.ndarray:
        w = fitted.project(x)[:, whitened]
        return w.T @ w

    measured = _added_up(rows, products, "double").reshape(whitened.sum(), -1) / n
    return Whitening(**{**vars(fitted), "identity_error": float(np.abs(measured - np.eye(len(measured))).max())})


def whiten(vectors: DataFrame, column: str, model: Whitening | None, name: str = "whitened") -> DataFrame:
    """The usable rows with a struct ``name``: ``deviation`` and ``coordinates``, one per component.

    Rows whose vector is NULL, has NULL or non-finite entries or another length than the
    fitted ones are dropped. A coordinate is NULL where the component has no variance. A column
    called ``name`` is replaced; other columns and repeated rows stay.
    """
    x = fresh_name(vectors, "x")
    usable = vectors.withColumn(x, whole_numbers(column, model.scale if model else SCALE)).where(
        F.size(x) == (len(model.sums) if model else -2))

    @F.pandas_udf("deviation long, coordinates array<double>")
    def project(rows: pd.Series) -> pd.DataFrame:
        values = np.stack(rows.to_numpy()) if len(rows) else np.empty((0, len(model.sums)), np.int64)
        coordinates = [[None if np.isnan(v) else v for v in row] for row in model.project(values).tolist()]
        return pd.DataFrame({"deviation": model.deviation(values), "coordinates": coordinates})

    return usable.withColumn(name, project(x)).select(*[c for c in vectors.columns if c.lower() != name.lower()], name)


def whitening_report(spark: SparkSession, root: str) -> DataFrame:
    """Per embedding and component: its whitened coordinate, and how much of the variance the component explains."""
    vectors = spark.read.parquet(f"{root}/embeddings.parquet").select("vec_id", "embedding")
    model = fit_whitening(vectors, "embedding")
    number = lambda v: F.lit(None if v is None or np.isnan(v) else float(v)).cast("double")
    shares = F.array(*[number(v) for v in model.explained]) if model else F.array().cast("array<double>")
    return (whiten(vectors, "embedding", model)
            .select("vec_id", "whitened.deviation", F.posexplode("whitened.coordinates").alias("place", "whitened"))
            .select("vec_id", (F.col("place") + 1).alias("component"), F.lit(model.n if model else 0).cast("long").alias("n"),
                    "deviation", "whitened", F.get(shares, F.col("place")).alias("explained"),
                    number(model.identity_error if model else None).alias("identity_error")))
