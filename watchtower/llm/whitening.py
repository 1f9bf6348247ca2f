"""Whitening of embeddings: main components that are uncorrelated and have variance one.

The covariance matrix is never formed, since squaring the data loses half of its digits.
Instead the centred rows are made orthogonal: a pass over all rows sums the products of
their columns into a small matrix, whose Cholesky factor tells how to straighten the rows,
and further passes repair what rounding left.  The first factor is shifted a little, so that
it exists even if columns depend on each other.  The product of the factors, R, has the same
singular values and right singular vectors as the centred rows.

Each distinct vector counts once, so that large groups of copies do not bend the axes.
Entries are whole numbers, which makes sums, and distances from the mean, exact.

Defined cases: vectors that are null or hold null or non-finite entries are left out, and so
are those without entries or with another number of them than most; scaled entries beyond 2^30 count as
that; repeated rows each give their result; a component without variance has the value 0 in
every row and explains 0; an empty table gives an empty result; other columns are not read.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from watchtower.llm.tables import materialise
from watchtower.llm.vectors import matrix, total, whole_numbers

COMPONENTS = 16
STEPS, OFFSET, LARGEST = 64, 1_000_000, 2**30
#: Passes after which the rows count as orthogonal in any case; two or three do for most data.
PASSES = 6
#: Shift and least variance as parts of the whole.
SHIFT, LEAST = 1e-13, 1e-14


@dataclass
class Whitening:
    n: int
    sums: np.ndarray
    components: np.ndarray
    variances: np.ndarray
    trace: float

    def deviations(self, rows: np.ndarray) -> np.ndarray:
        """n times the difference from the mean, exact."""
        return self.n * rows - self.sums

    def whiten(self, rows: np.ndarray) -> np.ndarray:
        spread = np.sqrt(self.variances)
        return self.deviations(rows) / self.n @ np.where(spread > 0, self.components.T / np.where(spread > 0, spread, 1), 0)


def solved(rows: np.ndarray, factor: np.ndarray) -> np.ndarray:
    """``rows`` times the inverse of an upper triangular factor, column by column."""
    out = np.empty_like(rows)
    for j in range(rows.shape[1]):
        out[:, j] = (rows[:, j] - out[:, :j] @ factor[:j, j]) / factor[j, j]
    return out


def _factor(gram: np.ndarray, shifted: bool) -> np.ndarray:
    """The upper triangular factor of ``gram``, shifted if wanted or if there is none without."""
    shift = SHIFT * np.trace(gram) if shifted else 0.0
    while True:
        try:
            return np.linalg.cholesky(gram + shift * np.eye(len(gram))).T
        except np.linalg.LinAlgError:
            shift = max(10 * shift, SHIFT * np.trace(gram))


def triangular_factor(fit_list: DataFrame, n: int, sums: np.ndarray) -> np.ndarray:
    """R of the centred rows in column x: they are orthonormal rows times R."""
    size = len(sums)
    factors: list[np.ndarray] = []

    def gram(rows: np.ndarray) -> np.ndarray:
        rows = (n * rows - sums) / n
        for factor in factors:
            rows = solved(rows, factor)
        return rows.T @ rows

    product = np.eye(size)
    for _ in range(PASSES):
        found = total(fit_list, gram, (size, size), "double")
        if not found.any():
            return np.zeros((size, size))
        factors.append(_factor(found, shifted=not factors))
        product = factors[-1] @ product
        # Columns are orthonormal, or missing, when their products form a projection.
        if len(factors) > 1 and np.abs(found @ found - found).max() < 1e-9:
            break
    return product


def fit(vectors: DataFrame, components: int = COMPONENTS) -> tuple[Whitening, float] | None:
    """The whitening of the distinct vectors in column x, and how far their whitened covariance is from the identity."""
    fit_list = materialise(vectors.select("x").distinct(), "distinct-vectors")
    first = fit_list.first()
    if first is None:
        return None
    size = len(first.x)
    n, *sums = total(fit_list, lambda rows: np.array([[len(rows), *rows.sum(axis=0)]]), (1, size + 1), "long")[0].tolist()
    _, singular, axes = np.linalg.svd(triangular_factor(fit_list, n, np.array(sums)))
    variances = singular**2 / n
    trace = float(variances.sum())
    variances = np.where(variances > LEAST * trace, variances, 0.0)
    whitening = Whitening(n, np.array(sums), axes[:components], variances[:components], trace)
    varied = int((whitening.variances > 0).sum())
    covariance = total(fit_list, lambda rows: (w := whitening.whiten(rows)).T @ w, (len(whitening.variances),) * 2, "double") / n
    return whitening, float(np.abs(covariance - np.eye(len(covariance)))[:varied, :varied].max(initial=0))


def whitened(vectors: DataFrame, whitening: Whitening) -> DataFrame:
    """vec_id, deviation (the squared distance from the mean, times n squared) and the whitened vector of every row."""
    sent = vectors.sparkSession.sparkContext.broadcast(whitening)

    def whiten(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            rows = matrix(batch["x"])
            off = sent.value.deviations(rows)
            if int(np.abs(off).max()) ** 2 * off.shape[1] >= 2**63:
                off = off.astype(object)
            deviation = pa.array((off**2).sum(axis=1).tolist(), pa.decimal128(38, 0))
            yield pa.RecordBatch.from_arrays([batch["vec_id"], deviation, pa.array(list(sent.value.whiten(rows)), pa.list_(pa.float64()))], names=["vec_id", "deviation", "whitened"])

    vectors = vectors.select("vec_id", "x")
    return vectors.mapInArrow(whiten, f"vec_id {dict(vectors.dtypes)['vec_id']}, deviation decimal(38,0), whitened array<double>")


def usual_length(vectors: DataFrame) -> DataFrame:
    """The vectors that have the most frequent number of entries."""
    common = vectors.where(F.size("x") > 0).groupBy(F.size("x").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    return vectors.where(F.size("x") == (common["size"] if common else -1))


def whitened_embeddings(spark: SparkSession, tables: str) -> DataFrame:
    """The main components of every vector of ``embeddings``, a row for each, with the share of variance that they explain."""
    vectors = usual_length(materialise(whole_numbers(spark.read.parquet(f"{tables}/embeddings.parquet"), STEPS, LARGEST, OFFSET), "whole-vectors"))
    found = fit(vectors)
    if found is None:
        return spark.createDataFrame([], "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double")
    whitening, error = found
    explained = F.array(*[F.lit(float(v / whitening.trace) if v else 0.0) for v in whitening.variances])
    rows = whitened(vectors, whitening).select("vec_id", F.expr("try_cast(deviation AS bigint)").alias("deviation"), F.posexplode("whitened").alias("at", "whitened"))
    return rows.select("vec_id", (F.col("at") + 1).alias("component"), F.lit(whitening.n).cast("long").alias("n"), "deviation", "whitened",
                       F.get(explained, F.col("at")).alias("explained"), F.lit(error).alias("identity_error"))
