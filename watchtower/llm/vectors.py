"""Embedding vectors as whole numbers, and sums over all of them that only reach the driver once they are small."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def whole_numbers(table: DataFrame, steps: int, largest: int, offset: int = 0) -> DataFrame:
    """vec_id and x: every entry c as floor(steps * c) + offset, an exact whole number.

    Vectors that are null or hold a null or non-finite entry are left out.  Scaled entries
    beyond ``largest`` count as ``largest``, so that sums of their products can be exact.
    """
    usable = F.forall("embedding", lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    scaled = lambda c: F.floor(F.greatest(F.lit(-float(largest)), F.least(F.lit(float(largest)), c.cast("double") * steps)))
    return table.where(usable).select("vec_id", F.transform("embedding", lambda c: scaled(c) + F.lit(offset).cast("long")).alias("x"))


def matrix(vectors: pa.ListArray) -> np.ndarray:
    """A row for each of the vectors, which have the same length."""
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), -1)


def total(vectors: DataFrame, measure: Callable[[np.ndarray], np.ndarray], shape: tuple[int, int], kind: str) -> np.ndarray:
    """The sum of ``measure(rows)``, a matrix of the given shape and kind (long or double), over all rows of column x.

    Every task adds up its own rows, and Spark adds up the tasks, entry by entry.
    """

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.zeros(shape, dtype=np.int64 if kind == "long" else np.float64)
        for batch in batches:
            if batch.num_rows:
                held += measure(matrix(batch["x"]))
        cells = np.flatnonzero(held)
        yield pa.RecordBatch.from_arrays([pa.array(cells), pa.array(held.ravel()[cells])], names=["cell", "value"])

    cells = vectors.select("x").mapInArrow(add, f"cell long, value {kind}").groupBy("cell").agg(F.sum("value").alias("value")).toArrow()
    out = np.zeros(shape[0] * shape[1], dtype=np.int64 if kind == "long" else np.float64)
    out[cells["cell"].to_numpy()] = cells["value"].to_numpy()
    return out.reshape(shape)
