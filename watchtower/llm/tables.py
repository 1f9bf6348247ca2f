"""Intermediate tables in the shared folder, and joins that broadcast only what is known to be small."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from watchtower.session import scratch_path

#: Rows up to which a narrow table is sent to every executor; larger tables are joined by a shuffle.
BROADCAST_ROWS = 200_000


def materialise(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and read it back, which cuts its lineage."""
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def besides_text(columns: list[str]) -> Column:
    """All given columns but the text as one, for passing rows through Python without a second copy of their text."""
    return F.struct(F.lit(0).alias("_"), *[c for c in columns if c != "text"]).alias("row")


def unpacked(columns: list[str]) -> list[Column]:
    """The given columns, in order, after ``besides_text``."""
    return [F.col("text") if c == "text" else F.col("row")[c].alias(c) for c in columns]


def small_side(df: DataFrame, name: str, max_rows: int = BROADCAST_ROWS) -> DataFrame:
    """The written table ``df`` as one side of a join: broadcast when it has at most ``max_rows`` rows.

    Beyond that it is returned without a hint, and Spark joins by a shuffle; the rows are the same.
    """
    table = materialise(df, name)
    return F.broadcast(table) if table.count() <= max_rows else table
