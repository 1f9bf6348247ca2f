"""Derived columns: arithmetic that never stops a job, conditionals, typed outputs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def safe_sum(*cols: Column) -> Column:
    """64-bit sum of integer columns; null if any is null; never overflows for int inputs."""
    out = None
    for c in cols:
        c = c.cast("long")
        out = c if out is None else out + c
    return out


def ratio(num: Column, den: Column) -> Column:
    """num / den as a double; null when den is 0 or either side is null."""
    return F.try_divide(num.cast("double"), den.cast("double"))


def div_toward_zero(column: str, den: int) -> Column:
    """Integer division of a named column rounded toward zero, as a 64-bit integer."""
    return F.expr(f"CAST(`{column}` AS BIGINT) div {int(den)}")


_INTEGRAL = [T.ByteType, T.ShortType, T.IntegerType, T.LongType]


def _safe(src: T.DataType, dst: T.DataType) -> bool:
    if src == dst:
        return True
    ints = [type(t()) for t in _INTEGRAL]
    if type(src) in ints and type(dst) in ints:
        return ints.index(type(src)) <= ints.index(type(dst))
    if type(src) in ints and isinstance(dst, (T.DoubleType, T.DecimalType)):
        return True
    if isinstance(src, T.FloatType) and isinstance(dst, T.DoubleType):
        return True
    if isinstance(src, T.TimestampNTZType) and isinstance(dst, T.TimestampType):
        return False
    return False


class OutputTypeError(TypeError):
    """A rule's output cannot be conformed to the declared type."""


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Conform a rule's output to a declared record type.

    Fields bind by name and take the declared order; undeclared fields are dropped.  A
    declared field the output lacks, or a conversion that could lose information,
    raises before any row is read.
    """
    have = {f.name: f.dataType for f in df.schema.fields}
    cols = []
    for field in schema.fields:
        if field.name not in have:
            raise OutputTypeError(f"output has no field {field.name!r}")
        if not _safe(have[field.name], field.dataType):
            raise OutputTypeError(
                f"field {field.name!r} of type {have[field.name].simpleString()} cannot be converted "
                f"safely to {field.dataType.simpleString()}"
            )
        cols.append(F.col(field.name).cast(field.dataType).alias(field.name))
    return df.select(*cols)
