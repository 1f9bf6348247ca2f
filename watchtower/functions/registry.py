"""User functions callable from rules.

Rules are Spark SQL text, so a user function must be callable from SQL.  Functions
whose logic is expressible in SQL are registered as SQL functions (``CREATE TEMPORARY
FUNCTION ... RETURN expr``): Catalyst inlines them, so they run inside whole-stage
code generation with no Python in the hot path.  A Python body is accepted too and is
registered as a vectorised Arrow UDF.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


class FunctionExistsError(ValueError):
    """A function of that name is already registered."""


def _exists(spark: SparkSession, name: str) -> bool:
    return spark.catalog.functionExists(name)


def register_sql_function(spark: SparkSession, name: str, params: str, returns: str, body: str) -> None:
    """Register ``name(params) RETURNS returns`` with a SQL expression body.

    A namespaced name such as ``custom:plus`` becomes ``custom_plus``.  Registering a
    name that already exists raises.
    """
    name = name.replace(":", "_")
    if _exists(spark, name):
        raise FunctionExistsError(f"function {name!r} is already registered")
    spark.sql(f"CREATE TEMPORARY FUNCTION {name}({params}) RETURNS {returns} RETURN {body}")


def register_python_function(spark: SparkSession, name: str, fn: Callable, return_type: T.DataType) -> None:
    """Register a vectorised Python function (pandas Series in, Series out)."""
    name = name.replace(":", "_")
    if _exists(spark, name):
        raise FunctionExistsError(f"function {name!r} is already registered")
    spark.udf.register(name, F.pandas_udf(fn, return_type))


def _ip4_to_long(arg: str) -> str:
    """SQL expression: the 32-bit value of dotted IPv4 text, null unless well formed.

    Well formed is exactly four decimal numbers 0 to 255 joined by dots, with nothing
    else: the text must equal its own leading match of the dotted form.
    """
    octet = "[0-9]{1,3}"
    pattern = f"^{octet}[.]{octet}[.]{octet}[.]{octet}"
    parts = f"split({arg}, '[.]')"
    o = [f"TRY_CAST(try_element_at({parts}, {i}) AS BIGINT)" for i in range(1, 5)]
    return (
        f"CASE WHEN {arg} IS NOT NULL AND {arg} = regexp_extract({arg}, '{pattern}', 0) "
        f"AND {o[0]} <= 255 AND {o[1]} <= 255 AND {o[2]} <= 255 AND {o[3]} <= 255 "
        f"THEN {o[0]} * 16777216 + {o[1]} * 65536 + {o[2]} * 256 + {o[3]} END"
    )


def cidr_match_body() -> str:
    """SQL body of ``cidr_match(ip, block)``: ip lies inside ``a.b.c.d/len``."""
    ip = _ip4_to_long("ip")
    net = _ip4_to_long("substring_index(block, '/', 1)")
    bits = "TRY_CAST(substring_index(block, '/', -1) AS INT)"
    shift = f"(32 - {bits})"
    return (
        f"coalesce(shiftright({ip}, {shift}) = shiftright({net}, {shift}) "
        f"AND {bits} BETWEEN 0 AND 32, false)"
    )


def register_cidr_match(spark: SparkSession, name: str = "cidr_match") -> None:
    """Register ``cidr_match(ip STRING, block STRING) -> BOOLEAN``; false for null or malformed ip."""
    register_sql_function(spark, name, "ip STRING, block STRING", "BOOLEAN", cidr_match_body())


def ensure_cidr_match(spark: SparkSession) -> None:
    """Register ``cidr_match`` unless this session already has it."""
    if not _exists(spark, "cidr_match"):
        register_cidr_match(spark)


_NUMERIC = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType, T.DecimalType)
_FRACTIONAL = (T.FloatType, T.DoubleType, T.DecimalType)


def plus(schema: T.StructType, *names: str) -> Column:
    """The sample user function: a variadic sum of numeric columns.

    The result is a 64-bit integer when every argument is integral and a double when
    any is fractional (each argument converted at its own value).  A null argument
    gives null.  String and boolean arguments are rejected here, when the rule is
    built, not when rows run.
    """
    types = {f.name: f.dataType for f in schema.fields}
    if not names:
        raise TypeError("plus needs at least one argument")
    for n in names:
        if n not in types:
            raise TypeError(f"plus: unknown column {n!r}")
        if not isinstance(types[n], _NUMERIC):
            raise TypeError(f"plus: argument {n!r} has type {types[n].simpleString()}, expected a number")
    fractional = any(isinstance(types[n], _FRACTIONAL) for n in names)
    target = "double" if fractional else "long"
    out = None
    for n in names:
        c = F.col(n).cast(target)
        out = c if out is None else out + c
    return out
