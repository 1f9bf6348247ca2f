"""Named streams over the event table: registration, the source split and merging."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from watchtower.sources.tables import STREAM_NAMES


class StreamExistsError(ValueError):
    """A stream of that name is already registered."""


class UnknownFieldError(ValueError):
    """A declared field is not a column of the input."""


class StreamCatalog:
    """Names streams and fixes their field lists, the way rules refer to them.

    ``register`` checks everything before any row is read: a field the input lacks or a
    name already taken raises, and nothing is registered.  Each stream is also a
    temporary view, so SQL rules can read it by name.
    """

    def __init__(self) -> None:
        self._streams: dict[str, DataFrame] = {}

    def register(self, name: str, df: DataFrame, fields: Sequence[str], keep: Sequence[str] = ()) -> DataFrame:
        if name in self._streams:
            raise StreamExistsError(f"stream {name!r} is already registered")
        missing = [f for f in list(fields) + list(keep) if f not in df.columns]
        if missing:
            raise UnknownFieldError(f"stream {name!r} declares unknown fields {missing}")
        stream = df.select(*keep, *fields)
        self._streams[name] = stream
        stream.createOrReplaceTempView(name)
        return stream

    def __getitem__(self, name: str) -> DataFrame:
        return self._streams[name]

    def __contains__(self, name: str) -> bool:
        return name in self._streams

    def names(self) -> list[str]:
        return list(self._streams)


def stream_name(source: F.Column) -> F.Column:
    """The registered stream of an exact ``data_source`` value, null for any other value."""
    expr = None
    for src, name in STREAM_NAMES.items():
        expr = F.when(source == src, F.lit(name)) if expr is None else expr.when(source == src, F.lit(name))
    return expr


def split_by_source(events: DataFrame) -> DataFrame:
    """Tag each event with its source stream and drop events of any other source."""
    return events.withColumn("stream", stream_name(F.col("data_source"))).where(F.col("stream").isNotNull())


def merge_streams(streams: Mapping[str, DataFrame]) -> DataFrame:
    """One input from several streams; each row keeps the name of the stream it came from."""
    tagged = [df.withColumn("stream", F.lit(name)) for name, df in streams.items()]
    out = tagged[0]
    for df in tagged[1:]:
        out = out.unionByName(df, allowMissingColumns=True)
    return out


def union_into(outputs: Sequence[DataFrame]) -> DataFrame:
    """Several rules inserting into one output: a multiset union, duplicates kept."""
    out = outputs[0]
    for df in outputs[1:]:
        out = out.unionByName(df, allowMissingColumns=True)
    return out


def multi_output(outputs: Mapping[str, DataFrame], tag: str = "output") -> DataFrame:
    """Several named outputs returned together, each row tagged with its output name."""
    tagged = [df.withColumn(tag, F.lit(name)) for name, df in outputs.items()]
    out = tagged[0]
    for df in tagged[1:]:
        out = out.unionByName(df, allowMissingColumns=True)
    return out
