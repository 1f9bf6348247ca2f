"""Reading the stored tables and the accepted-event view every rule works on."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from watchtower.functions.time import epoch_millis_to_ts

# The five log sources the rule job registers as named streams, and their stream names.
SOURCES = ("aws", "qualys", "trendmicro", "graph", "box")
STREAM_NAMES = {
    "aws": "awsStream",
    "qualys": "qualysStream",
    "trendmicro": "trendmicroStream",
    "graph": "graphStream",
    "box": "boxStream",
}


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """One stored table, ``<base>/<name>.parquet``."""
    return spark.read.parquet(f"{base.rstrip('/')}/{name}.parquet")


def with_event_ts(events: DataFrame, name: str = "ts") -> DataFrame:
    """Add the event time parsed from ``event_time`` (null when not epoch-ms digits)."""
    return events.withColumn(name, epoch_millis_to_ts(F.col("event_time")))


def first_delivery(events: DataFrame, key: str = "event_id", order: str = "ingest_offset") -> DataFrame:
    """Keep, of rows sharing ``key``, the one with the lowest ``order``.

    Written as ``row_number() = 1`` so Spark inserts a partial group limit before the
    shuffle: each map task already drops its local repeats, and only survivors move.
    """
    w = Window.partitionBy(key).orderBy(order)
    return events.withColumn("_copy", F.row_number().over(w)).where(F.col("_copy") == 1).drop("_copy")


def accepted_events(spark: SparkSession, base: str, where: Column | None = None, names: Sequence[str] = ("security_events",)) -> DataFrame:
    """Events a rule sees: event time parsed, redeliveries dropped.

    Rows whose ``event_time`` is not a plain epoch-millisecond integer are left out;
    of the remaining rows sharing ``event_id`` the first delivery (lowest
    ``ingest_offset``) is kept.  ``ts`` holds the event time.  Callers select only the
    columns they need; Catalyst prunes the parquet scan to them.

    With ``where``, only kept events matching it are returned, and the predicate is
    pushed to the scan: the first delivery of every event id is decided on a narrow
    (event_id, ingest_offset) projection of all valid rows, and only matching rows
    carry their other columns through a shuffle.  The join to the winners is keyed on
    ``event_id`` alone, so it reuses the partitioning of the first-delivery step.
    ``names`` lists the event tables to read as one.
    """
    stored = reduce(DataFrame.unionByName, [read_table(spark, base, name) for name in names])
    events = with_event_ts(stored).where(F.col("ts").isNotNull())
    if where is None:
        return first_delivery(events)
    winners = first_delivery(events.select("event_id", "ingest_offset")).select(
        F.col("event_id").alias("_w_id"), F.col("ingest_offset").alias("_w_off")
    )
    chosen = events.where(where)
    same_row = (F.col("ingest_offset") - F.col("_w_off")) == 0
    return chosen.join(winners, (F.col("event_id") == F.col("_w_id")) & same_row, "inner").drop("_w_id", "_w_off")


def source_events(spark: SparkSession, base: str, sources=SOURCES) -> DataFrame:
    """Accepted events of the given sources (exact ``data_source`` match)."""
    return accepted_events(spark, base, where=F.col("data_source").isin(list(sources)))
