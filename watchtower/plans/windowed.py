"""Window and aggregate jobs: running, sliding, batch and session windows, ordering,
deduplication and user aggregates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from watchtower.functions.keys import nonempty, user_key
from watchtower.operators.aggregates import AggregateRegistry, TransformRegistry, first_seen, lower_median
from watchtower.operators.dedup import keep_after_interval
from watchtower.operators.ordinal import running
from watchtower.operators.windows import (
    count_batches,
    sessions,
    sliding_count,
    sliding_distinct,
    sliding_time,
    time_batches,
    top_k,
)
from watchtower.session import scratch_path
from watchtower.sources import sinks
from watchtower.sources.tables import SOURCES, accepted_events


def running_aggregate(spark: SparkSession, tables: str) -> DataFrame:
    """Running count, sum, average, minimum and maximum of bytes sent per source address."""
    ev = accepted_events(spark, tables).select("ingest_offset", "ts", "src_ip4", "bytes_out")
    out = F.col("bytes_out")
    r = running(
        ev,
        ["src_ip4"],
        {
            "n": ("sum", F.lit(1).cast("long")),
            "sum_out": ("sum", out.cast("long")),
            "_cnt": ("sum", out.isNotNull().cast("long")),
            "min_out": ("min", out),
            "max_out": ("max", out),
        },
    )
    return r.select(
        "ingest_offset",
        "src_ip4",
        "n",
        "sum_out",
        F.when(F.col("_cnt") > 0, F.col("sum_out") / F.col("_cnt")).alias("avg_out"),
        "min_out",
        "max_out",
    )


def running_statistics(spark: SparkSession, tables: str) -> DataFrame:
    """Running population standard deviation of bytes received and any/all suspicious, per user.

    The deviation comes from running count, sum and sum of squares, kept as exact
    38-digit decimals so bucket offsets add without rounding.
    """
    ev = accepted_events(spark, tables).select(
        "ingest_offset", "ts", "bytes_in", "is_suspicious", user_key(F.col("user_name")).alias("user_key")
    ).where(F.col("user_key").isNotNull())
    x = F.col("bytes_in").cast("decimal(38,0)")
    r = running(
        ev,
        ["user_key"],
        {
            "_n": ("sum", F.col("bytes_in").isNotNull().cast("long")),
            "_s1": ("sum", x),
            "_s2": ("sum", x * x),
            "any_susp": ("any", F.col("is_suspicious")),
            "all_susp": ("all", F.col("is_suspicious")),
        },
    )
    n = F.col("_n").cast("decimal(38,0)")
    num = (n * F.col("_s2") - F.col("_s1") * F.col("_s1")).cast("double")
    sd = F.when(F.col("_n") > 0, F.sqrt(F.greatest(num, F.lit(0.0)) / (F.col("_n").cast("double") ** 2)))
    return r.select("ingest_offset", "user_key", sd.alias("sd_in"), "any_susp", "all_susp")


def distinct_count(spark: SparkSession, tables: str) -> DataFrame:
    """Per event, the distinct destination ports its source address touched in the last 60 s."""
    ev = accepted_events(spark, tables, where=nonempty(F.col("src_ip4"))).select(
        "ingest_offset", "ts", "src_ip4", "dst_port"
    )
    out = sliding_distinct(ev, ["src_ip4"], 60, "dst_port", "n_ports")
    return out.select("ingest_offset", "src_ip4", "n_ports")


def having_threshold(spark: SparkSession, tables: str) -> DataFrame:
    """Source addresses with at least 20 denied or failed events in a five-minute window."""
    ev = accepted_events(spark, tables, where=
        F.col("action").isin("deny", "failure") & nonempty(F.col("src_ip4"))
    ).select("ts", "src_ip4")
    out = time_batches(ev, ["src_ip4"], "5 minutes", [F.count(F.lit(1)).alias("n")])
    return out.where(F.col("n") >= 20).select("src_ip4", "window_start", "window_end", "n")


def partition_by_value(spark: SparkSession, tables: str) -> DataFrame:
    """A separate 10-event window per destination address: bytes sent within it, per event."""
    ev = accepted_events(spark, tables).select("ingest_offset", "ts", "dst_ip4", "bytes_out")
    out = sliding_count(ev, ["dst_ip4"], 10, {"out_10": F.col("bytes_out")})
    return out.select("ingest_offset", "dst_ip4", "window_rows", "out_10")


# Labelled severity bands and their conditions (Spark SQL).
SEVERITY_BANDS = {
    "elevated": "severity_id >= 4",
    "high": "severity_id >= 7",
    "low": "severity_id <= 3",
}


def partition_by_range(spark: SparkSession, tables: str) -> DataFrame:
    """Hourly counts per labelled severity band; an event counts in every band it meets."""
    ev = accepted_events(spark, tables).select("ingest_offset", "ts", "severity_id")
    labels = F.array_compact(F.array(*[F.when(F.expr(cond), F.lit(name)) for name, cond in SEVERITY_BANDS.items()]))
    banded = ev.withColumn("band", F.explode(labels))
    out = sliding_time(banded, ["band"], 3600, {"n_1h": F.lit(1).cast("long")})
    return out.select("band", "ingest_offset", "n_1h")


def length_window(spark: SparkSession, tables: str) -> DataFrame:
    """The last 100 events of each source stream: suspicious events among them, per event."""
    ev = accepted_events(spark, tables, where=F.col("data_source").isin(list(SOURCES))).select(
        "ingest_offset", "ts", F.col("data_source").alias("stream"), "is_suspicious"
    )
    out = sliding_count(ev, ["stream"], 100, {"n_susp": F.col("is_suspicious").cast("long")})
    return out.select("ingest_offset", "stream", "window_rows", F.coalesce("n_susp", F.lit(0)).alias("n_susp"))


def time_window(spark: SparkSession, tables: str) -> DataFrame:
    """Sliding one-hour window per destination: event count and bytes received, per event."""
    ev = accepted_events(spark, tables, where=nonempty(F.col("dst_ip4"))).select(
        "ingest_offset", "ts", "dst_ip4", "bytes_in"
    )
    out = sliding_time(
        ev,
        ["dst_ip4"],
        3600,
        {"n_1h": F.lit(1).cast("long"), "in_1h": F.col("bytes_in").cast("long")},
    )
    return out.select("ingest_offset", "dst_ip4", "n_1h", "in_1h")


def time_batch_window(spark: SparkSession, tables: str) -> DataFrame:
    """Hopping one-hour windows every 15 minutes per source: count, bytes sent, top severity."""
    ev = accepted_events(spark, tables, where=F.col("data_source").isin(list(SOURCES))).select(
        "ts", "data_source", "bytes_out", "severity_id"
    )
    out = time_batches(
        ev,
        ["data_source"],
        "1 hour",
        [
            F.count(F.lit(1)).alias("n"),
            F.sum(F.col("bytes_out").cast("long")).alias("out"),
            F.max("severity_id").alias("max_sev"),
        ],
        slide="15 minutes",
    )
    return out.select("data_source", "window_start", "window_end", "n", "out", "max_sev")


def length_batch_window(spark: SparkSession, tables: str) -> DataFrame:
    """One result per full block of 50 consecutive events from a source address."""
    ev = accepted_events(spark, tables, where=nonempty(F.col("src_ip4"))).select(
        "ingest_offset", "ts", "src_ip4", "bytes_out"
    )
    out = count_batches(
        ev,
        ["src_ip4"],
        50,
        [F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"), F.sum(F.col("bytes_out").cast("long")).alias("out")],
    )
    return out.select("src_ip4", "block", "first_ts", "last_ts", "out")


def session_window(spark: SparkSession, tables: str) -> DataFrame:
    """One result per burst of a user's activity; 30 minutes of silence ends a burst."""
    ev = accepted_events(spark, tables).select(
        "ingest_offset", "ts", "data_source", user_key(F.col("user_name")).alias("user_key")
    ).where(F.col("user_key").isNotNull())
    out = sessions(
        ev,
        ["user_key"],
        1800,
        [F.count(F.lit(1)).alias("n"), F.count_distinct("data_source").alias("n_sources")],
    )
    return out.select("user_key", "session_start", "session_end", "n", "n_sources")


def event_time_order(spark: SparkSession, tables: str) -> DataFrame:
    """Each stream's events numbered in event-time order and in arrival order."""
    ev = accepted_events(spark, tables, where=F.col("data_source").isin(list(SOURCES))).select(
        "ingest_offset", "ingest_ts", "ts", F.col("data_source").alias("stream")
    )
    ev = running(ev, ["stream"], {"pos": ("sum", F.lit(1).cast("long"))})
    ev = running(
        ev, ["stream"], {"arrival_pos": ("sum", F.lit(1).cast("long"))}, order=("ingest_ts", "ingest_offset"), ts="ingest_ts"
    )
    return ev.select("ingest_offset", "stream", "pos", "arrival_pos", (F.col("pos") != F.col("arrival_pos")).alias("disordered"))


def window_top_k(spark: SparkSession, tables: str) -> DataFrame:
    """For each hour, the five destinations that received the most bytes."""
    ev = accepted_events(spark, tables, where=nonempty(F.col("dst_ip4"))).select("ts", "dst_ip4", "bytes_out")
    hourly = time_batches(ev, ["dst_ip4"], "1 hour", [F.sum(F.col("bytes_out").cast("long")).alias("out")])
    hourly = hourly.where(F.col("out").isNotNull())
    ranked = top_k(hourly, ["window_start"], [F.col("out").desc(), F.col("dst_ip4").asc()], 5)
    return ranked.select("window_start", F.col("rank").cast("int").alias("rank"), "dst_ip4", "out")


def late_events(spark: SparkSession, tables: str, report: str | None = None) -> DataFrame:
    """Events that arrived after a later event of the same topic partition, and how late.

    The number of late rows per partition is written to the folder ``report``.
    """
    ev = accepted_events(spark, tables).select("ingest_offset", "ingest_ts", "ts", "data_source")
    ev = ev.withColumn("partition", F.floor(F.col("ingest_offset") / F.lit(10**12)).cast("long"))
    r = running(
        ev,
        ["partition"],
        {"max_before": ("max", F.col("ts"))},
        order=("ingest_ts", "ingest_offset"),
        ts="ingest_ts",
        inclusive=False,
    )
    late = r.where(F.col("ts") < F.col("max_before"))
    lateness = F.floor((F.unix_micros("max_before") - F.unix_micros("ts")) / 1000).cast("long")
    late = late.select("ingest_offset", "data_source", "ts", "max_before", lateness.alias("lateness_ms"))
    sinks.write_replacing(late_counts(late), report or scratch_path(spark, "late-counts"))
    return late


def late_counts(late: DataFrame) -> DataFrame:
    """Number of late rows per topic partition, for the audit report."""
    part = F.floor(F.col("ingest_offset") / F.lit(10**12)).cast("long").alias("partition")
    return late.groupBy(part).agg(F.count(F.lit(1)).alias("late_rows"))


def deduplicate(spark: SparkSession, tables: str) -> DataFrame:
    """Suppress repeats of an event type against a host for an hour after the last kept one."""
    ev = accepted_events(spark, tables).select("ingest_offset", "ts", "dst_ip4", "event_type")
    kept = keep_after_interval(ev, ["dst_ip4", "event_type"], 3600)
    return kept.select("ingest_offset", "dst_ip4", "event_type", "ts")


def register_transform(spark: SparkSession, tables: str) -> DataFrame:
    """A user stream processor as a rule kind: the first event of each new (user, source address)."""
    transforms = TransformRegistry()
    transforms.register("first_seen", first_seen)
    ev = accepted_events(spark, tables).select(
        "ingest_offset", "ts", "src_ip4", user_key(F.col("user_name")).alias("user_key")
    ).where(F.col("user_key").isNotNull() & nonempty(F.col("src_ip4")))
    out = transforms.apply("first_seen", ev, by=["user_key", "src_ip4"])
    return out.select("user_key", "src_ip4", "ingest_offset", "ts")


def register_aggregate(spark: SparkSession, tables: str) -> DataFrame:
    """A user aggregate in a rule: the lower median of bytes sent per source per day."""
    aggregates = AggregateRegistry()
    aggregates.register("lower_median", lower_median)
    ev = accepted_events(spark, tables, where=F.col("data_source").isin(list(SOURCES))).select(
        "data_source", F.to_date("ts").alias("day"), "bytes_out"
    )
    out = aggregates.apply("lower_median", ev, ["data_source", "day"], "bytes_out")
    return out.select("data_source", "day", F.col("lower_median").alias("median"), "n")


def approx_distinct_ports(spark: SparkSession, tables: str) -> DataFrame:
    """Estimated distinct destination ports per source address per hour.

    The HyperLogLog sketches only take the space that a group's ports need, so many small groups stay small.
    """
    ev = accepted_events(spark, tables, where=nonempty(F.col("src_ip4")) & F.col("dst_port").isNotNull()).select(
        "ts", "src_ip4", "dst_port"
    )
    out = time_batches(
        ev, ["src_ip4"], "1 hour", [F.hll_sketch_estimate(F.hll_sketch_agg("dst_port", 14)).cast("double").alias("n_ports_est")]
    )
    return out.select("src_ip4", "window_start", "n_ports_est")


def bytes_out_percentiles(spark: SparkSession, tables: str) -> DataFrame:
    """Approximate median, 95th and 99th percentile of bytes sent per source per day."""
    ev = accepted_events(spark, tables, where=
        F.col("data_source").isin(list(SOURCES)) & F.col("bytes_out").isNotNull()
    ).select("data_source", F.to_date("ts").alias("day"), "bytes_out")
    out = ev.groupBy("data_source", "day").agg(
        F.percentile_approx("bytes_out", [0.5, 0.95, 0.99], 10000).alias("_p"), F.count(F.lit(1)).alias("n")
    )
    return out.select(
        "data_source",
        "day",
        F.col("_p")[0].alias("p50"),
        F.col("_p")[1].alias("p95"),
        F.col("_p")[2].alias("p99"),
        "n",
    )


__all__ = [
    "running_aggregate", "running_statistics", "distinct_count", "having_threshold", "partition_by_value",
    "partition_by_range", "length_window", "time_window", "time_batch_window", "length_batch_window",
    "session_window", "event_time_order", "window_top_k", "late_events", "deduplicate", "register_transform",
    "register_aggregate", "approx_distinct_ports", "bytes_out_percentiles",
]
