"""Detection jobs that combine several operators into one alert."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from watchtower.functions.keys import nonempty, user_key
from watchtower.operators.dedup import keep_after_interval
from watchtower.operators.ordinal import first_later, running
from watchtower.operators.windows import sliding_distinct, sliding_time, time_batches
from watchtower.plans.joins import current_assets
from watchtower.sources.tables import SOURCES, accepted_events

# Failed and successful sign-ins, as exact (data_source, event_type) pairs.
FAILED_SIGNINS = [("graph", "UserLoginFailed"), ("box", "FAILED_LOGIN")]
SUCCESSFUL_SIGNINS = [("graph", "UserLoggedIn"), ("box", "LOGIN")]


def _one_of(pairs):
    cond = None
    for src, typ in pairs:
        c = (F.col("data_source") == src) & (F.col("event_type") == typ)
        cond = c if cond is None else cond | c
    return cond


def brute_force_detection(spark: SparkSession, tables: str) -> DataFrame:
    """At least 20 failed sign-ins from an address in ten minutes, then a success within 30 minutes.

    One alert per address per hour: pairs are walked in success order and a pair is
    kept once an hour has passed since the last kept success.
    """
    ev = accepted_events(spark, tables, where=nonempty(F.col("src_ip4")))
    ev = ev.where(_one_of(FAILED_SIGNINS) | _one_of(SUCCESSFUL_SIGNINS)).select(
        "ingest_offset", "ts", "src_ip4", _one_of(FAILED_SIGNINS).alias("is_fail")
    )
    fails = sliding_time(ev.where("is_fail"), ["src_ip4"], 600, {"n_fail": F.lit(1).cast("long")})
    trips = fails.where(F.col("n_fail") >= 20)
    successes = ev.where(~F.col("is_fail")).withColumn("n_fail", F.lit(None).cast("long"))
    pairs = first_later(trips.unionByName(successes), ["src_ip4"], F.col("is_fail"), ~F.col("is_fail"))
    pairs = pairs.where(F.unix_micros("b_ts") - F.unix_micros("a_ts") <= 1800 * 1_000_000)
    pairs = pairs.select(
        "src_ip4",
        F.col("a_ingest_offset").alias("trip_offset"),
        F.col("a_ts").alias("trip_ts"),
        F.col("a_n_fail").alias("n_fail"),
        F.col("b_ingest_offset").alias("success_offset"),
        F.col("b_ts").alias("success_ts"),
    )
    kept = keep_after_interval(
        pairs, ["src_ip4"], 3600, order=("success_ts", "success_offset", "trip_ts", "trip_offset"), ts="success_ts"
    )
    return kept.select("src_ip4", "trip_offset", "n_fail", "success_offset", "success_ts")


def port_scan_detection(spark: SparkSession, tables: str) -> DataFrame:
    """A source touching 25 or more distinct ports on one host within 60 s, at most one alert per source per hour."""
    # Nearly all events have both addresses: one shuffle of these columns moves less than looking the first deliveries up.
    ev = accepted_events(spark, tables).select("ingest_offset", "ts", "src_ip4", "dst_ip4", "dst_port")
    ev = ev.where(nonempty(F.col("src_ip4")) & nonempty(F.col("dst_ip4")))
    counted = sliding_distinct(ev, ["src_ip4", "dst_ip4"], 60, "dst_port", "n_ports")
    candidates = counted.where(F.col("n_ports") >= 25)
    kept = keep_after_interval(candidates, ["src_ip4"], 3600)
    return kept.select("src_ip4", "dst_ip4", "ingest_offset", "ts", "n_ports")


def exfiltration_detection(spark: SparkSession, tables: str) -> DataFrame:
    """Hours in which a user sent at least 100 MB and ten times their recent hourly average.

    The baseline is the mean over the user's active hours in the previous 168 hours.
    The hourly table has one row per active (user, hour), so the per-user window over
    it is small even for the busiest user.
    """
    ev = accepted_events(spark, tables, where=F.col("data_source").isin("box", "aws")).select(
        "ts", "bytes_out", user_key(F.col("user_name")).alias("user_key")
    ).where(F.col("user_key").isNotNull())
    hourly = time_batches(ev, ["user_key"], "1 hour", [F.sum(F.col("bytes_out").cast("long")).alias("_out")])
    hourly = hourly.withColumn("out", F.coalesce("_out", F.lit(0).cast("long")))
    hourly = hourly.withColumn("_h", F.floor(F.unix_seconds("window_start") / 3600).cast("long"))
    w = Window.partitionBy("user_key").orderBy("_h").rangeBetween(-168, -1)
    scored = hourly.withColumn("baseline", F.avg("out").over(w)).withColumn("n_hours", F.count("out").over(w))
    alerts = scored.where(
        (F.col("n_hours") >= 3) & (F.col("out") >= 100_000_000) & (F.col("out") >= 10 * F.col("baseline"))
    )
    return alerts.select("user_key", "window_start", "out", "baseline", "n_hours")


def critical_asset_alerts(spark: SparkSession, tables: str) -> DataFrame:
    """Suspicious or severe events against critical or high-value hosts, one alert per host per hour."""
    ev = accepted_events(spark, tables, where=
        F.col("is_suspicious") | (F.col("severity_id") >= 8)
    ).select("ingest_offset", "ts", "dst_ip4")
    assets = current_assets(spark, tables).where(F.lower("criticality").isin("critical", "high")).select(
        F.col("ip4").alias("dst_ip4"), "host", F.lower("criticality").alias("criticality")
    )
    hits = ev.join(assets, "dst_ip4")
    out = time_batches(
        hits,
        ["dst_ip4"],
        "1 hour",
        [
            F.min(F.struct("ts", "ingest_offset")).alias("_first"),
            F.count(F.lit(1)).alias("n"),
            F.first("host").alias("host"),
            F.first("criticality").alias("criticality"),
        ],
    )
    return out.select("dst_ip4", "window_start", F.col("_first.ingest_offset").alias("first_offset"), "n", "host",
                      "criticality")


def silent_source_detection(spark: SparkSession, tables: str) -> DataFrame:
    """Periods of an hour or more in which a log source sent no events.

    The previous event time per source comes from a bucketed running maximum, so the
    five sources, each a large share of all events, spread over many tasks.
    """
    ev = accepted_events(spark, tables, where=F.col("data_source").isin(list(SOURCES))).select(
        "ingest_offset", "ts", "data_source"
    )
    r = running(ev, ["data_source"], {"last_seen": ("max", F.col("ts"))}, inclusive=False)
    gap = F.unix_micros("ts") - F.unix_micros("last_seen")
    gaps = r.where(F.col("last_seen").isNotNull() & (gap >= 3600 * 1_000_000))
    return gaps.select(
        "data_source", "last_seen", F.col("ts").alias("resumed"), F.floor(gap / 1_000_000).cast("long").alias("gap_s")
    )
