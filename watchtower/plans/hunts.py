"""Looking back over past events: indicators listed too late, and hosts an intruder could have reached."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from watchtower.functions.keys import nonempty
from watchtower.plans.joins import watched_values
from watchtower.session import scratch_path
from watchtower.sources.tables import accepted_events, read_table

# Ports of remote access and file shares.
SPREADING_PORTS = (22, 445, 3389)

# An address may be in a third of all events; its events meet copies of its listing in this many groups.
SALTS = 32


def retro_hunt(spark: SparkSession, tables: str) -> DataFrame:
    """Events that carried an indicator before it was first put on the watch list, counted per indicator and field."""
    changes = read_table(spark, tables, "indicators").where(F.lower("op").isin("add", "update"))
    listed = changes.groupBy("ind_type", F.lower(F.trim("indicator")).alias("indicator")).agg(F.min("change_ts").alias("listed_ts"))
    listed = listed.withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))
    values = watched_values(accepted_events(spark, tables)).withColumn("_salt", F.pmod(F.xxhash64("ingest_offset"), F.lit(SALTS)).cast("int"))
    hits = values.join(listed, ["ind_type", "indicator", "_salt"]).where(F.col("ts") < F.col("listed_ts"))
    return hits.groupBy("ind_type", "indicator", "field", "listed_ts").agg(
        F.count("*").alias("n"), F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts")
    ).select("ind_type", "indicator", "field", "listed_ts", "n", "first_ts", "last_ts")


def compromise_spread(spark: SparkSession, tables: str) -> DataFrame:
    """Every host that serious malware could have reached over remote access and file shares, and how.

    A host is exposed by its first infection, or by the first connection from a host
    exposed earlier.  Each pass over the connections extends the paths by one hop and
    keeps the earliest exposure of every host, until a pass changes nothing.  Passes are
    written to the shared folder, so none depends on the plan of the one before.
    """
    infected = ((F.col("data_source") == "trendmicro") & (F.col("event_type") == "malware_detected")
                & F.col("is_suspicious") & (F.col("severity_id") >= 7))
    connects = F.col("dst_port").isin(*SPREADING_PORTS) & nonempty(F.col("src_ip4"))
    events = accepted_events(spark, tables, where=nonempty(F.col("dst_ip4")) & (infected | connects))
    root = scratch_path(spark, "compromise-spread")
    events.select("src_ip4", F.col("dst_ip4").alias("ip4"), F.struct("ts", "ingest_offset").alias("at"), F.coalesce(infected, F.lit(False)).alias("infected"),
                  F.coalesce(connects, F.lit(False)).alias("connects")).write.parquet(f"{root}/steps")
    steps = spark.read.parquet(f"{root}/steps")

    def earliest(exposures: DataFrame, name: str) -> tuple[DataFrame, tuple]:
        exposures.groupBy("ip4").agg(F.min(F.struct("at", "hops")).alias("first")).select("ip4", "first.*").write.parquet(f"{root}/{name}")
        hosts = spark.read.parquet(f"{root}/{name}")
        return hosts, tuple(hosts.agg(F.count("*"), F.sum(F.xxhash64("ip4", "at", "hops").cast("decimal(38,0)"))).first())

    first = steps.where("infected").select("ip4", "at", F.lit(0).alias("hops"))
    links = steps.where("connects").select("src_ip4", "ip4", "at")
    hosts, state = earliest(first, "pass-0")
    before, passes = None, 0
    while state != before:
        before, passes = state, passes + 1
        sources = hosts.select(F.col("ip4").alias("src_ip4"), F.col("at").alias("exposed"), (F.col("hops") + 1).alias("hops"))
        reached = links.join(sources, "src_ip4").where(F.col("exposed") < F.col("at")).select("ip4", "at", "hops")
        hosts, state = earliest(first.unionByName(reached), f"pass-{passes}")
    return hosts.select("ip4", F.col("at.ingest_offset").alias("via_offset"), F.col("at.ts").alias("ts"), "hops")
