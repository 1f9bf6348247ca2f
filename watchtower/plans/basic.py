"""Stateless jobs: registration, projection, filters, derived columns and outputs.

These run as one scan with no per-key state.  Besides the shared first-delivery step
(a shuffle on ``event_id``) they are narrow transformations that stay in whole-stage
code generation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from watchtower.functions.columns import conform, div_toward_zero, ratio, safe_sum
from watchtower.functions.format import field_map, signal_text
from watchtower.functions.registry import ensure_cidr_match, plus
from watchtower.functions.time import epoch_millis_to_ts
from watchtower.session import scratch_path
from watchtower.sources import sinks
from watchtower.sources.streams import StreamCatalog, merge_streams as merge, multi_output as tag_outputs
from watchtower.sources.streams import split_by_source as route, union_into as union_all
from watchtower.sources.tables import accepted_events, read_table

EVENT_COLUMNS = [
    "ingest_offset", "ingest_ts", "event_id", "event_time", "data_source", "event_type", "event_category",
    "src_ip4", "src_port", "dst_ip4", "dst_port", "protocol", "user_name", "action", "access_check_results",
    "bytes_in", "bytes_out", "severity_id", "vuln_cvss", "cpu_pct", "is_suspicious", "business_unit",
    "dst_country", "dvc_host", "commandline", "file_hash_sha256",
]


def event_time_column(spark: SparkSession, tables: str) -> DataFrame:
    """Event time of every stored row from its epoch-millisecond text (null when not digits only)."""
    ev = read_table(spark, tables, "security_events")
    return ev.select("ingest_offset", epoch_millis_to_ts(F.col("event_time")).alias("event_ts"))


def split_by_source(spark: SparkSession, tables: str, out: str | None = None) -> DataFrame:
    """Route events to the five source streams, land them partitioned by stream, read back.

    Events of any other source (including case or space variants) are dropped.
    """
    routed = route(accepted_events(spark, tables)).select("ingest_offset", "event_id", "stream")
    path = out or scratch_path(spark, "streams")
    sinks.write_replacing(routed, path, partition_by=["stream"])
    return sinks.read_back(spark, path).select("ingest_offset", "event_id", "stream")


def register_stream(spark: SparkSession, tables: str) -> DataFrame:
    """Declare awsStream over the stored events with five fields in a chosen order."""
    catalog = StreamCatalog()
    ev = read_table(spark, tables, "security_events")
    fields = ["event_id", "event_time", "data_source", "dst_ip4", "access_check_results"]
    return catalog.register("awsStream", ev, fields, keep=["ingest_offset"])


def passthrough(spark: SparkSession, tables: str) -> DataFrame:
    """A rule with no select list: every field of the aws stream, unchanged."""
    ev = accepted_events(spark, tables, where=F.col("data_source") == "aws")
    return ev.select(*EVENT_COLUMNS)


def project(spark: SparkSession, tables: str) -> DataFrame:
    """A rule's select list: pick, reorder, repeat and rename columns."""
    ev = accepted_events(spark, tables)
    return ev.selectExpr(
        "dst_ip4 AS target", "event_id", "user_name AS actor", "dst_ip4 AS target_again", "ingest_offset"
    )


def filter_events(spark: SparkSession, tables: str) -> DataFrame:
    """Failed sign-ins of the graph stream."""
    ev = accepted_events(spark, tables, where=
        (F.col("data_source") == "graph") & (F.col("event_type") == "UserLoginFailed")
    )
    return ev.select("ingest_offset", "event_id", "ts", "user_name", "src_ip4")


COMPOUND_PREDICATE = (
    "(dst_port IN (22, 3389) AND action = 'deny') "
    "OR (is_suspicious AND user_name IS NOT NULL AND NOT user_name = '') "
    "OR bytes_out >= 100000000"
)


def compound_filter(spark: SparkSession, tables: str) -> DataFrame:
    """Events matching a predicate of comparisons, and/or/not and null tests (SQL null logic)."""
    ev = accepted_events(spark, tables, where=F.expr(COMPOUND_PREDICATE))
    return ev.select("ingest_offset", "event_id", "ts")


def chain_queries(spark: SparkSession, tables: str) -> DataFrame:
    """One rule's output feeds the next: total bytes of box events, then large transfers."""

    def box_totals(df: DataFrame) -> DataFrame:
        return df.where(F.col("data_source") == "box").select(
            "ingest_offset", "user_name", "event_type", "ts",
            safe_sum(F.col("bytes_in"), F.col("bytes_out")).alias("bytes_total"),
        )

    def large(df: DataFrame) -> DataFrame:
        return df.where(F.col("bytes_total") >= 10_000_000)

    return accepted_events(spark, tables).transform(box_totals).transform(large)


TYPED_OUTPUT_SCHEMA = T.StructType(
    [
        T.StructField("event_id", T.LongType()),
        T.StructField("ts", T.TimestampType()),
        T.StructField("dst_ip4", T.StringType()),
        T.StructField("severity_id", T.IntegerType()),
    ]
)


def typed_output(spark: SparkSession, tables: str) -> DataFrame:
    """A qualys rule's output conformed to a declared record type, bound by name."""
    ev = accepted_events(spark, tables, where=F.col("data_source") == "qualys")
    out = ev.select("ts", "dst_ip4", "severity_id", "event_id", "vuln_cvss", "user_name")
    return conform(out, TYPED_OUTPUT_SCHEMA)


def map_output(spark: SparkSession, tables: str) -> DataFrame:
    """Each trendmicro event as a name-to-text map, the form handed to signal formatting."""
    ev = accepted_events(spark, tables, where=F.col("data_source") == "trendmicro")
    names = ["event_id", "dst_ip4", "src_ip4", "user_name", "dst_port", "file_hash_sha256"]
    return ev.select("ingest_offset", field_map({n: F.col(n) for n in names}).alias("fields"))


def multi_output(spark: SparkSession, tables: str) -> DataFrame:
    """One rule set, two named outputs, returned together and tagged."""
    ev = accepted_events(spark, tables)
    denied = ev.where(F.col("action") == "deny").select(
        "ingest_offset", "event_id", "ts", F.col("dst_port").alias("reason")
    )
    failed = ev.where(F.col("action") == "failure").select("ingest_offset", "event_id", "ts")
    out = tag_outputs({"denied": denied, "failed": failed})
    return out.select("output", "ingest_offset", "event_id", "ts", "reason")


def merge_streams(spark: SparkSession, tables: str) -> DataFrame:
    """A rule with two input streams; rows keep their stream's name."""
    ev = accepted_events(spark, tables).select("data_source", "ingest_offset", "event_id", "user_name", "ts")
    merged = merge(
        {
            "awsStream": ev.where(F.col("data_source") == "aws").drop("data_source"),
            "graphStream": ev.where(F.col("data_source") == "graph").drop("data_source"),
        }
    )
    return merged.select("stream", "ingest_offset", "event_id", "user_name", "ts")


def union_into(spark: SparkSession, tables: str) -> DataFrame:
    """Three rules inserting into one output; an event matched twice appears twice."""
    ev = accepted_events(spark, tables).select("ingest_offset", "event_id", "ts", "dst_port", "action", "is_suspicious")
    cols = ["ingest_offset", "event_id", "ts"]
    return union_all(
        [
            ev.where(F.col("dst_port") == 22).select(*cols),
            ev.where(F.col("action") == "deny").select(*cols),
            ev.where(F.col("is_suspicious")).select(*cols),
        ]
    )


def group_passthrough(spark: SparkSession, tables: str) -> DataFrame:
    """A grouped select with no aggregate: one row per event, not per group."""
    ev = accepted_events(spark, tables, where=F.col("data_source") == "aws")
    return ev.select("ingest_offset", "dst_ip4", "event_type")


def arithmetic_columns(spark: SparkSession, tables: str) -> DataFrame:
    """Sums, ratios, integer division and remainders that never stop the job."""
    ev = accepted_events(spark, tables).select("ingest_offset", "bytes_in", "bytes_out")
    ev = ev.withColumn("kib", div_toward_zero("bytes_out", 1024))
    return ev.select(
        "ingest_offset",
        safe_sum(F.col("bytes_in"), F.col("bytes_out")).alias("total"),
        ratio(F.col("bytes_out"), F.col("bytes_in")).alias("ratio"),
        "kib",
        (F.col("bytes_out").cast("long") - F.col("kib") * 1024).cast("int").alias("rem"),
    )


def conditional_columns(spark: SparkSession, tables: str) -> DataFrame:
    """Conditionals, null defaults, extremes and safe casts."""
    ev = accepted_events(spark, tables)
    sev = F.col("severity_id")
    band = (
        F.when(sev >= 7, "high").when(sev >= 4, "medium").when(sev.isNotNull(), "low").otherwise("unknown")
    )
    actor = F.when(F.col("user_name").isNotNull() & (F.col("user_name") != ""), F.col("user_name")).otherwise("unknown")
    return ev.select(
        "ingest_offset",
        band.alias("band"),
        actor.alias("actor"),
        F.greatest("bytes_in", "bytes_out").alias("peak"),
        F.col("cpu_pct").try_cast("int").alias("cpu_whole"),
    )


SIGNAL_FIELDS = ["bytes_out", "dst_ip4", "event_id", "src_ip4", "user_name"]


def signal_format(spark: SparkSession, tables: str) -> DataFrame:
    """Each aws event rendered as the signal text the rule job writes."""
    ev = accepted_events(spark, tables, where=F.col("data_source") == "aws")
    return ev.select("ingest_offset", signal_text({n: F.col(n) for n in SIGNAL_FIELDS}).alias("signal"))


def plus_columns(spark: SparkSession, tables: str) -> DataFrame:
    """The sample user function: integer sum of integers, double sum once one is fractional."""
    ev = accepted_events(spark, tables)
    return ev.select(
        "ingest_offset",
        plus(ev.schema, "bytes_in", "bytes_out", "dst_port").alias("plus_long"),
        plus(ev.schema, "cpu_pct", "severity_id").alias("plus_double"),
    )


def register_function(spark: SparkSession, tables: str) -> DataFrame:
    """A rule predicate calling a registered user function: destinations inside 10.20.0.0/16."""
    ensure_cidr_match(spark)
    ev = accepted_events(spark, tables, where=F.expr("cidr_match(dst_ip4, '10.20.0.0/16')"))
    return ev.select("ingest_offset", "dst_ip4", "ts")


FILE_SINK_PREDICATE = "action = 'deny' AND dst_port = 22"


def file_sink(spark: SparkSession, tables: str, out: str | None = None) -> DataFrame:
    """Write a rule's matches to a folder, replacing earlier runs, and read the folder back."""
    ev = accepted_events(spark, tables, where=F.expr(FILE_SINK_PREDICATE))
    matches = ev.select("ingest_offset", "event_id", "ts", "src_ip4", "dst_ip4")
    path = out or scratch_path(spark, "file-sink")
    sinks.write_replacing(matches, path)
    return sinks.read_back(spark, path).select("ingest_offset", "event_id", "ts", "src_ip4", "dst_ip4")
