import pytest
from watchtower.functions.columns import OutputTypeError, conform
from watchtower.functions.registry import FunctionExistsError, plus, register_cidr_match
from watchtower.sources.streams import StreamCatalog, StreamExistsError, UnknownFieldError

BASIC_JOBS = [
    "event_time_column", "split_by_source", "register_stream", "passthrough", "project", "filter_events",
    "compound_filter", "chain_queries", "typed_output", "map_output", "multi_output", "merge_streams",
    "union_into", "group_passthrough", "arithmetic_columns", "conditional_columns", "signal_format",
    "plus_columns", "register_function", "file_sink",
]


def test_register_stream_rejects_unknown_field_and_duplicate(spark):
    # Made-up rows for the test.
    df = spark.createDataFrame([(1, "a")], "event_id long, dst_ip4 string")
    catalog = StreamCatalog()
    with pytest.raises(UnknownFieldError):
        catalog.register("s", df, ["event_id", "dst_ip6"])
    assert "s" not in catalog
    catalog.register("s", df, ["dst_ip4", "event_id"])
    with pytest.raises(StreamExistsError):
        catalog.register("s", df, ["event_id"])
    assert catalog["s"].columns == ["dst_ip4", "event_id"]


def test_conform_binds_by_name_and_rejects_unsafe(spark):
    import pyspark.sql.types as T

    df = spark.createDataFrame([(1, "x", 5)], "event_id int, dst_ip4 string, extra int")
    schema = T.StructType([T.StructField("dst_ip4", T.StringType()), T.StructField("event_id", T.LongType())])
    out = conform(df, schema)
    assert out.columns == ["dst_ip4", "event_id"] and out.collect()[0] == ("x", 1)
    with pytest.raises(OutputTypeError):
        conform(df, T.StructType([T.StructField("event_id", T.ShortType())]))
    with pytest.raises(OutputTypeError):
        conform(df, T.StructType([T.StructField("nope", T.IntegerType())]))


def test_cidr_match_edge_cases(spark):
    try:
        register_cidr_match(spark)
    except FunctionExistsError:
        pass
    with pytest.raises(FunctionExistsError):
        register_cidr_match(spark)
    # Made-up addresses for the test, including malformed ones.
    cases = {
        "10.20.3.4": True, "10.20.255.255": True, "10.21.0.1": False, " 10.20.0.1": False, "10.20.0.1 ": False,
        "10.20.0": False, "10.20.0.256": False, "": False, "10.20.0.1\n": False, "a.b.c.d": False,
    }
    df = spark.createDataFrame([(k,) for k in cases] + [(None,)], "ip string")
    got = {r.ip: r.m for r in df.selectExpr("ip", "cidr_match(ip, '10.20.0.0/16') AS m").collect()}
    for k, v in cases.items():
        assert got[k] is v, k
    assert got[None] is False


def test_plus_rejects_strings_and_booleans(spark):
    df = spark.createDataFrame([(1, 2.5, "x", True)], "a int, b float, s string, f boolean")
    with pytest.raises(TypeError):
        plus(df.schema, "a", "s")
    with pytest.raises(TypeError):
        plus(df.schema, "a", "f")
    row = df.select(plus(df.schema, "a", "a").alias("l"), plus(df.schema, "a", "b").alias("d")).collect()[0]
    assert row.l == 2 and isinstance(row.l, int) and row.d == 3.5
