import pytest
from pyspark.sql import functions as F

from watchtower.plans import ingest
from watchtower.sources.avro import EVENT_RECORD, decode_record, encode_record, event_record_columns


def test_codec_round_trip_and_rejects():
    # Values below are made up for the test.
    values = [-5, "1709255992055", "aws", "10.0.0.1", "", "", "José", "x" * 300, 0, 2**31 - 1, -(2**31), 7, 30.5, True]
    buf = encode_record(values)
    assert decode_record(buf) == values
    for bad in (buf[:-1], buf + b"\x00", b"", b"\xff" * 3):
        with pytest.raises(ValueError):
            decode_record(bad)


def test_publish_then_decode_gives_back_the_fields(spark, sf001, odd):
    for tables in (sf001, odd):
        published = ingest.avro_event_publish(spark, tables)
        ev = spark.read.parquet(f"{tables}/security_events.parquet")
        assert published.count() == ev.count()
        assert published.where(F.col("msg_key") != F.col("msg_key").cast("long").cast("string")).count() == 0
        decoded = ingest.decode_avro_events(published.select("ingest_offset", "value"))
        want = ev.select("ingest_offset", *event_record_columns(ev))
        assert decoded.count() == ev.count()
        assert decoded.exceptAll(want).count() == 0 and want.exceptAll(decoded).count() == 0


def test_decode_rejects_garbage(spark):
    good = encode_record([1, "1", "aws", "", "", "", "", "", 0, 0, 0, 0, 0.0, False])
    df = spark.createDataFrame([(1, good), (2, good[:5]), (3, b"junk")], "ingest_offset long, value binary")
    out = ingest.decode_avro_events(df)
    assert [r.ingest_offset for r in out.collect()] == [1]
    assert len(EVENT_RECORD) == 14


def test_payloads_are_decoded_once(spark, tmp_path):
    """A made-up broken payload is rejected as it came, and reading the result decodes nothing again."""
    good = encode_record([1, "5", "aws", "10.0.0.1", "", "", "", "x", 0, 1, 2, 7, 30.5, True])
    payloads = spark.createDataFrame([(1, bytearray(good)), (2, bytearray(b"\xff"))], "ingest_offset long, value binary")
    decoded = ingest.decode_avro_events(payloads, rejects=str(tmp_path / "rejects"))
    assert [r.ingest_offset for r in decoded.collect()] == [1]
    assert [(r.ingest_offset, bytes(r.value)) for r in spark.read.parquet(str(tmp_path / "rejects")).collect()] == [(2, b"\xff")]
    assert "Python" not in decoded._jdf.queryExecution().sparkPlan().toString()
