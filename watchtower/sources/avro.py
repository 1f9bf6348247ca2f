"""Bare Avro binary records (no container header, no registry id) for event payloads.

Spark's own Avro functions live in an optional package; when it is absent these
Arrow-batched UDFs encode and decode the flat event record.  The codec covers the
types the event schema uses: int, float, boolean and string.
"""

from __future__ import annotations

import struct

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The event record: field names and Avro types, in schema order.
EVENT_RECORD = [
    ("event_id", "int"),
    ("event_time", "string"),
    ("data_source", "string"),
    ("dst_ip4", "string"),
    ("access_check_results", "string"),
    ("src_ip4", "string"),
    ("user_name", "string"),
    ("event_type", "string"),
    ("dst_port", "int"),
    ("bytes_in", "int"),
    ("bytes_out", "int"),
    ("vuln_cvss", "int"),
    ("cpu_pct", "float"),
    ("is_suspicious", "boolean"),
]

_SPARK_TYPES = {"int": T.IntegerType(), "string": T.StringType(), "float": T.FloatType(), "boolean": T.BooleanType()}

DECODED_TYPE = T.StructType(
    [T.StructField(n, _SPARK_TYPES[t]) for n, t in EVENT_RECORD] + [T.StructField("decode_error", T.StringType())]
)


def _varint(n: int, out: bytearray) -> None:
    z = (n << 1) ^ (n >> 63)
    z &= (1 << 64) - 1
    while z >= 0x80:
        out.append((z & 0x7F) | 0x80)
        z >>= 7
    out.append(z)


def encode_record(values: list) -> bytes:
    """One record in Avro binary; values follow ``EVENT_RECORD``."""
    out = bytearray()
    for (_, kind), v in zip(EVENT_RECORD, values):
        if kind == "int":
            _varint(int(v), out)
        elif kind == "string":
            b = v.encode("utf-8")
            _varint(len(b), out)
            out += b
        elif kind == "float":
            out += struct.pack("<f", float(v))
        else:
            out.append(1 if v else 0)
    return bytes(out)


def _read_varint(buf: bytes, pos: int) -> tuple[int, int]:
    shift = z = 0
    while True:
        if pos >= len(buf) or shift > 63:
            raise ValueError("truncated or overlong varint")
        b = buf[pos]
        pos += 1
        z |= (b & 0x7F) << shift
        if b < 0x80:
            break
        shift += 7
    return (z >> 1) ^ -(z & 1), pos


def decode_record(buf: bytes) -> list:
    """Decode one record; raises ValueError when the payload is not exactly one record."""
    pos = 0
    values = []
    for name, kind in EVENT_RECORD:
        if kind == "int":
            v, pos = _read_varint(buf, pos)
            if not -(2**31) <= v < 2**31:
                raise ValueError(f"{name} out of int range")
        elif kind == "string":
            n, pos = _read_varint(buf, pos)
            if n < 0 or pos + n > len(buf):
                raise ValueError(f"{name} runs past the end")
            v = buf[pos : pos + n].decode("utf-8")
            pos += n
        elif kind == "float":
            if pos + 4 > len(buf):
                raise ValueError(f"{name} runs past the end")
            v = struct.unpack("<f", buf[pos : pos + 4])[0]
            pos += 4
        else:
            if pos >= len(buf) or buf[pos] > 1:
                raise ValueError(f"{name} is not a boolean byte")
            v = buf[pos] == 1
            pos += 1
        values.append(v)
    if pos != len(buf):
        raise ValueError("trailing bytes after the record")
    return values


@F.pandas_udf(T.BinaryType())
def _encode_udf(*cols: pd.Series) -> pd.Series:
    return pd.Series([encode_record(list(vals)) for vals in zip(*cols)])


@F.pandas_udf(DECODED_TYPE)
def _decode_udf(payload: pd.Series) -> pd.DataFrame:
    rows = []
    for buf in payload:
        try:
            if buf is None:
                raise ValueError("missing payload")
            rows.append(decode_record(bytes(buf)) + [None])
        except (ValueError, UnicodeDecodeError) as exc:
            rows.append([None] * len(EVENT_RECORD) + [str(exc)])
    return pd.DataFrame(rows, columns=[n for n, _ in EVENT_RECORD] + ["decode_error"])


def low_int32(col: Column) -> Column:
    """The low 32 bits of a 64-bit integer as a signed 32-bit integer."""
    low = col.cast("long").bitwiseAND(F.lit(0xFFFFFFFF))
    return F.when(low >= 2**31, low - 2**32).otherwise(low).cast("int")


def event_record_columns(events) -> list[Column]:
    """Event columns prepared for encoding: 32-bit id, null strings as '', null numbers as 0."""
    cols = []
    for name, kind in EVENT_RECORD:
        c = F.col(name)
        if name == "event_id":
            c = low_int32(c)
        elif kind == "string":
            c = F.coalesce(c, F.lit(""))
        elif kind == "int":
            c = F.coalesce(c.cast("int"), F.lit(0))
        elif kind == "float":
            c = F.coalesce(c.cast("float"), F.lit(0.0).cast("float"))
        else:
            c = F.coalesce(c.cast("boolean"), F.lit(False))
        cols.append(c.alias(name))
    return cols


def encode_events(events) -> Column:
    """Avro payload column for a DataFrame holding the event record's columns."""
    return _encode_udf(*event_record_columns(events))


def decode_payload(payload: Column) -> Column:
    """Struct of the decoded fields plus ``decode_error`` (null when the payload decoded)."""
    return _decode_udf(payload)
