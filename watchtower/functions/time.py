"""Event time: the rule job reads event time from epoch-millisecond text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Whole-text match of ASCII digits.  \A and \z are used rather than ^ and $ because a
# Java "$" also matches before a trailing line break.
EPOCH_MILLIS_PATTERN = r"\A[0-9]+\z"

# Largest millisecond count whose microsecond timestamp fits in a signed 64-bit value.
_MAX_MILLIS = 9_223_372_036_854_775


def is_epoch_millis_text(col: Column) -> Column:
    """True when the text is a plain decimal integer: no sign, spaces or decimal point."""
    return col.rlike(EPOCH_MILLIS_PATTERN)


def epoch_millis_to_ts(col: Column) -> Column:
    """UTC timestamp of epoch-millisecond text; null for anything that is not digits only."""
    millis = col.try_cast("long")
    return F.when(
        is_epoch_millis_text(col) & (millis <= F.lit(_MAX_MILLIS)),
        F.timestamp_millis(millis),
    )


def micros(ts: Column) -> Column:
    """Microseconds since the epoch of a timestamp column."""
    return F.unix_micros(ts)


def floor_to(ts: Column, seconds: int) -> Column:
    """Start of the epoch-aligned window of ``seconds`` that holds ``ts``."""
    step = seconds * 1_000_000
    return F.timestamp_micros(F.floor(F.unix_micros(ts) / F.lit(step)).cast("long") * F.lit(step))
