"""Key normalisation.

User names arrive in varying case, with surrounding spaces and in different Unicode
normal forms.  ``user_key`` maps them to one comparable value.  Spark has no built-in
Unicode normaliser, so NFC runs in a vectorised Arrow UDF; ASCII text, which NFC leaves
unchanged, is passed through without per-value Python work.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType


@F.pandas_udf(StringType())
def nfc(values: pd.Series) -> pd.Series:
    """Unicode NFC form of each string; null stays null."""
    present = values.notna()
    if not present.any():
        return values
    text = values[present]
    non_ascii = text.map(lambda s: not s.isascii())
    if not non_ascii.any():
        return values
    out = values.copy()
    idx = text.index[non_ascii.to_numpy()]
    out.loc[idx] = values.loc[idx].map(lambda s: unicodedata.normalize("NFC", s))
    return out


def user_key(col: Column) -> Column:
    """Surrounding spaces removed, lower-cased, Unicode NFC; null when empty or null."""
    trimmed = F.lower(F.trim(col))
    return F.when(trimmed != F.lit(""), nfc(trimmed))


def nonempty(col: Column) -> Column:
    """True when a string column is neither null nor empty."""
    return col.isNotNull() & (col != F.lit(""))
