"""Surrogate keys and change-detection digests.

hash(v1, v2, ...) is the lower-case MD5 hex digest of the UTF-8 text made by joining the
values with ``||``. Each value is printed as text: integers in decimal, whole-valued doubles
without a fraction (7.0 prints as ``7``), strings exactly as stored, NULL as ``^^``. Column
order matters and nothing is trimmed or case-folded. The scheme is unescaped, so a NULL and
the literal text ``^^`` give the same digest; that collision is kept on purpose so that keys
stay compatible with other loaders of the same vault.
"""

from __future__ import annotations

from typing import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Separator between values and the stand-in for NULL in the hashed text.
HASH_SEPARATOR = "||"
NULL_TOKEN = "^^"

# From here on a whole double may not fit a long and is printed as a decimal.
_LONG_LIMIT = 1e15


def value_text(col: Column, data_type: T.DataType) -> Column:
    """Text of one value as the hash prints it; NULL stays NULL."""
    if isinstance(data_type, (T.DoubleType, T.FloatType)):
        large = F.coalesce(col.try_cast("decimal(38,0)").cast("string"), col.cast("string"))
        digits = F.when(F.abs(col) < F.lit(_LONG_LIMIT), col.cast("long").cast("string")).otherwise(large)
        return F.when(col % 1 == 0, digits).otherwise(col.cast("string"))
    if isinstance(data_type, T.StringType):
        return col
    return col.cast("string")


def hashed_text(df: DataFrame, columns: Iterable[str]) -> Column:
    """The text whose digest stands for the named columns of ``df``, in the given order."""
    types = {f.name: f.dataType for f in df.schema.fields}
    parts = [F.coalesce(value_text(F.col(c), types[c]), F.lit(NULL_TOKEN)) for c in columns]
    if not parts:
        raise ValueError("hash_columns needs at least one column")
    return F.concat_ws(HASH_SEPARATOR, *parts)


def hash_columns(df: DataFrame, columns: Iterable[str]) -> Column:
    """Digest of the named columns of ``df``, in the given order."""
    return F.md5(hashed_text(df, columns))


def hash_key(df: DataFrame, key_columns: Iterable[str]) -> Column:
    """Surrogate key of a business key."""
    return hash_columns(df, key_columns)


def hash_diff(df: DataFrame, payload_columns: Iterable[str]) -> Column:
    """Digest of descriptive columns, used to detect changed payloads."""
    return hash_columns(df, payload_columns)
