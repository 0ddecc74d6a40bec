"""Size-checked broadcasts.

A side is broadcast only after its size is measured: its row count (one
aggregation) times the widest size Spark assumes for a row of its schema
must stay under ``MAX_BROADCAST_BYTES``. Larger sides are left to a shuffle
join, which adaptive execution can still split when a key is skewed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Largest estimated size of a side that is sent whole to every executor.
MAX_BROADCAST_BYTES = 64 * 1024 * 1024


# Assumed bytes per value of each type; strings and variants take a typical length.
_FIXED = {
    T.BooleanType: 1, T.ByteType: 1, T.ShortType: 2, T.IntegerType: 4, T.LongType: 8, T.FloatType: 4,
    T.DoubleType: 8, T.DateType: 4, T.TimestampType: 8, T.TimestampNTZType: 8, T.StringType: 20,
    T.BinaryType: 100, T.NullType: 1, T.VariantType: 256,
}


def value_bytes(t: T.DataType) -> int:
    """Assumed bytes of one value of type ``t``."""
    if isinstance(t, T.DecimalType):
        return 8 if t.precision <= 18 else 16
    if isinstance(t, T.StructType):
        return sum(value_bytes(f.dataType) for f in t.fields)
    if isinstance(t, T.ArrayType):
        return value_bytes(t.elementType)
    if isinstance(t, T.MapType):
        return value_bytes(t.keyType) + value_bytes(t.valueType)
    return _FIXED.get(type(t), 16)


def row_bytes(df: DataFrame) -> int:
    """Estimated bytes per row of ``df``."""
    return max(1, value_bytes(df.schema))


def fits_broadcast(df: DataFrame, max_bytes: int = MAX_BROADCAST_BYTES) -> bool:
    """Whether ``df``, counted now, is small enough to broadcast."""
    return df.count() * row_bytes(df) <= max_bytes


def maybe_broadcast(df: DataFrame, max_bytes: int = MAX_BROADCAST_BYTES) -> DataFrame:
    """``df`` marked for broadcast when it fits, otherwise unchanged."""
    return F.broadcast(df) if fits_broadcast(df, max_bytes) else df
