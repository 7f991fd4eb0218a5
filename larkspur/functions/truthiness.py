"""Presence flags: 1 for a meaningful value, 0 for a missing, zero or empty one.

This follows Python truthiness: NULL, '', 0, -0.0, false and empty lists, maps and bytes
are 0; ' ', '0', NaN, [NULL] and every timestamp are 1. The flag is never NULL.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def presence_flag(col: Column, data_type: T.DataType) -> Column:
    """Integer 1 or 0 for ``col`` of type ``data_type``."""
    if isinstance(data_type, T.StringType):
        test = F.length(col) > 0
    elif isinstance(data_type, T.BinaryType):
        test = F.length(col) > 0
    elif isinstance(data_type, (T.ArrayType, T.MapType)):
        test = col.isNotNull() & (F.size(col) > 0)
    elif isinstance(data_type, T.BooleanType):
        test = col
    elif isinstance(data_type, T.NumericType):
        test = col != F.lit(0).cast(data_type)
    else:
        test = col.isNotNull()
    return F.when(test, F.lit(1)).otherwise(F.lit(0))


def presence_flag_of(df, name: str) -> Column:
    """``presence_flag`` of the column ``name`` of ``df``, typed from its schema."""
    return presence_flag(F.col(name), df.schema[name].dataType)
