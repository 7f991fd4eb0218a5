"""Whole-record serialisation."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from larkspur.functions.timecols import utc_text


def _json_ready(col: Column, data_type: T.DataType) -> Column:
    if isinstance(data_type, T.TimestampType):
        return utc_text(col)
    if isinstance(data_type, (T.DoubleType, T.FloatType)):
        return F.when(F.isnan(col), F.lit(None)).otherwise(col)
    if isinstance(data_type, T.ArrayType) and isinstance(
        data_type.elementType, (T.DoubleType, T.FloatType)
    ):
        return F.transform(col, lambda x: F.when(F.isnan(x), F.lit(None)).otherwise(x))
    if isinstance(data_type, T.ArrayType) and isinstance(data_type.elementType, T.TimestampType):
        return F.transform(col, utc_text)
    return col


def rows_to_json(df: DataFrame) -> Column:
    """JSON object of every column of ``df``: nulls kept, NaN as null, timestamps as UTC text."""
    fields = [_json_ready(F.col(f.name), f.dataType).alias(f.name) for f in df.schema.fields]
    return F.to_json(F.struct(*fields), {"ignoreNullFields": "false"})
