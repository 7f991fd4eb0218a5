"""Readers of the input tables, always with a declared schema."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from larkspur._executor import arrow_filesystem, ship_with_tasks

ship_with_tasks(__name__)

from larkspur import schemas


def table_path(folder: str, name: str) -> str:
    """Where table ``name`` lies in ``folder``."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` (one Parquet dataset ``<folder>/<name>.parquet``) with its schema."""
    return spark.read.schema(schemas.TABLES[name]).parquet(table_path(folder, name))


def _arrow_matches(spark_type: T.DataType, arrow_type: pa.DataType) -> bool:
    if isinstance(spark_type, T.LongType):
        return pa.types.is_int64(arrow_type)
    if isinstance(spark_type, T.IntegerType):
        return pa.types.is_int32(arrow_type)
    if isinstance(spark_type, T.DoubleType):
        return pa.types.is_float64(arrow_type)
    if isinstance(spark_type, T.StringType):
        return pa.types.is_string(arrow_type) or pa.types.is_large_string(arrow_type)
    if isinstance(spark_type, T.BinaryType):
        return pa.types.is_binary(arrow_type) or pa.types.is_large_binary(arrow_type)
    if isinstance(spark_type, T.TimestampType):
        # An instant: UTC-adjusted in the footer (INT96, the other instant encoding, is
        # recognised from the physical type by the caller).
        return pa.types.is_timestamp(arrow_type) and arrow_type.tz is not None
    if isinstance(spark_type, T.ArrayType):
        return (pa.types.is_list(arrow_type) or pa.types.is_large_list(arrow_type)) and _arrow_matches(
            spark_type.elementType, arrow_type.value_type
        )
    return False


#: Problems named when a table is refused.
SHOWN = 20
_PROBLEMS = T.StructType([T.StructField("file", T.StringType()), T.StructField("problem", T.StringType())])


def _footer_checker(expected: T.StructType):
    def check(batches):
        import pyarrow.parquet as pq

        for batch in batches:
            files, problems = [], []
            for uri in batch.column("file").to_pylist():
                fs, path = arrow_filesystem(uri)
                with fs.open_input_file(path) as handle:
                    footer = pq.ParquetFile(handle)
                    schema = footer.schema_arrow
                    physical = {
                        footer.schema.column(i).path: footer.schema.column(i).physical_type
                        for i in range(len(footer.schema))
                    }
                for field in expected.fields:
                    idx = schema.get_field_index(field.name)
                    if idx < 0:
                        files.append(uri)
                        problems.append(f"missing column {field.name}")
                        continue
                    arrow_type = schema.field(idx).type
                    legacy_instant = physical.get(field.name) == "INT96"
                    if not (_arrow_matches(field.dataType, arrow_type) or legacy_instant and
                            isinstance(field.dataType, T.TimestampType)):
                        files.append(uri)
                        problems.append(f"column {field.name} has type {arrow_type}")
            yield pa.RecordBatch.from_arrays(
                [pa.array(files, pa.string()), pa.array(problems, pa.string())], names=["file", "problem"]
            )

    return check


def read_strict(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read Parquet at ``path`` with ``schema``, failing if any file lacks a declared column or
    stores one with another type (instead of reading NULLs or casting).

    The files are listed as a table and their footers checked where that table lies, so a dataset
    of many files is validated in parallel; only a few of the problems come back to the driver.
    """
    files = spark.read.format("binaryFile").load(path).select(F.col("_metadata.file_path").alias("file"))
    problems = files.mapInArrow(_footer_checker(schema), _PROBLEMS).limit(SHOWN + 1).collect()
    if problems:
        detail = "; ".join(f"{r.file}: {r.problem}" for r in problems[:SHOWN])
        more = "; and more" if len(problems) > SHOWN else ""
        raise ValueError(f"{path} does not match its declared schema: {detail}{more}")
    return spark.read.schema(schema).parquet(path)


def read_source_records(spark: SparkSession, folder: str) -> DataFrame:
    """The raw source table with its sixteen declared columns, validated file by file."""
    return read_strict(spark, table_path(folder, "source_records"), schemas.SOURCE_RECORDS)
