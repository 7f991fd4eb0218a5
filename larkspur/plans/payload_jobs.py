"""Jobs over downloaded export chunks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larkspur import workspace
from larkspur.functions import decode_utf8, is_utf8
from larkspur.operators import download_lines, payloads
from larkspur.sources import read_table


def filter_payloads(spark: SparkSession, tables: str) -> DataFrame:
    """Per request: how many distinct chunks survived the empty and sentinel checks, and whether any did."""
    return payloads.request_status(read_table(spark, tables, "payload_chunks"))


def decode_chunks(spark: SparkSession, tables: str) -> DataFrame:
    """Every chunk with whether it is strict UTF-8 and its text (empty when it is not)."""
    chunks = read_table(spark, tables, "payload_chunks")
    return chunks.select(
        "request_id", "chunk_no",
        is_utf8(F.col("payload")).alias("is_utf8"),
        decode_utf8(F.col("payload")).alias("text"),
    )


def decode_request_payloads(spark: SparkSession, tables: str) -> DataFrame:
    """Write one file per downloaded request from its kept chunks in order, then report each
    file: url, content, size and whether it is valid UTF-8."""
    chunks = read_table(spark, tables, "payload_chunks")
    folder = workspace.new_run_folder(spark, "downloads")
    payloads.write_request_files(chunks, folder)
    return payloads.request_files(spark, folder, chunks)


def load_records(chunks: DataFrame, folder: str) -> tuple[DataFrame, DataFrame]:
    """Write the records of all downloads to ``<folder>/records`` and the lines that are none,
    unchanged, to ``<folder>/rejected``; returns both tables. Together they have every line that is
    not blank, and a bad line affects no other."""
    spark = chunks.sparkSession
    workspace.shared_folder(spark)
    parsed = download_lines.parsed_lines(download_lines.request_lines(chunks)).checkpoint(eager=True)
    parsed.filter("valid").select(*download_lines.RECORD_COLUMNS).write.parquet(f"{folder}/records")
    parsed.filter("NOT valid").select(*download_lines.REJECTED_COLUMNS).write.parquet(f"{folder}/rejected")
    return spark.read.parquet(f"{folder}/records"), spark.read.parquet(f"{folder}/rejected")


def load_downloaded_records(spark: SparkSession, tables: str) -> DataFrame:
    """The records of all downloaded exports as a typed table; lines that are no valid records go to
    a quarantine table beside it."""
    chunks = read_table(spark, tables, "payload_chunks")
    return load_records(chunks, workspace.new_run_folder(spark, "records"))[0]


# SQL stating the chunk verdicts (DuckDB dialect).
FILTER_PAYLOADS_SQL = """
SELECT request_id, count(DISTINCT CASE WHEN octet_length(payload) > 0
    AND payload NOT IN ('null'::BLOB, '{"detail":"Not Found"}'::BLOB) THEN chunk_no END) AS kept_chunks,
  count(DISTINCT CASE WHEN octet_length(payload) > 0
    AND payload NOT IN ('null'::BLOB, '{"detail":"Not Found"}'::BLOB) THEN chunk_no END) > 0 AS downloaded
FROM payload_chunks GROUP BY request_id
"""
DECODE_UTF8_SQL = """
SELECT request_id, chunk_no, try(decode(payload)) IS NOT NULL AS is_utf8, coalesce(try(decode(payload)), '') AS text
FROM payload_chunks
"""
