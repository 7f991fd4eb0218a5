"""Jobs over the raw source table: each takes a session and the folder holding the tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larkspur import workspace
from larkspur.functions import (
    array_median,
    bits_to_int,
    duration_hours,
    hour_of_day,
    month_of_year,
    presence_flag_of,
    rows_to_json,
    safe_key,
)
from larkspur.operators import cleaning, quality
from larkspur.plans.features import KIND_GROUPS
from larkspur.sources import read_source_records, read_table


def _source(spark: SparkSession, tables: str) -> DataFrame:
    return read_source_records(spark, tables)


def read_source(spark: SparkSession, tables: str) -> DataFrame:
    """Every raw row with the sixteen declared columns; a file that does not match fails."""
    return _source(spark, tables)


def exclude_tagged(spark: SparkSession, tables: str) -> DataFrame:
    """Rows whose tag list is known not to hold 'blocked' (a NULL list or NULL element is unknown, so dropped)."""
    df = cleaning.exclude_tagged(_source(spark, tables), "tags", "blocked")
    return df.select("rec_id", "user_id", "tags")


def exclude_soft_deleted(spark: SparkSession, tables: str) -> DataFrame:
    """Rows whose soft-delete flag is exactly 0."""
    return cleaning.exclude_soft_deleted(_source(spark, tables)).select("rec_id", "deleted")


def filter_in_list(spark: SparkSession, tables: str) -> DataFrame:
    """Rows whose segment is exactly A, B or C."""
    return cleaning.filter_in_list(_source(spark, tables), "segment", ["A", "B", "C"]).select("rec_id", "segment")


def filter_not_null(spark: SparkSession, tables: str) -> DataFrame:
    """Rows that have a record id."""
    return cleaning.filter_not_null(_source(spark, tables), "rec_id").select("rec_id", "user_id")


def filter_compound(spark: SparkSession, tables: str) -> DataFrame:
    """Rows flagged as priority, or scored above 100 for a kind other than error."""
    return cleaning.filter_compound(_source(spark, tables)).select("rec_id", "kind", "score_text")


def label_by_value_sets(spark: SparkSession, tables: str) -> DataFrame:
    """Each row's kind labelled 'browse', 'failure' or 'none'."""
    return _source(spark, tables).select(
        "rec_id", "kind", cleaning.label_by_value_sets(F.col("kind"), KIND_GROUPS).alias("group")
    )


def derive_and_drop(spark: SparkSession, tables: str) -> DataFrame:
    """Every row with the amount presence flag added and the payload column dropped."""
    return cleaning.derive_and_drop(_source(spark, tables), "field_exists_1", "amount", "props")


def duration(spark: SparkSession, tables: str) -> DataFrame:
    """Each row's duration in hours, counted in whole seconds."""
    return _source(spark, tables).select(
        "rec_id", "started_at", "ended_at",
        duration_hours(F.col("started_at"), F.col("ended_at")).alias("duration_hours"),
    )


def hours_of_day(spark: SparkSession, tables: str) -> DataFrame:
    """UTC hour of the start and of the end (0 when unknown)."""
    return _source(spark, tables).select(
        "rec_id",
        hour_of_day(F.col("started_at")).alias("start_hour"),
        hour_of_day(F.col("ended_at")).alias("end_hour"),
    )


def end_month(spark: SparkSession, tables: str) -> DataFrame:
    """UTC month of the end (0 when unknown)."""
    return _source(spark, tables).select("rec_id", month_of_year(F.col("ended_at")).alias("end_month"))


def presence_flags(spark: SparkSession, tables: str) -> DataFrame:
    """Truthiness flags of amount, kind, tags, deleted and start."""
    df = _source(spark, tables)
    return df.select(
        "rec_id",
        presence_flag_of(df, "amount").alias("amount_flag"),
        presence_flag_of(df, "kind").alias("kind_flag"),
        presence_flag_of(df, "tags").alias("tags_flag"),
        presence_flag_of(df, "deleted").alias("deleted_flag"),
        presence_flag_of(df, "started_at").alias("started_flag"),
    )


def sample_medians(spark: SparkSession, tables: str) -> DataFrame:
    """Median of each row's samples, as a 32-bit float."""
    return _source(spark, tables).select("rec_id", "samples", array_median(F.col("samples")).alias("median"))


def parse_bits(spark: SparkSession, tables: str) -> DataFrame:
    """Decimal text of each row's base-2 text, NULL when it is not valid."""
    return _source(spark, tables).select("rec_id", "bits", bits_to_int(F.col("bits")).alias("value"))


def safe_keys(spark: SparkSession, tables: str) -> DataFrame:
    """Each external reference made safe: kept when plain alphanumeric, else its MD5 hex."""
    return _source(spark, tables).select("rec_id", "external_ref", safe_key(F.col("external_ref")).alias("key_text"))


def records_as_json(spark: SparkSession, tables: str) -> DataFrame:
    """Each raw row as JSON text with nulls kept and timestamps as UTC text."""
    df = _source(spark, tables)
    return df.select(rows_to_json(df).alias("json"))


def profile_source(spark: SparkSession, tables: str) -> DataFrame:
    """Per source column: rows, NULLs and exact distinct values."""
    return quality.profile_columns(_source(spark, tables))


def distinct_users_per_day(spark: SparkSession, tables: str) -> DataFrame:
    """Per UTC day: rows and an estimate of distinct users."""
    return quality.distinct_users_per_day(_source(spark, tables))


def hot_users(spark: SparkSession, tables: str) -> DataFrame:
    """The 20 users with the most rows and their share of all rows."""
    return quality.hot_users(_source(spark, tables), 20)


def duplicate_records(spark: SparkSession, tables: str) -> DataFrame:
    """Record ids delivered more than once: copies, versions and ingestion range."""
    return quality.duplicate_records(_source(spark, tables))


def dedupe_source(spark: SparkSession, tables: str) -> DataFrame:
    """Write the deduplicated source as a new dataset (the raw table is untouched) and read it."""
    out = f"{workspace.new_run_folder(spark, 'dedupe')}/source_records.parquet"
    deduped = quality.dedupe_records(_source(spark, tables))
    deduped.write.mode("overwrite").parquet(out)
    return spark.read.schema(deduped.schema).parquet(out)


def late_arrivals(spark: SparkSession, tables: str) -> DataFrame:
    """Per UTC day: rows, rows ingested over an hour after their event, largest delay."""
    return quality.late_arrivals(_source(spark, tables), 3600)


def quarantine_invalid(spark: SparkSession, tables: str) -> DataFrame:
    """Write passing rows to a clean table and failing rows, with their reason, to a
    quarantine table; return the quarantine table."""
    folder = workspace.new_run_folder(spark, "quarantine")
    clean, held = quality.split_quarantine(_source(spark, tables))
    clean.write.parquet(f"{folder}/clean")
    held.write.parquet(f"{folder}/quarantine")
    return spark.read.schema(held.schema).parquet(f"{folder}/quarantine")


# SQL stating what each job returns (DuckDB dialect, tables as views of the same names);
# tests compare the jobs with it.
_NUMBER_TEXT = r"regexp_replace(score_text, '^\s+|\s+$', '', 'g')"
_DECIMAL = r"'[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?'"

READ_SOURCE_SQL = "SELECT * FROM source_records"
EXCLUDE_TAGGED_SQL = """
SELECT rec_id, user_id, tags FROM source_records
WHERE tags IS NOT NULL AND NOT list_contains(tags, 'blocked') AND len(tags) = list_count(tags)
"""
EXCLUDE_SOFT_DELETED_SQL = "SELECT rec_id, deleted FROM source_records WHERE deleted = 0"
FILTER_IN_LIST_SQL = "SELECT rec_id, segment FROM source_records WHERE segment IN ('A', 'B', 'C')"
FILTER_NOT_NULL_SQL = "SELECT rec_id, user_id FROM source_records WHERE rec_id IS NOT NULL"
FILTER_COMPOUND_SQL = f"""
SELECT rec_id, kind, score_text FROM source_records
WHERE score_text = 'priority' OR (kind IS NOT NULL AND kind <> 'error'
  AND regexp_full_match({_NUMBER_TEXT}, {_DECIMAL}) AND TRY_CAST({_NUMBER_TEXT} AS DOUBLE) > 100.0)
"""
LABEL_SQL = """
SELECT rec_id, kind, CASE WHEN kind IN ('click', 'view') THEN 'browse'
  WHEN kind = 'error' THEN 'failure' ELSE 'none' END AS "group" FROM source_records
"""
DERIVE_AND_DROP_SQL = """
SELECT * EXCLUDE (props), CASE WHEN amount IS NOT NULL AND amount <> 0 THEN 1 ELSE 0 END AS field_exists_1
FROM source_records
"""
DURATION_SQL = """
SELECT rec_id, started_at, ended_at,
  coalesce((floor(epoch(ended_at)) - floor(epoch(started_at))) / 3600.0, 0.0) AS duration_hours
FROM source_records
"""
HOUR_OF_DAY_SQL = """
SELECT rec_id, coalesce(hour(started_at AT TIME ZONE 'UTC'), 0)::INT AS start_hour,
  coalesce(hour(ended_at AT TIME ZONE 'UTC'), 0)::INT AS end_hour FROM source_records
"""
MONTH_OF_YEAR_SQL = """
SELECT rec_id, coalesce(month(ended_at AT TIME ZONE 'UTC'), 0)::INT AS end_month FROM source_records
"""
PRESENCE_FLAG_SQL = """
SELECT rec_id,
  CASE WHEN amount IS NOT NULL AND amount <> 0 THEN 1 ELSE 0 END AS amount_flag,
  CASE WHEN length(kind) > 0 THEN 1 ELSE 0 END AS kind_flag,
  CASE WHEN len(tags) > 0 THEN 1 ELSE 0 END AS tags_flag,
  CASE WHEN deleted IS NOT NULL AND deleted <> 0 THEN 1 ELSE 0 END AS deleted_flag,
  CASE WHEN started_at IS NOT NULL THEN 1 ELSE 0 END AS started_flag
FROM source_records
"""
ARRAY_MEDIAN_SQL = """
SELECT rec_id, samples, CASE
  WHEN samples IS NULL OR list_count(samples) < len(samples) THEN NULL
  WHEN len(samples) = 0 OR list_bool_or(list_transform(samples, lambda x: isnan(x))) THEN 'NaN'::FLOAT
  WHEN len(samples) % 2 = 1 THEN list_sort(samples)[(len(samples) + 1) // 2]::FLOAT
  ELSE ((list_sort(samples)[len(samples) // 2] + list_sort(samples)[len(samples) // 2 + 1]) / 2.0)::FLOAT
END AS median FROM source_records
"""
SAFE_KEY_SQL = r"""
SELECT rec_id, external_ref, CASE WHEN regexp_full_match(external_ref, '[a-zA-Z0-9]*\n?', 's')
  THEN external_ref ELSE md5(external_ref) END AS key_text FROM source_records
"""
PROFILE_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count(*) AS rows, count(*) - count({c}) AS nulls, "
    f"count(DISTINCT {c}) AS distinct_values FROM source_records"
    for c in (
        "rec_id", "user_id", "item_key", "amount", "props", "kind", "score_text", "segment", "tags",
        "deleted", "started_at", "ended_at", "ingested_at", "external_ref", "bits", "samples",
    )
)
HOT_USERS_SQL = """
SELECT (row_number() OVER (ORDER BY rows DESC, user_id))::INT AS rank, user_id, rows,
  rows / (SELECT count(*) FROM source_records)::DOUBLE AS share
FROM (SELECT user_id, count(*) AS rows FROM source_records WHERE user_id IS NOT NULL GROUP BY user_id)
ORDER BY rows DESC, user_id LIMIT 20
"""
DUPLICATES_SQL = """
WITH versions AS (SELECT DISTINCT * FROM source_records WHERE rec_id IS NOT NULL)
SELECT v.rec_id, c.copies, count(*) AS versions, min(v.ingested_at) AS first_ingested,
  max(v.ingested_at) AS last_ingested
FROM versions v JOIN (SELECT rec_id, count(*) AS copies FROM source_records WHERE rec_id IS NOT NULL
  GROUP BY rec_id HAVING count(*) > 1) c USING (rec_id)
GROUP BY v.rec_id, c.copies
"""
LATE_ARRIVALS_SQL = """
SELECT CAST(started_at AT TIME ZONE 'UTC' AS DATE) AS day, count(*) AS rows,
  count(*) FILTER (WHERE epoch_us(ingested_at) - epoch_us(coalesce(ended_at, started_at)) > 3600000000) AS late_rows,
  max(floor((epoch_us(ingested_at) - epoch_us(coalesce(ended_at, started_at))) / 1000000))::BIGINT AS max_delay_seconds
FROM source_records WHERE started_at IS NOT NULL GROUP BY 1
"""
QUARANTINE_SQL = """
SELECT * FROM (SELECT *, CASE
  WHEN user_id IS NULL THEN 'no_user'
  WHEN started_at IS NULL THEN 'no_start'
  WHEN ended_at < started_at THEN 'ends_before_start'
  WHEN deleted IS NOT NULL AND deleted NOT IN (0, 1) THEN 'bad_deleted'
  WHEN isnan(amount) THEN 'nan_amount'
  WHEN tags IS NULL OR list_count(tags) < len(tags) THEN 'bad_tags'
END AS reason FROM source_records) WHERE reason IS NOT NULL
"""
BITS_TO_INT_SQL = r"""
WITH b AS (SELECT rec_id, bits, regexp_replace(bits, '^\s+|\s+$', '', 'g') AS body FROM source_records),
parsed AS (SELECT *, TRY_CAST('0b' || regexp_replace(regexp_replace(body, '^[+-]?(0[bB])?', ''), '_', '', 'g') AS BIGINT) AS magnitude
  FROM b)
SELECT rec_id, bits, CASE WHEN regexp_full_match(body, '[+-]?(0[bB](_?[01])+|[01](_?[01])*)') AND magnitude IS NOT NULL
  THEN CASE WHEN starts_with(body, '-') AND magnitude <> 0 THEN '-' || magnitude::VARCHAR ELSE magnitude::VARCHAR END
  END AS value
FROM parsed
"""
