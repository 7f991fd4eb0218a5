"""Each job against its reference SQL, run by DuckDB over the same tables."""

import glob
import math
import os
from datetime import datetime

import duckdb
import pytest

from larkspur.plans import activity_jobs, erasure, feature_jobs, payload_jobs, publish_jobs, source_jobs, store_jobs, timeline_jobs
from larkspur.streaming import jobs as stream_jobs

CASES = {
    "read_source": (source_jobs.read_source, source_jobs.READ_SOURCE_SQL),
    "exclude_tagged": (source_jobs.exclude_tagged, source_jobs.EXCLUDE_TAGGED_SQL),
    "exclude_soft_deleted": (source_jobs.exclude_soft_deleted, source_jobs.EXCLUDE_SOFT_DELETED_SQL),
    "filter_in_list": (source_jobs.filter_in_list, source_jobs.FILTER_IN_LIST_SQL),
    "filter_not_null": (source_jobs.filter_not_null, source_jobs.FILTER_NOT_NULL_SQL),
    "filter_compound": (source_jobs.filter_compound, source_jobs.FILTER_COMPOUND_SQL),
    "label": (source_jobs.label_by_value_sets, source_jobs.LABEL_SQL),
    "derive_and_drop": (source_jobs.derive_and_drop, source_jobs.DERIVE_AND_DROP_SQL),
    "duration": (source_jobs.duration, source_jobs.DURATION_SQL),
    "hour_of_day": (source_jobs.hours_of_day, source_jobs.HOUR_OF_DAY_SQL),
    "month_of_year": (source_jobs.end_month, source_jobs.MONTH_OF_YEAR_SQL),
    "presence": (source_jobs.presence_flags, source_jobs.PRESENCE_FLAG_SQL),
    "median": (source_jobs.sample_medians, source_jobs.ARRAY_MEDIAN_SQL),
    "safe_key": (source_jobs.safe_keys, source_jobs.SAFE_KEY_SQL),
    "profile": (source_jobs.profile_source, source_jobs.PROFILE_SQL),
    "hot_users": (source_jobs.hot_users, source_jobs.HOT_USERS_SQL),
    "duplicates": (source_jobs.duplicate_records, source_jobs.DUPLICATES_SQL),
    "late": (source_jobs.late_arrivals, source_jobs.LATE_ARRIVALS_SQL),
    "quarantine": (source_jobs.quarantine_invalid, source_jobs.QUARANTINE_SQL),
    "cache": (feature_jobs.refresh_source_cache, feature_jobs.REFRESH_SOURCE_CACHE_SQL),
    "cohort": (feature_jobs.cohort, feature_jobs.LABELLED_COHORT_SQL),
    "prepare": (feature_jobs.prepare_features, feature_jobs.PREPARE_FEATURES_SQL),
    "prior_count": (feature_jobs.prior_counts, feature_jobs.PRIOR_COUNT_SQL),
    "running_min": (feature_jobs.running_minimums, feature_jobs.RUNNING_MIN_SQL),
    "backfill": (feature_jobs.backfill_snapshots, feature_jobs.BACKFILL_SQL),
    "conform": (store_jobs.conform_features, store_jobs.CONFORM_SQL),
    "committed": (store_jobs.committed_snapshots, store_jobs.COMMITTED_SNAPSHOTS_SQL),
    "newest": (store_jobs.newest_committed_snapshot, store_jobs.NEWEST_COMMITTED_SQL),
    "uncommitted": (store_jobs.uncommitted_snapshots, store_jobs.UNCOMMITTED_SQL),
    "list_objects": (store_jobs.list_objects_under_prefix, store_jobs.LIST_OBJECTS_SQL),
    "queue_storage": (store_jobs.queue_storage_report, store_jobs.QUEUE_STORAGE_SQL),
    "purge": (store_jobs.purge_temporary_objects, store_jobs.PURGE_OBJECTS_SQL),
    "purge_stale": (store_jobs.purge_stale_snapshots, store_jobs.PURGE_STALE_SQL),
    "scan_latest": (store_jobs.scan_latest_snapshot, store_jobs.SCAN_LATEST_SQL),
    "diff": (store_jobs.snapshot_diff, store_jobs.SNAPSHOT_DIFF_SQL),
    "key_check": (store_jobs.snapshot_key_check, store_jobs.SNAPSHOT_KEY_CHECK_SQL),
    "summary": (store_jobs.feature_summary, store_jobs.FEATURE_SUMMARY_SQL),
    "current_registry": (store_jobs.current_registry, store_jobs.CURRENT_REGISTRY_SQL),
    "resolve": (store_jobs.resolve_alias, store_jobs.RESOLVE_ALIAS_SQL),
    "flip_history": (store_jobs.alias_flip_history, store_jobs.ALIAS_FLIP_HISTORY_SQL),
    "flip": (publish_jobs.flip_alias, publish_jobs.FLIP_ALIAS_SQL),
    "read_through": (publish_jobs.read_through_alias, publish_jobs.READ_THROUGH_ALIAS_SQL),
    "plan": (publish_jobs.publish_plan, publish_jobs.PUBLISH_PLAN_SQL),
    "publish_all": (publish_jobs.publish_all_targets, publish_jobs.PUBLISH_ALL_TARGETS_SQL),
    "key_order": (publish_jobs.load_tables_in_key_order, publish_jobs.KEY_ORDER_SQL),
    "roll_back": (publish_jobs.roll_back_snapshots, publish_jobs.ROLL_BACK_SQL),
    "serving_check": (publish_jobs.serving_vs_snapshot_check, publish_jobs.SERVING_CHECK_SQL),
    "payloads": (payload_jobs.filter_payloads, payload_jobs.FILTER_PAYLOADS_SQL),
    "snapshot_sizes": (store_jobs.snapshot_size_check, store_jobs.SNAPSHOT_SIZE_SQL),
    "serving_sizes": (store_jobs.serving_table_sizes, store_jobs.SERVING_TABLE_SIZES_SQL),
    "stale_standby": (store_jobs.stale_standby_report, store_jobs.STALE_STANDBY_SQL),
    "bits": (source_jobs.parse_bits, source_jobs.BITS_TO_INT_SQL),
    "latency": (store_jobs.publish_latency_report, store_jobs.PUBLISH_LATENCY_SQL),
    "decode_utf8": (payload_jobs.decode_chunks, payload_jobs.DECODE_UTF8_SQL),
    "refresh": (publish_jobs.refresh_truncate_append, publish_jobs.REFRESH_SQL),
    "overwrite": (publish_jobs.refresh_overwrite, publish_jobs.REFRESH_SQL),
    "known_at_event": (timeline_jobs.features_known_at_event, timeline_jobs.FEATURES_KNOWN_SQL),
    "feature_history": (timeline_jobs.feature_history, timeline_jobs.FEATURE_HISTORY_SQL),
    "drift": (timeline_jobs.snapshot_drift_report, timeline_jobs.SNAPSHOT_DRIFT_SQL),
    "recent_activity": (activity_jobs.recent_activity_features, activity_jobs.RECENT_ACTIVITY_SQL),
    "item_profiles": (activity_jobs.publish_item_profiles, activity_jobs.ITEM_PROFILES_SQL),
    "erase_users": (erasure.erase_users, erasure.ERASE_USERS_SQL),
    "stream_features": (stream_jobs.stream_prepare_features, feature_jobs.PREPARE_FEATURES_SQL),
    "stream_commits": (stream_jobs.stream_committed_snapshots, store_jobs.COMMITTED_SNAPSHOTS_SQL),
    "stream_downloads": (stream_jobs.stream_download_status, payload_jobs.FILTER_PAYLOADS_SQL),
}


def normalise(value):
    if isinstance(value, float):
        return "NaN" if math.isnan(value) else round(value, 6)
    if isinstance(value, datetime) and value.tzinfo is not None:
        return (value - value.utcoffset()).replace(tzinfo=None)
    if isinstance(value, (list, tuple)):
        return tuple(normalise(v) for v in value)
    if isinstance(value, (bytes, bytearray)):
        return bytes(value)
    return value


def duck(folder, sql):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(folder, "*.parquet")):
        con.execute(f"CREATE VIEW {os.path.basename(path)[:-8]} AS SELECT * FROM '{path}'")
    return con.execute(sql).fetchall()


def folders(data_root):
    return [os.path.join(data_root, name) for name in ("sf0.01", "odd") if os.path.isdir(os.path.join(data_root, name))]


@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_sql(spark, data_root, name):
    job, sql = CASES[name]
    for folder in folders(data_root):
        got = sorted((tuple(normalise(v) for v in r) for r in job(spark, folder).collect()), key=repr)
        expected = sorted((tuple(normalise(v) for v in r) for r in duck(folder, sql)), key=repr)
        assert got == expected, folder
