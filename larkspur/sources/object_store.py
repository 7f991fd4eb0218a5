"""The object store seen through Spark: a distributed listing and snapshot readers.

Spark's file sources hide commit markers (``_SUCCESS``) and empty files, so the listing is
taken with ``pyarrow.fs`` on the executors instead. Listing runs in two waves: the first lists
each prefix's immediate children, the second lists every child folder recursively in its own
task, so a queue with many snapshot folders is listed by many tasks at once. A failed listing
call, or a folder that vanishes between the waves, fails the job; no partial manifest is returned.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from larkspur import workspace
from larkspur._executor import arrow_filesystem, ship_with_tasks
from larkspur.schemas import FEATURE_COLUMNS, FEATURES

ship_with_tasks(__name__)

_ENTRY = T.StructType(
    [
        T.StructField("root", T.StringType()),
        T.StructField("path", T.StringType()),
        T.StructField("is_dir", T.BooleanType()),
        T.StructField("modified_at", T.TimestampType()),
        T.StructField("size_bytes", T.LongType()),
    ]
)


def _lister(recursive: bool):
    def list_paths(batches):
        import pyarrow.fs as pafs

        for batch in batches:
            roots, paths, dirs, times, sizes = [], [], [], [], []
            for root, uri in zip(batch.column("root").to_pylist(), batch.column("path").to_pylist()):
                fs, base = arrow_filesystem(uri)
                root_base = arrow_filesystem(root)[1].rstrip("/")
                # A prefix may have no objects yet, but a folder just seen must still be there.
                selector = pafs.FileSelector(base, recursive=recursive, allow_not_found=not recursive)
                for info in fs.get_file_info(selector):
                    roots.append(root)
                    # Keys are relative to the store root, whatever the filesystem's path form.
                    paths.append(info.path[len(root_base) + 1:])
                    dirs.append(info.type == pafs.FileType.Directory)
                    times.append(info.mtime)
                    sizes.append(info.size if info.type == pafs.FileType.File else 0)
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(roots, pa.string()),
                    pa.array(paths, pa.string()),
                    pa.array(dirs, pa.bool_()),
                    pa.array(times, pa.timestamp("us", tz="UTC")),
                    pa.array(sizes, pa.int64()),
                ],
                names=_ENTRY.fieldNames(),
            )

    return list_paths


def _local_form(store_root: str) -> str:
    """A root without a trailing '/', local paths without their 'file:' scheme."""
    return re.sub(r"^file:(//)?", "", store_root.rstrip("/"))


def list_objects(
    spark: SparkSession, store_root: str, prefixes: Sequence[str], parallelism: int | None = None
) -> DataFrame:
    """Every object under ``<store_root>/<prefix>`` as ``object_key, etag, modified_at,
    size_bytes``, keys relative to ``store_root``. A local or Hadoop-style filesystem has no
    etag; the column is NULL there, and markers are judged by presence."""
    root = _local_form(store_root)
    n = parallelism or workspace.partitions(spark)
    workspace.shared_folder(spark)
    starts = spark.createDataFrame([(root, f"{root}/{p.strip('/')}") for p in prefixes], "root string, path string")
    children = starts.repartition(max(1, min(len(prefixes), n))).mapInArrow(_lister(False), _ENTRY)
    children = children.checkpoint(eager=True)
    folders = children.filter("is_dir").select("root", F.concat_ws("/", "root", "path").alias("path"))
    nested = folders.repartition(n).mapInArrow(_lister(True), _ENTRY)
    files = children.unionByName(nested).filter(~F.col("is_dir"))
    return files.select(
        F.col("path").alias("object_key"),
        F.lit(None).cast("string").alias("etag"),
        "modified_at",
        "size_bytes",
    )


def marker_listing(listing: DataFrame) -> DataFrame:
    """For a store without etags: markers count as valid when present (etag set to '-')."""
    marker = F.col("object_key").endswith("/_SUCCESS")
    return listing.withColumn("etag", F.when(marker & F.col("etag").isNull(), F.lit("-")).otherwise(F.col("etag")))


def read_snapshots(spark: SparkSession, store_root: str, snapshot_paths: Sequence[str]) -> DataFrame:
    """Feature rows of the named snapshot folders, tagged with ``snapshot_key``."""
    root = _local_form(store_root)
    if not snapshot_paths:
        tagged = T.StructType([T.StructField("snapshot_key", T.StringType())] + FEATURES.fields)
        return spark.createDataFrame([], tagged)
    df = spark.read.schema(FEATURES).parquet(*[f"{root}/{p}" for p in snapshot_paths])
    # The file path is a URI: drop the local scheme and undo percent-encoding (a literal '+'
    # is protected first, as URL decoding would turn it into a space).
    parent = F.regexp_extract(F.col("_metadata.file_path"), r"^(.*)/[^/]*$", 1)
    encoded = F.regexp_replace(parent, "^file:(//)?", "")
    folder = F.url_decode(F.regexp_replace(encoded, r"\+", "%2B"))
    key = F.substring(folder, len(root) + 2, 1 << 30)
    return df.select(key.alias("snapshot_key"), *FEATURE_COLUMNS)
