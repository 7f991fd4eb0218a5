"""Serving tables and the alias registry, kept as Parquet under one root folder.

The serving store is one dataset partitioned by ``table_name``: each serving table is one
partition folder. Loads replace exactly the tables they write, at job commit, through dynamic
partition overwrite. The registry is an append-only dataset.

A real wide-column target is reached the same way through ``format``/``options`` (see
``ServingStore.write_to_connector``); that path is a pass-through and is not exercised here.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from larkspur.schemas import ALIAS_REGISTRY, FEATURE_COLUMNS, REGISTRY_COLUMNS, SERVING_COLUMNS, SERVING_ROWS

#: Column that holds a row's place among the keys of its table while it is loaded.
KEY_ORDER = "key_order"
_VALUE_COLUMNS = [c for c in SERVING_COLUMNS if c != "table_name"]
#: Rows, and tables, that one task writes.
TASK_ROWS = 1_000_000
TASK_TABLES = 16

# Characters Spark percent-escapes in partition folder names (control characters, then these):
# " # % ' * / : = ? \ DEL { [ ] ^
_ESCAPED = set(map(chr, range(0x01, 0x20))) | set('"#%\'*/:=?\\\x7f{[]^')


def partition_folder_name(value: str) -> str:
    """``value`` escaped as Spark writes it in a partition folder name, so folders written
    here and by ``partitionBy`` agree."""
    return "".join(f"%{ord(c):02X}" if c in _ESCAPED else c for c in value)


def writing_tasks(rows: int, tables: int) -> int:
    """How many tasks share the writing of ``rows`` rows of ``tables`` tables. Each table has files of
    its own, and creating those takes longer than writing the rows of a small table."""
    return 1 + max(rows // TASK_ROWS, tables // TASK_TABLES)


class ServingStore:
    """Serving tables under ``root``: ``<root>/table_name=<name>/part-*.parquet``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def table_folder(self, table: str) -> str:
        """The partition folder of ``table``."""
        return f"{self.root}/table_name={partition_folder_name(table)}"

    def create(self, rows: DataFrame) -> "ServingStore":
        """Start the store from rows of ``table_name`` plus the serving columns."""
        size = rows.agg(F.count("*").alias("rows"), F.count_distinct("table_name").alias("tables")).first()
        dealt = rows.select(*SERVING_COLUMNS).repartitionByRange(
            writing_tasks(size.rows, size.tables), "table_name", *FEATURE_COLUMNS
        )
        dealt.write.mode("overwrite").partitionBy("table_name").parquet(self.root)
        return self

    def read(self) -> DataFrame:
        """Every row of every table."""
        return (
            self.spark.read.schema(SERVING_ROWS)
            .option("basePath", self.root)
            .parquet(self.root)
            .select(*SERVING_COLUMNS)
        )

    def read_table(self, table: str) -> DataFrame:
        return self.read().filter(F.col("table_name") == table)

    def read_in_order(self) -> DataFrame:
        """Every row with ``position``, its place in the stored order of its table, from 1.

        Files are numbered by the task that wrote them. Rows are counted per file, so no table
        has to be sorted or to fit a task."""
        rows = (
            self.spark.read.schema(SERVING_ROWS)
            .option("basePath", self.root)
            .parquet(self.root)
            .select(*SERVING_COLUMNS, F.col("_metadata.file_name").alias("file"), F.col("_metadata.row_index").alias("row"))
        )
        files = rows.groupBy("table_name", "file").agg(F.count("*").alias("rows"))
        task = F.regexp_extract("file", r"^part-([0-9]+)", 1).cast("long")
        earlier = Window.partitionBy("table_name").orderBy(task, "file")
        starts = files.select("table_name", "file", (F.sum("rows").over(earlier) - F.col("rows")).alias("start"))
        placed = rows.join(starts, ["table_name", "file"])
        return placed.select(*SERVING_COLUMNS, (F.col("start") + F.col("row") + 1).alias("position"))

    def truncate(self, table: str) -> None:
        """Empty one table (Spark replaces its folder with an empty commit)."""
        empty = self.spark.createDataFrame([], SERVING_ROWS).select(*_VALUE_COLUMNS)
        empty.write.mode("overwrite").parquet(self.table_folder(table))

    def append(self, table: str, rows: DataFrame, loaded_at: datetime) -> None:
        """Append feature rows to one table, stamped with ``loaded_at``."""
        stamped = rows.select(*FEATURE_COLUMNS, F.lit(loaded_at).cast("timestamp").alias("loaded_at"))
        stamped.write.mode("append").parquet(self.table_folder(table))

    def overwrite(self, table: str, rows: DataFrame, loaded_at: datetime) -> None:
        """Replace one table's content in a single overwrite. The new files take the place of the
        old ones when the job commits, so a load that fails leaves the table as it was."""
        self.replace_tables(rows.withColumn("table_name", F.lit(table)), loaded_at)
        stamp = F.col("loaded_at") == F.lit(loaded_at).cast("timestamp")
        if self.read_table(table).filter(stamp).isEmpty():  # no rows, so no folder was replaced
            self.truncate(table)

    def replace_tables(self, rows: DataFrame, loaded_at: datetime | None, tasks: int | None = None) -> None:
        """Replace every table named in ``rows.table_name`` with its rows, in one job; tables
        not named are untouched. With ``loaded_at`` None the rows carry their own.

        Readers look rows up by key, so each table is stored in the order of its keys: the column
        KEY_ORDER where ``rows`` has it, else ``item_key``. Tables and keys are dealt to tasks in one
        range, so the files of a table do not overlap and a large table is written by many tasks.
        Rows with equal keys are ordered by their other values, so that they can be split too. There
        are as many ``tasks`` as given, by default as many as the session sets and the rows need.
        """
        stamp = F.col("loaded_at") if loaded_at is None else F.lit(loaded_at).cast("timestamp")
        order = ["table_name", *([KEY_ORDER] if KEY_ORDER in rows.columns else []), *FEATURE_COLUMNS]
        stamped = rows.withColumn("loaded_at", stamp)
        (
            stamped.repartitionByRange(*([tasks] if tasks else []), *order)
            .sortWithinPartitions(*order)
            .select(*FEATURE_COLUMNS, "loaded_at", "table_name")
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("table_name")
            .parquet(self.root)
        )

    @staticmethod
    def write_to_connector(rows: DataFrame, fmt: str, options: dict, truncate_first: bool = True) -> None:
        """Load ``rows`` into an external table through a Spark connector: an append after the
        caller's truncate, or the connector's confirmed overwrite."""
        writer = rows.write.format(fmt).options(**options)
        if truncate_first:
            writer.mode("append").save()
        else:
            writer.mode("overwrite").option("confirm.truncate", "true").save()


class RegistryStore:
    """The append-only alias registry under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def create(self, rows: DataFrame) -> "RegistryStore":
        rows.select(*REGISTRY_COLUMNS).write.mode("overwrite").parquet(self.root)
        return self

    def read(self) -> DataFrame:
        return self.spark.read.schema(ALIAS_REGISTRY).parquet(self.root).select(*REGISTRY_COLUMNS)

    def append(self, rows: DataFrame) -> None:
        """Add versions. Each append is one committed job, so readers see all of it or none."""
        rows.select(*REGISTRY_COLUMNS).write.mode("append").parquet(self.root)
