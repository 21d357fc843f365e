"""Publishing tables and cutting lineage in shared storage."""

from __future__ import annotations

import time
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession


VERSION = "version-"


def _split_name(name: str) -> tuple[str | None, str]:
    """Database (with its catalog, if named) and table."""
    *database, table = [p.strip("`") for p in name.split(".")]
    return ".".join(database) or None, table


def table_location(spark: SparkSession, name: str) -> str:
    """The folder in the session's warehouse that holds all versions of a table.

    It lies beside the folder of a managed table of that name, which Spark
    deletes with the table when a version replaces it.
    """
    database, table = _split_name(name)
    root = spark.catalog.getDatabase(database or spark.catalog.currentDatabase()).locationUri
    return f"{root.rstrip('/')}/{table}.versions"


def newest_complete(spark: SparkSession, folder: str, before: str | None = None) -> str | None:
    """The last version in ``folder`` that was written to its end, of those whose names sort ``before``."""
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    fs = path.getFileSystem(spark._jsc.hadoopConfiguration())
    if not fs.exists(path):
        return None
    versions = sorted((f.getPath() for f in fs.listStatus(path) if f.getPath().getName().startswith(VERSION)),
                      key=lambda v: v.getName(), reverse=True)
    done = (v for v in versions if (before is None or v.getName() < before)
            and fs.exists(spark._jvm.org.apache.hadoop.fs.Path(v, "_SUCCESS")))
    return next((v.toString() for v in done), None)


def current_version(spark: SparkSession, name: str) -> str | None:
    """The folder of the last version of a table that was written to its end."""
    return newest_complete(spark, table_location(spark, name))


def location_has_data(spark: SparkSession, name: str) -> bool:
    """Whether an earlier run has written the table."""
    return current_version(spark, name) is not None


def register_table(spark: SparkSession, name: str, fmt: str = "parquet",
                   partition_by: tuple[str, ...] = ()) -> None:
    """Make ``name`` a catalog table over its current version (a no-op if it is known).

    A session whose catalog does not persist between runs finds the folders of
    earlier runs here and continues from them.
    """
    if spark.catalog.tableExists(name):
        return
    spark.catalog.createTable(name, path=current_version(spark, name), source=fmt)
    if partition_by:
        spark.sql(f"ALTER TABLE {name} RECOVER PARTITIONS")


#: Folders of the versions that this process wrote, by table and oldest first.
_written: dict[str, list[str]] = {}

#: Versions of a table that stay on disk for readers that have begun.
KEPT_VERSIONS = 2


def delete_folder(spark: SparkSession, folder: str) -> None:
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


def _point_to(spark: SparkSession, name: str, folder: str, fmt: str, partition_by: tuple[str, ...]) -> None:
    """Move the catalog entry of ``name`` to the data in ``folder``."""
    if spark.catalog.tableExists(name):
        known = {r["col_name"]: r["data_type"] for r in spark.sql(f"DESCRIBE TABLE EXTENDED {name}").collect()}
        same_kind = known.get("Type") == "EXTERNAL" and known.get("Provider", "").lower() == fmt
        if same_kind and not partition_by and "# Partition Information" not in known \
                and spark.table(name).schema == spark.read.format(fmt).load(folder).schema:
            # One change of the entry: no reader finds the table missing.
            spark.sql(f"ALTER TABLE {name} SET LOCATION '{folder}'")
            spark.catalog.refreshTable(name)
            return
        spark.sql(f"DROP TABLE {name}")
    register_table(spark, name, fmt, partition_by)


def publish_table(df: DataFrame, name: str, fmt: str = "parquet",
                  partition_by: tuple[str, ...] = ()) -> DataFrame:
    """Replace a table's data and schema with ``df`` and return the table.

    Every version has a folder of its own in the session's warehouse, and the
    catalog entry moves to the new one once it is complete. A write that stops
    midway leaves the old version as it was, nothing of it survives a full
    replacement, and ``df`` may read from the table it replaces. The entry moves
    in one step; only if the columns change, or the table has partitions, it is
    made anew, and the table is missing for a moment.

    The version before stays for readers that have begun. Older ones are deleted
    if this process wrote them, so a job that publishes again and again needs no
    more disk; those of earlier runs stay until the warehouse is cleaned. Delta
    tables keep their own history and are replaced in place.
    """
    spark = df.sparkSession
    if partition_by:
        # Group rows of a partition value into few files; AQE splits values too large for one task.
        df = df.hint("rebalance", *partition_by)
    writer = df.write.format(fmt)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if fmt == "delta":
        writer.mode("overwrite").option("overwriteSchema", "true").saveAsTable(name)
        return spark.table(name)
    location = table_location(spark, name)
    folder = f"{location}/{VERSION}{time.time_ns():020d}"
    writer.mode("errorifexists").save(folder)
    _point_to(spark, name, folder, fmt, partition_by)
    written = _written.setdefault(location, [])
    written.append(folder)
    while len(written) > KEPT_VERSIONS:
        delete_folder(spark, written.pop(0))
    return spark.table(name)


def ensure_database(spark: SparkSession, database: str) -> None:
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")


def qualified(database: str, table: str) -> str:
    return f"`{database}`.`{table}`"


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints."""
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; set it to a folder every executor can reach")
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def scratch_path(spark: SparkSession, label: str) -> str:
    """A fresh folder under the checkpoint root for one run of one job."""
    return f"{checkpoint_root(spark)}/{label}-{uuid.uuid4().hex}"


@contextmanager
def _setting(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """Set one option of the session and restore it afterwards."""
    before = spark.conf.get(key)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        spark.conf.set(key, before)


def stage(df: DataFrame, label: str) -> tuple[DataFrame, Callable[[], None]]:
    """Write ``df`` once under the checkpoint root; returns the copy and a function that deletes its files.

    Nothing reads the shuffles behind ``df`` again, so executors delete their
    files as soon as the copy is complete.
    """
    spark = df.sparkSession
    folder = scratch_path(spark, label)
    with _setting(spark, "spark.sql.classic.shuffleDependency.fileCleanup.enabled", "true"):
        df.write.parquet(folder)

    def discard() -> None:
        delete_folder(spark, folder)

    return spark.read.parquet(folder), discard


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` once to shared storage and continue from the copy.

    Later actions read the written files instead of re-running the lineage, and
    a lost executor costs a re-read rather than a recomputation. The files go
    under the checkpoint root the session names.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def overwrite_partitions(df: DataFrame, table: str) -> None:
    """Replace only the partitions of ``table`` that ``df`` has rows for.

    Columns are matched by name; the session's overwrite mode is switched to
    dynamic for this insert and restored afterwards.
    """
    spark = df.sparkSession
    cols = spark.table(table).columns
    with _setting(spark, "spark.sql.sources.partitionOverwriteMode", "dynamic"):
        df.select(*cols).write.mode("overwrite").insertInto(table)
    spark.catalog.refreshTable(table)


def replace_partitions(df: DataFrame, table: str, column: str, values: list) -> None:
    """Replace the partitions of ``table`` with these ``values`` of ``column``; those without rows in ``df`` become empty."""
    spark = df.sparkSession
    fresh, discard = stage(df, "partitions")
    try:
        overwrite_partitions(fresh, table)
        found = {r[0] for r in fresh.select(column).distinct().collect()}
        others = ", ".join(f"CAST(NULL AS {kind})" for c, kind in spark.table(table).dtypes if c != column)
        for value in values:
            if value not in found:
                spark.sql(f"INSERT OVERWRITE TABLE {table} PARTITION ({column} = '{value}') SELECT {others} WHERE false")
        spark.catalog.refreshTable(table)
    finally:
        discard()
