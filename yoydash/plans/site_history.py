"""Keep the history of site attributes as a table, and bring it up to date with later notices.

What was reported for each site and date is stored beside the history, in
buckets of sites. New notices, late ones included, are merged into the buckets
they touch; the history follows from the stored values, so the order and
grouping of loads make no difference and a load may be applied again.
"""

from __future__ import annotations

import dataclasses

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from yoydash.operators.site_versions import from_notices, reported_values, site_versions
from yoydash.sources.sinks import ensure_database, materialize, overwrite_partitions, publish_table

BUCKET = "site_bucket"


@dataclasses.dataclass(frozen=True)
class HistoryTables:
    reported: str = "curated.site_values"
    history: str = "dashboard.dim_site_history"
    buckets: int = 16


def _bucketed(reported: DataFrame, tables: HistoryTables) -> DataFrame:
    return reported.withColumn(BUCKET, F.pmod(F.hash("site_number"), F.lit(tables.buckets)))


def start_history(site_change: DataFrame, tables: HistoryTables = HistoryTables()) -> None:
    """Store the reported values of ``site_change`` in place of all earlier ones."""
    for name in (tables.reported, tables.history):
        ensure_database(site_change.sparkSession, name.rpartition(".")[0])
    publish_table(_bucketed(reported_values(from_notices(site_change)), tables), tables.reported, partition_by=(BUCKET,))


def add_notices(site_change: DataFrame, tables: HistoryTables = HistoryTables()) -> None:
    """Merge further notices into the stored values; only buckets with a notice are written."""
    stored = site_change.sparkSession.table(tables.reported)
    new = materialize(_bucketed(reported_values(from_notices(site_change)), tables))
    touched = stored.join(F.broadcast(new.select(BUCKET).distinct()), BUCKET, "left_semi")
    merged = reported_values(touched.unionByName(new))
    overwrite_partitions(materialize(_bucketed(merged, tables)), tables.reported)


def publish_history(site_status: DataFrame, tables: HistoryTables = HistoryTables()) -> DataFrame:
    """Write the history of all sites with each site's trading status (``site_number``, ``same_site``)."""
    versions = site_versions(site_status.sparkSession.table(tables.reported))
    return publish_table(versions.join(site_status.select("site_number", "same_site"), "site_number", "left"), tables.history)
