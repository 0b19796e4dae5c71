"""Committed views of the landed tables and time travel.

A landed table writes its rows first and then a commit record; rows of a
version without a commit record were written but never committed and must stay
invisible.  ``committed`` is the read every reading job starts from.

The visibility test is a left semi join on ``(table_name, version)``.  The
commit log has one small row per commit, so Spark's size-checked automatic
broadcast (re-checked at run time by adaptive execution) usually applies; past
the threshold it falls back to a sort-merge semi join, which adaptive
execution splits when one version is skewed.  A semi join never multiplies
rows, so copies in the commit log are harmless.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugeflow.schemas import LANDED_COLUMNS

VERSION_KEY = ["table_name", "version"]
#: Operation of a commit that compacts its table.
OPTIMIZE = "OPTIMIZE"


def committed(readings: DataFrame, commits: DataFrame) -> DataFrame:
    """Landed rows whose ``(table_name, version)`` is committed and not replaced by a later compaction.

    A compaction is a commit with operation ``OPTIMIZE`` that holds all rows
    its table had before; the versions below it are then no longer read.
    """
    live = commits.select(*VERSION_KEY)
    if "operation" in commits.columns:
        cut = commits.where(F.col("operation") == OPTIMIZE).groupBy("table_name").agg(F.max("version").alias("_cut"))
        live = live.join(cut, "table_name", "left").where("_cut is null or version >= _cut").drop("_cut")
    return readings.join(live, VERSION_KEY, "left_semi")


def require_commit(commits: DataFrame, table: str, version: int) -> None:
    """Fail unless ``table`` has a commit record for ``version``."""
    found = commits.where((F.col("table_name") == table) & (F.col("version") == version)).limit(1).count()
    if not found:
        raise ValueError(f"table {table!r} has no committed version {version}")


def snapshot_as_of_version(readings: DataFrame, commits: DataFrame, table: str, version: int) -> DataFrame:
    """Rows ``table`` held just after committed ``version``: committed versions up to it.

    Raises ``ValueError`` when ``version`` was never committed.
    """
    require_commit(commits, table, version)
    visible = commits.where((F.col("table_name") == table) & (F.col("version") <= version))
    rows = readings.where((F.col("table_name") == table) & (F.col("version") <= version))
    return committed(rows, visible).select(*LANDED_COLUMNS)


def version_at(commits: DataFrame, table: str, instant: Column) -> int:
    """Greatest committed version of ``table`` whose commit time is at or before ``instant``."""
    row = (
        commits.where((F.col("table_name") == table) & (F.timestamp_millis("commit_ms") <= instant))
        .agg(F.max("version").alias("v"))
        .first()
    )
    if row is None or row["v"] is None:
        raise ValueError(f"table {table!r} has no commit at or before the requested time")
    return int(row["v"])


def snapshot_as_of_time(readings: DataFrame, commits: DataFrame, table: str, instant: Column) -> DataFrame:
    """Rows ``table`` held at ``instant``, judged by commit times."""
    return snapshot_as_of_version(readings, commits, table, version_at(commits, table, instant))


COMMITTED_SNAPSHOT_SQL = """
SELECT r.*
FROM landed_readings r
WHERE EXISTS (SELECT 1 FROM commit_log c WHERE c.table_name = r.table_name AND c.version = r.version)
"""
