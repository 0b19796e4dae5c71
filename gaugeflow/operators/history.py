"""Table history: version, freshness, growth, commit cadence and audits.

Row counts are pre-aggregated per ``(table_name, version)`` before they meet
the commit log, so the only wide shuffle carries one row per version instead
of one per reading.  Neighbouring versions are compared within blocks of
versions whose edges are stitched, so a long history isn't one task's work.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugeflow.functions.timefmt import epoch_millis_to_second, epoch_millis_to_timestamp
from gaugeflow.operators.sequences import running_total, sequence_scan
from gaugeflow.operators.snapshot import VERSION_KEY, committed
from gaugeflow.schemas import READING_COLUMNS

#: Versions of a table that are windowed together.
BLOCK = 10_000


def _block() -> Column:
    return F.floor(F.col("version") / F.lit(BLOCK))


def _with_previous(log: DataFrame, *columns: str) -> DataFrame:
    """Commits with ``prev_version`` and ``prev_<column>`` of the version before them in their table."""
    return sequence_scan(log, ["table_name"], "version", list(columns), _block())


def rows_per_version(readings: DataFrame) -> DataFrame:
    """Landed row count per ``(table_name, version)``, committed or not."""
    return readings.groupBy(*VERSION_KEY).agg(F.count(F.lit(1)).alias("rows"))


def distinct_commits(commits: DataFrame) -> DataFrame:
    """One commit record per ``(table_name, version)``; copies in the log collapse."""
    return commits.dropDuplicates(VERSION_KEY)


def table_monitor(readings: DataFrame, commits: DataFrame) -> DataFrame:
    """Per table: latest committed version, its commit second, visible rows and column count."""
    latest = commits.groupBy("table_name").agg(
        F.max("version").alias("version"),
        F.max_by("commit_ms", "version").alias("commit_ms"),
    )
    visible = (
        committed(rows_per_version(readings), commits)
        .groupBy("table_name")
        .agg(F.sum("rows").alias("num_rows"))
    )
    return latest.join(visible, "table_name", "left").select(
        "table_name",
        "version",
        epoch_millis_to_second("commit_ms").alias("last_commit"),
        F.coalesce(F.col("num_rows"), F.lit(0)).cast("long").alias("num_rows"),
        F.lit(len(READING_COLUMNS)).alias("num_columns"),
    )


def table_growth(readings: DataFrame, commits: DataFrame) -> DataFrame:
    """One row per commit: its second, rows it added and the running total per table."""
    added = rows_per_version(readings)
    hist = distinct_commits(commits).join(added, VERSION_KEY, "left")
    hist = hist.withColumn("rows_added", F.coalesce(F.col("rows"), F.lit(0)).cast("long"))
    return running_total(hist, ["table_name"], "version", "rows_added", _block()).select(
        "table_name",
        "version",
        epoch_millis_to_second("commit_ms").alias("commit_time"),
        "rows_added",
        F.col("total").cast("long").alias("total_rows"),
    )


def logged_growth(commits: DataFrame) -> DataFrame:
    """``table_growth`` from a commit log that keeps each commit's ``rows_added``, without reading the tables."""
    hist = distinct_commits(commits).withColumn("rows_added", F.coalesce(F.col("rows_added"), F.lit(0)))
    return running_total(hist, ["table_name"], "version", "rows_added", _block()).select(
        "table_name",
        "version",
        epoch_millis_to_second("commit_ms").alias("commit_time"),
        "rows_added",
        F.col("total").cast("long").alias("total_rows"),
    )


def logged_monitor(commits: DataFrame, columns: int = len(READING_COLUMNS)) -> DataFrame:
    """``table_monitor`` from a commit log that keeps each commit's ``rows_added``, for append-only tables.

    The count is null if any commit's is not known.
    """
    known = F.when(F.count("*") == F.count("rows_added"), F.sum("rows_added"))
    return distinct_commits(commits).groupBy("table_name").agg(
        F.max("version").alias("version"),
        epoch_millis_to_second(F.max_by("commit_ms", "version")).alias("last_commit"),
        known.alias("num_rows"),
        F.lit(columns).alias("num_columns"),
    )


def commit_interval_stats(commits: DataFrame) -> DataFrame:
    """Per table: commit count and least, greatest and mean seconds between consecutive versions."""
    log = _with_previous(distinct_commits(commits), "commit_ms")
    gaps = log.withColumn("interval_s", (F.col("commit_ms") - F.col("prev_commit_ms")) / F.lit(1000.0))
    return gaps.groupBy("table_name").agg(
        F.count(F.lit(1)).alias("commits"),
        F.min("interval_s").alias("min_interval_s"),
        F.max("interval_s").alias("max_interval_s"),
        F.avg("interval_s").alias("mean_interval_s"),
    )


def table_freshness(commits: DataFrame, at: Column, max_age_seconds: float = 300.0) -> DataFrame:
    """Per table: last commit at or before ``at``, its age in seconds and whether it is stale."""
    at_micros = F.unix_micros(at)
    last = (
        commits.where(F.col("commit_ms") * F.lit(1000) <= at_micros)
        .groupBy("table_name")
        .agg(F.max("commit_ms").alias("commit_ms"))
    )
    age = (at_micros - F.col("commit_ms") * F.lit(1000)) / F.lit(1e6)
    return last.select(
        "table_name",
        epoch_millis_to_timestamp("commit_ms").alias("last_commit"),
        age.alias("age_seconds"),
        (age > F.lit(float(max_age_seconds))).alias("stale"),
    )


def commit_audit(readings: DataFrame, commits: DataFrame) -> DataFrame:
    """Findings per table version: ``uncommitted``, ``empty_commit`` and ``missing_version``.

    Holes in the committed version sequence are found from neighbouring
    versions, so only the missing numbers are generated, never the full range.
    """
    landed = rows_per_version(readings)
    log = distinct_commits(commits).select(*VERSION_KEY)
    top = log.groupBy("table_name").agg(F.max("version").alias("max_version"))

    holes = (
        _with_previous(log)
        .withColumn("prev", F.coalesce(F.col("prev_version"), F.lit(-1)))
        .where(F.col("version") - F.col("prev") > 1)
        .select("table_name", F.explode(F.sequence(F.col("prev") + 1, F.col("version") - 1)).alias("version"))
        .join(landed, VERSION_KEY, "left")
        .select(
            "table_name",
            "version",
            F.lit("missing_version").alias("issue"),
            F.coalesce(F.col("rows"), F.lit(0)).cast("long").alias("rows"),
        )
    )
    uncommitted = (
        landed.join(log, VERSION_KEY, "left_anti")
        .join(top, "table_name", "left")
        .where(F.col("max_version").isNull() | (F.col("version") > F.col("max_version")))
        .select("table_name", "version", F.lit("uncommitted").alias("issue"), F.col("rows").cast("long"))
    )
    empty = (
        log.where(F.col("version") != 0)
        .join(landed, VERSION_KEY, "left_anti")
        .select("table_name", "version", F.lit("empty_commit").alias("issue"), F.lit(0).cast("long").alias("rows"))
    )
    return holes.unionByName(uncommitted).unionByName(empty)


def writer_restarts(commits: DataFrame) -> DataFrame:
    """Versions where a table's writer identity changed, with the batch ids either side."""
    log = distinct_commits(commits.where(F.col("stream_id").isNotNull()))
    marked = _with_previous(log, "stream_id", "batch_id").select(
        "table_name",
        "version",
        F.col("prev_stream_id").alias("old_stream_id"),
        F.col("stream_id").alias("new_stream_id"),
        F.col("batch_id").alias("first_batch_id"),
        F.col("prev_batch_id").alias("old_last_batch_id"),
    )
    return marked.where(F.col("old_stream_id").isNotNull() & (F.col("old_stream_id") != F.col("new_stream_id")))


TABLE_MONITOR_SQL = """
WITH latest AS (
  SELECT table_name, max(version) AS version, arg_max(commit_ms, version) AS commit_ms
  FROM commit_log GROUP BY table_name),
visible AS (
  SELECT r.table_name, count(*) AS n FROM landed_readings r
  WHERE EXISTS (SELECT 1 FROM commit_log c WHERE c.table_name = r.table_name AND c.version = r.version)
  GROUP BY r.table_name)
SELECT l.table_name, l.version, to_timestamp(l.commit_ms // 1000) AS last_commit,
       coalesce(v.n, 0) AS num_rows, 10 AS num_columns
FROM latest l LEFT JOIN visible v USING (table_name)
"""

TABLE_GROWTH_SQL = """
WITH log AS (SELECT DISTINCT table_name, version, commit_ms FROM commit_log),
added AS (SELECT table_name, version, count(*) AS n FROM landed_readings GROUP BY ALL)
SELECT l.table_name, l.version, to_timestamp(l.commit_ms // 1000) AS commit_time,
       coalesce(a.n, 0) AS rows_added,
       sum(coalesce(a.n, 0)) OVER (PARTITION BY l.table_name ORDER BY l.version) AS total_rows
FROM log l LEFT JOIN added a USING (table_name, version)
"""

COMMIT_INTERVAL_STATS_SQL = """
WITH log AS (SELECT DISTINCT table_name, version, commit_ms FROM commit_log),
g AS (SELECT table_name,
        (commit_ms - lag(commit_ms) OVER (PARTITION BY table_name ORDER BY version)) / 1000.0 AS s
      FROM log)
SELECT table_name, count(*) AS commits, min(s) AS min_interval_s, max(s) AS max_interval_s,
       avg(s) AS mean_interval_s
FROM g GROUP BY table_name
"""

COMMIT_AUDIT_SQL = """
WITH log AS (SELECT DISTINCT table_name, version FROM commit_log),
landed AS (SELECT table_name, version, count(*) AS n FROM landed_readings GROUP BY ALL),
top AS (SELECT table_name, max(version) AS mv FROM log GROUP BY table_name),
allv AS (SELECT t.table_name, v.version FROM top t, range(0, t.mv + 1) v(version))
SELECT a.table_name, a.version, 'missing_version' AS issue, coalesce(l.n, 0) AS rows
FROM allv a LEFT JOIN landed l USING (table_name, version)
WHERE NOT EXISTS (SELECT 1 FROM log g WHERE g.table_name = a.table_name AND g.version = a.version)
UNION ALL
SELECT l.table_name, l.version, 'uncommitted', l.n
FROM landed l LEFT JOIN top t USING (table_name)
WHERE NOT EXISTS (SELECT 1 FROM log g WHERE g.table_name = l.table_name AND g.version = l.version)
  AND (t.mv IS NULL OR l.version > t.mv)
UNION ALL
SELECT g.table_name, g.version, 'empty_commit', 0
FROM log g WHERE g.version <> 0
  AND NOT EXISTS (SELECT 1 FROM landed l WHERE l.table_name = g.table_name AND l.version = g.version)
"""

WRITER_RESTARTS_SQL = """
WITH log AS (SELECT DISTINCT * FROM commit_log WHERE stream_id IS NOT NULL),
m AS (SELECT table_name, version,
        lag(stream_id) OVER w AS old_stream_id, stream_id AS new_stream_id,
        batch_id AS first_batch_id, lag(batch_id) OVER w AS old_last_batch_id
      FROM log WINDOW w AS (PARTITION BY table_name ORDER BY version))
SELECT * FROM m WHERE old_stream_id IS NOT NULL AND old_stream_id <> new_stream_id
"""

TABLE_FRESHNESS_SQL = """
WITH l AS (SELECT table_name, max(commit_ms) AS ms FROM commit_log
           WHERE commit_ms <= epoch_ms(TIMESTAMPTZ '2024-06-01 00:00:00+00') GROUP BY table_name)
SELECT table_name, make_timestamptz(ms * 1000) AS last_commit,
       (epoch_ms(TIMESTAMPTZ '2024-06-01 00:00:00+00') - ms) / 1000.0 AS age_seconds,
       (epoch_ms(TIMESTAMPTZ '2024-06-01 00:00:00+00') - ms) / 1000.0 > 300 AS stale
FROM l
"""

TABLE_VERSION_SQL = "SELECT table_name, max(version) AS version FROM commit_log GROUP BY table_name"

COMMIT_TIMES_SQL = """
SELECT table_name, version, commit_ms, make_timestamptz(commit_ms * 1000) AS commit_time,
       to_timestamp(commit_ms // 1000) AS commit_second
FROM commit_log
"""
