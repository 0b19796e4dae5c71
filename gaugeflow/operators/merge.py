"""Keyed current-state tables fed by committed batches in commit order.

Two merge rules are supported:

* latest per series: a state row is replaced only by a newer observation, or
  by an equally new one from a later batch, so a late reading never wins;
* first delivery per reading id: a batch inserts only ids not seen before.

``*_merge`` applies one batch to a state DataFrame, as a streaming sink does
after each commit.  ``*_state`` gives the state after all committed batches
in one declarative aggregation, which is what a backfill or an audit wants:
applying thousands of batches one job at a time would cost thousands of jobs
for the same answer.  Both are idempotent: re-applying a batch changes
nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugeflow.operators.history import distinct_commits

T = "value_datatime"
BATCH_ORDER = ["commit_ms", "table_name", "version"]
LATEST_COLUMNS = ["notation", "station_reference", T, "value", "value_id", "table_name", "version_applied"]
DEDUP_COLUMNS = ["value_id", "station_reference", "notation", "created_at", "value", T, "table_name", "version_applied"]


def with_batch_order(rows: DataFrame, commits: DataFrame) -> DataFrame:
    """Committed rows with the commit time of their batch (uncommitted rows drop out)."""
    return rows.join(distinct_commits(commits).select("table_name", "version", "commit_ms"), ["table_name", "version"])


def _within_batch_latest(rows: DataFrame) -> DataFrame:
    """Per notation and batch: greatest time, then greatest value (nulls lowest), then smallest id."""
    rank = F.struct(
        (-F.unix_micros(T)).alias("t"),
        F.col("value").isNull().alias("vn"),
        (-F.col("value")).alias("v"),
        F.col("value_id").isNull().alias("idn"),
        F.col("value_id").alias("id"),
        F.col("station_reference").alias("station_reference"),
        F.col(T).alias(T),
        F.col("value").alias("value"),
    )
    best = rows.groupBy("notation", *BATCH_ORDER).agg(F.min(rank).alias("b"))
    return best.select(
        "notation",
        F.col("b.station_reference").alias("station_reference"),
        F.col(f"b.{T}").alias(T),
        F.col("b.value").alias("value"),
        F.col("b.id").alias("value_id"),
        "table_name",
        F.col("version").alias("version_applied"),
        "commit_ms",
    )


def latest_state(rows: DataFrame, commits: DataFrame, keep_order: bool = False) -> DataFrame:
    """State after merging every committed batch in order: one row per notation.

    ``keep_order`` also returns the winning batch's ``commit_ms``, which a
    later merge needs to compare batches.
    """
    batches = with_batch_order(rows.where(F.col("notation").isNotNull() & F.col(T).isNotNull()), commits)
    candidates = _within_batch_latest(batches)
    newest = candidates.groupBy("notation").agg(
        F.max(F.struct(F.col(T).alias("t"), F.col("commit_ms"), F.col("table_name"), F.col("version_applied"))).alias("w")
    )
    return (
        candidates.join(newest, "notation")
        .where(
            (F.col(T) == F.col("w.t"))
            & (F.col("commit_ms") == F.col("w.commit_ms"))
            & (F.col("table_name") == F.col("w.table_name"))
            & (F.col("version_applied") == F.col("w.version_applied"))
        )
        .select(*LATEST_COLUMNS, *(["commit_ms"] if keep_order else []))
    )


def latest_upsert(state: DataFrame, incoming: DataFrame) -> DataFrame:
    """Merge a state computed from newer batches into an existing one (both with ``commit_ms``).

    A row is replaced only by a strictly newer observation, or an equally new
    one from a later batch; new notations are inserted.  Re-applying the same
    incoming state changes nothing.
    """
    order = ["commit_ms", "table_name", "version_applied"]
    joined = state.alias("o").join(incoming.alias("n"), "notation", "full")
    later = F.struct(*[F.col(f"n.{c}") for c in order]) > F.struct(*[F.col(f"o.{c}") for c in order])
    take_new = F.col(f"o.{T}").isNull() | (
        F.col(f"n.{T}").isNotNull()
        & ((F.col(f"n.{T}") > F.col(f"o.{T}")) | ((F.col(f"n.{T}") == F.col(f"o.{T}")) & later))
    )
    cols = [c for c in LATEST_COLUMNS if c != "notation"] + ["commit_ms"]
    return joined.select(
        "notation", *[F.when(take_new, F.col(f"n.{c}")).otherwise(F.col(f"o.{c}")).alias(c) for c in cols]
    )


def latest_merge(state: DataFrame, batch: DataFrame, commit_ms: int, table_name: str, version: int) -> DataFrame:
    """Merge one committed batch into the latest-per-series state (columns ``LATEST_COLUMNS`` + ``commit_ms``)."""
    incoming = _within_batch_latest(
        batch.where(F.col("notation").isNotNull() & F.col(T).isNotNull()).select(
            "notation", "station_reference", T, "value", "value_id",
            F.lit(commit_ms).cast("long").alias("commit_ms"), F.lit(table_name).alias("table_name"),
            F.lit(version).cast("long").alias("version"),
        )
    )
    old = state.alias("o")
    new = incoming.alias("n")
    joined = old.join(new, "notation", "full")
    later = F.struct(*[F.col(f"n.{c}") for c in ["commit_ms", "table_name", "version_applied"]]) > F.struct(
        *[F.col(f"o.{c}") for c in ["commit_ms", "table_name", "version_applied"]]
    )
    take_new = F.col(f"o.{T}").isNull() | (F.col(f"n.{T}").isNotNull() & (
        (F.col(f"n.{T}") > F.col(f"o.{T}")) | ((F.col(f"n.{T}") == F.col(f"o.{T}")) & later)
    ))
    cols = [c for c in LATEST_COLUMNS if c != "notation"] + ["commit_ms"]
    return joined.select(
        "notation", *[F.when(take_new, F.col(f"n.{c}")).otherwise(F.col(f"o.{c}")).alias(c) for c in cols]
    )


def _first_rank() -> Column:
    return F.struct(
        F.col("created_at").isNull().alias("cn"),
        F.col("created_at").alias("created_at"),
        F.col("value").isNull().alias("vn"),
        F.col("value").alias("value"),
        F.col("notation").isNull().alias("nn"),
        F.col("notation").alias("notation"),
        F.col("station_reference").alias("station_reference"),
        F.col(T).alias(T),
    )


def _pick(best: str, extra: list[str]) -> list[Column]:
    return [
        "value_id",
        F.col(f"{best}.station_reference").alias("station_reference"),
        F.col(f"{best}.notation").alias("notation"),
        F.col(f"{best}.created_at").alias("created_at"),
        F.col(f"{best}.value").alias("value"),
        F.col(f"{best}.{T}").alias(T),
        *extra,
    ]


def dedup_state(rows: DataFrame, commits: DataFrame) -> DataFrame:
    """Target after inserting every committed batch in order: each id from the first batch holding it."""
    batches = with_batch_order(rows.where(F.col("value_id").isNotNull()), commits)
    rank = F.struct(*[F.col(c) for c in BATCH_ORDER], _first_rank().alias("r"))
    best = batches.groupBy("value_id").agg(F.min(rank).alias("b"))
    return best.select(
        *_pick("b.r", [F.col("b.table_name").alias("table_name"), F.col("b.version").alias("version_applied")])
    )


def dedup_insert(target: DataFrame, incoming: DataFrame) -> DataFrame:
    """Insert the rows of ``incoming`` (a dedup state of newer batches) whose ids ``target`` lacks."""
    fresh = incoming.select(*DEDUP_COLUMNS).join(target.select("value_id"), "value_id", "left_anti")
    return target.select(*DEDUP_COLUMNS).unionByName(fresh)


def dedup_merge(target: DataFrame, batch: DataFrame, table_name: str, version: int) -> DataFrame:
    """Insert the ids of one committed batch that ``target`` lacks; never update existing rows."""
    chosen = (
        batch.where(F.col("value_id").isNotNull())
        .groupBy("value_id")
        .agg(F.min(_first_rank()).alias("r"))
        .select(*_pick("r", [F.lit(table_name).alias("table_name"), F.lit(version).cast("long").alias("version_applied")]))
    )
    fresh = chosen.join(target.select("value_id"), "value_id", "left_anti")
    return target.select(*DEDUP_COLUMNS).unionByName(fresh)


_COMMITTED_WITH_ORDER = """
b AS (
  SELECT r.*, c.commit_ms FROM landed_readings r
  JOIN (SELECT DISTINCT table_name, version, commit_ms FROM commit_log) c
    ON c.table_name = r.table_name AND c.version = r.version)
"""

LATEST_STATE_SQL = f"""
WITH {_COMMITTED_WITH_ORDER},
r AS (SELECT *, row_number() OVER (PARTITION BY notation ORDER BY value_datatime DESC, commit_ms DESC,
        table_name DESC, version DESC, value DESC NULLS LAST, value_id ASC NULLS LAST) AS rn
      FROM b WHERE notation IS NOT NULL AND value_datatime IS NOT NULL)
SELECT notation, station_reference, value_datatime, value, value_id, table_name, version AS version_applied
FROM r WHERE rn = 1
"""

DEDUP_STATE_SQL = f"""
WITH {_COMMITTED_WITH_ORDER},
r AS (SELECT *, row_number() OVER (PARTITION BY value_id ORDER BY commit_ms, table_name, version,
        created_at ASC NULLS LAST, value ASC NULLS LAST, notation ASC NULLS LAST,
        station_reference ASC NULLS FIRST, value_datatime ASC NULLS FIRST) AS rn
      FROM b WHERE value_id IS NOT NULL)
SELECT value_id, station_reference, notation, created_at, value, value_datatime, table_name,
       version AS version_applied
FROM r WHERE rn = 1
"""
