"""Ordered scans over long keyed sequences without one task per key.

Neighbour and run computations (gaps, rates, stuck sensors, offset holes) are
naturally written as ``lag`` over ``Window.partitionBy(key)``, but that sends a
whole key to one task: a station that holds a third of all readings, or a
topic partition that holds all of a topic, would run on a single core.

Here every sequence is cut into buckets (a day of observation time, a block of
offsets).  One shuffle by ``(key, bucket)`` feeds a window that computes, for
every row, its neighbour inside the bucket and the bucket's first and last
point and start counts.  The first row of each bucket stands for the bucket:
those rows, one per bucket, are windowed per key to carry the previous
bucket's last point and the runs started before it, and joined back.  Both
branches read the same shuffle, so the input is scanned once.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BUCKET = "_bucket"
Start = Callable[[Column, Column], Column]


def sequence_scan(
    points: DataFrame,
    key: list[str],
    order: str,
    carry: list[str],
    bucket: Column,
    start: Start | None = None,
    start_on: str | None = None,
) -> DataFrame:
    """Add ``prev_<order>`` and ``prev_<c>`` for each carried column, and optionally ``run_id``.

    ``order`` must be non-null and unique within a key (deduplicate first);
    the first point of a key gets null neighbours.  With ``start``, a function
    of (previous value, value) of column ``start_on`` telling whether a point
    opens a run (the previous value is null for a key's first point),
    ``run_id`` counts the runs opened up to and including each point, so a
    ``groupBy(key, run_id)`` yields the runs.
    """
    cols = [order] + list(carry)
    p = points.withColumn(BUCKET, bucket)
    inner = Window.partitionBy(*key, BUCKET).orderBy(order)
    whole = inner.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    upto = inner.rowsBetween(Window.unboundedPreceding, 0)
    for c in cols:
        p = p.withColumn(f"_in_{c}", F.lag(c).over(inner))
    head = F.col(f"_in_{order}").isNull()
    p = p.withColumn("_last", F.last(F.struct(*cols)).over(whole))
    if start is not None:
        opens = F.when(head, F.lit(0)).otherwise(
            F.coalesce(start(F.col(f"_in_{start_on}"), F.col(start_on)), F.lit(False)).cast("long")
        )
        p = p.withColumn("_opens", opens)
        p = p.withColumn("_upto", F.sum("_opens").over(upto)).withColumn("_inside", F.sum("_opens").over(whole))

    across = Window.partitionBy(*key).orderBy(BUCKET)
    heads = p.where(head).select(
        *key, BUCKET, F.lag("_last").over(across).alias("_edge"), *([start_on, "_inside"] if start else [])
    )
    if start is not None:
        first_opens = F.coalesce(start(F.col("_edge")[start_on], F.col(start_on)), F.lit(False)).cast("long")
        heads = heads.withColumn("_first_opens", first_opens).withColumn(
            "_before",
            F.coalesce(
                F.sum(F.col("_first_opens") + F.col("_inside")).over(
                    across.rowsBetween(Window.unboundedPreceding, -1)
                ),
                F.lit(0),
            ),
        )
        heads = heads.select(*key, BUCKET, "_edge", "_first_opens", "_before")
    out = p.join(heads, [*key, BUCKET], "left")
    for c in cols:
        out = out.withColumn(f"prev_{c}", F.when(head, F.col("_edge")[c]).otherwise(F.col(f"_in_{c}")))
    if start is not None:
        out = out.withColumn("run_id", F.col("_before") + F.col("_first_opens") + F.col("_upto"))
        out = out.drop("_opens", "_upto", "_inside", "_first_opens", "_before")
    return out.drop("_edge", "_last", *[f"_in_{c}" for c in cols])


def running_total(rows: DataFrame, key: list[str], order: str, value: str, bucket: Column) -> DataFrame:
    """Add ``total``: the sum of ``value`` over a key's rows up to and including each one.

    Sums run inside buckets; one row per bucket carries what came before it.
    """
    p = rows.withColumn(BUCKET, bucket)
    inside = Window.partitionBy(*key, BUCKET).orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
    earlier = Window.partitionBy(*key).orderBy(BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    carried = (
        p.groupBy(*key, BUCKET)
        .agg(F.sum(value).alias("_held"))
        .select(*key, BUCKET, F.coalesce(F.sum("_held").over(earlier), F.lit(0)).alias("_before"))
    )
    summed = p.withColumn("_inside", F.sum(value).over(inside)).join(carried, [*key, BUCKET])
    return summed.withColumn("total", F.col("_before") + F.col("_inside")).drop(BUCKET, "_before", "_inside")
