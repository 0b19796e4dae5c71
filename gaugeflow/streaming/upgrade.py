"""Move tables in the positional stored layout to typed readings."""

from __future__ import annotations

from pyspark.sql import SparkSession

from gaugeflow.operators.messages import typed_readings
from gaugeflow.streaming.tables import DeltaTable, VersionedTable


def upgrade_stored_table(
    spark: SparkSession, source: str, target: VersionedTable | DeltaTable, source_format: str = "delta"
) -> VersionedTable | DeltaTable:
    """Land the rows of the table at ``source`` in ``target`` as one commit of typed readings.

    ``source`` is only read.  Running it again with the same target adds
    nothing, because the commit is recorded under the source's path.  Reading the
    ``delta`` format needs its connector on the session's class path.
    """
    target.create()
    stored = spark.read.format(source_format).load(source)
    target.append(typed_readings(stored), stream_id=f"upgrade:{source}", batch_id=0, operation="UPGRADE")
    return target
