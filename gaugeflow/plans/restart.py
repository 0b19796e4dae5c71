"""The table job over a topic that grows while the job is stopped, with a crash in between.

The retained flat messages are published in two steps, as they were sent up to
the median send time and after it:

1. the job lands the first part and commits it;
2. the rest arrives, and the job stops after writing a batch's data but before its commit;
3. it starts again from the same checkpoint and works off what is left.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.errors import StreamingQueryException

from gaugeflow.config import IngestConfig
from gaugeflow.schemas import READING_COLUMNS
from gaugeflow.session import new_work_dir, use_job_settings
from gaugeflow.sources import tables
from gaugeflow.sources.topics import publish_records
from gaugeflow.streaming.jobs import await_all, table_job
from gaugeflow.streaming.tables import CrashInjected, VersionedTable


def ingest_restart_resume(spark: SparkSession, base: str) -> DataFrame:
    """Every flat message, landed once over a stop, a crash and two restarts, with its source position."""
    use_job_settings(spark)
    cfg = IngestConfig.under(new_work_dir(spark, "ingest_restart_resume"))
    flat = tables.flat_messages(spark, base)
    middle = flat.select(F.percentile_approx(F.unix_micros("msg_timestamp"), 0.5).alias("m")).first()["m"]
    early = F.unix_micros("msg_timestamp") <= F.lit(middle)

    publish_records(flat.where(early), cfg, cfg.flat_topic)
    await_all(spark, [table_job(spark, cfg, keep_position=True)])

    publish_records(flat.where(~early), cfg, cfg.flat_topic)
    crashed = table_job(spark, cfg, keep_position=True, crash_before_commit=lambda batch_id: True)
    try:
        crashed.awaitTermination()
    except StreamingQueryException as error:
        if CrashInjected.__name__ not in str(error):
            raise
    else:
        crashed.stop()
        raise RuntimeError("the injected crash did not stop the job")

    await_all(spark, [table_job(spark, cfg, keep_position=True)])
    table = VersionedTable(
        spark, cfg.table_path, cfg.table_name, ["topic_partition", "topic_offset"] + list(READING_COLUMNS)
    )
    return table.snapshot().drop("table_name", "version")
