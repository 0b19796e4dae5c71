"""One configuration object for the ingest jobs: brokers, topic names, table path, timings."""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class IngestConfig:
    """Where the ingest jobs read and write.

    With ``brokers`` set, topics are Kafka topics; without it they are Parquet
    folders under ``topic_root`` holding topic records (partition, offset,
    timestamp, key, value), which is how the jobs run where no broker exists.
    """

    table_path: str
    checkpoint_root: str
    topic_root: str | None = None
    brokers: str | None = None
    raw_topic: str = "raw_documents"
    flat_topic: str = "flat_readings"
    table_name: str = "gauge_readings"
    poll_seconds: int = 50
    commit_seconds: int = 100
    #: Most messages (Kafka) or files (topic folders) that one micro-batch takes from a backlog.
    max_offsets_per_trigger: int | None = None
    max_files_per_trigger: int | None = None
    #: Stop the parse job at the first invalid document instead of setting it aside.
    strict_documents: bool = False
    #: What the table job writes: this package's ``versioned`` table or a ``delta`` table.
    table_format: str = "versioned"

    def topic_path(self, topic: str) -> str:
        if self.topic_root is None:
            raise ValueError("an offline topic needs topic_root")
        return f"{self.topic_root.rstrip('/')}/{topic}"

    def checkpoint(self, job: str) -> str:
        return f"{self.checkpoint_root.rstrip('/')}/{job}"

    @staticmethod
    def under(root: str, **kw) -> "IngestConfig":
        """A configuration with every path below one shared folder."""
        root = root.rstrip("/")
        return IngestConfig(
            table_path=f"{root}/table", checkpoint_root=f"{root}/checkpoints", topic_root=f"{root}/topics", **kw
        )
