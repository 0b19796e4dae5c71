"""Helpers shared by the corpus operators: written intermediates, Arrow text batches and table reads."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugeflow.session import new_work_dir


def table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Scan table ``name`` stored as Parquet under ``base``."""
    return spark.read.parquet(f"{base.rstrip('/')}/{name}.parquet")


def stored(df: DataFrame, name: str, **options: str) -> DataFrame:
    """Write ``df`` once to the shared work folder, with Parquet ``options``, and read it back.

    Cuts lineage: later jobs, and retries after a lost executor, reread the
    written table instead of computing it again.
    """
    path = f"{new_work_dir(df.sparkSession, 'corpus')}/{name}"
    df.write.options(**options).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def fresh(docs: DataFrame, name: str) -> str:
    """``name``, or a longer one if ``docs`` has such a column."""
    taken = {c.lower() for c in docs.columns}
    while name in taken:
        name += "_"
    return name


def drawn(rows: DataFrame, most: int, seed: int, *columns: str) -> DataFrame:
    """About ``most`` of ``rows``, or all if there are fewer, chosen by a seeded hash of ``columns``."""
    share = most / max(1, rows.count())
    if share >= 1:
        return rows
    return rows.where(F.pmod(F.xxhash64(F.lit(seed), *columns), F.lit(1 << 30)) < int(share * (1 << 30)))


def numbered(docs: DataFrame) -> tuple[DataFrame, str]:
    """``docs`` written once with a unique row number, and that column's name.

    Decisions about single rows join back on it, so null or repeated ids and
    fully repeated rows stay apart.
    """
    name = fresh(docs, "row_number")
    return stored(docs.withColumn(name, F.monotonically_increasing_id()), "numbered"), name


def text_blocks(text: bytes, size: int = 1 << 20) -> Iterator[bytes]:
    """Cut a text at ASCII white space into blocks of about ``size`` bytes, so a huge text needs little memory."""
    start, end = 0, len(text)
    while end - start > size:
        cut = start + size
        while cut < end and text[cut] not in b" \t\n\v\f\r":
            cut += 1
        yield text[start:cut]
        start = cut
    yield text[start:]


def row_slices(texts: pa.Array, size: int = 1 << 20) -> Iterator[tuple[int, int]]:
    """Ranges of rows whose texts together hold about ``size`` bytes; a longer text is a range of its own."""
    first, held = 0, 0
    for row, n in enumerate(pa.compute.binary_length(texts).fill_null(0).to_pylist()):
        if held and held + n > size:
            yield first, row
            first, held = row, 0
        held += n
    if first < len(texts):
        yield first, len(texts)
