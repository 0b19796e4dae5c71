"""Lines of documents as rows, and documents without chosen passages.

Offsets count code points in the document's text, end exclusive.  Lines are
compared without regard to letter case or to the amount of white space.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugeflow.llm.frames import fresh

SCHEMA = "pos long, doc_id long, row long, start long, end long, words int, ahead int, behind int, digest binary"


def text_lines(text: str, separator: str = "\n") -> list[tuple[int, int, int, bytes]]:
    """Start, end, number of words and digest of every non-blank unit of a text."""
    units, at = [], 0
    for line in text.split(separator):
        if words := line.lower().split():
            units.append((at, at + len(line), len(words), xxhash.xxh3_128_digest(" ".join(words).encode("utf-8", "surrogatepass"))))
        at += len(line) + len(separator)
    return units


def line_windows(words: list[int], least: int) -> tuple[list[int], list[int]]:
    """For each line the number of lines that reach ``least`` words from it onwards, and back from it; 0 if none do."""
    n = len(words)
    ahead, behind = [0] * n, [0] * n
    total = first = 0
    for last in range(n):
        total += words[last]
        while total - words[first] >= least:
            if not ahead[first]:
                ahead[first] = last - first + 1
            total -= words[first]
            first += 1
        if total >= least:
            behind[last] = last - first + 1
            if not ahead[first]:
                ahead[first] = last - first + 1
    return ahead, behind


def document_lines(docs: DataFrame, least_words: int = 1, separator: str = "\n", row: str | None = None) -> DataFrame:
    """One row per non-blank unit of every document's text; null texts have none.

    ``pos`` numbers the units so that neighbours in a document follow each
    other and documents do not touch.  ``words`` counts white-space separated
    words; ``ahead`` and ``behind`` say how many units from this one onwards,
    or back from it, first hold ``least_words`` words.  Write the result before using it twice.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pos = TaskContext.get().partitionId() << 40
        out: list[tuple] = []

        def flush() -> pa.RecordBatch:
            columns = [pa.array(c, t) for c, t in zip(zip(*out), kinds)]
            out.clear()
            return pa.RecordBatch.from_arrays(columns, names)

        for batch in batches:
            for doc_id, number, text in zip(*(c for c in batch.columns)):
                units = text_lines(text.as_py() or "", separator)
                ahead, behind = line_windows([u[2] for u in units], least_words)
                doc_id, number = doc_id.as_py(), number.as_py()
                for (start, end, n, digest), a, b in zip(units, ahead, behind):
                    out.append((pos, doc_id, number, start, end, n, a, b, digest))
                    pos += 1
                pos += 1
                if len(out) > 20_000:
                    yield flush()
        if out:
            yield flush()

    names = [c.split()[0] for c in SCHEMA.split(", ")]
    kinds = [pa.int64()] * 5 + [pa.int32()] * 3 + [pa.binary()]
    source = docs.select(F.col("doc_id").cast("long"), (F.col(row) if row else F.lit(None)).cast("long"), "text")
    return source.mapInArrow(run, SCHEMA)


def cut_spans(docs: DataFrame, spans: DataFrame, row: str) -> DataFrame:
    """``docs`` without the passages in ``spans`` (``row``, ``start``, ``end``), which must not overlap.

    A document that loses all it had but white space is dropped; one that had nothing stays.
    """
    name = fresh(docs, "cuts")
    cuts = spans.groupBy(F.col("row").alias(row)).agg(F.sort_array(F.collect_list(F.struct("start", "end"))).alias(name))
    text = F.col("text")
    ends = F.concat(F.transform(name, lambda c: c["start"]), F.array(F.length(text).cast("long")))
    starts = F.concat(F.array(F.lit(0).cast("long")), F.transform(name, lambda c: c["end"]))
    rest = F.array_join(F.zip_with(starts, ends, lambda a, b: F.substring(text, a.cast("int") + 1, (b - a).cast("int"))), "")
    joined = docs.join(cuts, row, "left").withColumn("text", F.when(F.col(name).isNull(), text).otherwise(rest))
    return joined.where(F.col(name).isNull() | text.rlike(r"\S")).drop(name)
