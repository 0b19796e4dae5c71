"""Substring dedup by hashing lines, cut at sentence ends, and groups of them.

Units of few words repeat by chance, so they count together with their
neighbours: as the shortest groups that hold enough words, onwards and back from
each.  That also finds a passage that is pasted into another paragraph.  Digests of
normalised groups are compared over the whole table; the occurrence with the smallest
document id (then the earliest place) stays, and all others are reported with their original offsets.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window as W

from gaugeflow.llm.frames import numbered, stored
from gaugeflow.llm.lines import cut_spans, line_windows

#: Half of what counts as a long passage: one that starts or ends inside a sentence still holds as many whole ones.
LEAST_WORDS = 25
#: Where units end: at line breaks, and at white space after a sentence.
UNIT_END = r"(?<=[.!?。！？])\s+|\n"


def text_units(text: str, unit_end: re.Pattern) -> list[tuple[int, int, bytes]]:
    """Start, number of words and digest of every non-blank unit; a unit reaches to the next one's start."""
    units, at = [], 0
    for start, end in [*(m.span() for m in unit_end.finditer(text)), (len(text), len(text))]:
        if words := text[at:start].lower().split():
            units.append((at, len(words), xxhash.xxh3_128_digest(" ".join(words).encode("utf-8", "surrogatepass"))))
        at = end
    return units


def passage_spans(words: list[int], least: int) -> list[tuple[int, int]]:
    """First and last of every shortest group of units that holds ``least`` words, onwards and back from each."""
    ahead, behind = line_windows(words, least)
    found = {(i, i + n - 1) for i, n in enumerate(ahead) if n} | {(i - n + 1, i) for i, n in enumerate(behind) if n}
    return sorted(found)


def _passages(docs: DataFrame, least_words: int, unit_end: str, row: str | None) -> DataFrame:
    """Digest and place of every passage, and one row without a digest for every document, from 0 to its length.

    ``first`` and ``n`` are its first unit and their number.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, ends = TaskContext.get().partitionId() << 40, re.compile(unit_end)
        out: list[tuple] = []

        def flush() -> pa.RecordBatch:
            columns = [pa.array(c, t) for c, t in zip(zip(*out), kinds)]
            out.clear()
            return pa.RecordBatch.from_arrays(columns, ["digest", "doc_id", "row", "first", "n", "start", "end"])

        for batch in batches:
            for doc_id, number, text in zip(*batch.columns):
                text, doc_id = text.as_py() or "", doc_id.as_py()
                number = number.as_py() if row else own
                own += 1
                units = text_units(text, ends)
                starts = [*(u[0] for u in units), len(text)]
                out.append((None, doc_id, number, 0, 0, 0, len(text)))
                for first, last in passage_spans([u[1] for u in units], least_words):
                    digest = units[first][2] if first == last else xxhash.xxh3_128_digest(b"".join(u[2] for u in units[first : last + 1]))
                    out.append((digest, doc_id, number, first, last - first + 1, starts[first], starts[last + 1]))
                    if len(out) > 50_000:
                        yield flush()
        if out:
            yield flush()

    kinds = [pa.binary(), pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.int32(), pa.int32()]
    source = docs.select(F.col("doc_id").cast("long"), (F.col(row) if row else F.lit(None)).cast("long"), "text")
    return source.mapInArrow(run, "digest binary, doc_id long, row long, first int, n int, start int, end int")


def _later_copies(found: DataFrame) -> DataFrame:
    """Maximal spans of ``found`` passages that an earlier occurrence holds too."""
    # Written before the join, so that adaptive execution can split a passage that is very common.
    kept = (
        found.where("digest is not null").groupBy("digest")
        .agg(F.min(F.struct(F.col("doc_id").isNull().alias("last"), "doc_id", "row", "first", "start")).alias("kept"), F.count("*").alias("copies"))
        .where("copies > 1").select("digest", "kept")
    )
    copies = found.join(stored(kept, "kept"), "digest").where("row <> kept.row or abs(first - kept.first) >= n")
    # Groups overlap, so they are joined into runs.
    in_order = W.partitionBy("row").orderBy("start", "end")
    reached = F.max("end").over(in_order.rowsBetween(W.unboundedPreceding, -1))
    runs = copies.withColumn("new", F.coalesce(F.col("start") > reached, F.lit(True)).cast("int")).withColumn("run", F.sum("new").over(in_order))
    return (
        runs.groupBy("row", "run")
        .agg(F.first("doc_id").alias("doc_id"), F.min("start").alias("start"), F.max("end").alias("end"), F.min(F.struct("start", "kept")).alias("from"))
        .select("doc_id", "row", "start", "end", F.col("from.kept.doc_id").alias("kept_doc_id"), F.col("from.kept.start").alias("kept_start"))
    )


def repeated_passages(docs: DataFrame, least_words: int = LEAST_WORDS, unit_end: str = UNIT_END, row: str | None = None) -> DataFrame:
    """Every span of text that repeats passages of ``least_words`` words or more from an earlier place.

    ``unit_end`` is a pattern for where units end; give one for blank lines to compare whole paragraphs.  Returns
    ``doc_id``, ``row``, ``start`` and ``end`` of the copy, and ``kept_doc_id`` and ``kept_start`` of the occurrence
    that its first passage is kept at.  A null ``doc_id`` ranks last; repeats inside a document and in repeated rows count like
    any other, unless they overlap.  Null, empty and blank texts have no units.
    """
    return _later_copies(stored(_passages(docs, least_words, unit_end, row), "passages"))


def remaining_text(docs: DataFrame, least_words: int = LEAST_WORDS, unit_end: str = UNIT_END) -> DataFrame:
    """What stays of every document once later copies of passages are removed.

    Returns per row of ``docs`` its ``doc_id``, ``n_chars``, the spans ``kept`` and ``removed`` as arrays of original
    offsets (each removed one with the place where its text stays), and ``removed_chars``, which is 0 for untouched documents.
    """
    found = stored(_passages(docs, least_words, unit_end, None), "passages")
    removed = _later_copies(found).groupBy("row").agg(F.sort_array(F.collect_list(F.struct("start", "end", "kept_doc_id", "kept_start"))).alias("removed"))
    whole = found.where("digest is null").select("doc_id", "row", F.col("end").alias("n_chars")).join(removed, "row", "left")
    cut = F.coalesce("removed", F.expr("cast(array() as array<struct<start: int, end: int, kept_doc_id: bigint, kept_start: int>>)"))
    starts, ends = F.concat(F.array(F.lit(0)), F.transform(cut, lambda c: c["end"])), F.concat(F.transform(cut, lambda c: c["start"]), F.array("n_chars"))
    kept = F.filter(F.zip_with(starts, ends, lambda a, b: F.struct(a.alias("start"), b.alias("end"))), lambda s: s["start"] < s["end"])
    lost = F.aggregate(cut, F.lit(0), lambda total, c: total + c["end"] - c["start"])
    return whole.select("doc_id", "n_chars", kept.alias("kept"), cut.alias("removed"), lost.alias("removed_chars"))


def without_repeats(docs: DataFrame, least_words: int = LEAST_WORDS, unit_end: str = UNIT_END) -> DataFrame:
    """``docs`` with later copies of passages cut from their texts; texts that were nothing else are dropped."""
    rows, row = numbered(docs)
    return cut_spans(rows, repeated_passages(rows, least_words, unit_end, row), row).select(*docs.columns)
