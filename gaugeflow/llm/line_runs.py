"""Repeated runs of lines, found by prefix doubling over line ids.

Each line is the start of a suffix of its document.  Suffixes that share their
first line form a class, named by its first member; in every round, classes
for twice as many lines come from pairs of names, as in building a suffix
array by prefix doubling.  A class is the suffix array's interval of suffixes
whose longest common prefix has at least that many lines.  Suffixes that are
alone in their class leave the work, so a round only touches repeated text.

A run counts from ``least_words`` words.  For each line, the shortest run of
that size from it onwards, and the shortest back to it, is named by the two
overlapping powers of two that cover it.  Where such a run occurred earlier,
its lines go.  Together these cover exactly the lines of all maximal repeated runs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window as W

from gaugeflow.llm.frames import numbered, stored
from gaugeflow.llm.lines import cut_spans, document_lines

LEAST_WORDS = 8


def _classes(rows: DataFrame, *keys: str) -> DataFrame:
    """``rows`` that share ``keys`` with another one, and ``first``, the earliest such row.

    The classes are written first: joined as a table of their own, they let
    adaptive execution split a class that holds a large part of the rows.
    """
    first = (
        rows.groupBy(*keys)
        .agg(F.min(F.struct(F.col("doc_id").isNull().alias("last"), "doc_id", "pos")).alias("first"), F.count("*").alias("members"))
        .where("members > 1")
        .drop("members")
    )
    return rows.join(stored(first, "firsts"), [*keys])


def repeated_runs(docs: DataFrame, least_words: int = LEAST_WORDS, row: str | None = None) -> DataFrame:
    """Runs of consecutive lines that already occurred, as spans of the later copy.

    Blank lines are skipped when runs are compared.  "Earlier" means a smaller
    ``doc_id`` (null last), then an earlier row or line.  Returns ``doc_id``, ``row``,
    ``start``, ``end``, ``n_lines`` and ``kept_doc_id``, the earliest document
    that holds the run's beginning.  Null, empty and blank texts have no lines.
    """
    lines = stored(document_lines(docs, least_words, "\n", row), "lines")
    active = stored(
        _classes(lines, "digest").select("pos", "doc_id", "ahead", "behind", F.col("first.pos").alias("name")), "classes"
    )
    most = active.agg(F.max(F.greatest("ahead", "behind"))).first()[0] or 0
    size, level, found = 1, active.select("pos", "doc_id", "name"), []
    while size <= most:
        wanted = active.select(
            "doc_id",
            F.explode(
                F.array(
                    F.struct(F.lit(0).alias("kind"), F.col("ahead").alias("n"), F.col("pos").alias("pos")),
                    F.struct(F.lit(1).alias("kind"), F.col("behind").alias("n"), (F.col("pos") - F.col("behind") + 1).alias("pos")),
                )
            ).alias("run"),
        ).select("doc_id", "run.*")
        wanted = wanted.where((F.col("n") >= size) & (F.col("n") < 2 * size))
        names = level.select("pos", "name")
        ends = names.select((F.col("pos") + size).alias("end"), F.col("name").alias("name2"))
        found.append(
            wanted.join(names, "pos").withColumn("end", F.col("pos") + F.col("n")).join(ends, "end").drop("end")
        )
        size *= 2
        if size > most:
            break
        after = names.select((F.col("pos") - size // 2).alias("pos"), F.col("name").alias("name2"))
        level = stored(
            _classes(level.join(after, "pos"), "name", "name2").select("pos", "doc_id", F.col("first.pos").alias("name")),
            "classes",
        )
    if not found:
        none = F.lit(None).cast("long")
        return lines.limit(0).select("doc_id", "row", "start", "end", none.alias("n_lines"), none.alias("kept_doc_id"))
    runs = found[0]
    for more in found[1:]:
        runs = runs.unionByName(more)
    later = _classes(runs, "kind", "n", "name", "name2").where("pos <> first.pos")
    gone = (
        later.select(F.explode(F.sequence("pos", F.col("pos") + F.col("n") - 1)).alias("pos"), F.col("first.doc_id").alias("kept"))
        .groupBy("pos")
        .agg(F.min("kept").alias("kept"))
    )
    islands = lines.join(gone, "pos").withColumn(
        "island", F.col("pos") - F.row_number().over(W.partitionBy("doc_id", F.shiftright("pos", 20)).orderBy("pos"))
    )
    return (
        islands.groupBy("doc_id", "row", F.shiftright("pos", 20).alias("part"), "island")
        .agg(
            F.min("start").alias("start"),
            F.max("end").alias("end"),
            F.count("*").alias("n_lines"),
            F.min_by("kept", "pos").alias("kept_doc_id"),
        )
        .drop("part", "island")
    )


def without_repeated_runs(docs: DataFrame, least_words: int = LEAST_WORDS) -> DataFrame:
    """``docs`` with later copies of repeated line runs cut from their texts; fully copied texts are dropped."""
    rows, row = numbered(docs)
    return cut_spans(rows, repeated_runs(rows, least_words, row), row).select(*docs.columns)
