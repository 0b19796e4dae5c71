"""Mix sources to target weights by capped water-filling.

Each source gets a share of the wanted total by weight.  Shares above a
source's limit (so many epochs of its size) are clamped and the excess goes to
the others by weight, until none is above.  Documents then repeat whole as
often as their source's ratio allows; a seeded draw gives the last, fractional
repetition to just enough of them, and one document a source takes the words
that are still missing.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window as W

from gaugeflow.llm.frames import fresh, stored

WORD = r"[^\x20\x09-\x0D]+"
WEIGHTS = (3.0, 1.0, 2.0)
TOTAL = 1.5
EPOCHS = 2.0
#: Parts of a source by seeded hash; only the part in which the draw ends is ordered document by document.
PARTS = 1 << 14


def cycle_weights(sources: list[str | None]) -> dict[str | None, float]:
    """Weights 3, 1, 2, repeating, over sources in code point order, null last."""
    ordered = sorted(sources, key=lambda s: (s is None, s or ""))
    return {s: WEIGHTS[i % len(WEIGHTS)] for i, s in enumerate(ordered)}


def water_fill(sizes: dict[str | None, int], weights: dict[str | None, float], total: float, epochs: float) -> dict[str | None, float]:
    """Targets by weight that add up to ``total``, none above ``epochs`` times its source's size (all at it, if that is less)."""
    targets, free, left = {}, dict(weights), total
    while free:
        unit = left / sum(free.values())
        over = [s for s, w in free.items() if w * unit > epochs * sizes[s]]
        if not over:
            return targets | {s: w * unit for s, w in free.items()}
        for s in over:
            targets[s] = epochs * sizes[s]
            left -= targets[s]
            del free[s]
    return targets


def word_count(text: str) -> F.Column:
    """Words of a text column, that is runs of other characters than ASCII white space; null counts 0."""
    # One character stands for each word; splitting would make an object of each.
    marks = F.regexp_replace(F.rtrim(F.col(text), F.lit(" \t\n\x0b\x0c\r")), r"[\x20\x09-\x0D]*+[^\x20\x09-\x0D]++", "x")
    return F.coalesce(F.length(marks), F.lit(0)).cast("long")


def _sized(docs: DataFrame, seed: int) -> tuple[DataFrame, str]:
    """``docs`` with a struct column of each row's source, size and seeded draw, and that column's name."""
    name = fresh(docs, "mix")
    draw = F.xxhash64(F.lit(seed), F.col("doc_id"), F.xxhash64("text"))
    own = F.struct(
        F.col("source").cast("string").alias("source"), word_count("text").alias("size"), draw.alias("draw"), F.pmod(draw, F.lit(PARTS)).alias("part")
    )
    return docs.withColumn(name, own), name


def _with_takes(sized: DataFrame, name: str, total: float, epochs: float, weights: Callable) -> DataFrame:
    """``sized`` with ``source_size``, ``target`` and ``taken`` in its struct column.

    Per source one part of the draw is where its last repetition ends: rows in
    parts before it are taken once more, those after it are not, and the few
    rows inside are taken in order of their draws until the target is reached.
    """
    rows = sized.select(F.col(f"{name}.*"))
    parts = stored(rows.groupBy("source", "part").agg(F.sum("size").alias("held")), "parts")
    sizes = {r["source"]: r["held"] for r in parts.groupBy("source").agg(F.sum("held").alias("held")).collect()}
    targets = water_fill(sizes, weights(list(sizes)), total * sum(sizes.values()), epochs)
    shares = parts.sparkSession.createDataFrame(
        [(s, sizes[s], targets[s], int(targets[s] // sizes[s]) if sizes[s] else 0) for s in sizes],
        "source string, source_size long, target double, whole long",
    ).withColumn("wanted", F.round(F.col("target") - F.col("whole") * F.col("source_size")).cast("long"))
    upto = F.sum("held").over(W.partitionBy("source").orderBy("part"))
    ends = (
        parts.withColumn("upto", upto).alias("p").join(shares.alias("s"), F.col("p.source").eqNullSafe(F.col("s.source")))
        .where("upto >= wanted").groupBy("p.source").agg(F.min(F.struct("part", (F.col("wanted") - F.col("upto") + F.col("held")).alias("left"))).alias("end"))
        .select("source", "end.*")
    )
    plan = stored(
        shares.alias("s").join(ends.alias("e"), F.col("e.source").eqNullSafe(F.col("s.source")), "left").select("s.*", "part", "left"), "plan"
    )
    # Rows with equal draws share what is left alike.
    same = F.col("r.source").eqNullSafe(F.col("q.source")) & (F.col("r.part") == F.col("q.part"))
    inside = rows.alias("r").join(plan.alias("q"), same).groupBy("r.source", "draw").agg(
        F.first("size").alias("size"), F.count("*").alias("n"), F.first("left").alias("left")
    )
    before = F.coalesce(
        F.sum(F.col("size") * F.col("n")).over(W.partitionBy("source").orderBy("draw").rowsBetween(W.unboundedPreceding, -1)), F.lit(0)
    )
    edge = inside.select(
        "source", "draw", F.greatest(F.lit(0), F.least("size", F.floor((F.col("left") - before) / F.col("n")))).alias("last")
    )
    edge = stored(edge, "edge")
    own = lambda field: F.col(f"d.{name}.{field}")
    extra = F.when(own("part") < F.coalesce("q.part", F.lit(PARTS)), own("size")).otherwise(F.coalesce("last", F.lit(0)))
    taken = F.col("whole") * own("size") + F.when(F.col("wanted") > 0, extra).otherwise(0)
    dealt = sized.alias("d").join(plan.alias("q"), own("source").eqNullSafe(F.col("q.source"))).join(
        edge.alias("e"), own("source").eqNullSafe(F.col("e.source")) & (own("draw") == F.col("e.draw")), "left"
    )
    full = F.struct(own("size").alias("size"), F.col("q.source_size"), F.col("q.target"), taken.cast("long").alias("taken"))
    return dealt.select(*[F.col(f"d.`{c}`") for c in sized.columns if c != name], full.alias(name))


def mix_takes(
    docs: DataFrame,
    total: float = TOTAL,
    epochs: float = EPOCHS,
    seed: int = 7,
    weights: Callable[[list[str | None]], dict[str | None, float]] = cycle_weights,
) -> DataFrame:
    """How many words the mix takes of every document, repetitions counted.

    Sources share ``total`` times all words.  Returns ``doc_id``, ``size``,
    ``source_size``, ``target`` (the source's) and ``taken``, at most ``epochs``, rounded
    up, times ``size``.  One row per source (its name and size) is gathered to
    fill the shares.  A null source is a source; null and blank texts have
    size 0 and nothing to take.  Rows that repeat id and text are taken alike.
    """
    sized, name = _sized(docs.select("doc_id", "source", "text"), seed)
    sized = stored(sized.select("doc_id", name), "sizes")
    return _with_takes(sized, name, total, epochs, weights).select(F.col("doc_id").cast("long"), f"{name}.*")


def mixed(docs: DataFrame, total: float = TOTAL, epochs: float = EPOCHS, seed: int = 7) -> DataFrame:
    """``docs`` as the mix has them: a row for each repetition, the last one shortened if only part of it is taken.

    Documents without words have nothing to take and are left out.  Texts stay
    where they are: only sizes and the plan per source are shuffled.
    """
    sized, name = _sized(docs, seed)
    dealt = _with_takes(sized, name, total, epochs, cycle_weights).where(F.col(f"{name}.taken") > 0)
    size, taken = F.col(f"{name}.size"), F.col(f"{name}.taken")
    takes = F.transform(F.sequence(F.lit(1), F.ceil(taken / size).cast("int")), lambda i: F.least(size, taken - (i - 1) * size))
    part = fresh(dealt, "take")
    out = dealt.withColumn(part, F.explode(takes))
    # As many words from the front, each with the white space before it.
    pieces = F.split("text", r"(?<=[^ \t-\r])(?=[ \t-\r])")
    cut = F.array_join(F.slice(pieces, F.lit(1), F.col(part).cast("int")), "")
    return out.withColumn("text", F.when(F.col(part) < size, cut).otherwise(F.col("text"))).select(*[F.col(f"`{c}`") for c in docs.columns])
