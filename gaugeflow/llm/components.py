"""Connected components of a link table by alternating star contraction.

Each round hangs every node's neighbours under its smallest neighbour, first
the larger ones and then the smaller ones, which flattens any component to a
star in a logarithmic number of rounds.  A round is aggregation and joins on
links only; nothing is gathered on the driver but one checksum.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugeflow.llm.frames import stored


def _large_star(links: DataFrame) -> DataFrame:
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    return both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()


def _small_star(links: DataFrame) -> DataFrame:
    least = links.groupBy("a").agg(F.min("b").alias("m"))
    moved = links.join(least, "a").where("b > m").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return moved.unionByName(least.select("a", F.col("m").alias("b"))).distinct()


def components(links: DataFrame) -> DataFrame:
    """Map every linked node to the smallest node it reaches.

    ``links`` has long columns ``a`` and ``b`` in any direction, repeats and
    self-links allowed; rows with a null end are ignored.  Returns ``node`` and
    ``root`` for every node that has a link to another one and is not itself
    its root; an empty table gives an empty result.
    """
    now = stored(
        links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links"
    )
    seen = None
    while True:
        mark = now.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if mark == seen or mark[0] == 0:
            return now.select(F.col("a").alias("node"), F.col("b").alias("root"))
        seen = mark
        now = stored(_small_star(_large_star(now)), "links")
