"""Near-duplicate vectors: cells around pivots, each compared in full.

The vectors of a label are dealt to the cell of their nearest pivot, and cells
that are still large are dealt again by pivots of their own.  A vector is
looked for in every cell that can hold a partner: one whose border with the
vector's own cell is near enough.  As each vector is held by one cell only, the
counts of all cells add up to its distinct partners.

No link is ever missed, however many vectors there are.  Where pivots do not
keep vectors apart, as among vectors without any structure, a cell stays whole
and is compared block by block, which takes the square of its size.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugeflow.llm.components import components
from gaugeflow.llm.frames import stored
from gaugeflow.llm.vectors import vector_rows

LEAST_COSINE = 0.93
#: Vectors a cell should have, pivots for one cell and for one pass over all cells, and passes at most.
CELL, WIDEST, MOST_PIVOTS, PASSES = 4000, 256, 1 << 16, 8
#: A cell is dealt if its vectors have to be looked for in at most this share of the new cells.
WORTH = 0.5
BLOCK = 256


def unit_rows(column: pd.Series) -> np.ndarray:
    matrix = np.stack(column.to_numpy()).astype(float)
    matrix /= np.abs(matrix).max(axis=1, keepdims=True)
    return matrix / np.sqrt((matrix**2).sum(axis=1, keepdims=True))


def reached(units: np.ndarray, pivots: np.ndarray, least: float) -> tuple[np.ndarray, np.ndarray]:
    """For each vector its nearest pivot, and which pivots' cells can hold a vector with a cosine of ``least`` to it."""
    cosines = units @ pivots.T
    nearest = cosines.argmax(axis=1)
    apart = np.sqrt(np.maximum(0, 2 - 2 * pivots @ pivots.T))
    slack = np.sqrt(max(0.0, 1 - least**2)) if least > 0 else 2.0
    near = cosines.max(axis=1, keepdims=True) - cosines <= slack * apart[nearest] + 1e-9
    return nearest, near


def united(roots: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """``roots``, the smallest row that each row reaches, after linking rows ``a`` with rows ``b``."""
    while True:
        apart = roots[a] != roots[b]
        a, b = a[apart], b[apart]
        if not len(a):
            return roots
        ends = roots[a], roots[b]
        for end in ends:
            np.minimum.at(roots, end, np.minimum(*ends))
        while (roots[roots] != roots).any():
            roots = roots[roots]


def compare(frame: pd.DataFrame, least: float) -> pd.DataFrame:
    """For rows that ask, how many vectors the held rows near them stand for, themselves included; for all, the smallest id reached."""
    frame = frame.sort_values("vec_id", ignore_index=True)
    ids, units, copies = frame["vec_id"].to_numpy(), unit_rows(frame["embedding"]), frame["copies"].to_numpy(float)
    held, asks = np.flatnonzero(frame["held"]), np.flatnonzero(frame["asks"])
    found, roots = np.zeros(len(ids), np.int64), np.arange(len(ids))
    for at in range(0, len(asks), BLOCK):
        rows = asks[at : at + BLOCK]
        near = (units[rows] @ units[held].T >= least) | (rows[:, None] == held[None, :])
        found[rows] = near @ copies[held]
        row, column = np.nonzero(near)
        roots = united(roots, rows[row], held[column])
    return pd.DataFrame({"vec_id": ids, "root": ids[roots], "found": found})


def _pivots(rows: DataFrame, least: float, seed: int) -> dict[str, np.ndarray]:
    """Seeded pivots for the cells that hold too many vectors, the largest first, where other drawn vectors show that they keep enough apart."""
    large = rows.where("home").groupBy("cell").count().where(F.col("count") > 2 * CELL)
    large = large.orderBy(F.desc("count"), "cell").limit(MOST_PIVOTS // 2).collect()
    wanted, total = {}, 0
    for cell, n in large:
        own = min(WIDEST, -(-n // CELL))
        if total + own > MOST_PIVOTS:
            break
        wanted[cell], total = (own, min(1.0, (3 * own + 20) / n)), total + own
    if not wanted:
        return {}
    shares = rows.sparkSession.createDataFrame([(cell, share) for cell, (_, share) in wanted.items()], "cell string, share double")
    draw = F.pmod(F.xxhash64(F.lit(seed), "vec_id"), F.lit(1 << 30)) / float(1 << 30)
    drawn = rows.where("home").withColumn("draw", draw).join(F.broadcast(shares), "cell").where("draw < share").toPandas()
    found = {}
    for cell, own in drawn.groupby("cell"):
        units, n = unit_rows(own.sort_values(["draw", "vec_id"])["embedding"]), wanted[cell][0]
        if len(units) > n and reached(units[n:], units[:n], least)[1].mean() <= WORTH:
            found[cell] = units[:n]
    return found


def _dealt(rows: DataFrame, least: float, seed: int) -> DataFrame:
    """``rows`` in every cell that can hold a partner of theirs, ``home`` where they are held."""
    rows = rows.withColumn("cell", F.concat_ws(":", "size", F.col("label").cast("string"))).withColumn("home", F.lit(True))
    rows = stored(rows.select("vec_id", "embedding", "copies", "cell", "home"), "cells")
    for step in range(PASSES):
        pivots = _pivots(rows, least, seed + step)
        if not pivots:
            break
        shared = rows.sparkSession.sparkContext.broadcast(pivots)

        def deal(frames, shared=shared):
            for frame in frames:
                for cell, own in frame.groupby("cell"):
                    if cell not in shared.value:
                        yield own
                        continue
                    nearest, near = reached(unit_rows(own["embedding"]), shared.value[cell], least)
                    row, pivot = np.nonzero(near)
                    out = own.iloc[row]
                    yield out.assign(cell=[f"{p}/{cell}" for p in pivot], home=out["home"].to_numpy() & (nearest[row] == pivot))

        rows = stored(rows.mapInPandas(deal, rows.schema), "cells")
    return rows


def _blocks(rows: DataFrame) -> DataFrame:
    """``rows`` with a ``block`` to compare in: no block holds, or asks for, more than a few ``CELL`` vectors.

    What a cell holds and what asks it are each cut into parts, and every pair of parts is a block.
    """
    part = lambda column: F.ceil(F.col(column) / (2.0 * CELL)).cast("int")
    sizes = rows.groupBy("cell").agg(F.count_if("home").alias("held"), F.count("*").alias("asks")).where("held > 0")
    sizes = stored(sizes.select("cell", part("held").alias("across"), part("asks").alias("down")), "sizes")
    draw = lambda seed, parts: F.pmod(F.xxhash64(F.lit(seed), "vec_id"), F.col(parts)).cast("int")
    placed = rows.join(sizes, "cell").withColumn("column", draw(1, "across")).withColumn("line", draw(2, "down"))
    mine = F.when(F.col("home"), F.transform(F.sequence(F.lit(0), F.col("down") - 1), lambda i: F.struct(F.col("column").alias("x"), i.alias("y"))))
    asked = F.transform(F.sequence(F.lit(0), F.col("across") - 1), lambda i: F.struct(i.alias("x"), F.col("line").alias("y")))
    placed = placed.withColumn("block", F.explode(F.array_union(asked, F.coalesce(mine, F.array().cast("array<struct<x int, y int>>")))))
    return placed.withColumn("held", F.col("home") & (F.col("block.x") == F.col("column"))).withColumn("asks", F.col("block.y") == F.col("line"))


def _groups(vectors: DataFrame, least: float, seed: int) -> DataFrame:
    """``n_links`` and ``root`` per ``vec_id`` of distinct usable ``vectors``."""
    # Identical vectors are compared once, by the one with the smallest id.
    alike = F.struct(*(F.xxhash64(F.lit(i), "label", "embedding").alias(f"h{i}") for i in (1, 2)))
    marked = vectors.withColumn("alike", alike)
    twins = stored(marked.groupBy("alike").agg(F.min("vec_id").alias("first"), F.count("*").alias("copies")), "twins")
    single = vectors.join(twins.select(F.col("first").alias("vec_id"), "copies"), "vec_id")
    rows = _dealt(single, least, seed)
    found = _blocks(rows).groupBy("cell", "block").applyInPandas(lambda frame: compare(frame, least), "vec_id long, root long, found long")
    found = stored(found, "found")
    roots = components(found.select(F.col("vec_id").alias("a"), F.col("root").alias("b"))).withColumnRenamed("node", "vec_id")
    links = found.groupBy("vec_id").agg((F.sum("found") - 1).alias("n_links"))
    groups = links.join(roots, "vec_id", "left").select("vec_id", "n_links", F.coalesce("root", "vec_id").alias("root"))
    groups = stored(twins.join(groups.withColumnRenamed("vec_id", "first"), "first").select("alike", "n_links", "root"), "groups")
    return stored(marked.select("vec_id", "alike").join(groups, "alike").select("vec_id", "n_links", "root"), "groups")


def vector_groups(vectors: DataFrame, least: float = LEAST_COSINE, seed: int = 17) -> DataFrame:
    """Near-duplicate links and groups of ``vectors`` (``vec_id``, ``embedding``, ``label``).

    Two vectors link if they have the same non-null label and dimension and a cosine of at least
    ``least``.  Returns for every row ``vec_id``, ``n_links`` (other vectors linked directly),
    ``component_id`` (the smallest id reachable) and ``kept`` (whether that is its own).
    Vectors that are null, empty, zero, without a label or hold a null or non-finite component
    link with nothing.  Of rows that repeat an id, one is compared and all get its result.
    """
    usable = (
        vector_rows(vectors, F.col("label")).where("label is not null").dropDuplicates(["vec_id"])
        .where(F.exists("embedding", lambda x: x != 0)).withColumn("size", F.size("embedding"))
    )
    groups = _groups(stored(usable, "vectors"), least, seed)
    root = F.coalesce("root", "vec_id")
    return vectors.select(F.col("vec_id").cast("long")).join(groups, "vec_id", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0).cast("long")).alias("n_links"), root.alias("component_id"), (root == F.col("vec_id")).alias("kept")
    )


def audit_recall(vectors: DataFrame, groups: DataFrame, least: float = LEAST_COSINE, queries: int = 200) -> float:
    """Share of the links of up to ``queries`` vectors, drawn by hash, that ``groups`` counted; brute force over every row.

    The lower of the share of all links and the mean share of a vector, so that large groups do not hide lone pairs.
    """
    rows = vector_rows(vectors, F.col("label")).where("label is not null")
    drawn = rows.orderBy(F.xxhash64("vec_id")).limit(queries).toPandas()
    shared = vectors.sparkSession.sparkContext.broadcast(drawn)

    def count(frames):
        own = shared.value
        for frame in frames:
            for key, rows in frame.groupby([frame["label"], frame["embedding"].map(len)]):
                asked = own[(own["label"] == key[0]) & (own["embedding"].map(len) == key[1])]
                if len(asked):
                    near = unit_rows(asked["embedding"]) @ unit_rows(rows["embedding"]).T >= least
                    near &= asked["vec_id"].to_numpy()[:, None] != rows["vec_id"].to_numpy()[None, :]
                    yield pd.DataFrame({"vec_id": asked["vec_id"], "n": near.sum(axis=1)})

    truth = rows.where(F.exists("embedding", lambda x: x != 0)).mapInPandas(count, "vec_id long, n long")
    both = truth.groupBy("vec_id").agg(F.sum("n").alias("n")).join(groups.select("vec_id", "n_links"), "vec_id")
    got = F.least("n", "n_links")
    n, found, mean = both.where("n > 0").agg(F.sum("n"), F.sum(got), F.avg(got / F.col("n"))).first()
    return min(found / n, mean) if n else 1.0
