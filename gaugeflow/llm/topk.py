"""Exact top-k inner-product search with pruning by vector length and by coordinates.

Candidates are taken in buckets of similar length.  For a query q whose k-th
best score so far is s, a candidate p in a bucket can only matter if its
cosine with q reaches s / (|q| max|p|), the bucket's local threshold.  Above 1
the whole bucket is skipped.  A high threshold confines p's direction in q's
strongest coordinates to short intervals, so only candidates inside them are
multiplied; at a low one only candidates too short to reach s are left out.
Every remaining product is computed exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window as W

from gaugeflow.llm.frames import drawn
from gaugeflow.llm.vectors import matrices, vector_rows

SCALE = 256
#: Queries sent to every task at a time, candidates that give first thresholds, and rows of a bucket.
QUERY_BLOCK, FIRST_ROWS, BUCKET = 8192, 2048, 2048
#: Local cosine thresholds from here on are pruned by coordinates, and by how many of them.
COORDINATES_FROM, COORDINATES = 0.6, 3


def quantised(matrix: np.ndarray) -> np.ndarray:
    return np.floor(SCALE * matrix)


def products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Exact integer inner products; doubles hold them unless components are very large."""
    if left.size and right.size and np.abs(left).max() * np.abs(right).max() * left.shape[-1] >= 2**53:
        return left.astype(np.int64) @ right.astype(np.int64).T
    return left @ right.T


class Search:
    """The best ``k`` candidates so far of queries of one dimension, ties to the smaller id."""

    def __init__(self, ids: np.ndarray, queries: np.ndarray, k: int, floor: np.ndarray | None = None):
        self.ids, self.queries, self.k = ids, queries, k
        self.norms = np.sqrt((queries**2).sum(axis=1))
        self.units = queries / np.maximum(self.norms, 1e-300)[:, None]
        self.strongest = np.argsort(-np.abs(self.units), axis=1)[:, :COORDINATES]
        self.least = np.full(len(ids), -np.inf) if floor is None else floor.copy()
        self.best = (np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, np.int64))

    def _keep(self, found: list[tuple[np.ndarray, np.ndarray, np.ndarray]]) -> None:
        q, ids, scores = (np.concatenate(c) for c in zip(self.best, *found))
        order = np.lexsort((ids, -scores, q))
        q, ids, scores = q[order], ids[order], scores[order]
        rank = np.arange(len(q)) - np.searchsorted(q, q)
        top = rank < self.k
        self.best = (q[top], ids[top], scores[top])
        last = rank == self.k - 1
        self.least[q[last]] = np.maximum(self.least[q[last]], scores[last])

    def add(self, ids: np.ndarray, vectors: np.ndarray) -> None:
        norms = np.sqrt((vectors**2).sum(axis=1))
        order = np.argsort(-norms, kind="stable")
        for at in range(0, len(order), BUCKET):
            rows = order[at : at + BUCKET]
            self._bucket(ids[rows], vectors[rows], norms[rows])

    def _bucket(self, ids: np.ndarray, vectors: np.ndarray, norms: np.ndarray) -> None:
        reach = self.norms * norms[0]
        with np.errstate(invalid="ignore", divide="ignore"):
            local = np.where(reach > 0, self.least / reach, np.where(self.least > 0, np.inf, -np.inf))
        local -= 1e-9  # for rounding
        found = []

        def take(queries: np.ndarray, rows: np.ndarray) -> None:
            scores = products(self.queries[queries], vectors[rows])
            hit = (scores >= self.least[queries, None]) & (ids[rows][None, :] != self.ids[queries, None])
            q, r = np.nonzero(hit)
            found.append((queries[q], ids[rows[r]], scores[q, r].astype(np.int64)))

        by_length = np.flatnonzero(local < COORDINATES_FROM)
        for block in np.array_split(by_length, len(by_length) // 512 + 1):
            if len(block):
                with np.errstate(invalid="ignore", divide="ignore"):
                    short = np.where(self.norms[block] > 0, self.least[block] / self.norms[block], -np.inf).min()
                take(block, np.arange(np.searchsorted(-norms, -short * (1 - 1e-9), "right") if short > 0 else len(norms)))
        by_coordinates = np.flatnonzero((local >= COORDINATES_FROM) & (local <= 1))
        if len(by_coordinates):
            units = np.ascontiguousarray((vectors / np.maximum(norms, 1e-300)[:, None]).T)
            for q in by_coordinates:
                t, inside = local[q], None
                for f in self.strongest[q]:
                    u = self.units[q, f]
                    spread = np.sqrt(max(0.0, (1 - t * t) * (1 - u * u))) + 1e-9
                    # At most the angle of t away from q, whose angle to this axis has cosine u.
                    low = -1.0 if u <= -t else u * t - spread
                    high = 1.0 if u >= t else u * t + spread
                    ok = (units[f] >= low) & (units[f] <= high)
                    inside = ok if inside is None else inside & ok
                rows = np.flatnonzero(inside)
                if len(rows):
                    take(np.array([q]), rows)
        if found:
            self._keep(found)


def top_inner_products(vectors: DataFrame, is_query: Column, k: int = 5) -> DataFrame:
    """For each row of ``vectors`` (``vec_id``, ``embedding``) that ``is_query`` marks, its ``k`` best other rows.

    Components x count as floor(256 x) and scores are exact integer inner
    products.  Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``, ties to
    the smaller id.  Vectors that are null, empty or hold a null or non-finite
    component take no part, and only vectors of equal dimension meet.  Rows that
    repeat an id are candidates of their own, and no row meets its own id.  Queries go out in blocks of bounded size.
    """
    spark = vectors.sparkSession
    rows = vector_rows(vectors)
    wanted = vector_rows(vectors.where(is_query)).dropDuplicates(["vec_id"])
    blocks = max(1, -(-wanted.count() // QUERY_BLOCK))
    first = drawn(rows, FIRST_ROWS, 13, "vec_id").toPandas()
    found = None
    for block in range(blocks):
        chosen = wanted.where(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == block).toPandas()
        searches = {}
        for size, own in chosen.groupby(chosen["embedding"].map(len)):
            search = Search(own["vec_id"].to_numpy(), quantised(np.stack(own["embedding"])), k)
            same = first[first["embedding"].map(len) == size].drop_duplicates("vec_id")
            if len(same):
                search.add(same["vec_id"].to_numpy(), quantised(np.stack(same["embedding"])))
            searches[size] = (search.ids, search.queries, search.least)
        shared = spark.sparkContext.broadcast(searches)

        def run(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            tasks = {size: Search(ids, queries, k, least) for size, (ids, queries, least) in shared.value.items()}
            for batch in batches:
                for size, ids, matrix in matrices(batch.column(0), batch.column(1)):
                    if size in tasks:
                        tasks[size].add(ids, quantised(matrix))
            for search in tasks.values():
                q, ids, scores = search.best
                yield pa.RecordBatch.from_arrays([pa.array(search.ids[q]), pa.array(ids), pa.array(scores)], ["query_id", "vec_id", "score"])

        part = rows.mapInArrow(run, "query_id long, vec_id long, score long")
        found = part if found is None else found.unionByName(part)
    best = W.partitionBy("query_id").orderBy(F.col("score").desc(), "vec_id")
    ranked = found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")
