"""Draw documents that resemble a target set, by importance weights over hashed n-grams.

Every run of one to three words counts towards the bucket of its CRC-32.
A bucket's gain says how much more frequent it is in the target than in the
corpus; a document's weight is the sum of its gains.  Gumbel noise from a seeded
hash of its id turns the highest scores into a weighted draw without replacement.

Texts are scanned once: a CRC runs over their words, joined by single spaces,
and is kept at every word's end.  Appending bytes to a text shifts its CRC, a
linear map over GF(2), so an n-gram's own CRC is that of the prefix it ends,
minus (exclusive or) the shifted CRC of the prefix before it.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugeflow.llm.frames import numbered, row_slices, stored, text_blocks

BUCKETS = 10_000
LONGEST = 3
LEAST_WORDS = 20
PERCENT = 5
SEED = 42
#: Lower-cases A-Z and turns every other ASCII character but digits and letters into a space.
SEPARATED = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256))


def _mapped(images: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Map 32-bit values linearly over GF(2), given the images of the 32 single bits."""
    out = np.zeros_like(values)
    for bit in range(32):
        out ^= np.where(values >> np.uint32(bit) & np.uint32(1), images[bit], np.uint32(0))
    return out


class CrcShift:
    """Shifts CRC-32 values over any number of further bytes.

    Lengths are read in base 64.  Each place has lookup tables for its 64
    digits and the four bytes of a value, made when a length first needs them.
    """

    def __init__(self):
        # Over one byte a value moves down by eight bits; those that leave come back through the CRC's own table.
        table = np.array([zlib.crc32(bytes([b])) ^ zlib.crc32(b"\0") for b in range(256)], np.uint32)
        bits = np.uint32(1) << np.arange(32, dtype=np.uint32)
        self.unit = table[bits & np.uint32(255)] ^ bits >> np.uint32(8)
        self.places: list[np.ndarray] = []

    def _add_place(self) -> None:
        digits = [np.arange(256, dtype=np.uint32) << np.arange(0, 32, 8, dtype=np.uint32)[:, None]]
        for _ in range(64):
            digits.append(_mapped(self.unit, digits[-1]))
        self.unit = np.array([digits[64][bit // 8, 1 << bit % 8] for bit in range(32)], np.uint32)
        self.places.append(np.concatenate(digits[:64]).reshape(-1))

    def __call__(self, values: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        place = 0
        while lengths.any():
            if place == len(self.places):
                self._add_place()
            table, at = self.places[place], (lengths & 63) << 10
            parts = [table[at + (byte << 8) + (values >> np.uint32(8 * byte) & np.uint32(255))] for byte in range(4)]
            values = parts[0] ^ parts[1] ^ parts[2] ^ parts[3]
            lengths, place = lengths >> 6, place + 1
        return values


class NgramBuckets:
    """Buckets of all n-grams in lists of words."""

    def __init__(self, buckets: int = BUCKETS, longest: int = LONGEST):
        self.buckets, self.longest, self.shift = buckets, longest, CrcShift()

    def __call__(self, parts: list[tuple[int, list[bytes], int]]) -> tuple[np.ndarray, np.ndarray]:
        """Owner and bucket of every n-gram; a part is its owner, its words, and how many of them an earlier part has counted."""
        counts = [len(words) for _, words, _ in parts]
        n = sum(counts)
        if not n:
            return np.empty(0, np.int64), np.empty(0, np.int64)
        scanned = (b" " + b"\n ".join(w for _, words, _ in parts for w in words)).split(b"\n")
        crcs = np.fromiter(accumulate(scanned, lambda crc, word: zlib.crc32(word, crc), initial=0), np.uint32, n + 1)
        upto = np.concatenate(([0], np.cumsum(np.fromiter(map(len, scanned), np.int64, n))))
        before = self.shift(crcs[:-1], np.ones(n, np.int64)) ^ np.uint32(zlib.crc32(b" "))
        owners = np.repeat([p[0] for p in parts], counts)
        place = np.arange(n) - np.repeat(np.cumsum(counts) - counts, counts)
        fresh = place >= np.repeat([p[2] for p in parts], counts)
        found = []
        for size in range(1, self.longest + 1):
            last = np.flatnonzero(fresh & (place >= size - 1))
            first = last - size + 1
            found.append((owners[last], (crcs[last + 1] ^ self.shift(before[first], upto[last + 1] - upto[first] - 1)) % self.buckets))
        return np.concatenate([f[0] for f in found]), np.concatenate([f[1] for f in found]).astype(np.int64)

    def of_texts(self, texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Per block of texts the owner (row) of every word, and owner and bucket of every n-gram."""
        for first, last in row_slices(texts):
            held = []
            for row, text in enumerate(texts.slice(first, last - first).to_pylist(), first):
                ends: list[bytes] = []
                # A very long text comes in blocks; n-grams across a cut belong to the later one.
                for block in text_blocks(text or b"", 1 << 22):
                    words = ends + block.translate(SEPARATED).split()
                    held.append((row, words, len(ends)))
                    ends = words[-(self.longest - 1) :] if self.longest > 1 else []
                    if len(block) >= 1 << 22:
                        yield self._block(held)
                        held = []
            yield self._block(held)

    def _block(self, parts: list) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        return np.repeat(np.array([p[0] for p in parts], np.int64), [len(p[1]) - p[2] for p in parts]), *self(parts)


def bucket_counts(texts: DataFrame, buckets: int = BUCKETS, longest: int = LONGEST) -> DataFrame:
    """How many n-grams of all ``texts`` fall in each ``bucket`` (``n``); empty buckets are left out."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scan, total = NgramBuckets(buckets, longest), np.zeros(buckets, np.int64)
        for batch in batches:
            for _, _, found in scan.of_texts(batch.column(0)):
                total += np.bincount(found, minlength=buckets)
        held = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(total[held])], ["bucket", "n"])

    counts = texts.select(F.col("text").cast("binary")).mapInArrow(run, "bucket long, n long")
    return counts.groupBy("bucket").agg(F.sum("n").alias("n"))


def bucket_gains(corpus: DataFrame, target: DataFrame, buckets: int = BUCKETS) -> np.ndarray:
    """Log ratio of each bucket's smoothed frequencies in ``target`` and ``corpus``, in thousandths, rounded down."""
    s, t = np.zeros(buckets), np.zeros(buckets)
    for counts, rows in ((s, corpus.collect()), (t, target.collect())):
        for bucket, n in rows:
            counts[bucket] = n
    ratios = (t + 1) * (s.sum() + buckets) / ((s + 1) * (t.sum() + buckets))
    return np.array([math.floor(1000 * math.log(r)) for r in ratios.tolist()], np.int64)


def weigh(docs: DataFrame, gains: np.ndarray, longest: int = LONGEST) -> DataFrame:
    """``doc_id``, ``row``, ``n_words``, ``n_features`` and ``weight`` of every document (``doc_id``, ``text``, ``row``)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scan = NgramBuckets(len(gains), longest)
        for batch in batches:
            size = batch.num_rows
            words, features, weight = np.zeros(size, np.int64), np.zeros(size, np.int64), np.zeros(size)
            for owners, having, found in scan.of_texts(batch.column(2)):
                words += np.bincount(owners, minlength=size)
                features += np.bincount(having, minlength=size)
                weight += np.bincount(having, gains[found], size)
            made = [pa.array(a) for a in (words, features, weight.astype(np.int64))]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), *made], ["doc_id", "row", "n_words", "n_features", "weight"])

    source = docs.select(F.col("doc_id").cast("long"), F.col("row").cast("long"), F.col("text").cast("binary"))
    return source.mapInArrow(run, "doc_id long, row long, n_words long, n_features long, weight long")


def ranked(rows: DataFrame, *order) -> DataFrame:
    """``rows`` with their ``rank`` (from 1) in the whole table by ``order``.

    Rows are dealt to tasks by ranges and numbered there; only the number of rows a task is added up over all tasks.
    """
    numbers = F.monotonically_increasing_id()
    dealt = stored(rows.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("rank", numbers), "ranked")
    task, place = F.shiftright("rank", 33), F.col("rank").bitwiseAND((1 << 33) - 1)
    sizes = sorted(dealt.groupBy(task.alias("task")).count().collect())
    before = dict(zip([s[0] for s in sizes], accumulate((s[1] for s in sizes), initial=1)))
    starts = dealt.sparkSession.createDataFrame(list(before.items()), "task long, before long")
    return dealt.join(starts, task == F.col("task")).withColumn("rank", place + F.col("before")).drop("task", "before")


def importance_draw(
    docs: DataFrame, target: DataFrame, percent: int = PERCENT, least_words: int = LEAST_WORDS, seed: int = SEED, buckets: int = BUCKETS, row: str | None = None
) -> DataFrame:
    """Weigh all ``docs`` (``doc_id``, ``text``) by likeness to the texts of ``target`` and draw ``percent`` of those with ``least_words`` words.

    Returns every document's ``doc_id``, ``row`` (the values of that column), ``n_features``, ``weight``, ``score`` and ``rank``, which is null
    for documents that are not drawn; ties go to the smaller ``doc_id``.  Null and wordless texts have no features and weigh
    nothing.  A null ``doc_id`` is hashed like an empty one and ranks last in a tie.  Rows that repeat are drawn one by one.  With
    an empty target, gains only reflect how rare a bucket is.  The driver holds one count a bucket.
    """
    gains = bucket_gains(bucket_counts(docs, buckets), bucket_counts(target, buckets), buckets)
    source = docs.select("doc_id", "text", (F.col(row) if row else F.lit(None)).alias("row"))
    key = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit("")))
    share = (F.conv(F.substring(F.sha2(key, 256), 1, 8), 16, 10).cast("double") + 0.5) / float(1 << 32)
    noise = F.floor(-1000.0 * F.log(-F.log(share)))
    scored = stored(weigh(source, gains).withColumn("score", F.col("weight") + noise), "scored")
    able = F.col("n_words") >= least_words
    wanted = scored.where(able).count() * percent // 100
    order = (F.col("score").desc(), F.col("doc_id").asc_nulls_last(), F.col("weight"), F.col("n_features"), F.xxhash64("row"))
    places = ranked(scored.where(able), *order).withColumn("rank", F.when(F.col("rank") <= wanted, F.col("rank")))
    out = places.unionByName(scored.where(~able).withColumn("rank", F.lit(None).cast("long")))
    return out.select("doc_id", "row", "n_features", "weight", "score", "rank")


def resample(docs: DataFrame, target: DataFrame, percent: int = PERCENT, **options) -> DataFrame:
    """The drawn rows of ``docs`` with all their columns, in no order."""
    rows, row = numbered(docs)
    drawn = importance_draw(rows, target, percent, row=row, **options).where("rank is not null")
    return rows.join(drawn.select(F.col("row").alias(row)), row, "left_semi").select(*[F.col(f"`{c}`") for c in docs.columns])
