"""SimHash near-duplicates through Golay-code keys.

A document's 64-bit fingerprint is the bitwise majority of its shingles'
XXH64 values.  Fingerprints are cut into three segments, each read as a word
of the perfect binary Golay code [23, 12, 7].  Every word lies within three
bits of exactly one codeword, so two words that differ in one bit share one's
nearest codeword, and two that differ in two bits share a codeword within four
bits of both.  If at most four bits differ over three segments, then either

* one segment is equal and another differs in at most two bits, or
* two segments differ in one bit each.

Both cases give keys that near fingerprints are sure to share, so no pair is
missed.  Fingerprints with a common key are compared exactly.  Within a key only the
links that hold its groups together are passed on, and a key with many
fingerprints is compared in blocks of bounded size, so a large group of near
copies never turns into all its pairs or into one task.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugeflow.llm.components import components
from gaugeflow.llm.frames import numbered, stored, text_blocks

SEED = 42
MOST_BITS = 4
BLOCK = 2048
#: Generator polynomial of the Golay code, x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1.
GENERATOR = 0b110001110101
SEGMENTS = ((0, 22), (22, 21), (43, 21))


def fingerprint(text: bytes | None, shingle: int) -> int:
    """Signed 64-bit SimHash of a UTF-8 text over ``shingle`` words, A-Z lower-cased; no words give zero."""
    ones, total, tail = np.zeros(64, np.int64), 0, []
    blocks = text_blocks(text or b"")
    for block in blocks:
        words = tail + block.lower().split()
        if len(words) >= shingle:
            joined = b" ".join(words)
            ends = np.cumsum([len(w) + 1 for w in words]) - 1
            starts = np.concatenate(([0], ends[:-1] + 1))[: len(words) - shingle + 1].tolist()
            digest = xxhash.xxh64_intdigest
            hashes = [digest(joined[s:e], SEED) for s, e in zip(starts, ends[shingle - 1 :].tolist())]
            ones += _bit_counts(hashes)
            total += len(hashes)
            tail = words[len(words) - shingle + 1 :]
        else:
            tail = words
    if not total and tail:
        ones, total = _bit_counts([xxhash.xxh64_intdigest(b" ".join(tail), SEED)]), 1
    return int(np.packbits(2 * ones > total, bitorder="little").view("<i8")[0])


def _bit_counts(hashes: list[int]) -> np.ndarray:
    raw = np.array(hashes, dtype="<u8").view(np.uint8).reshape(-1, 8)
    return np.unpackbits(raw, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)


def fingerprints(docs: DataFrame, shingle: int, row: str | None = None) -> DataFrame:
    """``doc_id``, ``row`` (the column of that name, else null) and ``fp`` for every row of ``docs``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [fingerprint(t.as_py(), shingle) for t in batch.column(2)]
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(found, pa.int64())], ["doc_id", "row", "fp"])

    source = docs.select(
        F.col("doc_id").cast("long"), (F.col(row) if row else F.lit(None)).cast("long"), F.col("text").cast("binary")
    )
    return source.mapInArrow(run, "doc_id long, row long, fp long")


def _remainder(word: int) -> int:
    for bit in range(22, 10, -1):
        if word >> bit & 1:
            word ^= GENERATOR << (bit - 11)
    return word


def golay_tables() -> tuple[np.ndarray, np.ndarray]:
    """Remainders of all words by byte, and per remainder the error patterns of up to four bits that give it.

    Row r of the second table starts with the one pattern of at most three
    bits; patterns of four bits follow, and unused places repeat the first.
    """
    by_byte = np.array([[_remainder(b << s) & 2047 for b in range(256)] for s in (0, 8)] + [[_remainder(b << 16) for b in range(128)] * 2])
    bits = np.array([_remainder(1 << i) for i in range(23)])
    near, four = np.zeros(2048, np.int64), [[] for _ in range(2048)]
    for n in range(1, 5):
        for places in combinations(range(23), n):
            rest = int(np.bitwise_xor.reduce(bits[list(places)]))
            pattern = sum(1 << p for p in places)
            if n < 4:
                near[rest] = pattern
            else:
                four[rest].append(pattern)
    patterns = np.array([[near[r], *four[r], *[near[r]] * (5 - len(four[r]))] for r in range(2048)], dtype=np.int64)
    return by_byte, patterns


def codewords(words: np.ndarray, tables: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    """Per 23-bit word the 12-bit indices of all codewords within four bits, the nearest first (six columns, repeats possible)."""
    by_byte, patterns = tables
    rest = by_byte[0][words & 255] ^ by_byte[1][words >> 8 & 255] ^ by_byte[2][words >> 16 & 127]
    return (words[:, None] ^ patterns[rest]) >> 11


def golay_keys(fps: np.ndarray, tables: tuple[np.ndarray, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """All (key, fingerprint) rows of distinct fingerprints; any two within four bits share a key."""
    raw = fps.view(np.uint64)
    parts = [(raw >> np.uint64(at) & np.uint64((1 << n) - 1)).astype(np.int64) for at, n in SEGMENTS]
    codes = [codewords(p, tables) for p in parts]
    keys, owners = [], []

    def add(kind: int, left: np.ndarray, right: np.ndarray) -> None:
        """A column of keys for each pair of columns; a column that only repeats the first one's codeword is left out."""
        for i in range(left.shape[1]):
            for j in range(right.shape[1]):
                new = np.ones(len(fps), bool)
                if i:
                    new &= left[:, i] != left[:, 0]
                if j:
                    new &= right[:, j] != right[:, 0]
                keys.append((kind << 40 | left[:, i] << 12 | right[:, j])[new])
                owners.append(fps[new])

    for i in range(3):
        for j in range(3):
            if i != j:
                add(3 * i + j, parts[i][:, None], codes[j])
    for kind, (i, j) in enumerate(((0, 1), (0, 2), (1, 2)), start=9):
        add(kind, codes[i][:, :1], codes[j])
        add(kind, codes[i][:, 1:], codes[j][:, :1])
    return np.concatenate(keys), np.concatenate(owners)


def _key_rows(fps: DataFrame) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tables = golay_tables()
        for batch in batches:
            values = batch.column(0).to_numpy(zero_copy_only=False)
            for at in range(0, len(values), 4096):
                keys, owners = golay_keys(values[at : at + 4096], tables)
                yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array(owners)], ["key", "fp"])

    return fps.mapInArrow(run, "key long, fp long")


def differing_bits(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Counted on unsigned values: for signed ones numpy counts the bits of the absolute value."""
    return np.bitwise_count((a ^ b).view(np.uint64))


def local_links(left: np.ndarray, right: np.ndarray | None = None, most: int = MOST_BITS) -> tuple[np.ndarray, np.ndarray]:
    """Links that join all fingerprints connected within ``left``, or within and between both blocks."""
    values = left if right is None else np.concatenate((left, right))
    n = len(values)
    roots = np.arange(n)
    while True:
        new = roots.copy()
        for at in range(0, n, 256):
            near = differing_bits(values[at : at + 256, None], values[None, :]) <= most
            new[at : at + 256] = np.where(near, roots[None, :], n).min(axis=1)
        new = new[new]
        if (new == roots).all():
            break
        roots = new
    moved = roots != np.arange(n)
    return values[moved], values[roots[moved]]


def _compare(rows: Iterator[pa.RecordBatch], most: int) -> Iterator[pa.RecordBatch]:
    """Links among rows sorted by key; keys with over ``BLOCK`` fingerprints are handed on, numbered by block."""

    def out(a, b, key=None, block=None):
        size = len(a)
        return pa.RecordBatch.from_arrays(
            [pa.array(a, pa.int64()), pa.nulls(size, pa.int64()) if b is None else pa.array(b, pa.int64()),
             pa.nulls(size, pa.int64()) if key is None else pa.array(np.full(size, key)),
             pa.nulls(size, pa.int64()) if block is None else pa.array(np.full(size, block))],
            ["a", "b", "key", "block"],
        )

    def closed(keys: np.ndarray, fps: np.ndarray) -> Iterator[pa.RecordBatch]:
        starts = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]])
        sizes = np.diff(np.r_[starts, len(keys)])
        small = np.repeat(sizes <= 16, sizes)
        for lag in range(1, int(min(16, sizes.max()))):
            hit = (keys[lag:] == keys[:-lag]) & small[lag:] & (differing_bits(fps[lag:], fps[:-lag]) <= most)
            if hit.any():
                yield out(fps[lag:][hit], fps[:-lag][hit])
        for at in np.flatnonzero(sizes > 16):
            a, b = local_links(np.unique(fps[starts[at] : starts[at] + sizes[at]]), most=most)
            if len(a):
                yield out(a, b)

    keys, fps, hot, blocks = np.empty(0, np.int64), np.empty(0, np.int64), None, 0
    for batch in rows:
        keys = np.concatenate((keys, batch.column(0).to_numpy(zero_copy_only=False)))
        fps = np.concatenate((fps, batch.column(1).to_numpy(zero_copy_only=False)))
        if not len(keys):
            continue
        if hot is not None:  # the rest of a key that has begun to go out in blocks
            end = int(np.searchsorted(keys, hot, "right"))
            while end >= BLOCK or end and end < len(keys):
                size = min(end, BLOCK)
                yield out(fps[:size], None, hot, blocks)
                keys, fps, end, blocks = keys[size:], fps[size:], end - size, blocks + 1
            if not len(keys) or keys[0] == hot:
                continue
            hot = None
        last = int(np.searchsorted(keys, keys[-1], "left"))
        if last:
            yield from closed(keys[:last], fps[:last])
            keys, fps = keys[last:], fps[last:]
        if len(keys) > BLOCK:
            hot, blocks = keys[0], 0
            while len(keys) >= BLOCK:
                yield out(fps[:BLOCK], None, hot, blocks)
                keys, fps, blocks = keys[BLOCK:], fps[BLOCK:], blocks + 1
    if len(keys) and hot is not None:
        yield out(fps, None, hot, blocks)
    elif len(keys):
        yield from closed(keys, fps)


def fingerprint_links(fps: DataFrame, most: int = MOST_BITS) -> DataFrame:
    """Links (``a``, ``b``) that connect all distinct fingerprints ``fp`` within ``most`` (at most four) differing bits."""
    if most > MOST_BITS:
        raise ValueError(f"keys are complete up to {MOST_BITS} differing bits")
    keyed = _key_rows(fps).repartition("key").sortWithinPartitions("key")
    found = stored(keyed.mapInArrow(lambda rows: _compare(rows, most), "a long, b long, key long, block long"), "found")
    links = found.where("key is null").select("a", "b")
    hot = found.where("key is not null").select("key", "block", F.col("a").alias("fp"))
    if hot.isEmpty():
        return links
    count = hot.groupBy("key").agg((F.max("block") + 1).alias("blocks"))
    paired = hot.join(count, "key").select(
        "key", "fp", "block", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).alias("other")
    )

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        a, b = local_links(rows["fp"].drop_duplicates().to_numpy(), most=most)
        return pd.DataFrame({"a": a, "b": b})

    crossed = (
        paired.select("key", "fp", F.least("block", "other").alias("one"), F.greatest("block", "other").alias("two"))
        .groupBy("key", "one", "two")
        .applyInPandas(compare, "a long, b long")
    )
    return links.unionByName(crossed)


def simhash_groups(docs: DataFrame, shingle: int = 4, most: int = MOST_BITS, row: str | None = None) -> DataFrame:
    """Fingerprint and near-duplicate group of every row of ``docs`` (``doc_id``, ``text``).

    Rows link when their fingerprints differ in at most ``most`` bits; a group
    is everything reachable by links, named by its smallest ``doc_id``.  Null
    and empty texts have fingerprint zero and link like any other.  A repeated
    ``doc_id`` gives a row each time; a group's name is null only if all its ids are.
    Returns ``doc_id``, ``row`` (see ``fingerprints``), ``fp`` and ``component_id``, and as
    ``group`` the fingerprint that stands for the group.
    """
    rows = stored(fingerprints(docs, shingle, row), "fingerprints")
    firsts = stored(rows.groupBy("fp").agg(F.min("doc_id").alias("first")), "distinct")
    roots = components(fingerprint_links(firsts.select("fp"), most))
    named = firsts.join(roots, F.col("fp") == F.col("node"), "left").select(
        "fp", "first", F.coalesce("root", "fp").alias("group")
    )
    named = stored(named, "groups")
    ids = named.groupBy("group").agg(F.min("first").alias("component_id"))
    return rows.join(named.join(ids, "group").select("fp", "group", "component_id"), "fp")


def keep_one(docs: DataFrame, shingle: int = 4, most: int = MOST_BITS) -> DataFrame:
    """``docs`` with one row of each near-duplicate group: the one with the smallest ``doc_id``.

    Among rows that repeat that id one stays; a null id stays only if its group has no other.
    All columns are kept as they are.
    """
    rows, row = numbered(docs)
    kept = (
        simhash_groups(rows, shingle, most, row)
        .groupBy("group")
        .agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "row")).getField("row").alias(row))
    )
    return rows.join(kept.select(row), row, "left_semi").select(*docs.columns)
