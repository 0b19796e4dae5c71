"""Best-fit packing: round trips, lower bounds against exhaustive search, and documents exchanged between groups."""

from __future__ import annotations

import os
from itertools import product

import numpy as np
import pytest
from tokenizers import Tokenizer

from gaugeflow.llm import bestfit

DOCS = "doc_id long, text string, row long, ids string, sequence_id string"


def path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def fewest_by_search(sizes: list[int], window: int) -> int:
    return min(
        len(set(bins)) for bins in product(range(len(sizes)), repeat=len(sizes))
        if all(sum(s for s, b in zip(sizes, bins) if b == own) <= window for own in set(bins))
    )


def test_bound_is_never_above_the_best_packing():
    rng = np.random.default_rng(4)
    tight = 0
    for _ in range(60):
        sizes = rng.integers(1, 13, rng.integers(1, 6))
        best, bound = fewest_by_search(sizes.tolist(), 12), bestfit.fewest_windows(sizes, 12)
        assert bound <= best <= len(bestfit.best_fit_decreasing(sizes, 12)[2])
        tight += bound == best
    assert tight > 50


def test_ids_equal_the_tokenizers():
    rng = np.random.default_rng(8)
    parts = [" ", "  ", "\n", "a", "B", "é", "1", "²", ".", "'s", "'", "\t", "\xa0", "<|endoftext|>", "<|", "中", "́", "\x85", "'ll", "word"]
    fast, slow = bestfit.ByteEncoder(path()), Tokenizer.from_file(path())
    for _ in range(3000):
        text = "".join(rng.choice(parts, rng.integers(0, 9)))
        assert fast.encode(text).tolist() == slow.encode(text, add_special_tokens=False).ids


@pytest.mark.parametrize("group", [1 << 16, 8])
def test_pieces_rebuild_every_document(spark, group):
    """Odd rows included: null and repeated ids, null, empty and long texts, and columns with clashing names."""
    rng = np.random.default_rng(2)
    texts = [" ".join(rng.choice(["made", "up", "wörds", "!"], n)) for n in rng.integers(1, 60, 60)]
    texts += [None, "", " ", "long " * 700, "x" * 64, "one " * 15 + "end"]
    rows = [(i if i % 7 else None, t, 1, "clash", "clash") for i, t in enumerate(texts)] + [(1, texts[1], 1, "clash", "clash")] * 2
    got = bestfit.pack_whole(spark.createDataFrame(rows, DOCS).repartition(3), path(), 64, group).collect()
    slow = Tokenizer.from_file(path())
    expected = sorted((r[0] or -1, (*slow.encode(r[1] or "", add_special_tokens=False).ids, 2)) for r in rows)
    pieces = {}
    for r in got:
        ids = np.frombuffer(r["ids"], "<u4").tolist()
        assert len(ids) == r["length"] <= 64 and (r["piece"] == 0 or len(ids) == 64)
        pieces.setdefault((r["doc_id"] or -1, r["piece"], r["start"]), []).append(ids)
    ids_of = [i for _, ids in expected for i in ids]
    assert sorted(i for p in pieces.values() for ids in p for i in ids) == sorted(ids_of)
    whole = sorted((d, tuple(ids)) for (d, n, start), found in pieces.items() for ids in found if n == 0 and len(ids) < 64)
    assert whole == sorted((d, ids[: len(ids) % 64]) for d, ids in expected if len(ids) % 64)
    sequences = {}
    for r in got:
        sequences.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    for placed in sequences.values():
        ends = np.cumsum([0] + [n for _, n in sorted(placed)])
        assert [at for at, _ in sorted(placed)] == ends[:-1].tolist() and ends[-1] <= 64
    rest = np.array([len(ids) % 64 for _, ids in expected if len(ids) % 64])
    full = sum(len(ids) // 64 for _, ids in expected)
    assert len(sequences) <= full + bestfit.fewest_windows(rest, 64) * 1.15 + 1


def test_groups_with_gaps_exchange_documents(spark):
    """Small groups alone waste space; what they exchange brings them near the bound for all documents together."""
    sizes = np.random.default_rng(6).integers(1, 400, 3000)
    rows = spark.createDataFrame([(i, int(s)) for i, s in enumerate(sizes)], "row long, rest long")
    alone = sum(len(bestfit.best_fit_decreasing(g)[2]) for g in np.array_split(sizes, 100))
    placed = bestfit.place(rows, group=30)
    windows = placed.select("sequence_id").distinct().count()
    assert placed.count() == placed.select("row").distinct().count() == 3000
    assert bestfit.fewest_windows(sizes) <= windows < bestfit.fewest_windows(sizes) * 1.03 < alone


def test_empty_table(spark):
    assert bestfit.pack_whole(spark.createDataFrame([], DOCS), path()).count() == 0
