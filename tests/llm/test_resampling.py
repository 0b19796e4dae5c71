"""Importance resampling against a plain version on texts made up for the tests."""

from __future__ import annotations

import hashlib
import math
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from gaugeflow.llm import resampling

DOCS = "doc_id long, text string, rank string, row string, score string"
TARGET = [("Open water level rises",), (None,), ("water LEVEL falls, then rises",)]


@pytest.fixture(scope="module")
def rows():
    rng = np.random.default_rng(9)
    texts = [" ".join(rng.choice(["Water", "level", "rises", "größe", "x1", "a-b", "the", "日本"], rng.integers(15, 40))) for _ in range(90)]
    texts += [None, "", " .,\n", "one", "two WORDS", "w" * 5000 + " end " * 30, "the " * 9000]
    made = [(i, t, "clash", "clash", "clash") for i, t in enumerate(texts)]
    return made + [(3, texts[3], "clash", "clash", "clash")] * 2 + [(None, texts[5], None, None, None)]


def features(text: str | None) -> list[int]:
    found = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m.group().lower(), text or ""))
    grams = [" ".join(found[i : i + n]) for n in (1, 2, 3) for i in range(len(found) - n + 1)]
    return [zlib.crc32(g.encode()) % 10_000 for g in grams]


def plain_draw(rows: list, target: list) -> list[tuple]:
    s, t = Counter(), Counter()
    for r in rows:
        s.update(features(r[1]))
    for (text,) in target:
        t.update(features(text))
    all_s, all_t = s.total() + 10_000, t.total() + 10_000
    gain = lambda b: math.floor(1000 * math.log((t[b] + 1.0) * all_s / ((s[b] + 1.0) * all_t)))
    out = []
    for r in rows:
        own = features(r[1])
        key = f"42:{'' if r[0] is None else r[0]}"
        h = int(hashlib.sha256(key.encode()).hexdigest()[:8], 16)
        weight = sum(map(gain, own))
        out.append([r[0], len(own), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32))), None])
    able = sorted((o for o in out if o[1] >= 57), key=lambda o: (-o[3], o[0] is None, o[0]))
    for rank, o in enumerate(able[: 5 * len(able) // 100], 1):
        o[4] = rank
    return sorted(map(tuple, out), key=str)


def test_draw_matches_the_plain_version(spark, rows):
    got = resampling.importance_draw(spark.createDataFrame(rows, DOCS).repartition(4), spark.createDataFrame(TARGET, "text string"))
    assert sorted((tuple(r) for r in got.drop("row").collect()), key=str) == plain_draw(rows, TARGET)


def test_ngrams_across_blocks_of_a_long_text(monkeypatch):
    import pyarrow as pa

    text = " ".join(f"w{i % 97}" for i in range(4000))
    cut = resampling.text_blocks
    monkeypatch.setattr(resampling, "text_blocks", lambda t, size: cut(t, 700))
    found = [b for _, _, buckets in resampling.NgramBuckets().of_texts(pa.array([text.encode()])) for b in buckets.tolist()]
    assert Counter(found) == Counter(features(text))


def test_crc_shift_matches_appended_bytes():
    shift, rng = resampling.CrcShift(), np.random.default_rng(1)
    for n in (0, 1, 63, 64, 65, 5000, 300_000):
        head, tail = rng.bytes(9), rng.bytes(n)
        own = zlib.crc32(head + tail) ^ int(shift(np.array([zlib.crc32(head)], np.uint32), np.array([n]))[0])
        assert own == zlib.crc32(tail)


def test_resample_keeps_whole_rows(spark, rows):
    docs = spark.createDataFrame(rows, DOCS)
    drawn = resampling.resample(docs, spark.createDataFrame(TARGET, "text string"), 50)
    assert drawn.columns == docs.columns and drawn.count() == sum(len(features(r[1])) >= 57 for r in rows) // 2
    assert set(map(tuple, drawn.collect())) <= set(rows)


def test_empty_tables(spark, rows):
    docs, none = spark.createDataFrame(rows, DOCS), spark.createDataFrame([], DOCS)
    assert resampling.importance_draw(none, docs).count() == 0
    assert resampling.importance_draw(docs, none).count() == len(rows)
