"""Source divergence against a plain version in whole numbers, on texts made up for the tests."""

from __future__ import annotations

import re
from collections import Counter, defaultdict

import numpy as np

from gaugeflow.llm import divergence

DOCS = "doc_id long, text string, lang string, source string, term string, p long"
TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")


def made_rows() -> list[tuple]:
    rng = np.random.default_rng(5)
    pool = ["River", "level", "é", "eightlen", "ninechars", "exactlysixteenab", "seventeenletterss", "größe", "日本語の長い言葉です", "x" * 70, "a1b2", "THE"]
    rows = []
    for i in range(120):
        chosen = rng.choice(pool, rng.integers(1, 25), p=rng.dirichlet(np.ones(len(pool))))
        rows.append((i, " ".join(chosen), ["en", "de", None][i % 3], [f"s{i % 4}", None, "", "ü"][i % 7 % 4], "clash", 1))
    rows += [(200, None, "en", "silent", "clash", 1), (201, "", "fr", "a", "clash", 1), (202, "once", "fr", "b", "clash", 1)]
    return rows + [rows[0]] * 3 + [(None, "the " * 5000, "en", "s1", None, None)]


def plain_divergence(rows: list[tuple], top: int) -> list[tuple]:
    counts, held, sources = defaultdict(Counter), defaultdict(Counter), defaultdict(set)
    for _, text, lang, source, *_ in rows:
        lang, source = lang or "", source or ""
        found = TERM.findall(re.sub("[A-Z]", lambda m: m.group().lower(), text or ""))
        counts[lang, source].update(found)
        held[lang].update(set(found))
        sources[lang].add(source)
    out = []
    for lang, own in sources.items():
        kept = [t for t, n in held[lang].items() if n >= 3]

        def shares(count: Counter) -> dict[str, int]:
            total = sum(count[t] for t in kept)
            return {t: 1 + 10**9 * (count[t] + 1) // (total + len(kept)) for t in kept}

        whole = shares(sum((counts[lang, s] for s in own), Counter()))
        by_source = {s: shares(counts[lang, s]) for s in own}
        gap = lambda p, q: (p - q) ** 2 // q
        for s, p in by_source.items():
            pairs = [(o, sum(gap(p[t], q[t]) for t in kept)) for o, q in by_source.items() if o != s]
            terms = [(t, gap(p[t], whole[t])) for t in kept if counts[lang, s][t] and p[t] > whole[t]]
            for part, items, most in (("pair", pairs, None), ("term", terms, top)):
                ordered = sorted(items, key=lambda x: (-x[1], x[0].encode()))[:most]
                out += [(lang, s, part, item, value, rank) for rank, (item, value) in enumerate(ordered, 1)]
    return sorted(out)


def test_divergence_matches_the_plain_version(spark):
    rows = made_rows()
    docs = spark.createDataFrame(rows, DOCS).repartition(3)
    assert sorted(map(tuple, divergence.source_divergence(docs).collect())) == plain_divergence(rows, 200)
    assert sorted(map(tuple, divergence.source_divergence(docs, top=2).collect())) == plain_divergence(rows, 2)


def test_empty_table(spark):
    assert divergence.source_divergence(spark.createDataFrame([], DOCS)).count() == 0
