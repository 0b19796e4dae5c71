"""Repeated passages against a plain version, on texts made up for the tests."""

from __future__ import annotations

import re

import numpy as np

from gaugeflow.llm import passages

DOCS = "doc_id long, text string, row string, first string, digest string"
PASSAGE = "This made up passage repeats. It has two sentences\nand one more line!"


def made_texts() -> list[str | None]:
    """Documents of short sentences from a small stock, so that groups of many lengths repeat."""
    rng = np.random.default_rng(9)
    stock = ["A b.", "c", "D e f!", "g h, i j", "K. ", "ü ö?", ""]
    texts = ["".join(stock[i] + " \n"[j] for i, j in zip(rng.integers(0, 7, 14), rng.integers(0, 2, 14))) for _ in range(30)]
    return texts + [None, "", " \n\t ", "la\n" * 20, "long " * 4000, texts[3], texts[3]]


def plain_removed(texts: list, least: int) -> list[set[int]]:
    """Positions to remove: every group of units with enough words whose first occurrence lies elsewhere, trimmed to shortest groups."""
    units = []
    for text in texts:
        cuts = [0, *(p for m in re.finditer(passages.UNIT_END, text or "") for p in m.span()), len(text or "")]
        own = [(a, (text or "")[a:b].lower().split()) for a, b in zip(cuts[::2], cuts[1::2])]
        units.append([u for u in own if u[1]])
    first, removed = {}, [set() for _ in texts]
    for d, own in enumerate(units):
        for i in range(len(own)):
            for j in range(i, len(own)):
                sizes = [len(u[1]) for u in own[i : j + 1]]
                if sum(sizes) >= least and (sum(sizes[1:]) < least or sum(sizes[:-1]) < least):
                    kept = first.setdefault(tuple(tuple(u[1]) for u in own[i : j + 1]), (d, i))
                    if kept[0] != d or i - kept[1] > j - i:
                        removed[d] |= set(range(own[i][0], own[j + 1][0] if j + 1 < len(own) else len(texts[d])))
    return removed


def test_removed_spans_match_the_plain_version(spark):
    texts = made_texts()
    table = spark.createDataFrame([(i, t, "clash", "clash", "clash") for i, t in enumerate(texts)], DOCS).repartition(3)
    expected = plain_removed(texts, 8)
    got = passages.remaining_text(table, 8).collect()
    assert len(got) == len(texts) and any(expected)
    for r in got:
        cut = {p for s in r["removed"] for p in range(s["start"], s["end"])}
        stays = {p for s in r["kept"] for p in range(s["start"], s["end"])}
        assert cut == expected[r["doc_id"]] and stays == set(range(r["n_chars"])) - cut and r["removed_chars"] == len(cut)


def test_first_occurrence_stays(spark):
    rows = [(4, f"Own words here. {PASSAGE}\nAnd an end."), (7, f"{PASSAGE} other end"), (None, PASSAGE), (9, "It has two sentences"), (7, f"{PASSAGE} other end")]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    found = passages.repeated_passages(table, 8).collect()
    assert {(r["doc_id"], r["start"], r["kept_doc_id"], r["kept_start"]) for r in found} >= {(7, 0, 4, 16), (None, 0, 4, 16)}
    left = sorted((str(r["doc_id"]), r["text"]) for r in passages.without_repeats(table, 8).collect())
    assert left[0] == ("4", rows[0][1]) and left[-1] == ("9", rows[3][1]) and all(r[0] != "None" for r in left)
    assert not any("two sentences" in text for doc, text in left if doc == "7")


def test_empty_table(spark):
    empty = spark.createDataFrame([], DOCS)
    assert passages.remaining_text(empty).count() == passages.without_repeats(empty).count() == 0
