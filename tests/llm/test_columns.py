"""Filtering stages leave other columns alone, whatever their names, on texts made up for the tests."""

from __future__ import annotations

import numpy as np

from gaugeflow.llm import language, line_runs, passages


def test_clashing_columns_keep_their_values(spark):
    rng = np.random.default_rng(1)
    make = lambda letters: " ".join("".join(rng.choice(list(letters), 4)) for _ in range(30))
    rows = [(i, make("abcdef" if i % 2 else "uvwxyz"), "a" if i % 2 else "u", i * 0.5, f"own {i}", f"cut {i}", i) for i in range(120)]
    rows += [(200, rows[3][1], "a", 1.5, "own", "cut", 7), (201, None, None, None, None, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, score double, LANG_PRED string, cuts string, cuts_ long")
    known = language.with_known_language(docs)
    assert known.columns == docs.columns and sorted(map(tuple, known.collect())) == sorted(rows[:-1])
    for stage in (line_runs.without_repeated_runs, passages.without_repeats):
        left = stage(docs)
        assert left.columns == docs.columns and sorted(map(tuple, left.collect()), key=str) == sorted(rows[:-2] + rows[-1:], key=str)


def test_all_documents_stay_without_a_model(spark):
    docs = spark.createDataFrame([(1, "some text", None), (2, None, None)], "doc_id long, text string, lang string")
    assert language.with_known_language(docs).count() == 2
