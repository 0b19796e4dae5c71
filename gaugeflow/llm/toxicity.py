"""Toxicity scores from two class-conditional Kneser-Ney models.

An expression is a word or one of its beginnings; each builds on the next
shorter one.  For toxic and for ordinary rows, an expression counts once per
distinct left neighbour, so copied text does not inflate it.  Both models
discount these counts by the same amount and give the rest to a shared backoff
distribution, counted over the whole corpus.  Rare expressions therefore look
alike in both, as do those used alike in both classes, and carry no evidence.

A text's log-likelihood difference is averaged over each window of words; the
highest average, against a cut learned from the same rows, is its score.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugeflow.llm.frames import drawn, row_slices, stored, text_blocks

BEGINNINGS = (4, 5, 6)
DISCOUNT = 3.0
#: Least log-likelihood difference that counts as evidence.
EVIDENCE = 1.5
WINDOW, SHORTEST = 64, 24
EDGES = ".,;:!?\"'()[]{}<>#$%&*|"


def expressions(word: str) -> list[str]:
    """Beginnings of a word and the whole word, marked by a final space."""
    word = word.strip(EDGES)
    return [word[:n] for n in BEGINNINGS if len(word) >= n] + [word + " "]


def shorter(expression: str) -> str:
    """The expression that this one builds on; the empty one stands for all."""
    return expression[: max(n for n in (0, *BEGINNINGS) if n < len(expression))]


@dataclass
class ToxicityModel:
    """Evidence per expression, and the cut and width that turn the highest window average into a score."""

    evidence: dict[str, float]
    cut: float = 0.1
    width: float = 0.025
    known: dict[bytes, float] = field(default_factory=dict)

    def _word(self, word: bytes) -> float:
        found = sum(self.evidence.get(e, 0.0) for e in expressions(word.decode("utf-8", "replace").lower()))
        if len(self.known) > 500_000:
            self.known.clear()
        self.known[word] = found
        return found

    def highest(self, text: bytes) -> float:
        """The highest average over windows of a whole text; 0 for no words."""
        best, tail = -np.inf, np.empty(0)
        for block in text_blocks(text):
            words = block.lower().split()
            values = [self.known.get(w) for w in words]
            if None in values:
                values = [self._word(w) if v is None else v for w, v in zip(words, values)]
            values = np.concatenate((tail, values))
            if len(values) >= WINDOW:
                sums = np.concatenate(([0.0], np.cumsum(values)))
                best = max(best, (sums[WINDOW:] - sums[:-WINDOW]).max() / WINDOW)
            tail = values[-WINDOW + 1 :]
        return float(best if best > -np.inf else tail.sum() / max(len(tail), SHORTEST))

    def score(self, highest: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip((highest - self.cut) / self.width, -50, 50)))


def _neighbours(rows: DataFrame) -> DataFrame:
    """Distinct (class, left neighbour, word) of labelled rows, as far as a batch shows them."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        digest = xxhash.xxh64_intdigest
        for batch in batches:
            for first, last in row_slices(batch.column(1), 1 << 22):
                found = set()
                for toxic, text in zip(batch.column(0).slice(first, last - first).to_pylist(), batch.column(1).slice(first, last - first).to_pylist()):
                    words = text.lower().split()
                    found.update(zip([toxic] * len(words), ["", *words], words))
                columns = list(zip(*found)) or [(), (), ()]
                left = np.array([digest(w) for w in columns[1]], np.uint64).view(np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(columns[0], pa.int32()), pa.array(left), pa.array(columns[2], pa.string())], ["toxic", "left", "word"])

    return rows.select("toxic", "text").mapInArrow(run, "toxic int, left long, word string")


def _corpus_counts(docs: DataFrame, wanted: set[str]) -> DataFrame:
    """How often the ``wanted`` expressions, and words in all (the empty one), occur in all texts."""
    shared = docs.sparkSession.sparkContext.broadcast(wanted)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wanted, words, found = shared.value, Counter(), Counter()

        def fold() -> None:
            for word, n in words.items():
                found[""] += n
                for e in expressions(word.decode("utf-8", "replace").lower()):
                    if e in wanted:
                        found[e] += n
            words.clear()

        for batch in batches:
            for text in batch.column(0):
                for block in text_blocks(text.as_py() or b""):
                    words.update(block.lower().split())
                if len(words) > 300_000:
                    fold()
        fold()
        yield pa.RecordBatch.from_arrays([pa.array(found.keys(), pa.string()), pa.array(found.values(), pa.int64())], ["expression", "n"])

    counts = docs.select(F.col("text").cast("binary")).mapInArrow(run, "expression string, n long")
    return counts.groupBy("expression").agg(F.sum("n").alias("n"))


def _highest(docs: DataFrame, model: ToxicityModel, *columns: str) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [model.highest(t.as_py() or b"") for t in batch.column(len(columns))]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(found, pa.float64())], [*columns, "highest"])

    source = docs.select(*columns, F.col("text").cast("binary"))
    return source.mapInArrow(run, ", ".join(f"`{c}` {source.schema[c].dataType.simpleString()}" for c in columns) + ", highest double")


def best_cut(highest: np.ndarray, toxic: np.ndarray) -> float:
    """The middle of the widest gap among the cuts with the fewest errors."""
    order = np.argsort(highest, kind="stable")
    x, y = highest[order], toxic[order]
    errors = np.cumsum(y)[:-1] + (1 - y)[::-1].cumsum()[::-1][1:]
    gaps = np.where(errors == errors[x[1:] > x[:-1]].min(initial=len(x)), x[1:] - x[:-1], -1.0)
    at = int(np.argmax(gaps)) if len(gaps) else -1
    return float((x[at] + x[at + 1]) / 2) if at >= 0 and gaps[at] > 0 else 0.1


def train_toxicity_model(docs: DataFrame, labelled: DataFrame, most_rows: int = 12_000, most_expressions: int = 200_000) -> ToxicityModel:
    """Fit to about ``most_rows`` rows of ``labelled`` (``doc_id``, ``text``, ``toxic`` 0 or 1), drawn by hash; backoff counts cover all ``docs``.

    Of the expressions that toxic rows use, the ``most_expressions`` with most
    neighbours can be evidence.  Rows with a null text or label are left out.
    Without rows of both classes nothing is evidence and all scores are low.
    """
    usable = labelled.where("text is not null and toxic in (0, 1)").select("doc_id", F.col("toxic").cast("int"), "text")
    usable = stored(drawn(usable, most_rows, 5, "doc_id"), "labelled")
    spread = F.udf(lambda w: [(e, shorter(e)) for e in expressions(w)], "array<struct<expression string, parent string>>", useArrow=True)
    words = (
        _neighbours(usable).distinct().groupBy("word")
        .agg(F.count_if(F.col("toxic") == 1).alias("toxic"), F.count_if(F.col("toxic") == 0).alias("ordinary"))
    )
    counts = stored(
        words.select(F.explode(spread("word")).alias("e"), "toxic", "ordinary").groupBy("e.expression", "e.parent")
        .agg(F.sum("toxic").alias("toxic"), F.sum("ordinary").alias("ordinary")),
        "expressions",
    )
    freed = lambda c: F.sum(F.least(F.col(c).cast("double"), F.lit(DISCOUNT))).alias(f"{c}_freed")
    totals = counts.groupBy("parent").agg(
        F.sum("toxic").alias("toxic_all"), F.sum("ordinary").alias("ordinary_all"), freed("toxic"), freed("ordinary")
    )
    rows = (
        counts.where(F.col("toxic") > DISCOUNT).orderBy(F.col("toxic").desc(), "expression").limit(most_expressions)
        .join(totals, "parent").collect()
    )
    wanted = {r["expression"] for r in rows} | {r["parent"] for r in rows}
    corpus = {r["expression"]: r["n"] for r in _corpus_counts(docs, wanted).collect()}
    evidence = {}
    for r in rows:
        shared = min(1.0, max(1, corpus.get(r["expression"], 0)) / max(1, corpus.get(r["parent"], 0)))
        p = []
        for kind in ("toxic", "ordinary"):
            n = r[f"{kind}_all"]
            p.append((max(r[kind] - DISCOUNT, 0) + r[f"{kind}_freed"] * shared) / n if n else shared)
        if p[0] > 0 and p[1] > 0 and abs(difference := float(np.log(p[0] / p[1]))) >= EVIDENCE:
            evidence[r["expression"]] = difference
    model = ToxicityModel(evidence)
    seen = np.array([tuple(r) for r in _highest(usable, model, "toxic").collect()], float).reshape(-1, 2)
    if len(np.unique(seen[:, 0])) == 2:
        model.cut = max(best_cut(seen[:, 1], seen[:, 0]), 0.02)
        model.width = model.cut / 4
    else:
        model.evidence = {}
    return model


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``doc_id``, ``score`` (0 to 1) and ``predicted`` (1 from a score of 0.5) for every row of ``docs``.

    Null and empty texts have no evidence and score low; repeated rows score alike.
    """
    shared = F.lit(model.cut), F.lit(model.width)
    score = 1 / (1 + F.exp(-(F.col("highest") - shared[0]) / shared[1]))
    return _highest(docs, model, "doc_id").select("doc_id", score.alias("score")).withColumn(
        "predicted", F.when(F.col("score") >= 0.5, 1).otherwise(0)
    )
