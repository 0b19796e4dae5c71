"""Language identification with averaged hashed subword embeddings.

A text's byte n-grams are hashed to rows of an embedding table; their average
goes through a linear softmax.  Table and weights are trained together by
stochastic gradient descent in numpy on a bounded sample of labelled rows.
Since averaging and the last layer are linear, scoring adds up one small
vector of language scores per n-gram, over the whole text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugeflow.llm.frames import drawn, fresh, row_slices

UNKNOWN = "und"
BUCKETS = 1 << 15
SIZES = (2, 4)
MULTIPLIER = np.uint32(2654435761)


def ngram_buckets(text: np.ndarray, size: int) -> np.ndarray:
    """Bucket of the n-gram that starts at each byte (upper-case A-Z as lower-case); the last ``size - 1`` places are cut off."""
    n = len(text) - size + 1
    if n <= 0:
        return np.empty(0, np.int64)
    code = text[:n].astype(np.uint32)
    for i in range(1, size):
        code |= text[i : i + n].astype(np.uint32) << np.uint32(8 * i)
    code = (code + np.uint32(size)) * MULTIPLIER
    return (code >> np.uint32(17)).astype(np.int64)


FOLD = np.arange(256, dtype=np.uint8)
FOLD[65:91] += 32
FOLD[[9, 10, 11, 12, 13]] = 32


@dataclass
class LanguageModel:
    """Languages, scores per n-gram bucket and language, softmax scale and the least probability that is trusted."""

    languages: list[str]
    scores: np.ndarray
    bias: np.ndarray
    scale: float
    least: float

    def logits(self, data: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Mean scores of the texts that begin at ``starts`` in ``data`` (the last start is the end)."""
        text, lengths = FOLD[data], np.diff(starts)
        total, grams = np.zeros((len(lengths), len(self.languages))), np.zeros(len(lengths))
        for size in SIZES:
            hit = ngram_buckets(text, size)
            has = lengths >= size
            if not has.any():
                continue
            # Sum from each text's start to its last full n-gram.
            edges = np.stack((starts[:-1][has], starts[1:][has] - size + 1), axis=1).ravel()
            padded = np.append(hit, np.zeros(size, np.int64))
            for k in range(len(self.languages)):
                total[has, k] += np.add.reduceat(self.scores[k][padded], edges)[::2]
            grams[has] += lengths[has] - size + 1
        return total / np.maximum(grams, 1)[:, None] + self.bias

    def probabilities(self, logits: np.ndarray) -> np.ndarray:
        z = self.scale * (logits - logits.max(axis=1, keepdims=True))
        e = np.exp(z)
        return e / e.sum(axis=1, keepdims=True)


def _features(text: str) -> tuple[np.ndarray, np.ndarray]:
    data = FOLD[np.frombuffer(text.encode("utf-8", "replace"), np.uint8)]
    ids, counts = np.unique(np.concatenate([ngram_buckets(data, s) for s in SIZES]), return_counts=True)
    return ids, (counts / max(1, counts.sum())).astype(np.float32)


def fit_language_model(
    texts: list[str], languages: list[str], width: int = 16, epochs: int = 6, rate: float = 40.0, seed: int = 11
) -> LanguageModel:
    """Train embeddings and softmax by stochastic gradient descent; a fifth of the rows calibrates the probabilities.

    The scale makes the calibration rows likeliest.  The trusted probability is the
    smallest that a rightly predicted calibration row had, halved towards chance.
    """
    names = sorted(set(languages))
    rng = np.random.default_rng(seed)
    labels = np.array([names.index(x) for x in languages], np.int64)
    rows = [_features(t) for t in texts]
    order = rng.permutation(len(rows))
    held, learn = order[: len(rows) // 5], order[len(rows) // 5 :]
    table = rng.normal(0, 0.1, (BUCKETS, width)).astype(np.float32)
    weights, bias = np.zeros((width, len(names)), np.float32), np.zeros(len(names), np.float32)
    weights += rng.normal(0, 0.1, weights.shape)
    steps = epochs * max(1, len(learn))
    done = 0
    for _ in range(epochs):
        for i in rng.permutation(learn):
            ids, share = rows[i]
            if not len(ids):
                continue
            step = 1 - done / steps
            done += 1
            mean = share @ table[ids]
            z = mean @ weights + bias
            p = np.exp(z - z.max())
            p /= p.sum()
            p[labels[i]] -= 1
            back = weights @ p
            weights -= 0.5 * step * np.outer(mean, p)
            bias -= 0.01 * step * p
            table[ids] -= rate * step * np.outer(share, back)
    model = LanguageModel(names, np.ascontiguousarray((table @ weights).T.astype(np.float32)), bias, 1.0, 0.0)
    held = held if len(held) else learn
    z = np.array([rows[i][1] @ model.scores.T[rows[i][0]] + bias for i in held]).reshape(len(held), len(names))
    truth = labels[held]

    def loss(scale: float) -> float:
        model.scale = scale
        return -np.log(np.maximum(model.probabilities(z)[np.arange(len(z)), truth], 1e-12)).mean()

    model.scale = min((2.0**k for k in range(-4, 6)), key=loss)
    best = model.probabilities(z)
    right = best.max(axis=1)[best.argmax(axis=1) == truth]
    chance = 1 / len(names)
    model.least = float(chance + (right.min() - chance) / 2) if len(right) else 0.0
    return model


def train_language_model(docs: DataFrame, most_rows: int = 4000, most_chars: int = 20_000) -> LanguageModel | None:
    """Fit on about ``most_rows`` rows of ``docs`` with a ``lang``, drawn by hash among texts of up to ``most_chars``.

    Only this sample reaches the driver.  Returns None if no row has a text and a language.
    """
    usable = docs.where(F.col("lang").isNotNull() & F.length("text").between(1, most_chars)).select(
        "doc_id", F.col("lang").cast("string"), "text"
    )
    sample = drawn(usable, most_rows, 3, "doc_id").orderBy("doc_id", "text").select("text", "lang").collect()
    return fit_language_model([r["text"] for r in sample], [r["lang"] for r in sample]) if sample else None


def identify_languages(docs: DataFrame, model: LanguageModel | None) -> DataFrame:
    """``docs`` with ``lang_pred``, ``score`` (its probability) and ``trusted``, appended to all columns.

    A null text or one without letters is ``und`` with score 0 and not trusted, as is every text if
    there is no model.  ``trusted`` is false where the score is below the model's calibrated limit.
    Columns of those names in ``docs`` are replaced.
    """
    docs = docs.drop("lang_pred", "score", "trusted")
    at = [c.lower() for c in docs.columns].index("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(at).fill_null("")
            letters = pa.compute.match_substring_regex(texts, r"\p{L}").to_numpy(zero_copy_only=False)
            for first, last in row_slices(texts):
                part = texts.slice(first, last - first).cast(pa.large_binary())
                starts = np.frombuffer(part.buffers()[1], np.int64)[part.offset : part.offset + len(part) + 1]
                data = np.frombuffer(part.buffers()[2] or b"", np.uint8)[starts[0] : starts[-1]]
                known = letters[first:last]
                if model is None:
                    known = np.zeros(len(part), bool)
                    names, score, trusted = np.full(len(part), UNKNOWN, object), np.zeros(len(part)), known
                else:
                    p = model.probabilities(model.logits(data, starts - starts[0]))
                    names = np.where(known, np.array(model.languages, object)[p.argmax(axis=1)], UNKNOWN)
                    score = np.where(known, p.max(axis=1), 0.0)
                    trusted = known & (score >= model.least)
                columns = [*batch.slice(first, last - first).columns, pa.array(names, pa.string()), pa.array(score), pa.array(trusted)]
                yield pa.RecordBatch.from_arrays(columns, [*batch.schema.names, "lang_pred", "score", "trusted"])

    schema = docs.limit(0).withColumns({"lang_pred": F.lit(""), "score": F.lit(0.0), "trusted": F.lit(True)}).schema
    for field in schema:
        field.nullable = True
    return docs.mapInArrow(run, schema)


def with_known_language(docs: DataFrame) -> DataFrame:
    """Rows of ``docs`` whose language is recognised, by a model fitted to the rows that name theirs.

    All rows stay if none names its language.  Columns keep their values, also those named like a prediction.
    """
    model = train_language_model(docs)
    if model is None:
        return docs
    own = {c: fresh(docs, f"own_{c.lower()}") for c in docs.columns if c.lower() in ("lang_pred", "score", "trusted")}
    found = identify_languages(docs.withColumnsRenamed(own), model).where("trusted").drop("lang_pred", "score", "trusted")
    return found.withColumnsRenamed({held: c for c, held in own.items()}).select(*docs.columns)
