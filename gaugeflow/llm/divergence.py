"""Which sources of a language write differently, and by which terms.

Terms are counted exactly.  Within a task they are sorted by length: up to
eight bytes fit one 64-bit word and up to sixteen two, which are radix-sorted;
longer ones are sorted as bytes, apart by length.  Runs of equal terms are then
counted at once.  Terms that too few documents of their language hold are left out.

Each source gives every kept term a smoothed share, a whole number of billionths, so results
are exact.  Two shares differ by their squared difference over the second.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window as W

from gaugeflow.llm.frames import row_slices, stored

LEAST_DOCUMENTS = 3
TOP_TERMS = 200
#: Lower-cases A-Z and clears every other ASCII character but a-z.
TERM_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b >= 128 else 0 for b in range(256))


def _sorted_runs(words: list[np.ndarray], docs: np.ndarray, groups: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Index of one member, size and number of documents of every run of equal ``words`` in one group.

    ``docs`` must ascend, and a document's group too.  Words are radix-sorted by 16 bits at a
    time, which keeps that order within equal words.
    """
    order = np.arange(len(docs))
    for word in words:
        if word.dtype.kind == "S":
            order = order[np.argsort(word[order], kind="stable")]
            continue
        for shift in range(0, 64, 16):
            digit = (word >> np.uint64(shift)).astype(np.uint16)
            if digit.any():
                order = order[np.argsort(digit[order], kind="stable")]
    new = np.ones(len(order), bool)
    new[1:] = np.diff(groups[order]) != 0
    for word in words:
        new[1:] |= word[order[1:]] != word[order[:-1]]
    starts = np.flatnonzero(new)
    new_doc = new.copy()
    new_doc[1:] |= np.diff(docs[order]) != 0
    return order[starts], np.diff(np.append(starts, len(order))), np.add.reduceat(new_doc.astype(np.int64), starts)


def term_runs(texts: list[bytes], groups: np.ndarray) -> Iterator[tuple[np.ndarray, list[bytes], np.ndarray, np.ndarray]]:
    """Per length of terms: group, term, occurrences and documents, for ``texts`` whose ``groups`` ascend."""
    data = b"\0".join(texts).translate(TERM_BYTES) + bytes(16)
    inside = np.frombuffer(data, np.uint8) != 0
    edges = np.flatnonzero(np.diff(inside, prepend=False))
    starts, lengths = edges[::2], edges[1::2] - edges[::2]
    ends_of_texts = np.cumsum(np.fromiter(map(len, texts), np.int64, len(texts)) + 1)
    docs = np.searchsorted(ends_of_texts, starts, "right")
    # One 64-bit word from every byte on.
    loaded = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))
    masks = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)
    top = int(lengths.max(initial=0))
    limits = [0, 8, 16]
    while limits[-1] < top:
        limits.append(2 * limits[-1])
    for low, high in zip(limits, limits[1:]):
        chosen = np.flatnonzero((lengths > low) & (lengths <= high))
        if not chosen.size:
            continue
        at, size = starts[chosen], lengths[chosen]
        if high <= 16:
            words = [loaded[at + 8 * i] & masks[np.clip(size - 8 * i, 0, 8)] for i in range(high // 8)]
        else:
            words = [np.array([data[a : a + n] for a, n in zip(at.tolist(), size.tolist())], "S")]
        own = docs[chosen]
        members, counts, held = _sorted_runs(words, own, groups[own])
        terms = np.stack([w[members] for w in words], 1).view(f"S{high}")[:, 0] if high <= 16 else words[0][members]
        yield groups[own[members]], terms.tolist(), counts, held


def term_counts(docs: DataFrame) -> DataFrame:
    """Occurrences (``n``) and documents (``docs``) of every ``term`` per ``lang`` and ``source``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last in row_slices(batch.column(2), 1 << 24):
                part = batch.slice(first, last - first)
                keys = list(zip(part.column(0).to_pylist(), part.column(1).to_pylist()))
                named = {key: i for i, key in enumerate(dict.fromkeys(keys))}
                groups = np.array([named[k] for k in keys])
                order = np.argsort(groups, kind="stable")
                texts = part.column(2).to_pylist()
                langs, sources = (pa.array([k[i] for k in named], pa.string()) for i in (0, 1))
                for group, terms, n, held in term_runs([texts[i] for i in order.tolist()], groups[order]):
                    for at in range(0, len(terms), 1 << 17):
                        own = slice(at, at + (1 << 17))
                        columns = [langs.take(pa.array(group[own])), sources.take(pa.array(group[own])), pa.array(terms[own], pa.binary())]
                        yield pa.RecordBatch.from_arrays([*columns, pa.array(n[own]), pa.array(held[own])], ["lang", "source", "term", "n", "docs"])

    source = docs.select("lang", "source", F.col("text").cast("binary")).mapInArrow(run, "lang string, source string, term binary, n long, docs long")
    return source.groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))


def _share(count: Column, total: Column, terms: Column) -> Column:
    """Smoothed share of a term in billionths, one more than rounded down. Decimals keep huge counts exact."""
    wide = lambda c: c.cast("decimal(20,0)")
    return F.call_function("div", wide(count + 1) * F.lit(1_000_000_000), wide(F.greatest(total + terms, F.lit(1)))) + 1


def _gap(p: Column, q: Column) -> Column:
    return F.call_function("div", (p - q) * (p - q), q)


def source_divergence(docs: DataFrame, least_documents: int = LEAST_DOCUMENTS, top: int = TOP_TERMS) -> DataFrame:
    """How every source (``source``) of a language (``lang``) differs from its others, and its ``top`` most over-used terms.

    Returns ``lang``, ``source``, ``part``, ``item``, ``value`` and ``rank``.  Part ``pair`` has a row for each other source
    of the language, with the sum of gaps over all kept terms; part ``term`` has terms that the source uses more than its
    language does.  Null ``text``, ``lang`` and ``source`` are read as empty; repeated rows count each time.  A source without terms
    still has its pairs, and a language without kept terms has value 0 in all.
    """
    plain = docs.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source", "text")])
    by_term = W.partitionBy("lang", "term")
    kept = term_counts(plain).withColumns(
        {"held": F.sum("docs").over(by_term), "in_lang": F.sum("n").over(by_term), "once": F.col("source") == F.min("source").over(by_term)}
    )
    kept = stored(kept.where(F.col("held") >= least_documents).select("lang", "source", F.col("term").cast("string").alias("term"), "n", "in_lang", "once"), "terms")
    totals = kept.groupBy("lang", "source").agg(F.sum("n").alias("total"), F.count_if("once").alias("first"))
    every = plain.select("lang", "source").distinct().join(totals, ["lang", "source"], "left").fillna(0, ["total", "first"])
    by_lang = every.groupBy("lang").agg(F.sum("total").alias("lang_total"), F.sum("first").alias("terms"))
    # Share of a term that a source never uses.
    groups = every.join(by_lang, "lang").withColumn("rest", _share(F.lit(0), F.col("total"), F.col("terms"))).drop("first")
    groups = stored(groups, "groups")
    shares = stored(
        kept.join(groups, ["lang", "source"]).select(
            "lang", "source", "term", _share(F.col("n"), F.col("total"), F.col("terms")).alias("p"),
            _share(F.col("in_lang"), F.col("lang_total"), F.col("terms")).alias("q"),
        ),
        "shares",
    )
    over = shares.where("p > q").select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), _gap(F.col("p"), F.col("q")).alias("value"))
    best = W.partitionBy("lang", "source").orderBy(F.col("value").desc(), "item")
    over = over.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top)
    pairs = _pair_gaps(groups, shares).withColumn("rank", F.row_number().over(best))
    return pairs.select("lang", "source", F.lit("pair").alias("part"), "item", "value", "rank").unionByName(over)


def _pair_gaps(groups: DataFrame, shares: DataFrame) -> DataFrame:
    """Sum of gaps over all kept terms for every two sources (``source``, ``item``) of a language.

    Most terms are missing in one source or both, where their share is the
    same for all of them.  So the sum starts as if both used none, is corrected for what
    each one uses by itself, by how often a share occurs, and then for the terms that both use.
    """
    a, b = groups.alias("a"), groups.alias("b")
    own, other = F.col("a.rest"), F.col("b.rest")
    differ = (F.col("a.lang") == F.col("b.lang")) & (F.col("a.source") != F.col("b.source"))
    named = lambda value: (F.col("a.lang").alias("lang"), F.col("a.source").alias("source"), F.col("b.source").alias("item"), value.alias("value"))
    parts = a.join(b, differ).select(*named(F.col("a.terms") * _gap(own, other)))
    used = stored(shares.groupBy("lang", "source", "p").agg(F.count("*").alias("times")).join(groups.select("lang", "source", "rest"), ["lang", "source"]), "used")
    parts = parts.unionByName(
        used.alias("a").join(b, differ).select(*named(F.col("times") * (_gap(F.col("a.p"), other) - _gap(own, other))))
    ).unionByName(
        a.join(used.alias("b"), differ).select(*named(F.col("times") * (_gap(own, F.col("b.p")) - _gap(own, other))))
    )
    rows = shares.join(groups.select("lang", "source", "rest"), ["lang", "source"])
    p, q = F.col("a.p"), F.col("b.p")
    both = rows.alias("a").join(rows.alias("b"), differ & (F.col("a.term") == F.col("b.term")))
    parts = parts.unionByName(both.select(*named(_gap(p, q) - _gap(p, other) - _gap(own, q) + _gap(own, other))))
    return parts.groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))
