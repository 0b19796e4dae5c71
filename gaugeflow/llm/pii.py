"""Personal data: plain rules, and identifiers that bootstrapped contexts reveal.

Rules find e-mail addresses, IP addresses, card numbers and phone numbers.
These are the seeds of a bootstrap over all texts: the words around a seed are
lexical patterns, and each pattern is scored by how much of what it surrounds
is already known.  Digit-rich tokens in trusted patterns become known in turn,
which can raise further patterns.  Patterns and instances form one graph that
Spark scores in a few rounds of joins; the texts are read once.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugeflow.llm.frames import stored

KINDS = ("email", "ip", "card", "phone", "id")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
DIGITS = re.compile(r"[0-9]+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
#: The bootstrap may find tokens, between white space or these signs, with at least so many digits.
AROUND = frozenset(" \t\n\r\v\f|\"'=:;,<>")
LEAST_DIGITS = 7


def luhn(digits: str) -> bool:
    total = sum(map(int, digits[-1::-2]))
    return (total + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])) % 10 == 0


def plain_digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def rule_spans(text: str) -> list[tuple[int, int, int]]:
    """(start, kind number, end) of all rule matches, in that order; matches of a kind do not overlap."""
    found, end, at = [], 0, text.find("@")
    while at >= 0:
        if domain := DOMAIN.match(text, at + 1):
            start = at
            while start > end and (text[start - 1] in "._%+-" or text[start - 1].isascii() and text[start - 1].isalnum()):
                start -= 1
            if start < at:
                end = domain.end()
                found.append((start, 0, end))
        at = text.find("@", max(at + 1, end))
    for m in IP.finditer(text):
        if all(len(part.lstrip("0")) <= 3 and int(part[-3:]) <= 255 for part in m.group().split(".")):
            found.append((m.start(), 1, m.end()))
    for m in CARD.finditer(text):
        if m.end() - m.start() >= 14 and 14 <= len(digits := plain_digits(m.group())) <= 19 and luhn(digits):
            found.append((m.start(), 2, m.end()))
    for m in PHONE.finditer(text):
        if 10 <= len(plain_digits(m.group())) <= 15:
            found.append((m.start(), 3, m.end()))
    return sorted(found)


def digit_tokens(text: str, taken: list[tuple[int, int, int]]) -> Iterator[tuple[int, int]]:
    """Spans of tokens with at least ``LEAST_DIGITS`` digits that touch none of the ``taken`` spans."""
    end, at, reach = 0, 0, 0
    for m in DIGITS.finditer(text):
        if m.start() < end:
            continue
        start, limit, end = m.start(), end, m.end()
        while start > limit and text[start - 1] not in AROUND:
            start -= 1
        while end < len(text) and text[end] not in AROUND:
            end += 1
        while at < len(taken) and taken[at][0] < end:
            reach = max(reach, taken[at][2])
            at += 1
        if reach <= start and len(plain_digits(text[start:end])) >= LEAST_DIGITS:
            yield start, start + len(text[start:end].rstrip(".!?)"))


def instance(text: str) -> str:
    return hashlib.md5(text.lower().encode("utf-8", "replace")).hexdigest()[:16]


def contexts(text: str, start: int, end: int) -> list[str]:
    """Lexical patterns around a span: the word before it, the two before it, and the words on both sides."""
    before = text[max(0, start - 120) : start].lower().split()[-2:]
    after = text[end : end + 60].lower().split()[:1]
    found = [f"{before[-1]} _"] if before else []
    if len(before) == 2:
        found.append(f"{before[0]} {before[1]} _")
    if before and after:
        found.append(f"{before[-1]} _ {after[0]}")
    return found


def _mentions(docs: DataFrame) -> DataFrame:
    """Per row its rule spans and, with their contexts, all tokens that are known or could be found."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 40
        for batch in batches:
            spans, mentions, numbers = [], [], []
            for text in batch.column(1):
                text = text.as_py() or ""
                rules = rule_spans(text)
                around = [(s, e, instance(text[s:e]), True, contexts(text, s, e)) for s, _, e in rules]
                around += [(s, e, instance(text[s:e]), False, contexts(text, s, e)) for s, e in digit_tokens(text, rules)]
                spans.append([{"start": s, "kind": k, "end": e} for s, k, e in rules])
                mentions.append([dict(zip(("start", "end", "instance", "known", "patterns"), a)) for a in around])
                numbers.append(number)
                number += 1
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(numbers, pa.int64()), pa.array(spans, kinds[0]), pa.array(mentions, kinds[1])], ["doc_id", "row", "rules", "mentions"])

    kinds = (
        pa.list_(pa.struct([("start", pa.int64()), ("kind", pa.int32()), ("end", pa.int64())])),
        pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64()), ("instance", pa.string()), ("known", pa.bool_()), ("patterns", pa.list_(pa.string()))])),
    )
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        run,
        "doc_id long, row long, rules array<struct<start long, kind int, end long>>, "
        "mentions array<struct<start long, end long, instance string, known boolean, patterns array<string>>>",
    )


def trusted_patterns(graph: DataFrame, rounds: int = 3, least: float = 0.8, support: int = 5) -> DataFrame:
    """Patterns whose instances are known to a share of at least ``least``, of ``support`` instances or more.

    ``graph`` has distinct (``pattern``, ``instance``, ``known``) links.  In each
    round a pattern scores the mean of its instances' scores, and an unknown
    instance the mean of its patterns' scores, as far as those are trusted.
    """
    links = graph.withColumn("score", F.col("known").cast("double"))
    for last in [False] * (rounds - 1) + [True]:
        patterns = (
            links.groupBy("pattern").agg(F.avg("score").alias("trust"), F.sum("score").alias("held"))
            .where((F.col("trust") >= least) & (F.col("held") >= support))
        )
        if last:
            return patterns.select("pattern", "trust")
        scored = (
            graph.where("not known").join(patterns, "pattern", "left").groupBy("instance")
            .agg(F.avg(F.coalesce("trust", F.lit(0.0))).alias("found"))
        )
        links = stored(
            graph.join(scored, "instance", "left").select(
                "pattern", "instance", "known", F.when(F.col("known"), 1.0).otherwise(F.coalesce("found", F.lit(0.0))).alias("score")
            ),
            "links",
        )


def _written(spans: str) -> F.Column:
    kinds = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", kinds[s["kind"]], s["start"], s["end"])), ",")


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Counts and spans of personal data in every row of ``docs`` (``doc_id``, ``text``).

    Returns ``doc_id``, a count per rule kind, ``base_sha256`` over the rule
    spans, ``spans`` (all, as kind:start:end in code points) and ``n_id``, the number
    that only context revealed.  A null text counts as empty; repeated rows give a row each.
    """
    rows = stored(_mentions(docs), "mentions")
    mentions = rows.select("row", F.explode("mentions").alias("m")).select("row", "m.*")
    graph = stored(
        mentions.select(F.explode("patterns").alias("pattern"), "instance", "known")
        .groupBy("pattern", "instance").agg(F.max("known").alias("known")),
        "graph",
    )
    found = (
        mentions.where("not known").select("row", "start", "end", F.explode("patterns").alias("pattern"))
        .join(trusted_patterns(graph), "pattern", "left_semi")
        .groupBy("row")
        .agg(F.collect_set(F.struct("start", F.lit(4).alias("kind"), "end")).alias("more"))
    )
    count = lambda kind: F.size(F.filter("rules", lambda s: s["kind"] == kind)).cast("long")
    every = F.array_sort(F.concat("rules", F.coalesce("more", F.expr("array()").cast(rows.schema["rules"].dataType))))
    return rows.join(found, "row", "left").withColumn("every", every).select(
        "doc_id",
        *[count(i).alias(f"n_{kind}") for i, kind in enumerate(KINDS[:4])],
        F.sha2(_written("rules").cast("binary"), 256).alias("base_sha256"),
        _written("every").alias("spans"),
        (F.size("every") - F.size("rules")).cast("long").alias("n_id"),
    )
