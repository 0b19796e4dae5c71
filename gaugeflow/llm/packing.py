"""Pack tokenised documents into fixed windows by the sum-of-squares rule.

A document is tokenised whole and ends with an end id.  Full windows are cut
off its front; what remains goes, in one piece, to the open window whose
choice leaves the smallest sum of squared counts of equally filled open
windows.  That keeps fill levels varied, so a fitting gap is usually at hand.
Each task packs its own documents.  Windows still open at its end are closed
by cutting: the emptiest are dissolved to fill the fullest, and the last
remainder is cut into sequences whose lengths are powers of two, which need no padding.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from itertools import chain
from unicodedata import category, normalize

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugeflow.llm.bestfit import letter_bytes
from gaugeflow.llm.frames import row_slices

WINDOW = 4096
END_ID = 2
#: Open windows that a task holds before it closes them by cutting.
MOST_OPEN = 1024
#: Bytes of text that are tokenised together. The more there are, the more often a word repeats.
TOGETHER = 1 << 23
#: How tokenizers of the known kind prepare texts and split them into pieces.
PIECES = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
NORMALIZER = {
    "type": "Sequence",
    "normalizers": [{"type": "NFC"}, {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "}, {"type": "Lowercase"}],
}
PRE_TOKENIZER = {
    "type": "Sequence",
    "pretokenizers": [
        {"type": "Split", "pattern": {"Regex": PIECES}, "behavior": "Removed", "invert": True},
        {"type": "ByteLevel", "add_prefix_space": False, "trim_offsets": True, "use_regex": False},
    ],
}


class WordEncoder:
    """Token ids of texts for a tokenizer that drops white space and ignores letter case.

    Such a tokenizer treats each white-space separated word by itself, so only
    the distinct words of a call are encoded, and their ids are laid out text by
    text.  The vocabulary is handed to tiktoken if the file is of the known kind
    and its ids follow the order of its merges; other files are read by ``tokenizers``.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.fast = None
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        model = spec["model"]
        made = [model["vocab"]["".join(m.split(" ") if isinstance(m, str) else m)] for m in model["merges"]]
        kind = spec["normalizer"], spec["pre_tokenizer"], model.get("end_of_word_suffix"), all("<|" in t["content"] for t in spec["added_tokens"])
        if kind == (NORMALIZER, PRE_TOKENIZER, "</w>", True) and made == list(range(512, 512 + len(made))):
            import regex
            import tiktoken

            # No word holds a space, so that byte can stand for the end of a piece.
            letters = {letter: bytes([b]) for letter, b in letter_bytes().items() if b != 32}
            ranks = {}
            for token, i in model["vocab"].items():
                own = token.removesuffix("</w>")
                if letters.keys() >= set(own):
                    ranks[b"".join(map(letters.__getitem__, own)) + b" " * (own != token)] = i
            self.fast = tiktoken.Encoding("file", pat_str="[^ ]+ ", mergeable_ranks=ranks, special_tokens={})
            self.pieces, self.stop = regex.compile(PIECES + r"|\n").findall, ranks[b"\n "]

    def _encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """An array that holds the ids of all ``words``, and where those of each start and how many they are."""
        if self.fast:
            # The tokenizer may know letters that Python doesn't know yet.
            unknown = {c for c in set("".join(words)) if category(c) == "Cn"}
            slow = [i for i, w in enumerate(words) if "<|" in w or unknown and not unknown.isdisjoint(w)]
            rest = words.copy()
            for i in slow:
                rest[i] = ""
            # Lower-casing would give a capital sigma at the end of a word its final form.
            text = normalize("NFC", "\n".join(rest)).replace("\u03a3", "\u03c3").lower()
            ids = self.fast.encode_to_numpy(" ".join(self.pieces(text + "\n")) + " ")
            stops = np.flatnonzero(ids == self.stop)
            starts = np.append(0, stops[:-1] + 1)
            lengths = stops - starts
        else:
            slow, ids = list(range(len(words))), np.empty(0, np.uint32)
            starts, lengths = np.zeros((2, len(words)), np.int64)
        if slow:
            found = [self.tokenizer.encode(words[i], add_special_tokens=False).ids for i in slow]
            lengths[slow] = [len(f) for f in found]
            starts[slow] = len(ids) + np.cumsum(lengths[slow]) - lengths[slow]
            ids = np.append(ids, np.fromiter(chain.from_iterable(found), np.uint32))
        return ids, starts, lengths

    def encode(self, texts: list[bytes]) -> list[np.ndarray]:
        """One array of ids per text."""
        raw = pa.array(texts, pa.binary()).cast(pa.string(), safe=False)
        # Special tokens are written in lower case, so only texts without them may be folded.
        split = pc.ascii_split_whitespace(pc.if_else(pc.match_substring(raw, "<|"), raw, pc.ascii_lower(raw)))
        words = split.flatten().dictionary_encode()
        distinct = pa.ListArray.from_arrays(pa.array([0, len(words.dictionary)], pa.int32()), words.dictionary.cast(pa.binary()))
        joined = pc.binary_join(distinct, b"\n")[0].as_py().decode("utf-8", "replace")
        ids, starts, lengths = self._encode_words(joined.split("\n"))
        at = words.indices.to_numpy()
        starts, lengths = starts[at], lengths[at]
        ends = np.append(0, np.cumsum(lengths))
        ids = ids[np.repeat(starts - ends[:-1], lengths) + np.arange(ends[-1])]
        return np.split(ids, ends[split.offsets.to_numpy()[1:-1]])


class Packer:
    """Places pieces (document row, start, ids) into windows and yields them when their window closes."""

    def __init__(self, first: int, window: int = WINDOW):
        self.window, self.next = window, first
        self.counts = np.zeros(window + 1, np.int64)
        self.open: list[list[list]] = [[] for _ in range(window)]

    def _emit(self, pieces: list) -> Iterator[tuple]:
        offset = 0
        for doc, start, ids in pieces:
            yield (*doc, start, len(ids), ids.tobytes(), self.next, offset)
            offset += len(ids)
        self.next += 1

    def add(self, doc: tuple, ids: np.ndarray) -> Iterator[tuple]:
        size, at = self.window, 0
        while len(ids) - at >= size:
            yield from self._emit([(doc, at, ids[at : at + size])])
            at += size
        rest = len(ids) - at
        if not rest:
            return
        levels = np.flatnonzero(self.counts[: size - rest + 1])
        after = np.append(levels, 0) + rest
        growth = np.where(after < size, 2 * self.counts[after] + 1, 0)
        growth[:-1] -= 2 * self.counts[levels] - 1
        best = len(growth) - 1 - int(np.argmin(growth[::-1]))
        if best < len(levels):
            level = int(levels[best])
            pieces = self.open[level].pop()
            self.counts[level] -= 1
        else:
            level, pieces = 0, []
        # A copy, or the end of a long document would keep all of its ids in memory.
        pieces.append((doc, at, ids[at:].copy() if at else ids))
        level += rest
        if level == size:
            yield from self._emit(pieces)
            return
        self.open[level].append(pieces)
        self.counts[level] += 1
        if self.counts.sum() > MOST_OPEN:
            yield from self.close()

    def close(self) -> Iterator[tuple]:
        """Close all open windows, cutting pieces so that none needs padding."""
        full = [pieces for level in reversed(self.open) for pieces in level]
        loose: list = []
        self.open, self.counts = [[] for _ in range(self.window)], np.zeros(self.window + 1, np.int64)

        def take(n: int) -> Iterator[tuple]:
            while n:
                doc, start, ids = loose.pop()
                if len(ids) > n:
                    loose.append((doc, start + n, ids[n:]))
                    ids = ids[:n]
                n -= len(ids)
                yield doc, start, ids

        while full:
            pieces = full.pop(0)
            gap = self.window - sum(len(p[2]) for p in pieces)
            held = sum(len(p[2]) for p in loose)
            while held < gap and full:
                more = full.pop()
                held += sum(len(p[2]) for p in more)
                loose.extend(reversed(more))
            if held < gap:
                loose.extend(reversed(pieces))
                break
            yield from self._emit([*pieces, *take(gap)])
        held = sum(len(p[2]) for p in loose)
        while held:
            n = min(self.window, 1 << (held.bit_length() - 1))
            yield from self._emit(list(take(n)))
            held -= n


def pack(docs: DataFrame, tokenizer: str | None = None, window: int = WINDOW) -> DataFrame:
    """Pieces of all ``docs`` (``doc_id``, ``text``) in windows of ``window`` tokens.

    ``tokenizer`` is the path of a word-level tokenizer file readable by every
    executor; by default ``word_bpe_49k.json`` in the folder that ``TOKENIZER_DIR``
    names there.  Returns per piece ``doc_id``, ``start`` (its document's
    tokens before it), ``length``, ``ids`` (little-endian unsigned 32-bit),
    ``doc_tokens``, ``sequence_id`` and ``offset`` there.  A null or blank text is
    just its end id; null and repeated ``doc_id`` values are packed like others.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
        encoder, packer = WordEncoder(path), Packer(TaskContext.get().partitionId() << 40, window)
        rows: list[tuple] = []
        held = 0

        def flush() -> pa.RecordBatch:
            columns = [pa.array(c, t) for c, t in zip(zip(*rows), kinds)]
            rows.clear()
            return pa.RecordBatch.from_arrays(columns, names)

        for batch in batches:
            for first, last in row_slices(batch.column(1), TOGETHER):
                texts = batch.column(1).slice(first, last - first).fill_null(b"").to_pylist()
                for doc_id, ids in zip(batch.column(0).slice(first, last - first).to_pylist(), encoder.encode(texts)):
                    ids = np.append(ids, np.uint32(END_ID))
                    for row in packer.add((doc_id, len(ids)), ids):
                        rows.append(row)
                        held += row[3]
                if held > 1 << 20:
                    yield flush()
                    held = 0
        rows.extend(packer.close())
        if rows:
            yield flush()

    names = ["doc_id", "doc_tokens", "start", "length", "ids", "sequence_id", "offset"]
    kinds = [pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64()]
    out = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary")).mapInArrow(
        run, "doc_id long, doc_tokens long, start long, length long, ids binary, sequence_id long, offset long"
    )
    return out.select("doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset")
