"""Pack whole documents into as few fixed windows as possible, with certified bin counts.

Documents longer than a window are cut into full windows behind a shorter first
piece.  What remains is bin packing: documents are dealt to groups of bounded
size, and each group packs its own by best fit, the longest first.  A group
whose number of windows equals a lower bound from dual-feasible functions is
provably packed as well as it can be, and gives away only its emptiest window.
Groups with a gap keep their full windows and exchange the documents of all others,
which are dealt anew and packed again for as long as that saves windows.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugeflow.llm.frames import row_slices, stored

WINDOW = 1024
END_ID = 2
#: Documents that are packed together. Only their lengths are held, so a group takes a few megabytes.
GROUP = 1 << 16
#: How byte-level tokenizers split a text before merging bytes.
PATTERN = r"""'(?:[sdmt]|ll|ve|re)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s"""


def letter_bytes() -> dict[str, int]:
    """The byte behind each letter of a byte-level vocabulary: printable bytes stand for themselves, the others follow from 256 on."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    moved = sorted(set(range(256)) - set(plain))
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(moved)}


class ByteEncoder:
    """Token ids of texts for a byte-level BPE tokenizer file.

    The vocabulary is handed to tiktoken, which gives the same ids in a fifth of
    the time, if its ids follow the order of its merges; other files are read by ``tokenizers``.
    """

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        vocabulary, merges = spec["model"]["vocab"], spec["model"]["merges"]
        special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        made = [vocabulary["".join(m.split(" ") if isinstance(m, str) else m)] for m in merges]
        byte_level = {"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}
        plain = spec["normalizer"] is None and byte_level.items() <= (spec["pre_tokenizer"] or {}).items()
        if plain and made == list(range(256, 256 + len(merges))) and all(t["special"] for t in spec["added_tokens"]):
            import tiktoken

            letters = letter_bytes()
            ranks = {bytes(map(letters.__getitem__, token)): i for token, i in vocabulary.items() if token not in special}
            fast = tiktoken.Encoding("file", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens=special)
            self.encode = lambda text: fast.encode_to_numpy(text, allowed_special="all")
        else:
            from tokenizers import Tokenizer

            slow = Tokenizer.from_file(path)
            self.encode = lambda text: np.array(slow.encode(text, add_special_tokens=False).ids, np.uint32)


def best_fit_decreasing(sizes: np.ndarray, window: int = WINDOW) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Window and offset of every size (1 to ``window``), and the room left in each window."""
    bins, offsets = np.empty(len(sizes), np.int64), np.empty(len(sizes), np.int64)
    by_room: list[list[int]] = [[] for _ in range(window + 1)]
    rooms: list[int] = []
    open_rooms = 0  # bit r is set if a window has room r left
    order = np.argsort(-sizes, kind="stable")
    for i, size in zip(order.tolist(), sizes[order].tolist()):
        if fitting := open_rooms >> size:
            room = size + (fitting & -fitting).bit_length() - 1
            chosen = by_room[room].pop()
            if not by_room[room]:
                open_rooms ^= 1 << room
        else:
            room, chosen = window, len(rooms)
            rooms.append(window)
        bins[i], offsets[i] = chosen, window - room
        rooms[chosen] = left = room - size
        if left:
            by_room[left].append(chosen)
            open_rooms |= 1 << left
    return bins, offsets, np.array(rooms, np.int64)


def fewest_windows(sizes: np.ndarray, window: int = WINDOW, steps: int = 24) -> int:
    """A number of windows that no packing of ``sizes`` can go below.

    A dual-feasible function maps sizes so that whatever fits a window still
    does; the mapped total is then a bound.  The first function drops sizes
    below a limit and rounds their complements up to a window.  The second
    rounds sizes to multiples of a ``k``-th.  All pairs are tried, exactly.
    """
    counts = np.bincount(sizes, minlength=window + 1)
    held = np.flatnonzero(counts)
    counts, best = counts[held], -(-int(sizes.sum()) // window)
    limits = np.arange(window // 2 + 1)[:, None]
    mapped = np.where(held > window - limits, window, np.where(held < limits, 0, held))
    best = max(best, *(-(-int(t) // window) for t in mapped @ counts))
    for k in range(1, steps):
        whole = (k + 1) * mapped % window == 0
        rounded = np.where(whole, k * mapped, (k + 1) * mapped // window * window)
        best = max(best, *(-(-int(t) // (k * window)) for t in rounded @ counts))
    return best


def _tokenised(docs: DataFrame, tokenizer: str | None, window: int) -> DataFrame:
    """One row per document: a unique ``row``, all its ``ids``, the ``rest`` its full windows leave, and the ``full`` sequence id of the first of those."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = ByteEncoder(tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
        row = TaskContext.get().partitionId() << 40
        full = -1 - row
        for batch in batches:
            for first, last in row_slices(batch.column(1)):
                part, out = batch.slice(first, last - first), []
                for text in part.column(1).to_pylist():
                    ids = np.append(encoder.encode((text or b"").decode("utf-8", "replace")), np.uint32(END_ID))
                    out.append((row, len(ids) % window, full, ids.tobytes()))
                    row, full = row + 1, full - len(ids) // window
                columns = [pa.array(c, t) for c, t in zip(zip(*out), (pa.int64(), pa.int64(), pa.int64(), pa.binary()))]
                yield pa.RecordBatch.from_arrays([part.column(0), *columns], ["doc_id", "row", "rest", "full", "ids"])

    source = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary"))
    return source.mapInArrow(run, "doc_id long, row long, rest long, full long, ids binary")


def place(sizes: DataFrame, window: int = WINDOW, group: int = GROUP) -> DataFrame:
    """Window (``sequence_id``, 0 or more) and ``offset`` of every ``row`` with a ``rest`` of 1 to ``window``.

    Rows are dealt to groups of about ``group`` by hash.  ``row`` must be unique.
    """

    def pack_group(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        found = rows["rest"].to_numpy()
        bins, offsets, rooms = best_fit_decreasing(found, window)
        settled = rooms == 0
        if len(rooms) == fewest_windows(found, window):
            # The bound is rounded up, so the emptiest window may still be shared with another group.
            settled |= np.arange(len(rooms)) != np.argmax(rooms)
        own = (turn << 54) + (int(key[0]) << 24)
        return pd.DataFrame(
            {"row": rows["row"], "rest": found, "sequence_id": own + bins, "offset": offsets, "settled": settled[bins]}
        )

    done, turn, loose = [], 0, sizes
    before = None  # what the loose rows take so far, and in how many windows
    while True:
        groups = -(-loose.count() // group)
        dealt = loose.select("row", "rest", F.pmod(F.xxhash64(F.lit(turn), "row"), F.lit(max(1, groups))).alias("group"))
        packed = dealt.groupBy("group").applyInPandas(pack_group, "row long, rest long, sequence_id long, offset long, settled boolean")
        packed = stored(packed, f"packed{turn}")
        windows = packed.where("offset = 0").count()
        if before and windows >= before[1]:
            done.append(before[0])
            break
        loose = packed.where("not settled")
        if groups < 2 or loose.isEmpty():
            done.append(packed)
            break
        done.append(packed.where("settled"))
        before = loose, loose.where("offset = 0").count()
        turn += 1
    placed = done[0]
    for more in done[1:]:
        placed = placed.unionByName(more)
    return placed.select("row", "sequence_id", "offset")


def pack_whole(docs: DataFrame, tokenizer: str | None = None, window: int = WINDOW, group: int = GROUP) -> DataFrame:
    """Pieces of all ``docs`` (``doc_id``, ``text``) in as few windows of ``window`` tokens as best fit finds.

    ``tokenizer`` is the path of a byte-level tokenizer file readable by every
    executor; by default ``byte_bpe_50k.json`` in the folder that ``TOKENIZER_DIR`` names there.
    Only documents longer than a window are cut.  Returns per piece ``doc_id``, ``piece`` (from 0), ``start`` (its
    document's tokens before it), ``length``, ``ids`` (little-endian unsigned 32-bit), ``sequence_id`` and
    ``offset`` there.  A null or empty text is just its end id; null and repeated ``doc_id`` values are packed like others.
    """
    # Half of the ids' bytes are zero, which this codec makes more of.
    tokens = stored(_tokenised(docs, tokenizer, window), "tokens", compression="zstd")
    placed = place(tokens.where("rest > 0").select("row", "rest"), window, group)
    size, rest = F.length("ids") / 4, F.col("rest")
    whole = F.transform(
        F.sequence(F.lit(0), F.floor(size / window).cast("int")),
        lambda k: F.struct((rest + (k - 1) * window).alias("start"), F.lit(window).cast("long").alias("length"), (F.col("full") - k + 1).alias("sequence_id"), F.lit(0).cast("long").alias("offset")),
    )
    first = F.struct(F.lit(0).cast("long").alias("start"), rest.alias("length"), "sequence_id", "offset")
    # The entry for k = 0 stands for the first, shorter piece; a document of full windows has none.
    pieces = F.transform(whole, lambda p, i: F.when(i == 0, first).otherwise(p))
    pieces = F.when(rest > 0, pieces).otherwise(F.slice(pieces, F.lit(2), F.size(pieces)))
    cut = tokens.join(placed, "row", "left").select("doc_id", "ids", F.posexplode(pieces).alias("piece", "p"))
    ids = F.substring("ids", (F.col("p.start") * 4 + 1).cast("int"), (F.col("p.length") * 4).cast("int"))
    return cut.select("doc_id", "piece", "p.start", "p.length", ids.alias("ids"), "p.sequence_id", "p.offset")
