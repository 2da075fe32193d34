"""Find passages of benchmark items in documents.

Words are runs of letters, digits and non-ASCII characters, with A-Z as a-z. A
window is ``window`` consecutive words of an item; an item of fewer words is one
window. All windows form one Aho-Corasick automaton, which reads each text once.
Hits are mapped back to character spans of the original text.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paysift.llm.words import utf8

#: Lower-case letters, digits and all non-ASCII bytes stay; A-Z become a-z; the rest separates.
NORMAL = bytes(
    c if c > 127 or chr(c).isdigit() or "a" <= chr(c) <= "z" else ord(chr(c).lower()) if "A" <= chr(c) <= "Z" else 32
    for c in range(256)
)

#: Characters of benchmark texts that one automaton holds; it needs about a kilobyte for each.
AUTOMATON_CHARS = 500_000

_automata: dict[tuple, ahocorasick.Automaton | None] = {}


def _automaton(items: tuple[tuple[int | None, str], ...], window: int) -> ahocorasick.Automaton | None:
    """Built once in each Python worker; the value of a window is its length and its items."""
    if (items, window) not in _automata:
        windows: dict[str, tuple[int, set]] = {}
        for item, text in items:
            words = text.encode().translate(NORMAL).decode().split(" ")
            words = [w for w in words if w]
            for i in range(max(len(words) - window + 1, min(len(words), 1))):
                piece = words[i : i + window]
                windows.setdefault(f" {' '.join(piece)} ", (len(piece), set()))[1].add(item)
        found = ahocorasick.Automaton()
        for text, value in windows.items():
            found.add_word(text, value)
        found.make_automaton()
        _automata.clear()
        _automata[items, window] = found if windows else None
    return _automata[items, window]


def benchmark_hits(documents: DataFrame, benchmark: DataFrame, window: int = 10) -> DataFrame:
    """doc_id, n_words, n_hit, item_ids and spans (start, end in characters) for every input row.

    ``n_hit`` counts words inside any occurrence of a window; ``item_ids`` are the
    distinct items found. NULL texts have no words. Items without words are never
    found; an item without id still marks words. A benchmark larger than one
    automaton is searched in blocks, whose hits are then united.
    """
    items = benchmark.select(F.col("item_id").cast("long"), F.coalesce(F.col("text").cast("string"), F.lit("")))
    blocks, chars = [[]], 0
    for item, text in items.distinct().sort(*items.columns).toLocalIterator():
        if blocks[-1] and chars + len(text) > AUTOMATON_CHARS:
            blocks, chars = [*blocks, []], 0
        blocks[-1].append((item, text))
        chars += len(text)
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    blocks = [tuple(block) for block in blocks]

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = utf8(batch["text"])
            bounds = list(pairwise(offsets.tolist()))
            hits = [[] for _ in range(batch.num_rows)]
            items = [set() for _ in hits]
            words = []
            for block in blocks:
                automaton = _automaton(block, window)
                for row, (low, high) in enumerate(bounds):
                    split = data[low:high].tobytes().translate(NORMAL).split(b" ")
                    plain = b" ".join([b"", *filter(None, split), b""]).decode()
                    if len(words) <= row:
                        words.append(max(plain.count(" ") - 1, 0))
                    for end, (size, held) in automaton.iter(plain) if automaton else ():
                        hits[row].append((end, size))
                        items[row] |= held
            rows = [_spans(data[low:high].tobytes() if found else b"", found) for (low, high), found in zip(bounds, hits, strict=True)]
            yield pa.RecordBatch.from_arrays([
                batch["doc_id"], pa.array(words, pa.int64()), pa.array([n for n, _ in rows], pa.int64()),
                pa.array([sorted(found - {None}) for found in items], pa.list_(pa.int64())),
                pa.array([spans for _, spans in rows], pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))),
            ], ["doc_id", "n_words", "n_hit", "item_ids", "spans"])

    return texts.mapInArrow(
        scan, "doc_id long, n_words long, n_hit long, item_ids array<long>, spans array<struct<start: long, end: long>>"
    )


def _spans(text: bytes, hits: list[tuple[int, int]]) -> tuple[int, list[dict]]:
    """Hit words and their character spans in the original; hits are ends in the plain text and word counts."""
    if not hits:
        return 0, []
    plain = np.frombuffer(text.translate(NORMAL), np.uint8) != 32
    edge = np.flatnonzero(np.diff(np.concatenate(([False], plain, [False]))))
    starts, ends = edge[::2], edge[1::2]
    # characters, without their continuation bytes, up to the end of each word and its separator
    lead = np.concatenate(([0], np.cumsum((np.frombuffer(text, np.uint8) & 0xC0) != 0x80)))
    close = np.cumsum(lead[ends] - lead[starts] + 1)
    change = np.zeros(len(starts) + 1, np.int64)
    for end, size in set(hits):
        last = int(np.searchsorted(close, end))
        change[last - size + 1] += 1
        change[last + 1] -= 1
    hit = np.cumsum(change[:-1]) > 0
    runs = np.flatnonzero(np.diff(np.concatenate(([False], hit, [False]))))
    return int(hit.sum()), [
        {"start": int(lead[starts[a]]), "end": int(lead[ends[b - 1]])} for a, b in zip(runs[::2], runs[1::2], strict=True)
    ]
