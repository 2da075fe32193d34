"""Remove word passages that an earlier document already holds.

A window is ``window`` consecutive words of one document. Every word covered by
a window whose word sequence also starts in a document with a smaller doc_id is
removed; windows are judged on the input texts.

Method: recompression. Rounds give names to runs of equal words and to pairs of
neighbours, the same name for the same words everywhere, so that equal passages
consist of equal names inside. Documents lie in parts by doc_id range. Each part
asks which of its names another part holds; only windows made of such names can
repeat, and for those the parts ask which windows an earlier part holds. What
travels is eight bytes for each distinct name or window of a part, so a passage
that a third of all documents share costs one entry for each part.
"""

from __future__ import annotations

import math
from itertools import compress

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paysift.llm.words import hash_windows, hash_words, mix64, utf8, word_bounds

#: Text bytes that one part holds on average; a task needs about 30 times as much memory.
PART_BYTES = 8 << 20

_KEYS = "to int, part int, keys binary"


def remove_repeats(documents: DataFrame, window: int = 13, part_bytes: int = PART_BYTES) -> DataFrame:
    """doc_id, n_words, n_removed and the kept words joined by one space, per input row.

    NULL and empty texts have no words and come back empty. Of rows that share a
    doc_id none is earlier than the other; rows without doc_id come before all.
    Other columns are ignored.
    """
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = math.ceil(size / part_bytes) or 1
    shares = [i / parts for i in range(1, parts)]
    cuts = texts.agg(F.percentile_approx("doc_id", shares, 100 * parts)).first()[0] if shares else None
    cuts = np.array(cuts if cuts is not None else [], np.int64)

    @F.pandas_udf("int")
    def part_of(ids: pd.Series) -> pd.Series:
        known = np.searchsorted(cuts, ids.fillna(0).to_numpy(np.int64), "left")
        return pd.Series(np.where(ids.isna(), 0, known).astype(np.int32))

    texts = texts.withColumn("part", part_of("doc_id"))

    def names(table: pa.Table) -> pa.Table:
        words, _ = _words(table)
        return _ask(table, recompress(words)[0], parts)

    def windows(table: pa.Table, shared: pa.Table) -> pa.Table:
        if not table.num_rows:
            return _ask(table, np.zeros(0, np.uint64), parts)
        words, first = _words(table)
        named, low, high = recompress(words)
        alone = ~_among(named, _keys(shared))
        return _ask(table, hash_windows(words, window)[_may_repeat(first, low[alone], high[alone], window)], parts)

    def cut(table: pa.Table, repeated: pa.Table) -> pa.Table:
        return _cut(table, _keys(repeated), window)

    by_part = texts.groupBy("part")
    shared = by_part.applyInArrow(names, _KEYS).groupBy("to").applyInArrow(_held_elsewhere, _KEYS)
    asked = by_part.cogroup(shared.groupBy("part")).applyInArrow(windows, _KEYS)
    repeated = asked.groupBy("to").applyInArrow(_held_earlier, _KEYS)
    return by_part.cogroup(repeated.groupBy("part")).applyInArrow(
        cut, "doc_id long, n_words long, n_removed long, text string"
    )


def recompress(names: np.ndarray, rounds: int = 2) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Names after some rounds, and for each the range of words that decides it.

    Wherever that whole range of words occurs, the same name stands at the same place.
    """
    low = np.arange(len(names))
    high = low + 1
    for turn in range(rounds if len(names) else 0):
        if turn == 0:  # runs: a name and its count become one name
            first = np.flatnonzero(np.concatenate(([True], names[1:] != names[:-1])))
            last = np.append(first[1:], len(names)) - 1
            count = (last - first + 1).astype(np.uint64)
            named = np.where(count > 1, mix64(names[first] + count), names[first])
            names, low, high = named, _before(low, first), _after(high, last)
        # pairs: half of all names open a pair, the others close one
        opens = (mix64(names + np.uint64(turn)) & np.uint64(1)).astype(bool)
        pair = np.zeros(len(names), bool)
        pair[:-1] = opens[:-1] & ~opens[1:]
        second = np.zeros(len(names), bool)
        second[1:] = pair[:-1]
        alone = ~pair & ~second
        begin = np.where(alone & ~opens, _before(low, np.arange(len(low))), low)
        end = np.where(alone & opens, _after(high, np.arange(len(high))), high)
        follower = np.append(names[1:], names[:1])
        names = np.where(pair, mix64(names * np.uint64(3) + follower), names)[~second]
        end = np.where(pair, np.append(end[1:], end[:1]), end)
        low, high = begin[~second], end[~second]
    return names, low, high


def _before(low: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Where the neighbour before each place begins; before the first, nothing is known."""
    return np.where(at > 0, low[at - 1], -1)


def _after(high: np.ndarray, at: np.ndarray) -> np.ndarray:
    known = at + 1 < len(high)
    return np.where(known, high[np.where(known, at + 1, 0)], len(high) + int(high[-1]) if len(high) else 0)


def _may_repeat(first: np.ndarray, low: np.ndarray, high: np.ndarray, window: int) -> np.ndarray:
    """Start words of windows that lie in one row and hold no range [low, high) of a name that is alone."""
    total = int(first[-1])
    inside = np.zeros(max(total - window + 1, 0) + 1, np.int64)
    fits = (low >= 0) & (high <= total) & (high - low <= window)
    np.add.at(inside, np.maximum(high[fits] - window, 0), 1)
    np.add.at(inside, np.minimum(low[fits] + 1, len(inside) - 1), -1)
    free = np.cumsum(inside[:-1]) == 0
    return np.flatnonzero(free & _whole(first, window))


def _whole(first: np.ndarray, window: int) -> np.ndarray:
    """For each place a window could start: whether it ends in the same row."""
    rest = np.repeat(first[1:], np.diff(first)) - np.arange(int(first[-1]))
    return rest[: max(int(first[-1]) - window + 1, 0)] >= window


def _words(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = utf8(table["text"])
    starts, ends, first = word_bounds(data, offsets)
    return hash_words(data, starts, ends), first


def _keys(table: pa.Table) -> np.ndarray:
    """All keys of the messages that one part got, ascending."""
    return np.frombuffer(b"".join(table.sort_by("to")["keys"].to_pylist()), np.uint64)


def _among(values: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Which values occur in the ascending keys."""
    if not len(keys):
        return np.zeros(len(values), bool)
    return keys[np.minimum(np.searchsorted(keys, values), len(keys) - 1)] == values


def _cut(table: pa.Table, repeated: np.ndarray, window: int) -> pa.Table:
    data, offsets = utf8(table["text"])
    starts, ends, first = word_bounds(data, offsets)
    hashes = hash_windows(hash_words(data, starts, ends), window)
    at = np.flatnonzero(_whole(first, window))
    ids = table["doc_id"].combine_chunks().fill_null(np.iinfo(np.int64).min).to_numpy(zero_copy_only=False)
    owner = np.repeat(ids, np.diff(first))[at]
    order = np.argsort(hashes[at])
    at, owner, hashes = at[order], owner[order], hashes[at[order]]
    gone = _among(hashes, repeated)
    if len(at):
        groups = np.flatnonzero(np.concatenate(([True], hashes[1:] != hashes[:-1])))
        earliest = np.minimum.reduceat(owner, groups)
        gone |= owner > np.repeat(earliest, np.diff(np.append(groups, len(at))))
    change = np.zeros(len(starts) + 1, np.int64)
    change[at[gone]] += 1  # each place starts one window
    np.subtract.at(change, at[gone] + window, 1)
    covered = np.cumsum(change[:-1]) > 0
    removed = np.diff(np.concatenate(([0], np.cumsum(covered)))[first])
    keep, raw, texts = ~covered, data.tobytes(), []
    for row, n in enumerate(removed.tolist()):
        found = raw[offsets[row] : offsets[row + 1]].split()
        texts.append(b" ".join(compress(found, keep[first[row] : first[row + 1]].tolist()) if n else found))
    return pa.table({
        "doc_id": table["doc_id"], "n_words": pa.array(np.diff(first), pa.int64()),
        "n_removed": pa.array(removed, pa.int64()), "text": pa.array(texts, pa.binary()).cast(pa.string()),
    })


def _messages(to: list, part: list, keys: list[np.ndarray]) -> pa.Table:
    return pa.table({
        "to": pa.array(to, pa.int32()), "part": pa.array(part, pa.int32()),
        "keys": pa.array([k.tobytes() for k in keys], pa.binary()),
    })


def _ask(table: pa.Table, keys: np.ndarray, ranges: int) -> pa.Table:
    """The part's distinct keys, cut into equal ranges of key values: one row for each range."""
    if not len(keys):
        return _messages([], [], [])
    keys = np.unique(keys)
    cuts = np.searchsorted(keys, np.array([(i << 64) // ranges for i in range(1, ranges)], np.uint64))
    pieces = [(i, piece) for i, piece in enumerate(np.split(keys, cuts)) if len(piece)]
    part = table["part"][0].as_py()
    return _messages([i for i, _ in pieces], [part] * len(pieces), [piece for _, piece in pieces])


def _answer(table: pa.Table, earlier_only: bool) -> pa.Table:
    """Each part's keys that another part, or only a part before it, has too."""
    table = table.sort_by("part")
    held_by = table["keys"].to_pylist()
    keys, sizes = np.frombuffer(b"".join(held_by), np.uint64), [len(k) // 8 for k in held_by]
    order = np.argsort(keys, kind="stable")
    same = keys[order][1:] == keys[order][:-1]
    held = np.zeros(len(keys), bool)
    held[order[1:]] = same
    if not earlier_only:
        held[order[:-1]] |= same
    at = np.cumsum([0, *sizes])
    found = [keys[a:b][held[a:b]] for a, b in zip(at[:-1], at[1:], strict=True)]
    some = [i for i, k in enumerate(found) if len(k)]
    parts = table["part"].to_pylist()
    return _messages([table["to"][0].as_py()] * len(some), [parts[i] for i in some], [found[i] for i in some])


def _held_elsewhere(table: pa.Table) -> pa.Table:
    return _answer(table, earlier_only=False)


def _held_earlier(table: pa.Table) -> pa.Table:
    return _answer(table, earlier_only=True)
