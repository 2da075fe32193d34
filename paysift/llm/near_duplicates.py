"""Group documents whose word shingles overlap by at least a given share.

Similarity is the weighted Jaccard index of two texts' shingle counts: shared
occurrences divided by all occurrences. A shingle is five words in a row; a text
of fewer words is one shingle.

Method: BagMinHash. Every shingle owns a Poisson process over time and weight. Its
weight axis is cut into ranges 0-1, 1-2, 2-4, 4-8 and so on, each a process
of its own, and a count of w takes part in those points that lie below w. Each
component of a signature is the time of the first point that falls to it, so two
texts agree in a component with a chance equal to their similarity. Bands of
components name buckets. The texts of a bucket are first compared with its most
central one, which joins most groups. Where a bucket still holds several groups, the
texts outside its largest one are compared with all others, many at once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paysift.llm.pairs import connected_groups, with_texts
from paysift.llm.words import hash_windows, hash_words, mix64, rows_of, slices, utf8, word_bounds
from paysift.session import materialize

#: 24 bands of 4: of pairs with similarity 0.8, three in a million share no band.
BANDS, BAND_ROWS = 24, 4
COMPONENTS = BANDS * BAND_ROWS
#: Texts, and bytes of text, of a bucket's part. Any two parts of a bucket are compared in one task.
PART_TEXTS, PART_BYTES = 1024, 1 << 20
#: Shingles that are compared at once.
_COLUMNS = 2048
#: Up to so many keys (8 bytes each) go to all executors to pick out their texts.
FEW_KEYS = 200_000

_STEP = np.uint64(0x9E3779B97F4A7C15)


def shingle_counts(data: np.ndarray, offsets: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Ascending keys (row in the upper 20 bits, shingle in the lower 44) and their counts."""
    starts, ends, first = word_bounds(data, offsets)
    words, row, count = hash_words(data, starts, ends), rows_of(first), np.diff(first)
    whole = (first[1:][row] - np.arange(len(words)) >= size)[: max(len(words) - size + 1, 0)]
    keys = [_key(row[: len(whole)][whole], hash_windows(words, size)[whole])]
    for n in range(1, size):
        short = np.flatnonzero(count == n)
        if len(short):
            keys.append(_key(short, mix64(hash_windows(words, n)[first[:-1][short]] + np.uint64(n))))
    return np.unique(np.concatenate(keys), return_counts=True)


def _key(row: np.ndarray, shingle: np.ndarray) -> np.ndarray:
    return (row.astype(np.uint64) << np.uint64(44)) | (shingle >> np.uint64(20))


def signatures(keys: np.ndarray, weights: np.ndarray, rows: int, size: int = COMPONENTS) -> np.ndarray:
    """``size`` first arrival times for each row; infinite for rows without shingles."""
    row = (keys >> np.uint64(44)).astype(np.int64)
    shingle = keys & np.uint64((1 << 44) - 1)
    total = np.bincount(row, weights, rows)
    first = np.full(rows * size, np.inf)
    # by this time a text has, almost surely, a point in every component; else look twice as far
    until = (np.log(size) + 5) / np.maximum(total, 1)
    todo = total > 0
    while todo.any():
        part = todo[row]
        _arrivals(first, row[part], shingle[part], weights[part], until, size)
        todo &= np.isinf(first.reshape(rows, size)).any(axis=1)
        until[todo] *= 2
    return first.reshape(rows, size)


def _arrivals(first: np.ndarray, row: np.ndarray, shingle: np.ndarray, weight: np.ndarray, until: np.ndarray, size: int):
    low, width, level = 0, 1, 0
    while len(row):  # one range of the weight axis after the other
        at, cap = row, weight
        seed = mix64(shingle + np.full(1, level + 1, np.uint64) * _STEP)
        time = np.zeros(len(row))
        while len(at):  # the next point of each process
            seed = mix64(seed + _STEP)
            time = time - np.log(((seed >> np.uint64(11)).astype(float) + 1) * 2.0**-53) / (width * size)
            near = time < until[at]
            at, cap, seed, time = at[near], cap[near], seed[near], time[near]
            place = mix64(seed ^ _STEP)
            part = ((place >> np.uint64(32)) * np.uint64(size)) >> np.uint64(32)
            height = low + ((place & np.uint64(0xFFFFFFFF)) * np.uint64(width) >> np.uint64(32)).astype(np.int64)
            under = height < cap
            np.minimum.at(first, at[under] * size + part[under].astype(np.int64), time[under])
        low, width, level = low + width, max(low + width, 1), level + 1
        more = weight > low
        row, shingle, weight = row[more], shingle[more], weight[more]


def near_duplicates(documents: DataFrame, similarity: float = 0.8, size: int = 5) -> DataFrame:
    """doc_id, group_id, group_size and kept for every input row.

    A group holds all documents that links of at least ``similarity`` connect; its id
    is its smallest doc_id, and that document is kept. Texts without words (NULL,
    empty, white space) stay alone. Rows that repeat a doc_id are marked alike. A
    missing doc_id is smaller than any other. Other columns are ignored.
    """
    texts = documents.select(
        F.coalesce(F.col("doc_id").cast("long"), F.lit(-(1 << 63))).alias("key"), F.col("text").cast("string").alias("text")
    )

    def marks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = utf8(batch["text"])
            for low, high in slices(offsets):
                keys, counts = shingle_counts(data[offsets[low] : offsets[high]], offsets[low : high + 1] - offsets[low], size)
                yield _marks(batch["key"][low:high], keys, counts, high - low)

    marked = materialize(texts.mapInArrow(
        marks, "key long, mark long, mark2 long, times array<int>"), "signatures")
    # texts with equal shingle counts are one; each goes on as its smallest key
    same = ["mark", "mark2"]
    alike = materialize(marked.where("times is not null").groupBy(same).agg(
        F.min("key").alias("b"), F.first("times").alias("times")), "alike")
    distinct = alike.select(F.col("b").alias("key"), "times")
    roots = _linked_groups(distinct, texts, similarity, size)
    found = marked.join(alike.select(*same, "b"), same, "left").select("key", F.coalesce("b", "key").alias("b"))
    found = found.join(roots.withColumnRenamed("key", "b"), "b", "left").select("key", F.coalesce("root", "b").alias("b"))
    found = materialize(found, "found")
    sizes = materialize(found.groupBy("b").agg(F.count("*").alias("group_size")), "sizes")
    none = F.lit(-(1 << 63))
    return found.join(sizes, "b").select(
        F.nullif("key", none).alias("doc_id"), F.nullif("b", none).alias("group_id"), "group_size",
        (F.col("key") == F.col("b")).alias("kept"),
    )


def _bucket(band: int) -> Column:
    return F.xxhash64(F.lit(band), *[F.col("times")[band * BAND_ROWS + i] for i in range(BAND_ROWS)])


def _linked_groups(distinct: DataFrame, texts: DataFrame, similarity: float, size: int) -> DataFrame:
    """``key`` and ``root`` of all texts that are linked to others."""
    buckets = distinct.select("key", F.explode(F.array(*map(_bucket, range(BANDS)))).alias("bucket"))
    shared = buckets.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1")
    shared = materialize(buckets.join(shared, "bucket"), "shared")
    # a text that many others were made from shares more and larger buckets than they do
    central = materialize(shared.groupBy("key").agg(F.sum("n").alias("central")), "central")
    keys = central.select("key")
    texts = texts.join(F.broadcast(keys) if keys.count() <= FEW_KEYS else keys, "key", "left_semi")
    texts = materialize(texts.dropDuplicates(["key"]), "texts")
    heads = shared.join(central, "key").groupBy("bucket").agg(F.max(F.struct("central", "key"))["key"].alias("head"))
    heads = materialize(heads, "heads")
    members = shared.join(heads, "bucket").where("key <> head").select("key", "bucket", "head")
    pairs = materialize(members.select(F.greatest("key", "head").alias("a"), F.least("key", "head").alias("b")).distinct(), "pairs")
    links = materialize(with_texts(pairs, texts).mapInArrow(
        lambda batches: _similar(batches, similarity, size), "a long, b long"), "linked")
    # the heads have met all others of their buckets
    members = members.join(connected_groups(links), "key", "left").select("key", "bucket", F.coalesce("root", "key").alias("root"))
    members = members.join(texts.select("key", F.octet_length("text").alias("bytes")), "key")
    groups = members.groupBy("bucket", "root").agg(F.count("*").alias("n"), F.sum("bytes").alias("bytes"))
    parts = F.ceil(F.greatest(F.sum("n") / PART_TEXTS, F.sum("bytes") / PART_BYTES)).cast("int")
    groups = groups.groupBy("bucket").agg(
        F.max(F.struct("n", "root"))["root"].alias("largest"), parts.alias("parts"), F.count("*").alias("groups")).where("groups > 1")
    part, other = F.pmod(F.xxhash64("key"), F.col("parts")).cast("int"), F.explode(F.sequence(F.lit(0), F.col("parts") - 1))
    open_buckets = members.join(groups, "bucket").select(
        "key", "bucket", (F.col("root") != F.col("largest")).alias("outside"), part.alias("part"), other.alias("other"))
    open_buckets = open_buckets.select(
        "key", "bucket", "outside", F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high"))
    more = materialize(open_buckets, "open").join(texts, "key").groupBy("bucket", "low", "high").applyInArrow(
        lambda table: _linked_among(table, similarity, size), "a long, b long")
    return materialize(connected_groups(links.union(more)), "roots")


def _linked_among(table: pa.Table, similarity: float, size: int) -> pa.Table:
    """Compare the texts marked ``outside`` with all; link each text to one of those it is connected with."""
    data, offsets = utf8(table["text"])
    keys, counts = shingle_counts(data, offsets, size)
    rows, outside = table.num_rows, np.flatnonzero(table["outside"].to_numpy())
    row = np.repeat((keys >> np.uint64(44)).astype(np.int64), counts)
    total = np.bincount(row, minlength=rows)
    # the n-th occurrence of a shingle is a column of its own, so that common columns count shared occurrences
    nth = np.arange(len(row)) - np.repeat(np.cumsum(counts) - counts, counts)
    shingle = np.repeat(keys & np.uint64((1 << 44) - 1), counts)
    _, column, held = np.unique(mix64(shingle + nth.astype(np.uint64) * _STEP), return_inverse=True, return_counts=True)
    common = held > 1
    row, column = row[common[column]], (np.cumsum(common) - 1)[column[common[column]]]
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    both = np.zeros((len(outside), rows), np.float32)
    for low in range(0, int(common.sum()), _COLUMNS):
        a, b = np.searchsorted(column, [low, low + _COLUMNS])
        holds = np.zeros((rows, min(_COLUMNS, int(common.sum()) - low)), np.float32)
        holds[row[a:b], column[a:b] - low] = 1
        both += holds[outside] @ holds.T
    alike = both >= similarity * (total[outside][:, None] + total - both) - 1e-9
    one, two = np.nonzero(alike)
    one, first, before = outside[one], np.arange(rows), None
    while before is None or (first != before).any():
        before = first.copy()
        np.minimum.at(first, one, before[two])
        np.minimum.at(first, two, first[one])
    ids, linked = table["key"].to_numpy(), first != np.arange(rows)
    return pa.table({"a": ids[linked], "b": ids[first[linked]]})


def _marks(ids: pa.Array, keys: np.ndarray, counts: np.ndarray, rows: int) -> pa.RecordBatch:
    """Two marks of each row's whole bag of shingles, and its signature (NULL without words)."""
    times = signatures(keys, counts, rows)
    row = (keys >> np.uint64(44)).astype(np.int64)
    marks = []
    for turn in (1, 2):
        total = np.zeros(rows, np.uint64)
        bag = (keys & np.uint64((1 << 44) - 1)) + counts.astype(np.uint64) * _STEP
        np.add.at(total, row, mix64(bag * np.uint64(2 * turn + 1)))
        marks.append(pa.array(total.view(np.int64)))
    flat = pa.array((mix64(times.view(np.uint64).ravel()) >> np.uint64(32)).astype(np.uint32).view(np.int32))
    empty = np.isinf(times).any(axis=1)
    lists = pa.ListArray.from_arrays(
        pa.array(np.arange(rows + 1, dtype=np.int32) * COMPONENTS), flat, mask=pa.array(empty))
    return pa.RecordBatch.from_arrays([ids, *marks, lists], ["key", "mark", "mark2", "times"])


def _similar(batches: Iterator[pa.RecordBatch], similarity: float, size: int) -> Iterator[pa.RecordBatch]:
    """Pairs whose shingle counts overlap enough."""
    for batch in batches:
        one, at = utf8(batch["text_a"])
        two, to = utf8(batch["text_b"])
        for low, high in slices(at + to):
            a, n = shingle_counts(one[at[low] : at[high]], at[low : high + 1] - at[low], size)
            b, m = shingle_counts(two[to[low] : to[high]], to[low : high + 1] - to[low], size)
            _, i, j = np.intersect1d(a, b, assume_unique=True, return_indices=True)
            rows = high - low
            count = lambda keys, weights: np.bincount((keys >> np.uint64(44)).astype(np.int64), weights, rows)
            both = count(a[i], np.minimum(n[i], m[j]))
            keep = pa.array(both >= similarity * (count(a, n) + count(b, m) - both) - 1e-9)
            yield pa.RecordBatch.from_arrays(
                [batch["a"][low:high].filter(keep), batch["b"][low:high].filter(keep)], ["a", "b"])
