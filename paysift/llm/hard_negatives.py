"""Hard negatives: rows of another label that score close below an anchor's positives.

Vectors are compared by inner product, exactly. Rows lie in blocks of similar length, and
each anchor visits all blocks. Inside a block, the longest rows are scored first. The
scores found there set a bar that any further row must reach, and the bar bounds the
value such a row can have in each coordinate. The anchor's largest coordinates (its focus)
then select ranges out of sorted coordinate lists. Only rows in all ranges are scored.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paysift.session import materialize

#: Numbers in one block of vectors, rows times dimensions.
BLOCK_CELLS = 1 << 19
#: Rows of a block that are scored before any are ruled out.
FIRST_ROWS = 512
#: Coordinates of an anchor whose ranges are intersected.
FOCUS = 6
#: Codes are held within this size, so that scores of up to 4,096 dimensions fit 64 bits.
LARGEST_CODE = float(1 << 25)

#: No score lies beyond this.
_ANY_SCORE = 1 << 62
_FOUND = "anchor_id long, slot int, id long, score long"


def vector_codes(vector: Column, steps: int = 256) -> Column:
    """Components as whole numbers of 1/``steps``, rounded down; NULL if any is missing or not finite."""
    usable = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    held = lambda x: F.greatest(F.lit(-LARGEST_CODE), F.least(F.lit(LARGEST_CODE), F.floor(x.cast("double") * steps).cast("double")))
    return F.when(usable, F.transform(vector, lambda x: held(x).cast("long")))


def _matrix(codes: pa.ChunkedArray, width: int) -> np.ndarray:
    """Code lists as rows of a matrix; shorter ones end in zeros."""
    lists = codes.combine_chunks() if isinstance(codes, pa.ChunkedArray) else codes
    sizes = lists.value_lengths().to_numpy(zero_copy_only=False)
    out = np.zeros((len(lists), width), np.int64)
    out[np.arange(width) < sizes[:, None]] = lists.flatten().to_numpy()
    return out


def _feasible(anchor: np.ndarray, cosine: float, focus: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Least and largest value that a unit vector with at least this cosine can have in each focus coordinate."""
    at = anchor[focus]
    spread = np.sqrt(max(0.0, 1 - cosine * cosine) * np.maximum(0.0, 1 - at * at))
    low = np.where(at <= -cosine, -1.0, at * cosine - spread)
    high = np.where(at >= cosine, 1.0, at * cosine + spread)
    return low - 1e-9, high + 1e-9


class _Block:
    """Rows of one block, longest first, with a sorted list of each coordinate of their directions."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, codes: np.ndarray):
        lengths = np.sqrt((codes.astype(np.float64) ** 2).sum(1))
        order = np.lexsort((ids, -lengths))
        self.ids, self.labels, self.codes, self.lengths = ids[order], labels[order], codes[order], lengths[order]
        self.rest = self.codes[FIRST_ROWS:].astype(np.float64) / np.maximum(self.lengths[FIRST_ROWS:, None], 1e-300)
        self.lists = np.argsort(self.rest, axis=0)
        self.values = np.take_along_axis(self.rest, self.lists, axis=0)
        # Whole numbers up to 2^53 are exact as doubles, which multiply much faster.
        self.largest = float(np.abs(codes).max(initial=0))
        self.numbers = self.codes.astype(np.float64) if self.largest < 2.0**26 else self.codes

    def candidates(self, anchor: np.ndarray, bar: float) -> np.ndarray | slice:
        """Rows behind the first ones that can reach the score ``bar`` with an anchor."""
        behind = slice(FIRST_ROWS, None)
        if not len(self.rest) or bar <= 0:
            return behind
        length = np.sqrt((anchor.astype(np.float64) ** 2).sum())
        most = length * self.lengths[FIRST_ROWS]
        if most < bar * (1 - 1e-9):
            return slice(0, 0)
        direction = anchor / length
        focus = np.argsort(-np.abs(direction))[:FOCUS]
        low, high = _feasible(direction, min(1.0, bar / most), focus)
        spans = [(np.searchsorted(self.values[:, f], a), np.searchsorted(self.values[:, f], b, "right")) for f, a, b in zip(focus, low, high)]
        sizes = [stop - start for start, stop in spans]
        least = int(np.argmin(sizes))
        if 2 * sizes[least] > len(self.rest):  # scoring all costs less than ruling out a few
            return behind
        inside = self.lists[slice(*spans[least]), focus[least]]
        for i, f in enumerate(focus):
            if i != least and sizes[i] < len(self.rest):
                inside = inside[(self.rest[inside, f] >= low[i]) & (self.rest[inside, f] <= high[i])]
        return inside + FIRST_ROWS

    def best(self, anchor: int, label, codes: np.ndarray, same: bool, windows: list, most: int) -> list[tuple]:
        """The ``most`` best rows (slot, id, score) of the same or another label in each score window (slot, low, high)."""
        small = self.numbers.dtype == np.float64 and np.abs(codes).max(initial=0) * self.largest * len(codes) < 2.0**52
        numbers, query = (self.numbers, codes.astype(np.float64)) if small else (self.codes, codes)
        lowest, highest = min(low for _, low, _ in windows), max(high for _, _, high in windows)

        def pick(rows: np.ndarray | slice) -> dict:
            ids, scores = self.ids[rows], (numbers[rows] @ query).astype(np.int64)
            fit = np.flatnonzero(((self.labels[rows] == label) == same) & (ids != anchor) & (scores >= lowest) & (scores <= highest))
            fit = fit[np.lexsort((ids[fit], -scores[fit]))]
            ids, down, out = ids[fit], -scores[fit], {}
            for slot, low, high in windows:
                start = int(np.searchsorted(down, -high))
                stop = min(start + most, int(np.searchsorted(down, -low, "right")))
                out[slot] = list(zip(down[start:stop].tolist(), ids[start:stop].tolist()))
            return out

        first = pick(slice(0, FIRST_ROWS))
        # A further row matters if it reaches the last place of a window, or its lower end while places are free.
        bar = min(-first[slot][-1][0] if len(first[slot]) == most else low for slot, low, _ in windows)
        more = pick(self.candidates(codes, float(bar)))
        return [(slot, i, -down) for slot, _, _ in windows for down, i in sorted(first[slot] + more[slot])[:most]]


def _search(same: bool, most: int):
    """A function over the anchors and rows of one block: the best rows in each anchor's score windows."""

    def run(anchors: pa.Table, rows: pa.Table) -> pa.Table:
        found: list[tuple] = []
        if len(anchors) and len(rows):
            width = max(pc.max(pc.list_value_length(t["codes"])).as_py() for t in (anchors, rows))
            labels = np.array(rows["label"].to_pylist())
            block = _Block(rows["id"].to_numpy(), labels, _matrix(rows["codes"], width))
            codes = _matrix(anchors["codes"], width)
            for i, (anchor, label, windows) in enumerate(zip(*(anchors[c].to_pylist() for c in ("id", "label", "windows")))):
                wanted = [(w["slot"], w["low"], w["high"]) for w in windows]
                found += [(anchor, *hit) for hit in block.best(anchor, label, codes[i], same, wanted, most)]
        types = {"anchor_id": pa.int64(), "slot": pa.int32(), "id": pa.int64(), "score": pa.int64()}
        return pa.table([pa.array([f[i] for f in found], t) for i, t in enumerate(types.values())], list(types))

    return run


def _best_rows(anchors: DataFrame, rows: DataFrame, blocks: int, groups: int, same: bool, most: int) -> DataFrame:
    """anchor_id, slot, id, score and rank of the ``most`` best rows in each anchor's score windows.

    Every block of rows meets every group of anchors; both have a bounded size. A pair returns at most
    ``most`` rows a window, and Spark keeps the best of those before it shuffles them.
    """
    visits = anchors.withColumn("group", F.pmod(F.xxhash64("id"), F.lit(groups)).cast("int")).withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    there = rows.withColumn("group", F.explode(F.sequence(F.lit(0), F.lit(groups - 1))))
    visits = visits.toDF(*visits.columns)  # columns of their own, as anchors are rows too
    found = visits.groupBy("block", "group").cogroup(there.groupBy("block", "group")).applyInArrow(_search(same, most), _FOUND)
    place = F.row_number().over(Window.partitionBy("anchor_id", "slot").orderBy(F.desc("score"), "id"))
    return found.withColumn("rank", place).where(F.col("rank") <= most)


def _blocks(rows: DataFrame) -> tuple[DataFrame, int, int]:
    """Rows with the number of their block, the number of blocks, and the rows that one may hold.

    Blocks hold vectors of similar length. Lengths fall into a few hundred classes, whatever the table's size,
    and large classes are split by id.
    """
    length = F.sqrt(F.aggregate("codes", F.lit(0.0), lambda total, x: total + x.cast("double") * x))
    rows = rows.withColumn("class", F.floor(8 * F.log2(length + 1)).cast("int"))
    classes = rows.groupBy("class").agg(F.count("*").alias("n"), F.max(F.size("codes")).alias("width")).orderBy(F.desc("class")).collect()
    most = max(1, BLOCK_CELLS // max([1, *(c["width"] for c in classes)]))
    places, blocks = [], 0
    for c in classes:
        parts = -(-c["n"] // most)
        places.append((c["class"], blocks, parts))
        blocks += parts
    placed = rows.join(F.broadcast(rows.sparkSession.createDataFrame(places, "class int, first int, parts int")), "class")
    block = (F.col("first") + F.pmod(F.xxhash64("id"), F.col("parts"))).cast("int")
    return placed.select("id", "label", "codes", block.alias("block")), blocks, most


def hard_negatives(vectors: DataFrame, anchors: Column, positives: int = 5, negatives: int = 10,
                   least_percent: int = 30, most_percent: int = 90) -> DataFrame:
    """Hard negatives of the ``anchors`` among ``vectors`` (vec_id, label, embedding).

    An anchor's positives are its best other rows of the same label. For each positive, its negatives are the best
    rows of other labels whose score lies between the two percentages of the positive's. Returns anchor_id,
    positive_id, rank (from 1), negative_id, positive_score, negative_score. Scores are inner products of
    ``vector_codes``; equal ones are ordered by vec_id.

    Rows without a vec_id, label or vector, or with a component that is missing or not finite, take no part. Of rows
    with the same vec_id, the one with the least label and vector counts. A shorter vector ends in zeros. Positives
    scored below zero have no negatives. An empty table gives none.
    """
    rows = vectors.select(F.col("vec_id").cast("long").alias("id"), "label", vector_codes(F.col("embedding")).alias("codes"), anchors.alias("anchor"))
    rows = rows.dropna(subset=["id", "label", "codes"]).groupBy("id").agg(F.min(F.struct("label", "codes", "anchor")).alias("r")).select("id", "r.*")
    rows = materialize(rows, "vectors")
    placed, blocks, size = _blocks(rows)
    if not blocks:
        return rows.sparkSession.createDataFrame([], "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long")
    asked = rows.where("anchor").drop("anchor")
    groups = -(-asked.count() // size) or 1
    whole = F.array(F.struct(F.lit(1).alias("slot"), F.lit(-_ANY_SCORE).alias("low"), F.lit(_ANY_SCORE).alias("high")))
    near = materialize(_best_rows(asked.withColumn("windows", whole), placed, blocks, groups, True, positives), "positives")
    # Whole hundreds and the rest apart, so that no product leaves 64 bits.
    hundreds, rest = F.expr("(score - pmod(score, 100)) div 100"), F.pmod("score", F.lit(100))
    low = hundreds * least_percent + F.ceil(rest * least_percent / 100)
    high = hundreds * most_percent + F.floor(rest * most_percent / 100)
    windows = (near.select(F.col("anchor_id").alias("id"), F.struct(F.col("rank").alias("slot"), low.alias("low"), high.alias("high")).alias("w"))
               .where("w.low <= w.high").groupBy("id").agg(F.collect_list("w").alias("windows")))
    found = _best_rows(asked.join(windows, "id"), placed, blocks, groups, False, negatives)
    return (found.select("anchor_id", "slot", "rank", F.col("id").alias("negative_id"), F.col("score").alias("negative_score"))
            .join(near.select("anchor_id", F.col("rank").alias("slot"), F.col("id").alias("positive_id"), F.col("score").alias("positive_score")), ["anchor_id", "slot"])
            .select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"))
