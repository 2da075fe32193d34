"""Lay documents out in shards along a Hilbert curve through their metadata.

Each metadata column is one dimension, cut into ranges that hold about equally many
rows. The curve visits all cells of that grid so that cells near each other on it are
near in every dimension. A shard, a run of the sorted rows, therefore covers a small
range of each column, and readers that filter on any of them can skip most shards.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paysift.session import materialize

BITS = 5  # 32 ranges in each dimension
PART_BYTES = 32 << 20


def hilbert_index(cells: np.ndarray, bits: int) -> np.ndarray:
    """Positions on the Hilbert curve of grid cells (rows x dimensions), after Skilling's transform."""
    x = cells.T.astype(np.int64).copy()
    size = len(x)
    for bit in range(bits - 1, 0, -1):
        side, rest = 1 << bit, (1 << bit) - 1
        for i in range(size):
            turned = (x[i] & side) > 0
            swap = np.where(turned, 0, (x[0] ^ x[i]) & rest)
            x[0] ^= np.where(turned, rest, swap)
            x[i] ^= swap
    for i in range(1, size):
        x[i] ^= x[i - 1]
    flip = np.zeros_like(x[0])
    for bit in range(bits - 1, 0, -1):
        flip ^= np.where(x[-1] & (1 << bit), (1 << bit) - 1, 0)
    x ^= flip
    out = np.zeros_like(x[0])
    for bit in range(bits - 1, -1, -1):
        for i in range(size):
            out = out << 1 | (x[i] >> bit & 1)
    return out


def _number(documents: DataFrame, name: str) -> Column:
    """An order-preserving number: the first seven bytes of text, other types as double. NULL is lowest."""
    if dict(documents.dtypes)[name] == "string":
        found = F.conv(F.rpad(F.hex(F.substring(F.encode(F.col(name), "UTF-8"), 1, 7)), 14, "0"), 16, 10).cast("double")
    else:
        found = F.col(name).cast("double")
    return F.coalesce(found, F.lit(float("-inf")))


def assign_shards(
    documents: DataFrame, shards: int = 40, by: tuple[str, ...] = ("lang", "source", "n_chars"), part_bytes: int = PART_BYTES
) -> DataFrame:
    """All rows and columns, with ``shard`` (from 0) and ``slot`` (from 0 in each shard).

    Row counts of shards differ by one at most. Rows of one cell are ordered by text and
    doc_id. A column of the input named shard or slot is replaced. With fewer rows
    than shards, some shards stay empty.
    """
    rows = documents.drop("shard", "slot")
    numbers = [_number(rows, name).alias(f"_{i}") for i, name in enumerate(by)]
    shares = [i / (1 << BITS) for i in range(1, 1 << BITS)]
    facts = rows.select(F.octet_length("text").alias("size"), *numbers).agg(
        F.count("*"), F.sum("size"), *[F.percentile_approx(f"_{i}", shares) for i in range(len(by))]).first()
    total, size, cuts = facts[0], facts[1] or 0, [np.array(c or []) for c in facts[2:]]

    @F.pandas_udf("long")
    def curve(*columns: pd.Series) -> pd.Series:
        cells = [np.searchsorted(cut, column.to_numpy(), "left") for cut, column in zip(cuts, columns, strict=True)]
        return pd.Series(hilbert_index(np.stack(cells, axis=1), BITS))

    order = ["_curve", "_text", "doc_id"]
    placed = (rows.withColumns({"_curve": curve(*numbers), "_text": F.xxhash64("text")})
              .repartitionByRange(max(1, math.ceil(size / part_bytes)), *order).sortWithinPartitions(*order)
              .drop("_curve", "_text").withColumn("_id", F.monotonically_increasing_id()))
    # the id holds the partition in its upper bits and the row's place in the lower 33
    placed = materialize(placed, "sorted").withColumn("_part", F.shiftright("_id", 33))
    parts = placed.groupBy("_part").agg(F.count("*").alias("_rows"))
    starts = materialize(parts.select("_part", (F.sum("_rows").over(Window.orderBy("_part")) - F.col("_rows")).alias("_start")), "starts")
    place = F.col("_start") + F.col("_id").bitwiseAND(F.lit((1 << 33) - 1))
    return (placed.join(starts, "_part").withColumn("_place", place)
            .withColumn("shard", F.expr(f"int(_place * {shards} div {max(total, 1)})"))
            .withColumn("slot", F.expr(f"_place - (bigint(shard) * {total} + {shards - 1}) div {shards}"))
            .drop("_id", "_part", "_start", "_place"))
