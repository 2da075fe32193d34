"""Mix sources in given proportions, in blocks of words.

The words of each source, document after document, are packed into blocks of fixed
length. Every output shard draws how many blocks it takes of each source from a
multinomial distribution over what the sources still owe. The draws of a source are
numbered through, and a pseudorandom permutation maps each number to a block, so a source
is used up evenly before any block comes again. The shorter last block of a source comes last, and
the last draw takes only the words still owed, so targets are met to the word. Sizes alone decide the plan; texts
are joined to it only for output.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paysift.llm.words import slices, utf8, word_bounds
from paysift.session import materialize

BLOCK_WORDS = 128
SHARD_BLOCKS = 1 << 18
MOST_USES = 3
#: Documents whose sizes one task adds up.
GROUP_ROWS = 50_000


def target_sizes(sizes: list[int], weights: list[float], most: float = MOST_USES) -> list[float]:
    """Shares of the sizes' sum by weight, none above ``most`` times its size; the others take the excess."""
    targets, free, left = [0.0] * len(sizes), set(range(len(sizes))), float(sum(sizes))
    while free:
        whole = sum(weights[i] for i in free)
        full = {i for i in free if left * weights[i] / whole >= most * sizes[i]}
        for i in full or free:
            targets[i] = float(most * sizes[i]) if full else left * weights[i] / whole
        if not full:
            break
        left -= sum(targets[i] for i in full)
        free -= full
    return targets


def draw_counts(owed: np.ndarray, shard_blocks: int, seed: int) -> np.ndarray:
    """Blocks that each shard takes of each source (shards x sources); columns sum to ``owed``."""
    draw, left, out = np.random.default_rng(seed), owed.astype(np.int64).copy(), []
    while left.sum() > shard_blocks:
        taken = np.minimum(draw.multinomial(shard_blocks, left / left.sum()), left)
        out.append(taken)
        left = left - taken
    return np.array([*out, left])


def permute(index: np.ndarray, size: np.ndarray, seed: np.ndarray) -> np.ndarray:
    """For each seed, a one-to-one map of 0 .. size-1 onto itself (a Feistel network, repeated until in range)."""
    half = np.maximum((np.ceil(np.log2(np.maximum(size, 2))).astype(np.uint64) + np.uint64(1)) // np.uint64(2), np.uint64(1))
    mask, out, todo = (np.uint64(1) << half) - np.uint64(1), index.astype(np.uint64), np.arange(len(index))
    while len(todo):
        left, right = out[todo] >> half[todo], out[todo] & mask[todo]
        for turn in range(4):
            mixed = (right + np.uint64(turn + 1) + seed[todo].astype(np.uint64) * np.uint64(16)) * np.uint64(0x9E3779B97F4A7C15)
            left, right = right, left ^ ((mixed ^ mixed >> np.uint64(29)) * np.uint64(0xBF58476D1CE4E5B9) >> np.uint64(32) & mask[todo])
        out[todo] = left << half[todo] | right
        todo = todo[out[todo] >= size[todo].astype(np.uint64)]
    return out.astype(np.int64)


def count_words(documents: DataFrame) -> DataFrame:
    """key, mark (of the text), source and size of every distinct row."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = utf8(batch["text"])
            sizes = [np.diff(word_bounds(data[offsets[a] : offsets[b]], offsets[a : b + 1] - offsets[a])[2]) for a, b in slices(offsets)]
            sizes = np.concatenate(sizes) if sizes else np.zeros(0, np.int64)
            yield pa.RecordBatch.from_arrays([batch["key"], batch["mark"], batch["source"], pa.array(sizes, pa.int64())], ["key", "mark", "source", "size"])

    texts = documents.select(_key().alias("key"), F.xxhash64("text").alias("mark"), F.col("source").cast("string"), F.col("text").cast("string"))
    return texts.mapInArrow(
        count, "key long, mark long, source string, size long").dropDuplicates(["key", "mark", "source"])


def _key() -> Column:
    return F.coalesce(F.col("doc_id").cast("long"), F.lit(-(1 << 63)))


def plan_mixture(
    documents: DataFrame, weights=(1, 2, 3), block_words: int = BLOCK_WORDS, shard_blocks: int = SHARD_BLOCKS, seed: int = 0
) -> tuple[DataFrame, DataFrame]:
    """The sized documents, and the word ranges that the mix takes of them.

    Sources, by code point with NULL last, take the weights in turn and together the
    size of the whole input. The first result has key, mark, source, size, source_size and
    target; the second key, mark, source, shard, turn (which use of the block), first and upto
    (words of the document). Rows equal in doc_id, text and source count once; NULL texts
    have no words. The driver holds one number for each source and output shard.
    """
    counted = materialize(count_words(documents), "sizes")
    totals = {r[0]: r[1] for r in counted.groupBy("source").agg(F.sum("size")).collect()}
    names = sorted(totals, key=lambda name: (name is None, name or ""))
    sizes = [totals[name] for name in names]
    targets = target_sizes(sizes, [weights[i % len(weights)] for i in range(len(names))])
    blocks = np.array([math.ceil(size / block_words) for size in sizes], np.int64)
    # whole uses of a source, and the words that its last use takes
    uses, rest = np.divmod(np.array([min(round(t), MOST_USES * n) for n, t in zip(sizes, targets, strict=True)], np.int64), np.maximum(sizes, 1).astype(np.int64))
    owed = uses * blocks + -(-rest // block_words)

    spark = documents.sparkSession
    known = spark.createDataFrame(
        [(i, name, sizes[i], targets[i]) for i, name in enumerate(names)], "number int, source string, source_size long, target double")
    same = counted["source"].eqNullSafe(known["source"])
    sized = counted.join(known, same).select("key", "mark", counted["source"], "number", "size", "source_size", "target")

    # where each document's words begin in its source: sums inside groups, then over groups
    groups = math.ceil(counted.count() / GROUP_ROWS) or 1
    sized = sized.withColumn("group", F.pmod(F.xxhash64("key", "mark"), F.lit(groups)))
    inner = Window.partitionBy("number", "group").orderBy("key", "mark").rowsBetween(Window.unboundedPreceding, -1)
    bases = sized.groupBy("number", "group").agg(F.sum("size").alias("all")).withColumn("base", F.coalesce(F.sum("all").over(
        Window.partitionBy("number").orderBy("group").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))).drop("all")
    placed = sized.withColumn("inner", F.coalesce(F.sum("size").over(inner), F.lit(0))).join(bases, ["number", "group"])
    start, size = F.col("base") + F.col("inner"), F.lit(block_words)
    packed = placed.where("size > 0").select(
        "key", "mark", "source", "number", "size", start.alias("start"),
        F.explode(F.sequence(F.floor(start / size), F.floor((start + F.col("size") - 1) / size))).alias("block"))

    counts = draw_counts(owed, shard_blocks, seed) if len(names) else np.zeros((0, 0), np.int64)
    before = np.cumsum(counts, axis=0) - counts
    shard, number = np.nonzero(counts)
    drawn = {"shard": shard, "number": number.astype(np.int32), "begin": before[shard, number], "end": before[shard, number] + counts[shard, number] - 1}
    drawn |= {"blocks": blocks[number], "uses": uses[number], "rest": rest[number]}
    drawn = spark.createDataFrame(pa.table(drawn)) if len(shard) else spark.createDataFrame(
        [], "shard long, number int, begin long, end long, blocks long, uses long, rest long")

    @F.pandas_udf("long")
    def block_of(number: pd.Series, blocks: pd.Series, turn: pd.Series, index: pd.Series) -> pd.Series:
        index, full = index.to_numpy(), blocks.to_numpy() - 1
        found, inner = index.copy(), index < full
        seeds = number.to_numpy().astype(np.int64) * 64 + turn.to_numpy() + seed * 1_000_003
        found[inner] = permute(index[inner], full[inner], seeds[inner])
        return pd.Series(found)

    slots = drawn.repartition("shard", "number").withColumn("draw", F.explode(F.sequence("begin", "end")))
    slots = slots.withColumn("turn", F.floor(F.col("draw") / F.col("blocks"))).withColumn("index", F.col("draw") % F.col("blocks"))
    owing = F.when(F.col("turn") == F.col("uses"), F.least(F.col("rest") - F.col("index") * size, size)).otherwise(size)
    slots = slots.select("shard", "number", "turn", block_of("number", "blocks", "turn", "index").alias("block"), owing.alias("words"))
    # the two sides grow with the corpus, and their compressed size doesn't tell how much
    taken = packed.hint("merge").join(slots, ["number", "block"]).select(
        "key", "mark", "source", "shard", "turn",
        F.greatest(F.col("block") * size - F.col("start"), F.lit(0)).alias("first"),
        F.least(F.col("block") * size + F.col("words") - F.col("start"), F.col("size")).alias("upto")).where("first < upto")
    return sized.drop("group", "number"), taken


def mixed_texts(documents: DataFrame, taken: DataFrame) -> DataFrame:
    """The mix as rows with the columns of ``documents``: one for each use of a document.

    ``text`` holds the taken parts in order (parts that don't touch are joined by a line
    end), and ``n_chars`` its length; other columns are those of the document.
    """
    uses = taken.groupBy("key", "mark", "source", "turn").agg(F.sort_array(F.collect_list(F.struct("first", "upto"))).alias("ranges"))
    rows = documents.select(  # whole rows as one column, so that no name can clash
        _key().alias("key"), F.xxhash64("text").alias("mark"), F.col("source").cast("string").alias("origin"), F.struct(*documents.columns).alias("row"))
    rows = rows.dropDuplicates(["key", "mark", "origin"])

    @F.pandas_udf("string")
    def cut(text: pd.Series, ranges: pd.Series) -> pd.Series:
        return pd.Series([_cut(t.encode(), r) for t, r in zip(text, ranges, strict=True)], dtype=object)

    joined = rows.join(uses, ["key", "mark"]).where(F.col("origin").eqNullSafe(F.col("source"))).select(
        "row", cut(F.col("row.text").cast("string"), "ranges").alias("text"))
    changed = {"text": F.col("text"), "n_chars": F.length("text").cast("long")}
    return joined.select(*(changed.get(name, F.col("row")[name]).alias(name) for name in documents.columns))


def _cut(text: bytes, ranges) -> str:
    starts, ends, _ = word_bounds(np.frombuffer(text, np.uint8), np.array([0, len(text)]))
    runs = []
    for part in ranges:
        first, upto = part["first"], part["upto"]
        if runs and runs[-1][1] == first:
            runs[-1][1] = upto
        else:
            runs.append([first, upto])
    return b"\n".join(text[starts[a] : ends[b - 1]] for a, b in runs).decode()
