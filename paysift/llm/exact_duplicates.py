"""Find documents whose texts are equal when A-Z count as a-z, and keep the newest of each group.

Texts are compared by a polynomial fingerprint that can be put together from
parts: each chunk is hashed by itself, and a chunk's hash, multiplied by the base
to the power of its position, adds to the text's. A task holds one text at a
time in lower case. Texts with equal fingerprints are then compared with
their group's representative chunk by chunk; any that differ form groups anew.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paysift.llm.pairs import with_texts
from paysift.llm.words import utf8
from paysift.session import materialize

CHUNK = 1 << 16
#: Two primes below 2^31, so that products fit in 64 bits; together they give 62 bits.
PRIMES = (2147483647, 2147483629)
_BASE = 1_000_003


@cache
def _powers(prime: int) -> np.ndarray:
    out = np.ones(CHUNK, np.uint64)
    have = 1
    while have < CHUNK:  # doubling: base^(have + i) = base^have * base^i
        step = np.uint64(pow(_BASE, have, prime))
        out[have : 2 * have] = out[:have] * step % np.uint64(prime)
        have *= 2
    return out


def chunk_hash(chunk: np.ndarray, prime: int) -> int:
    """The sum of (byte + 1) * base^position modulo ``prime``."""
    weighted = (chunk.astype(np.uint64) + np.uint64(1)) * _powers(prime)[: len(chunk)]
    return int(weighted.sum()) % prime


def combine(left: int, length: int, right: int, prime: int) -> int:
    """The hash of two texts in a row, from both hashes and the first one's length."""
    return (left + right * pow(_BASE, length, prime)) % prime


def fingerprint(text: bytes, primes: tuple[int, ...] = PRIMES) -> list[int]:
    data, found = np.frombuffer(text, np.uint8), [0] * len(primes)
    for at in range(0, len(data), CHUNK):
        for i, prime in enumerate(primes):
            found[i] = combine(found[i], at, chunk_hash(data[at : at + CHUNK], prime), prime)
    return found


def exact_duplicates(documents: DataFrame, primes: tuple[int, ...] = PRIMES) -> DataFrame:
    """doc_id, keep_id, group_size, kept and text_sha256 for every input row.

    Of equal texts the row with the largest doc_id is kept. NULL counts as an empty
    text. Rows that repeat a doc_id and its text are all marked alike; with another text,
    the row is a document of its own. A missing doc_id is smaller than any other. Other
    columns are ignored.
    """
    texts = documents.select(
        F.coalesce(F.col("doc_id").cast("long"), F.lit(-(1 << 63))).alias("key"),
        F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"),
    ).withColumn("hash", F.xxhash64("text"))
    # rows that share a doc_id may hold different texts, so both name a row
    row = F.struct("key", "hash")

    def prints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = utf8(batch["text"])
            rows = []
            for low, high in zip(offsets[:-1], offsets[1:], strict=True):
                text = data[low:high].tobytes().lower()  # of bytes: changes A-Z only
                marks = fingerprint(text, primes)
                rows.append((marks[0] << 32 | marks[-1], len(text), hashlib.sha256(text).hexdigest()))
            mark, length, digest = zip(*rows, strict=True) if rows else ((), (), ())
            yield pa.RecordBatch.from_arrays(
                [batch["key"], batch["hash"], pa.array(mark, pa.int64()), pa.array(length, pa.int64()), pa.array(digest, pa.string())],
                ["key", "hash", "mark", "length", "text_sha256"],
            )

    rest = materialize(texts.mapInArrow(prints, "key long, hash long, mark long, length long, text_sha256 string"), "prints")
    same, out = ["mark", "length"], None
    while True:
        groups = materialize(rest.groupBy(same).agg(F.max(row).alias("b"), F.count("*").alias("n")), "groups")
        members = rest.join(groups, same).withColumn("a", row)
        copies = members.where("n > 1 and a <> b").select("a", "b").distinct()
        keys = copies.select(F.col("a").alias("key")).union(copies.select("b"))
        some = texts.select(row.alias("key"), "text").join(keys, "key", "left_semi").dropDuplicates(["key"])
        differ = materialize(with_texts(copies, some).mapInArrow(_different, copies.schema), "differ")
        met = not differ.isEmpty()
        if met:
            # fingerprints met by chance: texts unlike the representative go on as groups of their own
            unlike = materialize(members.join(differ, ["a", "b"], "left_semi"), "unlike")
            fewer = unlike.groupBy(same).agg(F.count("*").alias("gone"))
            members = members.join(differ, ["a", "b"], "left_anti").join(fewer, same, "left")
            members = members.withColumn("n", F.col("n") - F.coalesce("gone", F.lit(0)))
            rest = unlike.select(*rest.columns)
        found = members.select("key", F.col("b.key").alias("b"), "n", "text_sha256")
        out = out.union(found) if out is not None else found
        if not met:
            break
    none = F.lit(-(1 << 63))
    return out.select(
        F.nullif("key", none).alias("doc_id"), F.nullif("b", none).alias("keep_id"),
        F.col("n").alias("group_size"), (F.col("key") == F.col("b")).alias("kept"), "text_sha256",
    )


def _different(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pairs whose texts differ, compared chunk by chunk up to the first difference."""
    for batch in batches:
        one, at = utf8(batch["text_a"])
        two, to = utf8(batch["text_b"])
        unlike = []
        for row in range(batch.num_rows):
            a, b = one[at[row] : at[row + 1]], two[to[row] : to[row + 1]]
            unlike.append(len(a) != len(b) or any(
                a[i : i + CHUNK].tobytes().lower() != b[i : i + CHUNK].tobytes().lower() for i in range(0, len(a), CHUNK)
            ))
        keep = pa.array(unlike, pa.bool_())
        yield pa.RecordBatch.from_arrays([batch["a"].filter(keep), batch["b"].filter(keep)], ["a", "b"])
