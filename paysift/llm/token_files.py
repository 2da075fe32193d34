"""Write token ids of a corpus as compressed files and read them back.

Documents lie in ascending doc_id order, each closed by an end id. Files hold
frames of whole documents that decode on their own. Ids are coded by a static
range asymmetric numeral system (rANS): all frames of a shard share one table of id
frequencies, and a frame's ids are dealt in turn to many coder lanes, which NumPy
runs side by side. A frame's checkpoint holds the lanes' states, and a checksum
guards its ids. Frames are rows of a Parquet table, so Spark writes, commits and reads
them on any store.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paysift.llm.words import utf8
from paysift.session import materialize

BITS = 20  # frequencies of a table sum to 2**BITS
LANES = 2048
FRAME_IDS = 1 << 19
#: Text bytes of one shard on average; a task holds its ids, two to four bytes each.
SHARD_BYTES = 12 << 20
#: Words whose ids a worker remembers (about 200 bytes each); further ones are encoded each time.
CACHED_WORDS = 400_000

_FRAMES = "shard long, first long, used int, sizes binary, ids binary, words binary, states binary, checksum long, table binary"


class WordIds(dict):
    """The ids of a word, as little-endian 32-bit integers, encoded when first asked for.

    Valid for tokenizers that fold case and split at white space, and before
    punctuation that follows a letter: there the ids of a text are those of its words.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        super().__init__()
        tokenizer = Tokenizer.from_file(path)
        self.encode, self.tokenize = tokenizer.encode, tokenizer.model.tokenize

    def __missing__(self, word: bytes) -> bytes:
        stem = word.rstrip(b".,!?:;#$%&*")
        if len(stem) < len(word) and stem and stem.decode()[-1].lower().isalpha():
            ids = self[stem] + self[word[len(stem) :]]
        elif word.isalpha():  # a-z only: nothing to normalise or split, so the model alone gives the same ids faster
            ids = b"".join(token.id.to_bytes(4, "little") for token in self.tokenize(word.decode()))
        else:
            ids = np.array(self.encode(word.decode(), add_special_tokens=False).ids, "<u4").tobytes()
        if len(self) < CACHED_WORDS:
            self[word] = ids
        return ids


_tokenizers: dict[str, WordIds] = {}


def text_ids(text: bytes, path: str) -> np.ndarray:
    words = _tokenizers.get(path) or _tokenizers.setdefault(path, WordIds(path))
    if b"<|" in text:  # special strings count only as they are written
        found = [word if b"<|" in word else word.lower() for word in text.split()]
    else:
        found = text.lower().split()
    return np.frombuffer(b"".join(map(words.__getitem__, found)), "<u4")


def frequencies(counts: np.ndarray) -> np.ndarray:
    """Counts scaled to sum to 2**BITS; every id that occurs keeps at least 1."""
    total, room = int(counts.sum()), 1 << BITS
    used = np.flatnonzero(counts)
    out = np.zeros(len(counts), np.int64)
    out[used] = np.maximum(counts[used] * (room - len(used)) // max(total, 1), 1)
    if len(used) == 1:  # a frequency of 2**BITS would overflow the coder
        out[0 if used[0] else 1] = 1
    out[np.argmax(out)] += room - out.sum()
    return out


def encode(ids: np.ndarray, freq: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The word stream and the lanes' states from which decoding starts."""
    freq = freq.astype(np.uint64)
    start = np.cumsum(freq) - freq
    states, out = np.full(LANES, 1 << 32, np.uint64), []
    bits, rest = np.uint64(BITS), np.uint64(64 - BITS)
    for at in range((len(ids) - 1) // LANES * LANES if len(ids) else -1, -1, -LANES):
        now = ids[at : at + LANES]
        f, x = freq[now], states[: len(now)]
        full = x >= f << rest
        out.append((x[full] & np.uint64(0xFFFFFFFF)).astype("<u4"))
        x = np.where(full, x >> np.uint64(32), x)
        high = x // f
        states[: len(now)] = (high << bits) + (x - high * f) + start[now]
    return np.concatenate(out[::-1]) if out else np.zeros(0, "<u4"), states


def decode(stream: np.ndarray, states: np.ndarray, freq: np.ndarray, size: int) -> np.ndarray:
    symbol = np.repeat(np.arange(len(freq), dtype=np.uint32), freq)
    freq = freq.astype(np.uint64)
    start = np.cumsum(freq) - freq
    states, stream, out, used = states.copy(), stream.astype(np.uint64), np.zeros(size, "<u4"), 0
    bits, low = np.uint64(BITS), np.uint64((1 << BITS) - 1)
    for at in range(0, size, LANES):
        x = states[: min(LANES, size - at)]
        slot = x & low
        now = symbol[slot]
        x = freq[now] * (x >> bits) + slot - start[now]
        empty = np.flatnonzero(x < np.uint64(1 << 32))
        x[empty] = (x[empty] << np.uint64(32)) | stream[used : used + len(empty)]
        used += len(empty)
        states[: len(x)] = x
        out[at : at + LANES] = now
    return out


def write_token_files(
    documents: DataFrame, path: str, tokenizer: str | None = None, end_id: int = 1, shard_bytes: int = SHARD_BYTES
) -> None:
    """Encode every text and write its ids with ``end_id`` behind them below ``path``.

    ``tokenizer`` names a ``tokenizers`` file that each executor can read; by default
    word_bpe_49k.json in the folder TOKENIZER_DIR. NULL counts as an empty text. Rows
    without doc_id come first; rows that share one are ordered by text.
    """
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    order = ["doc_id", F.xxhash64("text")]

    def frames(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, ids, docs = None, [], []
        end = np.array([end_id], "<u4")
        for batch in batches:
            data, offsets = utf8(batch["text"])
            raw = data.tobytes()
            shard = shard if shard is not None or not batch.num_rows else batch["place"][0].as_py()
            docs += batch["doc_id"].to_pylist()
            for low, high in zip(offsets[:-1], offsets[1:], strict=True):
                ids.append(np.append(text_ids(raw[low:high], tokenizer), end))
        if not docs:
            return
        freq = frequencies(sum_counts(ids))
        table, at = zlib.compress(freq.astype("<u4").tobytes(), 1), 0
        lengths = np.array([len(i) for i in ids])
        ends = np.cumsum(lengths)
        group = (ends - 1) // FRAME_IDS  # whole documents, by where they end
        for upto in np.append(np.flatnonzero(np.diff(group)) + 1, len(ids)).tolist():
            flat = np.concatenate(ids[at:upto])
            stream, states = encode(flat, freq)
            known = np.array([i is not None for i in docs[at:upto]])
            row = {
                "shard": shard, "first": int(ends[at] - lengths[at]), "used": len(flat), "sizes": lengths[at:upto].astype("<u4").tobytes(),
                "ids": np.array([i or 0 for i in docs[at:upto]], "<i8").tobytes() + known.tobytes(),
                "words": stream.tobytes(), "states": states.tobytes(), "checksum": zlib.crc32(flat.tobytes()), "table": table,
            }
            at = upto
            yield pa.RecordBatch.from_pylist([row], _SCHEMA)

    (texts.repartitionByRange(max(1, -(-size // shard_bytes)), *order).sortWithinPartitions(*order)
        .withColumn("place", F.spark_partition_id().cast("long")).mapInArrow(frames, _FRAMES).write.parquet(path))


_SCHEMA = pa.schema([
    (name, {"long": pa.int64(), "int": pa.int32(), "binary": pa.binary()}[kind])
    for name, kind in (column.split(" ") for column in _FRAMES.split(", "))
])


def sum_counts(ids: list[np.ndarray]) -> np.ndarray:
    size = max(2, 1 + max(int(i.max()) for i in ids))
    counts, some = np.zeros(size, np.int64), 1024
    for at in range(0, len(ids), some):
        counts += np.bincount(np.concatenate(ids[at : at + some]), minlength=size)
    return counts


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """doc_id, start (ids of all documents before it), n_tokens and ids (32-bit little-endian) of each document.

    Frames decode in parallel. A frame whose ids don't match their checksum is an error.
    """
    frames = spark.read.parquet(path)
    shards = frames.groupBy("shard").agg(F.sum("used").alias("all"))
    # one small row per shard; written out so that Spark knows its size when it chooses the join
    starts = materialize(
        shards.select("shard", (F.sum("all").over(Window.orderBy("shard")) - F.col("all")).alias("start")), "starts")

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                freq = np.frombuffer(zlib.decompress(row["table"]), "<u4").astype(np.int64)
                ids = decode(np.frombuffer(row["words"], "<u4"), np.frombuffer(row["states"], "<u8"), freq, row["used"])
                if zlib.crc32(ids.tobytes()) != row["checksum"]:
                    raise ValueError(f"shard {row['shard']}, ids from {row['first']}: they don't match their checksum")
                sizes = np.frombuffer(row["sizes"], "<u4").astype(np.int64)
                ends, raw = np.cumsum(sizes), ids.tobytes()
                yield pa.RecordBatch.from_arrays([
                    pa.array(np.frombuffer(row["ids"], "<i8", len(sizes)),
                             mask=~np.frombuffer(row["ids"], bool, offset=8 * len(sizes))),
                    pa.array(row["start"] + row["first"] + ends - sizes), pa.array(sizes),
                    pa.array([raw[4 * a : 4 * b] for a, b in zip(ends - sizes, ends, strict=True)], pa.binary()),
                ], ["doc_id", "start", "n_tokens", "ids"])

    return frames.join(starts, "shard").mapInArrow(
        documents, "doc_id long, start long, n_tokens long, ids binary"
    )
