"""Score text quality by the labels of the most similar labelled texts.

A text becomes counts of its words, hashed to a fixed number of terms, of neighbouring
character classes (letters one by one; capitals, digits, white space and signs in
groups) and of repeated words. A truncated singular
value decomposition of labelled texts' counts gives latent vectors. Each document is
compared with all labelled vectors, exactly and in blocks, and its nearest neighbours
vote with their similarity.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paysift.llm.words import hash_words, rows_of, slices, utf8, word_bounds

#: Labelled texts to learn from, at most about so many, chosen by a hash of doc_id.
SAMPLE = 4000
DIMENSIONS = 64
NEIGHBOURS = 16

#: Hashed words: different words rarely share one of so many terms within a text.
TERMS = 1024

_CLASSES = 48
_PAIRS = _CLASSES * _CLASSES
_WIDTH = _PAIRS + TERMS + 2


def _classes() -> np.ndarray:
    out = np.full(256, 31, np.int64)  # control characters and rare signs
    out[97:123] = np.arange(26)
    out[65:91], out[48:58], out[32], out[10] = 26, 27, 28, 29
    for i, sign in enumerate(b".,!?#$%&*|-:;'\""):
        out[sign] = 32 + i
    out[128:], out[192:] = 47, 30  # inner and first bytes of non-ASCII characters
    return out


_CLASS = _classes()


@dataclass
class LabelledVectors:
    weights: np.ndarray  # of each count
    axes: np.ndarray  # counts x latent dimensions
    vectors: np.ndarray  # labelled texts x latent dimensions, of length 1
    labels: np.ndarray
    share: float  # of label 1


def text_counts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Relative counts of class pairs and words, and the shares of words that repeat the last one or any before.

    Counts enter by their square roots. Words count as written, but for the case of A-Z.
    """
    rows, size = len(offsets) - 1, _PAIRS
    pair = np.zeros(0, np.int64)
    if len(data) > 1:
        kind = _CLASS[data]
        pair = rows_of(offsets)[1:] * size + kind[:-1] * _CLASSES + kind[1:]
        edge = offsets[1:-1]
        pair = np.delete(pair, edge[(edge > 0) & (edge < len(data))] - 1)
    out = np.zeros((rows, _WIDTH), np.float32)
    out[:, :size] = np.bincount(pair, minlength=rows * size).reshape(rows, size)
    out[:, :size] = np.sqrt(out[:, :size] / np.maximum(np.diff(offsets), 1)[:, None])
    starts, ends, first = word_bounds(data, offsets)
    words, row, n = hash_words(data, starts, ends), rows_of(first), np.maximum(np.diff(first), 1)
    folded = np.where((data >= 65) & (data <= 90), data + 32, data).astype(np.uint8)
    term = row * TERMS + (hash_words(folded, starts, ends) >> np.uint64(40)).astype(np.int64) % TERMS
    out[:, size:-2] = np.sqrt(np.bincount(term, minlength=rows * TERMS).reshape(rows, TERMS) / n[:, None])
    again = np.flatnonzero((words[1:] == words[:-1]) & (row[1:] == row[:-1]))
    out[:, -2] = np.bincount(row[again], minlength=rows) / n
    keys = np.unique(row.astype(np.uint64) << np.uint64(44) | words >> np.uint64(20))
    distinct = np.bincount((keys >> np.uint64(44)).astype(np.int64), minlength=rows)
    out[:, -1] = np.where(np.diff(first) > 0, 1 - distinct / n, 0) ** 2
    return out


def fit_quality(labelled: DataFrame, sample: int = SAMPLE) -> LabelledVectors:
    """Learn from (doc_id, text, quality); rows without text or quality teach nothing."""
    known = labelled.where("quality is not null and text is not null").select("doc_id", "text", "quality")
    size = known.count()
    chosen = known.where(F.pmod(F.xxhash64("doc_id", F.lit(5)), F.lit(1 << 52)) < int((1 << 52) * min(1, sample / max(size, 1))))

    def counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = utf8(batch["text"])
            for low, high in slices(offsets):
                found = text_counts(data[offsets[low] : offsets[high]], offsets[low : high + 1] - offsets[low])
                rows = [row.tobytes() for row in found.astype(np.float16)]
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"][low:high], batch["quality"][low:high], pa.array(rows, pa.binary())], ["doc_id", "quality", "counts"])

    table = chosen.select("doc_id", "text", F.col("quality").cast("int").alias("quality")).mapInArrow(
        counts, "doc_id long, quality int, counts binary").toArrow().sort_by("doc_id")
    matrix = np.frombuffer(b"".join(table["counts"].to_pylist()), np.float16).reshape(-1, _WIDTH).astype(np.float32)
    labels = table["quality"].to_numpy().astype(np.float32)
    if not len(labels):
        return LabelledVectors(np.zeros(_WIDTH, np.float32), np.zeros((_WIDTH, 1), np.float32), np.zeros((0, 1), np.float32), labels, 0.5)
    held = np.maximum((matrix > 0).sum(axis=0), 1)
    weights = (1 + np.log(len(matrix) / held)).astype(np.float32)
    weights[-2:] = 3
    matrix *= weights
    # the right singular vectors are the eigenvectors of the terms' products
    _, axes = np.linalg.eigh(matrix.T @ matrix)
    axes = np.ascontiguousarray(axes[:, ::-1][:, :DIMENSIONS], np.float32)
    return LabelledVectors(weights, axes, _unit(matrix @ axes), labels, float(labels.mean()))


def _unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)


def score_quality(documents: DataFrame, model: LabelledVectors) -> DataFrame:
    """doc_id and score (0 to 1; higher: label 1 is likelier) for every input row.

    NULL and empty texts, and all texts when nothing was learned, get the share of label 1.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = utf8(batch["text"])
            for low, high in slices(offsets):
                found = vote(text_counts(data[offsets[low] : offsets[high]], offsets[low : high + 1] - offsets[low]), shared.value)
                yield pa.RecordBatch.from_arrays([batch["doc_id"][low:high], pa.array(found, pa.float64())], ["doc_id", "score"])

    return documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).mapInArrow(
        score, "doc_id long, score double"
    )


def vote(counts: np.ndarray, model: LabelledVectors, block: int = 1024) -> np.ndarray:
    out = np.full(len(counts), model.share)
    near = min(NEIGHBOURS, len(model.labels))
    vectors = _unit((counts * model.weights) @ model.axes)
    for at in range(0, len(counts) if near else 0, block):
        cosine = vectors[at : at + block] @ model.vectors.T
        best = np.argpartition(cosine, -near, axis=1)[:, -near:]
        weight = np.maximum(np.take_along_axis(cosine, best, axis=1), 0).astype(float) ** 32 + 1e-12
        found = (weight * model.labels[best]).sum(axis=1) / weight.sum(axis=1)
        some = vectors[at : at + block].any(axis=1)
        out[at : at + block][some] = np.clip(found[some], 0, 1)
    return out
