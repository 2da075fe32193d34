"""Tell the language of documents with Bloom filters over letter sequences.

A table of 64-bit words is a Bloom filter for 64 languages at once: bit l of each
word belongs to language l. Looking up a four-byte sequence yields, in two reads
joined by AND, every language that holds it. A text's hits per language, less those
that the filter's fill makes by chance, decide.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paysift.llm.words import slices, utf8

#: Texts to learn from, at most about so many for each language, chosen by a hash of doc_id.
SAMPLE = 2000
#: Slots of the filter. Four languages fill a few per cent of them.
SLOTS_LOG2 = 20
#: Fewer sequences don't tell whether a text is in a known language.
LEAST_GRAMS = 4

_LETTER = np.zeros(256, bool)
_LETTER[97:123] = _LETTER[128:] = True


@dataclass
class LanguageFilter:
    """Languages, the most common first, and one table for each 64 of them."""

    languages: list[str]
    tables: list[np.ndarray]


def _grams(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Lower-case sequences of four bytes with letters in the middle, and each row's first; a space is around each text."""
    data = np.insert(data, offsets, 32)
    letter = _LETTER[data]
    wide = np.where(letter, data, 32).astype(np.uint32)
    if len(wide) < 4:
        return wide[:0], np.zeros(len(offsets), np.int64)
    grams = wide[:-3] | wide[1:-2] << np.uint32(8) | wide[2:-1] << np.uint32(16) | wide[3:] << np.uint32(24)
    at = np.flatnonzero(letter[1:-2] & letter[2:-1])
    return grams[at], np.searchsorted(at, offsets + np.arange(len(offsets)))


def _slots(grams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    shift = np.uint32(32 - SLOTS_LOG2)
    return grams * np.uint32(0x9E3779B1) >> shift, (grams ^ grams >> np.uint32(15)) * np.uint32(0x85EBCA77) >> shift


def fit_languages(labelled: DataFrame, sample: int = SAMPLE) -> LanguageFilter:
    """Learn which sequences each value of ``lang`` holds, from (doc_id, text, lang).

    Rows without lang or text teach nothing. A sequence belongs to a language if two
    or more sampled texts hold it and it is not far rarer there than in another one.
    """
    known = labelled.where("lang is not null and text is not null").select("doc_id", "text", "lang")
    sizes = {r[0]: r[1] for r in known.groupBy("lang").count().collect()}
    languages = sorted(sizes, key=lambda lang: (-sizes[lang], lang))
    if not languages:
        return LanguageFilter([], [])
    share = F.element_at(F.create_map(*[F.lit(x) for lang in languages for x in (lang, sample / sizes[lang])]), F.col("lang"))
    chosen = known.where(F.pmod(F.xxhash64("doc_id", F.lit(11)), F.lit(1 << 20)) < share * (1 << 20))

    def grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lang, text in zip(batch["lang"].to_pylist(), batch["text"], strict=True):
                found = np.unique(_grams(*utf8(pc.utf8_lower(pa.array([text]))))[0])
                yield pa.RecordBatch.from_arrays(
                    [pa.array([lang] * len(found), pa.string()), pa.array(found.astype(np.int64))], ["lang", "gram"])

    texts = dict(chosen.groupBy("lang").count().collect())
    counted = chosen.mapInArrow(grams, "lang string, gram long").groupBy("gram", "lang").count().where("count > 1").toArrow()
    order = {lang: i for i, lang in enumerate(languages)}
    lang = np.array([order[x] for x in counted["lang"].to_pylist()], np.int64)
    gram = counted["gram"].to_numpy().astype(np.uint32)
    rate = counted["count"].to_numpy() / np.array([texts.get(x, 1) for x in languages])[lang]
    _, same = np.unique(gram, return_inverse=True)
    highest = np.zeros(len(same))
    np.maximum.at(highest, same, rate)
    held = rate * 20 >= highest[same]
    tables = []
    for low in range(0, len(languages), 64):
        table = np.zeros(1 << SLOTS_LOG2, np.uint64)
        here = held & (lang >= low) & (lang < low + 64)
        for slots in _slots(gram[here]):
            np.bitwise_or.at(table, slots, np.uint64(1) << (lang[here] - low).astype(np.uint64))
        tables.append(table)
    return LanguageFilter(languages, tables)


def identify_language(documents: DataFrame, model: LanguageFilter) -> DataFrame:
    """doc_id, lang_pred, score and coverage for every input row.

    ``lang_pred`` is ``und`` for texts that are NULL or have no letters, and when no
    language was learned. ``score`` compares the best language with the next (1: only
    one fits; 0.5: a tie, which the more common language wins; 0: nothing known).
    ``coverage`` is the share of the text's sequences that its language holds,
    NULL for texts with letters but too few sequences to judge.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        chance = [_chance(table, min(64, len(model.languages) - 64 * i)) for i, table in enumerate(model.tables)]
        for batch in batches:
            data, offsets = utf8(pc.utf8_lower(batch["text"]))
            for low, high in slices(offsets):
                text = data[offsets[low] : offsets[high]]
                found = _decide(text, offsets[low : high + 1] - offsets[low], model, chance)
                yield pa.RecordBatch.from_arrays([batch["doc_id"][low:high], *found], ["doc_id", "lang_pred", "score", "coverage"])

    return documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).mapInArrow(
        predict, "doc_id long, lang_pred string, score double, coverage double"
    )


def _chance(table: np.ndarray, languages: int) -> np.ndarray:
    """How often each language's bit is set in both slots by chance."""
    return np.array([float((table >> np.uint64(i) & np.uint64(1)).mean()) ** 2 for i in range(languages)])


def _decide(data: np.ndarray, offsets: np.ndarray, model: LanguageFilter, chance: list[np.ndarray]) -> list[pa.Array]:
    rows = len(offsets) - 1
    letters = np.diff(np.concatenate(([0], np.cumsum(_LETTER[data])))[offsets]) > 0
    plain = np.diff(np.concatenate(([0], np.cumsum(_LETTER[data] & (data < 128))))[offsets]) > 0
    for row in np.flatnonzero(letters & ~plain):  # non-ASCII only: signs or letters
        letters[row] = any(map(str.isalpha, data[offsets[row] : offsets[row + 1]].tobytes().decode()))
    if not model.languages:
        return [pa.array(["und"] * rows), pa.array(np.zeros(rows)), pa.array(np.zeros(rows))]
    grams, first = _grams(data, offsets)
    slots, total, hits = _slots(grams), np.diff(first), []
    for table, by_chance in zip(model.tables, chance, strict=True):
        masks = table[slots[0]] & table[slots[1]]
        for i, error in enumerate(by_chance):
            sums = np.concatenate(([0], np.cumsum(masks >> np.uint64(i) & np.uint64(1), dtype=np.int64)))
            hits.append(np.maximum(np.diff(sums[first]) - total * error, 0) / (1 - error + 1e-12))
    hits = np.array(hits)
    best = hits.argmax(axis=0)
    top = hits.max(axis=0)
    hits[best, np.arange(rows)] = 0
    score = np.where(letters, top / np.maximum(top + hits.max(axis=0), 1e-9), 0)
    names = np.where(letters, np.array(model.languages, object)[best], "und")
    coverage = pa.array(np.minimum(top / np.maximum(total, 1), 1), mask=letters & (total < LEAST_GRAMS))
    return [pa.array(names.tolist(), pa.string()), pa.array(score), coverage]
