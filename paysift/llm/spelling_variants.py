"""Spelling variants: words that differ by one letter, and the common form of each.

The vocabulary becomes a minimal acceptor, a graph of states that shares equal word endings.
Composed with a transducer for one edit and with itself again, it accepts exactly the pairs of
words one edit apart. The composition never lists candidate spellings: it follows both
words in step and visits only pairs of states that real words reach.

Spark splits that work by the part of the words that an edit leaves alone. An edit in the
second half leaves the first half equal, and one in the first half the second. Words with an
equal half start in one state and meet in one task. A group too large for a task is halved
again, down to words that differ in one place only, so no group is unbounded.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from itertools import combinations, groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paysift.session import materialize

#: Runs of Latin letters; the range U+00C0 to U+00FF is taken whole.
LETTERS = re.compile("[A-Za-zÀ-ÿ]+")

#: Most words in one group. Words that differ in one place only stay together: with 116 letters, fewer than 14,000.
GROUP_WORDS = 50_000
#: Longer stretches are halved before states are built for them.
STRETCH = 64
#: Distinct words that a task counts before it passes them on.
COUNTED_AT_ONCE = 200_000


class Acceptor:
    """Minimal acceptor of some words, and the pairs among them that are one edit apart."""

    def __init__(self, words: list[str]):
        self.states: list[tuple] = []  # (whether a word may end here, ((letter, next state), ...))
        self._known: dict[tuple, int] = {}
        self._shared: dict[tuple[int, int], list[str]] = {}
        self._near: dict[int, list[tuple[str, str]]] = {}
        self.start = self._state(sorted(set(words)), 0)

    def _state(self, words: list[str], depth: int) -> int:
        ends = len(words[0]) == depth
        arcs = tuple((letter, self._state(list(group), depth + 1)) for letter, group in groupby(words[ends:], lambda w: w[depth]))
        state = self._known.setdefault((ends, arcs), len(self.states))  # states with equal endings are one
        if state == len(self.states):
            self.states.append((ends, arcs))
        return state

    def shared(self, a: int, b: int) -> list[str]:
        """Endings that both states accept."""
        pair = (a, b) if a < b else (b, a)
        if pair not in self._shared:
            (ends, arcs), (also, others) = self.states[a], self.states[b]
            others = dict(others)
            self._shared[pair] = [""] * (ends and also) + [
                letter + rest for letter, target in arcs if letter in others for rest in self.shared(target, others[letter])]
        return self._shared[pair]

    def near(self, state: int | None = None) -> list[tuple[str, str]]:
        """Pairs of accepted endings one edit apart, a shorter one first. Each pair comes once: a letter counts as inserted at its last possible place."""
        state = self.start if state is None else state
        if state not in self._near:
            arcs, out = self.states[state][1], []
            for letter, target in arcs:
                out += [(letter + a, letter + b) for a, b in self.near(target)]
                out += [(rest, letter + rest) for rest in self.shared(state, target) if rest[:1] != letter]
            for (one, a), (other, b) in combinations(arcs, 2):
                out += [(one + rest, other + rest) for rest in self.shared(a, b)]
            self._near[state] = out
        return self._near[state]


def near_pairs(words: list[str], short: int, places: int) -> Iterator[tuple[str, str]]:
    """Pairs one edit apart, at one of the first ``places``, among words of ``short`` or ``short`` + 1 letters.

    Pairs of two longer words are left to the group where those are the short ones.
    """
    if len(words) < 2:
        return
    if places > STRETCH:
        half = places // 2
        same_end, same_start = defaultdict(list), defaultdict(list)
        for word in words:
            cut = len(word) - (short - half)
            same_end[word[cut:]].append(word[:cut])
            same_start[word[:half]].append(word[half:])
        for end, starts in same_end.items():
            yield from ((a + end, b + end) for a, b in near_pairs(starts, half, half))
        for start, ends in same_start.items():
            yield from ((start + a, start + b) for a, b in near_pairs(ends, short - half, places - half))
        return
    for a, b in Acceptor(words).near():
        if len(a) == short and (len(b) == short or _same_letters(a, b) < places):
            yield a, b


def _same_letters(a: str, b: str) -> int:
    """Length of the common start."""
    return next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))


def word_counts(documents: DataFrame, least_letters: int = 6, least_count: int = 5) -> DataFrame:
    """``word`` and ``n`` of all runs of letters in the whole texts of ``documents``, A to Z lower-cased. NULL has none."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter = Counter()

        def flush():
            batch = pa.RecordBatch.from_arrays([pa.array(list(counts), pa.string()), pa.array(list(counts.values()), pa.int64())], ["word", "n"])
            counts.clear()
            return batch

        for batch in batches:
            for text in batch.column(0):
                if text.is_valid:
                    counts.update(w for w in LETTERS.findall(text.as_py().encode().lower().decode()) if len(w) >= least_letters)
                if len(counts) > COUNTED_AT_ONCE:
                    yield flush()
        yield flush()

    return documents.select("text").mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= least_count)


def _near_words(words: DataFrame) -> DataFrame:
    """``word`` and ``near`` for all words one edit apart, in both directions."""
    # ``size`` is the length of a pair's shorter word, [low, high) where the edit may lie.
    length = F.length("word")
    parts = words.select("word", F.explode(F.array(length, length - 1)).alias("size"), F.lit(0).alias("low")).withColumn("high", F.col("size") + 1)
    group, ready = ["size", "low", "high", "start", "end"], None
    while True:
        middle = F.floor((F.col("low") + F.col("high")) / 2).cast("int")
        halves = F.array(F.struct(F.col("low").alias("low"), middle.alias("high")), F.struct(middle.alias("low"), F.col("high").alias("high")))
        parts = parts.select("word", "size", F.inline(halves)).where("low < high")
        parts = parts.withColumn("start", F.left("word", F.col("low"))).withColumn("end", F.right("word", F.greatest(F.col("size") - F.col("high"), F.lit(0))))
        parts = materialize(parts, "word-parts")
        sizes = parts.groupBy(group).agg(F.count("*").alias("members")).where("members > 1")
        sized = parts.join(sizes, group)
        whole = (F.col("members") <= GROUP_WORDS) | (F.col("high") - F.col("low") == 1)
        small = sized.where(whole).groupBy(group).agg(F.collect_list("word").alias("words"))
        ready = small if ready is None else ready.union(small)
        parts = sized.where(~whole).select("word", "size", "low", "high")
        if parts.isEmpty():
            break

    def compose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                size, low, high, start, end, words = (column[row].as_py() for column in batch.columns)
                stretches = [w[low : len(w) - len(end)] for w in words]
                pairs = [(start + a + end, start + b + end) for a, b in near_pairs(stretches, size - low - len(end), high - low)]
                if pairs:
                    one, other = zip(*pairs)
                    yield pa.RecordBatch.from_arrays([pa.array(one + other, pa.string()), pa.array(other + one, pa.string())], ["word", "near"])

    return ready.mapInArrow(compose, "word string, near string")


def _last_forms(forms: DataFrame) -> DataFrame:
    """``word`` and ``root`` of words with a ``form``: the end of the chain of forms. Each turn doubles the steps taken."""
    links = materialize(forms.select("word", F.col("form").alias("root")), "forms")
    while True:
        ahead = links.select(F.col("word").alias("root"), F.col("root").alias("further"))
        moved = materialize(links.join(ahead, "root", "left"), "forms")
        if moved.where("further is not null").isEmpty():
            return links
        links = moved.select("word", F.coalesce("further", "root").alias("root"))


def spelling_variants(words: DataFrame, least_ratio: int = 5) -> DataFrame:
    """The common form of each of ``words`` (word, n): word, form, root, n, n_near, form_n.

    ``n_near`` counts the words that differ by exactly one inserted, deleted or replaced code point. The most frequent of them
    (on ties the first in code-point order) is the word's form if it occurs at least ``least_ratio`` times as often,
    else the form is NULL. ``root`` is where the forms of forms end, the word itself if it has none. Words that are repeated
    are added up; NULL and empty words are left out.
    """
    words = materialize(words.where("word <> ''").groupBy("word").agg(F.sum("n").alias("n")), "words")
    near = _near_words(words).join(words.withColumnRenamed("word", "near"), "near")
    best = near.groupBy("word").agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("n")).alias("down"), "near")).alias("best"))
    common = -F.col("best.down") >= least_ratio * F.col("n")
    judged = words.join(best, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(common, F.col("best.near")).alias("form"), F.when(common, -F.col("best.down")).alias("form_n"))
    judged = materialize(judged, "variants")
    return judged.join(_last_forms(judged.where("form is not null")), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
