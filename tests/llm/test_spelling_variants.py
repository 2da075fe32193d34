"""Near words and forms equal a plain comparison of all pairs."""

import random
import re
from collections import Counter

import pytest

import paysift.llm.spelling_variants as module
from paysift.llm.spelling_variants import Acceptor, spelling_variants, word_counts


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def expected(counts):
    near = {w: [v for v in counts if one_edit(w, v)] for w in counts}
    form = {}
    for w, others in near.items():
        best = min(others, key=lambda v: (-counts[v], v), default=None)
        form[w] = best if best and counts[best] >= 5 * counts[w] else None
    out = []
    for w in sorted(counts):
        root = w
        while form[root]:
            root = form[root]
        out.append((w, form[w], root, counts[w], len(near[w]), counts[form[w]] if form[w] else None))
    return out


def found(spark, counts):
    return sorted(map(tuple, spelling_variants(spark.createDataFrame(counts, "word string, n long")).collect()))


@pytest.mark.parametrize("most", [50_000, 3])
def test_equals_all_pairs(spark, monkeypatch, most):
    """Few letters make many near words and repeated letters; a small ``most`` halves groups down to one place."""
    monkeypatch.setattr(module, "GROUP_WORDS", most)
    monkeypatch.setattr(module, "STRETCH", 4)
    draw = random.Random(1)
    words = {"".join(draw.choices("abé", k=draw.randrange(1, 9))) for _ in range(300)}
    counts = {w: draw.choice([5, 6, 25, 30, 125, 700, 4000]) for w in words}
    assert found(spark, list(counts.items())) == expected(counts)


def test_acceptor_shares_endings():
    acceptor = Acceptor(["walking", "talking", "walks", "talks"])
    assert len(acceptor.states) == 8  # start, after w or t, a, l, k, i, n and one end behind g and s
    assert sorted(acceptor.near()) == [("talking", "walking"), ("talks", "walks")]


def test_counts_whole_texts(spark):
    texts = ["Straße STRASSE straße, naïve×naïve", None, "", "Àbcdef àbcdef", "don't-stop" * 3000, "x" * 300_000]
    want = Counter(w for t in texts if t for w in re.findall("[A-Za-zÀ-ÿ]+", re.sub("[A-Z]", lambda m: m[0].lower(), t)) if len(w) >= 4)
    rows = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, n int")
    assert dict(map(tuple, word_counts(rows, 4, 1).collect())) == want
    assert word_counts(rows, 4, 3001).count() == 0


def test_odd_rows(spark):
    long = "ab" * 100_000
    rows = [("colour", 50), ("colour", 50), ("color", 7), (None, 9), ("", 9), (long, 5), (long[:-1], 50), (long[:70_000] + "x" + long[70_001:], 6)]
    result = {r.word: r for r in spelling_variants(spark.createDataFrame(rows, "word string, n long")).collect()}
    assert len(result) == 5
    assert (result["color"].form, result["colour"].n) == ("colour", 100)
    assert (result[long].form, result[long].n_near, result[long].root) == (long[:-1], 2, long[:-1])
    assert found(spark, []) == []
