"""Near-duplicate groups equal the connected groups of a brute-force comparison."""

import random
from collections import Counter

import numpy as np
import pyarrow as pa

from paysift.llm.near_duplicates import near_duplicates, shingle_counts, signatures
from paysift.llm.words import utf8


def bag(text):
    words = (text or "").split()
    return Counter(tuple(words[i : i + 5]) for i in range(max(len(words) - 4, min(len(words), 1))))


def jaccard(a, b):
    return sum((a & b).values()) / max(sum((a | b).values()), 1)


def test_signatures_estimate_weighted_similarity():
    draw = random.Random(1)
    a = [draw.choice("abcde") for _ in range(3000)]  # few words, so shingles repeat
    b = a[:2200] + [draw.choice("abcde") for _ in range(800)]
    texts = [" ".join(a), " ".join(b)]
    keys, counts = shingle_counts(*utf8(pa.array(texts)), 5)
    assert counts.max() > 2
    one, two = signatures(keys, counts, 2, 6000)
    assert abs(np.mean(one == two) - jaccard(bag(texts[0]), bag(texts[1]))) < 0.03


def test_groups_equal_brute_force(spark):
    draw = random.Random(2)
    word = lambda: "".join(draw.choice("abcdefgh") for _ in range(3))
    rows = []
    for family in range(12):  # made-up texts: near copies, half copies and exact copies
        base = [word() for _ in range(120)]
        for copy in range(6):
            text = list(base)
            for _ in range(copy % 3):
                text[draw.randrange(120)] = word()
            rows.append(" ".join(text if copy < 5 else text[:60] + [word() for _ in range(60)]))
    rows += ["a b", "a b", "a c", "", None, " \n", "x " * 500, "x " * 480, "x " * 200]
    docs = list(enumerate(rows, 100))
    bags = [bag(t) for _, t in docs]
    root = list(range(len(docs)))
    for i in range(len(docs)):
        for j in range(i):
            if bags[i] and jaccard(bags[i], bags[j]) >= 0.8:
                old, new = max(root[i], root[j]), min(root[i], root[j])
                root = [new if r == old else r for r in root]
    df = spark.createDataFrame([(i, t, "x") for i, t in docs], "doc_id long, text string, key string")
    found = {r.doc_id: r for r in near_duplicates(df).collect()}
    assert {i: found[i].group_id for i, _ in docs} == {i: root[i - 100] + 100 for i, _ in docs}
    assert all(r.kept == (r.doc_id == r.group_id) for r in found.values())
    assert all(r.group_size == root.count(r.group_id - 100) for r in found.values())


def edited(draw, words, times):
    """Made-up text: ``words`` with new words at some places, far enough apart to change five shingles each."""
    words = list(words)
    for at in draw.sample(range(5, len(words) - 5, 5), times):
        words[at] = new_word(draw)
    return words


def new_word(draw):
    return "".join(draw.choice("abcdefghij") for _ in range(8))


def assert_groups_of_all_pairs(spark, texts):
    """Compare with the groups that links between any two texts make; no text may hold a shingle twice."""
    names = {}
    holds = np.zeros((len(texts), sum(len(t) for t in texts)), np.float32)
    for row, words in enumerate(texts):
        holds[row, [names.setdefault(tuple(words[i : i + 5]), len(names)) for i in range(len(words) - 4)]] = 1
    holds = holds[:, : len(names)]
    both, size = holds @ holds.T, holds.sum(axis=1)
    linked = both >= 0.8 * (size[:, None] + size - both) - 1e-6
    root, before = np.arange(len(texts)), None
    while before is None or (root != before).any():
        before, root = root, np.where(linked, root, len(texts)).min(axis=1)
    df = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    found = {r.doc_id: r.group_id for r in near_duplicates(df).collect()}
    wrong = [i for i in range(len(texts)) if found[i] != root[i]]
    assert not wrong, f"{len(wrong)} of {len(texts)} texts are in another group"
    return root


def test_copies_that_are_only_like_their_base(spark):
    draw = random.Random(3)
    base = [new_word(draw) for _ in range(150)]
    texts = [edited(draw, base, 3) for _ in range(1200)]
    texts[700] = base
    assert not assert_groups_of_all_pairs(spark, texts).any()


def test_near_pairs_among_many_texts_of_one_template(spark):
    draw = random.Random(4)
    template = [new_word(draw) for _ in range(150)]
    texts = [edited(draw, template, 4) for _ in range(600)]
    texts += [edited(draw, text, 3) for text in texts]
    root = assert_groups_of_all_pairs(spark, texts)
    assert (root[600:] < 600).all() and len(set(root.tolist())) > 300


def test_odd_rows(spark):
    df = spark.createDataFrame([(None, "a b c"), (3, "a b c"), (3, "a b c"), (4, None)], "doc_id long, text string")
    found = sorted(map(tuple, near_duplicates(df).collect()), key=repr)
    assert found == sorted([(None, None, 3, True), (3, None, 3, False), (3, None, 3, False), (4, 4, 1, True)], key=repr)
    assert near_duplicates(df.limit(0)).count() == 0
