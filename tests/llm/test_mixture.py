"""The mix meets its targets, uses blocks evenly and cuts texts exactly."""

from collections import Counter, defaultdict

import numpy as np

from paysift.llm.mixture import draw_counts, mixed_texts, permute, plan_mixture, target_sizes

KIND = "doc_id long, text string, lang string, source string, n_chars long"


def test_targets_are_capped_and_reshared():
    assert target_sizes([100, 100], [1, 3]) == [50, 150]
    assert np.allclose(target_sizes([10, 100, 190], [3, 1, 1]), [30, 135, 135])
    assert target_sizes([0, 5], [1, 1]) == [0, 5]
    assert target_sizes([], []) == []


def test_permutation_is_one_to_one():
    for size in (1, 2, 3, 7, 64, 1000):
        found = permute(np.arange(size), np.full(size, size), np.full(size, 9))
        assert sorted(found) == list(range(size))
    assert list(found) != list(range(1000))


def test_drawn_counts_sum_to_what_is_owed():
    owed = np.array([1000, 5, 300])
    found = draw_counts(owed, 100, 1)
    assert (found.sum(axis=0) == owed).all() and (found >= 0).all() and len(found) >= 13


def test_mix(spark):
    rows = [(i, " ".join(f"w{i}_{k}" for k in range(i * 7 % 90)), "en", f"s{i % 3}" if i % 10 else None, 0) for i in range(400)]
    rows += [(900, None, "en", "s0", 0), (901, "", "en", "only", 0), (5, rows[5][1], "en", rows[5][3], 0), (None, "no id", None, "s1", 1)]
    df = spark.createDataFrame(rows, KIND)
    sized, taken = plan_mixture(df, block_words=10, shard_blocks=300)
    assert sized.count() == len(rows) - 1  # one row comes twice
    size = {(r.key, r.mark): r for r in sized.collect()}
    words, used = Counter(), Counter()
    for r in taken.collect():
        assert 0 <= r.first < r.upto <= size[r.key, r.mark].size and r.turn < 3
        words[r.source] += r.upto - r.first
        used[r.key, r.mark] += r.upto - r.first
    assert all(n <= 3 * size[k].size for k, n in used.items())
    target = {r.source: r.target for r in size.values()}
    assert all(abs(words[s] - t) <= 0.5 for s, t in target.items())
    texts = mixed_texts(df, taken).collect()
    original = {r[0]: Counter((r[1] or "").split()) for r in rows}
    mixed = defaultdict(Counter)
    for r in texts:
        mixed[r.doc_id] += Counter(r.text.split())
        assert set(r.text.split()) <= set(original[r.doc_id]) and r.n_chars == len(r.text)
    assert sum(c.total() for c in mixed.values()) == sum(words.values())
    again = plan_mixture(df.repartition(7), block_words=10, shard_blocks=300)[1]
    assert sorted(map(tuple, again.collect()), key=repr) == sorted(map(tuple, taken.collect()), key=repr)


def test_small_sources_meet_their_targets(spark):
    for size in (1, 100, 140, 300):
        rows = [(i, " ".join(["w"] * size), "en", f"s{i}", 0) for i in range(3)]
        sized, taken = plan_mixture(spark.createDataFrame(rows, KIND))
        words = Counter()
        for r in taken.collect():
            words[r.source] += r.upto - r.first
        assert all(abs(words[r.source] - r.target) <= 0.5 for r in sized.collect()), size


def test_further_columns_stay(spark):
    names = ["key", "mark", "row", "ranges", "_key", "turn", "origin"]
    rows = [(i, f"a{i} b c", "s", *(f"{n}{i}" for n in names)) for i in range(9)]
    df = spark.createDataFrame(rows, ["doc_id", "text", "source", *names])
    assert sorted(map(tuple, mixed_texts(df, plan_mixture(df)[1]).collect())) == rows


def test_empty(spark):
    df = spark.createDataFrame([], KIND)
    sized, taken = plan_mixture(df)
    assert sized.count() == taken.count() == mixed_texts(df, taken).count() == 0
