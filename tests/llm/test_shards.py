"""Shards are even runs along the curve, and narrow in each dimension."""

import itertools

import numpy as np

from paysift.llm.shards import assign_shards, hilbert_index


def test_curve_visits_neighbouring_cells():
    for bits, size in ((3, 2), (2, 3), (2, 4)):
        cells = np.array(list(itertools.product(range(1 << bits), repeat=size)))
        index = hilbert_index(cells, bits)
        assert sorted(index) == list(range(len(cells)))
        path = cells[np.argsort(index)]
        assert (np.abs(np.diff(path, axis=0)).sum(axis=1) == 1).all()


def test_even_gapless_and_narrow(spark):
    rows = [(i, f"text {i % 50}", f"l{i % 4}", f"source{i % 9}", i % 97, "x") for i in range(1003)]
    rows += [(i, None, None, None, None, None) for i in range(2000, 2020)]
    df = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, shard string")
    found = assign_shards(df, shards=7, part_bytes=1000).collect()
    assert sorted(r.doc_id for r in found) == sorted(r[0] for r in rows)
    shards = [[r for r in found if r.shard == i] for i in range(7)]
    assert max(map(len, shards)) - min(map(len, shards)) <= 1
    assert all(sorted(r.slot for r in s) == list(range(len(s))) for s in shards)
    assert np.mean([len({r.lang for r in s}) for s in shards]) < 3.5


def test_few_rows(spark):
    kind = "doc_id long, text string, lang string, source string, n_chars long"
    assert assign_shards(spark.createDataFrame([], kind)).count() == 0
    found = assign_shards(spark.createDataFrame([(1, "a", "en", "s", 1), (1, "a", "en", "s", 1)], kind)).collect()
    assert len({r.shard for r in found}) == 2 and {r.slot for r in found} == {0}
