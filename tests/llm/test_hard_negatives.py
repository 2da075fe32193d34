"""Hard negatives equal a plain search over all pairs."""

import math
import random

import pytest
from pyspark.sql import functions as F

import paysift.llm.hard_negatives as module
from paysift.llm.hard_negatives import hard_negatives

SCHEMA = "vec_id long, embedding array<float>, label int, id string"


def usable(row):
    return None not in row[:3] and all(x is not None and math.isfinite(x) for x in row[1])


def expected(rows, every):
    rows = [(i, label, [math.floor(256 * x) for x in v]) for i, v, label, _ in filter(usable, rows)]
    out = []
    for anchor, label, v in rows:
        if anchor % every:
            continue
        scored = sorted((-sum(a * b for a, b in zip(v, w)), i, other) for i, other, w in rows if i != anchor)
        for p, positive, _ in [s for s in scored if s[2] == label][:5]:
            fit = [s for s in scored if s[2] != label and 30 * -p <= 100 * -s[0] <= 90 * -p][:10]
            out += [(anchor, positive, rank, i, -p, -s) for rank, (s, i, _) in enumerate(fit, 1)]
    return sorted(out)


def found(spark, rows, every):
    return sorted(map(tuple, hard_negatives(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % every == 0).collect()))


@pytest.mark.parametrize("spread", [0.05, 0.6])
def test_equals_all_pairs(spark, monkeypatch, spread):
    """Small blocks, several groups of anchors, narrow and wide clusters, lengths from 0.1 to 10."""
    monkeypatch.setattr(module, "BLOCK_CELLS", 8 * 150)
    monkeypatch.setattr(module, "FIRST_ROWS", 20)
    draw = random.Random(2)
    centres = [[draw.gauss(0, 1) for _ in range(8)] for _ in range(6)]
    rows = []
    for i in range(1500):
        size = draw.choice([0.1, 1, 1, 10])
        rows.append((i, [round(1024 * size * (c + draw.gauss(0, spread))) / 1024 for c in draw.choice(centres)], draw.randrange(3), None))
    assert found(spark, rows, 7) == expected(rows, 7)


def test_coordinate_ranges_rule_rows_out():
    """Near a narrow cluster, only few rows are scored, and none that reaches the bar is missing."""
    import numpy as np

    draw = np.random.default_rng(1)
    directions = np.repeat(draw.normal(size=(40, 16)), 100, axis=0) + draw.normal(scale=0.02, size=(4000, 16))
    codes = np.floor(256 * directions / np.linalg.norm(directions, axis=1, keepdims=True)).astype(np.int64)
    block = module._Block(np.arange(4000), np.zeros(4000), codes)
    anchor = codes[0]
    rows = block.candidates(anchor, 0.95 * float(anchor @ anchor))
    scores = block.codes[module.FIRST_ROWS :] @ anchor
    assert set(np.flatnonzero(scores >= 0.95 * float(anchor @ anchor)) + module.FIRST_ROWS) <= set(rows.tolist())
    assert len(rows) < 400


def test_odd_rows(spark):
    same = [(i, [0.5, 0.5], i % 2, "x") for i in range(40)]  # ties everywhere
    odd = [(100, None, 1, "x"), (101, [0.1, None], 1, "x"), (102, [float("nan"), 1.0], 1, "x"), (103, [float("inf"), 1.0], 0, "x"),
           (104, [0.5, 0.4], None, "x"), (None, [0.4, 0.5], 1, "x"), (105, [], 0, "x"), (110, [0.9], 1, "x"), (120, [0.0, 0.0], 1, "x"), (130, [3e38, 1.0], 1, "x")]
    small = [(200 + i, [0.3, 0.2 + i / 50], i % 2, "x") for i in range(30)]
    rows = [r for r in same + odd + small if r[0] != 130]
    assert found(spark, rows, 10) == expected(rows, 10)
    assert found(spark, rows + same + small, 10) == expected(rows, 10)  # a repeated row counts once
    assert found(spark, same + odd, 10)  # a huge component is held within bounds
    assert found(spark, [], 10) == []
    assert found(spark, same[:1], 10) == []
