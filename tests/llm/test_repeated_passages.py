"""Passages that an earlier document holds are removed, as a plain search over all windows finds them."""

import random

from paysift.llm.repeated_passages import remove_repeats


def expected(rows, window):
    """Brute force over every window of every document."""
    words = [(t or "").encode().split() for _, t in rows]
    first = {}
    order = [float("-inf") if i is None else i for i, _ in rows]
    for key, ws in zip(order, words, strict=True):
        for i in range(len(ws) - window + 1):
            seen = tuple(ws[i : i + window])
            first[seen] = min(first.get(seen, float("inf")), key)
    out = []
    for (doc, _), key, ws in zip(rows, order, words, strict=True):
        gone = set()
        for i in range(len(ws) - window + 1):
            if first[tuple(ws[i : i + window])] < key:
                gone.update(range(i, i + window))
        kept = b" ".join(w for i, w in enumerate(ws) if i not in gone).decode()
        out.append((doc, len(ws), len(gone), kept))
    return sorted(out, key=repr)


def found(spark, rows, **how):
    df = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, part string")
    return sorted(map(tuple, remove_repeats(df, **how).collect()), key=repr)


def test_equals_brute_force_over_many_parts(spark):
    draw = random.Random(3)
    shared = [" ".join(draw.choice("abcdefghij") for _ in range(40)) for _ in range(6)]
    rows = []
    for doc in range(120):  # made-up texts with passages that repeat at other places
        pieces = [" ".join(draw.choice("abcdefghijklmnop") for _ in range(draw.randrange(25))) for _ in range(3)]
        pieces += draw.sample(shared, draw.randrange(3)) + ["der " * draw.randrange(30)] * (doc % 7 == 0)
        draw.shuffle(pieces)
        rows.append((doc, draw.choice([" ", "\n", "  \t"]).join(pieces)))
    for size in (400, 1 << 20):
        assert found(spark, rows, part_bytes=size) == expected(rows, 13)
    assert found(spark, rows, window=5, part_bytes=900) == expected(rows, 5)


def test_odd_rows(spark):
    text = " ".join(f"w{i}" for i in range(13))
    rows = [(5, text), (5, text), (None, text), (7, None), (8, ""), (9, "é " * 13), (10, "é " * 13), (11, text + " z")]
    assert found(spark, rows) == expected(rows, 13)
    assert found(spark, []) == []


def test_parts_without_words(spark):
    blank = [(i, [None, "", " \n "][i % 3]) for i in range(9)]
    rows = [*blank, (20, "a b c d e"), (21, "a b c d e")]
    for texts, part in ((blank, 1 << 20), (rows, 3)):
        df = spark.createDataFrame(texts, "doc_id long, text string")
        found = [(r.doc_id, r.n_words, r.n_removed, r.text) for r in remove_repeats(df, 4, part).collect()]
        assert sorted(found, key=repr) == expected(texts, 4)
