"""Benchmark hits equal a plain search for every window."""

import random
import re

import paysift.llm.decontaminate as module
from paysift.llm.decontaminate import benchmark_hits

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def expected(docs, items, window):
    out = []
    for doc, text in docs:
        places = [m.span() for m in WORD.finditer(lower(text))]
        words = [lower(text)[a:b] for a, b in places]
        hit, held = set(), set()
        for item, question in items:
            asked = WORD.findall(lower(question))
            size = min(window, len(asked))
            for piece in {tuple(asked[i : i + size]) for i in range(len(asked) - size + 1)} - {()}:
                for i in range(len(words) - size + 1):
                    if tuple(words[i : i + size]) == piece:
                        hit |= set(range(i, i + size))
                        held.add(item)
        covered = "".join(words[i] for i in sorted(hit))
        out.append((doc, len(words), len(hit), sorted(held - {None}), covered))
    return out


def found(spark, docs, items, window):
    d = spark.createDataFrame([(i, t, 1) for i, t in docs], "doc_id long, text string, item_id int")
    b = spark.createDataFrame(items, "item_id long, text string")
    text = dict(docs)
    return sorted((r.doc_id, r.n_words, r.n_hit, r.item_ids, "".join(
        "".join(WORD.findall(lower(text[r.doc_id][s.start : s.end]))) for s in r.spans)) for r in benchmark_hits(d, b, window).collect())


def test_equals_brute_force(spark, monkeypatch):
    draw = random.Random(5)
    words = ["the", "É", "ação", "x1", "B", "Über", "no"]
    text = lambda n: "".join(draw.choice(words) + draw.choice([" ", ", ", "\n", "—", "'"]) for _ in range(n))
    items = [(i, text(draw.randrange(2, 9))) for i in range(20)] + [(20, ""), (21, None), (3, "x1 x1"), (None, "no no no no")]
    docs = [(i, text(draw.randrange(60))) for i in range(60)] + [(90, None), (91, ""), (92, "...")]
    assert found(spark, docs, items, 4) == expected(docs, items, 4)
    monkeypatch.setattr(module, "AUTOMATON_CHARS", 50)
    assert found(spark, docs, items, 4) == expected(docs, items, 4)


def test_empty_tables(spark):
    assert found(spark, [(1, "a b")], [], 10) == [(1, 2, 0, [], "")]
    assert found(spark, [], [(1, "a b")], 10) == []
