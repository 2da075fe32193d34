"""Equal texts are grouped exactly, also where fingerprints meet by chance."""

import hashlib
from collections import defaultdict

from paysift.llm.exact_duplicates import CHUNK, PRIMES, chunk_hash, combine, exact_duplicates, fingerprint


def lower(text):
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")


def expected(rows):
    groups = defaultdict(list)
    for doc, text in rows:
        groups[lower(text)].append(doc)
    newest = {t: max(ids, key=lambda i: float("-inf") if i is None else i) for t, ids in groups.items()}
    return sorted(((d, newest[lower(t)], len(groups[lower(t)]), d == newest[lower(t)],
                    hashlib.sha256(lower(t).encode()).hexdigest()) for d, t in rows), key=repr)


def found(spark, rows, **how):
    df = spark.createDataFrame([(i, t, 7) for i, t in rows], "doc_id long, text string, length int")
    return sorted(map(tuple, exact_duplicates(df, **how).collect()), key=repr)


ROWS = [(1, "Ab c"), (2, "aB C"), (3, "ab c "), (4, None), (5, ""), (6, "É"), (7, "é"), (8, "x" * 200_000),
        (9, "X" * 200_000), (10, "x" * 199_999 + "y"), (11, "solo"), (11, "solo"), (None, "lost"), (12, "lost"),
        (2, "solo"), (11, "another"), (11, "Another"), (13, "another")]


def test_groups(spark):
    assert found(spark, ROWS) == expected(ROWS)
    assert found(spark, []) == []


def test_colliding_fingerprints_are_told_apart(spark):
    rows = [(i, f"{i % 7:03d}") for i in range(40)]  # equal lengths and only three fingerprints
    assert found(spark, rows, primes=(3,)) == expected(rows)


def test_hash_of_parts_combines():
    import numpy as np

    data = np.frombuffer(bytes(range(256)) * 700, np.uint8)
    for prime in PRIMES:
        left, right = data[:1000], data[1000:50_000]
        assert combine(chunk_hash(left, prime), 1000, chunk_hash(right, prime), prime) == chunk_hash(data[:50_000], prime)
    assert len(data) > CHUNK and fingerprint(data.tobytes()) != fingerprint(data.tobytes()[::-1])
