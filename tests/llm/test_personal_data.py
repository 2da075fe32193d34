"""Personal data equals a plain search for the fixed forms; contexts give away the rest.

All names, addresses and numbers are made up for these tests.
"""

import random
import re

from paysift.llm.personal_data import KINDS, learn_identifiers, personal_data

FORMS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def luhn(digits):
    doubled = [int(c) * (1 + i % 2) for i, c in enumerate(reversed(digits))]
    return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0


def right(kind, value):
    digits = re.sub("[^0-9]", "", value)
    return {"email": True, "ip": kind == "ip" and max(map(int, value.split("."))) <= 255,
            "card": 16 <= len(digits) <= 19 and luhn(digits), "phone": 8 <= len(digits) <= 15}[kind]


def expected(text):
    return [(k, m.start(), m.end(), m[0]) for k in KINDS for m in re.finditer(FORMS[k], text or "") if right(k, m[0])]


def spans(spark, rows, schema="doc_id long, text string"):
    return [(r.doc_id, [tuple(s) for s in r.spans]) for r in personal_data(spark.createDataFrame(rows, schema)).collect()]


def test_fixed_forms_equal_plain_search(spark):
    draw = random.Random(3)
    parts = ["a@b.c", "_x%1@d-e.f.g", "@", ".", "1.2.3.4", "255.0.256.1", "007.1.2.3", "4929 3483 8514 6306", "4929-3483-8514-6307",
             "49293483851463060", "+1 (017) 555-7713", "+49 30", "+", " ", " ", "é", "\U0001F600", "-", "word", "12", "5", "(", "\n"]
    rows = [(i, "".join(draw.choices(parts, k=draw.randrange(25)))) for i in range(400)]
    for (_, text), (_, found) in zip(rows, sorted(spans(spark, rows)), strict=True):
        assert [s[:4] for s in found if s[4]] == expected(text), text


def test_contexts_give_away_identifiers(spark):
    known = [(i, f"Text number {i}x. Tel: +1 (017) 555-{7000 + i} and more") for i in range(8)]
    rows = [*known, (50, "Ask for Ann. Tel: 017 555 9090."), (51, "Her old 017 555 9090 is gone."), (52, "In 2019 we sold 123456 pears.")]
    found = dict(spans(spark, rows))
    assert found[50] == [("phone", 18, 30, "017 555 9090", False)]
    assert found[51] == [("phone", 8, 20, "017 555 9090", False)]  # the same number elsewhere
    assert found[52] == []
    assert all(len(found[i]) == 1 for i, _ in known)


def test_learns_in_turns_and_not_from_copies(spark):
    pairs = [("phone", f"+1 555 000 {i}", "call") for i in range(5)] + [("other", f"55500{i}", "call") for i in range(6)]
    pairs += [("other", f"55500{i}", "ring") for i in range(6)] + [("other", "777777", "ring")]  # known after the first turn
    pairs += [("card", "4929348385146306", "paid")] * 9 + [("other", "888888", "paid")]  # one card, however often
    pairs += [("ip", f"10.0.0.{i}", "at") for i in range(5)] + [("other", f"{i}", "at") for i in range(9)] + [("other", "999999", "at")]  # mostly numbers
    learned = learn_identifiers(spark.createDataFrame(pairs, "kind string, value string, near string"))
    assert sorted(map(tuple, learned.select("value", "kind").collect())) == [(f"55500{i}", "phone") for i in range(6)] + [("777777", "phone")]


def test_odd_rows(spark):
    long = "x" * 2_000_000 + " " + "7" * 2_000_000 + " a@b" + ".c" * 50_000
    rows = [(None, None, "k"), (1, "", "k"), (2, "a@b.c", "k"), (2, "a@b.c", "k"), (2, "c@d.e 1", "k"), (None, "a@b.c", "k"), (3, long, None)]
    found = sorted(spans(spark, rows, "doc_id long, text string, kind string"), key=str)
    assert len(found) == len(rows)
    assert sorted((str(doc), len(s)) for doc, s in found) == [
        ("1", 0), ("2", 1), ("2", 1), ("2", 1), ("3", 1), ("None", 0), ("None", 1)]
    assert spans(spark, []) == []
