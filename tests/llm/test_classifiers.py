"""Language and quality models separate held-out made-up texts, and odd texts have a defined result."""

import random

from paysift.llm.language import fit_languages, identify_language
from paysift.llm.quality import fit_quality, score_quality

SYLLABLES = {"en": ["the", "ing", "er", "th", "ou"], "de": ["sch", "ung", "ei", "ü", "der"], "fr": ["eau", "é", "que", "ou", "re"]}


def text(draw, lang, n=60):
    return " ".join("".join(draw.choice(SYLLABLES[lang]) for _ in range(draw.randrange(1, 5))) for _ in range(n))


def test_language(spark):
    draw = random.Random(1)
    rows = [(i, text(draw, lang), lang) for i, lang in enumerate(["en", "de", "fr"] * 100)] + [(400, None, "en"), (401, "x", None)]
    df = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = fit_languages(df.where("doc_id < 199"))  # English is the most common and wins ties
    found = {r.doc_id: r for r in identify_language(df, model).collect()}
    assert all(found[i].lang_pred == lang and found[i].score > 0.5 for i, t, lang in rows[200:300])
    odd = [(1, None), (2, ""), (3, "12 !?"), (4, "—…"), (5, "a"), (None, "THE ING"), (5, "a")]
    found = identify_language(spark.createDataFrame([(*r, 0) for r in odd], "doc_id long, text string, score int"), model).collect()
    assert sorted((r.doc_id or 0, r.lang_pred) for r in found) == [(0, "en"), (1, "und"), (2, "und"), (3, "und"), (4, "und"), (5, "en"), (5, "en")]
    assert all(0 <= r.score <= 1 for r in found)
    nothing = fit_languages(df.limit(0))
    assert {r.lang_pred for r in identify_language(df, nothing).collect()} == {"und"}


def test_language_of_very_short_texts(spark):
    rows = [(i, word, lang) for i, (word, lang) in enumerate([("The.", "en"), ("Of.", "en"), ("Of.", "en"), ("De.", "fr"), ("De.", "fr")] * 5)]
    df = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    found = {r.doc_id: r for r in identify_language(df, fit_languages(df)).collect()}
    assert all(found[i].lang_pred == lang and found[i].score > 0.5 and found[i].coverage is None for i, _, lang in rows)


def test_quality(spark):
    draw = random.Random(2)
    rows = [(i, text(draw, "en") if i % 4 else " ".join(["junk" + draw.choice("xyz") + "##"] * 50), int(i % 4 > 0)) for i in range(300)]
    df = spark.createDataFrame([*rows, (500, None, 1), (501, "", 0), (502, "unlabelled", None)], "doc_id long, text string, quality int")
    model = fit_quality(df.where("doc_id % 3 > 0"))
    found = {r.doc_id: r.score for r in score_quality(df, model).collect()}
    assert len(found) == 303 and all(0 <= s <= 1 for s in found.values())
    assert all((found[i] >= 0.5) == bool(good) for i, _, good in rows if i % 3 == 0)
    assert found[500] == found[501] == model.share
    assert {r.score for r in score_quality(df, fit_quality(df.limit(0))).collect()} == {0.5}


def test_quality_tells_words_of_equal_shape_apart(spark):
    draw = random.Random(3)  # all digits are one character class, so only whole words differ
    rows = [(i, " ".join(str(draw.randrange(20) + 100 * (1 + i % 2)) for _ in range(40)), i % 2) for i in range(400)]
    df = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    found = {r.doc_id: r.score for r in score_quality(df, fit_quality(df.where("doc_id < 300"))).collect()}
    assert all((found[i] >= 0.5) == bool(good) for i, _, good in rows[300:])
