"""Each stage drops what it should, and nothing for a missing or repeated doc_id or further columns."""

import random
from collections import Counter

import pytest

import corpus_pipeline

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long, score double, key string, turn int, lang_pred string, row string, _row string"


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("corpus")
    spark.createDataFrame([(1, "which seven rivers cross the old northern plain before they meet the sea")], "item_id long, text string").write.parquet(
        f"{path}/benchmark.parquet")
    return str(path)


def prose(seed, words=60):
    # made up for the test: syllables of one language
    draw = random.Random(seed)
    return " ".join("".join(draw.choices(["ta", "ro", "mi", "len", "su", "ka"], k=draw.randint(2, 4))) for _ in range(words))


def frame(spark, texts):
    return spark.createDataFrame([(i, t, "aa", f"s{n % 2}", len(t or ""), 0.5, "k", 3, "x", "r", "_r") for n, (i, t) in enumerate(texts)], COLUMNS)


def found(df):
    assert df.columns == [c.split()[0] for c in COLUMNS.split(", ")]
    return Counter((r.doc_id, r.text) for r in df.collect())


CLEAN = [(i, prose(i)) for i in range(40)] + [(None, prose(100)), (None, prose(101)), (7, prose(102))]


def test_language(spark, folder):
    odd = [(50, None), (51, ""), (52, "12 34"), (53, "zzqx wvvx qqzy xxwv zqzq")]
    short = [(54, "A."), (55, "De."), (56, "Re.")]
    assert found(corpus_pipeline.keep_known_languages(spark, frame(spark, CLEAN + odd + short), folder)) == Counter(CLEAN + short)


def test_near_duplicates(spark, folder):
    copies = [(60, prose(3) + " end"), (None, prose(100)), (61, prose(101))]
    kept = found(corpus_pipeline.drop_near_duplicates(spark, frame(spark, CLEAN + copies), folder))
    assert len(kept) == kept.total() == len(CLEAN)
    assert {t.removesuffix(" end") for _, t in kept} == {t for _, t in CLEAN}


def test_benchmark_passages(spark, folder):
    leak = "Which seven rivers cross the old, northern plain before they"
    leaks = [(None, f"{prose(1)} {leak}"), (7, leak)]
    assert found(corpus_pipeline.drop_benchmark_passages(spark, frame(spark, CLEAN + leaks), folder)) == Counter(CLEAN)


def test_mixture(spark, folder):
    mixed = corpus_pipeline.mix(spark, frame(spark, CLEAN), folder)
    assert {r.key for r in mixed.collect()} == {"k"} and set(i for i, _ in found(mixed)) <= {i for i, _ in CLEAN}


def test_empty(spark, folder):
    for _, stage in corpus_pipeline.STAGES[:-1]:
        assert not found(stage(spark, frame(spark, []), folder))
