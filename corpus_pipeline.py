"""Prepare a corpus for training: from raw documents to token files, in five stages.

Each stage takes ``(spark, docs, base_dir)``, works on all that its predecessor kept
and returns a DataFrame, which ``run`` writes as Parquet and reads again. All but the
last return the columns of ``documents``, further ones included. A doc_id may be missing
or repeated: a document is what its doc_id and its text name together.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paysift.llm.decontaminate import benchmark_hits
from paysift.llm.language import fit_languages, identify_language
from paysift.llm.mixture import mixed_texts, plan_mixture
from paysift.llm.near_duplicates import near_duplicates
from paysift.llm.token_files import read_token_files, write_token_files
from paysift.session import fresh_path, materialize

#: Share of letter sequences that a text's language must know. Random letters and other languages know fewer.
LEAST_COVERAGE = 0.3


def _named(docs: DataFrame) -> DataFrame:
    """Whole rows of ``docs`` as one column, beside a key of doc_id and text and the text."""
    return docs.select(F.xxhash64("doc_id", "text").alias("key"), "text", F.struct(*docs.columns).alias("row"))


def _plain(rows: DataFrame, docs: DataFrame, **changed) -> DataFrame:
    """The columns of ``docs`` again."""
    return rows.select(*(changed.get(name, F.col("row")[name]).alias(name) for name in docs.columns))


def _texts(rows: DataFrame) -> DataFrame:
    return rows.select(F.col("key").alias("doc_id"), "text")


def keep_known_languages(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drop texts without letters and those in no language of the labelled documents; ``lang`` becomes the one found.

    Texts too short to judge stay.
    """
    rows = _named(docs)
    found = identify_language(_texts(rows), fit_languages(docs)).where(f"lang_pred <> 'und' and coalesce(coverage, 1) >= {LEAST_COVERAGE}")
    found = found.select(F.col("doc_id").alias("key"), "lang_pred").dropDuplicates(["key"])
    return _plain(rows.join(found, "key"), docs, lang=F.col("lang_pred"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Keep one document of each group of near copies; a repeated row counts as one."""
    rows = _named(docs)
    kept = near_duplicates(_texts(rows)).where("kept").select(F.col("doc_id").alias("key")).distinct()
    return _plain(rows.dropDuplicates(["key"]).join(kept, "key"), docs)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drop documents that hold ten words in a row of a benchmark item, or a whole shorter one."""
    rows = _named(docs)
    hits = benchmark_hits(_texts(rows), spark.read.parquet(f"{base_dir}/benchmark.parquet"))
    return _plain(rows.join(hits.where("n_hit > 0").select(F.col("doc_id").alias("key")), "key", "left_anti"), docs)


def mix(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Take words of each source by its weight; a document used again comes again."""
    _, taken = plan_mixture(docs)
    return mixed_texts(docs, materialize(taken, "mix"))


def write_tokens(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Write token files and list the place of each text in them."""
    path = fresh_path(spark, "tokens")
    write_token_files(docs, path)
    return read_token_files(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


STAGES = [
    ("language", keep_known_languages),
    ("near_duplicates", drop_near_duplicates),
    ("benchmark", drop_benchmark_passages),
    ("mixture", mix),
    ("tokens", write_tokens),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Apply all stages to the folder's documents."""
    docs = spark.read.parquet(f"{base_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, base_dir), name)
    return docs
