"""Jobs over a folder of text tables: each applies one operator to its whole table.

Every job takes ``(spark, base_dir)`` and returns a DataFrame with one row per document
(or conversation). They report what the operator decided as ids, counts and digests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paysift.llm.chat_format import format_conversations, read_turns, training_text, unescape
from paysift.llm.decontaminate import benchmark_hits
from paysift.llm.exact_duplicates import exact_duplicates
from paysift.llm.language import fit_languages, identify_language
from paysift.llm.mixture import plan_mixture
from paysift.llm.near_duplicates import near_duplicates
from paysift.llm.personal_data import KINDS, personal_data
from paysift.llm.quality import fit_quality, score_quality
from paysift.llm.repeated_passages import remove_repeats
from paysift.llm.shards import assign_shards
from paysift.llm.token_files import read_token_files, write_token_files
from paysift.session import fresh_path

SHARDS = 40
GOOD_FROM = 0.3


def _read(spark: SparkSession, base_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{base_dir}/{table}.parquet")


def _fold(folds: int):
    """A fixed fold of each doc_id, to hold rows out of training."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format all conversations and read back, from the result, their turns and the text under the loss mask."""
    formatted = format_conversations(turns).withColumn("formatted", training_text(F.col("segments")))
    formatted = formatted.withColumn("turns", read_turns(F.col("formatted"))).withColumn("trained", F.array_join(
        F.transform(F.filter("segments", lambda s: s["loss"]), lambda s: unescape(s["text"])), ""))
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return formatted.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(said, 256).alias("turns_sha256"),
        F.length("trained").cast("long").alias("loss_chars"), F.sha2("trained", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"))


def mix_sources(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many words of each document a mix of all sources takes, beside its source's target."""
    sized, taken = plan_mixture(_read(spark, base_dir, "documents"))
    used = taken.groupBy("key", "mark", "source").agg(F.sum(F.col("upto") - F.col("first")).cast("long").alias("taken"))
    used = used.toDF("_key", "_mark", "_source", "taken")
    same = (F.col("key") == F.col("_key")) & (F.col("mark") == F.col("_mark")) & F.col("source").eqNullSafe(F.col("_source"))
    return sized.join(used, same, "left").select(
        F.nullif("key", F.lit(-(1 << 63))).alias("doc_id"), "size", "source_size", "target",
        F.coalesce("taken", F.lit(0)).alias("taken"), "source")


def find_benchmark_passages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which documents hold passages of benchmark items, and how many of their words."""
    found = benchmark_hits(_read(spark, base_dir, "documents"), _read(spark, base_dir, "benchmark"))
    items = F.sort_array(F.transform("item_ids", lambda i: i.cast("string")))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join(items, ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))


def group_near_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """The group of near copies that each document belongs to, and the one that stays."""
    return near_duplicates(_read(spark, base_dir, "documents"))


def cut_repeated_passages(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many words of each document repeat an earlier one, and a digest of the rest."""
    kept = remove_repeats(_read(spark, base_dir, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def group_exact_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """The group of equal texts that each document belongs to, and the one that stays."""
    return exact_duplicates(_read(spark, base_dir, "documents"))


def lay_out_shards(spark: SparkSession, base_dir: str) -> DataFrame:
    """The shard and slot of each document in 40 shards of equal row counts."""
    return assign_shards(_read(spark, base_dir, "documents"), SHARDS).select(
        "doc_id", (F.coalesce(F.octet_length("text"), F.lit(0)) + 16).cast("long").alias("size"),
        F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"), F.lit("rows").alias("law"),
        "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def write_tokens(spark: SparkSession, base_dir: str) -> DataFrame:
    """Encode all documents into token files and list, from the files, where each one lies."""
    path = fresh_path(spark, "tokens")
    write_token_files(_read(spark, base_dir, "documents"), path)
    return read_token_files(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def rate_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """A quality score of each document, learned from the labels of four folds in five."""
    documents = _read(spark, base_dir, "documents").select("doc_id", "text")
    labels = _read(spark, base_dir, "labels").select("doc_id", "quality")
    model = fit_quality(documents.join(labels, "doc_id").where(_fold(5) != 0))
    return score_quality(documents, model).select(
        "doc_id", (_fold(5) == 0).alias("held_out"), "score", (F.col("score") >= GOOD_FROM).cast("int").alias("predicted"))


def detect_language(spark: SparkSession, base_dir: str) -> DataFrame:
    """The language of each document, learned from two folds in three."""
    documents = _read(spark, base_dir, "documents").select("doc_id", "text", "lang")
    found = identify_language(documents, fit_languages(documents.where(_fold(3) != 1)))
    return found.select("doc_id", (_fold(3) == 1).alias("held_out"), "lang_pred", "score")


def find_personal_data(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many emails, IP addresses, cards and phone numbers each document holds, and where all its personal data is."""
    found = personal_data(_read(spark, base_dir, "documents"))
    fixed = F.filter("spans", lambda s: s["fixed"])
    kinds = F.transform(fixed, lambda s: s["kind"])
    places = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    return found.select(
        "doc_id", *((F.size(kinds) - F.size(F.array_remove(kinds, kind))).cast("long").alias(f"n_{kind}") for kind in KINDS),
        F.sha2(places(fixed), 256).alias("base_sha256"), places("spans").alias("spans"))
