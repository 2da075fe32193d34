"""Pairs of documents: attach both texts for a check, and join linked pairs into groups."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paysift.session import materialize


def with_texts(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """Pairs (a, b, ...) of keys with ``text_a`` and ``text_b`` from ``texts`` (key, text), one row per pair.

    A key that many pairs share is a skewed join key, which adaptive execution splits.
    """
    left = texts.select(F.col("key").alias("a"), F.col("text").alias("text_a"))
    right = texts.select(F.col("key").alias("b"), F.col("text").alias("text_b"))
    return pairs.join(left, "a").join(right, "b")


def connected_groups(links: DataFrame) -> DataFrame:
    """``key`` and ``root`` (the smallest key of its group) for every key in links (a, b).

    Alternates two steps until nothing changes: every key links its larger
    neighbours, then its smaller ones, to the smallest key it knows. The graph turns
    into stars in a number of rounds that grows with the logarithm of its size. The
    minimum is aggregated before it is joined back, so a key with very many links
    needs no task of its own.
    """
    edges = materialize(_ordered(links.select("a", "b")), "links")
    before = None
    while True:
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = _hook(both, F.col("b") > F.col("a"))
        small = _hook(_ordered(large).select("a", "b"), F.lit(True), own=True)
        edges = materialize(_ordered(small), "links")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    roots = edges.select(F.col("b").alias("key")).distinct().withColumn("root", F.col("key"))
    return edges.select(F.col("a").alias("key"), F.col("b").alias("root")).union(roots)


def _ordered(links: DataFrame) -> DataFrame:
    """Distinct links with the larger key first."""
    return links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()


def _hook(edges: DataFrame, which, own: bool = False) -> DataFrame:
    """Link the chosen neighbours of each key (and with ``own`` the key) to the smallest key around it."""
    least = edges.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
    moved = edges.where(which).join(least, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
    return moved.union(least.select("a", F.col("low").alias("b"))) if own else moved
