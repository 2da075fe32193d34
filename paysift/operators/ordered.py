"""Exact ranks and quantiles without a single-task global sort.

A global running total (how many rows lie below each value) is the core of
exact quantiles, average-rank percentiles, ROC AUC and precision-recall
curves. Sorting the whole table in one partition does not scale, so
:func:`value_ranks` works on distinct values instead:

1. aggregate rows to distinct values with their weights (map-side combine);
2. cut the value range into buckets at approximate quantiles of the distinct
   values (``percentile_approx``; only balance depends on them, never the
   result);
3. running sums inside each bucket, in parallel over buckets;
4. running sums over the (few) bucket totals give each bucket's offset.

The result is exact for any data; a hot value is just one row with a large
weight.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: Fewest buckets; a session with more shuffle partitions gets as many buckets.
DEFAULT_BUCKETS = 64


def bucket_count(spark: SparkSession) -> int:
    """How many buckets the session's parallelism asks for."""
    return max(DEFAULT_BUCKETS, int(spark.conf.get("spark.sql.shuffle.partitions")))


def bounds_below(bounds: str, value: Column, most: int) -> Column:
    """How many of a sorted array's at most ``most`` elements are below ``value``, by binary search."""
    steps = [F.lit(1 << i) for i in reversed(range(most.bit_length()))]
    ahead = lambda found, step: F.when(F.get(bounds, found + step - 1) < value, found + step).otherwise(found)
    return F.aggregate(F.array(*steps), F.lit(0), ahead)


def value_ranks(
    df: DataFrame,
    value_col: str,
    weights: Mapping[str, Column] | None = None,
    group_cols: Sequence[str] = (),
    buckets: int | None = None,
) -> DataFrame:
    """Per distinct ``(group, value)``: weight sums at the value, below it, and in total.

    ``weights`` maps output names to per-row weight expressions (default one
    weight ``n`` = 1 per row). For each name ``w`` the output has ``w`` (sum
    at this value), ``w_below`` (sum over strictly smaller values of the same
    group) and ``w_total`` (sum over the group). NULL values are ignored.
    """
    buckets = buckets or bucket_count(df.sparkSession)
    weights = dict(weights or {"n": F.lit(1)})
    groups = list(group_cols)
    names = list(weights)
    base = df.filter(F.col(value_col).isNotNull())
    distinct = base.groupBy(*groups, value_col).agg(*[F.sum(e).alias(k) for k, e in weights.items()])

    if buckets > 1:
        probs = [i / buckets for i in range(1, buckets)]
        bounds = distinct.groupBy(*groups).agg(
            F.percentile_approx(F.col(value_col).cast("double"), probs, 10000).alias("_bounds")
        )
        # ``bounds`` and ``totals`` have one row per group (times ``buckets``);
        # groups are a short caller-given list (features, labels), so both are
        # small by construction and are broadcast.
        if groups:
            keyed = distinct.join(F.broadcast(bounds), groups)
        else:
            keyed = distinct.crossJoin(F.broadcast(bounds))
        keyed = keyed.withColumn("_bucket", bounds_below("_bounds", F.col(value_col).cast("double"), buckets)).drop("_bounds")
    else:
        # One bucket per group: only for inputs whose size is bounded by the
        # caller (for example a fixed-size training sample).
        keyed = distinct.withColumn("_bucket", F.lit(0))

    inside = Window.partitionBy(*groups, "_bucket").orderBy(value_col).rowsBetween(
        Window.unboundedPreceding, -1
    )
    keyed = keyed.withColumns(
        {f"_{k}_in": F.coalesce(F.sum(k).over(inside), F.lit(0)) for k in names}
    )

    totals = keyed.groupBy(*groups, "_bucket").agg(*[F.sum(k).alias(f"_{k}_bucket") for k in names])
    before = Window.partitionBy(*groups).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy(*groups)
    totals = totals.withColumns(
        {f"_{k}_offset": F.coalesce(F.sum(f"_{k}_bucket").over(before), F.lit(0)) for k in names}
    ).withColumns({f"{k}_total": F.sum(f"_{k}_bucket").over(whole) for k in names})

    joined = keyed.join(F.broadcast(totals), [*groups, "_bucket"])
    return joined.select(
        *groups,
        value_col,
        *names,
        *[(F.col(f"_{k}_offset") + F.col(f"_{k}_in")).alias(f"{k}_below") for k in names],
        *[F.col(f"{k}_total") for k in names],
    )


def exact_quantiles(
    df: DataFrame,
    cols: Sequence[str],
    qs: Sequence[float],
    buckets: int | None = None,
) -> DataFrame:
    """Exact quantiles with linear interpolation, one row per column.

    ``buckets`` splits each column's distinct values for the running sums;
    pass 1 only when the input's size is bounded (a training sample).

    Output: ``feature`` (the column name), ``n`` (non-NULL values) and
    ``q0, q1, ...`` for the probabilities ``qs``. The quantile at ``q`` sits at
    position ``q*(n-1)`` (0-based) of the sorted values, interpolated between
    its two neighbours as ``lo + (hi - lo) * frac``. NULL when a column has no
    values.
    """
    stacked = df.select(
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(c).alias("feature"), F.col(c).cast("double").alias("value"))
                    for c in cols
                ]
            )
        ).alias("_kv")
    ).select("_kv.feature", "_kv.value")
    ranks = value_ranks(stacked, "value", group_cols=["feature"], buckets=buckets)
    below, at, total = F.col("n_below"), F.col("n"), F.col("n_total")
    aggs = []
    for j, q in enumerate(qs):
        pos = F.lit(float(q)) * (total - 1)
        lo = F.floor(pos)
        hi = F.least(lo + 1, total - 1)
        aggs.append(F.max(F.when((below <= lo) & (lo < below + at), F.col("value"))).alias(f"_lo{j}"))
        aggs.append(F.max(F.when((below <= hi) & (hi < below + at), F.col("value"))).alias(f"_hi{j}"))
        aggs.append(F.first(pos - lo).alias(f"_frac{j}"))
    summary = ranks.groupBy("feature").agg(F.first("n_total").alias("n"), *aggs)
    out = [F.col("feature"), F.col("n").cast("bigint").alias("n")]
    for j in range(len(qs)):
        lo_v, hi_v, frac = F.col(f"_lo{j}"), F.col(f"_hi{j}"), F.col(f"_frac{j}")
        out.append((lo_v + (hi_v - lo_v) * frac).alias(f"q{j}"))
    found = summary.select(*out)
    names = df.sparkSession.createDataFrame([(c,) for c in cols], "feature string")
    return names.join(found, "feature", "left")


def near_quantiles(df: DataFrame, cols: Sequence[str], qs: Sequence[float]) -> DataFrame:
    """``cols`` with all values that can't decide the quantiles ``qs`` merged into one value per gap.

    :func:`exact_quantiles` of the result are those of ``df``. An approximate quantile is off by at most
    1/10,000 of the ranks, which brackets each exact one; values outside the brackets
    only need counting. They combine before the shuffle, so ranking many columns moves few rows.
    """
    error, margins = 1e-4, (0.001, 0.01, 0.1, 1.0)
    probs = [min(1.0, max(0.0, q + side * m)) for q in sorted(qs) for m in margins for side in (-1, 1)]
    stats = df.agg(*[F.count(c) for c in cols], *[F.percentile_approx(F.col(c).cast("double"), probs, int(1 / error)) for c in cols]).first()
    merged = {}
    for c, n, values in zip(cols, stats[: len(cols)], stats[len(cols) :]):
        if not n:
            continue
        # The narrowest margin that covers the error and both neighbours of the wanted position.
        pick = next(i for i, m in enumerate(margins) if m >= min(1.0, 2 * error + 2 / n))
        x, end, out = F.col(c).cast("double"), -math.inf, F
        for low, high in (values[i : i + 2] for i in range(2 * pick, len(values), 2 * len(margins))):
            gap = end if math.isinf(end) else end / 2 + low / 2
            out = out.when(x < low, F.lit(gap)).when(x <= high, x)
            end = high
        merged[c] = out.when(x > end, F.lit(math.inf))
    return df.select(*[merged.get(c, F.col(c)).alias(c) for c in cols])


def scalar_quantiles(df: DataFrame, col: str, qs: Sequence[float], prefix: str = "q") -> DataFrame:
    """One-row table of exact quantiles of ``col``: columns ``{prefix}0, {prefix}1, ...``."""
    q = exact_quantiles(df, [col], qs)
    return q.select(*[F.col(f"q{j}").alias(f"{prefix}{j}") for j in range(len(qs))])


def average_rank_percentile(df: DataFrame, value_col: str, out_col: str) -> DataFrame:
    """Average rank of each value divided by the row count.

    ``(rows below + (rows equal + 1) / 2) / n``: amounts 10, 20, 20, 40 give
    0.25, 0.625, 0.625 and 1. Joined back to every row on the value.
    """
    ranks = value_ranks(df, value_col)
    pct = ranks.select(
        value_col,
        ((F.col("n_below") + (F.col("n") + 1) / 2) / F.col("n_total")).alias(out_col),
    )
    return df.join(pct, value_col, "left")


def quantiles_from_ranks(ranks: DataFrame, value_col: str, qs: Sequence[float], prefix: str = "q") -> DataFrame:
    """Exact quantiles (linear interpolation) from a :func:`value_ranks` table without groups.

    One row with ``{prefix}0, {prefix}1, ...``; reuses a ranking already
    computed instead of ranking the rows again.
    """
    below, at, total = F.col("n_below"), F.col("n"), F.col("n_total")
    aggs = []
    for j, q in enumerate(qs):
        pos = F.lit(float(q)) * (total - 1)
        lo = F.floor(pos)
        hi = F.least(lo + 1, total - 1)
        aggs.append(F.max(F.when((below <= lo) & (lo < below + at), F.col(value_col))).alias(f"_lo{j}"))
        aggs.append(F.max(F.when((below <= hi) & (hi < below + at), F.col(value_col))).alias(f"_hi{j}"))
        aggs.append(F.max(pos - lo).alias(f"_frac{j}"))
    summary = ranks.agg(*aggs)
    return summary.select(
        *[
            (F.col(f"_lo{j}") + (F.col(f"_hi{j}") - F.col(f"_lo{j}")) * F.col(f"_frac{j}")).alias(f"{prefix}{j}")
            for j in range(len(qs))
        ]
    )
