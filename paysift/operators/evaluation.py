"""Threshold selection and evaluation of scores against labels.

Every function takes any table with a score column and a 0/1 label column,
so the same code evaluates a fresh training run or the scores a deployed
model has logged. Curves and AUC come from :func:`value_ranks` (distributed
running totals over distinct scores), never from a single sorted partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paysift.functions.text import parse_whole, strip_quotes
from paysift.operators.ordered import scalar_quantiles, value_ranks

RECALL_FLOORS = (0.8, 0.75, 0.6)
F1_EPS = 1e-8


def payment_labels(raw: DataFrame) -> DataFrame:
    """``(txn_id, y)`` for raw payment lines whose label parses to 0 or 1, one per id."""
    y = parse_whole(strip_quotes("fraud"))
    return (
        raw.select("txn_id", y.alias("y"))
        .dropDuplicates(["txn_id"])
        .filter(F.col("y").isin(0, 1))
    )


def labelled_scores(scores: DataFrame, labels: DataFrame) -> DataFrame:
    """Scores with both components present, joined on ``txn_id`` to their labels."""
    complete = scores.filter(F.col("ae_error").isNotNull() & F.col("if_score").isNotNull())
    return complete.join(labels, "txn_id")


def _safe_ratio(num, den):
    return F.coalesce(F.try_divide(num.cast("double"), den.cast("double")), F.lit(0.0))


def precision_recall_curve(df: DataFrame, score: str = "risk_score", label: str = "y") -> DataFrame:
    """Precision, recall and F1 of ``score >= t`` for every distinct score ``t``.

    ``recall`` is NULL without positive rows; ``f1 = 2PR / (P + R + 1e-8)``.
    """
    pos = F.when(F.col(label) == 1, 1).otherwise(0)
    neg = F.when(F.col(label) == 0, 1).otherwise(0)
    ranks = value_ranks(df, score, weights={"pos": pos, "neg": neg})
    tp = F.col("pos_total") - F.col("pos_below")
    fp = F.col("neg_total") - F.col("neg_below")
    curve = ranks.select(
        F.col(score).alias("threshold"),
        tp.cast("bigint").alias("tp"),
        fp.cast("bigint").alias("fp"),
        F.col("pos_total").alias("_p"),
    )
    precision = F.try_divide(F.col("tp").cast("double"), (F.col("tp") + F.col("fp")).cast("double"))
    recall = F.try_divide(F.col("tp").cast("double"), F.col("_p").cast("double"))
    curve = curve.withColumns({"precision": precision, "recall": recall})
    f1 = F.lit(2.0) * F.col("precision") * F.col("recall") / (F.col("precision") + F.col("recall") + F.lit(F1_EPS))
    return curve.withColumn("f1", f1).drop("_p")


def select_threshold(
    df: DataFrame,
    score: str = "risk_score",
    label: str = "y",
    recall_floors: Sequence[float] = RECALL_FLOORS,
    fallback_q: float = 0.9,
) -> DataFrame:
    """The alert threshold with the best F1 among those meeting a recall floor.

    Floors are tried in order and the first one that any threshold meets is
    used; ties in F1 go to the lowest threshold. Without positive rows the
    threshold is the ``fallback_q`` quantile of the scores and the other
    columns are NULL. One row: threshold, recall_floor, precision, recall, f1.
    """
    has_positive = df.filter(F.col(label) == 1).limit(1).count() > 0
    if not has_positive:
        return scalar_quantiles(df, score, [fallback_q], prefix="_q").select(
            F.col("_q0").alias("threshold"),
            F.lit(None).cast("double").alias("recall_floor"),
            F.lit(None).cast("double").alias("precision"),
            F.lit(None).cast("double").alias("recall"),
            F.lit(None).cast("double").alias("f1"),
        )
    curve = precision_recall_curve(df, score, label)
    best_recall = curve.agg(F.max("recall").alias("_best"))
    floor = None
    for f in reversed(list(recall_floors)):
        floor = F.when(F.col("_best") >= F.lit(f), F.lit(float(f))).otherwise(
            floor if floor is not None else F.lit(None).cast("double")
        )
    chosen = best_recall.select(floor.alias("recall_floor"))
    candidates = curve.crossJoin(F.broadcast(chosen)).filter(F.col("recall") >= F.col("recall_floor"))
    return candidates.orderBy(F.desc("f1"), F.asc("threshold")).limit(1).select(
        "threshold", "recall_floor", "precision", "recall", "f1"
    )


def percentile_threshold(df: DataFrame, score: str = "risk_score", q: float = 0.85) -> DataFrame:
    """Label-free threshold: the ``q`` quantile of the scores (one row, ``threshold``)."""
    return scalar_quantiles(df, score, [q], prefix="_q").select(F.col("_q0").alias("threshold"))


def prediction_results(df: DataFrame, score: str = "risk_score", label: str = "y", threshold_col: str = "threshold") -> DataFrame:
    """Per row: score, ``is_anomaly`` (score > t), ``actual_fraud`` and ``correct_prediction``."""
    pred = F.when(F.col(score) > F.col(threshold_col), 1).otherwise(0)
    return df.select(
        "txn_id",
        F.col(score).alias("risk_score"),
        pred.alias("is_anomaly"),
        F.col(label).cast("int").alias("actual_fraud"),
        F.when(pred == F.col(label), 1).otherwise(0).alias("correct_prediction"),
    )


def prediction_rates(df: DataFrame, score: str = "risk_score", label: str = "y", threshold_col: str = "threshold") -> DataFrame:
    """Total rows, actual fraud count and rate, predicted count and rate."""
    agg = df.agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(F.col(label) == 1).alias("actual_fraud"),
        F.count_if(F.col(score) > F.col(threshold_col)).alias("predicted"),
    )
    return agg.select(
        "total",
        "actual_fraud",
        F.try_divide(F.col("actual_fraud").cast("double"), F.col("total").cast("double")).alias("actual_rate"),
        "predicted",
        F.try_divide(F.col("predicted").cast("double"), F.col("total").cast("double")).alias("predicted_rate"),
    )


def confusion_matrix(df: DataFrame, score: str = "risk_score", label: str = "y", threshold_col: str = "threshold") -> DataFrame:
    """TN, FP, FN and TP at the threshold; empty cells are 0."""
    pred = F.col(score) > F.col(threshold_col)
    y = F.col(label) == 1
    return df.agg(
        F.count_if(~pred & ~y).alias("tn"),
        F.count_if(pred & ~y).alias("fp"),
        F.count_if(~pred & y).alias("fn"),
        F.count_if(pred & y).alias("tp"),
    )


def binary_metrics(confusion: DataFrame) -> DataFrame:
    """Precision, recall, F1 (no epsilon), specificity and accuracy; 0 on zero denominators."""
    tn, fp, fn, tp = (F.col(c) for c in ("tn", "fp", "fn", "tp"))
    p = _safe_ratio(tp, tp + fp)
    r = _safe_ratio(tp, tp + fn)
    return confusion.select(
        p.alias("precision"),
        r.alias("recall"),
        _safe_ratio(F.lit(2.0) * p * r, p + r).alias("f1"),
        _safe_ratio(tn, tn + fp).alias("specificity"),
        _safe_ratio(tp + tn, tn + fp + fn + tp).alias("accuracy"),
    )


def classification_report(confusion: DataFrame) -> DataFrame:
    """Per-class precision, recall, F1 and support, with accuracy and averages.

    Rows ``Normal``, ``Fraud``, ``accuracy`` (F1 holds the accuracy),
    ``macro avg`` and ``weighted avg``; 0 on zero denominators.
    """
    tn, fp, fn, tp = (F.col(c) for c in ("tn", "fp", "fn", "tp"))
    total = tn + fp + fn + tp
    n_p, n_r = _safe_ratio(tn, tn + fn), _safe_ratio(tn, tn + fp)
    f_p, f_r = _safe_ratio(tp, tp + fp), _safe_ratio(tp, tp + fn)
    n_f1 = _safe_ratio(F.lit(2.0) * n_p * n_r, n_p + n_r)
    f_f1 = _safe_ratio(F.lit(2.0) * f_p * f_r, f_p + f_r)
    n_s, f_s = tn + fp, tp + fn
    acc = _safe_ratio(tp + tn, total)

    def row(label, p, r, f1, s):
        return F.struct(
            F.lit(label).alias("label"),
            p.cast("double").alias("precision"),
            r.cast("double").alias("recall"),
            f1.cast("double").alias("f1"),
            s.cast("bigint").alias("support"),
        )

    def weighted(a, b):
        return _safe_ratio(a * n_s + b * f_s, total)

    rows = F.array(
        row("Normal", n_p, n_r, n_f1, n_s),
        row("Fraud", f_p, f_r, f_f1, f_s),
        row("accuracy", F.lit(None), F.lit(None), acc, total),
        row("macro avg", (n_p + f_p) / 2, (n_r + f_r) / 2, (n_f1 + f_f1) / 2, total),
        row("weighted avg", weighted(n_p, f_p), weighted(n_r, f_r), weighted(n_f1, f_f1), total),
    )
    return confusion.select(F.inline(rows))


def roc_auc(df: DataFrame, score: str = "risk_score", label: str = "y") -> DataFrame:
    """Exact ROC AUC: share of (positive, negative) pairs ordered right, ties half.

    ``sum(pos_at * (neg_below + neg_at / 2)) / (P * N)`` over distinct scores;
    NULL when a class is missing. One row: auc, n_pos, n_neg.
    """
    pos = F.when(F.col(label) == 1, 1).otherwise(0)
    neg = F.when(F.col(label) == 0, 1).otherwise(0)
    ranks = value_ranks(df, score, weights={"pos": pos, "neg": neg})
    pairs = ranks.agg(
        F.sum(F.col("pos").cast("double") * (F.col("neg_below") + F.col("neg") / 2.0)).alias("_ordered"),
    )
    counts = df.agg(
        F.count_if(F.col(label) == 1).alias("n_pos"), F.count_if(F.col(label) == 0).alias("n_neg")
    )
    both = counts.crossJoin(pairs)
    den = F.col("n_pos").cast("double") * F.col("n_neg").cast("double")
    auc = F.when(den > 0, F.col("_ordered") / den)
    return both.select(auc.alias("auc"), "n_pos", "n_neg")


def score_distribution(df: DataFrame, score: str = "risk_score", label: str = "y") -> DataFrame:
    """Per label: rows, mean score and population std of the score."""
    return df.groupBy(F.col(label).cast("int").alias("label")).agg(
        F.count(F.lit(1)).alias("n"), F.avg(score).alias("mean"), F.stddev_pop(score).alias("std")
    )


def threshold_exceedance(df: DataFrame, score: str = "risk_score", label: str = "y", threshold_col: str = "threshold") -> DataFrame:
    """Per label: rows and the share of them scoring above the threshold."""
    above = F.when(F.col(score) > F.col(threshold_col), 1.0).otherwise(0.0)
    return df.groupBy(F.col(label).cast("int").alias("label")).agg(
        F.count(F.lit(1)).alias("n"), F.avg(above).alias("share_above")
    )
