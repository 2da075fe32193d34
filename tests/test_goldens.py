"""Small hand-built inputs with known answers, including awkward rows."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from paysift.operators import evaluation as ev
from paysift.operators import scoring as sc
from paysift.operators.cleaning import clean_transactions, sample_rows
from paysift.operators.ordered import average_rank_percentile, exact_quantiles
from paysift.operators.profiling import amount_histogram
from paysift.operators.timeline import (
    customer_merchant_totals,
    customer_sequence,
    payment_history,
    rolling_frames,
    velocity_outlier,
)
from paysift.sources.tables import RAW_PAYMENTS_SCHEMA


def _raw(spark, rows):
    """Raw lines (txn_id, step, customer, age, gender, merchant, category, amount, fraud, location)."""
    full = [(*r, None) for r in rows]
    return spark.createDataFrame(full, RAW_PAYMENTS_SCHEMA)


def test_cleaning_golden(spark):
    # Made-up raw lines for the test: quoted values, a bad number, a missing label.
    rows = [
        (1, "0", "'C1'", "'2'", "F", "'M1'", "'food'", "10.0", "0", "1"),
        (2, "0", "C1", "2", "F", "M1", "food", "10.0", "0", "1"),
        (3, "1", "'C1'", "'U'", "F", "'M2'", "'health'", "30.0", "0", "1"),
        (4, "2", "'C2'", "'4'", "F", "'M1'", "'food'", "oops", "1", "1"),
        (5, "3", "'C3'", "'6'", "F", "'M3'", "'travel'", "900.0", None, "1"),
        (5, "3", "'C3'", "'6'", "F", "'M3'", "'travel'", "900.0", None, "1"),
    ]
    out = {r["txn_id"]: r for r in clean_transactions(_raw(spark, rows)).collect()}
    assert sorted(out) == [1, 3, 4]
    assert out[3]["age"] == 3.0
    assert out[4]["amount"] == 20.0
    assert out[1]["customer"] == "C1"


# Made-up payments for the test: two customers, a 29-day gap, repeated merchants.
WINDOW_ROWS = [
    (1, "A", 0, "M1", 10.0), (2, "A", 0, "M2", 20.0), (3, "A", 1, "M1", 30.0), (4, "A", 3, "M3", 40.0),
    (5, "A", 10, "M1", 50.0), (6, "A", 10, "M2", 60.0), (7, "A", 11, "M4", 70.0), (8, "A", 40, "M1", 1000.0),
    (9, "B", 2, "M1", 5.5),
]
EXPECTED = {  # txn_id: count7, mean7, std7, uniq7, trend, gap, same_day, merchant_freq, merchant_total
    1: (1, 10, 0, 1, 0, 0, 2, 4, 1090), 2: (2, 15, 7.071068, 2, 10, 0, 2, 2, 80),
    3: (3, 20, 10, 2, 10, 1, 1, 4, 1090), 4: (4, 25, 12.909944, 3, 10, 2, 1, 1, 40),
    5: (5, 30, 15.811388, 3, 10, 7, 2, 4, 1090), 6: (6, 35, 18.708287, 3, 10, 0, 2, 2, 80),
    7: (7, 40, 21.602469, 4, 10, 1, 1, 1, 70), 8: (7, 181.428571, 361.359865, 4, 108.571429, 29, 1, 4, 1090),
    9: (1, 5.5, 0, 1, 0, 0, 1, 1, 5.5),
}


def _history(spark, rows, slot_bits=20):
    raw = _raw(spark, [(t, str(s), c, "30", "F", m, "food", str(a), "0", "1") for t, c, s, m, a in rows])
    return payment_history(raw, id_slot_bits=slot_bits)


@pytest.mark.parametrize("slot_bits,block_rows", [(20, 1 << 20), (1, 29), (0, 30)])
def test_window_golden(spark, slot_bits, block_rows):
    h = _history(spark, WINDOW_ROWS, slot_bits)
    out = customer_merchant_totals(rolling_frames(customer_sequence(h), block_rows=block_rows))
    got = {r["txn_id"]: r for r in out.collect()}
    assert sorted(got) == list(range(1, 10))
    for t, exp in EXPECTED.items():
        r = got[t]
        vals = (r["txn_count_7d"], r["amt_mean_7d"], r["amt_std_7d"], r["uniq_merchants_7d"], r["amount_trend_7d"],
                r["days_since_last_txn"], r["same_day_txn_count"], r["merchant_frequency"], r["merchant_risk_score"])
        assert all(math.isclose(a, b, rel_tol=1e-6, abs_tol=1e-6) for a, b in zip(vals, exp)), (t, vals, exp)


def test_blocks_and_halos_match_one_window(spark):
    """Tiny blocks and slots (many halos) give the same frames as one plain window."""
    rows = [(i, f"C{i % 3}", i // 7, f"M{i % 5}", float((i * 37) % 101)) for i in range(1, 400)]
    rows += [(1000 + i, "HOT", i % 4, f"M{i % 9}", float(i % 13)) for i in range(300)]
    h = _history(spark, rows, slot_bits=3)
    blocked = rolling_frames(customer_sequence(h), block_rows=31)
    w = Window.partitionBy("customer").orderBy("step", "txn_id")
    plain = h.select(
        "txn_id",
        F.avg("amount").over(w.rowsBetween(-29, 0)).alias("m30"),
        F.size(F.collect_set("merchant").over(w.rowsBetween(-6, 0))).alias("u7"),
        F.row_number().over(w).alias("rn"),
        F.sum("amount").over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("cum"),
    )
    joined = blocked.join(plain, "txn_id").collect()
    assert len(joined) == len(rows)
    for r in joined:
        assert r["seq"] == r["rn"]
        assert math.isclose(r["amt_mean_30d"], r["m30"], rel_tol=1e-9)
        assert r["uniq_merchants_7d"] == r["u7"]
        assert math.isclose(r["cumulative_amount"], r["cum"], rel_tol=1e-9)


def test_velocity_outlier_matches_percentile(spark):
    rows = []
    tid = 0
    for n in (1, 2, 7, 8, 20, 30, 31, 32, 45):
        for i in range(n):
            tid += 1
            rows.append((tid, f"C{n}", i, "M1", 1.0))
    s = velocity_outlier(customer_sequence(_history(spark, rows)))
    pct = s.groupBy("customer").agg(F.percentile("txn_velocity_30d", 0.95).alias("q"))
    check = s.join(pct, "customer").select(
        "customer", "high_freq_flag_30d", (F.col("txn_velocity_30d") > F.col("q")).cast("int").alias("want")
    )
    assert check.filter(F.col("high_freq_flag_30d") != F.col("want")).count() == 0
    assert s.filter((F.col("customer").isin("C32", "C45")) & (F.col("high_freq_flag_30d") == 1)).count() == 0


def test_average_rank_percentile(spark):
    df = spark.createDataFrame([(1, 10.0), (2, 20.0), (3, 20.0), (4, 40.0)], "txn_id long, amount double")
    got = {r["txn_id"]: r["p"] for r in average_rank_percentile(df, "amount", "p").collect()}
    assert got == {1: 0.25, 2: 0.625, 3: 0.625, 4: 1.0}


def test_exact_quantiles_interpolate(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (10.0,), (None,)], "x double")
    row = exact_quantiles(df, ["x"], [0.5, 0.0, 1.0, 0.25], buckets=2).first()
    assert (row["q0"], row["q1"], row["q2"], row["q3"]) == (2.5, 1.0, 10.0, 1.75)
    assert row["n"] == 4


def test_histogram_keeps_empty_bins_and_max(spark):
    df = spark.createDataFrame([(0.0,), (1.0,), (1.0,), (30.0,)], "amount double")
    got = {r["bin"]: r["n"] for r in amount_histogram(df, bins=30).collect()}
    assert len(got) == 30 and sum(got.values()) == 4
    assert got[0] == 1 and got[1] == 2 and got[29] == 1
    one = spark.createDataFrame([(5.0,)], "amount double")
    assert sum(r["n"] for r in amount_histogram(one, bins=30).collect()) == 1


def test_risk_bands_and_normalization(spark):
    t = 0.24102766511813908
    df = spark.createDataFrame([(s, t) for s in (0.10, 0.20, 0.25, 0.32, t)] + [(None, t)], "risk_score double, threshold double")
    levels = [r["risk_level"] for r in sc.risk_level(df).collect()]
    assert levels == ["Low", "Medium-Low", "Medium", "High", "Medium-Low", None]
    actions = [r["action"] for r in sc.recommended_action(sc.risk_level(df)).collect()]
    assert actions == ["Approve", "Review", "Review", "Investigate", "Review", "Review"]
    b = (0.032677, 12261.64, -0.256361, 0.184115)
    corners = [(b[0], b[3]), (b[1], b[3]), (b[0], b[2]), (b[1], b[2])]
    s = spark.createDataFrame([(a, i, *b) for a, i in corners], "ae_error double, if_score double, ae_min double, ae_max double, if_min double, if_max double")
    blended = [round(r["risk_score"], 12) for r in sc.blend_scores(sc.normalize_scores(s)).collect()]
    assert blended == [0.0, 0.4, 0.6, 1.0]


def test_metrics_from_saved_counts(spark):
    cm = spark.createDataFrame([(97602, 1158, 245, 995)], "tn long, fp long, fn long, tp long")
    m = ev.binary_metrics(cm).first()
    assert math.isclose(m["precision"], 0.4621458430097538)
    assert math.isclose(m["recall"], 0.8024193548387096)
    assert math.isclose(m["accuracy"], 0.98597)
    report = {r["label"]: r for r in ev.classification_report(cm).collect()}
    assert report["accuracy"]["precision"] is None and math.isclose(report["accuracy"]["f1"], 0.98597)
    assert report["Fraud"]["support"] == 1240


def test_select_threshold_without_positives_uses_percentile(spark):
    df = spark.createDataFrame([(float(i), 0) for i in range(11)], "risk_score double, y int")
    row = ev.select_threshold(df).first()
    assert row["threshold"] == 9.0 and row["recall_floor"] is None


def test_roc_auc_ties_count_half(spark):
    df = spark.createDataFrame([(0.5, 1), (0.5, 0), (0.9, 1), (0.1, 0)], "risk_score double, y int")
    row = ev.roc_auc(df).first()
    assert row["auc"] == pytest.approx((1 + 1 + 0.5 + 1) / 4)
    one = spark.createDataFrame([(0.5, 1)], "risk_score double, y int")
    assert ev.roc_auc(one).first()["auc"] is None


def test_sample_rows_is_exact_and_stable(spark):
    ids = spark.range(5000).withColumnRenamed("id", "txn_id")
    a = {r["txn_id"] for r in sample_rows(ids, 300, seed=7).collect()}
    b = {r["txn_id"] for r in sample_rows(ids.repartition(5), 300, seed=7).collect()}
    assert len(a) == 300 and a == b
    assert len({r["txn_id"] for r in sample_rows(ids, 9000).collect()}) == 5000


def test_align_features_fills_absent_columns(spark):
    from paysift.operators.cleaning import align_features

    df = spark.createDataFrame([(1, 2.0, "x")], "txn_id long, amount double, other string")
    row = align_features(df, ["step", "amount"], keep=["txn_id"]).first()
    assert row.asDict() == {"txn_id": 1, "step": 0.0, "amount": 2.0}


def test_read_transactions_csv_attaches_ids(spark, tmp_path):
    from paysift.sources.tables import read_transactions_csv

    # Made-up export lines for the test.
    path = tmp_path / "export.csv"
    path.write_text("step,customer,amount\n0,'C1', 10.0\n1,C2,oops\n")
    df = read_transactions_csv(spark, str(path))
    rows = df.orderBy("txn_id").collect()
    assert [r["customer"] for r in rows] == ["'C1'", "C2"]
    assert rows[0]["amount"] == " 10.0" and len({r["txn_id"] for r in rows}) == 2


def test_csv_values_with_line_breaks_need_multi_line(spark, tmp_path):
    from paysift.sources.tables import read_csv, write_csv

    # Made-up merchant name for the test.
    df = spark.createDataFrame([("M1\nSouth", 1), ("M2", 2)], "merchant string, n int")
    path = write_csv(df, str(tmp_path / "lines"))
    assert sorted(map(tuple, read_csv(spark, path, df.schema, multi_line=True).collect())) == [("M1\nSouth", 1), ("M2", 2)]
    assert read_csv(spark, path, df.schema).count() == 3


@pytest.mark.parametrize("distinct", [500, 501])
def test_cap_categories_at_the_cut(spark, distinct):
    from paysift.operators.encoding import cap_categories

    # Made-up merchants for the test: counts fall with the index, and the merchants
    # at ranks 300 and 301 tie on count (smaller text wins the last kept place).
    rows = []
    tid = 0
    for i in range(distinct):
        n = 3 if i < 299 else (2 if i in (299, 300) else 1)
        for _ in range(n):
            tid += 1
            rows.append((tid, f"M{i:04d}"))
    rows.append((tid + 1, None))
    df = spark.createDataFrame(rows, "txn_id long, merchant string")
    out = {r["txn_id"]: r["merchant_capped"] for r in cap_categories(df, "merchant", out_col="merchant_capped").collect()}
    kept = {v for v in out.values() if v not in (None, "Other")}
    assert out[tid + 1] is None
    if distinct == 500:
        assert "Other" not in out.values() and len(kept) == 500
    else:
        assert len(kept) == 300 and "M0299" in kept and "M0300" not in kept


def test_rare_flag_with_zero_iqr_survives_scaling(spark):
    from paysift.operators.encoding import fit_robust_scaler, robust_scale

    df = spark.createDataFrame([(i, 1.0 if i == 7 else 0.0) for i in range(20)], "txn_id long, flag double")
    scaler = fit_robust_scaler(df, ["flag"])
    row = scaler.first()
    assert (row["median"], row["iqr"]) == (0.0, 1.0)
    got = {r["txn_id"]: r["flag_scaled"] for r in robust_scale(df, scaler, ["flag"]).collect()}
    assert got[7] == 1.0 and got[0] == 0.0


def test_constant_bounds_normalize_to_zero_and_one(spark):
    df = spark.createDataFrame(
        [(0.5, 0.1, 0.2, 0.2, 0.3, 0.3), (None, 0.1, 0.2, 0.2, 0.3, 0.3)],
        "ae_error double, if_score double, ae_min double, ae_max double, if_min double, if_max double",
    )
    rows = sc.normalize_scores(df).collect()
    assert (rows[0]["ae_norm"], rows[0]["if_norm"]) == (0.0, 1.0)
    assert rows[1]["ae_norm"] is None and rows[1]["if_norm"] == 1.0


def test_empty_table_and_single_row(spark):
    from paysift.operators.profiling import fraud_summary, profile_clean_payments

    empty = _raw(spark, [])
    h = payment_history(empty)
    assert rolling_frames(customer_sequence(h)).count() == 0
    clean = clean_transactions(empty)
    assert clean.count() == 0
    assert fraud_summary(clean).first()["fraud_rate"] is None
    assert profile_clean_payments(clean).first()["rows"] == 0
    one = _history(spark, [(1, "A", 0, "M1", 10.0)])
    r = customer_merchant_totals(rolling_frames(customer_sequence(one))).first()
    assert (r["seq"], r["txn_count_7d"], r["amt_std_7d"], r["amount_trend_7d"], r["days_since_last_txn"]) == (1, 1, 0.0, 0.0, 0)


def test_history_without_optional_columns(spark):
    # Made-up lines for the test, exported without merchant, location, category or label.
    raw = spark.createDataFrame(
        [(1, "0", "C1", "10"), (2, "1", "C1", "30"), (3, "1", "C2", "5")], "txn_id long, step string, customer string, amount string"
    )
    out = customer_merchant_totals(rolling_frames(customer_sequence(payment_history(raw))))
    got = {r["txn_id"]: r for r in out.collect()}
    assert got[2]["amt_mean_7d"] == 20.0 and got[2]["uniq_merchants_7d"] == 0
    assert got[2]["merchant_frequency"] == 0 and got[2]["location_change_7d"] == 0.0


def test_far_away_days_give_null_dates(spark):
    from paysift.operators.features import calendar_features, step_to_datetime

    df = spark.createDataFrame([(1, -1), (2, 100), (3, 2_000_000_000)], "txn_id long, step int")
    got = {r["txn_id"]: r for r in calendar_features(step_to_datetime(df)).collect()}
    assert got[1]["time"] == "2010-12-31 00:00:00" and got[2]["day_of_week"] == 0 and got[2]["day_of_year"] == 101
    assert got[3]["datetime"] is None and got[3]["day_of_year"] is None


def test_days_beyond_the_year_9999_have_dates(spark):
    from paysift.operators.features import calendar_features, step_to_datetime

    df = spark.createDataFrame([(1, 3_000_000)], "txn_id long, step int")
    row = calendar_features(step_to_datetime(df)).select("time", "month", "is_weekend").first()
    assert row["time"].endswith("10224-09-21 00:00:00") and row["month"] == 9 and row["is_weekend"] is not None
