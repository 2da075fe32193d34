"""Features of arriving payments, and stream batches that stopped while they were written."""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest

from paysift.operators.feature_table import history_features
from paysift.plans.risk_model_jobs import arrived_rows

# Made-up payments for the tests: id, step, customer, amount, merchant, seconds of arrival, message, place in it.
# Steps and ids don't follow the order of arrival, and 11 and 12 share a message.
STORED = [(1, 3, "C1", 5.0, "M1"), (2, 5, "C1", 6.0, "M2"), (3, 5, "C2", 1.0, "M1")]
ARRIVED = [(14, 5, "C1", 10.0, "M1", 1, 1, 0), (12, 6, "C1", 20.0, "M2", 2, 2, 0), (11, 4, "C1", 7.5, "M1", 2, 2, 1),
           (13, 7, "C1", 10.0, None, 200, 3, 0)]


def _features(spark, arrived):
    stored = spark.createDataFrame(STORED, "txn_id long, step int, customer string, amount double, merchant string")
    stored = stored.selectExpr("*", "cast(null as string) merchant_location", "'food' category", "0 label", "0L _slot")
    rows = [(*r[:5], "food", dt.datetime(2012, 10, 1) + dt.timedelta(seconds=r[5]), *r[6:]) for r in arrived]
    feed = spark.createDataFrame(rows, "txn_id long, step int, customer string, amount double, merchant string, "
                                       "category string, received_at timestamp_ntz, msg_id long, pos int")
    both = stored.unionByName(arrived_rows(feed), allowMissingColumns=True)
    return {r["txn_id"]: r for r in history_features(both).collect()}


def test_arrived_payments_follow_the_stored_ones_as_they_came(spark):
    got = _features(spark, ARRIVED)
    assert [got[i]["seq"] for i in (1, 2, 14, 12, 11, 13)] == [1, 2, 3, 4, 5, 6]
    assert [got[i]["days_since_last_txn"] for i in (1, 2, 14, 12, 11, 13)] == [0, 2, 0, 1, 0, 3]
    assert [got[i]["same_day_txn_count"] for i in (2, 14, 12, 11, 13)] == [1, 2, 1, 1, 1]
    assert [got[i]["merchant_frequency"] for i in (1, 2, 14, 12, 11, 13)] == [1, 1, 2, 2, 3, 0]
    assert got[11]["merchant_risk_score"] == 5 + 10 + 7.5
    assert got[12]["amt_mean_7d"] == (5 + 6 + 10 + 20) / 4
    assert got[11]["cumulative_amount"] == 5 + 6 + 10 + 20 + 7.5


@pytest.mark.parametrize("known", [1, 2, 3])
def test_later_payments_change_no_earlier_features(spark, known):
    some, every = _features(spark, ARRIVED[:known]), _features(spark, ARRIVED)
    names = [c for c in every[14].asDict() if c != "customer_txn_total" and not c.startswith("_")]
    for row in some:
        assert [some[row][c] for c in names] == [every[row][c] for c in names]
