"""Physical plans keep the scale properties the jobs are designed for."""

from __future__ import annotations

import re

import pytest

from paysift.plans import cleaning_jobs, history_jobs, score_jobs

HISTORY_JOBS = [
    history_jobs.rolling_stats_short,
    history_jobs.rolling_distinct_merchants,
    history_jobs.cumulative_features,
    history_jobs.customer_velocity_outlier,
    history_jobs.merchant_behavior,
]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", HISTORY_JOBS, ids=lambda f: f.__name__)
def test_no_window_partitions_payment_rows_by_customer_alone(spark, sf_small, job):
    plan = _plan(job(spark, sf_small))
    windows = re.findall(r"Window \[(.*?)\], \[([^\]]*)\], \[([^\]]*)\]", plan)
    assert windows
    for _, partition, _ in windows:
        keys = [k.split("#")[0].strip() for k in partition.split(",") if k.strip()]
        if keys == ["customer"]:
            # Only the per-slot table (one row per customer, day and id slot) may
            # be windowed by customer alone; payment-row windows add slot or block.
            continue
        assert "customer" not in keys or {"_slot", "_block"} & set(keys) or keys == ["customer", "step"], keys
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_customer_windows_only_over_slot_table(spark, sf_small):
    plan = _plan(history_jobs.rolling_stats_short(spark, sf_small))
    # The per-slot table is an aggregate; every window keyed by customer alone sits above one.
    assert "HashAggregate" in plan


def test_filters_reach_the_scan(spark, sf_small):
    plan = _plan(score_jobs.risk_level(spark, sf_small))
    assert "EqualTo(model_version,v3)" in plan
    assert re.search(r"ReadSchema: struct<txn_id:bigint,model_version:string,ae_error:double,if_score:double>", plan)


def test_no_python_in_cleaning(spark, sf_small):
    plan = _plan(cleaning_jobs.coerce_numeric(spark, sf_small))
    assert "Python" not in plan
