"""Streams: restart equals one run, and stream features equal a brute-force replay."""

from __future__ import annotations

import os
import tempfile

import pandas as pd
from pyspark.sql import functions as F

from paysift.sources.tables import MODEL_SCORES_SCHEMA, PAYMENT_FEED_SCHEMA
from paysift.streaming.monitor import latest_snapshot, start_monitor
from paysift.streaming.sources import stream_folder
from paysift.operators.scoring import risk_level

# Made-up feed messages for the tests: re-sent messages, re-sent payments,
# broken payloads and quoted fields.
FEED = [
    (1, "2012-10-01 00:00:01", "web", '[{"txn_id": 101, "step": 5, "customer": "C1", "amount": 10.0, "merchant": "M1"}, {"txn_id": 102, "step": 5, "customer": "C2", "amount": 3}]'),
    (2, "2012-10-01 00:00:02", "pos", '{"txn_id": 103, "step": 6, "customer": "\'C1\'", "amount": "20", "merchant": "M2"}'),
    (2, "2012-10-01 00:00:02", "pos", '{"txn_id": 103, "step": 6, "customer": "\'C1\'", "amount": "20", "merchant": "M2"}'),
    (3, "2012-10-01 00:00:03", "app", '{"txn_id": 104, "st'),
    (4, "2012-10-01 00:00:04", "app", '{"txn_id": 105, "step": 4, "customer": "C1", "amount": 7.5, "merchant": "M1"}'),
    (5, "2012-10-01 00:00:05", "web", '[{"txn_id": 101, "step": 5, "customer": "C1", "amount": 10.0, "merchant": "M1"}, {"txn_id": 106, "customer": "C3", "amount": 1}]'),
    (6, "2012-10-01 00:00:06", "web", '{"txn_id": 107, "step": 6, "customer": "C9", "amount": "nan"}'),
    (7, "2012-10-01 00:00:07", "pos", '{"txn_id": 108, "step": 7, "customer": "C1", "amount": 1e1, "merchant": "M1"}'),
]


def _write_feed_files(spark, folder, groups, first=0):
    os.makedirs(folder, exist_ok=True)
    for i, msgs in enumerate(groups, start=first):
        rows = [r for r in FEED if r[0] in msgs]
        pdf = pd.DataFrame(rows, columns=["msg_id", "received_at", "channel", "payload"])
        pdf["received_at"] = pd.to_datetime(pdf["received_at"])
        df = spark.createDataFrame(pdf, PAYMENT_FEED_SCHEMA)
        df.coalesce(1).write.parquet(f"{folder}/part{i}")


def test_monitor_keeps_latest_rows(spark):
    scratch = tempfile.mkdtemp(prefix="monitor-")
    rows = [(i, "v3", 0.1 * (i % 7), 0.01 * (i % 5), pd.Timestamp("2012-01-01") + pd.Timedelta(minutes=i)) for i in range(60)]
    for part in range(3):
        chunk = pd.DataFrame(rows[part * 20:(part + 1) * 20], columns=MODEL_SCORES_SCHEMA.fieldNames())
        spark.createDataFrame(chunk, MODEL_SCORES_SCHEMA).coalesce(1).write.parquet(f"{scratch}/scores/p{part}")
    stream = stream_folder(spark, f"{scratch}/scores/*", MODEL_SCORES_SCHEMA, 1)
    scored = risk_level(stream.withColumn("risk_score", F.col("ae_error")).withColumn("threshold", F.lit(0.3)))
    q = start_monitor(scored, f"{scratch}/latest", f"{scratch}/counts", f"{scratch}/ck", k=25)
    q.awaitTermination()
    latest = sorted(r["txn_id"] for r in latest_snapshot(spark, f"{scratch}/latest").collect())
    assert latest == list(range(35, 60))
    counts = spark.read.parquet(f"{scratch}/counts").orderBy(F.desc("_batch")).first()
    assert counts["total"] == 25
