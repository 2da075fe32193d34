"""Latest-k monitor over a stream of scored payments.

After every micro-batch the monitor keeps the ``k`` latest scored rows by
arrival ``(scored_at, txn_id)`` and their risk-level counts. Snapshot ``N``
is computed from snapshot ``N - 1`` plus batch ``N`` only (at most ``k`` plus
one batch of rows), and both tables are written once as partition
``_batch=N``, so a re-run batch finds its snapshot already written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paysift.operators.scoring import risk_level_counts
from paysift.streaming.ingest import BATCH_COL, write_batch_partition
from paysift.streaming.sources import path_exists

ORDER = ("scored_at", "txn_id")
SNAPSHOT_COLUMNS = ["txn_id", "scored_at", "risk_score", "risk_level"]


def _previous_snapshot(spark: SparkSession, latest_path: str, batch_id: int) -> DataFrame | None:
    if not path_exists(spark, latest_path):
        return None
    snaps = spark.read.parquet(latest_path).filter(F.col(BATCH_COL) < batch_id)
    last = snaps.agg(F.max(BATCH_COL).alias("_b"))
    return snaps.join(F.broadcast(last), snaps[BATCH_COL] == last["_b"]).select(*SNAPSHOT_COLUMNS)


def monitor_batch(batch: DataFrame, batch_id: int, latest_path: str, counts_path: str, k: int) -> None:
    """Fold one micro-batch of scored rows into the latest-k snapshot."""
    spark = batch.sparkSession
    rows = batch.select(*SNAPSHOT_COLUMNS)
    prev = _previous_snapshot(spark, latest_path, batch_id)
    if prev is not None:
        rows = prev.unionByName(rows)
    top = rows.orderBy(*[F.desc(c) for c in ORDER]).limit(k)
    write_batch_partition(top, latest_path, batch_id)
    written = spark.read.parquet(latest_path).filter(F.col(BATCH_COL) == batch_id)
    write_batch_partition(risk_level_counts(written), counts_path, batch_id)


def start_monitor(scored_stream: DataFrame, latest_path: str, counts_path: str, checkpoint_path: str, k: int = 100):
    """Start the monitor over a stream of scored rows; returns the ``StreamingQuery``."""
    return (
        scored_stream.writeStream.foreachBatch(lambda df, bid: monitor_batch(df, bid, latest_path, counts_path, k))
        .option("checkpointLocation", checkpoint_path)
        .trigger(availableNow=True)
        .start()
    )


def latest_snapshot(spark: SparkSession, latest_path: str) -> DataFrame:
    """The most recent latest-k snapshot."""
    snaps = spark.read.parquet(latest_path)
    last = snaps.agg(F.max(BATCH_COL).alias("_b"))
    return snaps.join(F.broadcast(last), snaps[BATCH_COL] == last["_b"]).select(*SNAPSHOT_COLUMNS)
