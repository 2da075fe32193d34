"""How the shared starting tables are built."""

from __future__ import annotations

from paysift.plans import inputs
from paysift.sources.tables import RAW_PAYMENTS_SCHEMA


def test_parts_of_the_history_grow_with_the_payments(spark, tmp_path, monkeypatch):
    lines = [(i, "1", f"C{i}", None, None, "M1", "food", "2.5", "0", None, None) for i in range(500)]
    spark.createDataFrame(lines, RAW_PAYMENTS_SCHEMA).coalesce(1).write.parquet(f"{tmp_path}/payments_raw.parquet")
    assert inputs.history_parts(spark, str(tmp_path)) is None
    monkeypatch.setattr(inputs, "PART_BYTES", 400)
    parts = inputs.history_parts(spark, str(tmp_path))
    assert parts > 8 and inputs.history(spark, str(tmp_path)).count() == 500
    assert 8 < len(inputs.history(spark, str(tmp_path)).inputFiles()) <= parts
