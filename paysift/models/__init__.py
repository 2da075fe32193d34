"""Anomaly models fitted and applied on Spark executors (NumPy kernels in Arrow batches)."""
