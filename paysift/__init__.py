"""paysift: payment anomaly scoring on Spark.

Cleans raw payment exports, builds per-customer behavioural features with
window functions, fits an autoencoder and an isolation forest across
executors, blends their outputs into risk scores, tunes and evaluates alert
thresholds, and scores new payments in batch or with Structured Streaming.
"""

__version__ = "0.1.0"
