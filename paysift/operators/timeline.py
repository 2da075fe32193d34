"""Per-customer payment history: ordering, running totals and row frames.

Every history feature looks at a customer's payments in ``(step, txn_id)``
order, and the "7d" / "30d" features cover the last 7 / 30 *rows* (the
payment itself included), whatever the gap in days.

The obvious plan, one window partitioned by customer, puts each customer in
one task; a busy customer holding a tenth (or a third) of all rows would then
be one enormous task. The plan here keeps every group bounded:

* Rows are hash-partitioned once on ``(customer, step, slot)``, where
  ``slot = txn_id >> id_slot_bits``. A slot holds at most
  ``2**id_slot_bits`` ids, so no group is larger than that. Re-delivered
  copies of a line fall into the same partition and are dropped there,
  without another shuffle.
* A per-slot count/sum table gets running totals per customer (one row of a few
  numbers per customer, day and slot; a busy customer's rows shrink most); each payment's global position ``seq`` and
  running amount are its slot's offset plus its rank inside the slot.
* Row frames are computed in blocks of ``block_rows`` consecutive positions
  of one customer. Each block also receives the last 29 rows of the block
  before it (the halo), so every 7- and 30-row frame is complete, and the
  halo copies are dropped afterwards.

Both shuffles are keyed so that a hot customer spreads over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paysift.functions.text import parse_decimal, strip_quotes, whole_from_double

ID_SLOT_BITS = 20
#: Positions of one customer that a task frames together. The halo adds 29 rows to each block.
BLOCK_ROWS = 1 << 14
SHORT_ROWS = 7
LONG_ROWS = 30
EPS = 1e-8


def payment_history(
    raw: DataFrame,
    id_slot_bits: int = ID_SLOT_BITS,
    extra: tuple[str, ...] = ("category", "fraud"),
    parts: int | None = None,
) -> DataFrame:
    """Raw payment lines to the history table H.

    One row per ``txn_id``; customer, merchant, merchant_location (and
    category) lose surrounding quotes; step (whole number) and amount are
    parsed; rows without customer, step or amount are dropped. ``label`` is
    the parsed fraud value when it is 0 or 1, else NULL.

    The lines are shuffled once, on ``(customer, slot)``, and de-duplicated
    and parsed after the shuffle: copies of a line meet in one partition,
    parsing runs at full parallelism whatever the input file layout, and the
    output is clustered for the per-customer windows (which partition on
    ``(customer, step, slot)`` or ``(customer, block)`` downstream). Each task keeps the
    distinct lines of its part in memory; ``parts`` sets how many there are, by default the session does.
    """
    present = set(raw.columns)

    def text_col(name: str):
        # Optional columns (merchant, location, category, label) may be absent.
        return strip_quotes(name) if name in present else F.lit(None).cast("string")

    text = [
        F.col("txn_id"),
        text_col("customer").alias("customer"),
        text_col("step").alias("_step_text"),
        text_col("amount").alias("_amount_text"),
        text_col("merchant").alias("merchant"),
        text_col("merchant_location").alias("merchant_location"),
    ]
    if "category" in extra:
        text.append(text_col("category").alias("category"))
    if "fraud" in extra:
        text.append(text_col("fraud").alias("_fraud_text"))
    lines = (
        raw.select(*text)
        .filter(F.col("customer").isNotNull())
        .withColumn("_slot", F.shiftright("txn_id", id_slot_bits))
        .repartition(*([parts] if parts else []), "customer", "_slot")
        .distinct()
    )
    numbers = lines.withColumns(
        {"_step_num": parse_decimal("_step_text"), "amount": parse_decimal("_amount_text")}
        | ({"_fraud_num": parse_decimal("_fraud_text")} if "fraud" in extra else {})
    )
    typed = numbers.withColumn("step", whole_from_double("_step_num"))
    if "fraud" in extra:
        fraud = whole_from_double("_fraud_num")
        typed = typed.withColumn("label", F.when(fraud.isin(0, 1), fraud))
    keep = ["txn_id", "customer", "step", "amount", "merchant", "merchant_location"]
    keep += [c for c in ("category", "label") if c in typed.columns]
    return typed.filter(F.col("step").isNotNull() & F.col("amount").isNotNull()).select(*keep, "_slot")


def in_arrival_order(payments: DataFrame) -> DataFrame:
    """Mark payments as following all stored ones, in ``(received_at, msg_id, pos)`` order.

    ``_day`` numbers minutes of arrival above every possible step, so that
    :func:`customer_sequence` can sort stored and arrived payments together.
    A missing ``received_at`` comes first.
    """
    minute = F.date_diff("received_at", F.lit("1970-01-01")).cast("long") * 1440 + F.hour("received_at") * 60 + F.minute("received_at")
    return payments.withColumns(
        {"_day": F.lit(1 << 33) + F.coalesce(minute, F.lit(-(1 << 32))), "_slot": F.lit(0).cast("long")}
    )


def customer_sequence(h: DataFrame, past: DataFrame | None = None) -> DataFrame:
    """Add each payment's position and running totals within its customer.

    Adds ``seq`` (1-based position), ``cumulative_amount`` (running sum of
    amount), ``previous_step`` (NULL on the first payment), ``days_since_last_txn`` (step minus the previous payment's step,
    0 on the first one), ``same_day_txn_count`` / ``same_day_total_amount``
    (the customer's whole day, later rows included) and
    ``customer_txn_total`` (the customer's row count).

    With rows from :func:`in_arrival_order` those follow the stored ones as they
    arrived; a gap is then never below 0, and the same-day columns cover a minute
    of arrival: take them from :func:`as_of_features`.

    ``past`` holds what came before ``h``, one row per customer with txn_count, total_amount
    and last_step. Positions, running totals and gaps then go on from there.
    """
    period, order, last = "step", ["txn_id"], F.first("step")
    if "_day" in h.columns:
        h = h.withColumn("_day", F.coalesce("_day", F.col("step").cast("long")))
        period, order = "_day", ["received_at", "msg_id", "pos", "txn_id"]
        last = F.max_by("step", F.struct(*order))
    slots = (
        h.groupBy("customer", period, "_slot")
        .agg(F.count(F.lit(1)).alias("_n"), F.sum("amount").alias("_amt"), last.alias("_last_step"))
        .repartition("customer")
    )
    ordered = Window.partitionBy("customer").orderBy(period, "_slot")
    before = ordered.rowsBetween(Window.unboundedPreceding, -1)
    day = Window.partitionBy("customer", period)
    whole = Window.partitionBy("customer")
    slots = slots.select(
        "customer",
        period,
        "_slot",
        F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_n_before"),
        F.coalesce(F.sum("_amt").over(before), F.lit(0.0)).alias("_amt_before"),
        F.lag("_last_step").over(ordered).alias("_prev_step"),
        F.sum("_n").over(day).alias("same_day_txn_count"),
        F.sum("_amt").over(day).alias("same_day_total_amount"),
        F.sum("_n").over(whole).alias("customer_txn_total"),
    )
    if past is not None:
        # Joined here, where a customer's payments of a day are one short row.
        count, total = F.coalesce("txn_count", F.lit(0)), F.coalesce("total_amount", F.lit(0.0))
        slots = slots.join(past.select("customer", "txn_count", "total_amount", "last_step"), "customer", "left").withColumns({
            "_n_before": F.col("_n_before") + count,
            "_amt_before": F.col("_amt_before") + total,
            "_prev_step": F.coalesce("_prev_step", "last_step"),
            "customer_txn_total": F.col("customer_txn_total") + count,
        }).drop("txn_count", "total_amount", "last_step")

    inside = Window.partitionBy("customer", period, "_slot").orderBy(*order)
    rows = h.withColumns(
        {
            "_rank": F.row_number().over(inside),
            "_step_inside": F.lag("step").over(inside),
            "_amt_run": F.sum("amount").over(inside.rowsBetween(Window.unboundedPreceding, 0)),
        }
    )
    joined = rows.join(slots, ["customer", period, "_slot"])
    previous = F.coalesce("_step_inside", "_prev_step")
    gap = F.greatest(F.col("step") - previous, F.lit(0))
    return joined.withColumns(
        {
            "previous_step": previous,
            "seq": F.col("_n_before") + F.col("_rank"),
            "cumulative_amount": F.col("_amt_before") + F.col("_amt_run"),
            "days_since_last_txn": gap.cast("int"),
        }
    ).drop("_rank", "_step_inside", "_amt_run", "_n_before", "_amt_before", "_prev_step")


def _non_empty(c: str):
    return F.when(F.col(c) != "", F.col(c))


def rolling_frames(seqd: DataFrame, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Add the 7-row and 30-row frame statistics to sequenced payments.

    Adds ``txn_count_7d``, ``amt_sum_7d``, ``amt_mean_7d``, ``amt_std_7d``
    (sample std, 0 for one row), ``amt_max_7d``, ``amt_min_7d``,
    ``txn_count_30d``, ``amt_sum_30d``, ``amt_mean_30d``, ``amt_std_30d``,
    ``uniq_merchants_7d`` / ``uniq_merchants_30d`` (distinct non-empty
    merchants), ``location_change_7d`` (distinct non-empty locations per row
    of the 7-row frame) and ``amount_trend_7d`` (least-squares slope of amount
    on position, 0 for one row).
    """
    reach = LONG_ROWS - 1
    if block_rows < reach:
        raise ValueError(f"block_rows must be at least {reach}")
    pos = F.col("seq") - 1
    own = F.floor(pos / F.lit(block_rows))
    tail = (pos % F.lit(block_rows)) >= F.lit(block_rows - reach)
    # Rows that lie by customer would satisfy the window as they are, and keep a busy customer in one task.
    framed = seqd.withColumn("_own_block", own).withColumn(
        "_block", F.explode(F.when(tail, F.array(own, own + 1)).otherwise(F.array(own)))
    ).repartition("customer", "_block")
    w = Window.partitionBy("customer", "_block").orderBy("seq")
    w7 = w.rowsBetween(-(SHORT_ROWS - 1), 0)
    w30 = w.rowsBetween(-(LONG_ROWS - 1), 0)
    merchant = _non_empty("merchant")
    location = _non_empty("merchant_location") if "merchant_location" in seqd.columns else None
    feats = {
        "txn_count_7d": F.count(F.lit(1)).over(w7),
        "amt_sum_7d": F.sum("amount").over(w7),
        "amt_mean_7d": F.avg("amount").over(w7),
        "amt_std_7d": F.coalesce(F.stddev_samp("amount").over(w7), F.lit(0.0)),
        "amt_max_7d": F.max("amount").over(w7),
        "amt_min_7d": F.min("amount").over(w7),
        "txn_count_30d": F.count(F.lit(1)).over(w30),
        "amt_sum_30d": F.sum("amount").over(w30),
        "amt_mean_30d": F.avg("amount").over(w30),
        "amt_std_30d": F.coalesce(F.stddev_samp("amount").over(w30), F.lit(0.0)),
        "uniq_merchants_7d": F.size(F.collect_set(merchant).over(w7)).cast("bigint"),
        "uniq_merchants_30d": F.size(F.collect_set(merchant).over(w30)).cast("bigint"),
        "amount_trend_7d": F.coalesce(
            F.regr_slope(F.col("amount"), F.col("seq").cast("double")).over(w7), F.lit(0.0)
        ),
    }
    if location is not None:
        feats["location_change_7d"] = F.size(F.collect_set(location).over(w7)) / F.count(F.lit(1)).over(w7)
    else:
        feats["location_change_7d"] = F.lit(0.0)
    out = framed.withColumns(feats)
    return out.filter(F.col("_block") == F.col("_own_block")).drop("_block", "_own_block")


def customer_merchant_totals(h: DataFrame) -> DataFrame:
    """Add the customer's all-time spend and row count at the row's merchant.

    ``merchant_risk_score`` and ``merchant_frequency`` look at past and future
    rows alike; both are 0 for a NULL or empty merchant. The totals are a
    pre-aggregated table joined back, so a hot customer-merchant pair is one
    row on the small side; adaptive execution splits the large side.
    """
    valid = F.col("merchant").isNotNull() & (F.col("merchant") != "")
    totals = (
        h.filter(valid)
        .groupBy("customer", "merchant")
        .agg(
            F.sum("amount").alias("merchant_risk_score"),
            F.count(F.lit(1)).alias("merchant_frequency"),
        )
    )
    joined = h.join(totals, ["customer", "merchant"], "left")
    return joined.withColumns(
        {
            "merchant_risk_score": F.coalesce("merchant_risk_score", F.lit(0.0)),
            "merchant_frequency": F.coalesce("merchant_frequency", F.lit(0)).cast("bigint"),
        }
    )


def velocity_outlier(seqd: DataFrame, q: float = 0.95) -> DataFrame:
    """Add ``txn_velocity_30d`` and ``high_freq_flag_30d``.

    A row's 30-row velocity is ``min(seq, 30) / 30``, so the customer's values
    are known from its row count ``N`` alone: sorted, the k-th (0-based) is
    ``min(k + 1, 30) / 30``. Its ``q`` percentile (linear interpolation at
    ``q * (N - 1)``) is therefore computed per row without gathering the
    customer's rows anywhere. The flag is ``velocity > percentile``.
    """
    n = F.col("customer_txn_total")
    pos = F.lit(float(q)) * (n - 1)
    lo = F.floor(pos)
    hi = F.least(lo + 1, n - 1)

    def vel(k):
        return F.least(k + 1, F.lit(LONG_ROWS)) / F.lit(float(LONG_ROWS))

    pct = vel(lo) + (vel(hi) - vel(lo)) * (pos - lo)
    v30 = F.least(F.col("seq"), F.lit(LONG_ROWS)) / F.lit(float(LONG_ROWS))
    return seqd.withColumns(
        {
            "txn_velocity_30d": v30,
            "high_freq_flag_30d": (v30 > pct).cast("int"),
        }
    )


def as_of_features(seqd: DataFrame, blank_merchants: bool = False, past: DataFrame | None = None) -> DataFrame:
    """Same-day, merchant and velocity features of each payment that see no later payment.

    Takes rows numbered by :func:`customer_sequence`. Totals of whole earlier days are
    added up first, so a window over payments never holds more than one customer's day.
    ``high_freq_flag_30d`` follows from the row number: velocity rises up to the 30th row,
    so exactly the 2nd to 31st lie above the 95th percentile of the rows so far.
    A merchant named by empty text counts only with ``blank_merchants``.
    ``past`` holds the entries and the amount spent before ``seqd`` of each customer and merchant.
    """
    period = "_day" if "_day" in seqd.columns else "step"
    day = ["customer", "merchant", period]
    up_to_here = lambda keys: Window.partitionBy(*keys).orderBy("seq").rowsBetween(Window.unboundedPreceding, 0)
    before = Window.partitionBy("customer", "merchant").orderBy(period).rowsBetween(Window.unboundedPreceding, -1)
    known = F.col("merchant").isNotNull() if blank_merchants else F.col("merchant") != ""
    days = seqd.where(known).groupBy(*day).agg(F.count("*").alias("_n"), F.sum("amount").alias("_sum"))
    days = days.select(*day, F.sum("_n").over(before).alias("_n"), F.sum("_sum").over(before).alias("_sum"))
    if past is not None:
        more = lambda name, before: (F.coalesce(name, F.lit(0)) + F.coalesce(before, F.lit(0))).alias(name)
        days = days.join(past.select("customer", "merchant", "entries", "spent"), ["customer", "merchant"], "left")
        days = days.select(*day, more("_n", "entries"), more("_sum", "spent"))
    total = lambda earlier, today: F.when(known, F.coalesce(earlier, F.lit(0)) + today).otherwise(0)
    # The join leaves payments where the first windows need them, so they move once for both.
    visits = seqd.join(days, day, "left").withColumns({
        "merchant_frequency": total("_n", F.count("*").over(up_to_here(day))).cast("bigint"),
        "merchant_risk_score": total("_sum", F.sum("amount").over(up_to_here(day))).cast("double"),
    }).drop("_n", "_sum")
    return visits.withColumns({
        "same_day_txn_count": F.count("*").over(up_to_here(["customer", "step"])),
        "same_day_total_amount": F.sum("amount").over(up_to_here(["customer", "step"])),
        "high_freq_flag_30d": F.col("seq").between(2, LONG_ROWS + 1).cast("int"),
    })
