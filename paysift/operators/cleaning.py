"""Cleaning raw payment exports into a typed, labelled, de-duplicated table.

The steps run in a fixed order (:func:`clean_transactions`): quotes are
stripped before numbers are parsed, duplicates are judged after parsing, and
medians are taken after de-duplication.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paysift.functions.text import finite_or_null, parse_decimal, strip_quotes, whole_from_double
from paysift.operators.ordered import exact_quantiles
from paysift.session import materialize

# Columns parsed as numbers: whole numbers for the day and the label.
WHOLE_COLUMNS = ("step", "fraud")
DECIMAL_COLUMNS = ("age", "amount")

# Columns that identify a payment record when looking for re-sent copies.
RECORD_COLUMNS = (
    "step",
    "customer",
    "age",
    "gender",
    "merchant",
    "category",
    "amount",
    "fraud",
    "merchant_location",
)


def one_line_per_id(df: DataFrame) -> DataFrame:
    """Drop re-delivered copies of a line.

    Lines sharing a ``txn_id`` are identical copies, so a whole-row distinct
    keeps one per id. It runs as a hash aggregate with map-side combining,
    which is much cheaper than keeping "the first" row per id (a sort-based
    aggregate over text columns). Select the columns you need first: all of
    them are shuffled.
    """
    return df.distinct()


def strip_quotes_all(df: DataFrame) -> DataFrame:
    """Strip leading and trailing quotes from every string column."""
    text_cols = [f.name for f in df.schema.fields if f.dataType.typeName() == "string"]
    return df.withColumns({c: strip_quotes(c) for c in text_cols})


def coerce_numeric(df: DataFrame, whole=WHOLE_COLUMNS, decimal=DECIMAL_COLUMNS) -> DataFrame:
    """Parse numeric text columns that are present; bad values become NULL.

    ``whole`` columns become int (a fractional part gives NULL) and ``decimal``
    columns double. Absent columns are skipped.
    """
    present = set(df.columns)
    parsed = df.withColumns({c: parse_decimal(c) for c in (*whole, *decimal) if c in present})
    return parsed.withColumns({c: whole_from_double(c) for c in whole if c in present})


def drop_unlabeled(df: DataFrame, label: str = "fraud") -> DataFrame:
    """Drop rows without a label; a table without the label column is unchanged."""
    if label not in df.columns:
        return df
    return df.filter(F.col(label).isNotNull())


def drop_duplicate_rows(df: DataFrame, id_col: str = "txn_id", keep_cols: tuple[str, ...] = ("arrived_at",)) -> DataFrame:
    """Collapse rows equal in every record column, keeping the smallest id.

    NULL equals NULL. The kept row carries its own ``keep_cols`` and the group
    size as ``n_lines``. Partial aggregation runs before the shuffle, so a
    record re-sent many times does not pile up in one task.
    """
    record = [c for c in RECORD_COLUMNS if c in df.columns]
    kept = [c for c in keep_cols if c in df.columns]
    # Numbers and times, not a struct of them: Spark then groups by hash and sorts nothing.
    firsts = [F.min(id_col).alias(id_col), *[F.min_by(c, id_col).alias(c) for c in kept]]
    grouped = df.groupBy(*record).agg(*firsts, F.count(F.lit(1)).alias("n_lines"))
    return grouped.select(id_col, *record, *kept, "n_lines")


def impute_median(df: DataFrame, cols=("age", "amount"), relative_error: float = 0.0) -> DataFrame:
    """Fill NULLs with the column median (linear interpolation, exact by default).

    The medians come from one distributed ranking pass and are joined back as
    a single-row table; a column with no values stays NULL.
    """
    cols = [c for c in cols if c in df.columns]
    if not cols:
        return df
    medians = exact_quantiles(df, cols, [0.5])
    row = medians.groupBy().pivot("feature", cols).agg(F.first("q0"))
    row = row.select(*[F.col(c).alias(f"_median_{c}") for c in cols])
    joined = df.crossJoin(F.broadcast(row))
    return joined.withColumns({c: F.coalesce(F.col(c), F.col(f"_median_{c}")) for c in cols}).drop(
        *[f"_median_{c}" for c in cols]
    )


def clean_transactions(raw: DataFrame) -> DataFrame:
    """Raw payment lines to the cleaned payments table.

    One line per ``txn_id``; quotes stripped from all text; numbers parsed;
    unlabelled rows dropped; duplicate records collapsed to their earliest
    line; missing age and amount filled with medians of what is left.

    Copies of a line are equal in every record column, so they collapse with the
    duplicate records, in one shuffle. The result is written before the medians read it.
    """
    labelled = drop_unlabeled(coerce_numeric(strip_quotes_all(raw)))
    filled = impute_median(materialize(drop_duplicate_rows(labelled).drop("n_lines"), "unique_payments"))
    order = [c for c in raw.columns if c in filled.columns]
    return filled.select(*order)


def sanitize_features(df: DataFrame, cols) -> DataFrame:
    """Cast features to double; NULL, unparsable, NaN and infinite become 0.0."""
    out = {}
    for c in cols:
        dtype = df.schema[c].dataType.typeName()
        value = parse_decimal(c) if dtype == "string" else F.col(c).try_cast("double")
        out[c] = F.coalesce(finite_or_null(value), F.lit(0.0))
    return df.withColumns(out)


def align_features(df: DataFrame, feature_cols, keep=()) -> DataFrame:
    """Select ``keep`` columns and the model's features in model order.

    A feature the table lacks is added as 0.0, so a table from a source with
    fewer columns (no merchant, no location) still fits the model's input.
    """
    present = set(df.columns)
    feats = [F.col(c).cast("double").alias(c) if c in present else F.lit(0.0).alias(c) for c in feature_cols]
    return df.select(*[c for c in keep if c in present], *feats)


def sample_rows(df: DataFrame, n: int = 100000, seed: int = 42, id_col: str = "txn_id") -> DataFrame:
    """Exactly ``min(n, N)`` distinct ids' rows, chosen by a seeded hash of the id.

    Each id gets the key ``xxhash64(seed, id)`` and the ``n`` smallest keys
    win, so the choice depends only on the seed and the ids (not on
    partitioning or row order) and every id has the same chance.

    One aggregate counts the keys below a ladder of cut-offs (halving the key
    space each step); the tightest cut-off that still holds ``n`` keys
    pre-filters the table to between ``n`` and about ``2n`` rows, and only
    those go through the bounded top-n merge. No task ever sees more than
    that, whatever the table size.
    """
    keyed = df.withColumn("_sample_key", F.xxhash64(F.lit(seed), F.col(id_col)))
    cuts = [-(2**63) + 2 ** (64 - j) for j in range(1, 48)]
    counts = keyed.agg(
        *[F.count_if(F.col("_sample_key") < F.lit(c)).alias(f"c{j}") for j, c in enumerate(cuts)]
    ).first()
    chosen = None
    for j, c in enumerate(cuts):
        if counts[f"c{j}"] >= n:
            chosen = c
    if chosen is not None:
        keyed = keyed.filter(F.col("_sample_key") < F.lit(chosen))
    return keyed.orderBy("_sample_key", id_col).limit(n).drop("_sample_key")
