"""Each reading's predecessor in a vehicle's time order, without one task per vehicle.

A plain ``lag`` over ``Window.partitionBy(vehicle)`` sends every reading of a
vehicle to one task. Fleets have hot keys (a default id shared by many devices
can hold a large share of all rows), so the series is cut into epoch-aligned
time buckets instead:

``with_previous`` (exact for any gap):

1. ``lag`` runs inside each (vehicle, bucket) partition, and the same window
   pass marks each bucket's last reading (``lead`` is null);
2. the first reading of every bucket takes the last reading of the vehicle's
   previous non-empty bucket, found by a ``lag`` over the small table of bucket
   tails and attached with a sort-merge join on (vehicle, bucket); the readings
   are shuffled once and the tail branch reuses that shuffle.

``with_close_previous`` (exact when the predecessor is at most a given gap
older): each bucket also receives, as context, the rows in the last ``gap`` of
the bucket before it, so a ``lag`` inside the bucket suffices: one shuffle, no
join.

``running_max`` and ``time_rank`` combine a window inside each bucket with a
prefix over a small per-bucket summary in the same way.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadsense.functions.time import duration_micros, time_bucket

DEFAULT_BUCKET = "15 minutes"
STRETCH_BUCKETS = 3_600


def with_previous(
    df: DataFrame,
    key: str,
    time_col: str,
    order: list[str],
    carry: list[str],
    prefix: str = "prev_",
    bucket: str = DEFAULT_BUCKET,
) -> DataFrame:
    """Add ``prefix + c`` for every column ``c`` in ``carry``, taken from the previous row.

    ``order`` names the sort columns within a key, time first, each ascending
    with nulls first; rows with a null ``time_col`` must be filtered out by the
    caller; rows with a null key are dropped. Columns in ``carry`` take the value
    of the row immediately before in that order, or null for a key's first row.
    """
    width = duration_micros(bucket)
    # Rows without a key belong to no series. Filtering them here also keeps both branches of
    # the plan identical, so the tail branch reuses the readings' shuffle instead of redoing it.
    staged = df.where(F.col(key).isNotNull()).withColumn("_bucket", time_bucket(time_col, width))
    in_bucket = Window.partitionBy(key, "_bucket").orderBy(*[F.col(c).asc_nulls_first() for c in order])
    # One window pass gives each row's predecessor inside its bucket and marks the bucket's last row.
    staged = staged.withColumn("_first", F.lag(F.lit(1)).over(in_bucket).isNull())
    staged = staged.withColumn("_last", F.lead(F.lit(1)).over(in_bucket).isNull())
    for c in carry:
        staged = staged.withColumn(f"_lag_{c}", F.lag(c).over(in_bucket))

    tails = staged.where("_last").select(key, "_bucket", F.struct(*[F.col(c).alias(c) for c in carry]).alias("_tail"))
    by_bucket = Window.partitionBy(key).orderBy("_bucket")
    prior_tail = tails.select(key, "_bucket", F.lag("_tail").over(by_bucket).alias("_prior_tail"))

    # Sort-merge join: the readings stay where the window put them, only the small tail table moves.
    joined = staged.join(prior_tail.hint("merge"), on=[key, "_bucket"], how="left")
    for c in carry:
        joined = joined.withColumn(
            prefix + c,
            F.when(F.col("_first"), F.col("_prior_tail").getField(c)).otherwise(F.col(f"_lag_{c}")),
        )
    return joined.drop("_bucket", "_first", "_last", "_prior_tail", *[f"_lag_{c}" for c in carry])


def running_max(
    df: DataFrame,
    key: str | None,
    time_col: str,
    value: str,
    out: str,
    inclusive: bool = True,
    bucket: str = DEFAULT_BUCKET,
) -> DataFrame:
    """Add ``out``: the greatest ``value`` among rows of the same ``key`` at or before ``time_col``.

    With ``inclusive=False`` only rows strictly earlier count. ``key=None`` takes
    the maximum over the whole table (a fleet-wide clock). As in
    ``with_previous``, the work is cut into (key, time bucket) partitions: a
    running maximum inside each bucket, plus the maximum of all earlier buckets
    from a small per-bucket summary joined back on (key, bucket). The summary is
    cut again into stretches of ``STRETCH_BUCKETS``, so that no task orders all of it.
    """
    width = duration_micros(bucket)
    keys = [key] if key else []
    staged = df.withColumn("_bucket", time_bucket(time_col, width)).withColumn("_us", F.unix_micros(F.col(time_col)))
    upper = 0 if inclusive else -1
    within = Window.partitionBy(*keys, "_bucket").orderBy("_us").rangeBetween(Window.unboundedPreceding, upper)
    staged = staged.withColumn("_within", F.max(value).over(within))
    summary = staged.groupBy(*keys, "_bucket").agg(F.max(value).alias("_max")).withColumn("_stretch", F.floor(F.col("_bucket") / STRETCH_BUCKETS))
    stretches = summary.groupBy(*keys, "_stretch").agg(F.max("_max").alias("_max"))
    before = Window.partitionBy(*keys).orderBy("_stretch").rowsBetween(Window.unboundedPreceding, -1)
    stretches = stretches.select(*keys, "_stretch", F.max("_max").over(before).alias("_earlier"))
    before = Window.partitionBy(*keys, "_stretch").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    prefix = summary.withColumn("_near", F.max("_max").over(before)).join(stretches, on=[*keys, "_stretch"])
    prefix = prefix.select(*keys, "_bucket", F.greatest("_near", "_earlier").alias("_prefix"))
    joined = staged.join(prefix.hint("merge"), on=[*keys, "_bucket"], how="left")
    return joined.withColumn(out, F.greatest("_within", "_prefix")).drop("_bucket", "_us", "_within", "_prefix")


def time_rank(
    df: DataFrame, key: str, time_col: str, seq: str = "seq", prev_time: str = "prev_time", bucket: str = DEFAULT_BUCKET
) -> DataFrame:
    """Add ``seq`` (1 + rows of the key strictly earlier, so ties share) and ``prev_time``
    (the greatest strictly earlier time of the key, null for the first).

    Computed per (key, time bucket) with a small per-bucket summary for the
    earlier buckets, so a hot key is spread over its buckets.
    """
    width = duration_micros(bucket)
    staged = (
        df.where(F.col(key).isNotNull() & F.col(time_col).isNotNull())
        .withColumn("_bucket", time_bucket(time_col, width))
        .withColumn("_us", F.unix_micros(F.col(time_col)))
    )
    within = Window.partitionBy(key, "_bucket").orderBy("_us")
    staged = staged.withColumn("_rank_in", F.rank().over(within)).withColumn(
        "_prev_in", F.max("_us").over(within.rangeBetween(Window.unboundedPreceding, -1))
    )
    summary = staged.groupBy(key, "_bucket").agg(F.count(F.lit(1)).alias("_n"), F.max("_us").alias("_max"))
    before = Window.partitionBy(key).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    prefix = summary.select(
        key, "_bucket", F.sum("_n").over(before).alias("_before_n"), F.max("_max").over(before).alias("_before_max")
    )
    joined = staged.join(prefix.hint("merge"), on=[key, "_bucket"], how="left")
    return (
        joined.withColumn(seq, (F.col("_rank_in") + F.coalesce("_before_n", F.lit(0))).cast("bigint"))
        .withColumn(prev_time, F.timestamp_micros(F.coalesce("_prev_in", "_before_max")))
        .drop("_bucket", "_us", "_rank_in", "_prev_in", "_before_n", "_before_max")
    )


def with_close_previous(
    df: DataFrame,
    key: str,
    time_col: str,
    order: list[str],
    carry: list[str],
    max_gap: str,
    prefix: str = "prev_",
    bucket: str = DEFAULT_BUCKET,
    keep_bucket: bool = False,
) -> DataFrame:
    """Like ``with_previous``, exact whenever the previous row is at most ``max_gap`` older.

    Rows in the last ``max_gap`` of a time bucket are also placed, as context, at
    the start of the next bucket, so every (key, bucket) partition holds each
    row's close predecessor; a ``lag`` inside the partition then finds it. A
    row whose predecessor lies in an earlier bucket beyond the copied ``max_gap``
    gets null; any predecessor returned is the true one. Callers therefore judge
    close pairs exactly (the crash guard, session starts). One shuffle, one sort, no join; the copies are
    ``max_gap / bucket`` of the rows (0.2% for 2 s in 15 minutes). With ``keep_bucket``
    the bucket's number stays as ``_bucket``, for further work on the same partitions.
    """
    width = duration_micros(bucket)
    gap = duration_micros(max_gap)
    if gap >= width:
        raise ValueError("the time bucket must be longer than the largest gap")
    b = time_bucket(time_col, width)
    in_tail = F.unix_micros(F.col(time_col)) >= (b + 1) * F.lit(width) - F.lit(gap)
    home = F.struct(b.alias("b"), F.lit(False).alias("ctx"))
    copy = F.struct((b + 1).alias("b"), F.lit(True).alias("ctx"))
    placed = df.where(F.col(key).isNotNull()).withColumn(
        "_place", F.explode(F.when(in_tail, F.array(home, copy)).otherwise(F.array(home)))
    )
    placed = placed.withColumn("_bucket", F.col("_place.b")).withColumn("_ctx", F.col("_place.ctx")).drop("_place")
    w = Window.partitionBy(key, "_bucket").orderBy(*[F.col(c).asc_nulls_first() for c in order])
    for c in carry:
        placed = placed.withColumn(prefix + c, F.lag(c).over(w))
    placed = placed.where(~F.col("_ctx")).drop("_ctx")
    return placed if keep_bucket else placed.drop("_bucket")
