"""Event-time sessions per snapshot key, cut with an inactivity gap.

Within one key, rows are ordered by their record timestamp; a row more than `gap_ms` after
the previous row of the key opens a new session. Rows exactly `gap_ms` apart, and rows with
equal timestamps, stay together, and a row that falls between two sessions joins them.

One snapshot key can hold a large share of all rows (the upstream republishes one Date for
weeks), so a key is never sorted in a single task. Rows are spread over (key, time bucket)
partitions instead:

1. Inside each (key, bucket) partition, a window finds each row's predecessor and the
   running latest session start.
2. A per-bucket summary (first and last timestamp, last start inside) is tiny: one row per
   key and bucket. A window over it, per key and ordered by bucket, carries the gap across
   bucket edges and the last session start forward into buckets that open mid-session.
3. The summary is joined back on (key, bucket).

The rows are shuffled once, by (key, bucket), and sorted once; exact redeliveries sit next
to each other in that sort and are removed there. Only the small bucket summary is
shuffled by key alone.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from snaprank.operators.records import RECORD_KEY

_MICROS_PER_MS = 1000


def cut_sessions(
    rows: DataFrame,
    gap_ms: int = 5000,
    key: str = "date",
    ts: str = "record_ts",
    bucket_seconds: int = 600,
    dedupe_on: Sequence[str] | None = RECORD_KEY,
    tasks: Sequence[int] = (),
    sorted_dir: str | None = None,
) -> DataFrame:
    """Add `session_start`, the timestamp of the first row of each row's session.

    rows: one row per record with a grouping column `key` and a timestamp `ts`.
    dedupe_on: columns that identify a record; copies are dropped (None keeps all rows).
    tasks: the number of tasks that sort the rows, if given (see `operators.ranking.sorting_tasks`).
    sorted_dir: a new folder to write the sorted rows to. The summary and the join then read them there;
        without it, each of the two makes and sorts the rows itself.
    """
    gap_us = gap_ms * _MICROS_PER_MS
    bucket_us = bucket_seconds * 1_000_000
    t = F.col("_t")
    df = rows.withColumn("_t", F.unix_micros(F.col(ts))).withColumn(
        "_bucket", F.floor(F.col("_t") / F.lit(bucket_us))
    )
    df = df.repartition(*tasks, key, "_bucket")

    ids = list(dedupe_on or [])
    in_bucket = Window.partitionBy(key, "_bucket").orderBy("_t", *ids)
    prev = F.lag("_t").over(in_bucket)
    df = df.withColumn("_inner_start", F.when(prev.isNotNull() & (t - prev > gap_us), t))
    if ids:
        # Copies of one record have equal timestamps, so in this order they sit next to
        # each other; the same sort that finds predecessors finds them.
        record = F.struct(*[F.col(c) for c in ids])
        df = df.withColumn("_copy", F.coalesce(F.lag(record).over(in_bucket) == record, F.lit(False)))
    # Default frame with an ordering: from the start of the bucket up to the row's peers.
    df = df.withColumn("_run_start", F.max("_inner_start").over(in_bucket))
    if ids:
        df = df.filter(~F.col("_copy")).drop("_copy")
    if sorted_dir:
        df.write.parquet(sorted_dir)
        df = df.sparkSession.read.schema(df.schema).parquet(sorted_dir)

    per_key = Window.partitionBy(key).orderBy("_bucket")
    buckets = df.groupBy(key, "_bucket").agg(
        F.min("_t").alias("_min_t"),
        F.max("_t").alias("_max_t"),
        F.max("_inner_start").alias("_last_inner"),
    )
    prev_max = F.lag("_max_t").over(per_key)
    buckets = buckets.withColumn(
        "_first_start",
        F.when(prev_max.isNull() | (F.col("_min_t") - prev_max > gap_us), F.col("_min_t")),
    ).withColumn("_last_start", F.coalesce("_last_inner", "_first_start"))
    carried = F.last("_last_start", ignorenulls=True).over(
        per_key.rowsBetween(Window.unboundedPreceding, -1)
    )
    buckets = buckets.select(
        key, "_bucket", F.coalesce(F.col("_first_start"), carried).alias("_entry_start")
    )

    out = df.join(buckets, [key, "_bucket"])
    start = F.coalesce(F.col("_run_start"), F.col("_entry_start"))
    return out.withColumn("session_start", F.timestamp_micros(start)).drop(
        "_t", "_bucket", "_inner_start", "_run_start", "_entry_start"
    )


def arrival_order(ts: str = "record_ts") -> list[Column]:
    """Columns that give records their arrival order: time, then partition and offset."""
    return [F.col(ts), F.col("partition"), F.col("offset"), F.col("topic")]


def first_in_arrival(value: Column, ts: str = "record_ts") -> Column:
    """Aggregate: `value` of the first row in arrival order (partial-aggregation friendly)."""
    return F.min(F.struct(*arrival_order(ts), value.alias("v"))).getField("v")


def session_summary(
    sessioned: DataFrame, sentinel_code: str = "XX", key: str = "date", metrics=()
) -> DataFrame:
    """One row per session: key, session_start, session_last, n_rows, n_codes (distinct
    codes), first_code (code of the first row in arrival order), led_by_sentinel, n_real
    (rows whose code is neither the sentinel nor empty) and, per metric, `<metric>_sum`."""
    first_code = first_in_arrival(F.col("country_code"))
    real = ~F.col("country_code").isin(sentinel_code, "")
    return sessioned.groupBy(F.col(key).alias("key"), "session_start").agg(
        F.max("record_ts").alias("session_last"),
        F.count(F.lit(1)).alias("n_rows"),
        F.countDistinct("country_code").alias("n_codes"),
        first_code.alias("first_code"),
        (first_code == F.lit(sentinel_code)).alias("led_by_sentinel"),
        F.count(F.when(real, 1)).alias("n_real"),
        *[F.sum(F.col(m).cast("long")).alias(f"{m}_sum") for m in metrics],
    )
