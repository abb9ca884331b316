"""Row-to-row comparisons along an ordered key (a topic partition's offsets, an area's
updates) without ordering a whole key in one task.

A key such as a topic partition holds a large share of all records, so a plain window per
key would put that share on one task. Rows are instead spread over (key, bucket)
partitions, where the bucket is a coarse range of the ordering column. Each row's
neighbour is found inside its bucket; the first row of a bucket takes its neighbour from
a small per-bucket summary, windowed per key in bucket order and joined back.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def with_previous(
    rows: DataFrame,
    keys: Sequence[str],
    order: str,
    bucket: Column,
    values: Sequence[str] = (),
) -> DataFrame:
    """Add `prev_<order>` and `prev_<v>` for each v in values: the row before each row in
    `order` within `keys` (null for a key's first row). `bucket` must be non-decreasing in
    `order` (for example floor(order / width)). Ties in `order` are taken in any order."""
    keys = list(keys)
    carried = [order, *values]
    df = rows.withColumn("_bucket", bucket)
    in_bucket = Window.partitionBy(*keys, "_bucket").orderBy(order)
    df = df.select("*", *[F.lag(c).over(in_bucket).alias(f"_lag_{c}") for c in carried])
    last_of_bucket = F.max(F.struct(*[F.col(c) for c in carried])).alias("_last")
    buckets = df.groupBy(*keys, "_bucket").agg(last_of_bucket)
    per_key = Window.partitionBy(*keys).orderBy("_bucket")
    buckets = buckets.select(*keys, "_bucket", F.lag("_last").over(per_key).alias("_before"))
    out = df.join(buckets, [*keys, "_bucket"])
    first_in_bucket = F.col(f"_lag_{order}").isNull()
    prevs = [
        F.when(first_in_bucket, F.col("_before").getField(c))
        .otherwise(F.col(f"_lag_{c}"))
        .alias(f"prev_{c}")
        for c in carried
    ]
    keep = [c for c in df.columns if not c.startswith("_lag_") and c != "_bucket"]
    return out.select(*keep, *prevs)


def with_running_max_before(
    rows: DataFrame, keys: Sequence[str], order: str, value: str, bucket: Column
) -> DataFrame:
    """Add `max_before`: the largest `value` among rows of the same key with a smaller
    `order` (null if none). `order` must be unique within a key."""
    keys = list(keys)
    df = rows.withColumn("_bucket", bucket)
    in_bucket = Window.partitionBy(*keys, "_bucket").orderBy(order).rowsBetween(
        Window.unboundedPreceding, -1
    )
    df = df.withColumn("_inner", F.max(value).over(in_bucket))
    buckets = df.groupBy(*keys, "_bucket").agg(F.max(value).alias("_bmax"))
    earlier = Window.partitionBy(*keys).orderBy("_bucket").rowsBetween(
        Window.unboundedPreceding, -1
    )
    buckets = buckets.select(*keys, "_bucket", F.max("_bmax").over(earlier).alias("_outer"))
    out = df.join(buckets, [*keys, "_bucket"])
    both = F.greatest(F.col("_inner"), F.col("_outer"))
    return out.withColumn("max_before", both).drop("_bucket", "_inner", "_outer")
