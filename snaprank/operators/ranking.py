"""Positions of areas within a group of snapshot rows, on six figures.

The order for metric k (1-based) sorts rows by mk, m(k-1), ..., m1, all descending, then by
arrival (timestamp, partition, offset) ascending. This is what sorting one list in place six
times with a stable sort gives: each sort inherits the tie order of the one before. The order
is total, so every row has its own place.

A target's position is the place of its first row in that order, or 0 if it is absent. It is
computed without sorting: the target's best order key per group is found by an aggregate,
joined back to the group's rows, and the rows ahead of it are counted. The rows of a group are
joined in several parts, and both aggregates run partially before they shuffle, so a very large
group is never held by one task. Full
orderings (a leaderboard, every area's place) do need a per-group window.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from snaprank.settings import METRICS
from snaprank.sources.storage import materialize


#: A group's rows are joined to its target in this many parts.
PARTS = 16
#: Rows that one task sorts; larger tables get more tasks.
SORTED_TOGETHER = 500_000


def sorting_tasks(spark: SparkSession, n_rows: int) -> list[int]:
    """The number of tasks that sort so many rows, as an argument of `repartition`.

    It is left out where the usual number will do, which Spark fits to the data."""
    n_tasks = -(-n_rows // SORTED_TOGETHER)
    return [n_tasks] if n_tasks > int(spark.conf.get("spark.sql.shuffle.partitions")) else []


def order_key(k: int, metrics: Sequence[str] = METRICS, tiebreak: Sequence[Column] | None = None) -> Column:
    """Ascending sort key of metric index k (0-based): struct(-mk, ..., -m1, tiebreak...).

    Figures are widened to long before negation, so the smallest int cannot overflow.
    Slots of metrics after k are filled with 0, which keeps one struct shape for all k.
    """
    if tiebreak is None:
        tiebreak = [F.col("record_ts"), F.col("partition"), F.col("offset"), F.col("topic")]
    slots = [(-F.col(metrics[j]).cast("long")) for j in range(k, -1, -1)]
    slots += [F.lit(0).cast("long")] * (len(metrics) - 1 - k)
    fields = [s.alias(f"m{i}") for i, s in enumerate(slots)]
    fields += [c.alias(f"t{i}") for i, c in enumerate(tiebreak)]
    return F.struct(*fields)


def with_best(keyed: DataFrame, best: DataFrame, group_cols: Sequence[str], how: str) -> DataFrame:
    """Join the one row of `best` per group to the group's rows, which hold an order key `_o0`.

    Rows are spread over PARTS parts of their group, each with its own copy of the best row. The
    result is not partitioned by group, so a following aggregate per group runs partially where
    the rows are before it shuffles.
    """
    part = F.pmod(F.xxhash64("_o0"), F.lit(PARTS)).cast("int")
    copies = best.withColumn("_part", F.explode(F.sequence(F.lit(0), F.lit(PARTS - 1))))
    return keyed.withColumn("_part", part).join(copies, [*group_cols, "_part"], how).drop("_part")


def target_positions(
    rows: DataFrame,
    group_cols: Sequence[str],
    target: str,
    metrics: Sequence[str] = METRICS,
    tiebreak: Sequence[Column] | None = None,
    name_col: str = "country",
    carry: Sequence[str] = (),
    extra_aggs: Sequence[Column] = (),
) -> DataFrame:
    """One row per group with the target's six positions (`<metric>_rank`, 0 if absent).

    rows must hold group_cols, name_col, the metrics and the tiebreak columns. `carry`
    columns are kept on the rows so that `extra_aggs` (other per-group aggregates) are
    computed in the same final aggregation.
    """
    group_cols = list(group_cols)
    keyed = rows.select(
        *group_cols,
        *carry,
        (F.col(name_col) == F.lit(target)).alias("_is_target"),
        *[order_key(k, metrics, tiebreak).alias(f"_o{k}") for k in range(len(metrics))],
    )
    best = (
        keyed.filter("_is_target")
        .groupBy(*group_cols)
        .agg(*[F.min(f"_o{k}").alias(f"_b{k}") for k in range(len(metrics))])
    )
    joined = with_best(keyed, best, group_cols, "left")
    ahead = [
        F.count(F.when(F.col(f"_o{k}") < F.col(f"_b{k}"), 1)).alias(f"_ahead{k}")
        for k in range(len(metrics))
    ]
    counted = joined.groupBy(*group_cols).agg(
        F.max(F.col("_b0").isNotNull()).alias("_present"), *ahead, *extra_aggs
    )
    ranks = [
        F.when(F.col("_present"), F.col(f"_ahead{k}") + 1)
        .otherwise(0)
        .cast("int")
        .alias(f"{m}_rank")
        for k, m in enumerate(metrics)
    ]
    hidden = {"_present", *[f"_ahead{k}" for k in range(len(metrics))]}
    return counted.select(
        *group_cols, *ranks, *[c for c in counted.columns if c not in hidden and c not in group_cols]
    )


def metric_orders(
    rows: DataFrame,
    group_cols: Sequence[str],
    metrics: Sequence[str] = METRICS,
    tiebreak: Sequence[Column] | None = None,
    keep: Sequence[str] = ("country", "country_code"),
) -> DataFrame:
    """Every row once per metric: group_cols, the `keep` columns, metric, okey (ascending in the
    metric's total order) and metric_value (the row's value of that metric, as long)."""
    per_metric = F.array(
        *[
            F.struct(
                F.lit(m).alias("metric"),
                order_key(k, metrics, tiebreak).alias("okey"),
                F.col(m).cast("long").alias("metric_value"),
            )
            for k, m in enumerate(metrics)
        ]
    )
    return rows.select(*group_cols, *keep, F.explode(per_metric).alias("_m")).select(
        *group_cols, *keep, "_m.metric", "_m.okey", "_m.metric_value"
    )


def metric_places(
    rows: DataFrame,
    group_cols: Sequence[str],
    metrics: Sequence[str] = METRICS,
    tiebreak: Sequence[Column] | None = None,
    keep: Sequence[str] = ("country", "country_code"),
) -> DataFrame:
    """Every row's place in each metric's order: one row per (group, metric, row).

    Columns: group_cols, metric, place (1..n, no gaps), the `keep` columns and
    metric_value (the row's value of that metric, as long).

    The order is total, so a row's place is the number of rows of its group and metric
    sorted up to it. Rows are range-partitioned on (group, metric, order key), so a very
    large group is spread over many tasks, and numbered inside each sorted partition; a
    small per-partition summary, summed over earlier partitions, shifts each partition's
    numbers to the group's places. The numbered rows are written once, so the numbering
    cannot change between the two readers if a task runs again.

    The number of partitions follows the number of rows, so a task holds no more of a larger table.
    """
    group_cols = list(group_cols)
    exploded = metric_orders(rows, group_cols, metrics, tiebreak, keep)
    ordering = [*group_cols, "metric", "okey"]
    parts = sorting_tasks(rows.sparkSession, rows.count() * len(metrics))
    numbered = (
        exploded.repartitionByRange(*parts, *ordering)
        .sortWithinPartitions(*ordering)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_id", F.monotonically_increasing_id())
    )
    numbered = materialize(numbered, "ordered_places")
    slice_key = ["_part", *group_cols, "metric"]
    slices = numbered.groupBy(*slice_key).agg(
        F.min("_id").alias("_first"), F.count(F.lit(1)).alias("_n")
    )
    earlier = Window.partitionBy(*group_cols, "metric").orderBy("_part").rowsBetween(
        Window.unboundedPreceding, -1
    )
    slices = slices.withColumn("_before", F.coalesce(F.sum("_n").over(earlier), F.lit(0)))
    if parts:
        slices = slices.repartition(*parts, *slice_key)
    placed = numbered.join(slices, slice_key)
    place = (F.col("_id") - F.col("_first") + F.col("_before") + 1).cast("int")
    return placed.select(*group_cols, *keep, "metric", "metric_value", place.alias("place"))


def _array_order_key(r: Column, k: int, metrics: Sequence[str]) -> Column:
    slots = [(-r[metrics[j]].cast("long")) for j in range(k, -1, -1)]
    slots += [F.lit(0).cast("long")] * (len(metrics) - 1 - k)
    fields = [s.alias(f"m{i}") for i, s in enumerate(slots)]
    fields += [
        r[c].alias(f"t{i}") for i, c in enumerate(("record_ts", "partition", "offset", "topic"))
    ]
    return F.struct(*fields)


def _key_fn(k: int, metrics: Sequence[str]):
    return lambda r: _array_order_key(r, k, metrics)


def _ahead_fn(k: int, metrics: Sequence[str], best: Column):
    return lambda r: _array_order_key(r, k, metrics) < best


def rank_collected(
    df: DataFrame, rows_col: str, target: str, metrics: Sequence[str] = METRICS
) -> DataFrame:
    """Add six target positions computed from an array of collected row structs.

    Used where a group's rows are already collected, as in a streaming session aggregate.
    The target's best key per metric is computed first, then the entries ahead of it are
    counted, so no sort of the array is needed. Entries need the metrics, `country`,
    record_ts, partition, offset and topic.
    """
    rows = F.col(rows_col)
    targets = F.filter(rows, lambda r: r["country"] == F.lit(target))
    bests = [
        F.array_min(F.transform(targets, _key_fn(k, metrics))).alias(f"_best{k}")
        for k in range(len(metrics))
    ]
    with_best = df.select("*", *bests)
    ranks = []
    for k, m in enumerate(metrics):
        best = F.col(f"_best{k}")
        ahead = F.size(F.filter(rows, _ahead_fn(k, metrics, best)))
        ranks.append(F.when(best.isNull(), 0).otherwise(ahead + 1).cast("int").alias(f"{m}_rank"))
    return with_best.select(*df.columns, *ranks)
