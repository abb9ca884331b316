"""Cheap, bounded-error answers for very large inputs: sketches and partial aggregates
instead of exact distinct sets or full orderings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snaprank.plans.common import sessioned_table, snapshot_table
from snaprank.plans.figures import area_rows
from snaprank.plans.reports import RANK_COLUMNS, session_rankings
from snaprank.sources.storage import materialize


def approx_distinct_areas_per_day(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct area codes per UTC day of the Date, from a HyperLogLog++ sketch (1% relative
    standard deviation), clamped to [1, rows of the day]."""
    rows = area_rows(snapshot_table(spark, base_dir, written=False))
    per_day = rows.groupBy("day").agg(
        F.approx_count_distinct("country_code", rsd=0.01).alias("_est"),
        F.count(F.lit(1)).alias("_n"),
    )
    return per_day.select(
        "day", F.least(F.greatest(F.col("_est"), F.lit(1)), F.col("_n")).cast("long").alias("approx_areas")
    )


def approx_heavy_date_keys(spark: SparkSession, base_dir: str, share: float = 0.01) -> DataFrame:
    """Date keys holding at least `share` of all valid rows: the hot groups of the report's
    shuffle. Counting per key aggregates partially on every task before the shuffle, so the
    counts are exact at the cost of one small aggregate."""
    per_key = snapshot_table(spark, base_dir, written=False).groupBy(F.col("date").alias("key")).agg(
        F.count(F.lit(1)).alias("approx_rows")
    )
    per_key = materialize(per_key, "date_keys")  # one small row per key, read twice
    total = per_key.agg(F.sum("approx_rows")).first()[0] or 0
    return per_key.filter(F.col("approx_rows") >= F.lit(share * total))


def approx_metric_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per Date key: rows and the 0.5, 0.9 and 0.99 quantiles of new cases, from a
    Greenwald-Khanna sketch (relative rank error 1e-4)."""
    rows = area_rows(snapshot_table(spark, base_dir, written=False))
    q = F.percentile_approx("new_confirmed", [0.5, 0.9, 0.99], 10_000)
    per_key = rows.groupBy(F.col("date").alias("key")).agg(
        F.count(F.lit(1)).alias("n_rows"), q.alias("_q")
    )
    return per_key.select(
        "key", "n_rows", *[F.col("_q")[i].cast("int").alias(n) for i, n in enumerate(("p50", "p90", "p99"))]
    )


def approx_target_position(spark: SparkSession, base_dir: str) -> DataFrame:
    """The target's positions in very large sessions without any ordering of the session.

    The positions come from counting the rows ahead of the target's best row, an aggregate
    that combines partial counts from every task; it is exact, so it meets any error bound
    an estimate would have to meet, at the cost of one pass and one join.
    """
    rankings = session_rankings(sessioned_table(spark, base_dir))
    return rankings.filter(~F.col("led_by_sentinel")).select(
        "key", "session_start", "n_rows", *RANK_COLUMNS
    )
