"""Queries about the sessions of each snapshot key: their shape, size and sentinel rule."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snaprank.operators.sequences import with_previous
from snaprank.operators.sessions import session_summary
from snaprank.plans.common import sessioned_table, snapshot_table
from snaprank.settings import DEFAULT_SETTINGS, METRICS, RankingSettings
from snaprank.sources.storage import materialize


def session_windows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every session of every Date key: bounds, size, distinct codes, first code."""
    summary = session_summary(sessioned_table(spark, base_dir, written=False))
    return summary.select(
        "key", "session_start", "session_last", "n_rows", "n_codes", "first_code"
    )


def sentinel_sessions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sessions suppressed because a sentinel heartbeat is their first row, with the number
    of real area rows each one took with it."""
    summary = session_summary(sessioned_table(spark, base_dir, written=False), DEFAULT_SETTINGS.sentinel_code)
    return summary.filter("led_by_sentinel").select("key", "session_start", "n_rows", "n_real")


def global_totals_per_session(spark: SparkSession, base_dir: str) -> DataFrame:
    """World totals behind each report: every figure summed over each kept session."""
    summary = session_summary(sessioned_table(spark, base_dir, written=False), metrics=METRICS)
    return summary.filter(~F.col("led_by_sentinel")).select(
        "key", "session_start", "n_rows", *[f"{m}_sum" for m in METRICS]
    )


def report_key_collisions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Date keys that receive more than one report (the output key is not unique)."""
    kept = session_summary(sessioned_table(spark, base_dir, written=False)).filter(~F.col("led_by_sentinel"))
    return (
        kept.groupBy("key")
        .agg(
            F.count(F.lit(1)).alias("n_reports"),
            F.min("session_start").alias("first_start"),
            F.max("session_start").alias("last_start"),
        )
        .filter(F.col("n_reports") >= 2)
    )


def date_key_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows, sessions, time span and share of all valid rows per Date string: the skew the
    job's grouping meets."""
    summary = session_summary(sessioned_table(spark, base_dir, written=False))
    per_key = summary.groupBy("key").agg(
        F.sum("n_rows").alias("n_rows"),
        F.count(F.lit(1)).alias("n_sessions"),
        F.min("session_start").alias("first_ts"),
        F.max("session_last").alias("last_ts"),
    )
    per_key = materialize(per_key, "date_keys")  # one small row per key, read twice
    total = per_key.agg(F.sum("n_rows")).first()[0] or 0
    return per_key.withColumn(
        "share", F.col("n_rows") / F.lit(float(total)) if total else F.lit(None).cast("double")
    )


def gap_profile(
    snapshots: DataFrame, settings: RankingSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Per Date key with at least two rows: how consecutive rows sit against the gap."""
    bucket_us = settings.bucket_seconds * 1_000_000
    rows = snapshots.select("date", F.unix_micros("record_ts").alias("t"))
    with_prev = with_previous(rows, ["date"], "t", F.floor(F.col("t") / F.lit(bucket_us)))
    gap = F.floor((F.col("t") - F.col("prev_t")) / F.lit(1000))
    limit = settings.gap_ms
    return (
        with_prev.filter(F.col("prev_t").isNotNull())
        .withColumn("gap_ms", gap.cast("long"))
        .groupBy(F.col("date").alias("key"))
        .agg(
            F.count(F.lit(1)).alias("n_gaps"),
            F.count(F.when(F.col("gap_ms") > limit, 1)).alias("n_split"),
            F.count(F.when(F.col("gap_ms").between(limit - 1, limit), 1)).alias("n_at_limit"),
            F.max(F.when(F.col("gap_ms") <= limit, F.col("gap_ms"))).alias("max_inner_gap_ms"),
        )
    )


def session_gap_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per Date key: how consecutive rows sit against the session gap."""
    return gap_profile(snapshot_table(spark, base_dir))
