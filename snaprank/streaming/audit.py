"""Check published reports against all records, also those that came too late."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snaprank.functions.report import report_sentence
from snaprank.operators.records import RECORD_KEY, valid_snapshots
from snaprank.operators.sessions import arrival_order
from snaprank.plans.common import sessions_of
from snaprank.plans.reports import kept_reports, session_rankings
from snaprank.settings import DEFAULT_SETTINGS, RankingSettings


def incomplete_reports(
    spark: SparkSession, state_dir: str, feed: DataFrame, settings: RankingSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Reports of the stream with this state folder that lack records of `feed`, which came too late.

    Columns: key, session_start and value as published, n_missed, and corrected_value, the sentence
    over the whole session; null if a sentinel leads it."""
    closed = spark.read.parquet(f"{state_dir}/sessions").filter("state = 'closed'")
    rows = spark.read.parquet(f"{state_dir}/rows").join(
        closed.select("batch", F.col("key").alias("date"), "session_start"), ["batch", "date", "session_start"], "left_semi"
    ).drop("batch")
    # Any record of a report names the whole session; its first one is taken.
    first = rows.groupBy(F.col("date").alias("key"), "session_start").agg(
        F.min(F.struct(*arrival_order())).alias("first")
    )
    reports = kept_reports(session_rankings(rows, settings), settings).join(first, ["key", "session_start"]).select(
        "key", "session_start", "value", "n_rows", *[F.col("first")[c].alias(c) for c in RECORD_KEY]
    )
    whole = sessions_of(valid_snapshots(feed), settings)
    sentence = report_sentence([F.col(f"{m}_rank") for m in settings.metrics], settings.template)
    corrected = session_rankings(whole, settings).select(
        "key", F.col("session_start").alias("whole_start"), F.col("n_rows").alias("n_whole"),
        F.when(~F.col("led_by_sentinel"), sentence).alias("corrected_value"),
    )
    found = reports.join(whole.select(*RECORD_KEY, F.col("session_start").alias("whole_start")), RECORD_KEY)
    found = found.join(corrected, ["key", "whole_start"]).filter("n_whole > n_rows")
    return found.select(
        "key", "session_start", "value", (F.col("n_whole") - F.col("n_rows")).alias("n_missed"), "corrected_value"
    )
