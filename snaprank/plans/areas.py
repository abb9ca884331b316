"""Queries that hold reported areas against the registry of area codes and the target's
name."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snaprank.functions.names import is_variant_of, loose_form, nfc
from snaprank.plans.common import sessioned_table, snapshot_table
from snaprank.plans.figures import area_rows
from snaprank.plans.reports import session_rankings
from snaprank.plans.standings import kept_session_rows
from snaprank.settings import DEFAULT_SETTINGS, RankingSettings
from snaprank.sources.tables import read_table

SESSION = ["key", "session_start"]


def registry(spark: SparkSession, base_dir: str) -> DataFrame:
    """The area registry. It has a fixed size (about 250 areas), so joins broadcast it."""
    return F.broadcast(read_table(spark, base_dir, "area_codes"))


def unknown_area_codes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Reported area codes the registry does not know."""
    rows = area_rows(snapshot_table(spark, base_dir, written=False))
    codes = registry(spark, base_dir).select(F.col("code").alias("country_code"))
    return (
        rows.join(codes, "country_code", "left_anti")
        .groupBy(F.col("country_code").alias("code"))
        .agg(F.count(F.lit(1)).alias("n_rows"), F.min("record_ts").alias("first_ts"))
    )


def area_name_mismatch(spark: SparkSession, base_dir: str) -> DataFrame:
    """Reported names that differ from the registry's, classified as a Unicode-form, a
    case-or-blanks or another difference."""
    reg = registry(spark, base_dir).select(
        F.col("code").alias("country_code"), F.col("name").alias("registry_name")
    )
    rows = snapshot_table(spark, base_dir, written=False).join(reg, "country_code")
    pairs = (
        rows.filter(F.col("country") != F.col("registry_name"))
        .groupBy(F.col("country_code").alias("code"), "registry_name", "country")
        .agg(F.count(F.lit(1)).alias("n_rows"))
    )
    kind = (
        F.when(nfc(F.col("country")) == F.col("registry_name"), "unicode_form")
        .when(loose_form(F.col("country")) == loose_form(F.col("registry_name")), "case_or_space")
        .otherwise("other")
    )
    return pairs.select("code", "registry_name", "country", kind.alias("kind"), "n_rows")


def name_variants(snapshots: DataFrame, target: str) -> DataFrame:
    """Spellings of `target` that an exact match misses, with their row counts and span."""
    # A condition on the grouping column would move below the aggregate and run for every record;
    # one on an aggregate stays above it.
    per_name = snapshots.groupBy("country").agg(
        F.min("country").alias("_name"),
        F.count(F.lit(1)).alias("n_rows"),
        F.min("record_ts").alias("first_ts"),
        F.max("record_ts").alias("last_ts"),
    )
    return per_name.filter(is_variant_of(F.col("_name"), target)).drop("_name")


def target_name_variants(spark: SparkSession, base_dir: str) -> DataFrame:
    """Spellings of the target's name that the exact match misses, with their rows and span."""
    return name_variants(snapshot_table(spark, base_dir, written=False), DEFAULT_SETTINGS.target)


def absent_reports(sessioned: DataFrame, settings: RankingSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Kept sessions without the target (all positions 0), flagged when a misspelt form of
    the target's name is present instead."""
    rankings = session_rankings(sessioned, settings)
    rank_cols = [f"{m}_rank" for m in settings.metrics]
    absent = rankings.filter(~F.col("led_by_sentinel")).filter(
        " AND ".join(f"{c} = 0" for c in rank_cols)
    )
    variants = name_variants(sessioned, settings.target).select("country")
    near = (
        kept_session_rows(sessioned, settings)
        .join(variants, "country", "left_semi")
        .select(*SESSION)
        .distinct()
        .withColumn("near_miss", F.lit(True))
    )
    return absent.join(near, SESSION, "left").select(
        *SESSION, "n_rows", F.coalesce("near_miss", F.lit(False)).alias("near_miss")
    )


def target_absent_reports(spark: SparkSession, base_dir: str) -> DataFrame:
    """Published reports without the target, flagged when a misspelt form of its name is present."""
    return absent_reports(sessioned_table(spark, base_dir))


def snapshot_completeness(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per kept session: active registry areas present and missing, and unknown codes."""
    sessioned = sessioned_table(spark, base_dir)
    reg = read_table(spark, base_dir, "area_codes")
    n_active = reg.filter("active").select("code").distinct().count()
    flags = F.broadcast(
        reg.select(F.col("code").alias("country_code"), F.col("active").alias("_active"))
    )
    rows = kept_session_rows(sessioned).join(flags, "country_code", "left")
    real = ~F.col("country_code").isin(DEFAULT_SETTINGS.sentinel_code, "")
    per_session = rows.groupBy(*SESSION).agg(
        F.countDistinct(F.when(F.col("_active"), F.col("country_code"))).alias("n_present"),
        F.countDistinct(F.when(F.col("_active").isNull() & real, F.col("country_code"))).alias("n_unknown"),
    )
    return per_session.select(
        *SESSION,
        "n_present",
        (F.lit(n_active) - F.col("n_present")).cast("long").alias("n_missing"),
        "n_unknown",
    )
