"""The ranking report: where the target stands on six figures in every snapshot session.

Pipeline: topic records -> validation (invalid records set aside) -> optional day filter ->
sessions per verbatim Date string -> target positions per session -> drop sessions led by a
sentinel heartbeat -> one sentence per session, keyed by the Date string.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from snaprank.functions.instants import utc_day
from snaprank.functions.report import report_sentence
from snaprank.operators.heartbeats import quiet_heartbeats
from snaprank.operators.records import RECORD_KEY, decode_records, valid_snapshots
from snaprank.operators.ranking import target_positions
from snaprank.operators.sessions import cut_sessions, first_in_arrival
from snaprank.settings import DEFAULT_SETTINGS, RankingSettings
from snaprank.operators.sequences import with_previous
from snaprank.plans.common import sessioned_table, sessions_of, snapshot_table
from snaprank.sources.storage import materialize, work_dir
from snaprank.sources.tables import read_feed, read_table

RANK_COLUMNS = [f"{m}_rank" for m in DEFAULT_SETTINGS.metrics]


def sessioned_snapshots(
    feed: DataFrame, settings: RankingSettings = DEFAULT_SETTINGS, day: dt.date | None = None
) -> DataFrame:
    """Valid snapshot rows, once per record, with their `session_start`.

    With `day`, only rows whose Date falls on that UTC day are kept; the filter runs before
    the shuffle.
    """
    snaps = valid_snapshots(feed)
    if day is not None:
        snaps = snaps.filter(F.col("day") == F.lit(day))
    return cut_sessions(
        snaps, gap_ms=settings.gap_ms, key="date", bucket_seconds=settings.bucket_seconds
    )


def session_rankings(
    sessioned: DataFrame, settings: RankingSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """One row per session: key, session_start, session_last, n_rows, led_by_sentinel and
    the target's six positions."""
    rows = sessioned.withColumnRenamed("date", "key")
    first_code = first_in_arrival(F.col("country_code"))
    return target_positions(
        rows,
        ["key", "session_start"],
        settings.target,
        settings.metrics,
        carry=["record_ts", "partition", "offset", "topic", "country_code"],
        extra_aggs=[
            F.max("record_ts").alias("session_last"),
            F.count(F.lit(1)).alias("n_rows"),
            (first_code == F.lit(settings.sentinel_code)).alias("led_by_sentinel"),
        ],
    )


def kept_reports(rankings: DataFrame, settings: RankingSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Sessions not led by a sentinel, with the report sentence as `value`."""
    ranks = [F.col(f"{m}_rank") for m in settings.metrics]
    return rankings.filter(~F.col("led_by_sentinel")).withColumn(
        "value", report_sentence(ranks, settings.template)
    )


def as_of_day(as_of: dt.datetime | str) -> dt.date:
    """UTC day of the job's start instant (a naive datetime is taken as UTC)."""
    if isinstance(as_of, str):
        as_of = dt.datetime.fromisoformat(as_of.replace("Z", "+00:00"))
    if as_of.tzinfo is not None:
        as_of = as_of.astimezone(dt.timezone.utc)
    return as_of.date()


def daily_report(
    feed: DataFrame, as_of: dt.datetime | str, settings: RankingSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """The report of one job start: key/value rows for the sessions of as_of's UTC day."""
    sessioned = sessioned_snapshots(feed, settings, day=as_of_day(as_of))
    return kept_reports(session_rankings(sessioned, settings), settings).select("key", "value")


def latest_run_start(spark: SparkSession, base_dir: str) -> dt.datetime:
    """Start instant of the most recent recorded job start: the `as_of` of the live job."""
    row = read_table(spark, base_dir, "app_runs").agg(
        F.max(F.unix_micros("started_at")).alias("us")
    ).first()
    return dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc) + dt.timedelta(microseconds=row.us)


# ---- queries over a folder of landed tables -------------------------------------------


def ranking_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Target positions in every session of every Date key, with the sentinel flag."""
    rankings = session_rankings(sessioned_table(spark, base_dir))
    return rankings.select("key", "session_start", "led_by_sentinel", *RANK_COLUMNS)


def run_report(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    settings: RankingSettings = DEFAULT_SETTINGS,
    day: dt.date | None = None,
    columns: tuple[str, ...] = ("key", "value"),
    strict: bool = False,
) -> dict[str, int]:
    """Batch report job: read the landed topic in `input_dir`, write `report` (the given
    columns of each kept session) and `rejects` (records set aside, with their error) below
    `output_dir`. With `day`, only sessions of that UTC day are reported.

    Every record is decoded once into a narrow table of distinct records; valid rows feed
    the report and invalid ones the rejects table, so a bad record never stops the job.
    Row counts of each stage are observed as a side output of the same actions (they change
    nothing in the report) and returned. With `strict`, the job instead stops with an error,
    before writing any report, when any record is invalid.
    """
    feed = read_feed(spark, input_dir)
    stored, passed, grouped, published = (Observation(n) for n in ("stored", "passed", "grouped", "published"))
    is_valid = F.col("error").isNull()
    # The raw value is kept for rejected records only, so the rejects table comes out of
    # the same single decode and the valid majority never carries its raw text along.
    decoded = (
        decode_records(feed, keep_value=True)
        .withColumn("value", F.when(~is_valid, F.col("value")))
        .observe(stored, F.count(F.lit(1)).alias("records"))
    )
    in_scope = is_valid if day is None else is_valid & (F.col("day") == F.lit(day))
    distinct = decoded.dropDuplicates(RECORD_KEY).observe(
        passed,
        F.count(F.lit(1)).alias("distinct_records"),
        F.count(F.when(is_valid, 1)).alias("valid"),
        F.count(F.when(in_scope, 1)).alias("same_day"),
    )
    table = materialize(distinct, "decoded")
    if strict:
        seen = passed.get
        if seen["valid"] < seen["distinct_records"]:
            raise ValueError(
                f"{seen['distinct_records'] - seen['valid']} invalid records in {input_dir}"
            )
    # One day is a small slice of the topic: its sessions are recomputed by each reader
    # rather than written.
    sessioned = sessions_of(
        table.filter(in_scope).drop("value", "error"), settings, written=day is None
    )
    rankings = session_rankings(sessioned, settings).observe(
        grouped,
        F.count(F.lit(1)).alias("sessions"),
        F.count(F.when(~F.col("led_by_sentinel"), 1)).alias("kept_sessions"),
    )
    report = kept_reports(rankings, settings).select(*columns)
    report = report.observe(published, F.count(F.lit(1)).alias("reports"))
    report.write.mode("overwrite").parquet(f"{output_dir}/report")

    rejects = table.filter(~is_valid).select(
        *RECORD_KEY, F.col("record_ts").alias("timestamp"), "value", "error"
    )
    rejects.write.mode("overwrite").parquet(f"{output_dir}/rejects")
    counts: dict[str, int] = {}
    for obs in (stored, passed, grouped, published):
        counts.update({k: int(v or 0) for k, v in obs.get.items()})
    return counts


def run_daily_report(
    spark: SparkSession,
    as_of: dt.datetime | str,
    input_dir: str,
    output_dir: str,
    settings: RankingSettings = DEFAULT_SETTINGS,
) -> dict[str, int]:
    """The job of one start: key/value reports for the sessions of as_of's UTC day, with
    the rejects table and the stage counts (see run_report)."""
    return run_report(spark, input_dir, output_dir, settings, day=as_of_day(as_of))


STAGES = ["records", "distinct_records", "valid", "same_day", "sessions", "kept_sessions", "reports"]


def stage_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows passing each stage of the daily report for the latest recorded job start,
    counted while the report is produced."""
    out = work_dir(spark, "daily_report")
    counts = run_daily_report(spark, latest_run_start(spark, base_dir), base_dir, out)
    return spark.createDataFrame(
        [(s, counts.get(s, 0)) for s in STAGES], "stage STRING, n BIGINT"
    )


def daily_ranking_report_batch(spark: SparkSession, base_dir: str) -> DataFrame:
    """The job's report for the day of its latest recorded start, written and read back."""
    out = work_dir(spark, "daily_report")
    run_daily_report(spark, latest_run_start(spark, base_dir), base_dir, out)
    return spark.read.parquet(f"{out}/report")


ALL_DAYS_COLUMNS = ("key", "session_start", *RANK_COLUMNS, "value")


def ranking_report_all_days(spark: SparkSession, base_dir: str) -> DataFrame:
    """The backfill report over every Date key, written as a table and read back."""
    out = work_dir(spark, "all_days_report")
    run_report(spark, base_dir, out, columns=ALL_DAYS_COLUMNS)
    return spark.read.parquet(f"{out}/report")


def ranking_report_per_run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Replay of every recorded job start: the report rows each run publishes for the UTC
    day of its start. Only rows of days on which a run started are decoded into the
    snapshot table; the run registry has a fixed size and is broadcast."""
    runs = read_table(spark, base_dir, "app_runs")
    run_days = F.broadcast(runs.select("run_id", utc_day(F.col("started_at")).alias("day")))
    snaps = valid_snapshots(read_feed(spark, base_dir)).join(
        run_days.select("day").distinct(), "day", "left_semi"
    )
    sessioned = sessions_of(materialize(snaps, "run_day_snapshots"))
    rows = kept_reports(session_rankings(sessioned)).withColumn(
        "day", F.substring("key", 1, 10).cast("date")
    )
    return rows.join(run_days, "day").select("run_id", "key", "session_start", "value")


def changed_reports(reports: DataFrame) -> DataFrame:
    """The first report of each key, and each later one that differs from the one before it."""
    timed = reports.select("key", "session_start", "value", F.unix_micros("session_start").alias("_t"))
    week = F.floor(F.col("_t") / F.lit(7 * 86_400_000_000))
    compared = with_previous(timed, ["key"], "_t", week, ["value"])
    changed = F.col("prev_value").isNull() | (F.col("value") != F.col("prev_value"))
    return compared.filter(changed).select("key", "session_start", "value")


def report_change_feed(spark: SparkSession, base_dir: str) -> DataFrame:
    """The reports worth posting: the first of each Date, then only those that say something new."""
    return changed_reports(ranking_report_all_days(spark, base_dir))


def release_delays(
    reports: DataFrame, snapshots: DataFrame, settings: RankingSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """When each report could be published: at the first record, of any key, that is at least the
    gap and the grace newer than its session's last row.

    Due moments and record times are ordered together within hours. A moment with no later record
    in its hour takes the first record of the next hour that has one; there is one row per hour.
    """
    due = F.unix_micros("session_last") + F.lit((settings.gap_ms + settings.grace_ms) * 1000)
    reports = reports.select("key", "session_start", "session_last", due.alias("at"))
    beat = F.max(F.col("country_code") == settings.sentinel_code).alias("beat")
    records = snapshots.groupBy(F.unix_micros("record_ts").alias("at")).agg(beat)
    records = records.select("at", F.struct("at", "beat").alias("record"))
    hour = F.floor(F.col("at") / F.lit(3_600_000_000))
    both = reports.unionByName(records, allowMissingColumns=True).withColumn("hour", hour)
    both = materialize(both, "release_times")
    # From the latest down, records before the moments that equal them.
    later = Window.partitionBy("hour").orderBy(F.desc("at"), F.col("record").isNull()).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    hours = both.groupBy("hour").agg(F.min("record").alias("first"))
    after = Window.orderBy(F.desc("hour")).rowsBetween(Window.unboundedPreceding, -1)
    hours = hours.select("hour", F.min("first").over(after).alias("next"))
    released = both.withColumn("later", F.min("record").over(later)).filter("key is not null")
    released = released.join(hours, "hour").withColumn("by", F.coalesce("later", "next"))
    return released.select(
        "key", "session_start", "session_last", F.timestamp_micros("by.at").alias("released_at"),
        F.floor((F.col("by.at") - F.col("at")) / 1000).alias("wait_ms"),
        F.col("by.beat").alias("by_heartbeat"),
    )


def report_release_delay(spark: SparkSession, base_dir: str) -> DataFrame:
    """How long each report had to wait for a later record, and whether a heartbeat released it."""
    snapshots = snapshot_table(spark, base_dir, distinct=False)
    reports = session_rankings(sessions_of(snapshots)).filter(~F.col("led_by_sentinel"))
    return release_delays(reports, snapshots)


def automatic_heartbeats(spark: SparkSession, base_dir: str) -> DataFrame:
    """The heartbeats that the topic needed to release its last reports wherever it went quiet."""
    return quiet_heartbeats(snapshot_table(spark, base_dir, distinct=False))
