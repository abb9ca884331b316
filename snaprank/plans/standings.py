"""Standings beyond the target's six positions: full orderings, every area's place, the
target's history and the ties that decided it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from snaprank.operators.ranking import metric_orders, metric_places, order_key, sorting_tasks, with_best
from snaprank.operators.sessions import session_summary
from snaprank.plans.common import sessioned_table
from snaprank.plans.reports import RANK_COLUMNS, session_rankings
from snaprank.settings import DEFAULT_SETTINGS, METRICS, RankingSettings

SESSION = ["key", "session_start"]


def key_day() -> Column:
    """UTC day of the Date that is a session's key."""
    return F.substring("key", 1, 10).cast("date")


def kept_session_rows(sessioned: DataFrame, settings: RankingSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Rows of the sessions that are reported (not led by a sentinel), keyed by `key`."""
    # A session starts with its first row, so only rows of that instant tell what leads it.
    leading = sessioned.filter(F.col("record_ts") == F.col("session_start"))
    kept = (
        session_summary(leading, settings.sentinel_code)
        .filter(~F.col("led_by_sentinel"))
        .select(*SESSION)
    )
    return sessioned.withColumnRenamed("date", "key").join(kept, SESSION, "left_semi")


def leaderboard(sessioned: DataFrame, settings: RankingSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Every row of every kept session, placed in each metric's order."""
    places = metric_places(kept_session_rows(sessioned, settings), SESSION, settings.metrics)
    return places.select(
        *SESSION, "metric", "place", "country", "country_code", "metric_value"
    )


def metric_leaderboard(spark: SparkSession, base_dir: str) -> DataFrame:
    """The full ordering of every kept session on each metric."""
    return leaderboard(sessioned_table(spark, base_dir))


def leading_areas(
    sessioned: DataFrame, k: int, settings: RankingSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """The first k places of each kept session on each metric. Every task passes on only its own
    first k rows of a session and metric, so few rows are shuffled and large sessions do no harm."""
    orders = metric_orders(kept_session_rows(sessioned, settings), SESSION, settings.metrics)
    place = F.row_number().over(Window.partitionBy(*SESSION, "metric").orderBy("okey"))
    return orders.withColumn("place", place).filter(F.col("place") <= k).select(
        *SESSION, "metric", "place", "country", "country_code", "metric_value"
    )


def top_k_per_metric(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    """The first k places of each kept session on each metric."""
    return leading_areas(sessioned_table(spark, base_dir), k)


def area_positions(sessioned: DataFrame, settings: RankingSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Every area's six positions in every kept session, as if each area were the target:
    the first place of each distinct country string in each metric's order. `day` is the UTC day
    of the key."""
    places = metric_places(
        kept_session_rows(sessioned, settings), SESSION, settings.metrics, keep=("country",)
    ).withColumn("day", key_day())
    tasks = sorting_tasks(sessioned.sparkSession, sessioned.count() * len(settings.metrics))
    if tasks:
        # Rows of an area and day meet here, so its latest session is found without another shuffle.
        places = places.repartition(*tasks, "country", "day")
    return places.groupBy(*SESSION, "country", "day").agg(
        *[
            F.min(F.when(F.col("metric") == m, F.col("place"))).cast("int").alias(f"{m}_rank")
            for m in settings.metrics
        ]
    )


def all_areas_positions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every area's six positions in every kept session, as if it were the target."""
    return area_positions(sessioned_table(spark, base_dir)).drop("day")


def latest_per_day(rows: DataFrame, by: list[str]) -> DataFrame:
    """Per `by` and `day`: the row with the greatest session_start, then the greater key. A max
    over a struct, so it aggregates partially before the shuffle."""
    payload = [c for c in rows.columns if c not in (*by, "day", "key", "session_start")]
    latest = F.max(F.struct("session_start", "key", *payload)).alias("_latest")
    return rows.groupBy(*by, "day").agg(latest).select(*by, "day", "_latest.*")


def area_daily_positions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each area's standing per day: its positions in the day's last kept session."""
    out = latest_per_day(area_positions(sessioned_table(spark, base_dir)), ["country"])
    return out.select("country", "day", "key", "session_start", *RANK_COLUMNS)


def position_history(rankings: DataFrame) -> DataFrame:
    """The target's positions in the last kept session of each day it appears in."""
    present = rankings.filter(~F.col("led_by_sentinel")).filter(
        " OR ".join(f"{c} > 0" for c in RANK_COLUMNS)
    )
    out = latest_per_day(present.select(*SESSION, key_day().alias("day"), *RANK_COLUMNS), [])
    return out.select("day", "key", "session_start", *RANK_COLUMNS)


def target_position_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """The target's positions in the last kept session of each day it appears in."""
    return position_history(session_rankings(sessioned_table(spark, base_dir)))


def position_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Day-to-day movement of the target's positions (previous minus current, so a positive
    change is a move up). The history holds at most one row per calendar day, so ordering
    it in a single window is bounded by the length of the calendar, not by the data."""
    history = position_history(session_rankings(sessioned_table(spark, base_dir)))
    by_day = Window.orderBy("day")
    changes = [
        (F.lag(f"{m}_rank").over(by_day) - F.col(f"{m}_rank")).cast("int").alias(f"{m}_change")
        for m in METRICS
    ]
    out = history.select("day", F.lag("day").over(by_day).alias("previous_day"), *changes)
    return out.filter(F.col("previous_day").isNotNull())


def target_details(sessioned: DataFrame, settings: RankingSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Per kept session with the target and per metric: the value of the target row that
    gives its rank, the rank, how many other rows share that exact value, and the leading
    value of the session. One aggregate, one join to the rows and one counting aggregate,
    all partially aggregated, as for the positions themselves."""
    rows = kept_session_rows(sessioned, settings)
    metrics = settings.metrics
    keyed = rows.select(
        *SESSION,
        (F.col("country") == F.lit(settings.target)).alias("_is_target"),
        *[F.col(m).cast("long").alias(f"_v{k}") for k, m in enumerate(metrics)],
        *[order_key(k, metrics).alias(f"_o{k}") for k in range(len(metrics))],
    )
    best = (
        keyed.filter("_is_target")
        .groupBy(*SESSION)
        .agg(*[F.min(f"_o{k}").alias(f"_b{k}") for k in range(len(metrics))])
    )
    joined = with_best(keyed, best, SESSION, "inner")
    n = len(metrics)
    counted = joined.groupBy(*SESSION).agg(
        *[F.first(-F.col(f"_b{k}.m0")).alias(f"_tv{k}") for k in range(n)],
        *[F.count(F.when(F.col(f"_o{k}") < F.col(f"_b{k}"), 1)).alias(f"_a{k}") for k in range(n)],
        *[F.count(F.when(F.col(f"_v{k}") == -F.col(f"_b{k}.m0"), 1)).alias(f"_eq{k}") for k in range(n)],
        *[F.max(f"_v{k}").alias(f"_lead{k}") for k in range(n)],
    )
    per_metric = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(m).alias("metric"),
                    F.col(f"_tv{k}").alias("target_value"),
                    (F.col(f"_eq{k}") - 1).alias("tied_rows"),
                    (F.col(f"_a{k}") + 1).cast("int").alias("rank"),
                    F.col(f"_lead{k}").alias("leader_value"),
                )
                for k, m in enumerate(metrics)
            ]
        )
    ).alias("_m")
    return counted.select(*SESSION, per_metric).select(*SESSION, "_m.*")


def tie_decisions(sessioned: DataFrame, settings: RankingSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Metrics of kept sessions where at least one other row shares the exact value of the
    target row that gives the target's rank."""
    details = target_details(sessioned, settings)
    return details.filter(F.col("tied_rows") > 0).select(
        *SESSION, "metric", "target_value", "tied_rows", "rank"
    )


def target_ties(spark: SparkSession, base_dir: str) -> DataFrame:
    """Kept sessions and metrics where a tie-break, not the target's value, settled its place."""
    return tie_decisions(sessioned_table(spark, base_dir))


def target_gap_to_leader(spark: SparkSession, base_dir: str) -> DataFrame:
    """How far the target is from first place: per kept session with the target and per
    figure, the leading value, the target's value and the gap between them."""
    details = target_details(sessioned_table(spark, base_dir))
    return details.select(
        *SESSION,
        "metric",
        "rank",
        "leader_value",
        "target_value",
        (F.col("leader_value") - F.col("target_value")).alias("gap"),
    )
