"""Queries over raw responses of the summary service: each successful response lists every
area's figures at once, the same records the topic carries one by one."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snaprank.functions.instants import utc_day
from snaprank.functions.report import report_sentence
from snaprank.operators.ranking import target_positions
from snaprank.operators.records import STRING_FIELDS, check_payload
from snaprank.plans.common import snapshot_table
from snaprank.settings import DEFAULT_SETTINGS, FIGURES, METRICS, RankingSettings
from snaprank.sources.storage import materialize
from snaprank.sources.tables import read_pages

_STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
# Top level of a response: the list of areas (entries kept as JSON text), its Date and
# the Global figures as text.
_BODY_DDL = "Countries ARRAY<STRING>, Date STRING, Global STRING, _corrupt STRING"
_GLOBAL_DDL = ", ".join(f"{m} BIGINT" for m in ("NewConfirmed", "TotalConfirmed", "NewDeaths", "TotalDeaths", "NewRecovered", "TotalRecovered"))
# Reference statement (DuckDB SQL over the landed responses as `summary_pages`) of the
# daily fetch failure counts; tests compare page_fetch_failures with it.
PAGE_FETCH_FAILURES_SQL = """
WITH fetches AS (
  SELECT fetch_id, any_value(fetched_at) AS fetched_at, any_value(http_status) AS http_status,
         any_value(body) AS body
  FROM summary_pages GROUP BY fetch_id
),
judged AS (
  SELECT fetched_at, http_status,
         CASE WHEN http_status <> 200 OR body IS NULL THEN 1
              WHEN NOT json_valid(body) THEN 1
              WHEN json_type(body) <> 'OBJECT' THEN 1
              WHEN coalesce(json_type(body, '$.Countries'), '') <> 'ARRAY' THEN 1
              WHEN json_array_length(body, '$.Countries') = 0 THEN 1
              ELSE 0 END AS failed
  FROM fetches
)
SELECT CAST(fetched_at AS DATE) AS day, count(*) AS n_fetches, sum(failed) AS n_failed,
       count(*) FILTER (WHERE http_status = 429) AS n_rate_limited
FROM judged GROUP BY 1
"""
SPLIT_COLUMNS = [
    "fetch_id", "fetched_at", "position", "country", "country_code", "slug", *METRICS, "date",
]


def parsed_fetches(pages: DataFrame) -> DataFrame:
    """One row per distinct fetch with its parsed body and failure reason (null if usable).

    A fetch fails when its status is not 200, or its body is null, not a JSON object, has
    no Countries array, or an empty one.
    """
    opts = dict(_STRICT, columnNameOfCorruptRecord="_corrupt")
    fetches = pages.dropDuplicates(["fetch_id"]).select(
        "fetch_id", "fetched_at", "http_status", F.from_json("body", _BODY_DDL, opts).alias("b"),
        F.col("body").isNull().alias("_no_body"),
    )
    reason = (
        F.when(F.col("http_status") != 200, F.concat(F.lit("http_"), F.col("http_status").cast("string")))
        .when(F.col("_no_body"), "no_body")
        .when(F.col("b").isNull() | F.col("b._corrupt").isNotNull(), "bad_json")
        .when(F.col("b.Countries").isNull(), "no_list")
        .when(F.size("b.Countries") == 0, "empty_list")
    )
    # Unpacked through a one-element generator so that later filters on `failure` stay above
    # the body parse instead of inlining copies of it.
    record = F.struct("fetch_id", "fetched_at", "http_status", "b", reason.alias("failure"))
    return fetches.select(F.inline(F.array(record)))


def failed_fetches(pages: DataFrame) -> DataFrame:
    """The fetches that give no list of areas, with their status and the reason."""
    failed = parsed_fetches(pages).filter(F.col("failure").isNotNull())
    return failed.select("fetch_id", "fetched_at", "http_status", "failure")


def split_pages(pages: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """One typed row per listed area of every usable fetch, in list order (position 1..n).
    Entries failing the record checks give no row; extra members are ignored. Members of the
    response named in `keep` (Date, Global) follow as text, as `response_<name>`."""
    usable = parsed_fetches(pages).filter(F.col("failure").isNull())
    carried = [F.col(f"b.{name}").alias(f"response_{name.lower()}") for name in keep]
    entries = usable.select(
        "fetch_id", "fetched_at", *carried, F.posexplode("b.Countries").alias("_pos", "_entry")
    ).withColumn("position", F.col("_pos") + 1).drop("_pos")
    typed = check_payload(entries, "_entry")
    kept = [f"response_{name.lower()}" for name in keep]
    return typed.filter(F.col("error").isNull()).select(*SPLIT_COLUMNS, *kept)


def summary_page_split(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every usable summary response split into one typed row per listed area, in list order.
    The other fetches are written to a table of their own, with status and reason."""
    pages = read_pages(spark, base_dir)
    materialize(failed_fetches(pages), "failed_fetches")
    return split_pages(pages)


def missing_records(pages: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Area figures of summary responses whose area code and Date no snapshot row has, from the
    latest response that lists them, with a topic record of them as `value`."""
    listed = split_pages(pages).filter(
        ~F.col("country_code").isin(DEFAULT_SETTINGS.sentinel_code, "")
    )
    pair = ["country_code", "date"]
    columns = ["country", "slug", *METRICS, "fetch_id"]
    latest = F.max(F.struct("fetched_at", "fetch_id", "position", *columns[:-1])).alias("_entry")
    missing = listed.groupBy(*pair).agg(latest).join(snapshots.select(*pair).distinct(), pair, "left_anti")
    missing = missing.select(*pair, *[F.col("_entry").getField(c).alias(c) for c in columns])
    members = [*STRING_FIELDS, *FIGURES, ("Date", "date")]
    payload = F.struct(*[F.col(column).alias(member) for member, column in members])
    return missing.withColumn("value", F.to_json(F.struct(payload.alias("payload"))))


def backfill_from_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Area figures that the summary responses hold but the topic never carried, as records."""
    snapshots = snapshot_table(spark, base_dir, written=False, distinct=False)
    return missing_records(read_pages(spark, base_dir), snapshots)


def page_fetch_failures(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily count of fetches, of fetches with no usable list, and of rate-limited ones."""
    fetches = parsed_fetches(read_pages(spark, base_dir))
    return fetches.groupBy(utc_day(F.col("fetched_at")).alias("day")).agg(
        F.count(F.lit(1)).alias("n_fetches"),
        F.count(F.when(F.col("failure").isNotNull(), 1)).alias("n_failed"),
        F.count(F.when(F.col("http_status") == 429, 1)).alias("n_rate_limited"),
    )


def page_entry_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Areas listed more than once in one response, and whether the copies agree."""
    split = split_pages(read_pages(spark, base_dir))
    return (
        split.groupBy("fetch_id", "country_code")
        .agg(
            F.count(F.lit(1)).alias("n_entries"),
            F.countDistinct(*METRICS).alias("_tuples"),
        )
        .filter(F.col("n_entries") >= 2)
        .select("fetch_id", "country_code", "n_entries", (F.col("_tuples") == 1).alias("same_figures"))
    )


def page_global_reconciliation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Responses whose Global figures differ from the sum of their per-area list."""
    split = split_pages(read_pages(spark, base_dir), keep=["Global"])
    sums = split.groupBy("fetch_id").agg(
        F.min("response_global").alias("response_global"),
        *[F.sum(F.col(m).cast("long")).alias(f"{m}_sum") for m in METRICS],
    )
    sums = sums.withColumn("g", F.from_json("response_global", _GLOBAL_DDL, _STRICT))
    names = ("NewConfirmed", "TotalConfirmed", "NewDeaths", "TotalDeaths", "NewRecovered", "TotalRecovered")
    complete = sums.filter(" AND ".join(f"g.{n} IS NOT NULL" for n in names))
    per_metric = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(m).alias("metric"),
                    F.col(f"g.{n}").alias("global_value"),
                    F.col(f"{m}_sum").alias("list_sum"),
                )
                for n, m in zip(names, METRICS)
            ]
        )
    ).alias("_m")
    return (
        complete.select("fetch_id", per_metric)
        .select("fetch_id", "_m.*")
        .filter(F.col("global_value") != F.col("list_sum"))
    )


def page_vs_feed_agreement(spark: SparkSession, base_dir: str) -> DataFrame:
    """(area code, Date) pairs whose set of distinct six-figure tuples differs between the
    summary responses and the topic."""
    cols = ["country_code", "date", *METRICS]
    page = split_pages(read_pages(spark, base_dir)).select(*cols).distinct()
    feed = snapshot_table(spark, base_dir, written=False).select(*cols).distinct()
    both = page.withColumn("_p", F.lit(True)).join(
        feed.withColumn("_f", F.lit(True)), cols, "full_outer"
    )
    per_pair = both.groupBy("country_code", "date").agg(
        F.count(F.when(F.col("_p"), 1)).alias("n_page_values"),
        F.count(F.when(F.col("_f"), 1)).alias("n_feed_values"),
        F.count(F.when(F.col("_p").isNull() | F.col("_f").isNull(), 1)).alias("_unmatched"),
    )
    return per_pair.filter(
        (F.col("n_page_values") > 0) & (F.col("n_feed_values") > 0) & (F.col("_unmatched") > 0)
    ).drop("_unmatched")


def page_rankings(pages: DataFrame, settings: RankingSettings = DEFAULT_SETTINGS) -> DataFrame:
    """The target's six positions among the areas of each usable response, list position
    playing the part of arrival order; no sessions and no sentinel rule."""
    split = materialize(split_pages(pages, keep=["Date"]), "listed_areas")  # read more than once
    ranks = target_positions(
        split, ["fetch_id"], settings.target, settings.metrics, tiebreak=[F.col("position")],
        carry=["response_date"], extra_aggs=[F.min("response_date").alias("date")],
    )
    rank_cols = [f"{m}_rank" for m in settings.metrics]
    return ranks.select(
        "fetch_id", "date", *rank_cols,
        report_sentence([F.col(c) for c in rank_cols], settings.template).alias("value"),
    )


def summary_page_ranking(spark: SparkSession, base_dir: str) -> DataFrame:
    """The target's six positions and report sentence for each usable summary response."""
    return page_rankings(read_pages(spark, base_dir))
