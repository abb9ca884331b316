"""Checks on the physical plans of the hot paths."""

from pyspark.sql import functions as F

from snaprank.operators.records import decode_records
from snaprank.plans.areas import target_name_variants
from snaprank.plans.common import sessions_of
from snaprank.plans.pages import page_global_reconciliation
from snaprank.plans.reports import session_rankings
from snaprank.sources.tables import read_feed


def _physical(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_filters_on_decoded_rows_do_not_copy_the_json_parse(spark, data_root):
    feed = read_feed(spark, f"{data_root}/sf0.001")
    valid_day = decode_records(feed).filter(F.col("error").isNull() & (F.col("day") == F.lit("2020-06-01")))
    plan = _physical(valid_day)
    assert plan.count("StructField(payload") == 1
    assert plan.count("from_json(StructField(Country") == 1


def test_report_path_runs_no_python(spark, data_root):
    feed = read_feed(spark, f"{data_root}/sf0.001")
    snaps = decode_records(feed).filter(F.col("error").isNull()).drop("error")
    plan = _physical(session_rankings(sessions_of(snaps, written=False)))
    assert "Python" not in plan


def test_target_filter_reaches_the_scan(spark, data_root, tmp_path):
    feed = read_feed(spark, f"{data_root}/sf0.001")
    snaps = decode_records(feed).filter(F.col("error").isNull()).drop("error")
    sessions_of(snaps, written=False).write.parquet(str(tmp_path / "s"))
    plan = _physical(session_rankings(spark.read.parquet(str(tmp_path / "s"))))
    assert "EqualTo(country,Brazil)" in plan


def test_rows_of_a_large_session_are_counted_in_parts(spark, data_root, tmp_path):
    feed = read_feed(spark, f"{data_root}/sf0.001")
    snaps = decode_records(feed).filter(F.col("error").isNull()).drop("error")
    sessions_of(snaps, written=False).write.parquet(str(tmp_path / "s"))
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = _physical(session_rankings(spark.read.parquet(str(tmp_path / "s"))))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    # From the last step down: counts are merged after a shuffle, and made before it.
    above_join = plan[: plan.index("SortMergeJoin")]
    assert "partial_count" in above_join[above_join.index("Exchange") :]


def test_names_are_compared_once_for_each_spelling(spark, data_root):
    plan = _physical(target_name_variants(spark, f"{data_root}/sf0.001"))
    # From the last step down: names are compared after rows are counted per name.
    assert "partial_count" in plan[plan.index("ArrowEvalPython") :]


def test_responses_are_parsed_once(spark, data_root):
    plan = _physical(page_global_reconciliation(spark, f"{data_root}/sf0.001"))
    assert plan.count("Scan parquet") == 1 and "Join" not in plan
