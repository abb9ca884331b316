from pyspark.sql import functions as F

from snaprank.operators import ranking
from snaprank.plans import standings
from snaprank.plans.common import sessioned_table


def test_leading_areas_are_the_first_places(spark, data_root):
    for name in ("odd", "sf0.001"):
        sessioned = sessioned_table(spark, f"{data_root}/{name}")
        expected = standings.leaderboard(sessioned).filter("place <= 10").collect()
        got = standings.leading_areas(sessioned, 10).collect()
        assert sorted(got, key=str) == sorted(expected, key=str) and got


def test_only_leading_rows_are_shuffled(spark, data_root):
    top = standings.leading_areas(sessioned_table(spark, f"{data_root}/sf0.001"), 10)
    plan = top._jdf.queryExecution().executedPlan().toString()
    before_last_shuffle = plan[plan.index("Exchange"):]
    assert "WindowGroupLimit" in before_last_shuffle and "Partial" in before_last_shuffle


def test_tasks_that_cut_sessions_hold_no_more_of_a_larger_table(spark, data_root, monkeypatch):
    table = f"{data_root}/sf0.01"
    expected = standings.area_daily_positions(spark, table).collect()
    monkeypatch.setattr(ranking, "SORTED_TOGETHER", 500)
    tasks = sessioned_table(spark, table, written=False).select(F.spark_partition_id().alias("task"))
    assert tasks.distinct().count() > int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert sorted(standings.area_daily_positions(spark, table).collect()) == sorted(expected) and expected
