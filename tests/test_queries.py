import datetime as dt

import duckdb
import pytest
from pyspark.sql import functions as F

from snaprank.plans import pages, reports, sessions, standings
from snaprank.sources.tables import read_feed

from model import positions, sessions as model_sessions, snapshots


def _plain(v):
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return v


def _rows(rows):
    return sorted(tuple(_plain(v) for v in r) for r in rows)


@pytest.fixture(scope="module")
def odd_dir(data_root):
    return f"{data_root}/odd"


@pytest.fixture(scope="module")
def model_sessions_odd(spark, odd_dir):
    raw = read_feed(spark, odd_dir).select("value", "topic", "partition", "offset", "timestamp").collect()
    return model_sessions(snapshots(raw))


def _arrival(r):
    return (r["ts"], r["partition"], r["offset"])


def test_ranking_summary_matches_model(spark, odd_dir, model_sessions_odd):
    got = {(r.key, r.session_start): (r.led_by_sentinel, [r[c] for c in reports.RANK_COLUMNS])
           for r in reports.ranking_summary(spark, odd_dir).collect()}
    expected = {}
    for key, rows in model_sessions_odd:
        first = min(rows, key=_arrival)
        expected[(key, min(r["ts"] for r in rows))] = (first["code"] == "XX", positions(rows))
    assert got == expected


def test_session_windows_match_model(spark, odd_dir, model_sessions_odd):
    got = _rows(sessions.session_windows(spark, odd_dir).collect())
    expected = _rows(
        (key, min(r["ts"] for r in rows), max(r["ts"] for r in rows), len(rows),
         len({r["code"] for r in rows}), min(rows, key=_arrival)["code"])
        for key, rows in model_sessions_odd
    )
    assert got == expected


def test_top_k_is_a_prefix_of_the_leaderboard(spark, data_root):
    base = f"{data_root}/sf0.001"
    board = standings.metric_leaderboard(spark, base)
    top = standings.top_k_per_metric(spark, base)
    assert top.subtract(board.filter(F.col("place") <= 10)).count() == 0
    sizes = board.groupBy("key", "session_start", "metric").agg(F.max("place").alias("n"), F.count("*").alias("c"))
    assert sizes.filter("n != c").count() == 0


@pytest.mark.parametrize("query,sql", [
    (pages.page_fetch_failures, pages.PAGE_FETCH_FAILURES_SQL),
])
@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_record_queries_match_reference_sql(spark, data_root, query, sql, folder):
    base = f"{data_root}/{folder}"
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for table in ("feed_records", "summary_pages"):
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{base}/{table}.parquet')")
    expected = _rows(con.execute(sql).fetchall())
    got = _rows(query(spark, base).collect())
    assert got == expected


def test_daily_report_counts_each_stage(spark, data_root, tmp_path):
    base = f"{data_root}/sf0.001"
    counts = reports.run_daily_report(spark, reports.latest_run_start(spark, base), base, str(tmp_path))
    report = spark.read.parquet(f"{tmp_path}/report")
    assert counts["reports"] == report.count() == counts["kept_sessions"]
    assert counts["records"] == read_feed(spark, base).count()
    rejects = spark.read.parquet(f"{tmp_path}/rejects").count()
    assert counts["valid"] + rejects == counts["distinct_records"]


def test_strict_report_stops_on_invalid_records(spark, data_root, tmp_path):
    base = f"{data_root}/sf0.001"
    with pytest.raises(ValueError, match="invalid records"):
        reports.run_report(spark, base, str(tmp_path), strict=True)
    assert not (tmp_path / "report").exists()


def test_command_line_report(spark, data_root, tmp_path):
    from snaprank.__main__ import main

    base = f"{data_root}/sf0.001"
    counts = main(["report", "--input", base, "--output", str(tmp_path)])
    assert counts["reports"] == spark.read.parquet(f"{tmp_path}/report").count() > 0
