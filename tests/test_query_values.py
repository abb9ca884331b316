"""Rows of the checking and profiling queries, compared with plain-Python computations."""

import collections
import datetime as dt
import json

import pytest

from snaprank.plans import areas, estimates, pages, sessions, standings

from helpers import AR, BA, BR, DATE, envelope, feed
from model import arrival, decode, positions, sessions as cut, snapshots


def instant(date):
    micros = int((date[20:-1] + "000000")[:6])
    return dt.datetime.strptime(date[:19], "%Y-%m-%dT%H:%M:%S") + dt.timedelta(microseconds=micros)


@pytest.fixture(scope="module")
def base(data_root):
    return f"{data_root}/sf0.01"


@pytest.fixture(scope="module")
def topic(spark, base):
    columns = ["value", "topic", "partition", "offset", "timestamp"]
    return spark.read.parquet(f"{base}/feed_records.parquet").select(*columns).collect()


@pytest.fixture(scope="module")
def rows(topic):
    return snapshots(topic)


@pytest.fixture(scope="module")
def every(rows):
    """All sessions: key, start, rows in arrival order."""
    ordered = [(key, sorted(group, key=arrival)) for key, group in cut(rows)]
    return [(key, group[0]["ts"], group) for key, group in ordered]


@pytest.fixture(scope="module")
def kept(every):
    return [s for s in every if s[2][0]["code"] != "XX"]


def same(got, expected):
    """Equal rows in any order, and at least one."""
    assert expected
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, expected))


def test_sessions_led_by_a_heartbeat(spark, base, every):
    real = lambda group: sum(r["code"] not in ("XX", "") for r in group)
    same(sessions.sentinel_sessions(spark, base),
         [(k, s, len(g), real(g)) for k, s, g in every if g[0]["code"] == "XX"])


def test_world_totals(spark, base, kept):
    same(sessions.global_totals_per_session(spark, base),
         [(k, s, len(g), *[sum(r["m"][i] for r in g) for i in range(6)]) for k, s, g in kept])


def test_keys_with_several_reports(spark, base, kept):
    starts = collections.defaultdict(list)
    for key, start, _ in kept:
        starts[key].append(start)
    same(sessions.report_key_collisions(spark, base),
         [(k, len(s), min(s), max(s)) for k, s in starts.items() if len(s) > 1])


def test_profile_and_heavy_keys(spark, base, rows, every):
    times, n_sessions = collections.defaultdict(list), collections.Counter(k for k, _, _ in every)
    for r in rows:
        times[r["date"]].append(r["ts"])
    same(sessions.date_key_profile(spark, base),
         [(k, len(t), n_sessions[k], min(t), max(t), len(t) / len(rows)) for k, t in times.items()])
    same(estimates.approx_heavy_date_keys(spark, base),
         [(k, len(t)) for k, t in times.items() if len(t) >= 0.01 * len(rows)])


def test_moves_from_day_to_day(spark, base, kept):
    best = {}
    for key, start, group in kept:
        ranks = positions(group)
        if any(ranks):
            day = dt.date.fromisoformat(key[:10])
            best[day] = max(best.get(day, (start, key, ranks)), (start, key, ranks))
    days = sorted(best)
    same(standings.position_changes(spark, base),
         [(b, a, *[x - y for x, y in zip(best[a][2], best[b][2])]) for a, b in zip(days, days[1:])])


def test_codes_outside_the_registry(spark, base, rows):
    known = {r["code"] for r in spark.read.parquet(f"{base}/area_codes.parquet").collect()}
    times = collections.defaultdict(list)
    for r in rows:
        if r["code"] not in known | {"XX", ""}:
            times[r["code"]].append(r["ts"])
    same(areas.unknown_area_codes(spark, base), [(c, len(t), min(t)) for c, t in times.items()])


def test_reports_without_the_target(spark, base, kept):
    variant = lambda name: name != "Brazil" and name.strip().casefold() == "brazil"
    same(areas.target_absent_reports(spark, base),
         [(k, s, len(g), any(variant(r["country"]) for r in g)) for k, s, g in kept if not any(positions(g))])


def test_distinct_areas_are_estimated_closely(spark, base, rows):
    codes = collections.defaultdict(set)
    for r in rows:
        if r["code"] not in ("XX", ""):
            codes[dt.date.fromisoformat(r["date"][:10])].add(r["code"])
    got = dict(map(tuple, estimates.approx_distinct_areas_per_day(spark, base).collect()))
    assert got.keys() == codes.keys()
    # Five standard deviations of the sketch.
    assert all(abs(got[d] - len(c)) <= max(1, 0.05 * len(c)) for d, c in codes.items())


def test_figures_that_pages_and_topic_disagree_on(spark, tmp_path):
    changed = lambda area, by: (*area[:2], tuple(f + by for f in area[2]))
    sent = [BR, changed(BR, 1), BA, AR, changed(AR, 1), changed(AR, 1)]
    listed = [[BR, BA, changed(AR, 2)], [BR, BA, AR], [changed(BR, 1)], [("Chile", "CL", (1,) * 6)]]
    feed(spark, [(envelope(*area), 10 * i) for i, area in enumerate(sent)]).write.parquet(
        f"{tmp_path}/feed_records.parquet")
    bodies = [json.dumps({"Countries": [json.loads(envelope(*area))["payload"] for area in page]})
              for page in listed]
    spark.createDataFrame(
        [(i, instant(DATE), 200, body) for i, body in enumerate([*bodies, "[", None])],
        "fetch_id long, fetched_at timestamp, http_status int, body string",
    ).write.parquet(f"{tmp_path}/summary_pages.parquet")
    # Brazil has the same two sets of figures on both sides, and Chile was never sent.
    same(pages.page_vs_feed_agreement(spark, str(tmp_path)), [("AR", DATE, 2, 2)])
