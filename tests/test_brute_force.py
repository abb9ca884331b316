"""Queries compared with plain-Python computations over the odd-rows tables (nulls,
repeated rows and repeated keys)."""

import collections
import datetime as dt
import json
import math

import pytest

from snaprank.plans import areas, estimates, pages, standings

from model import decode, positions, sessions as model_sessions, snapshots

METRICS = ["new_confirmed", "total_confirmed", "new_deaths", "total_deaths", "new_recovered", "total_recovered"]


def _arrival(r):
    return (r["ts"], r["partition"], r["offset"])


def _instant(date):
    frac = date[20:-1] if len(date) > 20 else ""
    micros = int((frac + "000000")[:6]) if frac else 0
    return dt.datetime.strptime(date[:19], "%Y-%m-%dT%H:%M:%S") + dt.timedelta(microseconds=micros)


@pytest.fixture(scope="module")
def base(data_root):
    return f"{data_root}/odd"


@pytest.fixture(scope="module")
def rows(spark, base):
    raw = spark.read.parquet(f"{base}/feed_records.parquet").select(
        "value", "topic", "partition", "offset", "timestamp").collect()
    out = snapshots(raw)
    for r in out:
        r["instant"] = _instant(r["date"])
        r["day"] = dt.date.fromisoformat(r["date"][:10])
    return out


@pytest.fixture(scope="module")
def kept(rows):
    return [(k, g) for k, g in model_sessions(rows) if min(g, key=_arrival)["code"] != "XX"]


def _same(got, expected):
    assert sorted(tuple(r) for r in got) == sorted(expected)


def test_all_areas_and_daily_positions(spark, base, kept):
    expected = []
    for key, group in kept:
        first, order = {}, sorted(group, key=_arrival)
        for k in range(6):
            order.sort(key=lambda r: -r["m"][k])
            for place, r in enumerate(order, 1):
                first.setdefault((r["country"], k), place)
        start = min(r["ts"] for r in group)
        expected += [(key, start, c, *[first[(c, k)] for k in range(6)]) for c in {r["country"] for r in group}]
    _same(standings.all_areas_positions(spark, base).collect(), expected)
    latest = {}
    for e in expected:
        slot = (e[2], dt.date.fromisoformat(e[0][:10]))
        if slot not in latest or (e[1], e[0]) > (latest[slot][1], latest[slot][0]):
            latest[slot] = e
    _same(standings.area_daily_positions(spark, base).collect(),
          [(c, d, e[0], e[1], *e[3:]) for (c, d), e in latest.items()])


def test_target_ties(spark, base, kept):
    expected = []
    for key, group in kept:
        if not any(r["country"] == "Brazil" for r in group):
            continue
        order = sorted(group, key=_arrival)
        for k, m in enumerate(METRICS):
            order.sort(key=lambda r: -r["m"][k])
            place = next(i for i, r in enumerate(order) if r["country"] == "Brazil")
            value = order[place]["m"][k]
            tied = sum(1 for i, r in enumerate(order) if r["m"][k] == value and i != place)
            if tied:
                expected.append((key, min(r["ts"] for r in group), m, value, tied, place + 1))
    _same(standings.target_ties(spark, base).collect(), expected)


def test_target_history_follows_the_positions(spark, base, kept):
    best = {}
    for key, group in kept:
        ranks = positions(group)
        if any(ranks):
            day, start = dt.date.fromisoformat(key[:10]), min(r["ts"] for r in group)
            if day not in best or (start, key) > best[day][:2]:
                best[day] = (start, key, ranks)
    _same(standings.target_position_history(spark, base).collect(),
          [(d, k, s, *r) for d, (s, k, r) in best.items()])


def test_quantile_estimates_stay_within_bounds(spark, base, rows):
    values = collections.defaultdict(list)
    for r in rows:
        if r["code"] not in ("XX", ""):
            values[r["date"]].append(r["m"][0])
    for row in estimates.approx_metric_quantiles(spark, base).collect():
        ordered = sorted(values[row.key])
        assert row.n_rows == len(ordered)
        for q, est in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            places = [i + 1 for i, v in enumerate(ordered) if v == est]
            want = math.ceil(q * len(ordered))
            assert places and min(abs(p - want) for p in places) <= max(1, 0.01 * len(ordered))


def test_summary_pages(spark, base):
    fetches = {}
    for r in spark.read.parquet(f"{base}/summary_pages.parquet").collect():
        fetches.setdefault(r.fetch_id, r)
    split, per_day = [], collections.defaultdict(lambda: [0, 0, 0])
    for fid, r in fetches.items():
        counts = per_day[r.fetched_at.date()]
        counts[0] += 1
        counts[2] += r.http_status == 429
        try:
            body = json.loads(r.body) if r.http_status == 200 and r.body is not None else None
        except ValueError:
            body = None
        entries = body.get("Countries") if isinstance(body, dict) else None
        if not isinstance(entries, list) or not entries:
            counts[1] += 1
            continue
        for pos, entry in enumerate(entries, 1):
            err, vals = decode(json.dumps({"payload": entry}))
            if err is None:
                split.append((fid, r.fetched_at, pos, *vals))
    _same(pages.summary_page_split(spark, base).collect(), split)
    _same(pages.page_fetch_failures(spark, base).collect(), [(d, *v) for d, v in per_day.items()])


def test_report_replay_per_run(spark, base, kept):
    from snaprank.plans import reports

    runs = spark.read.parquet(f"{base}/app_runs.parquet").collect()
    expected = []
    for run in runs:
        day = run.started_at.astimezone(dt.timezone.utc).date() if run.started_at.tzinfo else run.started_at.date()
        for key, group in kept:
            if dt.date.fromisoformat(key[:10]) == day:
                expected.append((run.run_id, key, min(r["ts"] for r in group), positions(group)))
    got = [(r.run_id, r.key, r.session_start, [int(x[:-2]) for x in _positions_in(r.value)])
           for r in reports.ranking_report_per_run(spark, base).collect()]
    assert sorted(got) == sorted(expected)


def _positions_in(sentence):
    return [part.split()[0] for part in sentence.split(": ", 1)[1].split("; ")]


def test_gap_to_leader(spark, base, kept):
    expected = []
    for key, group in kept:
        if not any(r["country"] == "Brazil" for r in group):
            continue
        order = sorted(group, key=_arrival)
        for k, m in enumerate(METRICS):
            order.sort(key=lambda r: -r["m"][k])
            place = next(i for i, r in enumerate(order) if r["country"] == "Brazil")
            lead, mine = order[0]["m"][k], order[place]["m"][k]
            expected.append((key, min(r["ts"] for r in group), m, place + 1, lead, mine, lead - mine))
    _same(standings.target_gap_to_leader(spark, base).collect(), expected)


def test_page_duplicates_reconciliation_and_ranking(spark, data_root):
    pages_dir = f"{data_root}/sf0.1"
    fetches = {}
    for r in spark.read.parquet(f"{pages_dir}/summary_pages.parquet").collect():
        fetches.setdefault(r.fetch_id, r)
    names = ["NewConfirmed", "TotalConfirmed", "NewDeaths", "TotalDeaths", "NewRecovered", "TotalRecovered"]
    split, glob, dates = collections.defaultdict(list), {}, {}
    for fid, r in fetches.items():
        try:
            body = json.loads(r.body) if r.http_status == 200 and r.body is not None else None
        except ValueError:
            body = None
        entries = body.get("Countries") if isinstance(body, dict) else None
        if not isinstance(entries, list) or not entries:
            continue
        dates[fid] = body.get("Date") if isinstance(body.get("Date"), str) else None
        g = body.get("Global")
        if isinstance(g, dict) and all(type(g.get(n)) is int for n in names):
            glob[fid] = [g[n] for n in names]
        for pos, entry in enumerate(entries, 1):
            err, vals = decode(json.dumps({"payload": entry}))
            if err is None:
                split[fid].append(dict(pos=pos, country=vals[0], code=vals[1], m=list(vals[3:9])))
    dups = collections.defaultdict(list)
    for fid, entries in split.items():
        for e in entries:
            dups[(fid, e["code"])].append(tuple(e["m"]))
    _same(pages.page_entry_duplicates(spark, pages_dir).collect(),
          [(f, c, len(v), len(set(v)) == 1) for (f, c), v in dups.items() if len(v) > 1])
    diffs = []
    for fid, g in glob.items():
        if split.get(fid):
            sums = [sum(e["m"][k] for e in split[fid]) for k in range(6)]
            diffs += [(fid, METRICS[k], g[k], sums[k]) for k in range(6) if g[k] != sums[k]]
    _same(pages.page_global_reconciliation(spark, pages_dir).collect(), diffs)
    ranked = []
    for fid, entries in split.items():
        model_rows = [dict(country=e["country"], m=e["m"], ts=e["pos"], partition=0, offset=0) for e in entries]
        ranked.append((fid, dates[fid], *positions(model_rows)))
    got = [tuple(r)[:8] for r in pages.summary_page_ranking(spark, pages_dir).collect()]
    _same(got, ranked)


def test_registry_name_mismatches_and_target_variants(spark, base, rows):
    import unicodedata

    def loose(x):
        return unicodedata.normalize("NFC", x).strip().casefold()

    registry = {r.code: r.name for r in spark.read.parquet(f"{base}/area_codes.parquet").collect()}
    pairs = collections.Counter((r["code"], r["country"]) for r in rows
                                if r["code"] in registry and r["country"] != registry[r["code"]])
    expected = []
    for (code, name), n in pairs.items():
        if unicodedata.normalize("NFC", name) == registry[code]:
            kind = "unicode_form"
        elif loose(name) == loose(registry[code]):
            kind = "case_or_space"
        else:
            kind = "other"
        expected.append((code, registry[code], name, kind, n))
    _same(areas.area_name_mismatch(spark, base).collect(), expected)
    variants = collections.defaultdict(list)
    for r in rows:
        if r["country"] != "Brazil" and loose(r["country"]) == loose("Brazil"):
            variants[r["country"]].append(r["ts"])
    _same(areas.target_name_variants(spark, base).collect(),
          [(c, len(v), min(v), max(v)) for c, v in variants.items()])
