"""Tables for analysts and operators of the job, compared with plain-Python computations over the
odd-rows tables."""

import datetime as dt
import json
from collections import defaultdict

import pytest

from snaprank.operators.records import valid_snapshots
from snaprank.plans import pages, reports
from snaprank.sources.tables import read_pages

from helpers import  feed
from model import decode, positions, sessions, snapshots


@pytest.fixture(scope="module")
def base(data_root):
    return f"{data_root}/odd"


@pytest.fixture(scope="module")
def rows(spark, base):
    raw = spark.read.parquet(f"{base}/feed_records.parquet")
    return snapshots(raw.select("value", "topic", "partition", "offset", "timestamp").collect())


@pytest.fixture(scope="module")
def kept(rows):
    first = lambda group: min(group, key=lambda r: (r["ts"], r["partition"], r["offset"]))
    return [(key, group) for key, group in sessions(rows) if first(group)["code"] != "XX"]


def test_change_feed_skips_repeated_sentences(spark, base, kept):
    by_key = defaultdict(list)
    for key, group in kept:
        by_key[key].append((min(r["ts"] for r in group), positions(group)))
    expected = set()
    for key, found in by_key.items():
        found.sort()
        expected |= {
            (key, start) for i, (start, ranks) in enumerate(found) if not i or ranks != found[i - 1][1]
        }
    got = reports.report_change_feed(spark, base).collect()
    assert {(r.key, r.session_start) for r in got} == expected and len(got) == len(expected)


def test_release_delay_is_the_wait_for_the_next_record(spark, base, rows, kept):
    expected = []
    for key, group in kept:
        start, last = min(r["ts"] for r in group), max(r["ts"] for r in group)
        due = last + dt.timedelta(seconds=10)
        at = min((r["ts"] for r in rows if r["ts"] >= due), default=None)
        wait = None if at is None else (at - due) // dt.timedelta(milliseconds=1)
        beat = None if at is None else any(r["ts"] == at and r["code"] == "XX" for r in rows)
        expected.append((key, start, last, at, wait, beat))
    got = [tuple(r) for r in reports.report_release_delay(spark, base).collect()]
    assert sorted(got, key=str) == sorted(expected, key=str) and got


def test_backfilled_records_are_valid_and_complete_the_topic(spark, base, rows):
    found = pages.backfill_from_pages(spark, base).collect()
    known = {(r["code"], r["date"]) for r in rows}
    listed = pages.split_pages(read_pages(spark, base)).collect()
    assert {(r.country_code, r.date) for r in found} == {
        (r.country_code, r.date) for r in listed if r.country_code not in ("XX", "")
    } - known
    for r in found:
        error, fields = decode(r.value)
        assert error is None
        assert fields == (r.country, r.country_code, r.slug, *r[4:10], r.date)
    sent = valid_snapshots(feed(spark, [(r.value, i) for i, r in enumerate(found)]))
    topic = sent.select("country_code", "date").union(spark.createDataFrame(sorted(known), "a string, b string"))
    assert pages.missing_records(read_pages(spark, base), topic).count() == 0
