"""Streams of reports against a plain model of sessions. All records are made up."""

import datetime as dt
import random
import time
from collections import defaultdict

import pytest

from snaprank.operators.heartbeats import quiet_heartbeats, send_heartbeats
from snaprank.operators.records import valid_snapshots
from snaprank.sources.tables import (
    FEED_SCHEMA,
    read_stream,
)

from helpers import DATE, T0, XX, envelope, feed
from model import decode

GAP, WAIT = 5000, 10_000
DATES = [DATE, "2020-05-14T09:00:00Z", "2020-05-15T09:00:00Z"]


def made_up_portions(n=7, seed=3):
    """Portions of (value, ms, offset): bursts that run on, pause or come late, and some copies."""
    rng, offset, now, portions, sent = random.Random(seed), 0, 0, [], []
    for _ in range(n):
        rows = []
        for _ in range(rng.randrange(4, 12)):
            now += rng.choice([10, 900, 4999, 5000, 5001, 7000, 12_000])
            late = rng.choice([0, 0, 0, 3000, 9000, 9999, 10_000, 30_000])
            area = rng.choice([("Brazil", "BR"), ("Chile", "CL"), ("Peru", "PE"), XX[:2]])
            value = envelope(*area, [rng.randrange(4) for _ in range(6)], rng.choice(DATES[:2]))
            rows.append((value, max(now - late, 0), offset))
            offset += 1
        if sent:
            rows.append(rng.choice(sent))
        sent += rows
        portions.append(rows)
    return portions


def cut(rows):
    """Sessions of one Date as lists of (ms, offset, value)."""
    sessions = []
    for row in sorted(rows):
        if sessions and row[0] - sessions[-1][-1][0] <= GAP:
            sessions[-1].append(row)
        else:
            sessions.append([row])
    return sessions


def follow(portions):
    """Per portion: closed and open sessions as (Date, rows), and all rows dropped as late."""
    open_sessions, clock, late, steps = {}, None, [], []
    for portion in portions:
        rows = defaultdict(set)
        for date, session in open_sessions:
            rows[date] |= set(session)
        for value, ms, offset in portion:
            rows[decode(value)[1][-1]].add((ms, offset, value))
        sessions = [(date, tuple(s)) for date, found in rows.items() for s in cut(found)]
        past = lambda s, at: at is not None and s[1][-1][0] <= at - WAIT
        late += [row for s in sessions if past(s, clock) for row in s[1]]
        sessions = [s for s in sessions if not past(s, clock)]
        clock = max([clock or 0, *(row[1] for row in portion)])
        open_sessions = [s for s in sessions if not past(s, clock)]
        steps.append(([s for s in sessions if past(s, clock)], open_sessions))
    return steps, late


def start(session):
    return T0.replace(tzinfo=None) + dt.timedelta(milliseconds=session[1][0][0])


def led(session):
    return decode(session[1][0][2])[1][1] == "XX"


def stage(spark, folder, portions, first=0):
    for i, rows in enumerate(portions, first):
        feed(spark, rows).coalesce(1).write.parquet(f"{folder}/p{i}")
    return read_stream(spark, f"{folder}/*", FEED_SCHEMA, max_files_per_trigger=1)


def test_quiet_spells_get_one_heartbeat_each(spark):
    times = [0, 15_000, 30_001, 4_000_000, 4_000_000]
    taken = "2020-05-14T08:14:03.001000001Z"  # how the second heartbeat would spell its Date
    rows = [(envelope("Chile", "CL", (1,) * 6, taken if i == 1 else DATE), ms) for i, ms in enumerate(times)]
    beats = quiet_heartbeats(valid_snapshots(feed(spark, rows))).orderBy("sent_at").collect()
    at = [T0.replace(tzinfo=None) + dt.timedelta(milliseconds=ms) for ms in (30_000, 45_001, 4_015_000)]
    assert [b.sent_at for b in beats] == at
    for beat in beats:
        error, fields = decode(beat.value)
        assert error is None and fields[:9] == ("", "XX", "", 0, 0, 0, 0, 0, 0)
        assert fields[9] not in (taken, DATE) and fields[9][:10] == str(beat.sent_at.date())


def test_heartbeats_are_sent_by_the_clock(spark, tmp_path):
    source, out = str(tmp_path / "in"), str(tmp_path / "out")
    feed(spark, [(envelope("Chile", "CL", (1,) * 6), ms) for ms in (0, 700)]).write.parquet(source)
    query = send_heartbeats(read_stream(spark, source, FEED_SCHEMA), out, str(tmp_path / "ckpt"), quiet_ms=1000, every="1 second")
    try:
        schema, end = "sent_at TIMESTAMP, value STRING", time.monotonic() + 90
        while time.monotonic() < end and not (
            (tmp_path / "out").exists() and spark.read.schema(schema).parquet(out).count()
        ):
            time.sleep(1)
        beats = spark.read.schema(schema).parquet(out).collect()
        assert [b.sent_at for b in beats] == [T0.replace(tzinfo=None) + dt.timedelta(milliseconds=1700)]
        # Sent to the topic, a heartbeat comes back as a record and calls for no other.
        feed(spark, [(beats[0].value, 1700, 9)]).write.mode("append").parquet(source)
        time.sleep(6)
        assert spark.read.schema(schema).parquet(out).count() == 1
    finally:
        query.stop()
