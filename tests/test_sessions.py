import datetime as dt
import random

from pyspark.sql import functions as F

from snaprank.operators.sequences import with_previous, with_running_max_before
from snaprank.operators.sessions import cut_sessions

BASE = dt.datetime(2020, 1, 1)


def _rows(seed, n_keys=4, n=300):
    rnd = random.Random(seed)
    out, t = [], {k: 0 for k in range(n_keys)}
    for i in range(n):
        k = rnd.randrange(n_keys)
        t[k] += rnd.choice([0, 0, 1, 20, 4999, 5000, 5001, 7000, 60_000, 600_000])
        out.append((f"k{k}", BASE + dt.timedelta(milliseconds=t[k]), i))
    rnd.shuffle(out)
    return out


def _model_sessions(rows, gap_ms=5000):
    starts = {}
    by_key = {}
    for key, ts, i in rows:
        by_key.setdefault(key, []).append((ts, i))
    for key, group in by_key.items():
        group.sort()
        start = group[0][0]
        prev = group[0][0]
        for ts, i in group:
            if (ts - prev) / dt.timedelta(milliseconds=1) > gap_ms:
                start = ts
            starts[i] = start
            prev = ts
    return starts


def test_sessions_match_model_across_bucket_edges(spark):
    rows = _rows(5)
    df = spark.createDataFrame(rows, "date STRING, record_ts TIMESTAMP, offset INT")
    expected = _model_sessions(rows)
    for bucket_seconds in (1, 3, 600):
        got = cut_sessions(df, bucket_seconds=bucket_seconds, dedupe_on=None).collect()
        assert {r.offset: r.session_start for r in got} == expected


def test_copies_are_removed_while_cutting(spark):
    rows = _rows(9, n=50)
    doubled = [(k, ts, i, "t", 0) for k, ts, i in rows] * 2
    df = spark.createDataFrame(doubled, "date STRING, record_ts TIMESTAMP, offset INT, topic STRING, partition INT")
    assert cut_sessions(df, bucket_seconds=2).count() == 50


def test_previous_row_and_running_max_match_model(spark):
    rnd = random.Random(2)
    rows = [(rnd.randrange(3), o, rnd.randrange(10_000)) for o in rnd.sample(range(2000), 600)]
    df = spark.createDataFrame(rows, "p INT, o INT, v INT")
    bucket = F.floor(F.col("o") / 37)
    prev = {(r.p, r.o): (r.prev_o, r.prev_v) for r in with_previous(df, ["p"], "o", bucket, ["v"]).collect()}
    runmax = {(r.p, r.o): r.max_before for r in with_running_max_before(df, ["p"], "o", "v", bucket).collect()}
    for p in range(3):
        group = sorted((o, v) for q, o, v in rows if q == p)
        best = None
        for j, (o, v) in enumerate(group):
            assert prev[(p, o)] == (group[j - 1] if j else (None, None))
            assert runmax[(p, o)] == best
            best = v if best is None else max(best, v)
