"""Plain-Python statements of what the jobs compute, used as brute-force references."""

from __future__ import annotations

import datetime as dt
import decimal
import json
import re

MEMBERS = ["Country", "CountryCode", "Slug", "NewConfirmed", "TotalConfirmed", "NewDeaths",
           "TotalDeaths", "NewRecovered", "TotalRecovered", "Date"]
FIGURES = MEMBERS[3:9]
NUMBER = re.compile(r"^[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\Z")
DATE = re.compile(r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?Z\Z")


def _reject_constant(name):
    raise ValueError(name)


def decode(value):
    """(error, fields) for one record value, checks in the documented order."""
    if value is None:
        return "null_value", None
    try:
        obj = json.loads(value, parse_constant=_reject_constant)
    except ValueError:
        return "bad_json", None
    if not isinstance(obj, dict):
        return "bad_json", None
    payload = obj.get("payload")
    if not isinstance(payload, dict):
        return "no_payload", None
    if any(m not in payload for m in MEMBERS) or any(payload[m] is None for m in MEMBERS[:3]):
        return "missing_field", None
    figures = []
    for name in FIGURES:
        v = payload[name]
        if isinstance(v, bool) or v is None:
            return "bad_metric", None
        if isinstance(v, str):
            if not NUMBER.match(v):
                return "bad_metric", None
            n = int(decimal.Decimal(v))
        elif isinstance(v, (int, float)):
            n = int(v)
        else:
            return "bad_metric", None
        if not -(2**31) <= n < 2**31:
            return "bad_metric", None
        figures.append(n)
    date = payload["Date"]
    if not isinstance(date, str) or not DATE.match(date):
        return "bad_date", None
    try:
        dt.datetime.strptime(date[:19], "%Y-%m-%dT%H:%M:%S")
    except ValueError:
        return "bad_date", None

    def text(x):
        return x if isinstance(x, str) else json.dumps(x)

    return None, (text(payload["Country"]), text(payload["CountryCode"]), text(payload["Slug"]),
                  *figures, date)


def snapshots(records):
    """records: (value, topic, partition, offset, timestamp). Distinct valid rows as dicts."""
    seen = {}
    for value, topic, part, off, ts in records:
        seen.setdefault((topic, part, off), (value, ts))
    out = []
    for (topic, part, off), (value, ts) in seen.items():
        err, f = decode(value)
        if err is None:
            out.append(dict(topic=topic, partition=part, offset=off, ts=ts, country=f[0],
                            code=f[1], m=list(f[3:9]), date=f[9]))
    return out


def sessions(rows, gap_ms=5000, key="date"):
    """[(key, [rows])]: rows of a key sorted by time, split where the gap exceeds gap_ms."""
    by_key = {}
    for r in rows:
        by_key.setdefault(r[key], []).append(r)
    out = []
    for k, group in by_key.items():
        group.sort(key=lambda r: r["ts"])
        current = [group[0]]
        for a, b in zip(group, group[1:]):
            if (b["ts"] - a["ts"]) / dt.timedelta(milliseconds=1) > gap_ms:
                out.append((k, current))
                current = [b]
            else:
                current.append(b)
        out.append((k, current))
    return out


def arrival(r):
    return (r["ts"], r["partition"], r["offset"])


def positions(rows, target="Brazil"):
    """Sort one list in place six times with a stable descending sort; the target's first
    position after each sort, 0 if absent."""
    lst = sorted(rows, key=arrival)
    out = []
    for k in range(6):
        lst.sort(key=lambda r: -r["m"][k])
        out.append(next((i + 1 for i, r in enumerate(lst) if r["country"] == target), 0))
    return out
