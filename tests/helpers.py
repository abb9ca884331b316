"""Builders of small topic tables for tests. All names and figures are made up."""

from __future__ import annotations

import datetime as dt
import json

from snaprank.sources.tables import FEED_SCHEMA

T0 = dt.datetime(2020, 5, 14, 8, 13, 33, tzinfo=dt.timezone.utc)
DATE = "2020-05-14T08:13:33Z"


def envelope(country, code, figures, date=DATE, slug=None):
    payload = {
        "Country": country, "CountryCode": code, "Slug": slug or country.lower().replace(" ", "-"),
        "NewConfirmed": figures[0], "TotalConfirmed": figures[1], "NewDeaths": figures[2],
        "TotalDeaths": figures[3], "NewRecovered": figures[4], "TotalRecovered": figures[5],
        "Date": date,
    }
    return json.dumps({"schema": {"type": "struct"}, "payload": payload})


def feed(spark, rows, topic="t", partition=0):
    """rows: (value, offset_ms_after_T0) or (value, ms, offset) tuples, offsets in order."""
    out = []
    for i, row in enumerate(rows):
        value, ms = row[0], row[1]
        offset = row[2] if len(row) > 2 else i
        out.append((None, value, topic, partition, offset, T0 + dt.timedelta(milliseconds=ms), 0))
    return spark.createDataFrame(out, FEED_SCHEMA)


def snap(country, code, figures, ms=0, date=DATE):
    return (envelope(country, code, figures, date), ms)


# The areas of the end-to-end example.
BR = ("Brazil", "BR", (12000, 13, 14, 15, 16, 17))
BA = ("Bosnia and Herzegovina", "BA", (23, 2181, 3, 120, 60, 1228))
AR = ("Argentina", "AR", (1, 2, 4, 20, 5, 27))
XX = ("", "XX", (0, 0, 0, 0, 0, 0))
