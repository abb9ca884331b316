"""Heartbeats: all-zero records that only move stream time, so that the last sessions close.

A session is reported once a later record arrives. Where a topic goes quiet, a heartbeat takes the
place of that record. Its Date lies on its own day but is spelled like no real one, so that it forms
a session of its own.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from snaprank.operators.records import valid_snapshots
from snaprank.operators.sequences import with_previous
from snaprank.settings import DEFAULT_SETTINGS, FIGURES

#: A topic without a record for this long is quiet.
QUIET_MS = 15_000
_HOUR_US = 3_600_000_000


def heartbeat_value(date: str, sentinel_code: str = DEFAULT_SETTINGS.sentinel_code) -> str:
    """The value of a heartbeat record for the snapshot key `date`."""
    payload = {"Country": "", "CountryCode": sentinel_code, "Slug": "", **{m: 0 for m, _ in FIGURES}, "Date": date}
    return json.dumps({"schema": {"type": "struct"}, "payload": payload})


def closing_heartbeat(feed: DataFrame, date: str, after_seconds: int = 30) -> DataFrame:
    """One heartbeat record to send after `feed`: at the next free offset of its first partition,
    `after_seconds` newer than its newest record."""
    last = feed.groupBy("topic", "partition").agg(
        F.max("offset").alias("offset"), F.max("timestamp").alias("newest")
    )
    first = F.min(F.struct("topic", "partition", "offset")).alias("first")
    return last.agg(first, F.max("newest").alias("newest")).select(
        F.lit(None).cast("string").alias("key"),
        F.lit(heartbeat_value(date)).alias("value"),
        "first.topic",
        "first.partition",
        (F.col("first.offset") + 1).alias("offset"),
        F.timestamp_micros(F.unix_micros("newest") + after_seconds * 1_000_000).alias("timestamp"),
        F.lit(0).alias("timestamp_type"),
    )


def _spelled(at: Column) -> Column:
    """A moment in UTC with microseconds."""
    return F.date_format(F.to_utc_timestamp(at, F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss.SSSSSS")


def _value(date: Column) -> Column:
    return F.replace(F.lit(heartbeat_value("<date>")), F.lit("<date>"), date)


def quiet_heartbeats(snapshots: DataFrame, quiet_ms: int = QUIET_MS) -> DataFrame:
    """The heartbeats that a topic needed: sent_at and value.

    One is due `quiet_ms` after each row that no other follows within that time, and after the last
    row. `snapshots` are the valid rows, with record_ts and date."""
    times = snapshots.select(F.unix_micros("record_ts").alias("at")).distinct()
    before = with_previous(times, [], "at", F.floor(F.col("at") / _HOUR_US))
    quiet = before.filter(F.col("at") - F.col("prev_at") > quiet_ms * 1000).select(F.col("prev_at").alias("at"))
    due = quiet.union(times.agg(F.max("at").alias("at")).filter("at is not null"))
    sent_at = F.timestamp_micros(F.col("at") + quiet_ms * 1000)
    due = due.select(sent_at.alias("sent_at"), _spelled(sent_at).alias("spelled"))
    # Nanoseconds that no Date of that microsecond has make the spelling new.
    taken = snapshots.filter(F.length("date") == 30).groupBy(F.substring("date", 1, 26).alias("spelled")).agg(
        F.collect_set(F.substring("date", 27, 3)).alias("taken")
    )
    every = F.transform(F.sequence(F.lit(1), F.lit(999)), lambda n: F.lpad(n.cast("string"), 3, "0"))
    free = F.array_min(F.array_except(every, F.coalesce("taken", F.array().cast("array<string>"))))
    return due.join(taken, "spelled", "left").select("sent_at", _value(F.concat("spelled", free, F.lit("Z"))).alias("value"))


def _newest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    newest = None
    for batch in batches:
        if len(batch) and (newest is None or batch["at"].max() > newest["at"].max()):
            newest = batch.nlargest(1, "at")
    if newest is not None:
        yield newest


def send_heartbeats(
    records: DataFrame, path: str, checkpoint_dir: str, quiet_ms: int = QUIET_MS, every: str = "5 seconds"
) -> StreamingQuery:
    """Watch a live topic and write a heartbeat to the folder `path` whenever no valid record has
    arrived for `quiet_ms` by the clock. Runs until the returned query is stopped.

    The heartbeats have the columns sent_at and value. Where they are sent to the watched topic, they
    come back as records but do not count, so one quiet spell gives one heartbeat."""
    snapshots = valid_snapshots(records)
    own = (F.col("country_code") == DEFAULT_SETTINGS.sentinel_code) & (
        F.substring("date", 1, 26) == _spelled(F.col("record_ts"))
    )
    # Each task passes on its newest record only.
    newest = snapshots.filter(~own).select("topic", F.unix_micros("record_ts").alias("at")).mapInPandas(
        _newest, "topic string, at bigint"
    )

    def wait(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        if state.hasTimedOut:
            yield pd.DataFrame({"at": [state.get[0] + quiet_ms * 1000]})
            state.remove()
            return
        at = max(int(batch["at"].max()) for batch in batches)
        state.update((max(at, state.get[0]) if state.exists else at,))
        state.setTimeoutDuration(quiet_ms)

    due = newest.groupBy("topic").applyInPandasWithState(
        wait, "at bigint", "at bigint", "append", GroupStateTimeout.ProcessingTimeTimeout
    )
    sent_at = F.timestamp_micros("at")
    beats = due.select(sent_at.alias("sent_at"), _value(F.concat(_spelled(sent_at), F.lit("001Z"))).alias("value"))
    return (
        beats.writeStream.format("parquet").option("path", path).option("checkpointLocation", checkpoint_dir)
        .trigger(processingTime=every).start()
    )
