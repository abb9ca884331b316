"""Shared building blocks of the queries: the typed snapshot table and its sessions.

Every query starts from the landed topic. Decoding is the costliest step (a JSON parse per
record), so it runs once per query and its narrow typed result is written as a table that
the rest of the query reads, possibly more than once.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snaprank.operators.ranking import sorting_tasks
from snaprank.operators.records import RECORD_KEY, decode_records, valid_snapshots
from snaprank.operators.sessions import cut_sessions
from snaprank.settings import DEFAULT_SETTINGS, RankingSettings
from snaprank.sources.storage import materialize
from snaprank.sources.tables import read_feed


def snapshot_table(
    spark: SparkSession,
    base_dir: str,
    day: dt.date | None = None,
    written: bool = True,
    distinct: bool = True,
) -> DataFrame:
    """Typed rows of the valid records, one per distinct record.

    With `day`, only rows whose Date falls on that UTC day are kept, before any shuffle.
    With `written` (for plans that read the rows more than once) the rows are written once
    and read back; otherwise they stay a lazy plan for a single reader. Without
    `distinct`, exact redeliveries are left for a later shuffle to remove.
    """
    snaps = valid_snapshots(read_feed(spark, base_dir))
    if day is not None:
        snaps = snaps.filter(F.col("day") == F.lit(day))
    if distinct:
        snaps = snaps.dropDuplicates(RECORD_KEY)
    return materialize(snaps, "snapshots") if written else snaps


def decoded_table(spark: SparkSession, base_dir: str, written: bool = False) -> DataFrame:
    """Every distinct record with its error and typed fields; written once and read back
    when `written` (several readers)."""
    decoded = decode_records(read_feed(spark, base_dir)).dropDuplicates(RECORD_KEY)
    return materialize(decoded, "decoded") if written else decoded


def sessions_of(
    snapshots: DataFrame,
    settings: RankingSettings = DEFAULT_SETTINGS,
    day: dt.date | None = None,
    written: bool = True,
    tasks: Sequence[int] = (),
) -> DataFrame:
    """Session-tagged snapshot rows, once per record; written once and read back unless
    `written` is off (a single reader). Copies of a record are removed in the session
    shuffle, where they meet anyway; `tasks` may hold the number of its tasks."""
    if day is not None:
        snapshots = snapshots.filter(F.col("day") == F.lit(day))
    columns = ["topic", "partition", "offset", "record_ts", "country", "country_code",
               *settings.metrics, "date"]
    sessioned = cut_sessions(
        snapshots.select(*columns),
        gap_ms=settings.gap_ms,
        key="date",
        bucket_seconds=settings.bucket_seconds,
        dedupe_on=RECORD_KEY,
        tasks=tasks,
    )
    return materialize(sessioned, "sessions") if written else sessioned


def sessioned_table(
    spark: SparkSession,
    base_dir: str,
    settings: RankingSettings = DEFAULT_SETTINGS,
    day: dt.date | None = None,
    written: bool = True,
) -> DataFrame:
    """Session-tagged snapshot rows of the topic in `base_dir` (see sessions_of)."""
    snapshots = snapshot_table(spark, base_dir, day, distinct=False)
    # The rows are written, so this reads no more than the sizes of their files.
    tasks = sorting_tasks(spark, snapshots.count())
    return sessions_of(snapshots, settings, written=written, tasks=tasks)
