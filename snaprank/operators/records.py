"""Decode topic records into typed area snapshots and give each record its first error.

A record's value is `{"schema": ..., "payload": {...}}`; only `payload` is read. Checks, in
the order they are applied (the first failing one is the record's error):

- `null_value`: the value is null (a tombstone).
- `bad_json`: the value is not a JSON object (truncated, a top-level array, a scalar).
- `no_payload`: no member `payload` holding an object.
- `missing_field`: Country, CountryCode, Slug, Date or a figure is absent under its exact,
  case-sensitive name, or Country, CountryCode or Slug is null.
- `bad_metric`: a figure is null, not a number, or outside the signed 32-bit range after
  truncation toward zero. Quoted numbers count: "23" is 23 and 1.9 is 1.
- `bad_date`: Date is not `yyyy-MM-ddTHH:mm:ss[.f{1,9}]Z` or names no real instant.

A number in a string field becomes its text; for a repeated JSON key the last one wins;
other members are ignored.

Everything runs as built-in column expressions: one JSON parse of the value, two of the
(small) payload. Records are projected to narrow typed rows before any shuffle, so the raw
value (which can carry kilobytes of extra members) never crosses the network unless the
rejects table asks for it.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from snaprank.functions.instants import date_string_day, parse_instant
from snaprank.settings import FIGURES

STRING_FIELDS: tuple[tuple[str, str], ...] = (
    ("Country", "country"),
    ("CountryCode", "country_code"),
    ("Slug", "slug"),
)
REQUIRED_MEMBERS = [m for m, _ in STRING_FIELDS] + [m for m, _ in FIGURES] + ["Date"]

# Strict JSON: no single quotes and no NaN/Infinity literals.
_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
# A value is read as the first of two elements of an array. The second is known, so text after the
# object shows, also where it closes the array early.
_ENVELOPE_DDL = "ARRAY<STRUCT<payload: STRING>>"
# A string that holds JSON text reads like an object. One more character at its start tells them apart.
_TEXT_PAYLOAD = r'"payload"\s*:\s*"'
# Every member is read as text, so quoted numbers, decimals and nulls can be told apart.
_PAYLOAD_DDL = ", ".join(f"`{m}` STRING" for m in REQUIRED_MEMBERS)

# Text of a number: optional sign, digits with an optional fraction, optional exponent.
NUMBER_PATTERN = r"^[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\z"
INT_MIN, INT_MAX = -(2**31), 2**31 - 1

RECORD_KEY = ["topic", "partition", "offset"]
SNAPSHOT_COLUMNS = [
    "topic",
    "partition",
    "offset",
    "record_ts",
    "country",
    "country_code",
    "slug",
    *[c for _, c in FIGURES],
    "date",
]


def figure_value(text: Column) -> Column:
    """Whole-number value of a figure's text, truncated toward zero; null if not numeric.

    The result is a long, so values beyond 32 bits are still visible to the range check.
    """
    # The decimal cast rounds, so digits beyond its scale are cut first.
    short = F.regexp_replace(text, r"(\.\d{18})\d+", "$1")
    exact = short.try_cast("decimal(38,18)").try_cast("bigint")
    return F.when(text.rlike(NUMBER_PATTERN), exact)


def _all(conds: list[Column]) -> Column:
    return reduce(lambda a, b: a & b, conds)


def _any(conds: list[Column]) -> Column:
    return reduce(lambda a, b: a | b, conds)


def check_payload(
    df: DataFrame, payload: str, earlier_checks: list[tuple[str, str]] = ()
) -> DataFrame:
    """Type and check the payload object held as JSON text in column `payload`.

    Adds the ten payload fields (figures as INT, null unless valid), date, instant (the Date
    as a timestamp), error and day (UTC date of a valid Date), and drops `payload` and
    helper columns starting with `_`. `earlier_checks` are (boolean column, error) pairs
    tested before the payload's own checks: no_payload, missing_field, bad_metric, bad_date.
    """
    keep = [c for c in df.columns if c != payload]
    parsed = df.select(
        *keep,
        F.json_object_keys(payload).alias("_keys"),
        F.from_json(payload, _PAYLOAD_DDL, _JSON_OPTIONS).alias("_p"),
    )
    member = {m: F.col(f"_p.`{m}`") for m in REQUIRED_MEMBERS}
    # Figures as longs and the shape checks, each computed once per record.
    checked = parsed.select(
        *keep,
        "_keys",
        *[member[m].alias(col) for m, col in STRING_FIELDS],
        member["Date"].alias("date"),
        *[figure_value(member[m]).alias(f"_v_{col}") for m, col in FIGURES],
        parse_instant(member["Date"]).alias("instant"),
        F.array_except(F.array(*[F.lit(m) for m in REQUIRED_MEMBERS]), F.col("_keys")).alias(
            "_absent"
        ),
    )
    values = {col: F.col(f"_v_{col}") for _, col in FIGURES}
    missing = (F.size("_absent") > 0) | _any([F.col(col).isNull() for _, col in STRING_FIELDS])
    metric_ok = _all(
        [F.coalesce(v.between(INT_MIN, INT_MAX), F.lit(False)) for v in values.values()]
    )
    error = None
    for cond, label in [*earlier_checks, ("_no_payload", "no_payload")]:
        test = F.col("_keys").isNull() if cond == "_no_payload" else F.col(cond)
        error = F.when(test, label) if error is None else error.when(test, label)
    error = (
        error.when(missing, "missing_field")
        .when(~metric_ok, "bad_metric")
        .when(F.col("instant").isNull(), "bad_date")
    )
    out_cols = [c for c in checked.columns if not c.startswith("_")]
    record = F.struct(
        *[F.col(c) for c in out_cols],
        *[_as_int(v).alias(col) for col, v in values.items()],
        error.alias("error"),
    )
    # The record struct is unpacked through a one-element generator. Later filters (on
    # error or day) then stay above the parse instead of being pushed below it, where the
    # optimizer would inline a copy of the JSON parse for every column they read.
    unpacked = checked.select(F.inline(F.array(record)))
    return unpacked.withColumn(
        "day", F.when(F.col("error").isNull(), date_string_day(F.col("date")))
    )


def decode_records(
    records: DataFrame, keep_value: bool = False, extra: Sequence[str] = ()
) -> DataFrame:
    """Decode every stored record (copies included) into typed columns plus `error`.

    Output: topic, partition, offset, record_ts, the ten payload fields (figures as INT,
    null unless valid), date, instant (the Date as a timestamp), error (null for a valid
    record) and day (UTC date of the Date). With keep_value, the raw value is kept as well,
    and so are the `extra` columns.
    """
    passthrough = [F.col(c) for c in RECORD_KEY] + [F.col("timestamp").alias("record_ts")]
    if keep_value:
        passthrough.append(F.col("value"))
    passthrough += [F.col(c) for c in extra]
    mark = F.xxhash64("value").cast("string")
    marked = F.regexp_replace("value", _TEXT_PAYLOAD, "$0!")
    listed = F.concat(F.lit("["), marked, F.lit(',{"payload":"'), mark, F.lit('"}]'))
    env = records.select(
        *passthrough,
        F.col("value").isNull().alias("_is_null"),
        mark.alias("_mark"),
        F.from_json(listed, _ENVELOPE_DDL, _JSON_OPTIONS).alias("_env"),
    )
    first, second = (F.get("_env", F.lit(i)) for i in (0, 1))
    whole = (F.size("_env") == 2) & first.isNotNull() & (second["payload"] == F.col("_mark"))
    envelope = env.select(
        *[c for c in env.columns if c not in ("_env", "_mark")],
        F.coalesce(~whole, F.lit(True)).alias("_bad_json"),
        first["payload"].alias("_payload"),
    )
    return check_payload(
        envelope, "_payload", [("_is_null", "null_value"), ("_bad_json", "bad_json")]
    )


def _as_int(v: Column) -> Column:
    return F.when(v.between(INT_MIN, INT_MAX), v.cast("int"))


def validate_records(records: DataFrame) -> DataFrame:
    """One row per distinct (topic, partition, offset): its first error, or null if valid.

    Exact redeliveries (equal rows under one topic, partition and offset) count once.
    """
    return (
        decode_records(records)
        .select(*RECORD_KEY, "error")
        .dropDuplicates(RECORD_KEY)
    )


def valid_snapshots(records: DataFrame) -> DataFrame:
    """Typed snapshot rows of the valid records, copies of one record not yet removed.

    Jobs that shuffle these rows anyway remove exact redeliveries there (see
    `distinct_snapshots` and `operators.sessions.cut_sessions`).
    """
    return (
        decode_records(records)
        .filter(F.col("error").isNull())
        .select(*SNAPSHOT_COLUMNS, "instant", "day")
    )


def distinct_snapshots(records: DataFrame) -> DataFrame:
    """One typed snapshot row per distinct valid (topic, partition, offset)."""
    return valid_snapshots(records).dropDuplicates(RECORD_KEY)


def rejected_records(records: DataFrame) -> DataFrame:
    """The records validation sets aside, once each, with their raw value and error."""
    return (
        decode_records(records, keep_value=True)
        .filter(F.col("error").isNotNull())
        .select(*RECORD_KEY, F.col("record_ts").alias("timestamp"), "value", "error")
        .dropDuplicates(RECORD_KEY)
    )
