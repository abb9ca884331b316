"""Readers for the landed tables and topic records.

The input topic is landed as a table with Kafka's record columns. The same column shape is
produced from a live Kafka subscription by `from_kafka`, so every job downstream is written
once for both.
"""

from __future__ import annotations

import json
import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snaprank.sources.storage import is_folder

FEED_SCHEMA = (
    "key STRING, value STRING, topic STRING, partition INT, offset BIGINT, "
    "timestamp TIMESTAMP, timestamp_type INT"
)
PAGES_SCHEMA = (
    "fetch_id BIGINT, fetched_at TIMESTAMP, http_status INT, latency_ms INT, body STRING"
)
AREA_CODES_SCHEMA = "code STRING, name STRING, slug STRING, region STRING, active BOOLEAN"
APP_RUNS_SCHEMA = (
    "run_id BIGINT, application_id STRING, started_at TIMESTAMP, stopped_at TIMESTAMP, "
    "input_topic STRING, output_topic STRING, clean_start BOOLEAN, exit_reason STRING"
)

SCHEMAS = {
    "feed_records": FEED_SCHEMA,
    "summary_pages": PAGES_SCHEMA,
    "area_codes": AREA_CODES_SCHEMA,
    "app_runs": APP_RUNS_SCHEMA,
}


def table_path(base_dir: str, name: str) -> str:
    """Location of a landed table `name` inside `base_dir`."""
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one landed parquet table with its fixed schema (no inference)."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(base_dir, name))


def _spread(df: DataFrame, by: list[str], partitions: int | None) -> DataFrame:
    return df.repartition(partitions, *by) if partitions else df


def read_feed(spark: SparkSession, base_dir: str, partitions: int | None = None) -> DataFrame:
    """The landed topic. Give `partitions` to spread the rows of few large files over so many
    tasks before they are decoded; that shuffles every raw value."""
    feed = read_table(spark, base_dir, "feed_records")
    return _spread(feed, ["topic", "partition", "offset"], partitions)


def read_pages(spark: SparkSession, base_dir: str, partitions: int | None = None) -> DataFrame:
    """The landed summary responses, spread over `partitions` tasks if given."""
    return _spread(read_table(spark, base_dir, "summary_pages"), ["fetch_id"], partitions)


def read_stream(
    spark: SparkSession, path: str, schema: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Read a landed table as a stream of files.

    `path` may be a folder that receives new parquet files or one parquet file; a single
    file is read through its folder with a file-name filter, since a streaming file source
    watches folders.
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if path.endswith(".parquet") and not is_folder(spark, path):
        folder, name = posixpath.split(path)
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(path)


def stream_source(
    spark: SparkSession, source: str | DataFrame, schema: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """A streaming DataFrame of landed records: `source` is either a folder or parquet file
    to watch, or a streaming DataFrame already in the landed shape (for example
    `from_kafka(spark.readStream.format("kafka").options(**kafka_source_options(...)).load())`)."""
    if isinstance(source, DataFrame):
        return source
    return read_stream(spark, source, schema, max_files_per_trigger)


def offsets_behind(feed: DataFrame) -> dict[str, dict[str, int]]:
    """The first offset behind landed records, per topic and partition."""
    ends = feed.groupBy("topic", "partition").agg((F.max("offset") + 1).alias("next")).collect()
    offsets: dict[str, dict[str, int]] = {}
    for row in ends:
        offsets.setdefault(row.topic, {})[str(row.partition)] = row.next
    return offsets


def from_offsets(records: DataFrame, offsets: dict[str, dict[str, int]]) -> DataFrame:
    """The records from the given offsets on, and all of partitions that are not named."""
    named = [(f"{topic}/{part}", at) for topic, parts in offsets.items() for part, at in parts.items()]
    if not named:
        return records
    start = F.create_map(*[F.lit(value) for pair in named for value in pair])
    start = F.try_element_at(start, F.concat_ws("/", "topic", "partition"))
    return records.filter(start.isNull() | (F.col("offset") >= start))


def kafka_source_options(
    bootstrap_servers: str, topic: str, offsets: dict[str, dict[str, int]] | None = None
) -> dict[str, str]:
    """Options for `spark.readStream.format("kafka")` that read a topic from the start, or from the
    given offsets of all its partitions (see `offsets_behind`)."""
    return {
        "kafka.bootstrap.servers": bootstrap_servers,
        "subscribe": topic,
        "startingOffsets": json.dumps(offsets) if offsets else "earliest",
        "failOnDataLoss": "true",
    }


def from_kafka(raw: DataFrame) -> DataFrame:
    """Turn the Kafka source's columns into the landed topic shape (string key and value)."""
    return raw.select(
        F.col("key").cast("string").alias("key"),
        F.col("value").cast("string").alias("value"),
        "topic",
        "partition",
        "offset",
        "timestamp",
        F.col("timestampType").alias("timestamp_type"),
    )


def kafka_sink_options(bootstrap_servers: str, topic: str) -> dict[str, str]:
    """Options for writing key/value report records to a Kafka topic."""
    return {"kafka.bootstrap.servers": bootstrap_servers, "topic": topic}
