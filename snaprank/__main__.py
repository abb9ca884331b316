"""Command line: run the ranking report as a batch job or as a stream.

    python -m snaprank report --as-of 2020-12-21T10:39:56Z --input /data/landed --output /data/out
    python -m snaprank stream --as-of 2020-12-21T10:39:56Z --input /data/topic --output /data/report \
        --checkpoint /data/report_checkpoint

`report` reads `<input>/feed_records.parquet` and writes `<output>/report` and
`<output>/rejects`; `stream` processes what `--input` holds now, writes to `--output` and
stops, resuming from `--checkpoint` on the next call. Without --as-of the day filter is
off (all Date keys); with --live, the day moves on with the records. With --every the stream
keeps running, with a micro-batch at that interval, and prints the row counts after each one.
With --servers, --input and --output name topics.
"""

from __future__ import annotations

import argparse
import json

from pyspark.sql import SparkSession

from snaprank.plans.reports import ALL_DAYS_COLUMNS, as_of_day, run_report
from snaprank.sources.tables import from_kafka, kafka_sink_options, kafka_source_options
from snaprank.streaming.reports import run_report_stream


def main(argv: list[str] | None = None) -> dict:
    parser = argparse.ArgumentParser(prog="snaprank")
    parser.add_argument("mode", choices=["report", "stream"])
    parser.add_argument("--as-of", dest="as_of")
    parser.add_argument("--input", required=True)
    parser.add_argument("--output", required=True)
    parser.add_argument("--checkpoint")
    parser.add_argument("--rejects", help="folder for the invalid records of a stream")
    parser.add_argument("--live", action="store_true", help="report each day as its records arrive")
    parser.add_argument("--every", help="keep a stream running, such as '30 seconds'")
    parser.add_argument("--servers", help="Kafka servers of the topics that a stream reads and writes")
    parser.add_argument("--strict", action="store_true", help="stop at the first invalid record instead of setting it aside")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName("snaprank").getOrCreate()
    if args.mode == "report":
        day = as_of_day(args.as_of) if args.as_of else None
        columns = ("key", "value") if day else ALL_DAYS_COLUMNS
        counts = run_report(spark, args.input, args.output, day=day, columns=columns, strict=args.strict)
    else:
        if not args.checkpoint:
            parser.error("stream needs --checkpoint")
        source, sink = args.input, args.output
        if args.servers:
            topic = spark.readStream.format("kafka").options(**kafka_source_options(args.servers, source))
            source, sink = from_kafka(topic.load()), kafka_sink_options(args.servers, sink)
        run = run_report_stream(
            spark, source, sink, args.checkpoint, args.as_of,
            all_days=args.as_of is None and not args.live,
            live=args.live,
            rejects_dir=args.rejects,
            trigger={"processingTime": args.every} if args.every else None,
            publish=(lambda totals: print(json.dumps(totals), flush=True)) if args.every else None,
            strict=args.strict,
        )
        counts = run.counts
    print(json.dumps(counts))
    return counts


if __name__ == "__main__":
    main()
