"""Command line: run the main jobs against a folder of tables.

    python -m roadlens report   --data DIR --out DIR
    python -m roadlens ingest   --data DIR --out DIR
    python -m roadlens monitor  --data DIR --feed FEED_DIR --out DIR --checkpoint DIR [--drain]
    python -m roadlens score    --data DIR --feed FEED_DIR --out DIR --checkpoint DIR [--drain]

``--master`` picks the Spark master (default: the one from spark-submit or
``local[*]``). Streams run until stopped unless ``--drain`` is given, which
processes what is in the feed folder and exits.
"""

from __future__ import annotations

import argparse

from roadlens.plans import batch, ingest, regression
from roadlens.session import build_session
from roadlens.sources.feed import feed_stream
from roadlens.sources.tables import read_reading_lines, read_segments
from roadlens.streaming import feeds, monitor


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="roadlens", description=__doc__.splitlines()[0])
    parser.add_argument("job", choices=["report", "ingest", "monitor", "score"])
    parser.add_argument("--data", required=True, help="folder holding the <table>.parquet tables")
    parser.add_argument("--out", required=True, help="output folder")
    parser.add_argument("--feed", help="landing folder of feed message files")
    parser.add_argument("--checkpoint", help="checkpoint folder of a stream")
    parser.add_argument("--drain", action="store_true", help="process the feed folder once and stop")
    parser.add_argument("--master", default=None)
    args = parser.parse_args(argv)

    spark = build_session(args.master) if args.master else build_session()
    trigger = {"availableNow": True} if args.drain else None
    if args.job == "report":
        for level, path in batch.write_traffic_report(spark, args.data, args.out).items():
            print(f"{level}: {path}")
    elif args.job == "ingest":
        typed, quarantine = ingest.load_reading_lines(read_reading_lines(spark, args.data), args.out)
        print(f"typed: {typed}\nquarantine: {quarantine}")
    elif args.job == "monitor":
        query = monitor.start_monitor(
            feed_stream(spark, args.feed), read_segments(spark, args.data), args.out, args.checkpoint, trigger=trigger
        )
        query.awaitTermination()
    elif args.job == "score":
        model = regression.train(spark, args.data, f"{args.out}/model")
        regression.coefficients(spark, model, list(regression.LABEL_WEIGHTS)).show()
        query = feeds.start_scoring(feed_stream(spark, args.feed), model, f"{args.out}/scored", args.checkpoint, trigger)
        query.awaitTermination()


if __name__ == "__main__":
    main()
