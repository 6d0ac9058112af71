"""Command line: ``python -m tickpanel build|score|build-csv|score-csv ...``.

build  -i TABLES -o OUTPUT -s START -e END [--resume]
       Build the feature table from the bar and daily risk files of TABLES
       whose name date lies in [START, END] and write it to OUTPUT by date.
       With --resume, in stages: after a stop the same command goes on from
       the last finished one, and OUTPUT changes in one step at the end.
score  -i FEATURES -p TREES -o OUTPUT -s START -e END [--single-file]
       Score the stored feature rows with trade_date in [START, END], print
       the weighted R² and write the predictions to OUTPUT as CSV.
build-csv  -i FOLDER -m MODELS -o OUTPUT -s START -e END
       As build, from dated CSV files in FOLDER/intraday_data and FOLDER/daily_data
       and the regime models of MODELS, to one CSV file per date.
score-csv  -i FEATURES -p TREES -o OUTPUT -s START -e END
       As score, from the files that build-csv writes.

Dates are YYYY-MM-DD; every option shown without brackets is required.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from tickpanel.plans import modes
from tickpanel.plans.resume import resume_build
from tickpanel.sources.tables import parse_day


def _day(value: str):
    try:
        return parse_day(value)
    except ValueError as e:
        raise argparse.ArgumentTypeError(str(e)) from None


def parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="python -m tickpanel", description=__doc__.splitlines()[0])
    sub = p.add_subparsers(dest="mode", required=True)
    b = sub.add_parser("build", help="mode 1: build the feature table")
    s = sub.add_parser("score", help="mode 2: score stored feature rows")
    bc = sub.add_parser("build-csv", help="mode 1 on folders of dated CSV files")
    sc = sub.add_parser("score-csv", help="mode 2 on dated feature files")
    for q in (b, s, bc, sc):
        q.add_argument("-i", "--input", required=True)
        q.add_argument("-o", "--output", required=True)
        q.add_argument("-s", "--start", required=True, type=_day)
        q.add_argument("-e", "--end", required=True, type=_day)
    for q in (s, sc):
        q.add_argument("-p", "--trees", required=True, help="tree table (Parquet)")
    b.add_argument("--resume", action="store_true", help="build in stages, going on after a stop")
    bc.add_argument("-m", "--models", required=True, help="regime model table (Parquet)")
    s.add_argument("--single-file", action="store_true", help="write the predictions as one file")
    return p


def main(argv: list[str] | None = None) -> int:
    args = parser().parse_args(argv)
    if args.start > args.end:
        raise SystemExit("start must not be after end")
    spark = SparkSession.builder.appName(f"tickpanel-{args.mode}").getOrCreate()
    if args.mode == "build" and args.resume:
        resume_build(spark, args.input, args.output, args.start, args.end)
        print(f"feature table complete in {args.output}")
    elif args.mode == "build":
        modes.build(spark, args.input, args.output, args.start, args.end)
        print(f"feature table written to {args.output}")
    elif args.mode == "build-csv":
        modes.build_csv(spark, args.input, args.models, args.output, args.start, args.end)
        print(f"feature files written to {args.output}")
    elif args.mode == "score-csv":
        print(modes.score_csv(spark, args.input, args.trees, args.output, args.start, args.end))
    else:
        rep = modes.score(spark, args.input, args.trees, args.output, args.start, args.end, args.single_file)
        print(rep)
    return 0


if __name__ == "__main__":
    sys.exit(main())
