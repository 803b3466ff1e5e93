"""Command line for the dataflow jobs: ``python -m examlake <command> ...`` or a spark-submit script.

Commands:

* ``ingest SRC DST``: convert a directory of ``;``-delimited files with headers to Parquet.
* ``refresh LAKE_ROOT MANIFEST``: run (or resume) the whole dataflow over the files delivered in
  ``LAKE_ROOT/landing``, with the delivery manifest stored as Parquet at ``MANIFEST``; prints the state profile.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from examlake.plans.ingest import ingest
from examlake.plans.refresh import refresh_landing_zone
from examlake.sources.files import read_parquet
from examlake.sources.lake import Lake


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="examlake", description=__doc__.splitlines()[0])
    commands = parser.add_subparsers(dest="command", required=True)
    convert = commands.add_parser("ingest", help="convert delimited files to Parquet")
    convert.add_argument("src")
    convert.add_argument("dst")
    convert.add_argument("--encoding", default="UTF-8")
    whole = commands.add_parser("refresh", help="run or resume the whole dataflow")
    whole.add_argument("lake_root")
    whole.add_argument("manifest")
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"examlake-{args.command}").getOrCreate()
    if args.command == "ingest":
        rows = ingest(spark, args.src, args.dst, encoding=args.encoding).count()
        print(f"wrote {rows} rows to {args.dst}")
    else:
        datasets = refresh_landing_zone(spark, Lake.under(args.lake_root), read_parquet(spark, args.manifest))
        datasets["state_profile"].orderBy("SG_UF_PROVA").show(100, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
