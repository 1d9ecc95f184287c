"""Run one batch job from the command line and save its result as Parquet.

    python -m climgap <job> <input folder> <output folder>

The input folder holds the line tables (``station_lines.parquet``,
``reading_lines.parquet``, ``joined_lines.parquet``). Intermediate files go
under the session's ``spark.checkpoint.dir``, which must be set.

The four stages also run one by one on plain text files:

    python -m climgap stage-join <station list> <yearly file>... <output folder>
    python -m climgap stage-means|stage-extremes|stage-sort <output of the stage before> <output folder>
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from climgap.jobs import BATCH_JOBS, STAGE_COMMANDS


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="climgap", description=__doc__.splitlines()[0])
    parser.add_argument("job", choices=sorted([*BATCH_JOBS, *STAGE_COMMANDS]))
    parser.add_argument("paths", nargs="+", help="inputs, then the output folder")
    args = parser.parse_args(argv)
    if len(args.paths) < 3 if args.job == "stage-join" else len(args.paths) != 2:
        parser.error(f"wrong number of paths for {args.job}")
    spark = SparkSession.builder.appName(f"climgap {args.job}").getOrCreate()
    if args.job in STAGE_COMMANDS:
        STAGE_COMMANDS[args.job](spark, *args.paths)
    else:
        source, out = args.paths
        BATCH_JOBS[args.job](spark, source).write.mode("errorifexists").parquet(out)


if __name__ == "__main__":
    main()
