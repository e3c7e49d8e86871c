"""Run a corpus job on a folder of tables and store its result as Parquet."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from zonetag.cli import parse_setting
from zonetag.llm.jobs import JOBS
from zonetag.session import build_session
from zonetag.sources.folders import (
    check_no_path_overlap,
    check_safe_to_overwrite,
    overwrite_table,
)


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m zonetag.llm", description=__doc__)
    parser.add_argument("job", choices=JOBS)
    parser.add_argument("--tables", required=True, help="folder of the input tables")
    parser.add_argument(
        "--result", required=True, help="folder for the result; replaces an earlier one"
    )
    parser.add_argument(
        "--set", action="append", default=[], type=parse_setting, metavar="NAME=VALUE"
    )
    args = parser.parse_args(argv)

    spark = build_session(f"zonetag {args.job}")
    check_no_path_overlap(spark, [args.result], [args.tables])
    check_safe_to_overwrite(spark, args.result)
    overwrite_table(JOBS[args.job](spark, args.tables, **dict(args.set)), args.result)


if __name__ == "__main__":
    main()
