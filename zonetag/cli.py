"""Tag locations with the boundaries that contain them."""

from __future__ import annotations

import argparse
import ast
import inspect
import logging
from collections.abc import Sequence
from dataclasses import replace

from zonetag.catalog import JOBS, STREAM_JOBS
from zonetag.operators.lines import BOUNDARY_LAYOUT, POI_LAYOUT, LineLayout
from zonetag.plans.book import Book
from zonetag.plans.deliveries import validate_lines
from zonetag.plans.file_job import FileJob
from zonetag.session import build_session
from zonetag.sources.folders import (
    check_no_path_overlap,
    check_safe_to_overwrite,
    overwrite_table,
)
from zonetag.sources.text import read_numbered_lines

log = logging.getLogger("zonetag")


def main(argv: Sequence[str] | None = None) -> int:
    """Run a subcommand and return its exit code: 0 on success, 1 on invalid input."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    log.setLevel(logging.INFO)
    try:
        return options.command(options) or 0
    except ValueError as error:
        log.error("%s", error)
        return 1


def tag(options: argparse.Namespace) -> None:
    """Tag a folder of tab-delimited locations from a folder of boundaries."""
    job = FileJob(
        options.input,
        options.referenceData,
        options.output,
        options.partitions,
        options.quarantine,
        *_build_layouts(options),
    )
    tag_files = job.tag_keeping_all if options.keep_all else job.tag_by_cell
    tag_files(build_session("zonetag tag"))


def check(options: argparse.Namespace) -> int:
    """List the files that would stop a strict tagging run."""
    spark = build_session("zonetag check")
    input_dfs = (
        read_numbered_lines(spark, path)
        for path in (options.input, options.referenceData)
    )
    exit_code = 0
    for report in (
        validate_lines(*input_dfs, _build_layouts(options))
        .where("NOT accepted")
        .toLocalIterator()
    ):
        error_location = (
            f"{report.side} file {report.file_name}, line {report.first_bad_line}"
        )
        print(
            f"{error_location}: {report.first_fault} ({report.bad_lines} of {report.line_count} lines are bad)"
        )
        exit_code = 1
    return exit_code


def run(options: argparse.Namespace) -> None:
    """Run a job on the input tables and store its result as Parquet."""
    spark = build_session(f"zonetag {options.job}")
    check_no_path_overlap(spark, [options.result], [options.tables])
    check_safe_to_overwrite(spark, options.result)
    overwrite_table(
        JOBS[options.job](spark, options.tables, **dict(options.set)), options.result
    )


def watch(options: argparse.Namespace) -> None:
    """Start or resume a streaming job."""
    portfolio = Book(build_session(f"zonetag {options.stream}"), options.tables)
    check_no_path_overlap(
        portfolio.spark,
        filter(None, [options.state, options.result]),
        [options.tables, options.inbox],
    )
    job = STREAM_JOBS[options.stream](
        portfolio, options.inbox, options.state, **dict(options.set)
    )
    if options.every:
        job.start(processingTime=options.every).awaitTermination()
    else:
        job.catch_up()
    if options.result:
        overwrite_table(job.result(), options.result)


def jobs(_: argparse.Namespace) -> None:
    """List the jobs with their settings."""
    for name, job in JOBS.items():
        settings = list(inspect.signature(job).parameters.values())[2:]
        print(name, *(f"[{setting.name}={setting.default}]" for setting in settings))
        print("   ", inspect.getdoc(job).splitlines()[0])


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="zonetag", description=__doc__)
    subparsers = parser.add_subparsers(required=True)
    add_arg_by_command = {}
    for command in (tag, check, run, watch, jobs):
        subparser = subparsers.add_parser(command.__name__, help=command.__doc__)
        subparser.set_defaults(command=command)
        add_arg_by_command[command] = subparser.add_argument

    for add_arg in (add_arg_by_command[tag], add_arg_by_command[check]):
        add_arg("--input", "-input", required=True, help="folder of location files")
        add_arg(
            "--referenceData",
            "-referenceData",
            required=True,
            help="folder of boundary files",
        )
        for flag, default in [
            ("--location-geometry", POI_LAYOUT.geometry_field),
            ("--boundary-geometry", BOUNDARY_LAYOUT.geometry_field),
            ("--label", BOUNDARY_LAYOUT.label_field),
        ]:
            add_arg(
                flag,
                type=int,
                default=default,
                metavar="FIELD",
                help="from 0; by default %(default)s",
            )
    add_arg = add_arg_by_command[tag]
    add_arg(
        "--output",
        "-output",
        required=True,
        help="folder for the lines; replaces earlier ones",
    )
    add_arg(
        "--partitions",
        "-partitions",
        required=True,
        type=int,
        help="about how many grid cells",
    )
    add_arg(
        "--keep-all",
        action="store_true",
        help="write every point once, whatever the grid",
    )
    add_arg(
        "--quarantine", help="set bad lines aside in this folder instead of stopping"
    )

    for add_arg in (add_arg_by_command[run], add_arg_by_command[watch]):
        add_arg("--tables", required=True, help="folder of the input tables")
        add_arg(
            "--set",
            action="append",
            default=[],
            type=parse_setting,
            metavar="NAME=VALUE",
        )
    add_arg = add_arg_by_command[run]
    add_arg("job", choices=JOBS, metavar="JOB", help="see the jobs command")
    add_arg(
        "--result", required=True, help="folder for the result; replaces an earlier one"
    )
    add_arg = add_arg_by_command[watch]
    add_arg("stream", choices=STREAM_JOBS)
    add_arg("--inbox", required=True, help="folder with a folder for each feed")
    add_arg("--state", required=True, help="folder for the job's tables and checkpoint")
    add_arg(
        "--every",
        metavar="INTERVAL",
        help="such as '5 minutes'; without it, catch up and stop",
    )
    add_arg(
        "--result", help="folder for a copy of the job's output once it has stopped"
    )
    return parser


def _build_layouts(options: argparse.Namespace) -> tuple[LineLayout, LineLayout]:
    return (
        replace(POI_LAYOUT, geometry_field=options.location_geometry),
        replace(
            BOUNDARY_LAYOUT,
            geometry_field=options.boundary_geometry,
            label_field=options.label,
        ),
    )


def parse_setting(text: str) -> tuple[str, object]:
    """Split ``NAME=VALUE`` and parse the value as a Python literal, falling back to a string."""
    name, value = text.split("=", 1)
    try:
        return name, ast.literal_eval(value)
    except (SyntaxError, ValueError):
        return name, value
