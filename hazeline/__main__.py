"""Run jobs by name, with ``python -m hazeline`` or through ``spark-submit``."""

import argparse
import logging
import sys
from collections.abc import Sequence
from datetime import UTC, datetime

from hazeline.jobs.exports import map_database_export
from hazeline.jobs.runner import JOBS, run_named_jobs
from hazeline.runtime import session_builder
from hazeline.settings import DEFAULTS, Settings


def main(argv: Sequence[str] | None = None) -> int:
    """Run the requested jobs and print a status line for each. Return exit code 1 if any job failed."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    try:
        settings = Settings(
            warehouse=args.warehouse,
            schema=args.schema,
            tables=dict(args.table),
            sources=dict(args.source),
            clock=args.clock or datetime.now(UTC),
            smoke_retention_hours=args.smoke_retention_hours,
            published=args.published,
            exports=args.export,
            environment=args.environment,
        )
    except ValueError as error:
        parser.error(str(error))
    logging.basicConfig(format="%(asctime)s %(levelname)-7s %(message)s")
    logging.getLogger("hazeline").setLevel(
        logging.WARNING if args.quiet else logging.INFO
    )

    job_names = list(JOBS) if "all" in args.jobs else args.jobs
    spark = session_builder().getOrCreate()
    results = run_named_jobs(spark, args.data, settings, job_names).collect()
    for job, outcome, row_count in results:
        print(
            f"{job}: {outcome}"
            if row_count is None
            else f"{job}: {outcome}, {row_count} rows"
        )
    if args.export:
        for table in map_database_export(spark, args.data, settings).collect():
            print(f"{table.table_name}: exported, {table.row_count} rows")
    return int(any(row.outcome != "ok" for row in results))


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="hazeline", description="Load wildfire, smoke and air-quality feeds."
    )
    add = parser.add_argument
    key_value_options = {"type": _parse_key_value, "action": "append", "default": []}
    add(
        "jobs",
        nargs="+",
        choices=["all", *JOBS],
        metavar="JOB",
        help=f"all, or any of: {', '.join(JOBS)}",
    )
    add("--data", required=True, help="folder of the input tables")
    add("--warehouse", required=True, help="folder of the output tables")
    add(
        "--schema",
        default=DEFAULTS.schema,
        help="subfolder of the warehouse (default: %(default)s)",
    )
    add(
        "--source",
        metavar="TABLE=PATH",
        help="read an input table from elsewhere",
        **key_value_options,
    )
    add(
        "--table",
        metavar="TABLE=NAME",
        help="give an output table another name",
        **key_value_options,
    )
    add(
        "--clock",
        type=datetime.fromisoformat,
        help="the moment that decides what is current (default: now)",
    )
    add(
        "--smoke-retention-hours",
        type=float,
        default=DEFAULTS.smoke_retention_hours,
        metavar="HOURS",
    )
    add(
        "--published",
        metavar="FOLDER",
        help="where the map fetches its documents (default: in the warehouse)",
    )
    add(
        "--export",
        metavar="FOLDER",
        help="afterwards, write bulk-load files for the map's database there",
    )
    add(
        "--environment",
        default=DEFAULTS.environment,
        help="label on monitoring records",
    )
    add("--quiet", action="store_true", help="log only warnings and errors")
    return parser


def _parse_key_value(text: str) -> tuple[str, str]:
    name, _, value = text.partition("=")
    if not value:
        raise argparse.ArgumentTypeError(f"{text!r} is not of the form NAME=VALUE")
    return name, value


if __name__ == "__main__":
    sys.exit(main())
