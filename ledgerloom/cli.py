"""Command-line interface to list and run jobs, check source freshness and find unused folders."""

import argparse
import inspect
import logging
from collections.abc import Sequence
from datetime import UTC, datetime, timedelta

from ledgerloom.catalog import get_all_jobs, get_jobs_by_sector
from ledgerloom.quality.freshness import (
    StaleSourceError,
    require_fresh,
    source_freshness,
)
from ledgerloom.session import build_session
from ledgerloom.storage.files import HadoopFileSystem
from ledgerloom.storage.scratch import temporary_copies
from ledgerloom.storage.versions import find_unreferenced_folders

log = logging.getLogger("ledgerloom")


def _parse_utc_time(text: str) -> datetime:
    if text == "now":
        return datetime.now(UTC).replace(microsecond=0, tzinfo=None)
    parsed = datetime.fromisoformat(text)
    return parsed.astimezone(UTC).replace(tzinfo=None) if parsed.tzinfo else parsed


def _parse_hours(text: str) -> timedelta:
    return timedelta(hours=float(text))


def _build_parser() -> argparse.ArgumentParser:
    common = argparse.ArgumentParser(add_help=False)
    common.add_argument("--source-dir", required=True, help="the folder of raw tables")
    common.add_argument(
        "--run-time", type=_parse_utc_time, default="now", help="ISO time, in UTC"
    )
    common.add_argument(
        "--master", help="a Spark master, if spark-submit doesn't give one"
    )

    parser = argparse.ArgumentParser(prog="ledgerloom", description=__doc__)
    subparsers = parser.add_subparsers(required=True)
    subparsers.add_parser("list", help="describe the jobs").set_defaults(
        command=_list_jobs
    )

    run = subparsers.add_parser("run", parents=[common], help="build or refresh tables")
    run.set_defaults(command=_run_jobs)
    choices = ["all", *get_jobs_by_sector(), *get_all_jobs()]
    run.add_argument(
        "names", nargs="+", choices=choices, metavar="NAME", help="job, sector or 'all'"
    )
    run.add_argument("--output-dir", required=True, help="the folder of stored tables")
    run.add_argument(
        "--lookback-days", type=int, help="how far back a refresh recomputes"
    )
    run.add_argument(
        "--full-refresh", action="store_true", help="rebuild from the whole history"
    )

    freshness = subparsers.add_parser(
        "freshness", parents=[common], help="fail if a source is stale"
    )
    freshness.set_defaults(command=_check_freshness)
    freshness.add_argument("--warn-hours", type=_parse_hours, default="12")
    freshness.add_argument("--error-hours", type=_parse_hours, default="24")

    unused = subparsers.add_parser(
        "unused", help="list the folders that no table needs any more"
    )
    unused.set_defaults(command=_list_unused)
    unused.add_argument(
        "--output-dir", required=True, help="the folder of stored tables"
    )
    unused.add_argument("--master", help="the Spark master")
    return parser


def _list_jobs(_: argparse.Namespace) -> int:
    for sector, jobs in get_jobs_by_sector().items():
        print(sector)
        for name, job in jobs.items():
            print(f"  {name:<30}{inspect.getdoc(job).splitlines()[0]}")
    return 0


def _run_jobs(arguments: argparse.Namespace) -> int:
    """Run the selected jobs. A failed job keeps its previous table and doesn't stop the others."""
    spark = build_session(arguments.master)
    sectors = {**get_jobs_by_sector(), "all": get_all_jobs()}
    selected_jobs = {
        job for name in arguments.names for job in sectors.get(name, [name])
    }
    failures = 0
    for name, job in get_all_jobs().items():
        if name not in selected_jobs:
            continue
        try:
            with temporary_copies(spark):
                job(
                    spark,
                    arguments.source_dir,
                    output_dir=arguments.output_dir,
                    run_time=arguments.run_time,
                    lookback_days=arguments.lookback_days,
                    full_refresh=arguments.full_refresh,
                )
        except Exception:
            log.exception("%s failed", name)
            failures += 1
    return 1 if failures else 0


def _list_unused(arguments: argparse.Namespace) -> int:
    root = arguments.output_dir.rstrip("/")
    fs = HadoopFileSystem(build_session(arguments.master), root)
    for versions_dir in fs.matching(root, "*/versions"):
        for folder in find_unreferenced_folders(
            fs, f"{root}/{versions_dir.partition('/')[0]}"
        ):
            print(folder)
    return 0


def _check_freshness(arguments: argparse.Namespace) -> int:
    report = source_freshness(
        build_session(arguments.master),
        arguments.source_dir,
        arguments.run_time,
        arguments.warn_hours,
        arguments.error_hours,
    )
    try:
        require_fresh(report)
    except StaleSourceError as error:
        log.error("%s", error)
        return 1
    return 0


def main(argv: Sequence[str] | None = None) -> int:
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    arguments = _build_parser().parse_args(argv)
    return arguments.command(arguments)
