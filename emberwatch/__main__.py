"""CLI entry point. Run ``python -m emberwatch`` or pass this file to ``spark-submit``."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
from collections.abc import Sequence
from dataclasses import is_dataclass, replace
from datetime import date
from typing import Any

from emberwatch.catalog import discover_jobs
from emberwatch.config import LogSource, load_config
from emberwatch.plans.engine import run_on_files, run_on_tables
from emberwatch.session import build_session
from emberwatch.sources.filesystem import list_matching_paths
from emberwatch.sources.store import publish
from emberwatch.sources.versions import list_superseded_folders
from emberwatch.streaming.folders import start_log_folders


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        prog="emberwatch", description="Security-log analytics on Apache Spark."
    )
    subparsers = parser.add_subparsers(required=True)

    run_parser = subparsers.add_parser(
        "run", help="parse the log sources, run all detectors and write the reports"
    )
    run_parser.add_argument(
        "--config", help="a YAML or JSON file; without one the defaults apply"
    )
    run_parser.add_argument("--output", required=True, help="the folder to write to")
    inputs = run_parser.add_mutually_exclusive_group()
    inputs.add_argument(
        "--data", help="read the tables in this folder instead of the configured files"
    )
    inputs.add_argument(
        "--log",
        nargs=2,
        action="append",
        default=[],
        metavar=("TYPE", "PATH"),
        help="one more source",
    )
    run_parser.set_defaults(command=_run_pipeline)

    job_parser = subparsers.add_parser(
        "job", help="run one job over the input tables and store its result"
    )
    job_parser.add_argument("name", choices=discover_jobs(), metavar="NAME")
    job_parser.add_argument(
        "--data", required=True, help="the folder that holds the input tables"
    )
    job_parser.add_argument("--output", required=True, help="the folder to write to")
    job_parser.add_argument(
        "--set",
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="one of the job's settings",
    )
    job_parser.set_defaults(command=_run_job)

    watch_parser = subparsers.add_parser(
        "watch",
        help="turn the files in the configured folders into events as they land",
    )
    watch_parser.add_argument(
        "--config", required=True, help="a YAML or JSON file that names the sources"
    )
    watch_parser.add_argument(
        "--output", required=True, help="the folder to write to, and to resume from"
    )
    watch_parser.add_argument(
        "--every",
        help="how often to look, such as '30 seconds'; without it, catch up and stop",
    )
    watch_parser.set_defaults(command=_watch_log_folders)

    superseded_parser = subparsers.add_parser(
        "superseded", help="list the folders of an output that nothing reads any more"
    )
    superseded_parser.add_argument(
        "--output", required=True, help="the folder that a run or job wrote to"
    )
    superseded_parser.set_defaults(command=_list_superseded)

    subparsers.add_parser("jobs", help="list the jobs").set_defaults(command=_list_jobs)

    options = parser.parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    options.command(options)


def _run_pipeline(options: argparse.Namespace) -> None:
    config = load_config(options.config)
    if options.data:
        result = run_on_tables(build_session(), options.data, config, options.output)
    else:
        sources = [
            *config.sources,
            *(LogSource(path, log_type, path) for log_type, path in options.log),
        ]
        result = run_on_files(
            build_session(), replace(config, sources=sources), options.output
        )
    result.metrics.orderBy("source_name").show(1000, truncate=False)
    for name, report in result.reports.items():
        print(f"The {name} report is in {report.folder}")


def _watch_log_folders(options: argparse.Namespace) -> None:
    start_log_folders(
        build_session(), options.config, options.output.rstrip("/"), options.every
    ).finish()


def _list_superseded(options: argparse.Namespace) -> None:
    spark = build_session()
    for index_path in list_matching_paths(spark, f"{options.output}/*/_index"):
        for folder in list_superseded_folders(
            spark, index_path.removesuffix("/_index")
        ):
            print(folder)


def _run_job(options: argparse.Namespace) -> None:
    job = discover_jobs()[options.name]
    defaults = {
        name: param.default
        for name, param in list(inspect.signature(job).parameters.items())[2:]
    }
    settings = {"output_dir": options.output} if "output_dir" in defaults else {}
    for name, _, raw_value in (assignment.partition("=") for assignment in options.set):
        if name not in defaults:
            raise SystemExit(
                f"{options.name} has no setting {name!r}; it has {', '.join(defaults) or 'none'}."
            )
        settings[name] = _parse_setting(raw_value, defaults[name])
    publish(
        job(build_session(), options.data, **settings), f"{options.output}/result"
    ).show()


def _parse_setting(raw_value: str, default: Any) -> Any:
    """Parse a CLI setting as an ISO date or datetime if its default is one, otherwise as JSON or plain text."""
    if isinstance(default, date):
        return type(default).fromisoformat(raw_value)
    try:
        value = json.loads(raw_value)
    except json.JSONDecodeError:
        return raw_value
    return replace(default, **value) if is_dataclass(default) else value


def _list_jobs(_: argparse.Namespace) -> None:
    for name, job in discover_jobs().items():
        print(f"{name}: {inspect.getdoc(job).splitlines()[0]}")


if __name__ == "__main__":
    main()
