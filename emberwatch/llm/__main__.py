"""The command line: ``python -m emberwatch.llm JOB --data TABLES --output FOLDER``."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Callable, Sequence

from emberwatch.llm import jobs
from emberwatch.session import build_session
from emberwatch.sources.store import publish


def discover_corpus_jobs() -> dict[str, Callable]:
    """The functions in ``jobs`` that take a session and a data folder, by name."""
    return {
        name: function
        for name, function in inspect.getmembers(jobs, inspect.isfunction)
        if function.__module__ == jobs.__name__
        and "data_dir" in inspect.signature(function).parameters
    }


def main(arguments: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        prog="emberwatch.llm", description="Apply one corpus operator to whole tables."
    )
    parser.add_argument("job", choices=discover_corpus_jobs())
    parser.add_argument("--data", required=True, help="the folder of input tables")
    parser.add_argument(
        "--output", required=True, help="the folder for the result and any archives"
    )
    options = parser.parse_args(arguments)

    job = discover_corpus_jobs()[options.job]
    settings = (
        {"output_dir": options.output}
        if "output_dir" in inspect.signature(job).parameters
        else {}
    )
    publish(
        job(build_session(), options.data, **settings), f"{options.output}/result"
    ).show()


if __name__ == "__main__":
    main()
