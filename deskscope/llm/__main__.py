"""CLI entry point for the corpus jobs: ``python -m deskscope.llm <job> --data-dir <folder>``."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from deskscope import cli
from deskscope.llm import jobs


def main(argv: Sequence[str] | None = None) -> None:
    """Run one corpus job, and show or save its result."""
    jobs_by_name = cli.jobs_in(jobs)
    parser = argparse.ArgumentParser(
        prog="deskscope.llm", description=f"The corpus jobs: {', '.join(jobs_by_name)}"
    )
    cli.add_job_arguments(parser, jobs_by_name)
    cli.run_job(jobs_by_name, parser.parse_args(argv))


if __name__ == "__main__":
    main()
