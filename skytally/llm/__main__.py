"""Run a job on a corpus directory: ``python -m skytally.llm JOB FOLDER``."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from skytally.jobs import get_job_summary
from skytally.llm import jobs
from skytally.session import build_session

JOBS = (
    jobs.document_languages,
    jobs.near_duplicates,
    jobs.benchmark_contamination,
    jobs.license_findings,
    jobs.secret_findings,
    jobs.url_verdicts,
    jobs.source_mix,
    jobs.stored_tokens,
    jobs.formatted_chats,
    jobs.nearest_vectors,
)


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m skytally.llm")
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for job in JOBS:
        subparser = subparsers.add_parser(
            job.__name__, help=get_job_summary(job), description=job.__doc__
        )
        subparser.set_defaults(job=job)
        subparser.add_argument(
            "folder", help="the folder that holds the corpus's Parquet tables"
        )
        subparser.add_argument(
            "--output", help="a new folder for the result; else a few rows show"
        )
        subparser.add_argument(
            "--local", type=int, metavar="CORES", help="run on this machine"
        )
    arguments = parser.parse_args(argv)

    result = arguments.job(build_session(arguments.local), arguments.folder)
    if arguments.output:
        result.write.parquet(arguments.output)
    else:
        result.show()


if __name__ == "__main__":
    main()
