"""Run a corpus processing plan on a directory of tables: ``python -m ballotry.llm --help``."""

from __future__ import annotations

import inspect
from argparse import ArgumentParser
from collections.abc import Sequence

from pyspark.sql import SparkSession

from ballotry.llm import plans
from ballotry.session import build_session

PLANS = (
    plans.quality_scores,
    plans.simhash_duplicates,
    plans.embedding_duplicates,
    plans.repeated_passages,
    plans.benchmark_contamination,
    plans.secret_findings,
    plans.personal_data_findings,
    plans.curriculum_mix,
    plans.token_files,
    plans.archive_index,
)


def main(argv: Sequence[str] | None = None) -> None:
    parser = ArgumentParser(
        prog="ballotry.llm", description="Prepare a text corpus for training."
    )
    subparsers = parser.add_subparsers(required=True, metavar="PLAN")
    for plan in PLANS:
        subparser = subparsers.add_parser(
            plan.__name__, help=plan.__doc__, description=plan.__doc__
        )
        subparser.set_defaults(plan=plan)
        subparser.add_argument(
            "--data", dest="data_dir", required=True, help="a folder of <table>.parquet"
        )
        subparser.add_argument(
            "--output",
            help="a new folder for the whole result; without it the first rows are shown",
        )
        if "work_dir" in inspect.signature(plan).parameters:
            subparser.add_argument(
                "--work",
                dest="work_dir",
                help="a new folder in which to keep the written files",
            )
    options = vars(parser.parse_args(argv))
    plan = options.pop("plan")
    output_dir = options.pop("output")
    result = plan(
        SparkSession.getActiveSession() or build_session("ballotry-corpus"), **options
    )
    if output_dir:
        result.write.parquet(output_dir)
    else:
        result.show(truncate=False)


if __name__ == "__main__":
    main()
