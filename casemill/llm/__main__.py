"""Run one corpus job and write its result as Parquet."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from casemill.llm import queries
from casemill.llm.token_counts import TokenFileFormat
from casemill.session import build_session
from casemill.sources.folders import find_files

TABLE_JOBS = (
    queries.personal_data,
    queries.source_mix,
    queries.quality_verdicts,
    queries.languages,
    queries.main_texts,
    queries.secrets,
    queries.model_scores,
    queries.near_duplicates,
    queries.benchmark_leaks,
    queries.hard_negatives,
    queries.sentence_pieces,
    queries.vector_codes,
)


def main(argv: Sequence[str] | None = None) -> None:
    arguments = _build_parser().parse_args(argv)
    spark = build_session()
    if arguments.query:
        result_df = arguments.query(spark, arguments.input)
    else:
        token_format = TokenFileFormat(arguments.separator, arguments.token_bytes)
        result_df = token_format.documents(find_files(spark, arguments.input))
    result_df.write.parquet(arguments.output)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="python -m casemill.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="JOB")

    def add_job(name: str, job_help: str, input_help: str) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(name, help=job_help)
        subparser.add_argument("input", help=input_help)
        subparser.add_argument("output", help="new folder for the result")
        return subparser

    for query in TABLE_JOBS:
        job_help = query.__doc__.splitlines()[0]
        add_job(query.__name__, job_help, "folder of Parquet tables").set_defaults(
            query=query
        )
    subparser = add_job(
        "token_counts", "Tokens per document in flat files.", "file, folder or pattern"
    )
    subparser.add_argument(
        "--separator", type=int, required=True, help="the end-of-document id"
    )
    subparser.add_argument(
        "--token-bytes", type=int, default=2, help="the width of an id"
    )
    subparser.set_defaults(query=None)
    return parser


if __name__ == "__main__":
    main()
