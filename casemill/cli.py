"""The command line: the two main jobs with all their options, and any other job by name."""

from __future__ import annotations

import argparse
import logging
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import date, datetime
from importlib import import_module
from inspect import signature

from pyspark.sql import DataFrame, SparkSession

from casemill.errors import CasemillError, ConfigError
from casemill.functions.dates import utc_time
from casemill.plans.cohort import INTAKE_CUTOFF, Cohort
from casemill.plans.config import export_from_config
from casemill.plans.reports import ReportShare
from casemill.plans.transfer import Journal, Transfer, TransferLogs
from casemill.plans.workbook_inputs import read_cohort_sheets, read_lookup_workbooks
from casemill.queries.inputs import Inputs, Run
from casemill.session import build_session
from casemill.sinks.snapshots import FORMATS, Snapshot, write_snapshot

log = logging.getLogger("casemill")

# Enough rows to show one workbook's full run report; the output files cover all workbooks.
MAX_REPORT_ROWS = 111


def main(argv: Sequence[str] | None = None) -> int:
    """Run one job and return the exit code."""
    arguments = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    try:
        arguments.run(build_session(), arguments)
    except CasemillError as error:
        log.error("%s", error)
        return 1
    return 0


def _long_table(spark: SparkSession, arguments: argparse.Namespace) -> None:
    export = export_from_config(
        spark, arguments.config, arguments.format, arguments.run_time
    )
    export.table.show(10)
    if export.run_report is not None:
        export.run_report.orderBy(*export.run_report.columns).show(
            MAX_REPORT_ROWS, truncate=False
        )


def _transfer(spark: SparkSession, arguments: argparse.Namespace) -> None:
    inputs = Inputs(spark, arguments.tables)
    if arguments.workbooks:
        sheets = read_cohort_sheets(
            spark, arguments.workbooks, inputs.headers("cohort")
        )
    else:
        sheets = inputs.sheets
    if arguments.share:
        share = ReportShare(root=arguments.share, location=arguments.share)
        listing = share.scan(spark)
    else:
        share, listing = ReportShare(), inputs.listing
    lookup_paths = arguments.sender_lookup, arguments.subpanel_lookup
    if any(lookup_paths):
        cohort = Cohort(inputs.rules, read_lookup_workbooks(spark, *lookup_paths))
    else:
        cohort = inputs.cohort
    cohort = replace(
        cohort,
        in_house_word=arguments.in_house_word,
        fill_within_case=arguments.fill_within_case,
    )
    transfer = Transfer(cohort, share, arguments.cutoff)
    if arguments.resume:
        journal = Journal(spark, arguments.log_folder)
        status_df = transfer.resume(sheets, listing, arguments.destination, journal)
        status_df.groupBy("status").count().show()
    else:
        run_date = arguments.run_date or utc_time().date()
        per_patient = not arguments.file_log_only
        logs = TransferLogs(
            arguments.log_folder, run_date, arguments.overwrite_log, per_patient
        )
        result = transfer.run(sheets, listing, arguments.destination, logs)
        result.per_file.groupBy("transfered").count().show()


def _run(spark: SparkSession, arguments: argparse.Namespace) -> None:
    job = arguments.job
    context = Run(utc_time(arguments.run_time), arguments.destination)
    if "run" not in signature(job).parameters:
        result_df = job(spark, arguments.tables)
    elif context.folder:
        result_df = job(spark, arguments.tables, context)
    else:
        raise ConfigError(f"{job.__name__} writes files; say where with --destination")
    if arguments.output:
        write_snapshot(
            result_df,
            Snapshot(arguments.output, job.__name__, arguments.format, context.time),
        )
    else:
        result_df.show()


def _named_job(name: str) -> Callable[..., DataFrame]:
    module_name, _, function_name = name.partition(".")
    try:
        return getattr(import_module(f"casemill.queries.{module_name}"), function_name)
    except (ImportError, AttributeError) as error:
        raise argparse.ArgumentTypeError(
            f"there is no job {name} in casemill.queries"
        ) from error


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="casemill", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="JOB")

    subparser = subparsers.add_parser(
        "long-table", help="export one row per exome patient and variant"
    )
    subparser.add_argument(
        "config", help="JSON file with the inputs, rules and output folder"
    )
    subparser.add_argument("--format", choices=FORMATS, default=FORMATS[0])
    subparser.add_argument(
        "--run-time", type=datetime.fromisoformat, help="UTC; by default now"
    )
    subparser.set_defaults(run=_long_table)

    subparser = subparsers.add_parser(
        "transfer", help="copy recent cohort patients' reports and log it"
    )
    subparser.add_argument(
        "tables", help="folder of Parquet tables with sheets, rules and lookups"
    )
    subparser.add_argument("destination", help="folder to copy the reports to")
    subparser.add_argument("log_folder", help="folder for the transfer log")
    subparser.add_argument(
        "--workbooks", help="read the sheets from these XLSX files instead"
    )
    subparser.add_argument(
        "--sender-lookup", help="read the senders' sites from this XLSX file"
    )
    subparser.add_argument(
        "--subpanel-lookup", help="read the sub-panel names from this XLSX file"
    )
    subparser.add_argument(
        "--share", help="list and copy from this folder instead of report_files"
    )
    subparser.add_argument(
        "--cutoff", default=INTAKE_CUTOFF, help="earliest intake that is recent"
    )
    subparser.add_argument(
        "--in-house-word", default=Cohort.in_house_word, help="marks own senders"
    )
    subparser.add_argument(
        "--fill-within-case", action="store_true", help="never fill across patients"
    )
    subparser.add_argument(
        "--run-date", type=date.fromisoformat, help="by default today in UTC"
    )
    subparser.add_argument(
        "--overwrite-log", action="store_true", help="replace the day's logs"
    )
    subparser.add_argument(
        "--file-log-only", action="store_true", help="write no log per patient"
    )
    subparser.add_argument(
        "--resume",
        action="store_true",
        help="keep a journal in the log folder instead, and copy only what it doesn't show as done",
    )
    subparser.set_defaults(run=_transfer)

    subparser = subparsers.add_parser(
        "run", help="show or save the result of any job in casemill.queries"
    )
    subparser.add_argument("job", type=_named_job, help="for example audits.fill_audit")
    subparser.add_argument("tables", help="folder of Parquet tables")
    subparser.add_argument(
        "--destination", help="folder for the copies, logs or tables that it writes"
    )
    subparser.add_argument(
        "--run-time", type=datetime.fromisoformat, help="UTC; by default now"
    )
    subparser.add_argument("--output", help="folder for a snapshot of the result")
    subparser.add_argument("--format", choices=FORMATS, default=FORMATS[0])
    subparser.set_defaults(run=_run)
    return parser
