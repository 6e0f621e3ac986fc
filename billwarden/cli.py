"""Command-line interface. Secrets are read from environment variables, never from arguments."""

import argparse
import importlib
import inspect
import json
import os
import pkgutil
import shlex
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from billwarden import queries, schemas
from billwarden.operators.history import generate_history
from billwarden.plans.alerting import MessageDispatcher
from billwarden.plans.archive import recognize_archive
from billwarden.plans.auditing import append_audit, quarantine_table
from billwarden.plans.history import load_history, publish_sample_history
from billwarden.plans.plain_files import FieldFileValidator, VerdictFileAlerter
from billwarden.plans.stages import STAGES, StagedRun, save_vendors
from billwarden.plans.validation import run_folder_validation, run_text_validation
from billwarden.services.mail import (
    Addresses,
    SmtpTransport,
    Transport,
    recording_transport,
)
from billwarden.services.ocr import (
    PLAIN_TEXT_OCR,
    CommandBackend,
    HttpBackend,
    OcrService,
)
from billwarden.session import build_session
from billwarden.sources import sql_tables
from billwarden.sources.database import Database
from billwarden.sources.folders import read_text_folder
from billwarden.sources.handoffs import read_vendor_snapshot
from billwarden.sources.storage import require_output_outside_input
from billwarden.streaming.scans import FolderValidation

ENVIRONMENT_HELP = """environment variables:
  BILLWARDEN_JDBC_URL         the database with the vendor, audit and history tables
  BILLWARDEN_JDBC_PROPERTIES  its connection properties, as a JSON object
  BILLWARDEN_JDBC_STAGING     "off" if its account may not create tables
  BILLWARDEN_OCR_HEADERS      request headers for the OCR service, as a JSON object
  BILLWARDEN_SMTP_USER, BILLWARDEN_SMTP_PASSWORD"""

Command = Callable[[argparse.Namespace], None]


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected subcommand."""
    options = _build_parser().parse_args(argv)
    options.command(options)


def find_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the ``(spark, data_dir)`` functions in ``billwarden.queries``, keyed by name."""
    modules = pkgutil.iter_modules(queries.__path__, f"{queries.__name__}.")
    return {
        name: function
        for module in modules
        for name, function in vars(importlib.import_module(module.name)).items()
        if inspect.isfunction(function)
        and list(inspect.signature(function).parameters) == ["spark", "data_dir"]
    }


def _list_queries(options: argparse.Namespace) -> None:
    """List the queries, or describe one of them."""
    for name, function in find_queries().items():
        if not options.name:
            print(f"{name:32}{inspect.getdoc(function).splitlines()[0]}")
        elif name == options.name:
            print(inspect.getdoc(function))


def _run_query(options: argparse.Namespace) -> None:
    """Run a query on a folder of exported tables."""
    result_df = find_queries()[options.name](build_session(), options.data)
    if options.output:
        result_df.write.parquet(options.output)
    else:
        result_df.show(truncate=80)


def _validate_scans(options: argparse.Namespace) -> None:
    """Validate a folder of scans in a single batch run."""
    spark = build_session()
    validation = run_folder_validation(
        spark,
        options.folder,
        _load_vendors(spark, options),
        options.output,
        _build_ocr_service(options),
        _build_mail_transport(options),
        _get_alert_addresses(options),
        options.checked_at,
        _get_audit_table(spark, options),
    )
    _show_counts_by("result_code", validation.verdicts)


def _validate_texts(options: argparse.Namespace) -> None:
    """Validate a folder of text files, one invoice per file."""
    spark = build_session()
    require_output_outside_input(spark, options.output, options.folder)
    validation = run_text_validation(
        read_text_folder(spark, options.folder),
        _load_vendors(spark, options),
        options.output,
        _get_alert_addresses(options),
        options.checked_at,
        _get_audit_table(spark, options),
        _build_mail_transport(options),
    )
    _show_counts_by("result_code", validation.verdicts)


def _run_stages(options: argparse.Namespace) -> None:
    """Validate a folder of scans stage by stage, resuming an earlier run in the same output."""
    spark = build_session()
    StagedRun(
        spark, options.output, options.checked_at, _get_audit_table(spark, options)
    ).run(
        options.folder,
        _load_vendors(spark, options),
        _build_ocr_service(options),
        _get_alert_addresses(options),
        _build_mail_transport(options),
        options.only,
    )


def _catch_up(options: argparse.Namespace) -> None:
    """Incrementally validate the scans added to a folder since the last run."""
    spark = build_session()
    vendors_df = _load_vendors(spark, options)
    transport = _build_mail_transport(options)
    ocr = _build_ocr_service(options)
    audit_table = _get_audit_table(spark, options)
    job = FolderValidation(
        spark,
        options.output,
        vendors_df,
        ocr,
        _get_alert_addresses(options),
        audit_table,
    )
    job.catch_up(job.watch(options.folder))
    MessageDispatcher(spark, options.output).deliver(job.outbox.read(), transport)
    _show_counts_by("result_code", job.read())


def _validate_fields(options: argparse.Namespace) -> None:
    """Validate a CSV file of the four invoice fields, or a folder of such files."""
    spark = build_session()
    validator = FieldFileValidator(spark, options.output)
    _show_counts_by(
        "result_code", validator.validate(options.folder, _load_vendors(spark, options))
    )


def _alert(options: argparse.Namespace) -> None:
    """Send alerts for a text file of name,code lines, or a folder of such files."""
    alerter = VerdictFileAlerter(build_session(), options.output)
    lines_df = alerter.alert(
        options.folder,
        options.checked_at,
        _get_alert_addresses(options),
        _build_mail_transport(options),
    )
    _show_counts_by("result_code", lines_df)


def _recognize(options: argparse.Namespace) -> None:
    """Run OCR on the unprocessed scans in an archive, including subfolders."""
    spark = build_session()
    ocr = _build_ocr_service(options)
    ocr_results_df = recognize_archive(spark, options.folder, options.output, ocr)
    _show_counts_by("status", ocr_results_df)


def _snapshot_vendors(options: argparse.Namespace) -> None:
    """Copy the vendor SQL table to a Parquet snapshot."""
    table = sql_tables.vendor_table(
        build_session(), _get_database_config(), options.table
    )
    snapshot_df = save_vendors(
        table, options.output, "overwrite" if options.replace else "error"
    )
    print(f"{snapshot_df.count()} vendors")


def _append_audit(options: argparse.Namespace) -> None:
    """Append verdict lines to the audit SQL table, skipping those already present."""
    spark = build_session()
    lines_df = spark.read.schema(schemas.TABLES["verdict_lines"]).parquet(options.lines)
    table = sql_tables.audit_table(spark, _get_database_config(), options.table)
    append_audit(lines_df, table, quarantine_table(spark, options.quarantine))


def _sample_history(options: argparse.Namespace) -> None:
    """Populate a history table with synthetic validation records for reports."""
    spark = build_session()
    reader = spark.read.schema(schemas.TABLES["company_rates"])
    companies_df = reader.csv(
        options.companies, header=True, enforceSchema=False, mode="FAILFAST"
    )
    if options.output:
        history_df = publish_sample_history(
            companies_df, options.rows, options.seed, options.output
        )
    else:
        table = sql_tables.history_table(
            spark, _get_database_config(), options.history_table
        )
        history_df = load_history(
            generate_history(companies_df, options.rows, options.seed), table
        )
    _show_counts_by("validation_success", history_df)


def _show_counts_by(column: str, df: DataFrame) -> None:
    df.groupBy(column).count().orderBy(column).show()


def _get_env_var(name: str, default: str | None = None) -> str:
    value = os.environ.get(name, default)
    if value is None:
        raise SystemExit(f"billwarden: the environment variable {name} is not set")
    return value


def _get_database_config() -> Database:
    properties = json.loads(_get_env_var("BILLWARDEN_JDBC_PROPERTIES", "{}"))
    use_staging = _get_env_var("BILLWARDEN_JDBC_STAGING", "on") != "off"
    return Database(
        _get_env_var("BILLWARDEN_JDBC_URL"), properties, staging=use_staging
    )


def _load_vendors(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    if options.vendors:
        return read_vendor_snapshot(spark, options.vendors)
    table = sql_tables.vendor_table(spark, _get_database_config(), options.vendor_table)
    return sql_tables.read_vendors(table)


def _get_audit_table(
    spark: SparkSession, options: argparse.Namespace
) -> sql_tables.SqlTable | None:
    if not options.audit_table:
        return None
    return sql_tables.audit_table(spark, _get_database_config(), options.audit_table)


def _build_ocr_service(options: argparse.Namespace) -> OcrService:
    limits = {
        "max_in_flight": options.max_in_flight,
        "chunk_files": options.chunk_files,
    }
    if options.plain_text:
        return replace(PLAIN_TEXT_OCR, **limits)
    if options.ocr_command:
        backend_factory = partial(CommandBackend, shlex.split(options.ocr_command))
        return OcrService(backend_factory, per_task=1, **limits)
    headers = json.loads(_get_env_var("BILLWARDEN_OCR_HEADERS", "{}"))
    return OcrService(partial(HttpBackend, *options.ocr_urls, headers), **limits)


def _get_alert_addresses(options: argparse.Namespace) -> Addresses:
    return Addresses(options.sender, options.recipient)


def _build_mail_transport(options: argparse.Namespace) -> Transport:
    if options.record_mail:
        return recording_transport
    credentials = _get_env_var("BILLWARDEN_SMTP_USER"), _get_env_var(
        "BILLWARDEN_SMTP_PASSWORD"
    )
    return SmtpTransport(
        options.smtp_host,
        *credentials,
        options.smtp_port,
        connections=options.smtp_connections,
    )


def _build_parser() -> argparse.ArgumentParser:
    help_kwargs = {
        "epilog": ENVIRONMENT_HELP,
        "formatter_class": argparse.RawDescriptionHelpFormatter,
    }
    parser = argparse.ArgumentParser("billwarden", **help_kwargs)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, command: Command, *arg_groups: Callable[..., None]
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        for add_arguments in arg_groups:
            add_arguments(subparser)
        return subparser

    validation_groups = (
        _folder_arguments,
        _vendor_arguments,
        _mail_arguments,
        _audit_arguments,
    )
    list_parser = add_command("list", _list_queries)
    list_parser.add_argument("name", nargs="?", choices=find_queries(), metavar="NAME")
    add_command("query", _run_query, _query_arguments)
    add_command(
        "validate", _validate_scans, *validation_groups, _ocr_arguments, _time_arguments
    )
    add_command("validate-texts", _validate_texts, *validation_groups, _time_arguments)
    add_command(
        "stages", _run_stages, *validation_groups, _ocr_arguments, _stage_arguments
    )
    add_command("catch-up", _catch_up, *validation_groups, _ocr_arguments)
    add_command(
        "validate-fields", _validate_fields, _folder_arguments, _vendor_arguments
    )
    add_command(
        "alert",
        _alert,
        _folder_arguments,
        _mail_arguments,
        partial(_time_arguments, needed=True),
    )
    add_command("recognize", _recognize, _folder_arguments, _ocr_arguments)
    add_command("snapshot-vendors", _snapshot_vendors, _snapshot_arguments)
    add_command("append-audit", _append_audit, _append_arguments)
    add_command("sample-history", _sample_history, _history_arguments)
    return parser


def _query_arguments(job: argparse.ArgumentParser) -> None:
    job.add_argument(
        "name", choices=find_queries(), metavar="NAME", help="see the list command"
    )
    job.add_argument("data", help="the folder of <table>.parquet files")
    job.add_argument(
        "--output", help="a new folder for the result; else the first rows are shown"
    )


def _folder_arguments(job: argparse.ArgumentParser) -> None:
    job.add_argument("folder", help="the input folder")
    job.add_argument("output", help="the output folder, outside the input folder")


def _vendor_arguments(job: argparse.ArgumentParser) -> None:
    vendor_group = job.add_mutually_exclusive_group(required=True)
    vendor_group.add_argument(
        "--vendors", help="a Parquet snapshot of the vendor master"
    )
    vendor_group.add_argument("--vendor-table", help="the vendor master's SQL table")


def _mail_arguments(job: argparse.ArgumentParser) -> None:
    mail_group = job.add_mutually_exclusive_group(required=True)
    mail_group.add_argument("--smtp-host", help="send alerts through this server")
    mail_group.add_argument(
        "--record-mail", action="store_true", help="only record them in the receipts"
    )
    job.add_argument("--smtp-port", type=int, default=587)
    job.add_argument(
        "--smtp-connections", type=int, default=4, help="the most open at once"
    )
    job.add_argument(
        "--sender", required=True, help="the address that alerts come from"
    )
    job.add_argument("--recipient", required=True, help="the address that alerts go to")


def _ocr_arguments(job: argparse.ArgumentParser) -> None:
    ocr_group = job.add_mutually_exclusive_group(required=True)
    ocr_group.add_argument(
        "--ocr-urls", nargs=2, metavar=("SUBMIT", "RESULTS"), help="an OCR service"
    )
    ocr_group.add_argument(
        "--ocr-command", help="an OCR program that reads an image and prints its text"
    )
    ocr_group.add_argument(
        "--plain-text", action="store_true", help="the files already hold UTF-8 text"
    )
    job.add_argument(
        "--max-in-flight", type=int, help="the most OCR requests open at once"
    )
    job.add_argument(
        "--chunk-files", type=int, help="the most files that a stop can lose"
    )


def _audit_arguments(job: argparse.ArgumentParser) -> None:
    job.add_argument("--audit-table", help="append audit rows to this SQL table")


def _time_arguments(job: argparse.ArgumentParser, needed: bool = False) -> None:
    job.add_argument(
        "--checked-at",
        type=datetime.fromisoformat,
        required=needed,
        help="the run's time; a rerun with the same time adds no audit rows or alerts",
    )


def _stage_arguments(job: argparse.ArgumentParser) -> None:
    _time_arguments(job, needed=True)
    job.add_argument(
        "--only", nargs="+", choices=STAGES, default=STAGES, help="the stages to run"
    )


def _snapshot_arguments(job: argparse.ArgumentParser) -> None:
    job.add_argument("table", help="the vendor master's SQL table")
    job.add_argument("output", help="the folder of the snapshot")
    job.add_argument(
        "--replace", action="store_true", help="allow a folder that already exists"
    )


def _append_arguments(job: argparse.ArgumentParser) -> None:
    job.add_argument("lines", help="a Parquet table of verdict lines")
    job.add_argument("table", help="the audit SQL table")
    job.add_argument("quarantine", help="the folder for lines that cannot be parsed")


def _history_arguments(job: argparse.ArgumentParser) -> None:
    job.add_argument("companies", help="a CSV with the header company,failure_rate")
    job.add_argument("--rows", type=int, default=100)
    job.add_argument(
        "--seed", type=int, default=0, help="the same seed gives the same rows"
    )
    target_group = job.add_mutually_exclusive_group(required=True)
    target_group.add_argument(
        "--output", help="store the rows as Parquet in this folder"
    )
    target_group.add_argument(
        "--history-table", help="append the rows to this SQL table"
    )
