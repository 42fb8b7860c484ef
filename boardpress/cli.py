"""Command-line interface. A job that rejects a dataset or fails a check exits with status 1."""

from __future__ import annotations

import argparse
import inspect
import sys
from collections.abc import Callable, Sequence
from datetime import date, datetime, timezone
from pathlib import Path

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boardpress.jobs.build import BuildOptions, NoBoardSelected, build, resume, verify
from boardpress.jobs.ingestion import ExportTable
from boardpress.jobs.loads import transcode
from boardpress.jobs.pushes import open_file_store, rebuild_after_push
from boardpress.jobs.refresh import ExtractVariables, refresh_markets
from boardpress.jobs.releases import SiteReleases
from boardpress.jobs.report import RunReport
from boardpress.jobs.sql_extracts import SqlExtract, refresh_queries
from boardpress.jobs.weekly import run_weekly
from boardpress.jobs.withdrawal import LivePages
from boardpress.operators.privacy.guard import scan_lines_for_pii
from boardpress.operators.publishing.catalog import Catalog
from boardpress.operators.publishing.page_files import inspect_folder
from boardpress.operators.publishing.templates import validate_templates
from boardpress.plans.listing import all_plans
from boardpress.session import build_session
from boardpress.sources.folders import (
    list_files,
    open_files,
    read_folder,
    read_in_pieces,
)
from boardpress.sources.output_folder import read_build_ids
from boardpress.sources.scratch import materialize
from boardpress.sources.warehouse import Warehouse


def _build_options(args: argparse.Namespace) -> BuildOptions:
    return BuildOptions(
        args.out, args.built_at or datetime.now(timezone.utc), args.allow_pii
    )


def _files(tables: Warehouse, args: argparse.Namespace) -> DataFrame:
    return read_in_pieces(tables.sources, args.data) if args.data else tables.files


def _run(tables: Warehouse, args: argparse.Namespace) -> None:
    """Run a predefined query and show or save its result."""
    result_df = all_plans()[args.plan](tables.spark, tables.folder)
    if args.save:
        result_df.write.parquet(args.save)
    else:
        result_df.show(truncate=40)


def _extract(tables: Warehouse, args: argparse.Namespace) -> RunReport:
    """Run SQL files and save each result as a CSV extract, unless it is too short."""
    if len(args.jobs) % 2:
        raise SystemExit("Each SQL file must be followed by the name of its extract.")
    extracts = [
        SqlExtract(
            path,
            Path(sql_file).read_text(encoding="utf-8"),
            dict(args.var),
            args.parts,
            dict(args.param),
        )
        for sql_file, path in zip(args.jobs[::2], args.jobs[1::2])
    ]
    tables.register_views()
    return refresh_queries(tables.spark, extracts, args.data)


def _transcode(tables: Warehouse, args: argparse.Namespace) -> None:
    """Convert a data folder to UTF-8 with normalized line endings, quarantining unreadable files."""
    files_df = read_folder(tables.spark, args.data) if args.data else tables.files
    transcode(files_df, args.out).groupBy("status").count().show()


def _refresh(tables: Warehouse, args: argparse.Namespace) -> RunReport:
    """Write the three metric extracts for each market."""
    return refresh_markets(tables, args.data, ExtractVariables(args.as_of))


def _build(tables: Warehouse, args: argparse.Namespace) -> RunReport:
    """Build the boards into an output folder."""
    return build(
        Catalog.of(tables, args.templates),
        _files(tables, args),
        _build_options(args),
        args.only,
    )


def _resume(tables: Warehouse, args: argparse.Namespace) -> RunReport:
    """Finish the sites left incomplete by an interrupted build."""
    build_ids_df = materialize(
        read_build_ids(tables.boards.select("dataset"), args.out)
    )
    return resume(
        Catalog.of(tables, args.templates),
        _files(tables, args),
        build_ids_df,
        _build_options(args),
    )


def _push(tables: Warehouse, args: argparse.Namespace) -> RunReport:
    """Apply extract_uploads to a stored data folder and rebuild the boards that change."""
    store = open_file_store(args.store, tables.files)
    if args.compact:
        store.compact()
    catalog = Catalog.of(tables, args.templates)
    return rebuild_after_push(
        catalog, store, tables.uploads, args.push_id, _build_options(args)
    )


def _check(tables: Warehouse, args: argparse.Namespace) -> RunReport:
    """Audit an output folder without changing it."""
    return verify(
        Catalog.of(tables),
        inspect_folder(tables.boards.select("dataset"), args.out, digests=False),
    )


def _release(tables: Warehouse, args: argparse.Namespace) -> RunReport:
    """Build a staged release of every site and promote those that pass all checks."""
    releases = SiteReleases(tables.spark, args.releases, args.out)
    options = _build_options(args)
    catalog = Catalog.of(tables, args.templates)
    return releases.release(
        catalog, _files(tables, args), options.built_at, options.allow_pii
    )


def _check_templates(tables: Warehouse, args: argparse.Namespace) -> RunReport:
    """Find templates that are missing or cannot produce a valid page."""
    results_df = validate_templates(
        tables.boards, tables.sources, read_folder(tables.spark, args.templates)
    )
    return RunReport.of(
        "template audit", materialize(results_df), ~F.col("status").isin("ok", "unused")
    )


def _screen(tables: Warehouse, args: argparse.Namespace) -> RunReport:
    """List the lines in a data folder's files that contain a phone number or an email address."""
    files_df = (
        open_files(list_files(tables.spark, args.data), args.data)
        if args.data
        else tables.files
    )
    return RunReport.of(
        "screening", materialize(scan_lines_for_pii(files_df)), F.lit(True)
    )


def _ingest(tables: Warehouse, args: argparse.Namespace) -> RunReport:
    """Load a folder's CSV exports into a typed table, quarantining contact details and malformed records."""
    table = ExportTable(tables.spark, args.schema, args.out, args.restricted)
    return table.ingest(list_files(tables.spark, args.data), args.data, args.run_id)


def _withdraw(tables: Warehouse, args: argparse.Namespace) -> RunReport:
    """Remove pages containing PII from an output folder and list the accounts to notify."""
    return LivePages(tables.spark, args.out, args.restricted).withdraw_exposed(
        tables.signups, args.run_id
    )


def _weekly(tables: Warehouse, args: argparse.Namespace) -> RunReport:
    """Refresh every market's extracts and publish them."""
    templates = {
        kind: Path(file).read_text(encoding="utf-8") for kind, file in args.template
    }
    return run_weekly(
        tables, args.data, ExtractVariables(args.as_of), _build_options(args), templates
    )


def _parse_assignment(text: str) -> tuple[str, str]:
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected NAME=VALUE, got {text!r}")
    return name.strip(), value


_KEY_VALUE_ARG_OPTIONS = {"type": _parse_assignment, "action": "append", "default": []}
_ARGUMENTS = {
    "plan": {
        "choices": all_plans(),
        "metavar": "PLAN",
        "help": "a name from the list command",
    },
    "jobs": {
        "nargs": "+",
        "metavar": "SQL PATH",
        "help": "a file with one Spark SQL query, then its extract's name",
    },
    "--tables": {"metavar": "DIR", "help": "the warehouse folder"},
    "--data": {
        "metavar": "DIR",
        "help": "the data folder; where optional, extract_files stands in for it",
    },
    "--out": {"metavar": "DIR", "help": "the output folder"},
    "--templates": {
        "metavar": "DIR",
        "help": "the template folder; where optional, board_templates stands in for it",
    },
    "--releases": {
        "metavar": "DIR",
        "help": "the folder of the releases, and of the files that say which are live",
    },
    "--restricted": {
        "metavar": "DIR",
        "help": "a folder for personal data, which must not be served",
    },
    "--schema": {
        "metavar": "DDL",
        "help": "the columns of the exports, such as 'order_id bigint, note string'",
    },
    "--run-id": {
        "help": "a name for this run; repeating it completes it and stores nothing twice"
    },
    "--store": {
        "metavar": "DIR",
        "help": "the stored data folder; it starts as extract_files",
    },
    "--push-id": {
        "help": "a name for this push; applying it a second time changes nothing"
    },
    "--save": {
        "metavar": "DIR",
        "help": "a new folder to write the result to, as Parquet",
    },
    "--var": {
        "metavar": "NAME=SQL",
        "help": "a session variable",
        **_KEY_VALUE_ARG_OPTIONS,
    },
    "--param": {
        "metavar": "NAME=TEXT",
        "help": "a text that the SQL reads as :NAME, quotes and all",
        **_KEY_VALUE_ARG_OPTIONS,
    },
    "--template": {
        "metavar": "KIND=FILE",
        "help": "the HTML for one kind of extract",
        **_KEY_VALUE_ARG_OPTIONS,
    },
    "--only": {
        "metavar": "TEXT",
        "help": "build only boards with this in their or their template's name",
    },
    "--as-of": {
        "type": date.fromisoformat,
        "help": "the last complete day of business",
    },
    "--built-at": {
        "type": datetime.fromisoformat,
        "help": "the build time; now by default",
    },
    "--parts": {
        "action": "store_true",
        "help": "write each extract in parallel, as a new folder of CSV files",
    },
    "--compact": {
        "action": "store_true",
        "help": "first fold the earlier pushes into one, to speed up reading",
    },
    "--allow-pii": {
        "action": "store_true",
        "help": "skip the personal-data guard; never for a public site",
    },
}


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="boardpress", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    subparsers.add_parser("list", help="List the ready-made queries.").set_defaults(
        action=None
    )

    def add_command(
        name: str,
        action: Callable,
        required: Sequence[str],
        optional: Sequence[str] = (),
    ) -> None:
        subparser = subparsers.add_parser(
            name, help=action.__doc__, description=action.__doc__
        )
        subparser.set_defaults(action=action)
        for argument in ("--tables", *required, *optional):
            subparser.add_argument(argument, **_ARGUMENTS[argument]).required = (
                argument not in optional
            )

    build_flags = ["--built-at", "--allow-pii"]
    add_command("run", _run, ["plan"], ["--save"])
    add_command(
        "extract", _extract, ["--data", "jobs"], ["--var", "--param", "--parts"]
    )
    add_command("transcode", _transcode, ["--out"], ["--data"])
    add_command("screen", _screen, [], ["--data"])
    add_command(
        "ingest", _ingest, ["--data", "--schema", "--out", "--restricted", "--run-id"]
    )
    add_command("refresh", _refresh, ["--data", "--as-of"])
    add_command(
        "build", _build, ["--out"], ["--data", "--templates", "--only", *build_flags]
    )
    add_command("resume", _resume, ["--out"], ["--data", "--templates", *build_flags])
    add_command(
        "release",
        _release,
        ["--out", "--releases"],
        ["--data", "--templates", *build_flags],
    )
    add_command(
        "push",
        _push,
        ["--store", "--push-id", "--out"],
        ["--compact", "--templates", *build_flags],
    )
    add_command("check", _check, ["--out"])
    add_command("check-templates", _check_templates, ["--templates"])
    add_command("withdraw", _withdraw, ["--out", "--restricted", "--run-id"])
    add_command(
        "weekly", _weekly, ["--data", "--as-of", "--out"], ["--template", *build_flags]
    )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    args = _build_parser().parse_args(argv)
    if args.action is None:
        for name, plan in all_plans().items():
            print(f"{name:<30} {inspect.getdoc(plan)}")
        return 0
    try:
        report = args.action(Warehouse(build_session(), args.tables), args)
    except NoBoardSelected as error:
        print(error, file=sys.stderr)
        return 1
    if report is None:
        return 0
    if report.failed:
        report.failures.show(truncate=60)
    print(report)
    return int(report.failed)
