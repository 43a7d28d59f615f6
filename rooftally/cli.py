"""Command-line interface. See ``python -m rooftally --help``."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

import rooftally
from rooftally.functions.keys import key_matches
from rooftally.functions.parsing import EXTRACT_TYPE_PATTERNS
from rooftally.jobs.clean import archive_extract, clean_to_stage, clean_with_quarantine
from rooftally.jobs.gate import validate_staged_files
from rooftally.jobs.load import (
    ON_ERROR,
    catch_up,
    get_latest_file_statuses,
    load,
    reload_timestamp_files,
)
from rooftally.jobs.monthly import run_month
from rooftally.jobs.refresh import backfill
from rooftally.jobs.upkeep import compact, take_back, add_columns_and_backfill
from rooftally.operators.cleaning import CLEANING_MODES
from rooftally.operators.validation import find_schema_issues
from rooftally.plans import named_queries
from rooftally.reports.dashboard import live_tiles
from rooftally.session import build_session
from rooftally.sources.extracts import RAGGED_LINE, read_extract, read_lines
from rooftally.sources.folder_stage import FolderStage
from rooftally.sources.scratch import materialize, new_scratch_path, short_lived_scratch
from rooftally.sources.stage import BY_NAME, BY_POSITION, BY_PROJECTION
from rooftally.sources.warehouse import WarehouseTable
from rooftally.streaming.feeds import watch_folder
from rooftally.streaming.running import run_available_now

COLUMN_MATCH_MODES = {
    "name": BY_NAME,
    "projection": BY_PROJECTION,
    "position": BY_POSITION,
}


def _get_table(spark: SparkSession, args: argparse.Namespace) -> WarehouseTable:
    return WarehouseTable(spark, args.table, args.name)


def _get_stage(spark: SparkSession, args: argparse.Namespace) -> FolderStage:
    stage = FolderStage(spark, args.staged, time_zone=args.time_zone)
    return stage.selecting(args.pattern) if args.pattern else stage


def _show_load_results(history: DataFrame, args: argparse.Namespace) -> None:
    history.groupBy("status").sum("rows_staged", "rows_loaded").show()
    history.filter("status <> 'loaded'").select("object_key", "reason").show(
        args.show, truncate=False
    )


def _show_row_counts(extract: DataFrame) -> None:
    ragged_expr = RAGGED_LINE if RAGGED_LINE in extract.columns else "NULL"
    extract.selectExpr(
        "count(*) AS raw_rows", f"count({ragged_expr}) AS ragged_rows"
    ).show()


def _cmd_monthly(spark: SparkSession, args: argparse.Namespace) -> None:
    """Clean and load one month's extract, then reconcile the row counts."""
    table = _get_table(spark, args)
    print(
        run_month(
            args.raw,
            args.home,
            table,
            args.run_id,
            replace=args.replace,
            multi_line=args.multi_line,
        )
    )


def _cmd_clean(spark: SparkSession, args: argparse.Namespace) -> None:
    """Clean a gzipped extract into a staged Parquet folder."""
    print(
        clean_to_stage(
            spark, args.raw, args.staged, args.reading, multi_line=args.multi_line
        )
    )


def _cmd_quarantine(spark: SparkSession, args: argparse.Namespace) -> None:
    """Clean a gzipped extract and quarantine invalid rows with their rejection reasons."""
    extract = materialize(read_extract(spark, args.raw, multi_line=args.multi_line))
    _show_row_counts(extract)
    rejected_df = clean_with_quarantine(extract, args.staged, args.target)
    reason_counts = rejected_df.groupBy("missing_columns", "malformed_columns").count()
    reason_counts.orderBy("count", ascending=False).show(args.show, truncate=False)


def _cmd_archive(spark: SparkSession, args: argparse.Namespace) -> None:
    """Archive all columns of a gzipped extract as Parquet."""
    _show_row_counts(
        archive_extract(spark, args.raw, args.target, multi_line=args.multi_line)
    )


def _list(spark: SparkSession, args: argparse.Namespace) -> None:
    """List the staged files that a load would select."""
    _get_stage(spark, args).listing().show(args.show, truncate=False)


def _cmd_validate(spark: SparkSession, args: argparse.Namespace) -> None:
    """Report errors in staged files without loading them; exit with status 1 if any file would be skipped."""
    stage = _get_stage(spark, args)
    find_schema_issues(stage.inventory()).show(args.show, truncate=False)
    report = validate_staged_files(
        stage,
        args.save or new_scratch_path(spark, "gate"),
        COLUMN_MATCH_MODES[args.match],
    )
    report.errors.show(args.show, truncate=False)
    report.verdicts.groupBy("verdict").count().show()
    if not report.passes:
        raise SystemExit(1)


def _cmd_create(spark: SparkSession, args: argparse.Namespace) -> None:
    """Create the table, or reset it to empty."""
    _get_table(spark, args).create()


def _cmd_load(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load the staged files that are not yet in the table."""
    stage = _get_stage(spark, args)
    table = _get_table(spark, args)
    _show_load_results(
        load(
            stage,
            table,
            COLUMN_MATCH_MODES[args.match],
            on_error=args.on_error,
            replace=args.replace,
        ),
        args,
    )


def _cmd_reload(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load the staged files that were skipped because their period columns are timestamps."""
    stage = _get_stage(spark, args)
    _show_load_results(
        reload_timestamp_files(stage, stage.inventory(), _get_table(spark, args)), args
    )


def _cmd_catch_up(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load the staged files that match a pattern and that no batch or streaming load has attempted."""
    _show_load_results(
        catch_up(
            _get_stage(spark, args),
            _get_table(spark, args),
            args.pattern,
            COLUMN_MATCH_MODES[args.match],
        ),
        args,
    )


def _cmd_undo(spark: SparkSession, args: argparse.Namespace) -> None:
    """Roll back the rows loaded from files that match a pattern."""
    table = _get_table(spark, args)
    print(
        take_back(table, table.history().filter(key_matches(args.pattern))),
        "rows taken back",
    )


def _cmd_widen(spark: SparkSession, args: argparse.Namespace) -> None:
    """Add columns from an extract to the table and backfill them for existing rows."""
    add_columns_and_backfill(
        _get_table(spark, args),
        read_extract(spark, args.raw, multi_line=args.multi_line),
        dict(args.columns),
    )


def _cmd_sql(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run one SQL statement over the table's completed loads."""
    _save_or_show(_get_table(spark, args).query(args.statement), args)


def _cmd_watch(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load staged files as they arrive."""
    stream_writer = watch_folder(
        _get_stage(spark, args),
        _get_table(spark, args),
        args.checkpoint,
        COLUMN_MATCH_MODES[args.match],
    )
    if args.every:
        stream_writer.trigger(processingTime=args.every).start().awaitTermination()
    else:
        run_available_now(stream_writer)


def _cmd_backfill(spark: SparkSession, args: argparse.Namespace) -> None:
    """Rebuild the table from archived extracts and show the files with missing columns."""
    backfill(read_lines(spark, args.raw), _get_table(spark, args)).show(
        args.show, truncate=False
    )


def _cmd_compact(spark: SparkSession, args: argparse.Namespace) -> None:
    """Compact the table's loads into one and print the superseded folders that can be expired."""
    table = _get_table(spark, args)
    compact(table)
    print(*table.superseded_folders(), sep="\n")


def _cmd_describe(spark: SparkSession, args: argparse.Namespace) -> None:
    """Show the table's columns, counts and first rows."""
    table = _get_table(spark, args)
    table.describe().show(len(table.types), truncate=False)
    table.read().show(args.show)


def _cmd_history(spark: SparkSession, args: argparse.Namespace) -> None:
    """Show how many rows were loaded, and which files are still not loaded and why."""
    _show_load_results(get_latest_file_statuses(_get_table(spark, args)), args)


def _cmd_dashboard(spark: SparkSession, args: argparse.Namespace) -> None:
    """Show the table's dashboard tiles in descending order of row count."""
    df = _get_table(spark, args).read()
    tiles = live_tiles(
        df, state_code=args.state, property_type=args.property_type, year=args.year
    )
    tiles.orderBy("row_count", ascending=False).show(args.show, truncate=False)


def _cmd_query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a predefined query over a folder of tables."""
    query = named_queries()[args.query]
    _save_or_show(
        query(
            spark,
            args.data,
            **{name: getattr(args, name) for name in _get_query_options(query)},
        ),
        args,
    )


def _parse_column_spec(text: str) -> tuple[str, str]:
    name, _, data_type = text.partition(":")
    if data_type not in ("string", *EXTRACT_TYPE_PATTERNS):
        raise argparse.ArgumentTypeError(
            f"the type after the colon must be one of string, {', '.join(EXTRACT_TYPE_PATTERNS)}"
        )
    return name, data_type


def _save_or_show(df: DataFrame, args: argparse.Namespace) -> None:
    if args.save:
        df.write.parquet(args.save)
    else:
        df.show(args.show)


ARGUMENTS = {
    "raw": {"help": "a gzipped, tab-separated file or a folder of them"},
    "staged": {"help": "the folder of staged Parquet files"},
    "target": {"help": "the Parquet folder to replace"},
    "table": {"help": "the warehouse table's folder"},
    "checkpoint": {"help": "the stream's checkpoint folder"},
    "home": {"help": "the folder for staged files and for the runs' progress"},
    "run_id": {"help": "names the run, such as 2025-01; give it again to resume"},
    "data": {"help": "the folder that holds the input tables"},
    "name": {"help": "the name by which the statement refers to the table"},
    "statement": {"help": "the SQL to run"},
    "pattern": {"help": "a regular expression for the whole URI of each file"},
    "columns": {
        "nargs": "+",
        "type": _parse_column_spec,
        "help": "the columns to add, such as extra_2:double",
    },
    "--pattern": {
        "help": "a regular expression for the whole key of each file (default: names ending in .parquet)"
    },
    "--time-zone": {
        "default": "UTC",
        "help": "where zoned timestamps are read off the clock (default: %(default)s)",
    },
    "--multi-line": {
        "action": "store_true",
        "help": "let quoted values span lines; an unclosed quote then does too",
    },
    "--reading": {
        "choices": list(CLEANING_MODES),
        "default": "inferred",
        "help": "how text is read (default: %(default)s)",
    },
    "--match": {
        "choices": list(COLUMN_MATCH_MODES),
        "default": "name",
        "help": "how columns match (default: %(default)s)",
    },
    "--on-error": {
        "choices": ON_ERROR,
        "default": "skip_file",
        "help": "what a bad file does (default: %(default)s)",
    },
    "--replace": {
        "action": "store_true",
        "help": "replace the table's content instead of appending",
    },
    "--name": {"help": "the table's name in the catalog"},
    "--every": {"help": "keep running and look this often, such as '1 minute'"},
    "--state": {"help": "only this state code"},
    "--property-type": {"help": "only this property type"},
    "--year": {"type": int, "help": "only this year"},
    "--out-dir": {
        "help": "where the query keeps what it writes (default: scratch space, removed at the end)"
    },
    "--run-id": {
        "help": "names the run; give it again, with the same --out-dir, to resume"
    },
    "--object-key": {"help": "the staged file to read (default: the largest)"},
    "--save": {"help": "write the whole result to this folder"},
    "--show": {
        "type": int,
        "default": 20,
        "help": "rows to print (default: %(default)s)",
    },
}

STAGE_OPTIONS = ["--pattern", "--time-zone"]

COMMANDS = {
    "monthly": (
        _cmd_monthly,
        ["raw", "home", "table", "run_id", "--name", "--replace", "--multi-line"],
    ),
    "clean": (_cmd_clean, ["raw", "staged", "--reading", "--multi-line"]),
    "quarantine": (
        _cmd_quarantine,
        ["raw", "staged", "target", "--multi-line", "--show"],
    ),
    "archive": (_cmd_archive, ["raw", "target", "--multi-line"]),
    "list": (_list, ["staged", *STAGE_OPTIONS, "--show"]),
    "validate": (
        _cmd_validate,
        ["staged", *STAGE_OPTIONS, "--match", "--save", "--show"],
    ),
    "create": (_cmd_create, ["table", "--name"]),
    "load": (
        _cmd_load,
        [
            "staged",
            "table",
            "--name",
            *STAGE_OPTIONS,
            "--match",
            "--on-error",
            "--replace",
            "--show",
        ],
    ),
    "reload": (_cmd_reload, ["staged", "table", "--name", *STAGE_OPTIONS, "--show"]),
    "catch-up": (
        _cmd_catch_up,
        ["staged", "table", "pattern", "--name", "--time-zone", "--match", "--show"],
    ),
    "watch": (
        _cmd_watch,
        [
            "staged",
            "table",
            "checkpoint",
            "--name",
            *STAGE_OPTIONS,
            "--match",
            "--every",
        ],
    ),
    "undo": (_cmd_undo, ["table", "pattern", "--name"]),
    "widen": (_cmd_widen, ["raw", "table", "columns", "--name", "--multi-line"]),
    "sql": (_cmd_sql, ["table", "name", "statement", "--save", "--show"]),
    "backfill": (_cmd_backfill, ["raw", "table", "--name", "--show"]),
    "compact": (_cmd_compact, ["table", "--name"]),
    "describe": (_cmd_describe, ["table", "--name", "--show"]),
    "history": (_cmd_history, ["table", "--name", "--show"]),
    "dashboard": (
        _cmd_dashboard,
        ["table", "--name", "--state", "--property-type", "--year", "--show"],
    ),
}


def _get_query_options(query: Callable) -> list[str]:
    """Return a query's parameter names, excluding the leading session and data folder."""
    return list(inspect.signature(query).parameters)[2:]


def _help_from_docstring(func: Callable) -> dict[str, str]:
    text = inspect.getdoc(func).replace("``", "")
    return {"help": text.splitlines()[0], "description": text}


def _add_arguments(
    parser: argparse.ArgumentParser, handler: Callable, arguments: Sequence[str]
) -> None:
    parser.set_defaults(run=handler)
    for argument in arguments:
        parser.add_argument(argument, **ARGUMENTS[argument])


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="rooftally", description=rooftally.__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for name, (handler, arguments) in COMMANDS.items():
        _add_arguments(
            subparsers.add_parser(name, **_help_from_docstring(handler)),
            handler,
            arguments,
        )

    query_parser = subparsers.add_parser("query", **_help_from_docstring(_cmd_query))
    query_subparsers = query_parser.add_subparsers(
        required=True, metavar="name", dest="query"
    )
    for name, query in named_queries().items():
        options = [
            f"--{option.replace('_', '-')}" for option in _get_query_options(query)
        ]
        _add_arguments(
            query_subparsers.add_parser(name, **_help_from_docstring(query)),
            _cmd_query,
            ["data", *options, "--save", "--show"],
        )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected command."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("rooftally").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session()
    with short_lived_scratch(spark):
        args.run(spark, args)
