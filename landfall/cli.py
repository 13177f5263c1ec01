"""Command-line interface. Load commands print their results as JSON lines for schedulers."""

import argparse
import inspect
import json
import logging
import pkgutil
from collections.abc import Callable, Mapping, Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from landfall.datasets import SCHEMAS
from landfall.errors import ForeignTable, InvalidSettings, SchemaConflict
from landfall.intel import jobs as intel_jobs
from landfall.learning import jobs as learning_jobs
from landfall.monitoring import jobs as monitoring_jobs
from landfall.operators import jobs as step_jobs
from landfall.operators.rules import FEED_RULES, Rules
from landfall.operators.stamping import DAY_FORMAT, HOUR_FORMAT, get_grain
from landfall.plans.archive import archive_feeds
from landfall.plans.backfill import backfill
from landfall.plans.configured import LoadSettings, ingest_configured, run_load
from landfall.plans.inventory import export_logs
from landfall.plans.onboarding import onboard_feeds
from landfall.session import build_session
from landfall.sources import jobs as selection_jobs
from landfall.sources import presets
from landfall.sources.feed import FILE_TYPES, Feed
from landfall.streaming.ingest import follow_feed
from landfall.tables.base import DEFAULT_PARTITION_FIELD, WRITE_MODES, Table
from landfall.tables.maintenance import (
    DEFAULT_FILE_BYTES,
    compact,
    deduplicate_partitions,
)
from landfall.tables.warehouse import Warehouse

logger = logging.getLogger(__name__)

type AddOption = Callable[..., argparse.Action]

EXIT_FAILED = 1
EXIT_REJECTED = 2
# The load is committed and must not be retried, but is not yet published to the catalog.
EXIT_UNPUBLISHED = 3

JOBS: Mapping[str, Callable[[SparkSession, str], DataFrame]] = {
    name: job
    for module in (
        monitoring_jobs,
        intel_jobs,
        learning_jobs,
        selection_jobs,
        step_jobs,
    )
    for name, job in inspect.getmembers(module, inspect.isfunction)
    if job.__module__ == module.__name__ and not name.startswith("_")
}

# argparse settings for a repeatable option that takes two values.
_PAIR_ARG_KWARGS = {"nargs": 2, "action": "append", "default": []}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit code."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("landfall").setLevel(
        logging.DEBUG if args.verbose else logging.INFO
    )
    try:
        return args.run(build_session(f"landfall {args.command}"), args)
    except (InvalidSettings, SchemaConflict, ForeignTable) as error:
        logger.error("refused: %s", error)
        return EXIT_REJECTED


def _load(spark: SparkSession, args: argparse.Namespace) -> int:
    """Load one period of a feed, or catch up from it."""
    settings = LoadSettings(
        table_name=args.table,
        feed=args.feed,
        file_type=args.file_type,
        json_multiline=args.multiline,
        xml_row_tag=args.row_tag,
        partition_field=args.partition_field,
        partition_format=args.partition_format,
        write_mode=args.mode,
    )
    report = run_load(
        settings,
        args.landing,
        _build_warehouse(spark, args),
        args.period,
        catchup=args.catchup,
        loaded_at=args.loaded_at,
        rules=_resolve_rules(args),
        dry_run=args.dry_run,
        **_build_read_options(args),
    )
    _print_json(
        vars(report) | {"schema_changes": list(map(str, report.schema_changes))}
    )
    if not report.published:
        return EXIT_UNPUBLISHED
    return args.skip_exit_code if report.status == "skipped" else 0


def _follow(spark: SparkSession, args: argparse.Namespace) -> int:
    """Incrementally load the feed files that have landed since the last run."""
    commits = follow_feed(
        _build_feed(args),
        _get_table(spark, args),
        args.checkpoint,
        grain=get_grain(args.partition_format),
        loaded_at=args.loaded_at,
        rules=_resolve_rules(args),
        batch_bytes=args.batch_bytes,
    )
    for commit in commits:
        _print_json(commit._asdict())
    return 0


def _backfill(spark: SparkSession, args: argparse.Namespace) -> int:
    """Backfill a date range, loading each day into its own date partition."""
    table = _get_table(spark, args)
    for report in backfill(
        _build_feed(args),
        table,
        args.first_day,
        args.last_day,
        rules=_resolve_rules(args),
    ):
        _print_json(report._asdict())
    return 0


def _load_all(spark: SparkSession, args: argparse.Namespace) -> int:
    """Load one period for every feed in a settings file."""
    outcomes_df = ingest_configured(
        spark.read.json(args.settings, SCHEMAS["feed_configs"], mode="FAILFAST"),
        args.landing,
        _build_warehouse(spark, args),
        args.period,
        catchup=args.catchup,
        loaded_at=args.loaded_at,
        rules=_resolve_rules(args),
    )
    return _print_outcomes(outcomes_df)


def _onboard(spark: SparkSession, args: argparse.Namespace) -> int:
    """Create a table for every feed without one, inferring its settings from its files."""
    return _print_outcomes(
        onboard_feeds(args.landing, _build_warehouse(spark, args), args.start)
    )


def _register(spark: SparkSession, args: argparse.Namespace) -> int:
    """Sync the catalog with the commit history of every table in a namespace."""
    _print_json({"tables": _build_warehouse(spark, args).register()})
    return 0


def _dedupe(spark: SparkSession, args: argparse.Namespace) -> int:
    """Deduplicate the table partitions that contain duplicate rows."""
    _print_summary(deduplicate_partitions(_get_table(spark, args)))
    return 0


def _compact(spark: SparkSession, args: argparse.Namespace) -> int:
    """Compact the partitions of a Parquet table that have many small files."""
    if args.iceberg_catalog:
        raise InvalidSettings(
            "Iceberg tables are compacted by their own rewrite_data_files"
        )
    _print_summary(compact(_get_table(spark, args), args.file_bytes))
    return 0


def _export(spark: SparkSession, args: argparse.Namespace) -> int:
    """Export the file listing, run log and commits as datasets for the monitoring reports."""
    export_logs(args.landing, _build_warehouse(spark, args), args.data)
    return 0


def _archive(spark: SparkSession, args: argparse.Namespace) -> int:
    """Archive the raw content of the known feeds as datasets for the other reports."""
    archive_feeds(spark, args.landing, args.period, args.data, catchup=args.catchup)
    return 0


def _report(spark: SparkSession, args: argparse.Namespace) -> int:
    """Run a report, view or model over a directory of datasets."""
    result_df = JOBS[args.job](spark, args.data)
    if args.output:
        result_df.write.parquet(args.output)
    else:
        result_df.show()
    return 0


def _build_read_options(args: argparse.Namespace) -> dict[str, object]:
    return {
        "strict": args.strict,
        "schema": args.schema,
        "hints": args.hints,
        "options": dict(args.option),
    }


def _build_feed(args: argparse.Namespace) -> Feed:
    feed_options = {
        "multiline": args.multiline,
        "row_tag": args.row_tag,
        **_build_read_options(args),
    }
    return presets.apply_preset(
        Feed(args.landing, args.feed, args.file_type, **feed_options)
    )


def _resolve_rules(args: argparse.Namespace) -> Rules:
    try:
        return {
            **FEED_RULES,
            **{table: pkgutil.resolve_name(name) for table, name in args.rule},
        }
    except (ImportError, AttributeError, ValueError) as error:
        raise InvalidSettings(f"no such rule: {error}") from error


def _build_warehouse(spark: SparkSession, args: argparse.Namespace) -> Warehouse:
    return Warehouse(spark, args.warehouse, args.namespace, args.iceberg_catalog)


def _get_table(spark: SparkSession, args: argparse.Namespace) -> Table:
    return _build_warehouse(spark, args).table(args.table, args.partition_field)


def _print_json(record: Mapping[str, object]) -> None:
    print(json.dumps(record, default=str), flush=True)


def _print_summary(summary_df: DataFrame) -> None:
    """Print a summary with one row per table, column or partition as JSON lines."""
    for row in summary_df.collect():
        _print_json(row.asDict())


def _print_outcomes(outcomes_df: DataFrame) -> int:
    """Print load outcomes and return `EXIT_FAILED` if any reports a problem, otherwise 0."""
    _print_summary(outcomes_df)
    return 0 if outcomes_df.dropna(subset=["problem"]).isEmpty() else EXIT_FAILED


def _landing_options(add: AddOption) -> None:
    add("--landing", required=True, help="root URI of the landing area")


def _warehouse_options(add: AddOption) -> None:
    add(
        "--warehouse",
        required=True,
        help="tables are kept at WAREHOUSE/NAMESPACE/TABLE",
    )
    add("--namespace", required=True)
    add(
        "--iceberg-catalog",
        help="write Iceberg tables to this catalog instead of Parquet tables",
    )


def _table_options(add: AddOption) -> None:
    _warehouse_options(add)
    add(
        "--table",
        required=True,
        help="the target table; its name also chooses the feed rule",
    )
    add("--partition-field", default=DEFAULT_PARTITION_FIELD, help="the stamp's column")


def _feed_options(add: AddOption) -> None:
    _landing_options(add)
    add("--feed", required=True, help="the feed's folder below the landing root")
    add("--file-type", required=True, help=f"one of: {', '.join(FILE_TYPES)}")
    add("--multiline", action="store_true", help="each JSON file is one document")
    add(
        "--strict",
        action="store_true",
        help="keep JSON as text unless it is valid as a whole",
    )
    add("--row-tag", help="the XML element that makes a row")
    add(
        "--schema",
        help="declare the schema, as in 'id bigint, name string', and skip inference",
    )
    add("--hints", help="types for some of the inferred fields, spelled like --schema")
    add(
        "--option",
        **_PAIR_ARG_KWARGS,
        metavar=("NAME", "VALUE"),
        help="an option for Spark's reader",
    )


def _rule_options(add: AddOption) -> None:
    add(
        "--rule",
        **_PAIR_ARG_KWARGS,
        metavar=("TABLE", "MODULE:FUNCTION"),
        help="a table's own clean-up",
    )


def _period_options(add: AddOption) -> None:
    add("--period", required=True, help="such as 2024/11/23 or 2024/11/23/05")
    add("--catchup", action="store_true", help="also take all later periods")


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="landfall", description=__doc__)
    parser.add_argument(
        "--verbose", action="store_true", help="also log every file that is taken"
    )
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(
        name: str, handler: Callable, *option_groups: Callable[[AddOption], None]
    ) -> AddOption:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for add_options in option_groups:
            add_options(subparser.add_argument)
        return subparser.add_argument

    single_feed_options = (_feed_options, _table_options, _rule_options)
    multi_feed_options = (_landing_options, _warehouse_options)

    add_load_arg = add_command("load", _load, *single_feed_options, _period_options)
    add_load_arg("--mode", help=f"one of: {', '.join(WRITE_MODES)}; append by default")
    add_load_arg(
        "--dry-run",
        action="store_true",
        help="report files and schema changes, write nothing",
    )
    add_load_arg(
        "--skip-exit-code", type=int, default=0, help="the exit code if no file matches"
    )

    add_follow_arg = add_command("follow", _follow, *single_feed_options)
    add_follow_arg(
        "--checkpoint",
        required=True,
        help="the folder that remembers which files were read",
    )
    add_follow_arg("--batch-bytes", type=int, help="commit after about this much input")

    add_backfill_arg = add_command("backfill", _backfill, *single_feed_options)
    add_backfill_arg("--first-day", required=True, type=date.fromisoformat)
    add_backfill_arg("--last-day", required=True, type=date.fromisoformat)

    add_load_all_arg = add_command(
        "load-all", _load_all, *multi_feed_options, _period_options, _rule_options
    )
    add_load_all_arg(
        "--settings", required=True, help="JSON lines with the fields of feed_configs"
    )

    add_onboard_arg = add_command("onboard", _onboard, *multi_feed_options)
    add_onboard_arg("--start", required=True, help="the first period to load")

    add_command("register", _register, _warehouse_options)
    add_command("dedupe", _dedupe, _table_options)
    add_compact_arg = add_command("compact", _compact, _table_options)
    add_compact_arg(
        "--file-bytes",
        type=int,
        default=DEFAULT_FILE_BYTES,
        help="the file size to aim for",
    )

    add_export_arg = add_command("export", _export, *multi_feed_options)
    add_archive_arg = add_command(
        "archive", _archive, _landing_options, _period_options
    )
    for add in (add_export_arg, add_archive_arg):
        add(
            "--data",
            required=True,
            help="a folder that doesn't hold these datasets yet",
        )

    add_report_arg = add_command("report", _report)
    add_report_arg(
        "job", choices=sorted(JOBS), metavar="JOB", help="one of: %(choices)s"
    )
    add_report_arg("--data", required=True, help="the folder of datasets")
    add_report_arg(
        "--output",
        help="a new folder for the result; without it, the first rows are shown",
    )

    for add in (add_load_arg, add_follow_arg):
        format_help = (
            f"'{DAY_FORMAT}' stamps the day of the load, '{HOUR_FORMAT}' its hour"
        )
        add("--partition-format", default=DAY_FORMAT, help=format_help)
    for add in (add_load_arg, add_follow_arg, add_load_all_arg):
        add(
            "--loaded-at",
            type=datetime.fromisoformat,
            help="the load time; now by default",
        )
    return parser
