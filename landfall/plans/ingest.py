"""Scheduled ingestion: select, read, stamp, transform and write a feed's files as one batch."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date, datetime

from landfall.errors import FieldChange
from landfall.operators.reshape import cast_null_fields_to_void
from landfall.operators.rules import FEED_RULES, Rules, get_rule
from landfall.operators.stamping import load_stamp, stamp
from landfall.plans.run_log import Run
from landfall.sources.balance import pack_files_by_size
from landfall.sources.feed import Feed
from landfall.sources.readers import read_feed
from landfall.sources.selection import select_files
from landfall.tables.base import BatchOrigin, Table, validate_write_mode

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class LoadReport:
    """Result of a load. `status` is `loaded`, `skipped` (no matching files) or `ready` (dry run).

    `records` is the row count of the batch, not the table. `elapsed_s` covers reading and writing.
    `schema_changes` lists fields that were new to an existing table or had a different type.
    If `published` is false, the load is committed but not visible to SQL until the table is opened.
    """

    table_name: str
    status: str
    directories: int = 0
    files: int = 0
    size_bytes: int = 0
    records: int = 0
    elapsed_s: float = 0.0
    stamp: date | datetime | None = None
    operation: str | None = None
    snapshot_id: int | None = None
    schema_changes: Sequence[FieldChange] = ()
    published: bool = True


def ingest(
    feed: Feed,
    table: Table,
    period: str,
    *,
    catchup: bool = False,
    mode: str = "append",
    grain: str = "day",
    loaded_at: date | datetime | None = None,
    rules: Rules = FEED_RULES,
    nulls_fit_any_type: bool = True,
    dry_run: bool = False,
    run: Run | None = None,
) -> LoadReport:
    """Load one period of a feed into a table, in one scan and one commit.

    Args:
        feed: The source feed.
        table: The target table. It is created if missing, unless no file matches.
        period: A folder under the feed, such as `2024/11/23`, which is read recursively.
        catchup: Load all files from `period` onward. `period` must be a valid day or hour.
        mode: `append` is not idempotent, so a rerun duplicates rows. `overwrite` replaces
            the load stamp's partition, regardless of which period was previously loaded into it.
        grain: The granularity of the load stamp, `day` or `hour`.
        loaded_at: The load time. Defaults to now.
        rules: Transformations keyed by unqualified table name.
        nulls_fit_any_type: Let all-null fields adopt the table's types instead of being strings.
        dry_run: Select files and validate their schema against the table without writing.
        run: The load's run log entry, if any.
    """
    validate_write_mode(mode)
    stamp_value = load_stamp(grain, loaded_at)
    rule = get_rule(table.short_name, rules)
    spark = table.spark

    selection = select_files(spark, feed, period, catchup)
    if not selection.files:
        logger.warning(
            "no %s files for %s in %s; skipped", feed.file_type, period, feed.root
        )
        return LoadReport(table.name, "skipped")

    origin = BatchOrigin(
        period, selection.files, stamp_value, run.run_id if run else None
    )
    with pack_files_by_size(spark, selection):
        source_df = read_feed(spark, feed, selection, rule.hints)
        batch = rule(stamp(source_df, table.partition_field, stamp_value))
        if run:
            run.note_batch(batch.schema)
        if nulls_fit_any_type and (table_schema := table.schema()):
            batch = cast_null_fields_to_void(batch, table_schema)
        schema_changes = table.check(batch, mode)
        write_result = {} if dry_run else table.write(batch, mode, origin)._asdict()

    report = LoadReport(
        table.name,
        "ready" if dry_run else "loaded",
        directories=len(selection.folders),
        files=selection.files,
        size_bytes=selection.size_bytes,
        stamp=stamp_value,
        schema_changes=schema_changes,
        **write_result,
    )
    logger.info("%s", report)
    return report
