"""Config-driven scheduler entry points for a single load or every load in a config table."""

import logging
from dataclasses import dataclass
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame

from landfall.errors import InvalidSettings
from landfall.functions.times import as_utc
from landfall.operators.rules import FEED_RULES, Rules
from landfall.operators.stamping import DAY_FORMAT, get_grain
from landfall.plans.concurrency import DEFAULT_CONCURRENCY, run_concurrently
from landfall.plans.ingest import LoadReport, ingest
from landfall.plans.run_log import start_run
from landfall.sources import presets
from landfall.sources.feed import Feed
from landfall.tables.base import DEFAULT_PARTITION_FIELD
from landfall.tables.warehouse import Warehouse

logger = logging.getLogger(__name__)

_OUTCOME_SCHEMA = """
    table_name string, status string, files bigint, records bigint, partition_field string,
    stamp timestamp, elapsed_s double, problem string
"""


@dataclass(frozen=True)
class LoadSettings:
    """Raw, unvalidated settings for one scheduled load. Fields match the `feed_configs` schema."""

    table_name: str
    feed: str
    file_type: str
    json_multiline: bool | None = False
    xml_row_tag: str | None = None
    partition_field: str | None = None
    partition_format: str = DAY_FORMAT
    write_mode: str | None = None

    @property
    def stamp_field(self) -> str:
        """The name of the load stamp column."""
        return self.partition_field or DEFAULT_PARTITION_FIELD


def run_load(
    settings: LoadSettings,
    landing: str,
    warehouse: Warehouse,
    period: str,
    *,
    catchup: bool = False,
    loaded_at: date | datetime | None = None,
    rules: Rules = FEED_RULES,
    dry_run: bool = False,
    **feed_kwargs: object,
) -> LoadReport:
    """Record a load in the namespace's run log, validate its settings, and run it.

    Known feeds are read with their presets, and `feed_kwargs` are passed to `Feed`.
    See `ingest` for the other arguments. Dry runs are not recorded in the run log.
    """
    run = None
    if not dry_run:
        run = start_run(
            warehouse,
            feed=settings.feed,
            table_name=warehouse.full_name(settings.table_name),
            period_text=period,
            catchup=catchup,
            file_type=settings.file_type,
            xml_row_tag=settings.xml_row_tag,
            partition_format=settings.partition_format,
            write_mode=settings.write_mode,
        )
    feed = Feed(
        landing,
        settings.feed,
        settings.file_type,
        multiline=bool(settings.json_multiline),
        row_tag=settings.xml_row_tag,
        **feed_kwargs,
    )
    return ingest(
        presets.apply_preset(feed),
        warehouse.table(settings.table_name, settings.stamp_field),
        period,
        catchup=catchup,
        mode="append" if settings.write_mode is None else settings.write_mode,
        grain=get_grain(settings.partition_format),
        loaded_at=loaded_at,
        rules=rules,
        dry_run=dry_run,
        run=run,
    )


def ingest_configured(
    configs: DataFrame,
    landing: str,
    warehouse: Warehouse,
    period: str,
    *,
    catchup: bool = False,
    loaded_at: date | datetime | None = None,
    rules: Rules = FEED_RULES,
    concurrency: int = DEFAULT_CONCURRENCY,
) -> DataFrame:
    """Load one period for every row of `configs`, which has the `feed_configs` schema.

    Returns one row per table. Its `status` is `loaded`, `skipped` if no file matched, `invalid`
    if the settings failed validation, or `failed`; `problem` holds the error message. A failure
    in one feed does not stop the others.
    """
    loaded_at = loaded_at or datetime.now(UTC)

    def load_feed(settings: LoadSettings) -> dict[str, object]:
        report = run_load(
            settings,
            landing,
            warehouse,
            period,
            catchup=catchup,
            loaded_at=loaded_at,
            rules=rules,
        )
        if report.status == "skipped":
            return {"status": report.status}
        partition_info = {
            "partition_field": settings.stamp_field,
            "stamp": as_utc(report.stamp),
        }
        warning = (
            {}
            if report.published
            else {"problem": "committed, but not yet in the catalog"}
        )
        return vars(report) | partition_info | warning

    def try_load_feed(settings: LoadSettings) -> dict[str, object]:
        try:
            outcome = load_feed(settings)
        except InvalidSettings as validation_error:
            logger.warning("%s: %s", settings.table_name, validation_error)
            outcome = {"status": "invalid", "problem": str(validation_error)}
        except Exception as error:
            logger.exception("%s: the load failed", settings.table_name)
            outcome = {"status": "failed", "problem": str(error)}
        return {"files": 0, "records": 0, **outcome, "table_name": settings.table_name}

    spark = warehouse.spark
    # Safe to collect: the config table has one small row per scheduled load.
    loads = [LoadSettings(**row.asDict()) for row in configs.collect()]
    return spark.createDataFrame(
        run_concurrently(spark, try_load_feed, loads, concurrency), _OUTCOME_SCHEMA
    )
