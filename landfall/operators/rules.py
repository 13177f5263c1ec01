"""Feed rules: transformations applied between stamping and writing, keyed by target table name.

Any function from DataFrame to DataFrame can be a rule. To add one, pass a loader a mapping such as
`{**FEED_RULES, "my_table": my_function}`.
"""

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from types import MappingProxyType

from pyspark.sql import DataFrame

from landfall.functions.json_text import string_list
from landfall.functions.times import parse_day, parse_epoch, parse_instant
from landfall.operators import reshape
from landfall.operators.stamping import stamp_fields
from landfall.schemas import READER_COLUMNS, SchemaLike

type Transform = Callable[[DataFrame], DataFrame]
type Rules = Mapping[str, Transform]


@dataclass(frozen=True)
class Rule:
    """A transformation with reader schema hints for the fields it converts."""

    transform: Transform
    hints: SchemaLike | None = None

    def __call__(self, batch: DataFrame) -> DataFrame:
        result = self.transform(batch)
        if not isinstance(result, DataFrame):
            raise TypeError(
                f"a rule must return a DataFrame, not {type(result).__name__}"
            )
        return result


def get_rule(table_name: str, rules: Rules) -> Rule:
    """Return the rule registered for a table, or a no-op rule if there is none."""
    rule = rules.get(table_name, lambda batch: batch)
    return rule if isinstance(rule, Rule) else Rule(rule)


# Parsers used by the built-in rules, keyed by field name.
ENVELOPE_PARSERS = {
    "date": parse_day,
    "timestamp": parse_epoch,
    "publish_timestamp": parse_epoch,
}
SCAN_TIME_PARSERS = {"scan_time": parse_instant}
TAG_LIST_PARSERS = {"cveTags": string_list}


def flatten_envelope(batch: DataFrame) -> DataFrame:
    """Flatten a threat report's `event` into string columns, parsing its date and two timestamps.

    Providers change the report schema freely, so strings protect the table from schema drift.
    Outside the envelope, only the load stamp and the raw text of corrupt records are retained.
    """
    keep = stamp_fields(batch) + [
        name for name in batch.columns if name in READER_COLUMNS
    ]
    return (
        batch.transform(reshape.unwrap_struct, "event", keep)
        .transform(reshape.nested_to_json)
        .transform(reshape.scalars_to_string, keep)
        .transform(reshape.parse_columns, ENVELOPE_PARSERS)
    )


def parse_scan_time(batch: DataFrame) -> DataFrame:
    """Parse `scan_time` as a timestamp. Unparseable values become null."""
    return reshape.parse_columns(batch, SCAN_TIME_PARSERS)


def pin_tag_list(batch: DataFrame) -> DataFrame:
    """Normalize `cveTags` from an array or a JSON string to an array of strings."""
    return reshape.parse_columns(batch, TAG_LIST_PARSERS)


def rename_temporal_data(batch: DataFrame) -> DataFrame:
    """Rename `raw_data.temporal_data` to `temporal_data_str`."""
    return reshape.rename_nested_field(
        batch, "raw_data", "temporal_data", "temporal_data_str"
    )


# Read converted fields as strings so that a row's result does not depend on the type inferred
# from the rest of its batch.
ENVELOPE_RULE = Rule(
    flatten_envelope,
    "event struct<date:string,timestamp:string,publish_timestamp:string>",
)
SCAN_TIME_RULE = Rule(parse_scan_time, "scan_time string")
TAG_LIST_RULE = Rule(pin_tag_list, "cveTags string")
RENAME_RULE = Rule(rename_temporal_data)

FEED_RULES: Rules = MappingProxyType(
    {
        "scanner": RENAME_RULE,
        "intel": ENVELOPE_RULE,
        "partner": ENVELOPE_RULE,
        "services": SCAN_TIME_RULE,
        "vulns": TAG_LIST_RULE,
    }
)
