"""Strict JSON parsing.

Spark's parser stops after the first value and returns partial results for malformed input. This
hides corruption such as two records concatenated on one line, so the whole string is validated
first.
"""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from landfall.functions.columns import ColumnOrName

_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "timeZone": "UTC",
}


def parse_json(
    text: ColumnOrName, schema: DataType | str, options: Mapping[str, str] | None = None
) -> Column:
    """Parse a string validated by `is_json`. Missing fields and type mismatches become null."""
    return F.from_json(text, schema, {**_OPTIONS, **(options or {})})


def _parse_with_sentinel(text: ColumnOrName, value_type: str) -> Column:
    """Parse `text` into `[value, sentinel]`, or return null unless it is exactly one JSON value.

    The sentinel is the second element only if exactly one complete value precedes it. It is a
    hash of the input, so the input cannot spoof it.
    """
    text_hash = F.xxhash64(text).cast("string")
    sentinel = F.concat(F.lit('["'), text_hash, F.lit('"]'))
    wrapped_json = F.concat(F.lit("["), text, F.lit(","), sentinel, F.lit("]"))
    parsed = parse_json(wrapped_json, f"array<{value_type}>")
    expected = sentinel if value_type == "string" else F.array(text_hash)
    return F.get(
        F.filter(F.array(parsed), lambda values: F.get(values, 1) == expected), 0
    )


def is_json(text: ColumnOrName) -> Column:
    """Check whether `text` is exactly one JSON value. Never returns null."""
    return _parse_with_sentinel(text, "string").isNotNull()


def is_json_object(text: ColumnOrName) -> Column:
    """Check whether `text` is exactly one JSON object. Never returns null."""
    return F.rlike(text, F.lit(r"^\s*\{")) & is_json(text)


def string_list(text: ColumnOrName) -> Column:
    """Parse a JSON array, keeping strings and nulls and serializing other elements as compact JSON.

    Returns null if `text` is not a valid JSON array.
    """
    return F.get(_parse_with_sentinel(text, "array<string>"), 0)
