"""DuckDB SQL equivalents of the scalar functions, used by the other `expected` modules.

Those modules are reference implementations that tests compare with the Spark jobs. They favour
simplicity over scalability and assume a DuckDB session in UTC.
"""

import string

_PERIOD_PATTERN = "[0-9]{4}/[0-9]{1,2}/[0-9]{1,2}(/[0-9]{1,2})?"
_TIME_OF_DAY_PATTERN = r"([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d+)?"
_TIMESTAMP_PATTERN = (
    rf"\d{{4}}-\d\d-\d\d([ T]{_TIME_OF_DAY_PATTERN}(Z|[+-]\d\d:\d\d)?)?"
)


def period_start(text: str) -> str:
    """Return SQL for the start timestamp of a period string, or null if it is invalid."""
    year, month, day, hour = (
        f"split_part({text} || '/0', '/', {part})" for part in (1, 2, 3, 4)
    )
    return f"""CASE WHEN regexp_full_match({text}, '{_PERIOD_PATTERN}') AND TRY_CAST({hour} AS INT) < 24
        THEN (TRY_CAST({year} || '-' || {month} || '-' || {day} AS DATE)
            + to_hours(TRY_CAST({hour} AS INT)))::TIMESTAMPTZ END"""


FEED = "split_part(file_path, '/', 1)"
DIRECTORY = "regexp_extract(file_path, '^(.*)/', 1)"
IS_VISIBLE = "left(split_part(file_path, '/', -1), 1) NOT IN ('_', '.')"
PERIOD_TEXT = f"regexp_extract(file_path, '(?:^|/)({_PERIOD_PATTERN})/[^/]*$', 1)"
PERIOD = period_start(PERIOD_TEXT)


def has_content(text: str) -> str:
    """Return SQL that checks whether `text` contains a non-whitespace character."""
    return rf"regexp_matches({text}, '\S')"


def instant(text: str) -> str:
    """Return SQL that parses a timestamp string."""
    return f"""CASE WHEN regexp_full_match(trim({text}, ' '), '{_TIMESTAMP_PATTERN}')
        THEN TRY_CAST(trim({text}, ' ') AS TIMESTAMPTZ) END"""


def extract_date(text: str) -> str:
    """Return SQL that extracts the date from a timestamp string, ignoring its offset."""
    date_sql = f"TRY_CAST(left(trim({text}, ' '), 10) AS DATE)"
    return f"CASE WHEN {instant(text)} IS NOT NULL THEN {date_sql} END"


def epoch(text: str) -> str:
    """Return SQL that parses a string of Unix epoch seconds as a timestamp."""
    seconds = rf"regexp_extract({text}, '^ *([+-]?\d{{1,12}})(\.\d+)? *$', 1)"
    return f"to_timestamp(TRY_CAST({seconds} AS BIGINT))"


def normalize_key(text: str) -> str:
    """Return SQL that trims `text` and lowercases ASCII letters. An empty result becomes null."""
    translate_args = f"'{string.ascii_uppercase}', '{string.ascii_lowercase}'"
    return f"nullif(translate(trim({text}, ' '), {translate_args}), '')"


def json_of_type(text: str, json_type: str) -> str:
    """Return SQL that casts `text` to JSON, or to null if it is invalid or not of `json_type`."""
    parsed = f"TRY_CAST({text} AS JSON)"
    return f"(CASE WHEN json_type({parsed}) = '{json_type}' THEN {parsed} END)"


def string_list(text: str) -> str:
    """Return SQL that extracts the elements of a JSON array as strings."""
    return f"json_extract_string({json_of_type(text, 'ARRAY')}, '$[*]')"


def struct_to_json(struct_sql: str) -> str:
    """Return SQL that serializes a struct to JSON, omitting null fields."""
    return f"json_merge_patch('{{}}', to_json({struct_sql}))::VARCHAR"


def struct_array_to_json(array_sql: str) -> str:
    """Return SQL that serializes an array of structs to JSON, omitting null fields."""
    elements = f"list_transform({array_sql}, lambda item: json_merge_patch('{{}}', to_json(item)))"
    return f"to_json({elements})::VARCHAR"
