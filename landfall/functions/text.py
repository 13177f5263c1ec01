"""Text normalization helpers."""

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

from landfall.functions.columns import ColumnOrName


def has_content(text: ColumnOrName) -> Column:
    """Check whether `text` contains a non-whitespace character."""
    return F.rlike(text, F.lit(r"\S"))


def match_key(text: ColumnOrName) -> Column:
    """Normalize an indicator for matching by trimming it and lowercasing ASCII letters.

    Non-ASCII letters are unchanged, so a homoglyph hostname never matches the real one.
    """
    return F.translate(F.trim(text), string.ascii_uppercase, string.ascii_lowercase)
