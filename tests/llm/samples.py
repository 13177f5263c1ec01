"""Small test corpora. All text is synthetic, and most of it is randomly generated."""

import random
import re
import string
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
# Column names that the operators use internally, for testing name collisions.
CONFLICTING_COLUMNS = """
    row digest node id size copies component score words taken weight label statistics start kept
    covered licenses scope _key _word
"""


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(_ASCII_LOWER))


def generate_text(
    seed: object, n_words: int, alphabet: str = "abcdefghilmnoprstu"
) -> str:
    rng = random.Random(str(seed))
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 7))) for _ in range(n_words)
    )


def apply_random_edits(text: str, seed: object, n_edits: int) -> str:
    rng = random.Random(str(seed))
    words = text.split(" ")
    for _ in range(n_edits):
        words[rng.randrange(len(words))] = generate_text(rng.random(), 1)
    return " ".join(words)


EDGE_CASE_ROWS = [
    (900, None),
    (901, ""),
    (902, " \t\r\n\x0b\x0c"),
    (903, "one"),
    (904, "ÜBER straße İ 東京 🛰 é \x00\x01 <|endoftext|> 12 345"),
    (905, generate_text("twice", 90)),
    (905, generate_text("twice", 90)),
    (905, generate_text("same id", 30)),
    (None, generate_text("twice", 90)),
    (None, None),
    (-906, generate_text("very long", 40_000)),
    (2**62, "z" * 20_000),
]


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    conflicting_columns = {
        name: F.lit("in the way") for name in CONFLICTING_COLUMNS.split()
    }
    return df.withColumns(
        {**conflicting_columns, "odd.name": F.create_map(F.lit(1), F.lit(2))}
    )


def documents(
    spark: SparkSession, rows: Iterable[tuple], extra_schema: str = ""
) -> DataFrame:
    """Build a DataFrame of `doc_id`, `text`, `extra_schema` and columns that test name collisions."""
    schema = ", ".join(filter(None, ["doc_id bigint, text string", extra_schema]))
    return with_conflicting_columns(
        spark.createDataFrame(list(rows), schema).coalesce(3)
    )


def find_component_ids(
    ids: list[int | None], adjacency: list[set[int]]
) -> list[int | None]:
    """Return the minimum non-null ID in each row's connected component, or None if it has none."""
    component_ids = {}
    for index in range(len(ids)):
        if index not in component_ids:
            visited, frontier = {index}, {index}
            while (
                frontier := set().union(*(adjacency[node] for node in frontier))
                - visited
            ):
                visited |= frontier
            min_id = min(
                (ids[node] for node in visited if ids[node] is not None), default=None
            )
            component_ids |= dict.fromkeys(visited, min_id)
    return [component_ids[index] for index in range(len(ids))]
