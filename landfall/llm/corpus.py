"""Training corpus datasets and the column expressions shared by all corpus operators."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.functions.columns import ColumnOrName
from landfall.storage import escape_glob

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "embeddings": "vec_id bigint, embedding array<float>, label int",
    "benchmark": "item_id bigint, text string",
    "labels": "doc_id bigint, quality int, toxic int",
}
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def read_corpus(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read `<data_dir>/<name>.parquet`, which should have at least the columns in `SCHEMAS`."""
    return spark.read.parquet(escape_glob(f"{data_dir}/{name}.parquet"))


def get_tokenizer_path(filename: str) -> str:
    """Return the path of a vocabulary file under `$TOKENIZER_DIR`."""
    return os.path.join(os.environ["TOKENIZER_DIR"], filename)


def sanitize_utf8(text: ColumnOrName) -> Column:
    """Replace null with an empty string and invalid UTF-8 sequences with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(text, F.lit("")))


def digest(content: ColumnOrName) -> Column:
    """Hash a string or binary column with SHA-256 truncated to 128 bits, treating null as empty.

    Operators use this as the join key because ids may be null or duplicated.
    """
    return F.unhex(
        F.substring(F.coalesce(F.sha2(content, 256), F.sha2(F.lit(""), 256)), 1, 32)
    )


def word_count(text: ColumnOrName) -> Column:
    """Count words separated by ASCII whitespace, returning 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0)).cast(
        "bigint"
    )


def in_fold(fold: int, num_folds: int) -> Column:
    """Test fold membership by the CRC-32 of `doc_id` as a string. Null ids belong to no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)
