"""Parse records from a DataFrame column of raw text: single lines or whole file contents.

Each function replaces the text column with the parsed fields and keeps the other columns.
Records are emitted by a generator, which stops Catalyst from inlining the parser in later filters.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructType

from landfall.functions.columns import ColumnOrName, evaluate_once
from landfall.functions.json_text import (
    is_json,
    is_json_object,
    parse_json,
    string_list,
)
from landfall.functions.text import has_content
from landfall.schemas import (
    CORRUPT_COLUMN,
    TYPE_MISMATCH_COLUMN,
    READER_COLUMNS,
    SchemaLike,
    as_struct,
)

# Quotes inside a quoted field are escaped by doubling, and backslashes are literal.
STANDARD_CSV_OPTIONS = {"escape": '"'}


def _explode_records(df: DataFrame, text_col: str, records: Column) -> DataFrame:
    return df.select("*", F.inline(records)).drop(df[text_col])


def _explode_or_keep_corrupt(
    df: DataFrame, text_col: str, records: Column
) -> DataFrame:
    """Like `_explode_records`, but keep the text as one corrupt record if `records` is null."""
    parsed_df = df.withColumn("_records", evaluate_once(records))
    records_col = parsed_df["_records"]
    flagged_df = parsed_df.withColumn(
        CORRUPT_COLUMN, F.when(records_col.isNull(), df[text_col])
    )
    return _explode_records(
        flagged_df, text_col, F.coalesce(records_col, F.array(F.lit(None)))
    ).drop(records_col)


def _parse_strict_record(
    text_col: ColumnOrName, schema: StructType, options: Mapping[str, str]
) -> Column:
    """Parse valid JSON into a struct that also holds the raw text if there is a type mismatch."""
    data_schema = StructType(
        [field for field in schema if field.name not in READER_COLUMNS]
    )
    parser_options = {**options, "columnNameOfCorruptRecord": TYPE_MISMATCH_COLUMN}
    return parse_json(
        text_col, data_schema.add(TYPE_MISMATCH_COLUMN, StringType()), parser_options
    )


def parse_json_objects(df: DataFrame, text_col: str, schema: SchemaLike) -> DataFrame:
    """Parse each JSON object into one record, dropping all other rows."""
    valid_df = df.filter(is_json_object(text_col))
    return _explode_records(valid_df, text_col, F.array(parse_json(text_col, schema)))


def parse_json_lines_strict(
    df: DataFrame, text_col: str, schema: StructType, options: Mapping[str, str]
) -> DataFrame:
    """Parse exactly one record per line. Anything but a JSON object sets only `_corrupt_record`."""
    record = _parse_strict_record(text_col, schema, options)
    return _explode_or_keep_corrupt(
        df, text_col, F.when(is_json_object(text_col), F.array(record))
    )


def parse_json_documents_strict(
    df: DataFrame, text_col: str, schema: StructType, options: Mapping[str, str]
) -> DataFrame:
    """Parse a record per top-level object or array element. Other text sets `_corrupt_record`."""
    elements = F.when(is_json_object(text_col), F.array(text_col)).otherwise(
        string_list(text_col)
    )
    records = F.transform(
        elements, lambda element: _parse_strict_record(element, schema, options)
    )
    return _explode_or_keep_corrupt(df, text_col, records)


def parse_json_documents(df: DataFrame, text_col: str, schema: SchemaLike) -> DataFrame:
    """Parse one record per top-level object or array element, dropping invalid JSON."""
    valid_df = df.filter(is_json(text_col))
    return _explode_records(
        valid_df, text_col, parse_json(text_col, ArrayType(as_struct(schema)))
    )


def parse_csv_documents(df: DataFrame, text_col: str, schema: str) -> DataFrame:
    """Parse one record per non-blank line after the header, matching fields by position."""
    lines_df = (
        df.select(
            "*", F.posexplode(F.split(text_col, r"\r?\n")).alias("_line_index", "_line")
        )
        .filter((F.col("_line_index") > 0) & has_content("_line"))
        .drop(text_col, "_line_index")
    )
    return _explode_records(
        lines_df, "_line", F.array(F.from_csv("_line", schema, STANDARD_CSV_OPTIONS))
    )


def parse_xml_documents(
    df: DataFrame, text_col: str, row_tag: str, schema: SchemaLike
) -> DataFrame:
    """Parse one record per `row_tag` child of the root element, dropping malformed XML."""
    document_schema = StructType().add(row_tag, ArrayType(as_struct(schema)))
    document = F.from_xml(text_col, document_schema.add(CORRUPT_COLUMN, StringType()))
    parsed_df = df.withColumn("_document", F.explode(F.array(document))).drop(text_col)
    valid_df = parsed_df.filter(parsed_df["_document"][CORRUPT_COLUMN].isNull())
    return _explode_records(valid_df, "_document", valid_df["_document"][row_tag])
