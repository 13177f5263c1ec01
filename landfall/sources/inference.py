"""Infer the schema of a batch from its files.

For text formats, Spark's built-in inference looks up every file a second time, and does so
sequentially for multiline documents. With many files that takes far longer than reading them, so
the same inference is run on the raw record text instead. The strategy never depends on file size.
"""

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StringType, StructField, StructType

from landfall.schemas import CORRUPT_COLUMN, PLACEHOLDER_FIELD, with_corrupt_column
from landfall.sources import balance, formats
from landfall.sources.feed import Feed
from landfall.sources.formats import TEXT_COLUMN
from landfall.sources.selection import Selection
from landfall.sources.texts import read_bodies, read_lines
from landfall.sources.xml_rows import read_xml_row_texts
from landfall.workspace import truncate_lineage


def infer_schema(spark: SparkSession, feed: Feed, selection: Selection) -> StructType:
    """Infer the schema of selected files that share a header, or of all JSON or XML records."""
    if feed.format == "xml":
        schema = _infer_from_strings(
            read_xml_row_texts(truncate_lineage(selection.manifest), feed), feed
        )
    elif feed.format == "json":
        schema = _infer_json_schema(spark, feed, selection)
    elif feed.option("inferSchema"):
        schema = _infer_with_reader(spark, feed, selection)
    elif selection.by_header:
        ((sample_path, *_),) = selection.by_header
        schema = formats.configure_reader(spark.read, feed).load(sample_path).schema
    else:
        schema = StructType()
    # Files with no fields still need one column to be read and stored.
    return _normalise_inferred_type(schema) or with_corrupt_column(schema)


def infer_xml_structure(
    spark: SparkSession, feed: Feed, selection: Selection
) -> StructType:
    """Infer the schema of the selected XML documents, with one field per root element name."""
    bodies_df = read_bodies(spark, feed, selection)
    without_prolog = F.substr(TEXT_COLUMN, F.regexp_instr(TEXT_COLUMN, F.lit("<[^?!]")))
    wrapped = F.concat(F.lit("<documents>"), without_prolog, F.lit("</documents>"))
    return _infer_from_strings(bodies_df.select(wrapped), feed)


def element_type(data_type: DataType) -> DataType:
    """Return the type of a single XML element, whether or not it is repeated."""
    return data_type.elementType if isinstance(data_type, ArrayType) else data_type


def _infer_json_schema(
    spark: SparkSession, feed: Feed, selection: Selection
) -> StructType:
    schema = (
        _infer_from_text(spark, feed, selection) if feed.is_plain_text else StructType()
    )
    # If no fields were found, fall back to the native reader, which handles cases such as UTF-16.
    if not feed.strict and set(schema.names) <= {CORRUPT_COLUMN}:
        return _infer_with_reader(spark, feed, selection)
    return schema


def _infer_with_reader(
    spark: SparkSession, feed: Feed, selection: Selection
) -> StructType:
    """Use Spark's built-in inference, unless it would treat a document's file name as a glob."""
    if feed.has_documents and selection.has_glob_names:
        return _infer_from_text(spark, feed, selection)
    # Inference also opens empty files, which the scan skips. A corrupt file still fails the scan.
    reader = formats.configure_reader(spark.read, feed).option(
        "ignoreCorruptFiles", True
    )
    try:
        return formats.load(reader, feed, selection).schema
    except Py4JJavaError as error:
        # Listings omit empty files, so the check above misses glob characters in their names.
        if "InvalidInputException" not in error.java_exception.toString():
            raise
        return _infer_from_text(spark, feed, selection)


def _infer_from_text(
    spark: SparkSession, feed: Feed, selection: Selection
) -> StructType:
    if feed.has_documents:
        text_df = read_bodies(spark, feed, selection)
    else:
        text_df = formats.strip_bom(read_lines(spark, feed, selection))
        # Inference plans its input twice, which would repeat the shuffle for an oversized file.
        if balance.has_oversized_file(spark, feed, selection):
            text_df = truncate_lineage(text_df)
    if feed.strict:
        # Inference drops empty objects. Single quotes are safe if the match is inside a string.
        with_placeholders = F.regexp_replace(
            TEXT_COLUMN, r":\s*\{\s*\}", f":{{'{PLACEHOLDER_FIELD}':null}}"
        )
        text_df = text_df.select(with_placeholders)
    return _infer_from_strings(text_df, feed)


def _infer_from_strings(text_df: DataFrame, feed: Feed) -> StructType:
    """Infer the schema of the JSON or XML strings in a single-column DataFrame.

    PySpark exposes this only for RDDs, which would serialise every string through Python.
    """
    spark = text_df.sparkSession
    java_dataset = getattr(text_df._jdf, "as")(
        spark._jvm.org.apache.spark.sql.Encoders.STRING()
    )
    reader = spark.read.options(**formats.format_options(feed))._jreader
    return DataFrame(getattr(reader, feed.format)(java_dataset), spark).schema


def _normalise_inferred_type(inferred: DataType) -> DataType:
    """Deduplicate fields that Spark infers from repeated keys, and drop unneeded placeholders."""
    match inferred:
        case StructType():
            types = {}
            for field in inferred:
                dtype = _normalise_inferred_type(field.dataType)
                types[field.name] = (
                    dtype if types.get(field.name, dtype) == dtype else StringType()
                )
            if len(types) > 1:
                types.pop(PLACEHOLDER_FIELD, None)
            return StructType(list(map(StructField, types, types.values())))
        case ArrayType():
            return ArrayType(_normalise_inferred_type(inferred.elementType))
    return inferred
