"""Schema evolution for tables, and schema hints that keep inferred types stable.

Field names are matched case-insensitively, as Spark resolves them.
"""

from collections.abc import Iterator, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    ByteType,
    DataType,
    DecimalType,
    DoubleType,
    FloatType,
    IntegerType,
    IntegralType,
    LongType,
    MapType,
    NullType,
    ShortType,
    StringType,
    StructField,
    StructType,
)

from landfall.errors import FieldChange, SchemaConflict

type SchemaLike = StructType | str

# Holds the raw text of records that the JSON and XML readers cannot parse.
CORRUPT_COLUMN = "_corrupt_record"
# In strict mode, holds the raw text of well-formed records that have a value of the wrong type.
TYPE_MISMATCH_COLUMN = "_misfit_record"
READER_COLUMNS = (CORRUPT_COLUMN, TYPE_MISMATCH_COLUMN)
# Parquet cannot store an empty struct, so empty objects get this always-null field.
PLACEHOLDER_FIELD = "_no_fields"

# Parquet files written with an earlier type in a chain can be read as any later one, so a column
# can be widened along a chain without rewriting the table.
_WIDENING_CHAINS = (
    (ByteType(), ShortType(), IntegerType(), LongType()),
    (ByteType(), ShortType(), IntegerType(), DoubleType()),
    (FloatType(), DoubleType()),
)
# Stored 64-bit integers cannot be read as floats, so they widen to this type to hold fractions.
_GENERIC_DECIMAL = DecimalType(38, 18)


def as_struct(schema: SchemaLike) -> StructType:
    """A schema given either as a type or as text such as `id bigint, tags array<string>`."""
    return StructType.fromDDL(schema) if isinstance(schema, str) else schema


def empty_dataframe(spark: SparkSession, schema: SchemaLike) -> DataFrame:
    """Create a DataFrame that the optimizer knows is empty, so Spark runs no tasks for it."""
    return spark.createDataFrame([], schema).filter(F.lit(False))


def find_field(parent: DataType | None, name: str) -> StructField | None:
    """Return the named field, or None if it is missing or `parent` is not a struct."""
    if not isinstance(parent, StructType):
        return None
    return next((field for field in parent if field.name.lower() == name.lower()), None)


def type_at(parent: DataType | None, *path: str) -> DataType | None:
    """Return the type of the nested struct field at `path`, or None if it does not exist."""
    for name in path:
        field = find_field(parent, name)
        parent = field.dataType if field else None
    return parent


def with_corrupt_column(schema: StructType) -> StructType:
    """Return `schema` with the corrupt record column appended if it is missing."""
    if find_field(schema, CORRUPT_COLUMN):
        return schema
    return StructType([*schema, StructField(CORRUPT_COLUMN, StringType())])


def column_list(schema: StructType) -> list[dict[str, str]]:
    """Return the `name` and `type` string of each top-level column, as stored in logs."""
    return [
        {"name": field.name, "type": field.dataType.simpleString()} for field in schema
    ]


def to_storage_type(data_type: DataType) -> DataType:
    """Normalise a type for storage: fully nullable, no metadata, and NullType as string."""
    match data_type:
        case StructType():
            return StructType(
                [StructField(f.name, to_storage_type(f.dataType)) for f in data_type]
            )
        case ArrayType():
            return ArrayType(to_storage_type(data_type.elementType))
        case MapType():
            return MapType(
                to_storage_type(data_type.keyType), to_storage_type(data_type.valueType)
            )
        case NullType():
            return StringType()
    return data_type


def apply_hints(
    inferred: DataType, hint: DataType | None, *, partial: bool = False
) -> DataType:
    """Recursively override inferred field types with their hinted types.

    A hint never adds fields missing from the files or drops fields it doesn't mention. If names
    differ only in case, which tables don't support, only the hint's spelling is kept.
    A `partial` hint lists only some fields of each struct, so it cannot replace a type that was
    not inferred as a struct.
    """
    match inferred, hint:
        case _, None:
            return inferred
        case StructType(), StructType():
            hinted_names = {
                name.lower(): name for name in hint.names if name in inferred.names
            }
            fields = [
                f
                for f in inferred
                if hinted_names.get(f.name.lower(), f.name) == f.name
            ]
            types = (
                apply_hints(f.dataType, type_at(hint, f.name), partial=partial)
                for f in fields
            )
            return StructType(
                [StructField(f.name, hinted) for f, hinted in zip(fields, types)]
            )
        case ArrayType(), ArrayType():
            return ArrayType(
                apply_hints(inferred.elementType, hint.elementType, partial=partial)
            )
        case _, StructType() if partial:
            return inferred
    return hint


def diff_schemas(
    table: DataType | None, batch: DataType, path: tuple[str, ...] = ()
) -> Iterator[FieldChange]:
    """Yield a change for each batch field, at any depth, that is new or has a different type."""
    match table, batch:
        case None, _:
            yield FieldChange(path, None, batch.simpleString())
        case StructType(), StructType():
            for f in batch:
                yield from diff_schemas(
                    type_at(table, f.name), f.dataType, (*path, f.name)
                )
        case ArrayType(), ArrayType():
            yield from diff_schemas(
                table.elementType, batch.elementType, (*path, "element")
            )
        case _ if table.simpleString() != batch.simpleString():
            yield FieldChange(path, table.simpleString(), batch.simpleString())


def evolve(
    table: StructType, batch: StructType, *, add_columns: bool = True
) -> StructType:
    """Merge a batch schema into a table schema and return the result.

    Existing fields keep their order, new fields are added at any depth, and numeric types are
    widened where the stored files allow. Raises `SchemaConflict` listing every other type change
    and, unless `add_columns` is set, every new top-level column. `READER_COLUMNS` are always
    allowed because they come from the reader, not the feed.
    """
    conflicts: list[FieldChange] = []
    merged = _merge_types(table, batch, (), conflicts)
    if not add_columns:
        conflicts += [
            FieldChange((field.name,), None, field.dataType.simpleString())
            for field in merged.fields[len(table) :]
            if field.name not in READER_COLUMNS
        ]
    if conflicts:
        raise SchemaConflict(conflicts)
    return to_storage_type(merged)


def union_with_schema_evolution(dfs: Sequence[DataFrame]) -> DataFrame:
    """Union DataFrames using their merged schema. A single DataFrame is returned unchanged."""
    if len(dfs) == 1:
        return dfs[0]
    schema = reduce(evolve, (df.schema for df in dfs))
    return reduce(DataFrame.union, (df.to(schema) for df in dfs))


def _merge_types(
    stored: DataType,
    incoming: DataType | None,
    path: tuple[str, ...],
    conflicts: list[FieldChange],
) -> DataType:
    match stored, incoming:
        case (_, None | NullType()) | (DoubleType(), LongType()):
            return stored
        case StructType(), StructType():
            existing_fields = [
                StructField(
                    f.name,
                    _merge_types(
                        f.dataType,
                        type_at(incoming, f.name),
                        (*path, f.name),
                        conflicts,
                    ),
                )
                for f in stored
            ]
            new_fields = [
                f
                for f in incoming
                if not find_field(stored, f.name) and f.name != PLACEHOLDER_FIELD
            ]
            return StructType(existing_fields + new_fields)
        case ArrayType(), ArrayType():
            element_path = (*path, "element")
            return ArrayType(
                _merge_types(
                    stored.elementType, incoming.elementType, element_path, conflicts
                )
            )
        case MapType(), MapType() if stored.keyType == incoming.keyType:
            value_type = _merge_types(
                stored.valueType, incoming.valueType, (*path, "value"), conflicts
            )
            return MapType(stored.keyType, value_type)
        case DecimalType(), DecimalType() if stored.scale == incoming.scale:
            return DecimalType(max(stored.precision, incoming.precision), stored.scale)
        case LongType(), FloatType() | DoubleType():
            return _GENERIC_DECIMAL
        case DecimalType(), IntegralType() | FloatType() | DoubleType() if (
            stored == _GENERIC_DECIMAL
        ):
            return stored
    for chain in _WIDENING_CHAINS:
        if stored in chain and incoming in chain:
            return max(stored, incoming, key=chain.index)
    if stored != incoming:
        conflicts.append(
            FieldChange(path, stored.simpleString(), incoming.simpleString())
        )
    return stored
