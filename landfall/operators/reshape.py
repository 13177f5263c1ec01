"""Column projections used to compose feed rules.

Each projection is driven by the batch's schema and preserves the row count. A field may be missing
from a batch, or untyped because all its values are null; neither case should fail a load.
"""

from collections.abc import Callable, Collection, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DataType,
    MapType,
    StructField,
    StructType,
    TimestampType,
)

from landfall.errors import FieldChange, SchemaConflict
from landfall.functions.columns import named, quoted
from landfall.schemas import diff_schemas, find_field, type_at

_NESTED_TYPES = (ArrayType, MapType, StructType)
_COMPACT_JSON_OPTIONS = {"ignoreNullFields": "true", "timeZone": "UTC"}


def as_text(value: Column, data_type: DataType) -> Column:
    """Convert a value to a string, using compact JSON for nested types and UTC for timestamps."""
    if isinstance(data_type, _NESTED_TYPES):
        return F.to_json(value, _COMPACT_JSON_OPTIONS)
    if isinstance(data_type, TimestampType):
        epoch = F.lit("1970-01-01").cast("timestamp_ntz")
        value = epoch + F.expr("INTERVAL 1 MICROSECOND") * F.unix_micros(value)
    return value.cast("string")


def unwrap_struct(batch: DataFrame, name: str, keep: Collection[str] = ()) -> DataFrame:
    """Flatten the struct `name` into top-level columns, dropping other columns not in `keep`.

    A column in `keep` takes precedence over a field of the same name. To prevent data loss, the
    batch fails if `name` is not a struct and has non-null values, or if `name` is missing and
    the batch has columns outside `keep`.
    """
    wrapper_type = type_at(batch.schema, name)
    passthrough_cols = [named(column) for column in keep]
    if wrapper_type is None:
        if set(batch.columns) - set(keep):
            raise SchemaConflict([FieldChange((name,), "required", "absent")])
        return batch.select(*passthrough_cols)
    if not isinstance(wrapper_type, StructType):
        message = f"{name} should hold an object, not {wrapper_type.simpleString()}"
        return batch.filter(
            F.assert_true(named(name).isNull(), message).isNull()
        ).select(*passthrough_cols)
    reserved_names = {column.lower() for column in keep}
    fields = [
        field for field in wrapper_type.names if field.lower() not in reserved_names
    ]
    return batch.select(
        *(named(name)[field].alias(field) for field in fields), *passthrough_cols
    )


def nested_to_json(batch: DataFrame) -> DataFrame:
    """Serialize array, map and struct columns to compact JSON, omitting null fields."""
    return _columns_to_text(
        batch, lambda field: isinstance(field.dataType, _NESTED_TYPES)
    )


def scalars_to_string(batch: DataFrame, keep: Collection[str] = ()) -> DataFrame:
    """Cast scalar columns to strings, except those in `keep`."""
    return _columns_to_text(
        batch,
        lambda field: field.name not in keep
        and not isinstance(field.dataType, _NESTED_TYPES),
    )


def _columns_to_text(
    batch: DataFrame, predicate: Callable[[StructField], bool]
) -> DataFrame:
    fields = filter(predicate, batch.schema)
    return batch.withColumns(
        {f.name: as_text(named(f.name), f.dataType) for f in fields}
    )


def parse_columns(
    batch: DataFrame, parsers: Mapping[str, Callable[[Column], Column]]
) -> DataFrame:
    """Convert each column in `parsers` to a string and replace it with the parsed value.

    The result has the parser's type regardless of input type, and is null if the column is missing.
    """

    def get_string_column(name: str) -> Column:
        data_type = type_at(batch.schema, name)
        return (
            F.lit(None).cast("string")
            if data_type is None
            else as_text(named(name), data_type)
        )

    return batch.withColumns(
        {name: parse(get_string_column(name)) for name, parse in parsers.items()}
    )


def rename_nested_field(batch: DataFrame, parent: str, old: str, new: str) -> DataFrame:
    """Rename a field of the struct `parent`, preserving its position, type and values.

    A null struct stays null, and a batch without the field is returned unchanged.
    """
    struct = type_at(batch.schema, parent)
    target = find_field(struct, old)
    if target is None:
        return batch
    renamed = [
        StructField(new, field.dataType) if field is target else field
        for field in struct
    ]
    return batch.withColumn(parent, named(parent).cast(StructType(renamed)))


def cast_null_fields_to_void(batch: DataFrame, table_schema: StructType) -> DataFrame:
    """Cast all-null fields at any depth to void so they can adopt the table's types.

    Schema inference types these fields as strings. The batch is scanned only if it has a string
    field where the table has a different type.
    """
    changes = diff_schemas(table_schema, batch.schema)
    candidates = [
        path
        for path, existing, incoming in changes
        if existing and incoming == "string"
    ]
    if not candidates:
        return batch
    schema = batch.schema
    populated = (
        _is_populated(named(root), type_at(schema, root), rest)
        for root, *rest in candidates
    )
    for (root, *rest), has_value in zip(
        candidates, batch.agg(*map(F.bool_or, populated)).first()
    ):
        if not has_value:
            batch = batch.withColumn(
                root, _cast_to_void(named(root), type_at(schema, root), rest)
            )
    return batch


def _is_populated(value: Column, data_type: DataType, path: Sequence[str]) -> Column:
    if not path:
        return value.isNotNull()
    if isinstance(data_type, ArrayType):
        return F.exists(
            value, lambda x: _is_populated(x, data_type.elementType, path[1:])
        )
    return _is_populated(value[path[0]], type_at(data_type, path[0]), path[1:])


def _cast_to_void(value: Column, data_type: DataType, path: Sequence[str]) -> Column:
    if not path:
        return F.lit(None)
    if isinstance(data_type, ArrayType):
        return F.transform(
            value, lambda x: _cast_to_void(x, data_type.elementType, path[1:])
        )
    child = _cast_to_void(value[path[0]], type_at(data_type, path[0]), path[1:])
    return value.withField(quoted(path[0]), child)
