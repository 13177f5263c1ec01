import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.types import (
    ArrayType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from landfall import SchemaConflict
from landfall.schemas import apply_hints, as_struct, evolve

pytestmark = pytest.mark.usefixtures("spark")


def run_evolve(table_ddl, batch_ddl, **options):
    return evolve(as_struct(table_ddl), as_struct(batch_ddl), **options)


@pytest.mark.parametrize(
    ("table", "batch", "merged"),
    [
        ("a int, b string", "c date, A int", "a int, b string, c date"),
        (
            "r struct<a:int>",
            "r struct<b:string, a:bigint>",
            "r struct<a:bigint, b:string>",
        ),
        (
            "r array<struct<a:int>>",
            "r array<struct<b:int>>",
            "r array<struct<a:int, b:int>>",
        ),
        ("m map<string,float>", "m map<string,double>", "m map<string,double>"),
        ("a double, b bigint", "a bigint, b int", "a double, b bigint"),
        ("a decimal(5,2)", "a decimal(9,2)", "a decimal(9,2)"),
        (
            "a bigint, b decimal(38,18)",
            "a double, b bigint",
            "a decimal(38,18), b decimal(38,18)",
        ),
        ("a date", "a void, b void", "a date, b string"),
    ],
)
def test_schema_evolution_adds_fields_and_widens_types(table, batch, merged):
    assert run_evolve(table, batch) == as_struct(merged)


def test_every_conflict_is_reported_with_both_types():
    with pytest.raises(SchemaConflict) as exc_info:
        run_evolve(
            "z bigint, r struct<a:int>, ok int", "z date, r struct<a:string>, ok int"
        )
    assert exc_info.value.conflicts == [
        (("r", "a"), "int", "string"),
        (("z",), "bigint", "date"),
    ]
    assert exc_info.value.columns == ["r", "z"]


def test_disabling_add_columns_rejects_new_columns_except_corrupt_record():
    assert len(run_evolve("a int", "_corrupt_record string", add_columns=False)) == 2
    with pytest.raises(
        SchemaConflict, match="b is absent in the table and int in the batch"
    ):
        run_evolve("a int", "a int, b int", add_columns=False)


def test_hints_override_types_without_adding_or_dropping_fields():
    inferred_schema = as_struct(
        "a timestamp, r struct<n:bigint, other:string>, l string"
    )
    hints = as_struct(
        "A string, r struct<n:double, absent:int>, l array<string>, absent int"
    )
    expected_schema = as_struct(
        "a string, r struct<n:double, other:string>, l array<string>"
    )
    assert apply_hints(inferred_schema, hints) == expected_schema


def struct_strategy(children):
    fields = st.dictionaries(
        st.sampled_from("abcdef"), children, min_size=1, max_size=3
    )
    return fields.map(
        lambda types: StructType([StructField(*item) for item in types.items()])
    )


SCHEMA_STRATEGY = struct_strategy(
    st.recursive(
        st.sampled_from([IntegerType(), LongType(), DoubleType(), StringType()]),
        lambda children: struct_strategy(children) | children.map(ArrayType),
        max_leaves=4,
    )
)


def get_leaf_paths(data_type, path=()):
    match data_type:
        case StructType():
            return {
                leaf
                for f in data_type
                for leaf in get_leaf_paths(f.dataType, (*path, f.name))
            }
        case ArrayType():
            return get_leaf_paths(data_type.elementType, path)
    return {path}


@given(SCHEMA_STRATEGY, SCHEMA_STRATEGY)
def test_schema_evolution_preserves_fields_and_is_idempotent(
    table_schema, batch_schema
):
    try:
        merged_schema = evolve(table_schema, batch_schema)
    except SchemaConflict as exc:
        assert set(exc.columns) <= set(table_schema.names) & set(batch_schema.names)
    else:
        assert get_leaf_paths(merged_schema) == get_leaf_paths(
            table_schema
        ) | get_leaf_paths(batch_schema)
        assert (
            evolve(merged_schema, batch_schema)
            == evolve(merged_schema, table_schema)
            == merged_schema
        )
