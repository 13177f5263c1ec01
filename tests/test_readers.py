"""Test the feed readers. The malformed files used here are synthetic."""

from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from landfall import InvalidSettings
from landfall.schemas import as_struct
from landfall.sources import balance, texts
from landfall.sources.documents import parse_xml_documents
from landfall.sources.formats import AVRO_SOURCE, TEXT_COLUMN
from landfall.sources.manifest import source_file
from landfall.sources.readers import read_feed
from landfall.sources.selection import select_files
from tests.helpers import (
    row_multiset,
    sorted_values,
    count_listed_files,
    session_settings,
    utc,
)

DAY_FOLDER = "feed/2024/11/23"
# Spark's built-in schema inference for whole documents would treat the second name as a glob.
parametrize_names = pytest.mark.parametrize("name", ["plain", "odd [1]+{b}"])
parametrize_compression = pytest.mark.parametrize("gz", ["", ".gz"])


def read(spark, feed):
    return read_feed(spark, feed, select_files(spark, feed, "2024"))


@pytest.mark.parametrize(
    ("file_type", "settings"),
    [
        *(
            (file_type, {})
            for file_type in ("xlsx", "JSON", ".json.gz", "parquet.gz", "avro.gz")
        ),
        ("xml", {}),
        ("xml.gz", {"row_tag": ""}),
        ("csv", {"strict": True}),
        ("json", {"strict": True, "options": {"Encoding": "UTF-16"}}),
    ],
)
def test_rejects_invalid_feed_settings(landing, file_type, settings):
    with pytest.raises(InvalidSettings):
        landing.feed(file_type, **settings)


@parametrize_compression
def test_csv_fields_are_read_as_strings_by_position(spark, landing, gz):
    landing.put(f"{DAY_FOLDER}/a.csv{gz}", 'a,b\r\n01,\r\n\r\n3\r\n4," x,y ",z\r\n')
    landing.put(f"{DAY_FOLDER}/header only.csv{gz}", "a,b\n")
    df = read(spark, landing.feed(f"csv{gz}"))
    assert df.schema == as_struct("a string, b string")
    assert row_multiset(df) == row_multiset([("01", None), ("3", None), ("4", " x,y ")])


@parametrize_compression
@pytest.mark.parametrize("largest", ["a,b", "a,b,c", "<html>"])
def test_csv_headers_are_merged_regardless_of_file_size(spark, landing, gz, largest):
    lines_by_header = {
        "a,b": "1,2",
        "a,b,c": "3,4,5",
        "\ufeff\nc,A": "6,7",
        "<html>": "busy",
    }
    for index, (header, line) in enumerate(lines_by_header.items()):
        padding = "\n" * 5000 * (header == largest)
        landing.put(f"{DAY_FOLDER}/[{index}].csv{gz}", f"{header}\n{line}\n{padding}")
    df = read(spark, landing.feed(f"csv{gz}"))
    assert df.columns == ["a", "b", "c", "<html>"]
    assert row_multiset(df.fillna("-")) == row_multiset(
        [[*"12--"], [*"345-"], [*"7-6-"], [*"---", "busy"]]
    )


def test_rejects_csv_feed_with_too_many_distinct_headers(spark, landing, monkeypatch):
    monkeypatch.setattr("landfall.sources.selection._MOST_HEADERS", 2)
    for index in range(3):
        landing.put(f"{DAY_FOLDER}/{index}.csv", f"{index},x\n")
    with pytest.raises(InvalidSettings, match="3 different headers"):
        read(spark, landing.feed("csv"))


def test_reader_options_override_defaults(spark, landing):
    landing.put(f"{DAY_FOLDER}/a.csv", 'a;b\n"two\nlines";2\n')
    feed = landing.feed("csv", options={"sep": ";", "multiLine": "true"})
    assert row_multiset(read(spark, feed)) == row_multiset([("two\nlines", "2")])


@parametrize_compression
def test_json_lines_reader_infers_timestamps_and_keeps_corrupt_records(
    any_session, landing, gz
):
    landing.put(
        f"{DAY_FOLDER}/a.json{gz}", '{"a":1,"t":"2024-01-01T01:02:03"}\n\n{bad\n'
    )
    df = read(any_session, landing.feed(f"json{gz}"))
    assert df.schema == as_struct("_corrupt_record string, a bigint, t timestamp")
    assert row_multiset(df) == row_multiset(
        [(None, 1, utc("2024-01-01T01:02:03")), ("{bad", None, None)]
    )


def test_strict_mode_returns_one_row_per_nonblank_line(spark, landing):
    invalid_lines = ['[{"a":2},{"a":3}]', "[]", '{"a":4}{"a":5}']
    landing.put(f"{DAY_FOLDER}/a.json", "\n".join(['{"a":1}', " ", *invalid_lines]))
    assert sorted_values(read(spark, landing.feed()), "a") == [1, 2, 3, 4]
    strict_df = read(spark, landing.feed(strict=True)).select("a", "_corrupt_record")
    assert row_multiset(strict_df) == row_multiset(
        [(1, None), *((None, line) for line in invalid_lines)]
    )


@parametrize_names
@parametrize_compression
def test_multiline_json_returns_one_row_per_element(spark, landing, name, gz):
    landing.put(
        f"{DAY_FOLDER}/{name}.json{gz}",
        '\ufeff[{"a":1,"t":"2024-01-01T01:02:03Z"},\n{"a":2}]',
    )
    landing.put(f"{DAY_FOLDER}/bare.json{gz}", '{\n"a":3}')
    landing.put(f"{DAY_FOLDER}/blank.json{gz}", " \n")
    df = read(spark, landing.feed(f"json{gz}", multiline=True))
    assert df.schema == as_struct("a bigint, t string")
    assert sorted_values(df, "a") == [1, 2, 3]


@pytest.mark.parametrize("strict", [False, True])
def test_truncated_json_document_returns_one_corrupt_record(spark, landing, strict):
    document = '[{"a": 1, "r": {"l": ["x", {"b": 2}]}}, {"a": 2}]'
    truncated_docs = [document[:length] for length in range(1, len(document))]
    for index, text in enumerate([document, *truncated_docs]):
        landing.put(f"{DAY_FOLDER}/{index}.json", text)
    df = read(spark, landing.feed(multiline=True, strict=strict)).select(
        "_corrupt_record", "a"
    )
    assert row_multiset(df) == row_multiset(
        [(None, 1), (None, 2), *((text, None) for text in truncated_docs)]
    )


def test_strict_mode_preserves_invalid_documents_including_trailing_content(
    spark, landing
):
    invalid_docs = ['{"a":3}\n{"a":4}', '[{"a":5}] <html>', "{'a':6}", "7", "null"]
    invalid_docs += [
        '[{"a":8}],"more":[{"a":9}]',
        '{"a":8},"x":1',
        '{"a":8},{"a":9}',
        '[],["1"]] x',
    ]
    for index, text in enumerate(
        ['[{"a":1}, null]', '{"a":2}', "[]", " ", *invalid_docs]
    ):
        landing.put(f"{DAY_FOLDER}/{index}.json", text)
    df = read(spark, landing.feed(multiline=True, strict=True)).select(
        "_corrupt_record", "a"
    )
    valid_rows = [(None, 1), (None, None), (None, 2)]
    assert row_multiset(df) == row_multiset(
        [*valid_rows, *((text, None) for text in invalid_docs)]
    )


@pytest.mark.parametrize("multiline", [False, True])
def test_strict_mode_preserves_raw_record_on_type_mismatch(spark, landing, multiline):
    valid = '{"port":22,"ip":"a"}'
    mismatched = '{"port":"443","ip":"b"}'
    landing.put(
        f"{DAY_FOLDER}/a.json",
        f"[{valid},{mismatched}]" if multiline else f"{valid}\n{mismatched}",
    )
    df = read(spark, landing.feed(strict=True, multiline=multiline, hints="port int"))
    assert df.columns == ["_corrupt_record", "ip", "port", "_misfit_record"]
    assert row_multiset(df) == row_multiset(
        [(None, "a", 22, None), (None, "b", None, mismatched)]
    )


def test_stix_bundle_is_read_as_single_row(spark, landing):
    landing.put_lines(
        f"{DAY_FOLDER}/a.stix.gz",
        {"type": "bundle", "objects": [{"id": "1"}, {"id": "2"}]},
    )
    df = read(spark, landing.feed("stix.gz", multiline=True))
    assert row_multiset(df.select("type", "objects.id")) == row_multiset(
        [("bundle", ["1", "2"])]
    )


@parametrize_names
@parametrize_compression
def test_xml_is_read_from_every_folder(spark, landing, name, gz):
    item = '<i id="1"><t>x</t><t>y</t><p c="EUR">1.5</p></i>'
    landing.put(
        f"{DAY_FOLDER}/{name}.xml{gz}",
        f'<?xml version="1.0"?><r><items>{item}</items></r>',
    )
    landing.put(
        f"feed/2024/11/24/b.xml{gz}", '<r><items><i id="2"><z>007</z></i></items></r>'
    )
    landing.put(f"feed/2024/11/24/empty.xml{gz}", "")
    df = read(spark, landing.feed(f"xml{gz}", row_tag="i"))
    schema = "_id bigint, p struct<_VALUE:double, _c:string>, t array<string>, z bigint"
    assert df.schema == as_struct(schema)
    assert row_multiset(df) == row_multiset(
        [(1, (1.5, "EUR"), ["x", "y"], None), (2, None, None, 7)]
    )


@pytest.mark.parametrize(
    "bodies",
    [
        ['<r><a><i x="1"/></a><b><c><i y="2"><i>3</i></i></c></b></r>'],
        [
            '<?xml version="1.0"?>\n<!-- one -->\n<!DOCTYPE i>\n<i x="1"/>',
            "<html><p>no</p></html>",
        ],
        ["<r><i>1</i><i>2</i></r>"],
        ['<r xmlns:n="urn:n"><i><n:x><![CDATA[</i>]]></n:x></i></r>'],
    ],
)
def test_xml_schema_and_rows_match_spark_reader(spark, landing, bodies):
    paths = [
        str(landing.put(f"{DAY_FOLDER}/{index}.xml", body))
        for index, body in enumerate(bodies)
    ]
    expected_df = spark.read.xml(paths, rowTag="i")
    df = read(spark, landing.feed("xml", row_tag="i"))
    assert (df.schema, row_multiset(df)) == (
        expected_df.schema,
        row_multiset(expected_df),
    )


@pytest.mark.parametrize("options", [{}, {"encoding": "UTF-16"}])
def test_utf16_documents_preserve_fields(spark, landing, options):
    landing.put(f"{DAY_FOLDER}/a.json", '{"é": 1}'.encode("utf-16"))
    assert sorted_values(
        read(spark, landing.feed(multiline=True, options=options)), "`é`"
    ) == [1]


@parametrize_names
@pytest.mark.parametrize("content", ["", "<r/>"])
def test_large_xml_schema_inference_handles_files_without_records(
    spark, landing, monkeypatch, name, content
):
    monkeypatch.setattr("landfall.sources.xml_rows._CHARACTERS_AT_ONCE", 3)
    landing.put(f"{DAY_FOLDER}/large.xml", '<r><i id="1"/></r>')
    landing.put(f"{DAY_FOLDER}/{name}.xml", content)
    assert sorted_values(read(spark, landing.feed("xml", row_tag="i")), "_id") == [1]


@pytest.mark.parametrize("at_once", [3, 1 << 20])
def test_xml_schema_inference_is_independent_of_chunk_size(
    spark, landing, monkeypatch, at_once
):
    monkeypatch.setattr("landfall.sources.xml_rows._CHARACTERS_AT_ONCE", at_once)
    landing.put(
        f"{DAY_FOLDER}/a.xml", "<r><x><i><a>1</a></i></x><y><i><a>1.5</a></i></y></r>"
    )
    landing.put(f"{DAY_FOLDER}/cut.xml", "<r><i><only>a &lt; b</only></i><i><a>")
    df = read(spark, landing.feed("xml", row_tag="i"))
    assert df.schema == as_struct("_corrupt_record string, a double, only string")
    valid_df = df.select("a", "only").dropna("all")
    assert row_multiset(valid_df) == row_multiset(
        [(1, None), (1.5, None), (None, "a < b")]
    )


@parametrize_names
def test_malformed_xml_does_not_fail_load(spark, landing, name):
    landing.put(f"{DAY_FOLDER}/{name}.xml", '<r><i id="1"/></r>')
    landing.put(f"{DAY_FOLDER}/cut.xml", "<r><i id=")
    assert 1 in sorted_values(read(spark, landing.feed("xml", row_tag="i")), "_id")


def test_malformed_xml_bodies_return_no_records(spark):
    document = '<r><i id="1"/><i id="2"/></r>'
    bodies = [document, *(document[:length] for length in range(len(document)))]
    df = spark.createDataFrame([(body,) for body in bodies], "body string")
    assert sorted_values(parse_xml_documents(df, "body", "i", "_id int"), "_id") == [
        1,
        2,
    ]


@pytest.mark.parametrize(
    ("file_type", "source"), [("avro", AVRO_SOURCE), ("parquet", "parquet")]
)
def test_avro_and_parquet_preserve_types_and_merge_schemas(
    spark, landing, tmp_path, file_type, source
):
    def write_landing_file(name, row, schema):
        spark.createDataFrame([row], schema).coalesce(1).write.save(
            str(tmp_path / name), source
        )
        (part_file,) = (tmp_path / name).glob("part-*")
        landing.put(f"{DAY_FOLDER}/{name}.{file_type}", part_file.read_bytes())

    schema = (
        "i int, d decimal(5,2), day date, t timestamp, l array<string>, s struct<a:int>"
    )
    row = (
        1,
        Decimal("1.50"),
        date(2024, 1, 1),
        utc("2024-01-01T00:00:00.000001"),
        [],
        (None,),
    )
    landing.put(f"{DAY_FOLDER}/0 empty.{file_type}", "")
    write_landing_file("a", (*row, "old"), f"{schema}, dropped string")
    write_landing_file(
        "b", (*row, "brief"), f"{schema.replace('i int', 'i bigint')}, passing string"
    )
    write_landing_file("c [1]", (*row, "new"), f"{schema}, added string")

    df = read(spark, landing.feed(file_type))
    widened_schema = schema.replace("i int", "i bigint")
    assert df.schema == as_struct(
        f"{widened_schema}, dropped string, passing string, added string"
    )
    assert row_multiset(df) == row_multiset(
        [
            (*row, "old", None, None),
            (*row, None, "brief", None),
            (*row, None, None, "new"),
        ]
    )


def test_hints_and_declared_schemas_override_inferred_types(spark, landing):
    landing.put_lines(f"{DAY_FOLDER}/a.json", {"year": "2024", "score": 7})
    hinted_df = read(spark, landing.feed(hints="year string, absent int"))
    assert hinted_df.schema == as_struct(
        "score bigint, year string, _corrupt_record string"
    )
    declared_df = read(spark, landing.feed(schema="score double, absent int"))
    assert row_multiset(declared_df) == row_multiset([(7.0, None, None)])


@pytest.mark.parametrize("setting", ["hints", "schema"])
def test_type_mismatch_is_kept_as_corrupt_record(spark, landing, setting):
    landing.put(f"{DAY_FOLDER}/a.json", line := '{"score": "high"}')
    assert row_multiset(
        read(spark, landing.feed(**{setting: "score double"}))
    ) == row_multiset([(None, line)])


@pytest.mark.parametrize("strict", [False, True])
def test_duplicate_keys_and_case_variants_do_not_fail_batch(spark, landing, strict):
    lines = ['{"id": 1, "id": 2, "l": [{"a": 1, "a": "x"}]}', '{"id": 3, "ID": 4}']
    landing.put(f"{DAY_FOLDER}/a.json", "\n".join(lines))
    df = read(spark, landing.feed(strict=strict, hints="id int"))
    assert row_multiset(df.select("id", "l.a")) == row_multiset([(2, ["x"]), (3, None)])


def count_nonempty_partitions(df):
    return len(
        set(sorted_values(df.withColumn("task", F.spark_partition_id()), "task"))
    )


@pytest.mark.parametrize("strict", [False, True])
def test_oversized_gzip_file_is_repartitioned(spark, landing, monkeypatch, strict):
    array_lines = [
        '[{"a":2},{"a":3}]',
        "[]",
        "[1]",
        '[{"a":2},{"a":"x"}]',
        '\ufeff{"a":8}',
    ]
    edge_cases = [
        *array_lines,
        '{"a":4}{"a":5}',
        "{'a':6}",
        '{"a":7,',
        "null",
        "7",
        " ",
    ]
    path = f"{DAY_FOLDER}/a.json.gz"
    landing.put(
        path, "\n".join(['{"a":1,"t":"2024-01-01T01:02:03"}'] * 50 + edge_cases)
    )
    feed = landing.feed("json.gz", strict=strict, hints="a bigint")
    baseline_df = read(spark, feed)

    monkeypatch.setattr(balance, "_OVERSIZE_BYTES", 0)
    monkeypatch.setattr(balance, "_TASK_BYTES", (100, 100))
    repartitioned_df = read(spark, feed)
    assert (repartitioned_df.schema, row_multiset(repartitioned_df)) == (
        baseline_df.schema,
        row_multiset(baseline_df),
    )
    assert count_nonempty_partitions(repartitioned_df) > 4 * count_nonempty_partitions(
        baseline_df
    )
    assert set(
        row_multiset(
            repartitioned_df.select(source_file(repartitioned_df, landing.root))
        )
    ) == {(path,)}


def test_small_files_are_coalesced_into_one_partition(spark, landing, monkeypatch):
    for index in range(20):
        landing.put(f"{DAY_FOLDER}/{index}.csv", f"a\n{index}\n")
    baseline_df = read(spark, landing.feed("csv"))
    monkeypatch.setattr(balance, "_SWARM_FILES", 20)
    coalesced_df = read(spark, landing.feed("csv"))
    assert row_multiset(coalesced_df) == row_multiset(baseline_df)
    assert count_nonempty_partitions(coalesced_df) == 1


@parametrize_compression
@pytest.mark.parametrize("read_texts", [texts.read_lines, texts.read_bodies])
def test_small_file_reader_returns_same_bytes_as_spark_reader(
    spark, landing, monkeypatch, read_texts, gz
):
    contents = [
        "a\r\nb\rc\n\n \nd",
        "\ufeffa\n\ufeffb\n",
        "\ufeff",
        b"\xff\x00\n\xe2\x82",
    ]
    contents += [
        "",
        " \n",
        "a\x0b\x0c\x85\u2028b",
        "same\r\n" * 9,
        "\n".join(map(str, range(2000))),
    ]
    for index, content in enumerate(contents):
        landing.put(f"{DAY_FOLDER}/_late/{index} [1]+{{b}}%20.json{gz}", content)
    landing.put(f"{DAY_FOLDER}/_hidden.json{gz}", "a")
    feed = landing.feed(f"json{gz}")
    selection = select_files(spark, feed, "2024")

    def read_hex_rows():
        df = read_texts(spark, feed, selection)
        return row_multiset(df.withColumn(TEXT_COLUMN, F.hex(TEXT_COLUMN)))

    expected_rows = read_hex_rows()
    initial_listed_count = count_listed_files(spark)
    monkeypatch.setattr(balance, "_SWARM_FILES", 2)
    monkeypatch.setattr(texts, "_SMALL_FILE_BYTES", 1000)
    assert read_hex_rows() == expected_rows
    assert count_listed_files(spark) - initial_listed_count == 1


def test_chunked_read_preserves_line_boundaries(spark, landing, monkeypatch):
    landing.put(f"{DAY_FOLDER}/a.json.gz", '{"a": "é"}\r\n' * 200_000)
    monkeypatch.setattr(balance, "_SWARM_FILES", 1)
    feed = landing.feed("json.gz")
    lines_df = texts.read_lines(spark, feed, select_files(spark, feed, "2024"))
    assert row_multiset(lines_df.groupBy(TEXT_COLUMN).count()) == row_multiset(
        [('{"a": "é"}', 200_000)]
    )


def test_reader_options_apply_to_many_small_files(spark, landing, monkeypatch):
    landing.put(f"{DAY_FOLDER}/a.json", '{"a": 1};{"b": 2}')
    landing.put_lines(f"{DAY_FOLDER}/a.json.gz", {"a": 1})
    landing.put(f"{DAY_FOLDER}/b.json.gz", "").write_bytes(b"no gzip")
    monkeypatch.setattr(balance, "_SWARM_FILES", 1)
    assert row_multiset(
        read(spark, landing.feed(options={"lineSep": ";"}))
    ) == row_multiset([(1, None), (None, 2)])
    with session_settings(spark, {"spark.sql.files.ignoreCorruptFiles": "true"}):
        assert row_multiset(read(spark, landing.feed("json.gz"))) == row_multiset(
            [(1,)]
        )
