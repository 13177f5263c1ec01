"""Tests for licence detection. The copyright holders and the in-house licence are fictional."""

import textwrap

from pyspark.sql import functions as F

from landfall.llm.license_texts import NO_LICENSE, TEXTS, full_texts
from landfall.llm.licenses import (
    normalize_lines,
    known_licenses,
    read_license_folder,
    scan_licenses,
)
from tests.helpers import row_multiset
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    with_conflicting_columns,
)

MIT, BSD = TEXTS["MIT"], TEXTS["BSD-3-Clause"]
RESPELLED_MIT = (
    MIT.replace("sublicense", "sub-licence").replace('"', "”").replace(" and ", " & ")
)
RENUMBERED_BSD = BSD.replace("1.", "(a)").replace("2.", "*").replace("holder", "owner")
CASES = [
    (f"MIT License\n\nCopyright (c) 2024 A. Nobody\n{MIT}", ["MIT"], "document"),
    (
        textwrap.indent(textwrap.fill(RESPELLED_MIT.upper(), 37), " * "),
        ["MIT"],
        "document",
    ),
    (f"© Example Ltd\r\nAll rights reserved.\r\n{BSD}", ["BSD-3-Clause"], "document"),
    (RENUMBERED_BSD, ["BSD-3-Clause"], "document"),
    (
        f"{generate_text(1, 40)}\n{TEXTS['MPL-2.0']} \n{generate_text(2, 40)}",
        ["MPL-2.0"],
        "paragraph",
    ),
    (
        f"{generate_text(3, 50_000)}\nlicenced under CC BY-NC 4.0",
        ["CC-BY-NC-4.0"],
        "line",
    ),
    (
        "# SPDX-License-Identifier: GPL-3.0\nAll rights reserved.",
        ["GPL-3.0", NO_LICENSE],
        "line",
    ),
    (f"{MIT}The Software shall be used for Good, not Evil.", [], None),
    (MIT.replace("free of charge", "for a fee"), [], None),
    ("This is not released under the MIT License.", [], None),
    ("Copyright 2020 A. Nobody", [], None),
]


def test_matches_only_complete_texts_regardless_of_formatting(spark):
    docs = documents(spark, [*enumerate(text for text, *_ in CASES), *EDGE_CASE_ROWS])
    expected = [(n, *result) for n, (_, *result) in enumerate(CASES)]
    expected += [(doc_id, [], None) for doc_id, _ in EDGE_CASE_ROWS]
    assert row_multiset(
        scan_licenses(docs, with_conflicting_columns(known_licenses(spark)))
    ) == row_multiset(expected)


def test_long_licenses_and_notices_match_standalone_and_embedded(spark):
    full_licenses = full_texts()
    gpl = full_licenses["GPL-3.0"]
    notice = gpl[
        gpl.index("This program is free software") : gpl.index("Also add information")
    ]
    known_texts = [
        *full_licenses.items(),
        *TEXTS.items(),
        ("GPL-3.0", notice),
        ("AGPL-3.0", notice.replace("GNU General", "GNU Affero General")),
        ("Apache-2.0", full_licenses["Apache-2.0"].partition("APPENDIX")[0]),
        ("MIT", RESPELLED_MIT.replace(" ", "\n\n")),
        (
            "BSD-3-Clause",
            RENUMBERED_BSD.replace("copyright owner", "copyright\n\nowner"),
        ),
    ]
    embed_in_text = f"{generate_text(1, 40)}\n\n{{}}\n\n{generate_text(2, 40)}".format
    # The notice template in the MPL-1.1 exhibit has "All Rights Reserved." on its own line.
    expected_licenses = {name: [name] for name, _ in known_texts} | {
        "MPL-1.1": [NO_LICENSE, "MPL-1.1"]
    }
    cases = [(text, expected_licenses[name], "document") for name, text in known_texts]
    cases += [
        (embed_in_text(text), expected_licenses[name], "paragraph")
        for name, text in known_texts
    ]
    cases += [
        (embed_in_text(f"{MIT}\n{BSD}\n{MIT}"), ["BSD-3-Clause", "MIT"], "paragraph")
    ] * 2
    cases += [
        (embed_in_text(MIT.replace("merge, publish", "publish, merge")), [], None)
    ]
    docs = documents(spark, list(enumerate(text for text, *_ in cases)))
    expected = [(n, *result) for n, (_, *result) in enumerate(cases)]
    assert row_multiset(scan_licenses(docs, known_licenses(spark))) == row_multiset(
        expected
    )


def test_each_normalized_text_maps_to_one_license(spark):
    by_text = known_licenses(spark).groupBy(
        F.replace(normalize_lines("text"), F.lit("\n"))
    )
    assert by_text.agg(F.count_distinct("license").alias("n")).filter("n > 1").isEmpty()


def test_catalog_read_from_files_matches_above_broadcast_threshold(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("landfall.llm.licenses._LARGEST_BROADCAST_ROWS", 0)
    (tmp_path / "House-1.0.txt").write_text("Share it,\nwhilst kind.")
    (tmp_path / "Alias.txt").write_text("Share it while kind")
    (tmp_path / "Blank.txt").write_text("...")
    docs = documents(
        spark, [(1, "SHARE IT WHILE KIND"), (1, "SHARE IT WHILE KIND"), (2, "")]
    )
    result_df = scan_licenses(docs, read_license_folder(spark, str(tmp_path)))
    assert row_multiset(result_df) == row_multiset(
        [*[(1, ["Alias", "House-1.0"], "document")] * 2, (2, [], None)]
    )


def test_empty_inputs_produce_no_matches(spark):
    null_licenses_df = spark.createDataFrame(
        [(None, "x"), ("A", None)], "license string, text string"
    )
    assert row_multiset(
        scan_licenses(documents(spark, [(1, "x")]), null_licenses_df)
    ) == row_multiset([(1, [], None)])
    assert scan_licenses(documents(spark, []), known_licenses(spark)).isEmpty()
