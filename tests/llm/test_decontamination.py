"""Tests for benchmark decontamination. All benchmark questions are synthetic."""

import pytest

from landfall.llm import templates
from landfall.llm.decontamination import drop_leaks, find_leaks
from landfall.llm.templates import Slot
from tests.helpers import row_multiset
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    with_conflicting_columns,
)

RACE_TEMPLATE = (
    "{a} runs {n} {u} every morning and {b} runs {m} {u} every evening. If {a} rests for {k} days, "
    "how many more {u} has {b} run than {p}?"
)
SHOP_TEMPLATE = "A shop sells pens at ${n} each and gives {m}% off on boxes, so what does {a} pay for {k}?"
PLAIN_TEXT = "the quick census of coastal wetlands found that herons nest later where the tide is strong"
BENCHMARK_ITEMS = [
    (1, RACE_TEMPLATE.format(a="Tom", b="Lena", n=3, m=5, k=2, u="km", p="him")),
    (2, SHOP_TEMPLATE.format(a="Omar", n=2, m=10, k=12)),
    (3, PLAIN_TEXT),
    (4, PLAIN_TEXT),
    (5, "name the largest inland delta"),
    (6, "yes indeed"),
    (7, "1 and 2 or 3; 4; 5; 6; 7; 8; 9; 10"),
    (8, "河口的三角洲为什么每年都在变大"),
    (None, generate_text("unnumbered", 20)),
    (9, None),
    (10, ""),
]
RACE_VARIANT = RACE_TEMPLATE.format(
    a="Mary Ann", b="Íker", n="1,200.5", m="twelve", k=9, u="miles", p="her"
)
SHOP_VARIANT = SHOP_TEMPLATE.format(a="Yuki", n="7.25", m=35, k="forty-two").replace(
    "$", "€"
)
CASES = [
    (BENCHMARK_ITEMS[0][1], [1], "literal"),
    (BENCHMARK_ITEMS[0][1].upper().replace(" ", " \n "), [1], "literal"),
    (BENCHMARK_ITEMS[1][1].lower().replace(",", " —"), [2], "literal"),
    (RACE_VARIANT, [1], "reparameterised"),
    (SHOP_VARIANT, [2], "reparameterised"),
    (f"{PLAIN_TEXT.title()}. {RACE_VARIANT}", [1, 3, 4], "reparameterised"),
    (PLAIN_TEXT.rsplit(" ", 2)[0], [3, 4], "literal"),
    ("Name the largest inland delta!", [5], "literal"),
    ("问：河口的三角洲为什么每年都在变大？", [8], "literal"),
    (generate_text("unnumbered", 20), [], "literal"),
    (RACE_VARIANT.replace("If Mary Ann", "If Zoe"), [], None),
    (RACE_VARIANT.replace("Íker", "Mary Ann"), [], None),
    (RACE_VARIANT.replace("more miles", "more litres"), [], None),
    (" ".join(PLAIN_TEXT.split()[:8]), [], None),
    ("yes indeed", [], None),
    ("11 and 12 or 13; 14; 15; 16; 17; 18; 19; 20", [], None),
]


def make_benchmark(spark, items=BENCHMARK_ITEMS):
    return with_conflicting_columns(
        spark.createDataFrame(items, "item_id bigint, text string")
    )


def make_contaminated_rows():
    return [
        (n, f"{generate_text(n, 30)} {case[0]} {generate_text(-n, 30)}")
        for n, case in enumerate(CASES)
    ]


def test_flags_only_literal_matches_and_consistent_variants(spark):
    leaks_df = find_leaks(
        documents(spark, [*make_contaminated_rows(), *EDGE_CASE_ROWS]),
        make_benchmark(spark),
    )
    expected = [
        (n, match_type is not None, item_ids, match_type)
        for n, (_, item_ids, match_type) in enumerate(CASES)
    ]
    expected += [(doc_id, False, [], None) for doc_id, _ in EDGE_CASE_ROWS]
    assert row_multiset(leaks_df.drop("covered")) == row_multiset(expected)


def test_evaluates_each_occurrence_independently_across_all_its_windows(spark):
    inconsistent = RACE_VARIANT.replace("Mary Ann", "Zoe", 1)
    texts = [
        inconsistent,
        f"{inconsistent} {RACE_VARIANT}",
        f"{RACE_VARIANT} {inconsistent}",
        f"{inconsistent} {inconsistent}",
    ]
    docs_df = documents(spark, list(enumerate(texts)))
    leaks_df = find_leaks(docs_df, make_benchmark(spark)).select(
        "doc_id", "item_ids", "covered"
    )
    assert row_multiset(leaks_df) == row_multiset(
        [(0, [], 0.0), (1, [1], 1.0), (2, [1], 1.0), (3, [], 0.0)]
    )
    assert row_multiset(
        drop_leaks(docs_df, make_benchmark(spark)).select("doc_id")
    ) == row_multiset([(0,), (3,)])


def test_drops_only_contaminated_rows_regardless_of_length(spark):
    partial_rows = [(1, PLAIN_TEXT[:42]), (2, PLAIN_TEXT[42:])]
    contaminated_rows = [
        (1, f"{generate_text('long', 150_000)} {RACE_VARIANT}"),
        (None, PLAIN_TEXT),
        (None, PLAIN_TEXT),
    ]
    docs_df = documents(
        spark, [*partial_rows, *contaminated_rows, *EDGE_CASE_ROWS]
    ).coalesce(1)
    clean_df = drop_leaks(docs_df, make_benchmark(spark))
    assert clean_df.columns == docs_df.columns
    assert row_multiset(clean_df.select("doc_id", "text")) == row_multiset(
        [*partial_rows, *EDGE_CASE_ROWS]
    )


def test_repeated_phrases_do_not_cause_join_explosion(spark):
    repeated_text = "over and over " * 30_000
    leaks_df = find_leaks(
        documents(spark, [(1, repeated_text)]),
        make_benchmark(spark, [(7, repeated_text)]),
    )
    assert row_multiset(leaks_df) == row_multiset([(1, True, [7], 1.0, "literal")])


@pytest.mark.parametrize(
    ("rows", "items"),
    [([], BENCHMARK_ITEMS), ([(1, PLAIN_TEXT)], []), ([(1, "")], BENCHMARK_ITEMS)],
)
def test_empty_input_has_no_leaks(spark, rows, items):
    leaks_df = find_leaks(documents(spark, rows), make_benchmark(spark, items))
    assert row_multiset(leaks_df) == row_multiset(
        (doc_id, False, [], 0.0, None) for doc_id, _ in rows
    )


def test_variants_normalise_to_same_template():
    _, template = templates.read(
        ["Then Tom ran 3.5 km.", "then Mary-Ann ran twenty one miles"]
    )
    first, second = template.symbols.reshape(2, -1).tolist()
    assert first == second
    assert list(template.slots[:5]) == [
        Slot.FIXED,
        Slot.NAME,
        Slot.FIXED,
        Slot.NUMBER,
        Slot.UNIT,
    ]
