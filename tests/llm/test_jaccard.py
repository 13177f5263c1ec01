from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from landfall import InvalidSettings
from landfall.llm import jaccard
from landfall.llm.jaccard import (
    JaccardSettings,
    drop_near_duplicates,
    find_jaccard_groups,
)
from landfall.llm.rtree import CountVectorTree
from tests.helpers import row_multiset
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    find_component_ids,
    documents,
    apply_random_edits,
    generate_text,
    split_words,
)


def brute_force_groups(rows, width=5, threshold_pct=80):
    def make_shingles(words):
        return {
            tuple(words[i : i + width]) for i in range(max(len(words) - width + 1, 1))
        } - {()}

    ids = [row[0] for row in rows]
    shingle_sets = [make_shingles(split_words(row[1])) for row in rows]
    adjacency = [set() for _ in rows]
    for (i, a), (j, b) in combinations(enumerate(shingle_sets), 2):
        if (overlap := len(a & b)) and 100 * overlap >= threshold_pct * (
            len(a) + len(b) - overlap
        ):
            adjacency[i].add(j)
            adjacency[j].add(i)
    return row_multiset(
        zip(
            ids,
            map(len, shingle_sets),
            find_component_ids(ids, adjacency),
            map(len, adjacency),
        )
    )


def make_overlapping_corpus():
    boilerplate, edited_text = generate_text("boilerplate", 60), generate_text(
        "chain", 100
    )
    texts = [
        apply_random_edits(generate_text("crowd", 120), n, n % 4) for n in range(150)
    ]
    texts += [f"{boilerplate} {generate_text(n, n % 25)}" for n in range(100)]
    texts += [edited_text := apply_random_edits(edited_text, n, 1) for n in range(40)]
    texts += [generate_text("growing", n_words) for n_words in range(1, 60)]
    texts += [
        "A b\tC",
        "a  B c\n",
        "É b c",
        "é b c",
        "a a a a a a",
        "a a a a a a a a",
        "a a a a",
    ]
    return [*enumerate(texts), *EDGE_CASE_ROWS]


@pytest.mark.parametrize(
    "chosen",
    [
        JaccardSettings(),
        JaccardSettings(width=2, percent=55, rarity_bits=2, tile_shingles=4000),
    ],
    ids=["default", "tiled"],
)
def test_groups_and_links_match_brute_force(spark, chosen):
    rows = make_overlapping_corpus()
    groups_df = find_jaccard_groups(documents(spark, rows), chosen)
    assert row_multiset(groups_df) == brute_force_groups(
        rows, chosen.width, chosen.percent
    )


def test_deduplicates_to_one_row_per_group_with_inclusive_threshold(spark):
    at_threshold = [(2, generate_text("a", 44)), (1, generate_text("a", 54))]
    below_threshold = [(3, generate_text("b", 43)), (4, generate_text("b", 53))]
    null_id_rows = [(None, generate_text("c", 20))] * 2
    docs_df = documents(
        spark, [*at_threshold, *below_threshold, *null_id_rows, *EDGE_CASE_ROWS]
    )
    deduped_df = drop_near_duplicates(docs_df)
    expected_edge_cases = set(EDGE_CASE_ROWS) - {(None, generate_text("twice", 90))}
    assert deduped_df.columns == docs_df.columns
    expected = [
        at_threshold[1],
        *below_threshold,
        null_id_rows[0],
        *expected_edge_cases,
    ]
    assert row_multiset(deduped_df.select("doc_id", "text")) == row_multiset(expected)


@pytest.fixture
def dealt(monkeypatch):
    """Capture the DataFrame of tile assignments produced by each join."""
    tile_dfs, assign_tiles = [], jaccard._deal
    monkeypatch.setattr(
        jaccard,
        "_deal",
        lambda *args: tile_dfs.append(assign_tiles(*args)) or tile_dfs[-1],
    )
    return tile_dfs


def test_overlapping_clusters_and_boundary_rows_match_brute_force(spark):
    base_text = generate_text("stem", 150)
    jaccard_settings = JaccardSettings(tile_shingles=6000)
    variants = [
        base_text,
        f"{base_text} {generate_text('tail', 25)}",
        f"{generate_text('head', 60)} {base_text}",
    ]
    rows = [(n, apply_random_edits(variants[n % 3], n, n % 7)) for n in range(450)]
    docs_df = documents(spark, rows)
    expected = brute_force_groups(rows)
    assert row_multiset(find_jaccard_groups(docs_df, jaccard_settings)) == expected
    representative_ids = {(component_id,) for _, _, component_id, _ in expected}
    assert row_multiset(
        drop_near_duplicates(docs_df, jaccard_settings).select("doc_id")
    ) == row_multiset(representative_ids)


def test_skips_pairwise_comparison_within_dense_cluster(spark, dealt):
    rows = [(n, f"{generate_text('form', 100)} serial{n}") for n in range(2000)]
    groups_df = find_jaccard_groups(
        documents(spark, rows), JaccardSettings(tile_shingles=5000)
    )
    assert row_multiset(groups_df) == row_multiset(
        (n, 97, 0, 1999) for n in range(2000)
    )
    assert dealt[0].isEmpty()


def test_concatenated_document_is_not_compared_with_its_parts(spark, dealt):
    parts = [generate_text(n, 100) for n in range(300)]
    groups_df = find_jaccard_groups(
        documents(spark, enumerate([*parts, " ".join(parts)]))
    )
    assert groups_df.filter("n_links > 0").isEmpty() and dealt[0].isEmpty()


def test_empty_input_has_no_groups(spark):
    assert find_jaccard_groups(documents(spark, [])).isEmpty()


def test_rejects_invalid_settings():
    with pytest.raises(InvalidSettings):
        JaccardSettings(percent=0)


SETS_STRATEGY = st.lists(
    st.sets(st.integers(0, 30), min_size=1), min_size=1, max_size=90
)


@settings(max_examples=60, deadline=None, derandomize=True)
@given(SETS_STRATEGY, SETS_STRATEGY, st.integers(1, 100))
def test_tree_join_returns_exactly_pairs_whose_upper_bound_meets_threshold(
    left_sets, right_sets, threshold_pct
):
    def build_tree(sets):
        return CountVectorTree(
            [np.array(sorted(tokens), np.uint64) for tokens in sets], groups=7
        )

    def is_candidate(a, b):
        max_overlap = sum(
            min(sum(t % 7 == g for t in tokens) for tokens in (a, b)) for g in range(7)
        )
        return 100 * max_overlap >= threshold_pct * (len(a) + len(b) - max_overlap)

    left_tree = build_tree(left_sets)
    join_pairs = [
        (i, j)
        for i, a in enumerate(left_sets)
        for j, b in enumerate(right_sets)
        if is_candidate(a, b)
    ]
    self_join_pairs = [
        (i, j)
        for (i, a), (j, b) in combinations(enumerate(left_sets), 2)
        if is_candidate(a, b)
    ]
    assert (
        sorted(zip(*left_tree.join(build_tree(right_sets), threshold_pct)))
        == join_pairs
    )
    assert (
        sorted(zip(*np.sort(left_tree.join(left_tree, threshold_pct), axis=0)))
        == self_join_pairs
    )


def test_upper_bound_prunes_unrelated_sets_at_any_tree_height():
    rng = np.random.default_rng(1)
    sets = [rng.integers(2**63, size=200, dtype=np.uint64) for _ in range(600)]
    deep_tree = CountVectorTree(sets, groups=100)
    shallow_tree = CountVectorTree(sets[7:8], groups=100)
    assert len(deep_tree.join(deep_tree, 80)[0]) == 0
    assert list(zip(*shallow_tree.join(deep_tree, 80))) == [(0, 7)]
