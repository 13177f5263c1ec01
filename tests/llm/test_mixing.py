import heapq
import re
from collections import Counter
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from landfall.llm.corpus import word_count
from landfall.llm.mixing import (
    MixSettings,
    apportion_blocks,
    cyclic_weights,
    mix_sources,
)
from tests.helpers import row_multiset, get_physical_plan
from tests.llm.samples import EDGE_CASE_ROWS, documents, generate_text, split_words

SOURCE_SIZES = {"Z": 4, "a": 400, "b": 60, "é": 90, "🛰": 200, None: 50}


def make_corpus(spark):
    sources = [source for source, count in SOURCE_SIZES.items() for _ in range(count)]
    rows = [
        (n, generate_text(n, 20 + n % 50), source) for n, source in enumerate(sources)
    ]
    rows += [(*row, "b") for row in EDGE_CASE_ROWS] + [(999, None, "wordless")]
    return rows, documents(spark, rows, "source string")


def run_mix(docs, **settings):
    weights = cyclic_weights(docs, [5, 2, 1])
    return mix_sources(docs, word_count("text"), weights, MixSettings(**settings))


def compute_expected_targets(sizes):
    names = sorted(sizes, key=lambda name: (name is None, name))
    weights, capped = {name: (5, 2, 1)[n % 3] for n, name in enumerate(names)}, {}
    while True:
        uncapped = {
            name: weight for name, weight in weights.items() if name not in capped
        }
        scale = (1.5 * sum(sizes.values()) - sum(capped.values())) / sum(
            uncapped.values()
        )
        if not (
            newly_capped := {
                n: 2 * sizes[n] for n, w in uncapped.items() if scale * w > 2 * sizes[n]
            }
        ):
            return capped | {name: scale * weight for name, weight in uncapped.items()}
        capped |= newly_capped


def test_sampled_tokens_approximate_capped_source_targets(spark):
    rows, docs = make_corpus(spark)
    sizes, sampled_tokens = Counter(), Counter()
    for _, text, source in rows:
        sizes[source] += len(split_words(text))
    targets = compute_expected_targets(sizes)
    shares_df = run_mix(docs).shares
    plan_tree, *_ = get_physical_plan(shares_df).split("\n\n")
    assert not re.search("Python|Pandas|Arrow|Cartesian|NestedLoop", plan_tree)
    shares = shares_df.collect()
    assert row_multiset(
        (s.row.doc_id, s.row.text, s.row.source) for s in shares
    ) == row_multiset(rows)
    for share in shares:
        assert (
            0 <= share.taken <= 2 * share.size == 2 * len(split_words(share.row.text))
        )
        assert share.source_size == sizes[share.row.source]
        assert share.target == pytest.approx(targets[share.row.source])
        sampled_tokens[share.row.source] += share.taken
    assert dict(sampled_tokens) == pytest.approx(targets, rel=0.005)


def test_upsampling_depends_on_seed_but_not_partitioning(spark):
    _, docs = make_corpus(spark)
    mixes = (run_mix(docs), run_mix(docs.repartition(5)), run_mix(docs, seed=1))
    baseline, repartitioned, reseeded = (
        row_multiset(mix.documents().select("doc_id", "source")) for mix in mixes
    )
    assert baseline == repartitioned != reseeded
    assert mixes[0].documents().columns == docs.columns
    assert {baseline[doc_id, "Z"] for doc_id in range(4)} == {2}
    assert (999, "wordless") not in baseline


def test_duplicate_rows_are_distributed_across_source_offsets(spark):
    rows = [(n if n % 3 else None, "two words", "a") for n in range(3000)]
    docs = documents(spark, rows, "source string")
    baseline, repartitioned = (
        row_multiset(run_mix(df).shares.select("row.doc_id", "offset"))
        for df in (docs, docs.repartition(5))
    )
    assert baseline == repartitioned
    assert sorted(offset for _, offset in baseline.elements()) == list(
        range(0, 6000, 2)
    )
    decile_counts = Counter(
        offset // 600 for doc_id, offset in baseline if doc_id is None
    )
    assert len(decile_counts) == 10 and max(decile_counts.values()) < 150


def test_sampled_tokens_are_packed_into_equal_sized_shards(spark):
    rows = [(n, "w " * (n % 90), "abc"[n % 3]) for n in range(300)]
    result = run_mix(
        documents(spark, rows, "source string"), block_tokens=10, blocks_per_shard=100
    )
    tokens_by_doc = Counter()
    tokens_by_shard = Counter()
    for piece in result.pieces().collect():
        assert 0 <= piece.start < piece.end <= piece.doc_id % 90
        tokens_by_doc[piece.doc_id] += piece.end - piece.start
        tokens_by_shard[piece.shard] += piece.end - piece.start
    assert tokens_by_doc == Counter(
        dict(result.shares.select("row.doc_id", "taken").collect())
    )
    assert {tokens_by_shard[shard] for shard in range(max(tokens_by_shard))} == {1000}


def test_quotas_match_sequential_apportionment(spark):
    targets = {"a": 5300, "b": 2400, "c": 2400, "d": 800, "e": 1}
    total_blocks = 15_000
    blocks_per_shard = 1000
    heap = [(-Fraction(t), name) for name, t in targets.items()]
    allocated = Counter()
    expected = {}
    for block_index in range(total_blocks):
        _, name = heapq.heappop(heap)
        expected.setdefault(
            (block_index // blocks_per_shard, name), [allocated[name], 0]
        )[1] += 1
        allocated[name] += 1
        heapq.heappush(heap, (-Fraction(targets[name], 2 * allocated[name] + 1), name))
    targets_df = spark.createDataFrame(targets.items(), "source string, target bigint")
    quotas_df = apportion_blocks(
        targets_df.withColumn("total_blocks", F.lit(total_blocks)), blocks_per_shard
    )
    assert row_multiset(quotas_df) == row_multiset(
        (*key, *value) for key, value in expected.items()
    )


def test_unweighted_sources_are_not_sampled_and_weighted_sources_are_capped(spark):
    docs = documents(spark, [(1, "w " * 10, name) for name in "abcd"], "source string")
    weights_df = spark.createDataFrame(
        [("a", 1.0), ("b", 0.0), ("c", None)], ["source", "weight"]
    )
    shares_df = mix_sources(docs, word_count("text"), weights_df).shares
    assert row_multiset(shares_df.select("row.source", "taken")) == row_multiset(
        zip("abcd", [20, 0, 0, 0])
    )


@pytest.mark.parametrize("rows", [[], [(1, None, None), (2, " ", "a")]])
def test_corpus_without_words_produces_empty_mix(spark, rows):
    result = run_mix(documents(spark, rows, "source string"))
    assert row_multiset(result.shares.select("target", "taken")) == row_multiset(
        [(0, 0)] * len(rows)
    )
    assert result.quotas.isEmpty()
