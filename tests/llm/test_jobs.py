"""Integration tests for the jobs and the pipeline, run against the sample corpus."""

import hashlib
import zlib
from collections import Counter

import duckdb
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from landfall.llm import jobs
from landfall.llm.corpus import SCHEMAS, read_corpus
from landfall.llm.expected import JACCARD_GROUPS
from landfall.workspace import materialize
from tests.helpers import row_multiset, sorted_values
from tests.llm.samples import EDGE_CASE_ROWS, with_conflicting_columns, split_words
from tests.llm.test_repeats import brute_force_remove_repeats


@pytest.fixture(scope="module")
def sample(data_root):
    return str(data_root / "sf0.01")


@pytest.fixture(scope="module")
def texts(spark, sample):
    return dict(
        read_corpus(spark, sample, "documents").select("doc_id", "text").collect()
    )


@pytest.fixture(scope="module")
def leaking(spark, sample, texts):
    items = [
        item.lower()
        for item in sorted_values(read_corpus(spark, sample, "benchmark"), "text")
    ]
    return {
        doc_id
        for doc_id, text in texts.items()
        if any(item in text.lower() for item in items)
    }


def compute_groups_with_sql(docs_df):
    connection = duckdb.connect()
    connection.register("documents", docs_df.select("doc_id", "text").toArrow())
    return connection.sql(JACCARD_GROUPS).fetchall()


def test_jaccard_join_matches_reference_sql(spark, sample):
    expected = compute_groups_with_sql(read_corpus(spark, sample, "documents"))
    assert row_multiset(jobs.jaccard_join(spark, sample)) == row_multiset(expected)


def test_benchmark_leaks_flags_documents_containing_benchmark_items(
    spark, sample, leaking
):
    contaminated_df = jobs.benchmark_leaks(spark, sample).filter("contaminated")
    assert set(sorted_values(contaminated_df, "doc_id")) == leaking != set()


def test_language_id_is_accurate_on_held_out_documents(spark, sample, texts):
    held_out_df = jobs.language_id(spark, sample).filter("held_out")
    rows = held_out_df.join(read_corpus(spark, sample, "documents"), "doc_id").collect()
    assert {row.doc_id for row in rows} == {
        doc_id for doc_id in texts if zlib.crc32(b"%d" % doc_id) % 4 == 2
    }
    assert sum(row.lang == row.lang_pred for row in rows) > 0.97 * len(rows)


def test_quality_scores_predict_held_out_labels(spark, sample):
    held_out_df = jobs.quality_scores(spark, sample).filter("held_out")
    rows = held_out_df.join(read_corpus(spark, sample, "labels"), "doc_id").collect()
    assert sum(row.predicted == row.quality for row in rows) > 0.97 * len(rows)
    assert all(0 <= row.score <= 1 for row in rows)


def test_lattice_likelihood_excludes_held_out_documents_from_training(
    spark, sample, texts
):
    rows = jobs.lattice_likelihood(spark, sample).collect()
    train_tokens = sum(
        len(split_words(text)) + 1
        for doc_id, text in texts.items()
        if zlib.crc32(b"%d" % doc_id) % 10
    )
    assert {row.train_tokens for row in rows} == {train_tokens}
    assert {row.held_out for row in rows if row.n_known < row.n_tokens} == {True}


def test_suffix_dedup_matches_brute_force(spark, data_root):
    data_dir = str(data_root / "sf0.001")
    rows = read_corpus(spark, data_dir, "documents").select("doc_id", "text").collect()
    assert row_multiset(jobs.suffix_dedup(spark, data_dir)) == row_multiset(
        (
            doc_id,
            size,
            size - len(deduped_bytes),
            len(spans),
            hashlib.sha256(deduped_bytes).hexdigest(),
        )
        for doc_id, size, spans, deduped_bytes in brute_force_remove_repeats(rows, 400)
    )


def test_license_scan_detects_all_notices(spark, sample, texts):
    expected_ids = {
        doc_id
        for doc_id, text in texts.items()
        if "Licens" in text or "rights reserved" in text
    }
    assert (
        set(sorted_values(jobs.license_scan(spark, sample).dropna(), "doc_id"))
        == expected_ids
    )


def test_mixing_packing_and_embedding_jobs_preserve_all_rows(spark, sample, texts):
    for job in (jobs.source_mix, jobs.packed_tokens):
        assert sorted_values(job(spark, sample), "doc_id") == sorted(texts)
    vectors_df = read_corpus(spark, sample, "embeddings")
    assert sorted_values(
        jobs.embedding_dedup(spark, sample), "vec_id"
    ) == sorted_values(vectors_df, "vec_id")


def test_each_stage_processes_previous_stage_output(spark, sample, texts, leaking):
    stage_dfs = [read_corpus(spark, sample, "documents")]
    for name, stage in corpus_pipeline.STAGES:
        stage_dfs.append(materialize(stage(spark, stage_dfs[-1], sample), name))
    filtered_ids, deduped_ids, clean_ids, mixed_ids, encoded_ids = (
        sorted_values(df, "doc_id") for df in stage_dfs[1:]
    )
    assert all(df.dtypes == stage_dfs[0].dtypes for df in stage_dfs[:-1])

    labels = read_corpus(spark, sample, "labels").collect()
    assert sum(
        (row.doc_id in filtered_ids) == row.quality for row in labels
    ) > 0.98 * len(labels)
    assert deduped_ids == sorted(
        {
            component_id
            for _, _, component_id, _ in compute_groups_with_sql(stage_dfs[1])
        }
    )
    assert clean_ids == sorted(set(deduped_ids) - leaking)
    assert set(mixed_ids) <= set(clean_ids) and set(Counter(mixed_ids).values()) == {
        1,
        2,
    }
    n_clean_words, n_mixed_words = (
        sum(len(split_words(texts[doc_id])) for doc_id in ids)
        for ids in (clean_ids, mixed_ids)
    )
    assert n_mixed_words == pytest.approx(1.5 * n_clean_words, rel=0.02)
    assert encoded_ids == mixed_ids


@pytest.mark.parametrize("rows", [[], EDGE_CASE_ROWS], ids=["empty", "odd"])
def test_pipeline_handles_empty_and_edge_case_tables(spark, tmp_path, rows):
    for name, schema in SCHEMAS.items():
        table_rows = (
            [(*row, None, None, None) for row in rows] if name == "documents" else []
        )
        with_conflicting_columns(
            spark.createDataFrame(table_rows, schema)
        ).write.parquet(f"{tmp_path}/{name}.parquet")
    output_df = corpus_pipeline.run(spark, str(tmp_path))
    assert set(sorted_values(output_df, "doc_id")) == {
        doc_id for doc_id, text in rows if doc_id and split_words(text)
    }
    assert output_df.filter(F.col("n_tokens") < 2).isEmpty()
