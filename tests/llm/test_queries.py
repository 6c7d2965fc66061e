import hashlib
import os
from collections import Counter

import duckdb
import pytest

import corpus_pipeline
from ridemart.llm import queries, sql
from ridemart.llm.__main__ import main
from ridemart.session import create_local_dataframe
from ridemart.sources.dataset import load_table, table_path
from ridemart.storage import materialize
from tests.llm import test_near_dedup, test_suffix_dedup
from tests.llm.corpora import (
    collect_by_doc_id,
    make_corpus_df,
    make_edge_case_rows,
    texts_by_id,
)

requires_tokenizer = pytest.mark.skipif(
    "TOKENIZER_DIR" not in os.environ,
    reason="TOKENIZER_DIR does not name a vocabulary folder",
)


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (queries.exact_dedup, sql.EXACT_DUPLICATE_GROUPS),
        (queries.quality_rules, sql.QUALITY_RESULTS),
        (queries.minhash_near_dedup, sql.NEAR_DUPLICATE_COMPONENTS),
    ],
    ids=["exact", "quality", "near"],
)
def test_query_matches_reference_sql(spark, sample_dir, query, statement):
    with duckdb.connect() as conn:
        conn.read_parquet(table_path(sample_dir, "documents")).create_view("documents")
        expected = conn.sql(statement)
        result_df = query(spark, sample_dir)
        assert result_df.columns == expected.columns
        assert sorted(result_df.collect()) == sorted(expected.fetchall())


def test_suffix_dedup_counts_and_hashes_match_reference(spark, sample_dir):
    reference = test_suffix_dedup.reference_suffix_dedup(
        load_table(spark, sample_dir, "documents").collect(), 50
    )
    assert collect_by_doc_id(queries.suffix_array_dedup(spark, sample_dir)) == {
        doc_id: (
            n_bytes,
            n_bytes - len(retained),
            len(spans),
            hashlib.sha256(retained).hexdigest(),
        )
        for doc_id, (n_bytes, spans, retained) in reference.items()
    }


def test_quality_results_agree_with_labels(spark, sample_dir):
    quality_df = queries.quality_rules(spark, sample_dir).filter("n_words >= 50")
    labelled_df = quality_df.join(load_table(spark, sample_dir, "labels"), "doc_id")
    by_label = labelled_df.selectExpr("quality", "int(kept)").groupBy("quality")
    pass_rates = dict(by_label.avg("kept").collect())
    assert pass_rates[1] > 0.98
    assert pass_rates[0] < 0.05


@pytest.fixture(scope="module")
def empty_dir(spark, tmp_path_factory):
    data_dir = str(tmp_path_factory.mktemp("empty"))
    make_corpus_df(spark, []).write.parquet(table_path(data_dir, "documents"))
    conversations_df = create_local_dataframe(
        spark, [], "conv_id long, turn long, role string, text string"
    )
    conversations_df.write.parquet(table_path(data_dir, "conversations"))
    return data_dir


@pytest.mark.parametrize(
    "query",
    [
        queries.quality_rules,
        queries.exact_dedup,
        queries.minhash_near_dedup,
        queries.suffix_array_dedup,
        queries.chunk_dedup,
        queries.line_dedup,
        queries.source_mix,
        queries.chat_formatting,
        pytest.param(queries.length_bucket_packing, marks=requires_tokenizer),
        pytest.param(corpus_pipeline.run, marks=requires_tokenizer),
    ],
)
def test_empty_input_returns_empty_result(spark, empty_dir, query):
    assert query(spark, empty_dir).collect() == []


def test_cli_writes_complete_result(spark, tmp_path):
    make_corpus_df(spark, make_edge_case_rows()).write.parquet(
        table_path(str(tmp_path), "documents")
    )
    main(["line_dedup", "--data", str(tmp_path), "--to", str(tmp_path / "result")])
    assert set(collect_by_doc_id(spark.read.parquet(str(tmp_path / "result")))) == set(
        texts_by_id(make_edge_case_rows())
    )


@requires_tokenizer
def test_pipeline_packs_only_quality_filtered_deduplicated_documents(spark, sample_dir):
    plan_df = corpus_pipeline.run(spark, sample_dir).filter("token_start = 0")
    counts_by_id = Counter(row.doc_id for row in plan_df.collect())
    assert set(counts_by_id.values()) == {1, 2}
    assert set(counts_by_id) <= set(
        collect_by_doc_id(queries.quality_rules(spark, sample_dir).filter("kept"))
    )
    texts = texts_by_id(load_table(spark, sample_dir, "documents").collect())
    groups = test_near_dedup.reference_near_dedup(
        [(doc_id, texts[doc_id]) for doc_id in counts_by_id], 5
    )
    assert all(is_unique for *_, is_unique in groups.values())


@requires_tokenizer
def test_each_pipeline_stage_consumes_previous_stage_output(spark):
    rows = [
        *make_edge_case_rows(),
        (1, dict(make_edge_case_rows())[9006].replace(" ", "  ")),
    ]
    docs_df = input_df = make_corpus_df(spark, rows, clashing=True)
    doc_ids_by_stage = {}
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == input_df.dtypes
        docs_df = materialize(stage(spark, docs_df, "unused"))
        doc_ids_by_stage[name] = {
            row.doc_id for row in docs_df.select("doc_id").collect()
        }
    assert doc_ids_by_stage == {
        "quality_rules": {1, 9004, 9005, 9006, 9007, None},
        "exact_dedup": {1, 9004, 9005, 9007},
        "near_dedup": {1, 9004, 9007},
        "mix_sources": {1, 9004, 9007},
        "packing": {1, 9004, 9007},
    }
