import random
import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from ridemart.llm import exact_dedup
from ridemart.llm.exact_dedup import drop_exact_duplicates, find_exact_duplicates
from tests.llm.corpora import (
    collect_by_doc_id,
    make_corpus_df,
    make_edge_case_rows,
    texts_by_id,
)


def reference_exact_dedup(rows):
    groups = defaultdict(list)
    for doc_id, text in texts_by_id(rows).items():
        groups[re.sub(r"[\x20\x09-\x0D]", "", text)].append((-len(text), doc_id))
    return {
        doc_id: (min(group)[1], len(group), min(group)[1] == doc_id)
        for group in groups.values()
        for _, doc_id in group
    }


def make_similar_text_rows():
    """Build texts from a few blocks, so many share blocks or prefixes, or differ only in length."""
    rng = random.Random(1)
    texts = [
        "".join(rng.choices(["ab", "ba", "a", " "], k=rng.randint(0, 7)))
        for _ in range(400)
    ]
    return list(enumerate(texts + ["a" * length for length in range(17)]))


def test_keeps_longest_text_and_breaks_ties_by_smallest_id(spark):
    rows = [(1, "ab c"), (2, "a\tb\r\nc"), (3, "a b  c"), (4, "ab\u00a0c"), (5, "Abc")]
    assert collect_by_doc_id(find_exact_duplicates(make_corpus_df(spark, rows))) == {
        1: (2, 3, False),
        2: (2, 3, True),
        3: (2, 3, False),
        4: (4, 1, True),
        5: (5, 1, True),
    }


@pytest.mark.parametrize("frequent_copies", [150, 10**6])
def test_multilevel_block_ids_match_reference(spark, frequent_copies):
    result_df = find_exact_duplicates(
        make_corpus_df(spark, make_similar_text_rows()), 2, frequent_copies
    )
    assert collect_by_doc_id(result_df) == reference_exact_dedup(
        make_similar_text_rows()
    )


def test_block_ids_are_unique_when_all_values_share_a_bucket(spark, monkeypatch):
    monkeypatch.setattr(exact_dedup, "_BUCKETS", 1)
    result_df = find_exact_duplicates(
        make_corpus_df(spark, make_similar_text_rows()), 4, 10
    )
    assert collect_by_doc_id(result_df) == reference_exact_dedup(
        make_similar_text_rows()
    )


def test_handles_edge_case_rows(spark):
    docs_df = make_corpus_df(spark, make_edge_case_rows(), clashing=True)
    assert collect_by_doc_id(
        find_exact_duplicates(docs_df, 2**15)
    ) == reference_exact_dedup(make_edge_case_rows())


def test_drop_duplicates_preserves_schema_and_keeps_one_row_per_document(spark):
    rows = [(1, "a b"), (1, "a b"), (2, "ab"), (3, None), (4, ""), (None, "c")]
    docs_df = make_corpus_df(spark, rows, clashing=True).withColumn(
        "a.map", F.create_map("a", "b")
    )
    deduped_df = drop_exact_duplicates(docs_df)
    assert deduped_df.dtypes == docs_df.dtypes
    assert sorted(deduped_df.select("doc_id", "text").collect()) == [
        (1, "a b"),
        (3, None),
    ]
