from collections import Counter

import pytest

from ridemart.llm.corpus import keep_ids, exclude_ids
from ridemart.operators import joins
from tests.llm.corpora import make_corpus_df, get_executed_plan


def count_doc_ids(docs_df):
    return Counter(row.doc_id for row in docs_df.collect())


@pytest.mark.parametrize("broadcast_bytes", [0, 2**20], ids=["shuffled", "broadcast"])
def test_keep_ids_and_exclude_ids_are_complementary(
    spark, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", broadcast_bytes)
    corpus_ids = [*range(-130, 130), 63, None, -(2**63), 2**63 - 2, 2**63 - 1]
    selected_ids = [-(2**63), -65, -64, -1, 0, 31, 32, 63, 63, 64, 2**63 - 1]
    docs_df = make_corpus_df(
        spark, [(doc_id, "text") for doc_id in corpus_ids], clashing=True
    )
    ids_df = make_corpus_df(
        spark,
        [(doc_id, None) for doc_id in [*selected_ids, None, 2**32 + 5]],
        clashing=True,
    )

    assert count_doc_ids(keep_ids(docs_df, ids_df)) == Counter(selected_ids)
    assert count_doc_ids(exclude_ids(docs_df, ids_df)) == Counter(corpus_ids) - Counter(
        selected_ids
    )
    assert exclude_ids(docs_df, ids_df).dtypes == docs_df.dtypes
    assert ("Broadcast" in get_executed_plan(keep_ids(docs_df, ids_df))) == (
        broadcast_bytes > 0
    )


def test_keep_ids_uses_broadcast_join_for_millions_of_dense_ids(spark):
    docs_df = make_corpus_df(spark, [(doc_id, "text") for doc_id in range(10)])
    selected_df = keep_ids(docs_df, spark.range(0, 6_000_000, 3).toDF("doc_id"))
    assert "BroadcastHashJoin" in get_executed_plan(selected_df)
    assert count_doc_ids(selected_df) == Counter([0, 3, 6, 9])
