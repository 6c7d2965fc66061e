import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from ridemart.commit_log import CommitLog
from ridemart.llm.token_ledger import TokenLedger, count_tokens
from ridemart.session import create_local_dataframe, temporary_settings
from tests.llm.corpora import (
    make_corpus_df,
    make_edge_case_rows,
    get_executed_plan,
    texts_by_id,
    with_conflicting_columns,
)

TOKEN_COUNTS_SCHEMA = (
    "doc_id long, tokenizer string, source string, lang string, n_tokens long"
)


@pytest.fixture
def ledger(spark, tmp_path):
    return TokenLedger(spark, str(tmp_path))


def totals(ledger):
    return {tuple(row[:3]): tuple(row[3:]) for row in ledger.totals().collect()}


def test_incremental_totals_match_full_recount(spark, ledger):
    rng, active_records = random.Random(1), {}
    for batch_id in range(4):
        deleted_ids = rng.choices(range(45), k=10)
        upserts = {
            (rng.randrange(40), rng.choice(["v1", None])): (
                rng.choice(["web", "books", None]),
                rng.choice(["en", None]),
                rng.randrange(3),
            )
            for _ in range(30)
        }
        active_records = {
            key: value
            for key, value in active_records.items()
            if key[0] not in deleted_ids
        } | upserts
        counts_df = create_local_dataframe(
            spark,
            [(*key, *value) for key, value in upserts.items()],
            TOKEN_COUNTS_SCHEMA,
        )
        assert ledger.commit(
            str(batch_id),
            counts_df,
            make_corpus_df(spark, [(i, None) for i in deleted_ids]),
        )
        if batch_id == 1:
            ledger.compact()

        doc_counts, token_counts = Counter(), Counter()
        for (_, version), (source, lang, n_tokens) in active_records.items():
            doc_counts[source, lang, version] += 1
            token_counts[source, lang, version] += n_tokens
        assert totals(ledger) == {
            group: (doc_counts[group], token_counts[group]) for group in doc_counts
        }


def test_batch_replay_is_idempotent_after_later_commits(spark, ledger, tmp_path):
    first_df = create_local_dataframe(
        spark,
        [(1, "v1", "web", "en", 5), (2, "v1", "web", "en", 7)],
        TOKEN_COUNTS_SCHEMA,
    )
    ledger.commit("first", first_df)
    ledger.commit("second", deleted=first_df.filter("doc_id = 1"))
    reopened = TokenLedger(spark, str(tmp_path))
    assert not reopened.commit("first", first_df)
    assert totals(reopened) == {("web", "en", "v1"): (1, 7)}


def test_failed_commit_leaves_totals_unchanged_and_can_be_retried(
    spark, ledger, monkeypatch
):
    def raise_storage_error(*_):
        raise OSError("storage went away")

    counts_df = create_local_dataframe(
        spark, [(1, "v1", "web", "en", 5)], TOKEN_COUNTS_SCHEMA
    )
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(CommitLog, "commit", raise_storage_error)
        ledger.commit("first", counts_df)
    assert totals(ledger) == {}
    assert ledger.commit("first", counts_df)
    assert totals(ledger) == {("web", "en", "v1"): (1, 5)}


def test_commit_pushes_down_doc_id_range_to_journal_scan(spark, ledger, monkeypatch):
    def make_counts_df(doc_ids, n_tokens):
        return create_local_dataframe(
            spark,
            [(i, "v1", "web", "en", n_tokens) for i in doc_ids],
            TOKEN_COUNTS_SCHEMA,
        )

    def capture_plan_and_write(self, df):
        plans.append(get_executed_plan(df))
        return original_write(self, df)

    ledger.commit("first", make_counts_df(range(100), 1))
    plans, original_write = [], TokenLedger._write
    monkeypatch.setattr(TokenLedger, "_write", capture_plan_and_write)
    with temporary_settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        ledger.commit("second", make_counts_df([99, 105], 10))
    assert "GreaterThanOrEqual(doc_id,99), LessThanOrEqual(doc_id,105)" in plans[0]
    assert totals(ledger) == {("web", "en", "v1"): (101, 119)}


def test_duplicate_keys_keep_highest_token_count(spark, ledger):
    rows = [(1, "v1", "a", "en", 5)] * 2 + [
        (1, "v1", "b", "en", 4),
        (None, "v1", "a", "en", 9),
    ]
    counts_df = create_local_dataframe(
        spark, [*rows, (2, "v1", "a", "en", None)], TOKEN_COUNTS_SCHEMA
    )
    ledger.commit("first", with_conflicting_columns(counts_df))
    ledger.commit("empty")
    assert totals(ledger) == {("a", "en", "v1"): (2, 5)}


def test_counts_edge_case_rows_per_tokenizer_version(
    spark, byte_tokenizer, pair_tokenizer
):
    rows = [(1, "ab cab <|endoftext|>"), *make_edge_case_rows()]
    counts_df = count_tokens(
        make_corpus_df(spark, rows, clashing=True), [byte_tokenizer, pair_tokenizer]
    )
    assert sorted(
        (row.doc_id, row.tokenizer, row.n_tokens) for row in counts_df.collect()
    ) == [
        (
            doc_id,
            tokenizer.version,
            len(text.encode()) - tokens_saved_per_pair * text.count("ab"),
        )
        for doc_id, text in texts_by_id(rows).items()
        for tokens_saved_per_pair, tokenizer in enumerate(
            [byte_tokenizer, pair_tokenizer]
        )
    ]


def test_empty_batch_commits_with_empty_totals(spark, ledger, byte_tokenizer):
    assert ledger.commit(
        "first", count_tokens(make_corpus_df(spark, []), [byte_tokenizer])
    )
    assert totals(ledger) == {}


def test_counts_tokens_in_very_long_words_and_whitespace_runs(spark, pair_tokenizer):
    docs_df = make_corpus_df(
        spark, [(1, "ab" * 1_000_000), (2, " " * 2_000_000)]
    ).orderBy("doc_id")
    counts_df = docs_df.select(pair_tokenizer.count(F.col("text")))
    assert counts_df.collect() == [(1_000_000,), (2_000_000,)]
