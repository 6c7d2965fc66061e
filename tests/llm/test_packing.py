import random
import re
from collections import Counter, defaultdict
from itertools import combinations

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ridemart.llm import queries
from ridemart.llm.packing import (
    fill_batches,
    optimal_boundaries,
    pack_and_fill,
    pack_batches,
    pack_documents,
)
from ridemart.llm.tokenizer import Tokenizer
from ridemart.session import create_local_dataframe
from ridemart.sources.dataset import table_path
from tests.llm.corpora import make_corpus_df, make_edge_case_rows, generate_text


def count_padded_tokens(histogram, boundaries):
    return sum(
        min(b for b in boundaries if b >= n) * count for n, count in histogram.items()
    )


@settings(deadline=None, database=None)
@given(
    st.dictionaries(st.integers(1, 60), st.integers(1, 10**12), max_size=11),
    st.integers(1, 5),
)
def test_optimal_boundaries_minimize_padding(histogram, max_buckets):
    boundaries = optimal_boundaries(histogram, max_buckets)
    candidates = combinations(sorted(histogram), min(max_buckets, len(histogram)))
    feasible = (
        bounds for bounds in candidates if not histogram or bounds[-1] == max(histogram)
    )
    min_padded_tokens = min(
        count_padded_tokens(histogram, bounds) for bounds in feasible
    )
    assert len(boundaries) <= max_buckets
    assert count_padded_tokens(histogram, boundaries) == min_padded_tokens


def test_batches_fill_token_budget_within_optimal_buckets(spark):
    rng = random.Random(1)
    rows = [
        (doc_id, 17 if doc_id % 3 else rng.randint(1, 250)) for doc_id in range(1500)
    ]
    lengths_df = create_local_dataframe(spark, rows, "doc_id long, n_tokens long")
    options = {"max_length": 100, "max_buckets": 4, "batch_tokens": 700}
    plan_rows = pack_batches(lengths_df, **options).collect()
    assert set(plan_rows) == set(
        pack_batches(lengths_df.repartition(5), **options).collect()
    )

    chunks = {
        (i, start, min(100, n - start)) for i, n in rows for start in range(0, n, 100)
    }
    assert sorted(
        (row.doc_id, row.token_start, row.n_tokens) for row in plan_rows
    ) == sorted(chunks)
    boundaries = optimal_boundaries(Counter(length for *_, length in chunks), 4)
    slots_by_batch = defaultdict(list)
    for row in plan_rows:
        assert row.padded_length == boundaries[row.bucket]
        assert row.padded_length == count_padded_tokens({row.n_tokens: 1}, boundaries)
        slots_by_batch[row.batch_id, row.padded_length].append(row.slot)
    assert sorted(batch_id for batch_id, _ in slots_by_batch) == list(
        range(len(slots_by_batch))
    )
    for (batch_id, length), slots in slots_by_batch.items():
        assert sorted(slots) == list(range(len(slots)))
        assert len(slots) * length <= 700
        assert (
            len(slots) == 700 // length or (batch_id + 1, length) not in slots_by_batch
        )


def test_packs_all_tokens_of_edge_case_rows(spark, byte_tokenizer):
    plan_rows = pack_documents(
        make_corpus_df(spark, make_edge_case_rows(), clashing=True), byte_tokenizer
    ).collect()
    actual, expected = Counter(), Counter()
    for row in plan_rows:
        actual[row.doc_id] += row.n_tokens
    for doc_id, text in make_edge_case_rows():
        expected[doc_id] += len((text or "").encode())
    assert actual == expected
    assert sorted(row.copy for row in plan_rows if row.doc_id == 9006) == [0, 1]
    assert len({(row.batch_id, row.slot) for row in plan_rows}) == len(plan_rows)


def test_filled_batches_decode_to_original_texts(spark, byte_tokenizer):
    rng = random.Random(2)
    rows = [(doc_id, generate_text(rng, rng.randint(1, 40))) for doc_id in range(60)]
    docs_df = make_corpus_df(spark, rows + rows[:5] + [(99, None)])
    plan_df = pack_documents(
        docs_df, byte_tokenizer, max_length=64, max_buckets=3, batch_tokens=256
    )
    batches = {
        row.batch_id: row
        for row in fill_batches(plan_df, docs_df, byte_tokenizer, -1).collect()
    }

    reconstructed = defaultdict(bytes)
    for row in sorted(plan_df.collect()):
        batch = batches[row.batch_id]
        token_ids = batch.input_ids[row.slot]
        length = batch.lengths[row.slot]
        assert token_ids[length:] == [-1] * (row.padded_length - row.n_tokens)
        reconstructed[row.doc_id, row.copy] += bytes(token_ids[:length])
    assert [(i, text.decode()) for (i, _), text in reconstructed.items()] == sorted(
        rows + rows[:5]
    )


def test_rows_with_null_or_duplicate_ids_keep_their_own_tokens(spark, byte_tokenizer):
    rows = [(None, "abcdef"), (None, "ghijkl"), (1, "mnopq"), (1, "rstuvwx"), (2, None)]
    rows += [(3, "yz")] * 2
    docs_df = make_corpus_df(spark, rows, clashing=True)
    plan_df, batches_df = pack_and_fill(
        docs_df, byte_tokenizer, -1, 4, max_buckets=2, batch_tokens=8
    )
    batches = {row.batch_id: row for row in batches_df.collect()}

    actual = Counter()
    for row in plan_df.collect():
        token_ids = batches[row.batch_id].input_ids[row.slot]
        assert token_ids[row.n_tokens :] == [-1] * (row.padded_length - row.n_tokens)
        actual[
            row.doc_id, row.token_start, bytes(token_ids[: row.n_tokens]).decode()
        ] += 1
    chunks = (
        (i, start, text[start : start + 4])
        for i, text in rows
        for start in range(0, len(text or ""), 4)
    )
    assert actual == Counter(chunks)


def test_pack_and_fill_shuffles_token_ids_once_without_leaking_tables(
    spark, byte_tokenizer, capsys
):
    texts = {doc_id: f"text {doc_id}" for doc_id in range(2500)}
    tables_before = spark.catalog.listTables()
    docs_df = make_corpus_df(spark, texts.items()).repartition(2)
    plan_df, batches_df = pack_and_fill(
        docs_df, byte_tokenizer, -1, 8, batch_tokens=512
    )
    assert spark.catalog.listTables() == tables_before

    batches_df.explain("formatted")
    shuffles = re.findall(r"\) Exchange\nInput .*", capsys.readouterr().out)
    assert sum("ids#" in columns for columns in shuffles) == 1

    batches = {row.batch_id: row for row in batches_df.collect()}
    reconstructed = defaultdict(str)
    for row in sorted(plan_df.collect()):
        token_ids = batches[row.batch_id].input_ids[row.slot]
        reconstructed[row.doc_id] += bytes(token_ids[: row.n_tokens]).decode()
    assert reconstructed == texts


@pytest.mark.parametrize(("rank", "width"), [(2**16 - 1, 2), (2**16, 4)])
def test_byte_encoded_token_ids_round_trip_through_packing(
    spark, byte_tokenizer, rank, width
):
    # Assign a synthetic rank to the token 'ab'.
    tokenizer = Tokenizer("wide", byte_tokenizer.rank_file + b"YWI= %d\n" % rank)
    docs_df = make_corpus_df(spark, [(1, "abcab")])
    token_ids = [rank, ord("c"), rank]
    encoded = docs_df.select(tokenizer.encode(F.col("text"), compact=True)).first()[0]
    assert encoded == b"".join(
        token_id.to_bytes(width, "little") for token_id in token_ids
    )

    [batch] = pack_and_fill(docs_df, tokenizer, -1, 2, max_buckets=1)[1].collect()
    assert sorted(zip(batch.lengths, batch.input_ids)) == [
        (1, [rank, -1]),
        (2, token_ids[:2]),
    ]


def test_packing_query_hashes_each_padded_batch(
    spark, byte_tokenizer, tmp_path, monkeypatch
):
    monkeypatch.setattr(Tokenizer, "load", lambda: byte_tokenizer)
    rng = random.Random(3)
    texts = {doc_id: generate_text(rng, rng.randint(1, 900)) for doc_id in range(40)}
    make_corpus_df(spark, texts.items()).write.parquet(
        table_path(str(tmp_path), "documents")
    )
    result = queries.length_bucket_packing(spark, str(tmp_path)).collect()
    assert sum(row.n_tokens for row in result) == len("".join(texts.values()).encode())

    lengths = defaultdict(list)
    padded_ids = defaultdict(list)
    for row in sorted(result, key=lambda row: row.slot):
        token_ids = texts[row.doc_id].encode()[row.token_start :][: row.n_tokens]
        lengths[row.batch_id].append(len(token_ids))
        padded_ids[row.batch_id].append(
            [*token_ids, *[queries.PAD_ID] * (row.padded_length - len(token_ids))]
        )
    batches = zip(lengths, lengths.values(), padded_ids.values())
    expected_df = create_local_dataframe(
        spark, batches, "id long, lengths array<long>, ids array<array<int>>"
    )
    digests = dict(expected_df.select("id", F.xxhash64("lengths", "ids")).collect())
    assert all(row.batch_digest == digests[row.batch_id] for row in result)


def test_compact_encoding_round_trips_across_vocabulary_sizes(spark, byte_tokenizer):
    for rank in (2**15, 2**16 - 1, 2**16):
        # Assign a synthetic rank to the token 'ab'.
        tokenizer = Tokenizer("wide", byte_tokenizer.rank_file + b"YWI= %d\n" % rank)
        token_ids = tokenizer.expand(tokenizer.encode(F.col("text"), compact=True))
        assert make_corpus_df(spark, [(1, "abc")]).select(token_ids).first()[0] == [
            rank,
            ord("c"),
        ]
