import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ridemart.llm.difference_cover import COVER, PERIOD, sorted_buckets
from ridemart.llm.suffix_dedup import remove_repeated_strings
from tests.llm.corpora import (
    collect_by_doc_id,
    make_corpus_df,
    replace_random_words,
    make_edge_case_rows,
    get_executed_plan,
    generate_text,
    find_true_ranges,
    texts_by_id,
)


def reference_suffix_dedup(rows, min_length):
    seen, expected = set(), {}
    for doc_id, text in texts_by_id(rows).items():
        data = text.encode()
        windows = [
            data[start : start + min_length]
            for start in range(len(data) - min_length + 1)
        ]
        removed_mask = [False] * len(data)
        for start, window in enumerate(windows):
            if window in seen:
                removed_mask[start : start + min_length] = [True] * min_length
        seen.update(windows)
        retained = bytes(
            byte for byte, is_removed in zip(data, removed_mask) if not is_removed
        )
        expected[doc_id] = (len(data), find_true_ranges(removed_mask), retained)
    return expected


def test_difference_cover_generates_all_residues():
    assert {(a - b) % PERIOD for a in COVER for b in COVER} == set(range(PERIOD))


@settings(deadline=None, database=None, max_examples=150)
@given(
    pieces=st.lists(
        st.tuples(st.text("ab\0", max_size=4), st.integers(1, 70)), max_size=6
    ),
    depth=st.sampled_from([8, 50, 2000]),
    bucket_suffixes=st.sampled_from([1, 40, 10_000]),
)
def test_concatenated_buckets_form_suffix_array(pieces, depth, bucket_suffixes):
    text = "".join(piece * repeats for piece, repeats in pieces).encode()
    data = np.frombuffer(text, np.uint8)
    starts = np.arange(len(text))
    suffix_array = [
        start
        for bucket in sorted_buckets(data, starts, depth, bucket_suffixes)
        for start in bucket
    ]
    prefixes = [
        text[start : start + depth].ljust(depth, b"\0") for start in suffix_array
    ]
    assert sorted(suffix_array) == list(range(len(text)))
    assert prefixes == sorted(prefixes)


def test_removes_only_full_length_matches_with_an_earlier_document(spark):
    rng = random.Random(1)
    passage = "".join(rng.choices("abcdefgh", k=100))
    rows = [
        (1, passage[:50]),
        (2, passage[50:]),
        (3, "<" + passage[:49] + ">"),
        (4, "<" + passage[25:75] + ">"),
        (5, "(" + passage[:50] + ")"),
        (6, "x" * 500),
    ]
    result_df = remove_repeated_strings(make_corpus_df(spark, rows))
    removed_spans = {row.doc_id: row.removed for row in result_df.collect()}
    assert removed_spans == {1: [], 2: [], 3: [], 4: [], 5: [(1, 51)], 6: []}


@pytest.mark.parametrize(
    ("length", "options"),
    [(50, {}), (50, {"block_bytes": 3000, "crowded_segments": 3}), (9, {}), (120, {})],
)
def test_near_duplicates_shared_passages_and_periodic_texts_match_reference(
    spark, length, options
):
    rng = random.Random(2)
    passage = generate_text(rng, 40)
    original = generate_text(rng, 200)
    texts = [generate_text(rng, rng.randint(1, 120)) for _ in range(60)]
    texts += [
        f"{generate_text(rng, 9)} {passage[rng.randrange(99) :]} {generate_text(rng, 9)}"
        for _ in range(40)
    ]
    texts += [
        replace_random_words(rng, original, rng.randint(0, 12)) for _ in range(30)
    ]
    texts += [rng.choice(["a", "ab", "aab"]) * rng.randint(10, 150) for _ in range(20)]
    texts += ["".join(rng.choices("ab", [20, 1], k=400)) for _ in range(20)]
    rows = list(zip(rng.sample(range(-500, 500), len(texts)), texts))
    result_df = remove_repeated_strings(make_corpus_df(spark, rows), length, **options)
    assert collect_by_doc_id(result_df) == reference_suffix_dedup(rows, length)


@pytest.mark.parametrize("crowded_segments", [1, 1000])
def test_repeats_within_document_are_treated_like_first_occurrence(
    spark, crowded_segments
):
    rng = random.Random(3)
    passages = [generate_text(rng, 40) for _ in range(20)]
    texts = [passage[60:130] for passage in passages]
    texts += [
        f"{passage[50:125]}|{passage}|{passage}/{passage}" for passage in passages
    ]
    rows = list(enumerate(texts))
    result_df = remove_repeated_strings(
        make_corpus_df(spark, rows), crowded_segments=crowded_segments
    )
    assert collect_by_doc_id(result_df) == reference_suffix_dedup(rows, 50)


def test_edge_case_rows_match_reference(spark):
    result_df = remove_repeated_strings(
        make_corpus_df(spark, make_edge_case_rows(), clashing=True)
    )
    assert collect_by_doc_id(result_df) == reference_suffix_dedup(
        make_edge_case_rows(), 50
    )


def test_input_is_scanned_once(spark, tmp_path):
    make_corpus_df(spark, [(1, "x" * 99), (2, "x" * 99)]).write.parquet(
        str(tmp_path / "docs")
    )
    result_df = remove_repeated_strings(spark.read.parquet(str(tmp_path / "docs")))
    result_df.collect()
    assert get_executed_plan(result_df).split("Initial Plan")[0].count("FileScan") == 1
