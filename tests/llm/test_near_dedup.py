import random
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from ridemart.llm import near_dedup
from ridemart.llm.bottom_k import SimilarityConfig
from ridemart.llm.near_dedup import drop_near_duplicates, find_near_duplicates
from tests.llm.corpora import (
    collect_by_doc_id,
    make_corpus_df,
    replace_random_words,
    make_edge_case_rows,
    generate_text,
    texts_by_id,
)

BIGRAM_SIMILARITY = SimilarityConfig(shingle_words=2)


def reference_near_dedup(rows, shingle_size):
    shingles = {}
    for doc_id, text in texts_by_id(rows).items():
        words = re.findall(
            r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text)
        )
        starts = range(max(len(words) - shingle_size + 1, 1) if words else 0)
        shingles[doc_id] = {
            tuple(words[start : start + shingle_size]) for start in starts
        }
    components = {doc_id: {doc_id} for doc_id in shingles}
    for (id_a, shingles_a), (id_b, shingles_b) in combinations(shingles.items(), 2):
        n_shared = len(shingles_a & shingles_b)
        if n_shared and 100 * n_shared >= 80 * (
            len(shingles_a) + len(shingles_b) - n_shared
        ):
            merged = components[id_a] | components[id_b]
            components.update(dict.fromkeys(merged, merged))
    return {
        i: (len(shingles[i]), min(components[i]), min(components[i]) == i)
        for i in shingles
    }


def make_near_threshold_rows():
    """Build clusters, edit chains, shared passages and short texts near the similarity threshold."""
    rng, texts = random.Random(1), []
    for n_words in [12, 40, 90, 130, 400, 1500] * 3:
        original = generate_text(rng, n_words)
        texts += [
            replace_random_words(rng, original, rng.randint(0, n_words // 14 + 1))
            for _ in range(8)
        ]
        texts += [
            original[: int(len(original) * fraction)] for fraction in (0.6, 0.76, 0.81)
        ]
    texts.append(generate_text(rng, 300))
    for _ in range(40):
        texts.append(replace_random_words(rng, texts[-1], rng.randint(4, 19)))
    passage = generate_text(rng, 80)
    texts += [f"{generate_text(rng, rng.randint(3, 40))} {passage}" for _ in range(60)]
    texts += [" ".join(rng.choices("abcA", k=rng.randint(1, 12))) for _ in range(150)]
    return list(zip(rng.sample(range(5000), len(texts)), texts))


def test_threshold_is_inclusive_and_only_ascii_is_lowercased(spark):
    texts = ["a b c d e f", "A\tB C\nD E", "p q r s t", "p q r s", "É", "é"]
    result_df = find_near_duplicates(
        make_corpus_df(spark, enumerate(texts)), BIGRAM_SIMILARITY
    )
    assert [row.component_id for row in sorted(result_df.collect())] == [
        0,
        0,
        2,
        3,
        4,
        5,
    ]


@pytest.mark.parametrize(
    "resemblance", [BIGRAM_SIMILARITY, SimilarityConfig(sketch_size=32)]
)
def test_near_threshold_texts_match_reference(spark, resemblance):
    result_df = find_near_duplicates(
        make_corpus_df(spark, make_near_threshold_rows()), resemblance
    )
    assert collect_by_doc_id(result_df) == reference_near_dedup(
        make_near_threshold_rows(), resemblance.shingle_words
    )


@pytest.mark.parametrize("limit", [("_TILE_MEMBERS", 4), ("_TILE_SHINGLES", 600)])
def test_finds_duplicates_across_tiles(spark, monkeypatch, limit):
    monkeypatch.setattr(near_dedup, *limit)
    result_df = find_near_duplicates(
        make_corpus_df(spark, make_near_threshold_rows()), BIGRAM_SIMILARITY
    )
    assert collect_by_doc_id(result_df) == reference_near_dedup(
        make_near_threshold_rows(), 2
    )


def test_deduplicates_large_cluster_with_bounded_tile_size(spark, monkeypatch):
    rng = random.Random(2)
    tile_sizes = Counter()
    find_edges = near_dedup._links
    original = generate_text(rng, 200)
    rows = [
        (doc_id, replace_random_words(rng, original, rng.randint(1, 6)))
        for doc_id in range(3000)
    ]

    def record_tile_sizes(tiled_df, *args):
        tile_sizes.update(
            (row.family, tile) for row in tiled_df.collect() for tile in row.places
        )
        return find_edges(tiled_df, *args)

    monkeypatch.setattr(near_dedup, "_links", record_tile_sizes)
    assert (
        find_near_duplicates(make_corpus_df(spark, rows), BIGRAM_SIMILARITY)
        .filter("kept")
        .count()
        == 1
    )
    assert max(tile_sizes.values()) < 600
    assert tile_sizes.total() < 1.1 * len(rows)


def test_jaccard_estimate_is_shared_fraction_of_union_sketch():
    rng = random.Random(3)
    for size in (5, 100, 140, 2000):
        query_hashes = set(rng.sample(range(10**9), size))
        candidates = [
            set(rng.sample(sorted(query_hashes), size - n))
            | set(rng.sample(range(10**9), n))
            for n in rng.choices(range(size // 2), k=200)
        ]
        expected = []
        for candidate_hashes in candidates:
            union_sketch = set(sorted(query_hashes | candidate_hashes)[:128])
            min_matches = (
                BIGRAM_SIMILARITY.min_matches
                if len(union_sketch) == 128
                else 0.8 * len(union_sketch) - 1e-9
            )
            expected.append(
                len(union_sketch & query_hashes & candidate_hashes) >= min_matches
            )
        sketch, *sketches = (
            np.array(sorted(hashes)[:128]) for hashes in (query_hashes, *candidates)
        )
        assert BIGRAM_SIMILARITY.are_plausible(sketch, sketches).tolist() == expected
        assert len(set(expected)) == 2


def test_handles_edge_case_rows(spark):
    docs_df = make_corpus_df(spark, make_edge_case_rows(), clashing=True)
    expected = reference_near_dedup(make_edge_case_rows(), 5)
    assert collect_by_doc_id(find_near_duplicates(docs_df)) == expected
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.dtypes == docs_df.dtypes
    assert set(collect_by_doc_id(deduped_df)) == {
        doc_id
        for doc_id, (*_, is_representative) in expected.items()
        if is_representative
    }
