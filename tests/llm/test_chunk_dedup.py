import random

import numpy as np

from ridemart.llm.chunk_dedup import GearChunker, gear_hashes, remove_repeated_chunks
from tests.llm.corpora import (
    collect_by_doc_id,
    make_corpus_df,
    replace_random_words,
    make_edge_case_rows,
    generate_text,
    find_true_ranges,
    texts_by_id,
)


def collect_chunks(spark, texts: dict[int, str]) -> dict[int, list[bytes]]:
    encoded = {doc_id: text.encode() for doc_id, text in texts.items()}
    chunks_by_id = {doc_id: [] for doc_id in texts}
    for row in sorted(
        GearChunker().chunks(make_corpus_df(spark, texts.items())).collect()
    ):
        chunks_by_id[row.doc_id].append(encoded[row.doc_id][row.start : row.end])
    return chunks_by_id


def reference_chunk_dedup(spark, rows):
    seen, expected = set(), {}
    for doc_id, chunks in collect_chunks(spark, texts_by_id(rows)).items():
        duplicate_mask = []
        for chunk in chunks:
            duplicate_mask += [chunk in seen] * len(chunk)
            seen.add(chunk)
        spans = [
            (start, end)
            for start, end in find_true_ranges(duplicate_mask)
            if end - start >= 50
        ]
        deduped_bytes = bytearray(b"".join(chunks))
        for start, end in reversed(spans):
            del deduped_bytes[start:end]
        expected[doc_id] = (len(duplicate_mask), spans, deduped_bytes.decode())
    return expected


def test_vectorized_gear_hash_matches_rolling_hash():
    data = np.frombuffer(random.Random(1).randbytes(200), np.uint8)
    expected, state = [], 0
    for i in range(len(data)):
        state = ((state << 1) + int(gear_hashes(data[i : i + 1])[0])) % 2**16
        expected.append(state)
    assert gear_hashes(data).tolist() == expected


def test_chunks_are_bounded_valid_utf8_and_reconstruct_text(spark):
    texts = texts_by_id(make_edge_case_rows())
    for doc_id, chunks in collect_chunks(spark, texts).items():
        assert "".join(chunk.decode() for chunk in chunks) == texts[doc_id]
        assert all(0 < len(chunk) < GearChunker().max_bytes + 4 for chunk in chunks)


def test_insertion_changes_only_nearby_chunks(spark):
    text = generate_text(random.Random(2), 2000)
    chunks = collect_chunks(
        spark, {1: text, 2: text[:500] + "an insertion" + text[500:], 3: text}
    )
    assert len(chunks[1]) > 200
    assert 1 <= len(set(chunks[2]) - set(chunks[1])) <= 3
    assert chunks[3] == chunks[1]


def test_removes_shifted_duplicate_passages_and_keeps_first_occurrence(spark):
    rng = random.Random(3)
    passages = [generate_text(rng, 51) for _ in range(300)]
    texts = [
        f"{generate_text(rng, rng.randint(1, 30))} {passage} {generate_text(rng, 20)}"
        for passage in passages * 2
    ]
    result = collect_by_doc_id(
        remove_repeated_chunks(make_corpus_df(spark, enumerate(texts)))
    )
    assert all(result[doc_id][1:] == ([], texts[doc_id]) for doc_id in range(300))
    assert all(len(result[doc_id][1]) == 1 for doc_id in range(300, 600))


def test_deduplicates_periodic_passages_without_undersized_chunks(spark):
    rng = random.Random(5)
    passages = [
        " ".join([generate_text(rng, n_words)] * (52 // n_words))
        for n_words in [1, 2] * 50
    ]
    texts = [
        f"{generate_text(rng, rng.randint(1, 30))} {passage} {generate_text(rng, 20)}"
        for passage in passages * 2
    ]
    result = collect_by_doc_id(
        remove_repeated_chunks(make_corpus_df(spark, enumerate(texts)))
    )
    assert all(len(result[doc_id][1]) == 1 for doc_id in range(100, 200))
    for chunks in collect_chunks(spark, dict(enumerate(texts))).values():
        assert min(map(len, chunks)) >= GearChunker().radius


def test_duplicates_and_edge_cases_match_reference(spark):
    rng = random.Random(4)
    original = generate_text(rng, 300)
    repeated_passage = generate_text(rng, 60)
    rows = [
        (doc_id, replace_random_words(rng, original, doc_id % 5))
        for doc_id in range(40)
    ]
    rows += [
        (50, f"{repeated_passage} {generate_text(rng, 30)} {repeated_passage}"),
        *make_edge_case_rows(),
    ]
    result = collect_by_doc_id(
        remove_repeated_chunks(
            make_corpus_df(spark, rows, clashing=True).repartition(3)
        )
    )
    assert result == reference_chunk_dedup(spark, rows)
    assert result[5][2] == ""
    assert len(result[50][1]) == 1
