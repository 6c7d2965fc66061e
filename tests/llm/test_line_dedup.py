import random
from itertools import chain, pairwise

from pyspark.sql import functions as F

from ridemart.llm import line_dedup
from ridemart.llm.line_dedup import remove_repeated_lines
from ridemart.session import create_local_dataframe
from tests.llm.corpora import (
    collect_by_doc_id,
    make_corpus_df,
    make_edge_case_rows,
    generate_text,
    find_true_ranges,
    texts_by_id,
)

MODULUS = 2**31 - 1


def flag_repeated_line_runs(lines, trie, terminal_nodes):
    """Flag lines in repeated runs of any length that do not split consecutive blank lines."""
    is_nonblank = [bool(line.encode().strip()) for line in lines]
    is_boundary = [
        above or below for above, below in pairwise([True, *is_nonblank, True])
    ]
    duplicate_mask = [False] * len(lines)
    for start in filter(is_boundary.__getitem__, range(len(lines))):
        node, n_nonblank, match_end = None, 0, start
        for end in range(start + 1, len(lines) + 1):
            node = trie.setdefault((node, lines[end - 1]), len(trie))
            n_nonblank += is_nonblank[end - 1]
            if is_boundary[end] and n_nonblank >= 2:
                match_end = end if node in terminal_nodes else match_end
                terminal_nodes.add(node)
        duplicate_mask[start:match_end] = [True] * (match_end - start)
    return duplicate_mask


def reference_line_dedup(spark, rows):
    lines_by_id = {
        doc_id: text.split("\n") for doc_id, text in texts_by_id(rows).items()
    }
    lines_df = create_local_dataframe(
        spark, zip(chain(*lines_by_id.values())), "line string"
    )
    hash_by_line = dict(
        lines_df.select("line", F.pmod(F.xxhash64("line"), MODULUS)).collect()
    )
    seen = set()
    trie = {}
    terminal_nodes = set()
    expected = {}
    for doc_id, lines in lines_by_id.items():
        hash_pairs = pairwise([0, *(hash_by_line[line] for line in lines[:-1])])
        boundaries = [
            i
            for i, (a, b) in enumerate(hash_pairs, 1)
            if (a * 1_000_003 + b) % MODULUS % 3 == 0
        ]
        duplicate_mask = flag_repeated_line_runs(lines, trie, terminal_nodes)
        for start, end in pairwise([0, *boundaries, len(lines)]):
            chunk = tuple(lines[start:end])
            if (
                chunk in seen
                and sum(bool(line.encode().strip()) for line in chunk) >= 2
            ):
                duplicate_mask[start:end] = [True] * len(chunk)
            seen.add(chunk)
        deduped_lines = (
            line
            for line, is_duplicate in zip(lines, duplicate_mask)
            if not is_duplicate
        )
        expected[doc_id] = (
            len(lines),
            find_true_ranges(duplicate_mask),
            "\n".join(deduped_lines),
        )
    return expected


def make_shared_block_rows():
    rng = random.Random(1)
    block = [generate_text(rng, 6) for _ in range(30)]

    def generate_unique_lines():
        return [generate_text(rng, 6) for _ in range(rng.randint(0, 5))]

    return [
        (doc_id, "\n".join(generate_unique_lines() + block + generate_unique_lines()))
        for doc_id in range(40)
    ], block


def test_removes_shifted_block_from_all_but_first_document(spark):
    rows, block = make_shared_block_rows()
    result = collect_by_doc_id(remove_repeated_lines(make_corpus_df(spark, rows)))
    assert result[0][1:] == ([], rows[0][1])
    for doc_id, text in rows[1:]:
        removed_lines = set(text.split("\n")) - set(result[doc_id][2].split("\n"))
        assert len(removed_lines) >= 15
        assert removed_lines <= set(block)


def test_fully_removes_shifted_blocks_of_two_to_six_lines(spark):
    rows, expected = [], {}
    for block_id in range(50):
        block = [f"block {block_id} line {line}" for line in range(2 + block_id % 5)]
        for shift in range(4):
            doc_id = len(rows)
            unique_lines = [f"document {doc_id} line {line}" for line in range(3)]
            text = "\n".join(unique_lines[:shift] + block + unique_lines[shift:])
            rows.append((doc_id, text))
            expected_output = (
                ([(shift, shift + len(block))], "\n".join(unique_lines))
                if shift
                else ([], text)
            )
            expected[doc_id] = (len(unique_lines + block), *expected_output)
    assert (
        collect_by_doc_id(remove_repeated_lines(make_corpus_df(spark, rows)))
        == expected
    )


def test_removes_all_lines_from_duplicate_multiline_document(spark):
    rng = random.Random(3)
    rows, expected = [], {}
    for doc_id in range(60):
        lines = [f"document {doc_id} line {line}" for line in range(2 + doc_id % 11)]
        for blank in rng.choices(["", " ", "\r"], k=doc_id % 5):
            lines.insert(rng.choice([0, 1, len(lines)]), blank)
        text = "\n".join(lines)
        rows += [(doc_id, text), (doc_id + 100, text)]
        expected[doc_id] = (len(lines), [], text)
        expected[doc_id + 100] = (len(lines), [(0, len(lines))], "")
    assert (
        collect_by_doc_id(remove_repeated_lines(make_corpus_df(spark, rows)))
        == expected
    )


def test_preserves_single_lines_and_blank_lines(spark):
    rows = [
        (doc_id, text)
        for doc_id, text in enumerate(["one line", "\n\n \n\nword\n\n\n"] * 2)
    ]
    result = collect_by_doc_id(remove_repeated_lines(make_corpus_df(spark, rows)))
    assert [result[doc_id][2] for doc_id, _ in rows] == [text for _, text in rows]


def test_duplicates_and_edge_cases_match_reference(spark):
    rng = random.Random(2)
    line_pool = ["", " ", "x\r", *(generate_text(rng, 3) for _ in range(3))]
    rows = [
        (doc_id, "\n".join(rng.choices(line_pool, k=rng.randint(1, 40))))
        for doc_id in range(80)
    ]
    rows += make_edge_case_rows()
    assert collect_by_doc_id(
        remove_repeated_lines(make_corpus_df(spark, rows, True))
    ) == reference_line_dedup(spark, rows)


def test_compares_bytes_when_all_fingerprints_collide(spark, monkeypatch):
    monkeypatch.setattr(
        line_dedup, "_sharing_a_fingerprint", lambda chunks_df: chunks_df
    )
    rows, _ = make_shared_block_rows()
    assert collect_by_doc_id(
        remove_repeated_lines(make_corpus_df(spark, rows))
    ) == reference_line_dedup(spark, rows)
