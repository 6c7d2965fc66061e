import random
import re
from collections import Counter

from ridemart.llm.quality import Threshold, drop_low_quality, quality_report
from tests.llm.corpora import (
    collect_by_doc_id,
    make_corpus_df,
    make_edge_case_rows,
    get_executed_plan,
    generate_text,
)

BASE_COUNT_COLUMNS = [
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
]


def reference_quality_counts(doc_id, text):
    word_re = re.compile(r"[^\x20\x09-\x0D]+")
    words = word_re.findall(text)
    lines = [line for line in text.split("\n") if word_re.search(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        i + j for i, t in enumerate(trigrams) if trigram_counts[t] > 1 for j in range(3)
    }
    n_symbols = sum(char in "#*$%&|<>" for char in text)
    n_dup_lines = len(lines) - len(set(lines))
    return (
        doc_id,
        len(words),
        len("".join(words)),
        n_symbols,
        n_dup_lines,
        len(repeated_positions),
    )


def test_counts_match_reference_for_random_and_edge_case_rows(spark):
    rng = random.Random(1)
    fragments = ["a ", "b ", "a\n", "é#", "\n", " \n", "\r", "<|>\t"]
    rows = [
        (doc_id, "".join(rng.choices(fragments, k=doc_id % 40)))
        for doc_id in range(300)
    ]
    rows += make_edge_case_rows()
    report_df = quality_report(make_corpus_df(spark, rows, clashing=True)).select(
        BASE_COUNT_COLUMNS
    )
    expected = Counter(
        reference_quality_counts(doc_id, text or "") for doc_id, text in rows
    )
    assert Counter(report_df.collect()) == expected


def test_each_rule_rejects_text_that_violates_it(spark):
    rng = random.Random(2)
    lines = [generate_text(rng, 12) for _ in range(10)]
    text = "\n".join(lines)
    # Each synthetic text violates only the rule named by its key.
    cases = {
        "": text,
        "too_few_words": generate_text(rng, 49),
        "repeated_phrases": " ".join(lines[:3] * 2),
        "word_length": text + " " + "x" * 2000,
        "symbols": text + " " + "#" * 13,
        "stop_words": " ".join(f"word{i}" for i in range(60)),
        "repeated_lines": text + "\nread more" * 9,
        "short_lines": "\n".join(f"the line{i}" for i in range(40)),
        "bullet_lines": "\n".join(f" •{line}" for line in lines),
        "ellipsis_lines": "\n".join(f"{line}... " for line in lines),
    }
    report_rows = (
        quality_report(make_corpus_df(spark, enumerate(cases.values())))
        .orderBy("doc_id")
        .collect()
    )
    assert [",".join(row.failed_rules) for row in report_rows] == list(cases)
    assert [row.kept for row in report_rows] == [not rule for rule in cases]


def test_stop_word_rule_skips_languages_without_stop_word_list(spark):
    text = " ".join(f"sana{i}" for i in range(60))
    report_df = quality_report(
        make_corpus_df(spark, [(1, text, "fi"), (2, text, "en"), (3, text, None)])
    )
    assert collect_by_doc_id(report_df.select("doc_id", "kept")) == {
        1: (True,),
        2: (False,),
        3: (False,),
    }
    assert (
        not quality_report(make_corpus_df(spark, [(1, text, "fi")]).drop("lang"))
        .first()
        .kept
    )


def test_thresholds_are_configurable_and_inclusive(spark):
    docs_df = make_corpus_df(spark, [(count, "word " * count) for count in range(6)])
    thresholds = [Threshold("length", "n_words", minimum=2, maximum=4)]
    assert set(collect_by_doc_id(drop_low_quality(docs_df, thresholds))) == {2, 3, 4}
    assert drop_low_quality(docs_df, []).count() == 6


def test_filter_preserves_schema_and_computes_metrics_once_without_shuffle(spark):
    docs_df = make_corpus_df(spark, make_edge_case_rows(), clashing=True)
    filtered_df = drop_low_quality(docs_df)
    assert filtered_df.dtypes == docs_df.dtypes
    counts_by_id = Counter(row.doc_id for row in filtered_df.collect())
    assert counts_by_id == {9004: 1, 9005: 1, 9006: 2, 9007: 2, None: 1}
    assert get_executed_plan(filtered_df).count("sort_array") == 1
    assert not re.search("Exchange|Python|Arrow", get_executed_plan(filtered_df))
