import random
from collections import Counter
from itertools import accumulate, cycle

import pytest

from ridemart.llm.mixing import mix_sources, named_weights, cyclic_weights
from ridemart.llm.queries import standard_mix
from tests.llm.corpora import (
    collect_by_doc_id,
    make_corpus_df,
    make_edge_case_rows,
    texts_by_id,
)


def reference_water_filling(sizes, weights, budget, max_epochs):
    targets, remaining = {}, dict(sizes)
    while True:
        level = (budget - sum(targets.values())) / (
            sum(weights[s] for s in remaining) or 1
        )
        saturated = [
            source
            for source, size in remaining.items()
            if weights[source] * level > max_epochs * size
        ]
        if not saturated:
            return targets | {source: weights[source] * level for source in remaining}
        targets |= {source: max_epochs * remaining.pop(source) for source in saturated}


def make_skewed_rows():
    rng = random.Random(1)
    names = ["hot", "Z", "a", "é", "\uffff", "🚕", "", None]
    sources = rng.choices(names, [20, 9, 9, 1, 4, 4, 2, 9], k=900)
    rows = [
        (i, "w " * rng.randint(0, 30), None, source) for i, source in enumerate(sources)
    ]
    return [*rows, (1000, None, None, "wordless")]


def test_targets_match_water_filling_and_are_met_within_one_document(spark):
    rows, sizes = make_skewed_rows(), Counter()
    for _, text, _, source in rows:
        sizes[source] += len((text or "").split())
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    targets = reference_water_filling(
        sizes, dict(zip(sorted_sources, cycle([5, 2, 1]))), 1.5 * sizes.total(), 2
    )

    usage = standard_mix(make_corpus_df(spark, rows)).usage().collect()
    sampled_sizes = Counter()
    assert len(usage) == len(rows)
    for row in usage:
        assert row.source_size == sizes[row.source]
        assert row.target == pytest.approx(targets[row.source])
        assert row.taken in (0, row.size, 2 * row.size)
        sampled_sizes[row.source] += row.taken
    assert all(
        abs(sampled_sizes[source] - target) < 30 for source, target in targets.items()
    )
    assert 0 <= 1.5 * sizes.total() - sampled_sizes.total() < 30


def test_every_schedule_prefix_matches_target_proportions(spark):
    rows = [
        (doc_id, "w " * (1 + doc_id % 7), None, "abc"[doc_id % 3])
        for doc_id in range(900)
    ]
    mix = mix_sources(
        make_corpus_df(spark, rows), named_weights({"a": 3, "b": 1}), 0.6, max_epochs=2
    )
    schedule = mix.schedule.orderBy("offset").collect()
    cumulative_sizes = Counter()
    assert [row.offset for row in schedule] == [
        0,
        *accumulate(row.size for row in schedule),
    ][:-1]
    for row in schedule:
        cumulative_sizes[row.source] += row.size
        assert abs(cumulative_sizes["a"] / 3 - cumulative_sizes["b"]) <= 7
    assert cumulative_sizes["c"] == 0
    epochs = [row.epoch for row in schedule if row.source == "a"]
    assert epochs == [0] * 300 + [1] * (len(epochs) - 300)


def test_mix_depends_on_seed_but_not_partitioning(spark):
    def collect_schedule(n_partitions, seed):
        docs_df = make_corpus_df(spark, make_skewed_rows()).repartition(n_partitions)
        return set(
            mix_sources(docs_df, cyclic_weights([1]), 0.5, seed=seed).schedule.collect()
        )

    assert (
        collect_schedule(1, seed=1)
        == collect_schedule(7, seed=1)
        != collect_schedule(7, seed=2)
    )


def test_samples_all_nonblank_edge_case_documents_when_budget_exceeds_sources(spark):
    docs_df = make_corpus_df(spark, make_edge_case_rows(), clashing=True)
    mix = mix_sources(
        docs_df, named_weights({}, default=1), budget_share=5, max_epochs=2
    )
    texts = texts_by_id(make_edge_case_rows())
    assert set(collect_by_doc_id(mix.usage())) == set(texts)
    assert mix.draw(docs_df).dtypes == docs_df.dtypes
    sample_counts = Counter(row.doc_id for row in mix.draw(docs_df).collect())
    assert sample_counts == {
        doc_id: 2 for doc_id, text in texts.items() if text.encode().split()
    }
