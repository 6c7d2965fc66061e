"""Blockwise suffix sorting with a difference cover.

See Kärkkäinen, "Fast BWT in small space by blockwise suffix sorting" (2007). For any two positions,
some shift smaller than ``PERIOD`` moves both into the cover sample. Two suffixes that share their
first ``PERIOD`` bytes can therefore be ordered by comparing two sampled suffixes, however long
their common prefix is. The sample is ranked once, and suffixes are then sorted one bucket at a
time.
"""

from collections.abc import Iterator

import numpy as np

from ridemart.llm.vectors import run_start_mask, sliding_value_view

# Every remainder modulo the period is the difference of two members of the cover.
PERIOD = 32
COVER = np.array([0, 1, 2, 3, 7, 11, 19])

BUCKET_SUFFIXES = 2**16

_KEY_BYTES = 4
_COVER_INDEX = np.searchsorted(COVER, np.arange(PERIOD))
_SHIFT_IN_COVER = np.isin(
    np.add.outer(np.arange(PERIOD), np.arange(PERIOD)) % PERIOD, COVER
)
_SHIFT_TO_COVER = (_SHIFT_IN_COVER[:, None] & _SHIFT_IN_COVER[None, :]).argmax(axis=2)


def sorted_buckets(
    text: np.ndarray,
    starts: np.ndarray,
    depth: int,
    bucket_suffixes: int = BUCKET_SUFFIXES,
) -> Iterator[np.ndarray]:
    """Yield the suffix array of the positions in ``starts``, one bucket at a time.

    Suffixes are sorted by at least their first ``depth`` bytes, with the text zero-padded at the
    end. Suffixes with the same first four bytes go in the same bucket.
    """
    keys = sliding_value_view(np.pad(text, (0, 4 * PERIOD)), f">u{_KEY_BYTES}").astype(
        np.uint32
    )
    ranks = _rank_sampled_suffixes(keys, len(text), depth)

    prefix_keys = keys[starts]
    splitters = np.unique(np.sort(prefix_keys)[bucket_suffixes::bucket_suffixes])
    bucket_ids = np.searchsorted(splitters, prefix_keys, "right").astype(np.int32)
    for bucket in np.flatnonzero(np.bincount(bucket_ids)):
        order = _sort_by_period_prefix(keys, starts[bucket_ids == bucket])
        _resolve_long_ties(order, ranks)
        yield order.suffixes


class _PartialSuffixOrder:
    """Suffixes sorted by the prefixes compared so far.

    ``head[i]`` is the first index of the tie group containing index ``i``, and ``tied`` lists the
    indices with unresolved ties.
    """

    def __init__(self, suffixes: np.ndarray):
        self.suffixes = suffixes.astype(np.int64)
        self.head = np.zeros(len(suffixes), np.int64)
        self.tied = np.arange(len(suffixes))

    def tied_suffixes(self) -> np.ndarray:
        return self.suffixes[self.tied]

    def refine(self, keys: np.ndarray, is_settled: np.ndarray | None = None) -> None:
        """Sort each tie group by 32-bit ``keys``, one per tied index.

        Entries flagged in ``is_settled`` are treated as resolved even if they remain tied.
        """
        keys = self.head[self.tied] << 32 | keys
        by_key = np.argsort(keys)
        self.suffixes[self.tied] = self.tied_suffixes()[by_key]
        is_group_start = run_start_mask(keys[by_key])
        self.head[self.tied] = np.maximum.accumulate(self.tied * is_group_start)
        is_unique = is_group_start & np.roll(is_group_start, -1)
        self.tied = self.tied[
            ~(is_unique if is_settled is None else is_unique | is_settled[by_key])
        ]


def _sort_by_period_prefix(
    keys: np.ndarray, suffixes: np.ndarray
) -> _PartialSuffixOrder:
    order = _PartialSuffixOrder(suffixes)
    for offset in range(0, PERIOD, _KEY_BYTES):
        order.refine(keys[offset:].take(order.tied_suffixes()))
    return order


def _sample_index(positions: np.ndarray) -> np.ndarray:
    return positions // PERIOD * len(COVER) + _COVER_INDEX[positions % PERIOD]


def _rank_sampled_suffixes(keys: np.ndarray, length: int, depth: int) -> np.ndarray:
    """Rank the sampled suffixes by prefix doubling; the last sampled suffix is all zeros."""
    period_starts = np.arange(0, length + 2 * PERIOD, PERIOD)
    order = _sort_by_period_prefix(keys, np.add.outer(period_starts, COVER).ravel())
    ranks = np.empty(len(order.suffixes), np.uint32)
    ranks[_sample_index(order.suffixes)] = order.head
    prefix_length = PERIOD
    while prefix_length < depth and len(order.tied):
        order.refine(
            ranks.take(
                _sample_index(order.tied_suffixes() + prefix_length), mode="clip"
            )
        )
        ranks[_sample_index(order.suffixes)] = order.head
        prefix_length *= 2
    return ranks


def _resolve_long_ties(order: _PartialSuffixOrder, ranks: np.ndarray) -> None:
    """Quicksort all tie groups at once, comparing suffixes by looking up two sample ranks."""
    while len(order.tied):
        suffixes = order.tied_suffixes()
        heads = order.head[order.tied]
        pivots = order.suffixes[heads + np.bincount(heads)[heads] // 2]
        shifts = _SHIFT_TO_COVER[suffixes % PERIOD, pivots % PERIOD]
        rank = ranks[_sample_index(suffixes + shifts)]
        pivot_rank = ranks[_sample_index(pivots + shifts)]
        order.refine(
            (rank >= pivot_rank).astype(np.int64) + (rank > pivot_rank),
            is_settled=rank == pivot_rank,
        )
