"""Exact substring deduplication using sharded suffix arrays.

A *window* is the first ``min_bytes`` bytes of a suffix. Its *anchor* is its minimizer: the minimum
hash of its half-length substrings. Equal windows have equal anchors, so partitioning suffixes by
anchor produces shards that can be sorted independently. Adjacent windows usually share an anchor
and are shuffled together as one *segment* of text.

Documents are shuffled once, into blocks of bounded size. Blocks and shards then exchange packed
records (*parcels*):

1. blocks count their anchors, and shards report which of them occur more than once;
2. blocks send only the segments with those anchors, since no other window can be a duplicate;
3. each shard builds its suffix array blockwise (:mod:`ridemart.llm.difference_cover`), making equal
   windows adjacent, and returns the spans that also occur in an earlier document;
4. blocks remove those spans.

Two measures limit shard skew: a block sends a segment's text only for its first occurrence, and
the windows of a hot (``crowded``) anchor are partitioned individually by a hash of all their bytes.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridemart.llm.corpus import select_texts
from ridemart.llm.difference_cover import sorted_buckets
from ridemart.llm.parcels import PARCEL_SCHEMA, pack_records, records, unpack_records
from ridemart.llm.spans import SPAN_REMOVAL_SCHEMA, remove_spans
from ridemart.llm.vectors import (
    to_binary_array,
    enumerate_runs,
    flatten_to_bytes,
    lengths_to_offsets,
    run_start_mask,
    sliding_minimum,
    split_long_runs,
    find_true_runs,
    sliding_value_view,
)

_WORD_BYTES = 8
_STRETCH_BYTES = 2**16
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

_ANCHOR_COUNT = np.dtype([("anchor", "i8"), ("block", "i4"), ("count", "i4")])
_REPEATED_ANCHOR = np.dtype([("anchor", "i8"), ("crowded", "?")])

# A nonzero ``echo`` is a back-reference: the span repeats the text that many bytes earlier, and is
# removed wherever that text is removed.
_SPAN = np.dtype(
    [
        ("doc_id", "i8"),
        ("block", "i4"),
        ("start", "i4"),
        ("length", "i4"),
        ("echo", "i4"),
    ]
)


def remove_repeated_strings(
    docs: DataFrame,
    min_bytes: int = 50,
    block_bytes: int = 4 * 2**20,
    crowded_segments: int = 50_000,
) -> DataFrame:
    """Remove every ``min_bytes``-byte substring that also occurs in a document with a smaller id.

    Returns one row per document with ``doc_id``, ``n_bytes``, the merged ``removed`` spans
    ``[start, end)`` and the ``kept`` bytes. Text is processed as UTF-8 bytes, so a span boundary
    may split a character. Matches are computed on the original input and never cross document
    boundaries. Substrings repeated only within one document are kept, as are null, empty and
    too-short texts. Rows with a null id are dropped, and duplicate ids resolve to the maximum text.
    Other columns are ignored, and empty input returns no rows.

    ``block_bytes`` is the target text size per block. A task needs about 40 times that in memory,
    and larger blocks produce fewer, cheaper parcels. An anchor with more than ``crowded_segments``
    segments is treated as a hot key; set this to roughly the segment count of one shard. Neither
    option affects the result.
    """
    if min_bytes < _WORD_BYTES:
        raise ValueError(f"min_bytes must be at least {_WORD_BYTES}")
    corpus = select_texts(docs).withColumn("text", F.col("text").cast("binary"))
    total_bytes = corpus.agg(F.sum(F.length("text") + _WORD_BYTES)).first()[0] or 0
    n_blocks = max(
        total_bytes // block_bytes, docs.sparkSession.sparkContext.defaultParallelism
    )
    search = _RepeatedStringSearch(min_bytes, n_blocks, crowded_segments)

    # cogroup does not coerce key types, so ``block`` must have the same type as ``destination``.
    keyed_docs = corpus.withColumn(
        "block", F.pmod(F.xxhash64("doc_id"), n_blocks).cast("int")
    )
    blocks = keyed_docs.repartition("block").groupBy("block")

    # Wrap methods in lambdas: Spark counts parameters and would mistake ``self`` for the group key.
    def apply_per_shard(parcels: DataFrame, func: Callable) -> DataFrame:
        return parcels.groupBy("destination").applyInArrow(
            lambda table: func(table), PARCEL_SCHEMA
        )

    def apply_per_block(parcels: DataFrame, func: Callable, schema: str) -> DataFrame:
        cogrouped = blocks.cogroup(parcels.groupBy("destination"))
        return cogrouped.applyInArrow(lambda block, table: func(block, table), schema)

    counts = blocks.applyInArrow(
        lambda block: search.count_anchors(block), PARCEL_SCHEMA
    )
    repeated = apply_per_shard(counts, search.find_repeated)
    segments = apply_per_block(repeated, search.send_segments, PARCEL_SCHEMA)
    spans = apply_per_shard(segments, search.find_spans)
    return apply_per_block(spans, search.cut_block, SPAN_REMOVAL_SCHEMA)


@dataclass(frozen=True)
class _RepeatedStringSearch:
    """Executor-side steps of the search, over ``parts`` blocks and the same number of shards."""

    window: int
    parts: int
    crowded_segments: int

    @property
    def _anchor_bytes(self) -> int:
        return max(_WORD_BYTES, (self.window - 1) // 2)

    @property
    def _segment_windows(self) -> int:
        """Number of candidate anchors per window, which is also the maximum windows per segment."""
        return self.window - self._anchor_bytes + 1

    @property
    def _segment_type(self) -> np.dtype:
        """Record dtype for a span and its text. Known duplicates set ``copy`` and zero the text."""
        max_length = self.window + self._segment_windows - 1
        return np.dtype([("span", _SPAN), ("copy", "?"), ("text", "u1", (max_length,))])

    def count_anchors(self, docs: pa.Table) -> pa.Table:
        """Count the anchors in a block and route each count to its anchor's shard."""
        *_, anchors = self._segments(*flatten_to_bytes(docs.sort_by("doc_id")["text"]))
        anchors, counts = np.unique(anchors, return_counts=True)
        block = docs["block"][0].as_py()
        anchor_counts = records(
            _ANCHOR_COUNT, len(anchors), anchor=anchors, block=block, count=counts
        )
        return pack_records(anchor_counts, anchors >> 32)

    def find_repeated(self, parcels: pa.Table) -> pa.Table:
        """Find anchors that occur more than once, flag hot ones and route them to their blocks."""
        anchor_counts = unpack_records(parcels, _ANCHOR_COUNT)
        _, group = np.unique(anchor_counts["anchor"], return_inverse=True)
        total = np.bincount(group, anchor_counts["count"])[group]
        repeated = anchor_counts[total > 1]
        is_hot = total[total > 1] > self.crowded_segments
        result = records(
            _REPEATED_ANCHOR, len(is_hot), anchor=repeated["anchor"], crowded=is_hot
        )
        return pack_records(result, repeated["block"])

    def send_segments(self, docs: pa.Table, parcels: pa.Table) -> pa.Table:
        """Route a block's segments with repeated anchors to their shards."""
        repeated = unpack_records(parcels, _REPEATED_ANCHOR)
        segments, anchors = self._segments_of(
            docs.sort_by("doc_id"), repeated["anchor"]
        )
        _mark_duplicate_segments(segments)

        is_hot = (
            _is_in(anchors, repeated["anchor"][repeated["crowded"]]) & ~segments["copy"]
        )
        window_segments, window_anchors = self._single_windows(segments[is_hot])
        _mark_duplicate_segments(window_segments)

        segments = np.concatenate([segments[~is_hot], window_segments])
        shards = np.concatenate([anchors[~is_hot], window_anchors]) >> 32
        # Known duplicates need no comparison, so pass them through the shard with their block's id.
        return pack_records(
            segments, np.where(segments["copy"], segments["span"]["block"], shards)
        )

    def find_spans(self, parcels: pa.Table) -> pa.Table:
        """Find a shard's spans that also occur in an earlier document and route them by block."""
        segments = unpack_records(parcels, self._segment_type)
        _mark_duplicate_segments(segments)
        is_copy = segments["copy"]
        spans = np.concatenate(
            [segments["span"][is_copy], self._later_spans(segments[~is_copy])]
        )
        return pack_records(spans, spans["block"])

    def cut_block(self, docs: pa.Table, parcels: pa.Table) -> pa.Table:
        """Remove the duplicate windows reported for a block, resolving back-references."""
        docs = docs.sort_by("doc_id")
        spans = unpack_records(parcels, _SPAN)
        offsets = lengths_to_offsets(pc.binary_length(docs["text"]).to_numpy())
        span_starts = (
            offsets[np.searchsorted(docs["doc_id"], spans["doc_id"])] + spans["start"]
        )
        span_idx, position = enumerate_runs(spans["length"] - self.window + 1)
        windows = span_starts[span_idx] + position
        backref_distance = spans["echo"][span_idx]

        remove_mask = np.zeros(offsets[-1], bool)
        remove_mask[windows] = backref_distance == 0
        # Two passes: a segment may reference one whose individual windows are also back-references.
        for _ in range(2):
            remove_mask[windows] = remove_mask[windows - backref_distance]

        starts, stops = find_true_runs(remove_mask)
        rows = np.searchsorted(offsets, starts, "right") - 1
        ends = stops + self.window - 1
        return remove_spans(docs, rows, starts - offsets[rows], ends - offsets[rows])

    def _segments(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return the row, start offset, length and anchor of each segment in the flattened text."""
        empty = (np.empty(0, np.int64),) * 4
        return tuple(
            map(np.concatenate, zip(empty, *self._segments_by_stretch(data, offsets)))
        )

    def _segments_by_stretch(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield segments chunk by chunk, since hashes take eight times the memory of their text."""
        boundaries = np.sort(np.concatenate([offsets, offsets - self.window + 1]))
        for base in range(0, len(data) - self.window + 1, _STRETCH_BYTES):
            chunk = data[base : base + _STRETCH_BYTES + self.window - 1]
            min_hashes = sliding_minimum(
                _rolling_hashes(chunk, self._anchor_bytes), self._segment_windows
            )
            is_run_start = run_start_mask(min_hashes)
            low, high = np.searchsorted(boundaries, [base, base + len(min_hashes)])
            is_run_start[boundaries[low:high] - base] = True

            starts = split_long_runs(
                np.flatnonzero(is_run_start), len(min_hashes), self._segment_windows
            )
            lengths = np.diff(starts, append=len(min_hashes)) + self.window - 1

            rows = np.searchsorted(offsets, base + starts, "right") - 1
            in_doc = base + starts + lengths <= offsets[rows + 1]
            starts = starts[in_doc]
            yield rows[in_doc], base + starts, lengths[in_doc], self._as_anchors(
                min_hashes[starts]
            )

    def _as_anchors(self, hashes: np.ndarray) -> np.ndarray:
        """Encode hashes as anchors: a shard id in the high 32 bits and a hash tag in the low 32."""
        mixed = (hashes ^ hashes >> 29) * _MULTIPLIER
        return ((mixed >> 32) % self.parts << 32 | mixed & 0xFFFFFFFF).astype(np.int64)

    def _segments_of(
        self, docs: pa.Table, targets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return a block's segments whose anchor is in ``targets``, along with their anchors."""
        data, offsets = flatten_to_bytes(docs["text"])
        segment_columns = self._segments(data, offsets)
        is_target = _is_in(segment_columns[-1], targets)
        rows, starts, lengths, anchors = (
            column[is_target] for column in segment_columns
        )
        spans = records(
            _SPAN,
            len(rows),
            doc_id=docs["doc_id"].to_numpy()[rows],
            block=docs["block"].to_numpy()[rows],
            start=starts - offsets[rows],
            length=lengths,
        )
        return self._with_text(spans, data, starts), anchors

    def _with_text(
        self, spans: np.ndarray, data: np.ndarray, starts: np.ndarray
    ) -> np.ndarray:
        (width,) = self._segment_type["text"].shape
        text = sliding_window_view(np.pad(data, (0, width)), width)[starts]
        text *= np.arange(width) < spans["length"][:, None]
        return records(self._segment_type, len(spans), span=spans, text=text)

    def _single_windows(self, segments: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Split ``segments`` into one segment per window, anchored by a hash of the full window."""
        data, offsets = _concat_segment_texts(segments)
        segment_idx, position = enumerate_runs(
            segments["span"]["length"] - self.window + 1
        )
        starts = offsets[segment_idx] + position
        hashes = _rolling_hashes(np.pad(data, (0, self.window)), self.window)[starts]
        spans = _subspans(segments["span"][segment_idx], position, self.window)
        return self._with_text(spans, data, starts), self._as_anchors(hashes)

    def _later_spans(self, segments: np.ndarray) -> np.ndarray:
        """Return the runs of windows that also occur in a document with a smaller id."""
        data, offsets = _concat_segment_texts(segments)
        segment_idx, position = enumerate_runs(
            segments["span"]["length"] - self.window + 1
        )
        byte_to_segment = np.repeat(
            np.arange(len(segments), dtype=np.int32), np.diff(offsets)
        )
        doc_ids = segments["span"]["doc_id"].copy()

        is_duplicate = np.zeros(len(data), bool)
        for suffixes in sorted_buckets(
            data, offsets[segment_idx] + position, self.window
        ):
            is_run_start = run_start_mask(
                sliding_value_view(data, f"S{self.window}")[suffixes]
            )
            suffix_doc_ids = doc_ids[byte_to_segment[suffixes]]
            min_doc_ids = np.minimum.reduceat(
                suffix_doc_ids, np.flatnonzero(is_run_start)
            )
            is_duplicate[
                suffixes[suffix_doc_ids > min_doc_ids[np.cumsum(is_run_start) - 1]]
            ] = True

        starts, stops = find_true_runs(is_duplicate)
        segment_idx = byte_to_segment[starts]
        lengths = stops - starts + self.window - 1
        return _subspans(
            segments["span"][segment_idx], starts - offsets[segment_idx], lengths
        )


def _rolling_hashes(data: np.ndarray, length: int) -> np.ndarray:
    """Compute a 64-bit hash of each sliding window of ``length`` bytes."""
    words = sliding_value_view(data, "<u8").copy()
    hashes = np.zeros(len(data) - length + 1, np.uint64)
    for offset in (*range(0, length - _WORD_BYTES, _WORD_BYTES), length - _WORD_BYTES):
        hashes ^= hashes >> 32
        hashes += words[offset : offset + len(hashes)]
        hashes *= _MULTIPLIER
    return hashes


def _is_in(values: np.ndarray, value_set: np.ndarray) -> np.ndarray:
    return pc.is_in(pa.array(values), pa.array(value_set)).to_numpy(
        zero_copy_only=False
    )


def _subspans(
    spans: np.ndarray, offsets: np.ndarray, length: np.ndarray | int
) -> np.ndarray:
    result = spans.copy()
    result["start"] += offsets
    result["length"] = length
    return result


def _concat_segment_texts(segments: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated segment texts and their offsets."""
    text = segments["text"]
    lengths = segments["span"]["length"]
    return text[np.arange(text.shape[1]) < lengths[:, None]], lengths_to_offsets(
        lengths
    )


def _mark_duplicate_segments(segments: np.ndarray) -> None:
    """Flag all but the first segment with each text as duplicates and zero their text, in place.

    Duplicates in the same document as the first occurrence get a back-reference to it.
    """
    spans = segments["span"]
    rows = np.flatnonzero(~segments["copy"])
    rows = rows[np.lexsort([spans["start"][rows], spans["doc_id"][rows]])]
    codes = (
        to_binary_array(*_concat_segment_texts(segments))
        .take(rows)
        .dictionary_encode()
        .indices.to_numpy()
    )
    # Dictionary codes are assigned in order of first occurrence.
    originals = rows[run_start_mask(np.maximum.accumulate(codes))][codes]
    duplicates = rows[rows != originals]
    originals = originals[rows != originals]

    same_doc = spans["doc_id"][duplicates] == spans["doc_id"][originals]
    spans["echo"][duplicates] = same_doc * (
        spans["start"][duplicates] - spans["start"][originals]
    )
    segments["copy"][duplicates] = True
    segments["text"][duplicates] = 0
