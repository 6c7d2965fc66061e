"""Passage-level deduplication using content-defined chunking.

A rolling gear hash is computed over each text, and a chunk ends at each local minimum within a radius
(Bjørner, Blass and Gurevich, "Content-dependent chunking for differential compression, the local
maximum approach", 2010). A boundary depends only on nearby bytes, so an insertion affects only
adjacent boundaries, and a passage is chunked the same way wherever it occurs. Chunks are compared
by a 128-bit digest.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridemart.llm.corpus import WHITESPACE, select_texts
from ridemart.llm.spans import SPAN_REMOVAL_SCHEMA, remove_spans
from ridemart.llm.vectors import (
    enumerate_runs,
    lengths_to_offsets,
    run_start_mask,
    sliding_minimum,
    split_long_runs,
    slice_text_batches,
)
from ridemart.storage import materialize

_CHUNK_SCHEMA = "doc_id long, start int, end int, digest binary"
_SLICE_BYTES = 2**18

# The 16-bit hash shifts by one bit per byte, so it depends only on the last 16 bytes.
_GEAR_WINDOW = 16
_GEAR = np.array(
    [xxhash.xxh32_intdigest(bytes([byte])) >> 16 for byte in range(256)], np.uint16
)
_MID_WORD_PENALTY = np.array(
    [0 if chr(byte) in WHITESPACE else 2**15 for byte in range(256)], np.uint16
)


@dataclass(frozen=True)
class GearChunker:
    """Splits texts into chunks of about twice ``radius`` bytes, and at most about ``max_bytes``.

    Boundaries fall after whitespace if there is any within the radius, and never split a character.
    """

    radius: int = 24
    max_bytes: int = 256

    def __post_init__(self):
        if not 4 <= self.radius <= self.max_bytes:
            raise ValueError("radius must lie between 4 and max_bytes")

    def chunks(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, byte range ``[start, end)`` and ``digest`` per chunk of non-null text."""
        encoded = docs.select("doc_id", F.col("text").cast("binary"))
        return encoded.mapInArrow(self._chunk_batches, _CHUNK_SCHEMA)

    def _chunk_batches(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        # Zero-pad each text so that its boundaries do not depend on adjacent texts in the batch.
        padding = bytes(self.radius + _GEAR_WINDOW)
        for batch in slice_text_batches(batches, _SLICE_BYTES):
            buffer = padding.join([b"", *batch["text"].to_pylist(), b""])
            lengths = pc.binary_length(batch["text"]).to_numpy()
            text_starts = lengths_to_offsets(lengths + len(padding))[:-1] + len(padding)
            row, start, end = self._ranges(
                np.frombuffer(buffer, np.uint8), text_starts, lengths
            )
            contents = (
                buffer[low:high] for low, high in zip(start.tolist(), end.tolist())
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(row),
                    "start": (start - text_starts[row]).astype(np.int32),
                    "end": (end - text_starts[row]).astype(np.int32),
                    "digest": pa.array(
                        map(xxhash.xxh3_128_digest, contents), pa.binary()
                    ),
                }
            )

    def _ranges(
        self, data: np.ndarray, text_starts: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each chunk's row, start and end for the texts at ``text_starts`` in ``data``."""
        text_ends = text_starts + lengths
        cuts = self._local_minima(data) + 1
        row = np.searchsorted(text_starts, cuts, "right") - 1
        cuts = cuts[
            (cuts >= text_starts[row] + self.radius)
            & (cuts <= text_ends[row] - self.radius)
        ]

        cuts = np.sort(np.concatenate([self._thinned(cuts), text_starts, text_ends]))
        cuts = split_long_runs(cuts, len(data), self.max_bytes)
        # Move any cut point inside a UTF-8 character past its continuation bytes (at most three).
        for _ in range(3):
            cuts += (data[cuts] & 0xC0 == 0x80) & (data[cuts - 1] >= 0x80)

        start, end = cuts[:-1], cuts[1:]
        row = np.searchsorted(text_starts, start, "right") - 1
        in_text = (start < end) & (start < text_ends[row])
        return row[in_text], start[in_text], end[in_text]

    def _local_minima(self, data: np.ndarray) -> np.ndarray:
        """Return the offsets of the bytes with the lowest score within the radius, including ties."""
        score = gear_hashes(data) >> 1 | _MID_WORD_PENALTY.take(data)
        window_min = sliding_minimum(score, self.radius)
        centre = score[self.radius : -self.radius]
        is_minimum = (centre <= window_min[: len(centre)]) & (
            centre <= window_min[self.radius + 1 :]
        )
        return np.flatnonzero(is_minimum) + self.radius

    def _thinned(self, cuts: np.ndarray) -> np.ndarray:
        """Downsample dense cut points, keeping the first and then one each time the radius is exceeded.

        Minima tie where a text repeats a short phrase. A fixed number of repeats produces the same
        chunk wherever counting starts, so these runs are also chunked consistently across documents.
        """
        gaps = np.diff(cuts, prepend=-self.radius - 1)
        _, index_in_run = enumerate_runs(
            np.diff(np.flatnonzero(gaps > self.radius), append=len(cuts))
        )
        return cuts[index_in_run % (self.radius // gaps + 1) == 0]


def gear_hashes(data: np.ndarray) -> np.ndarray:
    """Compute ``hash = (hash << 1) + GEAR[byte]`` at every byte by repeatedly doubling the window."""
    hashes, window_size = _GEAR.take(data), 1
    while window_size < _GEAR_WINDOW:
        hashes[window_size:] += hashes[:-window_size] << window_size
        window_size *= 2
    return hashes


def remove_repeated_chunks(
    docs: DataFrame, chunker: GearChunker = GearChunker(), min_span_bytes: int = 50
) -> DataFrame:
    """Remove duplicate chunks, keeping the first occurrence by ``doc_id`` and then offset.

    Returns, per document, ``doc_id``, ``n_bytes``, the maximal ``removed`` byte spans ``[start,
    end)`` and the remaining ``text``. A run of duplicate chunks shorter than ``min_span_bytes`` is
    treated as a common phrase and kept. Null and empty texts are returned as empty. Rows with a
    null id are dropped, duplicate ids resolve to the greatest text in sort order, other columns are
    ignored, and an empty input produces no rows.

    Chunking twice is cheaper than materializing the chunks. Only duplicate digests are
    materialized, so that Spark can split the join when a very common chunk skews it.
    """
    corpus = select_texts(docs)
    chunks = chunker.chunks(corpus)
    digest_stats = chunks.groupBy("digest").agg(
        F.min("doc_id").alias("first_doc"), F.count("*").alias("occurrences")
    )
    duplicate_digests = materialize(
        digest_stats.filter("occurrences > 1").drop("occurrences")
    )

    # Only a chunk's first document needs the digest downstream, to distinguish the first occurrence
    # from duplicates within that document.
    first_doc_digest = F.when(
        F.col("doc_id") == F.col("first_doc"), F.col("digest")
    ).alias("own")
    chunk_list = F.sort_array(
        F.collect_list(F.struct(first_doc_digest, "start", "end"))
    ).alias("held")
    chunks_by_doc = (
        chunks.join(duplicate_digests, "digest").groupBy("doc_id").agg(chunk_list)
    )

    with_chunks = corpus.join(chunks_by_doc, "doc_id", "left")
    result = with_chunks.mapInArrow(
        partial(_remove_duplicate_chunks, min_span_bytes), SPAN_REMOVAL_SCHEMA
    )
    return result.withColumn("text", F.col("kept").cast("string")).drop("kept")


def _remove_duplicate_chunks(
    min_span_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Remove the chunks in ``held``, except the first occurrence of each non-null ``own`` digest."""
    for batch in slice_text_batches(batches, _SLICE_BYTES):
        first_doc_digest, start, end = batch["held"].flatten().flatten()
        digest_ids = (
            first_doc_digest.dictionary_encode().indices.fill_null(-1).to_numpy()
        )
        is_duplicate = (digest_ids < 0) | ~run_start_mask(digest_ids)
        row = pc.list_parent_indices(batch["held"])
        spans = (column.to_numpy()[is_duplicate] for column in (row, start, end))
        yield from remove_spans(batch, *spans, min_span_bytes).to_batches()
