"""Remove byte spans from document text."""

import numpy as np
import pyarrow as pa

from ridemart.llm.vectors import to_binary_array, flatten_to_bytes, lengths_to_offsets

SPAN_REMOVAL_SCHEMA = "doc_id long, n_bytes long, removed array<struct<start: long, end: long>>, kept binary"


def remove_spans(
    docs: pa.Table | pa.RecordBatch,
    row: np.ndarray,
    start: np.ndarray,
    end: np.ndarray,
    min_bytes: int = 1,
) -> pa.Table:
    """Remove bytes ``[start[i], end[i])`` from the text in row ``row[i]``.

    Overlapping or adjacent spans are merged first. Merged spans shorter than ``min_bytes`` are not
    removed. Returns a table matching ``SPAN_REMOVAL_SCHEMA``.
    """
    data, offsets = flatten_to_bytes(docs["text"])
    row, start, end = _merge_spans(row, start + offsets[row], end + offsets[row])
    long_enough = end - start >= min_bytes
    row = row[long_enough]
    start = start[long_enough]
    end = end[long_enough]

    boundaries = np.concatenate(
        [[0], np.column_stack([start, end]).ravel(), [len(data)]]
    )
    keep_mask = np.repeat(np.arange(len(boundaries) - 1) % 2 == 0, np.diff(boundaries))
    first_span = np.searchsorted(row, np.arange(len(offsets)))
    spans = pa.StructArray.from_arrays(
        [start - offsets[row], end - offsets[row]], ["start", "end"]
    )
    return pa.table(
        {
            "doc_id": docs["doc_id"],
            "n_bytes": np.diff(offsets),
            "removed": pa.ListArray.from_arrays(first_span.astype(np.int32), spans),
            "kept": to_binary_array(
                data[keep_mask], offsets - lengths_to_offsets(end - start)[first_span]
            ),
        }
    )


def _merge_spans(
    row: np.ndarray, start: np.ndarray, end: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sort and merge overlapping or adjacent spans per row, using flattened-text offsets."""
    order = np.argsort(start)
    row = row[order]
    start = start[order]
    max_end = np.maximum.accumulate(end[order])
    is_span_start = np.ones(len(row), bool)
    is_span_start[1:] = (start[1:] > max_end[:-1]) | (row[1:] != row[:-1])
    return row[is_span_start], start[is_span_start], max_end[np.roll(is_span_start, -1)]
