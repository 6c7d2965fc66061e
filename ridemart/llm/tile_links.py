"""Find near-duplicate edges within a tile: a bounded set of candidates compared in one task."""

import numpy as np
import pyarrow as pa

from ridemart.llm.bottom_k import SimilarityConfig, sorted_hashes
from ridemart.llm.vectors import lengths_to_offsets

EDGE_SCHEMA = "a long, b long"


def find_spanning_edges(tile: pa.Table, config: SimilarityConfig) -> pa.Table:
    """Return a minimal set of edges between components that connects a tile's similar documents.

    Each row has a document's ``text``, its current ``component_id``, its blocking keys
    (``values``) and a ``seeks`` flag, which is true for probe documents and false for those that
    are only match targets. Each probe is compared with documents in other components that share a
    blocking key. Candidates are filtered by the union-sketch estimate, then verified against the
    full shingle sets.
    """
    tile = tile.sort_by([("seeks", "descending")])
    component = tile["component_id"].to_numpy().copy()
    blocking_keys = _EncodedSets(tile["values"].combine_chunks())
    sketches, shingle_arrays = [], []
    for text in tile["text"]:
        doc_shingles = config.shingles(text.as_py())
        sketches.append(sorted_hashes(doc_shingles)[: config.sketch_size])
        shingle_arrays.append(pa.array([doc_shingles], pa.list_(pa.binary())))
    shingles = _EncodedSets(pa.concat_arrays(shingle_arrays))

    for probe in np.flatnonzero(tile["seeks"]):
        candidates = probe + np.flatnonzero(component[probe:] != component[probe])
        if len(candidates):
            candidates = candidates[blocking_keys.overlaps(probe, candidates) > 0]
        if len(candidates):
            candidates = candidates[
                config.are_plausible(
                    sketches[probe], [sketches[row] for row in candidates]
                )
            ]
        if len(candidates):
            intersection = shingles.overlaps(probe, candidates)
            union = shingles.sizes[probe] + shingles.sizes[candidates] - intersection
            merged_ids = component[
                [probe, *candidates[config.reaches_threshold(intersection, union)]]
            ]
            component[np.isin(component, merged_ids)] = merged_ids.min()

    original_ids, rows = np.unique(tile["component_id"].to_numpy(), return_index=True)
    changed = original_ids != component[rows]
    return pa.table({"a": original_ids[changed], "b": component[rows][changed]})


class _EncodedSets:
    """Non-empty sets whose elements are dictionary-encoded as integers."""

    def __init__(self, sets: pa.ListArray):
        encoded = sets.flatten().dictionary_encode()
        self.sizes = sets.value_lengths().to_numpy().astype(np.int64)
        self._members = np.split(encoded.indices.to_numpy(), np.cumsum(self.sizes))
        self._is_own = np.zeros(len(encoded.dictionary), bool)

    def overlaps(self, row: int, others: np.ndarray) -> np.ndarray:
        """Return the intersection size of the set at ``row`` with each set in ``others``."""
        self._is_own[self._members[row]] = True
        hits = self._is_own.take(
            np.concatenate([self._members[other] for other in others])
        )
        self._is_own[self._members[row]] = False
        return np.add.reduceat(hits, lengths_to_offsets(self.sizes[others])[:-1])
