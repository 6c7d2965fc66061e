"""Word shingling, bottom-k sketches and similarity checks for near-duplicate detection.

A sketch holds the ``k`` smallest values of one hash function over a document's shingles. The ``k``
smallest values across two sketches are a uniform sample of the union of the two sets, and the
fraction of that sample present in both estimates their Jaccard similarity (Broder, "On the
resemblance and containment of documents", 1997).
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property
from itertools import accumulate

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridemart.llm.vectors import lengths_to_offsets, slice_text_batches

_SKETCH_SCHEMA = "doc_id long, n_shingles long, set_digest binary, sketch array<long>"
_SLICE_BYTES = 2**20

ColumnOrArray = Column | np.ndarray


@dataclass(frozen=True)
class SimilarityConfig:
    """Settings for matching texts whose shingle Jaccard similarity is at least ``threshold``.

    ``miss_chance`` bounds the sketch filter's false negative probability for a pair exactly at the
    threshold; it is far lower for more similar pairs. A smaller ``sketch_size`` keeps that bound,
    at the cost of more candidate pairs to verify.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    sketch_size: int = 128
    miss_chance: float = 1e-6

    def __post_init__(self):
        if self.shingle_words < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "shingles need a word, and the threshold must lie in (0, 1]"
            )
        if self.min_matches < 1:
            raise ValueError(
                "sketch_size is too small for this threshold and miss_chance"
            )

    @cached_property
    def min_matches(self) -> int:
        """The number of shared hashes required in a full union sketch (a binomial quantile)."""
        k, p = self.sketch_size, self._exact_threshold
        cdf = accumulate(
            math.comb(k, n) * p**n * (1 - p) ** (k - n) for n in range(k + 1)
        )
        return next(
            matches for matches, prob in enumerate(cdf) if prob > self.miss_chance
        )

    @cached_property
    def _exact_threshold(self) -> Fraction:
        return Fraction(self.threshold).limit_denominator(10**6)

    def shingles(self, text: bytes) -> set[bytes]:
        """Return ASCII-lowercased n-grams of ``shingle_words`` words; a shorter text is one shingle."""
        words = text.lower().split()
        width = min(self.shingle_words, len(words))
        return set(map(b" ".join, zip(*(words[offset:] for offset in range(width)))))

    def sketches(self, corpus: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``n_shingles``, ``set_digest`` and ``sketch`` per non-null text."""
        encoded = corpus.select("doc_id", F.col("text").cast("binary"))
        return encoded.mapInArrow(self._sketch_batches, _SKETCH_SCHEMA)

    def reaches_threshold(
        self, shared: ColumnOrArray, union: ColumnOrArray
    ) -> ColumnOrArray:
        """Check whether ``shared / union`` meets the threshold, using integer arithmetic."""
        return (
            shared * self._exact_threshold.denominator
            >= union * self._exact_threshold.numerator
        )

    def min_overlap(self, n_shingles: Column) -> Column:
        """Return the minimum sketch overlap with any document that passes :meth:`are_plausible`."""
        threshold = self._exact_threshold
        min_shared_shingles = F.ceil(
            n_shingles * threshold.numerator / threshold.denominator
        )
        return F.least(min_shared_shingles, F.lit(self.min_matches))

    def are_plausible(
        self, sketch: np.ndarray, candidates: Sequence[np.ndarray]
    ) -> np.ndarray:
        """Return a mask of the candidates that pass the union-sketch similarity filter.

        The filter is exact when the union fits in a sketch.
        """
        hashes = np.concatenate(candidates)
        sizes = np.array([len(other) for other in candidates])
        starts = lengths_to_offsets(sizes)[:-1]
        sketch_rank = np.searchsorted(sketch, hashes)
        is_shared = sketch.take(sketch_rank, mode="clip") == hashes

        # A hash's rank in the union counts the smaller hashes in the sketch plus the smaller
        # unshared hashes in its own candidate.
        unshared_cumsum = lengths_to_offsets(~is_shared)
        union_rank = (
            sketch_rank
            + unshared_cumsum[:-1]
            - np.repeat(unshared_cumsum[starts], sizes)
        )
        matches = np.add.reduceat(is_shared & (union_rank < self.sketch_size), starts)
        union_size = (
            len(sketch) + unshared_cumsum[starts + sizes] - unshared_cumsum[starts]
        )
        is_sample = union_size >= self.sketch_size
        return np.where(
            is_sample,
            matches >= self.min_matches,
            self.reaches_threshold(matches, union_size),
        )

    def _sketch_batches(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches, _SLICE_BYTES):
            hash_sets = [
                sorted_hashes(self.shingles(text)) for text in batch["text"].to_pylist()
            ]
            sketches = [hashes[: self.sketch_size] for hashes in hash_sets]
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_shingles": pa.array(map(len, hash_sets), pa.int64()),
                    "set_digest": pa.array(
                        map(xxhash.xxh3_128_digest, hash_sets), pa.binary()
                    ),
                    "sketch": pa.array(sketches, pa.list_(pa.int64())),
                }
            )


def sorted_hashes(shingles: set[bytes]) -> np.ndarray:
    """Return the shingle hashes in ascending order; a sketch is a prefix of this array."""
    return np.sort(
        np.fromiter(map(xxhash.xxh3_64_intdigest, shingles), np.uint64).view(np.int64)
    )
