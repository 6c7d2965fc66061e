"""Token counting and encoding with a pretrained byte-level BPE vocabulary."""

import base64
import hashlib
import os
from collections.abc import Iterator
from dataclasses import dataclass, field
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_VOCABULARY = "byte_bpe_50k.tiktoken"

# The pre-tokenization pattern used to train byte-level BPE vocabularies. Whitespace is matched up
# to 65,536 characters at a time, since an unbounded run overflows the regex engine's stack.
SPLIT_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s{1,65536}(?!\S)|\s+"


@dataclass(frozen=True)
class Tokenizer:
    """A BPE tokenizer whose vocabulary is loaded once on the driver and serialized with the tasks.

    ``version`` combines the file name and a content hash, so a changed file is a new version.
    Special tokens are encoded as ordinary text, and null text has no tokens.
    """

    version: str
    rank_file: bytes = field(repr=False)

    @classmethod
    def load(
        cls, name: str = DEFAULT_VOCABULARY, folder: str | None = None
    ) -> "Tokenizer":
        """Load a ``.tiktoken`` rank file from ``folder``, which defaults to ``$TOKENIZER_DIR``."""
        path = Path(folder or os.environ["TOKENIZER_DIR"], name)
        content = path.read_bytes()
        return cls(f"{path.stem}@{hashlib.sha256(content).hexdigest()[:8]}", content)

    def count(self, text: Column) -> Column:
        """Return the number of tokens in each text."""

        @F.arrow_udf("long")
        def count_tokens(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for encoded in self._encode_batches(batches):
                yield pa.array(map(len, encoded), pa.int64())

        return count_tokens(text.cast("binary"))

    def encode(self, text: Column, compact: bool = False) -> Column:
        """Encode each text as token ids.

        If ``compact`` is true, the ids are packed into binary as :meth:`compact_type` integers, so
        Spark stores and shuffles one value instead of individual ids. :meth:`expand` unpacks them.
        """
        dtype = self.compact_type()

        @F.arrow_udf("array<int>")
        def token_ids(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for encoded in self._encode_batches(batches):
                yield pa.array(
                    [ids.astype(np.int32) for ids in encoded], pa.list_(pa.int32())
                )

        @F.arrow_udf("binary")
        def token_bytes(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for encoded in self._encode_batches(batches):
                yield pa.array(
                    [ids.astype(dtype).tobytes() for ids in encoded], pa.binary()
                )

        return (token_bytes if compact else token_ids)(text.cast("binary"))

    def expand(self, ids: Column) -> Column:
        """Unpack compact token ids into an integer array."""
        return _unpack_integers(ids, self.compact_type())

    def fingerprint(self, ids: Column) -> Column:
        """Hash compact token ids as an array of signed integers, matching Spark's integer types."""
        return F.xxhash64(
            _unpack_integers(ids, np.dtype(f"<i{self.compact_type().itemsize}"))
        )

    def compact_type(self) -> np.dtype:
        """Return the dtype of compact ids: uint16 if the vocabulary fits, otherwise uint32."""
        fits_16_bits = all(int(rank) < 2**16 for rank in self.rank_file.split()[1::2])
        return np.dtype("<u2" if fits_16_bits else "<u4")

    def _encode_batches(
        self, batches: Iterator[pa.Array]
    ) -> Iterator[Iterator[np.ndarray]]:
        entries = map(bytes.split, self.rank_file.splitlines())
        ranks = {base64.b64decode(token): int(rank) for token, rank in entries}
        encoding = tiktoken.Encoding(
            self.version,
            pat_str=SPLIT_PATTERN,
            mergeable_ranks=ranks,
            special_tokens={},
        )
        for batch in batches:
            decoded = ((text.as_py() or b"").decode(errors="replace") for text in batch)
            yield (
                encoding.encode_to_numpy(text, disallowed_special=())
                for text in decoded
            )


def _unpack_integers(packed: Column, dtype: np.dtype) -> Column:
    @F.arrow_udf("array<int>")
    def unpack(batch: pa.Array) -> pa.Array:
        arrays = (
            np.frombuffer(value.as_py() or b"", dtype).astype(np.int32)
            for value in batch
        )
        return pa.array(list(arrays), pa.list_(pa.int32()), mask=batch.is_null())

    return unpack(packed)
