"""Pack small fixed-width records into one binary payload per destination for shuffling."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard

from ridemart.llm.vectors import to_binary_array, flatten_to_bytes, run_start_mask

PARCEL_SCHEMA = "destination int, is_compressed boolean, parcel binary"

# Payloads shrink as the number of destinations grows. Below this size, skip compression
# to avoid one Python call per payload.
_MIN_COMPRESSION_BYTES = 1024


def pack_records(records: np.ndarray, destinations: np.ndarray) -> pa.Table:
    """Serialize records into one ``PARCEL_SCHEMA`` row per destination."""
    order = np.argsort(destinations, kind="stable")
    group_starts = np.flatnonzero(run_start_mask(destinations[order]))
    offsets = np.append(group_starts, len(order)) * records.itemsize
    payloads = to_binary_array(records.take(order).view(np.uint8), offsets)

    should_compress = pa.array(np.diff(offsets) >= _MIN_COMPRESSION_BYTES)
    compress = zstandard.ZstdCompressor(level=1).compress
    compressed = pa.array(
        map(compress, payloads.filter(should_compress).to_pylist()), pa.binary()
    )
    return pa.table(
        {
            "destination": destinations[order[group_starts]].astype(np.int32),
            "is_compressed": should_compress,
            "parcel": pc.replace_with_mask(payloads, should_compress, compressed),
        }
    )


def unpack_records(packed: pa.Table, record_type: np.dtype) -> np.ndarray:
    """Deserialize the records from rows produced by :func:`pack_records`."""
    uncompressed, _ = flatten_to_bytes(
        packed["parcel"].filter(pc.invert(packed["is_compressed"]))
    )
    decompressor = zstandard.ZstdDecompressor()
    buffer = bytearray(uncompressed)
    for payload in packed["parcel"].filter(packed["is_compressed"]):
        buffer += decompressor.decompress(payload.as_py())
    return np.frombuffer(buffer, record_type)


def records(
    record_type: np.dtype, n_records: int, **fields: np.ndarray | int
) -> np.ndarray:
    """Create a structured array of ``n_records`` with the given fields; other fields are zero."""
    result = np.zeros(n_records, record_type)
    for name, values in fields.items():
        result[name] = values
    return result
