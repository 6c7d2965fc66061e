"""Sequence batching with optimal length bucketing.

Every sequence is padded to the upper boundary of its bucket. Dynamic programming over the sequence
length histogram finds the boundaries that minimize padding, and each bucket is then split into
batches that fill a token budget. Only the histogram, which has at most ``max_length`` rows, is
collected to the driver.
"""

from bisect import bisect_left
from collections.abc import Mapping
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ridemart.llm.corpus import materialize_udf_output, text_or_empty, select_texts
from ridemart.llm.running import running_totals
from ridemart.llm.tokenizer import Tokenizer
from ridemart.storage import materialize, materialize_result

_BLOCK_ROWS = 1024
_BATCH_SCHEMA = "batch_id long, lengths array<long>, input_ids array<array<int>>"


def optimal_boundaries(histogram: Mapping[int, int], max_buckets: int) -> list[int]:
    """Return at most ``max_buckets`` ascending bucket upper bounds that minimize padding."""
    lengths = np.array(sorted(histogram), np.int64)
    cum_counts = np.cumsum(
        [0, *(histogram[length] for length in lengths.tolist())], dtype=np.int64
    )

    # costs[j] is the minimum token count, including padding, for the j shortest lengths.
    costs = np.concatenate([[0], lengths * cum_counts[1:]])
    last_bucket_starts = [np.zeros(len(cum_counts), np.int64)]
    for _ in range(min(max_buckets, len(lengths)) - 1):
        costs, starts = _add_bucket_step(costs, lengths, cum_counts)
        last_bucket_starts.append(starts)

    boundaries, end = [], len(lengths)
    while end:
        boundaries.append(int(lengths[end - 1]))
        end = last_bucket_starts.pop()[end]
    return boundaries[::-1]


def _add_bucket_step(
    costs: np.ndarray, lengths: np.ndarray, cum_counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Run one DP step in O(n log n), using the fact that the best start is monotonic in the end."""
    best_cost = np.zeros_like(costs)
    best_start = np.zeros_like(costs)
    stack = [(1, len(lengths), 0, len(lengths) - 1)]
    while stack:
        first_end, last_end, first_start, last_start = stack.pop()
        if first_end > last_end:
            continue
        end = (first_end + last_end) // 2
        starts = np.arange(first_start, min(last_start, end - 1) + 1)
        totals = costs[starts] + lengths[end - 1] * (
            cum_counts[end] - cum_counts[starts]
        )
        best_cost[end], best_start[end] = totals.min(), starts[totals.argmin()]
        stack.append((first_end, end - 1, first_start, best_start[end]))
        stack.append((end + 1, last_end, best_start[end], last_start))
    return best_cost, best_start


def pack_batches(
    lengths: DataFrame,
    max_length: int = 4096,
    max_buckets: int = 16,
    batch_tokens: int = 65_536,
    seed: int = 0,
) -> DataFrame:
    """Assign all tokens of the rows ``(doc_id, n_tokens)`` to padded batches.

    Returns one row per sequence: ``doc_id``, ``copy``, its ``token_start`` and ``n_tokens`` in the
    document, its ``bucket`` and that bucket's ``padded_length``, and its ``slot`` in batch
    ``batch_id``. A batch holds ``batch_tokens // padded_length`` sequences, and only the last of
    each bucket may hold fewer. Batch ids are zero-based, and ``seed`` shuffles each bucket.

    Documents longer than ``max_length`` are split, never truncated. Rows are not deduplicated,
    since a mix repeats documents intentionally: ``copy`` is a zero-based index over duplicate rows,
    and a null ``doc_id`` is preserved. Rows with a zero or null token count produce no sequences.
    Other columns are ignored, and empty input returns no rows.
    """
    if not 0 < max_length <= batch_tokens or max_buckets < 1:
        raise ValueError(
            "a batch must hold a sequence of max_length, and there must be a bucket"
        )
    sequences = materialize(_build_sequences(lengths, max_length))
    histogram = dict(sequences.groupBy("n_tokens").count().collect())
    boundaries = optimal_boundaries(histogram, max_buckets) or [max_length]

    bucket = F.size(
        F.filter(F.lit(boundaries), lambda upper: upper < F.col("n_tokens"))
    )
    key_cols = ["doc_id", "copy", "token_start", "n_tokens"]
    shuffled = sequences.withColumns(
        {"bucket": bucket, "lot": F.xxhash64(F.lit(seed), *key_cols)}
    )
    ranked = running_totals(
        shuffled, ["lot", *key_cols], {"rank": F.lit(1)}, ["bucket"]
    )

    batch_sizes = [batch_tokens // upper for upper in boundaries]
    batch_offsets = _first_batch_ids(histogram, boundaries, batch_sizes)
    return ranked.withColumns(
        {
            "padded_length": F.lit(boundaries)[F.col("bucket")],
            "per_batch": F.lit(batch_sizes)[F.col("bucket")],
            "first_batch": F.lit(batch_offsets)[F.col("bucket")],
        }
    ).selectExpr(
        *key_cols,
        "bucket",
        "padded_length",
        "first_batch + (rank - 1) div per_batch AS batch_id",
        "int((rank - 1) % per_batch) AS slot",
    )


def pack_documents(docs: DataFrame, tokenizer: Tokenizer, **options: int) -> DataFrame:
    """Count the tokens in each row's full ``text`` and call :func:`pack_batches` with ``options``."""
    lengths = docs.select("doc_id", tokenizer.count(text_or_empty()).alias("n_tokens"))
    return pack_batches(lengths, **options)


def fill_batches(
    plan: DataFrame, docs: DataFrame, tokenizer: Tokenizer, pad_id: int
) -> DataFrame:
    """Build training batches from a :func:`pack_documents` plan, one row per batch.

    Returns ``batch_id``, the ``lengths`` of its sequences in slot order, and their padded
    ``input_ids``. Texts are joined on ``doc_id``, so rows with the same id must have the same text;
    sequences with a null id are dropped.
    """
    slice_cols = ["token_start", "n_tokens"]
    doc_slices = plan.groupBy("doc_id").agg(
        F.collect_set(F.struct(*slice_cols)).alias("pieces")
    )
    token_ids = tokenizer.encode(F.col("text"), compact=True)
    encoded = select_texts(docs).join(doc_slices, "doc_id").withColumn("ids", token_ids)
    sequences = encoded.select("doc_id", _slice_token_ids(F.col("pieces"), tokenizer))
    return _build_padded_batches(
        plan.join(sequences, ["doc_id", *slice_cols]), tokenizer, pad_id
    )


def pack_and_fill(
    docs: DataFrame,
    tokenizer: Tokenizer,
    pad_id: int,
    max_length: int = 4096,
    **options: int,
) -> tuple[DataFrame, DataFrame]:
    """Return the :func:`pack_documents` plan and its batches in the :func:`fill_batches` schema.

    Each text is tokenized once and never shuffled; token ids are shuffled only into their batch.
    Texts are not joined on ``doc_id``, so rows with null or duplicate ids also get their own
    tokens.
    """
    tokens = docs.select(
        "doc_id", tokenizer.encode(text_or_empty(), compact=True).alias("ids")
    )
    indexed = tokens.withColumn("row", F.monotonically_increasing_id()).selectExpr(
        "*",
        f"row div {_BLOCK_ROWS} AS block",
        f"length(ids) div {tokenizer.compact_type().itemsize} AS n_tokens",
    )
    encoded = materialize_udf_output(indexed, bucket_by="block")
    plan = materialize_result(lambda: pack_batches(encoded, max_length, **options))

    # Placements grow with the corpus, so shuffle them to the bucketed ids instead of broadcasting.
    placements = _group_placements_by_block(
        _assign_source_rows(plan, _with_content_key(encoded, tokenizer), max_length)
    )
    joined = encoded.join(placements.hint("shuffle_hash"), "block")
    sequences = joined.select(
        _slice_token_ids(F.col("places")[F.col("row")], tokenizer)
    )
    return plan, _build_padded_batches(sequences, tokenizer, pad_id)


def _with_content_key(encoded: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Replace ``ids`` with ``content``, a deterministic sort key for rows sharing a ``doc_id``."""
    if encoded.groupBy("doc_id").count().filter("count > 1").isEmpty():
        return encoded.withColumn("content", F.lit(0)).drop("ids")
    content_key = tokenizer.fingerprint(F.col("ids"))
    return materialize_udf_output(
        encoded.withColumn("content", content_key).drop("ids")
    )


def _assign_source_rows(
    plan: DataFrame, source_rows: DataFrame, max_length: int
) -> DataFrame:
    """Join each planned sequence to its source ``row``, matching duplicate keys by row number."""
    key_cols = ["doc_id", "copy", "token_start", "n_tokens"]

    def build_join_key(*order_cols: str) -> Column:
        occurrence = F.row_number().over(
            Window.partitionBy(*key_cols).orderBy(*order_cols)
        )
        return F.struct(*key_cols, occurrence.alias("turn")).alias("key")

    copy_window = Window.partitionBy("doc_id", "n_tokens").orderBy("content", "row")
    copies = source_rows.withColumn(
        "copy", F.row_number().over(copy_window).cast("long") - 1
    )
    sequences = _split_by_max_length(copies, max_length).select(
        build_join_key("content", "row"), "row"
    )
    return (
        plan.select("*", build_join_key("batch_id", "slot"))
        .join(sequences, "key")
        .drop("key")
    )


def _group_placements_by_block(placements: DataFrame) -> DataFrame:
    """Build a map from row id to sequence placements for each ``block`` of consecutive rows."""
    placement = F.struct("token_start", "n_tokens", "padded_length", "batch_id", "slot")
    return (
        placements.groupBy("row")
        .agg(F.collect_list(placement).alias("places"))
        .groupBy(F.expr(f"row div {_BLOCK_ROWS} AS block"))
        .agg(
            F.map_from_entries(F.collect_list(F.struct("row", "places"))).alias(
                "places"
            )
        )
    )


def _slice_token_ids(sequences: Column, tokenizer: Tokenizer) -> Column:
    """Explode ``sequences`` into rows, each with its slice of the compact ``ids``."""
    bytes_per_token = tokenizer.compact_type().itemsize

    def with_ids(seq: Column) -> Column:
        token_ids = F.substring(
            "ids",
            seq["token_start"] * bytes_per_token + 1,
            seq["n_tokens"] * bytes_per_token,
        )
        return seq.withField("ids", token_ids)

    return F.inline(F.transform(sequences, with_ids))


def _build_padded_batches(
    sequences: DataFrame, tokenizer: Tokenizer, pad_id: int
) -> DataFrame:
    """Unpack and pad compact ``ids``. Each group is one batch, bounded by the token budget."""
    dtype = tokenizer.compact_type()

    def pad_batch(batch: pa.Table) -> pa.Table:
        batch = batch.sort_by("slot")
        padded = np.full(
            (len(batch), batch["padded_length"][0].as_py()), pad_id, np.int32
        )
        for sequence, token_bytes in zip(padded, batch["ids"].to_pylist()):
            token_ids = np.frombuffer(token_bytes, dtype)
            sequence[: len(token_ids)] = token_ids
        offsets = np.arange(0, padded.size + 1, padded.shape[1], np.int32)
        input_ids = pa.ListArray.from_arrays(offsets, padded.ravel())
        return pa.table(
            {
                "batch_id": batch["batch_id"][:1],
                "lengths": [batch["n_tokens"].to_numpy()],
                "input_ids": pa.ListArray.from_arrays([0, len(input_ids)], input_ids),
            }
        )

    projected = sequences.selectExpr(
        "bigint(batch_id)", "slot", "bigint(n_tokens)", "padded_length", "ids"
    )
    return projected.groupBy("batch_id").applyInArrow(pad_batch, _BATCH_SCHEMA)


def _build_sequences(lengths: DataFrame, max_length: int) -> DataFrame:
    """Split rows into sequences. Counts are materialized so the filter does not recompute them."""
    token_counts = materialize_udf_output(
        lengths.select("doc_id", F.col("n_tokens").cast("long"))
    )
    copy_counts = (
        token_counts.filter("n_tokens > 0").groupBy("doc_id", "n_tokens").count()
    )
    copies = copy_counts.withColumn(
        "copy", F.explode(F.sequence(F.lit(0), F.col("count") - 1))
    )
    return _split_by_max_length(copies.drop("count"), max_length)


def _split_by_max_length(df: DataFrame, max_length: int) -> DataFrame:
    """Split rows into sequences of at most ``max_length`` tokens, each with its ``token_start``."""
    starts = F.sequence(F.lit(0), F.col("n_tokens") - 1, F.lit(max_length))
    return (
        df.filter("n_tokens > 0")
        .withColumn("token_start", F.explode(starts))
        .withColumn(
            "n_tokens", F.least(F.expr("n_tokens - token_start"), F.lit(max_length))
        )
    )


def _first_batch_ids(
    histogram: Mapping[int, int], boundaries: list[int], batch_sizes: list[int]
) -> list[int]:
    """Return the id of each bucket's first batch."""
    bucket_sizes = [0] * len(boundaries)
    for length, count in histogram.items():
        bucket_sizes[bisect_left(boundaries, length)] += count
    batch_counts = (
        (size + batch_size - 1) // batch_size
        for size, batch_size in zip(bucket_sizes, batch_sizes)
    )
    return list(accumulate(batch_counts, initial=0))
