"""Line-level deduplication of repeated blocks, such as menus, footers and licence text.

Documents are split by content-defined chunking: a polynomial rolling hash runs over the line
hashes, and a chunk ends where that hash is divisible by the mean chunk length. Boundaries depend
only on the last few lines, so a block is chunked the same way wherever it appears. Duplicate chunks
are removed first. A sliding window over the remaining lines then catches short blocks and the edges
of long ones. Fingerprints identify candidate chunks and windows; only those are shuffled with their
text and compared byte for byte. All steps use built-in Spark expressions.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridemart.llm.corpus import WORD_PATTERN, keep_ids, select_texts
from ridemart.llm.expressions import let
from ridemart.storage import materialize

_MODULUS = 2**31 - 1
_BASE = 1_000_003


def remove_repeated_lines(
    docs: DataFrame, mean_lines: int = 3, window_lines: int = 2, min_lines: int = 2
) -> DataFrame:
    """Remove duplicate spans of lines, keeping the first occurrence by ``doc_id`` and line number.

    A span qualifies if at least ``min_lines`` of its lines contain a word, regardless of chunk
    boundaries. Adjacent blank lines are also removed if an earlier occurrence has identical ones.

    Returns one row per document: ``doc_id``, ``n_lines``, the maximal ``removed`` ranges
    ``[start, end)`` of zero-based line numbers, and the remaining ``text``. Lines are split on
    ``\\n``. Null or empty text counts as one empty line and is returned as an empty string. Rows
    with a null id are dropped, duplicate ids resolve to the greatest text, other columns are
    ignored, and empty input returns no rows.

    Chunks average ``mean_lines`` lines, and the rolling hash covers ``window_lines`` lines.
    """
    if min(mean_lines, window_lines, min_lines) < 1:
        raise ValueError("line counts must be positive")
    corpus = select_texts(docs)
    lines = F.split("text", "\n")
    chunks = let(
        lines, lambda arr: _fingerprint_chunks(arr, mean_lines, window_lines, min_lines)
    )
    dup_chunks = _find_repeated_runs(corpus.select("doc_id", F.inline(chunks)), corpus)
    windows = let(lines, lambda arr: _fingerprint_windows(arr, min_lines))
    dup_windows = _find_repeated_runs(
        _drop_covered_windows(corpus.select("doc_id", F.inline(windows)), dup_chunks),
        corpus,
    )
    dup_ranges = _collect_ranges_by_document(dup_chunks.unionByName(dup_windows))
    removed = materialize(
        dup_ranges.withColumn("ranges", _merge_ranges(F.col("ranges")))
    )

    ranges = F.coalesce("ranges", F.array())
    return corpus.join(removed, "doc_id", "left").select(
        "doc_id",
        F.size(lines).cast("long").alias("n_lines"),
        ranges.alias("removed"),
        let(lines, lambda arr: _text_outside_ranges(arr, ranges)).alias("text"),
    )


def _fingerprint_chunks(
    lines: Column, mean_lines: int, window_lines: int, min_lines: int
) -> Column:
    """Return ``start``, ``end`` and ``fingerprint`` for each chunk long enough to be removed."""

    def find_boundaries(hashes: Column) -> Column:
        def is_boundary(line_no: Column) -> Column:
            preceding = (line_no - lag for lag in range(window_lines, 0, -1))
            window = (F.zeroifnull(F.get(hashes, index)) for index in preceding)
            rolling_hash = reduce(lambda acc, x: (acc * _BASE + x) % _MODULUS, window)
            return (
                (line_no == 0)
                | (line_no == F.size(hashes))
                | (rolling_hash % mean_lines == 0)
            )

        return F.filter(F.sequence(F.lit(0), F.size(hashes)), is_boundary)

    def build_chunk(start: Column, end: Column) -> Column:
        n_nonblank = F.size(
            F.filter(
                _slice_lines(lines, start, end), lambda line: line.rlike(WORD_PATTERN)
            )
        )
        return F.when(
            end.isNotNull() & (n_nonblank >= min_lines),
            _fingerprint_range(lines, start, end),
        )

    hashes = F.transform(lines, lambda line: F.pmod(F.xxhash64(line), _MODULUS))
    chunks = let(
        let(hashes, find_boundaries),
        lambda bounds: F.zip_with(
            bounds, F.slice(bounds, 2, F.size(bounds)), build_chunk
        ),
    )
    return F.array_compact(chunks)


def _fingerprint_windows(lines: Column, min_lines: int) -> Column:
    """Return ``start``, ``end`` and ``fingerprint`` per window of ``min_lines`` non-blank lines.

    A window with leading or trailing blank lines is also emitted with those lines included.
    """

    def build_windows(anchors: Column, index: Column) -> Column:
        first, last, next_anchor = (
            F.get(anchors, index + n) for n in (1, min_lines, min_lines + 1)
        )
        extended_start = anchors[index] + 1
        windows = F.array(
            _fingerprint_range(lines, first, last + 1),
            F.when(
                extended_start < first,
                _fingerprint_range(lines, extended_start, last + 1),
            ),
            F.when(
                next_anchor > last + 1, _fingerprint_range(lines, first, next_anchor)
            ),
        )
        return F.when(next_anchor.isNotNull(), F.array_compact(windows))

    # Anchors are the non-blank line numbers, plus a sentinel beyond each end of the text.
    line_numbers = F.sequence(F.lit(-1), F.size(lines))
    anchors = F.filter(
        line_numbers,
        lambda line_no: F.coalesce(
            F.get(lines, line_no).rlike(WORD_PATTERN), F.lit(True)
        ),
    )
    nested_windows = let(
        anchors,
        lambda arr: F.transform(arr, lambda _, index: build_windows(arr, index)),
    )
    return F.flatten(F.array_compact(nested_windows))


def _fingerprint_range(lines: Column, start: Column, end: Column) -> Column:
    fingerprint = F.xxhash64(_slice_lines(lines, start, end))
    return F.struct(
        start.alias("start"), end.alias("end"), fingerprint.alias("fingerprint")
    )


def _drop_covered_windows(windows: DataFrame, chunks: DataFrame) -> DataFrame:
    """Drop windows inside a duplicate chunk: they are removed with it and exist in its first copy."""
    line_no = F.explode(F.sequence("start", F.col("end") - 1)).alias("line")
    covered_lines = chunks.select(
        F.col("doc_id").alias("holder"), line_no, F.col("end").alias("border")
    )
    is_covered = F.expr("doc_id = holder AND start = line AND `end` <= border")
    return windows.join(covered_lines.hint("merge"), is_covered, "left_anti")


def _find_repeated_runs(spans: DataFrame, corpus: DataFrame) -> DataFrame:
    return materialize(
        _verify_duplicates(_sharing_a_fingerprint(materialize(spans)), corpus)
    )


def _sharing_a_fingerprint(spans: DataFrame) -> DataFrame:
    dup_fingerprints = materialize(
        spans.groupBy("fingerprint").count().filter("count > 1")
    )
    return spans.join(dup_fingerprints, "fingerprint", "left_semi")


def _verify_duplicates(candidates: DataFrame, corpus: DataFrame) -> DataFrame:
    """Return the candidates that exactly match an earlier span. Their text is shuffled once."""

    def with_content(lines: Column, span: Column) -> Column:
        content = F.array_join(_slice_lines(lines, span["start"], span["end"]), "\n")
        return span.withField("content", content)

    ranges_with_content = let(
        F.split("text", "\n"),
        lambda lines: F.transform("ranges", lambda span: with_content(lines, span)),
    )
    doc_ranges = materialize(_collect_ranges_by_document(candidates))
    # Avoid a broadcast: the ranges grow with the corpus and are larger in memory than on disk.
    candidate_docs = keep_ids(corpus, doc_ranges).join(
        doc_ranges.hint("merge"), "doc_id"
    )
    spans = candidate_docs.select("doc_id", F.inline(ranges_with_content))

    position_cols = ["doc_id", "start", "end"]
    first_occurrences = (
        spans.groupBy("content")
        .agg(F.min(F.struct(*position_cols)).alias("at"))
        .select("at.*")
    )
    return doc_ranges.select("doc_id", F.inline("ranges")).join(
        first_occurrences, position_cols, "left_anti"
    )


def _collect_ranges_by_document(spans: DataFrame) -> DataFrame:
    ranges = F.sort_array(F.collect_list(F.struct("start", "end")))
    return spans.groupBy("doc_id").agg(ranges.alias("ranges"))


def _merge_ranges(ranges: Column) -> Column:
    """Merge overlapping or adjacent ranges and return them in sorted order."""

    def to_ranges(covered: Column) -> Column:
        successors = F.transform(covered, lambda line_no: line_no + 1)
        starts = F.array_except(covered, successors)
        ends = F.array_except(successors, covered)
        return F.arrays_zip(starts.alias("start"), ends.alias("end"))

    covered = F.transform(
        ranges, lambda span: F.sequence(span["start"], span["end"] - 1)
    )
    return let(F.sort_array(F.flatten(covered)), to_ranges)


def _text_outside_ranges(lines: Column, ranges: Column) -> Column:
    starts = F.array_prepend(ranges["end"], 0)
    ends = F.array_append(ranges["start"], F.size(lines))
    retained_slices = F.zip_with(
        starts, ends, lambda start, end: _slice_lines(lines, start, end)
    )
    return F.array_join(F.flatten(retained_slices), "\n")


def _slice_lines(lines: Column, start: Column, end: Column) -> Column:
    return F.slice(lines, start + 1, end - start)
