"""Exact deduplication using deterministic content ids, unaffected by hash collisions.

See the naming technique in Karp, Miller and Rosenberg, "Rapid identification of repeated patterns
in strings, trees and arrays" (1972). Texts are split into fixed-size blocks, which are sorted to
assign each distinct block an integer id (the ``name`` column). Adjacent ids are then paired and
assigned new ids in the same way, level by level, until each document has a single id. That id and
its level form the content id: two documents share it if and only if their texts are equal. Hashes
only determine where a value is sorted.

Only built-in Spark expressions are used. The blocks are shuffled once; higher levels shuffle a few
integers per block, and each has about half the rows of the previous level.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ridemart.llm.corpus import WHITESPACE, deduplicate_by_id, select_texts, exclude_ids
from ridemart.storage import materialize

# Values are sorted in this many independent buckets. An id packs a rank and a bucket into one integer.
_BUCKETS = 2**24

# Maximum size in bytes of the broadcast lookup table that assigns ids to the most frequent blocks.
_FREQUENT_BYTES = 8 * 2**20

_DOCUMENT_COLUMNS = ("doc_id", "n_chars")


def remove_whitespace(text: Column) -> Column:
    """Remove all ASCII whitespace from ``text``."""
    return reduce(lambda acc, char: F.replace(acc, F.lit(char)), WHITESPACE, text)


def find_exact_duplicates(
    docs: DataFrame, block_bytes: int = 1024, frequency_threshold: int = 256
) -> DataFrame:
    """Group the documents whose texts are identical after removing whitespace.

    Returns, per document, ``doc_id``, the ``keep_id`` of its group, ``group_size`` and a ``kept``
    flag. The text with the most code points is kept, with ties broken by smallest ``doc_id``. Null,
    empty and blank texts form one group. Rows with a null id are dropped, duplicate ids resolve to
    the greatest text in sort order, other columns are ignored, and an empty input produces no rows.

    Blocks occurring more than ``frequency_threshold`` times are not shuffled to a single partition
    for sorting. Neither that threshold nor ``block_bytes`` affects the result.
    """
    if not 0 < block_bytes <= _FREQUENT_BYTES:
        raise ValueError(f"block_bytes must lie between 1 and {_FREQUENT_BYTES}")
    content_ids = _compute_content_ids(
        select_texts(docs), block_bytes, frequency_threshold
    )
    groups = content_ids.groupBy("level", "name").agg(
        F.min(F.struct(-F.col("n_chars"), "doc_id"))["doc_id"].alias("keep_id"),
        F.count("*").alias("group_size"),
    )
    duplicate_groups = materialize(groups.filter("group_size > 1"))
    keep_id = F.coalesce("keep_id", "doc_id")
    return content_ids.join(duplicate_groups, ["level", "name"], "left").select(
        "doc_id",
        keep_id.alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"),
        (keep_id == F.col("doc_id")).alias("kept"),
    )


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Return the documents that :func:`find_exact_duplicates` keeps, with all columns unchanged."""
    return exclude_ids(
        deduplicate_by_id(docs), find_exact_duplicates(docs).filter("NOT kept")
    )


def _compute_content_ids(
    corpus: DataFrame, block_bytes: int, frequency_threshold: int
) -> DataFrame:
    """Return each document's ``level`` and ``name``. ``width`` is its number of ids at a level."""
    frequent_blocks = _find_frequent_blocks(corpus, block_bytes, frequency_threshold)
    levels = [
        materialize(
            _assign_block_ids(_split_into_blocks(corpus, block_bytes), frequent_blocks)
        )
    ]
    max_width = levels[0].agg(F.max("width")).first()[0] or 1
    for _ in range((max_width - 1).bit_length()):
        levels.append(materialize(_assign_pair_ids(levels[-1].filter("width > 1"))))
    root_ids = (
        level_ids.filter("width = 1").select(
            *_DOCUMENT_COLUMNS, F.lit(level).alias("level"), "name"
        )
        for level, level_ids in enumerate(levels)
    )
    return reduce(DataFrame.unionByName, root_ids)


def _split_into_blocks(corpus: DataFrame, block_bytes: int) -> DataFrame:
    """Split each normalised text into blocks; an empty text produces one empty block."""
    normalised = corpus.withColumns(
        {
            "n_chars": F.length("text"),
            "text": remove_whitespace(F.col("text")).cast("binary"),
        }
    )
    n_blocks = F.greatest(F.ceil(F.length("text") / block_bytes), F.lit(1)).cast("int")
    exploded = normalised.select(
        "*", F.explode(F.sequence(F.lit(0), n_blocks - 1)).alias("place")
    )
    block = F.substring("text", F.col("place") * block_bytes + 1, block_bytes)
    return exploded.select(
        *_DOCUMENT_COLUMNS, "place", n_blocks.alias("width"), block.alias("block")
    )


def _find_frequent_blocks(
    corpus: DataFrame, block_bytes: int, frequency_threshold: int
) -> DataFrame:
    """Build a size-bounded lookup table mapping the most frequent blocks to negative ids.

    Frequencies are counted without shuffling text. Any block not in the table gets its id from the
    sort, and accounts for at most one in 8,192 rows at the default block size.
    """
    top_hashes = materialize(
        _split_into_blocks(corpus, block_bytes)
        .groupBy(F.xxhash64("block").alias("hash"))
        .agg(F.count("*").alias("copies"), F.min("doc_id").alias("holder"))
        .filter(F.col("copies") > frequency_threshold)
        .orderBy(F.desc("copies"), "hash")
        .limit(_FREQUENT_BYTES // block_bytes)
    )
    source_docs = corpus.join(
        F.broadcast(top_hashes), F.expr("doc_id = holder"), "left_semi"
    )
    blocks = _split_into_blocks(source_docs, block_bytes).select("block")
    matched = blocks.join(
        F.broadcast(top_hashes), F.expr("xxhash64(block) = hash"), "left_semi"
    )
    return matched.distinct().select(
        "block", (-_value_id(_hash_bucket("block"), "block")).alias("listed")
    )


def _assign_block_ids(blocks: DataFrame, frequent_blocks: DataFrame) -> DataFrame:
    """Assign an id to each block.

    To avoid skew, frequent blocks have their bytes dropped and are spread evenly across buckets.
    """
    is_infrequent = F.col("listed").isNull()
    bucketed = blocks.join(F.broadcast(frequent_blocks), "block", "left").withColumns(
        {
            "bucket": F.when(is_infrequent, _hash_bucket("block")).otherwise(
                _hash_bucket("doc_id", "place")
            ),
            "block": F.when(is_infrequent, F.col("block")),
        }
    )
    block_id = F.coalesce("listed", _value_id(F.col("bucket"), "block"))
    return bucketed.select(*_DOCUMENT_COLUMNS, "place", "width", block_id.alias("name"))


def _assign_pair_ids(level_ids: DataFrame) -> DataFrame:
    """Build the next level by pairing adjacent ids.

    A trailing unpaired id is padded with zero, which is never a valid id.
    """
    pairs = materialize(
        level_ids.groupBy(
            *_DOCUMENT_COLUMNS,
            F.expr("place div 2 AS place"),
            F.expr("(width + 1) div 2 AS width"),
        ).agg(
            F.expr("sum(if(place % 2 = 0, name, 0)) AS former"),
            F.expr("sum(if(place % 2 = 1, name, 0)) AS latter"),
        )
    )
    pair_key = ["former", "latter"]
    pair_ids = (
        pairs.select(pair_key)
        .distinct()
        .withColumn("name", _value_id(_hash_bucket(*pair_key), *pair_key))
    )
    return pairs.join(pair_ids, pair_key).drop(*pair_key)


def _hash_bucket(*columns: str) -> Column:
    return F.pmod(F.xxhash64(*columns), _BUCKETS)


def _value_id(bucket: Column, *value_columns: str) -> Column:
    """Return a positive integer id unique to each combination of bucket and ``value_columns``."""
    rank = F.dense_rank().over(Window.partitionBy(bucket).orderBy(*value_columns))
    return rank.cast("long") * _BUCKETS + bucket
