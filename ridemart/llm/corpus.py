"""The input contract for text operators, and helpers for filtering documents by id.

A corpus is a DataFrame with an integer ``doc_id`` and a ``text``. Unless an operator documents
otherwise:

- a null text is treated as empty, and texts are never truncated;
- rows with a null ``doc_id`` cannot be identified in the output and are dropped;
- rows are deduplicated by ``doc_id``, keeping the row with the greatest text in sort order;
- other columns are ignored, regardless of their names;
- an empty corpus produces an empty result with the usual schema.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridemart.operators.joins import can_broadcast
from ridemart.session import temporary_settings
from ridemart.storage import materialize, materialize_bucketed

WHITESPACE = " \t\n\x0b\x0c\r"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_SMALL_ARROW_BATCH_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": "2m"}


def deduplicate_by_id(df: DataFrame) -> DataFrame:
    """Return one row per ``doc_id``, with all columns. Texts are shuffled only if an id repeats."""
    df = df.filter(F.col("doc_id").isNotNull())
    if df.groupBy("doc_id").count().filter("count > 1").isEmpty():
        return df
    row_structs = df.select("doc_id", "text", F.struct("*").alias("row"))
    sort_key = F.struct("text", F.col("row").cast("string"))
    return (
        row_structs.groupBy("doc_id")
        .agg(F.max_by("row", sort_key).alias("row"))
        .select("row.*")
    )


def select_texts(df: DataFrame, *label_columns: str) -> DataFrame:
    """Return ``doc_id``, a non-null ``text`` and ``label_columns`` as strings for each document."""
    return deduplicate_by_id(
        df.select(
            F.col("doc_id").cast("long"),
            text_or_empty().alias("text"),
            *(F.col(column).cast("string") for column in label_columns),
        )
    )


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by the empty string."""
    return F.coalesce(F.col("text").cast("string"), F.lit(""))


def split_words(text: Column) -> Column:
    """Split ``text`` into words on ASCII whitespace."""
    return F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0)


def materialize_udf_output(df: DataFrame, bucket_by: str | None = None) -> DataFrame:
    """Materialize the output of a Python UDF over full texts, using small Arrow batches.

    Spark's default batches would hold ten thousand texts in both JVM and Python worker memory.
    """
    with temporary_settings(df.sparkSession, _SMALL_ARROW_BATCH_CONF):
        return materialize_bucketed(df, bucket_by) if bucket_by else materialize(df)


def keep_ids(df: DataFrame, ids: DataFrame) -> DataFrame:
    """Return the rows whose ``doc_id`` is in ``ids``, which must be cheap to read twice."""
    return _filter_by_id(df, ids, "left_semi")


def exclude_ids(df: DataFrame, ids: DataFrame) -> DataFrame:
    """Return the rows whose ``doc_id`` is not in ``ids``, which must be cheap to read twice."""
    return _filter_by_id(df, ids, "left_anti")


def _filter_by_id(df: DataFrame, ids: DataFrame, how: str) -> DataFrame:
    """Join against a broadcast bitmap of ``ids``, falling back to a shuffle join if it is too large.

    The bitmap has one row per range of 64 ids that contains at least one of ``ids``. For
    consecutively numbered documents it stays small however many of them are selected.
    """
    ids = ids.select(F.col("doc_id").cast("long"))
    bitmap = ids.groupBy(F.expr("shiftright(doc_id, 6) AS word")).agg(
        F.expr("bit_or(shiftleft(1L, int(doc_id & 63))) AS bits")
    )
    if can_broadcast(bitmap, bitmap.count()):
        lookup = F.broadcast(bitmap)
        join_condition = (
            "shiftright(bigint(rows.doc_id), 6) = ids.word"
            " AND bit_get(ids.bits, int(bigint(rows.doc_id) & 63)) = 1"
        )
    else:
        lookup = ids
        join_condition = "rows.doc_id = ids.doc_id"
    return df.alias("rows").join(lookup.alias("ids"), F.expr(join_condition), how)
