"""Incrementally maintained token totals by source, language and tokenizer version.

The ledger keeps a journal with one signed delta per change to a document's count. A batch retracts
the journal entries of deleted or updated documents, appends the new counts, and adds the sum of
those deltas to the previous totals. Text is never re-tokenized. The journal is scanned only within
the batch's id range, so a batch of new, higher ids skips it entirely.
"""

import uuid
from collections.abc import Sequence
from dataclasses import asdict, dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ridemart.commit_log import CommitLog
from ridemart.llm.corpus import (
    materialize_udf_output,
    keep_ids,
    select_texts,
    exclude_ids,
)
from ridemart.llm.tokenizer import Tokenizer
from ridemart.operators.joins import join_null_safe
from ridemart.session import create_local_dataframe
from ridemart.storage import escape_glob, materialize

GROUP_KEYS = ["source", "lang", "tokenizer"]

_GROUP_SCHEMA = "source string, lang string, tokenizer string"
_COUNTS_SCHEMA = f"doc_id long, {_GROUP_SCHEMA}, n_tokens long"
_TOTALS_SCHEMA = f"{_GROUP_SCHEMA}, n_docs long, n_tokens long"
_ENTRIES_SCHEMA = f"doc_id long, {_TOTALS_SCHEMA}"


def count_tokens(docs: DataFrame, tokenizers: Sequence[Tokenizer]) -> DataFrame:
    """Count tokens per document and tokenizer.

    Returns ``doc_id``, ``source``, ``lang``, ``tokenizer`` and ``n_tokens``. Null or empty text has
    zero tokens. Rows with a null id are dropped, and duplicate ids resolve to the maximum text.
    Other columns are ignored, and empty input returns no rows.
    """
    corpus = select_texts(docs, "source", "lang")
    counts = (
        F.struct(
            F.lit(tok.version).alias("tokenizer"),
            tok.count(corpus.text).alias("n_tokens"),
        )
        for tok in tokenizers
    )
    return corpus.select("doc_id", "source", "lang", F.inline(F.array(*counts)))


class TokenLedger:
    """Token totals and their journal, persisted in a folder on shared storage."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._folder = folder
        self._log = CommitLog(spark, f"{folder}/commits")

    def totals(self) -> DataFrame:
        """Return ``n_docs`` and ``n_tokens`` per non-empty group; null is a valid group key."""
        return self._read(self._state().totals, _TOTALS_SCHEMA)

    def commit(
        self,
        batch_id: str,
        counts: DataFrame | None = None,
        deleted: DataFrame | None = None,
    ) -> bool:
        """Apply a batch and return True, or return False if ``batch_id`` is already committed.

        ``deleted`` holds the ``doc_id`` values to delete across all tokenizers; unknown ids are
        ignored. ``counts`` has the schema of :func:`count_tokens` and is upserted after the
        deletes, keyed by document and tokenizer. An update replaces the count, source and language.
        Duplicate keys resolve to the highest count, null counts are treated as zero, and rows with
        a null id are dropped.

        Commits are atomic and idempotent, so a batch can be retried after any failure.
        """
        state = self._state()
        if batch_id in state.batches:
            return False
        empty_df = create_local_dataframe(self._spark, [], _COUNTS_SCHEMA)
        delta_dir = self._write(
            _build_delta_entries(
                self._read(state.journal, _ENTRIES_SCHEMA),
                empty_df if counts is None else counts,
                empty_df if deleted is None else deleted,
            )
        )
        deltas = self._read([delta_dir], _TOTALS_SCHEMA)
        totals_dir = self._write(
            _net_totals(
                self._read(state.totals, _TOTALS_SCHEMA).union(deltas), GROUP_KEYS
            )
        )
        batches = [*state.batches, batch_id]
        journal = [*state.journal, delta_dir]
        self._advance(state, batches=batches, journal=journal, totals=[totals_dir])
        return True

    def compact(self) -> None:
        """Compact the journal to one entry per live count, sorted by id so batches scan less."""
        state = self._state()
        live_entries = _net_totals(
            self._read(state.journal, _ENTRIES_SCHEMA), ["doc_id", *GROUP_KEYS]
        )
        sorted_entries = live_entries.repartitionByRange("doc_id").sortWithinPartitions(
            "doc_id"
        )
        self._advance(state, journal=[self._write(sorted_entries)])

    def _state(self) -> "_State":
        return _State(**self._log.read(self._log.last_number()))

    def _advance(self, state: "_State", **changes: list[str]) -> None:
        next_state = replace(state, number=state.number + 1, **changes)
        self._log.commit(next_state.number, asdict(next_state))

    def _read(self, names: Sequence[str], schema: str) -> DataFrame:
        if not names:
            return create_local_dataframe(self._spark, [], schema)
        paths = (escape_glob(f"{self._folder}/{name}") for name in names)
        return self._spark.read.schema(schema).parquet(*paths)

    def _write(self, df: DataFrame) -> str:
        name = f"rows-{uuid.uuid4().hex}"
        df.write.parquet(f"{self._folder}/{name}")
        return name


@dataclass(frozen=True)
class _State:
    """Commit metadata: all committed batch ids, and the journal and totals folders."""

    number: int = 0
    batches: Sequence[str] = ()
    journal: Sequence[str] = ()
    totals: Sequence[str] = ()


def _build_delta_entries(
    journal: DataFrame, counts: DataFrame, deleted: DataFrame
) -> DataFrame:
    """Build a negative entry per deleted or updated count and a positive entry per new count."""
    max_record = F.max(
        F.struct(F.zeroifnull("n_tokens").alias("n_tokens"), "source", "lang")
    )
    upserts = materialize_udf_output(
        counts.to(StructType.fromDDL(_COUNTS_SCHEMA))
        .filter("doc_id IS NOT NULL")
        .groupBy("doc_id", "tokenizer")
        .agg(max_record.alias("greatest"))
        .select(
            "doc_id", "tokenizer", "greatest.*", F.lit(1).cast("long").alias("n_docs")
        )
    )
    deleted = materialize(deleted.select(F.col("doc_id").cast("long")).distinct())

    affected_entries = _filter_entries_by_id(
        journal, upserts.select("doc_id").union(deleted)
    )
    existing = _net_totals(affected_entries, ["doc_id", *GROUP_KEYS])
    superseded = join_null_safe(
        exclude_ids(existing, deleted), upserts, ["doc_id", "tokenizer"], "left_semi"
    )
    retracted = superseded.union(keep_ids(existing, deleted))
    negated = retracted.withColumns(
        {"n_docs": -F.col("n_docs"), "n_tokens": -F.col("n_tokens")}
    )
    return negated.unionByName(upserts)


def _filter_entries_by_id(journal: DataFrame, ids: DataFrame) -> DataFrame:
    """Filter the journal to ``ids``, pushing down a range predicate to skip row groups."""
    min_id, max_id = ids.agg(F.min("doc_id"), F.max("doc_id")).first()
    return keep_ids(journal.filter(F.col("doc_id").between(min_id, max_id)), ids)


def _net_totals(entries: DataFrame, keys: Sequence[str]) -> DataFrame:
    sums = (F.sum(name).alias(name) for name in ("n_docs", "n_tokens"))
    return entries.groupBy(*keys).agg(*sums).filter("n_docs != 0")
