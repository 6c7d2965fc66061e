"""Deduplicate chat logs and render each conversation as training text.

A service that logs the full history with every request produces many snapshots of a conversation,
each a prefix of the next. A cumulative hash is computed over the turns of every conversation, and a
conversation is a snapshot if its final hash matches an intermediate hash of another. An anti-join
keeps the maximal conversations, and only those are rendered. Only built-in Spark expressions are
used.

The input has one row per message: ``conv_id``, ``turn``, ``role`` and ``text``.

- Messages are ordered by ``turn``, nulls last. Only the order matters, not the values.
- Rows that match on all four columns are deduplicated. Other rows with the same turn are all kept,
  ordered by role and then by a hash of their text.
- A null text is treated as empty and a null role as ``unknown``. Rows with a null ``conv_id`` are
  dropped.
- Other columns are ignored, and an empty input produces an empty result.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ridemart.llm.corpus import text_or_empty
from ridemart.llm.running import running_totals
from ridemart.storage import materialize

_MESSAGE_ORDER = ["unnumbered", "turn", "role", "digest"]
_PART_KEY = ["conv_id", "part"]
_PREFIX_HASH = ["hash_low", "hash_high"]
_DIGEST_BYTES = 16


@dataclass(frozen=True)
class ChatTemplate:
    """Formats each message as ``opener``, role, newline, text, ``closer`` and another newline."""

    opener: str = "<|im_start|>"
    closer: str = "<|im_end|>"
    trained_role: str = "assistant"

    def render(self, turns: Column) -> Column:
        """Render an array of message structs, each with ``role`` and ``text``, as one string."""
        rendered = F.transform(
            turns, lambda turn: F.concat(self._header(turn), self._body(turn))
        )
        return F.concat(F.array_join(rendered, "\n"), F.lit("\n"))

    def trained_spans(self, turns: Column) -> Column:
        """Return the span of each ``trained_role`` text and closer in the :meth:`render` output."""

        def accumulate_spans(acc: Column, turn: Column) -> Column:
            start = acc["at"] + F.length(self._header(turn))
            end = start + F.length(self._body(turn))
            span = F.struct(start.alias("start"), end.alias("end"))
            appended = F.array_append(acc["spans"], span)
            spans = F.when(turn["role"] == self.trained_role, appended).otherwise(
                acc["spans"]
            )
            return F.struct((end + 1).alias("at"), spans.alias("spans"))

        empty_spans = F.array().cast("array<struct<start: int, end: int>>")
        initial = F.struct(F.lit(0).alias("at"), empty_spans.alias("spans"))
        return F.aggregate(turns, initial, accumulate_spans)["spans"]

    def _header(self, turn: Column) -> Column:
        return F.concat(F.lit(self.opener), self._defused(turn["role"]), F.lit("\n"))

    def _body(self, turn: Column) -> Column:
        return F.concat(self._defused(turn["text"]), F.lit(self.closer))

    def _defused(self, text: Column) -> Column:
        """Escape each marker with a space after its first character to prevent turn injection."""
        for marker in (self.opener, self.closer):
            text = F.replace(text, F.lit(marker), F.lit(f"{marker[:1]} {marker[1:]}"))
        return text


def render_conversations(
    messages: DataFrame, template: ChatTemplate = ChatTemplate(), part_turns: int = 1024
) -> DataFrame:
    """Render the conversations that are not a prefix of a longer one.

    Among identical conversations, the one with the smallest id is kept.

    Returns ``conv_id``, ``part``, ``n_turns``, the rendered ``text``, and the ``trained`` code point
    spans ``[start, end)`` that contribute to the loss. A conversation with more than ``part_turns``
    turns continues in parts 1, 2 and so on, so that no single task collects all of it;
    concatenating its parts in order gives the full text.
    """
    if part_turns < 1:
        raise ValueError("part_turns must be positive")
    normalised = _normalise_messages(messages)
    long_convs = materialize(
        normalised.groupBy("conv_id").count().filter(F.col("count") > part_turns)
    )
    with_parts = _assign_parts(normalised, long_convs, part_turns)
    maximal = _maximal_parts(
        _conversation_prefix_hashes(_part_prefix_hashes(with_parts), long_convs)
    )
    deduplicated = _collect_turns(with_parts, "text").join(
        maximal, _PART_KEY, "left_semi"
    )
    return deduplicated.select(
        *_PART_KEY,
        F.size("turns").alias("n_turns"),
        template.render(F.col("turns")).alias("text"),
        template.trained_spans(F.col("turns")).alias("trained"),
    )


def _normalise_messages(messages: DataFrame) -> DataFrame:
    turn = F.col("turn").cast("long")
    return messages.filter(F.col("conv_id").isNotNull()).select(
        "conv_id",
        turn.isNull().alias("unnumbered"),
        F.zeroifnull(turn).alias("turn"),
        F.coalesce(F.col("role").cast("string"), F.lit("unknown")).alias("role"),
        F.substring(F.unhex(F.sha2(text_or_empty(), 256)), 1, _DIGEST_BYTES).alias(
            "digest"
        ),
        text_or_empty().alias("text"),
    )


def _assign_parts(
    messages: DataFrame, long_convs: DataFrame, part_turns: int
) -> DataFrame:
    """Add each message's ``part``. Only the conversations in ``long_convs`` need to be sorted.

    Few messages fall outside the first part. Materializing them lets Spark broadcast them if they
    are small enough, in which case the texts are shuffled only once.
    """
    keys = (
        messages.join(long_convs, "conv_id", "left_semi")
        .select("conv_id", *_MESSAGE_ORDER)
        .distinct()
    )
    numbered = running_totals(
        materialize(keys), _MESSAGE_ORDER, {"position": F.lit(1)}, ["conv_id"]
    )
    parts = numbered.selectExpr(
        "conv_id", *_MESSAGE_ORDER, f"(position - 1) div {part_turns} AS part"
    )
    with_parts = messages.join(
        materialize(parts.filter("part > 0")), ["conv_id", *_MESSAGE_ORDER], "left"
    )
    return with_parts.withColumn("part", F.zeroifnull("part"))


def _collect_turns(messages: DataFrame, *extra_columns: str) -> DataFrame:
    """Return one row per part, with its distinct messages sorted into a ``turns`` array."""
    turns = F.sort_array(F.collect_set(F.struct(*_MESSAGE_ORDER, *extra_columns)))
    return messages.groupBy(_PART_KEY).agg(turns.alias("turns"))


def _part_prefix_hashes(messages: DataFrame) -> DataFrame:
    """Return each message's 128-bit prefix hash within its part and an ``ends_part`` flag.

    The hash is the XOR of one term per position and message, so parts can be hashed independently.
    """
    turns = _collect_turns(messages).select(
        *_PART_KEY,
        F.size("turns").alias("n_turns"),
        F.posexplode("turns").alias("index", "message"),
    )
    window = (
        Window.partitionBy(_PART_KEY)
        .orderBy("index")
        .rowsBetween(Window.unboundedPreceding, 0)
    )

    def cumulative_hash(hash_column: str) -> Column:
        term = F.xxhash64(
            F.lit(hash_column), "part", "index", "message.role", "message.digest"
        )
        return F.bit_xor(term).over(window).alias(hash_column)

    ends_part = F.expr("index + 1 = n_turns AS ends_part")
    return materialize(
        turns.select(*_PART_KEY, ends_part, *map(cumulative_hash, _PREFIX_HASH))
    )


def _conversation_prefix_hashes(
    part_hashes: DataFrame, long_convs: DataFrame
) -> DataFrame:
    """Return each message's prefix hash within its conversation; ``is_whole`` flags the last one."""
    window = Window.partitionBy("conv_id").orderBy("part")
    preceding_parts = window.rowsBetween(Window.unboundedPreceding, -1)
    carry = F.struct(
        *(
            F.bit_xor(column).over(preceding_parts).alias(column)
            for column in _PREFIX_HASH
        )
    )
    part_ends = part_hashes.filter("ends_part").join(long_convs, "conv_id", "left_semi")
    carries = part_ends.select(
        *_PART_KEY, carry.alias("carry"), F.lead("part").over(window).alias("next")
    )

    def apply_carry(column: str) -> Column:
        return (
            F.col(column).bitwiseXOR(F.zeroifnull(F.col("carry")[column])).alias(column)
        )

    return part_hashes.join(materialize(carries), _PART_KEY, "left").select(
        *_PART_KEY,
        F.expr("ends_part AND next IS NULL AS is_whole"),
        *map(apply_carry, _PREFIX_HASH),
    )


def _maximal_parts(prefixes: DataFrame) -> DataFrame:
    """Return the part keys of maximal conversations. Both anti-join sides have unique keys."""
    by_hash = prefixes.filter("is_whole").groupBy(_PREFIX_HASH)
    unique_convs = by_hash.agg(
        F.min("conv_id").alias("conv_id"), F.max("part").alias("last_part")
    )
    proper_prefixes = prefixes.filter("NOT is_whole").select(_PREFIX_HASH).distinct()
    maximal = unique_convs.join(proper_prefixes, _PREFIX_HASH, "left_anti")
    return materialize(
        maximal.selectExpr("conv_id", "explode(sequence(0, last_part)) AS part")
    )
