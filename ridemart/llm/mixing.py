"""Mix sources to target weights using weighted fair queueing.

Each source is a queue of documents, reshuffled every epoch. A document's virtual finish time is
the cumulative token count of its queue, including the document, divided by the source's share.
Sorting all queues by finish time interleaves them so that every prefix has the target proportions.
The mix is the prefix that fits the token budget.

All steps are built-in Spark operations. Neither the number of sources nor the documents per source
is assumed to be small: ranks and running totals come from :mod:`ridemart.llm.running`.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridemart.llm.corpus import deduplicate_by_id, select_texts, split_words
from ridemart.llm.running import running_totals
from ridemart.operators.joins import join_null_safe
from ridemart.storage import materialize

Weighting = Callable[[DataFrame], DataFrame]
"""Adds a ``weight`` column to a DataFrame with one row per ``source`` and its ``source_size``."""


def named_weights(
    weights: Mapping[str | None, float], default: float = 0.0
) -> Weighting:
    """Assign weights by source name, falling back to ``default`` for unlisted sources."""
    cases = (
        F.when(F.col("source").eqNullSafe(name), float(w))
        for name, w in weights.items()
    )
    weight = F.coalesce(*cases, F.lit(float(default)))
    return lambda sources: sources.withColumn("weight", weight)


def cyclic_weights(pattern: Sequence[float]) -> Weighting:
    """Assign the weights in ``pattern`` round-robin to sources in code point order, nulls last."""

    def assign_weights(sources: DataFrame) -> DataFrame:
        keyed = sources.withColumn("unnamed", F.col("source").isNull())
        ranked = running_totals(keyed, ["unnamed", "source"], {"rank": F.lit(1)})
        index = ((F.col("rank") - 1) % len(pattern)).cast("int")
        return ranked.withColumn(
            "weight", F.lit([float(weight) for weight in pattern])[index]
        )

    return assign_weights


@dataclass(frozen=True)
class Mix:
    """A sampling schedule and the statistics used to build it.

    - ``sizes``: ``doc_id``, ``source`` and ``size`` of every document;
    - ``sources``: ``source``, ``source_size``, ``weight`` and ``target`` of every source;
    - ``schedule``: one row per sampled occurrence of a document, with its zero-based ``epoch``,
      virtual ``finish`` time and token ``offset`` in the mix.
    """

    sizes: DataFrame
    sources: DataFrame
    schedule: DataFrame

    def usage(self) -> DataFrame:
        """Return every document with its source statistics and sampled token count (``taken``)."""
        sampled_tokens = self.schedule.groupBy("doc_id").agg(
            F.sum("size").alias("taken")
        )
        doc_stats = join_null_safe(self.sizes, self.sources, ["source"])
        return doc_stats.join(sampled_tokens, "doc_id", "left").fillna(0, ["taken"])

    def draw(self, docs: DataFrame) -> DataFrame:
        """Return the sampled documents, one row per occurrence, with all columns unchanged."""
        sampled_ids = self.schedule.select("doc_id").alias("uses")
        sampled_docs = (
            deduplicate_by_id(docs)
            .alias("docs")
            .join(sampled_ids, F.expr("docs.doc_id = uses.doc_id"))
        )
        return sampled_docs.select("docs.*")


def mix_sources(
    docs: DataFrame,
    weighting: Weighting,
    budget_share: float = 1.0,
    max_epochs: int = 1,
    seed: int = 0,
) -> Mix:
    """Sample sources by weight, up to a budget of ``budget_share`` times the corpus word count.

    Each source's target is capped at ``max_epochs`` times its size, and the excess is redistributed
    by weight. Documents are never split, so a source misses its target by less than its largest
    document, and the budget is never exceeded. The result is deterministic for a given ``seed``,
    regardless of partitioning.

    Null is treated as a regular source. Sources without a positive weight and documents without
    words are never sampled. Ties go to the smaller ``doc_id``. Rows with a null id are dropped,
    duplicate ids resolve to the greatest text, other columns are ignored, and empty input returns
    no rows.
    """
    if budget_share < 0 or max_epochs < 1:
        raise ValueError(
            "budget_share must not be negative, and max_epochs must be positive"
        )
    word_count = F.size(split_words(F.col("text"))).cast("long")
    sizes = materialize(
        select_texts(docs, "source").select(
            "doc_id", "source", word_count.alias("size")
        )
    )
    totals = materialize(
        sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    )
    budget = budget_share * (totals.agg(F.sum("source_size")).first()[0] or 0)
    sources = _with_targets(weighting(totals), budget, max_epochs)

    queued = _compute_finish_times(sizes, sources, max_epochs, seed)
    cumulative = running_totals(
        queued, ["finish", "doc_id", "epoch"], {"served": F.col("size")}
    )
    schedule = cumulative.filter(F.col("served") <= budget).withColumn(
        "offset", F.expr("served - size")
    )
    return Mix(sizes, sources, schedule.drop("served"))


def _with_targets(weighted: DataFrame, budget: float, max_epochs: int) -> DataFrame:
    """Compute targets by water-filling: ``weight * level``, capped at the source's capacity.

    Sources saturate in order of capacity per unit weight. Each cutoff in that order gives a
    candidate level. An incorrect cutoff underestimates the level, so the maximum is the true one.
    """
    weighted = materialize(
        weighted.select(
            "source",
            "source_size",
            F.greatest(F.col("weight").cast("double"), F.lit(0.0)).alias("weight"),
            (F.col("source_size") * max_epochs).alias("capacity"),
        )
    )
    active_sources = weighted.filter("weight > 0").withColumn(
        "lasts", F.expr("-capacity / weight")
    )
    total_capacity = active_sources.agg(F.sum("capacity")).first()[0] or 0
    sum_cols = {
        "lasting_capacity": F.col("capacity"),
        "lasting_weight": F.col("weight"),
    }
    remaining_budget = F.col("lasting_capacity") - total_capacity + budget
    cumulative = running_totals(active_sources, ["lasts", "source"], sum_cols)
    level = (
        cumulative.agg(F.max(remaining_budget / F.col("lasting_weight"))).first()[0]
        or 0.0
    )
    target = F.least(F.col("capacity").cast("double"), F.col("weight") * level)
    return weighted.select("source", "source_size", "weight", target.alias("target"))


def _compute_finish_times(
    sizes: DataFrame, sources: DataFrame, max_epochs: int, seed: int
) -> DataFrame:
    """Compute finish times for samples that start before their source hits its target at time 1."""
    doc_epochs = sizes.filter("size > 0").withColumn(
        "epoch", F.explode(F.lit(list(range(max_epochs))))
    )
    shuffled = doc_epochs.withColumn("lot", F.xxhash64(F.lit(seed), "epoch", "doc_id"))
    queue_order = ["epoch", "lot", "doc_id"]
    queues = running_totals(
        shuffled, queue_order, {"sent": F.col("size")}, within=["source"]
    )
    eligible = join_null_safe(queues, sources, ["source"]).filter(
        "sent - size < target"
    )
    return materialize(
        eligible.selectExpr(
            "doc_id", "source", "size", "epoch", "sent / target AS finish"
        )
    )
