"""Text operators with production settings, each exposed as a function of ``(spark, data_dir)``."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ridemart.llm.bottom_k import SimilarityConfig
from ridemart.llm.chat import render_conversations
from ridemart.llm.chunk_dedup import remove_repeated_chunks
from ridemart.llm.corpus import select_texts
from ridemart.llm.exact_dedup import find_exact_duplicates, remove_whitespace
from ridemart.llm.line_dedup import remove_repeated_lines
from ridemart.llm.mixing import Mix, mix_sources, cyclic_weights
from ridemart.llm.near_dedup import find_near_duplicates
from ridemart.llm.packing import pack_and_fill
from ridemart.llm.quality import quality_report
from ridemart.llm.suffix_dedup import remove_repeated_strings
from ridemart.llm.tokenizer import Tokenizer
from ridemart.sources.dataset import load_table
from ridemart.storage import materialize

DOCUMENTS = "documents"
CONVERSATIONS = "conversations"

BASE_RULES = ["too_few_words", "repeated_phrases"]
PAD_ID = 0


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return quality metrics and rule results per document, flagging ``BASE_RULES`` failures."""
    report = quality_report(load_table(spark, data_dir, DOCUMENTS))
    return report.select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        F.arrays_overlap("failed_rules", F.lit(BASE_RULES)).alias("base_failed"),
        "kept",
        F.array_join("failed_rules", ",").alias("failed_rules"),
    )


def exact_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group and a hash of its text without whitespace."""
    docs = load_table(spark, data_dir, DOCUMENTS)
    digest = F.sha2(remove_whitespace(F.col("text")), 256).alias("text_sha256")
    return find_exact_duplicates(docs).join(
        select_texts(docs).select("doc_id", digest), "doc_id"
    )


def minhash_near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents using a Jaccard threshold of 0.8 on word bigrams."""
    docs = load_table(spark, data_dir, DOCUMENTS)
    return find_near_duplicates(docs, SimilarityConfig(shingle_words=2, threshold=0.8))


def suffix_array_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-byte substrings seen in earlier documents; return removal stats and text hashes."""
    deduped = remove_repeated_strings(
        load_table(spark, data_dir, DOCUMENTS), min_bytes=50
    )
    return deduped.select("doc_id", "n_bytes", *_removal_summary_columns("kept"))


def chunk_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate chunks; return each document's removed byte count and remaining text hash."""
    deduped = remove_repeated_chunks(load_table(spark, data_dir, DOCUMENTS))
    return deduped.select("doc_id", "n_bytes", *_removal_summary_columns("text"))


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate line blocks; return per-document removed line counts and remaining text hashes."""
    deduped = remove_repeated_lines(load_table(spark, data_dir, DOCUMENTS))
    return deduped.select("doc_id", "n_lines", *_removal_summary_columns("text"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the word count :func:`standard_mix` samples per document, with its source's target."""
    usage = standard_mix(load_table(spark, data_dir, DOCUMENTS)).usage()
    return usage.select("doc_id", "size", "source_size", "target", "taken", "source")


def length_bucket_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sequence's bucket, batch and slot, and a hash of its batch's padded tokens."""
    docs = load_table(spark, data_dir, DOCUMENTS)
    plan, batches = pack_and_fill(docs, Tokenizer.load(), PAD_ID)
    digests = batches.select(
        "batch_id", F.xxhash64("lengths", "input_ids").alias("batch_digest")
    )
    return plan.join(materialize(digests), "batch_id").select(
        *plan.columns, "batch_digest"
    )


def chat_formatting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render maximal conversations as training text, with the spans of the assistant turns."""
    return render_conversations(load_table(spark, data_dir, CONVERSATIONS))


def standard_mix(docs: DataFrame) -> Mix:
    """Mix sources with weights 5, 2, 1, a budget of 1.5x the corpus and at most two epochs."""
    return mix_sources(docs, cyclic_weights([5, 2, 1]), budget_share=1.5, max_epochs=2)


def _removal_summary_columns(text_col: str) -> list[Column]:
    zero = F.lit(0).cast("long")
    n_removed = F.aggregate(
        "removed", zero, lambda acc, span: acc + span["end"] - span["start"]
    )
    return [
        n_removed.alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2(text_col, 256).alias("kept_sha256"),
    ]
