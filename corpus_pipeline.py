"""Build training batches from raw documents: filter, deduplicate, mix and pack.

Every stage is a function of ``(spark, docs, sf_dir)``. Its result is written as Parquet under
``spark.checkpoint.dir`` and read back as the next stage's ``docs``, so losing an executor only
reruns that executor's tasks. All stages except the last preserve their input columns.

Edge cases never fail a stage, regardless of which stage sees them first:

- null or empty text fails the quality rules, is an exact duplicate of other blank text, is never a
  near duplicate, and is excluded from mixing and packing; long text is never truncated;
- quality filtering and packing treat each row independently, while the stages between them drop
  rows with a null id and treat rows with the same id as a single document;
- ties are broken by the smallest ``doc_id``, and a null source or language is a regular value;
- extra columns pass through regardless of name, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession

from ridemart.llm.bottom_k import SimilarityConfig
from ridemart.llm.exact_dedup import drop_exact_duplicates
from ridemart.llm.near_dedup import drop_near_duplicates
from ridemart.llm.packing import pack_documents
from ridemart.llm.quality import drop_low_quality
from ridemart.llm.queries import DOCUMENTS, standard_mix
from ridemart.llm.tokenizer import Tokenizer
from ridemart.sources.dataset import load_table
from ridemart.storage import materialize_result


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule."""
    return drop_low_quality(docs)


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents that are identical after whitespace normalization."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near duplicates, using an 80% similarity threshold on five-word shingles."""
    return drop_near_duplicates(docs, SimilarityConfig(shingle_words=5, threshold=0.8))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample sources to their target weights. A document sampled twice produces two rows."""
    return standard_mix(docs).draw(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the tokens of the mixed documents into padded batches."""
    return pack_documents(docs, Tokenizer.load())


STAGES = [
    ("quality_rules", filter_quality),
    ("exact_dedup", remove_exact_copies),
    ("near_dedup", remove_near_copies),
    ("mix_sources", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table in ``sf_dir`` and return the batch plan."""

    def run_stages(n_stages: int) -> DataFrame:
        """Run the first ``n_stages`` stages.

        Materializing a stage frees the previous output, so scratch space holds at most two.
        """
        if n_stages == 0:
            return load_table(spark, sf_dir, DOCUMENTS)
        _, stage = STAGES[n_stages - 1]
        return materialize_result(
            lambda: stage(spark, run_stages(n_stages - 1), sf_dir)
        )

    return run_stages(len(STAGES))
