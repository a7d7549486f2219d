"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes a SparkSession, the output of the previous stage, and the directory containing the
``labels`` and ``benchmark`` tables. Every stage but the last preserves its input columns, including
extra ones, and all stages accept empty input.

Stages filter by ``doc_id``, so rows that share an id are kept or dropped together. The second stage
deduplicates them to one row and drops rows with a null id, which a sequence could not reference.
Null and empty texts are treated as clean, and long texts are scored and packed without truncation.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from footfall.llm.corpus import ScratchSpace, deduplicate_by_key, exclude_ids
from footfall.llm.decontamination import find_overlaps
from footfall.llm.minhash_forest import find_near_duplicates
from footfall.llm.queries import fit_and_classify_toxicity, pack_documents, read_table
from footfall.llm.secret_scan import redact_secrets
from footfall.workspace import Scratch


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose toxicity score is at or above the threshold for their language."""
    classified_df = fit_and_classify_toxicity(docs, read_table(spark, sf_dir, "labels"))
    return exclude_ids(docs, classified_df.filter("rejected"))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest id in each near-duplicate cluster (80% similarity on five-word shingles)."""
    docs = deduplicate_by_key(docs, "doc_id", "text")
    return exclude_ids(docs, find_near_duplicates(docs).filter("not kept"))


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that overlap a benchmark item."""
    return exclude_ids(
        docs, find_overlaps(docs, read_table(spark, sf_dir, "benchmark"))
    )


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets with placeholders and recompute ``n_chars`` for the redacted documents."""
    return redact_secrets(
        docs, Scratch(spark).path("ledger"), recompute={"n_chars": length}
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Split each document's tokens into chunks and pack them into 2,048-token sequences."""
    return pack_documents(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_dedup", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("secret_scan", mask_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    previous_scratch = ScratchSpace(spark)
    for _, stage in STAGES:
        scratch = ScratchSpace(spark)
        docs = scratch.keep(stage(spark, docs, sf_dir))
        previous_scratch.discard()
        previous_scratch = scratch
    return docs
