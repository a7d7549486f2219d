"""Predefined corpus queries, each applying one operator to a full table under ``sf_dir``.

Caches, ledgers and stores are written to a new scratch directory, so every call recomputes its
results. To reuse them across runs, call the operators directly with a persistent path.
"""

from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    octet_length,
    sha2,
    size,
    transform,
)

from footfall.llm import packing, secret_scan, token_store, toxicity
from footfall.llm.decontamination import detect_contamination
from footfall.llm.embedding_duplicates import find_near_duplicate_vectors
from footfall.llm.language_id import fit_language_model, identify_languages
from footfall.llm.minhash_forest import ForestConfig, find_near_duplicates
from footfall.llm.repeated_spans import remove_repeated_spans
from footfall.llm.token_counts import count_tokens
from footfall.llm.tokenizing import Tokenizer
from footfall.workspace import Scratch, materialize

TOKENIZER_FILE = "byte_bpe_50k.json"
TOKEN_LIMIT = 512
SEQUENCE_TOKENS = 2048
TOXICITY_THRESHOLD = 0.3


def read_table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    """Read the ``documents``, ``labels``, ``benchmark`` or ``embeddings`` table."""
    return spark.read.parquet(f"{sf_dir}/{name}.parquet")


def held_out() -> Column:
    """Return whether ``doc_id`` is in the 25% holdout split, which is excluded from training."""
    return (crc32(col("doc_id").cast("string")) % 4).eqNullSafe(2)


def fit_and_classify_toxicity(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Fit and calibrate on the training split of ``labels``, then classify all ``documents``."""
    labels = labels.filter(~held_out())
    model = toxicity.fit_toxicity_model(documents, labels)
    scores = materialize(toxicity.score_toxicity(documents, model, carry=("lang",)))
    return toxicity.apply_thresholds(
        scores, toxicity.calibrate_thresholds(scores, labels)
    )


def pack_documents(documents: DataFrame) -> DataFrame:
    """Return each document chunk's position in a packed sequence and its token id checksum."""
    tokenizer = Tokenizer.load(TOKENIZER_FILE)
    chunks = packing.split_documents(documents, tokenizer, SEQUENCE_TOKENS, end_id=0)
    return packing.pack(
        chunks.withColumn("ids_crc32", crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


def near_duplicate_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cluster documents by linking those that share at least 85% of their three-word shingles."""
    documents = read_table(spark, sf_dir, "documents")
    return find_near_duplicates(documents, ForestConfig(shingle_words=3, percent=85))


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Deduplicate 100-byte substrings, keeping the first, and report removals per document."""
    return remove_repeated_spans(
        read_table(spark, sf_dir, "documents"), min_bytes=100
    ).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - octet_length("kept")).alias("n_removed"),
        size("removed").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def benchmark_contamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark 13-gram, allowing up to two word substitutions."""
    documents = read_table(spark, sf_dir, "documents")
    return detect_contamination(documents, read_table(spark, sf_dir, "benchmark"))


def near_duplicate_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cluster vectors by linking same-label pairs with a cosine similarity of at least 0.98."""
    return find_near_duplicate_vectors(
        read_table(spark, sf_dir, "embeddings"), cosine=0.98
    )


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each document for toxicity.

    ``predicted`` uses a fixed threshold, and ``rejected`` uses the per-language threshold.
    """
    documents, labels = (
        read_table(spark, sf_dir, name) for name in ("documents", "labels")
    )
    predicted = (col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted")
    return fit_and_classify_toxicity(documents, labels).select(
        "doc_id",
        held_out().alias("held_out"),
        "score",
        predicted,
        "threshold",
        "rejected",
    )


def cached_token_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count bytes and tokens per document, and flag documents with more than 512 tokens."""
    documents = read_table(spark, sf_dir, "documents")
    tokenizer = Tokenizer.load(TOKENIZER_FILE)
    counts = count_tokens(documents, tokenizer, Scratch(spark).path("token_counts"))
    return counts.withColumn("over_limit", col("n_tokens") > TOKEN_LIMIT)


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each document's language with a model fitted on the training split."""
    documents = read_table(spark, sf_dir, "documents")
    predictions = identify_languages(
        documents, fit_language_model(documents.filter(~held_out()))
    )
    return predictions.select(
        "doc_id", held_out().alias("held_out"), "lang_pred", "score"
    )


def packed_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pack all documents into 2,048-token sequences, returning one row per chunk."""
    return pack_documents(read_table(spark, sf_dir, "documents"))


def secret_findings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report secrets per document: counts and a digest for the base rules, plus all ``spans``.

    Base rule spans cover the full match, so an assignment's span includes the variable name.
    """
    documents = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    base_kinds = [rule.kind for rule in secret_scan.BASE_RULES]
    rules = [
        replace(rule, whole=rule.kind in base_kinds)
        for rule in secret_scan.DEFAULT_RULES
    ]

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda secret: secret["kind"].isin(*kinds))

    def format_spans(secrets: Column | str) -> Column:
        spans = transform(
            secrets, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(spans, ",")

    return secret_scan.find_secrets(
        documents, Scratch(spark).path("ledger"), rules
    ).select(
        "doc_id",
        *[
            size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ],
        sha2(format_spans(filter_by_kind(*base_kinds)), 256).alias("base_sha256"),
        format_spans("secrets").alias("spans"),
    )


def stored_token_ids(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all documents to a token store, then read it back and summarize each document."""
    documents = read_table(spark, sf_dir, "documents")
    path = Scratch(spark).path("tokens")
    token_store.write_tokens(documents, Tokenizer.load(TOKENIZER_FILE), path, end_id=2)
    stored = token_store.read_tokens(spark, path)
    return stored.select("doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32"))
