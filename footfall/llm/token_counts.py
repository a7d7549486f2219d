"""Cached token counting that avoids encoding a text twice, within or across runs."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, octet_length

from footfall.llm.content_store import (
    ContentStore,
    with_content_digest,
    distinct_contents,
    fetch_texts,
)
from footfall.llm.corpus import ScratchSpace, text_or_empty
from footfall.llm.tasks import map_texts
from footfall.llm.tokenizing import CHUNK_BYTES, Tokenizer
from footfall.operators.skew import skew_join
from footfall.workspace import materialize

CACHE_SCHEMA = "digest binary, tokenizer string, n_tokens long"

_CACHE_KEY = ["digest", "tokenizer"]


def count_tokens(
    documents: DataFrame,
    tokenizer: Tokenizer,
    cache_path: str,
    normalise: Callable[[Column], Column] = lambda text: text,
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` and ``n_tokens`` for every row of ``documents``.

    The cache key is the digest of the normalised text plus the tokenizer version. Only distinct
    cache misses are encoded, and their counts are appended to the cache.

    Null text is treated as an empty string, which has no tokens. No other normalisation is applied
    by default, since even a line ending changes the count. ``normalise`` applies to both the
    counted text and the cache key, so runs with different normalisation can share a cache. Rows
    with null or duplicate ids are counted as usual, long texts are not truncated, and other
    columns are ignored. Empty input returns no rows.
    """
    spark = documents.sparkSession
    cache = ContentStore(spark, cache_path, CACHE_SCHEMA)
    version = lit(tokenizer.version)
    texts = with_content_digest(
        documents.select("doc_id", normalise(text_or_empty()).alias("text")), "doc_id"
    )
    n_bytes = octet_length("text").cast("long").alias("n_bytes")
    doc_digests = materialize(texts.select("doc_id", n_bytes, "digest", "holder"))

    def count_batch_tokens(batch: pa.RecordBatch) -> Iterator[list]:
        yield [batch["digest"], np.diff(tokenizer.encode(batch["text"])[1])]

    with ScratchSpace(spark) as scratch:
        cache_keys = distinct_contents(doc_digests).withColumn("tokenizer", version)
        cache_misses = cache_keys.join(cache.read(), _CACHE_KEY, "left_anti").drop(
            "tokenizer"
        )
        uncached_texts = fetch_texts(texts, cache_misses, scratch).select(
            "digest", "text"
        )
        new_counts = map_texts(
            uncached_texts,
            count_batch_tokens,
            "digest binary, n_tokens long",
            CHUNK_BYTES,
        ).distinct()
        cache.append(
            new_counts.select("digest", version.alias("tokenizer"), "n_tokens")
        )
    counts = (
        cache.read().filter(col("tokenizer") == version).drop("tokenizer").distinct()
    )
    return skew_join(doc_digests, counts, ["digest"], "left").select(
        "doc_id", "n_bytes", "n_tokens"
    )
