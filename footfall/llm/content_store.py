"""Append-only tables that cache a result per text, keyed by its SHA-256 digest.

An interrupted or retried run may append a result twice, so readers must deduplicate by digest.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, sha2, unhex, xxhash64

from footfall.llm.corpus import ScratchSpace, apply_bloom_filter
from footfall.sources.files import exists, isolated_staging_options


@dataclass(frozen=True)
class ContentStore:
    """A Parquet table whose directory may not exist yet. Supports one writer at a time."""

    spark: SparkSession
    path: str
    schema: str

    def read(self) -> DataFrame:
        """Read the stored rows, or return an empty DataFrame if the path does not exist."""
        if not exists(self.spark, self.path):
            row = lit(None).cast(f"struct<{self.schema}>").alias("row")
            return self.spark.range(0).select(row).select("row.*").limit(0)
        return self.spark.read.schema(self.schema).parquet(self.path)

    def append(self, df: DataFrame) -> None:
        """Append ``df``, rebalancing partitions to produce reasonably sized files."""
        df.hint("rebalance").write.options(**isolated_staging_options()).parquet(
            self.path, "append"
        )


def with_content_digest(texts_df: DataFrame, *id_cols: str) -> DataFrame:
    """Add the ``digest`` of ``text`` and a ``holder`` row hash that distinguishes duplicates."""
    texts_df = texts_df.withColumn("digest", unhex(sha2("text", 256)))
    return texts_df.withColumn("holder", xxhash64(*id_cols, "text"))


def distinct_contents(digests_df: DataFrame) -> DataFrame:
    """Deduplicate by ``digest``, keeping the minimum ``holder``."""
    return digests_df.groupBy("digest").agg(F.min("holder").alias("holder"))


def fetch_texts(
    texts_df: DataFrame, keys_df: DataFrame, scratch: ScratchSpace
) -> DataFrame:
    """Look up the ``text`` for each row of ``keys_df`` by joining on ``digest`` and ``holder``.

    A Bloom filter drops most other texts before the shuffle, so cost scales with uncached content.
    """
    keys_df = scratch.keep(keys_df)
    filtered_df = apply_bloom_filter(
        texts_df.select("digest", "holder", "text"), keys_df, "holder"
    )
    return filtered_df.join(keys_df, ["digest", "holder"])
