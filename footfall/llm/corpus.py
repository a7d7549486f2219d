"""DataFrame helpers shared by the corpus operators. None of them runs Python on the executors."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    coalesce,
    col,
    count,
    expr,
    greatest,
    lit,
    max_by,
    octet_length,
    pmod,
    shiftright,
    struct,
    xxhash64,
)

from footfall.operators.skew import skew_join
from footfall.session import overridden
from footfall.workspace import Scratch

BROADCAST_LIMIT_SETTING = "spark.footfall.llm.maxBroadcastBytes"

_DEFAULT_BROADCAST_LIMIT = 32 << 20
_BYTES_PER_ROW = 64
_BLOOM_KEYS_PER_BLOCK = 4
_MAX_BLOOM_BLOCKS = 1 << 21
_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


class ScratchSpace(Scratch):
    """A scratch directory for steps whose shuffles are about as large as the corpus."""

    def keep(self, df: DataFrame) -> DataFrame:
        """Materialize ``df`` and clean up its upstream shuffle files."""
        with overridden(df.sparkSession, _SHUFFLE_CLEANUP_SETTING, "true"):
            return super().keep(df)

    def lookup(self, df: DataFrame, extra_bytes: Column | int = 0) -> DataFrame:
        """Materialize the lookup side of a join, adding a broadcast hint if it is small enough.

        ``extra_bytes`` is the per-row size beyond a few numeric columns. Tables over the broadcast
        limit fall back to a shuffle join, with the same result.
        """
        stored_df, metrics = self.keep_measured(
            df, total=F.sum(lit(_BYTES_PER_ROW) + extra_bytes)
        )
        limit = df.sparkSession.conf.get(
            BROADCAST_LIMIT_SETTING, str(_DEFAULT_BROADCAST_LIMIT)
        )
        return (
            broadcast(stored_df) if (metrics["total"] or 0) <= int(limit) else stored_df
        )


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return coalesce(col("text").cast("string"), lit(""))


def deduplicate_by_key(df: DataFrame, key: str, order_by: str) -> DataFrame:
    """Keep the row with the greatest ``order_by`` value for each non-null ``key``.

    Ties are broken by the whole row cast to a string. If keys are unique, only keys are shuffled.
    """
    df = df.filter(col(key).isNotNull())
    if df.groupBy(key).count().filter("count > 1").isEmpty():
        return df
    max_row = max_by(struct("*"), struct(order_by, struct("*").cast("string")))
    return df.groupBy(key).agg(max_row.alias("row")).select("row.*")


def get_texts_by_id(docs: DataFrame) -> DataFrame:
    """Return one non-null ``text`` for each non-null ``doc_id``."""
    texts_df = docs.select(col("doc_id").cast("long"), text_or_empty().alias("text"))
    return deduplicate_by_key(texts_df, "doc_id", "text")


def exclude_ids(docs: DataFrame, excluded_df: DataFrame) -> DataFrame:
    """Return the rows of ``docs`` whose ``doc_id`` is not in ``excluded_df``."""
    ids_df = ScratchSpace(docs.sparkSession).lookup(excluded_df.select("doc_id"))
    return docs.join(ids_df, docs["doc_id"] == ids_df["doc_id"], "left_anti")


def apply_bloom_filter(df: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    """Filter ``df`` to rows whose ``key``, a 64-bit hash, may be in the materialized ``keys_df``.

    Apply this blocked Bloom filter before a join to avoid shuffling unmatched rows. Its size is
    capped, so beyond roughly ten million keys only the false positive rate grows.
    """
    n_blocks = min(keys_df.count() // _BLOOM_KEYS_PER_BLOCK + 1, _MAX_BLOOM_BLOCKS)
    block = pmod(shiftright(key, 24), lit(n_blocks)).alias("_block")
    bits = expr(
        " | ".join(f"shiftleft(1L, int(({key} >> {n}) & 63))" for n in range(0, 24, 6))
    )
    bloom_df = keys_df.groupBy(block).agg(bit_or(bits).alias("_bits"))
    probed_df = df.select("*", block).join(broadcast(bloom_df), "_block")
    return probed_df.filter(col("_bits").bitwiseAND(bits) == bits).drop(
        "_block", "_bits"
    )


def bounded_sample(
    df: DataFrame, max_bytes: int, strata: Sequence[str] = ()
) -> DataFrame:
    """Return a deterministic stratified sample of whole rows for model fitting.

    Each combination of the non-null ``strata`` columns is sampled at a rate that gives it an equal
    share of ``max_bytes`` of ``text``, and at least one row. The sample is deduplicated.
    """
    df = df.withColumns(
        {
            "_stratum": xxhash64(lit(0), *strata),
            "_size": octet_length(text_or_empty()).cast("long") + _BYTES_PER_ROW,
            "_draw": xxhash64("doc_id", "text") / 2.0**64 + 0.5,
        }
    )
    stratum_bytes = max_bytes / count("*").over(Window.partitionBy())
    rates_df = (
        df.groupBy("_stratum")
        .agg(F.sum("_size").alias("total"), F.min("_draw").alias("first"))
        .select(
            "_stratum", greatest(stratum_bytes / col("total"), "first").alias("_rate")
        )
    )
    joined_df = skew_join(
        df, ScratchSpace(df.sparkSession).lookup(rates_df), ["_stratum"]
    )
    return (
        joined_df.filter("_draw <= _rate")
        .drop("_stratum", "_size", "_draw", "_rate")
        .distinct()
    )
