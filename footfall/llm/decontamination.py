"""Detect benchmark passages in training documents, allowing for word substitutions.

Words are lowercased runs of letters and digits, so case, spacing and punctuation are ignored. A
spaced seed hashes the words at a mask's 1 positions and skips those at its 0 positions (Ma, Tromp
and Li, "PatternHunter", 2002). Matching seeds align a document with a benchmark item, and each
candidate alignment is then verified word by word. Only built-in Spark functions are used.
"""

import itertools
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    array_max,
    array_min,
    col,
    collect_set,
    count_distinct,
    explode,
    get,
    greatest,
    inline,
    least,
    lit,
    lower,
    octet_length,
    posexplode_outer,
    regexp_extract_all,
    size,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from footfall.llm.corpus import (
    ScratchSpace,
    get_texts_by_id,
    apply_bloom_filter,
    text_or_empty,
)
from footfall.operators.skew import skew_join


def _mask_offsets(mask: str) -> list[int]:
    return [offset for offset, bit in enumerate(mask) if bit == "1"]


@dataclass(frozen=True)
class SeedConfig:
    """Spaced-seed settings for overlap detection.

    An overlap is ``window`` aligned words with at most ``substitutions`` mismatches. Items shorter
    than the window must match exactly and in full. Items shorter than ``min_words`` are ignored,
    since they could match by chance. The ``masks`` are validated so that at least one seed matches
    wherever the substitutions occur, which guarantees no false negatives.
    """

    masks: tuple[str, ...] = ("1111011", "111010011")
    window: int = 13
    substitutions: int = 2
    min_words: int = 8

    def __post_init__(self):
        if min(map(len, self.masks)) > self.min_words:
            raise ValueError(f"no mask fits an item of {self.min_words} words")
        for replaced in itertools.combinations(range(self.window), self.substitutions):
            if not any(
                all(start + offset not in replaced for offset in _mask_offsets(mask))
                for mask in self.masks
                for start in range(self.window - len(mask) + 1)
            ):
                raise ValueError(
                    f"the masks miss an overlap with the words {replaced} replaced"
                )


def find_overlaps(
    docs: DataFrame, benchmark_df: DataFrame, config: SeedConfig = SeedConfig()
) -> DataFrame:
    """Return one row per alignment in which a document overlaps a benchmark item.

    The columns are ``doc_id``, ``item_id``, the document's zero-based ``first_word`` and exclusive
    ``end_word``, and ``n_matched``, the number of words in that span that match the item.

    Null and empty texts never match, and long texts are searched in full. Documents with a null id
    are dropped, and rows that share an id are deduplicated to the greatest text. Duplicate
    benchmark rows count once, and ``item_id`` may be null. Other columns are ignored, and the
    result is empty if either input is empty.
    """
    return _compute_overlaps(get_texts_by_id(docs), benchmark_df, config)


def detect_contamination(
    docs: DataFrame, benchmark_df: DataFrame, config: SeedConfig = SeedConfig()
) -> DataFrame:
    """Return each document's ``contaminated`` flag, ``n_items`` matched and ``longest_overlap``.

    Edge cases are handled as in ``find_overlaps``.
    """
    texts_df = get_texts_by_id(docs)
    overlaps_by_doc = _compute_overlaps(texts_df, benchmark_df, config).groupBy(
        "doc_id"
    )
    overlaps_by_doc = overlaps_by_doc.agg(
        count_distinct(struct("item_id")).alias("n_items"),
        F.max("n_matched").alias("longest_overlap"),
    )
    return texts_df.join(overlaps_by_doc, "doc_id", "left").select(
        "doc_id",
        col("n_items").isNotNull().alias("contaminated"),
        zeroifnull("n_items").alias("n_items"),
        zeroifnull("longest_overlap").alias("longest_overlap"),
    )


def _compute_overlaps(
    texts_df: DataFrame, benchmark_df: DataFrame, config: SeedConfig
) -> DataFrame:
    spark = texts_df.sparkSession
    items_df = (
        benchmark_df.select("item_id", _extract_words().alias("words"))
        .filter(size("words") >= config.min_words)
        .withColumn("passage", xxhash64("words"))
    )
    passages_df = items_df.select(
        "passage", "words", size("words").alias("length")
    ).distinct()
    with ScratchSpace(spark) as scratch:
        item_seeds_df = _explode_seeds(passages_df, config).withColumnRenamed(
            "place", "item_place"
        )
        item_seeds_df = scratch.lookup(item_seeds_df)
        doc_seeds_df = _explode_seeds(
            texts_df.select("doc_id", _extract_words().alias("words")), config
        )
        shift = (col("place") - col("item_place")).alias("shift")
        hits_df = (
            skew_join(
                apply_bloom_filter(doc_seeds_df, item_seeds_df, "seed"),
                item_seeds_df,
                ["seed"],
            )
            .groupBy("doc_id")
            .agg(collect_set(struct("passage", "length", shift)).alias("alignments"))
        )
        aligned_df = _extract_aligned_words(
            texts_df.join(scratch.lookup(hits_df, 48 * size("alignments")), "doc_id")
        )
        word_bytes = 16 * size("words") + octet_length(array_join("words", ""))
        passages_df = scratch.lookup(passages_df.drop("length"), word_bytes)
        verified_df = _verify_alignments(
            skew_join(aligned_df, passages_df, ["passage"]), config
        )
        matches_df = skew_join(
            verified_df, items_df.select("passage", "item_id").distinct(), ["passage"]
        )
        overlaps_df = matches_df.select(
            "doc_id", "item_id", "first_word", "end_word", "n_matched"
        )
        return ScratchSpace(spark).keep(overlaps_df)


def _extract_words() -> Column:
    return regexp_extract_all(lower(text_or_empty()), lit(r"[\p{L}\p{N}\p{M}]+"), 0)


def _explode_seeds(df: DataFrame, config: SeedConfig) -> DataFrame:
    """Explode ``words`` into one ``seed`` row per word position (``place``) and mask.

    Each word is hashed once and rows are generated from the numeric hashes, which keeps the
    per-position work in whole-stage codegen.
    """
    hashes, pos = col("hashes"), col("place")
    seed_exprs = [
        when(
            pos + len(mask) <= size(hashes),
            xxhash64(
                lit(mask_index), *[get(hashes, pos + n) for n in _mask_offsets(mask)]
            ),
        )
        for mask_index, mask in enumerate(config.masks)
    ]
    other_cols = df.drop("words").columns
    return (
        df.select(
            *other_cols, transform("words", lambda word: xxhash64(word)).alias("hashes")
        )
        .select("*", posexplode_outer(hashes).alias("place", "word"))
        .select(*other_cols, pos, explode(array(*seed_exprs)).alias("seed"))
        .filter(col("seed").isNotNull())
    )


def _extract_aligned_words(candidates_df: DataFrame) -> DataFrame:
    """For each alignment, extract the document words that line up with the item, from ``first``."""
    start = greatest("shift", lit(0))
    aligned_words = F.slice("words", start + 1, col("shift") + col("length") - start)
    return (
        candidates_df.select("doc_id", _extract_words().alias("words"), "alignments")
        .select("doc_id", "words", inline("alignments"))
        .select(
            "doc_id",
            "passage",
            "shift",
            start.alias("first"),
            aligned_words.alias("facing"),
        )
    )


def _verify_alignments(alignments_df: DataFrame, config: SeedConfig) -> DataFrame:
    """Keep alignments that contain a window within the substitution limit."""
    item_words = col("words")
    doc_words = col("facing")
    matches = col("equal")
    window = least(size(item_words), lit(config.window))
    min_matches = when(
        window == config.window, window - config.substitutions
    ).otherwise(window)
    item_offset = col("first") - col("shift")
    positions = transform(
        doc_words, lambda word, i: when(word == get(item_words, item_offset + i), i)
    )
    starts = F.filter(
        matches, lambda pos, i: get(matches, i + min_matches - 1) - pos < window
    )
    ends = F.filter(
        matches, lambda pos, i: pos - get(matches, i - min_matches + 1) < window
    )
    span_matches = F.filter(matches, lambda pos: pos.between(col("from"), col("to")))
    return (
        alignments_df.filter(size(doc_words) >= window)
        # Use explode to stop the optimizer from inlining this array expression at every reference.
        .withColumn("equal", explode(array(array_compact(positions))))
        .withColumns({"from": array_min(starts), "to": array_max(ends)})
        .filter(col("from").isNotNull())
        .select(
            "doc_id",
            "passage",
            (col("first") + col("from")).alias("first_word"),
            (col("first") + col("to") + 1).alias("end_word"),
            size(span_matches).alias("n_matched"),
        )
    )
