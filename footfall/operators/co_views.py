"""For each product, find the products most often viewed in the same session.

Enumerating a session's pairs is quadratic in its number of products, and a crawler or a shared
account can view the whole catalogue in one session. Pairs are therefore enumerated only for
ordinary sessions, up to a size limit. Larger (wide) sessions still count in full: products with
the same set of wide sessions form an equivalence class, classes are compared as bitmaps, and each
task emits only the top few co-viewed products per class. The result is exact.
"""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    bit_or,
    col,
    collect_list,
    desc,
    explode,
    expr,
    floor,
    greatest,
    least,
    lit,
    map_from_arrays,
    map_values,
    map_zip_with,
    pmod,
    sort_array,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from footfall.functions.events import is_event_type
from footfall.functions.urls import product_id
from footfall.operators.skew import (
    repeat_rows,
    skew_join,
    top_n_per_group,
    with_row_number,
)
from footfall.operators.timelines import Timelines, apply_per_user
from footfall.schemas import SESSION_KEY
from footfall.workspace import Scratch, materialize

_CLASSES_PER_BLOCK = 2_000


def co_viewed_products(
    events: DataFrame, count: int = 5, ordinary_size: int = 200
) -> DataFrame:
    """Return each product's top ``count`` co-views by shared sessions, with their Jaccard index.

    ``ordinary_size`` is the maximum number of products in a session whose pairs are enumerated. It
    affects only the running time.
    """
    viewed_product = when(is_event_type("page_view"), product_id())
    views = apply_per_user(
        events.withColumn("product", viewed_product), _get_session_products
    )
    views = materialize(views.select(struct(*SESSION_KEY).alias("session"), "product"))
    session_sizes = views.groupBy("session").agg(F.count("*").alias("size"))
    wide_sessions = materialize(session_sizes.where(col("size") > ordinary_size))
    if wide_sessions.isEmpty():
        top_pairs = _get_top_pairs(_explode_product_pairs(views), count)
    else:
        bitmaps = _build_bitmaps(views, wide_sessions)
        ordinary_pairs = _explode_product_pairs(
            skew_join(views, wide_sessions, ["session"], "left_anti")
        )
        # A pair with no ordinary sessions can only qualify if it is a top pair by wide sessions.
        pairs = _add_wide_session_counts(ordinary_pairs, bitmaps).union(
            _get_top_wide_session_pairs(bitmaps, count)
        )
        top_pairs = _get_top_pairs(
            pairs.groupBy("product", "other").agg(F.max("shared").alias("shared")),
            count,
        )

    totals = views.groupBy("product").agg(F.count("*").alias("sessions"))
    union_size = col("sessions") + col("other_sessions") - col("shared")
    top_pairs = skew_join(
        top_pairs.join(totals, "product"),
        totals.toDF("other", "other_sessions"),
        ["other"],
    )
    return top_pairs.select(
        col("product").alias("product_id"),
        col("rank").alias("pair_rank"),
        col("other").alias("other_product_id"),
        col("shared").alias("shared_sessions"),
        (col("shared") / union_size).alias("jaccard"),
    )


def _get_session_products(users: Timelines) -> DataFrame:
    return users.with_session().select(*SESSION_KEY, "product").dropna().distinct()


def _explode_product_pairs(views: DataFrame) -> DataFrame:
    return (
        views.groupBy("session")
        .agg(collect_list("product").alias("products"))
        .withColumn("product", explode("products"))
        .select("product", explode("products").alias("other"))
        .where(col("product") != col("other"))
        .groupBy("product", "other")
        .agg(F.count("*").alias("shared"))
    )


def _get_top_pairs(pairs: DataFrame, count: int) -> DataFrame:
    return top_n_per_group(pairs, "rank", ["product"], [desc("shared"), "other"], count)


def _build_bitmaps(views: DataFrame, wide_sessions: DataFrame) -> DataFrame:
    """Encode each product's wide sessions as a sparse bitmap.

    ``words`` holds the indices of the non-zero 64-bit words and ``bits`` holds their values.
    """
    session_numbers = with_row_number(
        wide_sessions.select("session"), "number", [], ["session"]
    )
    bits = bit_or(expr("shiftleft(1L, int(number % 64))")).alias("bits")
    return materialize(
        skew_join(views, session_numbers, ["session"])
        .groupBy("product", floor(col("number") / 64).alias("words"))
        .agg(bits)
        .groupBy("product")
        .agg(sort_array(collect_list(struct("words", "bits"))).alias("set"))
        .select("product", "set.words", "set.bits")
    )


def _add_wide_session_counts(pairs: DataFrame, bitmaps: DataFrame) -> DataFrame:
    """Add the number of wide sessions each pair has in common to its ``shared`` count."""
    word_maps = bitmaps.select("product", map_from_arrays("words", "bits"))
    pairs = skew_join(pairs, word_maps.toDF("product", "own"), ["product"], "left")
    pairs = skew_join(pairs, word_maps.toDF("other", "theirs"), ["other"], "left")
    overlaps = map_zip_with("own", "theirs", lambda _, a, b: bit_count(a.bitwiseAND(b)))
    wide_count = aggregate(
        map_values(overlaps), lit(0), lambda acc, n: acc + zeroifnull(n)
    )
    return pairs.select(
        "product", "other", (col("shared") + zeroifnull(wide_count)).alias("shared")
    )


def _get_top_wide_session_pairs(bitmaps: DataFrame, count: int) -> DataFrame:
    """Return at least the top ``count`` pairs per product by number of shared wide sessions."""
    bitmap_key, limit = ["words", "bits"], count + 1
    # Ties are broken by smallest id, so only the first few products of a class are candidates.
    candidates = top_n_per_group(
        bitmaps, "rank", bitmap_key, ["product"], limit
    ).groupBy(*bitmap_key)
    classes, stats = Scratch(bitmaps.sparkSession).keep_measured(
        candidates.agg(
            F.min("product").alias("leader"), collect_list("product").alias("others")
        ),
        count=F.count("*"),
    )
    num_blocks = lit(stats["count"] // _CLASSES_PER_BLOCK + 1)
    bucketed = classes.withColumn("block", pmod(xxhash64("leader"), num_blocks) + 1)
    tile_key = [
        least("block", "facing").alias("low"),
        greatest("block", "facing").alias("high"),
    ]
    tiles = (
        repeat_rows(bucketed, "facing", num_blocks)
        .select("*", *tile_key)
        .groupBy("low", "high")
    )

    def compare_bitmaps(tile: pd.DataFrame) -> pd.DataFrame:
        rows = np.repeat(np.arange(len(tile)), tile["words"].map(len))
        words = np.unique(np.concatenate(tile["words"]), return_inverse=True)[1]
        bits = np.concatenate(tile["bits"])
        shared = np.zeros((len(tile),) * 2, np.int32)
        for chunk in range(words.max() // 16 + 1):
            packed = np.zeros((len(tile), 16), np.int64)
            in_chunk = words // 16 == chunk
            packed[rows[in_chunk], words[in_chunk] % 16] = bits[in_chunk]
            view_matrix = np.unpackbits(packed.view(np.uint8), axis=1).astype(
                np.float32
            )
            shared += (view_matrix @ view_matrix.T).astype(np.int32)
        others = tile["others"].explode().sort_values()
        class_indices = others.index.to_numpy()
        product_ids = others.to_numpy()
        results = []
        for class_id, counts in zip(tile["leader"], shared):
            top_indices = np.argsort(-counts[class_indices], kind="stable")[:limit]
            results += [
                (class_id, product_ids[i], counts[class_indices[i]])
                for i in top_indices
            ]
        return pd.DataFrame(results)

    tile_pairs = tiles.applyInPandas(
        compare_bitmaps, "product string, other string, shared long"
    )
    top_pairs = _get_top_pairs(tile_pairs.where("shared > 0").distinct(), limit)
    top_pairs = top_pairs.withColumnRenamed("product", "leader")
    members = skew_join(bitmaps, classes, bitmap_key).select("product", "leader")
    pairs = skew_join(members, top_pairs, ["leader"]).where(
        col("product") != col("other")
    )
    return pairs.select("product", "other", "shared")
