"""Near-duplicate embedding detection: list-decode to spherical-cap filters, join and verify.

Exact duplicates are collapsed into one weighted vector. Similar vectors match mostly the same
filters, so filters with the same minimum member are merged into one candidate bucket, or *cell*,
whose vectors are compared. A pair is counted only in the first cell it shares, so links are counted
without materializing the pairs. Oversized cells are compared in tiles of bounded size.

The *core* of an oversized cell is the vectors within half the threshold angle of its centroid. By
the triangle inequality they are all linked, so a dense cluster needs no pairwise comparison.
"""

import functools
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    exists,
    explode,
    forall,
    greatest,
    inline,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    size,
    sort_array,
    sqrt,
    struct,
    when,
    xxhash64,
    zeroifnull,
    zip_with,
)

from footfall.llm import arrays
from footfall.llm.corpus import ScratchSpace, deduplicate_by_key
from footfall.llm.linking import components, compute_spanning_edges, with_component_root
from footfall.llm.product_codes import CapFilters
from footfall.llm.tasks import map_batches, map_groups
from footfall.operators.skew import skew_join, with_group_totals

_FILTERS_SCHEMA = "node long, scope long, filters array<long>"
_MATCHES_SCHEMA = "node long, other long, partners long"
_UNIT_VECTORS_SCHEMA = "node long, copies long, cell long, unit array<double>"
_DECODE_BATCH_SIZE = 2_048
_ROUNDING_MARGIN = 1e-9


def find_near_duplicate_vectors(
    embeddings: DataFrame,
    cosine: float = 0.98,
    miss_rate: float = 1e-7,
    tile_size: int = 1024,
) -> DataFrame:
    """Return ``vec_id``, ``n_links``, ``component_id`` and ``kept`` for each vector.

    Vectors with the same ``label`` and dimension are linked if their cosine similarity, in double
    precision, is at least ``cosine``. The false negative rate is about ``miss_rate`` at that
    threshold and lower above it. A component's id is its minimum ``vec_id``, the only vector kept.

    A row has no links if its label is null, or its ``embedding`` is null, empty or zero or has a
    null or non-finite element. Exact duplicates are linked. Rows with a null id are dropped,
    duplicate ids resolve to the maximum vector, and other columns are ignored. Empty input returns
    no rows.
    """
    spark = embeddings.sparkSession
    vector = col("embedding").cast("array<double>").alias("vector")
    rows = embeddings.select(col("vec_id").cast("long"), "label", vector)
    rows = deduplicate_by_key(rows, "vec_id", "vector")
    valid_rows = rows.filter(
        col("label").isNotNull() & _is_finite_nonzero(col("vector"))
    )
    with ScratchSpace(spark) as scratch:
        distinct, metrics = scratch.keep_measured(
            valid_rows.groupBy("label", "vector").agg(
                F.min("vec_id").alias("node"), count("*").alias("copies")
            ),
            count=count("*"),
            dimension=F.max(size("vector")),
        )
        caps = CapFilters.design(
            metrics["dimension"] or 1, metrics["count"] or 1, cosine, miss_rate
        )
        scope = xxhash64("label", size("vector")).alias("scope")
        # The broadcast size depends on the dimension and is only logarithmic in the row count.
        decode = functools.partial(_decode, spark.sparkContext.broadcast(caps))
        postings = map_batches(
            distinct.select("node", scope, "vector"), decode, _FILTERS_SCHEMA
        )
        postings = postings.withColumn("filter", explode("filters"))
        postings = scratch.keep(
            postings.select("node", xxhash64("scope", "filter").alias("filter"))
        )

        cells = postings.groupBy("filter").agg(F.min("node"), count("*"))
        cells = cells.toDF("filter", "cell", "size").filter("size > 1")
        members = scratch.keep(
            skew_join(postings, cells, ["filter"]).select("node", "cell").distinct()
        )
        cores = _find_cores(distinct, members, cosine, tile_size, scratch)
        tiles = _build_tiles(
            distinct, members.join(cores.drop("partners"), "node", "left"), tile_size
        )
        tile_keys = ["cell", "low", "high"]
        matches = scratch.keep(
            map_groups(
                tiles,
                tile_keys,
                functools.partial(_verify_pairs, cosine),
                _MATCHES_SCHEMA,
            )
        )
        matches = matches.unionByName(cores.withColumnRenamed("core", "other"))
        neighbour_counts = matches.groupBy("node").agg(
            F.sum("partners").alias("partners")
        )
        n_links = (col("copies") - 1 + zeroifnull("partners")).alias("n_links")
        nodes = distinct.join(neighbour_counts, "node", "left").select(
            "label", "vector", "node", n_links
        )
        nodes = with_component_root(nodes, components(matches), "node", "component_id")
        component_id = coalesce("component_id", "vec_id")
        return ScratchSpace(spark).keep(
            skew_join(rows, nodes, ["label", "vector"], "left").select(
                "vec_id",
                zeroifnull("n_links").alias("n_links"),
                component_id.alias("component_id"),
                (component_id == col("vec_id")).alias("kept"),
            )
        )


def _is_finite_nonzero(vector: Column) -> Column:
    is_finite = forall(vector, lambda x: F.abs(x) < float("inf"))
    return is_finite & exists(vector, lambda x: x != 0)


def _to_scaled_matrix(vectors: pa.Array) -> np.ndarray:
    """Stack equal-length vectors, scaled by powers of two so that squaring cannot overflow."""
    matrix = vectors.flatten().to_numpy().reshape(len(vectors), -1)
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def _decode(caps: Broadcast, batch: pa.RecordBatch) -> Iterator[list]:
    lengths = pc.list_value_length(batch["vector"]).to_numpy()
    for length in np.unique(lengths):
        same_length_rows = batch.filter(lengths == length)
        for start in range(0, same_length_rows.num_rows, _DECODE_BATCH_SIZE):
            chunk = same_length_rows.slice(start, _DECODE_BATCH_SIZE)
            matrix = _to_scaled_matrix(chunk["vector"])
            filters, offsets = caps.value.decode(
                matrix / np.linalg.norm(matrix, axis=1)[:, None]
            )
            yield [
                chunk["node"],
                chunk["scope"],
                pa.ListArray.from_arrays(offsets, filters),
            ]


def _find_cores(
    vectors: DataFrame,
    members: DataFrame,
    cosine: float,
    tile_size: int,
    scratch: ScratchSpace,
) -> DataFrame:
    """Return each core ``node``, its ``core`` id (the minimum node) and the other members' weight.

    A vector can only be in the core of its largest cell, so no link is counted twice.
    """
    oversized_cells = members.groupBy("cell").count().filter(col("count") > tile_size)
    largest_cell = F.max(struct("count", "cell"))["cell"].alias("cell")
    assignments = (
        skew_join(members, oversized_cells, ["cell"]).groupBy("node").agg(largest_cell)
    )
    candidates = vectors.join(assignments, "node").select(
        "node", "copies", "cell", "vector"
    )
    candidates = scratch.keep(
        map_batches(candidates, _to_unit_vectors, _UNIT_VECTORS_SCHEMA)
    )
    centroids = (
        candidates.select("cell", posexplode("unit").alias("axis", "value"))
        .groupBy("cell", "axis")
        .agg(F.sum("value").alias("value"))
        .groupBy("cell")
        .agg(sort_array(collect_list(struct("axis", "value")))["value"].alias("centre"))
    )
    half_angle_cosine = math.sqrt((1 + cosine) / 2) + _ROUNDING_MARGIN
    centroids = centroids.withColumn(
        "height", half_angle_cosine * sqrt(_dot("centre", "centre"))
    )
    core_members = skew_join(candidates, centroids, ["cell"]).filter(
        _dot("unit", "centre") > col("height")
    )
    # Floating-point sums are order-dependent, so materialize core membership once.
    core_members = scratch.keep(core_members.select("node", "copies", "cell"))
    cores = with_group_totals(
        core_members, ["cell"], core=F.min("node"), weight=F.sum("copies")
    )
    neighbour_count = (col("weight") - col("copies")).alias("partners")
    return scratch.keep(cores.select("node", "core", neighbour_count))


def _to_unit_vectors(batch: pa.RecordBatch) -> Iterator[list]:
    values = batch["vector"].flatten().to_numpy()
    lengths = pc.list_value_length(batch["vector"]).to_numpy()
    offsets = arrays.counts_to_offsets(lengths)
    values = values / np.repeat(
        np.maximum.reduceat(np.abs(values), offsets[:-1]), lengths
    )
    values /= np.repeat(np.sqrt(np.add.reduceat(values**2, offsets[:-1])), lengths)
    yield [*batch.columns[:-1], pa.ListArray.from_arrays(offsets, values)]


def _dot(one: str, other: str) -> Column:
    return aggregate(
        zip_with(one, other, lambda x, y: x * y), lit(0.0), lambda acc, x: acc + x
    )


def _build_tiles(vectors: DataFrame, members: DataFrame, tile_size: int) -> DataFrame:
    """Replicate each vector to its cells, once per block it must be compared with.

    Members of a cell's largest core fill its last blocks and are compared only with the ``loose``
    blocks, which hold the remaining members.
    """
    largest_core = F.max(when(col("core").isNotNull(), struct("count", "core")))
    block_counts = (
        members.groupBy("cell", "core")
        .count()
        .groupBy("cell")
        .agg(
            largest_core["core"].alias("main"),
            ceil(zeroifnull(largest_core["count"]) / tile_size).alias("tight"),
            ceil(
                (F.sum("count") - zeroifnull(largest_core["count"])) / tile_size
            ).alias("loose"),
        )
        .filter("loose > 0")
    )
    in_largest_core = col("core") == col("main")
    node_hash = xxhash64("node")
    n_loose, n_tight = col("loose"), col("tight")
    assignment = struct(
        "cell",
        when(in_largest_core, n_loose + pmod(node_hash, n_tight))
        .otherwise(pmod(node_hash, n_loose))
        .alias("block"),
        when(in_largest_core, n_loose).otherwise(n_loose + n_tight).alias("faced"),
    )
    assignments = skew_join(members, block_counts, ["cell"]).groupBy("node")
    assignments = assignments.agg(
        collect_list(assignment).alias("seats"), F.min("core").alias("core")
    )
    core = coalesce("core", "node").alias("core")
    cells = col("seats.cell").alias("cells")
    return (
        vectors.join(assignments, "node")
        .select("node", "copies", "vector", core, cells, inline("seats"))
        .withColumn("facing", explode(sequence(lit(0), col("faced") - 1)))
        .withColumns(
            {"low": least("block", "facing"), "high": greatest("block", "facing")}
        )
        .drop("faced", "facing")
    )


def _verify_pairs(cosine: float, tile: pa.RecordBatch) -> Iterator[list]:
    """Yield each node with links counted in this tile, its local root and its weighted degree."""
    matrix = _to_scaled_matrix(tile["vector"])
    norms = np.linalg.norm(matrix, axis=1)
    adjacency = matrix @ matrix.T / np.outer(norms, norms) >= cosine
    core_ids = tile["core"].to_numpy()
    adjacency &= core_ids[:, None] != core_ids
    if not adjacency.any():
        return
    if tile["low"][0] != tile["high"][0]:
        block_ids = tile["block"].to_numpy()
        adjacency &= block_ids[:, None] != block_ids
    adjacency &= ~_shares_earlier_cell(tile)
    nodes = tile["node"].to_numpy()
    neighbour_counts = adjacency @ tile["copies"].to_numpy()
    members, roots = compute_spanning_edges(*np.nonzero(np.triu(adjacency)))
    root_nodes = nodes.copy()
    root_nodes[members] = nodes[roots]
    yield [
        column[neighbour_counts > 0] for column in (nodes, root_nodes, neighbour_counts)
    ]


def _shares_earlier_cell(tile: pa.RecordBatch) -> np.ndarray:
    """Return a mask of the pairs that also share a cell with a lower id than this tile's."""
    cells = tile["cells"].flatten().to_numpy()
    rows = arrays.parent_indices(
        arrays.counts_to_offsets(pc.list_value_length(tile["cells"]).to_numpy())
    )
    is_earlier = cells < tile["cell"][0].as_py()
    cell_ids, columns = np.unique(cells[is_earlier], return_inverse=True)
    membership = np.zeros((tile.num_rows, len(cell_ids)), np.float32)
    membership[rows[is_earlier], columns] = 1
    return membership @ membership.T > 0
