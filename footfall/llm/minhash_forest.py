"""Near-duplicate document detection using an LSH forest over MinHash signatures.

Each tree of the forest (Bawa, Condie and Ganesan, 2005) sorts the documents by a different rotation
of their signature. The longer the common prefix of two neighbours, the more similar they are. A
*branch* is the bucket of documents that share a prefix of the minimum depth, and there are enough
trees for every pair at the threshold to share a branch in one of them.

1. Documents with identical shingle sets are deduplicated to one representative.
2. Each tree is split into *regions* at the shallowest depth that meets the size limit, so sparse
   parts use short prefixes and dense ones long prefixes. Each document is first compared, on full
   shingle sets, within two of its regions. This connects a large near-duplicate cluster at a cost
   linear in its size, regardless of the number of trees.
3. If a branch has not been fully compared, the documents still outside its largest component are
   compared with the whole branch, in tiles. The optimizations therefore never lose a link.

Pages that share boilerplate can fill a branch without being near-duplicates. Counting each page's
exclusive shingles proves that most cannot be linked, so they are pruned before comparison.
"""

import functools
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    every,
    explode,
    expr,
    greatest,
    inline,
    least,
    lit,
    lpad,
    min_by,
    pmod,
    sequence,
    struct,
    substring,
    unhex,
    when,
    xxhash64,
)

from footfall.llm import arrays
from footfall.llm.corpus import ScratchSpace, get_texts_by_id
from footfall.llm.linking import (
    EDGES_SCHEMA,
    components,
    compute_spanning_edges,
    with_component_root,
)
from footfall.llm.tasks import map_batches, map_groups, map_texts
from footfall.operators.skew import skew_join

_SKETCHES_SCHEMA = "doc_id long, n_shingles long, digest binary, signature binary"
_PLACEMENTS_SCHEMA = "doc_id long, branch long, region long, cut boolean"
_POSTINGS_SCHEMA = "shingle long, doc_id long, root long"
_TREE_BYTES = 2
_MIN_DEPTH = 6
_MAX_DEPTH = 22
_WORD_BYTES = bytes(byte not in b" \t\n\v\f\r" for byte in range(256))
_MATRIX_CELLS = 1 << 22
_TILE_SHINGLES = 1 << 20


@dataclass(frozen=True)
class ForestConfig:
    """LSH forest settings, where ``percent`` is the Jaccard similarity threshold for shingle sets.

    A pair at the threshold shares no branch with probability at most ``miss_rate``, and a more
    similar pair far less often. The two sizes bound the work per task, not the result.
    """

    shingle_words: int = 5
    percent: int = 80
    miss_rate: float = 1e-6
    region_size: int = 32
    tile_size: int = 1024

    @property
    def trees(self) -> int:
        """The number of trees required to meet ``miss_rate``."""
        tree_miss_rate = 1 - (min(self.percent, 99) / 100) ** _MIN_DEPTH
        return max(4, math.ceil(math.log(self.miss_rate) / math.log(tree_miss_rate)))


def find_near_duplicates(
    documents: DataFrame, forest: ForestConfig = ForestConfig()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each document.

    Words are split on ASCII whitespace, and A-Z are lower-cased. A text with fewer words than a
    shingle yields one shingle. Every link is verified on the full sets of 64-bit shingle hashes. A
    component's id is its minimum ``doc_id``, the only document kept.

    A null or blank text has no shingles and no links; long texts are not truncated. Rows with a
    null id are dropped, duplicate ids resolve to the maximum text, and other columns are ignored.
    Empty input returns no rows.
    """
    spark = documents.sparkSession
    texts = get_texts_by_id(documents)
    with ScratchSpace(spark) as scratch:
        sketches = scratch.keep(
            map_texts(
                texts, functools.partial(_compute_sketches, forest), _SKETCHES_SCHEMA
            )
        )
        representatives = (
            sketches.groupBy("digest").agg(F.min("doc_id").alias("original")).dropna()
        )
        representatives = scratch.keep(representatives)
        distinct = sketches.join(
            representatives, sketches.doc_id == representatives.original, "left_semi"
        )
        placements = scratch.keep(_build_forest(distinct, forest))

        candidates = _select_initial_regions(placements).join(
            sketches.select("doc_id", "n_shingles"), "doc_id"
        )
        candidates = scratch.keep(candidates)
        roots = components(
            _compare_candidates(texts, _build_region_cells(candidates), forest, scratch)
        )
        unresolved = _find_unresolved_members(
            with_component_root(candidates, roots, "doc_id", "root"), scratch
        )
        if not unresolved.isEmpty():
            tiles = _build_tiles(
                _with_exclusive_shingles(unresolved, texts, forest, scratch),
                forest,
                scratch,
            )
            extra_edges = _compare_candidates(texts, tiles, forest, scratch)
            roots = components(extra_edges.union(roots.select("node", "root")))

        members = skew_join(sketches, representatives, ["digest"], "left")
        members = members.withColumn("original", coalesce("original", "doc_id"))
        clustered = with_component_root(members, roots, "original", "component_id")
        is_kept = (col("doc_id") == col("component_id")).alias("kept")
        return ScratchSpace(spark).keep(
            clustered.select("doc_id", "n_shingles", "component_id", is_kept)
        )


def compute_shingle_sets(
    texts: pa.Array, shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted, distinct shingle hashes of each text, and the per-text offsets."""
    data, text_offsets = arrays.flatten_bytes(texts)
    lowered = data.tobytes().lower()
    in_word = np.frombuffer(lowered.translate(_WORD_BYTES), bool)
    starts, ends = arrays.find_true_runs(in_word, text_offsets)
    word_hashes = arrays.hash_spans(np.frombuffer(lowered, np.uint8), starts, ends)
    counts = np.diff(np.searchsorted(starts, text_offsets))

    # Zero-pad short texts to one full shingle.
    padded_offsets = arrays.counts_to_offsets(np.maximum(counts, shingle_words))
    padded = np.zeros(padded_offsets[-1], np.uint64)
    padded[arrays.concat_ranges(padded_offsets[:-1], counts)] = word_hashes
    hashes = padded
    for shift in range(1, shingle_words):
        hashes = arrays.mix64(hashes[:-1]) + padded[shift:]
    counts = np.where(counts > 0, np.maximum(counts - shingle_words + 1, 1), 0)
    shingles = hashes[arrays.concat_ranges(padded_offsets[:-1], counts)]
    offsets = arrays.counts_to_offsets(counts)
    for start, end in zip(offsets.tolist(), offsets[1:].tolist()):
        shingles[start:end].sort()
    run_starts = arrays.find_run_offsets(shingles, arrays.parent_indices(offsets))[:-1]
    return shingles[run_starts], np.searchsorted(run_starts, offsets)


def _compute_sketches(forest: ForestConfig, batch: pa.RecordBatch) -> Iterator[list]:
    """Compute each shingle set's digest and MinHash signature (one byte per permutation)."""
    shingles, offsets = compute_shingle_sets(batch["text"], forest.shingle_words)
    sizes = np.diff(offsets)
    n_permutations = forest.trees * _MIN_DEPTH
    factors = (
        arrays.mix64(np.arange(1, n_permutations + 1, dtype=np.uint64)).astype(
            np.uint32
        )
        | 1
    )
    hashes32 = shingles.astype(np.uint32)
    starts = offsets[:-1][sizes > 0]
    min_hashes = np.stack(
        [np.minimum.reduceat(hashes32 * factor, starts) for factor in factors], axis=1
    )
    signatures = np.zeros((len(sizes), n_permutations), np.uint8)
    signatures[sizes > 0] = min_hashes.astype(np.uint8)
    digests = [
        xxhash.xxh3_128_digest(shingles[start:end]) if end > start else None
        for start, end in zip(offsets, offsets[1:])
    ]
    signature_column = arrays.to_binary_array(
        signatures.ravel(), n_permutations * np.arange(len(offsets))
    )
    yield [batch["doc_id"], sizes, digests, signature_column]


def _build_forest(sketches: DataFrame, forest: ForestConfig) -> DataFrame:
    """Sort all trees at once and assign a branch and region to each potential duplicate."""
    doubled_signature = concat("signature", "signature").alias("cycle")
    tree = explode(sequence(lit(0), lit(forest.trees - 1))).alias("tree")
    label = concat(
        unhex(lpad(F.hex("tree"), 2 * _TREE_BYTES, "0")),
        substring("cycle", col("tree") * _MIN_DEPTH + 1, _MAX_DEPTH),
    )
    leaves = sketches.select("doc_id", doubled_signature).select("*", tree)
    labels = leaves.select(label.alias("label"), "doc_id")
    sorted_labels = labels.repartitionByRange("label", "doc_id").sortWithinPartitions(
        "label", "doc_id"
    )
    return map_batches(
        sorted_labels, functools.partial(_assign_regions, forest), _PLACEMENTS_SCHEMA
    )


def _assign_regions(forest: ForestConfig, batch: pa.RecordBatch) -> Iterator[list]:
    """Split a batch of a sorted tree into regions, each identified by its minimum ``doc_id``.

    Regions with the same id in different trees are compared together, so a small near-duplicate
    cluster is fetched once rather than once per tree.
    """
    ids = batch["doc_id"].to_numpy()
    labels = arrays.flatten_bytes(batch["label"])[0].reshape(len(ids), -1)
    branch_ids = labels[:, : _TREE_BYTES + _MIN_DEPTH].copy().view(np.int64).ravel()
    branch_offsets = region_offsets = arrays.find_run_offsets(branch_ids)
    chunk_ids = (
        np.arange(len(ids)) // forest.region_size
    )  # Fallback split for identical labels.
    for symbols in [*labels.T[_TREE_BYTES + _MIN_DEPTH :], chunk_ids]:
        sizes = np.diff(region_offsets)
        if sizes.max() <= forest.region_size:
            break
        is_oversized = np.repeat(sizes > forest.region_size, sizes)
        region_offsets = np.union1d(
            region_offsets, arrays.find_run_offsets(np.where(is_oversized, symbols, 0))
        )

    is_split = np.diff(branch_offsets) > forest.region_size
    is_split[[0, -1]] = (
        True  # The first and last branches may continue in adjacent batches.
    )
    is_split = np.repeat(is_split, np.diff(branch_offsets))
    sizes = np.diff(region_offsets)
    region_ids = np.repeat(np.minimum.reduceat(ids, region_offsets[:-1]), sizes)
    is_singleton = np.repeat(sizes == 1, sizes)
    selected = is_split | ~is_singleton
    yield [
        ids[selected],
        branch_ids[selected],
        pa.array(region_ids[selected], mask=is_singleton[selected]),
        is_split[selected],
    ]


def _select_initial_regions(placements: DataFrame) -> DataFrame:
    """Collect each document's ``places`` (at most one per tree) and initial regions (``visits``).

    The region with the minimum id clusters neighbours around a few documents, and the region in
    an arbitrary branch connects those clusters.
    """
    arbitrary_region = min_by("region", when(col("region").isNotNull(), col("branch")))
    return placements.groupBy("doc_id").agg(
        collect_list(struct("branch", "region", "cut")).alias("places"),
        array_compact(array(F.min("region"), arbitrary_region)).alias("visits"),
    )


def _build_region_cells(candidates: DataFrame) -> DataFrame:
    """Build a cell per initial region from its minimum-id document and those that selected it."""
    assignments = candidates.select("doc_id", explode("visits").alias("cell")).filter(
        "doc_id != cell"
    )
    member_id = explode(array("doc_id", "cell")).alias("doc_id")
    return assignments.select(member_id, "cell", lit(True).alias("probe"))


def _find_unresolved_members(candidates: DataFrame, scratch: ScratchSpace) -> DataFrame:
    """Return the members of branches that may still contain a link between two components.

    A near-duplicate cluster fills a branch in every tree, so branches with the same minimum id are
    merged. This only adds candidates, and combines at most one branch per tree.
    """
    placements = candidates.select(
        "doc_id", "n_shingles", "root", "visits", inline("places")
    )
    was_compared = array_contains("visits", col("region")) | (
        col("region") == col("doc_id")
    )
    branches = placements.groupBy("branch").agg(
        F.min("doc_id").alias("merged"),
        (F.min("root") < F.max("root")).alias("divided"),
        every(~col("cut") & was_compared).alias("met"),
    )
    branches = scratch.lookup(
        branches.filter("divided and not met").select("branch", "merged")
    )
    members = skew_join(placements, branches, ["branch"])
    members = members.select(
        col("merged").alias("branch"), "doc_id", "n_shingles", "root"
    )
    return scratch.keep(members.distinct())


def _with_exclusive_shingles(
    members: DataFrame, texts: DataFrame, forest: ForestConfig, scratch: ScratchSpace
) -> DataFrame:
    """Add ``own``, a lower bound on a member's shingles found in no member of another component.

    It counts shingles unique to the member, and those shared by exactly its whole component.
    Both come from one aggregation, which avoids joining shingles back to their documents.
    """
    documents = scratch.lookup(members.select("doc_id", "root").distinct())
    postings = map_texts(
        texts.join(documents, "doc_id"),
        functools.partial(_emit_postings, forest),
        _POSTINGS_SCHEMA,
    )
    exclusive = scratch.keep(
        postings.groupBy("shingle")
        .agg(F.min("doc_id"), count("*"), F.min("root"), F.max("root"))
        .toDF("shingle", "doc_id", "count", "root", "last_root")
        .filter("root = last_root")
        .groupBy("root", "count", "doc_id")
        .agg(count("*").alias("own"))
    )
    component_sizes = documents.groupBy("root").count()
    shared_counts = skew_join(
        exclusive.filter("count > 1"), component_sizes, ["root", "count"]
    ).drop("doc_id")
    counts_by_doc = exclusive.filter("count = 1").unionByName(
        skew_join(documents, shared_counts, ["root"])
    )
    counts_by_doc = scratch.lookup(
        counts_by_doc.groupBy("doc_id").agg(F.sum("own").alias("own"))
    )
    return members.join(counts_by_doc, "doc_id", "left").fillna({"own": 0})


def _emit_postings(forest: ForestConfig, batch: pa.RecordBatch) -> Iterator[list]:
    shingles, offsets = compute_shingle_sets(batch["text"], forest.shingle_words)
    parent_rows = batch.select(["doc_id", "root"]).take(arrays.parent_indices(offsets))
    yield [shingles.view(np.int64), *parent_rows.columns]


def _build_tiles(
    members: DataFrame, forest: ForestConfig, scratch: ScratchSpace
) -> DataFrame:
    """Build cells that compare one endpoint of each possible remaining link with its whole branch.

    Exclusive shingles are in a pair's union but not its intersection. A member with too many
    therefore has no links, and the endpoint with fewer is *central*: it would still reach the
    threshold against a document with the same counts. Every new link also has an endpoint outside
    the largest component. Whichever of these two sets has less weight is the probe side. Both
    sides are hash-partitioned into blocks of bounded size, and a cell pairs one block from each.
    """
    size = col("n_shingles")
    n_exclusive = col("own")
    weight = greatest(size / _TILE_SHINGLES, lit(1 / forest.tile_size))
    members = members.filter(100 * (size - n_exclusive) >= forest.percent * size)
    is_central = 100 * (size - n_exclusive) >= forest.percent * (size + n_exclusive)
    branches = (
        members.groupBy("branch", "root")
        .agg(
            F.sum(weight).alias("weight"),
            F.sum(weight * is_central.cast("int")).alias("central"),
        )
        .groupBy("branch")
        .agg(
            F.max(struct("weight", "root"))["root"].alias("main"),
            ceil(F.sum("weight")).alias("blocks"),
            (F.sum("weight") - F.max("weight")).alias("outside"),
            F.sum("central").alias("central"),
        )
        .withColumn("probe_blocks", ceil(least("outside", "central")))
        .filter("probe_blocks > 0")
    )
    # Floating-point sums are order-dependent; materialize so both sides see the same block counts.
    members = skew_join(members, scratch.lookup(branches), ["branch"])

    def assign_cells(
        df: DataFrame, hash_col: str, replicate_col: str, probe: bool
    ) -> DataFrame:
        df = df.withColumn(hash_col, pmod(xxhash64("doc_id"), hash_col))
        df = df.withColumn(
            replicate_col, explode(sequence(lit(0), col(replicate_col) - 1))
        )
        cell = xxhash64("branch", "probe_blocks", "blocks").alias("cell")
        return df.select("doc_id", cell, lit(probe).alias("probe"))

    is_probe = when(expr("central < outside"), is_central).otherwise(
        expr("root != main")
    )
    probes = assign_cells(members.filter(is_probe), "probe_blocks", "blocks", True)
    return probes.union(assign_cells(members, "blocks", "probe_blocks", False))


def _compare_candidates(
    texts: DataFrame, cells: DataFrame, forest: ForestConfig, scratch: ScratchSpace
) -> DataFrame:
    """Return spanning edges that connect the similar documents in each cell."""
    assignments = (
        cells.repartition("doc_id")
        .groupBy("doc_id", "cell")
        .agg(F.max("probe").alias("probe"))
        .groupBy("doc_id")
        .agg(collect_list(struct("cell", "probe")).alias("seats"))
    )
    cell_texts = texts.join(scratch.lookup(assignments, 32 * F.size("seats")), "doc_id")
    cell_texts = cell_texts.select("doc_id", "text", inline("seats"))
    return scratch.keep(
        map_groups(
            cell_texts,
            ["cell"],
            functools.partial(_link_similar_documents, forest),
            EDGES_SCHEMA,
        )
    )


def _link_similar_documents(
    forest: ForestConfig, cell: pa.RecordBatch
) -> Iterator[list]:
    shingles, offsets = compute_shingle_sets(cell["text"], forest.shingle_words)
    probes = np.flatnonzero(cell["probe"].to_numpy(zero_copy_only=False))
    sizes = np.diff(offsets)
    ids = cell["doc_id"].to_numpy()
    intersection_sizes = _count_intersections(shingles, offsets, probes)
    union_sizes = sizes[probes, None] + sizes - intersection_sizes
    left, right = np.nonzero(100 * intersection_sizes >= forest.percent * union_sizes)
    yield compute_spanning_edges(ids[probes[left]], ids[right])


def _count_intersections(
    shingles: np.ndarray, offsets: np.ndarray, probes: np.ndarray
) -> np.ndarray:
    """Count the shingles that each of the ``probes`` shares with every other set."""
    order = np.argsort(shingles, kind="stable")
    doc_freqs = np.diff(arrays.find_run_offsets(shingles[order]))
    rows = arrays.parent_indices(offsets)[order][np.repeat(doc_freqs > 1, doc_freqs)]
    column_offsets = arrays.counts_to_offsets(doc_freqs[doc_freqs > 1])
    n_sets = len(offsets) - 1
    intersection_sizes = np.zeros((len(probes), n_sets), np.int64)
    chunk_width = _MATRIX_CELLS // n_sets
    for start in range(0, len(column_offsets) - 1, chunk_width):
        chunk_offsets = column_offsets[start : start + chunk_width + 1]
        matrix = np.zeros((n_sets, len(chunk_offsets) - 1), np.float32)
        matrix[
            rows[chunk_offsets[0] : chunk_offsets[-1]],
            arrays.parent_indices(chunk_offsets),
        ] = 1
        intersection_sizes += (matrix[probes] @ matrix.T).astype(np.int64)
    return intersection_sizes
