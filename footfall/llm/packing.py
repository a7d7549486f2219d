"""Pack documents into fixed-length training sequences and report a bound on the optimality gap.

Pieces are hashed into partitions of bounded size, and each is packed by best-fit decreasing. A
lower bound from dual-feasible functions (Fekete and Schepers, "New classes of fast lower bounds
for bin packing problems", 2001) then either proves that a partition's packing is optimal or leaves
a gap. Partitions with gaps are paired, and the documents in their underfilled sequences are pooled
and repacked.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    lit,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from footfall.llm.arrays import (
    to_binary_array,
    counts_to_offsets,
    parent_indices,
    concat_ranges,
    find_run_offsets,
)
from footfall.llm.corpus import get_texts_by_id
from footfall.llm.tasks import map_groups, map_texts
from footfall.llm.tokenizing import CHUNK_BYTES, Tokenizer
from footfall.workspace import Scratch, Snapshots

_PIECES_SCHEMA = "doc_id long, piece int, start long, length long, ids binary"
_PACKED_SCHEMA = (
    "doc_id long, piece int, length long, sequence_id long, offset long, "
    "partition long, partition_sequences long, partition_bound long"
)
_PLACEMENT_COLUMNS = (
    "sequence_id",
    "offset",
    "partition",
    "partition_sequences",
    "partition_bound",
)
_ROUNDING_STEPS = range(1, 21)


def split_documents(
    documents: DataFrame, tokenizer: Tokenizer, capacity: int, end_id: int
) -> DataFrame:
    """Tokenize each document, append ``end_id`` and split into pieces of at most ``capacity`` ids.

    Only longer documents are split, and only the first piece may be short. The output columns are
    ``doc_id``, ``piece`` (from 0), ``start``, ``length`` and ``ids`` (little-endian, 32 bits each).
    A null or empty text yields only ``end_id``. Rows with a null id are dropped, duplicate ids
    resolve to the maximum text, and other columns are ignored.
    """

    def split_batch(batch: pa.RecordBatch) -> Iterator[list]:
        token_ids, offsets = tokenizer.encode(batch["text"], end_id)
        sizes = np.diff(offsets)
        piece_counts = -(-sizes // capacity)
        doc_indices = parent_indices(counts_to_offsets(piece_counts))
        piece_indices = concat_ranges(0, piece_counts)
        end = (
            sizes[doc_indices]
            - (piece_counts[doc_indices] - 1 - piece_indices) * capacity
        )
        start = np.maximum(end - capacity, 0)
        token_bytes = to_binary_array(token_ids, counts_to_offsets(end - start))
        yield [
            batch["doc_id"].take(doc_indices),
            piece_indices,
            start,
            end - start,
            token_bytes,
        ]

    return map_texts(
        get_texts_by_id(documents), split_batch, _PIECES_SCHEMA, CHUNK_BYTES
    )


def pack(
    pieces: DataFrame,
    capacity: int,
    partition_pieces: int = 50_000,
    max_repack_rounds: int = 3,
) -> DataFrame:
    """Assign each piece a ``sequence_id`` and a contiguous ``offset`` within that sequence.

    ``pieces`` must be unique on (``doc_id``, ``piece``) with a ``length`` from 1 to ``capacity``.
    Other columns are preserved unless the output replaces them. The output also includes each
    piece's ``partition``, that partition's sequence count (``partition_sequences``) and a lower
    bound on that count (``partition_bound``). A partition with a gap between the two is repacked
    with up to ``max_repack_rounds`` others; repacking never adds a sequence. Length ties are broken
    by id, so the result does not depend on row order. Empty input returns no rows.
    """
    spark = pieces.sparkSession
    has_invalid_length = ~coalesce(col("length").between(1, capacity), lit(False))
    pieces, metrics = Scratch(spark).keep_measured(
        pieces.drop(*_PLACEMENT_COLUMNS),
        count=count("*"),
        misfits=count_if(has_invalid_length),
    )
    if metrics["misfits"]:
        raise ValueError(
            f"{metrics['misfits']} pieces have no length from 1 to {capacity}"
        )
    n_partitions = max(1, -(-metrics["count"] // partition_pieces))
    partition = pmod(xxhash64("doc_id", "piece"), lit(n_partitions)).alias("partition")
    partitioned = pieces.select("doc_id", "piece", "length", partition)
    packed = map_groups(
        partitioned,
        ["partition"],
        lambda batch: _pack_partition(batch, capacity),
        _PACKED_SCHEMA,
    )

    has_gap = col("partition_sequences") > col("partition_bound")
    snapshots = Snapshots(spark)
    packed, metrics = snapshots.advance(packed, gaps=count_if(has_gap))
    for round_index in range(min(max_repack_rounds, (n_partitions - 1).bit_length())):
        if not metrics["gaps"]:
            break
        # Pair partitions whose ids differ in one bit, using a different bit each round.
        paired = packed.filter(has_gap).withColumn(
            "pair", col("partition").bitwiseOR(1 << round_index)
        )
        repacked = map_groups(
            paired,
            ["pair"],
            lambda batch: _repack_partition_pair(batch, capacity),
            _PACKED_SCHEMA,
        )
        packed, metrics = snapshots.advance(
            packed.filter(~has_gap).unionByName(repacked), gaps=count_if(has_gap)
        )
    return pieces.join(packed.drop("length"), ["doc_id", "piece"])


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Build the training rows: ``sequence_id``, its token ``ids`` and its piece ``offsets``."""
    parts = sort_array(collect_list(struct("offset", "ids"))).alias("parts")
    token_ids = aggregate("parts.ids", lit(b""), lambda acc, x: concat(acc, x))
    sequences = packed.groupBy("sequence_id").agg(parts)
    return sequences.select(
        "sequence_id", token_ids.alias("ids"), col("parts.offset").alias("offsets")
    )


def best_fit_decreasing(lengths: np.ndarray, capacity: int) -> np.ndarray:
    """Return each item's bin, placing items longest first into the fullest bin they fit."""
    bins, n_bins = np.empty(len(lengths), np.int64), 0
    bins_by_free_space: dict[int, list[int]] = {}
    free_space_mask = 0  # Bit r is set while some bin has exactly r capacity remaining.
    order = np.argsort(-lengths, kind="stable")
    for item, length in zip(order.tolist(), lengths[order].tolist()):
        if fit_mask := free_space_mask >> length:
            free_space = length + (fit_mask & -fit_mask).bit_length() - 1
            bin_id = bins_by_free_space[free_space].pop()
            if not bins_by_free_space[free_space]:
                free_space_mask ^= 1 << free_space
        else:
            free_space = capacity
            bin_id = n_bins
            n_bins = n_bins + 1
        bins[item] = bin_id
        bins_by_free_space.setdefault(free_space - length, []).append(bin_id)
        free_space_mask |= 1 << (free_space - length)
    return bins


def lower_bound(lengths: np.ndarray, capacity: int) -> int:
    """Return a lower bound on the number of bins needed to pack the items.

    A dual-feasible function transforms sizes so that any items that fit in a bin still do, so the
    transformed total is also a bound. The functions used here drop items below a threshold, count
    items that leave less than the threshold free as a full bin, and round the rest to whole steps.
    """
    sizes, counts = np.unique(lengths, return_counts=True)
    thresholds = np.concatenate([[0], sizes, capacity - sizes + 1])
    thresholds = thresholds[2 * thresholds <= capacity + 1]
    small_end = np.searchsorted(sizes, thresholds)
    large_start = np.searchsorted(sizes, capacity - thresholds, "right")
    n_large = counts.sum() - counts_to_offsets(counts)[large_start]

    def compute_bound(weights: np.ndarray, bin_capacity: int) -> int:
        prefix_sums = counts_to_offsets(weights * counts)
        return int(
            (
                n_large
                - (prefix_sums[small_end] - prefix_sums[large_start]) // bin_capacity
            ).max()
        )

    def compute_rounded_bound(steps: int) -> int:
        quotient, remainder = np.divmod(sizes * (steps + 1), capacity)
        return compute_bound(
            np.where(remainder == 0, sizes * steps, quotient * capacity),
            steps * capacity,
        )

    return max(
        compute_bound(sizes, capacity), *map(compute_rounded_bound, _ROUNDING_STEPS)
    )


def _pack_partition(batch: pa.RecordBatch, capacity: int) -> Iterator[list]:
    batch = _sort_by_id(batch)
    bins = best_fit_decreasing(batch["length"].to_numpy(), capacity)
    yield _build_packed_columns(batch, bins, batch["partition"][0].as_py(), capacity)


def _repack_partition_pair(batch: pa.RecordBatch, capacity: int) -> Iterator[list]:
    """Repack two partitions' underfilled sequences together, then redistribute all sequences."""
    batch = _sort_by_id(batch)
    lengths = batch["length"].to_numpy()
    bins = _renumber_bins(batch["sequence_id"].to_numpy())
    is_underfilled = np.bincount(bins, lengths) < capacity
    needs_repack = is_underfilled[bins]
    repacked = best_fit_decreasing(lengths[needs_repack], capacity)
    if repacked.max(initial=0) + 1 < is_underfilled.sum():
        bins[needs_repack] = repacked + len(is_underfilled)
    partitions = np.unique(batch["partition"].to_numpy()).tolist()
    assignments = _renumber_bins(bins) % len(partitions)
    for index, partition in enumerate(partitions):
        yield _build_packed_columns(
            batch.filter(assignments == index),
            bins[assignments == index],
            partition,
            capacity,
        )


def _build_packed_columns(
    batch: pa.RecordBatch, bins: np.ndarray, partition: int, capacity: int
) -> list:
    order = np.argsort(bins, kind="stable")
    batch, bins = batch.take(order), _renumber_bins(bins[order])
    lengths = batch["length"].to_numpy()
    prefix_sums = counts_to_offsets(lengths)
    offsets = prefix_sums[:-1] - prefix_sums[find_run_offsets(bins)[bins]]
    partition_stats = (partition, bins[-1] + 1, lower_bound(lengths, capacity))
    piece_columns = [
        batch["doc_id"],
        batch["piece"],
        lengths,
        (partition << 32) + bins,
        offsets,
    ]
    return piece_columns + [np.full(len(bins), value) for value in partition_stats]


def _sort_by_id(batch: pa.RecordBatch) -> pa.RecordBatch:
    return batch.sort_by([("doc_id", "ascending"), ("piece", "ascending")])


def _renumber_bins(bins: np.ndarray) -> np.ndarray:
    return np.unique(bins, return_inverse=True)[1]
