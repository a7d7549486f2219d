"""Exact substring deduplication with a sharded suffix array.

A *window* is the first ``min_bytes`` of a suffix, and is a duplicate if an equal one starts
earlier. Only suffixes with equal windows need to be in the same suffix array, so suffixes are
partitioned by the *anchor* of their window: its minimizer, or the minimum hash over its shorter
substrings (Roberts et al., "Reducing storage requirements for biological sequence comparison",
2004). Consecutive windows usually share an anchor and are shuffled together as one text *fragment*.

1. Count anchors. A window whose anchor occurs only once in the corpus is unique.
2. Shuffle the remaining fragments by anchor, deduplicating them to the earliest occurrence.
3. In each shard, sort the suffixes with the difference-cover algorithm and compare adjacent ones
   to find the first occurrence of each distinct window.
4. Remove every candidate window that is not a first occurrence from its document.

Hashes are used only for partitioning. Equality is always checked on the bytes.
"""

import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    explode,
    lit,
    sequence,
    struct,
    substring,
    xxhash64,
)

from footfall.llm import arrays
from footfall.llm.corpus import ScratchSpace, get_texts_by_id
from footfall.llm.difference_cover import build_suffix_array
from footfall.llm.tasks import map_texts, map_whole_groups
from footfall.operators.skew import skew_join

_RUNS_SCHEMA = "doc_id long, start int, windows int"
_CLEANED_SCHEMA = "doc_id long, n_bytes long, removed array<struct<start: long, end: long>>, kept binary"
_ANCHOR_BYTES = 32
_POSITION_BITS = 20
_SCAN_BYTES = 1 << 15
_COUNTING_BYTES = 1 << 23
_SORT_BYTES = 1 << 16


def remove_repeated_spans(
    documents: DataFrame, min_bytes: int = 100, anchor_fragments: int = 10_000
) -> DataFrame:
    """Remove every byte covered by a substring of ``min_bytes`` that also occurs earlier.

    Texts are compared as UTF-8 bytes, and occurrences are ordered by document id, then offset.
    Matches may overlap, never cross documents, and are evaluated on the original input. The result
    has ``doc_id``, ``n_bytes``, the maximal ``removed`` spans and the ``kept`` bytes, which may end
    mid-character. An anchor with more than ``anchor_fragments`` distinct fragments is split across
    all shards, which bounds task memory without changing the result.

    Null texts are treated as empty, texts shorter than ``min_bytes`` are kept even if duplicated,
    and long texts are searched in full. Rows with a null id are dropped, duplicate ids resolve to
    the maximum text, and other columns are ignored. Empty input returns no rows.
    """
    if min_bytes < 8:
        raise ValueError("min_bytes must be at least 8")
    spark = documents.sparkSession
    texts = get_texts_by_id(documents).withColumn("text", col("text").cast("binary"))
    with ScratchSpace(spark) as scratch:
        shared_fragments = scratch.keep(_find_shared_fragments(texts, min_bytes))
        extract_fn = functools.partial(_extract_excerpts, min_bytes)
        affected_docs = texts.join(_group_runs_by_document(shared_fragments), "doc_id")
        excerpts = scratch.keep(
            map_texts(affected_docs, extract_fn, f"{_RUNS_SCHEMA}, text binary")
        )

        emit_fn = functools.partial(_emit_fragments, min_bytes)
        fragments = map_texts(
            excerpts, emit_fn, f"anchor long, {_RUNS_SCHEMA}, text binary"
        )
        fragments = scratch.keep(_get_earliest_fragments(fragments))
        fragments = _split_skewed_anchors(
            fragments, min_bytes, anchor_fragments, scratch
        )
        find_first_fn = functools.partial(_find_first_occurrences, min_bytes)
        first_runs = map_whole_groups(
            fragments, ["anchor"], find_first_fn, _RUNS_SCHEMA
        )

        candidates = excerpts.drop("text").withColumn("first", lit(False))
        runs = _group_runs_by_document(
            candidates.unionByName(first_runs.withColumn("first", lit(True)))
        )
        runs = ScratchSpace(spark).keep(runs)
    remove_fn = functools.partial(_remove_spans, min_bytes)
    return map_texts(texts.join(runs, "doc_id", "left"), remove_fn, _CLEANED_SCHEMA)


def _find_shared_fragments(texts: DataFrame, min_bytes: int) -> DataFrame:
    """Return the positions of the fragments whose anchor occurs more than once.

    An anchor that repeats within a batch is already known to be shared. One of its fragments stays
    unsalted so that other batches can match it. The rest get a distinct salt (``lane``), which
    prevents skew from common passages.
    """

    def emit_salted_anchors(batch: pa.RecordBatch) -> Iterator[list]:
        data, offsets = arrays.flatten_bytes(batch["text"])
        anchor, row, start, n_windows = _split_into_fragments(data, offsets, min_bytes)
        _, first_indices, inverse, counts = np.unique(anchor, True, True, True)
        salt = np.arange(1, len(anchor) + 1)
        salt[first_indices] = 0
        yield [
            anchor,
            salt,
            counts[inverse] > 1,
            batch["doc_id"].take(row),
            start,
            n_windows,
        ]

    schema = f"anchor long, lane int, repeats boolean, {_RUNS_SCHEMA}"
    is_shared = count("*").over(Window.partitionBy("anchor", "lane")) > 1
    # Salts depend on batch contents, so sort to give a retried task the same batches.
    texts = texts.sortWithinPartitions("doc_id")
    anchors = map_texts(texts, emit_salted_anchors, schema, _COUNTING_BYTES).withColumn(
        "company", is_shared
    )
    return anchors.filter("repeats or company").select("doc_id", "start", "windows")


def _group_runs_by_document(runs: DataFrame) -> DataFrame:
    run = struct(*runs.drop("doc_id").columns)
    return (
        runs.repartition("doc_id")
        .groupBy("doc_id")
        .agg(collect_list(run).alias("runs"))
    )


def _get_earliest_fragments(fragments: DataFrame) -> DataFrame:
    earliest = F.min(struct("doc_id", "start", "windows")).alias("place")
    return (
        fragments.groupBy("anchor", "text")
        .agg(earliest)
        .select("anchor", "place.*", "text")
    )


def _split_skewed_anchors(
    fragments: DataFrame, min_bytes: int, max_fragments: int, scratch: ScratchSpace
) -> DataFrame:
    """Explode the fragments of skewed anchors into single windows, each keyed by its own hash."""
    hot_keys = scratch.lookup(
        fragments.groupBy("anchor").count().filter(col("count") > max_fragments)
    )
    window = substring("text", col("step") + 1, min_bytes)
    exploded = (
        skew_join(fragments, hot_keys, ["anchor"], "left_semi")
        .withColumn("step", explode(sequence(lit(0), col("windows") - 1)))
        .withColumns(
            {"text": window, "start": col("start") + col("step"), "windows": lit(1)}
        )
        .withColumn("anchor", xxhash64("text"))
    )
    return skew_join(fragments, hot_keys, ["anchor"], "left_anti").unionByName(
        _get_earliest_fragments(exploded)
    )


def _split_into_fragments(
    data: np.ndarray, offsets: np.ndarray, min_bytes: int
) -> tuple[np.ndarray, ...]:
    """Return each fragment's anchor, row index, start offset within the row and window count."""
    starts = [np.zeros(1, np.int64)]
    anchors = [np.zeros(1, np.uint64)]
    for chunk_start in range(0, len(data) - min_bytes + 1, _SCAN_BYTES):
        # Overlap by one window to detect whether the chunk's first window starts a new fragment.
        scan_start = max(chunk_start - 1, 0)
        chunk = data[scan_start : chunk_start + _SCAN_BYTES + min_bytes - 1]
        changes, hashes = _find_anchor_changes(chunk, min_bytes)
        starts.append(scan_start + changes[chunk_start - scan_start :])
        anchors.append(hashes[chunk_start - scan_start :])
    changes = np.concatenate(starts)
    anchors = np.concatenate(anchors).view(np.int64)
    splits = np.sort(np.concatenate([changes, offsets]), kind="stable")
    row = (
        np.minimum(np.searchsorted(offsets, splits[:-1], "right"), len(offsets) - 1) - 1
    )
    n_windows = np.minimum(splits[1:], offsets[row + 1] - min_bytes + 1) - splits[:-1]
    start = splits[:-1][n_windows > 0]
    row = row[n_windows > 0]
    n_windows = n_windows[n_windows > 0]
    return (
        anchors[np.searchsorted(changes, start, "right") - 1],
        row,
        start - offsets[row],
        n_windows,
    )


def _find_anchor_changes(
    data: np.ndarray, min_bytes: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the window indices where the anchor position changes, and the new anchor hashes."""
    hashes = arrays.sliding_uint64(data)[:-7] * arrays.GOLDEN_RATIO_64
    kmer_size = 8
    while 2 * kmer_size <= min(_ANCHOR_BYTES, min_bytes // 2):
        left = hashes[:-kmer_size]
        right = hashes[kmer_size:]
        hashes = ((left ^ left >> np.uint64(29)) + right) * arrays.GOLDEN_RATIO_64
        kmer_size *= 2
    position_mask = np.uint64((1 << _POSITION_BITS) - 1)
    minimizers = hashes & ~position_mask | np.arange(len(hashes), dtype=np.uint64)
    width = 1
    kmers_per_window = min_bytes - kmer_size + 1
    while width < kmers_per_window:
        step = min(width, kmers_per_window - width)
        minimizers = np.minimum(minimizers[:-step], minimizers[step:])
        width = width + step
    changes = arrays.find_run_offsets(minimizers)[:-1]
    return changes, hashes[minimizers[changes] & position_mask]


def _extract_excerpts(min_bytes: int, batch: pa.RecordBatch) -> Iterator[list]:
    """Extract the text covered by each run of windows with shared anchors.

    Long runs are split, because a text of one repeated byte produces a fragment for every window.
    """
    data, offsets = arrays.flatten_bytes(batch["text"])
    starts, ends = _find_covered_runs(*_locate_runs(batch, offsets)[:2])
    n_chunks = -((starts - ends) // _SCAN_BYTES)
    starts = np.repeat(starts, n_chunks) + _SCAN_BYTES * arrays.concat_ranges(
        0, n_chunks
    )
    ends = np.minimum(np.repeat(ends, n_chunks), starts + _SCAN_BYTES)
    row = np.searchsorted(offsets, starts, "right") - 1
    text = _slice_bytes(data, starts, ends - starts + min_bytes - 1)
    yield [batch["doc_id"].take(row), starts - offsets[row], ends - starts, text]


def _emit_fragments(min_bytes: int, batch: pa.RecordBatch) -> Iterator[list]:
    data, offsets = arrays.flatten_bytes(batch["text"])
    anchor, row, start, n_windows = _split_into_fragments(data, offsets, min_bytes)
    text = _slice_bytes(data, offsets[row] + start, n_windows + min_bytes - 1)
    yield [
        anchor,
        batch["doc_id"].take(row),
        batch["start"].to_numpy()[row] + start,
        n_windows,
        text,
    ]


def _find_first_occurrences(min_bytes: int, shard: pa.RecordBatch) -> Iterator[list]:
    """Yield the runs of windows in the shard's fragments that are first occurrences."""
    # Each window of a fragment contains the anchor at a different offset, so they are all distinct.
    sizes = np.diff(arrays.find_run_offsets(shard["anchor"].to_numpy()))
    is_singleton = np.repeat(sizes == 1, sizes)
    yield shard.select(["doc_id", "start", "windows"]).filter(is_singleton).columns
    shard = shard.filter(~is_singleton)
    group_offsets = arrays.counts_to_offsets(sizes[sizes > 1])
    for start, end in arrays.chunk_ranges(
        arrays.flatten_bytes(shard["text"])[1][group_offsets], _SORT_BYTES
    ):
        fragments = shard.slice(
            group_offsets[start], group_offsets[end] - group_offsets[start]
        )
        fragments = fragments.sort_by([("doc_id", "ascending"), ("start", "ascending")])
        row, offset, n_windows = _sort_and_compare(
            *arrays.flatten_bytes(fragments["text"]), min_bytes
        )
        yield [
            fragments["doc_id"].take(row),
            fragments["start"].to_numpy()[row] + offset,
            n_windows,
        ]


def _sort_and_compare(data: np.ndarray, offsets: np.ndarray, min_bytes: int) -> tuple:
    """Return the fragment index, offset and length of each run of first-occurrence windows.

    The fragments must be sorted by position in the corpus.
    """
    n_windows = np.diff(offsets) - min_bytes + 1
    # A unique separator after each fragment stops matches from crossing fragment boundaries and
    # keeps the recursion shallow.
    separators = 257 + np.arange(len(n_windows))
    order = build_suffix_array(
        np.insert(data.astype(np.int64) + 1, offsets[1:], separators)
    )
    original_positions = np.full(len(order), -1)
    starts = arrays.concat_ranges(offsets[:-1], n_windows)
    original_positions[
        starts + arrays.parent_indices(arrays.counts_to_offsets(n_windows))
    ] = starts
    order = original_positions[order]
    order = order[order >= 0]
    prefixes = sliding_window_view(data, min_bytes)[order]
    is_group_start = np.concatenate(
        [[True], (prefixes[1:] != prefixes[:-1]).any(axis=1)]
    )
    is_first = np.zeros(len(data), bool)
    is_first[np.minimum.reduceat(order, np.flatnonzero(is_group_start))] = True
    starts, ends = arrays.find_true_runs(is_first, offsets)
    row = np.searchsorted(offsets, starts, "right") - 1
    return row, starts - offsets[row], ends - starts


def _remove_spans(min_bytes: int, batch: pa.RecordBatch) -> Iterator[list]:
    data, offsets = arrays.flatten_bytes(batch["text"])
    starts, ends, runs = _locate_runs(batch, offsets)
    # Swap the start and end of first-occurrence runs to subtract them from the coverage.
    is_first = runs.field("first").to_numpy(zero_copy_only=False)
    starts, ends = _find_covered_runs(
        np.where(is_first, ends, starts), np.where(is_first, starts, ends)
    )
    starts, ends = _find_covered_runs(starts, ends + min_bytes - 1)
    edges = np.concatenate([[0], np.column_stack([starts, ends]).ravel(), [len(data)]])
    is_removed = np.repeat(np.arange(len(edges) - 1) % 2 == 1, np.diff(edges))

    starts, ends = arrays.find_true_runs(is_removed, offsets)
    span_offsets = np.searchsorted(starts, offsets)
    doc_starts = offsets[arrays.parent_indices(span_offsets)]
    spans = pa.StructArray.from_arrays(
        [starts - doc_starts, ends - doc_starts], ["start", "end"]
    )
    kept_offsets = offsets - arrays.counts_to_offsets(ends - starts)[span_offsets]
    kept_bytes = arrays.to_binary_array(data[~is_removed], kept_offsets)
    yield [
        batch["doc_id"],
        np.diff(offsets),
        pa.ListArray.from_arrays(span_offsets, spans),
        kept_bytes,
    ]


def _locate_runs(batch: pa.RecordBatch, offsets: np.ndarray) -> tuple:
    """Return each run's start and end in the batch's byte buffer, and the flattened ``runs``."""
    runs = batch["runs"].flatten()
    counts = pc.list_value_length(batch["runs"]).fill_null(0).to_numpy()
    starts = np.repeat(offsets[:-1], counts) + runs.field("start").to_numpy()
    return starts, starts + runs.field("windows").to_numpy(), runs


def _find_covered_runs(
    starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the maximal ranges of positions where more intervals have started than ended."""
    starts, ends = np.sort(starts), np.sort(ends)
    edges = np.sort(np.concatenate([starts, ends]))
    is_covered = np.searchsorted(starts, edges, "right") > np.searchsorted(
        ends, edges, "right"
    )
    transitions = edges[np.diff(is_covered, prepend=False)]
    return transitions[::2], transitions[1::2]


def _slice_bytes(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> list[bytes]:
    content = data.tobytes()
    return [
        content[start:end]
        for start, end in zip(starts.tolist(), (starts + lengths).tolist())
    ]
