"""NumPy helpers for ragged arrays of many short sequences.

A ragged array is a flat array plus ``offsets``: sequence ``i`` spans ``offsets[i]:offsets[i + 1]``.
"""

import functools

import numpy as np
import pyarrow as pa
import regex

GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert sequence lengths to offsets."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the sequence that each element belongs to."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray | int, counts: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + count)`` for each start and count."""
    offsets = counts_to_offsets(counts)
    return np.repeat(starts - offsets[:-1], counts) + np.arange(offsets[-1])


def find_run_offsets(*columns: np.ndarray) -> np.ndarray:
    """Return the offsets of the runs in which all ``columns`` are constant."""
    is_boundary = np.ones(len(columns[0]) + 1, bool)
    is_boundary[1:-1] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return np.flatnonzero(is_boundary)


def find_true_runs(
    mask: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the starts and ends of runs of true values in ``mask``, split at ``offsets``."""
    continues = np.zeros(len(mask) + 1, bool)
    continues[1:-1] = mask[1:] & mask[:-1]
    continues[offsets] = False
    return (
        np.flatnonzero(mask & ~continues[:-1]),
        np.flatnonzero(mask & ~continues[1:]) + 1,
    )


def chunk_ranges(offsets: np.ndarray, chunk_size: int) -> list[tuple[int, int]]:
    """Group sequences into ranges that exceed ``chunk_size`` elements by at most one sequence."""
    boundaries = find_run_offsets(offsets[:-1] // chunk_size).tolist()
    return list(zip(boundaries, boundaries[1:]))


def flatten_bytes(values: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes and offsets of an Arrow string or binary array, treating nulls as empty."""
    values = values.cast(pa.large_binary()).fill_null(b"")
    if isinstance(values, pa.ChunkedArray):
        values = values.combine_chunks()
    _, offsets_buffer, data = values.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(values) + 1, 8 * values.offset
    )
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from the raw bytes of each sequence in ``values``."""
    byte_offsets = (offsets * values.itemsize).astype(np.int64)
    buffers = [
        None,
        pa.py_buffer(byte_offsets),
        pa.py_buffer(np.ascontiguousarray(values)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to 64-bit integers."""
    values = values ^ (values >> np.uint64(30))
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """Read a little-endian uint64 at every byte position, zero-padding past the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data), "<u8", padded, strides=(1,))


def hash_spans(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each span of ``values``. Spans must be non-empty."""
    starts = starts * values.itemsize
    ends = ends * values.itemsize
    n_chunks = (ends - starts + 7) >> 3
    offsets = counts_to_offsets(n_chunks)
    positions = np.repeat(starts - 8 * offsets[:-1], n_chunks) + np.arange(
        0, 8 * offsets[-1], 8
    )
    remaining = np.repeat(ends, n_chunks) - positions
    chunks = (
        sliding_uint64(values.view(np.uint8))[positions]
        & _LOW_BYTE_MASKS[np.minimum(remaining, 8)]
    )
    prefix_sums = np.cumsum(
        mix64(chunks + remaining.view(np.uint64) * GOLDEN_RATIO_64)
    )[offsets[1:] - 1]
    return np.diff(prefix_sums, prepend=np.uint64(0))


def to_lowercase_code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the code points and offsets of the texts, lowercased and space-padded on both ends."""
    padded = [f" {(text or '').lower()} " for text in texts.to_pylist()]
    code_points = np.frombuffer("".join(padded).encode("utf-32-le"), "<u4")
    return code_points, counts_to_offsets([len(text) for text in padded])


@functools.cache
def character_class(members: str) -> np.ndarray:
    """Build a boolean lookup table of the code points that match the regex ``[members]``."""
    code_points = np.arange(0x110000, dtype="<u4")
    table = np.zeros(len(code_points), bool)
    all_chars = code_points.tobytes().decode("utf-32-le", "surrogatepass")
    for match in regex.finditer(f"[{members}]+", all_chars):
        table[match.start() : match.end()] = True
    return table
