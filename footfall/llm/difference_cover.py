"""Suffix array construction with the DC3 algorithm (difference cover {1, 2} modulo 3).

See Kärkkäinen, Sanders and Burkhardt, "Linear work suffix array construction", 2006.
"""

import numpy as np

_KEY_BITS = 63


def build_suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Return the suffix start indices of a positive integer sequence, in lexicographic order."""
    size = len(symbols)
    if size < 2:
        return np.arange(size)
    text = np.concatenate([symbols, np.zeros(3, symbols.dtype)]).astype(np.int64)
    sample = _sort_sample(text, size)
    return _merge_non_sample(text, size, sample)


def _sort_sample(text: np.ndarray, size: int) -> np.ndarray:
    """Sort the suffixes starting at 1 or 2 modulo 3 by ranking their triples, recursing on ties."""
    # The mod-1 class extends to the end, so its last triple is unique and separates the classes.
    sample = np.concatenate([np.arange(1, size + 1, 3), np.arange(2, size, 3)])
    triples = _pack_pairs(_pack_pairs(text[sample], text[sample + 1]), text[sample + 2])
    order, ranks = _sort_and_rank(triples)
    if ranks[order[-1]] < len(ranks):
        order = build_suffix_array(ranks)
    sample = sample[order]
    return sample[sample < size]


def _merge_non_sample(text: np.ndarray, size: int, sample: np.ndarray) -> np.ndarray:
    """Sort the suffixes starting at 0 modulo 3 and merge them into the sorted ``sample``.

    Suffixes are compared by their first one or two symbols, then by the next sample suffix's rank.
    """
    ranks = np.zeros(len(text), np.int64)
    ranks[sample] = np.arange(1, len(sample) + 1)
    pair_keys = _pack_pairs(text[:size], ranks[1 : size + 1])
    triple_keys = _pack_pairs(
        _pack_pairs(text[:size], text[1 : size + 1]), ranks[2 : size + 2]
    )
    non_sample = 3 * _fast_argsort(pair_keys[::3])
    is_mod1 = sample % 3 == 1
    positions = (
        np.arange(len(non_sample))
        + np.searchsorted(pair_keys[sample[is_mod1]], pair_keys[non_sample])
        + np.searchsorted(triple_keys[sample[~is_mod1]], triple_keys[non_sample])
    )
    merged = np.full(size, -1)
    merged[positions] = non_sample
    merged[merged < 0] = sample
    return merged


def _pack_pairs(major: np.ndarray, minor: np.ndarray) -> np.ndarray:
    """Pack each ``(major, minor)`` pair into one integer key that preserves sort order."""
    if _bits(major) + _bits(minor) > _KEY_BITS:
        major = _sort_and_rank(major)[1]
    return major << _bits(minor) | minor


def _sort_and_rank(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices that sort ``keys`` and the one-based dense rank of each key."""
    order = _fast_argsort(keys)
    ranks = np.empty(len(keys), np.int64)
    ranks[order] = np.cumsum(np.diff(keys[order], prepend=-1) != 0)
    return order, ranks


def _fast_argsort(keys: np.ndarray) -> np.ndarray:
    """Like ``argsort``, but several times faster when a key and its index fit in one int64."""
    index_bits = len(keys).bit_length()
    if _bits(keys) + index_bits > _KEY_BITS:
        return np.argsort(keys)
    return np.sort(keys << index_bits | np.arange(len(keys))) & ((1 << index_bits) - 1)


def _bits(values: np.ndarray) -> int:
    return int(values.max()).bit_length()
