"""Spherical-cap filters from random product codes.

A filter is a direction that matches the unit vectors whose inner product with it exceeds a
threshold (the cap height). Similar vectors tend to match the same filters. The directions of a code
are all sums of one codeword from each of several orthogonal blocks, so list decoding finds the few
filters that match a vector without evaluating the millions of others (Becker, Ducas, Gama and
Laarhoven, "New directions in nearest neighbor searching with applications to lattice sieving",
2016).
"""

import math
from dataclasses import dataclass

import numpy as np

_CODEWORDS_PER_BLOCK = 128
_FILTERS_PER_VECTOR = 32
_MIN_BLOCK_WIDTH = 16
_TRIAL_PAIRS = 3_000
# Fraction of vectors that match at least one filter of a code. Using many codes with a high
# threshold keeps the decoded lists short.
_PASS_RATE = 0.2


@dataclass(frozen=True)
class CapFilters:
    """Independent codes as ``codewords[code, block, word]``, with the cap threshold ``height``."""

    codewords: np.ndarray
    height: float

    @classmethod
    def design(
        cls, dimension: int, vectors: int, cosine: float, miss_rate: float
    ) -> "CapFilters":
        """Build filters with a false negative rate of about ``miss_rate`` for pairs at ``cosine``.

        Each code has many more filters than there are ``vectors``, so unrelated vectors rarely
        collide. Codes are randomly rotated, so the collision probability depends only on the angle
        between two vectors. It is estimated on random pairs and determines the number of codes.
        """
        rng = np.random.default_rng(0)
        n_blocks = max(
            2, math.ceil(math.log(_FILTERS_PER_VECTOR * vectors, _CODEWORDS_PER_BLOCK))
        )
        width = max(-(-dimension // n_blocks), _MIN_BLOCK_WIDTH)
        trial_code = _generate_codebook(rng, n_blocks, width)
        left, noise = _l2_normalize(
            rng.standard_normal((2, _TRIAL_PAIRS, n_blocks * width))
        )
        noise = _l2_normalize(noise - left * (left * noise).sum(axis=1, keepdims=True))
        right = cosine * left + math.sqrt(1 - cosine**2) * noise
        height = np.quantile(
            (trial_code @ left.T).max(axis=1).sum(axis=0), 1 - _PASS_RATE
        )
        matches = [
            set(zip(*_list_decode(trial_code, height, side))) for side in (left, right)
        ]
        n_collisions = len({pair_id for pair_id, _ in matches[0] & matches[1]})
        if not n_collisions:
            raise ValueError(f"a cosine of {cosine} is too low to filter for")
        n_codes = math.ceil(
            math.log(miss_rate) / math.log(1 - n_collisions / _TRIAL_PAIRS)
        )
        codes = [
            _generate_codebook(rng, n_blocks, width)[..., :dimension]
            for _ in range(n_codes)
        ]
        return cls(np.stack(codes), float(height))

    def decode(self, unit_vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the matching filter ids as a flat array, with per-vector offsets."""
        unit_vectors = unit_vectors.astype(np.float32)
        codes = self.codewords[..., : unit_vectors.shape[1]]
        matches = [_list_decode(code, self.height, unit_vectors) for code in codes]
        rows = np.concatenate([rows for rows, _ in matches])
        filter_ids = np.concatenate(
            [ids * len(matches) + i for i, (_, ids) in enumerate(matches)]
        )
        order = np.argsort(rows, kind="stable")
        return filter_ids[order], np.searchsorted(
            rows[order], np.arange(len(unit_vectors) + 1)
        )


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=-1, keepdims=True)


def _generate_codebook(
    rng: np.random.Generator, n_blocks: int, width: int
) -> np.ndarray:
    rotation = np.linalg.qr(rng.standard_normal((n_blocks * width, n_blocks * width))).Q
    codewords = _l2_normalize(
        rng.standard_normal((n_blocks, _CODEWORDS_PER_BLOCK, width))
    ) / math.sqrt(n_blocks)
    return (codewords @ rotation.reshape(n_blocks, width, -1)).astype(np.float32)


def _list_decode(
    code: np.ndarray, height: float, unit_vectors: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the row index and filter id of every match.

    Candidates are extended block by block and pruned once their best completion is below ``height``.
    """
    scores = unit_vectors @ code.transpose(0, 2, 1)
    max_scores = scores.max(axis=2)
    slack = max_scores.sum(axis=0) - height
    rows = np.flatnonzero(slack >= 0)
    ids = np.zeros(len(rows), np.int64)
    slack = slack[rows]
    for block_scores, block_max in zip(scores, max_scores):
        new_slack = (slack - block_max[rows])[:, None] + block_scores[rows]
        prefix, word = np.nonzero(new_slack >= 0)
        rows = rows[prefix]
        ids = ids[prefix] * code.shape[1] + word
        slack = new_slack[prefix, word]
    return rows, ids
