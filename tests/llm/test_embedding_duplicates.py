"""Check cap-filter near-duplicate detection against a brute-force pairwise comparison."""

import itertools
import math
from collections import Counter

import numpy as np
import pytest

from footfall.llm import embedding_duplicates, queries
from footfall.llm.embedding_duplicates import find_near_duplicate_vectors
from footfall.llm.product_codes import CapFilters
from tests.llm import support
from tests.support import read_input, rows

EMBEDDING_SCHEMA = "vec_id long, embedding array<double>, label int"


def brute_force_duplicates(embeddings):
    by_id = {
        vec_id: (vector, label)
        for vec_id, vector, label in embeddings
        if vec_id is not None
    }
    normalized = {
        vec_id: ((label, len(vector)), np.array(vector) / math.hypot(*vector))
        for vec_id, (vector, label) in by_id.items()
        if label is not None and vector and None not in vector
        if 0 < math.hypot(*vector) < math.inf
    }
    edges = [
        (a, b)
        for a, b in itertools.combinations(normalized, 2)
        if normalized[a][0] == normalized[b][0]
        and normalized[a][1] @ normalized[b][1] >= 0.98
    ]
    degrees = Counter(itertools.chain.from_iterable(edges))
    roots = support.find_connected_components(by_id, edges)
    return rows(
        (vec_id, degrees[vec_id], root, root == vec_id)
        for vec_id, root in roots.items()
    )


def rotate_vector(vector, cosine, rng):
    orthogonal = rng.standard_normal(len(vector))
    vector = vector / np.linalg.norm(vector)
    orthogonal -= vector * (vector @ orthogonal)
    return cosine * vector + math.sqrt(1 - cosine**2) * orthogonal / np.linalg.norm(
        orthogonal
    )


def test_clusters_chains_and_edge_cases_match_brute_force(spark, as_if_large):
    rng = np.random.default_rng(5)
    base = list(rng.standard_normal((200, 64)))
    vectors = base + [
        rotate_vector(v, 0.98 + 1e-6 * (-1) ** n, rng) for n, v in enumerate(base)
    ]
    vectors += [3 * rotate_vector(base[0], 0.99, rng) for _ in range(150)] + [
        base[0]
    ] * 20
    vectors += itertools.accumulate(
        range(30), lambda v, _: rotate_vector(v, 0.985, rng), initial=base[1]
    )
    vectors += list(rng.standard_normal((40, 2)))
    embeddings = [
        (n, vector.tolist(), int(n % 50 == 7)) for n, vector in enumerate(vectors)
    ]
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ]
    embeddings += [
        (1000 + n, vector, 0) for n, vector in enumerate(invalid_vectors * 2)
    ]
    embeddings += [
        (-1, [1.0, 0.0], None),
        (-2, [1.0, 0.0], None),
        (None, [1.0, 0.0], 0),
        embeddings[3],
    ]
    embeddings += [
        (-3, [1e200, 0.0], 5),
        (-4, [1e-200, -0.0], 5),
        (-5, [1e-200, 0.0], 5),
    ]
    input_df = support.with_clashing_columns(
        support.table(spark, embeddings, EMBEDDING_SCHEMA)
    )
    assert rows(
        find_near_duplicate_vectors(input_df, tile_size=64)
    ) == brute_force_duplicates(embeddings)


def test_dense_cluster_is_counted_without_pairwise_comparison(spark, monkeypatch):
    rng = np.random.default_rng(6)
    centre = rng.standard_normal(64)
    vectors = [
        10.0 ** (n % 5 * 100 - 200) * rotate_vector(centre, 0.999, rng)
        for n in range(800)
    ]
    vectors += vectors[:5] + [rotate_vector(centre, 0.981, rng) for _ in range(6)]
    embeddings = [(n, vector.tolist(), 0) for n, vector in enumerate(vectors)]
    shuffle_counts = []
    map_groups = embedding_duplicates.map_groups

    def map_groups_spy(tiles_df, *args):
        shuffle_counts.append(tiles_df.count())
        return map_groups(tiles_df, *args)

    monkeypatch.setattr(embedding_duplicates, "map_groups", map_groups_spy)
    result = find_near_duplicate_vectors(
        support.table(spark, embeddings, EMBEDDING_SCHEMA), tile_size=16
    )
    assert rows(result) == brute_force_duplicates(embeddings)
    assert sum(shuffle_counts) < 10 * len(embeddings)


def test_query_matches_brute_force(spark, medium_dir):
    embeddings = [tuple(row.values()) for row in read_input(medium_dir, "embeddings")]
    result = queries.near_duplicate_embeddings(spark, medium_dir)
    assert [dtype for _, dtype in result.dtypes] == ["bigint"] * 3 + ["boolean"]
    assert rows(result) == brute_force_duplicates(embeddings)


@pytest.mark.parametrize("embeddings", [[], [(1, None, 1)]])
def test_handles_empty_input_and_null_vectors(spark, embeddings):
    result = find_near_duplicate_vectors(
        support.table(spark, embeddings, EMBEDDING_SCHEMA)
    )
    assert rows(result) == brute_force_duplicates(embeddings)


def test_decode_returns_exactly_the_filters_meeting_threshold():
    caps = CapFilters.design(dimension=32, vectors=100, cosine=0.98, miss_rate=0.1)
    unit_vectors = np.random.default_rng(1).standard_normal((20, 32))
    unit_vectors /= np.linalg.norm(unit_vectors, axis=1)[:, None]
    directions = np.stack(
        [(first[:, None] + second).reshape(-1, 32) for first, second in caps.codewords],
        1,
    )
    filters, offsets = caps.decode(unit_vectors)
    for vector, matched in zip(unit_vectors, np.split(filters, offsets[1:-1])):
        assert (
            sorted(matched)
            == np.flatnonzero(directions @ vector >= caps.height).tolist()
        )
