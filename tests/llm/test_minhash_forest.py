"""Check MinHash forest connected components against a brute-force pairwise comparison."""

import itertools
import random
import re

import numpy as np
import pytest

from footfall.llm import minhash_forest, queries
from footfall.llm.linking import compute_spanning_edges
from footfall.llm.minhash_forest import ForestConfig, find_near_duplicates
from tests.llm import support
from tests.support import rows


def brute_force_duplicates(documents, config):
    def hash_shingles(text):
        words = re.findall(rb"[^\x20\x09-\x0D]+", text.encode().lower())
        starts = range(max(len(words) - config.shingle_words, 0) + bool(words))
        return {hash(tuple(words[n : n + config.shingle_words])) for n in starts}

    def is_similar(left, right):
        if not left or 100 * min(len(left), len(right)) < config.percent * max(
            len(left), len(right)
        ):
            return False
        overlap = len(left & right)
        return 100 * overlap >= config.percent * (len(left) + len(right) - overlap)

    shingles = {
        doc_id: hash_shingles(text)
        for doc_id, text in support.deduplicate_by_id(documents).items()
    }
    edges = [
        (a, b)
        for a, b in itertools.combinations(shingles, 2)
        if is_similar(shingles[a], shingles[b])
    ]
    roots = support.find_connected_components(shingles, edges)
    return rows(
        (doc_id, len(shingles[doc_id]), root, root == doc_id)
        for doc_id, root in roots.items()
    )


def make_near_duplicate_chains(count):
    """Build chains of lightly edited copies, so many documents are connected by a single edge."""
    rng = random.Random(1)
    versions = [support.generate_words("original", 120)]
    for edit_id in range(count):
        words = list(rng.choice(versions))
        for position in rng.sample(range(len(words)), rng.randint(1, 4)):
            words[position] = f"edit{edit_id}"
        versions.append(words)
    rng.shuffle(versions)
    return [(doc_id, " ".join(words)) for doc_id, words in enumerate(versions)]


@pytest.fixture
def shuffled(monkeypatch):
    """Record the number of rows shuffled by each ``map_groups`` comparison step."""
    counts, map_groups = [], minhash_forest.map_groups

    def map_groups_spy(texts_df, *args):
        counts.append(texts_df.count())
        return map_groups(texts_df, *args)

    monkeypatch.setattr(minhash_forest, "map_groups", map_groups_spy)
    return counts


def test_query_matches_brute_force(spark, medium_dir):
    expected = brute_force_duplicates(
        support.read_sample_documents(medium_dir), ForestConfig(3, 85)
    )
    result = queries.near_duplicate_documents(spark, medium_dir)
    assert result.dtypes == [
        ("doc_id", "bigint"),
        ("n_shingles", "bigint"),
        ("component_id", "bigint"),
        ("kept", "boolean"),
    ]
    assert rows(result) == expected


def test_cluster_exceeding_region_and_tile_size_matches_brute_force(spark, as_if_large):
    config = ForestConfig(3, 85, region_size=2, tile_size=40)
    documents = make_near_duplicate_chains(400) + support.make_edge_case_documents()
    result = find_near_duplicates(
        support.with_clashing_columns(support.table(spark, documents)), config
    )
    assert rows(result) == brute_force_duplicates(documents, config)


def test_cluster_with_outliers_is_not_shuffled_once_per_tree(spark, shuffled):
    rng, documents = random.Random(2), []
    for doc_id in range(600):
        words = support.generate_words("template", 300)
        for position in rng.sample(range(300), 3 if doc_id % 50 else 14):
            words[position] = f"edit{doc_id}"
        documents.append((doc_id, " ".join(words)))
    result = find_near_duplicates(support.table(spark, documents), ForestConfig(3, 85))
    assert rows(result) == brute_force_duplicates(documents, ForestConfig(3, 85))
    assert sum(shuffled) < 8 * len(documents)


def test_pages_sharing_a_template_skip_pairwise_comparison(
    spark, shuffled, as_if_large
):
    # A page with 30 extra words is exactly at the Jaccard threshold against the template alone.
    template = support.text("template", 172)
    config = ForestConfig(3, 85, tile_size=40)
    pages = [
        f"{template} {support.text(n, (20, 30, 31, 60)[n % 4])}" for n in range(800)
    ]
    documents = list(
        enumerate([*pages, *[f"{page} edited" for page in pages[::7]], template])
    )
    result = find_near_duplicates(support.table(spark, documents), config)
    assert rows(result) == brute_force_duplicates(documents, config)
    assert sum(shuffled) < 8 * len(documents)


def test_similarity_threshold_is_inclusive(spark):
    first = support.generate_words(1, 104)
    second = support.generate_words(2, 104)
    texts = map(" ".join, [first, first[:84], second, second[:83]])
    assert rows(find_near_duplicates(support.table(spark, enumerate(texts)))) == [
        (0, 100, 0, True),
        (1, 80, 0, False),
        (2, 100, 2, True),
        (3, 79, 3, True),
    ]


@pytest.mark.parametrize("documents", [[], [(1, None), (2, None)]])
def test_handles_empty_input_and_null_text(spark, documents):
    assert rows(
        find_near_duplicates(support.table(spark, documents))
    ) == brute_force_duplicates(documents, ForestConfig())


def test_spanning_edges_preserve_connected_components():
    left, right = np.random.default_rng(0).integers(-500, 500, (2, 700))
    roots = support.find_connected_components({*left, *right}, zip(left, right))
    assert dict(zip(*compute_spanning_edges(left, right))) == {
        n: r for n, r in roots.items() if n != r
    }
