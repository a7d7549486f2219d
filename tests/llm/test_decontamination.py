"""Test that spaced-seed matching finds the same overlaps as brute-force alignment."""

import itertools
import random

import pyarrow.parquet as pq
import pytest
import regex

from footfall.llm import queries
from footfall.llm.decontamination import SeedConfig, detect_contamination, find_overlaps
from tests.llm import support
from tests.support import rows

BENCHMARK_ITEM_SCHEMA = "item_id long, text string"


def tokenize_words(text):
    return regex.findall(r"[\p{L}\p{N}\p{M}]+", (text or "").lower())


def brute_force_contamination(documents, items):
    for (doc_id, text), (item_id, item) in itertools.product(
        support.deduplicate_by_id(documents).items(), set(items)
    ):
        words, item = tokenize_words(text), tokenize_words(item)
        window_size, min_matches = (
            (13, 11) if len(item) >= 13 else (len(item), len(item))
        )
        if len(item) < 8 or len(set(words) & set(item)) < 5:
            continue
        for offset in range(-len(item), len(words)):
            aligned = range(max(offset, 0), min(offset + len(item), len(words)))
            matches = [pos for pos in aligned if words[pos] == item[pos - offset]]
            windows = [
                aligned[n : n + window_size]
                for n in range(len(aligned) - window_size + 1)
            ]
            window_matches = [
                [pos for pos in matches if pos in window] for window in windows
            ]
            if hits := [
                positions
                for positions in window_matches
                if len(positions) >= min_matches
            ]:
                first, last = hits[0][0], hits[-1][-1]
                yield doc_id, item_id, first, last + 1, sum(
                    first <= pos <= last for pos in matches
                )


def test_tolerates_two_substitutions_but_not_three(spark):
    item = support.generate_words("item", 13)
    substitutions = [
        *itertools.combinations(range(13), 2),
        *itertools.combinations(range(13), 3),
    ]
    documents = [
        (
            doc_id,
            " ".join(
                "other" if n in positions else word for n, word in enumerate(item)
            ),
        )
        for doc_id, positions in enumerate(substitutions)
    ]
    benchmark = support.table(spark, [(7, " ".join(item))], BENCHMARK_ITEM_SCHEMA)
    assert rows(
        detect_contamination(support.table(spark, documents), benchmark)
    ) == rows(
        (doc_id, True, 1, 11) if len(positions) == 2 else (doc_id, False, 0, 0)
        for doc_id, positions in enumerate(substitutions)
    )


def test_overlaps_match_brute_force(spark, as_if_large):
    rng = random.Random(3)
    items = [
        (n, support.text(f"item{n}", size))
        for n, size in enumerate([5, 8, 12, 13, 30, 45])
    ]
    items += [
        items[4],
        (None, items[5][1]),
        (8, None),
        (9, ""),
        (10, support.text("long", 20)),
    ]
    documents = support.make_edge_case_documents()
    for doc_id in range(120):
        excerpt = items[doc_id % 6][1].split()[rng.choice([0, 0, 3]) :]
        excerpt = [
            word.upper() if rng.random() > 0.12 else "changed" for word in excerpt
        ]
        padding = [support.text(f"{side}{doc_id}", rng.choice([0, 7])) for side in "ab"]
        documents.append(
            (
                doc_id,
                f"{padding[0]} {', '.join(excerpt * rng.choice([1, 2]))}.\n{padding[1]}",
            )
        )
    tables = support.table(spark, documents), support.table(
        spark, items, BENCHMARK_ITEM_SCHEMA
    )
    expected = rows(brute_force_contamination(documents, items))
    assert len(expected) > 60
    assert rows(find_overlaps(*map(support.with_clashing_columns, tables))) == expected


def test_query_flags_documents_containing_benchmark_items(spark, medium_dir):
    items = pq.read_table(f"{medium_dir}/benchmark.parquet")["text"].to_pylist()
    items = [" ".join(tokenize_words(item)) for item in items]
    texts = {
        doc_id: " ".join(tokenize_words(text))
        for doc_id, text in support.read_sample_documents(medium_dir)
    }
    result = queries.benchmark_contamination(spark, medium_dir).select(
        "doc_id", "contaminated"
    )
    assert dict(rows(result)) == {
        doc_id: any(item in text for item in items) for doc_id, text in texts.items()
    }


def test_handles_empty_tables(spark):
    sample_rows = [(1, support.text(1, 20))]
    assert (
        rows(
            detect_contamination(
                support.table(spark, []),
                support.table(spark, sample_rows, BENCHMARK_ITEM_SCHEMA),
            )
        )
        == []
    )
    result = detect_contamination(
        support.table(spark, sample_rows),
        support.table(spark, [], BENCHMARK_ITEM_SCHEMA),
    )
    assert rows(result) == [(1, False, 0, 0)]


def test_rejects_masks_that_could_miss_an_overlap():
    with pytest.raises(ValueError, match="miss an overlap"):
        SeedConfig(masks=("111111",))
