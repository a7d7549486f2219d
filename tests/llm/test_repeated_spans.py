"""Check sharded suffix-array span removal against a brute-force sliding-window reference."""

import hashlib
import random
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from footfall.llm import queries
from footfall.llm.difference_cover import build_suffix_array
from footfall.llm.repeated_spans import remove_repeated_spans
from tests.llm import support
from tests.support import rows


def brute_force_repeated_spans(documents, window_size):
    seen = set()
    for doc_id, text in support.deduplicate_by_id(documents).items():
        data = text.encode()
        mask = bytearray(len(data))
        for start in range(len(data) - window_size + 1):
            if data[start : start + window_size] in seen:
                mask[start : start + window_size] = b"x" * window_size
            seen.add(data[start : start + window_size])
        spans = [
            {"start": run.start(), "end": run.end()} for run in re.finditer(b"x+", mask)
        ]
        yield doc_id, len(data), spans, bytes(
            b for b, masked in zip(data, mask) if not masked
        )


@settings(deadline=None, database=None)
@given(
    st.lists(st.sampled_from([1, 2, 3, 2**40]), max_size=80)
    | st.lists(st.just(1), max_size=80)
)
def test_suffixes_are_sorted(symbols):
    expected = sorted(range(len(symbols)), key=lambda start: symbols[start:])
    assert build_suffix_array(np.array(symbols, np.int64)).tolist() == expected


def test_query_matches_brute_force(spark, medium_dir):
    expected = [
        (
            doc_id,
            size,
            size - len(deduplicated),
            len(spans),
            hashlib.sha256(deduplicated).hexdigest(),
        )
        for doc_id, size, spans, deduplicated in brute_force_repeated_spans(
            support.read_sample_documents(medium_dir), 100
        )
    ]
    result = queries.repeated_passages(spark, medium_dir)
    assert [dtype for _, dtype in result.dtypes] == ["bigint"] * 4 + ["string"]
    assert rows(result) == rows(expected)


def test_edge_cases_and_skewed_anchors_match_brute_force(spark, as_if_large):
    passage = support.text("passage", 30)
    split_passage = support.text("halves", 40)[:160].encode()
    split_passage = split_passage.decode("ascii", "ignore")
    documents = support.make_edge_case_documents() + [
        *[
            (n, f"{support.text(n, 20)} {passage[: 60 + 3 * n]} {support.text(-n, 9)}")
            for n in range(40)
        ],
        (50, split_passage[:75]),
        (51, split_passage[75:]),
        (52, split_passage),
        (53, "ab" * 200),
        (54, "y" * 100),
        (55, "y" * 99),
        (56, "y" * 100),
        (57, "z" * 100_000),
        (58, support.text("long", 15_000)),
    ]
    input_df = support.with_clashing_columns(support.table(spark, documents))
    assert rows(remove_repeated_spans(input_df, anchor_fragments=3)) == rows(
        brute_force_repeated_spans(documents, 100)
    )


@pytest.mark.parametrize("size", [8, 13, 33])
def test_overlapping_repeats_in_two_letter_alphabet_match_brute_force(spark, size):
    rng = random.Random(size)
    texts = [
        "".join(rng.choices("ab", [size, 4], k=rng.randrange(300))) for _ in range(60)
    ]
    documents = list(enumerate(texts))
    result = remove_repeated_spans(support.table(spark, documents), size)
    assert rows(result) == rows(brute_force_repeated_spans(documents, size))


@pytest.mark.parametrize("documents", [[], [(1, None)]])
def test_handles_empty_input_and_null_text(spark, documents):
    result = remove_repeated_spans(support.table(spark, documents))
    assert rows(result) == rows(brute_force_repeated_spans(documents, 100))
