"""Check that packing includes every token exactly once and reports valid lower bounds."""

import collections
import random
import zlib

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from footfall.llm import queries
from footfall.llm.packing import (
    assemble_sequences,
    best_fit_decreasing,
    split_documents,
    lower_bound,
    pack,
)
from tests.llm import support
from tests.support import rows

LENGTH_SCHEMA = "doc_id long, piece int, length long"


def find_min_bin_count(lengths, capacity, loads=()):
    if not lengths:
        return len(loads)
    item, *rest = lengths
    choices = [
        (*loads[:n], load + item, *loads[n + 1 :]) for n, load in enumerate((*loads, 0))
    ]
    return min(
        find_min_bin_count(rest, capacity, choice)
        for choice in choices
        if max(choice) <= capacity
    )


def validate_and_count_sequences(packed, capacity):
    sequence_lengths = collections.Counter()
    for piece in sorted(packed, key=lambda piece: piece.offset):
        assert piece.offset == sequence_lengths[piece.sequence_id]
        sequence_lengths[piece.sequence_id] += piece.length
    assert max(sequence_lengths.values()) <= capacity
    return len(sequence_lengths)


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.integers(1, 24).flatmap(
        lambda c: st.tuples(
            st.just(c), st.lists(st.integers(1, c), min_size=1, max_size=8)
        )
    )
)
def test_optimal_bin_count_is_between_lower_bound_and_best_fit(case):
    capacity, lengths = case
    bins = best_fit_decreasing(np.array(lengths), capacity)
    assert np.bincount(bins, lengths).max() <= capacity
    bound = lower_bound(np.array(lengths), capacity)
    assert bound <= find_min_bin_count(lengths, capacity) <= bins.max() + 1


def test_lower_bound_is_tighter_than_total_length_bound():
    assert lower_bound(np.array([34] * 30), 100) == 15
    assert lower_bound(np.array([70] * 10 + [31] * 30), 100) == 20


def test_query_packs_every_piece(spark, medium_dir, library_ids):
    expected = []
    for doc_id, text in support.read_sample_documents(medium_dir):
        ids = np.array(library_ids(text) + [0], "<u4")
        ends = range((len(ids) - 1) % 2048 + 1, len(ids) + 1, 2048)
        for piece, (start, end) in enumerate(zip([0, *ends], ends)):
            expected.append(
                (doc_id, piece, start, end - start, zlib.crc32(ids[start:end]))
            )
    packed = queries.packed_sequences(spark, medium_dir).collect()
    assert rows(piece[:5] for piece in packed) == rows(expected)
    assert (
        validate_and_count_sequences(packed, 2048)
        <= 1.005 * sum(piece.length for piece in packed) / 2048
    )


def test_documents_round_trip_through_packed_sequences(
    spark, tokenizer, library_ids, as_if_large
):
    documents = support.make_edge_case_documents()
    input_df = support.with_clashing_columns(support.table(spark, documents))
    packed_df = pack(
        split_documents(input_df, tokenizer, 512, end_id=0), 512, partition_pieces=100
    )
    sequences = {
        row.sequence_id: np.frombuffer(row.ids, "<u4")
        for row in assemble_sequences(packed_df).collect()
    }
    restored = collections.defaultdict(list)
    for piece in packed_df.orderBy("doc_id", "piece").collect():
        ids = sequences[piece.sequence_id][piece.offset : piece.offset + piece.length]
        restored[piece.doc_id] += ids.tolist()
    assert restored == {
        n: library_ids(text) + [0]
        for n, text in support.deduplicate_by_id(documents).items()
    }


def test_exchanges_between_underfilled_partitions_reduce_sequence_count(
    spark, as_if_large
):
    rng = random.Random(2)
    pieces_df = support.table(
        spark, [(n, 0, rng.randint(15, 60)) for n in range(2400)], LENGTH_SCHEMA
    )
    baseline, exchanged = (
        pack(pieces_df, 100, 150, exchanges).collect() for exchanges in (0, 3)
    )
    assert rows(piece[:3] for piece in exchanged) == rows(pieces_df)
    assert validate_and_count_sequences(exchanged, 100) < validate_and_count_sequences(
        baseline, 100
    )
    partition_stats = {
        (p.partition, p.partition_sequences, p.partition_bound) for p in exchanged
    }
    assert sum(
        count for _, count, _ in partition_stats
    ) == validate_and_count_sequences(exchanged, 100)
    assert all(bound <= count for _, count, bound in partition_stats)
    assert rows(pack(pieces_df.orderBy("length"), 100, 150)) == rows(exchanged)


def test_empty_input_returns_no_sequences(spark):
    assert rows(queries.pack_documents(support.table(spark, []))) == []


def test_rejects_oversized_and_null_length_pieces(spark):
    with pytest.raises(ValueError, match="2 pieces"):
        pack(
            support.table(spark, [(1, 0, 11), (2, 0, None), (3, 0, 10)], LENGTH_SCHEMA),
            10,
        )
