"""Check that token IDs and counts match the libraries and cached texts are not re-tokenized."""

import os

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
import tokenizers
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lower

from footfall.llm import queries
from footfall.llm.token_counts import count_tokens
from footfall.llm.tokenizing import Tokenizer
from tests.llm import support
from tests.support import rows

EDGE_CASE_FRAGMENTS = [
    *" \n\t\r.,!'s<|a9é€東\x1c\x85   　",
    "  ",
    "\n\n",
    "the",
    "'ll",
    "<|endoftext|>",
]


@settings(max_examples=500, deadline=None, database=None)
@given(
    st.lists(
        st.none()
        | st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS), max_size=25).map("".join),
        min_size=1,
    )
)
def test_word_splitting_preserves_token_ids(tokenizer, library_ids, texts):
    ids, offsets = tokenizer.encode(pa.array(texts, pa.string()), end_id=2)
    assert [token_ids.tolist() for token_ids in np.split(ids, offsets[1:-1])] == [
        library_ids(t) + [2] for t in texts
    ]


def test_query_counts_match_reference_library(spark, medium_dir, library_ids):
    counts = [
        (n, len(text.encode()), len(library_ids(text)))
        for n, text in support.read_sample_documents(medium_dir)
    ]
    result = queries.cached_token_counts(spark, medium_dir)
    assert [dtype for _, dtype in result.dtypes] == ["bigint"] * 3 + ["boolean"]
    assert rows(result) == rows((*row, row[2] > 512) for row in counts)


def test_shared_cache_isolates_counts_per_tokenizer(
    spark, tmp_path, library_ids, as_if_large
):
    tokenizer_dir = os.environ["TOKENIZER_DIR"]
    documents = support.make_edge_case_documents()
    word_tokenizer = tokenizers.Tokenizer.from_file(
        f"{tokenizer_dir}/word_bpe_49k.json"
    )
    encoders = {
        "byte_bpe_50k.json": library_ids,
        "word_bpe_49k.json": lambda text: word_tokenizer.encode(
            text, add_special_tokens=False
        ).ids,
        "piece_bpe_32k.model": sentencepiece.SentencePieceProcessor(
            f"{tokenizer_dir}/piece_bpe_32k.model"
        ).encode,
    }
    input_df = support.with_clashing_columns(support.table(spark, documents))
    for name, encode in encoders.items():
        expected = [
            (n, len((text or "").encode()), len(encode(text or "")))
            for n, text in documents
        ]
        counts_df = count_tokens(
            input_df, Tokenizer.load(name), str(tmp_path / "cache")
        )
        assert rows(counts_df) == rows(expected)


def test_only_distinct_cache_misses_are_appended(spark, tmp_path, tokenizer):
    cache_path = str(tmp_path / "cache")
    count_tokens(
        support.table(spark, [(1, "one two"), (2, "one two"), (3, None)]),
        tokenizer,
        cache_path,
    )
    assert spark.read.parquet(cache_path).count() == 2
    second_batch_df = support.table(
        spark, [(4, "ONE TWO"), (5, ""), (6, "one two three")]
    )
    counts_df = count_tokens(second_batch_df, tokenizer, cache_path, lower)
    assert rows(counts_df) == [(4, 7, 2), (5, 0, 0), (6, 13, 3)]
    assert spark.read.parquet(cache_path).count() == 3


def test_empty_input_returns_no_counts(spark, tmp_path, tokenizer):
    assert (
        rows(count_tokens(support.table(spark, []), tokenizer, str(tmp_path / "cache")))
        == []
    )


def test_load_rejects_unsupported_file_format():
    with pytest.raises(ValueError, match="neither"):
        Tokenizer.load("byte_bpe_50k.tiktoken")
