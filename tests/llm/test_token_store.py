"""Check that token IDs round-trip through the token store unchanged."""

import zlib

import numpy as np
import pytest
from pyspark.errors import PythonException

from footfall.llm import queries
from footfall.llm.token_store import read_tokens, write_tokens
from tests.llm import support
from tests.support import rows


def build_expected_token_rows(documents, library_ids, end_id=2):
    offset = 0
    for doc_id, text in support.deduplicate_by_id(documents).items():
        ids = np.array(library_ids(text) + [end_id], "<u4")
        yield doc_id, offset, len(ids), ids.tobytes()
        offset += len(ids)


def test_query_reads_back_every_document(spark, medium_dir, library_ids):
    expected = build_expected_token_rows(
        support.read_sample_documents(medium_dir), library_ids
    )
    result = queries.stored_token_ids(spark, medium_dir)
    assert [dtype for _, dtype in result.dtypes] == ["bigint"] * 4
    assert rows(result) == rows((*row[:3], zlib.crc32(row[3])) for row in expected)


@pytest.mark.parametrize("end_id", [2, 70_000])
def test_edge_cases_round_trip(
    spark, tmp_path, tokenizer, library_ids, as_if_large, end_id
):
    documents = support.make_edge_case_documents()
    store_dir = tmp_path / "a störe"
    write_tokens(
        support.with_clashing_columns(support.table(spark, documents)),
        tokenizer,
        str(store_dir),
        end_id,
    )
    (store_dir / "shards" / "left-by-a-failed-task.tokens").write_bytes(b"half a shard")
    expected = rows(build_expected_token_rows(documents, library_ids, end_id))
    assert rows(read_tokens(spark, str(store_dir))) == expected
    subset = rows(read_tokens(spark, str(store_dir), [-5, 1003, 77]))
    assert subset == [row for row in expected if row[0] in (-5, 1003)]


def test_dictionary_compresses_short_documents_and_is_validated_on_read(
    spark, tmp_path, tokenizer
):
    documents_df = support.table(
        spark, [(n, f"{support.text(n % 9, 30)} {n}") for n in range(500)]
    )
    sizes = {}
    for name, sample_bytes in {"trained": 1 << 20, "plain": 1}.items():
        write_tokens(
            documents_df, tokenizer, str(tmp_path / name), 2, sample_bytes=sample_bytes
        )
        sizes[name] = sum(
            shard.stat().st_size for shard in (tmp_path / name).glob("shards/*")
        )
    assert 2 * sizes["trained"] < sizes["plain"]

    for shard in (tmp_path / "plain").glob("shards/*"):
        shard.write_bytes(next((tmp_path / "trained").glob("shards/*")).read_bytes())
    with pytest.raises(PythonException, match="this store's dictionary"):
        read_tokens(spark, str(tmp_path / "plain")).collect()


def test_empty_store_is_readable_and_not_overwritten(spark, tmp_path, tokenizer):
    write_tokens(support.table(spark, []), tokenizer, str(tmp_path), 2)
    assert rows(read_tokens(spark, str(tmp_path))) == []
    with pytest.raises(FileExistsError):
        write_tokens(support.table(spark, [(1, "text")]), tokenizer, str(tmp_path), 2)
