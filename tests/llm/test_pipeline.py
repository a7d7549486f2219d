"""Check that each stage's output feeds the next and clean documents pass through unchanged."""

import random

import pytest
from pyspark.sql.functions import lit

import corpus_pipeline
from footfall.workspace import materialize
from tests.llm import support
from tests.support import rows

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
RUDE, COPY, QUOTE, LEAK = 300, 301, 302, 303


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    """Create a corpus directory with one target document per stage. The insult and password are fake."""
    rng = random.Random(0)
    vocabulary = support.generate_words("plain", 400)
    benchmark_text = support.text("item", 20)
    texts = [
        " ".join(rng.choices(vocabulary, k=80) + ["grobnik"] * (n % 5 == 0))
        for n in range(301)
    ]
    texts += [
        f"{texts[1]} again",
        f"as they say: {benchmark_text}",
        "my password = 'made-up-value' is safe",
    ]
    documents = [
        (doc_id, text, rng.choice(["en", "de", None]), None, text and len(text) or None)
        for doc_id, text in [*enumerate(texts), *support.make_edge_case_documents()]
    ]
    corpus_dir = tmp_path_factory.mktemp("corpus")
    for name, records, schema in [
        ("documents", documents, DOCUMENT_SCHEMA),
        (
            "labels",
            [(n, int(n % 5 == 0)) for n in range(250)],
            "doc_id long, toxic int",
        ),
        ("benchmark", [(1, benchmark_text), (2, None)], "item_id long, text string"),
    ]:
        support.table(spark, records, schema).write.parquet(
            f"{corpus_dir}/{name}.parquet"
        )
    return str(corpus_dir)


def test_each_stage_affects_only_its_target_documents(spark, corpus):
    df = support.with_clashing_columns(
        spark.read.parquet(f"{corpus}/documents.parquet")
    )
    expected_dtypes, dropped_ids = df.dtypes, []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        previous_df = df
        df = materialize(stage(spark, df, corpus))
        assert df.dtypes == expected_dtypes
        dropped_df = previous_df.select("doc_id").subtract(df.select("doc_id"))
        dropped_ids.append({row.doc_id for row in dropped_df.collect()})
    assert dropped_ids == [
        set(range(0, RUDE + 1, 5)),
        {COPY, 1004, 1006, None},
        {QUOTE},
        set(),
    ]
    columns = ("doc_id", "text", "n_chars", "lang", "source")
    changed_df = (
        df.select(*columns).subtract(previous_df.select(*columns)).select(*columns[:3])
    )
    assert rows(changed_df) == [(LEAK, "my password = '<REDACTED>' is safe", 34)]

    packed_df = corpus_pipeline.run(spark, corpus)
    assert rows(packed_df) == rows(corpus_pipeline.pack_sequences(spark, df, corpus))
    assert rows(packed_df.filter("piece = 0").select("doc_id")) == rows(
        df.select("doc_id")
    )


@pytest.mark.parametrize("name", dict(corpus_pipeline.STAGES))
def test_stage_handles_empty_input(spark, corpus, name):
    empty_df = materialize(
        spark.read.parquet(f"{corpus}/documents.parquet").filter(lit(False))
    )
    assert rows(dict(corpus_pipeline.STAGES)[name](spark, empty_df, corpus)) == []
