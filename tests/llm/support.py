"""Synthetic corpora and helpers for testing the corpus operators."""

import random

import pyarrow.parquet as pq
from pyspark.sql.functions import create_map, lit
from pyspark.sql.types import StructType

from tests.support import make_dataframe

DOCUMENT_SCHEMA = "doc_id long, text string"
# Column names that the operators use internally.
INTERNAL_COLUMN_NAMES = (
    "anchor",
    "cell",
    "component_id",
    "count",
    "digest",
    "holder",
    "ids",
    "kept",
    "length",
    "n_tokens",
    "node",
    "offset",
    "piece",
    "root",
    "row",
    "score",
    "seed",
    "start",
    "threshold",
    "words",
    "_key_hash",
    "_size",
    "a.b",
)


def table(spark, rows, schema=DOCUMENT_SCHEMA):
    """Create a DataFrame from tuples and a DDL schema string."""
    schema = StructType.fromDDL(schema)
    return make_dataframe(spark, [dict(zip(schema.names, row)) for row in rows], schema)


def with_clashing_columns(rows):
    """Add columns whose names collide with the operators' internal columns."""
    return rows.select(
        "*",
        *[
            create_map(lit("extra"), lit(1)).alias(name)
            for name in INTERNAL_COLUMN_NAMES
        ],
    )


def generate_words(seed, num_words, letters="abcdefghijklmnopqrstuvwxyzé"):
    """Generate a reproducible list of random words."""
    rng = random.Random(seed)
    return [
        "".join(rng.choices(letters, k=rng.randint(2, 9))) for _ in range(num_words)
    ]


def text(seed, num_words, **options):
    """Generate a reproducible text of space-separated random words."""
    return " ".join(generate_words(seed, num_words, **options))


def make_edge_case_documents():
    """Build rows with nulls, empty and long texts, duplicate texts/rows/IDs and rare characters."""
    duplicate_text = text("shared", 60)
    return [
        (1000, None),
        (1001, ""),
        (1002, " \t\n"),
        (1003, "one"),
        (1004, "ONE"),
        (1005, duplicate_text),
        (1006, duplicate_text),
        (1006, duplicate_text),
        (1007, "a draft"),
        (1007, "the last version"),
        (1007, None),
        (None, text("nameless", 40)),
        (None, None),
        (-5, "naïve 東京 😀 x y\x00z  \n\n <|endoftext|> it's\r\n" * 6),
        (2**62, text("long", 60_000)),
        (1008, "x" * 3_000),
    ]


def deduplicate_by_id(rows):
    """Keep the lexicographically greatest text per non-null ID, as cross-document operators do."""
    texts = {}
    for doc_id, content in rows:
        if doc_id is not None:
            texts[doc_id] = max(texts.get(doc_id, ""), content or "")
    return dict(sorted(texts.items()))


def read_sample_documents(folder):
    """Read ``(doc_id, text)`` pairs from a sample data folder."""
    columns = pq.read_table(f"{folder}/documents.parquet").to_pydict()
    return list(zip(columns["doc_id"], columns["text"]))


def find_connected_components(nodes, edges):
    """Map each node to the smallest node in its connected component, using union-find."""
    parent = {node: node for node in nodes}

    def find_root(node):
        while parent[node] != node:
            node = parent[node]
        return node

    for edge in edges:
        low, high = sorted(map(find_root, edge))
        parent[high] = low
    return {node: find_root(node) for node in nodes}
