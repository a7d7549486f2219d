"""Fixtures for the corpus tests."""

import os

import pytest
import tokenizers

from footfall.llm.corpus import BROADCAST_LIMIT_SETTING
from footfall.llm.queries import TOKENIZER_FILE
from footfall.llm.tokenizing import Tokenizer


@pytest.fixture(scope="session")
def tokenizer():
    """Load the byte-level tokenizer used by the built-in queries."""
    return Tokenizer.load(TOKENIZER_FILE)


@pytest.fixture(scope="session")
def library_ids():
    """Provide a reference function that encodes a whole text directly with ``tokenizers``."""
    reference_tokenizer = tokenizers.Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    )
    return lambda text: reference_tokenizer.encode(
        text or "", add_special_tokens=False
    ).ids


@pytest.fixture
def as_if_large(settings, several_partitions):
    """Simulate a large corpus by disabling broadcasts and using many small Arrow batches."""
    settings(
        {
            BROADCAST_LIMIT_SETTING: "-1",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.execution.arrow.maxRecordsPerBatch": "97",
        }
    )
