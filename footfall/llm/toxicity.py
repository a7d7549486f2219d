"""Toxicity scoring with a convolutional classifier and per-language thresholds.

The network is fitted on a bounded sample of labelled texts. Scoring and calibration cover all rows.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    explode,
    floor,
    lit,
    map_from_entries,
    octet_length,
    struct,
    try_element_at,
    zeroifnull,
)
from pyspark.sql.types import StructType

from footfall.llm import arrays
from footfall.llm.corpus import ScratchSpace, bounded_sample, text_or_empty
from footfall.llm.tasks import map_texts
from footfall.llm.text_cnn import TextCnn, TrainingConfig, train
from footfall.operators.skew import earlier, skew_join

_SAMPLE_CHUNKS = 16
_STEM_LENGTH = 5
_THRESHOLD_STEPS = 100


def fit_toxicity_model(
    documents: DataFrame,
    labels: DataFrame,
    sample_bytes: int = 64 << 20,
    config: TrainingConfig = TrainingConfig(),
) -> TextCnn:
    """Train a classifier on the texts whose ``doc_id`` has a 0/1 ``toxic`` label in ``labels``.

    The sample contains complete texts totalling about ``sample_bytes``, which bounds training
    memory and model size. Texts are deduplicated. Null labels and ids are ignored, and conflicting
    labels resolve to toxic. If there are no toxic examples, every text scores zero.
    """

    def hash_batch(batch: pa.RecordBatch) -> Iterator[list]:
        word_hashes, offsets = _hash_words(batch["text"])
        yield [arrays.to_binary_array(word_hashes.ravel(), 2 * offsets), batch["toxic"]]

    with ScratchSpace(documents.sparkSession) as scratch:
        texts = documents.select("doc_id", text_or_empty().alias("text"))
        labelled = skew_join(
            texts, scratch.lookup(_deduplicate_labels(labels)), ["doc_id"]
        )
        sample = bounded_sample(labelled, sample_bytes)
        examples = map_texts(sample, hash_batch, "words binary, toxic int").groupBy(
            "words"
        )
        examples = examples.agg(F.max("toxic")).repartition(_SAMPLE_CHUNKS)
        examples = sorted(map(tuple, examples.toLocalIterator()))
    word_hashes = [
        np.frombuffer(packed, np.uint32).reshape(-1, 2) for packed, _ in examples
    ]
    return train(word_hashes, np.array([toxic for _, toxic in examples]), config)


def score_toxicity(
    documents: DataFrame, model: TextCnn, carry: tuple[str, ...] = ()
) -> DataFrame:
    """Return ``doc_id``, the passthrough columns in ``carry`` and a ``score`` in [0, 1] per row.

    The score depends only on the full text. Null texts and texts with no words score the same as a
    text with only out-of-vocabulary words. Rows with null or duplicate ids are scored as usual,
    other columns are ignored, and empty input returns no rows.
    """
    broadcast_model = documents.sparkSession.sparkContext.broadcast(model)
    texts = documents.select("doc_id", *carry, text_or_empty().alias("text"))
    schema = StructType(texts.schema.fields[:-1]).add("score", "double")

    def score_batch(batch: pa.RecordBatch) -> Iterator[list]:
        yield [
            *batch.columns[:-1],
            broadcast_model.value.probabilities(*_hash_words(batch["text"])),
        ]

    return map_texts(texts, score_batch, schema)


def calibrate_thresholds(
    scores: DataFrame, labels: DataFrame, default: float = 0.5, penalty: float = 10.0
) -> DataFrame:
    """Find the ``threshold`` per ``lang`` that minimises misclassifications of labelled ``scores``.

    Each unit of distance from ``default`` costs ``penalty`` errors, so languages with few labels
    stay near the default. Ties are broken by distance from it, then by lowest threshold.
    """
    score_bin = floor(col("score") * _THRESHOLD_STEPS).alias("step")
    counts = (
        skew_join(
            scores.select("doc_id", "lang", score_bin),
            _deduplicate_labels(labels),
            ["doc_id"],
        )
        .filter(col("lang").isNotNull())
        .groupBy("lang", "step")
        .agg(F.sum(2 * col("toxic") - 1).alias("surplus"))
        .groupBy("lang")
        .agg(
            map_from_entries(collect_list(struct("step", "surplus"))).alias("surpluses")
        )
        .withColumn(
            "step", explode(lit(list(range(_THRESHOLD_STEPS))).cast("array<long>"))
        )
    )
    # Raising the threshold past a bin adds a false negative for each of its toxic texts and
    # removes a false positive for each non-toxic one.
    lower_bins_window = earlier(Window.partitionBy("lang").orderBy("step"))
    errors = zeroifnull(
        F.sum(try_element_at("surpluses", "step")).over(lower_bins_window)
    )
    threshold = (col("step") / _THRESHOLD_STEPS).alias("threshold")
    distance = F.abs(col("threshold") - default)
    best = F.min(struct(col("errors") + penalty * distance, distance, "threshold"))[
        "threshold"
    ]
    candidates = counts.select("lang", threshold, errors.alias("errors")).filter(
        "threshold > 0"
    )
    return candidates.groupBy("lang").agg(best.alias("threshold"))


def apply_thresholds(
    scores: DataFrame, thresholds: DataFrame, default: float = 0.5
) -> DataFrame:
    """Add ``threshold`` and ``rejected`` columns, replacing them if they already exist.

    A score equal to the threshold is rejected. A null or uncalibrated ``lang`` uses ``default``.
    """
    thresholds = ScratchSpace(scores.sparkSession).lookup(
        thresholds, octet_length("lang")
    )
    joined = skew_join(scores.drop("threshold"), thresholds, ["lang"], "left")
    joined = joined.fillna({"threshold": default})
    return joined.withColumn("rejected", col("score") >= col("threshold"))


def _deduplicate_labels(labels: DataFrame) -> DataFrame:
    valid_labels = labels.select("doc_id", col("toxic").cast("int")).filter(
        col("toxic").isin(0, 1)
    )
    return valid_labels.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))


def _hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    code_points, offsets = arrays.to_lowercase_code_points(texts)
    starts, ends = arrays.find_true_runs(
        arrays.character_class(r"\p{L}\p{M}\p{N}")[code_points], offsets
    )
    word_hashes = arrays.hash_spans(code_points, starts, ends)
    stem_hashes = ~arrays.hash_spans(
        code_points, starts, np.minimum(ends, starts + _STEM_LENGTH)
    )
    return np.column_stack([word_hashes, stem_hashes]).astype(
        np.uint32
    ), np.searchsorted(starts, offsets)
