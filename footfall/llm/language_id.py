"""Word-based language identification with backoff to character n-grams.

An in-vocabulary word is scored by its log frequency in each language. An out-of-vocabulary word is
scored by the mean over its longest n-grams seen in training, down to single letters
(Jauhiainen, Lindén and Jauhiainen, "HeLI, a word-based backoff method", 2016). Words are
lower-cased runs of letters, padded with a space at either end for n-gram extraction.
"""

import functools
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from footfall.llm import arrays
from footfall.llm.corpus import bounded_sample, text_or_empty
from footfall.llm.tasks import map_texts

UNDETERMINED = "und"

_WORD_LEVEL = 0
_WORD_CHARACTERS = r"\p{L}\p{M}"
_COUNTS_SCHEMA = "lang string, level byte, feature long, count long"


@dataclass(frozen=True)
class Frequencies:
    """A sparse table of per-language frequencies for words, or for n-grams of one length.

    A gain is the log ratio of a feature's frequency in a language to the frequency assumed for
    unseen features, so a language without the feature needs no entry.
    """

    features: pd.Index
    bounds: np.ndarray
    languages: np.ndarray
    gains: np.ndarray

    @classmethod
    def of(
        cls, features: np.ndarray, languages: np.ndarray, counts: np.ndarray
    ) -> "Frequencies":
        """Build a table from one count per (feature, language) pair."""
        order = np.lexsort([languages, features])
        features = features[order]
        languages = languages[order]
        counts = counts[order]
        totals = np.bincount(languages, counts)
        offsets = arrays.find_run_offsets(features)
        unseen_frequency = 0.1 / totals.max(initial=1)
        gains = np.log(counts / totals[languages] / unseen_frequency).astype(np.float32)
        return cls(pd.Index(features[offsets[:-1]]), offsets, languages, gains)

    def add_to(
        self,
        scores: np.ndarray,
        text_indices: np.ndarray,
        rows: np.ndarray,
        weights: np.ndarray,
    ):
        """Add the gains in ``rows``, scaled by ``weights``, to ``scores[text, language]``."""
        sizes = self.bounds[rows + 1] - self.bounds[rows]
        entries = arrays.concat_ranges(self.bounds[rows], sizes)
        flat_indices = (
            np.repeat(text_indices * scores.shape[1], sizes) + self.languages[entries]
        )
        gains = self.gains[entries] * np.repeat(weights, sizes)
        scores += np.bincount(flat_indices, gains, scores.size).reshape(scores.shape)


@dataclass(frozen=True)
class LanguageModel:
    """The sorted ``languages`` and their frequencies by level: whole words, or an n-gram length."""

    languages: list[str]
    levels: dict[int, Frequencies]

    def predict(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's most likely language and its probability under a uniform prior."""
        code_points, offsets = arrays.to_lowercase_code_points(texts)
        starts, ends = _find_word_spans(code_points, offsets)
        text_indices = arrays.parent_indices(np.searchsorted(starts, offsets))
        scores = np.zeros((len(texts), max(len(self.languages), 1)))
        for level, table in self.levels.items():
            features, word_indices = _extract_features(code_points, starts, ends, level)
            rows = table.features.get_indexer(features)
            word_indices = word_indices[rows >= 0]
            rows = rows[rows >= 0]
            n_matches = np.bincount(word_indices, minlength=len(starts))
            table.add_to(
                scores, text_indices[word_indices], rows, 1 / n_matches[word_indices]
            )
            starts = starts[n_matches == 0]
            ends = ends[n_matches == 0]
            text_indices = text_indices[n_matches == 0]
        has_prediction = np.logical_or.reduceat(
            arrays.character_class(r"\p{L}")[code_points], offsets[:-1]
        )
        has_prediction &= bool(self.languages)
        labels = np.array([*self.languages, UNDETERMINED], object)
        confidence = 1 / np.exp(scores - scores.max(axis=1, keepdims=True)).sum(axis=1)
        return (
            labels[np.where(has_prediction, scores.argmax(axis=1), -1)],
            confidence * has_prediction,
        )


def fit_language_model(
    documents: DataFrame, sample_bytes: int = 32 << 20, max_ngram_length: int = 5
) -> LanguageModel:
    """Fit a model by counting words and n-grams in the ``text`` of rows with a non-null ``lang``.

    The sample holds whole texts totalling about ``sample_bytes``, stratified equally by language,
    which bounds the model size. Every word and n-gram in the sample is kept.
    """
    labelled = documents.select("doc_id", col("lang").cast("string"), "text")
    sample = bounded_sample(
        labelled.dropna(subset=["lang", "text"]), sample_bytes, ["lang"]
    )
    levels = [_WORD_LEVEL, *range(max_ngram_length, 0, -1)]
    counts = map_texts(
        sample, functools.partial(_count_features, levels), _COUNTS_SCHEMA, 1 << 20
    )
    counts = (
        counts.groupBy("lang", "level", "feature")
        .agg(F.sum("count").alias("count"))
        .toArrow()
    )
    language_indices, labels = pd.factorize(counts["lang"].to_pandas(), sort=True)
    level, feature, count = (
        counts[name].to_numpy() for name in ("level", "feature", "count")
    )
    columns = feature, language_indices.astype(np.int32), count
    tables = {
        n: Frequencies.of(*[column[level == n] for column in columns]) for n in levels
    }
    return LanguageModel(list(labels), tables)


def identify_languages(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id``, ``lang_pred`` and a ``score`` from 0 to 1 per row, using its full text.

    A null text or one without letters is ``und`` with score 0, as is every text if the model has no
    languages. Ties, such as for an unknown script, resolve to the first language in sorted order.
    Rows with null or duplicate ids are processed normally, other columns are ignored, and empty
    input returns no rows.
    """
    broadcast_model = documents.sparkSession.sparkContext.broadcast(model)
    texts = documents.select("doc_id", text_or_empty().alias("text"))
    schema = (
        StructType(texts.schema.fields[:1])
        .add("lang_pred", "string")
        .add("score", "double")
    )

    def predict_batch(batch: pa.RecordBatch) -> Iterator[list]:
        yield [batch["doc_id"], *broadcast_model.value.predict(batch["text"])]

    return map_texts(texts, predict_batch, schema)


def _find_word_spans(
    code_points: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    return arrays.find_true_runs(
        arrays.character_class(_WORD_CHARACTERS)[code_points], offsets
    )


def _extract_features(
    code_points: np.ndarray, starts: np.ndarray, ends: np.ndarray, level: int
) -> tuple:
    """Return the hashes of the words or their n-grams, and the word index of each hash."""
    word_indices = np.arange(len(starts))
    if level != _WORD_LEVEL:
        # Skip padding for unigrams: a lone space carries no language signal.
        padding = int(level > 1)
        counts = np.maximum(ends - starts + 2 * padding - level + 1, 0)
        word_indices = np.repeat(word_indices, counts)
        starts = arrays.concat_ranges(starts - padding, counts)
        ends = starts + level
    return arrays.hash_spans(code_points, starts, ends).view(np.int64), word_indices


def _count_features(levels: list[int], batch: pa.RecordBatch) -> Iterator[list]:
    languages = batch["lang"].to_numpy(zero_copy_only=False)
    for language in set(languages):
        code_points, offsets = arrays.to_lowercase_code_points(
            batch["text"].filter(languages == language)
        )
        starts, ends = _find_word_spans(code_points, offsets)
        for level in levels:
            features, _ = _extract_features(code_points, starts, ends, level)
            features, counts = np.unique(features, return_counts=True)
            yield [
                pa.repeat(language, len(counts)),
                np.full(len(counts), level),
                features,
                counts,
            ]
