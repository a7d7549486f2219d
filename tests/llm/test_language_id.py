"""Check language identification against a reference implementation and on held-out documents."""

import collections
import math

import pytest
import regex
from pyspark.sql.functions import count

from footfall.llm import queries
from footfall.llm.corpus import bounded_sample
from footfall.llm.language_id import fit_language_model, identify_languages
from tests.llm import support
from tests.support import read_input, rows

LABELLED_DOCUMENT_SCHEMA = "doc_id long, text string, lang string"
ALPHABETS = {"one": "abcdefg", "three": "αβγδεa", "two": "defghié"}


def features(word, level):
    padded = f" {word} " if level > 1 else word
    return (
        [padded[n : n + level] for n in range(len(padded) - level + 1)]
        if level
        else [word]
    )


def brute_force_language_id(training, documents):
    def tokenize(text):
        return regex.findall(r"[\p{L}\p{M}]+", (text or "").lower())

    counts_by_level = {
        level: {lang: collections.Counter() for lang in ALPHABETS}
        for level in (0, 5, 4, 3, 2, 1)
    }
    for _, text, lang in training:
        for level, counts in counts_by_level.items():
            counts[lang].update(
                feature for word in tokenize(text) for feature in features(word, level)
            )
    totals = {
        level: {lang: freqs.total() for lang, freqs in counts.items()}
        for level, counts in counts_by_level.items()
    }
    for doc_id, text in documents:
        log_probs = dict.fromkeys(ALPHABETS, 0.0)
        for word in tokenize(text):
            for level, counts in counts_by_level.items():
                known = [
                    f
                    for f in features(word, level)
                    if any(f in freqs for freqs in counts.values())
                ]
                unseen_prob = 0.1 / max(totals[level].values())
                for lang, freqs in counts.items():
                    log_probs[lang] += sum(
                        math.log(freqs[f] / totals[level][lang] or unseen_prob)
                        / len(known)
                        for f in known
                    )
                if known:
                    break
        best_lang = max(log_probs, key=log_probs.get)
        score = 1 / sum(
            math.exp(log_prob - log_probs[best_lang]) for log_prob in log_probs.values()
        )
        yield (doc_id, best_lang, score) if tokenize(text) else (doc_id, "und", 0.0)


def test_predictions_follow_backoff_rule(spark, as_if_large):
    training = [
        (n, support.text(n, 80 + n, letters=ALPHABETS[lang]), lang)
        for n, lang in enumerate([*ALPHABETS] * 5)
    ]
    invalid_rows = [(90, None, "four"), (91, "abc abc", None), (None, "", "one")]
    model = fit_language_model(
        support.with_clashing_columns(
            support.table(spark, training + invalid_rows, LABELLED_DOCUMENT_SCHEMA)
        )
    )
    documents = [
        (n, support.text(f"new{n}", 1 + n % 3, letters="acdefghα").title())
        for n in range(80)
    ]
    documents += support.make_edge_case_documents() + [
        (200, "12 + 34 = 46"),
        (201, "東京"),
    ]
    result = identify_languages(
        support.with_clashing_columns(support.table(spark, documents)), model
    )
    expected = rows(brute_force_language_id(training, documents))
    assert rows(result) == [
        (doc_id, lang, pytest.approx(score, abs=1e-4))
        for doc_id, lang, score in expected
    ]


def test_accuracy_on_held_out_documents(spark, medium_dir):
    languages = {
        row["doc_id"]: row["lang"] for row in read_input(medium_dir, "documents")
    }
    held_out_df = queries.document_languages(spark, medium_dir).filter(
        "held_out and lang_pred != 'und'"
    )
    is_correct = [
        row.lang_pred == languages[row.doc_id] for row in held_out_df.collect()
    ]
    assert len(is_correct) > 200 and sum(is_correct) / len(is_correct) > 0.97


def test_language_is_undetermined_without_training_data(spark):
    model = fit_language_model(support.table(spark, [], LABELLED_DOCUMENT_SCHEMA))
    documents_df = support.table(spark, [(1, "words")])
    assert rows(identify_languages(documents_df, model)) == [(1, "und", 0.0)]
    assert rows(identify_languages(support.table(spark, []), model)) == []


def test_bounded_sample_respects_size_limit_and_keeps_rare_strata(spark):
    documents = [(n, "x" * 936, "common" if n > 2 else "rare") for n in range(1000)]
    sample_df = bounded_sample(
        support.table(spark, documents, LABELLED_DOCUMENT_SCHEMA), 100_000, ["lang"]
    )
    counts = dict(rows(sample_df.groupBy("lang").agg(count("*"))))
    assert counts["rare"] == 3 and counts["common"] == pytest.approx(50, abs=15)
