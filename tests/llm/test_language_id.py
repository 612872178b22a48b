"""Test PPM code lengths against a reference implementation, and accuracy on held-out documents."""

from __future__ import annotations

import math
import zlib
from collections import Counter, defaultdict
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from deskscope.llm import jobs, language_id
from deskscope.llm.language_id import (
    gram_bits,
    filter_by_language_confidence,
    train_language_model,
)
from tests.llm.corpus import SYLLABLES, create_documents_df, generate_text, table
from tests.support import collect_by_key, collect_rows, read_table_rows

NGRAM_ORDER = 3
TRAINING_DOCS = [
    {"lang": lang, "text": generate_text(Random(seed), 60, lang)}
    for lang in SYLLABLES
    for seed in range(12)
]


def _byte_contexts(text: str):
    """Return each byte paired with its preceding contexts, longest first."""
    data = b"\xff" * NGRAM_ORDER + text.encode()
    return [
        (
            data[index],
            [data[start:index] for start in range(index - NGRAM_ORDER, index + 1)],
        )
        for index in range(NGRAM_ORDER, len(data))
    ]


def _reference_bits(training_texts: list[str], text: str) -> float:
    counts_by_context = defaultdict(Counter)
    for byte, contexts in (
        entry for sample in training_texts for entry in _byte_contexts(sample)
    ):
        for context in contexts:
            counts_by_context[context][byte] += 1
    bits = 0.0
    for byte, contexts in _byte_contexts(text):
        excluded = set()
        for byte_counts in filter(None, map(counts_by_context.get, contexts)):
            total = sum(
                count for symbol, count in byte_counts.items() if symbol not in excluded
            ) + len(byte_counts)
            bits += math.log2(total / byte_counts.get(byte, len(byte_counts)))
            if byte in byte_counts:
                break
            excluded |= byte_counts.keys()
        else:
            bits += math.log2(256 - len(excluded))
    return bits


def _collect_predictions(spark, model, texts) -> list[dict]:
    predictions_df = create_documents_df(spark, texts).select(
        "doc_id", model.predict(F.col("text")).alias("prediction")
    )
    return [row["prediction"] for row in collect_rows(predictions_df.orderBy("doc_id"))]


@pytest.fixture(scope="module")
def model(spark):
    invalid_docs = [
        {"lang": None, "text": "zzz"},
        {"lang": "xx", "text": None},
        {"lang": "yy", "text": ""},
    ]
    return train_language_model(table(spark, TRAINING_DOCS + invalid_docs), NGRAM_ORDER)


def test_code_lengths_match_reference(model):
    texts = ["", "t", generate_text(Random(99), 40, "de"), "unseen 日本語 \0 thing", ""]
    expected = [
        [
            _reference_bits(
                [row["text"] for row in TRAINING_DOCS if row["lang"] == lang], text
            )
            for lang in sorted(SYLLABLES)
        ]
        for text in texts
    ]
    assert model.code_lengths(pa.array(texts)) == pytest.approx(np.array(expected))


def test_only_rare_ngrams_require_tree_lookups(model, monkeypatch):
    lookups = []

    def spy_gram_bits(tree, ngrams):
        lookups.append(ngrams[ngrams & 0xFF != 0xFF].tolist())
        return gram_bits(tree, ngrams)

    monkeypatch.setattr(language_id, "gram_bits", spy_gram_bits)
    model.code_lengths(pa.array([*[row["text"] for row in TRAINING_DOCS], "Это"]))
    assert [len(ngrams) for ngrams in lookups] == [len("Это".encode())] * len(SYLLABLES)
    assert all(ngrams == sorted(ngrams) for ngrams in lookups)


@pytest.mark.parametrize(
    ("order", "ready"),
    [(NGRAM_ORDER, 0), (NGRAM_ORDER, 600), (0, 20), (language_id.MAX_ORDER, 10**6)],
)
def test_code_length_cache_is_bounded_and_preserves_results(
    spark, monkeypatch, order, ready
):
    monkeypatch.setattr(language_id, "READY_CODE_LENGTHS", ready)
    invalid_docs = [
        {"lang": None, "text": "zzz"},
        {"lang": "en", "text": None},
        {"lang": "en", "text": ""},
    ]
    trained_model = train_language_model(
        table(spark, TRAINING_DOCS + TRAINING_DOCS[:3] + invalid_docs), order
    )
    texts = pa.array(
        ["", *[generate_text(Random(96), 200, "fr")] * 2, "unseen 日本語 \0 thing", ""]
    )
    ngrams, offsets = language_id._extract_ngrams(texts, order)
    uncached_lengths = [
        np.add.reduceat(gram_bits(tree, ngrams), offsets).tolist()
        for tree in trained_model.trees.values()
    ]
    assert trained_model.code_lengths(texts).T.tolist() == uncached_lengths
    assert sum(map(len, trained_model.common_bits.values())) <= ready


def test_pruned_model_has_valid_probabilities_and_identifies_languages(
    spark, as_if_large
):
    pruned_model = train_language_model(
        table(spark, TRAINING_DOCS), NGRAM_ORDER, max_nodes=450
    )
    assert (
        300
        < sum(
            len(level.grams) for tree in pruned_model.trees.values() for level in tree
        )
        <= 450
    )
    for context in (b"the", b"sch", b"???"):
        probabilities = np.exp2(
            -gram_bits(
                pruned_model.trees["en"],
                int.from_bytes(context, "big") << 8 | np.arange(255),
            )
        )
        assert 0.999 < probabilities.sum() < 1
    texts = [generate_text(Random(98), 15, lang) for lang in SYLLABLES]
    assert [
        row["lang_pred"] for row in _collect_predictions(spark, pruned_model, texts)
    ] == list(SYLLABLES)


def test_accuracy_on_held_out_sample_documents(spark, sample_dir):
    predictions = collect_by_key(jobs.document_languages(spark, sample_dir), "doc_id")
    docs = read_table_rows(sample_dir, "documents")
    held_out = [row for row in docs if zlib.crc32(str(row["doc_id"]).encode()) % 4 == 2]
    assert {doc_id for doc_id, row in predictions.items() if row["held_out"]} == {
        row["doc_id"] for row in held_out
    }
    is_correct = [
        predictions[row["doc_id"]]["lang_pred"] == row["lang"]
        for row in held_out
        if row["lang"] and row["text"]
    ]
    assert len(predictions) == len(docs) and np.mean(is_correct) > 0.98
    assert all(0 <= row["score"] <= 1 for row in predictions.values())


def test_non_alphabetic_texts_are_undetermined_and_long_texts_are_not_truncated(
    spark, model
):
    mostly_german = f"{generate_text(Random(1), 100_000, 'en')} {generate_text(Random(2), 300_000, 'de')}"
    *non_alphabetic_predictions, long_text_prediction = _collect_predictions(
        spark, model, [None, "", "12 + 3 … €", mostly_german]
    )
    assert (
        non_alphabetic_predictions
        == [{"lang_pred": "und", "score": 0.0, "bits_per_byte": None}] * 3
    )
    assert (long_text_prediction["lang_pred"], long_text_prediction["score"]) == (
        "de",
        1.0,
    )


def test_tie_is_broken_alphabetically_and_filtered_out(spark):
    docs_df = table(
        spark, [{"lang": lang, "text": "same words"} for lang in ("b", "a", "b", "a")]
    )
    tied_model = train_language_model(docs_df)
    [prediction] = _collect_predictions(spark, tied_model, ["same"])
    assert (prediction["lang_pred"], prediction["score"]) == (
        "a",
        0.5,
    ) and collect_rows(filter_by_language_confidence(docs_df, tied_model)) == []


def test_filter_keeps_only_high_confidence_rows_and_preserves_columns(spark, model):
    french_text = generate_text(Random(97), 30, "fr")
    docs_df = table(
        spark,
        [
            {"text": text}
            for text in (
                french_text,
                french_text,
                None,
                "",
                "1234",
                "Это совсем другой язык",
            )
        ],
    )
    assert (
        collect_rows(filter_by_language_confidence(docs_df, model))
        == collect_rows(docs_df)[:2]
    )


def test_predicts_undetermined_without_training_data(spark):
    empty_model = train_language_model(create_documents_df(spark, []))
    assert _collect_predictions(spark, empty_model, ["words"]) == [
        {"lang_pred": "und", "score": 0.0, "bits_per_byte": None}
    ]
