"""Tests for language identification. The toy languages defined here are synthetic."""

import math
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from pumplake.llm import kneser_ney, language, queries
from tests.building import make_df, collect_rows
from tests.llm.inventing import EDGE_CASE_TEXTS, documents, random_text, collect_records

LETTERS_BY_LANGUAGE = {"one": "aaabbcde", "two": "abcddeee", "three": "абвгд"}
LABELLED_SCHEMA = "lang string, text string"


def reference_ngrams(text: str) -> list[str]:
    padded = f"^^ {text} "
    return [padded[start : start + 4] for start in range(len(padded) - 3)]


def reference_bits_per_symbol(train_texts: list[str], text: str) -> float:
    """Compute cross-entropy in bits per symbol using the standard interpolated Kneser-Ney recursion."""
    counts = {
        4: Counter(
            gram for example in train_texts for gram in reference_ngrams(example)
        )
    }
    for order in (3, 2, 1):
        counts[order] = Counter(gram[1:] for gram in counts[order + 1])

    def probability(gram: str) -> float:
        if not gram:
            return 2**-16
        order_counts = counts[len(gram)]
        n1, n2 = (list(order_counts.values()).count(freq) + 1 for freq in (1, 2))
        discount = n1 / (n1 + 2 * n2)
        context_counts = [
            n for other, n in order_counts.items() if other[:-1] == gram[:-1]
        ]
        if not context_counts:
            return probability(gram[1:])
        return (
            max(order_counts[gram] - discount, 0)
            + discount * len(context_counts) * probability(gram[1:])
        ) / sum(context_counts)

    return np.mean([-math.log2(probability(gram)) for gram in reference_ngrams(text)])


def test_kneser_ney_matches_reference_and_stays_normalized_after_pruning(spark):
    train_texts = [random_text(seed, 60, "aaabbcde") for seed in range(5)]
    counts_df = kneser_ney.count_ngrams(
        make_df(
            spark, "group string, text string", [("x", text) for text in train_texts]
        )
    )
    full, pruned = (
        kneser_ney.fit_character_models(
            counts_df.toDF("lang", "gram", "count"), ["x"], size
        )
        for size in (10**6, 200)
    )

    texts = [random_text(9, 20, "abcdez"), "a"]
    _, entropies = full.cross_entropies(
        pa.array([f"7. {text.upper()}!\n" for text in texts])
    )
    assert entropies[:, 0] == pytest.approx(
        [reference_bits_per_symbol(train_texts, text) for text in texts], rel=1e-5
    )

    assert 0 < sum(len(table.hashes) for table in pruned.shares.values()) <= 200
    for context in (" aa", "edc", "zzz"):
        grams = np.arange(2**16, dtype=np.uint64) << 48 | int.from_bytes(
            context.encode("utf-16-le"), "little"
        )
        assert [
            next(models.probabilities(grams)).sum() for models in (full, pruned)
        ] == pytest.approx([1, 1], abs=1e-5)


def test_identifies_known_languages_and_rejects_unknown(spark):
    rows = [
        (lang, random_text(seed, 10 + seed, letters))
        for lang, letters in LETTERS_BY_LANGUAGE.items()
        for seed in range(150)
    ]
    identifier = language.fit_identifier(
        make_df(
            spark,
            LABELLED_SCHEMA,
            [*rows, (None, "xyz"), ("four", None), ("five", "12")],
        )
    )
    assert identifier.models.languages == sorted(LETTERS_BY_LANGUAGE)

    known = [
        (lang, random_text(-size, size, letters))
        for lang, letters in LETTERS_BY_LANGUAGE.items()
        for size in (15, 200, 100_000)
    ]
    texts = [
        *(text for _, text in known),
        random_text(0, 50, "uvwxyz"),
        random_text(0, 500, "abccccde"),
        *EDGE_CASE_TEXTS,
    ]
    docs_df = documents(spark, texts).withColumns(
        {"Score": F.lit("stale"), "lang": F.lit("two")}
    )
    predictions = collect_records(identifier.predict(docs_df))
    assert [(row["lang_pred"], row["rejected"]) for row in predictions[:9]] == [
        (lang, False) for lang, _ in known
    ]
    assert all(0.9 < row["score"] <= 1 for row in predictions[:9])
    assert all(
        row["lang_pred"] in LETTERS_BY_LANGUAGE
        and row["rejected"]
        and row["score"] == 0
        for row in predictions[9:11]
    )
    for text, row in zip(EDGE_CASE_TEXTS, predictions[11:], strict=True):
        assert (row["lang_pred"] == "und") == (
            not any(map(str.isalpha, text or ""))
        ) and 0 <= row["score"] <= 1
    assert collect_records(identifier.predict(documents(spark, []))) == []


def test_fits_one_example_per_language_and_breaks_ties_by_name(spark):
    rows = [(f"l{i:02}", chr(0x4E00 + i) * 9) for i in range(30)]
    identifier = language.fit_identifier(
        make_df(spark, LABELLED_SCHEMA, [*rows, ("twin", rows[0][1])])
    )
    predictions = collect_records(
        identifier.predict(make_df(spark, LABELLED_SCHEMA, rows)), "lang"
    )
    assert [row["lang_pred"] for row in predictions] == [lang for lang, _ in rows]
    assert predictions[0]["score"] == pytest.approx(0.5)


def test_predicts_undetermined_without_training_data(spark):
    identifier = language.fit_identifier(make_df(spark, LABELLED_SCHEMA, []))
    assert collect_rows(
        identifier.predict(documents(spark, ["text"])), "lang_pred", "score"
    ) == [("und", 0)]


def test_language_report_held_out_accuracy(spark, corpus, corpus_rows):
    pairs = zip(
        corpus_rows,
        collect_records(queries.document_languages(spark, corpus)),
        strict=True,
    )
    held_out = [
        (row["lang"] == pred["lang_pred"], pred["rejected"])
        for row, pred in pairs
        if pred["held_out"]
    ]
    accuracy, rejection_rate = np.mean(held_out, axis=0)
    assert 200 < len(held_out) < 300 and accuracy > 0.97 and rejection_rate < 0.03
