"""Tests that token length histogram statistics match those computed directly from the raw lengths."""

from collections import Counter

from pyspark.sql import functions as F

from pumplake.llm import lengths, pieces, queries
from tests.building import make_df, collect_rows
from tests.llm.inventing import EDGE_CASE_TEXTS, documents, random_text


def test_computes_totals_quantiles_and_truncation_stats(spark):
    raw_lengths = [
        None,
        0,
        1,
        1,
        7,
        7,
        7,
        lengths.LENGTH_BUCKET_WIDTH,
        lengths.LENGTH_BUCKET_WIDTH + 1,
        10**9,
    ]
    doc_lengths = [length or 0 for length in raw_lengths]
    docs_df = make_df(
        spark,
        "length long, n_tokens string, n_docs string",
        [(length, "x", "y") for length in raw_lengths],
    )
    histogram_df = lengths.build_length_histogram(docs_df, F.col("length"))

    assert collect_rows(
        histogram_df,
        "n_tokens",
        "n_docs",
        "docs_from",
        "tokens_from",
        "quantile",
        "truncated_tokens",
    ) == [
        (
            limit,
            doc_lengths.count(limit),
            sum(length >= limit for length in doc_lengths),
            sum(length for length in doc_lengths if length >= limit),
            sum(length <= limit for length in doc_lengths) / len(doc_lengths),
            sum(min(length, limit) for length in doc_lengths),
        )
        for limit in sorted(set(doc_lengths))
    ]
    assert lengths.count_docs_and_tokens(histogram_df) == (10, sum(doc_lengths))
    expected_quantiles = {
        0: 0,
        0.2: 0,
        0.21: 1,
        0.7: 7,
        0.71: lengths.LENGTH_BUCKET_WIDTH,
        1: 10**9,
    }
    assert (
        dict(
            collect_rows(
                lengths.compute_length_quantiles(histogram_df, list(expected_quantiles))
            )
        )
        == expected_quantiles
    )
    limits = [0, 3, 7, 5000, 2 * 10**9]
    assert collect_rows(
        lengths.compute_truncation_stats(histogram_df, limits),
        "context_limit",
        "docs_cut",
        "truncated_tokens",
    ) == [
        (
            limit,
            sum(length > limit for length in doc_lengths),
            sum(min(length, limit) for length in doc_lengths),
        )
        for limit in limits
    ]


def test_handles_empty_input(spark):
    histogram_df = lengths.build_length_histogram(
        documents(spark, []), F.length("text")
    )
    assert (
        collect_rows(histogram_df)
        == collect_rows(lengths.compute_length_quantiles(histogram_df, [0.5]))
        == []
    )
    assert collect_rows(lengths.compute_truncation_stats(histogram_df, [8])) == [
        (8, 0, 0, 0)
    ]


def test_token_counts_match_sentencepiece_for_edge_case_and_long_texts(
    spark, vocabulary, library
):
    texts = [*EDGE_CASE_TEXTS, random_text(0, 100_000)]
    histogram_df = lengths.build_length_histogram(
        documents(spark, texts), pieces.token_count("text", vocabulary)
    )
    assert dict(collect_rows(histogram_df, "n_tokens", "n_docs")) == Counter(
        len(library.encode(t or "")) + 1 for t in texts
    )


def test_histogram_report_counts_every_document(spark, corpus, corpus_rows, library):
    expected = Counter(len(library.encode(row["text"])) + 1 for row in corpus_rows)
    assert (
        dict(
            collect_rows(
                queries.token_length_histogram(spark, corpus), "n_tokens", "n_docs"
            )
        )
        == expected
    )
