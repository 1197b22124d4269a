"""Tests for base quality metrics, the CRF and document filtering. The texts generated here are synthetic."""

import random
import re
from collections import Counter
from itertools import product

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from pumplake.llm import crf, quality, queries
from tests.building import make_df, collect_rows
from tests.llm.inventing import (
    EDGE_CASE_TEXTS,
    documents,
    random_text,
    collect_records,
    random_words,
)

BASE_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]
WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")


def reference_base_metrics(text: str | None) -> tuple:
    words = WORD_PATTERN.findall(text or "")
    lines = list(filter(WORD_PATTERN.search, (text or "").split("\n")))
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    n_repeat_words = len(
        {
            start + k
            for start, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for k in range(8)
        }
    )
    n_symbols, failed = len(re.findall(r"[#*$%&|<>]", text or "")), len(
        words
    ) < 20 or 100 * n_repeat_words > 30 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        failed,
    )


def make_article(seed: int) -> str:
    return "\n".join(
        random_text(10 * seed + line, 25 + 9 * line).capitalize() + "."
        for line in range(2 + seed % 4)
    )


def test_viterbi_and_marginals_match_brute_force():
    rng = np.random.default_rng(0)
    for length in [1, 2, 6, 6, 6]:
        model = crf.LinearChainCRF(rng.normal(size=3), rng.normal(size=(2, 2)))
        features = rng.normal(size=(7, 3))
        scores, paths = features @ model.weights, np.array(
            list(product([0, 1], repeat=length))
        )
        path_weights = np.exp(
            paths @ scores[:length]
            + model.transitions[paths[:, :-1], paths[:, 1:]].sum(axis=1)
        )
        transition_counts = [
            np.bincount(2 * path[:-1] + path[1:], minlength=4) for path in paths
        ]
        assert model.viterbi(features[:length]) == paths[path_weights.argmax()].tolist()

        mask = np.arange(7)[:, None] < length
        log_partition, marginals, expected_transitions = crf.forward_backward(
            scores[:, None], mask, model.transitions
        )
        assert log_partition == pytest.approx(np.log(path_weights.sum()))
        assert marginals[mask] == pytest.approx(
            path_weights @ paths / path_weights.sum()
        )
        assert expected_transitions.ravel() == pytest.approx(
            path_weights @ transition_counts / path_weights.sum()
        )


def test_base_metrics_match_brute_force(spark):
    rng = random.Random(0)
    fragments = ["a ", "a ", "a ", "é<", "\n", "\n", " \r", "#"]
    texts = ["".join(rng.choices(fragments, k=rng.randint(0, 150))) for _ in range(300)]
    boundary_texts = [
        f"{random_text(1, 9)} {random_text(2, n_filler)} {random_text(1, 9)}"
        for n_filler in (41, 42)
    ]
    texts += [
        *EDGE_CASE_TEXTS,
        *boundary_texts,
        random_text(3, 19),
        random_text(3, 20),
        "a " * 8,
        "a " * 9,
        random_text(4, 100_000) * 2,
    ]
    assert [
        tuple(map(row.get, BASE_COLUMNS))
        for row in collect_records(quality.assess_quality(documents(spark, texts)))
    ] == [reference_base_metrics(text) for text in texts]


def test_fitted_model_detects_boilerplate_headers_and_low_quality_documents(spark):
    def make_low_quality_text(seed: int) -> str:
        return "\n".join(" | ".join(random_words(seed + line, 15)) for line in range(3))

    texts = [
        f"Home About Contact\n{make_article(seed)}" if seed % 2 else make_article(seed)
        for seed in range(80)
    ]
    label_rows = [
        *((doc_id, int(doc_id < 80)) for doc_id in range(100)),
        (0, 1),
        (1, None),
        (None, 0),
        (500, 0),
    ]
    labels_df = make_df(spark, "doc_id long, quality int", label_rows)
    model = quality.fit_line_model(
        documents(
            spark, [*texts, *map(make_low_quality_text, range(0, 190, 10)), None]
        ),
        labels_df,
    )

    unseen_df = documents(
        spark,
        [
            f"Log in Help\n\n{make_article(201)}",
            make_article(202),
            make_low_quality_text(900),
        ],
    )
    assessed_df = quality.assess_quality(unseen_df, model).withColumn(
        "content", quality.strip_boilerplate()
    )
    assert [
        (row["boilerplate_lines"], row["kept"], row["content"])
        for row in collect_records(assessed_df)
    ] == [
        ([0], True, "\n" + make_article(201)),
        ([], True, make_article(202)),
        ([0, 1, 2], False, ""),
    ]


def test_handles_missing_labels_empty_input_duplicates_and_column_collisions(spark):
    rows = [
        (None, make_article(1)),
        (None, make_article(1)),
        (2, None),
        (3, make_article(2).upper().replace(" ", "!! ")),
    ]
    docs_df = make_df(spark, "doc_id long, text string", rows).withColumns(
        {"kept": F.lit(False), "quality": F.lit(5)}
    )
    model = quality.fit_line_model(
        docs_df, make_df(spark, "doc_id long, quality int", [])
    )
    assert model is quality.PRIOR_MODEL
    assert (
        collect_rows(quality.drop_low_quality(docs_df, model))
        == [(None, make_article(1), False, 5)] * 2
    )
    assert collect_records(quality.assess_quality(documents(spark, []))) == []


def test_held_out_accuracy(spark, corpus):
    docs_df, labels_df = (
        spark.read.parquet(f"{corpus}/{name}.parquet")
        for name in ("documents", "labels")
    )
    model = quality.fit_line_model(docs_df, labels_df.filter("doc_id % 2 = 0"))
    assessed_df = quality.assess_quality(
        docs_df.join(labels_df.filter("doc_id % 2 = 1"), "doc_id"), model
    ).filter("NOT base_failed")
    keep_rate_by_label = dict(
        assessed_df.groupBy("quality").agg(F.avg(F.col("kept").cast("int"))).collect()
    )
    assert keep_rate_by_label[0] < 0.05 and keep_rate_by_label[1] > 0.98


def test_quality_report_assesses_every_document(spark, corpus, corpus_rows):
    rows = collect_records(queries.document_quality(spark, corpus))
    assert [tuple(map(row.get, BASE_COLUMNS)) for row in rows] == [
        reference_base_metrics(row["text"]) for row in corpus_rows
    ]
    low_quality_ids = {
        label["doc_id"]
        for label in pq.read_table(f"{corpus}/labels.parquet").to_pylist()
        if not label["quality"]
    }
    assert not any(
        row["kept"]
        for row in rows
        if row["base_failed"] or row["doc_id"] in low_quality_ids
    )
