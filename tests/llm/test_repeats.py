"""Tests that repeated passages are detected at any offset and removed at exact word boundaries."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from pumplake.llm import queries, repeats
from tests.building import make_df
from tests.llm.inventing import (
    EDGE_CASE_TEXTS,
    documents,
    random_text,
    collect_records,
    random_words,
)


def reference_deduplicated_words(texts: list[str], width: int = 50) -> list[list[str]]:
    """Return each text's words, excluding those in a previously seen window (brute-force reference)."""
    seen, remaining = set(), []
    for text in texts:
        words, repeated = text.split(), set()
        for start in range(len(words) - width + 1):
            if (window_hash := hash(tuple(words[start : start + width]))) in seen:
                repeated.update(range(start, start + width))
            seen.add(window_hash)
        remaining.append(
            [word for index, word in enumerate(words) if index not in repeated]
        )
    return remaining


def test_gear_hashes_match_rolling_hash_definition():
    data = random_text(0, 100).encode()
    rolling_hash = 0
    expected = []
    for byte in data:
        expected.append(
            rolling_hash := ((rolling_hash << 1) + int(repeats.GEAR_TABLE[byte]))
            & 0xFFFF
        )
    assert (
        repeats.compute_gear_hashes(np.frombuffer(data, np.uint8)).tolist() == expected
    )


def test_insertion_changes_only_nearby_chunks():
    original = random_words(1, 2000)
    before, after = (
        repeats.chunk(" ".join(words).encode(), 50)
        for words in (original, [*original[:700], "new", *original[700:]])
    )
    assert len({end - start for _, _, start, end in before}) > 5
    assert (
        len({digest for digest, *_ in before} - {digest for digest, *_ in after}) <= 4
    )


def test_min_length_passage_contains_complete_chunk():
    rng = random.Random(0)
    for seed in range(1500):
        passage = rng.choices("abc", k=50) if seed % 2 else random_words(seed, 50)
        docs = [
            [
                *random_words(-seed - k, rng.randint(0, 40)),
                *passage,
                *random_words(k, rng.randint(0, 40)),
            ]
            for k in (1, 9)
        ]
        left_digests, right_digests = (
            {chunk[0] for chunk in repeats.chunk(" ".join(doc).encode(), 50)}
            for doc in docs
        )
        assert left_digests & right_digests


def test_injected_passage_removal_matches_brute_force(spark):
    rng = random.Random(1)
    passages = [random_text(-size, size) for size in (12, 30, 49, 50, 51, 64, 300)]
    texts = [
        " ".join(
            [
                random_text(n, rng.randint(0, 90)),
                rng.choice(passages),
                random_text(n + 5000, rng.randint(0, 90)),
            ]
        )
        for n in range(1000, 1150)
    ]
    texts += [f"{random_text(n, 5)} {n} {passages[3]}" for n in range(2000, 3200)]
    texts += [
        texts[0],
        passages[6].replace(" ", "\n\t"),
        f"{random_text(7, 70)} x {random_text(7, 70)} y",
        random_text(8, 200_000),
    ]
    rows = collect_records(
        repeats.remove_repeated_passages(documents(spark, texts).repartition(5))
    )

    assert [row["text"].split() for row in rows] == reference_deduplicated_words(texts)
    for text, row in zip(texts, rows):
        for span in reversed(row["removed"]):
            removed = text[span["start"] : span["end"]].split()
            assert (
                len(removed) == span["n_words"]
                and " ".join(removed) in texts[span["source_id"]]
            )
            text = text[: span["start"]] + text[span["end"] :]
        assert text == row["text"]


def test_handles_nulls_duplicate_ids_and_column_name_collisions(spark):
    passage = random_text(0, 60)
    rows = [
        (1, passage),
        (1, passage),
        (2, f"head {passage}\ntail"),
        (2, random_text(1, 80)),
        (None, passage),
    ]
    docs = make_df(
        spark,
        "doc_id int, text string",
        [*rows, (3, "la " * 500), *enumerate(EDGE_CASE_TEXTS, 10)],
    )
    extra_columns = {
        name: F.lit(name) for name in ("key", "row", "edges", "a.b", "Removed")
    }
    cleaned = collect_records(
        repeats.remove_repeated_passages(docs.withColumns(extra_columns)),
        "doc_id",
        "text",
    )

    assert list(cleaned[0]) == [
        "doc_id",
        "text",
        "key",
        "row",
        "edges",
        "a.b",
        "removed",
    ]
    expected = [
        passage,
        passage,
        *sorted(["head\ntail", random_text(1, 80)]),
        "la",
        *EDGE_CASE_TEXTS,
        passage,
    ]
    assert [row["text"] for row in cleaned] == expected
    assert collect_records(repeats.remove_repeated_passages(documents(spark, []))) == []


def test_keeps_adjacent_short_repeats_and_matches_later_sources(spark):
    first = random_text(1, 40)
    second = random_text(2, 40)
    passage = random_text(3, 60)
    suffix = random_text(4, 3)
    texts = [
        f"{first} {random_text(5, 30)}",
        f"{random_text(6, 30)} {second}",
        f"{first} {second}",
        passage,
    ]
    texts += [f"x {passage} {suffix}", f"y {passage} {suffix} z"]
    cleaned = [
        row["text"]
        for row in collect_records(
            repeats.remove_repeated_passages(documents(spark, texts))
        )
    ]
    assert cleaned == [*texts[:4], f"x {suffix}", "y z"]


@pytest.mark.parametrize("min_words", [17, 50])
def test_removal_from_chained_edited_copies_matches_brute_force(strained, min_words):
    rng = random.Random(min_words)
    texts = [random_words(0, 300), rng.choices("ab", k=300), random_words(1, 7) * 40]
    for _ in range(300):
        spliced = [
            word
            for source in rng.choices(texts, k=3)
            for word in source[rng.randrange(len(source)) :][:120]
        ]
        texts.append(
            [rng.choice("abc") if rng.random() < 0.02 else word for word in spliced]
        )
    texts = [" ".join(text) for text in rng.sample(texts, len(texts))]
    rows = collect_records(
        repeats.remove_repeated_passages(
            documents(strained, texts).repartition(3), min_words
        )
    )
    assert [row["text"].split() for row in rows] == reference_deduplicated_words(
        texts, min_words
    )


def test_repeated_passages_report_matches_brute_force(spark, corpus, corpus_rows):
    texts = [row["text"] for row in corpus_rows]
    rows = collect_records(queries.repeated_passages(spark, corpus))
    expected = reference_deduplicated_words(texts)
    removed_counts = [
        len(text.split()) - len(remaining) for text, remaining in zip(texts, expected)
    ]
    assert [row["text"].split() for row in rows] == expected
    assert [(row["has_repeats"], row["n_removed"]) for row in rows] == [
        (n_words > 0, n_words) for n_words in removed_counts
    ]
