"""Tests for benchmark contamination detection against a brute-force search, using synthetic benchmark items."""

import random
import re

import pytest
from pyspark.sql import functions as F

from pumplake.llm import contamination, queries
from tests.building import make_df, collect_rows
from tests.comparing import assert_same_rows, stated
from tests.llm.inventing import EDGE_CASE_TEXTS, documents, random_text, collect_records

WORD_PATTERN = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def normalize_words(text: str | None) -> list[bytes]:
    return [word.encode().lower() for word in WORD_PATTERN.findall(text or "")]


@pytest.mark.parametrize("automaton_bytes", [contamination.MAX_AUTOMATON_BYTES, 300])
def test_hits_item_ids_and_offsets_match_brute_force(spark, automaton_bytes):
    rng = random.Random(0)

    def generate_text(n_words: int) -> str:
        vocab = ["a", "A", "b", "ab", "É", "é", "7"]
        separators = [" ", ", ", "_", "\n"]
        return "".join(
            rng.choice(vocab) + rng.choice(separators) for _ in range(n_words)
        )

    items = [(i, generate_text(rng.randint(3, 8))) for i in range(5, 17)]
    items += [
        (5, "spaces and lines"),
        (None, "nul"),
        (20, None),
        (21, "?!"),
        (22, items[0][1]),
        items[1],
    ]
    texts = [*[generate_text(rng.randint(0, 200)) for _ in range(60)], *EDGE_CASE_TEXTS]
    benchmark_df = make_df(spark, "item_id long, text string", items)
    result_df = contamination.find_contamination(
        documents(spark, texts), benchmark_df, window=4, automaton_bytes=automaton_bytes
    )

    for text, row in zip(texts, collect_records(result_df), strict=True):
        words, hit_positions, matched_ids = normalize_words(text), set(), set()
        for item_id, item_words in (
            (item_id, normalize_words(item_text)) for item_id, item_text in items
        ):
            width = min(len(item_words), 4)
            ngrams = [
                item_words[start : start + width]
                for start in range(len(item_words) - width + 1)
            ]
            for start in (
                start
                for start in range(len(words))
                if item_words and words[start : start + width] in ngrams
            ):
                hit_positions.update(range(start, start + width))
                matched_ids.add(str(item_id))
        assert (row["n_words"], row["n_hit"], row["item_ids"]) == (
            len(words),
            len(hit_positions),
            sorted(matched_ids - {"None"}),
        )
        assert {
            pos
            for span in row["spans"]
            for pos in range(span["first_word"], span["end_word"])
        } == hit_positions
        word_matches = list(WORD_PATTERN.finditer(text or ""))
        for span in row["spans"]:
            assert span["start"] == word_matches[span["first_word"]].start()
            assert span["end"] == word_matches[span["end_word"] - 1].end()


def test_drop_contaminated_handles_multiple_fields_long_texts_and_column_collisions(
    spark,
):
    question = random_text(1, 14)
    answer = random_text(2, 3)
    benchmark_df = make_df(
        spark,
        "item_id string, question string, answer string",
        [("q", question, answer)],
    )
    rows = [
        (1, random_text(3, 2000) * 300 + " " + question),
        (2, f"({answer})"),
        (None, "ok"),
        (None, "ok"),
        (4, None),
    ]
    docs_df = make_df(spark, "doc_id long, text string", rows).withColumns(
        {"n_hit": F.lit(9), "original": F.lit(8)}
    )
    clean_df = contamination.drop_contaminated(
        docs_df, benchmark_df, fields=["question", "answer"]
    )
    assert collect_rows(clean_df) == [
        (None, "ok", 9, 8),
        (None, "ok", 9, 8),
        (4, None, 9, 8),
    ]


def test_handles_empty_inputs(spark):
    empty_benchmark_df, benchmark_df = (
        make_df(spark, "item_id long, text string", rows) for rows in ([], [(1, "a")])
    )
    assert collect_rows(
        contamination.find_contamination(documents(spark, ["a b"]), empty_benchmark_df),
        "n_words",
        "n_hit",
    ) == [(2, 0)]
    assert (
        collect_records(
            contamination.find_contamination(documents(spark, []), benchmark_df)
        )
        == []
    )


def test_overlap_report_matches_reference_sql(spark, corpus):
    assert_same_rows(
        queries.benchmark_overlap(spark, corpus), stated("benchmark_overlap", corpus)
    )
