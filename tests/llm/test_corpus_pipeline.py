"""Tests for the corpus pipeline, using a synthetic corpus with a case that triggers each stage."""

from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.building import make_df
from tests.llm.inventing import EDGE_CASE_TEXTS, random_text, collect_records

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
ITEM = random_text(-1, 15)
PASSAGE = random_text(-2, 55)


def write_tables(spark, output_dir: Path, texts: list[str | None]) -> str:
    rows = [
        (doc_id, text, "en", None, len(text or "")) for doc_id, text in enumerate(texts)
    ]
    pq.write_table(
        make_df(spark, DOCUMENTS_SCHEMA, rows).toArrow(),
        output_dir / "documents.parquet",
    )
    pq.write_table(
        pa.table({"doc_id": [0], "quality": [1]}), output_dir / "labels.parquet"
    )
    pq.write_table(
        pa.table({"item_id": [0], "text": [ITEM]}), output_dir / "benchmark.parquet"
    )
    return str(output_dir)


def test_applies_every_stage_and_preserves_clean_documents(spark, tmp_path, library):
    clean = [
        random_text(10, 100) + ".",
        random_text(11, 50_000) + ".",
        f"{random_text(12, 60)} {PASSAGE} {random_text(13, 60)}.",
    ]
    partial_duplicate = f"{random_text(14, 70)} {PASSAGE} {random_text(15, 70)}."
    low_quality, contaminated = (
        random_text(16, 80).replace(" ", "### "),
        f"{random_text(17, 50)} {ITEM}.",
    )
    to_drop = [low_quality, None, clean[0], f"So {clean[1]}", contaminated, PASSAGE]
    rows = collect_records(
        corpus_pipeline.run(
            spark, write_tables(spark, tmp_path, [*clean, partial_duplicate, *to_drop])
        )
    )

    expected = [*clean, f"{random_text(14, 70)} {random_text(15, 70)}."]
    assert [(row["doc_id"], row["text"]) for row in rows] == list(enumerate(expected))
    assert [row["n_chars"] for row in rows] == list(map(len, expected))
    assert [row["ids"] for row in rows] == library.encode(expected, add_eos=True)
    assert all(row["lossless"] and row["n_tokens"] == len(row["ids"]) for row in rows)


@pytest.mark.parametrize(
    ("name", "n_rows"),
    [
        ("quality_rules", 2),
        ("simhash_near_dedup", len(EDGE_CASE_TEXTS) - 2),
        ("substring_dedup", len(EDGE_CASE_TEXTS) + 3),
        ("benchmark_decontamination", len(EDGE_CASE_TEXTS) + 3),
        ("sentencepiece_encoding", len(EDGE_CASE_TEXTS) + 3),
    ],
)
def test_stage_handles_nulls_duplicates_and_column_collisions(
    spark, tmp_path, name, n_rows
):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, None),
        (99, random_text(1, 80)),
        (99, random_text(1, 80)),
    ]
    extra_cols = {
        column: F.lit(column)
        for column in (
            "kept",
            "key",
            "row",
            "removed",
            "others",
            "n_hit",
            "count",
            "a.b",
        )
    }
    docs_df = make_df(
        spark, DOCUMENTS_SCHEMA, [(*row, None, None, None) for row in rows]
    ).withColumns(extra_cols)
    result_df = dict(corpus_pipeline.STAGES)[name](
        spark, docs_df, write_tables(spark, tmp_path, [])
    )
    assert result_df.dtypes[: len(docs_df.columns)] == docs_df.dtypes
    assert [
        [row[column] for column in extra_cols] for row in collect_records(result_df)
    ] == [list(extra_cols)] * n_rows


def test_handles_empty_corpus(spark, tmp_path):
    assert (
        collect_records(corpus_pipeline.run(spark, write_tables(spark, tmp_path, [])))
        == []
    )
