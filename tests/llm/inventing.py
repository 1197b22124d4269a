"""Synthetic text data and DataFrame helpers for the tests."""

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from tests.building import make_df

# Null, blank and other edge-case texts that every operator must handle.
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\r\n\x0b\x0c",
    "a",
    "  two  spaces \n\nand Lines\r\n",
    "\x00nul\x00 <s> </s> <unk> <0x41>",
    "▁marks▁ ▁▁inside",
    "ÀÉ İ ß no\u00a0break e\u0301 \ufffd",
    "汉字没有空格" * 20,
    "😀\U0010ffff",
    "12 34 !?",
]


def random_words(
    seed: int, n_words: int, alphabet: str = "abcdefghijklmnopé"
) -> list[str]:
    rng = random.Random(str(seed))
    return ["".join(rng.choices(alphabet, k=rng.randint(2, 8))) for _ in range(n_words)]


def random_text(seed: int, n_words: int, alphabet: str = "abcdefghijklmnopé") -> str:
    return " ".join(random_words(seed, n_words, alphabet))


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a documents DataFrame, using each text's index as its ``doc_id``."""
    return make_df(spark, "doc_id long, text string", enumerate(texts))


def collect_records(df: DataFrame, *sort_cols: str) -> list[dict]:
    """Collect rows as dictionaries, sorted by ``sort_cols`` (default ``doc_id``) with nulls last."""
    return (
        df.toArrow()
        .sort_by([(name, "ascending") for name in sort_cols or ["doc_id"]])
        .to_pylist()
    )
