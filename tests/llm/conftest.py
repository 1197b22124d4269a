"""Fixtures for the text operator tests. Set TOKENIZER_DIR to the directory containing the tokenizer vocabularies."""

import pyarrow.parquet as pq
import pytest
from sentencepiece import SentencePieceProcessor

from pumplake.llm.pieces import Vocabulary


@pytest.fixture(scope="session")
def vocabulary() -> Vocabulary:
    return Vocabulary.load()


@pytest.fixture(scope="session")
def library(vocabulary) -> SentencePieceProcessor:
    return SentencePieceProcessor(model_proto=vocabulary.model)


@pytest.fixture(scope="session")
def corpus(samples) -> str:
    return str(samples / "sf0.01")


@pytest.fixture(scope="session")
def corpus_rows(corpus) -> list[dict]:
    return pq.read_table(f"{corpus}/documents.parquet").sort_by("doc_id").to_pylist()
