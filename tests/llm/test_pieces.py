"""Tests that token encoding and decoding match the SentencePiece library."""

import random
from dataclasses import replace
from hashlib import sha256

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from pumplake.llm import pieces, queries
from tests.building import make_df
from tests.llm.inventing import EDGE_CASE_TEXTS, documents, random_text, collect_records


@pytest.fixture(scope="module")
def codec(vocabulary) -> pieces.TokenCodec:
    return pieces.TokenCodec(vocabulary, check=False)


@settings(deadline=None, max_examples=150, derandomize=True, database=None)
@given(
    texts=st.lists(
        st.text() | st.text("ab e=-▁\r", max_size=200) | st.text("aet", min_size=40),
        min_size=1,
    )
)
def test_codec_matches_sentencepiece_on_arbitrary_text(codec, library, texts):
    ids = codec.encode(pa.array(texts), add_bos=True, add_eos=True)
    assert ids.to_pylist() == library.encode(texts, add_bos=True, add_eos=True)
    assert codec.decode(ids).to_pylist() == library.decode(ids.to_pylist())


def test_merges_leftmost_pair_on_score_tie(codec, library):
    texts = [char * count for char in " a=" for count in range(120)]
    assert codec.encode(pa.array(texts)).to_pylist() == library.encode(texts)


def test_word_splitting_does_not_change_token_ids(vocabulary, codec):
    texts = pa.array([text or "" for text in EDGE_CASE_TEXTS] + [random_text(1, 300)])
    assert pieces.TokenCodec(replace(vocabulary, splits_words=False)).encode(
        texts
    ) == codec.encode(texts)


def test_decode_matches_sentencepiece_on_random_ids(codec, library):
    rng = random.Random(0)
    candidate_ids = [0, 1, 2, 35, 229, 153, 132, 198, 172, 243, 259, 264, 28705, 28706]
    sequences = [rng.choices(candidate_ids, k=rng.randint(1, 7)) for _ in range(3000)]
    assert codec.decode(
        pa.array(sequences, pa.list_(pa.int32()))
    ).to_pylist() == library.decode(sequences)


def test_encode_check_raises_on_incorrect_merges(vocabulary):
    negated_merges = {
        pair: (-score, piece) for pair, (score, piece) in vocabulary.merges.items()
    }
    with pytest.raises(ValueError, match="other ids"):
        pieces.TokenCodec(replace(vocabulary, merges=negated_merges)).encode(
            pa.array([random_text(0, 50)])
        )


def test_encode_handles_edge_cases_long_texts_duplicates_and_column_collisions(
    spark, vocabulary, library
):
    texts = [
        *EDGE_CASE_TEXTS,
        "again",
        "again",
        random_text(2, 2000) * 200,
        "unbroken" * 5000,
    ]
    docs_df = documents(spark, texts).withColumns(
        {"IDS": F.lit("stale"), "a.b": F.lit(1)}
    )
    rows = collect_records(
        pieces.encode(docs_df, vocabulary, with_decoded=True, check=False)
    )
    expected_ids = library.encode([text or "" for text in texts], add_eos=True)
    assert list(rows[0]) == ["doc_id", "text", "a.b", "ids", "decoded"]
    assert [row["ids"] for row in rows] == expected_ids
    assert [row["decoded"] for row in rows] == library.decode(expected_ids)
    assert collect_records(pieces.encode(documents(spark, []), vocabulary)) == []


def test_invalid_ids_decode_to_null(spark, vocabulary):
    ids_df = make_df(
        spark,
        "doc_id long, ids array<long>",
        enumerate([[1, 264, 2], [], None, [264, None], [-1], [2**40]]),
    )
    assert [
        row["decoded"] for row in collect_records(pieces.decode(ids_df, vocabulary))
    ] == ["a", "", None, None, None, None]


def test_round_trip_report_hashes_ids_and_decoded_text(
    spark, corpus, corpus_rows, library
):
    expected = [
        (
            row["doc_id"],
            len(ids),
            *(
                sha256(text.encode()).hexdigest()
                for text in (joined_ids, library.decode(ids))
            ),
        )
        for row in corpus_rows
        for ids in [library.encode(row["text"], add_eos=True)]
        for joined_ids in [" ".join(map(str, ids))]
    ]
    assert [
        tuple(row.values())
        for row in collect_records(queries.piece_round_trip(spark, corpus))
    ] == expected
