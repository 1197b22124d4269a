"""SentencePiece encoding and decoding for BPE vocabularies with byte fallback.

Texts are normalised by the model's rules and pre-tokenised into words that no piece can span. BPE merges run only
on the distinct words of each batch. No shuffle is needed, and by default every batch is validated against the
sentencepiece library.
"""

import os
import re
from collections.abc import Iterator
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from pumplake.llm.agenda import BpeMerger, pair_key
from pumplake.llm.texts import (
    map_text_batches,
    lengths_to_offsets,
    slice_by_size,
    with_struct_fields,
)

DEFAULT_MODEL = "piece_bpe_32k.model"

# The character SentencePiece uses to represent a space inside pieces.
SPACE_MARKER = "▁"

_CROSS_WORD_PATTERN = re.compile(f"[^{SPACE_MARKER}]{SPACE_MARKER}")
_INVALID_BYTE_PATTERN = re.compile(r"[\udc80-\udcff]")


@dataclass(frozen=True)
class Vocabulary:
    """Lookup tables for a model. A *symbol* is a piece id, or vocabulary size + code point for other characters."""

    model: bytes
    characters: dict[int, int]
    merges: dict[int, tuple[float, int]]
    byte_ids: list[int]
    surfaces: list[bytes]
    splits_words: bool

    @classmethod
    def load(cls, path: str | Path | None = None) -> "Vocabulary":
        """Load a model file, by default ``DEFAULT_MODEL`` in ``$TOKENIZER_DIR``. Executors do not need the file."""
        model = Path(
            path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)
        ).read_bytes()
        processor = SentencePieceProcessor(model_proto=model)
        vocab_size = processor.vocab_size()
        byte_ids = [processor.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
        if not all(map(processor.is_byte, byte_ids)):
            raise ValueError("The vocabulary has no byte fallback.")

        special = {
            piece_id: b""
            for piece_id in range(vocab_size)
            if processor.is_control(piece_id)
        }
        special[processor.unk_id()] = processor.decode([processor.unk_id()]).encode()
        special.update(
            {piece_id: bytes([byte]) for byte, piece_id in enumerate(byte_ids)}
        )
        pieces = [processor.id_to_piece(piece_id) for piece_id in range(vocab_size)]
        piece_to_id = {
            piece: piece_id
            for piece_id, piece in enumerate(pieces)
            if piece_id not in special
        }
        symbols = {
            char: vocab_size + ord(char) for piece in piece_to_id for char in piece
        } | piece_to_id
        return cls(
            model=model,
            characters={
                ord(piece): piece_id
                for piece, piece_id in piece_to_id.items()
                if len(piece) == 1
            },
            merges={
                pair_key(symbols[piece[:split]], symbols[piece[split:]]): (
                    processor.get_score(piece_id),
                    piece_id,
                )
                for piece, piece_id in piece_to_id.items()
                for split in range(1, len(piece))
                if piece[:split] in symbols and piece[split:] in symbols
            },
            byte_ids=byte_ids,
            surfaces=[
                special.get(piece_id, piece.replace(SPACE_MARKER, " ").encode())
                for piece_id, piece in enumerate(pieces)
            ],
            splits_words=not any(map(_CROSS_WORD_PATTERN.search, piece_to_id)),
        )


def encode(
    docs: DataFrame,
    vocabulary: Vocabulary,
    *,
    add_bos: bool = False,
    add_eos: bool = True,
    with_decoded: bool = False,
    check: bool = True,
) -> DataFrame:
    """Add the token ``ids`` of each ``text``. Null and empty texts get only the requested BOS and EOS ids.

    ``with_decoded`` also decodes the ids into a ``decoded`` column in the same pass. With ``check``, the job fails
    if the sentencepiece library disagrees on the ids of a batch's distinct words or of its first full text, or on
    any decoded text. This validation roughly doubles the runtime.
    """

    def make_encoder():
        codec = TokenCodec(vocabulary, check)

        def encode_batch(texts: pa.Array) -> pa.Array:
            fields = {"ids": codec.encode(texts, add_bos, add_eos)}
            if with_decoded:
                fields["decoded"] = codec.decode(fields["ids"])
            return pa.record_batch(fields).to_struct_array()

        return encode_batch

    return_type = (
        "ids array<int>, decoded string" if with_decoded else "struct<ids: array<int>>"
    )
    return with_struct_fields(docs, map_text_batches(make_encoder, return_type, "text"))


def decode(df: DataFrame, vocabulary: Vocabulary, *, check: bool = True) -> DataFrame:
    """Decode each row's ``ids`` into a ``decoded`` text column.

    The result is null if the array is null or contains a null or out-of-vocabulary id. BOS and EOS ids are
    skipped, and each invalid UTF-8 byte is replaced with U+FFFD.
    """

    @F.arrow_udf("string")
    def decode_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        codec = TokenCodec(vocabulary, check)
        for batch in batches:
            for row_slice in slice_by_size(pc.list_value_length(batch)):
                yield codec.decode(batch[row_slice])

    is_valid = F.forall(
        "ids", lambda piece_id: piece_id.between(0, len(vocabulary.surfaces) - 1)
    )
    valid_ids = F.when(is_valid, F.col("ids")).otherwise(F.array()).cast("array<int>")
    return with_struct_fields(
        df, F.struct(F.when(is_valid, decode_udf(valid_ids)).alias("decoded"))
    )


def token_count(
    text: Column | str, vocabulary: Vocabulary, *, add_eos: bool = True
) -> Column:
    """Count the ids that ``encode`` produces for the text, without transferring them out of the Python worker."""

    def make_counter():
        codec = TokenCodec(vocabulary, check=False)
        return lambda texts: pc.list_value_length(
            codec.encode(texts, add_eos=add_eos)
        ).cast(pa.int64())

    return map_text_batches(make_counter, "long", text)


class TokenCodec:
    """Per-task encoder and decoder for Arrow arrays. Inputs must not contain nulls."""

    def __init__(self, vocabulary: Vocabulary, check: bool = True):
        self._check = check
        self._splits_words = vocabulary.splits_words
        self._library = SentencePieceProcessor(
            model_proto=vocabulary.model, num_threads=1
        )
        self._agenda = BpeMerger(vocabulary.merges)
        self._size = len(vocabulary.surfaces)
        self._symbols = np.arange(self._size, self._size + 0x110000)
        self._symbols[list(vocabulary.characters)] = list(
            vocabulary.characters.values()
        )
        self._byte_ids = np.array(vocabulary.byte_ids)
        self._surfaces = pa.array(vocabulary.surfaces)
        self._is_silent = pc.binary_length(self._surfaces).to_numpy() == 0
        self._is_literal = np.isin(
            np.arange(self._size), [*self._byte_ids, self._library.unk_id()]
        )
        self._added_space = (
            " " if self._library.normalize("a").startswith(SPACE_MARKER) else ""
        )

    def encode(
        self, texts: pa.Array, add_bos: bool = False, add_eos: bool = False
    ) -> pa.ListArray:
        strings = texts.to_pylist()
        words, word_offsets = self._words(strings)
        distinct = words.dictionary_encode()
        distinct_ids = self._encode_words(distinct.dictionary)
        word_ids = distinct_ids.take(distinct.indices)
        ids = word_ids.values.to_numpy()
        offsets = word_ids.offsets.to_numpy()[word_offsets]
        if self._check:
            self._check_words(distinct.dictionary, distinct_ids)
            self._check_ids(strings[:1], ids[: offsets[1]])
        if add_bos:
            ids = np.insert(ids, offsets[:-1], self._library.bos_id())
            offsets = offsets + np.arange(len(offsets))
        if add_eos:
            ids = np.insert(ids, offsets[1:], self._library.eos_id())
            offsets = offsets + np.arange(len(offsets))
        return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), ids)

    def decode(self, rows: pa.ListArray) -> pa.Array:
        ids = rows.flatten().to_numpy()
        offsets = lengths_to_offsets(pc.list_value_length(rows).to_numpy())
        surfaces = pa.ListArray.from_arrays(
            pa.array(offsets, pa.int32()), self._surfaces.take(ids)
        )
        ids_per_row = np.split(ids, offsets[1:-1])
        texts = list(
            map(self._text, ids_per_row, pc.binary_join(surfaces, b"").to_pylist())
        )
        if self._check and texts != [
            self._library.decode(row) if len(row) else "" for row in ids_per_row
        ]:
            raise ValueError("The sentencepiece library gives another text.")
        return pa.array(texts, pa.string())

    def _check_ids(self, texts: list[str], ids: np.ndarray) -> None:
        if texts and not np.array_equal(
            np.concatenate(self._library.encode(texts, out_type="numpy")), ids
        ):
            raise ValueError(
                "The sentencepiece library gives other ids. Is the vocabulary of the merge type?"
            )

    def _check_words(self, words: pa.Array, ids: pa.ListArray) -> None:
        """Validate word ids against sentencepiece, joining words into lines. Skip bare space runs, which would merge."""
        is_checkable = pc.and_not(
            pc.starts_with(words, SPACE_MARKER), pc.ends_with(words, SPACE_MARKER)
        )
        checkable_words = words.filter(is_checkable).to_numpy(zero_copy_only=False)
        per_line = 8 if self._splits_words else 1
        lines = (
            "".join(checkable_words[start : start + per_line])
            for start in range(0, len(checkable_words), per_line)
        )
        texts = [
            line.replace(SPACE_MARKER, " ").removeprefix(self._added_space)
            for line in lines
        ]
        self._check_ids(texts, ids.filter(is_checkable).flatten().to_numpy())

    def _words(self, texts: list[str]) -> tuple[pa.Array, np.ndarray]:
        """Normalise the texts and split before each run of spaces. Return the words and each text's word offset."""
        normalised = [text.encode() for text in self._library.normalize(texts)]
        offsets = lengths_to_offsets(np.array([len(text) for text in normalised]))
        data = np.frombuffer(b"".join(normalised), np.uint8)
        is_boundary = np.zeros(len(data) + 1, bool)
        if self._splits_words:
            first, second, third = SPACE_MARKER.encode()
            is_space = (
                (data[:-2] == first) & (data[1:-1] == second) & (data[2:] == third)
            )
            is_boundary[: len(is_space)] = is_space
            is_boundary[3:] &= ~is_space
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        words = pa.LargeStringArray.from_buffers(
            len(boundaries) - 1, pa.py_buffer(boundaries), pa.py_buffer(data)
        )
        return words, np.searchsorted(boundaries, offsets)

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        """Apply BPE merges to each word, with byte fallback for any remaining out-of-vocabulary characters."""
        code_points = np.frombuffer(
            "".join(words.to_numpy(zero_copy_only=False)).encode("utf-32-le"), "<u4"
        )
        symbols, offsets = self._agenda.merge(
            self._symbols[code_points], pc.utf8_length(words).to_numpy()
        )
        is_oov = symbols >= self._size
        oov_bytes = [
            chr(code_point).encode()
            for code_point in (symbols[is_oov] - self._size).tolist()
        ]
        widths = np.ones(len(symbols), np.int64)
        widths[is_oov] = [len(char_bytes) for char_bytes in oov_bytes]
        ids = np.repeat(symbols, widths).astype(np.int32)
        ids[ids >= self._size] = self._byte_ids[
            np.frombuffer(b"".join(oov_bytes), np.uint8)
        ]
        return pa.ListArray.from_arrays(
            pa.array(lengths_to_offsets(widths)[offsets], pa.int32()), ids
        )

    def _text(self, ids: np.ndarray, surface_bytes: bytes) -> str:
        """Decode one row's concatenated surface forms. A UTF-8 sequence cannot span a BOS or EOS id."""
        is_control = self._is_silent[ids]
        parts = [surface_bytes]
        if is_control[1:-1].any():
            parts = [
                b"".join(self._surfaces.take(run).to_pylist())
                for run in np.split(ids, np.flatnonzero(is_control))
            ]
        try:
            text = "".join(part.decode() for part in parts)
        except UnicodeDecodeError:
            text = _INVALID_BYTE_PATTERN.sub(
                "�", "".join(part.decode(errors="surrogateescape") for part in parts)
            )
        return (
            text
            if not text or self._is_literal[ids[is_control.argmin()]]
            else text.removeprefix(self._added_space)
        )
