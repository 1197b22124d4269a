"""Passage-level deduplication using content-defined chunking.

A gear rolling hash determines the chunk boundaries. Each boundary depends only on nearby words, so an insertion
changes only the surrounding chunks. Chunks are deduplicated by digest.

Passages rarely align with chunk boundaries. However, every *window* (a passage of the minimum length) contains a
complete chunk determined by its own words, so identical windows have identical chunks. The windows that map to a
chunk form its *context*:

- If a chunk occurs once, all its windows are unique.
- If a chunk recurs with the same context as its first occurrence, all its windows are duplicates.
- If a chunk's contexts differ, as at the edge of a passage, it is flagged ``in_doubt``. Only these candidate windows
  are compared individually.

Words are split on ASCII whitespace; differences in the type or amount of whitespace are ignored.
"""

import re
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pumplake.llm.texts import map_each_text, slice_by_size, to_utf8_bytes
from pumplake.operators.joins import salted_join
from pumplake.sources.scratch import materialize

# A pseudorandom 16-bit value per byte. A byte is shifted out of the hash after 16 more bytes, or at most 8 words.
GEAR_TABLE = np.array(
    [xxhash.xxh32_intdigest(bytes([byte])) & 0xFFFF for byte in range(256)], np.uint16
)
GEAR_WORDS = 8

REMOVED_SPANS_SCHEMA = (
    "array<struct<start: long, end: long, n_words: long, source_id: long>>"
)

_WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")


def remove_repeated_passages(docs: DataFrame, min_words: int = 50) -> DataFrame:
    """Remove from each ``text`` exactly the words covered by a ``min_words``-word passage that occurs earlier.

    Earlier means in a document with a smaller integer ``doc_id``, or at a lower offset in the same document. The added
    ``removed`` column lists the removed spans: ``start`` and ``end`` as code point offsets in the original text,
    ``n_words``, and the ``source_id`` of the document where the span's first chunk first occurs. Adjacent passages
    are merged into one span; shorter repeats are kept even if adjacent.

    Shorter texts, null texts and rows without an id are unchanged. A fully duplicated text becomes empty. Rows with
    the same id and text are treated as one document; different texts with the same id are ordered by CRC-32.
    """
    if min_words < 2 * GEAR_WORDS:
        raise ValueError(f"Passages must have at least {2 * GEAR_WORDS} words.")
    key = F.struct(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.crc32(F.col("text").cast("binary")).alias("crc"),
    )
    valid_df = docs.withColumn("text", F.make_valid_utf8("text"))
    # Both joins below use all of this DataFrame, so they share a single shuffle of the texts.
    keyed_df = valid_df.select(key.alias("key"), F.struct("*").alias("row"))

    contexts_agg = F.sort_array(
        F.collect_set(F.struct("start", "end", "in_doubt", "source_id"))
    ).alias("contexts")
    contexts_df = materialize(
        _find_duplicate_contexts(_split_into_chunks(keyed_df, min_words))
        .groupBy("key")
        .agg(contexts_agg),
        "contexts",
    )
    first_windows_df = _find_first_occurrence_windows(
        keyed_df.join(
            contexts_df.filter(F.array_contains("contexts.in_doubt", True)), "key"
        ),
        min_words,
    )
    annotated_df = keyed_df.join(
        contexts_df.join(first_windows_df, "key", "left"), "key", "left"
    )

    candidate_text = F.when(F.col("contexts").isNotNull(), F.col("row.text"))
    dedup_result = map_each_text(
        partial(_remove_passages, min_words),
        f"text string, removed {REMOVED_SPANS_SCHEMA}",
        candidate_text,
        "contexts",
        "cleared",
    )
    overrides = {"text": F.coalesce("text", "row.text")}
    column_names = [name for name in valid_df.columns if name.lower() != "removed"]
    return annotated_df.select("row", F.inline(F.array(dedup_result))).select(
        *[overrides.get(name, F.col("row")[name]).alias(name) for name in column_names],
        "removed",
    )


def compute_gear_hashes(data: np.ndarray) -> np.ndarray:
    """Compute ``hash = (hash << 1) + GEAR_TABLE[byte]`` at every byte, vectorised by doubling the covered span."""
    hashes = GEAR_TABLE[data]
    for span in (1, 2, 4, 8):
        hashes[span:] += hashes[:-span] << span
    return hashes


def chunk(text: bytes, min_words: int) -> list[tuple[int, int, int, int]]:
    """Return (chunk digest, context digest, context start, context end) for each chunk, with offsets in words.

    Texts with fewer than ``min_words`` words have no chunks. A boundary is placed after the minimum-hash word of each
    sliding segment. A window fits two segments after the leading words whose hashes still depend on preceding text,
    and its chunk starts at the first segment's boundary. Very short chunks would match by chance, so they are
    extended to half a segment.
    """
    normalised, spaces = _normalize_whitespace(text)
    n_words = len(spaces) - 1
    segment_length = (min_words - GEAR_WORDS) // 2
    if n_words < min_words:
        return []
    hashes = compute_gear_hashes(np.frombuffer(normalised, np.uint8))[spaces[1:] - 1]
    rolling_min = hashes.astype(np.int64) << 32 | np.arange(1, n_words + 1)
    width = 1
    while step := min(width, segment_length - width):
        rolling_min = np.minimum(rolling_min[:-step], rolling_min[step:])
        width = width + step
    boundaries = rolling_min & 0xFFFFFFFF

    window_boundaries = boundaries[GEAR_WORDS : GEAR_WORDS + n_words - min_words + 1]
    run_offsets = np.concatenate(
        [
            [0],
            np.flatnonzero(window_boundaries[1:] != window_boundaries[:-1]) + 1,
            [len(window_boundaries)],
        ]
    )
    starts = window_boundaries[run_offsets[:-1]]
    context_bounds = (run_offsets[:-1], run_offsets[1:] + min_words - 1)
    ends = np.maximum(
        boundaries[np.searchsorted(boundaries, starts, "right")],
        starts + segment_length // 2,
    )
    columns = (
        _hash_spans(normalised, spaces, starts, ends),
        _hash_spans(normalised, spaces, *context_bounds),
        *context_bounds,
    )
    return list(zip(*(column.tolist() for column in columns)))


def _normalize_whitespace(text: bytes) -> tuple[bytes, np.ndarray]:
    """Return the words joined and padded with single spaces, and the byte offsets of those spaces."""
    normalised = b" ".join([b"", *text.split(), b""])
    return normalised, np.flatnonzero(np.frombuffer(normalised, np.uint8) == ord(" "))


def _hash_spans(
    normalised: bytes, spaces: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    spans = map(slice, spaces[starts].tolist(), spaces[ends].tolist())
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, map(normalised.__getitem__, spans)), np.uint64
    ).view(np.int64)


def _split_into_chunks(keyed_df: DataFrame, min_words: int) -> DataFrame:
    return_type = "array<struct<digest: long, context: long, start: int, end: int>>"
    chunks = map_each_text(partial(chunk, min_words=min_words), return_type, "row.text")
    return materialize(
        keyed_df.filter("key.doc_id IS NOT NULL").select("key.*", F.inline(chunks)),
        "chunks",
    )


def _find_duplicate_contexts(chunks: DataFrame) -> DataFrame:
    """Return duplicates of each chunk's first context, plus its other contexts, flagged ``in_doubt``, if any differ."""
    occurrence = F.struct("doc_id", "crc", "start", "context")
    context_varies = F.min("context") != F.max("context")
    aggregations = [
        F.min(occurrence).alias("first"),
        context_varies.alias("varies"),
        F.count("*").alias("count"),
    ]
    repeated_df = materialize(
        chunks.groupBy("digest").agg(*aggregations).filter("count > 1"), "shared-chunks"
    )
    matched_df = salted_join(
        chunks,
        repeated_df.drop("count"),
        ["digest"],
        counts=repeated_df,
        spread_by=["doc_id", "start"],
    )
    is_duplicate = (F.col("context") == F.col("first.context")) & (
        occurrence != F.col("first")
    )
    flagged_df = matched_df.filter(is_duplicate | F.col("varies")).withColumn(
        "in_doubt", ~is_duplicate
    )
    return flagged_df.selectExpr(
        "struct(doc_id, crc) AS key",
        "start",
        "end",
        "in_doubt",
        "first.doc_id AS source_id",
    )


def _find_first_occurrence_windows(
    candidates_df: DataFrame, min_words: int
) -> DataFrame:
    """Return, per text, the start offsets of candidate windows with no earlier duplicate, as ``cleared``.

    Finding first occurrences rather than later duplicates needs no join, so frequent windows do not cause skew.
    """

    def explode_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch["row"].field("text")
            contexts = batch["contexts"]
            for row_slice in slice_by_size(pc.binary_length(texts)):
                hashed = map(
                    partial(_hash_candidate_windows, min_words),
                    to_utf8_bytes(texts[row_slice]),
                    contexts[row_slice].to_pylist(),
                )
                starts, digests = zip(*hashed)
                keys = batch["key"][row_slice].take(
                    np.repeat(np.arange(len(starts)), list(map(len, starts)))
                )
                columns = [
                    *keys.flatten(),
                    np.concatenate(starts),
                    np.concatenate(digests),
                ]
                yield pa.record_batch(columns, ["doc_id", "crc", "start", "digest"])

    windows_df = candidates_df.mapInArrow(
        explode_windows, "doc_id long, crc long, start long, digest long"
    )
    first_windows_df = (
        windows_df.groupBy("digest")
        .agg(F.min(F.struct("doc_id", "crc", "start")).alias("first"))
        .select("first.*")
    )
    return first_windows_df.groupBy(F.struct("doc_id", "crc").alias("key")).agg(
        F.collect_list("start").alias("cleared")
    )


def _hash_candidate_windows(
    min_words: int, text: bytes, contexts: list[dict]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start word offsets and digests of the windows in ``in_doubt`` contexts."""
    start_ranges = [
        np.arange(context["start"], context["end"] - min_words + 1)
        for context in contexts
        if context["in_doubt"]
    ]
    starts = np.concatenate(start_ranges)
    return starts, _hash_spans(*_normalize_whitespace(text), starts, starts + min_words)


def _merge_repeated_windows(
    contexts: list[dict], cleared: set[int], min_words: int
) -> list[list[int]]:
    """Merge the repeated windows of the sorted contexts into [start word, end word, source id] intervals."""
    passages = []
    for context in contexts:
        windows = range(context["start"], context["end"] - min_words + 1)
        # A context has fewer than min_words windows, so its first and last repeated windows cover all words between.
        if repeated := (
            [start for start in windows if start not in cleared]
            if context["in_doubt"]
            else windows
        ):
            if passages and repeated[0] <= passages[-1][1]:
                passages[-1][1] = repeated[-1] + min_words
            else:
                passages.append(
                    [repeated[0], repeated[-1] + min_words, context["source_id"]]
                )
    return passages


def _remove_passages(
    min_words: int, data: bytes, contexts: list | None, cleared: list | None
) -> tuple[str | None, list[tuple]]:
    """Return the deduplicated text, or None if nothing was removed, and the removed spans."""
    passages = _merge_repeated_windows(contexts or [], set(cleared or []), min_words)
    if not passages:
        return None, []
    text = data.decode()
    # The whitespace before word i runs from bounds[2 * i] to bounds[2 * i + 1].
    bounds = [
        0,
        *(bound for word in _WORD_PATTERN.finditer(text) for bound in word.span()),
        len(text),
    ]
    removed_spans = []
    for first_word, end_word, source_id in passages:
        gap_before = bounds[2 * first_word : 2 * first_word + 2]
        gap_after = bounds[2 * end_word : 2 * end_word + 2]
        if first_word == 0 or gap_after[1] == len(text):
            span = gap_before[0], gap_after[1]
        elif text.count("\n", *gap_after) > text.count("\n", *gap_before):
            span = gap_before[0], gap_after[0]
        else:
            span = gap_before[1], gap_after[1]
        removed_spans.append((*span, end_word - first_word, source_id))
    retained_spans = zip(
        [0, *(removed[1] for removed in removed_spans)],
        [*(removed[0] for removed in removed_spans), len(text)],
    )
    return "".join(text[start:end] for start, end in retained_spans), removed_spans
