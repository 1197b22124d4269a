"""Detect benchmark contamination in training documents with an Aho-Corasick automaton.

Documents and benchmark items are normalised the same way: A to Z are lowercased, and every non-alphanumeric ASCII
character is a word separator. The automaton contains every word n-gram of every benchmark item, and each document is
scanned once, without a shuffle.
"""

import json
from collections.abc import Sequence
from functools import reduce

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pumplake.functions.columns import named
from pumplake.llm.texts import (
    columns_except,
    map_each_text,
    map_text_batches,
    lengths_to_offsets,
    to_utf8_bytes,
    with_struct_fields,
)
from pumplake.sources.scratch import materialize

# An automaton uses about 50 bytes of Python worker memory per byte of n-gram data.
MAX_AUTOMATON_BYTES = 8 * 2**20

CONTAMINATION_SCHEMA = (
    "struct<n_words: long, n_hit: long, item_ids: array<string>,"
    " spans: array<struct<first_word: long, end_word: long, start: long, end: long>>>"
)

_NORMALIZATION_TABLE = bytes(
    byte if byte > 0x7F or chr(byte).isalnum() else 0x20 for byte in range(256)
).lower()


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    fields: Sequence[str] = ("text",),
    window: int = 10,
    automaton_bytes: int = MAX_AUTOMATON_BYTES,
) -> DataFrame:
    """Add columns describing the overlap of each ``text`` with the benchmark ``fields``, such as question and answer.

    A word is a *hit* if it is part of a match of ``window`` consecutive words of a field, or of an entire shorter
    field. The added columns are ``n_words``, ``n_hit``, the sorted ``item_ids`` as strings, and ``spans``, the matched
    ranges as word indices and as code point offsets into the original text. Null and empty texts have no words and
    never match. Rows with the same ``item_id`` count as one item; items with a null id match but are not listed.

    If the benchmark n-grams exceed ``automaton_bytes``, they are sharded evenly across several automata. This costs one
    scan per shard plus one shuffle, and gives the same result.
    """
    ngrams_df = materialize(
        _build_benchmark_ngrams(benchmark, fields, window), "windows"
    )
    (total_bytes,) = ngrams_df.selectExpr(
        "coalesce(sum(octet_length(words) + octet_length(item_ids)), 0)"
    ).first()
    n_shards = total_bytes // automaton_bytes + 1
    *prior_shards, last_shard = (
        ngrams_df.filter(f"pmod(xxhash64(words), {n_shards}) = {shard}")
        for shard in range(n_shards)
    )
    null_results = F.lit(None).cast(f"array<{CONTAMINATION_SCHEMA}>")
    if not prior_shards:
        return with_struct_fields(
            docs, _scan_for_ngrams(last_shard, F.col("text"), null_results)
        )

    keyed_df = docs.select(
        F.struct("doc_id", F.xxhash64("text")).alias("key"), F.struct("*").alias("row")
    )
    scans = (
        keyed_df.select(
            "key",
            F.explode(
                F.array(_scan_for_ngrams(shard, F.col("row.text"), null_results))
            ),
        )
        for shard in prior_shards
    )
    hits_df = reduce(
        DataFrame.union,
        [materialize(scan.filter("col.n_hit > 0"), "hits") for scan in scans],
    )
    joined_df = keyed_df.join(
        hits_df.groupBy("key").agg(F.collect_set("col").alias("earlier")), "key", "left"
    )
    result_df = joined_df.select(
        "row",
        F.inline(
            F.array(_scan_for_ngrams(last_shard, F.col("row.text"), F.col("earlier")))
        ),
    )
    passthrough_cols = docs.select(*columns_except(docs, result_df.columns[1:])).columns
    return result_df.select(
        *[F.col("row")[name].alias(name) for name in passthrough_cols],
        *result_df.columns[1:],
    )


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """Return the original rows for which ``find_contamination`` reports no hits with the given options."""
    packed_df = docs.select("doc_id", "text", F.struct("*").alias("original"))
    return (
        find_contamination(packed_df, benchmark, **options)
        .filter("n_hit = 0")
        .select("original.*")
    )


def _build_benchmark_ngrams(
    benchmark: DataFrame, fields: Sequence[str], window: int
) -> DataFrame:
    """Return each distinct n-gram as normalised, space-padded ``words``, with its ``item_ids`` as a JSON array."""
    if window < 1:
        raise ValueError("A window needs at least one word.")

    def extract_word_ngrams(text: bytes) -> list[bytes]:
        words = text.translate(_NORMALIZATION_TABLE).split()
        starts = range(max(len(words) - window, 0) + 1) if words else []
        return [_join_and_pad_words(words[start : start + window]) for start in starts]

    texts = F.explode(F.array(*[named(field).cast("string") for field in fields]))
    items_df = benchmark.select(
        F.col("item_id").cast("string").alias("item_id"), texts.alias("text")
    )
    ngrams_df = items_df.select(
        "item_id",
        F.explode(map_each_text(extract_word_ngrams, "array<binary>", "text")).alias(
            "words"
        ),
    )
    return ngrams_df.groupBy("words").agg(
        F.to_json(F.sort_array(F.collect_set("item_id"))).alias("item_ids")
    )


def _scan_for_ngrams(
    ngrams_df: DataFrame, text: Column, prior_results: Column
) -> Column:
    """Scan ``text`` with an automaton built from ``ngrams_df``, merging in ``prior_results`` from other shards."""
    patterns = ngrams_df.toArrow().to_pydict()

    def build_scanner():
        automaton = ahocorasick.Automaton()
        for words, item_ids in zip(patterns["words"], patterns["item_ids"]):
            automaton.add_word(
                words.decode("latin-1"), (words.count(b" ") - 1, item_ids)
            )
        automaton.make_automaton()

        def scan_batch(texts: pa.Array, prior_batch: pa.Array) -> list[tuple]:
            return [
                _match_text(automaton, data, prior or [])
                for data, prior in zip(to_utf8_bytes(texts), prior_batch.to_pylist())
            ]

        return scan_batch

    return map_text_batches(build_scanner, CONTAMINATION_SCHEMA, text, prior_results)


def _join_and_pad_words(words: list[bytes]) -> bytes:
    return b" " + b" ".join(words) + b" "


def _match_text(
    automaton: ahocorasick.Automaton, text: bytes, prior_results: list[dict]
) -> tuple:
    normalized = text.translate(_NORMALIZATION_TABLE)
    words = normalized.split()
    padded = _join_and_pad_words(words)
    hits = [
        (span["first_word"], span["end_word"])
        for result in prior_results
        for span in result["spans"]
    ]
    item_id_arrays = set()
    end_word = 0
    scan_offset = 1
    for match_end, (n_words, item_ids) in (
        automaton.iter(padded.decode("latin-1")) if len(automaton) else []
    ):
        end_word = end_word + padded.count(b" ", scan_offset, match_end + 1)
        scan_offset = match_end + 1
        hits.append((end_word - n_words, end_word))
        item_id_arrays.add(item_ids)
    matched_ids = set().union(
        *map(json.loads, item_id_arrays),
        *(result["item_ids"] for result in prior_results),
    )
    spans = _locate_hit_spans(text, normalized, np.array(sorted(hits))) if hits else []
    return (
        len(words),
        sum(end - first for first, end, _, _ in spans),
        sorted(matched_ids),
        spans,
    )


def _locate_hit_spans(text: bytes, normalized: bytes, hits: np.ndarray) -> list[tuple]:
    """Merge the sorted word ranges and map them to code point offsets. Normalisation preserves byte offsets."""
    max_end = np.maximum.accumulate(hits[:, 1])
    is_span_start = np.append(True, hits[1:, 0] > max_end[:-1])
    starts = hits[is_span_start, 0]
    ends = max_end[np.roll(is_span_start, -1)]
    word_bounds = np.flatnonzero(
        np.diff(
            np.frombuffer(normalized, np.uint8) != 0x20, prepend=False, append=False
        )
    )
    char_offsets = lengths_to_offsets(np.frombuffer(text, np.uint8) & 0xC0 != 0x80)[
        word_bounds
    ]
    return list(
        zip(
            starts.tolist(),
            ends.tolist(),
            char_offsets[2 * starts].tolist(),
            char_offsets[2 * ends - 1].tolist(),
        )
    )
