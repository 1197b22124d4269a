"""Interpolated Kneser-Ney character models, one per language, counted in Spark and stored in sorted hash arrays.

Characters are encoded as 16-bit *symbols*: letters and marks are lowercased, and each run of other characters collapses
to one space. Four symbols are packed into a 64-bit n-gram, with the predicted symbol in the highest bits.
"""

import unicodedata
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cache, reduce
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pumplake.llm.texts import lengths_to_offsets, slice_by_size, sanitize_text
from pumplake.session import create_small_df
from pumplake.sources.scratch import materialize

NGRAM_ORDER = 4
SYMBOL_BITS = 16

_START, _SPACE = 1, 0x20

# Multiplicative hashing distributes n-grams evenly, and the odd multiplier guarantees no collisions.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class HashArray:
    """A lookup table sorted by key hash for binary search. The last value is the default for missing keys."""

    hashes: np.ndarray
    values: np.ndarray

    @classmethod
    def of(cls, keys: np.ndarray, values: np.ndarray, default: float) -> "HashArray":
        order = np.argsort(keys * _HASH_MULTIPLIER)
        return cls(
            keys[order] * _HASH_MULTIPLIER,
            np.append(values[order], default).astype(np.float32),
        )

    def find(self, hashes: np.ndarray) -> np.ndarray:
        indices = np.searchsorted(self.hashes, hashes)
        found = (
            self.hashes.take(indices, mode="clip") == hashes
            if len(self.hashes)
            else False
        )
        return self.values[np.where(found, indices, -1)]


@dataclass(frozen=True)
class CharacterModels:
    """Discounted n-gram probabilities (``shares``) and context weights (``backoffs``) for each language and order."""

    languages: list[str]
    shares: dict[tuple[str, int], HashArray]
    backoffs: dict[tuple[str, int], HashArray]
    alphabet: np.ndarray

    def probabilities(self, ngrams: np.ndarray) -> Iterator[np.ndarray]:
        """Yield, for each language, the probability of each n-gram's last symbol given its context."""
        lookups = []
        for order in range(1, NGRAM_ORDER + 1):
            suffixes = ngrams >> np.uint64(SYMBOL_BITS * (NGRAM_ORDER - order))
            key_arrays = [suffixes, suffixes & np.uint64(_context_mask(order))]
            lookups.append(
                [
                    np.unique(keys * _HASH_MULTIPLIER, return_inverse=True)
                    for keys in key_arrays
                ]
            )
        for language in self.languages:
            probability = np.full(len(ngrams), 2.0**-SYMBOL_BITS)
            for order, (
                (suffixes, suffix_indices),
                (contexts, context_indices),
            ) in enumerate(lookups, 1):
                probability *= self.backoffs[language, order].find(contexts)[
                    context_indices
                ]
                probability += self.shares[language, order].find(suffixes)[
                    suffix_indices
                ]
            yield probability

    def cross_entropies(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's symbol count and its cross-entropy, in bits per symbol, for each language."""
        ngrams, lengths = extract_ngrams(texts, self.alphabet)
        encoded = pa.array(ngrams).dictionary_encode()
        indices = encoded.indices.to_numpy().astype(np.intp)
        non_empty = lengths > 0
        bits = np.zeros((len(texts), len(self.languages)))
        for index, probability in enumerate(
            self.probabilities(encoded.dictionary.to_numpy())
        ):
            bits[non_empty, index] = np.add.reduceat(
                (-np.log2(probability))[indices],
                lengths_to_offsets(lengths)[:-1][non_empty],
            )
        return lengths, bits / np.maximum(lengths, 1)[:, None]


@cache
def alphabet() -> np.ndarray:
    """Map each code point in the Unicode planes with letters to a symbol. Letters above U+FFFF map to surrogates."""

    def to_symbol(character: str) -> int:
        if unicodedata.category(character)[0] not in "LM":
            return _SPACE
        code_point = ord(character.lower()[0])
        return code_point if code_point <= 0xFFFF else 0xD800 + code_point % 0x800

    return np.array(
        [to_symbol(chr(code_point)) for code_point in range(0x40000)], "<u2"
    )


def extract_ngrams(
    texts: pa.Array, symbol_table: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the n-gram ending at each symbol, including each text's trailing space, and the n-gram count per text."""
    padded = [f"   {unicodedata.normalize('NFC', text)} " for text in texts.to_pylist()]
    starts = lengths_to_offsets(np.array([len(text) for text in padded]))[:-1]
    symbols = symbol_table.take(
        np.frombuffer("".join(padded).encode("utf-32-le"), "<u4"), mode="clip"
    )
    symbols[starts] = symbols[starts + 1] = _START
    keep_mask = np.append(True, (symbols[1:] != _SPACE) | (symbols[:-1] != _SPACE))
    symbols = symbols[keep_mask]
    windows = np.ndarray(
        len(symbols) - NGRAM_ORDER + 1, "<u8", symbols, strides=symbols.strides
    ).copy()
    is_predicted = (symbols[3:] != _START) & (symbols[2:-1] != _START)
    return windows[is_predicted], np.add.reduceat(keep_mask, starts, dtype=np.int64) - (
        NGRAM_ORDER - 1
    )


def count_ngrams(texts: DataFrame) -> DataFrame:
    """Return the ``count`` of each ``gram`` in the ``text`` column, grouped by the string column ``group``."""
    symbol_table = alphabet()

    def count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for group in batch["group"].unique():
                group_texts = batch["text"].filter(pc.equal(batch["group"], group))
                for chunk in slice_by_size(pc.binary_length(group_texts)):
                    ngrams, counts = pc.value_counts(
                        extract_ngrams(group_texts[chunk], symbol_table)[0].view(
                            np.int64
                        )
                    ).flatten()
                    yield pa.record_batch(
                        {
                            "group": pa.repeat(group, len(ngrams)),
                            "gram": ngrams,
                            "count": counts,
                        }
                    )

    sanitized_df = texts.select("group", sanitize_text("text").alias("text"))
    partial_counts_df = sanitized_df.mapInArrow(
        count_batches, "group string, gram long, count long"
    )
    return partial_counts_df.groupBy("group", "gram").agg(F.sum("count").alias("count"))


def fit_character_models(
    counts_df: DataFrame, languages: Sequence[str], max_ngrams: int
) -> CharacterModels:
    """Fit the models from the ``count`` of each ``lang`` and ``gram``.

    All counts contribute to the estimates. If there are more than ``max_ngrams`` n-grams, each language and order keeps
    an equal quota of its most frequent ones, and the pruned probability mass backs off to the next lower order.
    """
    order_dfs = []
    for order in range(NGRAM_ORDER, 0, -1):
        order_dfs.append(
            counts_df.selectExpr(
                "*", f"{order} AS order", f"gram & {_context_mask(order)}L AS context"
            )
        )
        # Lower orders use continuation counts: the number of distinct symbols that precede the n-gram.
        counts_df = counts_df.groupBy(
            "lang", F.shiftrightunsigned("gram", SYMBOL_BITS).alias("gram")
        ).count()
    context_total = F.sum("count").over(Window.partitionBy("lang", "order", "context"))
    frequency_band = F.expr("if(count < 3, count, ceil(4 * log2(count)))")
    ngrams_df = materialize(
        reduce(DataFrame.unionByName, order_dfs).withColumns(
            {"total": context_total, "band": frequency_band}
        ),
        "grams",
    )

    histograms = defaultdict(dict)
    for language, order, band, size in (
        ngrams_df.groupBy("lang", "order", "band").count().collect()
    ):
        histograms[language, order][band] = size
    quota = max_ngrams // max(len(histograms), 1)
    params = [
        (*key, _estimate_discount(band_sizes), _find_pruning_cutoff(band_sizes, quota))
        for key, band_sizes in histograms.items()
    ]
    params = create_small_df(
        ngrams_df.sparkSession,
        params,
        "lang string, order int, discount double, lowest long",
    )
    retained_df = ngrams_df.join(F.broadcast(params), ["lang", "order"]).filter(
        "band >= lowest"
    )
    ngram_table = (
        retained_df.selectExpr(
            "lang", "order", "gram", "(count - discount) / total AS share"
        )
        .toArrow()
        .sort_by("gram")
    )

    discounted_probs, backoffs = {}, {}
    for language, order in histograms:
        table = ngram_table.filter(
            (pc.field("lang") == language) & (pc.field("order") == order)
        )
        keys = table["gram"].to_numpy().view(np.uint64)
        values = table["share"].to_numpy()
        contexts, context_indices = np.unique(
            keys & np.uint64(_context_mask(order)), return_inverse=True
        )
        backoff_weights = np.maximum(
            1 - np.bincount(context_indices, values), np.finfo(float).eps
        )
        discounted_probs[language, order] = HashArray.of(keys, values, default=0)
        backoffs[language, order] = HashArray.of(contexts, backoff_weights, default=1)
    return CharacterModels(list(languages), discounted_probs, backoffs, alphabet())


def _context_mask(order: int) -> int:
    return 2 ** (SYMBOL_BITS * (order - 1)) - 1


def _estimate_discount(band_sizes: dict[int, int]) -> float:
    """Estimate the discount from the numbers of n-grams seen once and twice, add-one smoothed to stay in (0, 1)."""
    n1 = band_sizes.get(1, 0) + 1
    n2 = band_sizes.get(2, 0) + 1
    return n1 / (n1 + 2 * n2)


def _find_pruning_cutoff(band_sizes: dict[int, int], quota: int) -> int:
    bands_desc = sorted(band_sizes, reverse=True)
    cumulative_sizes = accumulate(band_sizes[band] for band in bands_desc)
    return min(
        (band for band, size in zip(bands_desc, cumulative_sizes) if size <= quota),
        default=bands_desc[0] + 1,
    )
