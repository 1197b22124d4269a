"""Byte-pair encoding (BPE): merge adjacent symbols in order of their vocabulary score.

A word's merge candidates are its adjacent pairs that form a vocabulary piece. The highest-scoring pair is merged first,
with ties going to the leftmost, and the two new adjacent pairs become candidates. This repeats until none remain.
"""

import heapq

import numpy as np
import pandas as pd

from pumplake.llm.texts import lengths_to_offsets

# Words of up to this many symbols use the vectorised merge, which takes quadratic time per word.
SHORT_WORD_MAX_LENGTH = 48

_SYMBOL_BITS = 32
_REMOVED_SYMBOL = -1


def pair_key(left, right):
    """Pack a pair of symbols into one integer key, element-wise if given arrays."""
    return left << _SYMBOL_BITS | right


class BpeMerger:
    """Applies BPE merges to words. ``merges`` maps a ``pair_key`` to the score and symbol of the merged piece."""

    def __init__(self, merges: dict[int, tuple[float, int]]):
        self._merges = merges
        self._pairs = pd.Index(list(merges), dtype=np.int64)
        # Pairs with no merge rule get index -1, which selects the trailing sentinel.
        self._scores = np.array(
            [*(score for score, _ in merges.values()), -np.inf], np.float32
        )
        self._pieces = np.array(
            [*(piece for _, piece in merges.values()), _REMOVED_SYMBOL]
        )

    def merge(
        self, symbols: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Apply merges to concatenated words of the given lengths; return the merged symbols and word offsets."""
        offsets = lengths_to_offsets(lengths)
        merged = np.full(len(symbols), _REMOVED_SYMBOL)
        self._merge_short_words(symbols, offsets[:-1], lengths, merged)
        for word_index in np.flatnonzero(lengths > SHORT_WORD_MAX_LENGTH):
            span = slice(offsets[word_index], offsets[word_index + 1])
            merged[span] = self._merge_long_word(symbols[span].tolist())
        keep_mask = merged != _REMOVED_SYMBOL
        return merged[keep_mask], lengths_to_offsets(keep_mask)[offsets]

    def _find(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return self._pairs.get_indexer(pair_key(left, right).ravel()).reshape(
            left.shape
        )

    def _merge_short_words(
        self,
        symbols: np.ndarray,
        starts: np.ndarray,
        lengths: np.ndarray,
        out: np.ndarray,
    ) -> None:
        """Merge words in batches of equal length, one per row. Each merge moves a word to the next shorter batch."""
        offsets = np.empty(0, np.int64)
        words, candidates = np.empty((0, SHORT_WORD_MAX_LENGTH), np.int64), np.empty(
            (0, SHORT_WORD_MAX_LENGTH), np.int64
        )
        for width in range(SHORT_WORD_MAX_LENGTH, 0, -1):
            new_offsets = starts[lengths == width]
            new_words = symbols[new_offsets[:, None] + np.arange(width)]
            pairs = np.column_stack(
                [
                    self._find(new_words[:, :-1], new_words[:, 1:]),
                    np.full(len(new_words), -1),
                ]
            )
            offsets, words, candidates = (
                np.append(offsets, new_offsets),
                np.vstack([words, new_words]),
                np.vstack([candidates, pairs]),
            )

            best = self._scores[candidates].argmax(axis=1)
            pieces = self._pieces[candidates[np.arange(len(best)), best]]
            done = pieces == _REMOVED_SYMBOL
            out[offsets[done, None] + np.arange(width)] = words[done]

            keep_mask = ~done[:, None] & (np.arange(width) != best[:, None])
            offsets, best, pieces = offsets[~done], best[~done], pieces[~done]
            words, candidates = (
                rows[keep_mask].reshape(len(offsets), width - 1)
                for rows in (words, candidates)
            )
            words[np.arange(len(best)), best] = pieces
            for left in (best - 1, best):
                rows = np.flatnonzero((left >= 0) & (left < width - 2))
                candidates[rows, left[rows]] = self._find(
                    words[rows, left[rows]], words[rows, left[rows] + 1]
                )

    def _merge_long_word(self, word: list[int]) -> list[int]:
        """Merge one word using a doubly linked list of symbols and a heap of candidates, skipping stale entries."""
        prev_index = list(range(-1, len(word)))
        next_index = list(range(1, len(word) + 1))
        heap = []

        def push_candidate(left: int, right: int) -> None:
            if (
                left >= 0
                and right < len(word)
                and (key := pair_key(word[left], word[right])) in self._merges
            ):
                heapq.heappush(heap, (-self._merges[key][0], left, right, key))

        for left in range(len(word) - 1):
            push_candidate(left, left + 1)
        while heap:
            _, left, right, key = heapq.heappop(heap)
            if pair_key(word[left], word[right]) == key:
                word[left], word[right] = self._merges[key][1], _REMOVED_SYMBOL
                next_index[left] = next_index[right]
                prev_index[next_index[left]] = left
                push_candidate(prev_index[left], left)
                push_candidate(left, next_index[left])
        return word
