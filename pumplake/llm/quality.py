"""Document quality filtering based on the fraction of text in content lines.

A conditional random field (CRF) labels each non-blank line as content or boilerplate, using features of the line and
its neighbours. Documents are scored independently, so no shuffle is needed and duplicate documents are not penalised.
Words are split on ASCII whitespace and lines on line feeds.
"""

import math
import string
from collections import Counter
from functools import partial
from itertools import count

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pumplake.llm.crf import LinearChainCRF, fit_crf
from pumplake.llm.texts import map_each_text, with_struct_fields

# Base rules: the minimum word count, and the maximum percentage of words inside repeated n-grams.
MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
REPEAT_WINDOW = 8

# Markup and decoration characters.
SYMBOLS = "#*$%&|<>"

# Prior weights of the line features, which all lie in [0, 1]. Positive weights favour boilerplate.
PRIOR_WEIGHTS = {
    "always": -2.0,
    "length": -1.0,
    "short": 0.5,
    "symbols_per_word": 8.0,
    "exclamations_per_word": 4.0,
    "capital_share": 4.0,
    "digit_share": 4.0,
    "repeated_word_share": 6.0,
    "ends_sentence": -1.0,
    "occurs_again": 2.0,
    "near_top": 0.5,
    "near_bottom": 0.5,
}
PRIOR_MODEL = LinearChainCRF(
    np.array(list(PRIOR_WEIGHTS.values())), np.array([[0.5, -0.5], [-0.5, 0.5]])
)

# In training, a line of at most SHORT_LINE_THRESHOLD words is always labelled boilerplate if it occurs in at least
# MIN_DOCS_SHARING_LINE distinct texts.
SHORT_LINE_THRESHOLD = 20
MIN_DOCS_SHARING_LINE = 3

QUALITY_METRICS_SCHEMA = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, base_failed boolean,"
    " kept boolean, content_share double, boilerplate_lines array<int>"
)

_CHAR_CLASSES = {
    " ": string.whitespace,
    "#": SYMBOLS,
    "!": "!",
    "A": string.ascii_uppercase,
    "0": string.digits,
}


def _classify_byte(byte: int) -> str:
    """Return the byte's class from ``_CHAR_CLASSES``, '+' for a UTF-8 continuation byte, or 'a' otherwise."""
    return next(
        (label for label, chars in _CHAR_CLASSES.items() if chr(byte) in chars),
        "+" if byte >> 6 == 2 else "a",
    )


_BYTE_CLASS_TABLE = "".join(map(_classify_byte, range(256))).encode()


def assess_quality(
    docs: DataFrame,
    model: LinearChainCRF = PRIOR_MODEL,
    min_content_share: float = 0.25,
) -> DataFrame:
    """Add quality metrics and a ``kept`` flag for each ``text``.

    ``word_chars`` counts code points in words, ``n_symbols`` characters in ``SYMBOLS``, ``n_dup_lines`` non-blank
    lines that duplicate an earlier one, and ``n_repeat_words`` words in repeated n-grams. A document is kept unless
    it is ``base_failed`` or its ``content_share`` (the fraction of word characters in content lines) is below the
    minimum. ``boilerplate_lines`` holds zero-based line numbers. Null and empty texts get all-zero metrics and are
    not kept.
    """
    return with_struct_fields(
        docs,
        map_each_text(
            partial(_assess_text, model, min_content_share),
            QUALITY_METRICS_SCHEMA,
            "text",
        ),
    )


def drop_low_quality(
    docs: DataFrame, model: LinearChainCRF = PRIOR_MODEL, **options
) -> DataFrame:
    """Return the rows that pass ``assess_quality``, with their original columns unchanged."""
    nested_df = docs.select("text", F.struct("*").alias("original"))
    return (
        assess_quality(nested_df, model, **options).filter("kept").select("original.*")
    )


def strip_boilerplate(
    text: Column | str = "text", boilerplate_lines: Column | str = "boilerplate_lines"
) -> Column:
    """Remove the boilerplate lines identified by ``assess_quality`` from the text."""

    def remove_lines(data: bytes, line_numbers: list[int] | None) -> str:
        to_drop = set(line_numbers or [])
        return b"\n".join(
            line
            for number, line in enumerate(data.split(b"\n"))
            if number not in to_drop
        ).decode()

    return map_each_text(remove_lines, "string", text, boilerplate_lines)


def fit_line_model(
    docs: DataFrame, labels: DataFrame, max_documents: int = 2000, max_lines: int = 50
) -> LinearChainCRF:
    """Fit the CRF on documents whose ``doc_id`` has a ``quality`` of 0 or 1 in ``labels``, using the lowest on conflict.

    Every line of a low-quality document is labelled boilerplate. In high-quality documents, short lines shared with
    other texts, such as headers and notices, are boilerplate and the rest is content. At most ``max_documents`` are
    sampled by id hash, and those with more than ``max_lines`` lines are then dropped. Returns ``PRIOR_MODEL`` unless
    the sample contains both classes.
    """

    def featurize(text: bytes) -> list[tuple]:
        lines = list(_get_nonblank_lines(text).values())
        features = (
            _extract_line_features(lines)[0].tolist() if len(lines) <= max_lines else []
        )
        return list(zip(features, map(xxhash.xxh3_64_digest, lines)))

    doc_labels = (
        labels.filter(F.col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.min("quality").alias("quality"))
    )
    sampled_labels = doc_labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(
        max_documents
    )
    line_features = map_each_text(
        featurize, "array<struct<features: array<double>, digest: binary>>", "text"
    )
    labelled_df = docs.select("doc_id", "text").join(
        F.broadcast(sampled_labels), "doc_id"
    )
    deduped_df = labelled_df.select(
        F.xxhash64("text").alias("key"), "quality", line_features.alias("lines")
    ).distinct()
    rows = (
        deduped_df.orderBy("key", "quality").limit(max_documents).toArrow().to_pylist()
    )
    sample = [(row["quality"], row["lines"]) for row in rows if row["lines"]]
    if len({quality for quality, _ in sample}) < 2:
        return PRIOR_MODEL

    doc_frequency = Counter(
        digest for _, lines in sample for digest in {line["digest"] for line in lines}
    )
    examples = []
    for quality, lines in sample:
        features = np.array([line["features"] for line in lines])
        is_shared = np.array(
            [doc_frequency[line["digest"]] >= MIN_DOCS_SHARING_LINE for line in lines]
        )
        is_short = features[:, list(PRIOR_WEIGHTS).index("short")] > 0
        examples.append((features, is_shared & is_short | (quality == 0)))
    return fit_crf(examples, PRIOR_MODEL)


def count_repeated_words(words: list[bytes]) -> int:
    """Count the words covered by repeated n-grams of length ``REPEAT_WINDOW``, including overlapping repeats."""
    ngram_ids = np.fromiter(map({}.setdefault, words, count()), np.int64, len(words))
    # Prefix doubling: the ids of two adjacent n-grams uniquely identify the n-gram of twice the width.
    for width in (1, 2, REPEAT_WINDOW // 2):
        _, ngram_ids, counts = np.unique(
            ngram_ids[:-width] << 32 | ngram_ids[width:],
            return_inverse=True,
            return_counts=True,
        )
        if len(counts) == len(ngram_ids):
            return 0
    starts = np.flatnonzero(counts[ngram_ids] > 1)
    return int(np.minimum(np.diff(starts), REPEAT_WINDOW).sum()) + REPEAT_WINDOW


def _get_nonblank_lines(text: bytes) -> dict[int, bytes]:
    return {
        number: line
        for number, line in enumerate(text.split(b"\n"))
        if line and not line.isspace()
    }


def _extract_line_features(lines: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Return each line's features, in ``PRIOR_WEIGHTS`` order, and its word character count."""
    line_counts = Counter(lines)
    features = np.empty((len(lines), len(PRIOR_WEIGHTS)))
    char_counts = np.empty(len(lines), np.int64)
    for index, line in enumerate(lines):
        words, byte_classes = line.split(), line.translate(_BYTE_CLASS_TABLE)
        n_words, n_chars = len(words), len(byte_classes) - byte_classes.count(
            b" "
        ) - byte_classes.count(b"+")
        char_counts[index] = n_chars
        features[index] = (
            1,
            min(math.log(n_words, 200), 1),
            n_words <= SHORT_LINE_THRESHOLD,
            min(byte_classes.count(b"#") / n_words, 1),
            min(byte_classes.count(b"!") / n_words, 1),
            byte_classes.count(b"A") / n_chars,
            byte_classes.count(b"0") / n_chars,
            1
            - sum(
                len(set(words[start : start + 40])) for start in range(0, n_words, 40)
            )
            / n_words,
            words[-1].endswith((b".", b"!", b"?", b'"')),
            line_counts[line] > 1,
            index < 2,
            index >= len(lines) - 2,
        )
    return features, char_counts


def _assess_text(model: LinearChainCRF, min_content_share: float, text: bytes) -> tuple:
    words = text.split()
    lines = _get_nonblank_lines(text)
    features, char_counts = _extract_line_features(list(lines.values()))
    labels = model.viterbi(features)
    word_chars = int(char_counts.sum())
    n_repeat_words = count_repeated_words(words)
    content_share = 1 - float(char_counts @ labels) / word_chars if words else 0.0
    base_failed = len(
        words
    ) < MIN_WORDS or 100 * n_repeat_words > MAX_REPEAT_PERCENT * len(words)
    return (
        len(words),
        word_chars,
        text.translate(_BYTE_CLASS_TABLE).count(b"#"),
        len(lines) - len(set(lines.values())),
        n_repeat_words,
        base_failed,
        not base_failed and content_share >= min_content_share,
        content_share,
        [number for number, is_boilerplate in zip(lines, labels) if is_boilerplate],
    )
