"""Language identification: pick the language whose character model gives a text the lowest cross-entropy.

A tenth of the labelled texts is held out for calibration. It is used to estimate each language's baseline
cross-entropy, so that texts far above it can be rejected, and to calibrate the confidence scores.
"""

from dataclasses import dataclass
from statistics import NormalDist

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pumplake.llm.kneser_ney import CharacterModels, count_ngrams, fit_character_models
from pumplake.llm.texts import map_text_batches, with_struct_fields
from pumplake.sources.scratch import materialize

UNDETERMINED = "und"

CALIBRATION_FOLDS = 10

# Rejection is disabled for languages with fewer calibration texts than this.
MIN_CALIBRATION_TEXTS = 5

# Sampling variance in bits per symbol shrinks with text length; beyond about this length, topic and style dominate.
VARIANCE_FLOOR_SYMBOLS = 1000

# Lower bound on the standard deviation of per-symbol bits in any language.
MIN_SPREAD = 2.0

TEMPERATURES = [2.0**power for power in range(9)]


@dataclass(frozen=True)
class LanguageIdentifier:
    """Character ``models`` with per-language baselines (``usual_bits``) and a rejection threshold (``max_excess``)."""

    models: CharacterModels
    usual_bits: list[float | None]
    max_excess: float
    temperature: float

    def predict(self, docs: DataFrame) -> DataFrame:
        """Add the most likely language of each ``text`` as ``lang_pred``, breaking ties by language name.

        ``cross_entropy`` is in bits per symbol and ``score`` is the prediction's probability. A text above the
        rejection threshold keeps its label, but is marked ``rejected`` and scores 0. Null texts, texts without
        letters, and all texts if no language was trained are labelled 'und' and rejected, with a null cross-entropy.
        """
        languages = F.lit(self.models.languages).cast("array<string>")

        def build_prediction(scores: Column) -> Column:
            min_bits = F.array_min(scores["bits"])
            best_index = (F.array_position(scores["bits"], min_bits) - 1).cast("int")
            excess = _normalized_excess_bits(scores, best_index, self.usual_bits)
            rejected = min_bits.isNull() | (excess > self.max_excess).eqNullSafe(True)
            return F.struct(
                F.coalesce(F.get(languages, best_index), F.lit(UNDETERMINED)).alias(
                    "lang_pred"
                ),
                F.when(rejected, 0.0)
                .otherwise(1 / _total_odds(scores, self.temperature))
                .alias("score"),
                min_bits.alias("cross_entropy"),
                rejected.alias("rejected"),
            )

        return with_struct_fields(
            docs, F.transform(F.array(_score_text(self.models)), build_prediction)[0]
        )


def fit_identifier(
    labelled_df: DataFrame,
    *,
    false_rejection_rate: float = 0.001,
    max_grams: int = 2_000_000,
    max_languages: int = 1000,
) -> LanguageIdentifier:
    """Fit an identifier on the rows with a ``lang`` and a letter in their ``text``. Rows are not deduplicated.

    ``false_rejection_rate`` is the fraction of a known language's texts that may be rejected. ``max_grams`` limits
    the size of the models sent to each executor. Raises if there are more than ``max_languages`` distinct labels.
    """
    rows = labelled_df.select(
        F.col("lang").cast("string").alias("lang"), "text"
    ).dropna()
    # Split by text hash so that duplicates cannot leak between the training and calibration sets.
    is_holdout = F.pmod(F.xxhash64("text"), F.lit(CALIBRATION_FOLDS)) == 0
    grouped = rows.select(
        F.concat(is_holdout.cast("int").cast("string"), "lang").alias("group"), "text"
    )
    counts = materialize(count_ngrams(grouped), "gram-counts").selectExpr(
        "substr(group, 2) AS lang", "startswith(group, '1') AS aside", "gram", "count"
    )
    holdout_only = dict(
        counts.groupBy("lang").agg(F.bool_and("aside")).take(max_languages + 1)
    )
    if len(holdout_only) > max_languages:
        raise ValueError(f"There are more than {max_languages} different labels.")

    # If all of a language's texts landed in the holdout set, train on them and skip its calibration.
    is_rare = F.col("lang").isin(
        [language for language, all_held_out in holdout_only.items() if all_held_out]
    )
    models = fit_character_models(
        counts.filter(~F.col("aside") | is_rare).drop("aside"),
        sorted(holdout_only),
        max_grams,
    )
    return _calibrate(models, rows.filter(is_holdout & ~is_rare), false_rejection_rate)


def _score_text(models: CharacterModels) -> Column:
    """Return a struct of ``n_symbols`` and per-language ``bits`` per symbol (empty if the text has no letters)."""

    def score_batch(texts: pa.Array) -> list[tuple]:
        lengths, bits = models.cross_entropies(texts)
        has_letter = [any(map(str.isalpha, text)) for text in texts.to_pylist()]
        return [
            (n, row if is_valid else [])
            for n, row, is_valid in zip(lengths.tolist(), bits.tolist(), has_letter)
        ]

    return map_text_batches(
        lambda: score_batch, "n_symbols long, bits array<double>", "text"
    )


def _normalized_excess_bits(
    scores: Column, lang_index: Column, baseline_bits: list[float | None]
) -> Column:
    """Return the cross-entropy in excess of the language's baseline, normalised for text length."""
    excess = F.get(scores["bits"], lang_index) - F.get(
        F.lit(baseline_bits).cast("array<double>"), lang_index
    )
    return excess / F.sqrt(
        F.try_divide(F.lit(1), scores["n_symbols"]) + 1 / VARIANCE_FLOOR_SYMBOLS
    )


def _log_odds(scores: Column, bits: Column, temperature: float) -> Column:
    return (F.array_min(scores["bits"]) - bits) * scores["n_symbols"] / temperature


def _total_odds(scores: Column, temperature: float) -> Column:
    """Sum the odds of all languages relative to the most likely one (the softmax denominator)."""
    return F.aggregate(
        scores["bits"],
        F.lit(0.0),
        lambda acc, bits: acc + F.pow(2.0, _log_odds(scores, bits, temperature)),
    )


def _calibrate(
    models: CharacterModels, holdout_df: DataFrame, false_rejection_rate: float
) -> LanguageIdentifier:
    label = (
        F.array_position(
            F.lit(models.languages).cast("array<string>"), F.col("lang")
        ).cast("int")
        - 1
    )
    scored_df = materialize(
        holdout_df.select(label.alias("truth"), _score_text(models).alias("measured")),
        "calibration",
    )
    scores, label = F.col("measured"), F.col("truth")
    label_bits = F.get(scores["bits"], label)
    n_symbols = scores["n_symbols"]
    scored_df = scored_df.filter(label_bits.isNotNull())

    mean_bits = F.round(F.sum(label_bits * n_symbols) / F.sum(n_symbols), 6)
    bits_by_label = dict(
        scored_df.groupBy(label)
        .agg(F.when(F.count("*") >= MIN_CALIBRATION_TEXTS, mean_bits))
        .collect()
    )
    baseline_bits = [bits_by_label.get(index) for index in range(len(models.languages))]

    # Round to limit the number of distinct values that the exact percentile holds in memory.
    excess = F.round(_normalized_excess_bits(scores, label, baseline_bits), 1)
    losses = [
        F.log2(_total_odds(scores, temp)) - _log_odds(scores, label_bits, temp)
        for temp in TEMPERATURES
    ]
    empirical_threshold, stddev, *mean_losses = scored_df.select(
        F.percentile(excess, 1 - false_rejection_rate),
        F.round(F.stddev_pop(excess), 3),
        *[F.coalesce(F.round(F.avg(loss), 6), F.lit(0.0)) for loss in losses],
    ).first()
    # Small samples underestimate the tail, so use the normal quantile as a lower bound on the threshold.
    normal_threshold = NormalDist().inv_cdf(1 - false_rejection_rate) * max(
        stddev or 0, MIN_SPREAD
    )
    _, temperature = min(zip(mean_losses, TEMPERATURES))
    return LanguageIdentifier(
        models,
        baseline_bits,
        max(empirical_threshold or 0, normal_threshold),
        temperature,
    )
