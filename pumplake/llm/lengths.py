"""Corpus token statistics, computed from an exact histogram of encoded document lengths.

The texts are scanned once. The histogram has fewer than sqrt(2 * total tokens) rows, and its suffix sums give
totals, quantiles and truncation statistics for any context limit without rescanning the documents.
"""

from collections.abc import Sequence
from fractions import Fraction
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pumplake.functions.columns import long_array
from pumplake.operators.running import with_running_totals
from pumplake.session import create_small_df
from pumplake.sources.scratch import materialize

# Suffix sums are computed within length buckets of this width, then carried across buckets.
LENGTH_BUCKET_WIDTH = 4096


def build_length_histogram(docs: DataFrame, n_tokens: Column) -> DataFrame:
    """Return one row per distinct ``n_tokens`` value, treating null as 0. Documents are not deduplicated.

    Each row has the ``n_docs`` of that length, the suffix sums ``docs_from`` and ``tokens_from`` over documents at
    least that long, and the corpus-wide ``total_docs`` and ``total_tokens``. With the length as a context limit,
    ``quantile`` is the fraction of documents that fit, and ``truncated_tokens`` is the token total after truncation.
    """
    lengths = docs.select(F.coalesce(n_tokens, F.lit(0)).cast("long").alias("n_tokens"))
    counts = materialize(
        lengths.groupBy("n_tokens").agg(F.count("*").alias("n_docs")), "lengths"
    )
    sum_exprs = {
        "docs_from": F.col("n_docs"),
        "tokens_from": F.expr("n_docs * n_tokens"),
    }
    totals = counts.select(*[F.sum(expr) for expr in sum_exprs.values()]).first()
    total_docs, total_tokens = (F.lit(total).cast("long") for total in totals)
    return with_running_totals(
        counts, [], -F.col("n_tokens"), sums=sum_exprs, width=LENGTH_BUCKET_WIDTH
    ).select(
        "n_tokens",
        "n_docs",
        *sum_exprs,
        ((total_docs - F.expr("docs_from - n_docs")) / total_docs).alias("quantile"),
        (total_tokens - F.expr("tokens_from - n_tokens * docs_from")).alias(
            "truncated_tokens"
        ),
        total_docs.alias("total_docs"),
        total_tokens.alias("total_tokens"),
    )


def count_docs_and_tokens(histogram: DataFrame) -> tuple[int, int]:
    """Return the total document and token counts."""
    return tuple(histogram.select("total_docs", "total_tokens").first() or (0, 0))


def compute_length_quantiles(
    histogram: DataFrame, probabilities: Sequence[float]
) -> DataFrame:
    """Return the smallest ``n_tokens`` that fits each ``share`` of the documents, or no rows for an empty corpus."""
    if not all(0 <= p <= 1 for p in probabilities):
        raise ValueError("Shares must lie between 0 and 1.")
    total_docs, _ = count_docs_and_tokens(histogram)
    ranks = [
        (float(p), max(ceil(Fraction(str(p)) * total_docs), 1)) for p in probabilities
    ]
    n_shorter = F.expr("total_docs - docs_from")
    target_ranks = long_array({rank for _, rank in ranks})
    ranks_in_bin = F.filter(
        target_ranks,
        lambda rank: rank.between(n_shorter + 1, n_shorter + F.col("n_docs")),
    )
    ranks_df = F.broadcast(
        create_small_df(histogram.sparkSession, ranks, "share double, rank long")
    )
    return (
        histogram.select("n_tokens", F.explode(ranks_in_bin).alias("rank"))
        .join(ranks_df, "rank")
        .select("share", "n_tokens")
    )


def compute_truncation_stats(histogram: DataFrame, limits: Sequence[int]) -> DataFrame:
    """Return ``docs_cut``, ``tokens_lost`` and the remaining ``truncated_tokens`` for each ``context_limit``."""
    if any(limit < 0 for limit in limits):
        raise ValueError("A context limit cannot be negative.")
    _, total_tokens = count_docs_and_tokens(histogram)
    exceeded_limits = F.filter(
        long_array(limits), lambda limit: limit < F.col("n_tokens")
    )
    over_limit_df = histogram.select(
        F.explode(exceeded_limits).alias("context_limit"), "docs_from", "tokens_from"
    )
    defaults_df = create_small_df(
        histogram.sparkSession,
        [(limit, 0, 0) for limit in limits],
        over_limit_df.schema.toDDL(),
    )
    # Suffix sums decrease with length, so max() picks those of the shortest length above the limit.
    suffix_sums_df = (
        over_limit_df.union(defaults_df)
        .groupBy("context_limit")
        .max("docs_from", "tokens_from")
    )
    stats_df = suffix_sums_df.toDF("context_limit", "docs_cut", "tokens").selectExpr(
        "context_limit", "docs_cut", "tokens - context_limit * docs_cut AS tokens_lost"
    )
    return stats_df.withColumn("truncated_tokens", total_tokens - F.col("tokens_lost"))
