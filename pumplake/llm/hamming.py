"""Hamming-distance self-join of 64-bit fingerprints, using the generalised pigeonhole principle (Qin et al., 2018).

The bits are split into m partitions. If the per-partition thresholds, each at least -1, sum to distance - m + 1, any
two fingerprints within that distance are within the threshold in at least one partition. For each fingerprint, the
thresholds are chosen to minimise the expected number of candidates, the *buckets* of partition values within those
thresholds are probed, and the candidates are verified. The estimates only affect cost; the edges are exact.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import combinations
from math import ceil, comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pumplake.functions.columns import long_array
from pumplake.operators.joins import salted_join
from pumplake.sources.scratch import materialize

FINGERPRINT_BITS = 64

# Candidate counts are estimated from exact histograms over *segments* of at most this many bits.
SEGMENT_BITS = 11

# Shuffling one probe costs about as much as verifying this many candidates.
PROBE_COST = 8

# A bucket with more fingerprints than this is *hot*, and its members are never compared pairwise.
HOT_BUCKET_THRESHOLD = 256

_BUCKET_KEY = ["part", "value"]
_PROBES_PER_BATCH = 2**18


def build_hamming_edges(
    fingerprints_df: DataFrame,
    distance: int,
    *,
    n_parts: int | None = None,
    crowd: int = HOT_BUCKET_THRESHOLD,
) -> DataFrame:
    """Return edges ``(a, b)`` that give the same connected components as all pairs within ``distance``.

    The nodes are the distinct values of ``fingerprint``. ``fingerprints_df`` is read several times, so it should be
    materialized. ``n_parts`` defaults to the partition count with the lowest estimated cost for the input size.
    ``crowd`` is the size above which a bucket is treated as hot.
    """
    fingerprints_df = fingerprints_df.select("fingerprint")
    count, agreement = _compute_bit_agreement(fingerprints_df)
    partitions = _build_partition_stats(
        fingerprints_df,
        partition_bits(agreement, n_parts or choose_partition_count(count, distance)),
        count,
        distance,
    )

    values = F.array(
        *[
            F.col("fingerprint").bitwiseAND(F.lit(partition.mask))
            for partition in partitions
        ]
    )
    members_df = fingerprints_df.select(
        "fingerprint", F.posexplode(values).alias(*_BUCKET_KEY)
    )
    probes_df = fingerprints_df.mapInArrow(
        lambda batches: _generate_probes(batches, partitions, distance),
        "fingerprint long, part int, value long",
    )
    hot_buckets_df = materialize(
        members_df.groupBy(*_BUCKET_KEY).count().filter(F.col("count") > crowd),
        "crowded-buckets",
    )
    if hot_buckets_df.isEmpty():
        return _find_verified_pairs(probes_df, members_df, distance)

    def join_hot_buckets(df: DataFrame, how: str) -> DataFrame:
        return salted_join(
            df,
            hot_buckets_df.select(*_BUCKET_KEY),
            _BUCKET_KEY,
            counts=hot_buckets_df,
            spread_by=["fingerprint"],
            how=how,
        )

    sparse_edges_df = _find_verified_pairs(
        join_hot_buckets(probes_df, "left_anti"),
        join_hot_buckets(members_df, "left_anti"),
        distance,
    )
    hot_fingerprints_df = (
        join_hot_buckets(probes_df.union(members_df), "left_semi")
        .select("fingerprint")
        .distinct()
    )
    return sparse_edges_df.union(_link_via_midpoints(hot_fingerprints_df, distance))


def generate_flip_masks(bits: Sequence[int], radius: int) -> np.ndarray:
    """Return every mask with at most ``radius`` of the given bits set, as signed integers."""
    masks = [
        sum(1 << bit for bit in subset)
        for size in range(radius + 1)
        for subset in combinations(bits, size)
    ]
    return np.array(masks, np.uint64).view(np.int64)


def choose_partition_count(count: int, distance: int) -> int:
    """Return the cheapest partition count. More partitions need fewer probes but put more candidates in each bucket."""

    def estimate_cost(n_parts: int) -> float:
        radii = [(distance - index) // n_parts for index in range(n_parts)]
        width = FINGERPRINT_BITS // n_parts
        return sum(_hamming_ball_size(width, radius) for radius in radii) * (
            PROBE_COST + count / 2**width
        )

    return min(range(1, distance + 2), key=estimate_cost)


def partition_bits(agreement: np.ndarray, n_parts: int) -> list[list[int]]:
    """Split the bits into equal-sized partitions, greedily grouping the most correlated bits.

    This confines skew to a few partitions, which threshold allocation can avoid, instead of making all less selective.
    """
    correlation = np.abs(agreement) * (1 - np.eye(FINGERPRINT_BITS))
    unassigned = list(range(FINGERPRINT_BITS))
    partitions = []
    for remaining in range(n_parts, 0, -1):
        size = ceil(len(unassigned) / remaining)
        partition = [
            unassigned.pop(
                correlation[np.ix_(unassigned, unassigned)].sum(axis=1).argmax()
            )
        ]
        while len(partition) < size:
            partition.append(
                unassigned.pop(
                    correlation[np.ix_(unassigned, partition)].sum(axis=1).argmax()
                )
            )
        partitions.append(partition)
    return partitions


def allocate_thresholds(costs: np.ndarray) -> np.ndarray:
    """Return the minimum-cost threshold per partition and fingerprint, given ``costs[partition, threshold + 1, row]``.

    Uses dynamic programming over the partitions: each consumes threshold + 1 from a total budget of distance + 1.
    """
    n_parts, n_budgets, n_rows = costs.shape
    min_costs, choices = costs[0], [
        np.repeat(np.arange(n_budgets)[:, None], n_rows, axis=1)
    ]
    for cost in costs[1:]:
        options = [
            cost[: budget + 1] + min_costs[budget::-1] for budget in range(n_budgets)
        ]
        min_costs = np.array([option.min(axis=0) for option in options])
        choices.append(np.array([option.argmin(axis=0) for option in options]))
    thresholds = np.empty((n_parts, n_rows), np.int64)
    remaining = np.full(n_rows, n_budgets - 1)
    for partition in reversed(range(n_parts)):
        allocated = choices[partition][remaining, np.arange(n_rows)]
        thresholds[partition], remaining = allocated - 1, remaining - allocated
    return thresholds


@dataclass(frozen=True)
class _SegmentHistogram:
    """The fraction of fingerprints at each Hamming distance from each of the sorted ``values`` under ``mask``."""

    mask: int
    values: np.ndarray
    shares: np.ndarray


@dataclass(frozen=True)
class _BitPartition:
    bits: list[int]
    mask: int
    strips: list[_SegmentHistogram]
    count: int

    def costs(self, fingerprints: np.ndarray, distance: int) -> np.ndarray:
        """Estimate the cost of each threshold from -1 to ``distance``, assuming the segments are independent."""
        distance_pmf = np.eye(distance + 1, 1)
        for segment in self.strips:
            segment_pmf = segment.shares[
                :, np.searchsorted(segment.values, fingerprints & segment.mask)
            ]
            distance_pmf = np.array(
                [
                    (distance_pmf[: d + 1] * segment_pmf[d::-1]).sum(axis=0)
                    for d in range(distance + 1)
                ]
            )
        probe_costs = np.array(
            [
                [PROBE_COST * _hamming_ball_size(len(self.bits), radius)]
                for radius in range(distance + 1)
            ]
        )
        return np.vstack(
            [
                np.zeros(len(fingerprints)),
                probe_costs + self.count * distance_pmf.cumsum(axis=0),
            ]
        )


def _hamming_ball_size(width: int, radius: int) -> int:
    return sum(comb(width, size) for size in range(radius + 1))


def _build_bit_mask(bits: Sequence[int]) -> int:
    return int(np.bitwise_or.reduce(generate_flip_masks(bits, 1)))


def _compute_bit_agreement(fingerprints_df: DataFrame) -> tuple[int, np.ndarray]:
    """Return the fingerprint count and a matrix of agreements minus disagreements for each pair of bits."""

    def sum_agreement(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((FINGERPRINT_BITS, FINGERPRINT_BITS))
        for batch in batches:
            signs = (
                batch[0].to_numpy()[:, None] >> np.arange(FINGERPRINT_BITS) & 1
            ) * 2.0 - 1
            total += signs.T @ signs
        yield pa.record_batch(
            {"cell": np.arange(total.size), "total": total.ravel().astype(np.int64)}
        )

    cells, totals = (
        fingerprints_df.mapInArrow(sum_agreement, "cell long, total long")
        .groupBy("cell")
        .sum("total")
        .toArrow()
        .columns
    )
    agreement = np.zeros((FINGERPRINT_BITS, FINGERPRINT_BITS), np.int64)
    agreement.flat[cells.to_numpy()] = totals.to_numpy()
    return int(agreement[0, 0]), agreement


def _build_partition_stats(
    fingerprints_df: DataFrame, bit_groups: list[list[int]], count: int, distance: int
) -> list[_BitPartition]:
    """Build each segment's histogram over all fingerprints. There are at most a few thousand values per partition."""
    layout = [
        [
            bits.tolist()
            for bits in np.array_split(group, ceil(len(group) / SEGMENT_BITS))
        ]
        for group in bit_groups
    ]
    masks = long_array(
        _build_bit_mask(bits) for segments in layout for bits in segments
    )
    exploded_df = fingerprints_df.select("fingerprint", F.explode(masks).alias("mask"))
    value_counts = (
        exploded_df.groupBy("mask", F.expr("fingerprint & mask AS value"))
        .count()
        .toArrow()
    )
    seen_masks, seen_values, seen_counts = (
        column.to_numpy() for column in value_counts.columns
    )

    def build_histogram(bits: list[int]) -> _SegmentHistogram:
        values = np.sort(generate_flip_masks(bits, len(bits)))
        in_segment = seen_masks == _build_bit_mask(bits)
        frequencies = np.bincount(
            np.searchsorted(values, seen_values[in_segment]),
            seen_counts[in_segment],
            len(values),
        ) / max(count, 1)
        distance_pmf = np.zeros((distance + 1, len(values)))
        for flip_mask in generate_flip_masks(bits, distance):
            distance_pmf[int(flip_mask.view(np.uint64)).bit_count()] += frequencies[
                np.searchsorted(values, values ^ flip_mask)
            ]
        return _SegmentHistogram(_build_bit_mask(bits), values, distance_pmf)

    return [
        _BitPartition(
            group, _build_bit_mask(group), list(map(build_histogram, segments)), count
        )
        for group, segments in zip(bit_groups, layout)
    ]


def _generate_probes(
    batches: Iterator[pa.RecordBatch], partitions: list[_BitPartition], distance: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        fingerprints = batch[0].to_numpy()
        thresholds = allocate_thresholds(
            np.array(
                [partition.costs(fingerprints, distance) for partition in partitions]
            )
        )
        for index, (partition, radii) in enumerate(zip(partitions, thresholds)):
            for radius in np.unique(radii[radii >= 0]):
                masks = generate_flip_masks(partition.bits, radius)
                queries = fingerprints[radii == radius]
                for chunk in np.array_split(
                    queries, ceil(len(queries) * len(masks) / _PROBES_PER_BATCH)
                ):
                    values = ((chunk & partition.mask)[:, None] ^ masks).ravel()
                    columns = [
                        np.repeat(chunk, len(masks)),
                        np.full(len(values), index, np.int32),
                        values,
                    ]
                    yield pa.record_batch(columns, ["fingerprint", *_BUCKET_KEY])


def _find_verified_pairs(
    probes_df: DataFrame, members_df: DataFrame, distance: int
) -> DataFrame:
    candidates_df = probes_df.withColumnRenamed("fingerprint", "a").join(
        members_df.withColumnRenamed("fingerprint", "b"), _BUCKET_KEY
    )
    return candidates_df.filter(f"b < a AND bit_count(a ^ b) <= {distance}").select(
        "a", "b"
    )


def _link_via_midpoints(fingerprints_df: DataFrame, distance: int) -> DataFrame:
    """Link fingerprints within ``distance`` at a fixed cost per fingerprint, regardless of density.

    Two fingerprints are within the distance if and only if some midpoint is within floor(distance / 2) of one and
    ceil(distance / 2) of the other. Every fingerprint within the outer radius of a midpoint is therefore linked to the
    smallest fingerprint within its inner radius.
    """
    flip_masks = F.explode(
        long_array(
            generate_flip_masks(
                range(FINGERPRINT_BITS), distance - distance // 2
            ).tolist()
        )
    )
    exploded_df = fingerprints_df.select("fingerprint", flip_masks.alias("step"))
    inner_fingerprint = F.when(
        F.bit_count("step") <= distance // 2, F.col("fingerprint")
    )
    representative = F.min(inner_fingerprint).over(
        Window.partitionBy(F.expr("fingerprint ^ step"))
    )
    return exploded_df.select(
        F.col("fingerprint").alias("a"), representative.alias("b")
    ).filter("a != b")
