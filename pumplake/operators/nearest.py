"""Approximate nearest neighbour search for every vector, using an inverted file (IVF) index of k-means cells.

Each vector first searches its own cell, which yields k candidates and an upper bound on the distance. It then
probes the next-nearest cells, and only closer matches are shuffled back. The probe depth is calibrated against an
exact search on a sample of the vectors, so the recall target holds regardless of the data distribution.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from pumplake import settings
from pumplake.functions.columns import long_array
from pumplake.operators.reshape import repeat_rows
from pumplake.sources.scratch import materialize

CELL_ROWS = 1_000
CALIBRATION_ROWS = 400

_REFINEMENTS = 2
_BLOCK_ROWS = 512


@dataclass(frozen=True)
class _Centroids:
    """K-means centroids. The points assigned to ``vectors[i]`` are split across ``parts[i]`` consecutive cells."""

    vectors: np.ndarray
    parts: np.ndarray

    @property
    def first_cells(self) -> np.ndarray:
        return self.parts.cumsum() - self.parts

    def cells_before(self, points: np.ndarray) -> np.ndarray:
        """Return, for each point and centroid, the number of cells that belong to closer centroids."""
        order = _squared_distances(points, self.vectors).argsort(axis=1, kind="stable")
        offsets = np.empty_like(order)
        np.put_along_axis(
            offsets, order, self.parts[order].cumsum(axis=1) - self.parts[order], axis=1
        )
        return offsets


def nearest_in_other_groups(
    points: DataFrame,
    k: int,
    recall: float = 0.96,
    cell_rows: int = CELL_ROWS,
    sample_rows: int = CALIBRATION_ROWS,
) -> DataFrame:
    """Find the approximate ``k`` nearest neighbours of each point, excluding points in its own group.

    Takes ``id``, ``group`` and ``vector`` columns and returns ``id``, ``match``, ``distance`` and ``rank``.
    Distances are exact, and ties are broken by match id. ``recall`` is the target fraction of matches among the
    true ``k`` nearest, measured on ``sample_rows`` vectors. There is one centroid per ``cell_rows`` points; for
    large inputs the centroid count grows with the square root of the point count.
    """
    points = materialize(
        points.select("id", F.xxhash64("group").alias("group"), "vector"), "vectors"
    )
    num_points = points.count()
    if not num_points:
        return points.select(
            "id",
            F.col("id").alias("match"),
            F.lit(0.0).alias("distance"),
            F.lit(1).alias("rank"),
        )
    centroids, members = _build_index(
        points, min(-(-num_points // cell_rows), 4 * isqrt(num_points)), 4 * cell_rows
    )

    # Replicate a few vectors from several groups to every cell, so even a single-group cell yields k candidates.
    numbered = points.withColumn(
        "nth", F.row_number().over(Window.partitionBy("group").orderBy("id"))
    )
    fallback = (
        numbered.filter(F.col("nth") <= k)
        .orderBy("group", "nth")
        .limit(2 * k)
        .drop("nth")
    )
    replicated = repeat_rows(fallback, f"{centroids.parts.sum()}L", "cell")
    unbounded = members.withColumn("bound", F.lit(np.inf))
    local_matches = _top_k(
        _search_cells(
            unbounded,
            members.unionByName(replicated).dropDuplicates(["cell", "id"]),
            k,
            F.lit(1),
        ),
        k,
    )
    if centroids.parts.sum() == 1:
        return local_matches

    local_matches = materialize(local_matches, "neighbours")
    bounded = members.join(
        local_matches.groupBy("id").agg(F.max("distance").alias("bound")), "id"
    )
    generate_probes = partial(
        _generate_probes,
        centres=centroids,
        depth=_calibrate_probe_depth(members, centroids, k, recall, sample_rows),
    )
    probes = bounded.mapInArrow(generate_probes, bounded.schema)
    # Salt the probes of skewed cells so that each bucket fits one task. Only those cells' members are replicated.
    probe_counts = dict(probes.groupBy("cell").count().collect())
    rows_per_salt = max(settings.get_slice_rows(points.sparkSession), cell_rows)
    salt_counts = [
        probe_counts.get(cell, 0) // rows_per_salt + 1
        for cell in range(centroids.parts.sum())
    ]
    probed_matches = _search_cells(
        probes, members, k, long_array(salt_counts)[F.col("cell")]
    )
    return _top_k(probed_matches.unionByName(local_matches.drop("rank")), k)


def _to_matrix(batch: pa.RecordBatch | pa.Table) -> np.ndarray:
    vectors = batch["vector"]
    vectors = (
        vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    )
    return vectors.flatten().to_numpy().reshape(len(vectors), -1)


def _squared_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.maximum(
        (left**2).sum(axis=1)[:, None] - 2 * left @ right.T + (right**2).sum(axis=1), 0
    )


def _split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches into blocks small enough for a full distance matrix."""
    for batch in batches:
        for start in range(0, len(batch), _BLOCK_ROWS):
            yield batch.slice(start, _BLOCK_ROWS)


def _sample_points(points: DataFrame, size: int, seed: int) -> list:
    return points.orderBy(F.xxhash64("id", F.lit(seed))).limit(size).collect()


def _assign_cells(points: DataFrame, centres: np.ndarray) -> DataFrame:
    def assign_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in _split_batches(batches):
            yield block.append_column(
                "cell",
                pa.array(_squared_distances(_to_matrix(block), centres).argmin(axis=1)),
            )

    return points.mapInArrow(
        assign_batches, StructType([*points.schema, StructField("cell", LongType())])
    )


def _build_index(
    points: DataFrame, max_centroids: int, max_cell_rows: int
) -> tuple[_Centroids, DataFrame]:
    """Return the fitted centroids and the points with their ``cell``, capped at about ``max_cell_rows`` per cell."""
    vectors = np.unique(
        [row.vector for row in _sample_points(points, max_centroids, seed=1)], axis=0
    )
    mean_vector = F.expr(
        f"array({', '.join(f'avg(vector[{axis}])' for axis in range(vectors.shape[1]))})"
    )
    for _ in range(_REFINEMENTS if len(vectors) > 1 else 0):
        means = (
            _assign_cells(points, vectors).groupBy("cell").agg(mean_vector).collect()
        )
        vectors = np.unique([vector for _, vector in means], axis=0)

    assigned = materialize(_assign_cells(points, vectors), "cells")
    sizes = dict(assigned.groupBy("cell").count().collect())
    centroids = _Centroids(
        vectors,
        np.array(
            [-(-sizes.get(index, 0) // max_cell_rows) for index in range(len(vectors))]
        ),
    )
    first_cell, num_cells = (
        long_array(values.tolist())[F.col("cell")]
        for values in (centroids.first_cells, centroids.parts)
    )
    return centroids, assigned.withColumn(
        "cell", first_cell + F.pmod(F.xxhash64("id"), num_cells)
    )


def _calibrate_probe_depth(
    members: DataFrame, centres: _Centroids, k: int, recall: float, sample_rows: int
) -> int:
    """Estimate how many of its nearest cells a vector must probe to reach the target ``recall``."""
    sample = _sample_points(members, sample_rows, seed=2)
    vectors, groups, own_cells = (
        np.array([row[name] for row in sample]) for name in ("vector", "group", "cell")
    )

    def search_exact(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            query_idx, member_idx, distance = _find_nearest_members(
                vectors, groups, np.full(len(vectors), np.inf), batch, k
            )
            yield pa.record_batch(
                {
                    "probe": query_idx,
                    "cell": batch["cell"].take(member_idx),
                    "distance": distance,
                }
            )

    rank = F.row_number().over(Window.partitionBy("probe").orderBy("distance", "cell"))
    candidates = members.select("group", "vector", "cell").mapInArrow(
        search_exact, "probe long, cell long, distance double"
    )
    ground_truth = (
        candidates.withColumn("rank", rank).filter(F.col("rank") <= k).collect()
    )
    if not ground_truth:
        return 1
    query_idx, cell = (
        np.array([row[name] for row in ground_truth]) for name in ("probe", "cell")
    )
    centroid_idx = np.searchsorted(centres.first_cells, cell, "right") - 1
    depths = (
        centres.cells_before(vectors)[query_idx, centroid_idx]
        + cell
        - centres.first_cells[centroid_idx]
        + 1
    )
    return int(
        np.quantile(
            np.where(cell == own_cells[query_idx], 1, depths), recall, method="higher"
        )
    )


def _generate_probes(
    batches: Iterator[pa.RecordBatch], centres: _Centroids, depth: int
) -> Iterator[pa.RecordBatch]:
    """Replicate each vector to its ``depth`` nearest cells, skipping its own cell and vectors with a zero bound."""
    for block in _split_batches(batches):
        cell_counts = np.clip(
            depth - centres.cells_before(_to_matrix(block)), 0, centres.parts
        ).ravel()
        query_idx, centroid_idx = np.divmod(
            np.repeat(np.arange(len(cell_counts)), cell_counts), len(centres.parts)
        )
        cells = (
            centres.first_cells[centroid_idx]
            + np.arange(len(query_idx))
            - np.repeat(cell_counts.cumsum() - cell_counts, cell_counts)
        )
        should_probe = (cells != block["cell"].to_numpy()[query_idx]) & (
            block["bound"].to_numpy()[query_idx] > 0
        )
        probes = block.take(query_idx[should_probe])
        yield probes.set_column(
            probes.schema.get_field_index("cell"), "cell", pa.array(cells[should_probe])
        )


def _find_nearest_members(
    vectors: np.ndarray,
    groups: np.ndarray,
    bounds: np.ndarray,
    members: pa.RecordBatch | pa.Table,
    k: int,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Find each vector's ``k`` nearest members from other groups that are closer than its bound.

    Returns the vector indices, member indices and distances.
    """
    candidates = _to_matrix(members)
    sq_distances = _squared_distances(vectors, candidates)
    sq_distances[groups[:, None] == members["group"].to_numpy()] = np.inf
    improvable_idx = np.flatnonzero(sq_distances.min(axis=1) < bounds**2)
    limit = min(k, len(candidates))
    query_idx = np.repeat(improvable_idx, limit)
    member_idx = np.argpartition(sq_distances[improvable_idx], limit - 1, axis=1)[
        :, :limit
    ].ravel()
    within_bound = sq_distances[query_idx, member_idx] < bounds[query_idx] ** 2
    query_idx = query_idx[within_bound]
    member_idx = member_idx[within_bound]
    return (
        query_idx,
        member_idx,
        np.linalg.norm(vectors[query_idx] - candidates[member_idx], axis=1),
    )


def _search_cells(
    probes: DataFrame, members: DataFrame, k: int, num_salts: Column
) -> DataFrame:
    """Return each probe's ``k`` nearest members in its target cell that are closer than its ``bound``."""

    def search_cell(cell_probes: pa.Table, cell_members: pa.Table) -> pa.Table:
        results = [(np.zeros(0, int), np.zeros(0, int), np.zeros(0))]
        for start in range(
            0, len(cell_probes) if len(cell_members) else 0, _BLOCK_ROWS
        ):
            block = cell_probes.slice(start, _BLOCK_ROWS)
            query_idx, *rest = _find_nearest_members(
                _to_matrix(block),
                block["group"].to_numpy(),
                block["bound"].to_numpy(),
                cell_members,
                k,
            )
            results.append((query_idx + start, *rest))
        query_idx, member_idx, distances = map(np.concatenate, zip(*results))
        return pa.table(
            {
                "id": cell_probes["id"].take(query_idx),
                "match": cell_members["id"].take(member_idx),
                "distance": distances,
            }
        )

    schema = members.selectExpr("id", "id AS match", "double(null) AS distance").schema
    grouped_probes = probes.withColumn(
        "party", F.pmod(F.xxhash64("id"), num_salts)
    ).groupBy("cell", "party")
    salted_members = members.withColumn(
        "party", F.explode(F.sequence(F.lit(0).cast("long"), num_salts - 1))
    )
    return grouped_probes.cogroup(
        salted_members.toDF(*salted_members.columns).groupBy("cell", "party")
    ).applyInArrow(search_cell, schema)


def _top_k(candidates: DataFrame, k: int) -> DataFrame:
    rank = F.dense_rank().over(Window.partitionBy("id").orderBy("distance", "match"))
    return candidates.withColumn("rank", rank).filter(F.col("rank") <= k).distinct()
