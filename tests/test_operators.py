"""Brute-force checks for operators that are approximate or need special input to reach their large-scale paths."""

from itertools import combinations
from random import Random

import numpy as np
import pytest

from pumplake.operators import pruning
from pumplake.operators.curves import downsample
from pumplake.operators.graph import connected_components, group_by_shared_items
from pumplake.operators.nearest import nearest_in_other_groups
from pumplake.operators.slices import map_slices
from pumplake.session import overriding
from tests.building import make_df, collect_rows


def test_map_slices_splits_skewed_series_without_losing_points(strained):
    rows = [("busy", minute, 1.0) for minute in [*range(3000), *[7] * 5000]] + [
        ("calm", i * 9000, 1.0) for i in range(30)
    ]
    series_df = make_df(strained, "key string, ts timestamp, value double", rows)
    sizes_df = map_slices(
        series_df,
        ["key"],
        "ts",
        ["value"],
        lambda chunk: [[len(chunk.columns[0][0])]],
        {"size": "long"},
    )
    *skewed_sizes, sparse_size = [size for _, size in collect_rows(sizes_df)]
    assert (sum(skewed_sizes), sparse_size) == (3000, 30)
    assert 20 <= max(skewed_sizes) <= 80


def test_long_chain_forms_single_connected_component(spark):
    nodes = Random(1).sample(range(100), 100)
    edges_df = make_df(
        spark,
        "a long, b long",
        [*zip(nodes, nodes[1:]), (200, 201), (201, 200), (300, 300)],
    )
    with overriding(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        components_df = connected_components(edges_df)
    assert collect_rows(components_df) == [
        *[(node, 0) for node in range(100)],
        (200, 200),
        (201, 200),
    ]


@pytest.mark.parametrize("crowd", [5, 100])
def test_group_by_shared_items_is_independent_of_skew_threshold(spark, crowd):
    rng = Random(2)
    items = {
        node: {item for item in range(5) if rng.random() < 0.4} for node in range(40)
    }
    for item in range(5, 60):
        first_node = rng.randrange(36)
        for node in rng.sample(range(first_node, first_node + 5), 3):
            items[node].add(item)
    edges = [
        pair
        for pair in combinations(items, 2)
        if len(items[pair[0]] & items[pair[1]]) >= 3
    ]
    groups = {node: {node} for pair in edges for node in pair}
    for src, dst in edges:
        merged = groups[src] | groups[dst]
        groups.update(dict.fromkeys(merged, merged))
    expected = [
        (node, min(group), len(group), sum(node in pair for pair in edges))
        for node, group in groups.items()
    ]

    members_df = make_df(
        spark,
        "node long, item long",
        [(node, item) for node in items for item in items[node]] * 2,
    )
    assert collect_rows(
        group_by_shared_items(members_df, 3, crowd),
        "node",
        "component",
        "size",
        "links",
    ) == sorted(expected)


def test_nearest_neighbours_are_found_across_cells_and_duplicate_vectors(any_scale):
    rng = np.random.default_rng(3)
    vectors = np.vstack([rng.normal(size=(600, 6)), np.zeros((300, 6))])
    groups = np.where(rng.random(900) < 0.4, 0, rng.integers(1, 30, 900))
    points_df = make_df(
        any_scale,
        "id long, group long, vector array<double>",
        zip(range(900), groups, vectors.tolist()),
    )
    actual = np.array(
        collect_rows(
            nearest_in_other_groups(points_df, 5, cell_rows=30),
            "id",
            "rank",
            "match",
            "distance",
        )
    )

    distances = np.linalg.norm(vectors[:, None] - vectors, axis=2)
    distances[groups[:, None] == groups] = np.inf
    ids = actual[:, 0].astype(int)
    matches = actual[:, 2].astype(int)
    assert actual[:, 1].tolist() == [1, 2, 3, 4, 5] * 900
    assert len(set(zip(ids, matches))) == len(actual)
    assert np.allclose(actual[:, 3], distances[ids, matches])
    assert np.mean(actual[:, 3] <= np.sort(distances)[ids, 4] + 1e-9) >= 0.9


def test_nearest_neighbours_returns_all_candidates_when_fewer_than_k(spark):
    points_df = make_df(
        spark,
        "id long, group long, vector array<double>",
        [(1, 1, [0.0]), (2, 1, [1.0]), (3, 2, [3.0])],
    )
    actual = collect_rows(
        nearest_in_other_groups(points_df, 5), "id", "match", "distance", "rank"
    )
    assert actual == [(1, 3, 3.0, 1), (2, 3, 2.0, 1), (3, 1, 3.0, 2), (3, 2, 2.0, 1)]


def test_grouping_thousands_of_wells_by_partial_outages_matches_brute_force(spark):
    rng = np.random.default_rng(4)
    in_outage = rng.random((5000, 30)) < rng.choice([0.05, 0.7], (5000, 1))
    degrees = (in_outage.astype(np.float32) @ in_outage.T.astype(np.float32) >= 3).sum(
        axis=1
    ) - (in_outage.sum(axis=1) >= 3)
    linked_nodes = np.flatnonzero(degrees).tolist()
    groups_df = group_by_shared_items(
        make_df(spark, "node long, item long", np.argwhere(in_outage).tolist()), 3
    )
    expected = [
        (node, linked_nodes[0], len(linked_nodes), degrees[node])
        for node in linked_nodes
    ]
    assert collect_rows(groups_df, "node", "component", "size", "links") == expected


def test_downsample_is_independent_of_slice_size(spark, strained):
    rows = [
        ("a", minute, value)
        for minute, value in enumerate(
            np.random.default_rng(5).normal(0, 0.1, 3000).cumsum()
        )
    ]
    series_dfs = [
        make_df(session, "key string, ts timestamp, value double", rows)
        for session in (spark, strained)
    ]
    default_rows, sliced_rows = (
        collect_rows(downsample(df, ["key"], "ts", "value", 1.0, piece_points=1000))
        for df in series_dfs
    )
    assert default_rows == sliced_rows
    assert {0, 1019, 1020, 2999} <= {
        minute for _, minute, _, is_kept in default_rows if is_kept
    }


@pytest.mark.parametrize(("most_listed", "passed"), [(10, "bce"), (2, "bcde")])
def test_key_filter_falls_back_to_range_above_key_limit(
    spark, monkeypatch, most_listed, passed
):
    monkeypatch.setattr(pruning, "LISTED_KEYS", most_listed)
    stored_df, keys_df = (
        make_df(spark, "name string", zip([None, *names]))
        for names in ("abcdef", "bce")
    )
    assert collect_rows(stored_df.filter(pruning.key_filter(keys_df))) == list(
        zip([None, *passed])
    )
