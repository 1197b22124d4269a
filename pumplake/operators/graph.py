"""Graph operators: link nodes that share items and find their connected components."""

from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pumplake.sources.scratch import materialize

# An item with more nodes than this is *hot* and is excluded from the pairwise self-join.
MAX_NODES_PER_ITEM = 32

# Approximate number of equivalence classes per comparison block.
CLASSES_PER_BLOCK = 2048

# Number of Arrow batches of edges that a task buffers during local contraction.
_BATCHES_PER_CHUNK = 100


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each ``node`` of the edges ``(a, b)`` with its ``component``, identified by its smallest node.

    Alternates the large-star and small-star steps of Kiveris et al. (2014), which shorten paths geometrically
    and never collect a node's neighbours in one place. Between steps, each task contracts the edges in its own
    partition. Edges are always directed from ``a`` to a smaller ``b``.
    """
    directed = edges.selectExpr("greatest(a, b) AS a", "least(a, b) AS b").filter(
        "a != b"
    )
    contracted = _contract_and_materialize(directed.distinct())
    while not _is_star_forest(contracted):
        contracted = _contract_and_materialize(_small_star(_large_star(contracted)))
    return contracted.union(contracted.select("b", "b").distinct()).toDF(
        "node", "component"
    )


def find_component_roots(
    src: np.ndarray, dst: np.ndarray, num_nodes: int
) -> np.ndarray:
    """Return the smallest connected node for each of nodes 0 to ``num_nodes`` - 1, given edges ``(src, dst)``."""
    roots = np.arange(num_nodes)
    while (unmerged := roots[src] != roots[dst]).any():
        src = roots[src[unmerged]]
        dst = roots[dst[unmerged]]
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while (roots != roots[roots]).any():
            roots = roots[roots]
    return roots


def group_by_shared_items(
    memberships: DataFrame, min_shared: int, hot_threshold: int = MAX_NODES_PER_ITEM
) -> DataFrame:
    """Link nodes with at least ``min_shared`` items in common, given rows of ``node`` and ``item``.

    Returns each linked ``node`` with its degree (``links``), its ``component`` and the component's ``size``.

    Only non-hot items are self-joined, which bounds the pairs per input row. Nodes with the same set of hot items
    form an *equivalence class*, and edges supported by hot items alone are found and counted per class.
    The result is exact for any ``hot_threshold``.
    """
    memberships = memberships.select("node", "item").distinct()
    item_sizes = (
        memberships.groupBy("item").agg(F.count("*").alias("size")).filter("size > 1")
    )
    shared = materialize(memberships.join(item_sizes, "item"), "shared-items")
    pairs = (
        _pairs_sharing_item(shared.filter(F.col("size") <= hot_threshold))
        .groupBy("a", "b")
        .count()
    )
    hot_memberships = shared.filter(F.col("size") > hot_threshold)

    if hot_memberships.isEmpty():
        edges = materialize(
            pairs.filter(F.col("count") >= min_shared).select("a", "b"), "edges"
        )
        degrees = _explode_endpoints(edges)
    else:
        items_by_frequency = F.sort_array(F.collect_list(F.struct("size", "item")))[
            "item"
        ]
        hot_item_sets = materialize(
            hot_memberships.groupBy("node").agg(items_by_frequency.alias("items")),
            "profiles",
        )
        needs_non_hot_items = (
            f"in_crowds < {min_shared} AND in_crowds + count >= {min_shared}"
        )
        direct_edges = materialize(
            _with_shared_hot_items(pairs, hot_item_sets)
            .filter(needs_non_hot_items)
            .select("a", "b"),
            "edges",
        )
        class_edges, class_degrees = _link_equivalence_classes(
            hot_item_sets, min_shared
        )
        edges = direct_edges.union(class_edges)
        degrees = _explode_endpoints(direct_edges).union(class_degrees)

    components = connected_components(edges)
    return (
        degrees.groupBy("node")
        .agg(F.sum("links").alias("links"))
        .join(components, "node")
        .join(
            components.groupBy("component").agg(F.count("*").alias("size")), "component"
        )
    )


def _contract_and_materialize(edges: DataFrame) -> DataFrame:
    """Contract each partition's edges into stars with the same connectivity and materialize the result."""

    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        while chunk := list(islice(batches, _BATCHES_PER_CHUNK)):
            src, dst = pa.Table.from_batches(chunk).columns
            nodes = pc.unique(pa.chunked_array([*src.chunks, *dst.chunks])).sort()
            roots = find_component_roots(
                pc.index_in(src, nodes).to_numpy(),
                pc.index_in(dst, nodes).to_numpy(),
                len(nodes),
            )
            yield pa.record_batch({"a": nodes, "b": nodes.take(roots)}).filter(
                roots != np.arange(len(nodes))
            )

    return materialize(
        edges.mapInArrow(contract_partition, edges.schema.toNullable()), "links"
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = edges.groupBy("a").agg(F.min("b")).toDF("b", "least")
    return (
        edges.join(min_neighbours, "b", "left")
        .selectExpr("a", "coalesce(least, b) AS b")
        .distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    min_neighbours = edges.groupBy("a").agg(F.min("b").alias("least"))
    return (
        edges.join(min_neighbours, "a")
        .filter("b != least")
        .select("b", "least")
        .union(min_neighbours)
        .toDF("a", "b")
        .distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with an outgoing edge has no other edge."""
    endpoints = edges.selectExpr(
        "inline(array(struct(a AS node, true AS points), struct(b AS node, false AS points)))"
    )
    return (
        endpoints.groupBy("node")
        .agg(F.expr("bool_or(points) AND count(*) > 1 AS open"))
        .filter("open")
        .isEmpty()
    )


def _pairs_sharing_item(memberships: DataFrame) -> DataFrame:
    return (
        memberships.selectExpr("item", "node AS a")
        .join(memberships.selectExpr("item", "node AS b"), "item")
        .filter("a < b")
    )


def _explode_endpoints(edges: DataFrame) -> DataFrame:
    return edges.selectExpr("explode(array(a, b)) AS node", "1L AS links")


def _with_shared_hot_items(pairs: DataFrame, hot_item_sets: DataFrame) -> DataFrame:
    """Add both nodes' ``hot_item_sets`` columns and ``in_crowds``, the number of hot items they share."""
    for endpoint in ("a", "b"):
        names = [
            endpoint if name == "node" else f"{name}_{endpoint}"
            for name in hot_item_sets.columns
        ]
        pairs = pairs.join(hot_item_sets.toDF(*names), endpoint, "left")
    return pairs.withColumn(
        "in_crowds",
        F.expr("coalesce(array_size(array_intersect(items_a, items_b)), 0)"),
    )


def _link_equivalence_classes(
    hot_item_sets: DataFrame, min_shared: int
) -> tuple[DataFrame, DataFrame]:
    """Return edges spanning the nodes linked by hot items alone, and each node's number of such links.

    Each class is represented by its smallest node (``leader``).
    """
    nodes = hot_item_sets.filter(F.array_size("items") >= min_shared)
    classes = nodes.groupBy("items").agg(
        F.min("node").alias("node"), F.count("*").alias("size")
    )
    classes = materialize(classes, "classes")

    matches = materialize(
        _compare_in_blocks(_find_candidate_components(classes, min_shared), min_shared),
        "class-links",
    )
    inter_class_edges = matches.selectExpr("node AS a", "root AS b")
    class_degrees = (
        classes.selectExpr("node AS leader", "size - 1 AS links")
        .union(matches.select("node", "links"))
        .groupBy("leader")
        .agg(F.sum("links").alias("links"))
    )
    node_leaders = nodes.join(
        classes.selectExpr("items", "node AS leader"), "items"
    ).select("node", "leader")
    return inter_class_edges.union(node_leaders), node_leaders.join(
        class_degrees, "leader"
    ).select("node", "links")


def _find_candidate_components(classes: DataFrame, min_shared: int) -> DataFrame:
    """Return the classes that may have edges, each with the ``component`` that contains all its possible matches.

    Uses prefix filtering: two sets sharing ``min_shared`` items must still overlap after dropping the
    ``min_shared`` - 1 most frequent items of each.
    """
    prefix_items = classes.selectExpr(
        "node AS a",
        f"explode(slice(items, 1, array_size(items) - {min_shared - 1})) AS item",
    )
    item_min_nodes = prefix_items.groupBy("item").agg(F.min("a").alias("b"))
    return materialize(
        classes.join(
            connected_components(prefix_items.join(item_min_nodes, "item")), "node"
        ),
        "families",
    )


def _compare_in_blocks(candidates: DataFrame, min_shared: int) -> DataFrame:
    """For each class and block in its component, return the number of ``links`` and a ``root`` they connect it to.

    Each pair of blocks is compared as bitsets in one task, which emits one row per class rather than per pair.
    """

    def compare_block_pair(key: tuple, classes: pa.Table) -> pa.Table:
        block_ids = classes["block"].to_numpy()
        sizes = classes["size"].to_numpy()
        left, right = (
            np.flatnonzero(block_ids == block_id.as_py()) for block_id in key[1:]
        )
        item_sets = classes["items"].combine_chunks()
        class_idx = item_sets.value_parent_indices().to_numpy()
        item_ids = item_sets.flatten().dictionary_encode().indices.to_numpy()
        shared_counts = np.zeros((len(left), len(right)), np.int32)
        for word in np.unique(item_ids >> 6):
            bits = np.zeros(len(classes), np.uint64)
            in_word = item_ids >> 6 == word
            np.bitwise_or.at(
                bits,
                class_idx[in_word],
                np.uint64(1) << (item_ids[in_word] & 63).astype(np.uint64),
            )
            shared_counts += np.bitwise_count(bits[left, None] & bits[right])
        adjacency = shared_counts >= min_shared
        left_idx, right_idx = np.nonzero(
            np.triu(adjacency, 1) if key[1] == key[2] else adjacency
        )
        src, dst = left[left_idx], right[right_idx]
        degrees = np.bincount(src, sizes[dst], len(classes)) + np.bincount(
            dst, sizes[src], len(classes)
        )
        roots = classes["node"].take(find_component_roots(src, dst, len(classes)))
        return pa.table(
            {"node": classes["node"], "root": roots, "links": degrees.astype(np.int64)}
        ).filter(degrees > 0)

    block_counts = candidates.groupBy("component").agg(
        F.ceil(F.count("*") / CLASSES_PER_BLOCK).alias("n_blocks")
    )
    return (
        candidates.join(block_counts, "component")
        .selectExpr(
            "*",
            "pmod(xxhash64(node), n_blocks) AS block",
            "explode(sequence(0L, n_blocks - 1)) AS partner",
        )
        .selectExpr(
            "*", "least(block, partner) AS low", "greatest(block, partner) AS high"
        )
        .groupBy("component", "low", "high")
        .applyInArrow(
            compare_block_pair,
            candidates.selectExpr("node", "node AS root", "size AS links").schema,
        )
    )
