"""Tests that SimHash fingerprints and near-duplicate groups match brute force across search configurations."""

import random
import re
from itertools import product

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from pumplake.llm import hamming, queries, simhash
from pumplake.operators.graph import find_component_roots
from tests.building import make_df, collect_rows
from tests.llm.inventing import EDGE_CASE_TEXTS, documents, random_text, collect_records


def reference_fingerprint(text: str | None) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = (
        [" ".join(words[start : start + 3]) for start in range(max(len(words) - 2, 1))]
        if words
        else []
    )
    hash_bits = [f"{xxhash.xxh64_intdigest(shingle, 42):064b}" for shingle in shingles]
    return int(
        "0"
        + "".join(
            "01"[2 * column.count("1") > len(hash_bits)] for column in zip(*hash_bits)
        ),
        2,
    )


def reference_groups(fingerprints: list[int], distance: int) -> list[int]:
    """Return the lowest index in each fingerprint's connected component."""
    values = np.array(fingerprints, np.uint64)
    adjacency = np.bitwise_count(values[:, None] ^ values) <= distance
    labels = np.arange(len(fingerprints))
    while (
        (new_labels := np.where(adjacency, labels, len(fingerprints)).min(axis=1))
        != labels
    ).any():
        labels = new_labels
    return labels.tolist()


@pytest.mark.parametrize(
    "text",
    [
        *EDGE_CASE_TEXTS,
        "a b c d",
        "A b",
        pytest.param(random_text(0, 70_000), id="long"),
    ],
)
def test_fingerprint_matches_reference(text):
    assert simhash.simhash((text or "").encode()) % 2**64 == reference_fingerprint(text)


def test_threshold_allocation_minimizes_cost_under_pigeonhole_constraint():
    costs = np.random.default_rng(0).random((3, 4, 50)).cumsum(axis=1)
    feasible = [
        allocation for allocation in product(range(4), repeat=3) if sum(allocation) == 3
    ]
    for row, thresholds in enumerate(hamming.allocate_thresholds(costs).T):
        assert tuple(thresholds + 1) == min(
            feasible, key=lambda allocation: costs[[0, 1, 2], allocation, row].sum()
        )


def test_correlated_bits_share_a_partition():
    signs = np.random.default_rng(0).choice([-1, 1], (500, 64))
    signs[:, ::4] = signs[:, :1]
    partitions = hamming.partition_bits(signs.T @ signs, 3)
    assert sorted(bit for partition in partitions for bit in partition) == list(
        range(64)
    )
    assert set(range(0, 64, 4)) <= set(partitions[0])


def test_partition_count_decreases_as_fingerprint_count_grows():
    assert [
        hamming.choose_partition_count(count, 2) for count in (0, 10**7, 10**10)
    ] == [3, 3, 2]


@pytest.mark.parametrize(
    ("distance", "n_parts", "crowd"),
    [(2, None, 256), (2, 2, 3), (3, None, 20), (0, None, 256)],
)
def test_hamming_edges_yield_same_components_as_all_pairs(
    spark, distance, n_parts, crowd
):
    rng = random.Random(distance)
    fingerprints = [0, 2**63, 2**64 - 1, *(rng.getrandbits(40) for _ in range(100))]
    for _ in range(500):
        flip_mask = sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 4)))
        fingerprints.append(rng.choice(fingerprints[-30:]) ^ flip_mask)
    fingerprints = sorted(set(fingerprints))
    signed = np.array(fingerprints, np.uint64).view(np.int64).tolist()
    fingerprints_df = make_df(spark, "fingerprint long", zip(signed))
    edges = collect_rows(
        hamming.build_hamming_edges(
            fingerprints_df, distance, n_parts=n_parts, crowd=crowd
        ).distinct()
    )

    assert all(((a ^ b) % 2**64).bit_count() <= distance for a, b in edges)
    endpoints = np.array(
        [[signed.index(vertex) for vertex in edge] for edge in edges], int
    ).reshape(-1, 2)
    assert find_component_roots(
        *endpoints.T, len(fingerprints)
    ).tolist() == reference_groups(fingerprints, distance)


def test_keeps_one_row_per_near_duplicate_group(spark):
    base = random_text(0, 3000)
    other = random_text(1, 40)
    rows = [(doc_id, base) for doc_id in range(100, 700)] + [
        (50, base + " end"),
        (None, base),
    ]
    rows += [
        (7, other),
        (7, other),
        (7, random_text(2, 40)),
        (9, None),
        (8, " "),
        (None, random_text(3, 40)),
    ]
    docs = make_df(spark, "doc_id long, text string", rows).withColumns(
        {"key": F.lit(1), "fingerprint": F.lit(2)}
    )

    groups = collect_rows(
        simhash.find_near_duplicate_groups(docs)
        .groupBy("component_id", "component_size")
        .count()
    )
    assert groups == [(None, 1, 1), (7, 1, 1), (7, 2, 2), (8, 2, 2), (50, 602, 602)]
    expected = [
        (None, random_text(3, 40)),
        *sorted([(7, other), (7, random_text(2, 40))]),
        (8, " "),
        (50, base + " end"),
    ]
    assert collect_rows(simhash.drop_near_duplicates(docs)) == [
        (*row, 1, 2) for row in expected
    ]


def test_texts_are_shuffled_once(strained, corpus, capsys):
    simhash.drop_near_duplicates(
        strained.read.parquet(f"{corpus}/documents.parquet")
    ).explain()
    plan = capsys.readouterr().out
    assert plan[: plan.index("FileScan")].count("Exchange") == 1


def test_handles_empty_input(spark):
    assert collect_records(simhash.drop_near_duplicates(documents(spark, []))) == []


def test_simhash_groups_report_matches_brute_force(spark, corpus, corpus_rows):
    fingerprints = [reference_fingerprint(row["text"]) for row in corpus_rows]
    expected = [
        (row["doc_id"], f"{fingerprint:016x}", corpus_rows[root]["doc_id"])
        for row, fingerprint, root in zip(
            corpus_rows, fingerprints, reference_groups(fingerprints, 2)
        )
    ]
    assert (
        collect_rows(
            queries.simhash_groups(spark, corpus),
            "doc_id",
            "fingerprint",
            "component_id",
        )
        == expected
    )
