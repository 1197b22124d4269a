"""Tests that resharding minimizes the bytes moved without dropping or duplicating rows."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from pumplake.llm import shards
from pumplake.llm.transfers import plan_transfers
from tests.building import make_df
from tests.llm.inventing import EDGE_CASE_TEXTS, documents, random_text, collect_records


def test_transfer_plan_respects_capacities_at_minimum_cost():
    rng = random.Random(0)
    for _ in range(300):
        sizes = {shard: rng.randint(0, 50) for shard in range(rng.randint(0, 8))}
        capacities = [rng.randint(0, 50) for _ in range(rng.randint(1, 8))]
        capacities[0] += max(sum(sizes.values()) - sum(capacities), 0)
        zones = {shard: rng.choice("abc") for shard in range(8)}
        plan = plan_transfers(sizes, capacities, zones, cross_zone_cost=5)

        excess = [
            sizes.get(shard, 0) - dict(enumerate(capacities)).get(shard, 0)
            for shard in range(8)
        ]
        excess_by_zone = [
            sum(excess[shard] for shard in zones if zones[shard] == zone)
            for zone in "abc"
        ]
        assert sum(transfer.n_bytes for transfer in plan) == sum(
            max(amount, 0) for amount in excess
        )
        cross_zone_bytes = sum(
            transfer.n_bytes
            for transfer in plan
            if zones[transfer.source] != zones[transfer.target]
        )
        assert cross_zone_bytes == sum(max(amount, 0) for amount in excess_by_zone)
        for source, target, n_bytes in plan:
            excess[source] -= n_bytes
            excess[target] += n_bytes
        assert max(excess) <= 0


def test_transfer_count_is_bounded_for_thousands_of_shards():
    assert (
        len(plan_transfers(dict.fromkeys(range(6000), 8 * 10**9), [6 * 10**9] * 8000))
        <= 8000
    )


def test_insufficient_capacity_raises():
    with pytest.raises(ValueError):
        plan_transfers({0: 10}, [4, 5])


def test_reshard_to_more_and_fewer_shards(any_scale, tmp_path):
    texts = [
        *(random_text(i % 1500, 10 + i % 50) for i in range(2000)),
        *[random_text(-1, 40)] * 1000,
        *EDGE_CASE_TEXTS,
    ]
    original = shards.write_shards(
        documents(any_scale, texts), f"{tmp_path}/old set", 3, file_bytes=60_000
    )
    grown, plan = shards.reshard(
        original, original.equal_capacities(4), f"{tmp_path}/grown"
    )
    total_bytes = original.sizes.total()
    shrunk, _ = shards.reshard(
        grown, [total_bytes * 3 // 4 + 1, total_bytes // 4], f"{tmp_path}/shrunk"
    )
    original_rows, grown_rows, shrunk_rows = (
        collect_records(shard_set.read()) for shard_set in (original, grown, shrunk)
    )

    for rows, fractions in [(grown_rows, [0.25] * 4), (shrunk_rows, [0.75, 0.25])]:
        assert [(row["text"], row["size"]) for row in rows] == [
            (t, len((t or "").encode()) + 1) for t in texts
        ]
        for shard, fraction in enumerate(fractions):
            shard_rows = [row for row in rows if row["shard"] == shard]
            assert sorted(row["slot"] for row in shard_rows) == list(
                range(len(shard_rows))
            )
            assert sum(row["size"] for row in shard_rows) == pytest.approx(
                fraction * total_bytes, rel=0.005
            )
        shards_per_text = Counter(
            text for text, _ in {(row["text"], row["shard"]) for row in rows}
        )
        assert [text for text, count in shards_per_text.items() if count > 1] == [
            random_text(-1, 40)
        ]

    moved_bytes = sum(
        new["size"]
        for old, new in zip(original_rows, grown_rows)
        if old["shard"] != new["shard"]
    )
    assert (
        moved_bytes
        == pytest.approx(total_bytes / 4, rel=0.005)
        == sum(transfer.n_bytes for transfer in plan)
    )
    assert len(set(original.files) & set(grown.files)) >= len(original.files) / 2


def test_handles_nulls_duplicates_long_text_and_column_name_collisions(spark, tmp_path):
    rows = [(None, None), (None, None), (1, "a"), (1, "a"), (2, "long " * 10**6)]
    extra_columns = {
        name: F.lit(name)
        for name in ("Shard", "slot", "path", "key", "row", "_metadata")
    }
    original = shards.write_shards(
        make_df(spark, "doc_id long, text string", rows).withColumns(extra_columns),
        f"{tmp_path}/old",
        1,
    )
    stored = collect_records(
        shards.reshard(original, original.equal_capacities(2), f"{tmp_path}/new")[
            0
        ].read(),
        "shard",
        "slot",
    )
    assert list(stored[0]) == [
        "doc_id",
        "text",
        "path",
        "key",
        "row",
        "_metadata",
        "size",
        "shard",
        "slot",
    ]
    assert Counter((row["doc_id"], row["text"]) for row in stored) == Counter(rows)
    assert sorted(row["slot"] for row in stored) == [0, 0, 1, 2, 3]


def test_handles_empty_input(spark, tmp_path):
    original = shards.write_shards(documents(spark, []), f"{tmp_path}/old", 2)
    resharded, plan = shards.reshard(
        original, original.equal_capacities(3), f"{tmp_path}/new"
    )
    assert collect_records(resharded.read()) == plan == []
