"""Tests for lake tables and their key-based updates."""

import pytest
from pyspark.sql import functions as F

from pumplake.session import overriding
from pumplake.sources import filesystem, scratch
from pumplake.sources.lake import Lake
from tests.building import make_df, collect_rows

SCHEMA = "key long, value string"
EXISTING_ROWS = [(key, "old") for key in [None, *range(12)]]


def reopen_lake(lake: Lake) -> Lake:
    return Lake(lake.spark, lake.root, namespace=lake.namespace)


@pytest.fixture
def table(spark, lake):
    """Create a table backed by three data files."""
    table = lake.silver("keyed", "key")
    for start in range(0, len(EXISTING_ROWS), 5):
        table.append(make_df(spark, SCHEMA, EXISTING_ROWS[start : start + 5]))
    return table


def test_replace_rewrites_only_files_with_matching_keys(spark, table):
    files_before = set(table.read().inputFiles())
    table.replace(
        make_df(spark, "key long", [(None,)]),
        make_df(spark, SCHEMA, [(None, "new"), (20, "new"), (21, "new")]),
    )
    assert collect_rows(table.read()) == [
        (None, "new"),
        *EXISTING_ROWS[1:],
        (20, "new"),
        (21, "new"),
    ]
    assert len(files_before - set(table.read().inputFiles())) == 1


def test_deleting_all_rows_preserves_schema(spark, lake, table):
    table.replace(
        make_df(spark, SCHEMA, EXISTING_ROWS).select("key"),
        make_df(spark, "key long, extra double", []),
    )
    result_df = reopen_lake(lake).silver("keyed").read()
    assert (result_df.count(), sorted(result_df.columns)) == (
        0,
        ["extra", "key", "value"],
    )


def test_publish_adds_new_columns_to_catalog(spark, table):
    table.publish()
    table.append(make_df(spark, "key long, `Temp. (°C)` double", [(50, 1.5)]))
    table.publish()
    assert collect_rows(spark.table(table.name).filter("key > 10")) == [
        (11, "old", None),
        (50, None, 1.5),
    ]


def test_merge_rewrites_only_files_with_matching_keys(spark, lake, table):
    reopened_table = reopen_lake(lake).silver("keyed", "key")
    files_before = set(table.read().inputFiles())
    updates_df = make_df(spark, SCHEMA, [(2, "young"), (3, "young")])
    reopened_table.merge(
        updates_df,
        ["key"],
        lambda df: df.groupBy("key").agg(F.max("value").alias("value")),
    )
    assert collect_rows(reopened_table.read()) == [
        (key, "young" if key in (2, 3) else value) for key, value in EXISTING_ROWS
    ]
    assert len(files_before - set(reopened_table.read().inputFiles())) == 1


@pytest.mark.parametrize("is_foreign", [False, True])
def test_failed_write_leaves_table_unchanged(spark, lake, is_foreign):
    table = lake.silver("plain")
    if is_foreign:
        make_df(spark, SCHEMA, EXISTING_ROWS).write.parquet(table.path)
    else:
        table.overwrite(make_df(spark, SCHEMA, EXISTING_ROWS))
    table.publish()
    failing_df = spark.range(8).selectExpr(
        "id AS key", "if(id = 7, raise_error('made-up failure'), 'new') AS value"
    )
    for write_fn in (
        table.create_or_replace,
        lambda df: table.replace(df.select("key"), df),
    ):
        with pytest.raises(Exception, match="made-up failure"):
            write_fn(failing_df)
        assert (
            collect_rows(spark.table(table.name))
            == collect_rows(reopen_lake(lake).silver("plain").read())
            == EXISTING_ROWS
        )


@pytest.mark.parametrize("moves", [0, 1, 3, 4])
def test_interrupted_commit_is_completed_on_next_access(
    spark, lake, table, monkeypatch, moves
):
    allowed_moves = iter(range(moves))
    original_move = filesystem.move_remaining

    def move_until_failure(session, file_names, *directories):
        for file_name in file_names:
            if next(allowed_moves, None) is None:
                raise OSError("made-up stop")
            original_move(session, [file_name], *directories)

    with monkeypatch.context() as patch, pytest.raises(OSError, match="made-up stop"):
        patch.setattr(filesystem, "move_remaining", move_until_failure)
        table.replace(
            make_df(spark, "key long", [(None,), (11,)]),
            make_df(spark, SCHEMA, [(11, "new")]),
        )
    assert collect_rows(reopen_lake(lake).silver("keyed").published()) == [
        *EXISTING_ROWS[1:-1],
        (11, "new"),
    ]


def test_unclustered_table_supports_replace_by_key(spark, lake):
    table = lake.silver("plain")
    table.overwrite(make_df(spark, SCHEMA, EXISTING_ROWS))
    table.replace(
        make_df(spark, "key long", [(11,)]), make_df(spark, SCHEMA, [(12, "new")])
    )
    assert collect_rows(table.read()) == [*EXISTING_ROWS[:-1], (12, "new")]


def test_source_is_copied_on_first_write_and_never_modified(spark, tmp_path):
    source_path = str(tmp_path / "origin")
    make_df(spark, SCHEMA, EXISTING_ROWS).write.parquet(source_path)
    table = Lake.scratch(spark, origins={"keyed": source_path}).bronze("keyed", "key")
    assert collect_rows(table.published()) == EXISTING_ROWS
    table.insert_missing(make_df(spark, SCHEMA, [(1, "again"), (30, "new")]), ["key"])
    assert collect_rows(table.read()) == [*EXISTING_ROWS, (30, "new")]
    assert collect_rows(spark.read.parquet(source_path)) == EXISTING_ROWS


def test_two_lakes_cannot_share_a_namespace(spark, lake, tmp_path):
    lake.create_schemas()
    with pytest.raises(ValueError, match="another lake"):
        Lake(spark, tmp_path, namespace=lake.namespace).create_schemas()


def test_scratch_path_uses_cluster_checkpoint_dir(spark):
    with overriding(
        spark, {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}
    ):
        with overriding(spark, {"spark.checkpoint.dir": "hdfs://cluster/shared/"}):
            assert scratch.new_scratch_path(spark, "spans").startswith(
                "hdfs://cluster/shared/spans-"
            )


def test_compaction_merges_small_files_and_skips_large_files(spark, table, monkeypatch):
    monkeypatch.setattr("pumplake.sources.table.FILE_BYTES", 40_000)
    small_files = set(table.read().inputFiles())
    table.append(
        spark.range(100, 5000, numPartitions=1).selectExpr(
            "id AS key", "sha(string(id)) AS value"
        )
    )
    large_files = set(table.read().inputFiles()) - small_files
    expected_rows = collect_rows(table.published())
    table.compact()
    assert (
        large_files < set(table.read().inputFiles())
        and len(table.read().inputFiles()) == len(large_files) + 1
    )
    assert collect_rows(spark.table(table.name)) == expected_rows
