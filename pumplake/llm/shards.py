"""Store a corpus in shards and reshard it with minimal data movement.

Documents are hashed by text into *blocks*, the unit of data movement. Blocks are stored in immutable Parquet files,
and a manifest maps files to shards. Resharding rewrites only the affected files, then writes a manifest that lists
both the new and the unchanged files. The manifest is written last, so a failed job leaves the old shard set intact.
"""

from collections import Counter, defaultdict, deque
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple
from urllib.parse import unquote

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pumplake import settings
from pumplake.llm.texts import columns_except
from pumplake.llm.transfers import Transfer, plan_transfers
from pumplake.operators.joins import salted_join
from pumplake.session import create_small_df
from pumplake.sources.scratch import materialize

FILE_BYTES = 128 * 2**20
BLOCKS_PER_FILE = 1024

# Upper bound on the size of a lookup table row in this module, excluding its path.
_ROW_BYTES = 32

_RESERVED_COLUMNS = ["size", "shard", "slot", "_block", "_range"]


class ShardFile(NamedTuple):
    path: str
    shard: int
    n_rows: int
    n_bytes: int


@dataclass(frozen=True)
class ShardSet:
    """A set of shards defined by the manifest in ``folder``. Its data files may be in the folders of earlier sets."""

    spark: SparkSession
    folder: str

    @cached_property
    def manifest(self) -> DataFrame:
        """The manifest, with one row per file and block."""
        return self.spark.read.parquet(f"{self.folder}/manifest")

    @cached_property
    def files(self) -> list[ShardFile]:
        """The data files, ordered by shard and slot."""
        agg_exprs = [
            F.sum("n_rows"),
            F.sum("n_bytes"),
            F.min(F.struct("block", "first_id")).alias("first"),
        ]
        files_df = (
            self.manifest.groupBy("path", "shard")
            .agg(*agg_exprs)
            .orderBy("shard", "first", "path")
        )
        return [ShardFile(*row) for row in files_df.drop("first").collect()]

    @property
    def sizes(self) -> Counter:
        """The size of each shard in bytes."""
        sizes = Counter()
        for file in self.files:
            sizes[file.shard] += file.n_bytes
        return sizes

    def equal_capacities(self, n_shards: int) -> list[int]:
        """Return the smallest equal capacities that fit this set into ``n_shards`` shards."""
        return [-(-self.sizes.total() // n_shards)] * n_shards

    def read(self) -> DataFrame:
        """Read the documents with their ``size``, ``shard`` and ``slot`` (the zero-based row index in the shard)."""
        row_counts, file_entries = Counter(), []
        for file in self.files:
            file_entries.append((file.path, file.shard, row_counts[file.shard]))
            row_counts[file.shard] += file.n_rows
        rows_df = self._rows(file_entries, "shard int, first_slot long")
        return rows_df.selectExpr(
            "row.*", "shard", "first_slot + position AS slot"
        ).drop("_block")

    def _rows(self, file_entries: list[tuple], extra_schema: str) -> DataFrame:
        """Read the given files, returning each ``row`` with its ``position`` in its file.

        Each entry holds a file path followed by that file's values for the columns in ``extra_schema``.
        """
        df = self.spark.read.parquet(f"{self.folder}/schema")
        if file_entries:
            df = self.spark.read.schema(df.schema).parquet(
                *[unquote(entry[0]) for entry in file_entries]
            )
        metadata = df.metadataColumn("_metadata")
        rows_df = df.select(
            F.struct("*"), metadata["file_path"], metadata["row_index"]
        ).toDF("row", "path", "position")
        return rows_df.join(
            _build_file_lookup(self.spark, file_entries, extra_schema), "path"
        )


def write_shards(
    docs: DataFrame, folder: str, n_shards: int, file_bytes: int = FILE_BYTES
) -> ShardSet:
    """Write documents to shards in a new ``folder``. The shards are roughly equal in size if they are large.

    A document's ``size`` is the UTF-8 byte length of its ``text`` (0 for null) plus one. Identical texts hash to the
    same block, and so to the same shard, unless they total more than half a file; those are salted by ``doc_id``.
    Duplicate rows are preserved. Existing columns named size, shard, slot, _block or _range are replaced.
    """
    if n_shards < 1:
        raise ValueError("There must be at least one shard.")
    size = (F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + 1).alias("size")
    keyed_df = docs.select(
        F.struct(*columns_except(docs, _RESERVED_COLUMNS), size), F.xxhash64("text")
    ).toDF("row", "key")
    key_stats_df = materialize(
        keyed_df.groupBy("key").agg(
            F.sum("row.size").alias("size"), F.count("*").alias("count")
        ),
        "texts",
    )
    (total_bytes,) = key_stats_df.selectExpr("coalesce(sum(size), 0)").first()
    n_files = n_shards * (total_bytes // (n_shards * file_bytes) + 1)

    # Fewer than 2 * n_files keys can exceed this threshold, which bounds the broadcast size.
    hot_keys_df = key_stats_df.where(F.col("size") > total_bytes / n_files / 2).select(
        "key", F.lit(True).alias("heavy")
    )
    if _can_broadcast(docs.sparkSession, 2 * n_files):
        flagged_df = keyed_df.join(F.broadcast(hot_keys_df), "key", "left")
    else:
        flagged_df = salted_join(
            keyed_df,
            hot_keys_df,
            ["key"],
            counts=key_stats_df,
            spread_by=["row.doc_id"],
            how="left",
        )
    block_id = F.pmod(
        F.xxhash64("key", F.when(F.col("heavy"), F.col("row.doc_id"))),
        F.lit(n_files * BLOCKS_PER_FILE),
    )
    bucketed_df = flagged_df.select("row.*", block_id.alias("_block"))
    file_id = F.expr(f"int(_block div {BLOCKS_PER_FILE})")
    return _write_shard_set(
        bucketed_df.repartitionById(n_files, file_id).withColumn(
            "shard", file_id % n_shards
        ),
        folder,
    )


def reshard(
    shard_set: ShardSet,
    capacities: Sequence[int],
    folder: str,
    zones: Mapping[int, str] | None = None,
) -> tuple[ShardSet, list[Transfer]]:
    """Reshard to new ``capacities`` in bytes. Return the new set, written to a new ``folder``, and the transfer plan.

    Only files that lose a block are read and rewritten, and their documents are shuffled only if the plan is too large
    to broadcast. Blocks are never split, so a shard can differ from its planned size by about one small block per
    transfer. See ``plan_transfers`` for ``zones``.
    """
    transfers = plan_transfers(shard_set.sizes, capacities, zones)
    quotas = _compute_file_quotas(shard_set.files, transfers)
    file_entries = [
        (path, file_id, min(quota))
        for file_id, (path, quota) in enumerate(quotas.items())
    ]
    affected_files_df = _build_file_lookup(
        shard_set.spark, file_entries, "file int, whole_to int"
    )
    split_quotas = {
        file_id: quota
        for file_id, quota in enumerate(quotas.values())
        if len(quota) > 1
    }

    def assign_blocks(blocks_pdf: pd.DataFrame) -> pd.DataFrame:
        """Greedily assign a file's blocks, largest first, to the shard with the largest remaining quota."""
        remaining_quota = dict(split_quotas[blocks_pdf["file"].iloc[0]])
        targets = []
        blocks_pdf = blocks_pdf.sort_values(["n_bytes", "block"], ascending=False)
        for n_bytes in blocks_pdf["n_bytes"]:
            targets.append(target := max(remaining_quota, key=remaining_quota.get))
            remaining_quota[target] -= n_bytes
        return blocks_pdf[["file", "block"]].assign(block_to=targets)

    # A transfer splits at most one file, so this has at most BLOCKS_PER_FILE rows per transfer at any corpus size.
    blocks_df = shard_set.manifest.join(affected_files_df, "path").where(
        F.col("file").isin(list(split_quotas))
    )
    blocks_by_file = blocks_df.select("file", "block", "n_bytes").groupBy("file")
    assignments_df = blocks_by_file.applyInPandas(
        assign_blocks, "file int, block long, block_to int"
    )
    if _can_broadcast(shard_set.spark, len(split_quotas) * BLOCKS_PER_FILE):
        assignments_df = F.broadcast(assignments_df)

    rows_df = shard_set._rows(file_entries, "file int, whole_to int").withColumn(
        "block", F.col("row._block")
    )
    reassigned_df = rows_df.join(assignments_df, ["file", "block"], "left").selectExpr(
        "row.*", "coalesce(block_to, whole_to) AS shard"
    )
    return (
        _write_shard_set(
            reassigned_df,
            folder,
            untouched=shard_set.manifest.join(affected_files_df, "path", "left_anti"),
        ),
        transfers,
    )


def _can_broadcast(spark: SparkSession, n_rows: int, text_bytes: int = 0) -> bool:
    return n_rows * _ROW_BYTES + text_bytes <= settings.get_broadcast_bytes(spark)


def _build_file_lookup(
    spark: SparkSession, file_entries: list[tuple], extra_schema: str
) -> DataFrame:
    """Build a lookup table keyed by ``path``. File sizes are bounded, so even a shuffle join on it is not skewed."""
    lookup_df = create_small_df(spark, file_entries, f"path string, {extra_schema}")
    return (
        F.broadcast(lookup_df)
        if _can_broadcast(
            spark, len(file_entries), sum(len(entry[0]) for entry in file_entries)
        )
        else lookup_df
    )


def _compute_file_quotas(
    files: Sequence[ShardFile], transfers: Sequence[Transfer]
) -> dict[str, Counter]:
    """Return the bytes each affected file contributes to each shard, including its current shard.

    Transfers draw from a shard's files in reverse order.
    """
    pending_transfers = defaultdict(deque)
    for source, target, n_bytes in transfers:
        pending_transfers[source].append((target, n_bytes))
    quotas = defaultdict(Counter)
    for file in reversed(files):
        remaining_bytes = file.n_bytes
        while remaining_bytes and pending_transfers[file.shard]:
            target, n_bytes = pending_transfers[file.shard].popleft()
            if n_bytes > remaining_bytes:
                pending_transfers[file.shard].appendleft(
                    (target, n_bytes - remaining_bytes)
                )
            quotas[file.path][target] += min(n_bytes, remaining_bytes)
            remaining_bytes -= min(n_bytes, remaining_bytes)
        if 0 < remaining_bytes < file.n_bytes:
            quotas[file.path][file.shard] = remaining_bytes
    return quotas


def _write_shard_set(
    df: DataFrame, folder: str, untouched: DataFrame | None = None
) -> ShardSet:
    """Write rows that have ``shard`` and ``_block`` columns, then write the manifest of the resulting files."""
    spark = df.sparkSession
    df.drop("shard").limit(0).write.parquet(f"{folder}/schema")
    ranged_df = df.withColumn("_range", F.expr(f"_block div {BLOCKS_PER_FILE}"))
    sorted_df = ranged_df.sortWithinPartitions(
        "shard", "_range", "_block", "doc_id", "text"
    )
    sorted_df.write.partitionBy("shard", "_range").parquet(
        f"{folder}/files", compression="zstd"
    )

    written_df = spark.read.schema(ranged_df.schema).parquet(f"{folder}/files")
    path = written_df.metadataColumn("_metadata")["file_path"].alias("path")
    blocks_df = written_df.select(
        path, "shard", F.col("_block").alias("block"), "doc_id", "size"
    )
    manifest_df = blocks_df.groupBy("path", "shard", "block").agg(
        F.count("*").alias("n_rows"),
        F.sum("size").alias("n_bytes"),
        F.min("doc_id").alias("first_id"),
    )
    (
        manifest_df if untouched is None else manifest_df.unionByName(untouched)
    ).write.parquet(f"{folder}/manifest")
    return ShardSet(spark, folder)
