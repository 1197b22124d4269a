"""Group near-duplicate documents by their SimHash fingerprints.

Texts are scanned once. Later stages shuffle only fingerprints, with identical fingerprints aggregated into one row.
"""

from functools import partial
from itertools import islice, repeat

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pumplake.llm.hamming import FINGERPRINT_BITS, build_hamming_edges
from pumplake.llm.texts import map_each_text
from pumplake.operators.graph import connected_components
from pumplake.operators.joins import salted_join
from pumplake.sources.scratch import materialize

SEED = 42

# Number of shingles per batch, small enough that the uint16 vote counts cannot overflow.
_VOTE_BATCH_SIZE = 2**15


def simhash(text: bytes, shingle_words: int = 3) -> int:
    """Compute a signed 64-bit fingerprint. A bit is set if it is set in more than half of the shingles' XXH64 hashes.

    The text is ASCII-lowercased and split on ASCII whitespace. Repeated shingles vote once per occurrence. A text with
    fewer than ``shingle_words`` words is a single shingle, and a text with no words has fingerprint 0.
    """
    words = text.lower().split()
    shingle_size = min(shingle_words, len(words))
    shingles = map(
        b" ".join, zip(*(islice(words, offset, None) for offset in range(shingle_size)))
    )
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(SEED)), np.uint64)
    votes = np.zeros(FINGERPRINT_BITS, np.int64)
    for start in range(0, len(hashes), _VOTE_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + _VOTE_BATCH_SIZE].view(np.uint8))
        votes += bits.reshape(-1, FINGERPRINT_BITS).sum(axis=0, dtype=np.uint16)
    return int(np.packbits(2 * votes > len(hashes)).view(np.int64)[0])


def find_near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint``, ``component_id`` and ``component_size`` for each input row.

    Fingerprints are linked if their Hamming distance is at most ``max_distance``, and each connected component is
    identified by its smallest ``doc_id``. Null and empty texts share fingerprint 0. Rows with a null or duplicate ID
    are linked and counted like any other. If all IDs in a component are null, its ``component_id`` is null.
    """
    return _assign_groups(docs, shingle_words, max_distance).select(
        "key.doc_id",
        "fingerprint",
        F.col("leader.doc_id").alias("component_id"),
        "component_size",
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Keep exactly one unmodified row per ``find_near_duplicate_groups`` group: the one with the smallest ``doc_id``.

    Ties on the ID are broken by row content, so the result does not depend on input order.
    """
    leader_keys_df = (
        _assign_groups(docs, shingle_words, max_distance)
        .filter("key = leader")
        .select("key")
    )
    dedup_window = Window.partitionBy("key").orderBy(
        F.col("row").dropFields("text").cast("string")
    )
    # The materialized key has nullable fields. Cast up front, as an implicit cast in the join would reshuffle the texts.
    key = _document_key().cast(leader_keys_df.schema["key"].dataType).alias("key")
    ranked_df = docs.select(key, F.struct("*").alias("row")).withColumn(
        "copy", F.row_number().over(dedup_window)
    )
    return (
        ranked_df.filter("copy = 1")
        .join(leader_keys_df, "key", "left_semi")
        .select("row.*")
    )


def _document_key() -> Column:
    return F.struct(
        "doc_id", F.xxhash64("text", F.isnull("text")).alias("digest")
    ).alias("key")


def _assign_groups(docs: DataFrame, shingle_words: int, max_distance: int) -> DataFrame:
    """Return each row's ``key`` and ``fingerprint``, with its group's representative key (``leader``) and size."""
    if shingle_words < 1 or not 0 <= max_distance < FINGERPRINT_BITS:
        raise ValueError(
            "A shingle needs a word, and the distance must lie between 0 and 63."
        )
    fingerprint = map_each_text(
        partial(simhash, shingle_words=shingle_words), "long", "text"
    )
    fingerprints_df = materialize(
        docs.select(_document_key(), fingerprint.alias("fingerprint")), "fingerprints"
    )
    sort_key = F.struct(F.isnull("key.doc_id").alias("nameless"), "key")
    distinct_df = fingerprints_df.groupBy("fingerprint").agg(
        F.min(sort_key).alias("first"), F.count("*").alias("count")
    )
    distinct_df = materialize(distinct_df, "classes")

    components_df = connected_components(
        build_hamming_edges(distinct_df, max_distance)
    ).toDF("fingerprint", "component")
    duplicates_df = distinct_df.join(components_df, "fingerprint", "left").filter(
        "count > 1 OR component IS NOT NULL"
    )
    duplicates_df = materialize(
        duplicates_df.withColumn("component", F.coalesce("component", "fingerprint")),
        "shared-classes",
    )
    agg_exprs = [
        F.min("first")["key"].alias("leader"),
        F.sum("count").alias("size"),
        F.count("*").alias("count"),
    ]
    groups_df = materialize(
        duplicates_df.groupBy("component").agg(*agg_exprs), "groups"
    )

    membership_df = duplicates_df.select("fingerprint", "component")
    group_lookup_df = salted_join(
        membership_df,
        groups_df.drop("count"),
        ["component"],
        counts=groups_df,
        spread_by=["fingerprint"],
    )
    return salted_join(
        fingerprints_df,
        group_lookup_df,
        ["fingerprint"],
        counts=duplicates_df,
        spread_by=["key"],
        how="left",
    ).selectExpr(
        "key",
        "fingerprint",
        "coalesce(leader, key) AS leader",
        "coalesce(size, 1) AS component_size",
    )
