"""Corpus pipeline: quality filtering, near-duplicate and substring deduplication, decontamination and tokenization.

Each stage takes the session, the previous stage's output, and the directory containing the ``documents``, ``labels``
and ``benchmark`` tables. Every stage except the last preserves its input columns, whatever their names. Empty input
produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pumplake.llm import contamination, pieces, quality, repeats, simhash
from pumplake.sources.scratch import materialize
from pumplake.sources.snapshot import Snapshot


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are null, too short, repetitive or nearly all boilerplate.

    Duplicate rows are either all kept or all dropped. The line model is trained on the ``documents`` table in
    ``sf_dir``, since the labels refer to that table.
    """
    snapshot = Snapshot(spark, sf_dir)
    return quality.drop_low_quality(
        docs,
        quality.fit_line_model(snapshot.read("documents"), snapshot.read("labels")),
    )


def keep_one_of_near_copies(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest id (nulls last) per near-duplicate group. Texts without words form one group."""
    return simhash.drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove all but the first occurrence of each passage of 50 or more words, and update ``n_chars``.

    Documents left empty by the removal are dropped. Null, empty and short texts, and rows without an id, are unchanged.
    """
    other_columns = F.struct("*").dropFields("text").alias("others")
    deduplicated = repeats.remove_repeated_passages(
        docs.select("doc_id", "text", other_columns)
    )
    has_removals = F.array_size("removed") > 0
    columns = {name: F.col("others")[name] for name in docs.columns} | {
        "text": F.col("text")
    }
    if "n_chars" in columns:
        columns["n_chars"] = F.when(has_removals, F.length("text")).otherwise(
            columns["n_chars"]
        )
    remaining = deduplicated.filter(~has_removals | (F.col("text") != ""))
    return remaining.select(*[column.alias(name) for name, column in columns.items()])


def drop_benchmark_overlap(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents containing a word 10-gram of a benchmark item, or an entire shorter item. Null texts are kept."""
    return contamination.drop_contaminated(
        docs, Snapshot(spark, sf_dir).read("benchmark")
    )


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each row, adding ``ids`` (ending in the EOS id), ``n_tokens`` and a ``lossless`` round-trip flag.

    Null text is treated as empty. Existing columns with these names are overwritten, and ``decoded`` is dropped.
    """
    encoded = pieces.encode(docs, pieces.Vocabulary.load(), with_decoded=True)
    lossless = F.col("decoded") == F.coalesce("text", F.lit(""))
    return encoded.withColumns(
        {"n_tokens": F.array_size("ids").cast("long"), "lossless": lossless}
    ).drop("decoded")


STAGES = [
    ("quality_rules", keep_good_quality),
    ("simhash_near_dedup", keep_one_of_near_copies),
    ("substring_dedup", cut_repeated_passages),
    ("benchmark_decontamination", drop_benchmark_overlap),
    ("sentencepiece_encoding", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each result as Parquet in the shared directory."""
    docs = Snapshot(spark, sf_dir).read("documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
