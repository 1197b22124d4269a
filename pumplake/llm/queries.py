"""Report queries that run the text operators with their production parameters on a directory of tables.

The directory contains the Parquet tables ``documents``, ``benchmark``, ``labels`` and ``pages``. Reports replace large
outputs with digests so that runs can be compared; the operators themselves return the ids, spans and payloads.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pumplake.llm import (
    contamination,
    language,
    lengths,
    pieces,
    quality,
    repeats,
    simhash,
    warc,
)
from pumplake.sources.scratch import new_scratch_path
from pumplake.sources.snapshot import Snapshot


def piece_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each document with EOS and decode it again. Return the token count and digests of the ids and text."""
    encoded = pieces.encode(
        _read_document_texts(spark, data_dir),
        pieces.Vocabulary.load(),
        with_decoded=True,
    )
    return encoded.select(
        "doc_id",
        F.array_size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate passages of 50 or more words. Return each document's cleaned text and removed spans."""
    cleaned = repeats.remove_repeated_passages(_read_document_texts(spark, data_dir))
    n_removed = F.aggregate(
        "removed.n_words", F.lit(0).cast("long"), lambda acc, x: acc + x
    )
    has_repeats = F.array_size("removed") > 0
    return cleaned.select(
        "doc_id",
        has_repeats.alias("has_repeats"),
        n_removed.alias("n_removed"),
        "removed",
        "text",
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 10-grams, and summarise the matching benchmark items."""
    overlap = contamination.find_contamination(
        _read_document_texts(spark, data_dir),
        Snapshot(spark, data_dir).read("benchmark"),
    )
    return overlap.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.array_size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash of three-word shingles and its connected component at Hamming distance <= 2."""
    groups = simhash.find_near_duplicate_groups(
        _read_document_texts(spark, data_dir), shingle_words=3, max_distance=2
    )
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def token_length_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the histogram of token lengths, including EOS, with totals and the quantile for each length as a limit."""
    return lengths.build_length_histogram(
        _read_document_texts(spark, data_dir),
        pieces.token_count("text", pieces.Vocabulary.load()),
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the pages to WARC files, with revisit records for duplicate payloads, and return the records read back."""
    archive_dir = new_scratch_path(spark, "archives")
    warc.write_archives(Snapshot(spark, data_dir).read("pages"), archive_dir)
    return warc.extract_pages(warc.read_archives(spark, archive_dir)).drop(
        "url", "payload"
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. A quarter of the documents are ``held_out`` of training for evaluation."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    docs = (
        Snapshot(spark, data_dir)
        .read("documents")
        .select("doc_id", "text", "lang", held_out.alias("held_out"))
    )
    docs = docs.fillna({"held_out": False})
    return (
        language.fit_identifier(docs.filter("NOT held_out"))
        .predict(docs.drop("lang"))
        .drop("text")
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a line model on the labels and return each document's metrics, boilerplate lines and ``kept`` flag."""
    docs = _read_document_texts(spark, data_dir)
    model = quality.fit_line_model(docs, Snapshot(spark, data_dir).read("labels"))
    return quality.assess_quality(docs, model).drop("text")


def _read_document_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return Snapshot(spark, data_dir).read("documents").select("doc_id", "text")
