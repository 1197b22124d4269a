"""Read and write folders of ``.warc.zst`` web archives.

Each write task produces one archive. A read task handles either whole small archives or one *split* of a large archive:
the frames that start within a given byte range.
"""

import io
import string
import uuid
from collections.abc import Callable, Iterable, Iterator
from datetime import datetime, timezone
from itertools import chain
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from pumplake.llm import warc_format
from pumplake.llm.texts import SLICE_BYTES, slice_by_size
from pumplake.llm.warc_format import FrameReader, FramePosition
from pumplake.operators.joins import salted_join
from pumplake.sources.filesystem import entries, rename
from pumplake.sources.scratch import materialize

ARCHIVE_SUFFIX = ".warc.zst"

RECORD_SCHEMA = (
    "path string, offset long, record_type string, headers map<string, string>, http_headers map<string, string>,"
    " payload binary, payload_bytes long, problem string"
)

# The standard WARC profile for a revisit record whose payload is identical to that of an earlier record.
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

HTTP_HEADER_TEMPLATE = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"

DICTIONARY_BYTES = 64 * 2**10

_POSITION_SCHEMA = "struct<offset: long, dictionary_at: long>"


def read_archives(
    spark: SparkSession,
    folder: str,
    *,
    max_record_bytes: int = 2**30,
    whole_file_bytes: int = 256 * 2**20,
    split_bytes: int = 128 * 2**20,
) -> DataFrame:
    """Read the archives under ``folder`` into one row per record, with the ``path`` and ``offset`` of its frame.

    Keys in ``headers`` and ``http_headers`` are lowercase. A revisit record has no ``payload``; its ``payload_bytes``
    is the HTTP Content-Length. A record that is corrupt, invalid or larger than ``max_record_bytes`` produces a row
    with a ``problem`` and no payload, and reading continues with the next record.

    Spark loads archives of up to ``whole_file_bytes`` whole. Larger archives are streamed with one task per
    ``split_bytes``. This gives the same result, but requires a file system that pyarrow can also open.
    """
    schema = to_arrow_schema(StructType.fromDDL(RECORD_SCHEMA))

    def decode_splits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path, content, start, end in chain.from_iterable(
            zip(*batch.columns) for batch in batches
        ):
            with _open_archive(path.as_py(), content.as_buffer()) as archive:
                records = warc_format.read_records(
                    archive,
                    max_record_bytes,
                    FramePosition(**start.as_py()),
                    end.as_py(),
                )
                for chunk in _batch_by_size(
                    records, lambda record: 1024 + len(record.get("payload", b""))
                ):
                    yield pa.RecordBatch.from_pylist(
                        [{"path": path.as_py(), **record} for record in chunk], schema
                    )

    files_df = spark.read.load(
        folder,
        "binaryFile",
        pathGlobFilter=f"*{ARCHIVE_SUFFIX}",
        recursiveFileLookup=True,
    )
    is_small = F.col("length") <= whole_file_bytes
    file_start = F.struct(*map(F.lit, FramePosition())).cast(_POSITION_SCHEMA)
    inputs_df = files_df.where(is_small).select(
        "path", "content", file_start.alias("start"), "length"
    )
    boundaries_df = files_df.where(~is_small).selectExpr(
        "path", f"explode(sequence(0L, length - 1, {split_bytes})) AS cut"
    )
    if not boundaries_df.isEmpty():
        splits_df = _resolve_split_starts(boundaries_df, split_bytes, max_record_bytes)
        inputs_df = inputs_df.union(
            _repartition_by_split(splits_df).selectExpr(
                "path", "null", "start", f"cut + {split_bytes}"
            )
        )
    return inputs_df.mapInArrow(decode_splits, RECORD_SCHEMA)


def extract_pages(records: DataFrame) -> DataFrame:
    """Extract page columns from records written by ``write_archives``.

    For a revisit record, ``refers_to`` is the page ID of the original response.
    """
    return records.select(
        F.col("headers")["page-id"].try_cast("long").alias("page_id"),
        F.col("headers")["warc-target-uri"].alias("url"),
        "payload",
        "payload_bytes",
        F.substring_index(F.col("headers")["warc-payload-digest"], ":", -1).alias(
            "payload_digest"
        ),
        "record_type",
        F.col("headers")["refers-to-page-id"].try_cast("long").alias("refers_to"),
        "problem",
    )


def write_archives(
    pages: DataFrame,
    folder: str,
    *,
    min_revisit_bytes: int = 0,
    captured_at: datetime | None = None,
) -> None:
    """Write one record per row (integer ``page_id``, ``url`` and ``html``) to archives in a new ``folder``.

    The payload is the UTF-8 encoded HTML, or empty if null. Identical payloads of at least ``min_revisit_bytes`` are
    deduplicated: the page with the smallest ID (nulls last) is written as a response and the others as revisits.
    Duplicate rows each get a record. A null URL is written as about:blank, and characters that are not valid in a
    header are percent-encoded.
    """
    warc_date = f"{(captured_at or datetime.now(timezone.utc)).astimezone(timezone.utc):%Y-%m-%dT%H:%M:%SZ}"
    page_id = F.col("page_id").cast("long")
    payload = F.coalesce(F.col("html").cast("binary"), F.lit(b""))
    page = F.struct(
        page_id.isNull().alias("nameless"),
        page_id.alias("id"),
        F.col("url").alias("url"),
    )
    hashed_df = pages.select(
        page.alias("page"),
        payload.alias("payload"),
        F.unhex(F.sha2(payload, 256)).alias("digest"),
    )

    candidates_df = hashed_df.where(F.length("payload") >= min_revisit_bytes)
    digest_stats_df = candidates_df.groupBy("digest").agg(
        F.min("page").alias("original"), F.count("*").alias("count")
    )
    duplicates_df = materialize(digest_stats_df.where("count > 1"), "shared-payloads")
    joined_df = salted_join(
        hashed_df,
        duplicates_df.drop("count"),
        ["digest"],
        counts=duplicates_df,
        spread_by=["page"],
        how="left",
    )
    content_df = joined_df.drop("digest").mapInArrow(
        lambda batches: _archive(batches, warc_date), "content binary"
    )

    # The text writer passes bytes through unchanged, and its commit protocol discards the files of failed attempts.
    content_df.select(F.col("content").cast("string")).write.option(
        "maxRecordsPerFile", 0
    ).text(folder, "none", "\n")
    for name in entries(pages.sparkSession, folder):
        rename(
            pages.sparkSession,
            f"{folder}/{name}",
            f"{folder}/{name.removesuffix('.txt')}{ARCHIVE_SUFFIX}",
        )


def _resolve_split_starts(
    boundaries_df: DataFrame, split_bytes: int, max_record_bytes: int
) -> DataFrame:
    """For each ``path`` and byte offset ``cut``, add ``start``: a sequential reader's first position at or after it.

    Each split guesses its start by searching for a frame magic number, then scans to its end. Payloads can contain that
    number too, so any split that does not start where the previous one ended is rescanned from that position, until
    all splits are contiguous.
    """
    schema_ddl = (
        f"path string, cut long, start {_POSITION_SCHEMA}, reached {_POSITION_SCHEMA}"
    )
    schema = to_arrow_schema(StructType.fromDDL(schema_ddl))

    def scan_split(path: str, cut: int, due: dict | None) -> dict:
        with _open_archive(path) as archive:
            reader = FrameReader(archive, max_record_bytes, FramePosition(**due or {}))
            if due is None:
                reader.jump_to(cut)
            start = reader.position
            reader.skip_to(cut + split_bytes)
            return {
                "path": path,
                "cut": cut,
                "start": start,
                "reached": reader.position,
            }

    def scan_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_pylist(
                [scan_split(**split) for split in batch.to_pylist()], schema
            )

    def scan_splits(df: DataFrame) -> DataFrame:
        return _repartition_by_split(df.select("path", "cut", "due")).mapInArrow(
            scan_batches, schema_ddl
        )

    expected_start = F.coalesce(
        F.lag("reached").over(Window.partitionBy("path").orderBy("cut")), "start"
    )
    splits_df = scan_splits(
        boundaries_df.withColumn("due", F.lit(None).cast(_POSITION_SCHEMA))
    )
    while True:
        splits_df = materialize(splits_df, "splits").withColumn("due", expected_start)
        misaligned_df = splits_df.where("start != due")
        if misaligned_df.isEmpty():
            return splits_df.select("path", "cut", "start")
        splits_df = (
            splits_df.where("start = due").drop("due").union(scan_splits(misaligned_df))
        )


def _repartition_by_split(splits_df: DataFrame) -> DataFrame:
    return splits_df.repartitionByRange(splits_df.count(), "path", "cut")


def _open_archive(path: str, content: pa.Buffer | None = None) -> BinaryIO:
    if content is not None:
        return io.BufferedReader(pa.BufferReader(content))
    filesystem, fs_path = FileSystem.from_uri(quote(path, safe=":/@"))
    return io.BufferedReader(filesystem.open_input_file(fs_path), SLICE_BYTES)


def _batch_by_size(items: Iterable, size_fn: Callable[[object], int]) -> Iterator[list]:
    batch, batch_bytes = [], 0
    for item in items:
        batch.append(item)
        batch_bytes += size_fn(item)
        if batch_bytes >= SLICE_BYTES:
            yield batch
            batch, batch_bytes = [], 0
    if batch:
        yield batch


def _archive(
    batches: Iterator[pa.RecordBatch], warc_date: str
) -> Iterator[pa.RecordBatch]:
    """Yield one task's archive in chunks.

    Each chunk ends with a skippable frame header, so readers skip the newline that the text writer appends.
    """
    row_chunks = (
        batch[row_slice].to_pylist()
        for batch in batches
        for row_slice in slice_by_size(pc.binary_length(batch["payload"]))
    )
    compressor = None
    for records in _batch_by_size(
        (_record(warc_date, **row) for row in chain.from_iterable(row_chunks)), len
    ):
        frames = []
        if compressor is None:
            dictionary = _train_dictionary(records)
            compressor = zstandard.ZstdCompressor(
                dict_data=dictionary, write_checksum=True
            )
            if dictionary:
                compressed_dict = zstandard.ZstdCompressor(
                    write_checksum=True
                ).compress(dictionary.as_bytes())
                frames += [
                    warc_format.pack_skippable_header(
                        warc_format.DICTIONARY_FRAME_MAGIC, len(compressed_dict)
                    ),
                    compressed_dict,
                ]
        frames += [
            *map(compressor.compress, records),
            warc_format.pack_skippable_header(warc_format.EXTENSION_FRAME_MAGIC, 1),
        ]
        yield pa.record_batch({"content": [b"".join(frames)]})


def _train_dictionary(records: list[bytes]) -> zstandard.ZstdCompressionDict | None:
    """Train a compression dictionary on an archive's first records. Return None if there are too few samples."""
    try:
        return zstandard.train_dictionary(
            min(DICTIONARY_BYTES, sum(map(len, records)) // 10), records, k=1024, d=8
        )
    except zstandard.ZstdError:
        return None


def _record(warc_date: str, page: dict, payload: bytes, original: dict | None) -> bytes:
    digest = warc_format.format_sha1_digest(payload)

    def format_target_uri(page_info: dict) -> str:
        return quote(page_info["url"] or "about:blank", safe=string.punctuation)

    def format_record_id(page_info: dict) -> str:
        name = " ".join(
            [warc_date, digest, format_target_uri(page_info), str(page_info["id"])]
        )
        return f"<{uuid.uuid5(uuid.NAMESPACE_URL, name).urn}>"

    fields = {
        "WARC-Type": "response",
        "WARC-Record-ID": format_record_id(page),
        "WARC-Date": warc_date,
        "WARC-Target-URI": format_target_uri(page),
        "WARC-Payload-Digest": digest,
        "Page-ID": page["id"],
        "Content-Type": "application/http; msgtype=response",
    }
    http_header = HTTP_HEADER_TEMPLATE % len(payload)
    if original in (None, page):
        return warc_format.format_record(fields, http_header + payload)
    revisit_fields = {
        "WARC-Type": "revisit",
        "WARC-Profile": REVISIT_PROFILE,
        "WARC-Refers-To": format_record_id(original),
        "WARC-Refers-To-Target-URI": format_target_uri(original),
        "WARC-Refers-To-Date": warc_date,
        "Refers-To-Page-ID": original["id"],
    }
    return warc_format.format_record(fields | revisit_fields, http_header)
