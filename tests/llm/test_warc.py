"""Tests that WARC archives round-trip and corruption affects only its own record. Pages and corruption are synthetic."""

import base64
import hashlib
import io
import random
import struct

import pyarrow.parquet as pq
import pytest
import zstandard
from pyspark.sql import functions as F

from pumplake.llm import queries, warc, warc_format
from tests.building import make_df, collect_rows
from tests.llm.inventing import EDGE_CASE_TEXTS, random_text, collect_records

PAGES_SCHEMA = "page_id long, url string, html string"

RECORD = (
    b"WARC/1.0\r\nwarc-type: resource\r\nWARC-Record-ID: <urn:x:1>\r\nWARC-Date: 2020-01-01T00:00:00Z\r\n"
    b"Note: folded\r\n  line\r\nContent-Length: 5\r\n\r\nhello\r\n\r\n"
)


def digest(html: str | None) -> str:
    return base64.b32encode(hashlib.sha1((html or "").encode()).digest()).decode()


def packed(record: bytes) -> bytes:
    return zstandard.ZstdCompressor(write_checksum=True).compress(record)


def read_outcomes(archive: bytes) -> list:
    return [
        row["problem"] or row["payload"]
        for row in warc_format.read_records(io.BytesIO(archive), 10_000)
    ]


@pytest.mark.parametrize("store", [bytes, packed])
def test_loads_dictionary_from_leading_frame(store):
    training_samples = [RECORD + random_text(seed, 30).encode() for seed in range(200)]
    dictionary = zstandard.train_dictionary(2000, training_samples, k=200, d=8)
    dict_bytes = store(dictionary.as_bytes())
    body = zstandard.ZstdCompressor(dict_data=dictionary).compress(RECORD)
    extension_frame = struct.pack("<II", 0x184D2A53, 3) + b"abc"
    assert (
        read_outcomes(
            struct.pack("<II", 0x184D2A5D, len(dict_bytes))
            + dict_bytes
            + body
            + extension_frame
            + body
        )
        == [b"hello"] * 2
    )
    assert read_outcomes(body) == ["corrupt frame"]


@pytest.mark.parametrize(
    ("problem", "damaged"),
    [
        ("unknown version", packed(RECORD.replace(b"1.0", b"9.9"))),
        ("malformed header", packed(RECORD.replace(b"Note:", b"Note"))),
        ("missing field", packed(RECORD.replace(b"WARC-Date", b"Other"))),
        ("wrong length", packed(RECORD.replace(b": 5", b": 4"))),
        ("wrong length", packed(RECORD[:-4])),
        (
            "wrong block digest",
            packed(RECORD.replace(b"Note: folded", b"WARC-Block-Digest: sha1:AA")),
        ),
        (
            "wrong payload digest",
            packed(RECORD.replace(b"Note: folded", b"WARC-Payload-Digest: md5:00")),
        ),
        ("record too large", packed(RECORD + bytes(500_000))),
        ("corrupt frame", packed(RECORD)[:-4] + bytes(4)),
        ("corrupt frame", packed(RECORD)[:-30]),
        ("not a frame", b"rubbish" * 20_000),
    ],
    ids=lambda value: value if isinstance(value, str) else "",
)
def test_reports_corrupt_record_and_continues_reading(problem, damaged):
    assert read_outcomes(packed(RECORD) + damaged + packed(RECORD)) == [
        b"hello",
        problem,
        b"hello",
    ]


def test_reports_truncation_at_any_offset():
    frame = packed(RECORD)
    assert all(
        read_outcomes(frame + frame[:end]) == [b"hello", "cut-off frame"]
        for end in range(1, len(frame))
    )


def test_round_trip_with_revisits(spark, tmp_path):
    texts = [
        *(random_text(seed, 200) for seed in range(300)),
        *EDGE_CASE_TEXTS,
        "a",
        RECORD.decode(),
        "long " * 10**6,
    ]
    texts += ["<p>common</p>"] * 700
    rows = [
        (page_id, f"https://example.org/{page_id}", html)
        for page_id, html in enumerate(texts)
    ]
    pages = make_df(spark, PAGES_SCHEMA, rows).withColumns(
        {name: F.lit(0) for name in ("payload", "digest", "page")}
    )
    archive_dir = f"{tmp_path}/a crawl"
    warc.write_archives(pages.coalesce(1), archive_dir, min_revisit_bytes=2)

    actual = collect_records(
        warc.extract_pages(warc.read_archives(spark, archive_dir)), "page_id"
    )
    for (page_id, url, html), row in zip(rows, actual, strict=True):
        payload = (html or "").encode()
        original_id = (
            texts.index(html)
            if len(payload) >= 2 and texts.index(html) < page_id
            else None
        )
        stored_payload, record_type = (
            (payload, "response") if original_id is None else (None, "revisit")
        )
        assert tuple(row.values()) == (
            page_id,
            url,
            stored_payload,
            len(payload),
            digest(html),
            record_type,
            original_id,
            None,
        )
    assert (
        collect_records(
            warc.extract_pages(
                warc.read_archives(spark, archive_dir, whole_file_bytes=0)
            ),
            "page_id",
        )
        == actual
    )

    # Given the dictionary, a standard zstd decoder can read the entire archive.
    (archive,) = (
        path.read_bytes() for path in (tmp_path / "a crawl").glob("*.warc.zst")
    )
    magic, length = struct.unpack_from("<II", archive)
    dictionary = zstandard.ZstdCompressionDict(
        zstandard.decompress(archive[8 : 8 + length])
    )
    decompressed = (
        zstandard.ZstdDecompressor(dictionary)
        .stream_reader(archive, read_across_frames=True)
        .readall()
    )
    assert magic == 0x184D2A5D and decompressed.count(b"WARC/1.1\r\n") == len(rows)


def test_split_read_matches_whole_file_read(spark, tmp_path):
    training_samples = [RECORD + random_text(seed, 30).encode() for seed in range(200)]
    first_dict, second_dict = (
        zstandard.train_dictionary(size, training_samples, k=200, d=8)
        for size in (1000, 2000)
    )

    def build_section(dictionary: zstandard.ZstdCompressionDict, count: int) -> bytes:
        dict_frame = (
            struct.pack("<II", 0x184D2A5D, len(dictionary.as_bytes()))
            + dictionary.as_bytes()
        )
        return (
            dict_frame
            + zstandard.ZstdCompressor(dict_data=dictionary).compress(RECORD) * count
        )

    # Nest an archive as the payload of an uncompressed frame, so its inner frames look like top-level ones.
    inner = packed(RECORD) * 20
    outer = RECORD.replace(b": 5", b": %d" % len(inner)).replace(b"hello", inner)
    nested = (
        zstandard.FRAME_HEADER
        + b"\x00\x38"
        + (len(outer) << 3 | 1).to_bytes(3, "little")
        + outer
    )
    corrupt_bytes = packed(RECORD)[:-30] + random.Random(0).randbytes(2500)
    archive = (
        build_section(first_dict, 40)
        + nested
        + packed(RECORD) * 9
        + corrupt_bytes
        + packed(RECORD)
        + build_section(second_dict, 20)
    )
    (tmp_path / "large.warc.zst").write_bytes(archive)
    (tmp_path / "small.warc.zst").write_bytes(packed(RECORD))

    split_df = warc.read_archives(
        spark, str(tmp_path), whole_file_bytes=1000, split_bytes=1500
    )
    actual = collect_records(
        split_df.withColumn("task", F.spark_partition_id()), "path", "offset"
    )
    assert len({row.pop("task") for row in actual}) > 4
    assert actual == collect_records(
        warc.read_archives(spark, str(tmp_path)), "path", "offset"
    )
    assert [row["payload"] for row in actual] == [
        *[b"hello"] * 40,
        inner,
        *[b"hello"] * 9,
        None,
        *[b"hello"] * 22,
    ]


def test_handles_null_and_duplicate_ids_and_malformed_urls(spark, tmp_path):
    rows = [
        (None, None, "x"),
        *[(2, "a b\r\nWARC-Type: é", "x")] * 2,
        (3, "", None),
        (4, "u", ""),
    ]
    warc.write_archives(make_df(spark, PAGES_SCHEMA, rows), f"{tmp_path}/odd")
    pages = warc.extract_pages(warc.read_archives(spark, f"{tmp_path}/odd"))
    assert collect_rows(pages, "page_id", "url", "record_type", "refers_to") == [
        (None, "about:blank", "revisit", 2),
        *[(2, "a%20b%0D%0AWARC-Type:%20%C3%A9", "response", None)] * 2,
        (3, "about:blank", "response", None),
        (4, "u", "revisit", 3),
    ]
    warc.write_archives(make_df(spark, PAGES_SCHEMA, []), f"{tmp_path}/none")
    assert warc.read_archives(spark, f"{tmp_path}/none").collect() == []


def test_archived_pages_report_includes_every_page(spark, corpus):
    pages = pq.read_table(f"{corpus}/pages.parquet").sort_by("page_id").to_pylist()
    assert collect_rows(
        queries.archived_pages(spark, corpus),
        "page_id",
        "payload_bytes",
        "payload_digest",
    ) == [
        (page["page_id"], len(page["html"].encode()), digest(page["html"]))
        for page in pages
    ]
