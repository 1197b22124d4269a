"""Binary format of a Zstandard WARC archive: an optional dictionary frame followed by one frame per record."""

import base64
import hashlib
import io
import math
import re
import struct
from collections.abc import Iterator, Mapping
from typing import BinaryIO, NamedTuple

import zstandard

# Magic numbers for a data frame, the skippable dictionary frame and the start of the skippable frame range.
DATA_FRAME_MAGIC = 0xFD2FB528
DICTIONARY_FRAME_MAGIC = 0x184D2A5D
EXTENSION_FRAME_MAGIC = 0x184D2A50

# WARC versions the reader accepts, and the header fields the standard requires in every record.
SUPPORTED_VERSIONS = ("WARC/1.0", "WARC/1.1")
MANDATORY_FIELDS = ("warc-record-id", "content-length", "warc-date", "warc-type")

BLANK_LINE = b"\r\n\r\n"

_FIELD_PATTERN = re.compile(r"([!#$%&'*+.^_`|~0-9A-Za-z-]+):(.*)")
_LINE_FOLD_PATTERN = re.compile(r"\r\n[ \t]+")
_CONTENT_LENGTH_PATTERN = re.compile(r"[0-9]{1,18}")
_SEARCH_BYTES = 2**16


class CorruptArchiveError(ValueError):
    """Raised when a frame or record is corrupt or too large."""


class FramePosition(NamedTuple):
    """The byte offsets of a frame and of its active dictionary frame (-1 if there is no dictionary)."""

    offset: int = 0
    dictionary_at: int = -1


class FrameReader:
    """Reads an archive's frames sequentially from ``start``, resuming at the next data frame after corruption."""

    def __init__(
        self,
        archive: BinaryIO,
        max_record_bytes: int,
        start: FramePosition = FramePosition(),
    ):
        self._archive = archive
        self._max_bytes = max_record_bytes
        self._decompressor = zstandard.ZstdDecompressor()
        self._dictionary_at = -1
        if start.dictionary_at >= 0:
            archive.seek(start.dictionary_at)
            self.skip_to(start.dictionary_at + 1)
        archive.seek(start.offset)

    @property
    def position(self) -> FramePosition:
        return FramePosition(self._archive.tell(), self._dictionary_at)

    def frames(self, end: float) -> Iterator[tuple[int, bytes | None, str | None]]:
        """Yield (offset, content, error) for each data frame starting before ``end``. Content is None on error."""
        while (offset := self._archive.tell()) < end and self._archive.read(1):
            try:
                if (content := self._frame(offset)) is not None:
                    yield offset, content, None
            except (CorruptArchiveError, zstandard.ZstdError) as error:
                yield offset, None, (
                    str(error)
                    if isinstance(error, CorruptArchiveError)
                    else "corrupt frame"
                )
                _seek_data_frame(self._archive, offset + 1)

    def skip_to(self, end: int) -> None:
        """Skip all frames that start before ``end``."""
        for _ in self.frames(end):
            pass

    def jump_to(self, offset: int) -> None:
        """Seek from the start of the archive to the first candidate frame at or after ``offset``.

        The match may be a false positive inside another frame.
        """
        if offset:
            self.skip_to(1)
            _seek_data_frame(self._archive, offset)

    def _frame(self, offset: int) -> bytes | None:
        archive = self._archive
        max_bytes = self._max_bytes
        archive.seek(offset)
        magic, length = struct.unpack("<II", _read_exact(archive, 8))
        if magic == DATA_FRAME_MAGIC:
            archive.seek(offset)
            return _decompress_frame(
                self._decompressor, _read_data_frame(archive, max_bytes), max_bytes
            )
        if magic == DICTIONARY_FRAME_MAGIC and length <= max_bytes:
            self._decompressor, self._dictionary_at = (
                _build_dictionary_decompressor(_read_exact(archive, length), max_bytes),
                offset,
            )
        elif magic >> 4 == EXTENSION_FRAME_MAGIC >> 4:
            archive.seek(length - 1, io.SEEK_CUR)
            _read_exact(archive, 1)
        else:
            raise CorruptArchiveError("not a frame")
        return None


def format_sha1_digest(data: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def pack_skippable_header(magic: int, length: int) -> bytes:
    return struct.pack("<II", magic, length)


def format_record(fields: Mapping[str, object], block: bytes) -> bytes:
    """Serialize a WARC record with the non-null ``fields``, adding the block's digest and length."""
    fields = {
        **fields,
        "WARC-Block-Digest": format_sha1_digest(block),
        "Content-Length": len(block),
    }
    lines = [
        SUPPORTED_VERSIONS[-1],
        *(f"{name}: {value}" for name, value in fields.items() if value is not None),
    ]
    return b"".join(["\r\n".join(lines).encode(), BLANK_LINE, block, BLANK_LINE])


def read_records(
    archive: BinaryIO,
    max_record_bytes: int,
    start: FramePosition = FramePosition(),
    end: float = math.inf,
) -> Iterator[dict]:
    """Yield the ``offset`` and the parsed record, or a ``problem``, for each frame starting in [``start``, ``end``)."""
    for offset, content, problem in FrameReader(
        archive, max_record_bytes, start
    ).frames(end):
        yield {
            "offset": offset,
            **({"problem": problem} if problem else _parse_record(content)),
        }


def _read_exact(archive: BinaryIO, length: int) -> bytes:
    if len(data := archive.read(length)) < length:
        raise CorruptArchiveError("cut-off frame")
    return data


def _read_data_frame(archive: BinaryIO, max_bytes: int) -> bytes:
    """Read one frame by following its block headers, which is the only way to find its end."""
    frame = bytearray(_read_exact(archive, 5))
    frame += _read_exact(archive, zstandard.frame_header_size(frame) - 5)
    has_checksum = zstandard.get_frame_parameters(frame).has_checksum
    is_last_block = False
    while not is_last_block:
        frame += _read_exact(archive, 3)
        block_header = int.from_bytes(frame[-3:], "little")
        is_last_block = block_header & 1
        is_rle_block = block_header >> 1 & 3 == 1
        frame += _read_exact(archive, 1 if is_rle_block else block_header >> 3)
        if len(frame) > max_bytes:
            raise CorruptArchiveError("record too large")
    return bytes(frame + _read_exact(archive, 4 * has_checksum))


def _decompress_frame(
    decompressor: zstandard.ZstdDecompressor, frame: bytes, max_bytes: int
) -> bytes:
    content = bytearray()
    for chunk in decompressor.read_to_iter(frame):
        content += chunk
        if len(content) > max_bytes:
            raise CorruptArchiveError("record too large")
    return bytes(content)


def _build_dictionary_decompressor(
    dict_bytes: bytes, max_bytes: int
) -> zstandard.ZstdDecompressor:
    """Build a decompressor from the dictionary in a skippable frame. The dictionary may itself be compressed."""
    if dict_bytes.startswith(zstandard.FRAME_HEADER):
        dict_bytes = _decompress_frame(
            zstandard.ZstdDecompressor(), dict_bytes, max_bytes
        )
    return zstandard.ZstdDecompressor(
        dict_data=zstandard.ZstdCompressionDict(dict_bytes)
    )


def _seek_data_frame(archive: BinaryIO, offset: int) -> None:
    """Seek to the next data frame magic number at or after ``offset``, or to the end of the file if there is none."""
    archive.seek(offset)
    while len(window := archive.read(_SEARCH_BYTES)) >= len(zstandard.FRAME_HEADER):
        match_index = window.find(zstandard.FRAME_HEADER)
        offset = archive.seek(
            offset + (match_index if match_index >= 0 else len(window) - 3)
        )
        if match_index >= 0:
            return


def _parse_header(header: bytes) -> tuple[str, dict[str, str], bool]:
    """Return a header's first line, its fields keyed by lowercase name, and whether all field lines are well-formed."""
    first_line, *lines = _LINE_FOLD_PATTERN.sub(
        " ", header.decode(errors="replace")
    ).split("\r\n")
    fields = {}
    matches = list(map(_FIELD_PATTERN.fullmatch, lines))
    for match in filter(None, matches):
        name = match[1].lower()
        value = match[2].strip(" \t")
        fields[name] = f"{fields[name]}, {value}" if name in fields else value
    return first_line, fields, all(matches)


def _parse_content_length(fields: Mapping[str, str]) -> int | None:
    return (
        int(fields["content-length"])
        if _CONTENT_LENGTH_PATTERN.fullmatch(fields.get("content-length", ""))
        else None
    )


def _is_digest_mismatch(labeled_digest: str | None, data: bytes) -> bool:
    """Return True if a base32 or hex digest does not match ``data``. Ignore missing digests and unknown algorithms."""
    algorithm, _, expected = (labeled_digest or "").lower().partition(":")
    if algorithm not in ("md5", "sha1", "sha256", "sha512"):
        return False
    digest = hashlib.new(algorithm, data).digest()
    return expected.rstrip("=") not in (
        digest.hex(),
        base64.b32encode(digest).decode().lower().rstrip("="),
    )


def _parse_record(record: bytes) -> dict:
    header, _, body = record.partition(BLANK_LINE)
    version, fields, is_well_formed = _parse_header(header)
    payload = block = body.removesuffix(BLANK_LINE)
    http_fields = {}
    if fields.get("content-type", "").lower().startswith("application/http"):
        http_header, _, payload = block.partition(BLANK_LINE)
        _, http_fields, _ = _parse_header(http_header)

    is_revisit = fields.get("warc-type") == "revisit"
    has_full_payload = not is_revisit and fields.keys().isdisjoint(
        ["warc-truncated", "warc-segment-number"]
    )
    error_checks = {
        "unknown version": version not in SUPPORTED_VERSIONS,
        "malformed header": not is_well_formed,
        "missing field": not all(map(fields.get, MANDATORY_FIELDS)),
        "wrong length": _parse_content_length(fields) != len(block)
        or not body.endswith(BLANK_LINE),
        "wrong block digest": _is_digest_mismatch(
            fields.get("warc-block-digest"), block
        ),
        "wrong payload digest": has_full_payload
        and _is_digest_mismatch(fields.get("warc-payload-digest"), payload),
    }
    problem = next(
        (message for message, failed in error_checks.items() if failed), None
    )
    result = {
        "record_type": fields.get("warc-type"),
        "headers": fields,
        "problem": problem,
    }
    if problem:
        return result
    if is_revisit:
        return {
            **result,
            "http_headers": http_fields,
            "payload_bytes": _parse_content_length(http_fields),
        }
    return {
        **result,
        "http_headers": http_fields,
        "payload_bytes": len(payload),
        "payload": payload,
    }
