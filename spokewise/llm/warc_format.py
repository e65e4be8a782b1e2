"""The ``.warc.zst`` file format: WARC records (ISO 28500), each in its own Zstandard frame (RFC 8878).

An optional skippable frame at the start of the file holds the compression dictionary for all other frames.
"""

import base64
import hashlib
import io
import math
import re
from collections.abc import Iterator, Mapping, Sequence
from contextlib import suppress
from typing import BinaryIO, NamedTuple

import zstandard

# Frame magic numbers, in on-disk byte order.
DATA_FRAME_MAGIC = b"\x28\xb5\x2f\xfd"
DICTIONARY_FRAME_MAGIC = b"\x5d\x2a\x4d\x18"
SKIPPABLE_FRAME_PATTERN = re.compile(rb"[\x50-\x5f]\x2a\x4d\x18")

# Requirements of the WARC standard for every record.
SUPPORTED_VERSIONS = ("WARC/1.0", "WARC/1.1")
REQUIRED_HEADERS = {
    "warc-record-id": re.compile(r"<\S+>"),
    "content-length": re.compile(r"[0-9]{1,18}"),
    "warc-date": re.compile(r"\d{4}(-\d\d(-\d\d(T\d\d:\d\d(:\d\d(\.\d{1,9})?)?Z)?)?)?"),
    "warc-type": re.compile(r"\S+"),
}
BLANK_LINE = b"\r\n\r\n"

DICTIONARY_BYTES = 64 << 10
MAX_DICTIONARY_BYTES = 8 << 20
_MAX_FRAME_HEADER_BYTES = 18
_RLE_BLOCK_TYPE = 1
_SEARCH_BYTES = 1 << 16


class CorruptRecordError(ValueError):
    """Raised when a frame or record is malformed."""


class WarcRecord(NamedTuple):
    """A record's file offset and either its parsed content or an error message."""

    offset: int
    headers: dict[str, str]
    payload: bytes | None = None
    payload_digest: str | None = None
    error: str | None = None


def encode_base32(digest: bytes) -> str:
    """Encode a digest as Base32, the conventional encoding in WARC headers."""
    return base64.b32encode(digest).decode()


def format_record(headers: Mapping[str, object], block: bytes) -> bytes:
    """Serialize a WARC record, omitting headers whose value is None."""
    fields = [
        f"{name}: {value}" for name, value in headers.items() if value is not None
    ]
    header_text = "\r\n".join(
        [SUPPORTED_VERSIONS[-1], *fields, f"Content-Length: {len(block)}"]
    )
    return b"".join([header_text.encode(), BLANK_LINE, block, BLANK_LINE])


def start_archive(
    samples: Sequence[bytes], level: int
) -> tuple[bytes, zstandard.ZstdCompressor]:
    """Train a dictionary on ``samples`` and return its frame and a compressor for the archive's records.

    The frame is empty if there are too few samples to train on.
    """
    try:
        dictionary = zstandard.train_dictionary(
            DICTIONARY_BYTES, list(samples), k=256, d=8, level=level
        )
    except zstandard.ZstdError:
        return b"", zstandard.ZstdCompressor(level, write_checksum=True)
    compressed = zstandard.ZstdCompressor(level, write_checksum=True).compress(
        dictionary.as_bytes()
    )
    frame = DICTIONARY_FRAME_MAGIC + len(compressed).to_bytes(4, "little") + compressed
    return frame, zstandard.ZstdCompressor(
        level, dict_data=dictionary, write_checksum=True
    )


def read_archive(
    stream: BinaryIO, max_record_bytes: int, start: int = 0, end: float = math.inf
) -> Iterator[WarcRecord]:
    """Yield records from a seekable stream, from the frame at ``start`` to the last frame that starts before ``end``.

    Corrupt data yields a record with ``error`` set, and reading resumes at the next frame.
    """
    decompressor = (
        _load_decompressor(stream, max_record_bytes)
        if start
        else zstandard.ZstdDecompressor()
    )
    stream.seek(start)
    while stream.tell() < end and (magic := stream.read(4)):
        offset, frame = stream.tell() - len(magic), None
        try:
            frame = _read_frame(stream, magic, max_record_bytes)
            if magic == DATA_FRAME_MAGIC:
                yield _parse_record(
                    offset, _decompress(decompressor, frame, max_record_bytes)
                )
            elif magic == DICTIONARY_FRAME_MAGIC:
                decompressor = _create_decompressor(frame)
        except (CorruptRecordError, zstandard.ZstdError) as exc:
            yield WarcRecord(offset, {}, error=str(exc))
            if frame is None or isinstance(exc, zstandard.ZstdError):
                _seek_data_frame(stream, offset + 1)


def read_split(
    stream: BinaryIO, max_record_bytes: int, split_index: int, split_bytes: int
) -> Iterator[WarcRecord]:
    """Yield the records in split ``split_index`` of an archive divided into splits of ``split_bytes``.

    Each reader starts at the first verified record boundary in its split and stops where the next reader starts, so
    every record and error is yielded exactly once across all splits. A split with no verified boundary yields nothing.
    """
    file_size = stream.seek(0, io.SEEK_END)
    offsets = range(split_index * split_bytes, file_size, split_bytes)
    boundaries = (
        (
            _find_record_boundary(stream, max_record_bytes, pos, pos + split_bytes)
            if pos
            else 0
        )
        for pos in offsets
    )
    if (start := next(boundaries, None)) is not None:
        end = next(
            (boundary for boundary in boundaries if boundary is not None), file_size
        )
        yield from read_archive(stream, max_record_bytes, start, end)


def _find_record_boundary(
    stream: BinaryIO, max_record_bytes: int, start: int, end: int
) -> int | None:
    """Find the first offset in ``[start, end)`` from which valid records span more than a block or reach EOF.

    One valid record is not enough, because a payload may be a nested archive stored verbatim in its frame. The outer
    frame's block headers interrupt any such run of nested records, which rules out these false positives.
    """
    candidate = None
    for record in read_archive(stream, max_record_bytes, start):
        if record.error:
            candidate = None
        elif candidate is None and record.offset < end:
            candidate = record.offset
        if record.offset >= (
            end if candidate is None else candidate + zstandard.BLOCKSIZE_MAX
        ):
            break
    return candidate


def _load_decompressor(stream: BinaryIO, max_bytes: int) -> zstandard.ZstdDecompressor:
    """A damaged dictionary counts as none. Whoever reads the start of the file reports it."""
    stream.seek(0)
    with suppress(CorruptRecordError, zstandard.ZstdError):
        if stream.read(4) == DICTIONARY_FRAME_MAGIC:
            return _create_decompressor(
                _read_frame(stream, DICTIONARY_FRAME_MAGIC, max_bytes)
            )
    return zstandard.ZstdDecompressor()


def _read_exact(stream: BinaryIO, count: int) -> bytes:
    data = stream.read(count)
    if len(data) < count:
        raise CorruptRecordError("the file ends inside a frame")
    return data


def _read_frame(stream: BinaryIO, magic: bytes, max_bytes: int) -> bytes:
    """Read a skippable frame's content or an entire data frame, following its block headers to find the end."""
    if SKIPPABLE_FRAME_PATTERN.fullmatch(magic):
        length = int.from_bytes(_read_exact(stream, 4), "little")
        if length > max(max_bytes, MAX_DICTIONARY_BYTES):
            raise CorruptRecordError(f"a skippable frame claims {length} bytes")
        return _read_exact(stream, length)
    if magic != DATA_FRAME_MAGIC:
        raise CorruptRecordError("no Zstandard frame starts here")
    start = stream.tell() - len(magic)
    header = magic + stream.read(_MAX_FRAME_HEADER_BYTES - len(magic))
    frame = bytearray(header[: zstandard.frame_header_size(header)])
    checksum_bytes = 4 * zstandard.get_frame_parameters(header).has_checksum
    stream.seek(start + len(frame))
    while len(frame) <= max_bytes:
        frame += _read_exact(stream, 3)
        block_header = int.from_bytes(frame[-3:], "little")
        is_last = block_header & 1
        block_type = block_header >> 1 & 3
        length = block_header >> 3
        frame += _read_exact(stream, 1 if block_type == _RLE_BLOCK_TYPE else length)
        if is_last:
            return bytes(frame + _read_exact(stream, checksum_bytes))
    raise CorruptRecordError(f"the frame holds more than {max_bytes} bytes")


def _seek_data_frame(stream: BinaryIO, start: int) -> None:
    while True:
        stream.seek(start)
        window = stream.read(_SEARCH_BYTES)
        if DATA_FRAME_MAGIC in window:
            stream.seek(start + window.index(DATA_FRAME_MAGIC))
        if DATA_FRAME_MAGIC in window or len(window) < _SEARCH_BYTES:
            return
        start += _SEARCH_BYTES - len(DATA_FRAME_MAGIC)


def _decompress(
    decompressor: zstandard.ZstdDecompressor, frame: bytes, max_bytes: int
) -> bytes:
    if zstandard.frame_content_size(frame) > max_bytes:
        raise CorruptRecordError(f"the frame holds more than {max_bytes} bytes")
    return decompressor.decompress(frame, max_output_size=max_bytes)


def _create_decompressor(dictionary: bytes) -> zstandard.ZstdDecompressor:
    if dictionary.startswith(DATA_FRAME_MAGIC):
        dictionary = _decompress(
            zstandard.ZstdDecompressor(), dictionary, MAX_DICTIONARY_BYTES
        )
    return zstandard.ZstdDecompressor(zstandard.ZstdCompressionDict(dictionary))


def _parse_record(offset: int, data: bytes) -> WarcRecord:
    raw_headers, _, rest = data.partition(BLANK_LINE)
    headers = _parse_headers(raw_headers.decode(errors="replace"))
    if not rest.endswith(BLANK_LINE):
        raise CorruptRecordError("the record does not end with a blank line")
    block = rest[: -len(BLANK_LINE)]
    if len(block) != int(headers["content-length"]):
        raise CorruptRecordError(
            f"content-length is {headers['content-length']}, but the block has {len(block)} bytes"
        )
    if "warc-block-digest" in headers:
        _verify_digest(block, headers, "warc-block-digest")
    if headers["warc-type"] == "revisit":
        return WarcRecord(
            offset,
            headers,
            payload_digest=_get_declared_sha1(headers, "warc-payload-digest"),
        )
    is_http = headers.get("content-type", "").lower().startswith("application/http")
    payload = block.partition(BLANK_LINE)[2] if is_http else block
    # A truncated or segmented record holds only part of the payload, so its declared digest cannot be verified.
    is_partial = "warc-truncated" in headers or "warc-segment-number" in headers
    digest = _verify_digest(
        payload, {} if is_partial else headers, "warc-payload-digest"
    )
    return WarcRecord(offset, headers, payload, digest)


def _parse_headers(header_text: str) -> dict[str, str]:
    """Parse headers into a dict keyed by lowercase name, unfolding lines and joining values of repeated headers."""
    version, *lines = re.sub(r"\r\n[ \t]+", " ", header_text).split("\r\n")
    if version not in SUPPORTED_VERSIONS:
        raise CorruptRecordError("the record does not start with a known WARC version")
    headers: dict[str, str] = {}
    for line in lines:
        name, colon, value = line.partition(":")
        if not name or not colon:
            raise CorruptRecordError("a header line has no name")
        name, value = name.lower(), value.strip(" \t")
        headers[name] = f"{headers[name]}, {value}" if name in headers else value
    for name, pattern in REQUIRED_HEADERS.items():
        if not pattern.fullmatch(headers.get(name, "")):
            raise CorruptRecordError(f"{name} is missing or malformed")
    return headers


def _get_declared_sha1(headers: Mapping[str, str], name: str) -> str | None:
    algorithm, _, value = headers.get(name, "").upper().partition(":")
    if algorithm != "SHA1":
        return None
    return (
        encode_base32(bytes.fromhex(value))
        if re.fullmatch("[0-9A-F]{40}", value)
        else value
    )


def _verify_digest(data: bytes, headers: Mapping[str, str], name: str) -> str:
    digest = encode_base32(hashlib.sha1(data).digest())
    if _get_declared_sha1(headers, name) not in (None, digest):
        raise CorruptRecordError(f"{name} does not match the content")
    return digest
