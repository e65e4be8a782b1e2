"""Test WARC I/O with exact round trips, hand-built archives and deliberately corrupted files."""

import base64
import hashlib
import io
import random
from pathlib import Path

import pytest
import zstandard
from pyspark.sql import functions as F

from spokewise.llm import warc
from spokewise.llm.warc_format import (
    DICTIONARY_FRAME_MAGIC,
    read_archive,
    read_split,
    start_archive,
)
from tests.building import values
from tests.llm.corpus import generate_text

PAGES_SCHEMA = "page_id long, url string, html string"


def make_warc_record(block: bytes = b"hello", **overrides: object) -> bytes:
    headers = {
        "WARC-Type": "resource",
        "WARC-Record-ID": "<urn:x>",
        "WARC-Date": "2020-01-02T03:04:05Z",
    }
    headers |= {"Content-Length": len(block)} | {
        name.replace("_", "-"): value for name, value in overrides.items()
    }
    header_lines = "".join(
        f"{name}: {value}\r\n" for name, value in headers.items() if value is not None
    )
    return f"WARC/1.0\r\n{header_lines}\r\n".encode() + block + b"\r\n\r\n"


def frame(data: bytes, **options) -> bytes:
    return zstandard.ZstdCompressor(write_checksum=True, **options).compress(data)


def make_skippable_frame(magic: bytes, content: bytes) -> bytes:
    return magic + len(content).to_bytes(4, "little") + content


def read(*frames: bytes) -> list:
    return [
        record.error or record.payload
        for record in read_archive(io.BytesIO(b"".join(frames)), 1 << 20)
    ]


def test_pages_round_trip_exactly_with_dictionary_compression(spark, tmp_path):
    folder = f"{tmp_path}/crawl 100%"
    pages = [
        (
            n,
            f"https://example.org/{n}",
            f"<p>{generate_text(n, 300)}\r\n\r\nWARC/1.1</p>",
        )
        for n in range(400)
    ]
    assert (
        warc.write_pages(
            spark.createDataFrame(pages, PAGES_SCHEMA).coalesce(1),
            folder,
            file_bytes=100_000,
        )
        == 400
    )
    files = sorted(Path(folder).iterdir())
    assert len(files) > 1
    assert files[0].read_bytes().startswith(DICTIONARY_FRAME_MAGIC)
    records = warc.read_records(spark, folder).collect()
    actual = [
        (
            int(row.headers["page-id"]),
            row.headers["warc-target-uri"],
            row.payload.decode(),
        )
        for row in records
    ]
    assert sorted(actual) == pages
    assert all(
        row.payload_digest
        == base64.b32encode(hashlib.sha1(row.payload).digest()).decode()
        for row in records
    )


def test_deduplicates_payloads_and_preserves_edge_case_rows(spark, tmp_path):
    long_text = generate_text("long", 100_000)
    rows = [
        (1, "http://a", "same"),
        (9, "http://b\r\nWARC-Type: forged", "same"),
        (None, None, "same"),
        (2, "", None),
        (3, "http://c", ""),
        *[(4, "http://d", long_text)] * 2,
    ]
    pages_df = spark.createDataFrame(rows, PAGES_SCHEMA).withColumns(
        {name: F.lit("own") for name in ("digest", "payload")}
    )
    warc.write_pages(pages_df, f"file://{tmp_path}/out")
    records_df = warc.read_records(spark, f"{tmp_path}/out")
    assert values(records_df.filter("payload_bytes = 4"), "payload") == [b"same"]
    assert values(
        warc.index_pages(records_df),
        "page_id",
        "payload_bytes",
        "record_type",
        "refers_to",
        "error",
    ) == [
        (None, 4, "revisit", 9, None),
        (1, 4, "revisit", 9, None),
        (2, 0, "revisit", 3, None),
        (3, 0, "response", None, None),
        *[(4, len(long_text.encode()), "response", None, None)] * 2,
        (9, 4, "response", None, None),
    ]
    with pytest.raises(FileExistsError):
        warc.write_pages(pages_df, f"{tmp_path}/out")


def test_handles_empty_input(spark, tmp_path):
    assert (
        warc.write_pages(spark.createDataFrame([], PAGES_SCHEMA), f"{tmp_path}/out")
        == 0
    )
    assert warc.index_pages(warc.read_records(spark, f"{tmp_path}/out")).collect() == []


@pytest.mark.parametrize("stored", [bytes, frame], ids=["plain", "compressed"])
def test_loads_dictionary_and_ignores_other_skippable_frames(stored):
    dictionary = zstandard.train_dictionary(
        2048,
        [make_warc_record(generate_text(n, 50).encode()) for n in range(200)],
        k=64,
        d=8,
    )
    record_frame = frame(make_warc_record(), dict_data=dictionary)
    dictionary_frame = make_skippable_frame(
        DICTIONARY_FRAME_MAGIC, stored(dictionary.as_bytes())
    )
    assert read(
        dictionary_frame,
        record_frame,
        make_skippable_frame(b"\x50\x2a\x4d\x18", b"index"),
        record_frame,
    ) == [b"hello", b"hello"]
    assert "ictionary" in read(record_frame)[0]


def test_reads_all_block_types_from_frames_without_content_size():
    blocks = [b"", b"a" * 400_000, random.Random(0).randbytes(300_000)]
    assert (
        read(
            *[
                frame(make_warc_record(block), write_content_size=False)
                for block in blocks
            ]
        )
        == blocks
    )


@pytest.mark.parametrize(
    ("damaged", "complaint"),
    [
        (frame(make_warc_record(Content_Length=4)), "block has 5 bytes"),
        (
            frame(make_warc_record(Content_Length="five")),
            "content-length is missing or malformed",
        ),
        (frame(make_warc_record(WARC_Date=None)), "warc-date is missing"),
        (
            frame(make_warc_record(WARC_Block_Digest="sha1:" + "A" * 32)),
            "warc-block-digest does not match",
        ),
        (
            frame(make_warc_record(WARC_Payload_Digest="sha1:" + "0" * 40)),
            "warc-payload-digest does not match",
        ),
        (frame(make_warc_record()[:-2]), "blank line"),
        (frame(make_warc_record() * 2), "block has"),
        (frame(b"HTTP/1.1" + make_warc_record()[8:]), "WARC version"),
        (frame(make_warc_record(bytes(2 << 20))), "more than"),
        (frame(make_warc_record())[:-1] + b"?", "checksum"),
        (frame(make_warc_record())[:30], ""),
        (b"noise" * 30_000, "no Zstandard frame"),
    ],
    ids=lambda value: value if isinstance(value, str) else "",
)
def test_reports_corruption_without_losing_adjacent_records(damaged, complaint):
    before, error, after = read(
        frame(make_warc_record(b"before")), damaged, frame(make_warc_record(b"after"))
    )
    assert (before, after) == (b"before", b"after")
    assert complaint in error


def test_truncated_file_yields_error_row(spark, tmp_path):
    (tmp_path / "cut.warc.zst").write_bytes((frame(make_warc_record()) * 2)[:-9])
    assert values(
        warc.read_records(spark, str(tmp_path)), "offset", "payload_bytes", "error"
    ) == [
        (0, 5, None),
        (len(frame(make_warc_record())), None, "the file ends inside a frame"),
    ]


def make_archive(seed: str, count: int) -> bytes:
    records = [
        make_warc_record(generate_text(f"{seed} {n}", 400).encode())
        for n in range(count)
    ]
    dictionary_frame, compressor = start_archive(records, 3)
    return dictionary_frame + b"".join(map(compressor.compress, records))


def make_incompressible_frames(seed: int, count: int) -> bytes:
    rng = random.Random(seed)
    return b"".join(
        frame(make_warc_record(rng.randbytes(20_000))) for _ in range(count)
    )


def with_an_archive_as_payload() -> bytes:
    outer_frame = frame(make_warc_record(make_incompressible_frames(1, 30)))
    assert any(
        record.payload
        for record in read_archive(io.BytesIO(outer_frame), 1 << 20, start=1)
    )
    return (
        make_incompressible_frames(0, 10)
        + outer_frame
        + make_incompressible_frames(2, 10)
        + outer_frame
    )


@pytest.mark.parametrize(
    "build",
    [
        with_an_archive_as_payload,
        lambda: make_archive("one", 400) + make_archive("other", 400),
        lambda: make_incompressible_frames(0, 12)[:-7]
        + make_incompressible_frames(1, 3)
        + b"noise" * 30_000
        + make_incompressible_frames(2, 20)[:-7],
        lambda: make_archive("one", 400).replace(
            b"\x28\xb5\x2f\xfd", b"\x28\xb5\x2f\xfd?", 1
        ),
    ],
    ids=["nested archive", "two dictionaries", "damaged frames", "damaged dictionary"],
)
@pytest.mark.parametrize("split_bytes", [9_001, 150_000])
def test_split_reads_match_sequential_read(build, split_bytes):
    data = build()
    splits = range(len(data) // split_bytes + 1)
    records = [
        record
        for split in splits
        for record in read_split(io.BytesIO(data), 1 << 20, split, split_bytes)
    ]
    assert records == list(read_archive(io.BytesIO(data), 1 << 20))


def test_large_file_is_read_across_partitions(spark, tmp_path):
    (tmp_path / "large.warc.zst").write_bytes(make_archive("large", 600))
    (tmp_path / "empty.warc.zst").touch()
    records_df = warc.read_records(spark, str(tmp_path), split_bytes=80_000).withColumn(
        "task", F.spark_partition_id()
    )
    _, payloads, partition_ids = zip(*values(records_df, "offset", "payload", "task"))
    assert list(payloads) == [
        generate_text(f"large {n}", 400).encode() for n in range(600)
    ]
    assert max(map(partition_ids.count, set(partition_ids))) < 200
