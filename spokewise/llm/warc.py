"""Read and write Zstandard-compressed web archives (``.warc.zst``).

Tasks stream files through PyArrow file systems (local, HDFS, S3 and so on), so memory usage depends on the largest
record rather than the archive size. Each record has its own frame, which makes large files splittable across tasks.
"""

import io
import itertools
import math
import re
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from spokewise.llm.columns import null_to_empty, integer_divide
from spokewise.llm.warc_format import (
    BLANK_LINE,
    encode_base32,
    format_record,
    read_split,
    start_archive,
)
from spokewise.session import stash
from spokewise.sources.files import HadoopFileSystem

TARGET_FILE_BYTES = 256 << 20
SPLIT_BYTES = 64 << 20
MAX_RECORD_BYTES = 1 << 30
COMPRESSION_LEVEL = 3
# Standard WARC profile for a revisit whose payload is identical to that of an earlier record.
IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)

_BATCH_BYTES = 4 << 20
_BATCH_RECORDS = 1_000
_DICTIONARY_TRAINING_BYTES = 1 << 20
_URI_SAFE_CHARACTERS = "%/:?#[]@!$&'()*+,;="
_RECORD_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        "offset": pa.int64(),
        "headers": pa.map_(pa.string(), pa.string()),
        "payload": pa.binary(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "error": pa.string(),
    }
)


def read_records(
    spark: SparkSession,
    location: str,
    payloads: bool = True,
    max_record_bytes: int = MAX_RECORD_BYTES,
    split_bytes: int = SPLIT_BYTES,
) -> DataFrame:
    """Read the ``*.warc.zst`` files at ``location`` into one row per record. An empty directory yields no rows.

    The columns are ``file``, ``offset`` (of the frame), ``headers`` (keyed by lowercase name), ``payload`` (the raw
    HTTP body; null if ``payloads`` is false), ``payload_bytes``, ``payload_digest`` (Base32 SHA-1) and ``error``.
    Revisit records have no payload, only their declared digest. A record that exceeds ``max_record_bytes`` or has an
    invalid checksum, header, length or digest yields a row with an ``error`` and no content, and reading continues.

    Each task reads about ``split_bytes`` of input. The split size does not affect the result.
    """
    if split_bytes < 1:
        raise ValueError("split_bytes must be at least 1")

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, buffered_bytes = [], 0
        for file, split in (
            (row["path"], row["split"])
            for batch in batches
            for row in batch.to_pylist()
        ):
            filesystem, path = _resolve_location(file)
            with io.BufferedReader(
                filesystem.open_input_file(path), _BATCH_BYTES
            ) as stream:
                for record in read_split(stream, max_record_bytes, split, split_bytes):
                    size = None if record.payload is None else len(record.payload)
                    payload = record.payload if payloads else None
                    rows.append(
                        record._asdict()
                        | {"file": file, "payload": payload, "payload_bytes": size}
                    )
                    buffered_bytes += len(payload or b"")
                    if buffered_bytes >= _BATCH_BYTES or len(rows) >= _BATCH_RECORDS:
                        yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)
                        rows, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)

    reader = spark.read.format("binaryFile").options(
        pathGlobFilter="*.warc.zst", recursiveFileLookup=True
    )
    files = reader.load(location).select("path", "length").where(F.col("length") > 0)
    total_bytes = files.agg(F.sum("length")).first()[0] or 0
    num_tasks = max(
        spark.sparkContext.defaultParallelism, math.ceil(total_bytes / split_bytes)
    )
    splits = files.withColumn(
        "split",
        F.explode(
            F.sequence(F.lit(0), integer_divide(F.col("length") - 1, split_bytes))
        ),
    )
    return splits.repartitionByRange(num_tasks, "path", "split").mapInArrow(
        read_partition, from_arrow_schema(_RECORD_SCHEMA)
    )


def index_pages(records: DataFrame) -> DataFrame:
    """Return one row per response, revisit or corrupt record, resolving each revisit to its original response.

    The columns are ``page_id``, ``payload_bytes``, ``payload_digest``, ``record_type``, ``refers_to`` (the response's
    page ID), ``url`` and ``error``. ``payload_bytes`` is null for a revisit whose response is not in ``records``.
    """
    headers = F.col("headers")
    is_revisit = F.col("record_type") == "revisit"
    captures = stash(
        records.withColumn("record_type", headers["warc-type"])
        .where(
            F.col("record_type").isin("response", "revisit")
            | F.col("error").isNotNull()
        )
        .select(
            headers["page-id"].try_cast("long").alias("page_id"),
            headers["warc-target-uri"].alias("url"),
            F.when(is_revisit, headers["warc-refers-to"])
            .otherwise(headers["warc-record-id"])
            .alias("response"),
            *("payload_bytes", "payload_digest", "record_type", "error"),
        )
    )
    responses = (
        captures.where(~is_revisit)
        .groupBy("response")
        .agg(
            F.max("page_id").alias("response_page"),
            F.max("payload_bytes").alias("response_bytes"),
        )
    )
    # Rebalance to separate the join from the aggregation, so that a skewed key (a response with many revisits) can be
    # split across tasks.
    return captures.join(responses.hint("rebalance"), "response", "left").select(
        "page_id",
        F.coalesce("payload_bytes", "response_bytes").alias("payload_bytes"),
        "payload_digest",
        "record_type",
        F.when(is_revisit, F.col("response_page")).alias("refers_to"),
        "url",
        "error",
    )


def write_pages(
    pages: DataFrame,
    output_dir: str,
    captured_at: datetime | None = None,
    file_bytes: int = TARGET_FILE_BYTES,
) -> int:
    """Write one record per (``page_id``, ``url``, ``html``) row to a new or empty directory and return the count.

    Payloads are deduplicated: among pages with identical HTML, the one with the highest ID is stored as a response and
    the rest as revisits. Null HTML becomes an empty payload, a null URL becomes ``about:blank`` and a null ID sorts
    lowest. Duplicate rows produce duplicate records, extra columns are ignored, and empty input writes no files.

    Each file is committed by renaming it once complete. File names are deterministic, so a retried task reuses them.
    """
    hadoop_fs = HadoopFileSystem(pages.sparkSession, output_dir)
    if hadoop_fs.names_in(output_dir):
        raise FileExistsError(f"{output_dir} is not empty")
    output_dir = hadoop_fs.qualified(output_dir)
    filesystem, path = _resolve_location(output_dir)
    filesystem.create_dir(path)
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = (
            batch[offset : offset + 100]
            for batch in batches
            for offset in range(0, len(batch), 100)
        )
        records = (
            _format_page_record(date, **page)
            for chunk in chunks
            for page in chunk.to_pylist()
        )
        for file_index, first_record in enumerate(records):
            filename = (
                f"part-{TaskContext.get().partitionId():06d}-{file_index:04d}.warc.zst"
            )
            yield pa.record_batch(
                {
                    "records": [
                        _write_file(
                            output_dir, filename, first_record, records, file_bytes
                        )
                    ]
                }
            )

    payload = null_to_empty("html").cast("binary")
    hashed_pages = pages.select(
        "page_id", "url", payload.alias("payload"), F.sha1(payload).alias("digest")
    )
    duplicate_digests = (
        hashed_pages.groupBy("digest")
        .agg(F.max("page_id").alias("response_page"), F.count("*").alias("pages"))
        .where(F.col("pages") > 1)
    )
    refers_to = F.when(
        ~F.col("page_id").eqNullSafe(F.col("response_page")), F.col("response_page")
    )
    stored_payload = F.when(refers_to.isNull(), F.col("payload"))
    record_counts = (
        hashed_pages.join(stash(duplicate_digests), "digest", "left")
        .select(
            "page_id",
            "url",
            "digest",
            stored_payload.alias("payload"),
            refers_to.alias("refers_to"),
        )
        .sortWithinPartitions("page_id", "digest", "url")
        .mapInArrow(write_partition, "records long")
    )
    return record_counts.agg(F.sum("records")).first()[0] or 0


def _resolve_location(location: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Spark-style location (Hadoop scheme, no percent-encoding) to a PyArrow file system and path."""
    return fs.FileSystem.from_uri(
        quote(re.sub("^s3[an]:", "s3:", location), safe=":/@")
    )


def _format_page_record(
    date: str,
    page_id: int | None,
    url: str | None,
    digest: str,
    payload: bytes | None,
    refers_to: int | None,
) -> bytes:
    def make_record_id(page: int | None) -> str:
        return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{page}:{digest}:{date}').urn}>"

    headers = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": make_record_id(page_id),
        "WARC-Date": date,
        "WARC-Target-URI": quote(url or "about:blank", safe=_URI_SAFE_CHARACTERS),
        "WARC-Payload-Digest": f"sha1:{encode_base32(bytes.fromhex(digest))}",
        "Page-ID": page_id,
        "Content-Type": "application/http;msgtype=response",
    }
    if refers_to is not None:
        headers |= {
            "WARC-Profile": IDENTICAL_PAYLOAD_PROFILE,
            "WARC-Refers-To": make_record_id(refers_to),
        }
    http_header = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8"
    return format_record(headers, http_header + BLANK_LINE + (payload or b""))


def _write_file(
    output_dir: str,
    filename: str,
    first_record: bytes,
    records: Iterator[bytes],
    file_bytes: int,
) -> int:
    """Write ``first_record``, then ``records`` until the file reaches ``file_bytes``. Return the number written."""
    samples = [first_record]
    sample_bytes = len(first_record)
    while sample_bytes < min(_DICTIONARY_TRAINING_BYTES, file_bytes) and (
        record := next(records, None)
    ):
        samples.append(record)
        sample_bytes += len(record)
    dictionary_frame, compressor = start_archive(samples, COMPRESSION_LEVEL)

    filesystem, path = _resolve_location(output_dir)
    temp_path = f"{path}/.{filename}.{uuid.uuid4().hex}"
    with filesystem.open_output_stream(
        temp_path, compression=None, buffer_size=_BATCH_BYTES
    ) as stream:
        bytes_written = stream.write(dictionary_frame)
        for count, record in enumerate(itertools.chain(samples, records), start=1):
            bytes_written += stream.write(compressor.compress(record))
            if bytes_written >= file_bytes and count >= len(samples):
                break
    filesystem.move(temp_path, f"{path}/{filename}")
    return count
