"""Read CSV files into a table of raw records, each tagged with its file's header.

Spark's CSV reader splits the files into records in parallel, with one scan per distinct header. A file whose quoted
fields may contain line breaks is read by a single task; files declared single-line are splittable as usual.
"""

import csv
from collections import defaultdict
from collections.abc import Collection, Iterable
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spokewise.operators.reshape import union_by_name
from spokewise.sources import schemas
from spokewise.sources.csv_records import RECORD_SCHEMA
from spokewise.sources.files import escape_glob

# RFC 4180. An explicit line separator makes Spark preserve line endings inside quotes, and whitespace trimming
# removes the trailing carriage return from each record.
READER_OPTIONS = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": True,
    "ignoreTrailingWhiteSpace": True,
    "columnNameOfCorruptRecord": "misshapen",
}


def read_records(
    spark: SparkSession,
    paths: Iterable[tuple[str, str]],
    single_line: Collection[str] = (),
) -> DataFrame:
    """Read CSV files as ``RECORD_SCHEMA`` rows. Each item in ``paths`` pairs a kind with a file, folder or glob.

    ``single_line`` lists the kinds whose records never span lines. Blank lines are skipped. A record whose field count
    differs from its header's keeps its raw text; all others are re-serialized with minimal quoting.
    """
    dfs = [
        _read_files_with_header(
            spark, files, header_line, kind not in single_line
        ).withColumn("kind", F.lit(kind))
        for kind, path in paths
        for header_line, files in _group_files_by_header(spark, path).items()
    ]
    if not dfs:
        return spark.createDataFrame([], schemas.to_ddl(RECORD_SCHEMA))
    # IDs are derived from each record's position in its scan, so they are stable across task retries.
    dfs_with_ids = [
        df.withColumn("record_id", F.col("place") * len(dfs) + i)
        for i, df in enumerate(dfs)
    ]
    return union_by_name(*dfs_with_ids).select(*RECORD_SCHEMA)


def read_header_lines(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Return the ``file_path`` and ``header_line`` (first non-blank line) of each file at ``paths``."""
    lines = spark.read.text(paths).select(
        "_metadata.*", "value", F.monotonically_increasing_id().alias("line")
    )
    first_block_lines = lines.filter(
        (F.col("file_block_start") == 0) & (F.trim("value") != "")
    )
    return first_block_lines.groupBy("file_path").agg(
        F.min_by("value", "line").alias("header_line")
    )


def _group_files_by_header(spark: SparkSession, path: str) -> dict[str, list[str]]:
    """Group the files at ``path`` by header. Holds one entry per file on the driver, like Spark's own file listing."""
    files_by_header = defaultdict(list)
    for file_path, header_line in sorted(read_header_lines(spark, path).collect()):
        files_by_header[header_line].append(escape_glob(unquote(file_path)))
    return files_by_header


def _read_files_with_header(
    spark: SparkSession, files: list[str], header_line: str, multi_line: bool
) -> DataFrame:
    (header_names,) = csv.reader([header_line], skipinitialspace=True)
    fields = [f"field_{i}" for i in range(len(header_names))]
    reader = spark.read.schema(
        schemas.to_ddl(dict.fromkeys([*fields, "misshapen"], "string"))
    )
    record_text = F.coalesce(
        F.btrim("misshapen", F.lit("\r\n")),
        F.concat_ws(",", *map(_quote_if_needed, fields)),
    )
    return (
        reader.options(multiLine=multi_line, **READER_OPTIONS)
        .csv(files)
        .select(
            F.monotonically_increasing_id().alias("place"),
            "_metadata.file_name",
            F.lit(header_line).alias("header_line"),
            record_text.alias("record_text"),
        )
        .filter(F.col("record_text") != "")
    )


def _quote_if_needed(field: str) -> Column:
    quote = F.lit('"')
    value = F.coalesce(field, F.lit(""))
    quoted = F.concat(quote, F.replace(value, quote, F.lit('""')), quote)
    return F.when(value.rlike('[",\r\n]'), quoted).otherwise(value)
