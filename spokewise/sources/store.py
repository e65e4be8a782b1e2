"""Versioned table storage with atomic multi-table commits.

Spark's overwrite mode deletes a table before writing its replacement, so an interrupted job leaves readers
with no data. Here every write goes to a new folder of plain Parquet or CSV files, and a small manifest,
published last, lists the folders that make up each table::

    <root>/trips/write=<id>/trip_month=2018-06-01/part-*.parquet
    <root>/_versions/0000000002.json

Files are never modified or deleted in place. A store supports one writer at a time and any number of readers.
"""

import json
import uuid
from collections.abc import Collection, Iterator
from contextlib import contextmanager
from dataclasses import asdict, dataclass
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from spokewise.session import new_work_folder
from spokewise.sources.files import HadoopFileSystem, escape_glob

# The folder name that Spark uses for null partition values.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
# The column holding the zero-based variant index when several variants of a table are written together.
VARIANT_COLUMN = "variant_no"

FORMAT_OPTIONS = {
    "parquet": {},
    # RFC 4180, with the header validated on read, NA for null, and whitespace preserved.
    "csv": {
        "header": "true",
        "enforceSchema": "false",
        "nullValue": "NA",
        "escape": '"',
        "multiLine": "true",
        "lineSep": "\n",
        "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
    },
}


@dataclass(frozen=True)
class Table:
    """A table definition: name, optional date or integer partition column, and file format."""

    name: str
    partition_by: str | None = None
    format: str = "parquet"


@dataclass(frozen=True)
class StagedWrite:
    """Files written by ``stage_variants``. They can be moved into a single store on the same file system."""

    folder: str
    schema: StructType


class Version:
    """A snapshot of a store's tables as of one commit. Later commits do not affect it.

    Partitions are named by their value, such as '2018-06-01'; an unpartitioned table has the single partition ''.
    """

    def __init__(self, spark: SparkSession, root: str, number: int, manifest: dict):
        self.spark = spark
        self.root = root
        self.number = number
        self._manifest = manifest

    @property
    def notes(self) -> dict:
        """Job metadata committed with the tables, such as the last micro-batch applied."""
        return self._manifest["notes"]

    def tables(self) -> list[Table]:
        return [
            Table(**entry["table"])
            for _, entry in sorted(self._manifest["tables"].items())
        ]

    def has(self, table: Table) -> bool:
        return table.name in self._manifest["tables"]

    def partitions(self, table: Table) -> list[str]:
        return sorted(self._entry(table)["partitions"])

    def folders(
        self, table: Table, partitions: Collection[str] | None = None
    ) -> list[str]:
        """Return the data folders of ``table``, optionally limited to the given ``partitions``."""
        partition_dirs = self._entry(table)["partitions"]
        selected = (
            partition_dirs
            if partitions is None
            else [name for name in partition_dirs if name in partitions]
        )
        return [
            f"{self.root}/{folder}"
            for name in selected
            for folder in partition_dirs[name]
        ]

    def read(
        self, table: Table, partitions: Collection[str] | None = None
    ) -> DataFrame:
        """Read ``table`` with its stored schema, optionally limited to the given ``partitions``."""
        return self._load(table, self.folders(table, partitions))

    def _entry(self, table: Table) -> dict:
        if not self.has(table):
            raise FileNotFoundError(
                f"no table {table.name!r} has been saved in {self.root}"
            )
        return self._manifest["tables"][table.name]

    def _load(self, table: Table, folders: list[str]) -> DataFrame:
        schema = StructType.fromJson(self._entry(table)["schema"])
        if not folders:
            null_cols = [
                F.lit(None).cast(field.dataType).alias(field.name) for field in schema
            ]
            return self.spark.range(0).select(*null_cols).limit(0)
        reader = self.spark.read.schema(schema).options(**FORMAT_OPTIONS[table.format])
        paths = [escape_glob(folder) for folder in folders]
        return reader.load(
            paths, table.format, basePath=f"{self.root}/{table.name}"
        ).select(*schema.names)


class Transaction(Version):
    """The next, uncommitted version. It reads its own writes, which are invisible to other readers until commit.

    Each write returns its rows read back from the new files, so downstream steps do not recompute them.
    """

    def replace(
        self,
        table: Table,
        data: DataFrame | StagedWrite,
        partitions: Collection[str] | None = None,
    ) -> DataFrame:
        """Overwrite the whole table, or only the given ``partitions``, with ``data``.

        Rows that belong to other partitions are appended to them. A ``StagedWrite`` can only replace a whole table.
        """
        return self._write(table, data, replaced=partitions)

    def append(self, table: Table, df: DataFrame) -> DataFrame:
        """Append ``df`` to the table, creating it if needed. Columns not in an existing table's schema are dropped."""
        return self._write(table, df, replaced=())

    def forget(self, table: Table) -> None:
        """Drop the table from this version if it exists, without deleting its files."""
        self._manifest["tables"].pop(table.name, None)

    def _write(
        self,
        table: Table,
        data: DataFrame | StagedWrite,
        replaced: Collection[str] | None,
    ) -> DataFrame:
        if replaced is None or not self.has(table):
            entry = {
                "table": asdict(table),
                "schema": data.schema.toNullable().jsonValue(),
                "partitions": {},
            }
        else:
            entry = self._entry(table)
            data = data.to(StructType.fromJson(entry["schema"]))

        write_dir = f"{table.name}/write=w{uuid.uuid4().hex}"
        location = f"{self.root}/{write_dir}"
        fs = HadoopFileSystem(self.spark, location)
        if not isinstance(data, StagedWrite):
            data.write.save(
                location,
                table.format,
                partitionBy=table.partition_by,
                **FORMAT_OPTIONS[table.format],
            )
        elif fs.names_in(data.folder):
            fs.move(data.folder, location)
        new_partition_dirs = _list_partition_dirs(fs, self.root, write_dir, table)

        for partition in replaced or ():
            entry["partitions"].pop(partition, None)
        for partition, path in new_partition_dirs.items():
            entry["partitions"].setdefault(partition, []).append(path)
        self._manifest["tables"][table.name] = entry
        return self._load(
            table, [f"{self.root}/{path}" for path in new_partition_dirs.values()]
        )


class Store:
    """A set of versioned tables under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")
        self._files = HadoopFileSystem(spark, self.root)
        self._log = f"{self.root}/_versions"
        manifest_names = [
            name for name in self._files.names_in(self._log) if name.endswith(".json")
        ]
        self._number = (
            int(manifest_names[-1].removesuffix(".json")) if manifest_names else 0
        )

    @classmethod
    def scratch(cls, spark: SparkSession, prefix: str) -> Self:
        """Create an empty store in the cluster's shared folder."""
        return cls(spark, new_work_folder(spark, prefix))

    def current(self) -> Version:
        """Return the latest committed version, or an empty version 0 if there are no commits yet."""
        number = self._latest_number()
        return Version(self.spark, self.root, number, self._manifest(number))

    @contextmanager
    def commit(self) -> Iterator[Transaction]:
        """Open a transaction whose writes are committed atomically if the block exits without an error."""
        number = self._latest_number()
        manifest = self._manifest(number)
        yield Transaction(self.spark, self.root, number + 1, manifest)
        staging_path = f"{self._log}/{uuid.uuid4().hex}.staged"
        self._files.publish_text(
            self._manifest_path(number + 1), json.dumps(manifest), staging_path
        )

    def compact(self) -> None:
        """Compact each partition fragmented by appends into a single folder of well-sized files."""
        with self.commit() as txn:
            for table in txn.tables():
                if fragmented := [
                    name
                    for name in txn.partitions(table)
                    if len(txn.folders(table, [name])) > 1
                ]:
                    partition_cols = [table.partition_by] if table.partition_by else []
                    txn.replace(
                        table,
                        txn.read(table, fragmented).hint("rebalance", *partition_cols),
                        fragmented,
                    )

    def unused_folders(self) -> list[str]:
        """List folders left by old versions and interrupted runs. They can be deleted while no job uses the store."""
        version = self.current()
        unused = []
        for table in version.tables():
            referenced = set(version.folders(table))
            for write_dir in self._files.names_in(f"{self.root}/{table.name}"):
                folders = _list_partition_dirs(
                    self._files, self.root, f"{table.name}/{write_dir}", table
                ).values()
                unused += [
                    path
                    for folder in folders
                    if (path := f"{self.root}/{folder}") not in referenced
                ]
        return unused

    def _latest_number(self) -> int:
        while self._files.is_file(self._manifest_path(self._number + 1)):
            self._number += 1
        return self._number

    def _manifest_path(self, number: int) -> str:
        return f"{self._log}/{number:010d}.json"

    def _manifest(self, number: int) -> dict:
        return (
            json.loads(self._files.read_text(self._manifest_path(number)))
            if number
            else {"tables": {}, "notes": {}}
        )


def stage_variants(table: Table, df: DataFrame, count: int) -> list[StagedWrite]:
    """Stage ``count`` variants of a partitioned table in the shared folder in one job, so ``df`` is computed once."""
    folder = new_work_folder(df.sparkSession, table.name)
    df.write.save(
        folder,
        table.format,
        partitionBy=[VARIANT_COLUMN, table.partition_by],
        **FORMAT_OPTIONS[table.format],
    )
    folder, schema = (
        HadoopFileSystem(df.sparkSession, folder).qualified(folder),
        df.drop(VARIANT_COLUMN).schema,
    )
    return [StagedWrite(f"{folder}/{VARIANT_COLUMN}={i}", schema) for i in range(count)]


def _list_partition_dirs(
    fs: HadoopFileSystem, root: str, write_dir: str, table: Table
) -> dict[str, str]:
    """Map each partition value under ``write_dir`` to its folder, relative to ``root``."""
    if table.partition_by is None:
        return {"": write_dir}
    return {
        name.partition("=")[2]: f"{write_dir}/{name}"
        for name in fs.names_in(f"{root}/{write_dir}")
        if "=" in name
    }


def get_partition_values(df: DataFrame, table: Table) -> list[str]:
    """Return the sorted distinct values of the table's partition column in ``df``."""
    rows = df.select(F.col(table.partition_by).cast("string")).distinct().collect()
    return sorted(value or NULL_PARTITION for (value,) in rows)
