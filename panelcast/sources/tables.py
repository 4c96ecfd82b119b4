"""Versioned output tables with atomic overwrites.

Each write goes to a new version folder and commits by creating `_manifest.json` there. Readers
use the latest manifest, so a failed job leaves the previous version readable, and a job can read
the table it is overwriting. Nothing is deleted; `Table.superseded` lists the folders that a
retention policy can remove.
"""

from __future__ import annotations

import json
import re
import uuid
from collections.abc import Callable, Collection, Iterable, Mapping, Sequence
from dataclasses import asdict, dataclass, replace
from typing import Any
from urllib.parse import unquote

from pyspark.sql import (
    Column,
    DataFrame,
    DataFrameReader,
    DataFrameWriter,
    SparkSession,
)
from pyspark.sql.functions import col, lit, when
from pyspark.sql.types import StructType

from panelcast.sources.buckets import BucketSpec
from panelcast.sources.files import HadoopFolder
from panelcast.sources.scratch import new_scratch_path

# Spreadsheet-style CSV quoting: quotes inside a field are doubled. Spark defaults the second
# option to the NUL character, which would cause a NUL next to a quote to be dropped.
CSV_QUOTING = {"escape": '"', "charToEscapeQuoteEscaping": '"'}

_MANIFEST_FILE = "_manifest.json"
_VERSION_PATTERN = re.compile(r"v[0-9]{8}")
_UNPARTITIONED_KEY = ""
# Spark's folder name for a null or empty partition value.
_HIVE_DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"


@dataclass(frozen=True)
class Manifest:
    """A committed version's schema, partition folders, writer metadata (`note`) and layout."""

    version: str
    schema: dict[str, Any]
    folders: dict[str, str]
    note: dict[str, Any]
    partition_by: str | None = None
    buckets: BucketSpec | None = None

    @classmethod
    def parse(cls, text: str) -> Manifest:
        fields = json.loads(text)
        buckets = fields.pop("buckets", None)
        return cls(**fields, buckets=buckets and BucketSpec(*buckets))


class Table:
    """A versioned Parquet table stored at a path."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self._folder = HadoopFolder(spark, path)
        self.path = self._folder.path

    def manifest(self) -> Manifest | None:
        """Return the latest committed manifest, or None if no write has been committed."""
        for version in reversed(self._versions()):
            if self._folder.has(f"{version}/{_MANIFEST_FILE}"):
                return self.manifest_of(version)
        return None

    def manifest_of(self, version: str) -> Manifest:
        return Manifest.parse(self._folder.read_text(f"{version}/{_MANIFEST_FILE}"))

    def read(self, partitions: Iterable[object] | None = None) -> DataFrame:
        """Read the current version, optionally pruned to the given partition values."""
        if (manifest := self.manifest()) is None:
            raise FileNotFoundError(f"no finished table at {self.path}")
        partition_names = (
            manifest.folders if partitions is None else _to_partition_names(partitions)
        )
        return self._open(manifest, partition_names)

    def changes(
        self, old_manifest: Manifest | None, new_manifest: Manifest
    ) -> DataFrame:
        """Return the changelog between two versions: `sign` is 1 for inserts and -1 for deletes.

        Only partitions that changed between the versions are read. If `old_manifest` is None,
        every row is an insert.
        """
        old_folders = old_manifest.folders if old_manifest else {}
        changed_partitions = {
            value for value, _ in old_folders.items() ^ new_manifest.folders.items()
        }
        inserted_df = self._open(new_manifest, changed_partitions).withColumn(
            "sign", lit(1)
        )
        if old_manifest is None:
            return inserted_df
        deleted_df = self._open(old_manifest, changed_partitions).withColumn(
            "sign", lit(-1)
        )
        return inserted_df.unionByName(deleted_df, allowMissingColumns=True)

    def create_if_missing(self, schema: StructType) -> None:
        """Create an empty table if no committed version exists."""
        if self.manifest() is None:
            self._publish(Manifest(self._next_version(), schema.jsonValue(), {}, {}))

    def write(
        self,
        df: DataFrame,
        partition_by: str | None = None,
        note: Mapping[str, Any] | None = None,
        count_rows: bool = False,
        buckets: BucketSpec | None = None,
    ) -> DataFrame:
        """Overwrite the table and read it back. `count_rows` adds a `rows` count to the note."""
        staged_manifest = self._write_version(df, partition_by, buckets)
        written_df = self._open(staged_manifest, staged_manifest.folders)
        stats = {"rows": written_df.count()} if count_rows else {}
        self._publish(replace(staged_manifest, note={**(note or {}), **stats}))
        return written_df

    def write_accepted(
        self, df: DataFrame, is_accepted: Column, columns: Sequence[str]
    ) -> tuple[DataFrame, DataFrame]:
        """Overwrite the table with `columns` of the accepted rows; return (accepted, rejected).

        The input is computed and written once. Rejected rows keep all their columns and are stored
        in a sibling folder of the accepted rows.
        """
        flagged_df = df.withColumn(
            "verdict", when(is_accepted, "accepted").otherwise("refused")
        )
        staged_manifest = self._write_version(flagged_df, "verdict", None)
        folder = staged_manifest.folders.get("accepted")
        schema = df.select(*columns).schema.jsonValue()
        accepted_manifest = Manifest(
            staged_manifest.version,
            schema,
            {_UNPARTITIONED_KEY: folder} if folder else {},
            {},
        )
        self._publish(accepted_manifest)
        rejected_df = self._open(staged_manifest, ["refused"]).drop("verdict")
        return self._open(accepted_manifest, accepted_manifest.folders), rejected_df

    def replace_partitions(
        self,
        df: DataFrame,
        partition_by: str,
        note: Mapping[str, Any] | None = None,
        also: Iterable[object] = (),
    ) -> None:
        """Overwrite the partitions present in `df` or listed in `also`; others keep their files."""
        old_manifest = self.manifest()
        replaced_partitions = _to_partition_names(also)
        staged_manifest = self._write_version(
            df, partition_by, old_manifest and old_manifest.buckets
        )
        retained_folders = {
            value: folder
            for value, folder in (old_manifest.folders.items() if old_manifest else ())
            if value not in replaced_partitions
        }
        self._publish(
            replace(
                staged_manifest,
                folders={**retained_folders, **staged_manifest.folders},
                note=dict(note or {}),
            )
        )

    def update(
        self,
        partition_by: str,
        partitions: Collection[object],
        transform: Callable[[DataFrame], DataFrame],
        note: Mapping[str, Any] | None = None,
        is_clustered: bool = False,
    ) -> None:
        """Rewrite the given partitions with `transform`, without reading or writing any others.

        A table not yet partitioned by `partition_by` gets a one-time full rewrite. Set
        `is_clustered` to skip the pre-write shuffle if each task already holds few partitions.
        """
        old_manifest = self.manifest()
        is_partitioned = old_manifest.partition_by == partition_by
        df = transform(self.read(partitions if is_partitioned else None))
        if not is_clustered:
            df = cluster_for_write(df, partition_by)
        if is_partitioned:
            self.replace_partitions(df, partition_by, note, also=partitions)
        else:
            self.write(df, partition_by, note, buckets=old_manifest.buckets)

    def locations(self) -> list[str]:
        """Return the paths of the current version's data folders."""
        manifest = self.manifest()
        return (
            [self._folder / name for name in manifest.folders.values()]
            if manifest
            else []
        )

    def superseded(self) -> list[str]:
        """Return the paths of older versions that the current manifest does not reference."""
        if (manifest := self.manifest()) is None:
            return []
        referenced_versions = {
            folder.split("/")[0] for folder in manifest.folders.values()
        }
        older_versions = (
            version for version in self._versions() if version < manifest.version
        )
        return [
            self._folder / version
            for version in older_versions
            if version not in referenced_versions
        ]

    def _save(self, writer: DataFrameWriter, path: str) -> None:
        writer.parquet(path)

    def _load(self, reader: DataFrameReader, paths: list[str]) -> DataFrame:
        return reader.parquet(*paths)

    def _versions(self) -> list[str]:
        return [
            name for name in self._folder.entries() if _VERSION_PATTERN.fullmatch(name)
        ]

    def _next_version(self) -> str:
        latest = max((int(version[1:]) for version in self._versions()), default=0)
        return f"v{latest + 1:08}"

    def _write_version(
        self, df: DataFrame, partition_by: str | None, buckets: BucketSpec | None
    ) -> Manifest:
        version = self._next_version()
        output_df = buckets.deal(df) if buckets else df
        if partition_by is None:
            writer = output_df.write
        else:
            # Partition by a copy of the column so that the data files keep the full schema.
            partition_column = f"by_{partition_by}"
            writer = output_df.withColumn(
                partition_column, col(partition_by)
            ).write.partitionBy(partition_column)
        if buckets:
            buckets.save(self.spark, writer, f"{self._folder.absolute}/{version}")
        else:
            self._save(writer, self._folder / version)
        folders = (
            self._partition_folders(version)
            if partition_by
            else {_UNPARTITIONED_KEY: version}
        )
        return Manifest(
            version, df.schema.jsonValue(), folders, {}, partition_by, buckets
        )

    def _partition_folders(self, version: str) -> dict[str, str]:
        names = self._folder.entries(version)
        return {unquote(name.partition("=")[2]): f"{version}/{name}" for name in names}

    def _publish(self, manifest: Manifest) -> None:
        self._folder.create_text(
            f"{manifest.version}/{_MANIFEST_FILE}", json.dumps(asdict(manifest))
        )

    def _open(self, manifest: Manifest, partitions: Collection[str]) -> DataFrame:
        schema = StructType.fromJson(manifest.schema)
        folders = [
            folder for value, folder in manifest.folders.items() if value in partitions
        ]
        if not folders:
            return self.spark.createDataFrame([], schema).limit(0)
        if manifest.buckets:
            return manifest.buckets.open(
                self.spark, schema, self._folder.absolute, folders
            )
        return self._load(
            self.spark.read.schema(schema), [self._folder / name for name in folders]
        )


class CsvTable(Table):
    """A versioned table stored losslessly as UTF-8 CSV files with headers.

    Nulls are written as empty fields and empty strings as `""`. Whitespace is preserved.
    """

    def _save(self, writer: DataFrameWriter, path: str) -> None:
        writer.options(**CSV_QUOTING).csv(
            path,
            header=True,
            ignoreLeadingWhiteSpace=False,
            ignoreTrailingWhiteSpace=False,
        )

    def _load(self, reader: DataFrameReader, paths: list[str]) -> DataFrame:
        return read_lossless_csv(reader.option("lineSep", "\n"), paths)


def read_lossless_csv(reader: DataFrameReader, paths: list[str]) -> DataFrame:
    """Read CSV files with headers, where nulls are empty fields and empty strings are quoted."""
    # Spark distinguishes unquoted from quoted empty fields only if nullValue is non-empty.
    null_sentinel = uuid.uuid4().hex
    return reader.options(**CSV_QUOTING).csv(
        paths, header=True, multiLine=True, nullValue=null_sentinel
    )


def cluster_for_write(df: DataFrame, column: str) -> DataFrame:
    """Rebalance for a partitioned write, giving few files per value but splitting skewed ones."""
    return df.hint("rebalance", column)


def collect_distinct_periods(df: DataFrame, column: str) -> list[object]:
    """Collect a period column's distinct values. Cardinality stays low regardless of row count."""
    return [period for (period,) in df.select(column).distinct().collect()]


def _to_partition_names(values: Iterable[object]) -> set[str]:
    return {
        _HIVE_DEFAULT_PARTITION if value in (None, "") else str(value)
        for value in values
    }


class OutputTables:
    """A job's output tables, stored under `folder` or, by default, a new scratch path."""

    def __init__(self, spark: SparkSession, folder: str | None = None) -> None:
        self.spark = spark
        self.folder = (
            str(folder).rstrip("/") if folder else new_scratch_path(spark, "outputs")
        )

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}"

    def __getitem__(self, name: str) -> Table:
        return Table(self.spark, self.path(name))

    def csv(self, name: str) -> CsvTable:
        return CsvTable(self.spark, self.path(name))
