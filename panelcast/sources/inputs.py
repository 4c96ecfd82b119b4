"""Input table loading, schema validation and fingerprinting."""

from __future__ import annotations

import re
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from panelcast.functions.aggregates import row_set_digest
from panelcast.session import run_concurrently, apply_default_settings
from panelcast.sources.files import HadoopFolder
from panelcast.sources.schemas import DOUBLE, QUARTERLY_MEASURES, SCHEMAS, SchemaError
from panelcast.sources.tables import Table


class InputTables:
    """Loads a table via `inputs[name]` and validates it against its declared schema.

    A name resolves to `<folder>/<name>` (another job's output), then to `<folder>/<name>.parquet`.
    Folders can be passed separately or as a comma-separated string and are searched in order.
    """

    def __init__(self, spark: SparkSession, *folders: str) -> None:
        self.spark = apply_default_settings(spark)
        self.folders = [
            part.rstrip("/") for folder in folders for part in str(folder).split(",")
        ]
        self._opened: dict[str, DataFrame] = {}
        self._fingerprints: dict[str, tuple] = {}

    def _source(self, name: str) -> Table | str:
        for folder in self.folders:
            if (table := Table(self.spark, f"{folder}/{name}")).manifest():
                return table
            if HadoopFolder(self.spark, folder).has(f"{name}.parquet"):
                return f"{folder}/{name}.parquet"
        raise FileNotFoundError(f"no table {name} in {', '.join(self.folders)}")

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._opened:
            source = self._source(name)
            df = (
                source.read()
                if isinstance(source, Table)
                else self.spark.read.parquet(source)
            )
            columns = validate_columns(name, df.schema)
            self._opened[name] = df if columns == df.columns else df.select(columns)
        return self._opened[name]

    def check(self, *names: str) -> None:
        """Validate the tables eagerly, so a job with bad input fails before writing anything."""
        run_concurrently(
            self.spark, *(partial(self.__getitem__, name) for name in set(names))
        )

    def fingerprint(self, *names: str) -> str:
        """Return a fingerprint that changes when a table's files are added, removed or rewritten.

        Uses only file paths, sizes and modification times, so no data is read. On a cache miss,
        all loaded tables without a cached fingerprint are processed in the same query.
        """
        if not self._fingerprints.keys() >= set(names):
            uncached_names = {*names, *self._opened} - self._fingerprints.keys()
            files_df = reduce(DataFrame.union, map(self._files, uncached_names))
            digests_df = files_df.groupBy("name").agg(
                *row_set_digest("path", "length", "modificationTime")
            )
            self._fingerprints |= dict.fromkeys(uncached_names, ())
            self._fingerprints |= {row.name: tuple(row) for row in digests_df.collect()}
        return str([self._fingerprints[name] for name in names])

    def _files(self, name: str) -> DataFrame:
        source = self._source(name)
        reader = self.spark.read.format("binaryFile").option(
            "recursiveFileLookup", True
        )
        files_df = reader.load(
            source.locations() if isinstance(source, Table) else source
        )
        return files_df.withColumn("name", lit(name))


def validate_columns(name: str, actual_schema: StructType) -> list[str]:
    """Return the declared columns in order. Raise SchemaError if any is missing or mistyped."""
    expected_types = {field.name: field.dataType for field in SCHEMAS[name]}
    for measure in QUARTERLY_MEASURES.get(name, ()):
        quarterly_columns = filter(
            re.compile(rf"{measure}_\d{{4}}q[1-4]").fullmatch, actual_schema.names
        )
        expected_types.update(
            dict.fromkeys(sorted(quarterly_columns) or [f"{measure}_<quarter>"], DOUBLE)
        )

    errors = []
    for column, expected_type in expected_types.items():
        if column not in actual_schema.names:
            errors.append(f"{column} is missing")
        elif (actual_type := actual_schema[column].dataType) != expected_type:
            errors.append(
                f"{column} is {actual_type.simpleString()}, not {expected_type.simpleString()}"
            )
    if errors:
        raise SchemaError(f"{name}: {'; '.join(errors)}")
    return list(expected_types)
