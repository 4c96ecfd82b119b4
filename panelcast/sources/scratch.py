"""Intermediate results, kept in the shared folder that `spark.checkpoint.dir` names."""

from __future__ import annotations

import atexit
import functools
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from panelcast.sources.files import HadoopFolder

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_RUN_NAME = f"panelcast-{uuid.uuid4().hex}"
_CATALOG_PREFIX = _RUN_NAME.replace("-", "_")


def shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors. It must be configured except in local mode."""
    context = spark.sparkContext
    if (
        checkpoint_dir := spark.conf.get(CHECKPOINT_SETTING, None)
        or context.getCheckpointDir()
    ):
        return checkpoint_dir.rstrip("/")
    if not context.master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors share"
        )
    return _get_local_temp_folder()


@functools.cache
def _get_local_temp_folder() -> str:
    folder = tempfile.TemporaryDirectory(
        prefix="panelcast-", ignore_cleanup_errors=True
    )
    atexit.register(folder.cleanup)
    return Path(folder.name).as_uri()


class _RunFolder(HadoopFolder):
    """The scratch folder owned exclusively by this process. Nothing outside it is deleted."""

    def __init__(self, spark: SparkSession) -> None:
        super().__init__(spark, f"{shared_folder(spark)}/{_RUN_NAME}")

    def remove(self, subpath: str = "") -> None:
        self._fs.delete(self._make_path(self / subpath), True)


def _make_unique_name(label: str) -> str:
    return f"{label}-{uuid.uuid4().hex}"


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique scratch path without creating the folder."""
    return _RunFolder(spark) / _make_unique_name(label)


@contextmanager
def temporary_folder(spark: SparkSession, label: str) -> Iterator[str]:
    """Yield a unique path like `new_scratch_path`, and delete the folder on exit."""
    run_folder = _RunFolder(spark)
    name = _make_unique_name(label)
    try:
        yield run_folder / name
    finally:
        run_folder.remove(name)


def new_catalog_name() -> str:
    """Return a unique name for an external table in the session catalog."""
    return f"{_CATALOG_PREFIX}_{uuid.uuid4().hex}"


def cleanup_scratch(spark: SparkSession) -> None:
    """Delete this process's scratch data and catalog tables, invalidating DataFrames on them."""
    for table in spark.sql(f"SHOW TABLES LIKE '{_CATALOG_PREFIX}*'").collect():
        spark.sql(f"DROP TABLE {table.tableName}")
    _RunFolder(spark).remove()


def materialize(rows: DataFrame, label: str) -> DataFrame:
    """Write `rows` to a scratch table and return a DataFrame that reads from it.

    This truncates the lineage, survives executor loss and keeps floating-point sums stable for
    later comparison. Unlike a checkpoint, the table also gives Spark accurate size statistics, so
    a join broadcasts it only if it is below the broadcast threshold and shuffles it otherwise.
    """
    return stored_at(new_scratch_path(rows.sparkSession, label), rows)


def stored_at(path: str, rows: DataFrame) -> DataFrame:
    """Write `rows` as Parquet to `path`, which must not exist yet, and read them back."""
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
