"""Bucketed tables, which can be grouped by their bucket key without a shuffle.

Spark only uses bucketing for tables registered in its catalog. The files are owned by a `Table`,
so they are registered as external tables, which can be dropped without deleting any data.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.types import StructType

from panelcast.sources.scratch import new_catalog_name

# A single task aggregates and sorts a whole bucket, so each bucket should fit in memory.
ROWS_PER_BUCKET = 750_000


class BucketSpec(NamedTuple):
    """A layout of `count` buckets hashed on `key`, with each file sorted by `key` and `order`."""

    key: str
    order: Sequence[str]
    count: int

    def deal(self, rows: DataFrame) -> DataFrame:
        """Repartition to one task per bucket. Spark skips the shuffle if already partitioned."""
        return rows.repartition(self.count, self.key)

    def save(self, spark: SparkSession, writer: DataFrameWriter, path: str) -> None:
        bucketed_writer = writer.bucketBy(self.count, self.key).sortBy(
            self.key, *self.order
        )
        bucketed_writer.saveAsTable(
            table_name := new_catalog_name(), "parquet", path=path
        )
        spark.sql(f"DROP TABLE {table_name}")

    def open(
        self, spark: SparkSession, schema: StructType, root: str, folders: Sequence[str]
    ) -> DataFrame:
        """Read folders under `root` that were written with this bucket spec as a single table."""
        table_name = new_catalog_name()
        spark.sql(
            f"CREATE TABLE {table_name} ({schema.toNullable().toDDL()}, _folder INT) USING parquet"
            f" PARTITIONED BY (_folder) CLUSTERED BY ({self.key})"
            f" SORTED BY ({', '.join([self.key, *self.order])}) INTO {self.count} BUCKETS"
            f" LOCATION {_quote_sql_literal(root)}"
        )
        partition_clauses = (
            f"PARTITION (_folder = {index}) LOCATION {_quote_sql_literal(f'{root}/{folder}')}"
            for index, folder in enumerate(folders)
        )
        spark.sql(f"ALTER TABLE {table_name} ADD {' '.join(partition_clauses)}")
        return spark.table(table_name).drop("_folder")


def get_facility_bucket_spec(source: DataFrame) -> BucketSpec:
    """Return a facility bucket spec sized for the row count of the stored table `source`.

    Histories and growth are computed per facility, and sorting keeps a series' months contiguous.
    Skew is not a concern because a facility has at most one fact per month, market and pack.
    """
    spark = source.sparkSession
    target_buckets = max(
        math.ceil(source.count() / ROWS_PER_BUCKET),
        spark.sparkContext.defaultParallelism,
    )
    n_buckets = min(
        target_buckets, int(spark.conf.get("spark.sql.sources.bucketing.maxBuckets"))
    )
    return BucketSpec("facility", ["market", "packid", "sale_month"], n_buckets)


def _quote_sql_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
