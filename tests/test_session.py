"""Tests for the session settings that limit input partition and Arrow batch sizes."""

import pyarrow as pa

from panelcast.session import apply_default_settings


def test_large_file_is_split_into_partitions_even_on_one_core(spark, tmp_path):
    session = apply_default_settings(spark.newSession())
    session.conf.set("spark.sql.files.minPartitionNum", "1")
    session.range(3_000_000, numPartitions=1).selectExpr("rand(1) x").write.parquet(
        f"{tmp_path}/t"
    )
    assert session.read.parquet(f"{tmp_path}/t").rdd.getNumPartitions() > 1


def test_arrow_batch_size_is_bounded_for_wide_rows(spark):
    def get_batch_sizes(batches):
        for batch in batches:
            yield pa.record_batch({"size": [batch.nbytes]})

    wide_df = spark.range(100, numPartitions=1).selectExpr(
        "array_repeat(id, 40000) AS members"
    )
    assert (
        max(
            row.size
            for row in wide_df.mapInArrow(get_batch_sizes, "size long").collect()
        )
        < 5 << 20
    )
