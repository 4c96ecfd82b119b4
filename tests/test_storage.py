from pathlib import Path
from types import SimpleNamespace

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import assert_true, col, lit, spark_partition_id

from panelcast.session import run_concurrently, session_settings
from panelcast.sources import scratch
from panelcast.sources.inputs import InputTables
from panelcast.sources.schemas import SchemaError
from panelcast.sources.tables import CsvTable, Table
from tests.comparing import assert_same_rows
from tests.rough_tables import EDGE_CASE_TEXTS
from tests.rows import rows_to_dict


def test_write_can_overwrite_the_table_it_reads_from(spark, tmp_path):
    table = Table(spark, tmp_path)
    table.write(spark.range(3))
    table.write(table.read().where("id > 0"))
    assert_same_rows(table.read(), spark.range(1, 3))
    assert table.superseded() == [f"{tmp_path}/v00000001"]


def test_failed_write_preserves_previous_version(spark, tmp_path):
    table = Table(spark, tmp_path)
    table.write(spark.range(3))
    with pytest.raises(Exception, match="executor lost"):
        table.write(
            spark.range(9).where(assert_true(col("id") < 8, "executor lost").isNull())
        )
    assert table.read().count() == 3
    assert table.write(spark.range(5)).count() == table.read().count() == 5


def test_write_preserves_unrelated_files_in_table_directory(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("keep")
    Table(spark, tmp_path).write(spark.range(3))
    assert (tmp_path / "notes.txt").read_text() == "keep"


def test_replace_partitions_overwrites_only_partitions_with_new_rows(
    spark, frame, tmp_path
):
    table = Table(spark, tmp_path)
    schema = "month string, value int"
    table.write(frame(schema, [("01", 1), ("a/b", 2)]), partition_by="month")
    table.replace_partitions(frame(schema, [("a/b", 3), ("03", 4)]), "month")
    assert rows_to_dict(table.read(), "month", "value") == {"01": 1, "a/b": 3, "03": 4}
    assert rows_to_dict(table.read(["a/b", "none"]), "month", "value") == {"a/b": 3}
    assert table.read([]).collect() == []
    assert table.superseded() == []


def test_update_handles_null_and_blank_partition_values_and_drops_empty_partitions(
    spark, frame, tmp_path
):
    table = Table(spark, tmp_path)
    table.write(
        frame("month string, value int", [("01", 1), ("", 2), (None, 3)]), "month"
    )
    table.update("month", ["01", None], lambda df: df.where("value = 2"))
    assert rows_to_dict(table.read(), "month", "value") == {"": 2}


def test_table_of_small_files_is_read_as_multiple_partitions(spark):
    constant_df = spark.range(1_000_000, numPartitions=4).select(lit(1))
    materialized = scratch.materialize(constant_df, "ones")
    assert materialized.select(spark_partition_id()).distinct().count() > 1


def test_reading_missing_table_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        Table(spark, tmp_path / "nothing").read()


def test_csv_round_trip_is_lossless(spark, frame, tmp_path):
    texts = [*EDGE_CASE_TEXTS, '"\0"', "\n\0", None]
    numbers = [0.1 + 0.2, -1e-300, 123456789012.34567, None]
    df = frame(
        "first string, number double, last string",
        [
            (first, numbers[n % 4], last)
            for first in texts
            for n, last in enumerate(texts)
        ],
    )
    stored = CsvTable(spark, tmp_path).write(df)
    assert sorted(stored.collect(), key=repr) == sorted(df.collect(), key=repr)


def test_inputs_are_validated_against_their_schema(spark, tmp_path):
    columns = {"row_no": [1], "city": ["C"], "city_tier": ["one"], "remark": ["x"]}
    pq.write_table(pa.table(columns), tmp_path / "city_list.parquet")
    with pytest.raises(
        SchemaError, match="city_tier is string, not double; city_en is missing"
    ):
        InputTables(spark, tmp_path).check("city_list")

    valid_columns = {"city_en": ["c"], **columns, "city_tier": [1.0]}
    pq.write_table(pa.table(valid_columns), tmp_path / "city_list.parquet")
    assert InputTables(spark, tmp_path)["city_list"].collect() == [(1, "C", 1.0, "c")]


def test_scratch_tables_are_written_to_checkpoint_dir(spark):
    files = scratch.materialize(spark.range(3), "numbers").inputFiles()
    assert files
    assert all(spark.conf.get("spark.checkpoint.dir") in file for file in files)


def test_checkpoint_dir_is_required_outside_local_mode():
    def make_fake_session(master):
        context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
        return SimpleNamespace(conf={}, sparkContext=context)

    assert scratch.shared_folder(make_fake_session("local[2]")).startswith("file:")
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.shared_folder(make_fake_session("yarn"))


def test_temporary_folder_is_removed_on_exit(spark):
    retained_df = scratch.materialize(spark.range(3), "kept")
    with scratch.temporary_folder(spark, "batch") as path:
        assert scratch.stored_at(path, spark.range(3)).count() == 3
    assert not Path(path).exists()
    assert retained_df.count() == 3


def test_cleanup_scratch_preserves_directories_of_other_runs(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(scratch, "shared_folder", lambda _: str(tmp_path))
    (tmp_path / "panelcast-of-another-run").mkdir()
    scratch.materialize(spark.range(3), "numbers")
    scratch.cleanup_scratch(spark)
    assert [path.name for path in tmp_path.iterdir()] == ["panelcast-of-another-run"]


def test_session_settings_are_restored_after_error(spark):
    key = "spark.sql.shuffle.partitions"
    with pytest.raises(ZeroDivisionError), session_settings(spark, {key: "3"}):
        run_concurrently(spark, lambda: spark.conf.get(key), lambda: 1 / 0)
    assert spark.conf.get(key) == "8"
