import shutil

import pyarrow.parquet as pq
import pytest

from panelcast import Study
from panelcast.plans.stages import StagedPipeline
from panelcast.sources.inputs import InputTables
from panelcast.sources.tables import OutputTables


@pytest.fixture
def own_dir(rough_dir, tmp_path):
    """Return a copy of the input directory that the test can safely modify."""
    return shutil.copytree(rough_dir, tmp_path / "in")


def rewrite_parquet(path, transform):
    pq.write_table(transform(pq.read_table(path)), path)


def test_changed_input_or_setting_rebuilds_affected_and_downstream_stages(
    spark, own_dir, tmp_path
):
    def run_pipeline(study):
        built_stages = []
        pipeline = StagedPipeline(
            InputTables(spark, own_dir), OutputTables(spark, tmp_path / "out"), study
        )
        for name, input_names in {
            "a": ["raw_feed"],
            "b": ["city_list"],
            "c": [],
        }.items():
            pipeline.run(
                name,
                input_names,
                lambda stage=name: built_stages.append(stage) or spark.range(1),
            )
        return built_stages

    assert run_pipeline(Study()) == ["a", "b", "c"]
    assert run_pipeline(Study()) == []
    rewrite_parquet(own_dir / "city_list.parquet", lambda table: table.slice(1))
    assert run_pipeline(Study()) == ["b", "c"]
    assert run_pipeline(Study(donor_count=5)) == ["a", "b", "c"]
