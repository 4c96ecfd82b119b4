from __future__ import annotations

import pyarrow as pa
import pytest
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from panelcast.session import start_session
from panelcast.sources.schemas import SCHEMAS
from tests.comparing import get_regular_data_dir
from tests.rough_tables import write_dirty_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.driver.memory": "4g",
        # Disable artifact isolation so that sessions share the codegen cache.
        "spark.sql.artifact.isolation.enabled": "false",
        "spark.sql.shuffle.partitions": "8",
        "spark.stage.maxConsecutiveAttempts": "100",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
    }
    with start_session("local[*]", settings) as session:
        session.sparkContext.setLogLevel("ERROR")
        yield session


@pytest.fixture(scope="session")
def regular_dir() -> str:
    return get_regular_data_dir() or pytest.skip(
        "TEST_DATA_DIR must name the folder that holds sf0.01"
    )


@pytest.fixture(scope="session")
def rough_dir(tmp_path_factory) -> str:
    folder = tmp_path_factory.mktemp("rough")
    write_dirty_tables(folder, seed=1)
    return str(folder)


@pytest.fixture(params=["regular_dir", "rough_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def frame(spark):
    """Return a DataFrame factory taking a DDL schema and tuples, or a table name and dicts."""

    def create_df(schema: str, rows):
        spark_schema = SCHEMAS.get(schema) or StructType.fromDDL(schema)
        records = [
            row if isinstance(row, dict) else dict(zip(spark_schema.names, row))
            for row in rows
        ]
        return spark.createDataFrame(
            pa.Table.from_pylist(records, to_arrow_schema(spark_schema)), spark_schema
        )

    return create_df
