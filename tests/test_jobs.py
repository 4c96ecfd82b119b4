"""Tests comparing each job with its reference SQL on the regular and edge-case datasets."""

import re
from collections import defaultdict
from concurrent.futures import ThreadPoolExecutor

import pyarrow as pa
import pytest
from pyspark.sql import DataFrameWriter, Window
from pyspark.sql.functions import col, rank

from panelcast.cli import discover_jobs
from panelcast.plans.statements import SqlStatementRegistry
from tests.comparing import assert_same_rows, get_regular_data_dir, run_sql
from tests.rows import plan_of

STATEMENTS = SqlStatementRegistry()
JOBS = {name: job for name, job in discover_jobs().items() if name in STATEMENTS}

# Matches Cartesian and nested-loop joins, row-at-a-time Python UDFs, and unpartitioned windows.
UNSCALABLE_PLAN_PATTERN = re.compile(
    r"CartesianProduct|BroadcastNestedLoopJoin|BatchEvalPython"
    r"|Window .*\n.*Sort .*\n.*Exchange SinglePartition"
)


@pytest.fixture(scope="module")
def comparisons(spark, rough_dir, request):
    """Run the selected comparisons concurrently, since one small job leaves most cores idle.

    Also checks the plan of every DataFrame a job writes or returns for unscalable operators.
    """
    written_dfs = defaultdict(list)
    original_init = DataFrameWriter.__init__

    def spy_init(writer, df):
        written_dfs[df.sparkSession].append(df)
        original_init(writer, df)

    def run_comparison(session, name, input_dir):
        session.conf.set("spark.sql.session.timeZone", "UTC")
        expected = run_sql(STATEMENTS[name], input_dir)
        assert len(expected) > 0
        assert_same_rows(result := JOBS[name](session, input_dir), expected)
        plans = map(plan_of, [*written_dfs.pop(session, []), result])
        assert not UNSCALABLE_PLAN_PATTERN.findall("\n".join(plans))

    input_dirs = {"regular_dir": get_regular_data_dir(), "rough_dir": rough_dir}
    tests = (
        test for test in request.session.items if "comparisons" in test.fixturenames
    )
    cases = [
        (test.callspec.params["name"], test.callspec.params["data_dir"])
        for test in tests
    ]
    with pytest.MonkeyPatch.context() as patch, ThreadPoolExecutor(6) as pool:
        patch.setattr(DataFrameWriter, "__init__", spy_init)
        yield {
            (name, input_dir): pool.submit(
                run_comparison, spark.newSession(), name, input_dir
            )
            for name, dataset in cases
            if (input_dir := input_dirs[dataset])
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", JOBS)
def test_job_matches_reference_sql_with_scalable_plans(comparisons, data_dir, name):
    comparisons[name, data_dir].result()


def test_plan_check_detects_unscalable_plans(spark):
    df = spark.range(0, 100, numPartitions=4)
    assert UNSCALABLE_PLAN_PATTERN.search(
        plan_of(df.join(df.toDF("other"), col("id") < col("other")))
    )
    assert UNSCALABLE_PLAN_PATTERN.search(
        plan_of(df.select(rank().over(Window.orderBy(-col("id")))))
    )


@pytest.mark.parametrize(
    "other",
    [
        {"key": ["a", "b"], "value": [1.0, 2.001]},
        {"key": ["a", "b"], "value": [1.0, None]},
        {"key": ["a", "b "], "value": [1.0, 2.0]},
        {"key": ["a", "b"], "value": [1, 2]},
        {"key": ["a"], "value": [1.0]},
    ],
)
def test_assert_same_rows_detects_differences(other):
    with pytest.raises(AssertionError):
        assert_same_rows(
            pa.table(other), pa.table({"key": ["b", "a"], "value": [2.0, 1.0]})
        )
