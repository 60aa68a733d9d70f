"""Verify that every job with a SQL definition returns exactly the same result as that SQL.

On small tables a job uses at most one core, so each class runs its jobs concurrently in a fixture
and its tests report the results.
"""

import re
from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.awkward import generate_edge_case_tables
from tests.compare import assert_matches_definition, get_query_plan, settings
from tests.samples import write_tables
from waypost.definitions import has_definition
from waypost.operators.keyed import BROADCAST_KEYS_SETTING
from waypost.operators.ordered import BLOCK_ROWS_SETTING
from waypost.registry import discover_jobs
from waypost.sources.tables import SCHEMAS

JOBS = discover_jobs()
JOBS_WITH_DEFINITION = [name for name in JOBS if has_definition(name)]

# Plan nodes that do not scale: cross joins, row-at-a-time Python UDFs and single-partition windows.
UNSCALABLE_PLAN_PATTERN = re.compile(
    r"CartesianProduct|BroadcastNestedLoopJoin|BatchEvalPython"
    r"|Window .*\n.*Sort .*\n.*Exchange SinglePartition"
)


def run_checks_concurrently(request, check):
    """Run ``check(name)`` for the class's selected jobs and return completed futures by job name."""
    selected_items = (item for item in request.session.items if item.cls is request.cls)
    job_names = [item.callspec.params["name"] for item in selected_items]
    with ThreadPoolExecutor(6) as pool:
        return {name: pool.submit(check, name) for name in job_names}


def assert_scalable(df):
    assert not UNSCALABLE_PLAN_PATTERN.findall(get_query_plan(df))


class TestSampleTables:
    @pytest.fixture(scope="class")
    @classmethod
    def outcomes(cls, request, spark, data_root):
        data_dir = f"{data_root}/sf0.01"
        df_class = type(spark.range(0))
        original_write = df_class.write.fget

        def write_with_plan_check(df):
            assert_scalable(df)
            return original_write(df)

        def check_job(name):
            result_df = JOBS[name](spark, data_dir)
            assert_scalable(result_df)
            assert not result_df.isEmpty()
            if name in JOBS_WITH_DEFINITION:
                assert_matches_definition(result_df, data_dir, name)

        with pytest.MonkeyPatch.context() as patch:
            patch.setattr(df_class, "write", property(write_with_plan_check))
            return run_checks_concurrently(request, check_job)

    @pytest.mark.parametrize("name", JOBS)
    def test_result_and_written_tables_have_scalable_plans(self, outcomes, name):
        outcomes[name].result()


class TestAwkwardTables:
    @pytest.fixture(scope="class")
    @classmethod
    def outcomes(cls, request, spark, tmp_path_factory):
        data_dir = write_tables(
            tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables(seed=1)
        )

        def check_job(name):
            assert_matches_definition(JOBS[name](spark, data_dir), data_dir, name)

        conf_overrides = {
            BLOCK_ROWS_SETTING: "5",
            BROADCAST_KEYS_SETTING: "5",
            "spark.sql.session.timeZone": "America/St_Johns",
        }
        with settings(spark, conf_overrides):
            return run_checks_concurrently(request, check_job)

    @pytest.mark.parametrize("name", JOBS_WITH_DEFINITION)
    def test_matches_definition_with_hot_keys_and_non_utc_time_zone(
        self, outcomes, name
    ):
        outcomes[name].result()


class TestEmptyTables:
    @pytest.fixture(scope="class")
    @classmethod
    def outcomes(cls, request, spark, tmp_path_factory):
        data_dir = write_tables(
            tmp_path_factory.mktemp("empty"), **dict.fromkeys(SCHEMAS, [])
        )
        return run_checks_concurrently(
            request, lambda name: JOBS[name](spark, data_dir).collect()
        )

    @pytest.mark.parametrize("name", JOBS)
    def test_returns_no_rows_except_grand_totals(self, outcomes, name):
        has_grand_total = name in ("catalog_rollup", "approx_geocoder_demand")
        assert len(outcomes[name].result()) == has_grand_total
