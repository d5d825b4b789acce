"""Run every plan on three datasets and compare it with its DuckDB reference SQL, if any."""

from concurrent.futures import ThreadPoolExecutor
from datetime import datetime

import pytest

from stayweave.plans.catalog import PLANS, get_plan_sql
from tests.comparing import assert_matches_sql
from tests.tables import write_tables

FORBIDDEN_PLAN_NODES = (
    "Python",
    "Pandas",
    "Arrow",
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
)


def assert_no_forbidden_plan_nodes(df):
    physical_plan = df._jdf.queryExecution().executedPlan().toString()
    assert not [node for node in FORBIDDEN_PLAN_NODES if node in physical_plan]


@pytest.fixture(scope="module")
def inspected_writes(spark):
    """Check the physical plan of every write, since a job's result may be just a file scan."""
    dataframe_cls = type(spark.range(0))
    original_write = dataframe_cls.write.fget

    def inspect_and_write(df):
        assert_no_forbidden_plan_nodes(df)
        return original_write(df)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(dataframe_cls, "write", property(inspect_and_write))
        yield


def test_plan_check_detects_python_udfs(spark):
    with pytest.raises(AssertionError):
        assert_no_forbidden_plan_nodes(
            spark.range(1).mapInArrow(lambda batches: batches, "id long")
        )


def check(spark, plan, folder):
    result = plan(spark, folder)
    assert_no_forbidden_plan_nodes(result)
    if get_plan_sql(plan):
        assert_matches_sql(result, folder, get_plan_sql(plan))
    else:
        result.collect()


@pytest.fixture(scope="module")
def checks(request, spark, inspected_writes, untidy_folder, data_dir, tmp_path_factory):
    """Run the selected checks in a thread pool, since a serial run would leave most cores idle."""
    minimal_booking = {"id": 1, "booked_at": datetime(2024, 10, 1)}
    folders = {
        "untidy": untidy_folder,
        "sample": str(data_dir / "sf0.001"),
        "nearly_empty": write_tables(
            tmp_path_factory.mktemp("empty"), bookings=[minimal_booking]
        ),
    }
    cases = [
        (item.callspec.params["name"], item.callspec.params["data"])
        for item in request.session.items
        if item.module is request.module and "checks" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(max_workers=4)
    yield {
        (name, data): pool.submit(check, spark, PLANS[name], folders[data])
        for name, data in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("data", ["untidy", "sample", "nearly_empty"])
@pytest.mark.parametrize("name", PLANS)
def test_plan(checks, name, data):
    checks[name, data].result()
