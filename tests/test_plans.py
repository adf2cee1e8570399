"""Run every plan on generated, edge-case and empty input, comparing with any equivalent SQL."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from skyledger.plans import load_equivalent_sql, has_sql
from skyledger.plans.index import all_plans
from tests.awkward_data import write_edge_case_dataset
from tests.support import assert_same_rows, sample_data, run_duckdb_query, write_dataset

PLANS = all_plans()


@pytest.fixture(scope="module", params=["generated", "awkward", "empty"])
def kind(request):
    return request.param


@pytest.fixture(scope="module")
def data_dir(kind, tmp_path_factory):
    if kind == "generated":
        return sample_data("sf0.01")
    dataset_dir = tmp_path_factory.mktemp(kind)
    return (
        write_edge_case_dataset(dataset_dir)
        if kind == "awkward"
        else write_dataset(dataset_dir)
    )


@pytest.fixture(scope="module")
def results(spark, kind, data_dir, request):
    """Run the selected plans concurrently, since query planning dominates on small inputs."""
    selected_tests = {item.name for item in request.session.items}
    with ThreadPoolExecutor(6) as pool:
        yield {
            name: pool.submit(lambda plan=plan: plan(spark, data_dir).toArrow())
            for name, plan in PLANS.items()
            if f"test_plan[{kind}-{name}]" in selected_tests
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", PLANS)
def test_plan(name, kind, data_dir, results):
    actual = results[name].result()
    if has_sql(name):
        assert_same_rows(actual, run_duckdb_query(load_equivalent_sql(name), data_dir))
    if kind == "generated" or (kind == "awkward" and has_sql(name)):
        assert actual.num_rows > 0
