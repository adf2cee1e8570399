import os

import pytest

from skyledger.session import build_session
from skyledger.sources.warehouse import Warehouse
from tests.support import collect_sorted_tuples, write_dataset


@pytest.fixture(scope="session")
def spark():
    """Start Spark with a UTC JVM and a session time zone with DST, to expose time zone bugs."""
    os.environ["TZ"] = "UTC"
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/Denver",
            # Codegen and plan descriptions dominate the runtime of hundreds of tiny queries.
            "spark.sql.codegen.cache.maxEntries": "5000",
            "spark.sql.ui.explainMode": "simple",
        }
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def report(spark, tmp_path):
    """Provide a helper that runs a plan on tables and returns the named columns as sorted tuples."""

    def run_plan(plan, columns, **tables):
        return collect_sorted_tuples(
            plan(spark, write_dataset(tmp_path, **tables)), *columns.split()
        )

    return run_plan
