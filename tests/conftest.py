"""Fixtures shared by the tests."""

import pytest

from starloom import Warehouse, build_session
from tests import awkward_data
from tests.support import get_sample_data_dir


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """A small local session. It uses a non-UTC time zone to catch time-zone-dependent results."""
    settings = {
        "spark.master": "local[4]",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        "spark.sql.session.timeZone": "America/New_York",
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
        "spark.driver.memory": "3g",
        # Tests are too short to benefit from the JVM's optimizing JIT compiler.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
    }
    return build_session("starloom tests", settings, metastore=False)


@pytest.fixture
def warehouse(spark, tmp_path):
    """A new, empty warehouse."""
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    """A directory of input tables with edge-case values and skewed keys."""
    output_dir = tmp_path_factory.mktemp("awkward")
    awkward_data.write_tables(get_sample_data_dir("sf0.001"), output_dir)
    return str(output_dir)


@pytest.fixture(params=["sample", "awkward"])
def data_dir(request):
    """A directory of input tables, parametrized over the sample and edge-case datasets."""
    if request.param == "sample":
        return get_sample_data_dir("sf0.01")
    return request.getfixturevalue("awkward_dir")
