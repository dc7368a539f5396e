import os
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from snapsync import Store, build_session
from tests.awkward import write_edge_case_archive


@pytest.fixture(scope="session")
def spark():
    """Create a local SparkSession that retries failed tasks, as a cluster would."""
    session = build_session(
        "local[*,2]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.ui.explainMode": "simple",
            "spark.sql.artifact.isolation.enabled": "false",
            "spark.driver.memory": "4g",
            # Disable the C2 JIT compiler: the suite's thousands of small queries are too short to benefit from it.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def store(spark, tmp_path):
    return Store(spark, str(tmp_path / "store"))


@pytest.fixture(scope="session")
def data_root():
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def catalogue(data_root):
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def awkward(tmp_path_factory):
    return write_edge_case_archive(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def empty(awkward, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("empty")
    for path in Path(awkward).iterdir():
        pq.write_table(pq.read_schema(path).empty_table(), output_dir / path.name)
    return str(output_dir)


@pytest.fixture(params=["catalogue", "awkward"])
def data_dir(request):
    return request.getfixturevalue(request.param)
