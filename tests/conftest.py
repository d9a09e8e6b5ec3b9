import os

import pytest

from ledgersift.session import build_session, settings

# The tests run many tiny jobs, so the JVM's fast C1 compiler pays off sooner than the optimizing C2 compiler.
JAVA_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    scratch_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "8g",
            "spark.buffer.pageSize": "2m",
            "spark.sql.ui.retainedExecutions": "20",
            "spark.driver.extraJavaOptions": JAVA_OPTIONS,
            "spark.checkpoint.dir": str(scratch_dir / "checkpoints"),
            "spark.sql.warehouse.dir": str(scratch_dir / "catalog"),
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def tiny(data_root):
    return f"{data_root}/sf0.001"


@pytest.fixture(scope="session")
def small(data_root):
    return f"{data_root}/sf0.01"


@pytest.fixture(scope="session")
def medium(data_root):
    return f"{data_root}/sf0.1"


@pytest.fixture
def without_broadcast(spark):
    """Disable automatic broadcast joins to exercise the join strategies used for large tables."""
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield
