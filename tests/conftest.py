import os

import pytest
from pyspark.sql import DataFrameWriter

from tests.awkward_tables import write_edge_case_tables
from tests.helpers import LARGE_DATA_CONF
from tradeloom.session import build_session, session_settings


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "8",
        # Use a zone far from UTC so that tests catch results that depend on the session time zone.
        "spark.sql.session.timeZone": "America/Los_Angeles",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.buffer.pageSize": "1m",
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
        "spark.log.level": "OFF",
        "spark.ui.showConsoleProgress": "false",
    }
    return build_session("local[*]", settings)


@pytest.fixture(scope="session")
def data_root():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01.",
            pytrace=False,
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def tiny_data(data_root):
    return f"{data_root}/sf0.001"


@pytest.fixture(scope="session")
def small_data(data_root):
    return f"{data_root}/sf0.01"


@pytest.fixture(scope="session")
def awkward_data(tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("awkward")
    write_edge_case_tables(data_dir)
    return str(data_dir)


@pytest.fixture
def as_if_large(spark):
    with session_settings(spark, LARGE_DATA_CONF):
        yield


@pytest.fixture(params=["small", "as_if_large"])
def either_size(request):
    if request.param == "as_if_large":
        request.getfixturevalue("as_if_large")


@pytest.fixture
def losses(spark, monkeypatch):
    """Simulate executor loss by dropping shuffle outputs and cached RDDs after every checkpoint and Parquet write."""
    java_context = spark.sparkContext._jsc
    save_results = []

    def with_executor_loss(save):
        def wrapper(*args, **kwargs):
            result = save(*args, **kwargs)
            spark_env = java_context.sc().env()
            spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
            for cached_rdd in list(java_context.getPersistentRDDs().values()):
                cached_rdd.unpersist(True)
            save_results.append(result)
            return result

        return wrapper

    for cls, method_name in (
        (type(spark.range(0)), "checkpoint"),
        (DataFrameWriter, "parquet"),
    ):
        monkeypatch.setattr(
            cls, method_name, with_executor_loss(getattr(cls, method_name))
        )
    return save_results
