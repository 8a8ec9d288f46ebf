import os
import shutil
from collections.abc import Iterator

import pyarrow.parquet as pq
import pytest
from pyspark.sql import SparkSession

from smeltery.session import build_session
from tests.odd_shop import write_export
from tests.support import LARGE_TABLE_CONF, NON_UTC_TIME_ZONE_CONF, settings


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    base_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        "smeltery tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(base_dir / "warehouse"),
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session._jvm.System.setProperty(
        "derby.stream.error.file", str(base_dir / "derby.log")
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def no_broadcast(spark) -> Iterator[None]:
    """Force the large-table code paths, with every shuffle spread across multiple partitions."""
    with settings(spark, LARGE_TABLE_CONF):
        yield


@pytest.fixture
def far_time_zone(spark) -> Iterator[None]:
    with settings(spark, NON_UTC_TIME_ZONE_CONF):
        yield


@pytest.fixture(scope="session")
def small_export() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def large_export() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


@pytest.fixture(scope="session")
def odd_export(tmp_path_factory) -> str:
    return write_export(tmp_path_factory.mktemp("odd"), orders=600)


@pytest.fixture(scope="session")
def scattered_export(tmp_path_factory, odd_export) -> str:
    """A copy of `odd_export` with the order history split into many small files."""
    export_dir = tmp_path_factory.mktemp("scattered")
    history_file = "bronze_orders.parquet"
    shutil.copytree(
        odd_export,
        export_dir,
        ignore=shutil.ignore_patterns(history_file),
        dirs_exist_ok=True,
    )
    bronze_orders = pq.read_table(os.path.join(odd_export, history_file))
    pq.write_to_dataset(
        bronze_orders,
        export_dir / history_file,
        max_rows_per_file=200,
        row_group_size=200,
    )
    return str(export_dir)


@pytest.fixture(scope="session")
def empty_export(tmp_path_factory) -> str:
    return write_export(tmp_path_factory.mktemp("empty"), orders=0)
