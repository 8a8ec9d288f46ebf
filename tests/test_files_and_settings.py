from datetime import datetime
from decimal import Decimal
from types import SimpleNamespace

import pytest
from py4j.protocol import Py4JJavaError

from smeltery.cli.settings import object_store_from_env
from smeltery.concurrency import map_concurrently
from smeltery.queries.export import open_source
from smeltery.session import session_defaults
from smeltery.shop import SCHEMAS
from smeltery.sources.files import file_source, write_copy
from smeltery.sources.scratch import materialize, create_scratch_folder
from smeltery.validation import MissingSettingError
from tests.support import InjectedFailure, create_dataframe, rows


@pytest.mark.parametrize("file_format", ["parquet", "orc", "json", "csv"])
def test_orders_round_trip_in_every_format(spark, tmp_path, small_export, file_format):
    orders_df = open_source(spark, small_export)("orders").filter("status <> ''")
    lossless_options = {"timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS"}
    lossless_options |= {
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
    }
    orders_df.write.save(str(tmp_path / "orders"), file_format, **lossless_options)
    assert rows(
        file_source(spark, f"{tmp_path}/{{table}}", file_format)("orders")
    ) == rows(orders_df)


@pytest.mark.parametrize(
    ("file_format", "options"),
    [("json", {}), ("csv", {"header": "true", "multiLine": "true"})],
)
def test_text_formats_preserve_microseconds_whitespace_and_newlines(
    spark, tmp_path, file_format, options
):
    order = (
        1,
        None,
        1,
        1,
        Decimal("0.10"),
        ' a,"b"\nc ',
        datetime(2026, 1, 1, microsecond=1),
    )
    write_copy(
        create_dataframe(spark, SCHEMAS["orders"], [order]),
        str(tmp_path / "orders"),
        file_format,
    )
    assert rows(
        file_source(spark, f"{tmp_path}/{{table}}", file_format, **options)("orders")
    ) == rows([order])


def test_csv_read_fails_on_column_order_mismatch(spark, tmp_path):
    (tmp_path / "products.csv").write_text(
        "product_id,category,name,price\n1,Home,Soft Pillow,5.00\n"
    )
    with pytest.raises(Py4JJavaError, match="header does not conform"):
        file_source(spark, f"{tmp_path}/{{table}}.csv", "csv", header="true")(
            "products"
        ).collect()


def test_csv_read_fails_on_malformed_value(spark, tmp_path):
    # The price is intentionally malformed.
    (tmp_path / "products.csv").write_text("1,Soft Pillow,Home,cheap\n")
    with pytest.raises(Py4JJavaError, match="MALFORMED"):
        file_source(spark, f"{tmp_path}/{{table}}.csv", "csv")("products").collect()


def test_scratch_tables_are_written_to_checkpoint_dir(spark):
    materialized_df = materialize(spark.range(3), "numbers")
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert all(
        checkpoint_dir.removeprefix("file:") in file
        for file in materialized_df.inputFiles()
    )
    assert materialized_df.count() == 3


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_checkpoint_dir(master):
    spark_context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(MissingSettingError, match="spark.checkpoint.dir"):
        create_scratch_folder(
            SimpleNamespace(conf={}, sparkContext=spark_context), "any"
        )


def test_object_store_requires_credentials():
    # The endpoint and credentials are dummy test values.
    env = {
        "SMELTERY_S3_ENDPOINT": "https://store.example",
        "SMELTERY_S3_ACCESS_KEY": "made-up",
    }
    assert object_store_from_env({}) is None
    with pytest.raises(MissingSettingError, match="SMELTERY_S3_SECRET_KEY"):
        object_store_from_env(env)
    store = object_store_from_env(env | {"SMELTERY_S3_SECRET_KEY": "made-up-too"})
    assert store.spark_settings()["spark.hadoop.fs.s3a.secret.key"] == "made-up-too"
    assert "made-up" not in repr(store)


def test_session_defaults_respect_explicit_config_and_reset_on_exit(spark):
    configured_key = "spark.sql.shuffle.partitions"
    unset_key = "spark.sql.files.openCostInBytes"
    with session_defaults(spark, {configured_key: "3", unset_key: "5"}):
        assert (spark.conf.get(configured_key), spark.conf.get(unset_key)) == ("8", "5")
    assert spark.conf.get(unset_key, None) is None


@pytest.mark.parametrize(("workers", "finished"), [(1, set()), (2, {1, 2, 3})])
def test_concurrent_tasks_finish_before_failure_is_raised(spark, workers, finished):
    completed = set()

    def process_item(item):
        if item == 0:
            raise InjectedFailure
        completed.add(item)

    with pytest.raises(InjectedFailure):
        map_concurrently(spark, process_item, range(4), workers)
    assert completed == finished
