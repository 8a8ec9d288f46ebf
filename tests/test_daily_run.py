from pathlib import Path

import pytest

from smeltery.plans.bronze import open_bronze_table
from smeltery.plans.daily import LayerPaths, run_daily_pipeline
from smeltery.plans.gold import MARTS, open_gold_table
from smeltery.plans.silver import open_silver_table
from smeltery.queries.export import EXPORT_RUN, open_source
from smeltery.shop import PRIMARY_KEYS
from smeltery.sources.versioned import VersionedTable
from smeltery.validation import MissingColumnsError, MissingSettingError
from tests.support import rows


def read_all_tables(spark, layers):
    tables = [open_bronze_table(spark, layers.bronze, name) for name in PRIMARY_KEYS]
    tables += [open_silver_table(spark, layers.silver, name) for name in PRIMARY_KEYS]
    tables += [open_gold_table(spark, layers.gold, mart) for mart in MARTS]
    return [
        rows(table.read()) for table in (*tables, VersionedTable(spark, layers.metrics))
    ]


def test_fails_fast_when_source_is_missing_primary_key(spark, tmp_path, odd_export):
    source = open_source(spark, odd_export)
    layers = LayerPaths.under(str(tmp_path))
    with pytest.raises(MissingColumnsError, match="order_id"):
        run_daily_pipeline(
            spark, lambda name: source(name).drop("order_id"), layers, EXPORT_RUN
        )
    assert not Path(layers.gold).exists()


def test_rejects_blank_layer_paths():
    with pytest.raises(MissingSettingError, match="gold, silver"):
        LayerPaths("bronze", " ", None, "metrics")
