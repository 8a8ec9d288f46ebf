import shutil
from pathlib import Path

import pytest

from smeltery.cli import main
from smeltery.cli.reports import REPORTS
from smeltery.cli.streams import STREAM_CONSUMERS, STREAM_AGGREGATIONS
from smeltery.plans.bronze import open_bronze_table
from smeltery.plans.gold import gold_source, open_gold_table
from smeltery.plans.silver import current_rows, open_silver_table
from smeltery.queries.export import open_history, history_paths, open_source
from smeltery.shop import PRIMARY_KEYS
from smeltery.stamps import METADATA_COLUMNS
from tests.support import rows

pytestmark = pytest.mark.usefixtures("spark")


@pytest.fixture
def run(tmp_path, monkeypatch, capsys):
    """Provide a function that runs a CLI command on the layers in `tmp_path` and returns its stdout lines."""
    monkeypatch.setenv("SMELTERY_ROOT", str(tmp_path))

    def run_command(*arguments) -> list[str]:
        main(arguments)
        return capsys.readouterr().out.splitlines()

    return run_command


def test_pipeline_and_table_maintenance_commands_end_to_end(
    spark, tmp_path, odd_export, run
):
    file_args = ["--files", f"{odd_export}/src_{{table}}.parquet"]
    previews = run(
        "daily",
        *file_args,
        "--run-id",
        "first",
        "--run-time",
        "2026-02-01T01:00+01:00",
        "--preview",
    )
    assert (
        previews.count("only showing top 5 rows") == 6
        and previews.count("only showing top 20 rows") == 1
    )
    assert (
        run(
            "ingest", *file_args, "--run-id", "second", "--run-time", "2026-02-01T12:00"
        )
        == []
    )
    assert all("files_before=2, files_after=1" in line for line in run("compact"))
    run("refine")
    run("marts")
    assert any("top_customers" in line for line in run("reconcile"))

    assert run("restore", "orders", "0") == ["restored as version 2"]
    assert [line.split("\t")[2] for line in run("history", "orders")] == [
        "publish",
        "merge",
        "restore 0",
    ]
    assert any("second" in line for line in run("show", "orders", "--version", "1"))
    assert run("expire", "orders", "--keep", "1") == []
    assert run("locate", "orders") == list(
        map(str, tmp_path.glob("silver/orders/data/*"))
    )
    with pytest.raises(SystemExit, match="version 1 .* has expired"):
        run("show", "orders", "--version", "1")

    run("export", "top_customers", str(tmp_path / "copy"), "--format", "orc")
    mart = open_gold_table(spark, f"{tmp_path}/gold", "top_customers").read()
    assert rows(spark.read.orc(str(tmp_path / "copy"))) == rows(mart)


def test_seed_data_runs_end_to_end_without_quality_violations(spark, tmp_path, run):
    file_args = ["--files", f"{tmp_path}/in/{{table}}"]
    run("seed", *file_args, "--orders", "50")
    run("daily", *file_args)
    run("quarantine")
    run("backfill")
    gold = gold_source(spark, f"{tmp_path}/gold")
    assert (gold("accepted_orders").count(), gold("quarantined_orders").count()) == (
        50,
        0,
    )
    assert rows(gold("revenue_by_category_by_day").drop("as_of_date")) == rows(
        gold("revenue_by_category")
    )
    assert "|50 |" in run(
        "sql", "SELECT count(*) AS n FROM orders JOIN top_customers USING (customer_id)"
    )


def test_repair_commands_preserve_table_format(tmp_path, odd_export, run):
    file_args = ["--files", f"{odd_export}/src_{{table}}.parquet"]
    run("daily", *file_args, "--table-format", "orc")
    run("daily", *file_args, "--run-id", "again", "--run-time", "2100-01-01")
    assert "orders\trestamped\t600" in run("withdraw", "again")
    assert "orders\t0 removed\t600 kept" in run("remove-deleted")
    assert not [
        *tmp_path.glob("silver/**/*.parquet"),
        *tmp_path.glob("gold/**/*.parquet"),
    ]
    run("facts")
    assert "|600|" in run("sql", "SELECT count(*) AS n FROM order_facts")


def test_seed_requires_explicit_flag_to_replace_database(capsys):
    with pytest.raises(SystemExit):
        main(["seed"])
    assert "--replace-database is required" in capsys.readouterr().err


@pytest.mark.parametrize("manner", [[], ["--copy"]])
def test_incremental_ingest_after_history_import_syncs_silver_with_source(
    spark, tmp_path, odd_export, run, manner
):
    run("adopt", history_paths(odd_export), *manner)
    run("refine")
    run(
        "ingest-changes",
        "--files",
        f"{odd_export}/src_{{table}}.parquet",
        "--run-id",
        "r",
        "--run-time",
        "2026-02-01",
    )
    run("refine")
    source = open_source(spark, odd_export)("orders")
    silver = open_silver_table(spark, f"{tmp_path}/silver", "orders")
    assert rows(silver.read(0)) == rows(
        current_rows(open_history(spark, odd_export)("orders"), "order_id")
    )
    assert rows(source) < rows(silver.read().drop(*METADATA_COLUMNS))
    assert 0 < silver.read().filter("run_id = 'r'").count() < source.count()
    summary = dict(line.split("\t") for line in run("diff", "orders", "0"))
    assert int(summary.pop("added")) == silver.read(1).count() - silver.read(0).count()
    assert summary.keys() == {f"changed {column}" for column in source.columns[1:]}


def test_every_report_can_be_published_from_the_layers(
    spark, tmp_path, odd_export, run
):
    run("adopt", history_paths(odd_export))
    for day in ("2026-02-01", "2026-02-02"):
        run(
            "daily",
            "--files",
            f"{odd_export}/src_{{table}}.parquet",
            "--run-id",
            day,
            "--run-time",
            day,
        )
    run("report", *REPORTS, "--now", "2026-02-02")
    assert [
        name
        for name in REPORTS
        if gold_source(spark, f"{tmp_path}/gold")(name).isEmpty()
    ] == []


def test_streams_process_new_files_through_all_layers(spark, tmp_path, odd_export, run):
    with pytest.raises(SystemExit, match="only once it has day folders"):
        run("follow", "orders")
    for name in PRIMARY_KEYS:
        (tmp_path / name).mkdir()
        shutil.copy(Path(odd_export, f"src_{name}.parquet"), tmp_path / name)
        run("land", name, str(tmp_path / name))
    run("land", "orders", str(tmp_path / "orders"))
    assert (
        open_bronze_table(spark, f"{tmp_path}/bronze", "orders").read().count() == 600
    )

    run("ingest", "--files", f"{odd_export}/src_{{table}}.parquet")
    for table in STREAM_CONSUMERS:
        run("follow", table)
    for table in STREAM_AGGREGATIONS:
        run("tally", table, str(tmp_path / "orders"))
    run("follow", "layers")
    gold = gold_source(spark, f"{tmp_path}/gold")
    assert rows(gold("live_status_summary")) == rows(gold("orders_summary_by_status"))
    assert rows(gold("leaderboard")) == rows(gold("top_customers"))
    assert rows(gold("order_versions")) == rows(
        open_source(spark, odd_export)("orders")
    )
    for table in ("orders_with_countries", *STREAM_AGGREGATIONS):
        assert "only showing top 20 rows" in run("show", table)


@pytest.mark.parametrize(
    ("arguments", "missing"),
    [
        (["refine", "--root", " "], "root"),
        (["ingest", "--root", "unused"], "SMELTERY_DB_URL"),
        (
            ["ingest", "--root", "unused", "--files", "unused", "--run-id", "only"],
            "run_time",
        ),
        (
            ["ingest", "--root", "unused", "--files", "one.parquet"],
            "all tables would be the same",
        ),
    ],
)
def test_missing_settings_exit_with_clear_error_message(
    monkeypatch, arguments, missing
):
    for name in ("SMELTERY_DB_URL", "SMELTERY_DB_HOST"):
        monkeypatch.delenv(name, raising=False)
    with pytest.raises(SystemExit, match=missing):
        main(arguments)
