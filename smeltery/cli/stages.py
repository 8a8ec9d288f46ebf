"""Commands that load and maintain the Bronze, Silver and Gold layers."""

import os
from argparse import ArgumentParser, Namespace
from datetime import date, timedelta

from pyspark.sql import SparkSession

from smeltery.cli.options import (
    Commands,
    add_now_option,
    add_key_value_option,
    get_layers,
    utc_time,
)
from smeltery.cli.settings import database_from_env
from smeltery.plans.backfill import backfill_category_revenue, open_backfill_table
from smeltery.plans.bronze import (
    attach_history,
    bronze_source,
    open_bronze_table,
    import_history,
    ingest,
    ingest_changes,
)
from smeltery.plans.daily import run_daily_pipeline
from smeltery.plans.facts import build_order_facts
from smeltery.plans.gold import build_marts, gold_source, open_gold_table
from smeltery.plans.repairs import propagate_deletes, roll_back_run
from smeltery.plans.silver import current_rows, refine, silver_source
from smeltery.quality.orders import quarantine_orders
from smeltery.quality.reconciliation import reconcile_marts
from smeltery.retries import PATIENTLY, Retries
from smeltery.shop import PRIMARY_KEYS, Source
from smeltery.sources.database import DEFAULT_CONNECTIONS
from smeltery.sources.files import file_source
from smeltery.sources.landing import TARGET_FILE_BYTES
from smeltery.sources.synthetic import ShopSize, seed_database, write_shop
from smeltery.stamps import Run


def register(commands: Commands) -> None:
    daily_parser = commands.add("daily", _run_daily)
    ingest_parser = commands.add("ingest", _ingest)
    refine_parser = commands.add("refine", _refine)
    marts_parser = commands.add("marts", _publish_marts)
    for parser in (
        daily_parser,
        refine_parser,
        marts_parser,
        commands.add("facts", _publish_facts),
    ):
        parser.add_argument(
            "--table-format",
            help="as in 'orc'; else tables keep their format, or start as Parquet",
        )
    for parser in (daily_parser, ingest_parser, refine_parser, marts_parser):
        parser.add_argument(
            "--preview",
            action="store_true",
            help="print the first rows of every table written",
        )
    for parser in (
        daily_parser,
        ingest_parser,
        commands.add("ingest-changes", _ingest_changes),
    ):
        _add_source_and_run_options(parser)
    for parser in (daily_parser, refine_parser):
        parser.add_argument(
            "--rebuild",
            action="store_true",
            help="read all of Bronze, not only the changed days",
        )
    daily_parser.add_argument(
        "--retries",
        type=int,
        default=PATIENTLY.times,
        help="further tries of a failed stage",
    )
    daily_parser.add_argument(
        "--retry-seconds", type=float, default=PATIENTLY.delay.total_seconds()
    )

    adopt_parser = commands.add("adopt", _import_parquet)
    adopt_parser.add_argument("paths", help="as in 'old/{table}'")
    adopt_parser.add_argument(
        "--copy",
        action="store_true",
        help="copy the rows in, instead of reading them in place",
    )
    commands.add("compact", _compact).add_argument(
        "--file-bytes", type=int, default=TARGET_FILE_BYTES
    )
    commands.add("remove-deleted", _remove_deleted)
    commands.add("withdraw", _roll_back_run).add_argument("run_id")
    commands.add("reconcile", _reconcile)
    add_now_option(commands.add("quarantine", _quarantine))
    backfill_parser = commands.add("backfill", _backfill)
    backfill_parser.add_argument(
        "days",
        nargs="*",
        type=date.fromisoformat,
        help="all landing days if none is given",
    )

    seed_parser = commands.add("seed", _seed, on_layers=False)
    target_group = seed_parser.add_mutually_exclusive_group(required=True)
    target_group.add_argument(
        "--files", metavar="PATHS", help="write new Parquet folders, as in 'in/{table}'"
    )
    target_group.add_argument(
        "--replace-database",
        action="store_true",
        help="delete and replace all rows of the database",
    )
    seed_parser.add_argument("--seed", type=int, default=0)
    for name in PRIMARY_KEYS:
        seed_parser.add_argument(
            f"--{name}", type=int, default=getattr(ShopSize, name), metavar="ROWS"
        )
    add_now_option(seed_parser)


def _run_daily(spark: SparkSession, options: Namespace) -> None:
    """Run ingest, refine and marts in sequence. Reuse the run id and time to resume an interrupted run."""
    retries = Retries(options.retries, timedelta(seconds=options.retry_seconds))
    source = _source(spark, options)
    layers = get_layers(options)
    run = _get_run(options)
    run_daily_pipeline(
        spark,
        source,
        layers,
        run,
        retries,
        not options.rebuild,
        options.preview,
        file_format=options.table_format,
    )


def _ingest(spark: SparkSession, options: Namespace) -> None:
    """Load a snapshot of the source tables into Bronze with ingestion metadata."""
    ingest(
        spark,
        _source(spark, options),
        get_layers(options).bronze,
        _get_run(options),
        options.preview,
    )


def _ingest_changes(spark: SparkSession, options: Namespace) -> None:
    """Ingest only the source rows that are new or differ from their latest version in Bronze."""
    bronze_path = get_layers(options).bronze
    read_bronze = bronze_source(spark, bronze_path)
    source = _source(spark, options)
    ingest_changes(
        spark,
        source,
        lambda name: current_rows(read_bronze(name), PRIMARY_KEYS[name]),
        bronze_path,
        _get_run(options),
    )


def _refine(spark: SparkSession, options: Namespace) -> None:
    """Publish the latest Bronze row for each key to Silver."""
    layers = get_layers(options)
    incremental = not options.rebuild
    refine(
        spark,
        layers.bronze,
        layers.silver,
        incremental,
        preview=options.preview,
        file_format=options.table_format,
    )


def _publish_marts(spark: SparkSession, options: Namespace) -> None:
    """Publish the Gold marts from Silver."""
    layers = get_layers(options)
    build_marts(
        spark,
        layers.silver,
        layers.gold,
        preview=options.preview,
        file_format=options.table_format,
    )


def _publish_facts(spark: SparkSession, options: Namespace) -> None:
    """Publish order_facts: all current orders enriched with customer and product attributes."""
    layers = get_layers(options)
    build_order_facts(spark, layers.silver, layers.gold, options.table_format)


def _remove_deleted(spark: SparkSession, options: Namespace) -> None:
    """Propagate source deletes to Silver and republish the marts."""
    layers = get_layers(options)
    for result in propagate_deletes(spark, layers.bronze, layers.silver):
        print(
            result.table_name,
            f"{result.ids_removed} removed",
            f"{result.rows_kept} kept",
            sep="\t",
        )
    build_marts(spark, layers.silver, layers.gold)


def _roll_back_run(spark: SparkSession, options: Namespace) -> None:
    """Roll back a run in Silver using the other runs' rows, and exclude it from now on. Run 'marts' afterwards."""
    layers = get_layers(options)
    outcomes_df = roll_back_run(spark, layers.bronze, layers.silver, options.run_id)
    for row in sorted(outcomes_df.groupBy("table_name", "outcome").count().collect()):
        print(*row, sep="\t")


def _import_parquet(spark: SparkSession, options: Namespace) -> None:
    """Add external Parquet data that already has ingestion metadata to Bronze."""
    if options.copy:
        import_history(
            spark,
            file_source(spark, options.paths, mergeSchema="true"),
            get_layers(options).bronze,
        )
    else:
        attach_history(spark, options.paths, get_layers(options).bronze)


def _compact(spark: SparkSession, options: Namespace) -> None:
    """Compact small files in Bronze."""
    for name in PRIMARY_KEYS:
        for day in open_bronze_table(spark, get_layers(options).bronze, name).compact(
            options.file_bytes
        ):
            print(name, day)


def _reconcile(spark: SparkSession, options: Namespace) -> None:
    """Reconcile the marts against Silver and fail on any discrepancy."""
    layers = get_layers(options)
    reconcile_marts(
        silver_source(spark, layers.silver), gold_source(spark, layers.gold)
    ).show(truncate=False)


def _quarantine(spark: SparkSession, options: Namespace) -> None:
    """Split Silver orders into the accepted_orders and quarantined_orders tables."""
    layers = get_layers(options)
    silver_dfs = map(
        silver_source(spark, layers.silver), ("orders", "customers", "products")
    )
    targets = [
        open_gold_table(spark, layers.gold, name)
        for name in ("accepted_orders", "quarantined_orders")
    ]
    quarantine_orders(*silver_dfs, options.now, *targets)


def _backfill(spark: SparkSession, options: Namespace) -> None:
    """Backfill revenue_by_category_by_day with revenue per category as of past dates."""
    layers = get_layers(options)
    read_bronze = bronze_source(spark, layers.bronze)
    table = open_backfill_table(spark, f"{layers.gold}/revenue_by_category_by_day")
    backfill_category_revenue(
        table, read_bronze("orders"), read_bronze("products"), options.days or None
    )


def _seed(spark: SparkSession, options: Namespace) -> None:
    """Generate synthetic shop data, either writing it to files or replacing all data in the source database."""
    size = ShopSize(options.customers, options.products, options.orders)
    if options.replace_database:
        seed_database(
            spark, database_from_env(os.environ), size, options.now, options.seed
        )
    else:
        write_shop(spark, options.files, size, options.now, options.seed)


def _add_source_and_run_options(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--files",
        metavar="PATHS",
        help="read files instead of the database, as in 'in/{table}.csv'",
    )
    parser.add_argument("--format", default="parquet", help="format of these files")
    add_key_value_option(
        parser,
        "--option",
        "an option for Spark's reader of these files, such as multiLine=true",
    )
    parser.add_argument(
        "--readers",
        type=int,
        default=DEFAULT_CONNECTIONS,
        help="connections per database table",
    )
    parser.add_argument(
        "--run-id", help="give it with --run-time to make the run safe to repeat"
    )
    parser.add_argument("--run-time", type=utc_time, help="UTC unless it has a zone")


def _source(spark: SparkSession, options: Namespace) -> Source:
    if options.files is not None:
        return file_source(
            spark,
            options.files,
            options.format,
            **{"header": "true", **dict(options.option)},
        )
    return database_from_env(os.environ).source(spark, options.readers)


def _get_run(options: Namespace) -> Run:
    if options.run_id is None and options.run_time is None:
        return Run.now()
    return Run(options.run_id, options.run_time)
