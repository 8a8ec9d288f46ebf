"""Commands that run the streaming jobs. Each job checkpoints under the root path and resumes from there."""

from argparse import Namespace

from pyspark.sql import DataFrame, SparkSession

from smeltery.cli.options import Commands, get_layers
from smeltery.cli.tables import get_table
from smeltery.plans.bronze import open_bronze_table
from smeltery.plans.silver import silver_source
from smeltery.shop import PRIMARY_KEYS, SCHEMAS
from smeltery.streaming.layers import (
    keep_silver,
    stream_to_silver_and_gold,
    land_arrivals,
    read_bronze_stream,
)
from smeltery.streaming.marts import (
    keep_daily_category_revenue,
    keep_leaderboard,
    keep_status_summary,
)
from smeltery.streaming.matching import keep_orders_with_countries
from smeltery.streaming.runner import StreamConfig, read_parquet_stream
from smeltery.streaming.sessions import keep_sessions
from smeltery.streaming.versions import keep_distinct_versions

# Target table -> (streaming job, Bronze input tables, whether the job needs Silver lookups).
STREAM_CONSUMERS = {
    **{name: (keep_silver, [name], False) for name in PRIMARY_KEYS},
    "live_status_summary": (keep_status_summary, ["orders"], False),
    "leaderboard": (keep_leaderboard, ["orders"], True),
    "order_versions": (keep_distinct_versions, ["orders"], False),
    "orders_with_countries": (
        keep_orders_with_countries,
        ["orders", "customers"],
        False,
    ),
}
ALL_LAYERS = "layers"

# These jobs count every input row, so they read new orders rather than Bronze's repeated snapshots.
STREAM_AGGREGATIONS = {
    "daily_category_revenue": (keep_daily_category_revenue, True),
    "order_sessions": (keep_sessions, False),
}


def register(commands: Commands) -> None:
    stream_commands = {
        "land": (_ingest_stream, PRIMARY_KEYS),
        "follow": (_sync_from_bronze, [*STREAM_CONSUMERS, ALL_LAYERS]),
        "tally": (_aggregate_stream, STREAM_AGGREGATIONS),
    }
    for name, (command, tables) in stream_commands.items():
        parser = commands.add(name, command)
        parser.add_argument("table", choices=tables)
        if command is not _sync_from_bronze:
            parser.add_argument(
                "inbox", help="the folder in which Parquet files arrive"
            )
        parser.add_argument(
            "--every",
            metavar="INTERVAL",
            help="keep running, as in '1 minute'; else stop when done",
        )
        parser.add_argument("--files-per-batch", type=int)
        if command is not _ingest_stream:
            parser.add_argument(
                "--keep",
                type=int,
                help="give up all but about this many versions; else keep all",
            )


def _ingest_stream(spark: SparkSession, options: Namespace) -> None:
    """Stream incoming source files into Bronze."""
    bronze_table = open_bronze_table(spark, get_layers(options).bronze, options.table)
    land_arrivals(
        _read_source_stream(spark, options, options.table),
        bronze_table,
        _get_progress(options),
    ).awaitTermination()


def _sync_from_bronze(spark: SparkSession, options: Namespace) -> None:
    """Stream new Bronze files into a Silver table, a live mart, or (with 'layers') all of Silver and Gold."""
    layers = get_layers(options)
    stream_config = _get_progress(options, options.keep)

    def read_stream(name: str) -> DataFrame:
        return read_bronze_stream(
            open_bronze_table(spark, layers.bronze, name), options.files_per_batch
        )

    if options.table == ALL_LAYERS:
        query = stream_to_silver_and_gold(
            read_stream, layers.silver, layers.gold, stream_config
        )
    else:
        job, input_tables, needs_lookup = STREAM_CONSUMERS[options.table]
        lookup_sources = [silver_source(spark, layers.silver)] if needs_lookup else []
        query = job(
            *map(read_stream, input_tables),
            *lookup_sources,
            get_table(spark, options),
            stream_config,
        )
    query.awaitTermination()


def _aggregate_stream(spark: SparkSession, options: Namespace) -> None:
    """Run a streaming aggregation over incoming files. Each new order must appear only once."""
    job, needs_lookup = STREAM_AGGREGATIONS[options.table]
    lookup_sources = (
        [silver_source(spark, get_layers(options).silver)] if needs_lookup else []
    )
    orders = _read_source_stream(spark, options, "orders")
    job(
        orders,
        *lookup_sources,
        get_table(spark, options),
        _get_progress(options, options.keep),
    ).awaitTermination()


def _read_source_stream(
    spark: SparkSession, options: Namespace, name: str
) -> DataFrame:
    return read_parquet_stream(
        spark, options.inbox, SCHEMAS[name], options.files_per_batch
    )


def _get_progress(options: Namespace, keep_versions: int | None = None) -> StreamConfig:
    return StreamConfig(
        f"{options.root}/progress/{options.command}/{options.table}",
        options.every,
        keep_versions,
    )
