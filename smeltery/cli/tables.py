"""Commands that inspect Silver and Gold tables and manage their versions."""

from argparse import ArgumentParser, Namespace

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from smeltery.cli.options import Command, Commands, get_layers
from smeltery.plans.gold import PREVIEW_ROWS
from smeltery.plans.views import create_views, open_table
from smeltery.quality.reconciliation import diff_versions
from smeltery.shop import PRIMARY_KEYS
from smeltery.sources.files import write_copy
from smeltery.sources.versioned import VersionedTable


def register(commands: Commands) -> None:
    def add_table_command(name: str, command: Command) -> ArgumentParser:
        parser = commands.add(name, command)
        parser.add_argument(
            "table",
            help="a Silver table, a mart, report or stream in Gold, or 'metrics'",
        )
        return parser

    show_parser = add_table_command("show", _show)
    show_parser.add_argument("--version", type=int)
    sql_parser = commands.add("sql", _sql)
    sql_parser.add_argument("query")
    for subparser in (show_parser, sql_parser):
        subparser.add_argument("--rows", type=int, default=PREVIEW_ROWS)
    export_parser = add_table_command("export", _export)
    export_parser.add_argument("to")
    export_parser.add_argument("--version", type=int)
    export_parser.add_argument("--format", default="parquet")
    add_table_command("locate", _locate).add_argument("--version", type=int)
    add_table_command("history", _history)
    diff_parser = commands.add("diff", _diff)
    diff_parser.add_argument("table", choices=PRIMARY_KEYS)
    diff_parser.add_argument("old", type=int)
    diff_parser.add_argument(
        "new", type=int, nargs="?", help="the latest version if none is given"
    )
    add_table_command("restore", _restore).add_argument("version", type=int)
    add_table_command("expire", _expire).add_argument(
        "--keep", type=int, required=True, help="newest versions to keep"
    )


def get_table(spark: SparkSession, options: Namespace) -> VersionedTable:
    """Open the versioned table named by the `table` argument."""
    return open_table(spark, get_layers(options), options.table)


def _sql(spark: SparkSession, options: Namespace) -> None:
    """Print the first rows of a Spark SQL query over the Silver and Gold tables."""
    create_views(spark, get_layers(options))
    spark.sql(options.query).show(options.rows, truncate=False)


def _show(spark: SparkSession, options: Namespace) -> None:
    """Print the first rows of a table."""
    get_table(spark, options).read(options.version).show(options.rows, truncate=False)


def _export(spark: SparkSession, options: Namespace) -> None:
    """Export a table to a new directory, in any format that the session can write."""
    write_copy(
        get_table(spark, options).read(options.version), options.to, options.format
    )


def _locate(spark: SparkSession, options: Namespace) -> None:
    """Print a table's data directories so that external tools can read it in place."""
    print(*get_table(spark, options).locate(options.version), sep="\n")


def _history(spark: SparkSession, options: Namespace) -> None:
    """List a table's readable versions."""
    for version in get_table(spark, options).history():
        print(
            version.number,
            version.committed_at,
            version.operation,
            f"{version.rows} rows",
            sep="\t",
        )


def _diff(spark: SparkSession, options: Namespace) -> None:
    """Count inserts, deletes and per-column updates between two versions of a Silver table."""
    diff_df = diff_versions(
        get_table(spark, options), PRIMARY_KEYS[options.table], options.old, options.new
    )
    column_diff_df = diff_df.select(
        "difference", F.explode_outer(F.split("changed_columns", ",")).alias("column")
    )
    for label, count in sorted(
        column_diff_df.groupBy(F.concat_ws(" ", "difference", "column"))
        .count()
        .collect()
    ):
        print(label, count, sep="\t")


def _restore(spark: SparkSession, options: Namespace) -> None:
    """Restore an earlier version of a table as its latest version."""
    print(
        f"restored as version {get_table(spark, options).restore(options.version).number}"
    )


def _expire(spark: SparkSession, options: Namespace) -> None:
    """Expire a table's old versions and list the directories that are no longer needed."""
    for directory in get_table(spark, options).expire(options.keep).unneeded:
        print(directory)
