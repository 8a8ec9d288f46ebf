"""Materialize an operator's intermediate tables to shared storage, so losing an executor costs at most one step."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from smeltery.operators.joins import join_dimension
from smeltery.operators.sizing import get_broadcast_threshold
from smeltery.session import session_defaults
from smeltery.sources.files import write_measured
from smeltery.sources.scratch import create_owned_scratch_folder
from smeltery.sources.storage import OwnedFolder

_MAX_BROADCAST_ROWS = 500_000
# A step's shuffle files are unused once its table is written, so local disks only need room for one step at a time.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


@dataclass(frozen=True)
class MaterializedTable:
    """A table written to storage, with its row count and the aggregate metrics collected during the write."""

    rows: DataFrame
    count: int
    measured: dict[str, Any]
    _folder: OwnedFolder

    def for_join(self) -> DataFrame:
        """Return the rows, with a broadcast hint if the table is small enough. Only for narrow, fixed-size rows."""
        return F.broadcast(self.rows) if self._fits_broadcast() else self.rows

    def looked_up_by(
        self, facts: DataFrame, on: Sequence[str], how: str = "inner"
    ) -> DataFrame:
        """Join this table to `facts`. Broadcast it if small enough, as in `for_join`; otherwise salt any hot keys."""
        if self._fits_broadcast():
            return facts.join(F.broadcast(self.rows), list(on), how)
        return join_dimension(facts, self.rows, on, how)

    def discard(self) -> None:
        """Delete the table's files now instead of when the application exits."""
        self._folder.remove()

    def _fits_broadcast(self) -> bool:
        return (
            self.count <= _MAX_BROADCAST_ROWS
            and get_broadcast_threshold(self.rows.sparkSession) > 0
        )


def materialize_table(
    df: DataFrame, label: str, **metrics: Column
) -> MaterializedTable:
    """Write rows to a new folder below `spark.checkpoint.dir` and open them again."""
    spark = df.sparkSession
    folder = create_owned_scratch_folder(spark, label)
    path = (folder / "rows").uri
    with session_defaults(spark, _SHUFFLE_CLEANUP_CONF):
        metric_values = write_measured(df, path, **metrics)
    return MaterializedTable(
        spark.read.schema(df.schema).parquet(path),
        metric_values["rows"],
        metric_values,
        folder,
    )
