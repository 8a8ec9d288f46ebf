"""State storage for incremental jobs, partitioned so that each batch reads only the partitions it needs."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from smeltery.operators.joins import semi_join_keys
from smeltery.sources.versioned import Part, VersionedTable

_RANGE_COLUMN = "id_range"
_RANGE_BITS = 20
_NUM_PARTITIONS = 1024


class RangePartitionedState:
    """Append-only state, partitioned by ranges of the integer column `key`.

    Ids increase over time, so a batch touches few ranges. Each range is hashed, together with any `scope` columns,
    into a bounded number of partitions. When parts are compacted, `reduce` may drop or combine their rows.
    `parts` must be committed as state of `table` for appended rows to persist.
    """

    def __init__(
        self,
        table: VersionedTable,
        parts: Sequence[Part],
        key: str,
        scope: Sequence[str] = (),
        reduce: Callable[[DataFrame], DataFrame] = lambda df: df,
    ) -> None:
        self._table, self._reduce = table, reduce
        self._range = F.pmod(
            F.hash(*scope, F.shiftright(F.col(key).cast("bigint"), _RANGE_BITS)),
            F.lit(_NUM_PARTITIONS),
        )
        self.parts = list(parts)

    def all_rows(self) -> DataFrame:
        """Return all rows in the state."""
        return self._table.scan(self.parts).drop(_RANGE_COLUMN)

    def near(self, batch: DataFrame) -> DataFrame:
        """Read the partitions for the batch's ids. With no state, return an empty DataFrame with the batch's schema."""
        if not self.parts:
            return batch.limit(0)
        partition_ids = [
            partition_id
            for (partition_id,) in batch.select(self._range).distinct().collect()
        ]
        return (
            self._table.scan(self.parts)
            .filter(F.col(_RANGE_COLUMN).isin(partition_ids))
            .drop(_RANGE_COLUMN)
        )

    def matching(self, batch: DataFrame, join_keys: Sequence[str]) -> DataFrame:
        """Return the state rows that match a batch row on `join_keys`."""
        return semi_join_keys(self.near(batch), batch.select(*join_keys))

    def add(self, df: DataFrame) -> DataFrame:
        """Append rows to the state and return them as read back from storage."""
        compacted_parts = self._table.consolidated(
            self.parts,
            lambda parts_df: self._write(self._reduce(parts_df.drop(_RANGE_COLUMN))),
        )
        self.parts = [*compacted_parts, self._write(df)]
        return self._table.scan(self.parts[-1:]).drop(_RANGE_COLUMN)

    def _write(self, df: DataFrame) -> Part:
        return self._table.write(
            df.withColumn(_RANGE_COLUMN, self._range), partition_by=[_RANGE_COLUMN]
        )
