"""The daily pipeline: source to Bronze, Bronze to Silver, Silver to Gold."""

from __future__ import annotations

from dataclasses import asdict, dataclass
from functools import partial

from pyspark.sql import SparkSession

from smeltery.concurrency import DEFAULT_WORKERS
from smeltery.plans.bronze import ingest
from smeltery.plans.gold import build_marts
from smeltery.plans.metrics import TableCount, record_metrics
from smeltery.plans.silver import refine
from smeltery.retries import PATIENTLY, Retries
from smeltery.shop import Source
from smeltery.stamps import Run
from smeltery.validation import require_settings


@dataclass(frozen=True)
class LayerPaths:
    """Storage paths for the three layers and the metrics table."""

    bronze: str
    silver: str
    gold: str
    metrics: str

    def __post_init__(self) -> None:
        require_settings(**asdict(self))

    @classmethod
    def under(cls, root: str) -> LayerPaths:
        """Return the default layout of four subdirectories under `root`."""
        require_settings(root=root)
        return cls(
            f"{root}/bronze", f"{root}/silver", f"{root}/gold", f"{root}/metrics"
        )


def run_daily_pipeline(
    spark: SparkSession,
    source: Source,
    paths: LayerPaths,
    run: Run,
    retry_policy: Retries = PATIENTLY,
    incremental: bool = True,
    preview: bool = False,
    workers: int = DEFAULT_WORKERS,
    file_format: str | None = None,
) -> list[TableCount]:
    """Run the three stages in order, and record their row counts in the metrics table.

    Stages exchange data only through storage, and the run fails if a stage exhausts its retries. Calling
    again with the same `run` resumes it: each table tracks whether this run has written it, and is skipped if so.
    `file_format` applies to Silver and Gold; Bronze is always Parquet.
    """
    format_kwargs = {"file_format": file_format}
    stages = {
        "bronze": partial(ingest, spark, source, paths.bronze, run),
        "silver": partial(
            refine,
            spark,
            paths.bronze,
            paths.silver,
            incremental,
            run.run_id,
            **format_kwargs,
        ),
        "gold": partial(
            build_marts, spark, paths.silver, paths.gold, run.run_id, **format_kwargs
        ),
    }
    counts = []
    for name, stage in stages.items():
        counts += retry_policy.run(
            f"the {name} stage", partial(stage, preview=preview, workers=workers)
        )
    record_metrics(spark, paths.metrics, run.run_id, counts)
    return counts
