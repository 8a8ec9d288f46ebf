"""Run a step with config overrides without affecting the caller's session or its other jobs."""

import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession


def clone_session(
    spark: SparkSession, overrides: Mapping[str, str | int | bool]
) -> SparkSession:
    """Create a session in the same application, with the config of `spark` plus `overrides`."""
    session = spark.newSession()
    for name, value in [
        *(spark.conf.getAll.items() - session.conf.getAll.items()),
        *overrides.items(),
    ]:
        session.conf.set(name, value)
    return session


def rebind_to_session(spark: SparkSession, df: DataFrame) -> DataFrame:
    """Rebind a DataFrame from another session to `spark` without computing or copying any data."""
    view_name = f"scan_{uuid.uuid4().hex}"
    df.createGlobalTempView(view_name)
    try:
        return spark.table(
            f"{spark.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
        )
    finally:
        spark.catalog.dropGlobalTempView(view_name)
