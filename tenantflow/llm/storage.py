"""Intermediate tables in the shared checkpoint folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tenantflow.session import work_dir


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to a new Parquet folder and read it back.

    Later steps then neither repeat the work nor depend on the executors that
    did it, and they read only the columns they need.
    """
    path = f"{work_dir(df.sparkSession, name)}/data"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
