"""Reading the input tables of a run.

Every table is one Parquet dataset ``<root>/<name>.parquet``. Reads are lazy:
Catalyst pushes column selection and filters into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` under ``root``."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")
