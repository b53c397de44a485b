"""Gold dimensions: Parquet with one folder per tenant, in two forms.

``write_dimension`` writes a dimension that stands by itself. A lasting Gold
table has versions and is read under one name: each run writes its active rows
anew and adds the rows that it closed, so that history is never copied.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tenantflow.schemas import TENANT
from tenantflow.sources.silver import path_exists
from tenantflow.sources.versions import current_version, publish

#: Active rows, closed rows and run outcomes of a lasting table, and the folder of its rows.
OPEN, CLOSED, RUNS, DATA = "open", "closed", "runs", "data"


def write_dimension(df: DataFrame, root: str) -> str:
    """Write ``df`` as a new complete version under ``root``; return its path."""
    version = f"{root.rstrip('/')}/v-{uuid.uuid4().hex[:16]}"
    df.hint("rebalance", TENANT).write.mode("errorifexists").partitionBy(TENANT).parquet(version)
    return version


def read_dimension(spark: SparkSession, version_path: str, schema: StructType) -> DataFrame:
    """Read one dimension version with its declared schema (tenant ids stay text)."""
    return spark.read.schema(schema).parquet(version_path).select(*schema.fieldNames())


def publish_gold(spark: SparkSession, table: str, rows: DataFrame, outcomes_of, *, replace: bool = False) -> None:
    """Write a run's rows and outcomes, then make them the current version of the table.

    ``rows`` are all active rows and those the run closed; earlier history stays
    where it is, unless they ``replace`` the whole table. ``outcomes_of`` turns the written rows into the run's outcomes,
    which join the table's run history.
    """
    version = current_version(spark, table)
    run = f"{version.number + 1:012d}-{uuid.uuid4().hex[:8]}"
    state = F.when(F.coalesce("is_active", F.lit(False)), F.lit(OPEN)).otherwise(F.lit(CLOSED))
    rows.withColumn("state", state).withColumn("run", F.lit(run)).hint("rebalance", TENANT).write.mode("append").partitionBy(
        "state", "run", TENANT).parquet(f"{table}/{DATA}")
    added = {state: [f"{DATA}/state={state}/run={run}"] * path_exists(spark, f"{table}/{DATA}/state={state}/run={run}")
             for state in (OPEN, CLOSED)}
    outcomes_of(_read(spark, table, added[OPEN] + added[CLOSED], rows.schema)).coalesce(1).write.parquet(f"{table}/{RUNS}/{run}")
    publish(spark, table, version.next(**{OPEN: added[OPEN], CLOSED: version.parts.get(CLOSED, []) * (not replace) + added[CLOSED],
                                          RUNS: [*version.parts.get(RUNS, []), f"{RUNS}/{run}"]}))


def _read(spark: SparkSession, table: str, folders: list[str], schema: StructType) -> DataFrame:
    if not folders:
        return spark.createDataFrame([], schema)
    reader = spark.read.schema(schema)
    if folders[0].startswith(DATA):
        reader = reader.option("basePath", f"{table}/{DATA}")
    return reader.parquet(*[f"{table}/{folder}" for folder in folders]).select(*schema.fieldNames())


def read_gold(spark: SparkSession, table: str, schema: StructType, *, history: bool = True) -> DataFrame:
    """The current version of a lasting Gold table; without ``history`` its active rows only."""
    parts = current_version(spark, table).parts
    return _read(spark, table, parts.get(OPEN, []) + parts.get(CLOSED, []) * history, schema)


def read_runs(spark: SparkSession, table: str, schema: StructType, *, last: bool = False) -> DataFrame:
    """What each run so far, or only the last one, did to each tenant."""
    return _read(spark, table, current_version(spark, table).parts.get(RUNS, [])[-1 if last else 0 :], schema)
