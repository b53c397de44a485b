"""Removal of all rows of some tenants from a set of tables."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tenantflow.operators.mapping import flag
from tenantflow.schemas import TENANT


def flagged_tenants(tenants: DataFrame) -> DataFrame:
    """Ids of registered tenants marked for deletion, active or not."""
    return tenants.where(flag("DeletionFlag")).select(F.col("TenantId").alias(TENANT)).distinct()


def purge_tenants(tables: Mapping[str, DataFrame], tenants: DataFrame, path: str) -> DataFrame:
    """Write each table without the rows of ``tenants`` and report what went.

    Ids match exactly; rows without a tenant stay. Each table is written to
    ``<path>/<name>``, which must be new, by tenant. The report has one row
    per tenant and table: ``rows_removed`` and ``rows_left``, all rows that the
    written table holds. Purging the written tables again removes nothing.
    """
    spark, reports = tenants.sparkSession, []
    for name, rows in tables.items():
        rows.join(tenants, TENANT, "left_anti").select(*rows.columns).hint("rebalance", TENANT).write.mode(
            "errorifexists").partitionBy(TENANT).parquet(f"{path}/{name}")
        left = spark.read.schema(rows.schema).parquet(f"{path}/{name}").agg(F.count(F.lit(1)).alias("rows_left"))
        removed = rows.join(tenants, TENANT, "left_semi").groupBy(TENANT).agg(F.count(F.lit(1)).alias("rows_removed"))
        reports.append(tenants.join(removed, TENANT, "left").join(left).select(
            TENANT, F.lit(name).alias("table_name"), F.coalesce("rows_removed", F.lit(0)).alias("rows_removed"), "rows_left"))
    return reduce(DataFrame.unionByName, reports)
