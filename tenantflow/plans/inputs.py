"""Typed views of the input tables shared by the jobs."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tenantflow.operators.silver import to_silver
from tenantflow.operators.staging import staging_latest_per_key
from tenantflow.schemas import BRONZE_ORDERS, BRONZE_PRODUCTS, GOLD_PRODUCTS, DAY
from tenantflow.functions.columns import parse_day
from tenantflow.sources.tables import read_table


def bronze_orders(spark: SparkSession, root: str) -> DataFrame:
    """Bronze order rows, one per CSV line, with their drop's tenant and day."""
    return read_table(spark, root, "bronze_orders").select(*BRONZE_ORDERS.fieldNames())


def bronze_products(spark: SparkSession, root: str) -> DataFrame:
    """Bronze product rows, one per CSV line, with their drop's tenant and day."""
    return read_table(spark, root, "bronze_products").select(*BRONZE_PRODUCTS.fieldNames())


def silver_orders(spark: SparkSession, root: str, now: datetime | None = None) -> DataFrame:
    """Silver orders derived from Bronze (day parsed, exact repeats per drop dropped)."""
    return to_silver(bronze_orders(spark, root), now)


def silver_products(spark: SparkSession, root: str, now: datetime | None = None) -> DataFrame:
    """Silver products derived from Bronze."""
    return to_silver(bronze_products(spark, root), now)


def gold_products(spark: SparkSession, root: str) -> DataFrame:
    """The Gold product dimension in its declared column order."""
    return read_table(spark, root, "gold_products").select(*GOLD_PRODUCTS.fieldNames())


def staged_products(spark: SparkSession, root: str) -> DataFrame:
    """Newest product row per (tenant, product) over all drops; NULL ids dropped."""
    rows = bronze_products(spark, root).withColumn(DAY, parse_day(DAY))
    return staging_latest_per_key(rows)


def now_utc() -> datetime:
    """The load time of a run, read once on the driver."""
    from datetime import timezone

    return datetime.now(timezone.utc)


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return read_table(spark, root, name)


__all__ = [
    "bronze_orders",
    "bronze_products",
    "gold_products",
    "now_utc",
    "silver_orders",
    "silver_products",
    "staged_products",
    "table",
]
