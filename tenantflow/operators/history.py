"""Repairs the history of a product dimension whose versions overlap, leave gaps or end without an active one."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tenantflow.schemas import DAY, GOLD_PRODUCTS, OPEN_END, TENANT

#: Marks the versions that a repair changed.
REPAIRED = "repaired"

#: Which of a product's versions comes first; NULL is lowest.
VERSION_ORDER = ("valid_from", "valid_to", DAY, "list_price", "cost_price", "category_id", "product_name", "brand")


def repaired_history(dimension: DataFrame) -> DataFrame:
    """The dimension with each product's versions end to end and the last one active, and which of them changed.

    A version without a start begins on the day it was loaded. Rows that differ
    in their end or state alone are one version with the latest end. Versions
    that begin on one day all stay, the earlier ones with an empty interval. A
    sound history comes back unchanged.
    """
    states = ("valid_to", "is_active")
    dated = dimension.withColumn("_undated", F.col("valid_from").isNull() & F.col(DAY).isNotNull()).withColumn(
        "valid_from", F.coalesce("valid_from", DAY))
    versions = dated.groupBy(*[name for name in GOLD_PRODUCTS.fieldNames() if name not in states]).agg(
        F.max("valid_to").alias("valid_to"), F.max("is_active").alias("was_active"),
        (F.max("_undated") | (F.count("*") > 1)).alias("_merged"))
    following = F.lead(F.struct("valid_from")).over(
        Window.partitionBy(TENANT, "product_id").orderBy(*[F.col(name).asc_nulls_first() for name in VERSION_ORDER]))
    ended = versions.withColumn("_next", following).withColumn("is_active", F.col("_next").isNull()).withColumn(
        "_end", F.when(F.col("is_active"), F.lit(date.fromisoformat(OPEN_END))).otherwise(F.col("_next.valid_from")))
    changed = F.col("_merged") | ~F.col("_end").eqNullSafe(F.col("valid_to")) | ~F.col("is_active").eqNullSafe(F.col("was_active"))
    return ended.withColumn(REPAIRED, changed).withColumn("valid_to", F.col("_end")).select(*GOLD_PRODUCTS.fieldNames(), REPAIRED)
